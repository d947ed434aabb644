import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.llm import phrases
from tessera.llm.phrases import collocations, document_collocations


def brute_force(rows, least, best, share=80):
    counts, words = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            for size in range(1, 5):
                for at in range(len(own) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(own[at:at + size])] += 1
    result = []
    for lang, seen in counts.items():
        found = []
        covered = Counter()
        for phrase, count in seen.items():
            for size in range(2, len(phrase)):
                for at in range(len(phrase) - size + 1):
                    inner = phrase[at:at + size]
                    covered[inner] = max(covered[inner], count if count >= least else 0)
        for phrase, a in seen.items():
            if len(phrase) > 1 and a >= least and 100 * covered[phrase] < share * a:
                score, _, l, r = min((2_000_000 * a // (seen[phrase[:k]] + seen[phrase[k:]]), k,
                                      seen[phrase[:k]], seen[phrase[k:]]) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), l, r))
        result += [(lang, rank, p.decode(), -a, l, r, words[lang], -score)
                   for rank, (score, a, p, l, r) in enumerate(sorted(found)[:best], 1)]
    return sorted(result)


def made_up_texts(count):
    rng = random.Random(8)
    common = ["In the beginning was", "by and large", "Über alles 漢字", "a\ta\ta"]
    for _ in range(count):
        words = [f"w{int(rng.paretovariate(0.7)) % 60}" if rng.random() < 0.8 else rng.choice(common)
                 for _ in range(rng.randint(0, 50))]
        yield "".join(w + rng.choice([" ", " ", " ", "  ", ", ", ".\n", "\r\n", "!"]) for w in words)


@pytest.mark.parametrize("portion, places", [(1 << 24, 1 << 26), (200, 1 << 4)])
def test_same_as_counting_every_phrase(spark, portion, places):
    rng = random.Random(9)
    rows = [(t, rng.choice(["en", "en", "de", None])) for t in made_up_texts(200)]
    rows += [(None, "en"), ("", "fr"), (" . ", "it"), ("word", "und")] + [("one two three four five", "es")] * 5
    frame = spark.createDataFrame([(t, l, 1) for t, l in rows], "text string, lang string, rank int")
    for least, best in ((5, 2000), (3, 7)):
        got = sorted(tuple(r) for r in collocations(
            frame.repartition(4), least, best, places=places, portion=portion).collect())
        assert got == brute_force(rows, least, best)


def test_counts_beyond_64_bit_products(spark, monkeypatch):
    many = 9_000_000_000_000
    windows = spark.createDataFrame([("en", 2, "a b", many), ("en", 1, "b", many), ("en", 1, "a", 1)],
                                    "lang string, size int, phrase string, count long")
    monkeypatch.setattr(phrases, "count_windows", lambda *settings: windows)
    row = collocations(spark.createDataFrame([], "text string, lang string")).first()
    assert (row.a, row.l, row.r) == (many, many + 1, many)
    assert row.score == 2_000_000 * many // (2 * many + 1)


def test_empty_table_and_long_text(spark):
    none = spark.createDataFrame([], "text string, lang string")
    assert collocations(none).count() == 0
    long = spark.createDataFrame([("a b " * 3_000_000, "en")], "text string, lang string")
    rows = collocations(long).where(F.col("rank") == 1).collect()
    assert [(r.phrase, r.a, r.n) for r in rows] == [("a b a b", 2_999_999, 6_000_000)]


def test_registered_tables(spark, sf_medium):
    rows = spark.read.parquet(f"{sf_medium}/documents.parquet").select("text", "lang").collect()
    got = sorted(tuple(r) for r in document_collocations(spark, sf_medium).collect())
    assert got == brute_force([tuple(r) for r in rows], 30, 2000)
