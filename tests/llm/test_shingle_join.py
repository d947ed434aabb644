import random

import pytest

from tessera.llm import shingle_join
from tessera.llm.shingle_join import Similarity, near_duplicates


def brute_force(rows, words, percent):
    """Compare all pairs of shingle sets as the definition says."""
    sets = []
    for _, text, *_ in rows:
        runs = (text or "").encode().lower().split()
        k = min(words, len(runs))
        sets.append({tuple(runs[i:i + k]) for i in range(len(runs) - k + 1)} if runs else set())
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                group[root(i)] = root(j)
    lowest = {}
    for i, row in enumerate(rows):
        lowest[root(i)] = min(lowest.get(root(i), row[0]), row[0])
    return sorted((row[0], len(sets[i]), lowest[root(i)]) for i, row in enumerate(rows))


def families(seed, count):
    """Made-up texts: families of edited copies, shared passages, short texts and exact copies."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghijklmnop") * rng.randint(1, 6) + str(rng.randint(0, 99))
    passage = [word() for _ in range(40)]
    texts = []
    while len(texts) < count:
        base = [word() for _ in range(rng.choice([1, 2, 3, 8, 11, 12, 13, 20, 40, 120, 300]))]
        if rng.random() < 0.4:
            base[len(base) // 2:len(base) // 2] = passage
        for _ in range(rng.choice([1, 1, 2, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy) if rng.random() < 0.8 else "\n".join(copy).upper())
    rng.shuffle(texts)
    return list(enumerate(texts[:count]))


@pytest.mark.parametrize("words,percent,tile", [(3, 90, 1500), (5, 80, 1500), (5, 80, 7), (2, 50, 40)])
def test_same_groups_as_comparing_all_pairs(docs, monkeypatch, words, percent, tile):
    monkeypatch.setattr(shingle_join, "TILE", tile)
    rows = families(words + tile, 350) + [(900, None), (901, " \t"), (902, "x"), (903, "X"), (5, "other text here")]
    got = near_duplicates(docs(rows).withColumnRenamed("lang", "node"), Similarity(words, percent)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, words, percent)


def test_empty_table_and_null_ids(docs):
    assert near_duplicates(docs([])).count() == 0
    rows = near_duplicates(docs([(None, "a b c"), (4, "a b c"), (None, "d")])).collect()
    assert sorted((r.component_id is None, r.component_id or 0) for r in rows) == [(False, 4), (False, 4), (True, 0)]


def test_few_single_shingles_are_sent_however_long_the_texts(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "FEWEST_PLACES", 1 << 15)
    similarity = Similarity(3, 90)
    for count in (50, 800):
        # Made-up texts that have no shingle in common.
        texts = [(i, " ".join(f"w{i}x{k}" for k in range(200))) for i in range(count)]
        sets = shingle_join.shingle_sets(spark.createDataFrame(texts, "doc_id long, text string"), similarity)
        sent = sum(len(r["first"]) for r in sets.collect())
        assert sent < 0.1 * count * similarity.first(198)
