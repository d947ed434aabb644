import hashlib
import re

from pyspark.sql import functions as F

from tessera.llm.personal_data import (KINDS, document_personal_data, find_personal_data, redact,
                                       span_list, strict_spans)

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def expected(text):
    spans = []
    for kind in KINDS:
        for m in re.finditer(PATTERNS[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda: 13 <= len(digits) <= 19 and luhn(digits),
                "phone": lambda: 9 <= len(digits) <= 15}[kind]():
                spans.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(spans)


# Made-up addresses and numbers, some broken on purpose.
TEXTS = ["é😀 a.b@c.de, x@y.z_q@r.st. foo@bar @x.y a@b@c.d e@f..g", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.255 9.9.9",
         "4111 1111 1111 1111 4111-1111-1111-1112 04111111111111111 5 4111111111111111 2",
         "+1 (017) 555-7713 +12 +1-2-3-4-5-6-7-8-9 +4111111111111111 ++33 1 23 45 67 89.", "", None,
         "7" * 5000 + " " + "a" * 5000 + "@", "4111111111111111@x.com +4111 1111 1111 111", "1 " * 3000]


def test_strict_spans_match_their_definition(docs):
    rows = docs(list(enumerate(TEXTS))).select("doc_id", span_list(strict_spans(
        F.coalesce("text", F.lit("")))).alias("spans")).collect()
    for r in rows:
        assert r.spans == expected(TEXTS[r.doc_id]), TEXTS[r.doc_id]


def test_redaction_joins_overlapping_spans(docs):
    frame = find_personal_data(docs(list(enumerate(TEXTS)) + [(0, TEXTS[0])]).withColumnRenamed("lang", "spans"))
    rows = frame.select("doc_id", redact(F.col("text"), F.col("base_spans")).alias("clean")).collect()
    clean = {r.doc_id: r.clean for r in rows}
    assert len(rows) == len(TEXTS) + 1 and clean[5] is None and clean[4] == ""
    assert clean[0].startswith("é😀 <email>, <email>") and clean[3].startswith("<phone> +12 <phone>")
    assert "4111" not in clean[7]
    assert find_personal_data(docs([])).count() == 0


def test_national_phone_numbers_are_found(docs):
    # Made-up numbers; cards with a wrong check sum and impossible addresses are no personal data.
    rows = [(i, f"call me at +1 (555) {100 + i}-{4000 + i} today") for i in range(150)]
    rows += [(200 + i, f"part {4111111111111112 + 10 * i} from 300.1.2.{i % 250}") for i in range(150)]
    rows += [(400 + i, f"call me at (555) {300 + i}-{5000 + i} today") for i in range(20)]
    found = find_personal_data(docs(rows)).where("doc_id >= 200").select(
        "doc_id", redact(F.col("text"), F.col("spans")).alias("clean")).collect()
    assert all("<phone>" in r.clean and "555" not in r.clean for r in found if r.doc_id >= 400)
    assert all("<ip>" not in r.clean for r in found)


def test_numbers_inside_longer_words_are_left_alone(docs):
    # Made-up keys in hexadecimal digits, part numbers and phone numbers, each with what it is.
    rows = [(i, f"call me at +1 (555) {100 + i}-{4000 + i} today") for i in range(150)]
    rows += [(200 + i, f"token = \"ede43f{9405768150 + 7919 * i}ef{i}c-{4057681500 + i}\" key") for i in range(150)]
    rows += [(400 + i, f"phone (555) {300 + i}-{5000 + i}, ref a{i}-{7405768150 + i}") for i in range(100)]
    found = find_personal_data(docs(rows).withColumn("extra", F.lit("own"))).where("doc_id >= 200").collect()
    added = [(r.text, s.found) for r in found for s in r.spans if s not in r.base_spans]
    right = sum("(555)" in number for _, number in added)
    assert right == 100 and right / len(added) > 0.95
    assert {r.extra for r in found} == {"own"}


def test_query_over_a_whole_table(spark, sf_medium):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_medium}/documents.parquet").collect()}
    rows = document_personal_data(spark, sf_medium).collect()
    assert len(rows) == len(texts) and sum(r.n_email + r.n_phone for r in rows) > 0
    extra = 0
    for r in rows:
        base = expected(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [len(re.findall(k, base)) for k in KINDS]
        assert set(filter(None, base.split(","))) <= set(r.spans.split(","))
        extra += r.spans.count(":") // 2 - base.count(":") // 2
    assert extra < 0.1 * len(texts)
