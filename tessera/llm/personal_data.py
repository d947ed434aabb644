"""Find and redact personal data: emails, IP addresses, card and phone numbers.

Strict patterns with checks (digits, ranges, check sums) give spans that always count. Loose
patterns propose further, overlapping spans. Boosted trees learn from the format and the
neighbourhood of checked spans which proposals look the same, and a threshold per kind, set on
spans that the trees have not seen, selects the proposals to redact as well.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.frames import keep, spare_name, store, table

KINDS = ["email", "ip", "card", "phone"]
# Each pattern starts only where a longer match could not have started before, so that long runs
# of letters or digits are read once.
STRICT = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
              r"(?:\.[A-Za-z0-9-]++)++"),
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": (r"(?<![0-9])(?<![0-9][\x20-])(?=(?:[0-9][\x20-]?){12}[0-9])"
             r"[0-9]++(?:[\x20-][0-9]++)*+"),
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![^\s<>,;@])[^\s<>,;@]++@[^\s<>,;@]++",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:[.:,-][0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9](?:[\x20.-]?[0-9]){12,18}(?![0-9])",
    "phone": r"(?<![0-9])[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){8,14}(?![0-9])",
}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
CUES = r"(?i)mail|contact|phone|tel|call|fax|card|visa|pay|\bip\b|host|addr|server"
#: Most proposals that the trees learn from.
LESSONS = 20_000
#: Share of right ones among unseen proposals, of those known to be right or wrong, that score as high.
PRECISION = 0.95


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


CHECKS = {
    "email": lambda found: F.lit(True),
    "ip": lambda found: found.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
    "card": lambda found: (F.length(_digits(found)).between(13, 19)
                           & F.call_function("luhn_check", _digits(found))),
    "phone": lambda found: F.length(_digits(found)).between(9, 15),
}


def find_spans(text: Column, kind: str, pattern: str, check=None) -> Column:
    """Matches as an array of ``kind``, ``start``, ``end`` and ``found``, in characters."""
    steps = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       F.split(text, pattern, -1),
                       lambda found, gap: F.struct(found.alias("found"), F.length(gap).alias("gap")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,found:string>>")

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + item["gap"]
        end = start + F.length(item["found"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                        item["found"].alias("found"))
        wanted = check(item["found"]) if check else F.lit(True)
        return F.struct(end.alias("at"), F.when(wanted, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    walked = F.aggregate(F.filter(steps, lambda item: item["found"].isNotNull()),
                         F.struct(F.lit(0).alias("at"), none.alias("spans")), step)
    return F.when(text.rlike(pattern), walked["spans"]).otherwise(none)


def strict_spans(text: Column) -> Column:
    return F.concat(*[find_spans(text, kind, STRICT[kind], CHECKS[kind]) for kind in KINDS])


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def _overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def propose(documents: DataFrame) -> DataFrame:
    """Loosely matched spans with their features and what the checks say of them.

    ``label`` is 1 for a checked span and 0 for one that is ruled out: by its own check, because it
    overlaps a checked span, or as a number that is part of a longer word, such as a key or a hash
    in hexadecimal digits. All others are ``open`` and have no label: they may be personal
    data in a format that the strict patterns do not know.
    """
    text = F.coalesce("text", F.lit(""))
    loose = F.concat(*[find_spans(text, kind, LOOSE[kind]) for kind in KINDS])
    spans = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), text.alias("text")) \
        .withColumn("loose", loose).where(F.size("loose") > 0) \
        .withColumn("strict", strict_spans(F.col("text"))) \
        .select("doc_id", "text_hash", "text", "strict", F.explode("loose").alias("span"))
    span, found = F.col("span"), F.col("span.found")
    before = F.substring(F.col("text"), F.greatest(F.lit(1), span["start"] - 19),
                         F.least(F.lit(20), span["start"]))
    after = F.substring(F.col("text"), span["end"] + 1, F.lit(2))
    in_word = (span["kind"] != "email") & (before.rlike(r"[\p{L}_]-?$") | after.rlike(r"^-?[\p{L}_]"))
    same = F.exists("strict", lambda s: (s["kind"] == span["kind"]) & (s["start"] == span["start"])
                    & (s["end"] == span["end"]))
    possible = F.when(span["kind"] == "ip", CHECKS["ip"](F.regexp_replace(found, "[:,-]", "."))) \
        .when(span["kind"] == "card", CHECKS["card"](found)).otherwise(F.lit(True))
    is_open = possible & ~in_word & ~F.exists("strict", lambda s: _overlaps(s, span))
    # National phone numbers are shorter than the international ones that the trees learn from.
    is_phone = span["kind"] == "phone"
    features = [F.array_position(F.array(*map(F.lit, KINDS)), span["kind"]),
                F.when(is_phone, 0).otherwise(F.length(found)),
                F.when(is_phone, 0).otherwise(F.length(_digits(found))), F.regexp_count(found, F.lit(r"\p{L}")),
                F.regexp_count(found, F.lit(r"[^\p{L}0-9]+")), F.regexp_count(found, F.lit(r"\.")),
                F.regexp_count(F.regexp_extract(found, "@(.*)", 1), F.lit(r"\.[A-Za-z]{2,}$")),
                found.rlike(r"[^A-Za-z0-9]$"), before.rlike(CUES),
                before.rlike(r"[\p{L}0-9.]$"), after.rlike(r"^[\p{L}0-9]"), in_word]
    return spans.select("doc_id", "text_hash", "span",
                        F.when(same, 1.0).when(~is_open, 0.0).alias("label"), is_open.alias("open"),
                        F.array(*[f.cast("double") for f in features]).alias("features"))


def select_proposals(proposals: DataFrame, lessons: int = LESSONS,
                     precision: float = PRECISION) -> DataFrame:
    """The open proposals that score above their kind's threshold.

    The trees learn from at most ``lessons`` proposals, drawn by hash; thresholds come from the
    other proposals and equal numbers are held back for them. Open proposals count for neither.
    Without both checked and ruled-out proposals there is nothing to learn, and none is selected.
    """
    counts = proposals.agg(F.count("label"), F.count_if(F.col("label") == 1), F.count_if("open")).first()
    if not counts[1] or counts[1] == counts[0] or not counts[2]:
        return proposals.limit(0)
    share = min(0.5, lessons / counts[0])
    draw = F.pmod(F.xxhash64("doc_id", "text_hash", "span.start"), F.lit(1_000_000)) / 1_000_000
    scored_by = proposals.withColumn("vector", array_to_vector("features")).withColumn("draw", draw)
    learned = scored_by.where(F.col("label").isNotNull() & (F.col("draw") < share))
    if learned.select("label").distinct().count() < 2:
        return proposals.limit(0)
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=8, maxDepth=3, seed=7) \
        .fit(learned.select("vector", "label"))
    scored = trees.transform(scored_by.where(F.col("open") | (F.col("draw") >= share))) \
        .withColumn("score", F.round(vector_to_array("probability")[1], 2))
    above = Window.partitionBy("kind").orderBy(F.desc("score"))
    thresholds = (scored.where(F.col("label").isNotNull() & (F.col("draw") >= share)).groupBy("span.kind", "score")
                  .agg(F.sum("label").alias("right"), F.count("*").alias("all"))
                  .withColumn("precision", F.sum("right").over(above) / F.sum("all").over(above))
                  .where(F.col("precision") >= precision)
                  .groupBy(F.col("kind").alias("of")).agg(F.min("score").alias("threshold")))
    return scored.join(F.broadcast(thresholds), F.col("span.kind") == F.col("of")) \
        .where(F.col("open") & (F.col("score") >= F.col("threshold"))) \
        .select("doc_id", "text_hash", "span")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add ``base_spans`` (strict ones) and ``spans`` (with the selected proposals).

    Takes ``doc_id`` and ``text``; columns of the added names in the input are replaced. Spans have
    ``kind``, ``start``, ``end`` (exclusive, in characters) and ``found``, ordered by kind as in
    ``KINDS`` and start. Matches of one kind do not overlap; those of different kinds can. NULL
    and empty texts have none. Repeated rows get the same spans; an empty table stays empty.
    """
    documents = documents.drop("base_spans", "spans")
    chosen = select_proposals(keep(propose(documents)))
    extra = spare_name(documents, "extra")
    added = store(chosen.groupBy("doc_id", "text_hash").agg(F.collect_set("span").alias("spans"))
                  .select(F.struct("doc_id", "text_hash", "spans").alias(extra)))
    found = documents.withColumn("base_spans", strict_spans(F.coalesce("text", F.lit("")))) \
        .join(added, F.col("doc_id").eqNullSafe(F.col(f"{extra}.doc_id"))
              & (F.xxhash64("text") == F.col(f"{extra}.text_hash")), "left")
    merged = F.concat("base_spans", F.coalesce(f"{extra}.spans", F.slice("base_spans", 1, 0)))
    # Within a kind, spans sort by their start, the first field that differs.
    ordered = F.concat(*[F.array_sort(of_kind(merged, kind)) for kind in KINDS])
    return found.withColumn("spans", F.when(F.col(extra).isNull(), F.col("base_spans"))
                            .otherwise(ordered)).drop(extra)


def redact(text: Column, spans: Column) -> Column:
    """Replace every span by its kind in angle brackets; overlapping spans become one."""
    places = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def step(state: Column, place: Column) -> Column:
        fresh = place["start"] >= state["at"]
        kept = F.substring(text, state["at"] + 1, F.greatest(place["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], place["end"]).alias("at"), F.when(fresh, F.concat(
            state["out"], kept, F.lit("<"), place["kind"], F.lit(">"))).otherwise(state["out"])
            .alias("out"))

    done = F.aggregate(places, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step)
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: numbers by kind and all spans."""
    found = find_personal_data(table(spark, data_dir, "documents"))
    counts = [F.size(of_kind(F.col("base_spans"), kind)).cast("long").alias(f"n_{kind}")
              for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base_spans")).cast("binary"), 256)
                        .alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
