"""Turn raw documents into training sequences, one stage after the other.

Stages: drop documents that read unlike trusted text, keep one document of each group of near
duplicates, redact personal data, mix the sources to their target weights, and pack what is left
into sequences. All stages but the last take and return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import table
from tessera.llm.packing import pack_documents
from tessera.llm.personal_data import find_personal_data, redact
from tessera.llm.shingle_join import near_duplicates
from tessera.llm.source_mix import mix_sources
from tessera.llm.text_quality import judge_quality, trusted_ids
from tessera.session import shared_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is above their language's threshold."""
    return judge_quality(docs, trusted_ids(table(spark, sf_dir, "labels"))).where("keep") \
        .select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` of each group of near duplicates, and repeated rows once."""
    chosen = near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))) \
        .select(F.col("doc_id").alias("chosen_id")).distinct()
    return docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen_id")), "left_semi") \
        .dropDuplicates(["doc_id", "text"]).select(COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return find_personal_data(docs).withColumn("text", redact(F.col("text"), F.col("spans"))) \
        .withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source has its share of all words."""
    return mix_sources(docs).withColumn("copy", F.explode(F.array_repeat(
        F.lit(1), F.col("copies").cast("int")))).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into token sequences that need no padding."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared folder and reread."""
    folder = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents").select(COLUMNS)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
