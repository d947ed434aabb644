import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_take_effect(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    everything = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = stage(spark, docs, sf_small).checkpoint()
        assert docs.columns == corpus_pipeline.COLUMNS
        if name in ("quality", "near_duplicates"):
            assert 0.5 * everything < docs.count() < before.count()
        if name == "personal_data":
            assert docs.count() == before.count()
            assert not docs.where(F.col("text").rlike(r"[a-z0-9]@[a-z0-9]+\.example")).count()
    assert corpus_pipeline.run(spark, sf_small).where("length > 2048").count() == 0


def test_near_duplicate_stage_on_odd_rows(spark, docs, sf_small):
    # Made-up rows: an exact copy, a repeated row, a NULL and an empty text.
    text = "one two three four five six seven eight nine ten eleven twelve"
    frame = docs([(3, text), (1, text.upper()), (1, text.upper()), (4, None), (5, "")])
    kept = corpus_pipeline.keep_one_of_each_group(spark, frame, sf_small).collect()
    assert sorted(r.doc_id for r in kept) == [1, 4, 5]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs([]), sf_small).count() == 0
