"""Input columns may have the names that operators use inside."""

from pyspark.sql import functions as F

from tessera.llm.personal_data import find_personal_data
from tessera.llm.shingle_join import near_duplicates
from tessera.llm.source_mix import mix_sources
from tessera.llm.text_quality import judge_quality

NAMES = ["cut", "random_odds", "extra", "trusted_id", "chosen_id", "node", "judged_by", "judged_text",
         "Judgement", "own_plan", "text_hash", "span"]


def test_own_columns_come_back_unchanged(docs):
    frame = docs([(i, f"some words number {i} of a text", "ab"[i % 2]) for i in range(20)] + [(None, None)]) \
        .withColumns({name: F.lit(name) for name in NAMES})
    for result in (mix_sources(frame), find_personal_data(frame),
                   judge_quality(frame, frame.where("doc_id < 10").select("doc_id"))):
        rows = result.select(NAMES).collect()
        assert len(rows) == 21 and all(list(row) == NAMES for row in rows)
        assert result.columns[:len(frame.columns)] == frame.columns
    assert near_duplicates(frame).count() == 21
