"""Physical plans: no Python UDFs, no single-task windows over rows, pruned scans."""

from __future__ import annotations

import pytest

from tessera.plans import houses, orders, patients, scores


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    houses.house_cast_failures, houses.house_describe, houses.house_id_duplicates,
    patients.patient_histograms, patients.patient_kernel_density, patients.patient_encoded_categories,
    patients.patient_value_counts, scores.scored_roc_per_row, scores.scored_metrics_report,
    scores.scored_top_probabilities, orders.order_profile_build,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_running_sums_never_use_one_task(spark, sf_small):
    plan = _plan(scores.scored_roc_per_row(spark, sf_small))
    assert "SinglePartition" not in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(houses.house_cast_failures(spark, sf_small))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    read = schema.split("ReadSchema: struct<")[1]
    assert set(part.split(":")[0] for part in read.rstrip(">").split(",")) == {"id", "date", "price", "floors"}
