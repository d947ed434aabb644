"""The command-line runner lists jobs and writes a job's result to a new path."""

from __future__ import annotations

import os
import tempfile

from tessera.__main__ import _jobs, main


def test_list_and_run(spark, sf_small, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "house_null_counts:" in listed and "scored_metrics_report:" in listed
    assert "patient_records_stream_stage" in _jobs()
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "result")
    assert main(["run", "house_null_counts", sf_small, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 21
    assert main(["run", "no_such_job", sf_small]) == 2
