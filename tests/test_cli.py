"""The command line lists jobs and runs one."""

import os

from rosterspark.__main__ import jobs, main


def test_every_job_is_listed():
    names = jobs()
    for name in ["load_hires", "refresh_hires", "hired_by_quarter", "full_refresh_run", "stream_hire_deliveries",
                 "interrupted_load_state", "quarantine_reason_counts"]:
        assert name in names
    assert all(fn.__doc__ for fn in names.values())


def test_runs_a_job_to_parquet(spark, small_dir, tmp_dir):
    out = os.path.join(tmp_dir, "quarterly")
    assert main(["hired_by_quarter", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).distinct().count() > 0
