"""The quarantine of a stream whose deliveries land in several files."""

import os

import pytest

from rosterspark.streaming.rejects import run_reject_stream
from tests.builders import delivery, write_tables


def test_a_line_landed_twice_is_rejected_once(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    for part in ("a", "b"):
        folder = write_tables(spark, os.path.join(tmp_dir, part), hire_lines=delivery("h.csv", ["bad line", "1,"]))
        spark.read.parquet(f"{folder or os.path.join(tmp_dir, part)}/hire_lines.parquet").coalesce(1).write.mode("append").parquet(landing)
    found = run_reject_stream(spark, landing, os.path.join(tmp_dir, "state"), max_files_per_trigger=1)
    assert sorted(r["line_no"] for r in found.collect()) == [1, 2]


def test_a_damaged_quarantine_is_an_error(spark, tmp_dir):
    landing, state = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "state")
    write_tables(spark, tmp_dir, hire_lines=delivery("h.csv", ["bad line"]))
    spark.read.parquet(f"{tmp_dir}/hire_lines.parquet").write.parquet(landing)
    run_reject_stream(spark, landing, state)
    batch = os.path.join(state, "quarantine", "batch_id=0")
    for name in os.listdir(batch):
        if name.endswith(".parquet"):
            with open(os.path.join(batch, name), "wb") as file:
                file.write(b"damaged for the test")
    with pytest.raises(Exception, match="(?i)parquet|footer|schema"):
        run_reject_stream(spark, landing, state).collect()
