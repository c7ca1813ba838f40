"""Snapshot versions and once-only batch outputs."""

import os

from rosterspark.sources.snapshots import SnapshotStore, completed_batches, write_batch_output


def test_versions_and_empty_read(spark, tmp_dir):
    store = SnapshotStore(spark, tmp_dir)
    assert store.versions("t") == [] and store.latest("t") is None
    assert store.read("t", "a int").count() == 0
    store.write(spark.createDataFrame([(1,)], "a int"), "t")
    store.write(spark.createDataFrame([(2,), (3,)], "a int"), "t")
    assert store.versions("t") == [1, 2]
    assert sorted(r.a for r in store.read("t").collect()) == [2, 3]


def test_batch_output_is_written_once(spark, tmp_dir):
    path = os.path.join(tmp_dir, "out", "batch_id=0")
    write_batch_output(spark.createDataFrame([(1,)], "a int"), path)
    write_batch_output(spark.createDataFrame([(9,)], "a int"), path)
    assert [r.a for r in spark.read.parquet(path).collect()] == [1]
    partial = os.path.join(tmp_dir, "out", "batch_id=1")
    os.makedirs(partial)  # an attempt that stopped before completing
    write_batch_output(spark.createDataFrame([(2,)], "a int"), partial)
    assert [r.a for r in spark.read.parquet(partial).collect()] == [2]


def test_completed_batches_in_range(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "out")
    for b in (0, 1, 3, 5):
        write_batch_output(spark.createDataFrame([(b,)], "a int"), f"{folder}/batch_id={b}")
    os.makedirs(f"{folder}/batch_id=4")  # incomplete
    assert completed_batches(spark, folder) == [0, 1, 3, 5]
    assert completed_batches(spark, folder, after=0, before=5) == [1, 3]
    assert completed_batches(spark, folder, before=5, latest_only=True) == [3]
    assert completed_batches(spark, os.path.join(tmp_dir, "missing")) == []
