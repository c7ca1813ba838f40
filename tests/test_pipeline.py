"""The full run resumes after a stop; replays are idempotent."""

import uuid

from rosterspark.model import DEPARTMENTS, FEEDS, JOBS
from rosterspark.plans import merges, pipeline, replay
from rosterspark.plans.loads import run_load
from rosterspark.session import state_dir
from rosterspark.sources.snapshots import SnapshotStore
from rosterspark.sources.tables import read_lines, read_table


def test_full_run_resumes_after_a_stop(spark, small_dir):
    expected = [tuple(r) for r in pipeline.full_refresh_run(spark, small_dir).collect()]
    run_id = "resume-" + uuid.uuid4().hex[:8]
    folder = state_dir(spark, "full_refresh", run_id)
    store = SnapshotStore(spark, folder + "/tables")
    # A first attempt that stopped after the loads and one dimension refresh.
    for feed in FEEDS:
        run_load(spark, small_dir, feed, store)
    merges.run_dimension_refresh(spark, DEPARTMENTS, store.read("stg_departments"),
                                 read_table(spark, small_dir, "dim_departments"), store)
    resumed = [tuple(r) for r in pipeline.full_refresh_run(spark, small_dir, run_id=run_id).collect()]
    assert resumed == expected
    assert store.versions("stg_hires") == [1] and store.versions("dim_departments") == [1]
    again = [tuple(r) for r in pipeline.full_refresh_run(spark, small_dir, run_id=run_id).collect()]
    assert again == expected


def test_replaying_again_on_the_rebuilt_fact_changes_nothing(spark, small_dir):
    rebuilt = replay.rebuild_fact_from_deliveries(spark, small_dir)
    deps = merges.refreshed_dimension(spark, small_dir, DEPARTMENTS)
    jobs = merges.refreshed_dimension(spark, small_dir, JOBS)
    again = replay.replay(read_lines(spark, small_dir, "hires"), rebuilt, deps, jobs)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rebuilt.collect()))


def test_cutoff_after_the_last_delivery_equals_the_stream(spark, small_dir):
    from rosterspark.streaming.deliveries import stream_hire_deliveries
    late = replay.fact_as_of_delivery(spark, small_dir, cutoff="2100-01-01 00:00:00")
    streamed = stream_hire_deliveries(spark, small_dir)
    assert sorted(map(tuple, late.collect())) == sorted(map(tuple, streamed.collect()))
