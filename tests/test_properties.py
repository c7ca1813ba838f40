"""Results do not depend on the session time zone or on how lines are split."""

import pytest

from rosterspark.plans import audits, loads, merges, replay


@pytest.mark.parametrize("build", [audits.hire_datetime_parse, audits.delivery_lag_report, loads.delivery_load_audit,
                                   merges.valid_staged_hires, replay.fact_as_of_delivery])
def test_session_time_zone_does_not_change_results(spark, small_dir, build):
    before = sorted(map(tuple, build(spark, small_dir).collect()), key=repr)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = sorted(map(tuple, build(spark, small_dir).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert after == before


def test_partition_count_does_not_change_results(spark, small_dir):
    base = sorted(map(tuple, merges.valid_staged_hires(spark, small_dir).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(map(tuple, merges.valid_staged_hires(spark, small_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert other == base


def test_accepted_plus_rejected_equals_read(spark, small_dir):
    s = loads.hire_load_summary(spark, small_dir).first()
    assert s.records == s.total_processed + s.total_rejected
    assert s.staged <= s.total_processed
    assert loads.hire_rejects_view(spark, small_dir).count() == s.total_rejected
