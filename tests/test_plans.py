"""Physical plans: filters reach the scan and no Python runs per row."""

import contextlib
import io

import pytest

from rosterspark.functions import parse_hire_datetime
from rosterspark.model import HIRES
from rosterspark.plans import audits, checks, loads, merges, replay, reports


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_year_filter_is_pushed_to_the_scan(spark, small_dir):
    text = plan(reports.hired_by_quarter(spark, small_dir))
    assert "GreaterThanOrEqual(hire_datetime,2021-01-01T00:00)" in text
    assert "LessThan(hire_datetime,2022-01-01T00:00)" in text


def test_numbers_of_a_datetime_are_taken_out_once(spark):
    texts = spark.range(1).selectExpr("cast(id as string) as t")
    assert plan(texts.select(parse_hire_datetime(texts.t).alias("at"))).count("regexp_extract_all") == 1


def test_report_scan_reads_only_needed_columns(spark, small_dir):
    text = plan(reports.hired_by_quarter(spark, small_dir))
    assert "ReadSchema: struct<hire_datetime:timestamp_ntz,id_department:bigint,id_job:bigint>" in text


@pytest.mark.parametrize("build", [
    loads.hire_rejects_view, loads.superseded_hire_lines, loads.delivery_load_audit, merges.valid_staged_hires,
    merges.fact_merge_stats, audits.hire_corrections, audits.approx_delivery_lag_quantiles,
    replay.fact_as_of_delivery, checks.restricted_delete_violations, reports.hired_by_quarter])
def test_no_python_evaluation(spark, small_dir, build):
    text = plan(build(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_staging_aggregates_partially_before_the_shuffle(spark, small_dir):
    text = plan(loads.staging(spark, small_dir, HIRES))
    assert "partial_max" in text
    assert "Window" not in text


def test_dimensions_are_broadcast_in_reports(spark, small_dir):
    text = plan(reports.hired_by_quarter(spark, small_dir))
    assert "BroadcastHashJoin Inner" in text
    assert "SortMergeJoin" not in text


def shuffled(text):
    """What goes through each exchange of a plan."""
    blocks = [b for b in text.split("\n\n") if ") Exchange" in b.split("\n")[0]]
    return [line for b in blocks for line in b.splitlines() if line.startswith("Input")]


def test_only_rejected_lines_are_shuffled(spark, small_dir):
    text = plan(loads.hire_rejects_view(spark, small_dir))
    assert text.index(") Filter") < text.index(") Exchange")
    assert len(shuffled(text)) == 1


def test_load_summary_shuffles_no_fields(spark, small_dir):
    inputs = shuffled(plan(loads.hire_load_summary(spark, small_dir)))
    assert inputs and all("fields" not in line and "line#" not in line for line in inputs)


def test_deliveries_are_decided_with_one_shuffle_of_their_lines(spark, small_dir):
    from rosterspark.sources.tables import read_lines, read_table
    valid = replay.valid_rows_by_delivery(read_lines(spark, small_dir, "hires"), read_table(spark, small_dir, "dim_departments"),
                                          read_table(spark, small_dir, "dim_jobs"))
    assert len([line for line in shuffled(plan(valid)) if "file_name" in line]) == 1


def test_replayed_hires_join_each_dimension_once(spark, small_dir):
    from rosterspark.plans.all_feeds import arrival, hires_with_reason
    from rosterspark.sources.tables import read_table
    checked = loads.checked_lines(spark, small_dir, HIRES, arrival())
    rows = hires_with_reason(checked, read_table(spark, small_dir, "dim_departments"), read_table(spark, small_dir, "dim_jobs"))
    assert plan(rows).count("Join type: LeftOuter") == 2


def test_current_rows_take_one_shuffle_of_the_versions(spark, small_dir, tmp_dir):
    from rosterspark.sources.tables import read_table
    from rosterspark.streaming.fact_state import FactState, current_rows
    state = FactState(spark, tmp_dir)
    state.initialise(read_table(spark, small_dir, "fact_hired_employees"))
    assert len(shuffled(plan(current_rows(state.versions())))) == 1


def test_lines_are_dealt_out_only_on_request(spark, small_dir):
    from rosterspark.sources.tables import read_lines
    assert "Exchange" not in plan(read_lines(spark, small_dir, "hires"))
    assert read_lines(spark, small_dir, "hires", partitions=5).rdd.getNumPartitions() == 5
