"""Delivery replays and the delivery stream against a brute-force loop."""

import csv
import datetime as dt
import io
import os
import random

import pytest

from rosterspark.model import FACT_COLUMNS
from rosterspark.plans import replay
from rosterspark.plans.loads import delivery_load_audit, hire_rejects_view
from rosterspark.plans.reports import hired_by_quarter_of
from rosterspark.sources.tables import read_table
from rosterspark.streaming.deliveries import delivery_merge_counts, run_delivery_stream
from rosterspark.streaming.rejects import run_reject_stream
from tests.builders import UTC, delivery, dim_row, fact_row, write_tables

AS_OF = dt.datetime(2026, 1, 1)

# Made-up deliveries: random ids, padded ids, unknown parents, bad dates and
# lines that repeat an id within one delivery.


def make_deliveries(seed=7, n_deliveries=8):
    rng = random.Random(seed)
    out = []
    for d in range(n_deliveries):
        at = dt.datetime(2020 + d // 3, 1 + d, 1, 8, tzinfo=UTC)
        name = f"hires_{d % 5}.csv" if d != 6 else "hires_6.txt"
        lines = []
        for _ in range(rng.randint(3, 12)):
            i = rng.randint(1, 12)
            ident = rng.choice([str(i), str(i), f"0{i}", f" {i}", "x"])
            day = rng.choice(["2021-02-03T04:05:06Z", "2019-11-30T23:59:59Z", "2021-02-30T00:00:00Z",
                              "2027-01-01T00:00:00Z", "2021-7-4T1:2:3Z"])
            lines.append(f"{ident},P{rng.randint(1, 3)},{day},{rng.choice(['1', '2', '9'])},{rng.choice(['1', '2', '7'])}")
        lines.append(rng.choice(["", "1,too,few", lines[0]]))
        out.append((name, at, lines))
    return out


def brute_force(stored, deliveries, deps, jobs):
    fact = {r[0]: dict(zip(FACT_COLUMNS, r)) for r in stored}
    for name, at, lines in sorted(deliveries, key=lambda d: (d[1], d[0])):
        if not name.endswith(".csv"):
            continue
        staged = {}
        for line in lines:
            rows = list(csv.reader(io.StringIO(line)))
            fields = rows[0] if rows else []
            if len(fields) != 5 or any(f == "" for f in fields):
                continue
            try:
                when = dt.datetime.strptime(fields[2], "%Y-%m-%dT%H:%M:%SZ")
            except ValueError:
                continue
            if when > AS_OF:
                continue
            staged[fields[0]] = (fields, when)

        def as_int(t):
            t = t.strip(" ")
            if t.lstrip("+-").isdigit() and t[:1] in "+-0123456789":
                v = int(t)
                return v if -2**31 <= v < 2**31 else None
            return None
        typed = [(as_int(f[0]), f[1], w, as_int(f[3]), as_int(f[4])) for f, w in staged.values()]
        counts = {}
        for t in typed:
            if t[0] is not None:
                counts[t[0]] = counts.get(t[0], 0) + 1
        for emp, nm, w, dep, job in typed:
            if None in (emp, dep, job) or dep not in deps or job not in jobs or len(nm.rstrip(" ")) > 100:
                continue
            if counts[emp] > 1:
                continue
            row = fact.get(emp)
            if row is None:
                fact[emp] = dict(zip(FACT_COLUMNS, (emp, nm, w, dep, job, AS_OF, None)))
            else:
                row.update(name=nm, hire_datetime=w, id_department=dep, id_job=job)
    return sorted(tuple(r[c] for c in FACT_COLUMNS) for r in fact.values())


def _world(spark, folder, deliveries):
    rows = [r for name, at, lines in deliveries for r in delivery(name, lines, at)]
    stored = [fact_row(1, "Stored", "2018-01-01 00:00:00", 1, 1), fact_row(50, "Alone", "2019-01-01 00:00:00", 2, 2)]
    write_tables(spark, folder, hire_lines=rows, dim_departments=[dim_row(1, "A"), dim_row(2, "B")],
                 dim_jobs=[dim_row(1, "J"), dim_row(2, "K")], fact_hired_employees=stored)
    return [(r[0], r[1], r[2], r[3], r[4], r[5], r[6]) for r in stored]


def test_replay_equals_applying_deliveries_one_by_one(spark, tmp_dir):
    deliveries = make_deliveries()
    stored = _world(spark, tmp_dir, deliveries)
    expected = brute_force(stored, deliveries, {1, 2}, {1, 2})
    got = sorted(tuple(r) for r in replay.fact_as_of_delivery(spark, tmp_dir, cutoff="2100-01-01 00:00:00").collect())
    assert got == expected
    cut = "2021-01-01 00:00:00"
    early = [d for d in deliveries if d[1] < dt.datetime(2021, 1, 1, tzinfo=UTC)]
    got_cut = sorted(tuple(r) for r in replay.fact_as_of_delivery(spark, tmp_dir, cutoff=cut).collect())
    assert got_cut == brute_force(stored, early, {1, 2}, {1, 2})


@pytest.mark.parametrize("compact_every", [16, 2])
def test_stream_with_restart_equals_batch_replay(spark, tmp_dir, compact_every):
    deliveries = make_deliveries(seed=11)
    stored = _world(spark, tmp_dir, deliveries)
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    # Land deliveries one file each, out of order, in two rounds with a restart between.
    order = [3, 0, 5, 1, 7, 2, 6, 4]
    state = os.path.join(tmp_dir, "stream")
    deps, jobs = read_table(spark, tmp_dir, "dim_departments"), read_table(spark, tmp_dir, "dim_jobs")
    fact = read_table(spark, tmp_dir, "fact_hired_employees")
    for round_ in (order[:4], order[4:]):
        for k in round_:
            name, at, lines = deliveries[k]
            spark.createDataFrame(delivery(name, lines, at), read_table(spark, tmp_dir, "hire_lines").schema) \
                .coalesce(1).write.parquet(os.path.join(landing, f"delivery_{k}"))
            os.rename(os.path.join(landing, f"delivery_{k}"), os.path.join(landing, f"delivery_{k}.tmp"))
        for k in round_:
            src = os.path.join(landing, f"delivery_{k}.tmp")
            part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
            os.rename(os.path.join(src, part), os.path.join(landing, f"delivery_{k}.parquet"))
        result = run_delivery_stream(spark, landing, state, fact, deps, jobs, max_files_per_trigger=1,
                                     compact_every=compact_every)
    got = sorted(tuple(r) for r in result.fact.collect())
    assert got == brute_force(stored, deliveries, {1, 2}, {1, 2})
    again = run_delivery_stream(spark, landing, state, fact, deps, jobs, compact_every=compact_every)
    assert sorted(tuple(r) for r in again.fact.collect()) == got
    # A stop after a batch wrote its outputs but before the checkpoint
    # recorded it: the restart runs that batch again.
    commits = os.path.join(state, "checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    rerun = run_delivery_stream(spark, landing, state, fact, deps, jobs, compact_every=compact_every)
    assert sorted(tuple(r) for r in rerun.fact.collect()) == got
    assert [tuple(r) for r in rerun.report.collect()] == [tuple(r) for r in result.report.collect()]
    report = [tuple(r) for r in result.report.collect()]
    batch_report = [tuple(r) for r in hired_by_quarter_of(result.fact, deps, jobs).collect()]
    assert report == batch_report
    rejects = run_reject_stream(spark, landing, os.path.join(tmp_dir, "rejects"))
    assert sorted(rejects.collect()) == sorted(hire_rejects_view(spark, tmp_dir).collect())


def test_deliveries_that_span_files(spark, tmp_dir):
    """Each delivery lands as two files, one file per batch, halves far apart and one captured twice."""
    deliveries = make_deliveries(seed=5, n_deliveries=2)
    # Made up: the second half repeats an id in another spelling, which takes the first half's version back.
    deliveries.append(("late.csv", dt.datetime(2024, 1, 1, tzinfo=UTC), [
        "1,First,2021-02-03T04:05:06Z,1,1", "2,Kept,2021-02-03T04:05:06Z,1,1", "77,Gone,2021-02-03T04:05:06Z,1,1",
        "01,Second,2021-02-03T04:05:06Z,1,1", "2,Newer,2021-05-03T04:05:06Z,2,2", "077,Gone,2021-02-03T04:05:06Z,1,1"]))
    stored = _world(spark, tmp_dir, deliveries)
    schema = read_table(spark, tmp_dir, "hire_lines").schema
    deps, jobs = read_table(spark, tmp_dir, "dim_departments"), read_table(spark, tmp_dir, "dim_jobs")
    fact = read_table(spark, tmp_dir, "fact_hired_employees")
    halves = [[], []]
    for name, at, lines in deliveries:
        rows = delivery(name, lines, at)
        halves[0].append(rows[:3])
        halves[1].append(rows[2:])
    expected = brute_force(stored, deliveries, {1, 2}, {1, 2})
    for name, order in {"forward": halves[0] + halves[1], "backward": halves[1] + halves[0]}.items():
        landing = os.path.join(tmp_dir, name)
        for n, rows in enumerate(order):
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(tmp_dir, f"{name}_parts", str(n)))
        os.makedirs(landing)
        for n in range(len(order)):
            part = next(f for f in os.listdir(os.path.join(tmp_dir, f"{name}_parts", str(n))) if f.endswith(".parquet"))
            os.rename(os.path.join(tmp_dir, f"{name}_parts", str(n), part), os.path.join(landing, f"{n}.parquet"))
            os.utime(os.path.join(landing, f"{n}.parquet"), (1_700_000_000 + n, 1_700_000_000 + n))
        result = run_delivery_stream(spark, landing, os.path.join(tmp_dir, f"{name}_state"), fact, deps, jobs,
                                     max_files_per_trigger=1, compact_every=3)
        assert sorted(tuple(r) for r in result.fact.collect()) == expected
        assert result.report.collect() == hired_by_quarter_of(result.fact, deps, jobs).collect()
        assert sorted(result.rejects.collect()) == sorted(hire_rejects_view(spark, tmp_dir).collect())
        counts = {r.file_name: r for r in result.merge_counts.where("delivered_at >= '2024-01-01'").collect()}
        assert tuple(counts["late.csv"])[2:] == (6, 0, 1)
        assert result.merge_counts.count() == len(deliveries)
        history = [tuple(r)[1:] for r in result.history.where("id_employee = 2").orderBy("version").collect()]
        assert history[-1][0] == "late.csv" and history[-1][3] == "Newer"
        assert [h[2] for h in history] == list(range(1, len(history) + 1))
        assert result.history.where("id_employee = 77").count() == 0


def test_delivery_merge_counts_agree_with_the_load_audit(spark, small_dir):
    counts = {(r.file_name, r.delivered_at): (r.accepted, r.rejected, r.valid_records)
              for r in delivery_merge_counts(spark, small_dir).collect()}
    audit = {(r.file_name, r.delivered_at): (r.accepted, r.rejected)
             for r in delivery_load_audit(spark, small_dir).collect() if r.feed == "hires" and not r.refused}
    assert {k: v[:2] for k, v in counts.items()} == audit
    assert all(v[2] <= v[0] for v in counts.values())
