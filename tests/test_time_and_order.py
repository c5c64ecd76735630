"""Jobs that follow events in time: spread over copies, classes at a moment, running queries, consumers."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from larkspur.operators.changes import SnapshotChangeStream, StaleOffset
from larkspur.operators.running import latest_value, running_sum
from larkspur.operators.spread import earliest_arrivals
from larkspur.plans import governance, hr, payments, profiles, query_history
from tests.oracle import assert_same

JOBS = [
    (governance.secret_data_spread, governance.SECRET_DATA_SPREAD_SQL),
    (governance.secret_reads_point_in_time, governance.SECRET_READS_POINT_IN_TIME_SQL),
    (query_history.warehouse_peak_concurrency, query_history.WAREHOUSE_PEAK_CONCURRENCY_SQL),
    (query_history.warehouse_size_mismatch, query_history.WAREHOUSE_SIZE_MISMATCH_SQL),
    (payments.payment_arrival_lag, payments.PAYMENT_ARRIVAL_LAG_SQL),
    (hr.change_offset_health, hr.CHANGE_OFFSET_HEALTH_SQL),
    (hr.employee_same_person, hr.EMPLOYEE_SAME_PERSON_SQL),
    (query_history.table_refresh_waste, query_history.TABLE_REFRESH_WASTE_SQL),
    (query_history.open_load_failures, query_history.OPEN_LOAD_FAILURES_SQL),
    (profiles.raw_column_profile, profiles.RAW_COLUMN_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def _arrivals(spark, sources: list, steps: list) -> dict:
    found = earliest_arrivals(
        spark.createDataFrame([(s,) for s in sources], "node string"), spark.createDataFrame(steps, "src string, dst string, at long"), "arrivals-test"
    )
    return {r["node"]: r["reached_at"] for r in found.collect()}


def test_chains_follow_time(spark):
    steps = [
        ("a", "b", 5), ("b", "c", 4),  # too early: b had nothing yet
        ("b", "d", 5), ("d", "e", 5),  # the same instant counts, in a chain too
        ("e", "b", 9), ("e", "a", 9),  # back into what was reached, and into a source
        ("x", "y", 7),
    ]
    assert _arrivals(spark, ["a"], steps) == {"b": 5, "d": 5, "e": 5}
    assert _arrivals(spark, [], steps) == {}


def test_a_later_but_shorter_way_does_not_win(spark):
    steps = [("s", "t", 9), ("s", "a", 1), ("a", "b", 2), ("b", "t", 3), ("t", "u", 4), ("t", "v", 10)]
    assert _arrivals(spark, ["s"], steps) == {"a": 1, "b": 2, "t": 3, "u": 4, "v": 10}


def test_random_steps_match_one_sweep_over_time(spark):
    rng = random.Random(3)
    steps = [(f"n{rng.randrange(40)}", f"n{rng.randrange(40)}", rng.randrange(30)) for _ in range(160)]
    reached = {"n0": -1, "n1": -1}
    for moment in range(30):
        for _ in range(40):
            for src, dst, at in steps:
                if at == moment and src in reached:
                    reached.setdefault(dst, at)
    assert _arrivals(spark, ["n0", "n1"], steps) == {n: t for n, t in reached.items() if t >= 0}


@pytest.fixture
def events(spark):
    """One key with nearly all rows, cut into many slices."""
    rng = random.Random(1)
    rows = [("hot" if k % 10 else "cold", k, rng.randrange(-3, 4), f"e{k}" if rng.random() < 0.02 else None) for k in range(5000)]
    return rows, spark.createDataFrame(rows, "key string, at long, change long, event string").repartition(7)


def test_running_values_pass_from_slice_to_slice(spark, events):
    rows, table = events
    sums = {r["at"]: r["total"] for r in running_sum(table, "key", ["at"], "change", "total", "running-test").collect()}
    held = {r["at"]: r["held"] for r in latest_value(table, "key", ["at"], "event", "held", "latest-test").collect()}
    total, last = {}, {}
    for key, at, change, event in rows:
        total[key] = total.get(key, 0) + change
        last[key] = event or last.get(key)
        assert sums[at] == total[key] and held[at] == last[key]


def test_a_query_over_midnight_counts_on_both_days(spark, tmp_path):
    def at(text: str) -> dt.datetime:
        return dt.datetime.fromisoformat(f"2026-03-{text}")

    rows = [
        ("a", "WH", at("01 23:00"), at("02 01:00")),
        ("b", "WH", at("02 01:00"), at("02 02:00")),  # starts as the first one ends
        ("c", "WH", at("03 00:00"), at("03 00:00")),  # takes no time
        ("d", "WH", at("04 10:00"), at("05 00:00")),  # ends at midnight, so not on the 5th
        ("e", "WH", at("04 11:00"), at("04 12:00")),
        ("e", "WH", at("04 11:00"), at("04 12:00")),
    ]
    log = spark.createDataFrame(rows, "query_id string, warehouse_name string, start_time timestamp_ntz, end_time timestamp_ntz")
    log.write.parquet(str(tmp_path / "query_log.parquet"))
    found = query_history.warehouse_peak_concurrency(spark, str(tmp_path)).orderBy("day").collect()
    assert [(r["day"].day, r["peak_queries"], r["peak_at"]) for r in found] == [
        (1, 1, at("01 23:00")), (2, 1, at("02 00:00")), (4, 2, at("04 11:00")),
    ]


def test_a_stale_offset_fails_by_name_and_stays(spark, sf0001, tmp_path):
    snapshots = spark.read.parquet(f"{sf0001}/employee_snapshots.parquet")

    def snapshot_at(n: int):
        return snapshots.filter(F.col("snapshot_no") == n)

    consumer = SnapshotChangeStream(spark, str(tmp_path / "state"), "employee_id", hr.WATCHED, start=0, retained=[3, 2])
    with pytest.raises(StaleOffset, match="snapshot 0 "):
        consumer.consume(snapshot_at, 3)
    assert consumer.offset() == 0
    behind = SnapshotChangeStream(spark, str(tmp_path / "other"), "employee_id", hr.WATCHED, start=2, retained=[3, 2])
    assert behind.consume(snapshot_at, 3).count() > 0
    assert behind.offset() == 3


def test_profile_of_an_empty_table_and_of_white_space(spark):
    schema = "name string, amount decimal(12,2)"
    empty = [tuple(r)[1:] for r in profiles.column_profile(spark.createDataFrame([], schema), "t").orderBy("column_name").collect()]
    assert empty == [("amount", 0, 0, 0, 0, None, None, None), ("name", 0, 0, 0, 0, 0, 0, 0)]
    rows = spark.createDataFrame([(text, None) for text in [" A", "a", "a", "\t", "", None, "b\n"]], schema)
    found = [tuple(r)[1:] for r in profiles.column_profile(rows, "t").orderBy("column_name").collect()]
    assert found == [("amount", 7, 7, 0, 0, None, None, None), ("name", 7, 1, 5, 2, 2, 2, 2)]


def test_a_read_at_the_instant_of_a_write_uses_the_one_before(spark, tmp_path):
    def at(minute: int) -> dt.datetime:
        return dt.datetime(2026, 3, 1, 12, minute)

    log = [(f"w{k}", f"insert into t{k // 3} select 1", "INSERT", "SUCCESS", at(k % 3)) for k in range(6)]
    spark.createDataFrame(log, "query_id string, query_text string, query_type string, execution_status string, start_time timestamp_ntz").write.parquet(
        str(tmp_path / "query_log.parquet")
    )
    reads = [("r1", at(1), [(1, "T0", "Table")]), ("w4", at(1), [(1, "t1", "Table")]), ("r2", at(9), [(1, "t1", "View")])]
    spark.createDataFrame(
        reads, "query_id string, query_start_time timestamp_ntz, base_objects_accessed array<struct<objectId: long, objectName: string, objectDomain: string>>"
    ).write.parquet(str(tmp_path / "access_log.parquet"))
    found = query_history.table_refresh_waste(spark, str(tmp_path)).orderBy("table_name").collect()
    assert [tuple(r) for r in found] == [("T0", 3, 2, at(2), at(1)), ("T1", 3, 3, at(2), None)]
