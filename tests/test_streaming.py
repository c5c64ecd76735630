"""Stream jobs over made-up arriving files: re-deliveries, late rows, restarts, replays."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from larkspur.streaming.jobs import (
    CommittedTable,
    SnapshotChangeConsumer,
    hourly_query_counts_stream,
    snapshot_changes_stream,
    weekly_totals_stream,
)

LOG_SCHEMA = "query_id string, warehouse_name string, execution_status string, start_time timestamp_ntz"


def _land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _t(h, m=0):
    return dt.datetime(2026, 3, 2, h, m)


@pytest.mark.parametrize("max_delay", [None, "4 hours"])
def test_hourly_counts_drop_redeliveries_and_keep_late_rows(spark, tmp_path, max_delay):
    src, state = str(tmp_path / "landing"), str(tmp_path / "state")
    schema = spark.createDataFrame([], LOG_SCHEMA).schema
    _land(spark, src, "f1", [("a", "WH", "SUCCESS", _t(10, 5)), ("b", "WH", "FAIL", _t(10, 50))], LOG_SCHEMA)
    hourly_query_counts_stream(spark, f"{src}/*", schema, state, max_delay).awaitTermination()
    _land(spark, src, "f2", [
        ("a", "WH", "SUCCESS", _t(10, 5)),      # re-delivered in a later file
        ("c", "WH", "SUCCESS", _t(12, 30)),
        ("d", "WH", "INCIDENT", _t(10, 20)),    # two hours late
        ("e", None, "SUCCESS", _t(12, 0)),      # no warehouse: left out
    ], LOG_SCHEMA)
    hourly_query_counts_stream(spark, f"{src}/*", schema, state, max_delay).awaitTermination()
    got = sorted(tuple(r) for r in CommittedTable(f"{state}/result").read(spark).collect())
    assert got == [("WH", _t(10), 3, 2), ("WH", _t(12), 1, 0)]


PAY_SCHEMA = "id bigint, payment_date string, card_type string, amount_spent decimal(12,2)"


def test_weekly_totals_update_old_weeks_when_rows_arrive_late(spark, tmp_path):
    src, state = str(tmp_path / "landing"), str(tmp_path / "state")
    schema = spark.createDataFrame([], PAY_SCHEMA).schema
    _land(spark, src, "f1", [(1, "2025-01-06", "visa", Decimal("10.00")), (2, "2025-03-03", "visa", Decimal("5.00"))],
          PAY_SCHEMA)
    _land(spark, src, "f2", [(3, "1/7/2025", "amex", Decimal("2.50")), (4, "N/A", "amex", Decimal("9.00"))], PAY_SCHEMA)
    weekly_totals_stream(spark, f"{src}/*", schema, state).awaitTermination()
    got = sorted((r.payment_date, r.amount) for r in CommittedTable(f"{state}/result").read(spark).collect())
    assert got == [(dt.date(2025, 1, 6), Decimal("12.50")), (dt.date(2025, 3, 3), Decimal("5.00"))]


SNAP_SCHEMA = "employee_id bigint, dept string, job_title string"


def _consumer(tmp_path):
    columns = ["employee_id", "dept", "job_title"]
    return SnapshotChangeConsumer(str(tmp_path / "landing"), str(tmp_path / "state"), "snapshot_no", "employee_id", columns)


def _snapshot(spark, *rows):
    """Made-up employees, written as one file each."""
    return spark.createDataFrame(rows, SNAP_SCHEMA).repartition(len(rows), "employee_id")


def test_snapshot_consumer_delivers_each_change_once(spark, tmp_path):
    consumer = _consumer(tmp_path)
    consumer.land(_snapshot(spark, (1, "Ops", "A"), (2, "Ops", "B")), 0)
    consumer.land(_snapshot(spark, (1, "Sales", "A"), (2, "Ops", "B")), 1)
    snapshot_changes_stream(spark, consumer).awaitTermination()
    consumer.land(_snapshot(spark, (1, "Sales", "A"), (3, "Ops", "C")), 2)
    consumer.land(_snapshot(spark, (1, "Sales", "A"), (3, "Ops", "C")), 3)
    snapshot_changes_stream(spark, consumer).awaitTermination()
    # a replayed batch (as after a failure before the checkpoint commit) changes nothing
    consumer.process(spark.createDataFrame([(2,)], "snapshot_no int"), 99)
    got = sorted(tuple(r) for r in consumer.changes(spark).collect())
    assert got == [
        (0, 1, 1, "Ops", "A", "DELETE", True), (0, 1, 1, "Sales", "A", "INSERT", True),
        (1, 2, 2, "Ops", "B", "DELETE", False), (1, 2, 3, "Ops", "C", "INSERT", False),
    ]


def test_snapshot_consumer_refuses_a_gap_and_recovers(spark, tmp_path):
    consumer = _consumer(tmp_path)
    consumer.land(_snapshot(spark, (1, "Ops", "A")), 0)
    consumer.land(_snapshot(spark, (1, "Ops", "C")), 2)
    with pytest.raises(StreamingQueryException, match="snapshot 1 before it is missing"):
        snapshot_changes_stream(spark, consumer).awaitTermination()
    consumer.land(_snapshot(spark, (1, "Ops", "B")), 1)
    snapshot_changes_stream(spark, consumer).awaitTermination()
    got = sorted((r.snapshot_to, r.job_title, r.action) for r in consumer.changes(spark).collect())
    assert got == [(1, "A", "DELETE"), (1, "B", "INSERT"), (2, "B", "DELETE"), (2, "C", "INSERT")]
