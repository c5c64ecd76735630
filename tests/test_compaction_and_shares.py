"""Compacted files, shares of warehouse time and re-identification under masks."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from larkspur.operators.compaction import compact_files
from larkspur.plans import governance, query_history
from tests.oracle import assert_same, duckdb_rows, spark_rows

HEADER = "date_time,trans_amount"


def test_compacted_files_keep_every_record(spark, tmp_path):
    records = [f"line {k % 50},{'x' * (k * 7 % 90)}" for k in range(2000)] + ["", '"open quote', HEADER, "y" * 700, "z" * 3000, "naïve 😀", "a\rb"]
    source, target = tmp_path / "old", tmp_path / "new"
    source.mkdir()
    for k in range(40):
        lines = ["some header", *records[k::40]]
        ending = "\r\n" if k % 2 else "\n"
        (source / f"f{k}.csv").write_bytes("".join(line + ending for line in lines).encode())
    (source / "only header.csv").write_bytes(b"header")
    before = {path.name: path.read_bytes() for path in source.iterdir()}
    rows = compact_files(spark, str(source), str(target), HEADER, 1024).collect()
    assert Counter(row.line for row in rows) == Counter(records)
    assert before == {path.name: path.read_bytes() for path in source.iterdir()}
    held = defaultdict(list)
    for row in rows:
        held[row.new_file].append(row.line)
    sizes = []
    for name, lines in held.items():
        data = (target / name).read_bytes()
        assert data.decode().split("\n")[0] == HEADER and data.count(b"\n") == len(lines) + 1
        assert len(data) <= 1024 or len(lines) == 1
        sizes.append(len(data))
    assert len(held) == sum(name.endswith(".txt") for _, _, names in os.walk(target) for name in names)
    assert sum(sorted(sizes)[1:]) >= 512 * (len(sizes) - 1)


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_results_equal_reference_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    # Shares are sums of many fractions, so their last digits depend on the order of adding.
    found, wanted = (
        {row[:3]: row[3:] for row in rows}
        for rows in (
            spark_rows(query_history.warehouse_time_by_role(spark, root))[1],
            duckdb_rows(root, query_history.WAREHOUSE_TIME_BY_ROLE_SQL)[1],
        )
    )
    assert found.keys() == wanted.keys() and all(found[key] == pytest.approx(wanted[key], abs=2e-6) for key in wanted)
    assert_same(governance.masked_heroes_reidentification(spark, root), root, governance.MASKED_HEROES_REIDENTIFICATION_SQL)


def test_shared_and_idle_time_over_a_month_end(spark, tmp_path):
    at = dt.datetime(2025, 1, 31, 23, 59, 0)
    rows = [
        ("q1", "W", "A", at, at + dt.timedelta(seconds=30)),
        ("q1", "W", "A", at, at + dt.timedelta(seconds=30)),
        ("q2", "W", "B", at + dt.timedelta(seconds=10), at + dt.timedelta(seconds=30)),
        ("q3", "W", "B", at + dt.timedelta(seconds=600), at + dt.timedelta(seconds=601)),
        ("q4", None, "B", at, at + dt.timedelta(seconds=9)),
        ("q5", "W", "B", at, None),
    ]
    schema = "query_id string, warehouse_name string, role_name string, start_time timestamp_ntz, end_time timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/query_log.parquet")
    found = {(str(r.month), r.role_name): (r.busy_seconds, r.idle_seconds) for r in query_history.warehouse_time_by_role(spark, str(tmp_path)).collect()}
    # A has 10 seconds alone and half of 20; both share 30 idle seconds in each month.
    assert found == {
        ("2025-01-01", "A"): pytest.approx((20, 15)), ("2025-01-01", "B"): pytest.approx((10, 15)),
        ("2025-02-01", "A"): pytest.approx((0, 15)), ("2025-02-01", "B"): pytest.approx((1, 75)),
    }


def test_roles_of_an_empty_table(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/heroes.parquet").limit(0).write.parquet(f"{tmp_path}/heroes.parquet")
    spark.read.parquet(f"{sf0001}/tag_events.parquet").write.parquet(f"{tmp_path}/tag_events.parquet")
    rows = governance.masked_heroes_reidentification(spark, str(tmp_path), roles=["FOO1", "PUBLIC"]).collect()
    assert {tuple(row) for row in rows} == {("FOO1", 0, 0, 0, None), ("PUBLIC", 0, 0, 0, None)}
