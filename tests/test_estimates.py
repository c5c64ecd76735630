"""Estimate jobs stay within their stated error of the exact answer."""

from __future__ import annotations

from larkspur.plans import query_history as qh
from tests.oracle import duckdb_rows

EXACT_USERS_SQL = """
SELECT warehouse_name, CAST(start_time AS DATE) AS day, COUNT(DISTINCT user_name) AS n
FROM query_log WHERE warehouse_name IS NOT NULL GROUP BY 1, 2
"""

# Nearest-rank percentiles: smallest value with at least q * n values at or below it.
EXACT_PERCENTILES_SQL = """
WITH d AS (SELECT DISTINCT query_id, warehouse_name, start_time, end_time FROM query_log
           WHERE warehouse_name IS NOT NULL AND end_time IS NOT NULL),
e AS (SELECT warehouse_name, (epoch_us(end_time) - epoch_us(start_time)) // 1000 AS ms FROM d),
r AS (SELECT warehouse_name, ms, row_number() OVER (PARTITION BY warehouse_name ORDER BY ms) AS k,
             COUNT(*) OVER (PARTITION BY warehouse_name) AS n FROM e)
SELECT warehouse_name,
       MIN(ms) FILTER (WHERE k >= ceil(0.5 * n)) AS p50,
       MIN(ms) FILTER (WHERE k >= ceil(0.95 * n)) AS p95,
       MIN(ms) FILTER (WHERE k >= ceil(0.99 * n)) AS p99
FROM r GROUP BY 1
"""


def test_distinct_users_within_five_percent(spark, sf001):
    est = {(r.warehouse_name, r.day.isoformat()): r.users_estimate
           for r in qh.approx_distinct_users_per_warehouse(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, EXACT_USERS_SQL)
    assert len(est) == len(exact)
    for wh, day, n in exact:
        assert abs(est[(wh, day)] - n) <= 0.05 * n


def test_percentiles_within_five_percent(spark, sf001):
    est = {r.warehouse_name: (r.p50, r.p95, r.p99) for r in qh.approx_elapsed_percentiles(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, EXACT_PERCENTILES_SQL)
    assert len(est) == len(exact)
    for wh, *values in exact:
        for got, want in zip(est[wh], values):
            assert abs(got - want) <= 0.05 * abs(want)
