"""Physical-plan properties the jobs rely on to scale."""

from __future__ import annotations

import pytest

from larkspur.plans import boundaries as bd
from larkspur.plans import governance as gov
from larkspur.plans import hr, payments, query_history, udfs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spatial_join_has_no_cartesian_or_nested_loop(spark, sf0001):
    plan = _plan(bd.region_seat_pairs(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize(
    "job",
    [payments.weekly_payment_totals, gov.mask_heroes_by_matrix, gov.tagged_access_audit, hr.employee_table_changes,
     query_history.query_text_fingerprints, udfs.triple_sql_udf],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation_outside_python_udfs(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_python_forms_use_arrow_batches(spark, sf0001):
    assert "ArrowEvalPython" in _plan(udfs.triple_vectorized_udf(spark, sf0001))
    assert "ArrowEvalPython" in _plan(udfs.triple_python_udf(spark, sf0001))


def test_audit_window_reaches_the_query_log_scan(spark, sf0001):
    df = gov.tagged_access_audit(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().toString()
    assert "GreaterThan(start_time" in text and "LessThanOrEqual(start_time" in text


def test_change_capture_never_windows_over_a_key(spark, sf0001):
    plan = _plan(hr.employee_table_changes(spark, sf0001))
    assert "Window" not in plan and "SortAggregate" not in plan


def test_copies_are_removed_without_sorting(spark, sf0001):
    plan = query_history.warehouse_daily_usage(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert "SortAggregate" not in plan
