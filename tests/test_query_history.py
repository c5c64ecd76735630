"""Query-history and governance jobs against their reference SQL at scale 0.01."""

from __future__ import annotations

import pytest

from larkspur.plans import governance as gov
from larkspur.plans import query_history as qh
from tests.oracle import assert_same

CASES = [
    (qh.latest_queries_top_k, qh.LATEST_QUERIES_TOP_K_SQL),
    (qh.queries_per_user_daily, qh.QUERIES_PER_USER_DAILY_SQL),
    (qh.warehouse_daily_usage, qh.WAREHOUSE_DAILY_USAGE_SQL),
    (qh.failed_query_rate_by_role, qh.FAILED_QUERY_RATE_BY_ROLE_SQL),
    (qh.query_log_dedup, qh.QUERY_LOG_DEDUP_SQL),
    (qh.query_log_global_ids, qh.QUERY_LOG_GLOBAL_IDS_SQL),
    (qh.query_text_fingerprints, qh.QUERY_TEXT_FINGERPRINTS_SQL),
    (qh.approx_hot_tables, qh.APPROX_HOT_TABLES_SQL),
    (qh.access_objects_flat, qh.ACCESS_OBJECTS_FLAT_SQL),
    (qh.access_without_query, qh.ACCESS_WITHOUT_QUERY_SQL),
    (qh.distinct_tables_per_role, qh.DISTINCT_TABLES_PER_ROLE_SQL),
    (gov.current_tag_values, gov.CURRENT_TAG_VALUES_SQL),
    (gov.tag_value_violations, gov.TAG_VALUE_VIOLATIONS_SQL),
    (gov.role_clearance, gov.ROLE_CLEARANCE_SQL),
    (gov.secret_table_readers, gov.SECRET_TABLE_READERS_SQL),
    (gov.role_class_access_matrix, gov.ROLE_CLASS_ACCESS_MATRIX_SQL),
    (gov.tagged_access_audit, gov.TAGGED_ACCESS_AUDIT_SQL),
    (gov.mask_heroes_by_matrix, gov.MASK_HEROES_BY_MATRIX_SQL),
    (gov.mask_heroes_by_level, gov.MASK_HEROES_BY_LEVEL_SQL),
    (gov.mask_heroes_by_parsed_level, gov.MASK_HEROES_BY_PARSED_LEVEL_SQL),
    (gov.apply_tag_policies, gov.APPLY_TAG_POLICIES_SQL),
    (gov.secret_reads_by_role_weekly, gov.SECRET_READS_BY_ROLE_WEEKLY_SQL),
    (gov.first_secret_reads, gov.FIRST_SECRET_READS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
