"""Lineage document jobs against reference SQL, and dirty-document edge cases."""

from __future__ import annotations

import pytest

from larkspur.plans import lineage as ln
from tests.oracle import assert_same

CASES = [
    (ln.monarch_doc_errors, ln.MONARCH_DOC_ERRORS_SQL),
    (ln.monarch_flatten, ln.MONARCH_FLATTEN_SQL),
    (ln.monarch_flatten_outer, ln.MONARCH_FLATTEN_OUTER_SQL),
    (ln.monarch_house_reigns, ln.MONARCH_HOUSE_REIGNS_SQL),
    (ln.monarch_key_inventory, ln.MONARCH_KEY_INVENTORY_SQL),
    (ln.monarch_nicknames, ln.MONARCH_NICKNAMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def _docs_folder(spark, tmp_path):
    # Made-up lineage documents for the test: a scalar nickname, four nicknames,
    # an empty monarch list, a missing key, equal birth dates, a pre-1582 date
    # and one truncated body.
    bodies = [
        (1, "a.json", '[{"Era": "E1", "Houses": [{"House": "H1", "Monarchs": ['
                      '{"Name": "A", "Birth": "1451-02-28", "Nickname": "solo"},'
                      '{"Name": "B", "Birth": "1451-02-28", "Nickname": ["n1", "n2", "n3", "n4"]}]},'
                      '{"House": "H2", "Monarchs": []}]}]'),
        (2, "b.json", '[{"Era": "E2", "Houses": [{"House": "H1", "Monarchs": [{"Name": "C", "Birth": "1500-02-29"}]},'
                      '{"House": "H3"}]}]'),
        (3, "c.json", '[{"Era": "E3", "Houses": [{"House": "H4", "Mon'),
    ]
    root = str(tmp_path)
    spark.createDataFrame(bodies, "doc_id bigint, file_name string, body string").write.parquet(
        f"{root}/monarch_docs.parquet"
    )
    return root


def test_dirty_documents(spark, tmp_path):
    root = _docs_folder(spark, tmp_path)
    assert [r.doc_id for r in ln.monarch_doc_errors(spark, root).collect()] == [3]
    flat = {r.name: r for r in ln.monarch_flatten(spark, root).collect()}
    assert flat["A"].nickname_1 is None and flat["B"].nickname_3 == "n3"
    assert flat["C"].birth is None  # 1500 is not a leap year in the proleptic calendar
    assert (flat["A"].id, flat["B"].id, flat["C"].id) == (1, 2, 3)
    outer = ln.monarch_flatten_outer(spark, root).collect()
    assert sorted((r.house, r.monarch_index) for r in outer if r.name is None) == [("H2", None), ("H3", None)]
    nicks = ln.monarch_nicknames(spark, root).collect()
    assert [r.nickname for r in sorted(nicks, key=lambda r: r.nick_index)] == ["n1", "n2", "n3", "n4"]
    reigns = {r.house: r.monarchs for r in ln.monarch_house_reigns(spark, root).collect()}
    assert reigns == {"H1": 3}
