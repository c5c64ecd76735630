"""Staged-file jobs against reference SQL, plus loads from real files on disk."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larkspur.operators.loading import IncrementalLoad, size_routed_load
from larkspur.plans import stages as st
from larkspur.sources.stage import file_listing, list_stage_folder, read_stage_folder
from tests.oracle import assert_same

CASES = [
    (st.stage_file_listing, st.STAGE_FILE_LISTING_SQL),
    (st.results_load_validation, st.RESULTS_LOAD_VALIDATION_SQL),
    (st.results_folder_load, st.RESULTS_FOLDER_LOAD_SQL),
    (st.positional_fields, st.POSITIONAL_FIELDS_SQL),
    (st.file_pattern_select, st.FILE_PATTERN_SELECT_SQL),
    (st.txn_size_routed_load, st.TXN_SIZE_ROUTED_LOAD_SQL),
    (st.txn_load_summary, st.TXN_LOAD_SUMMARY_SQL),
    (st.txn_daily_amounts, st.TXN_DAILY_AMOUNTS_SQL),
    (st.incremental_txn_load, st.INCREMENTAL_TXN_LOAD_SQL),
    (st.file_row_numbers, st.FILE_ROW_NUMBERS_SQL),
    (st.keyword_file_counts, st.KEYWORD_FILE_COUNTS_SQL),
    (st.quoted_csv_parse, st.QUOTED_CSV_PARSE_SQL),
    (st.txn_quarantine_reasons, st.TXN_QUARANTINE_REASONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def _write_files(tmp_path, files: dict[str, bytes]) -> str:
    for rel, data in files.items():
        p = tmp_path / rel
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_bytes(data)
    return str(tmp_path)


def test_read_stage_folder_keeps_names_and_line_numbers(spark, tmp_path):
    root = _write_files(tmp_path, {
        "b1/late fix+1.csv": b"date_time,trans_amount\r\n2026-04-01 00:00:01,1.50\r\n",
        "b1/plain.csv": b"h\nx\n\ny",
        "b2/empty.csv": b"",
    })
    lines = read_stage_folder(spark, root, "s")
    got = sorted((r.file_path, r.line_no, r.line) for r in lines.collect())
    assert got == [
        ("b1/late fix+1.csv", 1, "date_time,trans_amount\r"),
        ("b1/late fix+1.csv", 2, "2026-04-01 00:00:01,1.50\r"),
        ("b1/plain.csv", 1, "h"), ("b1/plain.csv", 2, "x"), ("b1/plain.csv", 3, ""), ("b1/plain.csv", 4, "y"),
    ]
    sizes = {r.file_path: r.size_bytes for r in list_stage_folder(spark, root).collect()}
    from_lines = {r.file_path: r.size_bytes for r in file_listing(lines).collect()}
    assert sizes["b1/late fix+1.csv"] == from_lines["b1/late fix+1.csv"] == 50


def _txn_file(rows: int, width_pad: int = 0) -> bytes:
    body = "".join(f"2026-04-01 00:00:{i % 60:02d},{i}.{width_pad:02d}\n" for i in range(rows))
    return ("date_time,trans_amount\n" + body).encode()


def test_size_boundary_classes(spark, tmp_path):
    # 23 header bytes + 25 bytes per row; pad the last row so sizes hit 10,239 / 10,240 / 10,241.
    def sized(total: int) -> bytes:
        head = b"date_time,trans_amount\n"
        row = b"2026-04-01 00:00:01,1.25\n"
        n = (total - len(head)) // len(row) - 1
        data = head + row * n
        rest = total - len(data)
        if rest:
            data += b"2026-04-01 00:00:02," + b"1" * (rest - 21) + b"\n"
        assert len(data) == total
        return data

    root = _write_files(tmp_path / "stage", {"a.csv": sized(10_239), "b.csv": sized(10_240), "c.csv": sized(10_241)})
    lines = read_stage_folder(spark, root, "txn")
    out = str(tmp_path / "out")
    summary = size_routed_load(spark, lines, f"{out}/target", f"{out}/quarantine").first()
    assert summary["files_via_small"] == 1 and summary["files_via_xsmall"] == 2
    classes = {r.file_path: r.size_class for r in spark.read.parquet(f"{out}/target").select("file_path", "size_class").distinct().collect()}
    assert classes == {"a.csv": "xsmall", "b.csv": "xsmall", "c.csv": "small"}


def test_incremental_load_survives_a_stop_before_commit(spark, tmp_path):
    lines = spark.createDataFrame(
        [("t", "f1.csv", 1, "date_time,trans_amount"), ("t", "f1.csv", 2, "2026-04-01 00:00:01,1.5"),
         ("t", "f2.csv", 1, "date_time,trans_amount"), ("t", "f2.csv", 2, "2026-04-02 00:00:01,2.5"),
         ("t", "f2.csv", 3, "2026-04-02 00:00:02,n/a")],
        "stage string, file_path string, line_no bigint, line string",
    )
    loader = IncrementalLoad(spark, str(tmp_path / "state"))
    first_wave = lines.filter(F.col("file_path") == "f1.csv")
    loader.run(first_wave, "run-1")
    loader.write_run(lines, "run-2")  # stopped before its commit: nothing becomes visible
    assert sorted(r.file_path for r in loader.loaded().collect()) == ["f1.csv"]
    loader.run(lines, "run-3")
    loader.run(lines, "run-4")  # nothing new
    got = sorted((r.file_path, r.line_no) for r in loader.loaded().collect())
    assert got == [("f1.csv", 2), ("f2.csv", 2)]
