"""The command-line runner lists the jobs and runs one over a table folder."""

from __future__ import annotations

from larkspur.__main__ import available_jobs, main


def test_lists_every_plan_job_taking_a_folder():
    jobs = available_jobs()
    for name in ["weekly_payment_totals", "region_seat_pairs", "employee_change_capture", "tagged_access_audit"]:
        assert name in jobs
    assert "region_and_seat_polygons" not in jobs  # needs more than a folder


def test_runs_a_job_and_writes_its_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "weekly")
    assert main(["weekly_payment_totals", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
