"""Plan shapes: filters reach the scan, scans read only needed columns, no products."""

from __future__ import annotations

from careflow import schemas
from careflow.plans import jobs, reports

from .conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_count_filter_is_pushed_to_the_scan(spark):
    text = plan(jobs.count_visits(spark, data_dir("sf0.01"), 60))
    assert "PushedFilters: [IsNotNull(visit_duration), GreaterThanOrEqual(visit_duration,60)]" in text
    assert "ReadSchema: struct<visit_duration:int>" in text


def test_reports_have_no_products_and_no_python(spark):
    root = data_dir("sf0.01")
    for job in (jobs.patient_visit_report_linked, jobs.patient_medication_report_linked,
                jobs.room_nurse_roster_by_department, jobs.patient_info):
        text = plan(job(spark, root))
        assert "CartesianProduct" not in text and "NestedLoopJoin" not in text
        assert "Python" not in text and "ArrowEval" not in text


def test_roster_of_a_large_department_takes_little_space(spark, tmp_path):
    n = 1_500
    departments = spark.createDataFrame([(1, "Surgery"), (2, "Archive")], schemas.DEPARTMENTS)
    rooms = spark.range(n).selectExpr("id AS room_id", "CAST(id % 900 AS int) AS room_number", "1L AS department_id").union(
        spark.createDataFrame([(n, 7, 2), (n + 1, 8, 3), (n + 2, 9, None)], schemas.ROOMS))
    nurses = spark.range(n).selectExpr(
        "id AS nurse_id", "concat('last', id) AS last_name", "concat('first', id) AS first_name", "1L AS department_id", "NULL AS supervisor_id")
    reports.room_nurse_roster_by_department(departments, rooms, nurses).write.parquet(f"{tmp_path}/roster")
    stored = spark.read.parquet(f"{tmp_path}/roster")
    assert stored.where("department_id = 1").select("room_id", "nurse_id").distinct().count() == n * n
    assert stored.count() == n * n + 1
    assert [tuple(r) for r in stored.where("department_id = 2").collect()] == [(n, 7, 2, None, None, None)]
    assert sum(f.stat().st_size for f in (tmp_path / "roster").glob("*.parquet")) < n * n


def test_link_report_prunes_columns(spark):
    text = plan(jobs.patient_visit_report_linked(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<patient_id:bigint,first_name:string,last_name:string>" in text \
        or "ReadSchema: struct<patient_id:bigint,last_name:string,first_name:string>" in text


def test_command_line_parameters():
    from careflow.__main__ import available_jobs, parse_params

    assert parse_params(["duration=90", "medication_id=null", "name=x"]) == {
        "duration": 90, "medication_id": None, "name": "x"}
    jobs_found = available_jobs()
    assert "dosage_ledger" in jobs_found and "read_stream" not in jobs_found


def test_link_orphans_aggregate_before_joining(spark):
    text = plan(jobs.link_orphans(spark, data_dir("sf0.01")))
    first_join = min(text.find("Join"), len(text))
    assert "HashAggregate" in text[first_join:]
