"""Plain and checked loads, snapshots and views, and visit generation."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from careflow import schemas
from careflow.operators.generate import dense_index, generate_visits
from careflow.plans import jobs, load, reports
from careflow.sources.store import TableStore
from careflow.sources.tables import from_rows

from .conftest import data_dir


def test_plain_load_keeps_every_row(spark):
    rows = {r["table_name"]: r for r in jobs.base_tables_load(spark, data_dir("odd")).collect()}
    assert set(rows) == set(schemas.BASE_TABLES)
    for name, r in rows.items():
        assert r["rows_loaded"] == r["table_rows"] == spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").count()


def test_checked_load_is_all_or_nothing(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="careflow-store-"))
    for name in load.CHECKED_ORDER:
        store.create_table(name, schemas.BASE_TABLES[name])
    deps = from_rows(spark, [(1, "Surgery"), (2, "Cardiology")], schemas.DEPARTMENTS)
    assert load.checked_append(spark, store, "departments", deps)[4] is True
    bad_rooms = from_rows(spark, [(1, 101, 1), (2, 102, 9)], schemas.ROOMS)
    result = load.checked_append(spark, store, "rooms", bad_rooms)
    assert result[3] == 1 and result[4] is False and result[5] == 0
    unchecked = load.checked_append(spark, store, "rooms", bad_rooms, foreign_key_checks=False)
    assert unchecked[3] == 0 and unchecked[4] is True and unchecked[5] == 2
    again = load.checked_append(spark, store, "rooms", from_rows(spark, [(2, 1, 1), (3, 1, None)], schemas.ROOMS))
    assert again[1] == 1 and again[2] == 1 and again[4] is False and again[5] == 2
    dup = load.checked_append(spark, store, "departments",
                              from_rows(spark, [(5, "A"), (5, "B"), (6, "C")], schemas.DEPARTMENTS))
    assert dup[2] == 2 and dup[4] is False


def test_snapshot_stays_while_the_view_follows(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="careflow-store-"))
    for name, schema in schemas.BASE_TABLES.items():
        store.create_table(name, schema)
    # A made-up patient, for the test only.
    store.append(from_rows(spark, [(1, "Novak", "Jan", "1980-05-10", "Male", 1)], schemas.PATIENTS), "patients")
    store.append(from_rows(spark, [(1, 101, 1)], schemas.ROOMS), "rooms")
    store.append(from_rows(spark, [(1, "Surgery")], schemas.DEPARTMENTS), "departments")
    store.append(from_rows(spark, [(1, "2023-05-26", 60)], schemas.VISITS), "visits")
    view = store.register_view("patient_info", reports.PATIENT_INFO_SQL)
    snap = store.materialize(reports.patient_visit_links(store.table("patients"), store.table("visits")), "links")
    assert spark.table(view).count() == 1 and snap.count() == 1
    store.append(from_rows(spark, [(1, "2023-05-27", 45)], schemas.VISITS), "visits")
    assert spark.table(view).count() == 2
    assert store.table("links").count() == 1
    assert "links" in store.table_names() and view not in store.table_names()


def test_generator_is_reproducible_and_in_range(spark):
    patients = from_rows(spark, [(i * 7, "L", "F", None, None, 1) for i in range(1, 40)] + [(None, "x", "y", None, None, 1)],
                         schemas.PATIENTS)
    start = dt.date(2024, 1, 1)
    a = generate_visits(spark, patients, n=500, start_date=start, seed=5)
    b = generate_visits(spark, patients.repartition(7), n=500, start_date=start, seed=5)
    rows = sorted(a.collect())
    assert rows == sorted(b.collect()) and len(rows) == 500
    ids = {i * 7 for i in range(1, 40)}
    assert {r["patient_id"] for r in rows} <= ids
    assert min(r["visit_duration"] for r in rows) >= 30 and max(r["visit_duration"] for r in rows) <= 90
    assert min(r["visit_date"] for r in rows) >= start
    assert max(r["visit_date"] for r in rows) <= start + dt.timedelta(days=29)
    assert generate_visits(spark, patients, n=0).count() == 0


def test_dense_index_numbers_every_value_once(spark):
    df = spark.range(0, 5000, 3).withColumnRenamed("id", "v").repartition(9)
    idx = dense_index(df, "v")
    rows = idx.orderBy("index").collect()
    assert [r["index"] for r in rows] == list(range(len(rows)))
    assert [r["v"] for r in rows] == sorted(r["v"] for r in rows)


def test_legacy_script_runs_end_to_end(spark):
    log = {r["name"]: r for r in jobs.legacy_script_run(spark, data_dir("sf0.001")).collect()}
    assert log["load_base_tables"]["status"] == "ok"
    assert log["generate_visits"]["row_count"] == 10
    assert log["take_dosage"]["status"] in {"ok", "refused"}
    assert log["lock_table"]["status"] == "skipped"


@pytest.mark.parametrize("name", ["checked_base_load", "derived_snapshots_build"])
def test_load_jobs_report_every_table(spark, name):
    rows = getattr(jobs, name)(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 7


def test_generated_visits_append_on_each_call(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="careflow-store-"))
    store.create_table("new_visits", schemas.NEW_VISITS)
    patients = from_rows(spark, [(i, "L", "F", None, None, 1) for i in (3, 5, 8)], schemas.PATIENTS)
    store.append(generate_visits(spark, patients, n=4, seed=1, start_date=dt.date(2024, 1, 1)), "new_visits")
    store.append(generate_visits(spark, patients, n=4, seed=2, start_date=dt.date(2024, 1, 1)), "new_visits")
    assert store.table("new_visits").count() == 8
    store.create_table("new_visits", schemas.NEW_VISITS)
    assert store.table("new_visits").count() == 8


def test_patient_info_view_follows_its_files(spark, tmp_path):
    from careflow import schemas
    from careflow.plans import jobs
    from careflow.sources.tables import from_rows

    def add(name, rows):
        from_rows(spark, rows, schemas.BASE_TABLES[name]).write.mode("append").parquet(str(tmp_path / f"{name}.parquet"))

    add("departments", [(1, "ward")])
    add("rooms", [(2, 700, 1)])
    add("visits", [])
    add("patients", [(3, "A", "B", None, None, 2)])
    assert jobs.patient_info(spark, str(tmp_path)).count() == 1
    add("patients", [(4, "C", "D", None, None, 2)])
    assert spark.table("patient_info").count() == 2


def test_command_line_values():
    from careflow.__main__ import parse_params

    assert parse_params(["a=false", "b=True", "c=null", "d=7", "e=x"]) == {"a": False, "b": True, "c": None, "d": 7, "e": "x"}


def test_random_numbers_reach_beyond_32_bits(spark):
    from pyspark.sql import functions as F

    from careflow.operators.generate import random_int

    drawn = [r[0] for r in spark.range(50).select(random_int(F.col("id"), 0, 2**40, 0, "x")).collect()]
    assert max(drawn) > 2**32 and min(drawn) >= 0 and len(set(drawn)) == 50
