"""Patient records, return visits and the lasting tables, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from careflow import schemas
from careflow.operators import hierarchy
from careflow.plans import jobs, records
from careflow.sources.tables import from_rows

from .conftest import data_dir


def test_patient_records(spark):
    def table(name, *rows):
        return from_rows(spark, list(rows), schemas.NAMESPACE_TABLES[name])

    found = records.patient_records(
        table("patients", (1, "A", "B", "x", "f", 5), (1, "A", "B", "x", "f", 5), (1, None, "B", "x", "f", 9), (2, "C", "D", "y", "m", None)),
        table("rooms", (5, 105, 7)), table("departments", (7, "Surgery")),
        table("patient_visits", (1, 10), (1, 10), (1, 99), (1, None), (3, 10)),
        table("visits", (10, "2024-01-02", 30), (10, None, 5)),
        table("patient_medications", (2, 4)), table("medications", (4, "Zed", 1)),
        table("diagnoses", (1, "2024", "flu"), (1, "2024", "flu"))).collect()
    rows = {r["patient_id"]: r for r in found}
    assert set(rows) == {1, 2} and len(found) == 2
    assert [tuple(x) for x in rows[1]["details"]] == [
        (None, "B", "x", "f", 9, None, None), ("A", "B", "x", "f", 5, 105, "Surgery")]
    assert [tuple(x) for x in rows[1]["visits"]] == [(None, 10, 5), (None, 99, None), ("2024-01-02", 10, 30)]
    assert rows[1]["medications"] == [] and [tuple(x) for x in rows[1]["diagnoses"]] == [("2024", "flu")]
    assert [tuple(x) for x in rows[2]["medications"]] == [(4, "Zed", 1)] and rows[2]["visits"] == []


def test_return_visits_read_every_layout(spark):
    texts = ["2024-01-01", " 2024/01/31 ", "20240301", "02.03.2024", "2024-02-30", "2024-01/05", "2024-1-5", "2024-01-07\n", None]
    visits = from_rows(spark, [(i, t, 30) for i, t in enumerate(texts)], schemas.VISITS)
    links = from_rows(spark, [(1, i) for i in range(len(texts))] * 2, schemas.PATIENT_VISITS)
    found = sorted(tuple(r)[1:] for r in records.patient_return_visits(links, visits).collect())
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 31), dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    assert found == [(days[0], None, None, False), (days[1], days[0], 30, True), (days[2], days[1], 30, True), (days[3], days[2], 1, True)]


def test_change_log_and_new_visits_last(spark):
    root, store = data_dir("sf0.001"), jobs.new_store(spark, "lasting")
    first = jobs.medication_changes_log(spark, root, store).groupBy("source").count().collect()
    expected = {"withdrawal": jobs.withdrawal_audit_log(spark, root).count(), "update": jobs.dosage_audit_feed(spark, root).count()}
    assert {r["source"]: r["count"] for r in first} == expected and all(expected.values())
    assert jobs.medication_changes_log(spark, root, store).count() == 2 * sum(expected.values())
    for seed in (1, 2):
        jobs.generate_visits(spark, root, n=4, seed=seed, store=store)
    assert store.table("new_visits").count() == 8


def test_long_chains_end_in_few_steps(spark, monkeypatch):
    steps = []
    work_dir = hierarchy.work_dir
    monkeypatch.setattr(hierarchy, "work_dir", lambda *args: steps.append(args) or work_dir(*args))
    rows = [(i, "L", "F", 1, i - 1) for i in range(1, 401)] + [(1000, "L", "F", 1, 1001), (1001, "L", "F", 1, 1000)]
    reasons = {r["nurse_id"]: r["reason"] for r in hierarchy.hierarchy_unreachable(from_rows(spark, rows, schemas.NURSES)).collect()}
    assert reasons == {i: "missing_supervisor" for i in range(1, 401)} | {1000: "cycle", 1001: "cycle"}
    assert len(steps) <= 12
