"""Ward overviews, the research release and made-up tables, against plain loops and the source's shares."""

from __future__ import annotations

from collections import Counter

import pytest

from careflow import schemas
from careflow.operators import synthesis
from careflow.plans import jobs, wards
from careflow.plans import load as loading
from careflow.plans.records import visit_day
from careflow.sources.tables import from_rows, load, load_tables

from .conftest import data_dir


def rows_of(frame):
    return [r.asDict() for r in frame.collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ward_overview_equals_a_loop(spark, folder):
    root, store = data_dir(folder), jobs.new_store(spark, "wards")
    found = {r["department_id"]: r for r in rows_of(jobs.ward_overview(spark, root, store))}
    kept = {n: {r[0]: r for r in store.table(n).collect()} for n in schemas.BASE_TABLES}
    stock = {r["medication_id"]: r["dosage"] for r in jobs.medication_stock_replay(spark, root).collect()}
    ward = {p: kept["rooms"][r["room_id"]]["department_id"] for p, r in kept["patients"].items()}
    visits = {(ward[p], v) for p, v in load(spark, root, "patient_visits").collect() if p in ward and v in kept["visits"]}
    links = {(p, m) for p, m in load(spark, root, "patient_medications").collect() if p in ward and m in kept["medications"]}
    rooms = Counter(r["department_id"] for r in kept["rooms"].values())
    nurses = Counter(r["department_id"] for r in kept["nurses"].values())
    lacking = Counter(ward[p] for p, m in links if (stock[m] or 0) <= 0)
    minutes = Counter()
    for d, v in visits:
        minutes[d] += kept["visits"][v]["visit_duration"] or 0
    patients, visited = Counter(ward.values()), Counter(d for d, _ in visits)
    assert found == {d: {
        "department_id": d, "department_name": r["department_name"], "rooms": rooms[d], "nurses": nurses[d],
        "patients": patients[d], "visits": visited[d], "visit_minutes": minutes[d], "lacking": lacking[d],
    } for d, r in kept["departments"].items()}
    assert store.table("medication_changes").count() > 0


def expected_release(people, results, k):
    """``people`` are (id, year, gender, department); one grouping after the other, on those still left."""
    def span(size):
        return lambda year: (None, None) if year is None or not size else (year - year % size, year - year % size + size - 1)

    released, left = {}, people
    for size in (1, 10, 0):
        groups = {}
        for person, year, gender, department in left:
            groups.setdefault((*span(size)(year), gender, department), []).append((person, year, gender, department))
        released |= {p[0]: group for group, members in groups.items() if len(members) >= k for p in members}
        left = [p for members in groups.values() if len(members) < k for p in members]
    held = Counter(results.get(p) for p in released)
    return Counter((*group, results.get(p) if held[results.get(p)] >= k else None) for p, group in released.items())


def test_release_equals_repeated_grouping(spark):
    # Patients made up for the test: a common year, a common decade, a common gender, and rare ones.
    births = ["1980-01-02"] * 3 + ["1991-05-05", "1992/05/05", "05.05.1993"] + ["1950-01-01", "1961-01-01", "soon", None]
    rows = [(i, "L", "F", b, g, room) for i, (b, g, room) in enumerate(
        [(b, g, room) for room in (1, 2) for g in ("Female", " female ") for b in births] + [("1980-01-02", None, 1), ("1970-01-01", "x", 2)])]
    patients = from_rows(spark, rows, schemas.PATIENTS)
    rooms = from_rows(spark, [(1, 10, 7), (2, 20, 8)], schemas.ROOMS)
    texts = {i: ["Flu", "flu ", "Cold", None][i % 4] if i != 5 else "Rare" for i in range(len(rows)) if i % 7}
    diagnoses = from_rows(spark, [(i, "2024", t) for i, t in texts.items()], schemas.DIAGNOSES)
    years = dict(patients.select("patient_id", visit_day(patients["date_of_birth"]).alias("day")).collect())
    people = [(r[0], years[r[0]] and years[r[0]].year, r[4] and r[4].strip(" ").lower(), {1: 7, 2: 8}[r[5]]) for r in rows]
    cleaned = {i: t and t.strip(" ").lower() for i, t in texts.items()}
    for k in (1, 3, 5, 7, 100):
        found = Counter(map(tuple, wards.research_release(patients, rooms, diagnoses, k).collect()))
        assert found == expected_release(people, cleaned, k)


def shares(values):
    counted = Counter(values)
    return {v: n / counted.total() for v, n in counted.items()}


def assert_close(found, expected):
    for value in {*found, *expected}:
        assert abs(found.get(value, 0) - expected.get(value, 0)) <= 0.05, value


def occupancy(tables):
    held = Counter(r["room_id"] for r in {(r["patient_id"], r["room_id"]): r for r in tables["patients"]}.values())
    return shares(held[room] for room in {r["room_id"] for r in tables["rooms"]})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_made_up_tables_resemble_their_source(spark, folder):
    root, store, checked = data_dir(folder), jobs.new_store(spark, "made-up"), jobs.new_store(spark, "checked")
    frame = jobs.generate_test_tables(spark, root, 3, store)
    source = {n: rows_of(load(spark, root, n)) for n in schemas.BASE_TABLES}
    made = {n: rows_of(store.table(n)) for n in schemas.BASE_TABLES}
    assert frame.count() == sum(map(len, made.values()))
    for name in loading.CHECKED_ORDER:
        key = schemas.PRIMARY_KEYS[name]
        assert len(made[name]) == len({r[key] for r in source[name]} - {None})
        checked.create_table(name, schemas.BASE_TABLES[name])
        assert loading.checked_append(spark, checked, name, store.table(name))[4]
    for name, column in [("patients", "gender"), ("visits", "visit_duration"), ("medications", "dosage")]:
        assert_close(shares(r[column] for r in made[name]), shares(r[column] for r in source[name]))
    assert_close(*(shares(r["supervisor_id"] is None for r in t["nurses"]) for t in (made, source)))
    assert_close(occupancy(made), occupancy(source))
    person = ("last_name", "first_name", "date_of_birth")
    real = {tuple(r[c] for c in person) for r in source["patients"]}
    assert not [r for r in made["patients"] if tuple(r[c] for c in person) in real and None not in [r[c] for c in person]]
    above = {r["nurse_id"]: r["supervisor_id"] for r in made["nurses"]}
    for nurse in above:
        steps = 0
        while nurse is not None:
            nurse, steps = above[nurse], steps + 1
            assert steps <= len(above)


def test_same_seed_same_tables_whatever_the_partitions(spark):
    source = load_tables(spark, data_dir("sf0.001"), loading.CHECKED_ORDER)

    def people(seed, tables):
        return Counter(map(tuple, synthesis.synthetic_tables(tables, seed)["patients"].collect()))

    first = people(1, source)
    assert first == people(1, {n: t.repartition(5).orderBy(t.columns[-1]) for n, t in source.items()})
    assert first != people(2, source)


def test_made_up_tables_without_a_source(spark):
    empty = {n: from_rows(spark, [], s) for n, s in schemas.BASE_TABLES.items()}
    assert all(t.isEmpty() for t in synthesis.synthetic_tables(empty).values())
