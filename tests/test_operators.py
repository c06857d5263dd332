"""Hierarchy, counts, integrity and statistics on small hand-built tables."""

from __future__ import annotations

import pytest

from careflow import schemas
from careflow.functions.text import fold_case_and_accents_value
from careflow.operators import counts, hierarchy, integrity, stats
from careflow.sources.tables import from_rows


def nurses(spark, rows):
    return from_rows(spark, [(i, f"L{i}", f"F{i}", 1, s) for i, s in rows], schemas.NURSES)


FOREST = [
    (1, None), (2, None),              # two roots
    (3, 1), (4, 1), (5, 3), (6, 5),    # a chain under root 1
    (7, 2),
    (8, 99), (9, 8),                   # below a supervisor who is no nurse
    (10, 10), (11, 10),                # a nurse supervising itself, and one below
    (12, 13), (13, 12), (14, 13),      # a pair supervising each other, and one below
]


def test_levels_and_unreachable_split_the_table(spark):
    df = nurses(spark, FOREST)
    levels = {r["nurse_id"]: r["level"] for r in hierarchy.hierarchy_levels(df).collect()}
    assert levels == {1: 1, 2: 1, 3: 2, 4: 2, 7: 2, 5: 3, 6: 4}
    broken = {r["nurse_id"]: r["reason"] for r in hierarchy.hierarchy_unreachable(df).collect()}
    assert broken == {8: "missing_supervisor", 9: "missing_supervisor", 10: "cycle", 11: "cycle",
                      12: "cycle", 13: "cycle", 14: "cycle"}
    assert set(levels).isdisjoint(broken) and set(levels) | set(broken) == {i for i, _ in FOREST}


def test_depth_limit_raises_instead_of_cutting(spark):
    chain = [(1, None)] + [(i, i - 1) for i in range(2, 8)]
    df = nurses(spark, chain)
    assert hierarchy.hierarchy_levels(df, max_depth=7).count() == 7
    with pytest.raises(hierarchy.DepthExceeded):
        hierarchy.hierarchy_levels(df, max_depth=6)


def test_no_root_gives_no_levels(spark):
    assert hierarchy.hierarchy_levels(nurses(spark, [(1, 2), (2, 1)])).count() == 0


def visits(spark, durations):
    return from_rows(spark, [(i, "2024-01-01", d) for i, d in enumerate(durations)], schemas.VISITS)


def test_counts_edges(spark):
    v = visits(spark, [30, 45, 45, 60, None, 0, -5, 1440])
    assert counts.count_visits(v, 45).first()["visit_count"] == 4
    assert counts.count_visits(v, None).first()["visit_count"] == 0
    assert counts.count_visits(v, 1441).first()["visit_count"] == 0
    assert counts.count_visits(visits(spark, []), 1).first()["visit_count"] == 0
    many = {r["duration"]: r["visit_count"] for r in
            counts.count_visits_many(v, counts.thresholds_frame(spark, [45, 45, 46, None, 2000, -10])).collect()}
    assert many == {45: 4, 46: 2, None: 0, 2000: 0, -10: 7}


def test_estimate_stays_within_one_percent(spark):
    durations = [15 * (i % 17) for i in range(5000)] + [None] * 50
    v = visits(spark, durations)
    thresholds = counts.thresholds_frame(spark, [0, 15, 30, 31, 100, 240, 241, None])
    exact = {r["duration"]: r["visit_count"] for r in counts.count_visits_many(v, thresholds).collect()}
    approx = {r["duration"]: r["visit_count"] for r in counts.count_visits_many_estimate(v, thresholds).collect()}
    assert approx.keys() == exact.keys() and approx[None] == 0
    for t, n in exact.items():
        assert abs(approx[t] - n) <= 0.01 * 5000
    ordered = [approx[t] for t in sorted(k for k in approx if k is not None)]
    assert ordered == sorted(ordered, reverse=True)


def test_sql_function_with_literal_and_column(spark):
    v = visits(spark, [30, 45, 45, None])
    v.createOrReplaceTempView("visits_fn_test")
    fn = counts.register_count_visits(spark, "visits_fn_test", name="count_visits_fn_test")
    assert spark.sql(f"SELECT {fn}(45) AS n").first()["n"] == 2
    assert spark.sql(f"SELECT {fn}(NULL) AS n").first()["n"] == 0
    per_row = spark.sql(f"SELECT visit_duration, {fn}(visit_duration) AS n FROM visits_fn_test").collect()
    assert sorted((r["visit_duration"] or 0, r["n"]) for r in per_row) == [(0, 0), (30, 3), (45, 2), (45, 2)]


def test_prefix_collisions_ignore_case_and_accents(spark):
    meds = from_rows(spark, [
        (1, "Čopin", 1), (2, "copa", 1), (3, "Cora", 1), (4, " Apo", 1), (5, " apa", 1),
        (6, None, 1), (7, "Émil", 1), (8, "Zed", 1),
    ], schemas.MEDICATIONS)
    got = {r["prefix"]: r["row_count"] for r in integrity.prefix_collisions(meds, "medication_name", 1).collect()}
    assert got == {"c": 3, " ": 2}
    two = {r["prefix"]: r["row_count"] for r in integrity.prefix_collisions(meds, "medication_name", 2).collect()}
    assert two == {"co": 3, " a": 2}
    assert fold_case_and_accents_value("ŠÍ") == "si"


def test_key_and_reference_checks(spark):
    rooms = from_rows(spark, [(1, 101, 1), (2, 102, None), (3, 103, 7), (3, 104, 1), (None, 105, 1)], schemas.ROOMS)
    deps = from_rows(spark, [(1, "Surgery")], schemas.DEPARTMENTS)
    keys = {(r["key_value"], r["row_count"]) for r in
            integrity.key_violations({"rooms": rooms}, {"rooms": "room_id"}).collect()}
    assert keys == {(3, 2), (None, 1)}
    orphans = integrity.foreign_key_orphans(
        {"rooms": rooms, "departments": deps}, [("rooms", "department_id", "departments", "department_id")]
    ).collect()
    assert [(r["child_key"], r["missing_value"]) for r in orphans] == [(3, 7)]
    nulls = {(r["table_name"], r["column_name"]): r["null_count"] for r in
             integrity.null_counts({"rooms": rooms}, [("rooms", "room_id"), ("rooms", "department_id")]).collect()}
    assert nulls == {("rooms", "room_id"): 1, ("rooms", "department_id"): 1}


def test_row_counts_and_mean(spark):
    a = from_rows(spark, [(1, "x")] * 3, schemas.DEPARTMENTS)
    b = from_rows(spark, [], schemas.DEPARTMENTS)
    c = from_rows(spark, [(1, "x")] * 2, schemas.DEPARTMENTS)
    rows = stats.table_row_counts(spark, {"a": a, "b": b, "c": c})
    assert {r["table_name"]: r["table_rows"] for r in rows.collect()} == {"a": 3, "b": 0, "c": 2}
    assert stats.avg_table_rows(rows).first()["avg_row_count"] == pytest.approx(1.6667)
    assert stats.avg_table_rows(stats.table_row_counts(spark, {})).first()["avg_row_count"] is None


def test_footer_counts_equal_exact_counts(spark):
    from careflow.sources.tables import table_path

    from .conftest import data_dir

    root = data_dir("odd")
    names = ["patients", "visits", "departments"]
    footer = {r["table_name"]: r["table_rows"] for r in
              stats.footer_row_counts(spark, {n: table_path(root, n) for n in names}).collect()}
    exact = {n: spark.read.parquet(table_path(root, n)).count() for n in names}
    assert footer == exact
    assert "parquet" in spark.conf.get("spark.sql.sources.useV1SourceList")
