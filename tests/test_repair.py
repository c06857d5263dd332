"""Repair of the base tables and team sizes, against plain loops on small and made-up rows."""

from __future__ import annotations

from collections import Counter

import pytest

from careflow import schemas
from careflow.operators import hierarchy
from careflow.plans import load as loading
from careflow.plans import repair
from careflow.plans.jobs import new_store
from careflow.sources.tables import from_rows, load

from .conftest import data_dir


def expected_repair(tables):
    """Kept rows of each table and all others with their reason, row by row."""
    kept, refused = {}, Counter()
    for name in loading.CHECKED_ORDER:
        columns = schemas.BASE_TABLES[name].fieldNames()
        rows = []
        for row in tables[name]:
            if any(row[columns.index(c)] is None for c in loading.REQUIRED[name]):
                refused[(name, row[0], "null_required")] += 1
            elif any(row[columns.index(c)] not in {r[0] for r in kept[p]} for c, p in loading.PARENTS.get(name, [])):
                refused[(name, row[0], "orphan")] += 1
            elif row in rows:
                refused[(name, row[0], "repeat")] += 1
            else:
                rows.append(row)
        held = Counter(r[0] for r in rows)
        refused.update((name, r[0], "key_conflict") for r in rows if held[r[0]] > 1)
        kept[name] = [r for r in rows if held[r[0]] == 1]
    return kept, refused


def test_repair_keeps_what_a_checked_load_accepts(spark):
    root = data_dir("odd")
    store, target = new_store(spark, "repaired"), new_store(spark, "loaded")
    found = Counter(map(tuple, repair.repair_base_tables(spark, root, store).collect()))
    kept, refused = expected_repair({n: [tuple(r) for r in load(spark, root, n).collect()] for n in schemas.BASE_TABLES})
    assert found == refused and {r for _, _, r in found} >= {"repeat", "orphan"}
    for name in loading.CHECKED_ORDER:
        assert Counter(map(tuple, store.table(name).collect())) == Counter(kept[name])
        target.create_table(name, schemas.BASE_TABLES[name])
        assert loading.checked_append(spark, target, name, store.table(name))[4]


def test_copies_of_a_frequent_row_are_all_set_aside(spark, monkeypatch):
    monkeypatch.setattr(repair, "COPIES", 3)
    rows = from_rows(spark, [(1, "Surgery")] * 8 + [(2, None), (2, "x"), (3, None)], schemas.DEPARTMENTS)
    store = new_store(spark, "copies")
    found = Counter((r["department_id"], r["reason"]) for r in repair.repair_table(rows, "departments", store).collect())
    assert found == {(1, "repeat"): 7, (2, "key_conflict"): 2}
    assert sorted(r[0] for r in store.table("departments").collect()) == [1, 3]


@pytest.mark.parametrize("parents", [
    {},
    {i: i - 1 for i in range(2, 301)} | {1: None},
    {1: 2, 2: 3, 3: 4, 4: 1, 5: 5, 6: 5, 7: 6, 8: 1, 9: 8, 10: 99, 11: 10, 12: None, 13: 12},
])
def test_team_sizes_of_chains_and_cycles(spark, parents):
    nodes = spark.createDataFrame(list(parents.items()), "nurse_id long, supervisor_id long")
    teams = {n: set() for n in parents}
    for nurse in parents:
        seen, above = {nurse}, parents[nurse]
        while above in parents and above not in seen:
            teams[above].add(nurse)
            seen.add(above)
            above = parents[above]
    direct = Counter(p for n, p in parents.items() if p != n)
    found = {tuple(r) for r in hierarchy.team_sizes(nodes).collect()}
    assert found == {(n, direct[n], len(teams[n])) for n in parents}
