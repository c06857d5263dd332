"""Undeclared references and common supervisors against plain Python."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from careflow import schemas
from careflow.operators.ancestors import common_supervisors
from careflow.plans import jobs

from .conftest import bag, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_discovered_references(spark, folder):
    con = duck(data_dir(folder))
    columns = {
        (name, f.name): Counter(r[0] for r in con.execute(f"SELECT {f.name} FROM {name}").fetchall())
        for name, schema in schemas.NAMESPACE_TABLES.items() for f in schema.fields if f.dataType.simpleString() == "bigint"}
    expected = []
    for parent, held in columns.items():
        distinct = len(set(held) - {None})
        for child, rows in columns.items():
            filled = rows.total() - rows[None]
            matched = sum(n for v, n in rows.items() if v is not None and v in held)
            if child != parent and distinct and distinct >= 0.9 * held.total() and filled and matched >= 0.9 * filled:
                used = sum(v in rows for v in held if v is not None)
                expected.append((*child, *parent, matched / filled, used / distinct))
    found = jobs.reference_discovery(spark, data_dir(folder)).collect()
    assert bag(found) == bag(expected)
    declared = {(c, col, p, key) for c, col, p, key in schemas.FOREIGN_KEYS + schemas.LINK_REFERENCES}
    assert declared <= {tuple(r)[:4] for r in found}


def chain(above, start):
    seen = []
    while start in above and start not in seen:
        seen.append(start)
        start = above[start]
    return seen


def test_common_supervisors_match_a_walk_upwards(spark):
    rng = random.Random(4)
    above = {i: rng.choice([None, 999, *range(max(1, i - 4), i)]) if i > 1 else None for i in range(1, 80)}
    above |= {i: i - 1 for i in range(101, 160)} | {100: None}
    above |= {201: 202, 202: 203, 203: 204, 204: 205, 205: 201, 206: 203, 207: 206, 208: 205, 209: 206, 210: 210, 211: 210, 212: 211}
    ids = sorted(above)
    pairs = [(a, b) for a in ids for b in rng.sample(ids, 6)] + [(a, b) for a in range(201, 213) for b in range(201, 213)]
    pairs = sorted(set(pairs))
    expected = []
    for a, b in pairs:
        up, other = chain(above, a), chain(above, b)
        common = next((x for x in up if x in other), None)
        expected.append((a, b, common, *((None, None) if common is None else (up.index(common), other.index(common)))))
    nodes = spark.createDataFrame(list(above.items()), "nurse_id long, supervisor_id long")
    found = common_supervisors(nodes, spark.createDataFrame(pairs, "one long, other long")).collect()
    assert bag(found) == bag(expected)
    assert common_supervisors(nodes.where("false"), spark.createDataFrame([(1, 2)], "one long, other long")).first()["common"] is None
