"""Audit rows, the update feed and merges, against small hand-built rows and a loop."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from careflow import schemas
from careflow.operators import changes
from careflow.sources.tables import from_rows

from .conftest import bag

T0 = dt.datetime(2024, 1, 1)


def loop_feed(medications, updates):
    stock = {m[0]: (m[1], m[2]) for m in medications}
    seen = set()
    out = []
    for seq, ts, mid, dosage in sorted(updates, key=lambda u: u[0]):
        if seq in seen or mid is None or mid not in stock:
            seen.add(seq)
            continue
        seen.add(seq)
        name, previous = stock[mid]
        if previous is not None and dosage is not None and previous != dosage:
            out.append((seq, mid, name, previous, dosage, ts))
        stock[mid] = (name, dosage)
    return out


def test_audit_changes_rules(spark):
    before = from_rows(spark, [(1, "A", 5), (2, "B", 5), (3, "C", None), (4, "D", 4), (5, "E", 7)], schemas.MEDICATIONS)
    after = from_rows(spark, [(1, "A", 3), (2, "B2", 5), (3, "C", 2), (4, "D", None), (5, "E2", 8)], schemas.MEDICATIONS)
    when = dt.datetime(2024, 5, 1, 12, 0)
    rows = changes.audit_changes(before, after, when).collect()
    assert sorted((r["medication_id"], r["name"], r["dosage_before"], r["dosage_after"]) for r in rows) == [
        (1, "A", 5, 3), (5, "E", 7, 8)]
    assert {r["change_time"] for r in rows} == {when}


def test_feed_keeps_intermediate_changes(spark):
    meds = [(1, "A", 5), (2, "B", None), (3, "C", 1)]
    ups = [(1, T0, 1, 3), (2, T0, 1, 5), (3, T0, 2, 4), (4, T0, 2, 6), (5, T0, 3, None), (6, T0, 3, 2),
           (6, T0, 3, 2), (7, T0, 9, 1), (8, T0, None, 1), (9, T0, 3, 2)]
    m = from_rows(spark, meds, schemas.MEDICATIONS)
    u = from_rows(spark, ups, schemas.DOSAGE_UPDATES)
    rows = changes.audit_feed(m, u).collect()
    assert sorted((r["seq"], r["dosage_before"], r["dosage_after"]) for r in rows) == [
        (1, 5, 3), (2, 3, 5), (4, 4, 6)]


@pytest.mark.parametrize("partitions", [1, 6, 50])
def test_feed_matches_loop(spark, partitions):
    rng = random.Random(partitions)
    meds = [(i, f"M{i}", rng.choice([None, 0, 5, 10])) for i in range(1, 9)]
    ups = []
    for seq in range(1, 2001):
        mid = 1 if rng.random() < 0.4 else rng.choice([None, 99] + list(range(2, 9)))
        ups.append((seq, T0 + dt.timedelta(minutes=seq), mid, None if rng.random() < 0.05 else rng.randint(0, 4)))
        if rng.random() < 0.03:
            ups.append(ups[-1])
    rng.shuffle(ups)
    m = from_rows(spark, meds, schemas.MEDICATIONS)
    u = from_rows(spark, ups, schemas.DOSAGE_UPDATES)
    got = changes.audit_feed(m, u, partitions=partitions).collect()
    assert bag(got) == bag(loop_feed(meds, ups))


def test_apply_updates_takes_the_last_value(spark):
    meds = from_rows(spark, [(1, "A", 5), (2, "B", 5), (3, "C", 7)], schemas.MEDICATIONS)
    ups = from_rows(spark, [(1, T0, 1, 3), (2, T0, 1, None), (3, T0, 2, 8), (3, T0, 2, 8), (4, T0, 9, 1),
                            (5, T0, None, 2)], schemas.DOSAGE_UPDATES)
    got = {r["medication_id"]: r["dosage"] for r in changes.apply_updates(meds, ups).collect()}
    assert got == {1: None, 2: 8, 3: 7}


def test_update_where(spark):
    meds = from_rows(spark, [(1, "A", 5), (2, "B", 5)], schemas.MEDICATIONS)
    out = changes.update_where(meds, F.col("medication_id") == 2, {"dosage": F.col("dosage") - 1})
    assert sorted((r["medication_id"], r["dosage"]) for r in out.collect()) == [(1, 5), (2, 4)]
