"""Stock updates and withdrawals replayed together, against a plain loop."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from careflow import schemas
from careflow.operators import replay
from careflow.plans import jobs
from careflow.session import checkpoint_root
from careflow.sources.tables import from_rows

from .conftest import bag, data_dir, duck

T0 = dt.datetime(2024, 1, 1)


def loop(medications, updates, requests):
    """All events in order, as ``(medication, kind, seq, ts, at, value, granted, before, after)``."""
    known = {m[0] for m in medications}
    events = [(m[0], dt.datetime.min, 0, 0, None, m[2]) for m in medications]
    for kind, feed in ((1, updates), (2, requests)):
        latest, seen = {}, set()
        for seq, ts, item, value in sorted(feed, key=lambda r: r[0]):
            if item in known and seq not in seen:
                seen.add(seq)
                latest[item] = max(latest.get(item, ts), ts)
                events.append((item, latest[item], kind, seq, ts, value))
    out, stock = [], {}
    for item, at, kind, seq, ts, value in sorted(events, key=lambda e: e[:4]):
        before, granted = stock.get(item), None
        if kind < 2:
            stock[item] = value
        else:
            granted = before is not None and not (value is not None and before < value)
            if granted:
                stock[item] = None if value is None else before - value
        out.append((item, kind, seq if kind else None, ts, at if kind else None, value, granted, before, stock[item]))
    return out


def loop_totals(medications, events):
    out = {m[0]: [m[0], m[1], None, 0, 0, 0] for m in medications}
    for item, kind, *_, granted, _, after in events:
        row = out[item]
        row[2] = after
        if kind:
            row[3 if kind == 1 else 4 if granted else 5] += 1
    return bag(out.values())


def loop_stockouts(events):
    periods, open_ = defaultdict(list), {}
    for item, kind, _, _, at, value, granted, before, after in events:
        out = after is None or after <= 0
        if item in open_ and kind == 2 and not granted:
            open_[item][2] += 1
            open_[item][3] += max(value or 0, 0)
        if out and item not in open_:
            open_[item] = [at, None, 0, 0]
            periods[item].append(open_[item])
        elif not out and item in open_:
            open_.pop(item)[1] = at
    return bag((item, n + 1, *p) for item, found in periods.items() for n, p in enumerate(found))


def random_feeds(seed, n, hot=0.4):
    rng = random.Random(seed)
    medications = [(i, f"m{i}", rng.choice([None, 0, 3, 40, 500])) for i in range(1, 8)]

    def feed(size, values):
        rows = []
        for seq in range(size):
            item = 1 if rng.random() < hot else rng.choice([1, 2, 3, 4, 5, 6, 99, None])
            late = rng.random() < 0.1
            rows.append((seq, T0 + dt.timedelta(minutes=seq // 3 * 2 - 900 * late), item, rng.choice(values)))
        return rows + rng.sample(rows, size // 20)

    return medications, feed(n // 10, [None, 0, 5, 30, 60]), feed(n, [None] + [1, 2, 3, 5, 8, 0, -9] * 6)


def frames(spark, medications, updates, requests):
    return [from_rows(spark, rows, schema) for rows, schema in (
        (medications, schemas.MEDICATIONS), (updates, schemas.DOSAGE_UPDATES), (requests, schemas.DOSAGE_REQUESTS))]


@pytest.mark.parametrize("partitions, probe_states", [(1, 256), (7, 0), (61, 4)])
def test_replay_equals_a_loop(spark, partitions, probe_states):
    tables = random_feeds(partitions, 900)
    events = replay.stock_events(*frames(spark, *tables), partitions, probe_states).cache()
    expected = loop(*tables)
    changed = [[*e[:7], e[7] if e[1] else None, e[8]] for e in expected]
    assert bag(tuple(r)[:9] for r in events.collect()) == bag(changed)
    medications = from_rows(spark, tables[0], schemas.MEDICATIONS)
    assert bag(replay.replayed_stock(medications, events).collect()) == loop_totals(tables[0], expected)
    assert bag(replay.stockouts(events).collect()) == loop_stockouts(expected)


def test_ordered_events_are_kept_in_few_large_pieces(spark):
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(limit, None)
    checkpoint_root(spark)
    kept = replay._ordered(spark.range(30_000, numPartitions=7).selectExpr("29999 - id AS id"), ["id"], 3)
    assert kept.count() <= 6 and spark.conf.get(limit, None) == before
    parts = kept.mapInArrow(replay._over_packed(lambda batches: batches), "id long, part int").collect()
    assert [r["id"] for r in sorted(parts, key=lambda r: r["part"])] == list(range(30_000))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stock_jobs_over_whole_tables(spark, folder):
    root = data_dir(folder)
    con = duck(root)
    tables = [con.execute(f"SELECT * FROM {name}").fetchall() for name in ("medications", "dosage_updates", "dosage_requests")]
    events = loop(*tables)
    assert bag(jobs.medication_stock_replay(spark, root).collect()) == loop_totals(tables[0], events)
    assert bag(jobs.medication_stockouts(spark, root).collect()) == loop_stockouts(events)
    by_item = defaultdict(list)
    for item, _, _, _, at, *_, after in events:
        by_item[item].append((at or dt.datetime.min, after))
    links = con.execute("SELECT DISTINCT patient_id, medication_id FROM patient_medications WHERE patient_id IS NOT NULL").fetchall()
    days = defaultdict(set)
    for r in jobs.patient_return_visits(spark, root).select("patient_id", "visit_day").collect():
        days[r[0]].add(r[1])
    expected = set()
    for patient, item in links:
        for day in days[patient] if item in by_item else ():
            midnight = dt.datetime.combine(day, dt.time())
            expected.add((patient, day, item, [after for at, after in by_item[item] if at < midnight][-1]))
    found = jobs.medication_stock_at_visits(spark, root).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_replay_adds_its_changes_to_the_log(spark):
    log = jobs.new_store(spark, "log")
    root = data_dir("sf0.001")
    jobs.medication_stock_replay(spark, root, log)
    con = duck(root)
    tables = [con.execute(f"SELECT * FROM {name}").fetchall() for name in ("medications", "dosage_updates", "dosage_requests")]
    names = {m[0]: m[1] for m in tables[0]}
    expected = bag(
        ("update" if kind == 1 else "withdrawal", seq, item, names[item], before, after, ts)
        for item, kind, seq, ts, _, _, _, before, after in loop(*tables)
        if kind and before is not None and after is not None and before != after)
    assert bag(log.table("medication_changes").collect()) == expected
