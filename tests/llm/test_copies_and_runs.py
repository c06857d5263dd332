"""Audits of two archive copies against SQL, and shared runs against brute force."""

from __future__ import annotations

import random

import duckdb
import pytest

from careflow.llm import jobs, replicas, shared_runs

from ..conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_archive_copies_match_sql(spark, folder):
    con = duckdb.connect()
    for name in ("archive_primary", "archive_mirror"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir(folder)}/{name}.parquet')")
    found = {tuple(r) for r in jobs.audit_archive_copies(spark, data_dir(folder)).collect()}
    assert found == set(con.execute(replicas.AUDIT_COPIES_SQL).fetchall()) and found


def test_equal_damage_and_far_ids_are_found(spark):
    # Made-up records, damaged on purpose; the checksum is that of an empty text.
    noted = "E3B0C44298FC1C149AFBF4C8996FB92427AE41E4649B934CA495991B7852B855"
    rows = [(-5, "", noted), (2**60, "x", noted), (7, None, noted), (8, "", None)]
    schema = "record_id long, content string, sha256 string"
    primary = spark.createDataFrame(rows, schema)
    found = {tuple(r) for r in replicas.audit_copies(primary, spark.createDataFrame([*rows[1:], (9, "", noted.lower())], schema)).collect()}
    assert found == {(-5, "intact", "missing", "primary"), (9, "missing", "intact", "mirror"),
                     *((i, "damaged", "damaged", None) for i in (2**60, 7, 8))}
    assert replicas.audit_copies(primary.where("false"), primary.where("false")).count() == 0


def brute_force(text, item, least):
    longest = max((n for i in range(len(item)) for n in range(least, len(item) - i + 1) if item[i: i + n] in text), default=0)
    return longest or (len(item) if item and len(item) < least and item in text else 0)


def test_shared_runs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shared_runs, "BLOCK_CHARS", 200)
    rng = random.Random(4)
    items = ["".join(rng.choices("abé", k=rng.randint(1, 40))) for _ in range(25)] + ["ab" * 20, "a" * 30, "?!", None, "Žlutý kůň"]
    docs = ["".join(rng.choices("abé .,", k=rng.randint(0, 120))) for _ in range(60)] + [
        "a" * 500, "ab " * 90, None, "", "zlatý ŽLUTÝ-KŮŇ!", *[f"x {t} - {t[5:]}" for t in items[:10]]]
    made = [spark.createDataFrame(list(enumerate(t)), f"{key} long, text string") for key, t in (("doc_id", docs), ("item_id", items))]
    for least in (6, 12):
        expected = set()
        for i, doc in enumerate(docs):
            for j, item in enumerate(items):
                if doc is not None and item is not None:
                    n = brute_force(shared_runs.letters(doc), shared_runs.letters(item), least)
                    if n:
                        expected.add((i, j, n, n == len(shared_runs.letters(item))))
        assert {tuple(r) for r in shared_runs.shared_runs(*made, least).collect()} == expected and expected
    assert shared_runs.shared_runs(made[0], made[1].where("false")).count() == 0
    assert shared_runs.shared_runs(made[0].where("false"), made[1]).count() == 0
