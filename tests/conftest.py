"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import sys
import tempfile
from collections import Counter

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

CLINICAL_TABLES = [
    "departments", "rooms", "patients", "nurses", "diagnoses", "medications", "visits",
    "patient_visits", "patient_medications", "dosage_updates", "dosage_requests",
]


def data_dir(name: str) -> str:
    """A folder of test tables below ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[*]")
        .appName("careflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="careflow-test-checkpoint-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(root: str):
    """A DuckDB connection with the clinical tables of ``root`` as views."""
    import duckdb

    con = duckdb.connect()
    for t in CLINICAL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    return round(v, 6) if isinstance(v, float) else v


def bag(rows) -> Counter:
    """Rows as a multiset of tuples, floats rounded."""
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_bag(df, sql: str, con) -> None:
    """The DataFrame and the SQL return the same columns and the same bag of rows."""
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    expected = bag(res.fetchall())
    got = bag(df.collect())
    assert df.columns == cols
    missing, extra = expected - got, got - expected
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
