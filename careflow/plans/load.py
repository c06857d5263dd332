"""Loading the base tables: as is, checked all-or-nothing, and the derived snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from careflow import schemas
from careflow.operators.integrity import batch_violations
from careflow.plans import reports
from careflow.sources.store import TableStore
from careflow.sources.tables import load

# Order in which checked batches arrive: parents before children.
CHECKED_ORDER = ["departments", "rooms", "nurses", "patients", "diagnoses", "medications", "visits"]

# Declared references of each base table: (column, parent table).
PARENTS: dict[str, list[tuple[str, str]]] = {}
for _child, _column, _parent, _ in schemas.FOREIGN_KEYS:
    PARENTS.setdefault(_child, []).append((_column, _parent))

REQUIRED: dict[str, list[str]] = {}
for _table, _column in schemas.REQUIRED_COLUMNS:
    REQUIRED.setdefault(_table, []).append(_column)

LOAD_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rows_loaded", T.LongType(), False),
    T.StructField("table_rows", T.LongType(), False),
])

CHECKED_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("null_violations", T.LongType(), False),
    T.StructField("key_violations", T.LongType(), False),
    T.StructField("fk_violations", T.LongType(), False),
    T.StructField("accepted", T.BooleanType(), False),
    T.StructField("table_rows", T.LongType(), False),
])


def load_base_tables(spark: SparkSession, root: str, store: TableStore) -> DataFrame:
    """Append every raw row of the seven base tables to empty typed tables.

    No key or reference is checked, as in the source system. Returns
    ``(table_name, rows_loaded, table_rows)``.
    """
    out = []
    for name, schema in schemas.BASE_TABLES.items():
        store.create_table(name, schema)
        batch = load(spark, root, name)
        store.append(batch, name)
        out.append((name, batch.count(), store.table(name).count()))
    return spark.createDataFrame(out, LOAD_SCHEMA)


def checked_append(
    spark: SparkSession, store: TableStore, name: str, batch: DataFrame, foreign_key_checks: bool = True
) -> tuple:
    """Check one batch of table ``name`` against itself and the store; append it whole or not at all.

    Returns ``(table_name, null_violations, key_violations, fk_violations,
    accepted, table_rows)``.
    """
    key = schemas.PRIMARY_KEYS[name]
    stored_keys = store.table(name).select(key) if store.exists(name) else None
    references = [
        (column, store.table(parent).select(schemas.PRIMARY_KEYS[parent]))
        for column, parent in PARENTS.get(name, [])
    ]
    counts = batch_violations(
        spark, batch, REQUIRED[name], key, stored_keys, references, foreign_key_checks
    )
    accepted = not any(counts.values())
    if accepted:
        store.append(batch, name)
    return (
        name, counts["null_violations"], counts["key_violations"], counts["fk_violations"],
        accepted, store.table(name).count(),
    )


def checked_load(spark: SparkSession, root: str, store: TableStore, foreign_key_checks: bool = True) -> DataFrame:
    """Load the base tables in parent-first order, each batch all or nothing."""
    for name in CHECKED_ORDER:
        store.create_table(name, schemas.BASE_TABLES[name])
    rows = []
    for name in CHECKED_ORDER:
        batch = load(spark, root, name)
        rows.append(checked_append(spark, store, name, batch, foreign_key_checks))
    return spark.createDataFrame(rows, CHECKED_SCHEMA)


SNAPSHOT_ORDER = [
    "patient_diagnosis_links", "patient_medication_links", "patient_visit_links",
    "patient_visit_report", "patient_medication_report", "patient_diagnosis_report", "room_nurse_roster",
]


def build_snapshots(spark: SparkSession, store: TableStore) -> DataFrame:
    """Store the seven derived tables of the legacy script from the stored base tables.

    Each is a copy: later changes to the base tables do not reach it.
    Returns ``(table_name, table_rows)``.
    """
    t = {name: store.table(name) for name in schemas.BASE_TABLES}
    built = {}
    built["patient_diagnosis_links"] = store.materialize(
        reports.patient_diagnosis_links(t["patients"], t["diagnoses"]), "patient_diagnosis_links")
    built["patient_medication_links"] = store.materialize(
        reports.patient_medication_links(t["patients"], t["medications"]), "patient_medication_links")
    built["patient_visit_links"] = store.materialize(
        reports.patient_visit_links(t["patients"], t["visits"]), "patient_visit_links")
    built["patient_visit_report"] = store.materialize(
        reports.patient_visit_report(built["patient_visit_links"], t["patients"], t["visits"]), "patient_visit_report")
    built["patient_medication_report"] = store.materialize(
        reports.patient_medication_report(built["patient_medication_links"], t["patients"], t["medications"]),
        "patient_medication_report")
    built["patient_diagnosis_report"] = store.materialize(
        reports.patient_diagnosis_report(built["patient_diagnosis_links"], t["patients"], t["diagnoses"]),
        "patient_diagnosis_report")
    built["room_nurse_roster"] = store.materialize(
        reports.room_nurse_roster(t["departments"], t["rooms"], t["nurses"]), "room_nurse_roster")
    rows = [(name, built[name].count()) for name in SNAPSHOT_ORDER]
    return spark.createDataFrame(rows, "table_name string, table_rows bigint")


BASE_TABLES_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS rows_loaded, COUNT(*) AS table_rows FROM {name}"
    for name in schemas.BASE_TABLES
)
