"""Key, reference and prefix checks that the storage layer does not enforce.

Parquet tables accept NULL keys, repeated keys and dangling references, so
each declared constraint becomes a job that returns its violations. Every
check aggregates before it joins: references are reduced to distinct values
with a map-side combine, the (small) set of missing values is found with an
anti join, and only then are the offending rows fetched. A single value held
by a third of all rows therefore never lands in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.functions.text import fold_case_and_accents, prefix
from careflow.session import ship_package


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_counts(tables: Mapping[str, DataFrame], required: Sequence[tuple[str, str]]) -> DataFrame:
    """``(table_name, column_name, null_count)`` for each required column.

    One scan per table counts the NULLs of all its required columns at once;
    zero counts are kept.
    """
    frames = []
    by_table: dict[str, list[str]] = {}
    for table, column in required:
        by_table.setdefault(table, []).append(column)
    for table, columns in by_table.items():
        counts = tables[table].agg(*[
            F.count_if(F.col(c).isNull()).alias(c) for c in columns
        ])
        pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
        frames.append(
            counts.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, null_count)")
            .select(F.lit(table).alias("table_name"), "column_name", F.col("null_count").cast("long"))
        )
    return _union_all(frames)


REQUIRED_COLUMN_NULLS_SQL = """
SELECT 'departments' AS table_name, 'department_id' AS column_name, COUNT(*) FILTER (WHERE department_id IS NULL) AS null_count FROM departments
UNION ALL SELECT 'rooms', 'room_id', COUNT(*) FILTER (WHERE room_id IS NULL) FROM rooms
UNION ALL SELECT 'rooms', 'department_id', COUNT(*) FILTER (WHERE department_id IS NULL) FROM rooms
UNION ALL SELECT 'patients', 'patient_id', COUNT(*) FILTER (WHERE patient_id IS NULL) FROM patients
UNION ALL SELECT 'patients', 'room_id', COUNT(*) FILTER (WHERE room_id IS NULL) FROM patients
UNION ALL SELECT 'nurses', 'nurse_id', COUNT(*) FILTER (WHERE nurse_id IS NULL) FROM nurses
UNION ALL SELECT 'nurses', 'department_id', COUNT(*) FILTER (WHERE department_id IS NULL) FROM nurses
UNION ALL SELECT 'diagnoses', 'diagnosis_id', COUNT(*) FILTER (WHERE diagnosis_id IS NULL) FROM diagnoses
UNION ALL SELECT 'medications', 'medication_id', COUNT(*) FILTER (WHERE medication_id IS NULL) FROM medications
UNION ALL SELECT 'visits', 'visit_id', COUNT(*) FILTER (WHERE visit_id IS NULL) FROM visits
"""


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """``(key_value, row_count)`` per key value, NULL included, with a map-side combine."""
    return df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))


def key_violations(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """``(table_name, key_value, row_count)`` for keys that are NULL or repeated."""
    frames = [
        key_counts(tables[t], k)
        .where(F.col("key_value").isNull() | (F.col("row_count") > 1))
        .select(F.lit(t).alias("table_name"), F.col("key_value").cast("long"), "row_count")
        for t, k in keys.items()
    ]
    return _union_all(frames)


PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, COUNT(*) AS row_count "
    f"FROM {t} GROUP BY {k} HAVING {k} IS NULL OR COUNT(*) > 1"
    for t, k in [
        ("departments", "department_id"), ("rooms", "room_id"), ("patients", "patient_id"),
        ("nurses", "nurse_id"), ("diagnoses", "diagnosis_id"), ("medications", "medication_id"),
        ("visits", "visit_id"),
    ]
)


def missing_references(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """``(missing_value, row_count)``: non-NULL references to no parent key.

    References are counted per distinct value before the anti join, so the
    join sees one row per value whatever the skew of the child table.
    """
    refs = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("missing_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    parents = parent.select(F.col(parent_column).alias("_key")).where(F.col("_key").isNotNull())
    return refs.join(parents, F.col("missing_value") == F.col("_key"), "left_anti")


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str, child_key: str) -> DataFrame:
    """``(child_key, missing_value)``: one row per child row whose reference is dangling.

    The dangling values are found on distinct references first; the child
    rows holding them are then picked with a semi join, whose small side
    adaptive execution broadcasts once its measured size is known.
    """
    missing = missing_references(child, column, parent, parent_column).select(F.col("missing_value").alias("_m"))
    return child.join(missing, F.col(column) == F.col("_m"), "left_semi").select(
        F.col(child_key).cast("long").alias("child_key"), F.col(column).cast("long").alias("missing_value")
    )


def foreign_key_orphans(
    tables: Mapping[str, DataFrame], references: Sequence[tuple[str, str, str, str]]
) -> DataFrame:
    """``(child_table, column_name, child_key, missing_value)`` for every dangling reference."""
    frames = []
    for child, column, parent, parent_column in references:
        key = tables[child].columns[0]
        frames.append(
            orphans(tables[child], column, tables[parent], parent_column, key).select(
                F.lit(child).alias("child_table"), F.lit(column).alias("column_name"), "child_key", "missing_value"
            )
        )
    return _union_all(frames)


FOREIGN_KEY_ORPHANS_SQL = """
SELECT 'patients' AS child_table, 'room_id' AS column_name, CAST(patient_id AS BIGINT) AS child_key, room_id AS missing_value
FROM patients WHERE room_id IS NOT NULL AND room_id NOT IN (SELECT room_id FROM rooms WHERE room_id IS NOT NULL)
UNION ALL
SELECT 'rooms', 'department_id', room_id, department_id
FROM rooms WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments WHERE department_id IS NOT NULL)
UNION ALL
SELECT 'nurses', 'department_id', nurse_id, department_id
FROM nurses WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments WHERE department_id IS NOT NULL)
"""


def link_orphans(tables: Mapping[str, DataFrame], references: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """``(link_table, column_name, missing_value, row_count)`` per dangling link value."""
    frames = [
        missing_references(tables[link], column, tables[target], target_column).select(
            F.lit(link).alias("link_table"), F.lit(column).alias("column_name"),
            F.col("missing_value").cast("long"), "row_count",
        )
        for link, column, target, target_column in references
    ]
    return _union_all(frames)


LINK_ORPHANS_SQL = """
SELECT 'patient_visits' AS link_table, 'patient_id' AS column_name, patient_id AS missing_value, COUNT(*) AS row_count
FROM patient_visits WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients) GROUP BY patient_id
UNION ALL
SELECT 'patient_visits', 'visit_id', visit_id, COUNT(*)
FROM patient_visits WHERE visit_id IS NOT NULL AND visit_id NOT IN (SELECT visit_id FROM visits) GROUP BY visit_id
UNION ALL
SELECT 'patient_medications', 'patient_id', patient_id, COUNT(*)
FROM patient_medications WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients) GROUP BY patient_id
UNION ALL
SELECT 'patient_medications', 'medication_id', medication_id, COUNT(*)
FROM patient_medications WHERE medication_id IS NOT NULL AND medication_id NOT IN (SELECT medication_id FROM medications) GROUP BY medication_id
"""


def prefix_collisions(df: DataFrame, column: str, n: int = 1) -> DataFrame:
    """``(prefix, row_count)`` for prefix classes held by two or more rows.

    A value's prefix is its first ``n`` characters as stored; classes ignore
    case and accents, and ``prefix`` is their lower-case, accent-free form.
    Exact prefixes are counted first with a map-side combine; only those
    distinct prefixes go through the Python accent folding, and their counts
    are then added up per folded form. NULL values never collide.
    """
    ship_package(df.sparkSession)
    exact = (
        df.where(F.col(column).isNotNull())
        .groupBy(prefix(column, n).alias("_exact"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    folded = exact.select(fold_case_and_accents(F.col("_exact")).alias("prefix"), "_n")
    return (
        folded.groupBy("prefix").agg(F.sum("_n").cast("long").alias("row_count"))
        .where(F.col("row_count") >= 2)
    )


def prefix_collisions_sql(n: int = 1) -> str:
    """SQL twin of :func:`prefix_collisions` on ``medications.medication_name`` (DuckDB)."""
    return f"""
SELECT strip_accents(lower(substr(medication_name, 1, {int(n)}))) AS prefix, COUNT(*) AS row_count
FROM medications WHERE medication_name IS NOT NULL
GROUP BY 1 HAVING COUNT(*) >= 2
"""


MEDICATION_NAME_PREFIX_COLLISIONS_SQL = prefix_collisions_sql(1)


def batch_violations(
    spark: SparkSession,
    batch: DataFrame,
    required: Sequence[str],
    key: str,
    stored_keys: DataFrame | None,
    references: Sequence[tuple[str, DataFrame]],
    foreign_key_checks: bool = True,
) -> dict[str, int]:
    """Violation counts of one batch against itself and the stored tables.

    ``null_violations``: rows with a NULL in any required column.
    ``key_violations``: rows whose non-NULL key repeats within the batch
    (every copy counts) or is already stored. ``fk_violations``: rows whose
    non-NULL reference is no stored parent key; each entry of ``references``
    is ``(column, parent_keys)``. All three are aggregates over per-value
    counts, run together as one job with one small row per count.
    """
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    parts = [batch.where(any_null).agg(F.count(F.lit(1)).alias("n")).select(F.lit("null_violations").alias("kind"), "n")]
    per_key = (
        batch.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    )
    if stored_keys is not None:
        stored = stored_keys.select(F.col(stored_keys.columns[0]).alias("_s")).distinct()
        per_key = per_key.join(stored, F.col("_k") == F.col("_s"), "left").withColumn(
            "_stored", F.col("_s").isNotNull()
        )
    else:
        per_key = per_key.withColumn("_stored", F.lit(False))
    parts.append(
        per_key.where((F.col("_n") > 1) | F.col("_stored")).agg(F.sum("_n").alias("n"))
        .select(F.lit("key_violations").alias("kind"), "n")
    )
    if foreign_key_checks:
        for column, parent_keys in references:
            dangling = missing_references(batch, column, parent_keys, parent_keys.columns[0])
            parts.append(dangling.agg(F.sum("row_count").alias("n")).select(F.lit("fk_violations").alias("kind"), "n"))
    # One job answers all counts: the aggregates run as stages of a single union.
    found = {"null_violations": 0, "key_violations": 0, "fk_violations": 0}
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    for row in combined.collect():
        found[row["kind"]] += int(row["n"] or 0)
    return found

