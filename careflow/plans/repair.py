"""Make the base tables loadable: keep what satisfies keys and references, set the rest aside with its reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow import schemas
from careflow.plans.load import CHECKED_ORDER, PARENTS, REQUIRED
from careflow.session import work_dir
from careflow.sources.store import TableStore
from careflow.sources.tables import load

# Copies of one row that a task writes out at a time.
COPIES = 100_000


def _further_copies(rows: DataFrame) -> DataFrame:
    """Each row ``copies - 1`` times; the copies of a very frequent row are dealt over many tasks."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.where("copies > 1").withColumn("_from", F.explode(F.sequence(F.lit(2), "copies", F.lit(COPIES))))
        .repartition(tasks)
        .withColumn("_copy", F.explode(F.sequence("_from", F.least(F.col("_from") + (COPIES - 1), "copies"))))
        .drop("_from", "_copy")
    )


def repair_table(rows: DataFrame, name: str, store: TableStore) -> DataFrame:
    """Store the loadable rows of base table ``name`` and, as ``<name>_quarantine``, all others with a ``reason``.

    The first reason that applies counts: ``null_required``, ``orphan`` (the
    parent row was not kept), ``repeat`` (a further copy of an equal row) and
    ``key_conflict`` (differing rows share the key, so all of them go). The
    parents must be in ``store`` already. Returns the quarantine.
    """
    key, columns = schemas.PRIMARY_KEYS[name], rows.columns
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED[name]])
    refused = [rows.where(missing).withColumn("reason", F.lit("null_required"))]
    rows = rows.where(~missing)
    for column, parent in PARENTS.get(name, []):
        parents = store.table(parent).select(F.col(schemas.PRIMARY_KEYS[parent]).alias(column))
        refused.append(rows.join(parents, column, "left_anti").select(*columns).withColumn("reason", F.lit("orphan")))
        rows = rows.join(parents, column, "left_semi").select(*columns)
    folder = work_dir(rows.sparkSession, f"distinct-{name}")
    rows.groupBy(*columns).agg(F.count("*").alias("copies")).write.parquet(folder)
    distinct = rows.sparkSession.read.parquet(folder)
    refused.append(_further_copies(distinct).drop("copies").withColumn("reason", F.lit("repeat")))
    shared = distinct.groupBy(key).count().where(F.col("count") > 1).select(key)
    distinct = distinct.drop("copies")
    refused.append(distinct.join(shared, key, "left_semi").withColumn("reason", F.lit("key_conflict")))
    store.materialize(distinct.join(shared, key, "left_anti"), name)
    return store.materialize(reduce(DataFrame.unionByName, refused), f"{name}_quarantine")


def repair_base_tables(spark: SparkSession, root: str, store: TableStore, names: list[str] = CHECKED_ORDER) -> DataFrame:
    """Repair the base tables, parents first; returns ``(table_name, key_value, reason)`` of each row set aside."""
    return reduce(DataFrame.unionByName, [
        repair_table(load(spark, root, name), name, store).select(
            F.lit(name).alias("table_name"), F.col(schemas.PRIMARY_KEYS[name]).alias("key_value"), "reason")
        for name in names
    ])
