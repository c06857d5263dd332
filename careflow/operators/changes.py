"""Change capture on the medications stock: updates, audit rows and merges.

A Parquet table cannot be updated in place, so each operator takes a
snapshot and returns rows of the next snapshot or of the change log.

Audit rules: only a dosage that changes from one non-NULL value to another
non-NULL value is logged; a change to or from NULL, or of the name alone, is
not. The logged id and name are the old ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careflow.operators.runs import last_key, run_starts
from careflow.session import checkpoint_root, partitions_for, ship_package

FEED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("medication_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("dosage_before", T.IntegerType()),
    T.StructField("dosage_after", T.IntegerType()),
    T.StructField("change_time", T.TimestampNTZType()),
])


def changed(before: Column, after: Column) -> Column:
    """True when both values are non-NULL and differ (the trigger's condition)."""
    return before.isNotNull() & after.isNotNull() & (before != after)


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns from expressions on rows matching ``condition``; others pass through."""
    return df.withColumns({
        name: F.when(condition, value).otherwise(F.col(name)).cast(df.schema[name].dataType)
        for name, value in assignments.items()
    })


def audit_changes(before: DataFrame, after: DataFrame, changed_at: dt.datetime | None = None) -> DataFrame:
    """One row per medication whose dosage differs between two snapshots.

    ``change_time`` is ``changed_at``, or the local time of the query, and is
    the same on every row.
    """
    b = before.select("medication_id", F.col("medication_name").alias("name"), F.col("dosage").alias("dosage_before"))
    a = after.select("medication_id", F.col("dosage").alias("dosage_after"))
    when = F.lit(changed_at).cast("timestamp_ntz") if changed_at is not None else F.localtimestamp()
    return (
        b.join(a, "medication_id")
        .where(changed(F.col("dosage_before"), F.col("dosage_after")))
        .select("medication_id", "name", "dosage_before", "dosage_after", when.alias("change_time"))
    )


def log_rows(changes: DataFrame, source: str) -> DataFrame:
    """Changes as rows of the change log: with what caused them, and a NULL ``seq`` where nothing numbers them."""
    numbered = changes if "seq" in changes.columns else changes.withColumn("seq", F.lit(None).cast("long"))
    return numbered.withColumn("source", F.lit(source))


def apply_updates(medications: DataFrame, updates: DataFrame) -> DataFrame:
    """Each medication takes the dosage of its highest-``seq`` update.

    Updates for NULL or unknown ids never insert rows. The last update per
    key is a ``max_by`` aggregate with a map-side combine, so a busy key adds
    one partial row per task; copies of one ``seq`` are identical and do not
    change the result. A matched flag keeps a NULL last dosage apart from
    "no update".
    """
    last = (
        updates.where(F.col("medication_id").isNotNull())
        .groupBy("medication_id")
        .agg(F.max_by("dosage", "seq").alias("_last"), F.lit(True).alias("_matched"))
    )
    return medications.join(last, "medication_id", "left").select(
        "medication_id", "medication_name",
        F.when(F.col("_matched"), F.col("_last")).otherwise(F.col("dosage")).cast("int").alias("dosage"),
    )


MEDICATIONS_APPLY_UPDATES_SQL = """
SELECT m.medication_id, m.medication_name,
       CASE WHEN u.medication_id IS NOT NULL THEN u.dosage ELSE m.dosage END AS dosage
FROM medications m
LEFT JOIN (SELECT medication_id, dosage FROM dosage_updates WHERE medication_id IS NOT NULL
           QUALIFY ROW_NUMBER() OVER (PARTITION BY medication_id ORDER BY seq DESC) = 1) u
ON m.medication_id = u.medication_id
"""


_KEYED_SCHEMA = T.StructType([
    T.StructField("pid", T.IntegerType()),
    T.StructField("first_mid", T.LongType()),
    T.StructField("first_is_stock", T.BooleanType()),
    T.StructField("last_mid", T.LongType()),
    T.StructField("last_known", T.BooleanType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("last_value", T.IntegerType()),
    T.StructField("single_run", T.BooleanType()),
])


def _arrow(schema: T.StructType) -> pa.Schema:
    types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(),
             "timestamp_ntz": pa.timestamp("us")}
    return pa.schema([(f.name, types[f.dataType.simpleString()]) for f in schema.fields])


def audit_feed(medications: DataFrame, updates: DataFrame, partitions: int | None = None) -> DataFrame:
    """Change log of a sequence of stock updates, intermediate changes included.

    For each medication, updates apply in ascending ``seq``; the previous
    value is the stock for the first update and the previous update's dosage
    after that. One row per update whose previous value and new dosage are
    both non-NULL and differ. Copies of a ``seq`` are one update; NULL or
    unknown ids are ignored.

    Plan: stock rows and updates are range-partitioned on ``(medication_id,
    kind, seq)`` so each task holds ordered runs and a busy key is spread over
    several tasks in ``seq`` order. The previous value of a task's first row,
    when its run began in an earlier task, is the last value of that task: a
    boundary table of at most one row per partition, chained on the driver.
    Then one parallel pass emits the log.
    """
    spark = medications.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    n_parts = partitions or partitions_for(medications, updates)
    stock = medications.select(
        F.col("medication_id").cast("long").alias("medication_id"), F.lit(0).alias("kind"),
        F.lit(None).cast("long").alias("seq"), F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.col("dosage").cast("int").alias("value"), F.col("medication_name").alias("name"),
    )
    ups = updates.where(F.col("medication_id").isNotNull()).select(
        F.col("medication_id").cast("long").alias("medication_id"), F.lit(1).alias("kind"),
        F.col("seq").cast("long").alias("seq"), F.col("ts").cast("timestamp_ntz").alias("ts"),
        F.col("dosage").cast("int").alias("value"), F.lit(None).cast("string").alias("name"),
    )
    order = [F.col("medication_id").asc(), F.col("kind").asc(), F.col("seq").asc()]
    ordered = stock.unionByName(ups).repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    ordered.persist(StorageLevel.MEMORY_AND_DISK)
    events = ordered.checkpoint(eager=True)
    ordered.unpersist()

    def boundaries(batches):
        first = None
        runs = 0
        known, name, value, mid = False, None, None, None
        previous = None
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            ids = batch.column("medication_id")
            starts = run_starts(ids, previous)
            previous = last_key(ids)
            if first is None:
                first = (ids[0].as_py(), batch.column("kind")[0].as_py() == 0)
            runs += len(starts)
            if len(starts):
                begin = int(starts[-1])
                known = batch.column("kind")[begin].as_py() == 0
                name = batch.column("name")[begin].as_py()
            mid, value = ids[n - 1].as_py(), batch.column("value")[n - 1].as_py()
        if first is not None:
            yield pa.RecordBatch.from_pylist([{
                "pid": TaskContext.get().partitionId(), "first_mid": first[0], "first_is_stock": first[1],
                "last_mid": mid, "last_known": known, "last_name": name, "last_value": value,
                "single_run": runs == 1,
            }], schema=_arrow(_KEYED_SCHEMA))

    rows = sorted((r.asDict() for r in events.mapInArrow(boundaries, _KEYED_SCHEMA).collect()), key=lambda r: r["pid"])
    # What a continued first run inherits: whether the key is known, its name
    # and the last value before the partition. A partition that is one
    # continued run passes on what it inherited itself.
    carry: dict[int, tuple[bool, str | None, int | None, int]] = {}
    for prev, cur in zip(rows, rows[1:]):
        if not cur["first_is_stock"] and prev["last_mid"] == cur["first_mid"]:
            known, name = prev["last_known"], prev["last_name"]
            if prev["single_run"] and not prev["first_is_stock"]:
                known, name = carry.get(prev["pid"], (False, None, None, None))[:2]
            carry[cur["pid"]] = (known, name, prev["last_value"], cur["first_mid"])

    out_schema = _arrow(FEED_SCHEMA)

    def emit(batches):
        start = carry.get(TaskContext.get().partitionId())
        # What flows from one batch into the next: the key of the last row,
        # whether its run is a known medication, the run's name and the last
        # value. A continued first run starts from the partition's carry.
        if start is None:
            previous, known, name, value = None, False, None, None
        else:
            known, name, value, first_key = start
            previous = (first_key is not None, first_key if first_key is not None else 0)
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            ids = batch.column("medication_id")
            starts = run_starts(ids, previous)
            previous = last_key(ids)
            kinds = batch.column("kind").to_numpy(zero_copy_only=False)
            column = batch.column("value")
            valid = ~column.is_null().to_numpy(zero_copy_only=False)
            values = column.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            # Previous value of each row: the row before it in the same run,
            # or for the batch's first row what the last batch left.
            before = np.r_[0 if value is None else value, values[:-1]]
            before_valid = np.r_[value is not None, valid[:-1]]
            before_valid[starts] = False
            # Run of each row within the batch; -1 is the run carried in.
            is_start = np.zeros(n, dtype=bool)
            is_start[starts] = True
            run = np.cumsum(is_start) - 1
            start_known = np.r_[known, kinds[starts] == 0]
            start_names = [name] + batch.column("name").take(pa.array(starts, type=pa.int64())).to_pylist()
            row_known = start_known[run + 1]
            emit_rows = np.flatnonzero((kinds == 1) & row_known & before_valid & valid & (before != values))
            known, name = bool(start_known[-1]), start_names[-1]
            value = int(values[-1]) if valid[-1] else None
            if not len(emit_rows):
                continue
            picked = batch.take(pa.array(emit_rows, type=pa.int64()))
            yield pa.RecordBatch.from_arrays([
                picked.column("seq"), picked.column("medication_id"),
                pa.array([start_names[run[i] + 1] for i in emit_rows], type=pa.string()),
                pa.array(before[emit_rows], type=pa.int32()), picked.column("value"), picked.column("ts"),
            ], schema=out_schema)

    return events.mapInArrow(emit, FEED_SCHEMA)


DOSAGE_AUDIT_FEED_SQL = """
WITH u AS (
  SELECT DISTINCT ON (seq) seq, ts, medication_id, dosage FROM dosage_updates
  WHERE medication_id IS NOT NULL ORDER BY seq
),
k AS (
  SELECT u.seq, u.ts, u.medication_id, m.medication_name AS name, u.dosage AS dosage_after,
         CASE WHEN ROW_NUMBER() OVER w = 1 THEN m.dosage ELSE LAG(u.dosage) OVER w END AS dosage_before
  FROM u JOIN medications m ON u.medication_id = m.medication_id
  WINDOW w AS (PARTITION BY u.medication_id ORDER BY u.seq)
)
SELECT seq, medication_id, name, CAST(dosage_before AS INTEGER) AS dosage_before, dosage_after, ts AS change_time
FROM k
WHERE dosage_before IS NOT NULL AND dosage_after IS NOT NULL AND dosage_before <> dosage_after
"""
