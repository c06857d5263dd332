"""Random visit rows for testing, reproducible whatever the partitioning.

``F.rand`` depends on how rows are split into partitions, so the random
integer here is a hash of the row id instead: the first eight hex digits of
``md5(seed:salt:row_id)``, reduced into the range. The same seed always gives
the same rows, and DuckDB computes the same numbers.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.session import checkpoint_root, partitions_for


def random_int(row_id: Column, low: int, high: int, seed: int, salt: str) -> Column:
    """A uniform-looking 64-bit integer in ``[low, high]`` determined by ``row_id``."""
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), row_id.cast("string"))
    h = F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("long")
    return F.lit(low).cast("long") + h % F.lit(high - low + 1)


def dense_index(df: DataFrame, column: str) -> DataFrame:
    """``(index, column)``: distinct non-NULL values numbered 0..n-1 in order.

    Values are range-partitioned and sorted; ``monotonically_increasing_id``
    then carries the partition number and the position within it, and a
    per-partition count (one row per partition) turns those into a global
    index without a single-partition window. The result is checkpointed so
    that the numbering never changes on recomputation.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    ordered = values.repartitionByRange(partitions_for(df), column).sortWithinPartitions(column)
    numbered = ordered.select(
        column,
        F.shiftright(F.monotonically_increasing_id(), 33).alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_pos"),
    )
    numbered.persist(StorageLevel.MEMORY_AND_DISK)
    tagged = numbered.checkpoint(eager=True)
    numbered.unpersist()
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(_running()) - F.col("_n")).alias("_offset"),
    )
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_pos")).alias("index"), column
    )


def _running():
    from pyspark.sql import Window

    # One row per partition: the window is as small as the partition count.
    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def generate_visits(
    spark: SparkSession,
    patients: DataFrame,
    n: int = 10,
    start_date: dt.date | None = None,
    seed: int = 0,
    min_duration: int = 30,
    max_duration: int = 90,
    days: int = 30,
) -> DataFrame:
    """``n`` new visits: ``patient_id, visit_date, visit_duration``.

    Each row takes a patient drawn uniformly from the distinct ids of
    ``patients``, a date from ``start_date`` (default today) to
    ``start_date + days - 1`` and a duration from ``min_duration`` to
    ``max_duration`` minutes, all inclusive. Rows are built by
    ``spark.range`` across the cluster; ids are matched to patients with an
    equi-join on a dense index.
    """
    index = dense_index(patients, "patient_id")
    total = index.count()
    schema = "patient_id bigint, visit_date date, visit_duration int"
    if total == 0 or n <= 0:
        return spark.createDataFrame([], schema)
    start = F.lit(start_date) if start_date is not None else F.current_date()
    rows = spark.range(n).select(
        random_int(F.col("id"), 0, total - 1, seed, "patient").alias("index"),
        F.date_add(start, random_int(F.col("id"), 0, days - 1, seed, "day").cast("int")).alias("visit_date"),
        random_int(F.col("id"), min_duration, max_duration, seed, "duration").cast("int").alias("visit_duration"),
    )
    return rows.join(index, "index").select(
        F.col("patient_id").cast("long"), "visit_date", F.col("visit_duration").cast("int")
    )
