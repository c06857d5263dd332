"""Running totals over the whole of a sorted table, without a single-task sort.

Rows are range-partitioned and sorted, every task numbers and sums its own
partition, and the partitions' totals, one row each, give the offset to add.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careflow.llm.storage import stored
from careflow.session import ship_package


def _within_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the partition number, the row's place in it and the sum of the sizes before it."""
    part, place, before = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        sums = pc.add(pc.cumulative_sum(batch["size"]), before)
        yield pa.RecordBatch.from_arrays(
            [
                batch["row"],
                batch["size"],
                pa.array([part] * n, pa.int32()),
                pa.array(range(place, place + n), pa.int64()),
                pc.subtract(sums, batch["size"]),
            ],
            names=["row", "size", "part", "position", "before"],
        )
        place, before = place + n, sums[n - 1].as_py()


def running_totals(rows: DataFrame, size: Column, order: Sequence[Column]) -> DataFrame:
    """Number the rows in a global order and sum the sizes of all rows before each.

    Returns ``row`` (a struct of all input columns, so that no name can clash),
    ``size`` (long, NULL counts as 0), ``position`` (from 0, without gaps) and
    ``before`` (the sum of ``size`` over the rows with a smaller position).
    Rows equal in every ``order`` column stand next to each other in any order.
    """
    ship_package(rows.sparkSession)
    keys = [f"key{i}" for i in range(len(order))]
    packed = rows.select(
        F.struct("*").alias("row"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        *[column.alias(key) for column, key in zip(order, keys, strict=True)],
    )
    schema = T.StructType([
        *packed.select("row", "size").schema.fields,
        T.StructField("part", T.IntegerType()),
        T.StructField("position", T.LongType()),
        T.StructField("before", T.LongType()),
    ])
    counted = stored(
        packed.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .select("row", "size").mapInArrow(_within_partition, schema),
        "running",
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        counted.groupBy("part").agg(F.count("*").alias("rows"), F.sum("size").alias("total"))
        .select(
            "part",
            F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
            F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("size_before"),
        )
    )
    # One row per partition of the sorted table, so it always fits a broadcast.
    return counted.join(F.broadcast(offsets), "part").select(
        "row",
        "size",
        (F.col("position") + F.col("rows_before")).alias("position"),
        (F.col("before") + F.col("size_before")).alias("before"),
    )


def group_ranks(rows: DataFrame, group: str, order: Sequence[Column]) -> DataFrame:
    """Number the rows of every group in an order, from 0, without gathering a group in one task.

    Returns ``row`` (a struct of all input columns), ``group`` (NULL is a group
    too), ``rank`` and ``members`` (the number of rows in the group).
    """
    placed = running_totals(rows, F.lit(0), [F.col(group), *order]).select("row", F.col("row")[group].alias("group"), "position")
    # Written first, so that Spark knows its size: few groups are broadcast, many are merged.
    groups = stored(
        placed.groupBy("group").agg(F.min("position").alias("first"), F.count("*").alias("members"))
        .withColumnRenamed("group", "of"), "groups")
    return placed.join(groups, F.col("group").eqNullSafe(F.col("of"))).select(
        "row", "group", (F.col("position") - F.col("first")).alias("rank"), "members")
