"""Keys and references found in the data, without declarations."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def discover_references(tables: Mapping[str, DataFrame], share: float = 0.9) -> DataFrame:
    """Which 64-bit columns refer to which others that could be keys.

    A column is a possible key if its distinct values number at least ``share``
    of its table's rows; another refers to it if at least ``share`` of its
    non-NULL rows hold a value of the key. Returns ``child_table, child_column,
    parent_table, parent_column``, ``matched_share`` (of the child's non-NULL
    rows) and ``used_share`` (of the key's distinct values).

    Every column is reduced to its distinct values with their counts, and the
    columns meet value by value: each value has one entry per column, so no
    pair of tables is ever joined, and a frequent value weighs no more than a rare one.
    """
    stacked = []
    for table, rows in tables.items():
        columns = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.LongType)]
        entries = [F.struct(F.lit(table).alias("table"), F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]
        if entries:
            stacked.append(rows.select(F.inline(F.array(*entries))))
    values = reduce(DataFrame.unionByName, stacked).groupBy("table", "column", "value").agg(F.count("*").alias("rows"))
    filled = F.col("value").isNotNull()
    met = values.where(filled).groupBy("value").agg(F.collect_list(F.struct("table", "column", "rows")).alias("held"))
    # One row per pair of columns, and per column with itself.
    pairs = (
        met.select(F.explode("held").alias("child"), "held").select("child", F.explode("held").alias("parent"))
        .groupBy("child.table", "child.column", F.col("parent.table").alias("parent_table"), F.col("parent.column").alias("parent_column"))
        .agg(F.sum("child.rows").alias("matched"), F.count("*").alias("used"))
    )
    columns = values.groupBy(F.col("table").alias("of_table"), F.col("column").alias("of_column")).agg(
        F.sum("rows").alias("all_rows"), F.sum(F.when(filled, F.col("rows"))).alias("filled"), F.count_if(filled).alias("distinct"))
    child = columns.select(F.col("of_table").alias("table"), F.col("of_column").alias("column"), "filled")
    parent = columns.where(F.col("distinct") >= F.col("all_rows") * share).select(
        F.col("of_table").alias("parent_table"), F.col("of_column").alias("parent_column"), "distinct")
    same = (F.col("table") == F.col("parent_table")) & (F.col("column") == F.col("parent_column"))
    return (
        pairs.where(~same).join(child, ["table", "column"]).join(parent, ["parent_table", "parent_column"])
        .where(F.col("matched") >= F.col("filled") * share)
        .select(F.col("table").alias("child_table"), F.col("column").alias("child_column"), "parent_table", "parent_column",
                (F.col("matched") / F.col("filled")).alias("matched_share"), (F.col("used") / F.col("distinct")).alias("used_share"))
    )
