"""Contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.llm.running import running_totals

# Bytes that storing one document takes besides its text.
ROW_OVERHEAD_BYTES = 16


def text_bytes(text: Column) -> Column:
    """Size of a document: the UTF-8 bytes of its text (NULL has none) and a fixed overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES


def balanced_shards(rows: DataFrame, n_shards: int, size: Column, order: Sequence[Column]) -> DataFrame:
    """Cut the rows, in the given order, into ``n_shards`` runs of nearly equal total size.

    The global running sum of the sizes is cut at equal targets; a row goes to
    the shard that its middle falls in, so a shard misses its target by at most
    half a row at either end. A row larger than a target can leave a neighbour
    shard empty. All columns are kept; ``size``, ``shard`` (from 0) and ``slot``
    (the place within the shard, from 0 without gaps) are added and replace
    input columns of these names. Repeated rows each get a slot of their own,
    and an empty table gives an empty result.
    """
    counted = running_totals(rows, size, order)
    total = counted.agg(F.sum("size")).first()[0] or 1
    middle = (F.col("before") + F.col("size") / 2) / F.lit(float(total))
    cut = counted.withColumn("shard", F.least(F.floor(middle * n_shards), F.lit(n_shards - 1)).cast("int"))
    starts = cut.groupBy("shard").agg(F.min("position").alias("start"))
    kept = [F.col("row")[name].alias(name) for name in rows.columns if name not in ("size", "shard", "slot")]
    # One row per shard.
    return cut.join(F.broadcast(starts), "shard").select(
        *kept, "size", "shard", (F.col("position") - F.col("start")).alias("slot"))
