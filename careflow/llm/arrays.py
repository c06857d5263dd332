"""Work within one long array that stays in proportion to its length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements that are summed up one by one; each step copies the sums before it, so there must be few.
BLOCK = 256


def once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed a single time, however often it is used within a lambda."""
    return F.transform(F.array(value), use)[0]


def _sums(values: Column) -> Column:
    start = F.struct(F.lit(0).cast("long").alias("total"), F.array().cast("array<long>").alias("before"))
    return F.aggregate(values, start, lambda seen, x: F.struct(
        (seen["total"] + x).alias("total"), F.concat(seen["before"], F.array(seen["total"])).alias("before")))


def sums_before(values: Column) -> Column:
    """For every number of an array, the sum of those before it."""
    def add_up(blocks: Column) -> Column:
        offsets = _sums(F.transform(blocks, lambda block: block["total"]))["before"]
        return F.flatten(F.zip_with(blocks, offsets, lambda block, offset: F.transform(block["before"], lambda x: x + offset)))

    def in_blocks(all_values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_values), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda i: _sums(F.slice(all_values, i, BLOCK)))

    return once(once(values, in_blocks), add_up)
