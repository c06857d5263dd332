"""The nearest common supervisor of two rows of a hierarchy stored as child-to-parent pointers.

Pointers are doubled: the k-th table leads 2**k rows up. Two rows are brought
to the same height and then raised together, so a chain of any depth takes a
few joins for each doubling. Cycles are cut where they are entered; from there
on every row of the cycle is on the chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.operators.hierarchy import _cycles, _written


def _heights(pointers: DataFrame) -> list[DataFrame]:
    """``(id, land, steps)`` for 1, 2, 4, ... steps upwards, or as many as there are; the last reaches every top."""
    tables = [_written(pointers.select("id", F.coalesce("to", "id").alias("land"), F.when(F.col("to").isNull(), 0).otherwise(1).alias("steps")))]
    while True:
        last, reach = tables[-1], 1 << (len(tables) - 1)
        moving = last.where(F.col("steps") == reach)
        ahead = last.select(F.col("id").alias("land"), F.col("land").alias("next"), F.col("steps").alias("further"))
        moved = moving.join(ahead, "land").select("id", F.col("next").alias("land"), (F.col("steps") + F.col("further")).alias("steps"))
        tables.append(_written(last.where(F.col("steps") < reach).unionByName(moved)))
        if tables[-1].where(F.col("steps") > reach).isEmpty():
            return tables


def _raised(pairs: DataFrame, table: DataFrame, name: str) -> DataFrame:
    return pairs.join(table.select(F.col("id").alias(name), F.col("land").alias(f"{name}_up")), name)


def common_supervisors(nodes: DataFrame, pairs: DataFrame, id_col: str = "nurse_id", parent_col: str = "supervisor_id") -> DataFrame:
    """For each pair ``(one, other)``, the first row on the chain of ``one`` that is on the chain of ``other``, too.

    A chain starts with the row itself and ends at a NULL or unknown parent, or
    before it would repeat a row. Returns the pair with ``common`` and the
    steps up to it, ``one_steps`` and ``other_steps``; all three are NULL if
    the chains never meet. Ids must be unique.
    """
    known = nodes.select(F.col(id_col).alias("to")).where("to IS NOT NULL")
    pointers = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("to")).where("id IS NOT NULL")
    pointers = _written(pointers.join(known.withColumn("known", F.lit(True)), "to", "left").select("id", F.when(F.col("known"), F.col("to")).alias("to")))
    cycles = _cycles(pointers, "id", "to")
    forest = pointers.join(cycles, "id", "left").select("id", F.when(F.col("cycle").isNull(), F.col("to")).alias("to"))
    jumps = _heights(forest)
    # A cycle cut before its least id is a chain, whose heights are the places on the cycle.
    open_cycles = pointers.join(cycles, "id").select("id", F.when(F.col("id") != F.col("cycle"), F.col("to")).alias("to"))
    places = _heights(open_cycles)[-1].join(cycles, "id").select(F.col("id").alias("top"), "cycle", F.col("steps").alias("place"))
    lengths = cycles.groupBy("cycle").agg(F.count("*").cast("int").alias("length"))
    tops = jumps[-1].select("id", F.col("land").alias("top"), F.col("steps").alias("height")).join(places, "top", "left").join(lengths, "cycle", "left")

    def at_top(name: str) -> DataFrame:
        return tops.select(F.col("id").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("top", "height", "cycle", "place", "length")])

    started = _written(pairs.select("one", "other").join(at_top("one"), "one", "left").join(at_top("other"), "other", "left"))
    met = started.where("one_top = other_top").select(
        "one", "other", "one_height", "other_height", F.col("one").alias("a"), F.col("other").alias("b"),
        F.least("one_height", "other_height").alias("height"))

    def moved(state: DataFrame, table: DataFrame, a: Column, b: Column, height: Column) -> DataFrame:
        both = _raised(_raised(state, table, "a"), table, "b")
        return _written(both.select("one", "other", "one_height", "other_height", F.when(a, F.col("a_up")).otherwise(F.col("a")).alias("a"),
                                    F.when(b, F.col("b_up")).otherwise(F.col("b")).alias("b"), height.alias("height")))

    for k, table in enumerate(jumps[:-1]):
        def ahead(name: str, bit: int = 1 << k) -> Column:
            return (F.col(f"{name}_height") - F.col("height")).bitwiseAND(bit) > 0
        met = moved(met, table, ahead("one"), ahead("other"), F.col("height"))
    for k, table in reversed(list(enumerate(jumps[:-1]))):
        apart = F.col("a_up") != F.col("b_up")
        met = moved(met, table, apart, apart, F.when(apart, F.col("height") - (1 << k)).otherwise(F.col("height")))
    apart = F.col("a") != F.col("b")
    met = moved(met, jumps[0], apart, apart, F.when(apart, F.col("height") - 1).otherwise(F.col("height"))).select(
        "one", "other", F.col("a").alias("common"), (F.col("one_height") - F.col("height")).alias("one_steps"),
        (F.col("other_height") - F.col("height")).alias("other_steps"))
    on_cycle = F.col("one_cycle") == F.col("other_cycle")
    around = F.pmod(F.col("other_place") - F.col("one_place"), F.col("one_length"))
    rest = started.where("NOT coalesce(one_top = other_top, false)").select(
        "one", "other", F.when(on_cycle, F.col("one_top")).alias("common"), F.when(on_cycle, F.col("one_height")).alias("one_steps"),
        F.when(on_cycle, F.col("other_height") + around).alias("other_steps"))
    return met.unionByName(rest)
