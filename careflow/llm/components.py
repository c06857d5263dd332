"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm.storage import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang the neighbours of every node on the least of them.

    The large star moves the neighbours above the node, the small star those below and the node itself.
    """
    pairs = ("struct(a, b)", f"struct({'b' if large else 'a'} AS a, a AS b)")
    sides = edges.select(F.inline(F.array(*map(F.expr, pairs)))).toDF("a", "b")
    least = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = (sides.where("b > a") if large else sides).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return stored(moved.where("a <> b").distinct(), "edges")


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the edges ``(a, b)``; ``root`` is the least node it is connected to.

    Alternates large and small stars until nothing moves. The number of rounds
    grows with the logarithm of the longest path, and no step gathers a component.
    """
    edges = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = _star(_star(edges, large=True), large=False)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
