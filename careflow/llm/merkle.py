"""A Merkle manifest of a table: proofs that a row belongs to it, checked against one root digest.

The rows of every group are the leaves of a binary tree, and the trees' roots
are the leaves of a tree above them. Nodes are stored by content: a page is
found by the digest of its top node and holds the digests below it, level by
level, down to its children. A proof descends from the root, page by page,
along the digits of the leaf's rank, and collects the nodes not taken.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.llm.running import group_ranks
from careflow.llm.storage import stored

# Levels of the binary tree in one page, so a page has up to 256 children.
HEIGHT = 8

PATH = "array<struct<digest: string, before: boolean>>"


def record_digest(values: Sequence[Column]) -> Column:
    """SHA-256 in lower-case hex of a row's values, each with its length in bytes, so that none runs into the next."""
    texts = [value.cast("string") for value in values]
    written = [F.concat(F.octet_length(text).cast("string"), F.lit(":"), text) for text in texts]
    return F.sha2(F.concat(*[F.coalesce(text, F.lit("-")) for text in written]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root digest that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, other: F.sha2(
        F.when(other["before"], F.concat(other["digest"], node))
        .otherwise(F.concat(node, F.coalesce(other["digest"], F.lit("")))), 256))


def _parents(nodes: Column) -> Column:
    """Digests of consecutive pairs; a last node without a partner is hashed alone."""
    return F.transform(
        F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int")),
        lambda i: F.sha2(F.concat(F.get(nodes, i * 2), F.coalesce(F.get(nodes, i * 2 + 1), F.lit(""))), 256))


def _pages(nodes: DataFrame) -> DataFrame:
    """Pages over the nodes ``(tree, rank, digest, members)`` of one level, for trees that still have several."""
    depth = F.length(F.bin(F.col("members") - 1))
    levels = F.aggregate(
        F.sequence(F.lit(1), F.least(F.lit(HEIGHT), depth)), F.array("children").cast("array<array<string>>"),
        lambda below, _: F.concat(below, F.array(_parents(F.element_at(below, -1)))))
    return (
        nodes.where("members > 1")
        .groupBy("tree", F.shiftright("rank", HEIGHT).alias("rank"), "members")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "digest")))["digest"].alias("children"))
        .select("tree", "rank", "members", levels.alias("levels"))
        .select("tree", "rank", F.ceil(F.col("members") / (1 << HEIGHT)).alias("members"), "levels",
                F.element_at("levels", -1)[0].alias("digest"))
    )


def _grow(nodes: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """The pages of trees of up to ``most`` leaves, from the lowest up, and the trees' roots ``(tree, digest, pages)``."""
    pages, roots = [], []
    while True:
        roots.append(nodes.where("members = 1").select("tree", "digest", F.lit(len(pages)).alias("pages")))
        if most <= 1:
            return pages, stored(reduce(DataFrame.unionByName, roots), "roots")
        nodes = stored(_pages(nodes), "pages")
        pages.append(nodes)
        most = -(-most // (1 << HEIGHT))


def _descend(pages: list[DataFrame], starts: DataFrame, requests: DataFrame) -> DataFrame:
    """Paths of the requested leaves ``(tree, rank, row)``, as ``(tree, row, path)`` with the lowest sibling first.

    ``starts`` holds ``(tree, digest, pages, path)``, the path being that from
    the tree's root upwards. Requests for leaves below one node go down
    together and part where their digits differ.
    """
    asked = [requests.groupBy("tree", F.shiftright("rank", HEIGHT).alias("rank")).agg(
        F.collect_list(F.struct(F.col("rank").bitwiseAND((1 << HEIGHT) - 1).cast("int").alias("digit"), "row")).alias("asked"))]
    for _ in pages[1:]:
        asked.append(asked[-1].groupBy("tree", F.shiftright("rank", HEIGHT).alias("rank")).agg(
            F.collect_list(F.struct(F.col("rank").bitwiseAND((1 << HEIGHT) - 1).cast("int").alias("digit"))).alias("asked")))
    siblings = F.transform(F.sequence(F.lit(0), F.size("levels") - 2), lambda i: F.struct(
        F.get(F.get("levels", i), F.call_function("shiftright", F.col("ask.digit"), i).bitwiseXOR(F.lit(1))).alias("digest"),
        (F.call_function("shiftright", F.col("ask.digit"), i) % 2 == 1).alias("before")))
    down = None
    for level in reversed(range(len(pages))):
        here = starts.where(F.col("pages") == level + 1).select("tree", F.lit(0).cast("long").alias("rank"), "digest", "path")
        here = here if down is None else here.unionByName(down)
        # Equal parts of a table have one digest and need one page.
        found = pages[level].select("digest", "levels").dropDuplicates(["digest"])
        taken = (
            here.join(asked[level], ["tree", "rank"]).join(found, "digest")
            .select("tree", "rank", "levels", "path", F.explode("asked").alias("ask"))
        )
        down = taken.select(
            "tree", (F.col("rank") * (1 << HEIGHT) + F.col("ask.digit")).alias("rank"),
            F.get(F.col("levels")[0], F.col("ask.digit")).alias("digest"),
            F.concat(siblings, "path").alias("path"), *([] if level else [F.col("ask.row").alias("row")]))
    alone = starts.where("pages = 0").join(requests, "tree").select("tree", "row", "path")
    return alone if down is None else alone.unionByName(down.select("tree", "row", "path"))


def prove(rows: DataFrame, leaf: str, group: str, order: Sequence[Column]) -> DataFrame:
    """A proof for every row of a table, against the manifest of all of them.

    ``leaf`` and ``group`` name columns; a NULL group is a group, and the first.
    Leaves stand in the given order, equal ones by digest. Returns ``row`` (a
    struct of all input columns), ``subroot`` (the root of its group), ``root``
    and ``path``: from the leaf up, the digest beside each node, if it has
    one, and whether it comes before. Repeated rows get a proof each; an empty
    table gives none.
    """
    ranked = group_ranks(rows, group, [*order, F.col(leaf)])
    groups = stored(
        group_ranks(ranked.groupBy("group").agg(F.max("members").alias("leaves")).withColumn("all", F.lit(0)),
                    "all", [F.col("group")])
        .select(F.col("row.group").alias("of"), F.col("rank").alias("tree"), F.col("row.leaves").alias("leaves"), "members"),
        "trees")
    leaves = stored(
        ranked.join(groups.select("of", "tree"), F.col("group").eqNullSafe(F.col("of")))
        .select("tree", "rank", "members", "row"), "leaves")
    most, trees = groups.agg(F.max("leaves"), F.count("*")).first()
    pages, subroots = _grow(leaves.select("tree", "rank", "members", F.col("row")[leaf].alias("digest")), most or 0)
    tops, root = _grow(
        subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"), F.lit(trees).alias("members"), "digest"),
        trees)
    above = _descend(
        tops, root.withColumn("path", F.array().cast(PATH)),
        subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"), F.struct("tree", "digest", "pages").alias("row")))
    starts = stored(above.select("row.*", "path"), "starts")
    paths = _descend(pages, starts, leaves.select("tree", "rank", "row"))
    top = root.select("digest").first()
    subroot = starts.select("tree", F.col("digest").alias("subroot"))
    return paths.join(subroot, "tree").select(
        "row", "subroot", F.lit(top["digest"] if top else None).cast("string").alias("root"), "path")
