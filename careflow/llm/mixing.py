"""Mix the documents of several sources to target weights and deal them to output shards.

Every source is laid out as a line of documents in a pseudo-random order and
cut into blocks of equal word counts. A source takes as many blocks as its
target asks for, passing over its line again if the target exceeds it. A tree
over the output shards then splits the block counts: at each node, the left
half of the shards draws its share of blocks without replacement, so the counts
by source follow the multivariate hypergeometric distribution and add up
exactly. Each shard receives its own blocks of a permutation and shuffles them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.llm.running import running_totals

WORD = r"[^\x20\x09-\x0D]+"
# A source is passed over at most so many times.
MAX_REPEATS = 3
BLOCKS_PER_SHARD = 64


def targets(sizes: Sequence[int], weights: Sequence[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight; what a source cannot give is shared again among the others."""
    capped: dict[int, float] = {}
    while True:
        open_sources = [i for i in range(len(sizes)) if i not in capped]
        left = sum(sizes) - sum(capped.values())
        weight = sum(weights[i] for i in open_sources)
        share = {i: left * weights[i] / weight for i in open_sources}
        above = {i: float(max_repeats * sizes[i]) for i in open_sources if share[i] > max_repeats * sizes[i]}
        if not above:
            return [(share | capped)[i] for i in range(len(sizes))]
        capped |= above


def split_quotas(blocks: np.ndarray, n_shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source for each shard: a row per shard, whose sum is the given counts."""
    if n_shards == 1:
        return blocks[None, :]
    left_shards = n_shards // 2
    drawn = int(blocks.sum()) * left_shards // n_shards
    left = rng.multivariate_hypergeometric(blocks, drawn, method="marginals")
    return np.vstack([
        split_quotas(left, left_shards, rng), split_quotas(blocks - left, n_shards - left_shards, rng)])


def place_documents(
    docs: DataFrame, n_shards: int, weights: Sequence[float] = (1, 2, 3), seed: int = 0,
    id_col: str = "doc_id", source_col: str = "source", size_col: str = "words",
) -> DataFrame:
    """Decide how often the mix takes each document and which output shard gets each copy.

    Sources in code-point order, NULL last, take the ``weights`` in turn. The
    result has a row for each copy taken, and one with a NULL ``shard`` for a
    document that is not taken: ``row`` (all input columns), ``position`` (one
    number per input row), ``size`` (``size_col``, in words), ``source_size``, ``target`` (words
    asked of the source), ``copy`` and ``shard``. Documents without words are
    never taken. Repeated rows count as documents of their own. The same seed
    and rows give the same mix.

    The driver holds one row per source, since a mix names a weight for each,
    and at most ``BLOCKS_PER_SHARD`` blocks per shard and one more per source.
    """
    spark = docs.sparkSession
    source, doc_id = F.col(source_col), F.col(id_col)
    order = [source.isNull(), source, F.xxhash64(doc_id, F.lit(seed)), doc_id]
    lined = running_totals(docs, F.col(size_col), order).withColumn("source", F.col("row")[source_col])
    sources = (
        lined.groupBy("source").agg(F.sum("size").alias("size"), F.min("before").alias("start"))
        .orderBy(F.col("source").isNull(), "source").collect()
    )
    sizes = [s["size"] for s in sources]
    asked = targets(sizes, [weights[i % len(weights)] for i in range(len(sources))]) if sum(sizes) else [0.0] * len(sizes)
    block_words = max(1.0, sum(sizes) / (n_shards * BLOCKS_PER_SHARD))
    rng = np.random.default_rng(seed)
    counts = np.ceil(np.array(asked) / block_words).astype(np.int64)
    quotas = split_quotas(counts, n_shards, rng)
    dealt = [
        (i, int(block), shard)
        for i, count in enumerate(counts)
        for shard, blocks in enumerate(np.split(rng.permutation(count), np.cumsum(quotas[:-1, i])))
        for block in blocks
    ]
    shares = spark.createDataFrame(
        [(i, s["source"], s["size"], s["start"], asked[i]) for i, s in enumerate(sources)],
        "source_no int, name string, source_size long, start long, target double")
    blocks = spark.createDataFrame(dealt, "source_no int, block long, shard int")

    # Where each pass over the source's line meets the middle of the document.
    middle = F.col("before") - F.col("start") + F.col("size") / 2
    passes = F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))
    taken = F.filter(
        passes, lambda i: (F.col("size") > 0) & (i * F.col("source_size") + middle < F.col("target")))
    return (
        lined.join(F.broadcast(shares), F.col("source").eqNullSafe(F.col("name")))
        .select("row", "position", "size", "source_size", "target", "source_no", middle.alias("middle"),
                F.explode_outer(taken).alias("copy"))
        .withColumn("block", F.floor((F.col("copy") * F.col("source_size") + F.col("middle")) / block_words))
        .join(F.broadcast(blocks), ["source_no", "block"], "left")
        .select("row", "position", "size", "source_size", "target", "copy", "shard")
    )


def word_count(text: Column) -> Column:
    """Words of a text, separated by white space; NULL has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD))


def mixed_documents(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """The documents of the mix, a row per copy, lying shard by shard and shuffled within each.

    Sizes are the words of the column ``text``. Keeps the columns of ``docs``.
    """
    sized = docs.select(F.struct("*").alias("doc"), "doc_id", "source", word_count(F.col("text")).alias("words"))
    placed = place_documents(sized, n_shards, seed=seed).where("shard IS NOT NULL")
    shuffle = F.xxhash64("position", "copy", F.lit(seed))
    return (
        placed.select("row", "shard", shuffle.alias("shuffle"))
        .repartitionByRange("shard", "shuffle").sortWithinPartitions("shard", "shuffle").select("row.doc.*")
    )
