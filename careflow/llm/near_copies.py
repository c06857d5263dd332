"""Group documents whose sets of word shingles nearly agree.

Every random order of the shingles gives two signature values, the least and
the greatest shingle, so half the hashing gives the same number of values.
Documents that share a band of six values meet in a bucket; what they share is
then counted on their full sets.

A bucket of many copies is not expanded into all its pairs. Its most central
member is compared with every other; members that turn out unlike it form a
bucket of their own. Members near it but not linked to it may still be linked to
others near it: those are compared on full sets, in blocks, and only links that
join separate groups leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm.components import components
from careflow.llm.hashing import PartHashes, mix
from careflow.llm.storage import stored
from careflow.session import ship_package

ORDERS = 108
BAND = 6
# Signatures miss the true similarity of two sets by more than this once in some ten thousand pairs.
MARGIN = 0.2
# Buckets up to this size are compared pair by pair. What a centre leaves over is mostly
# unlike anyway, so each round takes buckets four times the size, up to the second limit.
SMALL_BUCKET, LARGEST_SMALL_BUCKET = 8, 512
BLOCK = 1024

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
MULTIPLIERS = np.random.default_rng(11).integers(0, 2**63, ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, or of all words if there are fewer."""
    data = np.frombuffer(text.translate(LOWER), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], IS_SPACE[data], [True]])))
    if not len(edges):
        return np.empty(0, np.uint64)
    hashes = PartHashes(data)(edges[::2], edges[1::2])
    width = min(words, len(hashes))
    runs = hashes[: len(hashes) - width + 1]
    for i in range(1, width):
        runs = mix(runs * np.uint64(3) + hashes[i: len(hashes) - width + 1 + i])
    return np.unique(runs)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least and the greatest shingle under each order."""
    low, high = np.full(ORDERS, 2**64 - 1, np.uint64), np.zeros(ORDERS, np.uint64)
    for i in range(0, len(shingles), 4096):
        ordered = MULTIPLIERS[:, None] * shingles[None, i: i + 4096]
        low, high = np.minimum(low, ordered.min(axis=1)), np.maximum(high, ordered.max(axis=1))
    return np.stack([low, high], axis=1).ravel()


def _sign(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.arange(ORDERS * 2 // BAND, dtype=np.uint64)
        for batch in batches:
            sizes, nodes, bands, brief = [], [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_buffer().to_pybytes(), words)
                sizes.append(len(shingles))
                if not len(shingles):
                    nodes.append(None), bands.append(None), brief.append(None)
                    continue
                values = signature(shingles)
                rows = values.reshape(-1, BAND)
                key = place
                for i in range(BAND):
                    key = mix(key + rows[:, i])
                nodes.append(int(mix(shingles).sum().view(np.int64)))
                bands.append(key.view(np.int64))
                brief.append((mix(values) & np.uint64(255)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(brief, pa.binary())],
                names=["id", "n_shingles", "node", "bands", "brief"])
    return sign


def _sets(words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                found = [shingle_set(t.as_buffer().to_pybytes(), words) for t in batch["text"][start: start + 256]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(mix(s).sum().view(np.int64)) for s in found], pa.int64()),
                     pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))],
                    names=["node", "shingles"])
    return sets


def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The share of values in which two brief signatures agree."""
    for batch in batches:
        if batch.num_rows:
            x, y = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in ("x", "y"))
            yield pa.RecordBatch.from_arrays(
                [batch["a"], batch["b"], batch["hub"], pa.array((x == y).mean(axis=1))], names=["a", "b", "hub", "agreement"])


def _compare_blocks(similarity: float):
    """Links between the strays of a block and its other members; rows of a block follow each other."""
    def links(rows: list[tuple]) -> Iterator[tuple[int, int]]:
        strays = [r for r in rows if r[3]]
        others = [r for r in rows if not r[4]]
        if not strays or not others:
            return
        sets = [np.asarray(r[5]) for r in others]
        sizes, groups = np.array([len(s) for s in sets]), np.array([r[2] for r in others])
        tokens, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(tokens, kind="stable")
        tokens, owners = tokens[order], owners[order]
        for _, node, group, _, _, shingles in strays:
            low, high = np.searchsorted(tokens, shingles), np.searchsorted(tokens, shingles, side="right")
            counts = high - low
            at = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
            shared = np.bincount(owners[at], minlength=len(sets))
            linked = (100 * shared >= round(100 * similarity) * (sizes + len(shingles) - shared)) & (groups != group)
            for i in np.flatnonzero(linked)[np.unique(groups[linked], return_index=True)[1]]:
                yield node, others[i][1]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows):
            found = list(links(rows))
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

        waiting: list[tuple] = []
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("block", "node", "root", "stray", "copy")]
            for i, row in enumerate(zip(*columns, strict=True)):
                if waiting and row[0] != waiting[0][0]:
                    yield result(waiting)
                    waiting = []
                waiting.append((*row, batch["shingles"][i].values.to_numpy(zero_copy_only=False)))
        if waiting:
            yield result(waiting)
    return compare


def _candidates(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` of sets that are probably alike; ``hub`` if ``a`` is the centre of a large bucket."""
    shared = sets.select("node", F.explode("bands").alias("bucket"))
    sizes = shared.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(shared.join(sizes, "bucket"), "buckets")
    brief = sets.select("node", "brief")
    # Two members that are linked can differ from the centre by twice as much, if one is linked with it.
    least = F.when(F.col("hub"), 2 * similarity - 1).otherwise(similarity)
    found, limit = None, SMALL_BUCKET
    while True:
        small = members.where(F.col("size") <= limit).groupBy("bucket").agg(F.collect_set("node").alias("nodes"))
        pairs = small.select(F.explode("nodes").alias("a"), "nodes").select(
            "a", F.explode(F.filter("nodes", lambda b: b > F.col("a"))).alias("b"), F.lit(False).alias("hub"))
        large = members.where(F.col("size") > limit)
        central = large.groupBy("node").agg(F.sum("size").alias("weight"))
        hubs = large.join(central, "node").groupBy("bucket").agg(F.max(F.struct("weight", "node"))["node"].alias("a"))
        spokes = large.join(hubs, "bucket").where("node <> a")
        pairs = pairs.unionByName(spokes.select("a", F.col("node").alias("b"), F.lit(True).alias("hub")))
        pairs = pairs.groupBy("a", "b").agg(F.max("hub").alias("hub"))
        compared = stored(
            pairs.join(brief.select(F.col("node").alias("b"), F.col("brief").alias("y")), "b")
            .join(brief.select(F.col("node").alias("a"), F.col("brief").alias("x")), "a")
            .select("a", "b", "hub", "x", "y")
            .mapInArrow(_agreement, "a long, b long, hub boolean, agreement double")
            .withColumn("near", F.col("agreement") >= least - MARGIN), "pairs")
        near = compared.where("near").select("a", "b", "hub")
        found = near if found is None else found.unionByName(near)
        # Members unlike the centre of their bucket stay for another round without it.
        unlike = spokes.join(compared.where("hub AND NOT near").select("a", F.col("b").alias("node")), ["a", "node"])
        left = stored(unlike.select("bucket", "node"), "buckets")
        sizes = left.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        members, limit = left.join(sizes, "bucket"), min(4 * limit, LARGEST_SMALL_BUCKET)
        if members.isEmpty():
            return found.groupBy("a", "b").agg(F.max("hub").alias("hub"))


def _stray_links(near: DataFrame, links: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """Links of members that are near the centre of a large bucket but not linked to it."""
    spokes = near.where("hub").select("a", F.col("b").alias("node"))
    spokes = spokes.unionByName(spokes.select("a", F.col("a").alias("node")).distinct())
    linked = links.select("a", F.col("b").alias("node"), F.col("a").alias("root"))
    placed = stored(
        spokes.join(linked, ["a", "node"], "left").withColumn("root", F.coalesce("root", "node")), "spokes")
    stray = F.col("root") != F.col("a")
    groups = placed.groupBy("a").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"),
        F.ceil(F.count_if(stray) / BLOCK).cast("int").alias("stray_blocks")).where("stray_blocks > 0")
    members = placed.join(groups, "a").withColumn("hash", F.xxhash64("node"))

    def dealt(rows: DataFrame, block, stray_block, is_stray: bool, copy) -> DataFrame:
        # Equal hashes need equal types.
        return rows.withColumn("i", block).withColumn("j", stray_block).select(
            F.xxhash64("a", F.col("i").cast("int"), F.col("j").cast("int")).alias("block"), "node", "root", F.lit(is_stray).alias("stray"), copy.alias("copy"))

    def every(blocks: str):
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    rows = dealt(members, F.pmod("hash", "blocks"), every("stray_blocks"), False, F.lit(False)).unionByName(
        dealt(members.where(stray), every("blocks"), F.pmod("hash", "stray_blocks"), True, F.lit(True)))
    return (
        rows.join(shingles, "node").repartition("block").sortWithinPartitions("block")
        .select("block", "node", "root", "stray", "copy", "shingles")
        .mapInArrow(_compare_blocks(similarity), "a long, b long")
    )


def near_copies(
    docs: DataFrame, words: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Which group of near copies each document belongs to, and which document of the group stays.

    Lower-cases A-Z, splits at white space and links documents whose sets of
    ``words``-word shingles have at least ``similarity`` of their union in common.
    Returns a row per input row: the id column, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept``. A text with fewer words is one
    shingle; one without words, or NULL, is linked with nothing and stays. Of rows
    that repeat an id within a group, one stays.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    signed = stored(
        texts.mapInArrow(_sign(words), f"id {id_type}, n_shingles long, node long, bands array<long>, brief binary")
        .withColumn("row", F.monotonically_increasing_id()), "signatures")
    sets = signed.where("node IS NOT NULL").groupBy("node").agg(
        F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("brief").alias("brief"))
    sets = stored(sets, "sets")
    near = stored(_candidates(sets, similarity), "near")
    wanted = near.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(sets, "node").select(
        F.col("id").alias("wanted"))
    shingles = stored(
        texts.join(wanted, F.col("id").eqNullSafe(F.col("wanted")), "left_semi").select("text")
        .mapInArrow(_sets(words), "node long, shingles array<long>").dropDuplicates(["node"]), "shingles")
    both = F.size(F.array_intersect("x", "y"))
    union = F.size("x") + F.size("y") - F.col("both")
    links = stored(
        near.join(shingles.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
        .join(shingles.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
        .withColumn("both", both).where(100 * F.col("both") >= round(100 * similarity) * union).select("a", "b"), "links")
    roots = components(links.unionByName(_stray_links(near, links, shingles, similarity)))
    placed = stored(
        signed.select("id", "n_shingles", "node", "row").join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node")), "placed")
    first = placed.where("root IS NOT NULL").groupBy("root").agg(
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first"))
    return placed.join(first, "root", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("first.id", "id").alias("component_id"),
        F.coalesce(F.col("row") == F.col("first.row"), F.lit(True)).alias("kept"))
