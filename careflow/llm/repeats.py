"""Remove long passages that occur more than once anywhere in the corpus.

A string of ``min_length`` bytes that occurs twice has the same anchor in both
places: the position with the least hash among its first bytes. Texts are cut
into such anchors, each with a seed, the half ``min_length`` bytes after it. Only
anchors whose seed occurs again can lie in a repeated string, and where all
copies also agree around the seed, nothing more needs to be compared.

For the others, the surroundings of all anchors with a common seed are laid
side by side, with one symbol in place of the seed, and intervals over the
Burrows-Wheeler transform of these short texts give every repeated string.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm.hashing import PartHashes, mix
from careflow.llm.intervals import repeated_starts
from careflow.llm.storage import stored
from careflow.session import ship_package

GRAM = 16
SLICE = 1 << 20
# Small groups share a transform until it covers so many surroundings, which processor caches still hold.
TOGETHER = 1000
# Groups of more surroundings are compared by window hashes.
GROUP = 8192


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values."""
    least, have = values, 1
    while have * 2 <= width:
        least, have = np.minimum(least[:-have], least[have:]), have * 2
    return np.minimum(least[: len(values) - width + 1], least[width - have:]) if width > have else least


def anchors_of(data: np.ndarray, min_length: int) -> tuple[np.ndarray, ...]:
    """Anchors of one text: position, seed hash, hash of the surroundings, and their bytes to either side."""
    seed = min_length // 2
    reach = min_length - seed
    found = []
    for offset in range(0, len(data) - min_length + 1, SLICE):
        # A slice has the text that windows starting in it cover, and the surroundings on the left.
        first = max(0, offset - reach)
        part = data[first: offset + SLICE + 2 * min_length]
        hashes = PartHashes(part)
        starts = min(SLICE, len(data) - min_length + 1 - offset)
        grams = hashes.of_length(GRAM)[offset - first:][: starts + reach]
        place = np.arange(len(grams), dtype=np.uint64)
        least = least_in_window((grams & np.uint64(2**64 - 2**22)) | place, reach + 1)
        at = np.unique((least & np.uint64(2**22 - 1)).astype(np.int64)) + offset - first
        left = np.minimum(at + first, reach)
        right = np.minimum(len(data) - first - at, min_length)
        around = mix(hashes(at - left, at + right) + (left * 65536 + right).astype(np.uint64))
        found.append((at + first, hashes(at, at + seed), around, left, right))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _find_anchors(min_length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["text"], strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                if len(data) < min_length:
                    continue
                at, seed, around, left, right = anchors_of(data, min_length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), key)), pa.array(at), pa.array(seed.view(np.int64)),
                     pa.array(around.view(np.int64)), pa.array(left.astype(np.int32)), pa.array(right.astype(np.int32))],
                    names=["key", "at", "seed", "around", "left", "right"])
    return _gathered(find)


def _gathered(function, rows: int = 50_000):
    """Join the small batches that ``function`` makes into larger ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in function(batches):
            waiting.append(batch)
            n += batch.num_rows
            if n >= rows:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                waiting, n = [], 0
        if waiting:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
    return run


def _cut_surroundings(min_length: int):
    """The bytes on either side of the seed, for the anchors listed with each text."""
    seed = min_length // 2

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, anchors in zip(batch["text"], batch["anchors"].to_pylist(), strict=True):
                data = text.as_buffer().to_pybytes()
                yield pa.RecordBatch.from_pylist([
                    {"seed": a["seed"], "around": a["around"],
                     "before": data[a["at"] - a["left"]: a["at"]], "after": data[a["at"] + seed: a["at"] + a["right"]]}
                    for a in anchors
                ], schema=pa.schema([("seed", pa.int64()), ("around", pa.int64()),
                                     ("before", pa.binary()), ("after", pa.binary())]))
    return _gathered(cut, 2000)


def _runs(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Merge windows of ``length`` at the sorted ``starts`` into runs that don't touch."""
    cut = np.flatnonzero(np.diff(starts) > length) + 1
    return [(int(x[0]), int(x[-1]) + length) for x in np.split(starts, cut) if len(x)]


def shared_lengths(strings: list[bytes]) -> list[int]:
    """For each string, the longest prefix that it shares with any other; neighbours in sorted order share most."""
    order = sorted(range(len(strings)), key=strings.__getitem__)
    shared = [0] * len(strings)
    for i, j in pairwise(order):
        n = min(len(strings[i]), len(strings[j]))
        differing = int.from_bytes(strings[i][:n]) ^ int.from_bytes(strings[j][:n])
        length = n - (differing.bit_length() + 7) // 8
        shared[i], shared[j] = max(shared[i], length), length
    return shared


def compare_surroundings(rows: list[tuple[int, int, bytes, bytes]], min_length: int) -> list[tuple[int, int, int, int]]:
    """Repeated strings around the seeds, from ``(seed, around, before, after)`` of different surroundings.

    Returns ``(seed, around, start, end)`` with places relative to the anchor.
    Bytes that no other row of the seed shares can't be repeated and are cut off
    first. Rows that are equal then are repeated whole, and one of them is enough
    for the transform, which finds what the different ones have in common.
    """
    seed_length = min_length // 2
    cut: dict[int, dict[tuple[bytes, bytes], list[int]]] = {}
    for seed, group in groupby(rows, key=lambda r: r[0]):
        members = list(group)
        left, right = shared_lengths([r[2][::-1] for r in members]), shared_lengths([r[3] for r in members])
        for (_, around, before, after), x, y in zip(members, left, right, strict=True):
            if x + y >= min_length - seed_length:
                cut.setdefault(seed, {}).setdefault((before[len(before) - x:], after[:y]), []).append(around)
    found, parts, strings = [], [], []
    for symbol, (seed, group) in enumerate(cut.items(), 256):
        for (before, after), arounds in group.items():
            if len(arounds) > 1:
                found += [(seed, around, -len(before), seed_length + len(after)) for around in arounds]
        if len(group) > 1 and any(len(arounds) == 1 for arounds in group.values()):
            for (before, after), arounds in group.items():
                last = 256 + len(cut) + len(strings)
                parts += [np.frombuffer(before, np.uint8), [symbol], np.frombuffer(after, np.uint8), [last]]
                strings.append((seed, arounds, len(before), len(before) + len(after) + 2))
    if not strings:
        return found
    starts = repeated_starts(np.concatenate(parts).astype(np.int64), min_length - seed_length + 1)
    ends = np.cumsum([s[3] for s in strings])
    row = np.searchsorted(ends, starts, side="right")
    for places in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(row)) + 1):
        if len(places):
            i = row[places[0]]
            seed, arounds, before, length = strings[i]
            if len(arounds) == 1:
                runs = _runs(starts[places] - (ends[i] - length) - before, min_length)
                found += [(seed, arounds[0], a, b) for a, b in runs]
    return found


def _compare(min_length: int):
    """Compare groups of a common seed; the rows of a group follow each other."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows):
            found = compare_surroundings(rows, min_length)
            return pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in found], pa.int64()) for i in range(4)], names=["seed", "around", "start", "end"])

        waiting: list[tuple] = []
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("seed", "around", "before", "after")), strict=True):
                if len(waiting) >= TOGETHER and row[0] != waiting[-1][0]:
                    yield result(waiting)
                    waiting = []
                waiting.append(row)
        if waiting:
            yield result(waiting)
    return compare


def _window_hashes(min_length: int):
    """Hashes of all windows across the seed, for groups too large for one transform."""
    seed_length = min_length // 2

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed, around, before, after in zip(
                    *(batch[c].to_pylist() for c in ("seed", "around", "before", "after")), strict=True):
                data = np.frombuffer(before + after, np.uint8)
                windows = len(data) - (min_length - seed_length) + 1
                if windows < 1:
                    continue
                start = np.arange(windows)
                part = PartHashes(data).of_length(min_length - seed_length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(windows, seed)), pa.array(np.full(windows, around)),
                     pa.array(start - len(before)), pa.array(part.view(np.int64))],
                    names=["seed", "around", "start", "window"])
    return _gathered(hashes)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the merged spans out of each text."""
    for batch in batches:
        kept, spans = [], []
        for text, found in zip(batch["text"], batch["spans"].to_pylist(), strict=True):
            data = text.as_buffer().to_pybytes()
            merged: list[list[int]] = []
            for span in sorted((s["start"], s["end"]) for s in found or ()):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append(list(span))
            edges = [0, *(x for span in merged for x in span), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            spans.append([{"start": a, "end": b} for a, b in merged])
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array([len(x) for x in batch["text"].to_pylist()], pa.int64()), pa.array(kept, pa.binary()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            names=["id", "n_bytes", "kept", "spans"])


def repeated_spans(texts: DataFrame, min_length: int) -> DataFrame:
    """Spans ``(key, start, end)`` that cover every repeated string of ``min_length`` bytes in ``(key, text)``.

    Spans of one key may overlap. Rows of equal key must have equal texts.
    """
    anchors = stored(
        texts.mapInArrow(_find_anchors(min_length), "key long, at long, seed long, around long, left int, right int"),
        "anchors")
    # Written first, so that the join may split a seed that very many anchors share.
    seeds = stored(
        anchors.groupBy("seed")
        .agg(F.count("*").alias("n"), F.min("around").alias("least"), F.max("around").alias("most"))
        .where("n > 1").select("seed", (F.col("least") != F.col("most")).alias("differ")),
        "repeated-seeds")
    again = stored(anchors.join(seeds, "seed"), "repeated-anchors")
    whole = [F.col("key"), (F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right")).alias("end")]
    alike = again.where(~F.col("differ") & (F.col("left") + F.col("right") >= min_length)).select(*whole)

    # One of each different surrounding is enough to compare.
    differing = again.where("differ").groupBy("seed", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "at", "left", "right")).alias("one"))
    asked = differing.select("one.*", "seed", "around").groupBy("key").agg(
        F.collect_list(F.struct("at", "left", "right", "seed", "around")).alias("anchors"))
    around = stored(
        texts.dropDuplicates(["key"]).join(asked, "key").select("text", "anchors")
        .mapInArrow(_cut_surroundings(min_length), "seed long, around long, before binary, after binary"),
        "surroundings")
    large = around.groupBy("seed").count().where(F.col("count") > GROUP).select("seed")
    compared = (
        around.join(large, "seed", "left_anti").repartition("seed").sortWithinPartitions("seed")
        .mapInArrow(_compare(min_length), "seed long, around long, start long, end long")
    )
    windows = around.join(large, "seed", "left_semi").mapInArrow(
        _window_hashes(min_length), "seed long, around long, start long, window long")
    shared = windows.groupBy("seed", "start", "window").count().where(F.col("count") > 1).drop("count")
    compared = compared.unionByName(
        windows.join(shared, ["seed", "start", "window"])
        .select("seed", "around", "start", (F.col("start") + min_length).alias("end")))
    copied = differing.where("n > 1").select(
        "seed", "around", (-F.col("one.left")).cast("long").alias("start"), F.col("one.right").cast("long").alias("end"))
    # All repeated strings around an anchor hold its seed, so together they are one span.
    parts = stored(
        compared.unionByName(copied).groupBy("seed", "around").agg(F.min("start").alias("start"), F.max("end").alias("end")),
        "repeated-parts")
    partly = again.where("differ").join(parts, ["seed", "around"]).select(
        "key", (F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("end")).alias("end"))
    return alike.unionByName(partly.where(F.col("end") - F.col("start") >= min_length))


def remove_repeats(
    docs: DataFrame, min_length: int = 400, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Remove each byte that a string of ``min_length`` bytes covers which also starts anywhere else.

    Texts are compared as UTF-8 bytes and as they came, within and across
    documents; no match crosses a document's end. Returns a row per input row:
    the id column, ``n_bytes``, ``kept`` (binary: what remains) and ``spans`` (the
    maximal removed runs, as ``start`` and ``end``). A NULL text is empty. Of
    repeated rows every copy counts as a further occurrence, so long ones lose
    their whole text.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"), F.col(id_col).alias("id"),
        F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8").alias("text"))
    spans = repeated_spans(texts.select("key", "text"), min_length).groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.join(spans, "key", "left").select("id", "text", "spans").mapInArrow(
        _remove, f"id {id_type}, n_bytes long, kept binary, spans array<struct<start:long,end:long>>"
    ).withColumnRenamed("id", id_col)
