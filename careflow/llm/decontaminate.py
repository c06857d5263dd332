"""Find benchmark items and long parts of them in documents, exact or with a few edits.

An alignment with at most ``e`` edits keeps all but ``e * q`` of an item's q-grams,
and they lie on ``e + 1`` neighbouring diagonals (place in the text minus place in
the item). Shared q-grams are counted in overlapping bands of diagonals; only
bands with enough of them are aligned. The same holds for every stretch of
``PART_BYTES`` within an item, which finds documents that quote only a part. Items
too short for that are looked up by hash wherever words start and end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm.hashing import PartHashes
from careflow.llm.storage import stored
from careflow.session import ship_package

GRAM = 8
EDIT_RATE = 0.08
# Shorter items have too few q-grams for edits; they are found as exact whole words.
LEAST_ITEM_BYTES = 40
# A part of an item counts from this length on, about 13 words; shorter ones are common phrases.
PART_BYTES = 80
PART_EDITS = int(PART_BYTES * EDIT_RATE)
PART_GRAMS = PART_BYTES + 1 - GRAM - GRAM * PART_EDITS
# Between texts that are searched together; long enough that no band holds parts of two texts that continue each other.
GAP = bytes(8 * (PART_EDITS + 2))
# Bytes of benchmark text that one pass over the documents looks for.
BLOCK_BYTES = 4 << 20
TEXT_BLOCK = 1 << 20
TABLE_BITS = 22
# Shared q-grams held at once, unless one item's length of text has more.
HITS = 1 << 23
# Added to diagonals, so that none is negative.
SHIFT = 1 << 32

# Lower-case A-Z, and every white-space byte as a space; lengths stay as they are.
PLAIN = bytes(32 if b in b"\t\n\r\x0b\x0c" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def grams(data: np.ndarray) -> np.ndarray:
    """Every run of eight bytes as a number."""
    packed = data.astype(np.uint64)
    for width in (1, 2, 4):
        packed = packed[:-width] | (packed[width:] << np.uint64(8 * width))
    return packed


def squeezed(data: np.ndarray) -> np.ndarray:
    """Places of the bytes that remain when runs of spaces become one space, and runs of another sign three of it.

    Indentation and ruled lines are alike in all source code and tables; their
    q-grams would meet everywhere and say nothing. Letters, digits and longer characters stay.
    """
    again = np.zeros((3, len(data)), bool)
    for i in range(3):
        again[i, i + 1:] = data[i + 1:] == data[: max(0, len(data) - i - 1)]
    word = (data > 127) | ((data >= 48) & (data <= 57)) | ((data >= 97) & (data <= 122)) | (data == 0)
    return np.flatnonzero(~np.where(data == 32, again[0], again.all(axis=0) & ~word))


def _squeeze(text: bytes) -> bytes:
    data = np.frombuffer(text.translate(PLAIN), np.uint8)
    return data[squeezed(data)].tobytes()


def _slot(packed: np.ndarray) -> np.ndarray:
    return ((packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def align(item: np.ndarray, region: np.ndarray) -> tuple[int, int]:
    """Fewest edits that turn the item into some part of the region, and where that part ends.

    Only diagonals within the region's surplus length are filled.
    """
    width = len(region) - len(item) + 1
    if width < 1:
        return len(item), len(region)
    step = np.arange(width)
    cost = np.zeros(width, np.int64)
    for i, byte in enumerate(item):
        changed = cost + (region[i: i + width] != byte)
        changed[:-1] = np.minimum(changed[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(changed - step) + step
    best = int(cost.argmin())
    return int(cost[best]), len(item) + best


def part_edits(item: np.ndarray, data: np.ndarray, first: int, width: int) -> np.ndarray:
    """Fewest edits for each part of ``PART_BYTES`` of the item, on ``width`` diagonals from ``first`` on."""
    at = first + np.arange(len(item))[:, None] + np.arange(width)
    inside = (at >= 0) & (at < len(data))
    differs = (~inside | (data[np.where(inside, at, 0)] != item[:, None])).astype(np.int16)
    parts, step = len(item) - PART_BYTES + 1, np.arange(width, dtype=np.int16)
    cost = np.zeros((parts, width), np.int16)
    for i in range(PART_BYTES):
        changed = cost + differs[i: i + parts]
        changed[:, :-1] = np.minimum(changed[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(changed - step, axis=1) + step
    return cost.min(axis=1)


def word_edges(data: np.ndarray) -> np.ndarray:
    """Whether each place, the end included, is not within a word.

    Words are made of ASCII letters and digits and two-byte characters; scripts of
    longer characters mostly don't part words, so each of their characters is one.
    """
    two = (data >= 0xC3) & (data <= 0xDF)
    word = two | ((data >= 48) & (data <= 57)) | ((data >= 97) & (data <= 122))
    word[1:] |= two[:-1]
    edges = np.ones(len(data) + 1, bool)
    edges[1:-1] = ~(word[:-1] & word[1:])
    return edges


class Texts:
    """Texts that are searched together."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(GAP.join(texts).translate(PLAIN), np.uint8)
        lengths = np.array([len(t) for t in texts], np.int64)
        ends = np.cumsum(lengths + len(GAP)) - len(GAP)
        self.origin, self.first = squeezed(data), ends - lengths
        self.data = data[self.origin]
        self.begins, self.ends = np.searchsorted(self.origin, self.first), np.searchsorted(self.origin, ends)

    def original(self, t: int, start: int, end: int) -> tuple[int, int]:
        """A part of the squeezed text ``t`` as places in the text itself."""
        places = self.origin[self.begins[t] + start: self.begins[t] + end]
        return int(places[0] - self.first[t]), int(places[-1] - self.first[t]) + 1

    def between(self, low: int, high: int) -> range:
        """The texts that have bytes in ``[low, high)``."""
        return range(int(np.searchsorted(self.ends, low, "right")), int(np.searchsorted(self.begins, high, "left")))

    def place(self, t: int, item: np.ndarray, low: int, high: int, budget: int) -> tuple[int, int, int] | None:
        """``(start, end, edits)`` of the item in text ``t`` between two places of the data, if within the budget."""
        begin, last = int(self.begins[t]), int(self.ends[t])
        start, end = max(low, begin), min(high, last)
        # Padding lets an item at the very edge of a text lose or gain bytes.
        region = np.pad(self.data[start:end], budget)
        edits, stop = align(item, region)
        if edits > budget:
            return None
        length = align(item[::-1], region[:stop][::-1])[1]
        place = start - budget - begin
        return max(0, place + stop - length), min(place + stop, last - begin), edits


class ItemIndex:
    """The q-grams of a block of benchmark items, and the hashes of short ones."""

    def __init__(self, items: list[tuple[int, bytes]]):
        plain = [(i, _squeeze(t)) for i, t in items]
        self.short: dict[bytes, list[int]] = {}
        for i, t in plain:
            if len(t) < LEAST_ITEM_BYTES and t.strip():
                self.short.setdefault(t.strip(), []).append(i)
        self.hashes: dict[int, np.ndarray] = {}
        for n in {len(t) for t in self.short}:
            same = np.frombuffer(b"".join(t for t in self.short if len(t) == n), np.uint8)
            starts = np.arange(0, len(same), n)
            self.hashes[n] = PartHashes(same)(starts, starts + n)
        plain = [(i, t) for i, t in plain if len(t) >= LEAST_ITEM_BYTES]
        self.ids = [i for i, _ in plain]
        self.texts = [np.frombuffer(t, np.uint8) for _, t in plain]
        lengths = np.array([len(t) for t in self.texts], np.int64)
        self.edits = (lengths * EDIT_RATE).astype(np.int64)
        self.least = lengths + 1 - GRAM - GRAM * self.edits
        # No place of an item, with the bytes beside it that edits may lead to, is longer.
        self.reach = int((lengths + 4 * self.edits).max(initial=0)) + 8 * (PART_EDITS + 1)
        found = [grams(t) for t in self.texts]
        packed = np.concatenate([np.zeros(0, np.uint64), *found])
        order = np.argsort(packed, kind="stable")
        self.item = np.repeat(np.arange(len(found)), [len(g) for g in found])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in found)])[order]
        self.grams, self.starts = np.unique(packed[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(packed))
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[_slot(self.grams)] = True

    def shared(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Item, place in it and diagonal of every shared q-gram.

        They come in overlapping stretches of the text, so that every item lies
        whole in one of them; mostly one stretch is all.
        """
        packed = grams(data)
        at = np.flatnonzero(self.table[_slot(packed)])
        found = np.minimum(np.searchsorted(self.grams, packed[at]), len(self.grams) - 1)
        real = self.grams[found] == packed[at]
        at, found = at[real], found[real]
        counts = self.ends[found] - self.starts[found]
        so_far = np.cumsum(counts)
        first = 0
        while first < len(at):
            before = so_far[first] - counts[first]
            last = int(np.searchsorted(so_far, before + HITS, "right"))
            last = max(last, int(np.searchsorted(at, at[first] + 2 * self.reach)))
            n, held = counts[first:last], found[first:last]
            hit = np.arange(n.sum()) + np.repeat(self.starts[held] - np.cumsum(n) + n, n)
            yield self.item[hit], self.place[hit], np.repeat(at[first:last], n) - self.place[hit]
            if last >= len(at):
                return
            first = int(np.searchsorted(at, at[last - 1] - self.reach))

    def bands(self, item: np.ndarray, diagonal: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(item, first diagonal, number of diagonals)`` of the bands with enough q-grams for a whole item."""
        half = self.edits[item] + 1
        for offset in (0, 1):
            band = (diagonal + SHIFT + offset * half) // (2 * half)
            key, shared = np.unique((item << 40) | band, return_counts=True)
            enough = shared >= self.least[key >> 40]
            for k in key[enough]:
                i, b = int(k >> 40), int(k & ((1 << 40) - 1))
                h = int(self.edits[i]) + 1
                yield i, b * 2 * h - offset * h - SHIFT, 2 * h

    def part_bands(self, item: np.ndarray, place: np.ndarray, diagonal: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``(item, first diagonal, start, end)``: where in an item a band has enough q-grams for a part."""
        half = PART_EDITS + 1
        cell = (item << 40) | ((diagonal + SHIFT) // half)
        order = np.argsort(cell, kind="stable")
        key, starts, counts = np.unique(cell[order], return_index=True, return_counts=True)
        # Every two neighbouring cells are a band.
        both = counts.copy()
        both[:-1] += np.where(key[1:] == key[:-1] + 1, counts[1:], 0)
        for c in np.flatnonzero(both >= PART_GRAMS):
            i = int(key[c] >> 40)
            places = np.unique(place[order[starts[c]: starts[c] + both[c]]])
            first, last = places[: 1 - PART_GRAMS], places[PART_GRAMS - 1:]
            near = last - first <= PART_BYTES - GRAM
            if near.any() and len(self.texts[i]) >= PART_BYTES:
                # Edits may lead to diagonals beside those of the q-grams.
                yield (i, int(key[c] & ((1 << 40) - 1)) * half - SHIFT - PART_EDITS, max(0, int(last[near][0]) + GRAM - PART_BYTES),
                       min(len(self.texts[i]), int(first[near][-1]) + PART_BYTES))

    def find(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int, int]]:
        """``(text, item id, start, end, edits)`` for every item, or long part of one, that a text holds."""
        joined = Texts(texts)
        for t, i, start, end, edits in self.find_squeezed(joined):
            yield t, i, *joined.original(t, start, end), edits

    def find_squeezed(self, joined: Texts) -> Iterator[tuple[int, int, int, int, int]]:
        if self.short:
            yield from self.find_short(joined)
        if not self.texts:
            return
        found: dict[tuple[int, int], set[tuple[int, int, int]]] = {}
        parts: dict[tuple[int, int], set[tuple[int, int, int]]] = {}
        for item, place, diagonal in self.shared(joined.data):
            self.find_whole(joined, item, diagonal, found)
            self.find_parts(joined, item, place, diagonal, found, parts)
        for (t, i), spans in found.items():
            yield from ((t, self.ids[i], *span) for span in spans)
        for (t, i), spans in parts.items():
            whole = found.get((t, i), ())
            # Neighbouring bands and stretches may see less of the same part.
            yield from ((t, self.ids[i], *x) for x in spans if not any(y[0] <= x[0] and x[1] <= y[1] for y in whole) and not any(
                y[0] <= x[0] and x[1] <= y[1] and (y[1] - y[0], -y[2]) > (x[1] - x[0], -x[2]) for y in spans))

    def find_whole(self, joined: Texts, item: np.ndarray, diagonal: np.ndarray, found: dict) -> None:
        """Add the places of whole items to ``found``."""
        for i, first, width in self.bands(item, diagonal):
            budget = int(self.edits[i])
            low, high = first - budget, first + width + len(self.texts[i]) + budget
            for t in joined.between(low, high):
                span = joined.place(t, self.texts[i], low, high, budget)
                if span:
                    found.setdefault((t, i), set()).add(span)

    def find_parts(self, joined: Texts, item: np.ndarray, place: np.ndarray, diagonal: np.ndarray, found: dict, parts: dict) -> None:
        """Add the places of long parts of items to ``parts``."""
        for i, first, begin, end in self.part_bands(item, place, diagonal):
            width = 2 * (PART_EDITS + 1) + 2 * PART_EDITS
            slack = int(self.edits[i]) + width
            # Parts of an item that was found whole at this place say nothing new.
            if any(abs(first - int(joined.begins[t]) - start) <= slack
                   for t in joined.between(first + begin, first + end + width) for start, _, _ in found.get((t, i), ())):
                continue
            edits = part_edits(self.texts[i][begin:end], joined.data, first + begin, width)
            good = np.flatnonzero(edits <= PART_EDITS)
            for run in np.split(good, np.flatnonzero(np.diff(good) >= PART_BYTES) + 1) if len(good) else ():
                # The outermost parts reach beyond the quote by as many bytes as edits are left.
                head, tail = run[: 2 * PART_EDITS], run[: -2 * PART_EDITS - 1: -1]
                a = begin + int(head[edits[head].argmin()])
                b = max(a, begin + int(tail[edits[tail].argmin()])) + PART_BYTES
                budget = 2 * PART_EDITS * -(-(b - a) // PART_BYTES)
                t = joined.between(first + (a + b + width) // 2, first + (a + b + width) // 2 + 1)[0]
                span = joined.place(t, self.texts[i][a:b], first + a - budget, first + b + width + budget, budget)
                if span:
                    parts.setdefault((t, i), set()).add(span)

    def find_short(self, joined: Texts) -> Iterator[tuple[int, int, int, int, int]]:
        """The places of short items, from word edge to word edge."""
        hashes, edges = PartHashes(joined.data), word_edges(joined.data)
        places = np.flatnonzero(edges)
        for n, wanted in self.hashes.items():
            starts = places[places <= len(joined.data) - n]
            starts = starts[edges[starts + n]]
            for start in starts[np.isin(hashes(starts, starts + n), wanted)]:
                t = int(np.searchsorted(joined.ends, start, "right"))
                begin = int(start - joined.begins[t])
                for i in self.short.get(joined.data[start: start + n].tobytes(), ()):
                    yield t, i, begin, begin + n, 0


def item_blocks(items: Iterable) -> Iterator[list[tuple[int, bytes]]]:
    block, size = [], 0
    for item, text in items:
        block.append((item, bytes(text)))
        size += len(text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _find(index):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        for batch in batches:
            texts = [t.as_buffer().to_pybytes() for t in batch["text"]]
            start = 0
            while start < len(texts):
                end, size = start, 0
                while end < len(texts) and (size == 0 or size + len(texts[end]) <= TEXT_BLOCK):
                    size, end = size + len(texts[end]), end + 1
                found = list(items.find(texts[start:end]))
                ids = batch["id"].take(pa.array([start + f[0] for f in found], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array([f[i] for f in found], pa.int64()) for i in range(1, 5))],
                    names=["id", "item_id", "start", "end", "edits"])
                start = end
    return find


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
) -> DataFrame:
    """Where documents hold benchmark items, or long parts of them, with at most ``EDIT_RATE`` edits per byte.

    Case of A-Z, the kind and amount of white space, and the length of ruled
    lines don't count as edits, nor towards any length named here. Returns the id
    column, ``item_id``, ``start`` and ``end`` (UTF-8 bytes, end exclusive) and
    ``edits``, a row per place; clean documents have none. Where an item isn't whole,
    its parts count if every byte lies in a stretch of ``PART_BYTES`` within the edit
    rate. Items shorter than ``LEAST_ITEM_BYTES`` are found as whole words without
    edits, however common they are. NULL texts hold nothing, and NULL or blank items
    are never found.
    The benchmark is searched for in blocks of bounded size, one pass over the
    documents each, so it may be of any size.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.encode(text_col, "UTF-8").alias("text"))
    items = benchmark.select(F.col(item_col).cast("long"), F.encode("text", "UTF-8").alias("text")).where(
        F.octet_length("text") > 0).distinct()
    schema = f"id {texts.schema['id'].dataType.simpleString()}, item_id long, start long, end long, edits long"
    found = spark.createDataFrame([], schema)
    for block in item_blocks(items.toLocalIterator()):
        index = spark.sparkContext.broadcast(ItemIndex(block))
        found = found.unionByName(stored(texts.mapInArrow(_find(index), schema), "leaks"))
    return found.withColumnRenamed("id", id_col)
