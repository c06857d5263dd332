"""Find documents that share a long unbroken run of letters and digits with a benchmark item.

White space, punctuation and case don't count. Hashes of all runs of the least
length find the items that a text may share; the longest run of each such pair is
then found by halving, because texts that share a run share every shorter part of it.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm.decontaminate import item_blocks
from careflow.llm.hashing import PartHashes
from careflow.llm.storage import stored
from careflow.session import ship_package

OTHER = regex.compile(r"[^\p{L}\p{N}]+")
# No letter, so no run reaches over it.
BREAK = "\0"
# Characters that are searched together, unless one text has more.
BLOCK_CHARS = 1 << 20
SLOT = np.uint64(64 - 22)


def letters(text: str) -> str:
    """The text's letters and digits, composed and in lower case."""
    return OTHER.sub("", unicodedata.normalize("NFC", text).lower())


class Runs:
    """A text whose runs of any length have hashes."""

    def __init__(self, text: str):
        data = np.frombuffer(text.encode(), np.uint8)
        self.text = text
        self.starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        self.hashes = PartHashes(data)

    def of_length(self, n: int) -> np.ndarray:
        return self.hashes(self.starts[:-n], self.starts[n:])


def longest_shared(text: Runs, item: Runs, least: int) -> int:
    """The length of the longest run that both hold, or 0 if it is below ``least``."""
    def shared(n: int) -> bool:
        places = np.flatnonzero(np.isin(text.of_length(n), item.of_length(n)))
        return any(text.text[p: p + n] in item.text for p in places)

    low, high = least - 1, min(len(text.text), len(item.text))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if shared(middle) else (low, middle - 1)
    return low if low >= least else 0


class RunIndex:
    """Benchmark items by the hashes of their runs; items below ``min_length`` by the hash of their whole text."""

    def __init__(self, items: list[tuple[int, str]], min_length: int):
        self.items = [(item, Runs(text)) for item, text in items]
        by_length: dict[int, list[tuple[np.ndarray, int]]] = {}
        for i, (_, runs) in enumerate(self.items):
            n = min(min_length, len(runs.text))
            by_length.setdefault(n, []).append((np.unique(runs.of_length(n)), i))
        self.tables = {}
        for n, found in by_length.items():
            hashes = np.concatenate([h for h, _ in found])
            order = np.argsort(hashes)
            seen = np.zeros(1 << 22, bool)
            seen[hashes >> SLOT] = True
            self.tables[n] = hashes[order], np.concatenate([np.full(len(h), i) for h, i in found])[order], seen

    def find(self, texts: list[str]) -> Iterator[tuple[int, int, int, bool]]:
        """``(text, item id, length of the longest shared run, whether it is the whole item)``."""
        joined = Runs(BREAK.join(texts))
        ends = np.cumsum([len(t) + 1 for t in texts])
        for n, (hashes, owners, seen) in self.tables.items():
            if len(joined.text) < n:
                continue
            runs = joined.of_length(n)
            places = np.flatnonzero(seen[runs >> SLOT])
            first = np.searchsorted(hashes, runs[places])
            real = hashes[np.minimum(first, len(hashes) - 1)] == runs[places]
            places, first = places[real], first[real]
            for part in np.split(np.arange(len(places)), np.flatnonzero(np.diff(np.searchsorted(ends, places, "right"))) + 1):
                if len(part):
                    t = int(np.searchsorted(ends, places[part[0]], "right"))
                    for i, length in self.longest(joined, runs, places[part], np.unique(first[part]), hashes, owners, n):
                        yield t, self.items[i][0], length, length == len(self.items[i][1].text)

    def longest(self, joined, runs, places, first, hashes, owners, n) -> Iterator[tuple[int, int]]:
        """Items that share the runs at ``places`` of one text, with the longest run of each."""
        last = np.searchsorted(hashes, hashes[first], "right")
        for i in np.unique(np.concatenate([owners[a:b] for a, b in zip(first, last, strict=True)])):
            item = self.items[i][1]
            held = places[np.isin(runs[places], item.of_length(n))]
            # Places in a row make up one stretch, and no shared run reaches out of it.
            stretches = np.split(held, np.flatnonzero(np.diff(held) > 1) + 1)
            text = BREAK.join(dict.fromkeys(joined.text[s[0]: s[-1] + n] for s in stretches if len(s)))
            length = longest_shared(Runs(text), item, n)
            if length:
                yield int(i), length


def _find(index):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, size = [], 0
            for row, text in enumerate(batch["text"]):
                block.append(letters(text.as_py()))
                size += len(block[-1])
                if size >= BLOCK_CHARS or row == batch.num_rows - 1:
                    found = list(index.value.find(block))
                    ids = batch["id"].take(pa.array([row + 1 - len(block) + f[0] for f in found], pa.int64()))
                    yield pa.RecordBatch.from_arrays([
                        ids, pa.array([f[1] for f in found], pa.int64()), pa.array([f[2] for f in found], pa.int32()),
                        pa.array([f[3] for f in found], pa.bool_())], names=["id", "item_id", "shared_length", "is_whole"])
                    block, size = [], 0
    return find


def shared_runs(
    docs: DataFrame, benchmark: DataFrame, min_length: int = 50, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
) -> DataFrame:
    """Each document and benchmark item that share a run of at least ``min_length`` letters and digits.

    Returns the id column, ``item_id``, ``shared_length`` (the longest run) and ``is_whole``.
    A shorter item counts if a document holds it whole. NULL texts and items without a
    letter or digit share nothing; rows that repeat an id count as one. The benchmark
    is searched for in blocks of bounded size, one pass over the documents each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.where("text IS NOT NULL").select(F.col(item_col).cast("long"), F.encode("text", "UTF-8")).distinct()
    schema = f"id {texts.schema['id'].dataType.simpleString()}, item_id long, shared_length int, is_whole boolean"
    found = spark.createDataFrame([], schema)
    for block in item_blocks(items.toLocalIterator()):
        plain = [(item, text) for item, text in ((item, letters(raw.decode())) for item, raw in block) if text]
        if plain:
            index = spark.sparkContext.broadcast(RunIndex(plain, min_length))
            found = found.unionByName(stored(texts.mapInArrow(_find(index), schema), "shared-runs"))
    return found.groupBy("id", "item_id").agg(
        F.max("shared_length").alias("shared_length"), F.bool_or("is_whole").alias("is_whole")).withColumnRenamed("id", id_col)
