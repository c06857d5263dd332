"""Phrases whose words occur together far more often than by chance."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.llm.running import group_ranks
from careflow.llm.storage import stored
from careflow.session import ship_package

SCALE = 1_000_000
WINDOWS = pa.schema([("head", pa.string()), ("tail", pa.string()), ("f", pa.int64())])
# Bytes of text whose equal windows a task combines at once.
TOGETHER = 8_000_000
# Rows in a batch that is handed on.
ROWS = 10_000
# Rows of one head that a task holds before it combines equal ones.
COMBINED_ROWS = 2_000_000
BLANK, PIECE_END = 0x20, 0x0A
# Lower-cases A to Z, and leaves one sign for all blanks and one for all ends of a piece.
FOLDED = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0B\x0C\r", b"abcdefghijklmnopqrstuvwxyz " + bytes([PIECE_END]) * 9)


def _numbered(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The different ``values`` in order, after an empty one, and the place of every value among them."""
    coded = values.dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    places = np.empty(len(order), np.int32)
    places[order] = np.arange(1, len(order) + 1, dtype=np.int32)
    return pa.concat_arrays([pa.array([""], values.type), coded.dictionary.take(pa.array(order))]), places[coded.indices.to_numpy()]


def _windows(texts: list[bytes], langs: pa.Array, longest: int) -> Iterator[pa.RecordBatch]:
    """How often every phrase follows, as ``head`` (words, line end, language), ``tail`` (last word) and ``f``.

    A window counts for its head as well, so only every other length needs windows.
    """
    text = np.frombuffer(b"\n".join([*texts, b""]).translate(FOLDED), np.uint8)
    inside = (text != BLANK) & (text != PIECE_END)
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    n = len(starts)
    words, word = _numbered(pa.LargeStringArray.from_buffers(
        n, pa.py_buffer(np.append(0, np.cumsum(sizes))), pa.py_buffer(text[inside])))
    piece = np.searchsorted(np.flatnonzero(text == PIECE_END), starts).astype(np.int32)
    tongues, tongue = _numbered(langs)
    tongue = tongue[np.searchsorted(np.cumsum([len(x) + 1 for x in texts]), starts, side="right")]
    del text, inside, edges, starts, sizes
    nothing, space, line_end = (pa.scalar(x, pa.large_string()) for x in ("", " ", "\n"))
    for size in [*range(longest, 0, -2), 0]:
        heads = max(size - 1, min(size, 1))
        at = np.arange(n - max(heads - 1, 0), dtype=np.int32)
        at = at[piece[at + max(heads - 1, 0)] == piece[at]]
        columns = [word[at + i] for i in range(heads)] + [tongue[at]]
        if size > 1:
            last = np.minimum(at + heads, n - 1)
            columns.append(np.where((last == at + heads) & (piece[last] == piece[at]), word[last], np.int32(0)))
        # One number for each window, in the order of its words, so that neighbours compress well.
        key, room = np.zeros(len(at), np.int64), 1
        for column in columns:
            several = int(column.max(initial=0)) + 1
            if room * several >= 2**63:
                different, key = np.unique(key, return_inverse=True)
                room = len(different)
            key, room = key * several + column, room * several
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        f = np.diff(first, append=len(key))
        order, key = order[first], None
        for i in range(0, len(first), ROWS):
            one = order[i:i + ROWS]
            phrase = [words.take(pa.array(column[one])) for column in columns[:heads]]
            phrase = pc.binary_join_element_wise(*phrase, space) if phrase else nothing
            head = pc.binary_join_element_wise(phrase, tongues.take(pa.array(columns[heads][one])), line_end)
            tail = words.take(pa.array(columns[-1][one] if size > 1 else np.zeros(len(one), np.int64)))
            yield pa.RecordBatch.from_arrays([head.cast(pa.string()), tail.cast(pa.string()), pa.array(f[i:i + ROWS])], schema=WINDOWS)


def _find_windows(longest: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, langs, size = [], [], 0
        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                texts.append(text)
                langs.append(lang)
                size += len(text)
                if size >= TOGETHER:
                    yield from _windows(texts, pa.array(langs, pa.large_string()), longest)
                    texts, langs, size = [], [], 0
        if texts:
            yield from _windows(texts, pa.array(langs, pa.large_string()), longest)
    return find


def _combined(table: pa.Table) -> pa.Table:
    """Equal windows as one."""
    return table.group_by(["head", "tail"], use_threads=False).aggregate([("f", "sum")]).rename_columns(WINDOWS.names)


def _frequent(least: int):
    """Heads and windows seen ``least`` times or more, from windows in the order of ``key``, a hash of their heads."""
    def counted(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(parts)
        key, f = table["key"].to_numpy(), table["f"].to_numpy()
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        often = np.add.reduceat(f, first) >= least
        whole = _combined(table.filter(pa.array(np.repeat(often, np.diff(first, append=len(key))))))
        heads = whole.group_by("head", use_threads=False).aggregate([("f", "sum")]).rename_columns(["head", "f"])
        heads = heads.append_column("tail", pa.repeat("", len(heads))).select(WINDOWS.names)
        found = pa.concat_tables([heads, whole.filter(pc.field("tail") != "")])
        yield from found.filter(pc.field("f") >= least).to_batches()

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows, newest = [], 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            key = batch["key"].to_numpy()
            # The last head may go on in the next batch.
            cut = int(np.searchsorted(key, key[-1]))
            if cut or (waiting and key[0] != newest):
                yield from counted([*waiting, batch.slice(0, cut)])
                waiting, rows = [], 0
            waiting.append(batch.slice(cut))
            rows, newest = rows + batch.num_rows - cut, key[-1]
            if rows >= COMBINED_ROWS:
                one = _combined(pa.Table.from_batches(waiting))
                one = one.append_column("key", pa.array(np.full(len(one), newest)))
                waiting, rows = one.select(batch.schema.names).cast(batch.schema).to_batches(), 0
        if waiting:
            yield from counted(waiting)
    return keep


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """Every phrase of up to ``longest`` words that a language has ``least`` times or more.

    Windows of the longest size are dealt out by all but their last word, so
    one task sees all windows of a head and can count both. Most heads are too
    rare for any result; sorted by a hash, they are dropped before their words are
    compared. Returns ``lang, phrase, words, f``; the row without words counts
    all words of the language.
    """
    ship_package(docs.sparkSession)
    windows = docs.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text")
    ).mapInArrow(_find_windows(longest), "head string, tail string, f long")
    found = (
        windows.repartition("head").withColumn("key", F.xxhash64("head")).sortWithinPartitions("key")
        .mapInArrow(_frequent(least), "head string, tail string, f long")
    )
    head = F.substring_index("head", "\n", 1)
    phrase = F.when(F.col("tail") == "", head).otherwise(F.concat_ws(" ", head, "tail"))
    return found.select(
        F.expr("substring(head, locate('\n', head) + 1)").alias("lang"), phrase.alias("phrase"),
        F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " "))).alias("words"), "f")


def _product(*factors: Column) -> Column:
    """An exact product of whole numbers, of up to 38 digits."""
    out = factors[0].cast("decimal(19,0)")
    for factor in factors[1:]:
        out = (out * factor.cast("decimal(19,0)")).cast("decimal(38,0)")
    return out


def _parts(phrase: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, share: int = 50) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of every language that hold together best.

    A phrase's score is that of its weakest cut: a million times the square of
    its count, over the product of its two parts' counts. Phrases seen fewer
    than ``least`` times don't count, nor do those found inside a longer phrase
    that makes up ``share`` percent of their occurrences. ``docs`` needs
    ``text`` (NULL counts as empty) and ``lang`` (NULL becomes ``und``); a phrase
    doesn't cross punctuation or line ends. Returns ``lang, rank, phrase, a, l,
    r, n, score``: the counts of the phrase, of the parts of its weakest cut
    and of all words of the language.
    """
    counts = stored(phrase_counts(docs, longest, least), "phrases")
    candidates = counts.where("words > 1").withColumnRenamed("f", "a")
    cut, words = F.col("cut"), F.col("words")
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), words - 1))).select(
        "lang", "phrase", "a", "cut",
        _parts(F.col("phrase"), F.lit(1), cut).alias("left"),
        _parts(F.col("phrase"), cut + 1, words - cut).alias("right"))

    def of_part(part: str, name: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(name))

    both = cuts.join(of_part("left", "l"), ["lang", "left"]).join(of_part("right", "r"), ["lang", "right"])
    scored = (
        both.withColumn("x", _product(F.col("a"), F.col("a"), F.lit(SCALE))).withColumn("y", _product(F.col("l"), F.col("r")))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("x div y").alias("score"), "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    )
    inner = candidates.where("words > 2").select(
        "lang", F.col("a").alias("longer"), "phrase", "words", F.explode(F.sequence(F.lit(2), words - 1)).alias("length"))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), words - F.col("length") + 1))).select(
        "lang", _parts(F.col("phrase"), F.col("start"), F.col("length")).alias("phrase"), "longer")
    covered = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    left = scored.join(covered, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * share)).drop("longer")
    totals = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    best = group_ranks(left, "lang", [-F.col("score"), -F.col("a"), F.col("phrase")]).where(F.col("rank") < top)
    return best.select("row.*", (F.col("rank") + 1).alias("rank")).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
