"""The real medication stock: updates and withdrawals replayed together, in time order.

An update sets the stock; a withdrawal is granted or refused by the rules of
:mod:`careflow.operators.ledger`. An event's time never runs backwards: it is
the latest ``ts`` among its feed's events for the medication up to its own
``seq``.

Plan. Two range shuffles: the first orders each feed by ``seq`` to find the
event times, the second orders all events by time. In both, a busy medication
is spread over many partitions in order, and what a partition must know of
those before it is one row each, chained on the driver. An update starts the
stock anew, so only the events before a partition's first update depend on
earlier partitions at all; for those the ledger's summaries apply.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careflow.operators.ledger import (
    _SUMMARY_SCHEMA, DEFAULT_PROBE_STATES, OK, _arrow_schema, _resolve_starts, _step, _summarise)
from careflow.session import checkpoint_root, partitions_for, ship_package

STOCK, UPDATE, REQUEST = 0, 1, 2

_BATCH_BYTES, _NO_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch", str(2**31 - 1)

_TIMED = "medication_id long, kind int, seq long, ts timestamp_ntz, at timestamp_ntz, value int"
_LAST = "pid int, first_id long, first_kind int, last_id long, last_kind int, latest long, one_run boolean"

EVENTS_SCHEMA = T.StructType([
    T.StructField("medication_id", T.LongType()),
    T.StructField("kind", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("at", T.TimestampNTZType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("granted", T.BooleanType()),
    T.StructField("stock_before", T.IntegerType()),
    T.StructField("stock_after", T.IntegerType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("outs", T.LongType()),
    T.StructField("place", T.LongType()),
])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch as one binary value."""
    for batch in batches:
        if batch.num_rows:
            packed = pa.BufferOutputStream()
            with pa.ipc.new_stream(packed, batch.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as writer:
                writer.write_batch(batch)
            yield pa.RecordBatch.from_arrays([pa.array([packed.getvalue().to_pybytes()], pa.binary())], names=["packed"])


def _over_packed(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``work`` for the rows that :func:`_ordered` packed."""
    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch["packed"]:
                yield from pa.ipc.open_stream(packed.as_buffer())

    return lambda batches: work(unpacked(batches))


def _ordered(rows: DataFrame, keys: list[str], partitions: int) -> DataFrame:
    """Rows in partitions that together follow one order, written so that later passes see the same ones.

    ``part`` numbers the partitions. Tasks read it from the rows, because their
    own number changes when the result is part of a union. The rows are written
    in packed batches, which cross to Python much faster than single rows; read
    them with :func:`_over_packed`. Meanwhile the session measures no batches in
    bytes, as it would do anew for every row; their number of rows bounds them.
    """
    conf = rows.sparkSession.conf
    ordered = (
        rows.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys).withColumn("part", F.spark_partition_id())
        .mapInArrow(_pack, "packed binary"))
    ordered.persist(StorageLevel.MEMORY_AND_DISK)
    limit = conf.get(_BATCH_BYTES, None)
    conf.set(_BATCH_BYTES, _NO_LIMIT)
    try:
        written = ordered.checkpoint(eager=True)
    finally:
        conf.set(_BATCH_BYTES, limit) if limit else conf.unset(_BATCH_BYTES)
    ordered.unpersist()
    return written


def _feed_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Medications and kinds of a batch, and where one of them changes."""
    ids, kinds = batch["medication_id"].to_numpy(), batch["kind"].to_numpy()
    return ids, kinds, np.flatnonzero((np.diff(ids) != 0) | (np.diff(kinds) != 0)) + 1


def _latest_of_last_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per partition: its first and last run, and the latest time in the last one."""
    first = last = latest = part = None
    one_run = True
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, kinds, cuts = _feed_runs(batch)
        times = batch["ts"].cast(pa.int64()).to_numpy()
        first, part = first or (int(ids[0]), int(kinds[0])), batch["part"][0].as_py()
        one_run = one_run and not len(cuts) and last in (None, (ids[0], kinds[0]))
        same = last == (ids[-1], kinds[-1]) and not len(cuts)
        newest = int(times[cuts[-1] if len(cuts) else 0:].max())
        last, latest = (int(ids[-1]), int(kinds[-1])), max(latest, newest) if same else newest
    if first:
        yield pa.RecordBatch.from_pylist([dict(zip(
            ["pid", "first_id", "first_kind", "last_id", "last_kind", "latest", "one_run"],
            [part, *first, *last, latest, one_run]))], schema=pa.schema([
                ("pid", pa.int32()), ("first_id", pa.int64()), ("first_kind", pa.int32()), ("last_id", pa.int64()),
                ("last_kind", pa.int32()), ("latest", pa.int64()), ("one_run", pa.bool_())]))


def _event_times(feeds: DataFrame, partitions: int) -> DataFrame:
    """Each event once, with ``at``: the latest ``ts`` of its feed and medication up to its ``seq``."""
    events = _ordered(feeds, ["medication_id", "kind", "seq"], partitions)
    carried: dict[int, int] = {}
    before = None
    for row in sorted(events.mapInArrow(_over_packed(_latest_of_last_run), _LAST).collect(), key=lambda r: r["pid"]):
        latest = row["latest"]
        if before and (before["last_id"], before["last_kind"]) == (row["first_id"], row["first_kind"]):
            carried[row["pid"]] = before["latest"]
            latest = max(latest, before["latest"]) if row["one_run"] else latest
        before = {**row.asDict(), "latest": latest}

    def timed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = latest = last_seq = None
        for batch in batches:
            if not batch.num_rows:
                continue
            latest = carried.get(batch["part"][0].as_py()) if last is None else latest
            ids, kinds, cuts = _feed_runs(batch)
            runs = np.zeros(len(ids), dtype=np.int64)
            runs[cuts] = 1
            runs = runs.cumsum()
            times = batch["ts"].cast(pa.int64()).to_numpy().copy()
            if latest is not None and last in (None, (ids[0], kinds[0])):
                times[0] = max(times[0], latest)
            at = pd.Series(times).groupby(runs).cummax().to_numpy()
            # Copies of an event stand next to each other, always in one partition; the first counts.
            seqs = batch["seq"].to_numpy()
            new = np.r_[last != (ids[0], kinds[0]) or last_seq != seqs[0], np.diff(seqs) != 0]
            new[cuts] = True
            last, latest, last_seq = (ids[-1], kinds[-1]), int(at[-1]), seqs[-1]
            yield pa.RecordBatch.from_arrays(
                [batch["medication_id"], batch["kind"], batch["seq"], batch["ts"], pa.array(at).cast(pa.timestamp("us")),
                 batch["value"]], names=["medication_id", "kind", "seq", "ts", "at", "value"]).filter(pa.array(new))

    return events.mapInArrow(_over_packed(timed), _TIMED)


def _as_ledger_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Events in the ledger's terms: every row that sets the stock opens a run of its own."""
    run = place = 0
    for batch in batches:
        resets = batch["kind"].to_numpy() != REQUEST
        runs = run + np.cumsum(resets)
        n = batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(runs, pa.int64()), pa.array(np.where(resets, 0, 1), pa.int32()),
             pa.array(np.arange(place, place + n)), batch["value"], batch["value"]],
            names=["medication_id", "kind", "seq", "amount", "stock"])
        place += n
        run = int(runs[-1]) if n else run


def _stocks(kinds: np.ndarray, values: pa.Array, stock: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stock after each event, where it is NULL, and which requests are granted, from the ``stock`` before the first.

    Between two rows that set the stock, requests add up until the first that
    may be refused or has no amount. Only from there on they are taken one by one.
    """
    resets, empty = kinds != REQUEST, values.is_null().to_numpy(zero_copy_only=False)
    amounts = values.fill_null(0).to_numpy().astype(np.int64)
    spent = np.cumsum(np.where(resets, 0, amounts))
    # The row that set the stock last; -1 stands for the stock before the first row.
    last = np.maximum.accumulate(np.where(resets, np.arange(len(kinds)), -1))
    missing = np.where(last < 0, stock is None, empty[last])
    after = np.where(last < 0, stock or 0, amounts[last] + spent[last]) - spent
    after[missing] = 0
    granted = ~resets & ~missing
    doubtful = np.cumsum(granted & (empty | (after < 0)))
    single = np.flatnonzero(granted & (doubtful > np.where(last < 0, 0, doubtful[last])))
    if len(single):
        begins = np.r_[True, (np.diff(single) > 1)]
        before = np.where(single > 0, after[single - 1], stock or 0)
        stocks, accepted = [], []
        for begin, earlier, amount in zip(begins.tolist(), before.tolist(), values.take(pa.array(single)).to_pylist()):
            if begin:
                stock = earlier
            status, _, left = _step(True, stock, amount)
            if status == OK:
                stock = left
            accepted.append(status == OK)
            stocks.append(stock)
        granted[single] = accepted
        missing[single] = [s is None for s in stocks]
        after[single] = [s or 0 for s in stocks]
    return after, missing, granted


def stock_events(
    medications: DataFrame, updates: DataFrame, requests: DataFrame, partitions: int | None = None,
    probe_states: int = DEFAULT_PROBE_STATES,
) -> DataFrame:
    """Every event of the stock in order, with the stock before and after it.

    ``kind`` is 0 for a medication's first stock (``at`` is NULL), 1 for an
    update and 2 for a withdrawal request, whose ``granted`` tells its outcome.
    ``value`` is the stock set or the amount asked for. Rows of a feed with
    equal ``seq`` are one event; those of a NULL or unknown medication are
    ignored. ``part`` and ``outs`` number the times a medication ran out, see
    :func:`stockouts`; ``place`` grows from event to event. The result is that of a plain loop under any partitioning.
    """
    spark = medications.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    n = partitions or partitions_for(medications, updates, requests)
    known = medications.select("medication_id")

    def feed(rows: DataFrame, kind: int, value: str) -> DataFrame:
        return rows.join(known, "medication_id", "left_semi").select(
            F.col("medication_id").cast("long"), F.lit(kind).alias("kind"), F.col("seq").cast("long"),
            F.col("ts").cast("timestamp_ntz"), F.col(value).cast("int").alias("value"))

    feeds = feed(updates, UPDATE, "dosage").unionByName(feed(requests, REQUEST, "amount"))
    first = medications.select(
        F.col("medication_id").cast("long"), F.lit(STOCK).alias("kind"), F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("timestamp_ntz").alias("ts"), F.lit(None).cast("timestamp_ntz").alias("at"),
        F.col("dosage").cast("int").alias("value"))
    events = _ordered(first.unionByName(_event_times(feeds, n)), ["medication_id", "at", "kind", "seq"], n)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span: dict[str, int] = {}

        def seen() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    span.setdefault("pid", batch["part"][0].as_py())
                    span.setdefault("first_mid", batch["medication_id"][0].as_py())
                    span["last_mid"] = batch["medication_id"][batch.num_rows - 1].as_py()
                    yield batch

        row = _summarise(0, _as_ledger_rows(seen()), probe_states)
        if row is not None:
            row |= span
            yield pa.RecordBatch.from_pylist([row], schema=_arrow_schema(_SUMMARY_SCHEMA))

    summaries = {r["pid"]: r.asDict() for r in events.mapInArrow(_over_packed(summarise), _SUMMARY_SCHEMA).collect()}

    def evaluate(pending: dict) -> dict:
        wanted = dict(pending)

        def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pid = stock = None
            for batch in batches:
                if batch.num_rows and pid is None:
                    pid = batch["part"][0].as_py()
                    stock = wanted.get(pid, (True, None))[1]
                for amount in batch["value"].to_pylist() if pid in wanted else ():
                    status, _, after = _step(True, stock, amount)
                    stock = after if status == OK else stock
            if pid in wanted:
                yield pa.RecordBatch.from_arrays([pa.array([pid], pa.int32()), pa.array([stock], pa.int64())], names=["pid", "stock"])

        return {r["pid"]: (True, r["stock"]) for r in events.mapInArrow(_over_packed(exact), "pid int, stock long").collect()}

    _, ends = _resolve_starts(summaries, evaluate)
    order = sorted(summaries)
    starts = {pid: ends[earlier][1] for earlier, pid in zip(order, order[1:])}
    schema = _arrow_schema(EVENTS_SCHEMA)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stock, medication, outs, place = None, None, 0, 0
        for batch in batches:
            part = batch["part"][0].as_py()
            if medication is None:
                stock, place = starts.get(part), part << 40
            ids, kinds = batch["medication_id"].to_numpy(), batch["kind"].to_numpy()
            after, missing, granted = _stocks(kinds, batch["value"], stock)
            before = np.r_[stock or 0, after[:-1]]
            unseen = np.r_[stock is None, missing[:-1]] | (kinds == STOCK)
            # A medication's count of times out of stock starts anew with its first event.
            runs_out = (missing | (after <= 0)) & ((kinds == STOCK) | (~unseen & (before > 0)))
            counted = np.cumsum(runs_out)
            new = np.r_[ids[0] != medication, np.diff(ids) != 0]
            firsts = np.maximum.accumulate(np.where(new, np.arange(len(ids)), -1))
            periods = counted - np.where(firsts < 0, -outs, (counted - runs_out)[firsts])
            yield pa.RecordBatch.from_arrays(
                [*[batch[name] for name in ("medication_id", "kind", "seq", "ts", "at", "value")],
                 pa.array(granted, mask=kinds != REQUEST), pa.array(before, pa.int32(), mask=unseen),
                 pa.array(after, pa.int32(), mask=missing), batch["part"], pa.array(periods, pa.int64()),
                 pa.array(np.arange(place, place + len(ids)))], schema=schema)
            stock, medication = None if missing[-1] else int(after[-1]), ids[-1]
            outs, place = int(periods[-1]), place + len(ids)

    return events.mapInArrow(_over_packed(fold), EVENTS_SCHEMA)


def replayed_stock(medications: DataFrame, events: DataFrame) -> DataFrame:
    """The medications table after all events, with how many updates and granted and refused requests each had."""
    def count(condition: Column, name: str) -> Column:
        return F.count_if(F.coalesce(condition, F.lit(False))).alias(name)

    last = events.groupBy("medication_id").agg(
        F.max_by("stock_after", "place").alias("dosage"),
        count(F.col("kind") == UPDATE, "updates"), count(F.col("granted"), "granted"), count(~F.col("granted"), "refused"))
    return medications.select("medication_id", "medication_name").join(last, "medication_id").select(
        "medication_id", "medication_name", "dosage", "updates", "granted", "refused")


def stock_changes(medications: DataFrame, events: DataFrame) -> DataFrame:
    """Change log rows, with their ``source``, of the events that took the stock from one value to another."""
    names = medications.select("medication_id", F.col("medication_name").alias("name"))
    return events.where("kind > 0 AND stock_before <> stock_after").join(names, "medication_id").select(
        F.when(F.col("kind") == UPDATE, "update").otherwise("withdrawal").alias("source"), "seq", "medication_id", "name",
        F.col("stock_before").alias("dosage_before"), F.col("stock_after").alias("dosage_after"), F.col("ts").alias("change_time"))


def stockouts(events: DataFrame) -> DataFrame:
    """Every period in which a medication's stock was NULL, 0 or below, with the requests refused meanwhile.

    Returns ``medication_id, period`` (from 1), ``out_from`` (NULL if out from
    the start), ``out_until`` (NULL if still out), ``refused`` and
    ``units_refused``. Every event knows how often its medication had run out
    since its partition began; adding the counts of the partitions before, one
    row each, numbers the periods without gathering a medication.
    """
    out_before = F.col("stock_before").isNull() | (F.col("stock_before") <= 0)
    out_after = F.col("stock_after").isNull() | (F.col("stock_after") <= 0)
    begins = out_after & ((F.col("kind") == STOCK) | ~out_before)
    ends = (F.col("kind") != STOCK) & out_before & ~out_after
    refused = out_before & (F.col("kind") == REQUEST) & ~F.col("granted")
    earlier = Window.partitionBy("medication_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = events.groupBy("medication_id", "part").agg(F.max("outs").alias("outs")).select(
        "medication_id", "part", F.coalesce(F.sum("outs").over(earlier), F.lit(0)).alias("offset"))
    # The event that ends a period still carries that period's number.
    return (
        events.where(begins | ends | refused)
        .groupBy("medication_id", "part", "outs").agg(
            F.min(F.when(begins, F.col("at"))).alias("out_from"), F.max(F.when(ends, F.col("at"))).alias("out_until"),
            F.count_if(refused).alias("refused"), F.sum(F.when(refused & (F.col("value") > 0), F.col("value")).otherwise(0)).alias("units"))
        .join(offsets, ["medication_id", "part"])
        .groupBy("medication_id", (F.col("outs") + F.col("offset")).alias("period")).agg(
            F.min("out_from").alias("out_from"), F.max("out_until").alias("out_until"),
            F.sum("refused").alias("refused"), F.sum("units").alias("units_refused"))
    )


def stock_on_mornings(events: DataFrame, asked: DataFrame) -> DataFrame:
    """The stock at 00:00 of each asked ``(medication_id, day)``, left by the last event before.

    Each day's last event is found first, so that what is carried from day to
    day within a medication is no longer than the calendar. Medications
    without events are not returned.
    """
    closing = events.groupBy("medication_id", F.date_add(F.col("at").cast("date"), 1).alias("day")).agg(
        F.max_by(F.struct("stock_after"), F.struct("at", "kind", "seq")).alias("left"))
    both = closing.unionByName(asked.distinct(), allowMissingColumns=True)
    so_far = Window.partitionBy("medication_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        both.groupBy("medication_id", "day").agg(F.first("left", True).alias("left"), F.bool_or(F.col("left").isNull()).alias("is_asked"))
        .withColumn("last", F.last("left", True).over(so_far))
        .where("is_asked AND last IS NOT NULL").select("medication_id", "day", F.col("last.stock_after").alias("stock"))
    )
