"""Write and read WARC files, compressed with gzip, as tables of records.

Spark splits the files at blank lines and hands every file to one task in order; there
the records are put together by their stated lengths, one at a time, so that
neither the size of a file nor blank lines within a record matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm.fixity import END
from careflow.session import ship_package

BLANK = END.encode()
NEXT = BLANK + b"WARC/"
SCHEMA = "archive string, offset long, headers map<string,string>, body_start int, record binary"
# Records of one output batch have about this many bytes.
BATCH_BYTES = 1 << 23


def write_archives(records: DataFrame, folder: str) -> None:
    """Write ``record`` texts, as :func:`~careflow.llm.fixity.warc_records` gives them, into one file for each ``archive``."""
    (records.select("archive", "offset", F.expr(f"left(record, char_length(record) - {len(END)})").alias("value"))
        .repartition("archive").sortWithinPartitions("archive", "offset").select("archive", "value")
        .write.partitionBy("archive").option("lineSep", END).option("compression", "gzip").text(folder))


def headers_of(head: bytes) -> dict[str, str]:
    """The header fields by their names in lower case."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in lines if colon}


def take_record(buffer: bytearray, last: bool) -> tuple[int, dict[str, str], int] | None:
    """Length, headers and start of the body of the first record in ``buffer``, or None if more bytes are needed.

    A record whose length is wrong or missing ends where the next one starts.
    """
    head = buffer.find(BLANK)
    if head < 0:
        return (len(buffer), {}, 0) if last and buffer else None
    headers = headers_of(bytes(buffer[:head])) if buffer.startswith(b"WARC/") else {}
    start, length = head + len(BLANK), headers.get("content-length", "")
    if length.isascii() and length.isdigit():
        end = start + int(length) + len(BLANK)
        if end + 5 > len(buffer) and not last:
            return None
        if last and buffer[end:] == BLANK:
            # The file had ended here; the blank line was added when its last piece came.
            del buffer[end:]
        if buffer[end - len(BLANK): end] == BLANK and buffer[end: end + 5] in (b"WARC/", b""):
            return end, headers, start
    following = buffer.find(NEXT, head if headers else 0)
    if following < 0 and not last:
        return None
    return (len(buffer) if following < 0 else following + len(BLANK)), headers, start if headers else 0


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("archive", pa.string()), ("offset", pa.int64()), ("headers", pa.map_(pa.string(), pa.string())),
        ("body_start", pa.int32()), ("record", pa.binary())])
    buffer, archive, offset, found, size = bytearray(), None, 0, [], 0

    def taken(last: bool) -> Iterator[tuple]:
        nonlocal offset
        while (record := take_record(buffer, last)) is not None:
            length, headers, start = record
            yield archive, offset, list(headers.items()), start, bytes(buffer[:length])
            del buffer[:length]
            offset += length

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), schema, strict=True)], schema=schema)

    # How long the buffer must be before another look at it is worth while.
    enough = 0
    for pieces in batches:
        for name, piece in zip(pieces["archive"].to_pylist(), pieces["value"], strict=True):
            if name != archive:
                found += taken(True)
                archive, offset, enough = name, 0, 0
            buffer += piece.as_py()
            buffer += BLANK
            if len(buffer) >= enough:
                before = len(found)
                found += taken(False)
                size += sum(len(r[-1]) for r in found[before:])
                enough = 2 * len(buffer) if len(found) == before else 0
            if size >= BATCH_BYTES:
                yield batch()
                found, size = [], 0
    found += taken(True)
    if found:
        yield batch()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all ``*.gz`` WARC files below ``folder``.

    Returns ``archive`` (as given to :func:`write_archives`, else the file's path below
    ``folder``), ``offset`` (in uncompressed bytes), ``headers`` (by name in lower
    case), ``body_start`` and ``record``, the whole record as bytes. A record with a
    wrong length is returned up to the start of the next one, and bytes that belong
    to none come as a record without headers. The last record of a file gets its
    closing blank line even if the file has lost it.
    """
    ship_package(spark)
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.gz").option("lineSep", END).text(folder)
    below = F.substring_index("_metadata.file_path", f"/{folder.rstrip('/').rsplit('/', 1)[-1]}/", -1)
    name = F.regexp_replace(below, "^archive=([^/]+)/.*", "$1")
    return files.select(name.alias("archive"), F.col("value").cast("binary").alias("value")).mapInArrow(_records, SCHEMA)
