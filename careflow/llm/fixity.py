"""Check copies of web archives against each other with hash trees.

The records of an archive, hashed one by one, are the leaves of a tree. Inner
nodes hash the nodes below them over ranges of byte offsets that grow upwards,
and the root hashes the archive. Copies with equal roots are equal; else only
the branches that differ are followed, down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm.running import running_totals
from careflow.llm.storage import stored

# Bytes of the archive under a node, level by level.
RANGES = (1 << 16, 1 << 20, 1 << 24, 1 << 28)
ARCHIVE_BYTES = 1 << 30
# Ends a record's header, and the record.
END = "\r\n\r\n"
NO_DATE = "1970-01-01T00:00:00Z"


def warc_records(pages: DataFrame, archive_bytes: int = ARCHIVE_BYTES, date_col: str | None = None) -> DataFrame:
    """Pages as WARC resource records, laid out in archives of about ``archive_bytes``.

    Takes ``page_id``, ``url`` and ``html`` and returns ``archive``, ``offset``, ``page_id`` and
    ``record``. ``date_col`` names the column with the time of capture; without it, or
    where it is NULL, ``NO_DATE`` is written, as the format demands a date. A NULL url
    is left out, with line ends in others as percent codes, and a NULL page is empty.
    Repeated rows are records of their own.
    """
    body = F.coalesce("html", F.lit(""))
    date = F.coalesce(F.date_format(F.col(date_col), "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(NO_DATE)) if date_col else F.lit(NO_DATE)
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: "), date, F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), url), F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
        F.lit(END), body, F.lit(END))
    laid = running_totals(
        pages.select("page_id", record.alias("record")), F.octet_length("record"), [F.col("page_id"), F.xxhash64("record")]
    ).withColumn("archive", F.floor(F.col("before") / archive_bytes))
    starts = laid.groupBy("archive").agg(F.min("before").alias("start"))
    # One row for each archive, some hundred thousand for 100 TB; the records stay where they are.
    return laid.join(F.broadcast(starts), "archive").select(
        "archive", (F.col("before") - F.col("start")).alias("offset"), "row.page_id", "row.record")


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """The levels of the trees over ``archive``, ``offset`` and ``record``, from the records to the roots.

    Each level has ``archive``, ``node`` (the offset, or its range's number) and
    ``digest``. Records at one offset are hashed together; a NULL record is empty.
    Every node has a bounded number of nodes below it.
    """
    leaves = records.groupBy("archive", F.col("offset").alias("node")).agg(
        F.sha2(F.array_join(F.array_sort(F.collect_list(F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256))), ""), 256).alias("digest"))
    levels = [stored(leaves, "leaves")]
    for below, size in zip((1, *RANGES), (*RANGES, None), strict=True):
        node = F.lit(0).cast("long") if size is None else F.floor(F.col("node") * below / size)
        children = F.array_sort(F.collect_list(F.struct("child", "digest")))
        written = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["child"].cast("string"), c["digest"])), ",")
        levels.append(stored(
            levels[-1].select("archive", node.alias("node"), F.col("node").alias("child"), "digest")
            .groupBy("archive", "node").agg(F.sha2(written, 256).alias("digest")), "tree"))
    return levels


def damaged_records(tree: list[DataFrame], replica: list[DataFrame]) -> DataFrame:
    """Where a replica differs from the original: ``archive``, ``offset`` and ``damage``.

    ``damage`` is ``altered``, ``missing`` or ``added``. Levels below the root are read only
    under nodes that differ.
    """
    sizes = (1, *RANGES)
    differing = None
    for level in reversed(range(len(tree))):
        sides = []
        for side, name in ((tree[level], "ours"), (replica[level], "theirs")):
            if differing is not None:
                above = F.lit(0).cast("long") if level == len(RANGES) else F.floor(F.col("node") * sizes[level] / sizes[level + 1])
                side = side.withColumn("parent", above).join(differing, ["archive", "parent"], "left_semi")
            sides.append(side.select("archive", "node", F.col("digest").alias(name)))
        compared = sides[0].join(sides[1], ["archive", "node"], "full").where(~F.col("ours").eqNullSafe(F.col("theirs")))
        if level:
            differing = stored(compared.select("archive", F.col("node").alias("parent")), "differing")
    damage = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "added").otherwise("altered")
    return compared.select("archive", F.col("node").alias("offset"), damage.alias("damage"))
