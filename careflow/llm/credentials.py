"""Find credentials in texts and tell copied examples from live ones by who owns them.

Patterns find the plain cases. Beyond them, any long token of mixed letters and
digits is a candidate: its hash is counted over the distinct repositories and
owners of the whole corpus. A value that many owners share is a copied example;
one that stays with its owner, or with a few that copied from it, looks live and
is reported as well, however often it is repeated there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careflow.llm.arrays import once, sums_before
from careflow.llm.storage import stored

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind, pattern, group that holds the value, and the value's least length.
PATTERNS = (
    ("assign", ASSIGNED, 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
# A live credential belongs to one owner, but copies of its text get to others; only what more owners hold is an example.
MAX_OWNERS = 5


def matches(text: Column, pattern: str, group: int) -> Column:
    """All leftmost matches that don't overlap: ``start`` and ``end`` in code points, and ``value``.

    The texts between the matches and the matches themselves, in turn, make up
    the text, so adding their lengths gives the places.
    """
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("between"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    none = F.array().cast("array<struct<start:long,end:long,value:string>>")

    def placed(found: Column) -> Column:
        lengths = F.transform(found, lambda x: F.struct(
            F.char_length(x["between"]).cast("long").alias("between"), F.coalesce(F.char_length(x["whole"]), F.lit(0)).cast("long").alias("whole")))
        before = sums_before(F.transform(lengths, lambda x: x["between"] + x["whole"]))
        starts = F.zip_with(lengths, before, lambda x, at: F.struct(
            (at + x["between"]).alias("start"), (at + x["between"] + x["whole"]).alias("end")))
        spans = F.zip_with(starts, found, lambda at, x: F.struct(at["start"].alias("start"), at["end"].alias("end"), x["value"].alias("value")))
        return F.filter(spans, lambda x: x["value"].isNotNull())

    return F.when(text.rlike(pattern), once(pieces, placed)).otherwise(none)


def find_credentials(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    owner_col: str = "source", repository_col: str = "doc_id",
) -> DataFrame:
    """The credential spans of every document.

    Returns a row per input row: the id column and ``spans``, an array sorted by
    start of ``start``, ``rank`` (order of the kinds), ``kind``, ``end`` (exclusive, in
    code points), ``value_sha256``, ``owners`` and ``repositories`` (how many hold
    the value). Kinds are those of ``PATTERNS``, always reported, and ``live``: other
    candidate values that at most ``MAX_OWNERS`` owners hold, in any number of
    repositories. A repository belongs to an owner; NULL owners or
    repositories count as one each. A NULL text has no spans, and repeated rows
    are reported each.
    """
    def spans_of(rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
        long_enough = F.filter(matches(F.col("text"), pattern, group), lambda x: F.char_length(x["value"]) >= least)
        return F.transform(long_enough, lambda x: F.struct(
            x["start"], F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), x["end"],
            F.sha2(x["value"], 256).alias("value_sha256")))

    plain = F.concat(*[spans_of(rank, *kind) for rank, kind in enumerate(PATTERNS)])
    scanned = stored(
        docs.select(
            F.col(id_col).alias("id"), F.col(owner_col).cast("string").alias("owner"),
            F.col(repository_col).cast("string").alias("repository"),
            F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .select("id", "owner", "repository", plain.alias("plain"),
                spans_of(len(PATTERNS), "live", CANDIDATE, 0, 20).alias("candidates"))
        .select("id", "owner", "repository", F.concat("plain", "candidates").alias("spans"), (F.size("candidates") > 0).alias("doubtful"))
        .withColumn("row", F.monotonically_increasing_id()),
        "credentials",
    )
    found = scanned.select("row", "owner", "repository", "doubtful", F.explode("spans").alias("span"))
    # A candidate counts where no plain match meets it: none before it reaches into it, and the next one starts behind it.
    known_span = F.col("span.kind") != "live"
    forth = Window.partitionBy("row").orderBy("span.start", "span.rank").rowsBetween(Window.unboundedPreceding, -1)
    back = Window.partitionBy("row").orderBy(F.desc("span.start"), F.desc("span.rank")).rowsBetween(Window.unboundedPreceding, -1)
    checked = found.where("doubtful").withColumns({
        "reached": F.max(F.when(known_span, F.col("span.end"))).over(forth), "next": F.min(F.when(known_span, F.col("span.start"))).over(back)})
    apart = (F.coalesce("reached", F.lit(0)) <= F.col("span.start")) & (F.col("next").isNull() | (F.col("next") >= F.col("span.end")))
    spans = stored(
        found.where("NOT doubtful").drop("doubtful").unionByName(checked.where(known_span | apart).drop("doubtful", "reached", "next")), "spans")
    # Three steps, each summing before it shuffles, so that a value found everywhere stays cheap.
    ownership = (
        spans.select(F.col("span.value_sha256").alias("value_sha256"), "owner", "repository").distinct()
        .groupBy("value_sha256", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("value_sha256").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    known = F.array_sort(F.collect_list(F.struct(
        "span.start", "span.rank", "span.kind", "span.end", "value_sha256", "owners", "repositories")))
    reported = (
        spans.withColumn("value_sha256", F.col("span.value_sha256")).join(ownership, "value_sha256")
        .where((F.col("span.kind") != "live") | (F.col("owners") <= MAX_OWNERS))
        .groupBy("row").agg(known.alias("spans"))
    )
    empty = F.array().cast(reported.schema["spans"].dataType)
    return scanned.select("row", F.col("id").alias(id_col)).join(reported, "row", "left").select(
        id_col, F.coalesce("spans", empty).alias("spans"))
