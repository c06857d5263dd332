"""Exact deduplication against a lasting index of text digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm.storage import stored

WHITESPACE_RUN = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256, in lower-case hex, of a text with each run of white space as one space; NULL counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITESPACE_RUN, " "), 256)


class DigestIndex:
    """A catalog table of the digests seen so far, bucketed and sorted by digest.

    New batches meet it in a sort-merge anti-join that shuffles only the batch.
    """

    def __init__(self, spark: SparkSession, table: str, buckets: int = 64):
        self.spark, self.table, self.buckets = spark, table, buckets

    def entries(self) -> DataFrame:
        """``digest`` and ``keep_id``, the document that stands for it."""
        if self.spark.catalog.tableExists(self.table):
            return self.spark.table(self.table)
        return self.spark.createDataFrame([], "digest string, keep_id long")

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Index the texts of a batch that are new, and tell which of its documents stay.

        Returns a row per document: the id column, ``keep_id`` (the document
        that stays), ``group_size`` (documents of this batch with that text),
        ``kept`` and ``text_sha256``. Of equal new texts the smallest id stays;
        of rows that repeat an id too, one. Texts of earlier batches keep their
        first document. A batch that is added again gets the same answer.
        """
        digests = stored(
            docs.select(F.col(id_col).cast("long").alias("id"), text_digest(F.col(text_col)).alias("digest"))
            .withColumn("row", F.monotonically_increasing_id()),
            "digests",
        )
        first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row"))
        groups = stored(
            digests.groupBy("digest").agg(first.alias("first"), F.count("*").alias("group_size")), "groups")
        new = groups.join(self.entries().hint("merge"), "digest", "left_anti")
        (
            new.select("digest", F.col("first.id").alias("keep_id"))
            .repartition(self.buckets, "digest")
            .write.mode("append").format("parquet").bucketBy(self.buckets, "digest").sortBy("digest")
            .saveAsTable(self.table)
        )
        standing = stored(groups.join(self.entries().hint("merge"), "digest"), "standing")
        kept = F.col("keep_id").eqNullSafe(F.col("id")) & (F.col("row") == F.col("first.row"))
        return digests.join(standing, "digest").select(
            F.col("id").alias(id_col), "keep_id", "group_size", kept.alias("kept"), F.col("digest").alias("text_sha256"))
