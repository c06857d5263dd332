"""From raw documents to shuffled, balanced training shards, stage by stage.

Every stage reads what the one before it kept and returns the documents that it
keeps, in the columns of the documents table; the last adds shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm import decontaminate, mixing, near_copies, quality, shards
from careflow.llm.jobs import KEEP_SCORE, N_SHARDS
from careflow.llm.storage import stored
from careflow.sources.tables import load


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that score low, by a model fitted on the labelled ones."""
    model = quality.train(load(spark, sf_dir, "documents"), load(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(model)("text") >= KEEP_SCORE)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; of rows that repeat a document, one."""
    kept = near_copies.near_copies(docs).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    leaks = decontaminate.benchmark_leaks(docs, load(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("leak_id"))
    return docs.join(leaks.distinct(), F.col("doc_id").eqNullSafe(F.col("leak_id")), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its target weight; documents of heavy sources come repeatedly."""
    return mixing.mixed_documents(docs, N_SHARDS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents, in the order in which the mix has written them, into shards of nearly equal bytes.

    The mix has shuffled the sources and set copies of a document apart. ``docs``
    must be read from files, which keep that order.
    """
    order = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    return shards.balanced_shards(docs, N_SHARDS, shards.text_bytes(F.col("text")), order)


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_near_copies),
    ("decontamination", drop_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing the result of each."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
