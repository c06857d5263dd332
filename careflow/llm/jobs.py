"""Jobs over the corpus tables: each takes a session and a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm import (
    collocations, credentials, decontaminate, metric_tree, mixing, near_copies, quality, repeats, replicas, shards, shared_runs)
from careflow.llm.digest_index import DigestIndex
from careflow.session import unique_name
from careflow.sources.tables import load

N_SHARDS = 40
# Documents that score less are of low quality.
KEEP_SCORE = 0.3


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and slot, in shards of nearly equal bytes cut along ``doc_id``."""
    text = F.coalesce("text", F.lit(""))
    rows = load(spark, root, "documents").select(
        "doc_id", shards.text_bytes(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32"))
    cut = shards.balanced_shards(rows, N_SHARDS, F.col("size"), [F.col("doc_id"), F.col("text_crc32")])
    return cut.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document, and which output shards get them."""
    docs = load(spark, root, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("words"))
    placed = mixing.place_documents(docs, N_SHARDS)
    return (
        placed.groupBy("position").agg(
            F.first("row.doc_id").alias("doc_id"), F.first("size").alias("size"),
            F.first("source_size").alias("source_size"), F.first("target").alias("target"),
            F.sum(F.when(F.col("shard").isNotNull(), F.col("size")).otherwise(0)).alias("taken"),
            F.array_sort(F.collect_list("shard")).alias("shards"))
        .drop("position")
    )


def deduplicate_exactly(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays for every text, with the later half of the documents checked against an index of the first."""
    docs = load(spark, root, "documents")
    index = DigestIndex(spark, unique_name("document_digests"))
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    first = F.coalesce(F.col("doc_id") <= F.lit(middle).cast("long"), F.lit(False))
    found = index.add(docs.where(first)).unionByName(index.add(docs.where(~first)))
    sizes = found.groupBy("text_sha256").agg(F.count("*").alias("documents"))
    return found.join(sizes, "text_sha256").select(
        "doc_id", "keep_id", F.col("documents").alias("group_size"), "kept", "text_sha256")


def scan_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Credential counts and spans of every document."""
    found = credentials.find_credentials(load(spark, root, "documents"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(
            ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")

    plain = F.filter("spans", lambda x: x["kind"] != "live")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(written(plain), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
        count("live"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without the passages of 400 bytes that occur again."""
    cleaned = repeats.remove_repeats(load(spark, root, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return cleaned.select(
        "doc_id", "n_bytes", removed.cast("long").alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def group_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of every document, by two-word shingles."""
    return near_copies.near_copies(load(spark, root, "documents"), words=2)


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents, from a model that never saw the labels of every fifth."""
    docs, labels = load(spark, root, "documents"), load(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every place where a document holds a benchmark item, exact or slightly edited."""
    return decontaminate.benchmark_leaks(load(spark, root, "documents"), load(spark, root, "benchmark"))


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five other vectors with the highest inner products, for every 50th id."""
    return metric_tree.top_matches(load(spark, root, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 50 == 0, k=5)


def mine_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return collocations.collocations(load(spark, root, "documents"))


def find_shared_runs(spark: SparkSession, root: str, min_length: int = 50) -> DataFrame:
    """Documents that hold a benchmark item or a long unbroken part of one."""
    return shared_runs.shared_runs(load(spark, root, "documents"), load(spark, root, "benchmark"), min_length)


def audit_archive_copies(spark: SparkSession, root: str) -> DataFrame:
    """Records damaged or missing in one of the archive's two copies, and where to restore them from."""
    return replicas.audit_copies(load(spark, root, "archive_primary"), load(spark, root, "archive_mirror"))
