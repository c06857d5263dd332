"""The stages of the corpus pipeline, one after the other."""

from __future__ import annotations

from collections import Counter, defaultdict

import corpus_pipeline
from careflow.llm.storage import stored

from ..conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def test_shards_keep_the_order_of_the_mix(spark):
    rows = [(i, f"word{i} " * 5, "en", "cab"[i % 3 if i % 7 else 0], 30) for i in range(3000)]
    docs = stored(spark.createDataFrame(rows, SCHEMA).repartition(5), "docs")
    mixed = stored(corpus_pipeline.mix(spark, docs, ""), "mixed")
    assert mixed.columns == docs.columns
    cut = corpus_pipeline.shard(spark, mixed, "").select("shard", "slot", "doc_id", "source").collect()
    order = [r["doc_id"] for r in sorted(cut)]
    copies = sum(n - 1 for n in Counter(order).values())
    beside = sum(a == b for a, b in zip(order, order[1:]))
    assert copies > 300 and beside < copies / 50
    shares = defaultdict(Counter)
    for r in cut:
        shares[r["shard"]][r["source"]] += 1
    # The first source weighs 1, the next 2 and 3.
    for source, weight in (("a", 1), ("b", 2), ("c", 3)):
        parts = [shares[s][source] / shares[s].total() for s in shares]
        assert len(shares) == 40 and max(parts) - min(parts) < 0.35
        assert abs(sum(shares[s][source] for s in shares) / len(cut) - weight / 6) < 0.02


def test_pipeline_over_odd_rows(spark):
    docs = spark.read.parquet(data_dir("odd") + "/documents.parquet")
    result = corpus_pipeline.run(spark, data_dir("odd"))
    assert set(docs.columns) < set(result.columns)
    assert result.count() > 0 and result.join(docs, "doc_id", "left_anti").count() == 0
    for name, stage in corpus_pipeline.STAGES:
        none = stage(spark, stored(docs.where("false"), "none"), data_dir("odd"))
        assert none.count() == 0 and set(docs.columns) <= set(none.columns), name
