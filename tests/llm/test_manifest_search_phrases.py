"""Manifest proofs, vector search and collocations against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from careflow.llm import collocations, merkle, metric_tree


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root of a binary tree, and every leaf's siblings from the bottom up."""
    paths, nodes, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            if (place ^ 1) < len(nodes):
                paths[i].append(nodes[place ^ 1])
        nodes = [sha(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        at = [place // 2 for place in at]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 700, None: 3, "de": 257, "é": 1, "fr": 256}])
def test_proofs_match_a_plain_tree(spark, sizes):
    rows = [(i, lang, f"text {i}", "row", "tree") for lang, n in sizes.items() for i in range(n)]
    rows += rows[:1] if len(sizes) > 1 else []
    docs = spark.createDataFrame(rows, "id long, lang string, text string, row string, tree string")
    docs = docs.withColumn("leaf", merkle.record_digest([F.col("id"), F.col("lang"), F.col("text")]))
    groups = defaultdict(list)
    for i, lang, text, *_ in rows:
        said = "-" if lang is None else f"{len(lang.encode())}:{lang}"
        groups[lang].append((i, sha(f"{len(str(i))}:{i}{said}{len(text)}:{text}")))
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: plain_tree([leaf for _, leaf in sorted(groups[lang])]) for lang in langs}
    root, tops = plain_tree([trees[lang][0] for lang in langs])
    expected = Counter(
        (lang, leaf, trees[lang][0], root, sha(*path, *top))
        for lang, top in zip(langs, tops) for (_, leaf), path in zip(sorted(groups[lang]), trees[lang][1]))
    found = merkle.prove(docs, "leaf", "lang", [F.col("id")]).select(
        "row.lang", "row.leaf", "subroot", "root", F.sha2(F.array_join("path.digest", ""), 256),
        (merkle.folded(F.col("row.leaf"), F.col("path")) == F.col("root")).alias("whole"),
        (merkle.folded(F.lit(sha("other")), F.col("path")) == F.col("root")).alias("other")).collect()
    assert Counter(tuple(r)[:5] for r in found) == expected
    assert all(r["whole"] and (r["other"] is False or len(rows) == 1) for r in found)
    assert merkle.prove(docs.where("false"), "leaf", "lang", [F.col("id")]).count() == 0


def plain_matches(rows, asks, k):
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, q in whole:
        if asks(i):
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in whole if j != i)
            out |= {(i, n + 1, j, -s) for n, (s, j) in enumerate(scores[:k])}
    return out


@pytest.mark.parametrize("n, clusters, size", [(3000, 12, 1.0), (40, 2, 1e6), (3, 1, 1.0)])
def test_search_matches_brute_force(spark, monkeypatch, n, clusters, size):
    monkeypatch.setattr(metric_tree, "FIRST_PAGES", 2)
    monkeypatch.setattr(metric_tree, "BLOCK", 40)
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(clusters, 8))
    rows = [(i, ((centers[i % clusters] + rng.normal(size=8) / 9) * size).tolist()) for i in range(n)]
    # A third of the rows share one vector, and some cannot take part.
    rows = [(i, rows[0][1] if i % 3 == 0 else v) for i, v in rows]
    rows += [(5000, None), (5050, [None, 1.0]), (5100, [float("nan")]), (5150, [float("inf")]), (5200, []), (5250, [0.5])]
    table = spark.createDataFrame([(i, v, "route") for i, v in rows], "vec_id long, embedding array<double>, route string")
    found = metric_tree.top_matches(table, "vec_id", "embedding", F.col("vec_id") % 50 == 0, 5)
    assert {tuple(r) for r in found.collect()} == plain_matches(rows, lambda i: i % 50 == 0, 5)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert metric_tree.top_matches(table.where("false"), "vec_id", "embedding", F.lit(True), 5).count() == 0


def plain_collocations(docs, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        small = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in found.items():
            if any(100 * b >= 50 * a and len(q) > len(p) and p in (q[:2], q[1:]) for q, b in found.items()):
                continue
            score, _, l, r = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), l, r))
        out |= {(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])}
    return out


def test_collocations_match_brute_force(spark):
    rng = np.random.default_rng(5)
    words = ["New", "york", "city", "the", "é", "É", "a b", "of", "x" * 300, " "]
    docs = [("en", None), (None, ""), ("en", " \t ,,"), ("de", "eins"), ("fr", "la la la " * 20)]
    for i in range(200):
        picked = rng.choice(len(words), size=30, p=[.2, .2, .1, .2, .1, .05, .05, .05, .03, .02])
        text = "".join(words[w] + str(rng.choice([" ", "\t", "  ", ". ", "\n", "-"], p=[.7, .1, .05, .05, .05, .05])) for w in picked)
        docs.append((["en", "en", None, "de"][i % 4], text))
    table = spark.createDataFrame([(*row, "lang", 1) for row in docs], "lang string, text string, phrase string, a int")
    for top in (2000, 7):
        found = collocations.collocations(table, least=10, top=top).collect()
        assert {tuple(r) for r in found} == plain_collocations(docs, 10, top)
    assert collocations.collocations(table.where("false")).count() == 0


@pytest.mark.parametrize(("longest", "vocabulary"), [(1, 9), (2, 9), (3, 9), (4, 9), (7, 3000)])
def test_windows_count_every_phrase(monkeypatch, longest, vocabulary):
    monkeypatch.setattr(collocations, "TOGETHER", 20_000)
    monkeypatch.setattr(collocations, "COMBINED_ROWS", 50)
    rng = np.random.default_rng(longest)
    docs = [(str(rng.choice(["en", "a\nb", ""])), " ".join(f"W{w}" + "." * int(w % 7 == 0) for w in rng.integers(vocabulary, size=60)))
            for _ in range(150)]
    docs += [("en", "yes we can " * 40)] * 3
    expected = Counter()
    for lang, text in docs:
        for piece in text.lower().split("."):
            words = piece.split()
            expected[lang, ""] += len(words)
            expected.update((lang, " ".join(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    batch = pa.RecordBatch.from_pylist([{"lang": lang, "text": text.encode()} for lang, text in docs])
    windows = pa.Table.from_batches(collocations._find_windows(longest)([batch]))
    # Many heads share a key here, as heads of equal hash would.
    key = pa.array([len(head) * 5 + ord(head[-1]) % 5 for head in windows["head"].to_pylist()])
    ordered = windows.append_column("key", key).sort_by("key").combine_chunks().to_batches(max_chunksize=17)
    found = [row for part in collocations._frequent(10)(iter(ordered)) for row in part.to_pylist()]
    phrases = [(*row["head"].split("\n", 1), row["tail"], row["f"]) for row in found]
    counts = {(lang, f"{head} {tail}" if tail else head): f for head, lang, tail, f in phrases}
    assert len(counts) == len(found)
    assert counts == {phrase: f for phrase, f in expected.items() if f >= 10}


def test_windows_are_dealt_out_once(spark):
    docs = spark.createDataFrame([("en", "one two three")], "lang string, text string")
    plan = collocations.phrase_counts(docs, 3, 10)._jdf.queryExecution().sparkPlan().toString()
    prepared = collocations.phrase_counts(docs, 3, 10)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
    assert prepared.count("Exchange ") == 1


def test_collocation_scores_are_exact_past_64_bits(spark):
    a = 3_000_000_000_000
    row = spark.range(1).select(
        collocations._product(F.lit(a), F.lit(a), F.lit(1000000)).alias("x"),
        collocations._product(F.lit(a + 1), F.lit(a + 2)).alias("y"))
    assert row.select(F.expr("x div y")).first()[0] == 10**6 * a * a // ((a + 1) * (a + 2))
