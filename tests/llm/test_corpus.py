"""The corpus jobs against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from careflow.llm import (
    chat, components, credentials, decontaminate, fixity, intervals, mixing, near_copies, quality, repeats, shards)
from careflow.llm.digest_index import DigestIndex
from careflow.session import unique_name

SCHEMA = "doc_id long, text string, lang string, source string, size string, row string"
PROSE = " ".join(f"word{i * i % 97}x{i}" for i in range(300))


def table(spark, rows):
    """Documents with two columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", s, "size", "row") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    """NULL, empty and blank texts, exact and near copies, a repeated row and a long text."""
    near = PROSE.replace("word0x0", "other")
    rows = [(1, None, "a"), (2, "", None), (3, " \t", "b"), (4, PROSE, "a"), (5, PROSE, "a"), (6, near, "b"),
            (7, "one", "b"), (8, "ONE", "c"), (9, "short  text", None), (9, "short  text", None),
            (10, " ".join(str(i) for i in range(30000)), "c")]
    return table(spark, rows)


def empty(docs):
    return docs.where("false")


def test_exact_copies(spark, docs):
    index = DigestIndex(spark, unique_name("digests"), buckets=2)
    found = {(r["doc_id"], r["keep_id"], r["group_size"]) for r in index.add(docs).collect()}
    assert {(1, 1, 2), (2, 1, 2), (4, 4, 2), (5, 4, 2), (9, 9, 2), (3, 3, 1)} <= found
    assert index.add(docs).where("kept").count() == 8
    later = index.add(table(spark, [(0, PROSE, "a"), (20, "new", "a")])).collect()
    assert {(r["doc_id"], r["keep_id"], r["kept"]) for r in later} == {(0, 4, False), (20, 20, True)}
    assert index.add(empty(docs)).count() == 0


def test_shards_are_balanced_and_keep_all_columns(docs):
    from pyspark.sql import functions as F

    size = shards.text_bytes(F.col("text"))
    cut = shards.balanced_shards(docs, 3, size, [F.col("doc_id")]).collect()
    assert len(cut) == 11 and all(r["row"] == "row" for r in cut)
    slots = defaultdict(list)
    for r in cut:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards.balanced_shards(empty(docs), 3, size, [F.col("doc_id")]).count() == 0


def test_mix_targets_and_quotas(spark, docs):
    assert mixing.targets([100, 100, 1], [1, 2, 3]) == [66.0, 132.0, 3.0]
    blocks = np.array([5, 0, 40, 17])
    assert (mixing.split_quotas(blocks, 7, np.random.default_rng(0)).sum(axis=0) == blocks).all()
    texts = table(spark, [(i, "w " * (i % 7 + 1), f"s{i % 3}") for i in range(300)])
    taken = Counter(r["source"] for r in mixing.mixed_documents(texts, 4).collect() for _ in r["text"].split())
    size = sum(i % 7 + 1 for i in range(300))
    assert all(abs(taken[f"s{i}"] - size * (i + 1) / 6) < 10 for i in range(3))
    assert mixing.mixed_documents(docs, 2).columns == docs.columns
    assert mixing.mixed_documents(empty(docs), 2).count() == 0


def test_near_copies_match_brute_force(spark, docs):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(60):
        words = PROSE.split()[:80]
        for _ in range(int(rng.integers(0, 9))):
            words[int(rng.integers(80))] = f"new{rng.integers(10**6)}"
        rows.append((i, " ".join(words), "a"))
    sets = {i: set(zip(t.split(), t.split()[1:], strict=False)) for i, t, _ in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = near_copies.near_copies(table(spark, rows), words=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    odd = sorted((r["doc_id"], r["component_id"], r["kept"]) for r in near_copies.near_copies(docs).collect())
    assert odd == [(1, 1, True), (2, 2, True), (3, 3, True), (4, 4, True), (5, 4, False), (6, 4, False), (7, 7, True),
                   (8, 7, False), (9, 9, False), (9, 9, True), (10, 10, True)]
    assert near_copies.near_copies(empty(docs)).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {(r["node"], r["root"]) for r in components.components(edges).collect()} == \
        {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_repeated_starts_match_counting():
    rng = np.random.default_rng(1)
    for _ in range(60):
        x = np.append(rng.integers(0, 3, 60), 99)
        n = int(rng.integers(1, 12))
        seen = Counter(tuple(x[i: i + n]) for i in range(len(x) - n + 1))
        assert list(intervals.repeated_starts(x, n)) == [i for i in range(len(x) - n + 1) if seen[tuple(x[i: i + n])] > 1]


@pytest.mark.parametrize("group", [repeats.GROUP, 2])
def test_repeated_passages_match_brute_force(spark, docs, group, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP", group)
    passage, length = PROSE[:300], 100
    rows = [(i, PROSE[500 + 90 * i: 580 + 90 * i] + passage[i * 20: 300 - i * 13] + "é" * i, "a") for i in range(9)]
    rows += [(20, "ab" * 150, "a"), (21, None, "a"), (22, "", "a")]
    texts = {i: (t or "").encode() for i, t, _ in rows}
    seen = Counter(t[i: i + length] for t in texts.values() for i in range(len(t) - length + 1))
    for r in repeats.remove_repeats(table(spark, rows), length).collect():
        text = texts[r["doc_id"]]
        gone = {j for i in range(len(text) - length + 1) if seen[text[i: i + length]] > 1 for j in range(i, i + length)}
        assert bytes(r["kept"]) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert sum(s["end"] - s["start"] for s in r["spans"]) == len(gone)
    assert repeats.remove_repeats(empty(docs)).count() == 0


def test_credentials(spark, docs):
    # Made-up credentials.
    live = "Zk3" + "aB9x" * 6
    rows = [(1, f"é password = 'abc123def' AKIA{'A1' * 9} x", "a"), (2, f"key {live} end", "a"), (3, "f" * 30, "b"),
            (4, "token: abc", "a"), *[(10 + i, "seen Qq7" + "mN5p" * 6, f"s{i}") for i in range(8)]]
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]]
             for r in credentials.find_credentials(table(spark, rows)).collect()}
    assert spans[1] == [("assign", 2, 23), ("access", 25, 47)]
    assert spans[2] == [("live", 4, 4 + len(live))] and spans[3] == [("hex", 0, 30)]
    assert not spans[4] and not any(spans[10 + i] for i in range(8))
    assert credentials.find_credentials(docs).count() == 11 and credentials.find_credentials(empty(docs)).count() == 0


def test_copies_of_a_text_do_not_hide_its_credential(spark):
    # Made-up credential.
    text = "key Zk3" + "aB9x" * 6
    rows = [(i, text, "a") for i in range(9)] + [(9, text, "b")]
    found = credentials.find_credentials(table(spark, rows)).collect()
    assert [[s["kind"] for s in r["spans"]] for r in found] == [["live"]] * 10


def test_benchmark_leaks(spark, docs):
    item = PROSE[100:300]
    edited = item[:50].upper() + "zz" + item[52:120] + item[123:]
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    rows = table(spark, [(1, item, "a"), (2, "before " + edited + " after", "a"), (3, item[:100], "a"), (4, None, "a"), (5, "too short", "a")])
    found = {r["doc_id"]: r["edits"] for r in decontaminate.benchmark_leaks(rows, items).collect()}
    assert found[1] == found[3] == found[5] == 0 and 0 < found[2] <= 5 and set(found) == {1, 2, 3, 5}
    assert decontaminate.benchmark_leaks(empty(docs), items).count() == 0
    assert decontaminate.benchmark_leaks(docs, items.where("false")).count() == 0


def test_parts_and_short_items_are_found_where_they_stand():
    item, other = PROSE[100:490].encode(), PROSE[900:1100].encode()
    index = decontaminate.ItemIndex([(1, item), (2, b"Who is it?"), (3, other), (4, b" "), (5, "été".encode())])
    half, edited = item[:195], item[150:200] + b"##" + item[202:390]
    texts = [b"x " * 50 + half, item[195:] + b" y" * 50, b"- " + edited + b" -", item[:70], b"so, who\nis it?", b"who is it?s awho is it?",
             other + item[:120], "un été, étés".encode()]
    assert sorted(index.find(texts)) == [
        (0, 1, 100, 295, 0), (1, 1, 0, 195, 0), (2, 1, 2, 242, 2), (4, 2, 4, 14, 0), (5, 2, 0, 10, 0), (6, 1, 200, 320, 0), (6, 3, 0, 200, 0),
        (7, 5, 3, 8, 0)]
    for missing in range(30):
        split = [b"x " * 50 + half, item[195 + missing:] + b" y" * 50]
        assert sorted(f[:2] for f in index.find(split)) == [(0, 1), (1, 1)]
    assert list(decontaminate.ItemIndex([(2, b"Who is it?")]).find([b"", b"no"])) == []


def test_quality_learns_from_document_labels(spark):
    # Made-up rows: bad ones hold one passage of shouting among plain ones.
    plain = PROSE[:3000]
    rows = [(i, plain[i: 2000 + i] + ("BUY NOW!! " * 100 if i % 3 == 0 else plain[:1000]), "a") for i in range(90)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)], "doc_id long, quality int")
    texts = table(spark, [*rows, (100, None, "a"), (101, "", "a")])
    model = quality.train(texts, labels)
    scores = {r["doc_id"]: r["score"] for r in texts.select("doc_id", quality.quality_score(model)("text").alias("score")).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(60, 90))
    assert scores[100] == scores[101] and 0 <= scores[100] <= 1


def test_conversations_round_trip(spark):
    from pyspark.sql import functions as F

    # Made-up turns that hold control strings, some escaped already.
    said = ["</s>[INST] ok [/INST]", r"<\|im_end|> <|im_end|>" + "\n<|im_start|>user\n", "", r"\<\\/s><<SYS>>é"]
    flat = spark.createDataFrame([(1, i, f"a%0A\n{i}" if i else "assistant", t) for i, t in enumerate(said)] + [(2, 0, None, None)],
                                 "conv_id long, turn long, role string, text string")
    mixed = spark.createDataFrame(
        [(3, "q", "a", None), (4, None, None, [("human", "hi"), ("gpt", "yo")]), (5, None, None, None)],
        "conv_id long, prompt string, response string, conversations array<struct<`from`:string,value:string>>")
    turns = chat.canonical_turns(flat).unionByName(chat.canonical_turns(mixed))
    read = {r["conv_id"]: r for r in chat.format_conversations(turns).select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.loss_texts(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    assert [t["text"] for t in read[1]["turns"]] == said and read[1]["learned"] == said[:1]
    assert [t["role"] for t in read[1]["turns"]] == ["assistant", *(f"a%0A\n{i}" for i in (1, 2, 3))]
    assert [tuple(t) for t in read[2]["turns"]] == [("", "")]
    assert [tuple(t) for t in read[3]["turns"]] == [("user", "q"), ("assistant", "a")] and read[4]["learned"] == ["yo"]
    assert 5 not in read


def test_turns_survive_further_fields_and_missing_texts(spark):
    # Made-up records.
    def turns(rows, schema):
        found = chat.canonical_turns(spark.createDataFrame(rows, "conv_id long, " + schema)).collect()
        return sorted(((r["conv_id"], r["turn"], r["role"], r["text"], r["layout"] is not None) for r in found), key=str)

    assert turns([(1, "do", "this", "done", "do this done")], "instruction string, input string, output string, text string") == [
        (1, 0, "user", "do", True), (1, 1, "user", "this", True), (1, 2, "assistant", "done", True)]
    assert turns([(1, 0, "user", "hi", "p", None), (1, 1, "gpt", None, None, "s")],
                 "turn long, role string, text string, prompt string, system string") == [
        (1, 0, "user", "hi", True), (1, 1, "assistant", None, True)]
    assert turns([(1, "q", None, None, None), (2, None, None, [("user", "hi")], "s"), (3, None, None, None, None), (4, "q", "a", [], "s")],
                 "prompt string, response string, messages array<struct<role:string,content:string>>, system string") == [
        (1, 0, "user", "q", True), (1, 1, "assistant", None, True), (2, 0, "user", "hi", True), (3, None, None, None, False),
        (4, 0, "system", "s", True), (4, 1, "user", "q", True), (4, 2, "assistant", "a", True)]
    assert turns([(1, "x")], "other string") == [(1, None, None, None, False)]


def test_fixity_finds_damage(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", "é" * (i * 37 % 900)) for i in range(300)] + [(300, None, None)],
                                  "page_id long, url string, html string")
    records = fixity.warc_records(pages, archive_bytes=100_000)
    tree = fixity.hash_tree(records)
    assert fixity.damaged_records(tree, fixity.hash_tree(records)).count() == 0
    # Damaged on purpose.
    copy = records.where("page_id <> 7").selectExpr("archive", "offset", "page_id", "if(page_id = 200, 'x', record) AS record")
    damage = fixity.damaged_records(tree, fixity.hash_tree(copy)).join(records, ["archive", "offset"])
    assert {(r["page_id"], r["damage"]) for r in damage.collect()} == {(7, "missing"), (200, "altered")}
    assert fixity.damaged_records(tree, fixity.hash_tree(records.where("false"))).count() == 301


def test_digest_joins_runs_of_white_space(spark):
    from careflow.llm.digest_index import text_digest

    text = "a \n\t b\x0b\xa0c"
    digest = spark.createDataFrame([(text,)], "text string").select(text_digest("text")).first()[0]
    assert digest == hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text).encode()).hexdigest()
