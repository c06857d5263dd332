"""Texts with very many matches, turns or alike lines, made up for the tests."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

from careflow.llm import arrays, chat, credentials, decontaminate


def test_sums_before(spark):
    rows = [(0, []), (1, [5]), (2, list(range(1000)))]
    found = spark.createDataFrame(rows, "id int, x array<long>").select("x", arrays.sums_before(F.col("x")).alias("before")).collect()
    assert all(r["before"] == np.cumsum([0, *r["x"]])[:-1].tolist() for r in found)


def test_a_text_with_100_000_credentials(spark):
    # Made-up credentials.
    text = "token=abc123 Zk3aB9xaB9xaB9xaB9xaB9x " * 50_000
    docs = spark.createDataFrame([(1, text, "a"), (2, "x", "b")], "doc_id long, text string, source string")
    start = time.monotonic()
    spans = {r["doc_id"]: r["spans"] for r in credentials.find_credentials(docs).collect()}
    assert len(spans[1]) == 100_000 and not spans[2]
    assert [(s["start"], s["end"], s["kind"]) for s in spans[1][-2:]] == [
        (37 * 49_999, 37 * 49_999 + 12, "assign"), (37 * 49_999 + 13, 37 * 50_000 - 1, "live")]
    assert time.monotonic() - start < 60


def test_a_conversation_of_100_000_turns(spark):
    turns = spark.range(100_000).select(
        F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.lit("said "), F.col("id").cast("string")).alias("text"))
    learned = F.array_join(chat.loss_texts(F.col("formatted"), F.slice("loss_spans", 49_999, 2)), "|")
    assert chat.format_conversations(turns).select(learned).first()[0] == "said 99997|said 99999"


def test_source_code_leaks_match_brute_force():
    rng = np.random.default_rng(2)
    names = [f"{a}_{b}" for a in ("read", "write", "count", "merge") for b in ("rows", "parts", "names", "sizes", "files")]

    def code(lines):
        return "".join(f"{'    ' * int(rng.integers(1, 6))}{rng.choice(names)} = {rng.choice(names)}({rng.integers(10**6)})\n" + "# " + "-" * 60 + "\n"
                       for _ in range(lines)).encode()

    text = code(150)
    items = [text[p: p + 500] for p in rng.integers(0, len(text) - 500, 6)] + [code(6)[:500] for _ in range(6)]
    edited = [bytearray(i) for i in items]
    for item in edited[:3]:
        for place in rng.integers(0, len(item), 5):
            item[place] = ord("?")
    plain = decontaminate.squeezed
    data = np.frombuffer(text.translate(decontaminate.PLAIN), np.uint8)
    data = data[plain(data)]
    expected = set()
    for i, item in enumerate(edited):
        row = np.frombuffer(bytes(item).translate(decontaminate.PLAIN), np.uint8)
        row = row[plain(row)]
        cost = np.zeros(len(data) + 1, int)
        for byte in row:
            moved = np.minimum(np.append(cost[0] + 1, cost[:-1] + (data != byte)), cost + 1)
            step = np.arange(len(moved))
            cost = np.minimum.accumulate(moved - step) + step
        if cost.min() <= int(len(row) * decontaminate.EDIT_RATE):
            expected.add(i)
    index = decontaminate.ItemIndex([(i, bytes(item)) for i, item in enumerate(edited)])
    whole = {f[1] for f in index.find([b"x", text]) if f[3] - f[2] > 400}
    assert set(range(6)) <= expected == whole
