"""Score the quality of documents from document labels, by attention over their passages.

A document is a bag of passages and only the document has a label. Each passage
is encoded from its own text; a gated attention network weighs the passages, and
the weighted mean of their encodings gives the score. Passage weights are learned
from the document labels alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm.hashing import PartHashes
from careflow.session import ship_package

PASSAGE_BYTES = 1024
# Labelled documents that the model is fitted on at most, and their passages at most (the longest documents go first).
TRAINING_DOCUMENTS = 8000
HIDDEN = 24

IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Bytes of non-ASCII characters share one column, so that the alphabet of a language says little.
BYTE_COLUMN = np.where(np.arange(256) < 128, np.arange(256), 128)
FEATURES = 129 + 4


def encode(text: bytes) -> np.ndarray:
    """A row of features for each passage: how often each character occurs, and how words vary and repeat.

    The whole text is covered; an empty text has one empty passage.
    """
    data = np.frombuffer(text, np.uint8)
    passages = max(1, round(len(data) / PASSAGE_BYTES))
    rows = np.zeros((passages, FEATURES), np.float32)
    if not len(data):
        return rows
    size = -(-len(data) // passages)
    place = np.arange(len(data)) // size
    counts = np.bincount(place * 129 + BYTE_COLUMN[data], minlength=passages * 129).reshape(passages, 129)
    lengths = np.bincount(place, minlength=passages)[:, None]
    rows[:, :129] = np.sqrt(counts / np.maximum(lengths, 1))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], IS_SPACE[data], [True]])))
    starts, ends = edges[::2], edges[1::2]
    if len(starts):
        words, owner = PartHashes(data)(starts, ends), place[starts]
        n = np.maximum(np.bincount(owner, minlength=passages), 1)
        order = np.lexsort((words, owner))
        first = np.ones(len(words), bool)
        first[1:] = (words[order][1:] != words[order][:-1]) | (owner[order][1:] != owner[order][:-1])
        rows[:, 129] = np.bincount(owner[order][first], minlength=passages) / n
        rows[:, 130] = np.bincount(owner[1:][words[1:] == words[:-1]], minlength=passages) / n
        rows[:, 131] = np.bincount(owner, ends - starts, minlength=passages) / n / 16
        rows[:, 132] = np.log1p(n) / 8
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class PassageAttention:
    """A gated attention network over bags of passages."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, seed: int = 0) -> PassageAttention:
        rng = np.random.default_rng(seed)

        def layer(*shape):
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        return cls({
            "encoder": layer(FEATURES, HIDDEN), "encoder_bias": np.zeros(HIDDEN, np.float32),
            "look": layer(HIDDEN, HIDDEN), "gate": layer(HIDDEN, HIDDEN), "attention": layer(HIDDEN),
            "score": layer(HIDDEN), "score_bias": np.zeros(1, np.float32)})

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of the bags whose passages begin at ``starts``, and the values on the way."""
        w = self.weights
        owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        h = np.maximum(x @ w["encoder"] + w["encoder_bias"], 0)
        look, gate = np.tanh(h @ w["look"]), _sigmoid(h @ w["gate"])
        weight = (look * gate) @ w["attention"]
        weight = np.exp(weight - np.maximum.reduceat(weight, starts)[owner])
        weight /= np.add.reduceat(weight, starts)[owner]
        bag = np.add.reduceat(weight[:, None] * h, starts)
        return {"owner": owner, "h": h, "look": look, "gate": gate, "weight": weight, "bag": bag,
                "score": _sigmoid(bag @ w["score"] + w["score_bias"])}

    def gradients(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        w, v = self.weights, self.forward(x, starts)
        error = (v["score"] - labels) / len(labels)
        to_bag = (error[:, None] * w["score"])[v["owner"]]
        to_weight = (to_bag * v["h"]).sum(1)
        to_logit = v["weight"] * (to_weight - np.add.reduceat(v["weight"] * to_weight, starts)[v["owner"]])
        to_product = to_logit[:, None] * w["attention"]
        to_look = to_product * v["gate"] * (1 - v["look"] ** 2)
        to_gate = to_product * v["look"] * v["gate"] * (1 - v["gate"])
        to_h = v["weight"][:, None] * to_bag + to_look @ w["look"].T + to_gate @ w["gate"].T
        to_h *= v["h"] > 0
        return {
            "encoder": x.T @ to_h, "encoder_bias": to_h.sum(0), "look": v["h"].T @ to_look, "gate": v["h"].T @ to_gate,
            "attention": (v["look"] * v["gate"]).T @ to_logit, "score": v["bag"].T @ error,
            "score_bias": error.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, steps: int = 2000, batch: int = 128, rate: float = 3e-3) -> None:
        """Adam over random batches of bags."""
        rng = np.random.default_rng(0)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = rng.choice(len(bags), min(batch, len(bags)), replace=False)
            sizes = [len(bags[i]) for i in chosen]
            found = self.gradients(
                np.concatenate([bags[i] for i in chosen]), np.cumsum([0, *sizes[:-1]]), labels[chosen])
            for k, g in found.items():
                g = g + 1e-4 * self.weights[k]
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                self.weights[k] -= (
                    rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [pa.array([encode(t.as_buffer().to_pybytes()).tobytes() for t in batch["text"]], pa.binary()), batch["label"]],
            names=["passages", "label"])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          documents: int = TRAINING_DOCUMENTS) -> PassageAttention:
    """Fit the network on at most ``documents`` labelled documents, those whose ids hash lowest.

    Passages are encoded where the texts lie; the driver gets the features of
    the chosen documents only. Rows without a label are left out, and without any
    labelled document the model stays as it was drawn.
    """
    ship_package(docs.sparkSession)
    chosen = (
        labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
        .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(documents))
    texts = docs.select(F.col(id_col).alias("id"), F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8").alias("text"))
    # The sample is bounded, so it always fits a broadcast.
    rows = texts.join(F.broadcast(chosen), "id").select("text", "label").mapInArrow(
        _encoded, "passages binary, label double").collect()
    model = PassageAttention.new()
    if rows:
        rows.sort(key=lambda r: (r["passages"], r["label"]))
        model.fit([np.frombuffer(r["passages"], np.float32).reshape(-1, FEATURES) for r in rows], np.array([r["label"] for r in rows]))
    return model


def quality_score(model: PassageAttention):
    """A column function that scores whole texts from 0 to 1; NULL scores as an empty text."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = []
        for start in range(0, len(texts), 256):
            bags = [encode((t or "").encode()) for t in texts.iloc[start: start + 256]]
            starts = np.cumsum([0, *(len(b) for b in bags[:-1])])
            found.append(model.forward(np.concatenate(bags), starts)["score"])
        return pd.Series(np.concatenate(found) if found else [], dtype="float64")

    return score
