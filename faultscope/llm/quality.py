"""Document quality from a byte-level convolutional network.

Learned filters slide over all bytes of a text. Their responses are max-pooled over overlapping
chunks that cover the whole document; the strongest and the mean response of each filter over the
chunks are combined into one probability. Training and scoring are plain NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm.common import byte_pieces, held_out, read_table, sample_per_class

WIDTH = 6
FILTERS = 16
STEP = 128
SLICE = 1024
PIECE = 1 << 19


class ByteNetwork:
    """Filters as one table per place in the window: ``tables[place, byte, filter]``, then a logistic layer."""

    def __init__(self, seed: int = 5):
        random = np.random.default_rng(seed)
        self.weights = {
            "tables": random.normal(0, 0.5, (WIDTH, 256, FILTERS)).astype(np.float32),
            "bias": np.zeros(FILTERS, dtype=np.float32),
            "strongest": np.zeros(FILTERS, dtype=np.float32),
            "mean": np.zeros(FILTERS, dtype=np.float32),
            "offset": np.zeros(1, dtype=np.float32),
        }

    def chunks(self, texts: list[bytes], places: bool = False):
        """Pooled responses of all chunks (two steps long, one step apart), each text's first chunk, and where each response peaked.

        Texts are padded with zero bytes to whole steps, so an empty text is one chunk of padding.
        """
        steps = np.array([max(1, -(-len(t) // STEP)) for t in texts])
        data = np.zeros(steps.sum() * STEP + WIDTH, dtype=np.uint8)
        first = np.concatenate([[0], np.cumsum(steps)[:-1]])
        for begin, text in zip(first * STEP, texts, strict=True):
            data[begin : begin + len(text)] = np.frombuffer(text, dtype=np.uint8)
        pooled = np.empty((steps.sum(), FILTERS), dtype=np.float32)
        peak = np.empty(pooled.shape, dtype=np.int64) if places else None
        # A slice of steps at a time, since responses take 64 bytes for each byte of text.
        for step in range(0, len(pooled), SLICE):
            begin, end = step * STEP, min(step + SLICE, len(pooled)) * STEP
            response = self.weights["tables"][0][data[begin:end]]
            for place in range(1, WIDTH):
                response += self.weights["tables"][place][data[begin + place : end + place]]
            response = response.reshape(-1, STEP, FILTERS)
            pooled[step : step + SLICE] = response.max(axis=1)
            if places:
                peak[step : step + SLICE] = response.argmax(axis=1) + np.arange(begin, end, STEP)[:, None]
        # A chunk joins a step with the next one of the same text.
        following = np.minimum(np.arange(len(pooled)) + 1, np.repeat(first + steps - 1, steps))
        joined = np.maximum(pooled, pooled[following])
        if not places:
            return joined, first, None
        return joined, first, (np.where(pooled >= pooled[following], peak, peak[following]), data)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        joined, first, _ = self.chunks(texts)
        return self.combined(joined, first)[0]

    def combined(self, joined: np.ndarray, first: np.ndarray):
        w = self.weights
        active = np.tanh(joined + w["bias"])
        strongest = np.maximum.reduceat(active, first, axis=0)
        count = np.diff(np.append(first, len(active)))[:, None]
        mean = np.add.reduceat(active, first, axis=0) / count
        logit = strongest @ w["strongest"] + mean @ w["mean"] + w["offset"]
        return 1 / (1 + np.exp(-logit.astype(np.float64))), active, strongest, mean, count

    def gradients(self, texts: list[bytes], labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        joined, first, (peak, data) = self.chunks(texts, places=True)
        score, active, strongest, mean, count = self.combined(joined, first)
        error = ((score - labels) * weight / weight.sum())[:, None].astype(np.float32)
        text = np.repeat(np.arange(len(texts)), count[:, 0])
        back = (error / count * self.weights["mean"])[text]
        back += np.where(active == strongest[text], (error * self.weights["strongest"])[text], 0)
        back *= 1 - active**2
        tables = np.empty_like(self.weights["tables"])
        for place in range(WIDTH):
            cell = data[peak + place].astype(np.int64) * FILTERS + np.arange(FILTERS)
            tables[place] = np.bincount(cell.ravel(), back.ravel(), 256 * FILTERS).reshape(256, FILTERS)
        return {"tables": tables, "bias": back.sum(axis=0), "strongest": (error * strongest).sum(axis=0),
                "mean": (error * mean).sum(axis=0), "offset": error.sum(axis=0)}

    def fit(self, texts: list[bytes], labels: np.ndarray, weight: np.ndarray, steps: int, seed: int = 5) -> ByteNetwork:
        """Train by Adam for about ``steps`` batches of 32 texts, however many texts there are."""
        random, step = np.random.default_rng(seed), 0
        epochs = -(-steps // max(1, len(texts) // 32))
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for epoch in range(epochs):
            order = random.permutation(len(texts))
            for rows in np.array_split(order, max(1, len(order) // 32)):
                step += 1
                rate = 0.02 * (1 - epoch / epochs)
                for k, g in self.gradients([texts[r] for r in rows], labels[rows], weight[rows]).items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g**2 - v)
                    self.weights[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
        return self


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", docs_per_class: int = 1000, steps: int = 500) -> ByteNetwork:
    """A network trained on at most ``docs_per_class`` whole documents of each class.

    Sampled documents weigh as much as the labelled ones they stand for, so scores are
    probabilities at the labels' own class shares. Rows without a label or ID are not used. Without
    any labelled document the network scores everything 0.5.
    """
    known = labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    chosen = sample_per_class(known, label_col, id_col, docs_per_class)
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("content")).join(F.broadcast(chosen), "id")
            .orderBy("id", "class", "content").collect())
    network = ByteNetwork()
    if rows:
        network.fit([(r["content"] or "").encode("utf-8", "replace") for r in rows],
                    np.array([r["class"] for r in rows], dtype=np.float32),
                    np.array([r["weight"] for r in rows], dtype=np.float32), steps)
    return network


def quality_score(network: ByteNetwork, text: Column | str) -> Column:
    """The probability that a text is good; a NULL text scores as an empty one."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.empty(len(texts))
            for rows, group in byte_pieces(texts, PIECE):
                found[rows] = network.scores(group)
            yield pd.Series(found)

    return score(text)


def quality_network(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """The network learned from the labels of documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out("doc_id"))
    return train_quality(read_table(spark, data_dir, "documents"), labels)


def document_quality(spark: SparkSession, data_dir: str, keep_from: float = 0.3) -> DataFrame:
    """Every document's quality score; ``predicted`` is 1 from ``keep_from`` on."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"),
                         quality_score(quality_network(spark, data_dir), "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= keep_from).cast("int"))
