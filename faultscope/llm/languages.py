"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to three bytes long. A byte costs -log2 of its
probability after the longest known context; a byte not seen there costs an escape and is looked up
after the next shorter context, among the bytes not excluded already. After training the counts
are frozen, so the cost of every (context, byte) pair is computed once, and a text is scored by
looking up the cost of each of its bytes. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm.common import byte_pieces, held_out, read_table, sample_per_class

UNKNOWN = "und"
ORDER = 3
PIECE = 1 << 20


class ContextTrees:
    """Frozen code lengths of all languages: ``costs[context * symbols + symbol, language]`` in bits."""

    def __init__(self, texts: dict[str, list[str]], most_contexts: int):
        self.languages = sorted(texts)
        if not texts:
            return
        joined = {name: b"\n\n\n" + b"\n\n\n".join(t.lower().encode("utf-8", "replace") for t in texts[name])
                  for name in self.languages}
        data = {name: np.frombuffer(text, dtype=np.uint8) for name, text in joined.items()}
        # Bytes that occur in training get a symbol each; all others share symbol 0.
        seen = np.unique(np.concatenate([np.unique(x) for x in data.values()] or [np.zeros(0, np.uint8)]))
        self.symbol = np.zeros(256, dtype=np.int64)
        self.symbol[seen] = np.arange(1, len(seen) + 1)
        self.symbols = len(seen) + 1
        self._learn({name: self.symbol[x] for name, x in data.items()}, most_contexts)

    def _learn(self, data: dict[str, np.ndarray], most_contexts: int) -> None:
        a = self.symbols
        # The empty context spreads its escape evenly over all symbols.
        tables = [np.empty((1, a, len(data)), dtype=np.float64)]
        for language, x in enumerate(data.values()):
            counts = np.bincount(x, minlength=a)
            tables[0][0, :, language] = self._mixed(counts[None, :], np.full((1, a), 1 / a))[0]
        # Contexts of each length are the most frequent over all languages; node 0 is the empty one.
        self.nodes, offset = np.zeros(a**ORDER, dtype=np.int32), 1
        parents = np.zeros(1, dtype=np.int64)
        for order in range(1, ORDER + 1):
            codes = {name: self._codes(x, order) for name, x in data.items()}
            total = sum(np.bincount(c[:-1], minlength=a**order) for c in codes.values())
            kept = np.flatnonzero(total >= 2)
            kept = np.sort(kept[np.argsort(-total[kept], kind="stable")[:most_contexts]])
            number = np.full(a**order, -1, dtype=np.int64)
            number[kept] = np.arange(len(kept))
            # A context's suffix is the same context without its first byte.
            suffix = kept % a ** (order - 1)
            below = np.concatenate(tables)[parents[suffix]] if order > 1 else np.repeat(tables[0], len(kept), axis=0)
            table = np.empty((len(kept), a, len(data)))
            for language, name in enumerate(data):
                node = number[codes[name][:-1]]
                pair = node * a + data[name][order:]
                counts = np.bincount(pair[node >= 0], minlength=len(kept) * a).reshape(len(kept), a)
                table[:, :, language] = self._mixed(counts, below[:, :, language])
            tables.append(table)
            longest = np.arange(a**order)
            parents = np.where(number >= 0, number + offset, parents[longest % a ** (order - 1)])
            offset += len(kept)
        self.nodes = parents.astype(np.int32)
        self.costs = -np.log2(np.concatenate(tables)).reshape(-1, len(data)).astype(np.float32)

    @staticmethod
    def _mixed(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Probabilities after contexts: counts, then escapes (as many as distinct bytes) to ``shorter`` without seen bytes."""
        n, distinct = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
        unseen = np.where(counts > 0, 0.0, shorter)
        left = unseen.sum(axis=1, keepdims=True)
        escape = np.where(left > 0, distinct / np.maximum(n + distinct, 1), 0.0)
        known = counts / np.maximum(n, 1) * (1 - escape)
        return np.where(n > 0, known + escape * unseen / np.where(left > 0, left, 1), shorter)

    def _codes(self, x: np.ndarray, order: int) -> np.ndarray:
        """The ``order`` symbols that end before each position from ``order`` on, as one number."""
        code = np.zeros(len(x) - order + 1, dtype=np.int64)
        for place in range(order):
            code = code * self.symbols + x[place : len(x) - order + 1 + place]
        return code

    def bits(self, texts: list[bytes]) -> np.ndarray:
        """Code length of each text in each language; texts start after line feeds and don't affect each other."""
        start = b"\n" * ORDER
        ends = np.cumsum([len(t) + ORDER for t in texts])
        x = self.symbol[np.frombuffer(start + start.join(texts), dtype=np.uint8)]
        total = np.zeros((len(texts), len(self.languages)))
        for begin in range(ORDER, len(x), PIECE):
            end = min(begin + PIECE, len(x))
            node = self.nodes[self._codes(x[begin - ORDER : end], ORDER)[:-1]].astype(np.int64)
            cost = self.costs[node * self.symbols + x[begin:end]]
            position = np.arange(begin, end)
            text = np.searchsorted(ends, position, side="right")
            cost[position < ends[text] - np.array([len(t) for t in texts])[text]] = 0
            first = np.flatnonzero(np.diff(text, prepend=-1))
            total[text[first]] += np.add.reduceat(cost.astype(np.float64), first, axis=0)
        return total


def train_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    docs_per_language: int = 300, most_contexts: int = 6000) -> ContextTrees:
    """Context trees learned from at most ``docs_per_language`` whole documents of each language.

    Rows without a text or language are not learned from. ``most_contexts`` bounds the contexts
    kept of each length, and with that the model's size.
    """
    known = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    chosen = F.broadcast(sample_per_class(known, lang_col, id_col, docs_per_language))
    rows = (known.join(chosen, (F.col(id_col) == F.col("id")) & (F.col(lang_col) == F.col("class")), "left_semi")
            .select(F.col(lang_col).alias("language"), F.col(text_col).alias("content")).orderBy("language", "content"))
    texts: dict[str, list[str]] = {}
    for row in rows.toLocalIterator():
        texts.setdefault(row["language"], []).append(row["content"])
    return ContextTrees(texts, most_contexts)


def language_of(model: ContextTrees):
    """A column function: text -> struct(lang_pred, score).

    The score is the share of the winner when languages weigh 2^-(bits per byte / 0.1): near 1 for a clear
    case, near 1 / languages for a tie (the first by name wins). A text that is NULL or has no letter
    gives ``und`` with score 0, as does a model without languages.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            lettered = np.array([isinstance(t, str) and any(map(str.isalpha, t)) for t in texts], dtype=bool)
            if model.languages:
                for rows, group in byte_pieces((t.lower() if isinstance(t, str) else t for t in texts), PIECE):
                    rate = model.bits(group) / np.maximum([[len(t)] for t in group], 1)
                    weight = np.exp2((rate.min(axis=1, keepdims=True) - rate) / 0.1)
                    best, ok = rate.argmin(axis=1), lettered[rows]
                    names[rows] = np.where(ok, np.array(model.languages, dtype=object)[best], UNKNOWN)
                    scores[rows] = np.where(ok, 1 / weight.sum(axis=1), 0.0)
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return predict


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train_languages(docs.filter(~held_out("doc_id")))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), language_of(model)("text").alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))
