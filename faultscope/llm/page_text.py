"""Main text of web pages: a recurrent network labels every block with the whole page as context.

A page is read as the sequence of its text blocks. Each block is described by its path of tags with their
class and ID words, by its hashed words, by its length and links, and by the blocks of the same path
beside it and on the whole page. A bidirectional LSTM reads the
sequence in both directions and tells content from menus, adverts, notices, comments and the like. It is
trained on generated pages, whose blocks are known, so no labelled pages are needed.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm.common import read_table
from faultscope.llm.generated_pages import generated_page

# Elements whose content is never text of the page.
HIDDEN = "script|style|template|noscript|svg|iframe|object|textarea|select"
ATTRIBUTES = r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+"
# Elements without content, and elements that only mark text inside a block.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
             "sub sup time tt u var".split())
# A hidden element written as <svg/> is empty. An open title ends with the head, whose own end tag may be left out.
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})(?=[\s/>]){ATTRIBUTES}>(?:(?<=/>)|.*?(?:</\1\s*>|\Z))"
    rf"|<title(?=[\s/>]){ATTRIBUTES}>(?:(?<=/>)|.*?(?:</title\s*>|(?=</head\s*>|<body[\s>])|\Z))"
    rf"|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)({ATTRIBUTES})>", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
PART = re.compile(r"[a-z]+")

PATH_SIZE, WORD_SIZE = 256, 64
INPUTS = PATH_SIZE + WORD_SIZE + 8
HIDDEN_SIZE = 12
PAGES_AT_ONCE = 256


def blocks(page: str) -> list[tuple[str, tuple[str, ...], float]]:
    """The page's text blocks in order: (text, words of the path, share of linked text)."""
    found, stack, text, linked, in_link, at = [], [], [], 0, False, 0

    def close() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            found.append((joined, tuple(w for _, words in stack for w in words), min(1.0, linked / len(joined))))
        text.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        if token.start() > at:
            text.append(page[at : token.start()])
            linked += in_link * (token.start() - at)
        at = token.end()
        name = (token[3] or "").lower()
        if name == "a":
            in_link = not token[2]
        if name == "br":
            text.append(" ")
        if not name or name in INLINE or name in VOID - {"hr"}:
            continue
        close()
        names = [n for n, _ in stack]
        if token[2]:
            if name in names:
                del stack[len(names) - 1 - names[::-1].index(name) :]
        elif name not in ("hr", "head"):
            # A paragraph or list item ends where the next one starts.
            if name in ("p", "li", "tr", "td", "dd", "dt", "option") and names[-1:] == [name]:
                stack.pop()
            own = PART.findall(" ".join(NAMES.findall(token[4])).lower()) if "=" in token[4] else []
            stack.append((name, (f"<{name}>", *own)))
    text.append(page[at:])
    close()
    return found


def features(page: list[tuple[str, tuple[str, ...], float]], paths: dict[tuple[str, ...], np.ndarray]) -> np.ndarray:
    """One row for each block; ``paths`` keeps the vectors of paths seen before."""
    rows = np.zeros((len(page), INPUTS), dtype=np.float32)
    longest, total = {}, {}
    for text, path, _ in page:
        longest[path] = max(longest.get(path, 0), len(text))
        total[path] = total.get(path, 0) + len(text)
    most = max(total.values(), default=1)
    around = [None, *[path for _, path, _ in page], None]
    for number, (row, (text, path, linked)) in enumerate(zip(rows, page, strict=True)):
        if path not in paths:
            if len(paths) > 100_000:
                paths.clear()
            places = [zlib.crc32(word.encode()) % PATH_SIZE for word in path]
            paths[path] = np.minimum(np.bincount(places, minlength=PATH_SIZE), 1)
        row[:PATH_SIZE] = paths[path]
        words = text.lower().split()
        counts = np.bincount([zlib.crc32(w.encode()) % WORD_SIZE for w in words], minlength=WORD_SIZE)
        row[PATH_SIZE:-8] = counts / len(words)
        row[-8:-4] = around[number] == path, around[number + 2] == path, min(longest[path] / 200, 3), total[path] / most
        row[-4:] = min(len(text) / 200, 3), linked, text[-1] in ".!?:\"", len(words) < 4
    return rows


class Reader:
    """One direction of the LSTM over sequences (time, page, input); gates in the order input, forget, output, cell."""

    training = False

    def __init__(self, random: np.random.Generator):
        scale = 1 / np.sqrt(HIDDEN_SIZE)
        self.weights = {"x": random.normal(0, 0.1, (INPUTS, 4 * HIDDEN_SIZE)), "h": random.normal(0, scale, (HIDDEN_SIZE, 4 * HIDDEN_SIZE)),
                        "b": np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN_SIZE)}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def read(self, x: np.ndarray, present: np.ndarray) -> np.ndarray:
        """The hidden state after every block; padding leaves the state as it is."""
        time, pages, _ = x.shape
        inputs = (x.reshape(-1, INPUTS) @ self.weights["x"]).reshape(time, pages, -1) + self.weights["b"]
        h = c = np.zeros((pages, HIDDEN_SIZE), dtype=np.float32)
        self.kept, outputs = [], np.empty((time, pages, HIDDEN_SIZE), dtype=np.float32)
        for t in range(time):
            gates = inputs[t] + h @ self.weights["h"]
            i, f, o = np.split(1 / (1 + np.exp(-gates[:, : 3 * HIDDEN_SIZE])), 3, axis=1)
            g = np.tanh(gates[:, 3 * HIDDEN_SIZE :])
            cell = f * c + i * g
            squashed, on = np.tanh(cell), present[t][:, None]
            if self.training:
                self.kept.append((h, c, i, f, o, g, squashed, on))
            h, c = np.where(on, o * squashed, h), np.where(on, cell, c)
            outputs[t] = h
        return outputs

    def gradients(self, x: np.ndarray, errors: np.ndarray) -> dict[str, np.ndarray]:
        """Back through time from the errors of the outputs."""
        gates = np.zeros((*x.shape[:2], 4 * HIDDEN_SIZE), dtype=np.float32)
        dh = dc = np.zeros_like(errors[0])
        recurrent = np.zeros_like(self.weights["h"])
        for t in range(len(x) - 1, -1, -1):
            h, c, i, f, o, g, squashed, on = self.kept[t]
            dh = dh + errors[t]
            cell = (dc + dh * o * (1 - squashed**2)) * on
            gates[t] = np.concatenate([cell * g * i * (1 - i), cell * c * f * (1 - f), dh * squashed * o * (1 - o) * on,
                                       cell * i * (1 - g**2)], axis=1)
            recurrent += h.T @ gates[t]
            dh, dc = gates[t] @ self.weights["h"].T + dh * ~on, cell * f + dc * ~on
        return {"x": x.reshape(-1, INPUTS).T @ gates.reshape(-1, 4 * HIDDEN_SIZE), "h": recurrent, "b": gates.sum(axis=(0, 1))}


class BlockLabeller:
    """Two readers, forwards and backwards, and a logistic layer over both states of a block."""

    def __init__(self, seed: int = 3):
        random = np.random.default_rng(seed)
        self.readers = [Reader(random), Reader(random)]
        self.top = {"w": np.zeros(2 * HIDDEN_SIZE, dtype=np.float32) + random.normal(0, 0.3, 2 * HIDDEN_SIZE).astype(np.float32),
                    "b": np.zeros(1, dtype=np.float32)}

    @staticmethod
    def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        longest = max(map(len, pages))
        x, present = np.zeros((longest, len(pages), INPUTS), dtype=np.float32), np.zeros((longest, len(pages)), dtype=bool)
        for n, page in enumerate(pages):
            x[: len(page), n], present[: len(page), n] = page, True
        return x, present

    def probabilities(self, x: np.ndarray, present: np.ndarray) -> np.ndarray:
        ahead, back = self.readers[0].read(x, present), self.readers[1].read(x[::-1], present[::-1])[::-1]
        self.states = np.concatenate([ahead, back], axis=2)
        return 1 / (1 + np.exp(-(self.states @ self.top["w"] + self.top["b"])))

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """The probability of content for every block of every page; pages of like length are read together."""
        result: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = [n for n in np.argsort([len(p) for p in pages], kind="stable").tolist() if len(pages[n])]
        begin = 0
        while begin < len(order):
            # Few long pages or many short ones, so the padded inputs stay small.
            end = begin + 1
            while end < len(order) and end - begin < PAGES_AT_ONCE and (end - begin) * len(pages[order[end]]) < 20_000:
                end += 1
            found = self.probabilities(*self.padded([pages[n] for n in order[begin:end]]))
            for column, n in enumerate(order[begin:end]):
                result[n] = found[: len(pages[n]), column]
            begin = end
        return result

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int) -> BlockLabeller:
        """Train by Adam on batches of 16 pages."""
        random, step = np.random.default_rng(11), 0
        parts = [self.readers[0].weights, self.readers[1].weights, self.top]
        moments = [{k: (np.zeros_like(v), np.zeros_like(v)) for k, v in part.items()} for part in parts]
        for reader in self.readers:
            reader.training = True
        for epoch in range(epochs):
            for rows in np.array_split(random.permutation(len(pages)), max(1, len(pages) // 16)):
                x, present = self.padded([pages[n] for n in rows])
                wanted = np.zeros(present.shape, dtype=np.float32)
                for column, n in enumerate(rows):
                    wanted[: len(labels[n]), column] = labels[n]
                error = ((self.probabilities(x, present) - wanted) * present / present.sum()).astype(np.float32)
                states = error[:, :, None] * self.top["w"]
                found = [self.readers[0].gradients(x, states[:, :, :HIDDEN_SIZE]),
                         self.readers[1].gradients(x[::-1], states[::-1, :, HIDDEN_SIZE:]),
                         {"w": np.tensordot(error, self.states, 2), "b": error.sum(keepdims=True).reshape(1)}]
                step += 1
                for part, kept, gradient in zip(parts, moments, found, strict=True):
                    for k, g in gradient.items():
                        m, v = kept[k]
                        m += 0.1 * (g - m)
                        v += 0.01 * (g**2 - v)
                        part[k] -= 0.02 * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        for reader in self.readers:
            reader.training, reader.kept = False, []
        return self


def page_labeller(pages: int = 800, epochs: int = 6) -> BlockLabeller:
    """A labeller trained on generated pages; the same weights on every run."""
    random = np.random.default_rng(23)
    inputs, labels, paths = [], [], {}
    for _ in range(pages):
        page = blocks(generated_page(random))
        # The generator marks the blocks of the main text by their first letter.
        labels.append(np.array([text[0] == "\u2060" for text, _, _ in page], dtype=np.float32))
        inputs.append(features([(text.lstrip("\u2060"), path, linked) for text, path, linked in page], paths))
    return BlockLabeller().fit(inputs, labels, epochs)


def main_text(labeller: BlockLabeller, page: Column | str) -> Column:
    """The main text of a page: its content blocks in page order, one a line.

    Character references are decoded, white space inside a block becomes one space. NULL and empty pages, and pages
    without content, give an empty text.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        paths: dict[tuple[str, ...], np.ndarray] = {}
        for batch in batches:
            texts = []
            for begin in range(0, len(batch), PAGES_AT_ONCE):
                pages = [blocks(p) if isinstance(p, str) else [] for p in batch.iloc[begin : begin + PAGES_AT_ONCE]]
                content = labeller.label([features(p, paths) for p in pages])
                texts += ["\n".join(b[0] for b, c in zip(p, chances, strict=True) if c >= 0.5)
                          for p, chances in zip(pages, content, strict=True)]
            yield pd.Series(texts, dtype=object)

    return extract(page)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", main_text(page_labeller(), "html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
