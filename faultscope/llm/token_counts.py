"""Token counts of byte-level BPE vocabularies, from a finite-state transducer.

Reading a word byte by byte, the BPE tokens of every prefix end in one certain token. Which token that
is depends only on the bytes that may still belong to a longer token and on the tokens that ended
there before. These make up a state, so a word's tokens are counted by a deterministic transducer whose
transitions carry the change of the count. States are compiled when texts first reach them.

Texts are cut into words, where the transducer is back in its first state, and words into chunks. All chunks of a
batch run side by side. A chunk inside a word maps the state it is entered in to a last state and a count; these
maps are composed along the word, each computed only for the states in which the chunk before may end. The counts
of all chunks are put together by a prefix sum over the batch.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm.common import read_table

LETTER, NUMBER, SPACE, OTHER, BETWEEN = range(5)
# Code points with Unicode's White_Space property.
WHITE_SPACE = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# English endings that are words of their own after an apostrophe.
ENDINGS = ["s", "t", "re", "ve", "m", "ll", "d"]
PIECE = 1 << 20
CHUNK = 256
# States are dropped and compiled anew beyond this number, which bounds a worker's memory to about 300 MB.
MOST_STATES = 200_000


def byte_letters() -> dict[str, int]:
    """The printable letters that stand for bytes in a vocabulary file: themselves, or the next free one from U+0100."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens as byte strings and the merges that make them, from a tokenizer file's JSON."""

    def __init__(self, text: str):
        data = json.loads(text)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = [t["content"] for t in data["added_tokens"]]
        merges = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
        self.ranks = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(merges)}
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in self.ranks}
        self.beginnings = {t[:n] for t in self.tokens for n in range(1, len(t) + 1)}

    def encode(self, word: bytes) -> list[bytes]:
        """A short word's tokens by its merges, lowest rank first."""
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            pairs = [(self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:], strict=False))]
            rank, i = min(pairs)
            if rank == len(self.ranks):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts


class Transducer:
    """``next[state, column]`` holds the following state * 256 + the change of the token count + 128, or -1.

    Every byte that texts have used has a column.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.follows = vocabulary, {}
        self.clear()

    def clear(self) -> None:
        # A state is the open bytes and, for every place in them, the token that ended there and the tokens since.
        self.states = [(b"", ((None, 0),))]
        self.numbers = {self.states[0]: 0}
        self.columns, self.bytes = np.full(256, -1, dtype=np.int64), []
        self.next = np.full((1024, 64), -1, dtype=np.int32)

    def may_follow(self, first: bytes | None, second: bytes) -> bool:
        """Whether BPE keeps both tokens when they stand side by side."""
        key = (first, second)
        if key not in self.follows:
            if len(self.follows) > MOST_STATES:
                self.follows.clear()
            whole = [second] if first is None else [first, second]
            self.follows[key] = self.vocabulary.encode(b"".join(whole)) == whole
        return self.follows[key]

    def give_columns(self, data: np.ndarray) -> None:
        for byte in np.flatnonzero((np.bincount(data, minlength=256) > 0) & (self.columns < 0)).tolist():
            self.columns[byte] = len(self.bytes)
            self.bytes.append(byte)
        if len(self.bytes) > self.next.shape[1]:
            self.next = np.pad(self.next, ((0, 0), (0, 64 * -(-len(self.bytes) // 64) - self.next.shape[1])), constant_values=-1)

    def compile(self, state: int, column: int) -> None:
        opened, ends = self.states[state]
        opened += bytes([self.bytes[column]])
        for start in range(len(opened)):
            before, since = ends[start]
            if opened[start:] in self.vocabulary.tokens and self.may_follow(before, opened[start:]):
                break
        change = 1 - since
        ends = (*((token, n + change) for token, n in ends), (opened[start:], 0))
        keep = next(i for i in range(len(opened) + 1) if i == len(opened) or opened[i:] in self.vocabulary.beginnings)
        following = (opened[keep:], ends[keep:])
        number = self.numbers.setdefault(following, len(self.states))
        if number == len(self.states):
            self.states.append(following)
            if number == len(self.next):
                self.next = np.concatenate([self.next, np.full_like(self.next, -1)])
        self.next[state, column] = number * 256 + change + 128

    def counts(self, data: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Token counts of the words that start at ``first`` in ``data``."""
        if len(self.states) > MOST_STATES:
            self.clear()
        self.give_columns(data)
        data = self.columns.astype(np.uint8)[data]
        chunks = -(-sizes // CHUNK)
        heads = np.cumsum(chunks) - chunks
        offset = (np.arange(chunks.sum()) - np.repeat(heads, chunks)) * CHUNK
        at, left = np.repeat(first, chunks) + offset, np.repeat(sizes, chunks) - offset
        entry, last, total = (np.zeros(len(at), dtype=np.int64) for _ in range(3))
        # Chunks are first entered in the first state, then in the one in which the chunk before ended, until all agree.
        chosen = np.arange(len(at))
        while len(chosen):
            last[chosen], total[chosen] = self.run(data, at[chosen], np.minimum(left[chosen], CHUNK), entry[chosen])
            before = np.where(offset > 0, np.roll(last, 1), 0)
            chosen = np.flatnonzero(before != entry)
            entry = before
        return np.add.reduceat(total, heads) if len(heads) else total

    def run(self, data: np.ndarray, at: np.ndarray, sizes: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last states and changes of the token count of the chunks that start at ``at`` and are entered in ``state``."""
        order = np.argsort(-sizes, kind="stable")
        at, sizes, state = at[order], sizes[order], state[order]
        total = np.zeros(len(at), dtype=np.int64)
        running = len(at)
        for place in range(int(sizes.max(initial=0))):
            running = np.searchsorted(-sizes[:running], -place, side="left")
            column, now = data[at[:running] + place], state[:running]
            step = self.next[now, column]
            if (missing := step < 0).any():
                for key in np.unique(now[missing] * 256 + column[missing]).tolist():
                    self.compile(*divmod(key, 256))
                step = self.next[now, column]
            state[:running] = step >> 8
            total[:running] += (step & 255) - 128
        back = np.argsort(order)
        return state[back], total[back]


def character_kinds() -> np.ndarray:
    """The kind of every code point, and ``BETWEEN`` for the number after the last one."""
    kinds = np.full(0x110001, OTHER, dtype=np.uint8)
    for code in range(0x110000):
        group = unicodedata.category(chr(code))[0]
        if group in "LN":
            kinds[code] = LETTER if group == "L" else NUMBER
    kinds[WHITE_SPACE] = SPACE
    kinds[0x110000] = BETWEEN
    return kinds


def word_starts(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where words start in texts that lie between ``BETWEEN`` marks.

    A word is a run of letters, numbers or other signs with one space before it, an ending such as 's, or white
    space; white space before a word leaves its last character apart.
    """
    kind = kinds[codes]
    before, after = np.roll(kind, 1), np.roll(kind, -1)
    spaced = np.roll(codes, 1) == 32
    solid = (kind != SPACE) & (kind != BETWEEN)
    start = np.where(solid, (kind != before) & ~spaced, (kind == SPACE) & ((before != SPACE) | (after < BETWEEN) & (after != SPACE)))
    quotes = np.flatnonzero(start & (codes == 39))
    padded = np.append(codes, [0x110000] * 3)
    for ending in ENDINGS:
        found = quotes[np.all([padded[quotes + 1 + i] == ord(c) for i, c in enumerate(ending)], axis=0)]
        start[found + 1] = False
        rest = found + 1 + len(ending)
        start[rest[kind[rest] == LETTER]] = True
    return start


def count_tokens(texts: list[str], transducer: Transducer, kinds: np.ndarray) -> np.ndarray:
    """The tokens of each text; a special token's string inside a text is one token."""
    special = transducer.vocabulary.special
    parts, owner, total = [], [], np.zeros(len(texts), dtype=np.int64)
    for row, text in enumerate(texts):
        pieces = [text]
        for token in special:
            if token in text:
                pieces = [p for piece in pieces for p in piece.split(token)]
        total[row] = len(pieces) - 1
        parts += pieces
        owner += [row] * len(pieces)
    mark = np.array([0x110000], dtype=np.uint32)
    codes = np.concatenate([mark, *(x for p in parts for x in (np.frombuffer(p.encode("utf-32-le"), dtype="<u4"), mark))])
    data = np.frombuffer(b"\0" + b"".join(p.encode() + b"\0" for p in parts), dtype=np.uint8)
    start = word_starts(codes, kinds)
    # Characters begin at all bytes but continuation bytes; a word ends at the next start or mark.
    place = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    edges = np.flatnonzero(start | (codes == 0x110000))
    words = start[edges]
    first = place[edges]
    sizes = np.diff(np.append(first, len(data)))
    counts = np.zeros(len(edges), dtype=np.int64)
    counts[words] = transducer.counts(data, first[words], sizes[words])
    marks = np.flatnonzero(~words)
    sums = np.cumsum(counts)[marks]
    np.add.at(total, owner, np.diff(sums))
    return total


def pieces(text: str, special: list[str], most: int = PIECE) -> Iterator[str]:
    """A text in pieces of ``most`` characters or a little more, cut where white space starts, as words are there too."""
    begin = 0
    while len(text) - begin > most and not any(" " in token for token in special):
        end = text.find(" ", begin + most)
        while end > 0 and text[end - 1].isspace():
            end = text.find(" ", end + 1)
        if end < 0:
            break
        yield text[begin:end]
        begin = end
    yield text[begin:]


def count_all(texts: Iterable[str | None], transducer: Transducer, kinds: np.ndarray) -> np.ndarray:
    """The tokens of each text, NULL as an empty one, counted in groups of about ``PIECE`` characters."""
    total, group, size = [], [], 0

    def count_group() -> None:
        for (row, _), n in zip(group, count_tokens([piece for _, piece in group], transducer, kinds), strict=True):
            total[row] += int(n)
        group.clear()

    for row, text in enumerate(texts):
        total.append(0)
        for piece in pieces(text if isinstance(text, str) else "", transducer.vocabulary.special):
            if group and size + len(piece) > PIECE:
                count_group()
                size = 0
            group.append((row, piece))
            size += len(piece)
    if group:
        count_group()
    return np.array(total, dtype=np.int64)


def token_count(text: Column | str, vocabulary: str) -> Column:
    """The number of BPE tokens of a text; ``vocabulary`` is the content of a byte-level tokenizer file (JSON)."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        transducer, kinds = Transducer(Vocabulary(vocabulary)), character_kinds()
        for texts in batches:
            yield pd.Series(count_all(texts, transducer, kinds))

    return count(text)


def with_token_counts(docs: DataFrame, vocabulary_path: str, text_col: str = "text", limit: int = 512) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``; columns with these names are replaced.

    Begin and end tokens do not count. A NULL text counts as an empty one, with no tokens. Rows are counted one by
    one, so repeated rows get equal counts.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    tokens = token_count(F.col(text_col), vocabulary)
    return (docs.withColumns({"n_bytes": F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long"), "n_tokens": tokens})
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_tokens(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document; the vocabulary is by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, path).drop("text")
