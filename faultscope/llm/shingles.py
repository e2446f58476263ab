"""Sets of hashed word shingles, computed for whole batches of texts with NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from faultscope.llm.common import WORD_SPACE, byte_pieces

PIECE = 1 << 20
FACTOR = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Hashes of the words of texts, A-Z in lower case: a polynomial in the word's bytes, then mixed."""

    def __init__(self):
        codes = np.arange(256, dtype=np.uint64)
        codes[65:91] += np.uint64(32)
        self.values = mixed(codes + np.uint64(1))
        self.space = np.isin(np.arange(256), list(WORD_SPACE.encode()))
        self.powers = self.inverses = np.ones(0, dtype=np.uint64)

    def __call__(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The words' hashes and first bytes."""
        x = np.frombuffer(data, dtype=np.uint8)
        if len(x) > len(self.powers):
            inverse = pow(FACTOR, -1, 1 << 64)
            self.powers, self.inverses = (
                np.cumprod(np.full(len(x) + 1, factor, dtype=np.uint64)) for factor in (FACTOR, inverse))
        edge = np.diff(np.concatenate([[True], self.space[x], [True]]).astype(np.int8))
        first, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.values[x] * self.powers[: len(x)], dtype=np.uint64)])
        return mixed((sums[end] - sums[first]) * self.inverses[first] + (end - first).astype(np.uint64)), first


def cut(text: bytes, most: int) -> Iterator[bytes]:
    """A long text in parts of about ``most`` bytes that end at white space."""
    begin = 0
    while len(text) - begin > most:
        end = max(text.rfind(bytes([c]), begin, begin + most) for c in WORD_SPACE.encode())
        if end <= begin:
            found = [at for c in WORD_SPACE.encode() if (at := text.find(bytes([c]), begin + most)) >= 0]
            end = min(found, default=len(text))
        yield text[begin:end]
        begin = end
    yield text[begin:]


def shingle_sets(texts: Iterable[str | None], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``size`` words.

    A text with fewer words is one shingle of all its words; a text without words or a NULL one has none.
    """
    hasher = WordHasher()
    for _, group in byte_pieces(texts, PIECE):
        parts = [(row, part) for row, text in enumerate(group) for part in cut(text, PIECE)]
        ends = np.cumsum([len(part) + 1 for _, part in parts])
        if len(parts) == 1 or ends[-1] <= 2 * PIECE:
            hashes, first = hasher(b" ".join(part for _, part in parts))
            owner = np.array([row for row, _ in parts])[np.searchsorted(ends, first, side="right")]
        else:
            found = [(hasher(part)[0], row) for row, part in parts]
            hashes = np.concatenate([h for h, _ in found])
            owner = np.repeat([row for _, row in found], [len(h) for h, _ in found])
        limits = np.searchsorted(owner, np.arange(len(group) + 1))
        joined = hashes[: max(0, len(hashes) - size + 1)]
        for place in range(1, size):
            joined = mixed(joined * np.uint64(FACTOR) + hashes[place : place + len(joined)])
        for begin, end in zip(limits, limits[1:], strict=False):
            if end - begin >= size:
                yield np.unique(joined[begin : end - size + 1])
            elif end > begin:
                whole = hashes[begin : begin + 1]
                for place in range(begin + 1, end):
                    whole = mixed(whole * np.uint64(FACTOR) + hashes[place : place + 1])
                yield mixed(whole + np.uint64(end - begin))
            else:
                yield np.zeros(0, dtype=np.uint64)
