"""Long texts and large search blocks are worked off in parts: same results, bounded memory. All texts are made up."""

import os
import random
import tracemalloc

import numpy as np
import pytest

from faultscope.llm import quality, token_counts, vector_search


def _peak(work) -> int:
    """Megabytes that ``work`` holds at most."""
    tracemalloc.start()
    work()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak >> 20


@pytest.fixture(scope="module")
def counter():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    transducer = token_counts.Transducer(token_counts.Vocabulary(open(path, encoding="utf-8").read()))
    return Tokenizer.from_file(path), transducer, token_counts.character_kinds()


@pytest.mark.parametrize(("piece", "chunk"), [(7, 1), (40, 3), (1 << 20, 16)])
def test_tokens_do_not_depend_on_pieces_and_chunks(counter, monkeypatch, piece, chunk):
    library, transducer, kinds = counter
    monkeypatch.setattr(token_counts, "CHUNK", chunk)
    rng = random.Random(piece)
    parts = ["the", " ", "  ", "\n", "\t ", "'s", "don't", "é́", "你好", "🙂", "<|endoftext|>", "x" * 50, "abcabcabd" * 9, "123456", "...", "\x85", "\x1c"]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(60)] + [None, "", " " * 90, "a" * 999]
    wanted = [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    cut = [list(token_counts.pieces(t or "", transducer.vocabulary.special, piece)) for t in texts]
    assert ["".join(c) for c in cut] == [t or "" for t in texts]
    assert [int(token_counts.count_all(c, transducer, kinds).sum()) for c in cut] == wanted
    assert token_counts.count_all(texts, transducer, kinds).tolist() == wanted


def test_long_texts_and_words_take_little_memory(counter):
    _, transducer, kinds = counter
    text = "some words of a long text, " * 400_000
    assert _peak(lambda: token_counts.count_all([text, "letters" * 50_000], transducer, kinds)) < 150
    network = quality.ByteNetwork()
    assert _peak(lambda: network.scores([text.encode()])) < 150


def test_quality_does_not_depend_on_slices(monkeypatch):
    rng = random.Random(2)
    texts = [b"", b"a", *(bytes(rng.choices(range(32, 127), k=k)) for k in (127, 128, 129, 1000, 5000))]
    labels, weight = np.arange(len(texts)) % 2, np.ones(len(texts))
    whole = quality.ByteNetwork().fit(texts, labels, weight, 5).scores(texts)
    monkeypatch.setattr(quality, "SLICE", 3)
    assert quality.ByteNetwork().fit(texts, labels, weight, 5).scores(texts).tolist() == whole.tolist()


def test_a_full_search_block_takes_little_memory():
    vectors = np.random.default_rng(3).integers(-256, 256, (16_384, 16))
    ids, found = np.arange(len(vectors)), {}
    assert _peak(lambda: found.update((int(q), i.tolist()) for q, i, _ in vector_search.search_block(ids[:1000], vectors[:1000], ids, vectors, 5))) < 150
    for query in (0, 255, 256, 999):
        scores = vectors @ vectors[query]
        assert found[query] == [i for i in np.lexsort((ids, -scores))[:6] if i != query][:5]
