"""The similarity join against all pairs of sets, and the corpus pipeline stage by stage, on small made-up documents."""

import random

import pytest

import corpus_pipeline
from faultscope.llm.similar_documents import similar_documents

WORDS = [f"{a}{b}" for a in "stone river light north amber quiet field cloud".split() for b in "ing er ly s ed".split()]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, _version string"


def prose(seed, count):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) for _ in range(count))


def edited(text, seed, edits):
    chosen, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[chosen.randrange(len(words))] = "changed"
    return " ".join(words)


def direct_components(texts, size=5, percent=80):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    return label, [len(s) for s in sets]


def test_components_equal_all_pairs(spark):
    """Chains of ever more edited copies, so that similarities lie on both sides of the limit."""
    texts = []
    for seed in range(12):
        texts.append(prose(seed, 60 + 15 * seed))
        for step in range(8):
            texts.append(edited(texts[-1 - (step % 2)], 100 * seed + step, 1 + step % 3))
    texts += [None, "", " ", "two words", "Two  WORDS", texts[0]]
    label, sizes = direct_components(texts)
    found = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(label)) and 12 < len(set(label)) < len(texts) - 20
    assert {r["doc_id"]: r["n_shingles"] for r in found} == dict(enumerate(sizes))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good prose and noise with labels, copies, a passage shared by several texts, a benchmark question, and odd rows."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    good = [(i, prose(i, 120).capitalize() + ".") for i in range(80)]
    bad = [(i, "$$$ !!! " * 40 + str(i)) for i in range(100, 160)]
    question = "How many amber stones does the quiet river carry past the northern field in seven days of rain"
    passage = "\n".join(prose(900 + line, 20) for line in range(4))
    odd = [(200, good[0][1]), (201, edited(good[1][1], 5, 1)), (202, f"{prose(7000, 60)} {question} {prose(7001, 60)}"),
           (203, f"{prose(7002, 80)}\n{passage}"), (204, f"{prose(7003, 80)}\n{passage}"), (205, None), (206, ""), (207, prose(7004, 60_000))]
    row = lambda i, text: (i, text, "en", None if i % 7 == 0 else f"s{i % 3}", None if text is None else len(text), "x", "x")
    rows = [row(i, text) for i, text in [*good, *bad, *odd]]
    spark.createDataFrame([*rows, rows[3]], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i, _ in good] + [(i, 0, 0) for i, _ in bad]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_take_effect_and_keep_clean_documents(spark, corpus, tmp_path):
    docs, kept = spark.read.parquet(f"{corpus}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, corpus).write.parquet(f"{tmp_path}/{number}")
        after = spark.read.parquet(f"{tmp_path}/{number}")
        assert after.columns == docs.columns or number == len(corpus_pipeline.STAGES) - 1
        docs = after
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    good, lines, distinct, clean, mixed = kept
    assert not set(range(100, 160)) & set(good) and set(range(80)) | {202, 203, 204, 207} <= set(good)
    assert len(lines[204]) < len(good[204]) and lines[203] == good[203] and set(range(1, 80)) <= set(lines)
    assert 201 not in distinct and set(range(1, 80)) <= set(distinct)
    assert set(distinct) - set(clean) == {202}
    assert mixed and set(mixed) <= set(clean) and docs.filter("taken <= 0").isEmpty()


@pytest.mark.parametrize("number", range(1, 5))
def test_stages_take_empty_tables(spark, corpus, number):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    assert corpus_pipeline.STAGES[number][1](spark, docs, corpus).count() == 0
