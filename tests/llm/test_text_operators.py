"""Text operators against direct computations, on small made-up tables with NULLs, ties, repeats and clashing columns."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultscope.llm import (contamination, languages, line_dedup, mixing, page_text, personal_data, quality, similar_documents,
                            token_counts, vector_search)

PROSE = "the cat sat on a mat while rain fell over old houses near the quiet harbour and nobody minded at all"
SCHEMA = "doc_id long, text string, lang string, source string, size string, _doc string, window string"


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, a near copy, a NULL, an empty and a long text, a repeated row, and columns that clash with helper names."""
    texts = [PROSE, PROSE, PROSE + " today", None, "", " \t\n", "Un", "word " * 30_000, "a\nb\nc\nd", "x\na\nb\nc\ny", "a\nb\nc\nd"]
    rows = [(i, t, "en" if i % 2 else None, "s1" if i % 3 else None, "z", "z", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, PROSE, None, None, None, None, None)], SCHEMA)


def by_id(frame, column):
    return {r["doc_id"]: r[column] for r in frame.collect() if r["doc_id"] is not None}


def test_repeated_lines_go_from_later_places(docs):
    found = line_dedup.remove_repeated_lines(docs)
    assert found.count() == docs.count()
    texts = by_id(found, "text")
    assert texts[8] == "a\nb\nc\nd" and texts[9] == "x\ny" and texts[10] == "" and texts[3] is None
    # The first copy of a single line is the one without an ID.
    assert texts[0] == texts[1] == "" and texts[2] == PROSE + " today" and texts[6] == "Un"
    assert found.filter("doc_id is null").first()["text"] == PROSE


def test_copies_of_short_texts_go(spark):
    texts = [PROSE, f"{PROSE}\nagain", f" {PROSE}", f"{PROSE}\nagain", f"{PROSE}\nonce more"]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert by_id(found, "text") == {0: PROSE, 1: texts[1], 2: "", 3: "", 4: texts[4]}
    assert by_id(found, "n_removed") == {0: 0, 1: 0, 2: 1, 3: 2, 4: 0}


def test_blank_lines_make_no_passages(spark):
    texts = ["one\n\nReferences\n\ntwo\n\nthree", "four\n\nReferences\n\nfive\n\nsix", "new\nReferences\n\n\ntwo\nthree\nend",
             "\n\none\nReferences\ntwo\nthree\n\n"]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert by_id(found, "text") == {0: texts[0], 1: texts[1], 2: "new\nend", 3: ""}


def test_similar_documents_match_direct_sets(docs):
    found = similar_documents.similar_documents(docs)
    assert found.count() == docs.count()
    group, size = by_id(found, "component_id"), by_id(found, "n_shingles")
    assert group[0] == group[1] == group[2] == 0 and group[10] == 8
    assert [group[i] for i in (3, 4, 5, 6, 7)] == [3, 4, 5, 6, 7]
    assert (size[0], size[3], size[5], size[6], size[7], size[8]) == (17, 0, 0, 1, 1, 1)
    kept = sorted(r["doc_id"] for r in similar_documents.keep_one_of_each(docs.filter("doc_id is not null")).collect())
    assert kept == [0, 3, 4, 5, 6, 7, 8, 9]


def test_small_groups_are_cut_into_cells_without_losing_links(spark):
    """A chain of texts, each changed a little from the one before, is one component however groups are cut."""
    words = PROSE.split() * 3
    words = [f"{w}{i}" for i, w in enumerate(words)]
    rows = [(i, " ".join([f"new{k}" for k in range(i)] + words[i:])) for i in range(8)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = similar_documents.similar_documents(frame, rows_per_group=3, rows_per_bucket=500)
    assert set(by_id(found, "component_id").values()) == {0}


def test_groups_with_equal_hash_sums_are_both_kept(spark):
    """Two pairs of classes are sought whose 40-bit hashes have the same sum."""
    marks = np.array([r[0] for r in spark.range(6_000).select(F.shiftright(F.xxhash64("id"), 24)).collect()])
    a, b = np.triu_indices(len(marks), 1)
    sums = marks[a] + marks[b]
    order = np.argsort(sums)
    first = np.flatnonzero(np.diff(sums[order]) == 0)[0]
    pairs = [{int(a[i]), int(b[i])} for i in order[first : first + 2]]
    found = spark.createDataFrame([(node, [key]) for key, pair in enumerate(pairs) for node in pair], "node long, rare array<long>")
    groups = similar_documents.shared_groups(found, 20_000, 50_000).groupBy("group").agg(F.collect_set("node").alias("nodes")).collect()
    assert sorted(sorted(r["nodes"]) for r in groups) == sorted(sorted(pair) for pair in pairs)


def test_mix_meets_its_targets(spark):
    rows = [(i, f"s{i % 4}" if i % 5 else None, 20 + i % 37) for i in range(2_000)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, n long")
    found = mixing.mix_sources(frame, F.col("n"), shard_words=3_000).toPandas()
    again = mixing.mix_sources(frame.repartition(7), F.col("n"), shard_words=3_000).toPandas()
    assert found.set_index("doc_id").taken.to_dict() == again.set_index("doc_id").taken.to_dict()
    assert (found.taken <= 2 * found["size"]).all()
    sources = found.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert np.allclose(sources.taken, sources.target, rtol=0.01) and np.isclose(sources.target.sum(), 1.5 * found["size"].sum())
    weights = dict(zip(sorted(sources.index, key=lambda s: (not isinstance(s, str), str(s))), [3, 1, 2, 3, 1], strict=True))
    free = {s: r.target / weights[s] for s, r in sources.iterrows() if r.target < 2 * r["size"] - 1e-6}
    assert max(free.values()) - min(free.values()) < 1e-6


def test_mix_of_odd_rows(docs):
    found = mixing.mix_sources(docs, F.array_size(F.split("text", " ")))
    assert found.count() == docs.count() and by_id(found, "taken")[3] == 0


def test_benchmark_passages_are_found_with_other_figures(spark):
    item = ("A train leaves the station with 40 passengers and travels 120 km before Anna counts the 40 people that remain "
            "inside the last coach")
    consistent = item.replace("40", "55").replace("Anna", "Boris").replace("120 km", "300 miles")
    mixed = consistent.replace("55", "56", 1)
    partly = item.replace("40", "55", 1)
    rows = [(1, f"Some words before. {item} and after."), (2, f"so {consistent} then"), (3, mixed), (4, PROSE), (5, None), (6, ""),
            (1, PROSE), (7, partly)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = {r["doc"] for r in contamination.find_leaks(docs, benchmark).collect()}
    assert found == {1, 2, 7}
    assert sorted(r["doc_id"] for r in contamination.remove_leaks(docs, benchmark).collect()) == [1, 3, 4, 5, 6]


def test_benchmark_passages_are_found_wherever_they_stand(spark):
    """Short questions and those that are mostly figures and names, after any number of other words."""
    items = ["Anna buys 3 kg of rice for 12 dollars and Ben buys 5 kg of beans for 20 dollars.",
             "which river flows through the old town of ours", "compare 12 kg 15 kg 18 kg 21 kg"]
    rows = [(10 * i + k, "so " * k + item + " he said") for i, item in enumerate(items) for k in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc"], r["item"]) for r in contamination.find_leaks(docs, benchmark).collect()}
    assert found == {(doc, doc // 10) for doc, _ in rows}


def test_personal_data_matches_plain_patterns(spark):
    """All addresses and numbers are made up for the test."""
    texts = ["é mail a.b@c.example.com_x@d.org, +1 (555) 010-9999 call", "4111 1111 1111 1111 and 4111111111111112", "1.2.3.4.5.6.7.8 300.1.1.1",
             "IBAN GB82 WEST 1234 5698 7654 32 or GB82WEST12345698765433", "ssn 078-05-1120", "078-05-1120", None, "", "1 2 3 " * 4000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("_matches", F.lit(1))
    found = by_id(personal_data.find_personal_data(frame), "findings")
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    for i, text in enumerate(texts):
        for kind, pattern in patterns.items():
            wanted = [m.span() for m in re.finditer(pattern, text or "") if kind == "email" or max(map(int, m[0].split("."))) < 256]
            assert [(f["start"], f["end"]) for f in found[i] if f["kind"] == kind] == wanted
    kinds = lambda i: Counter(f["kind"] for f in found[i])
    assert kinds(0)["phone"] == 1 and kinds(1) == {"card": 1} and kinds(3)["iban"] == 1 and kinds(4) == {"ssn": 1} and not found[5] and not found[8]


def test_account_numbers_end_before_other_words(spark):
    """The account numbers are published examples, the texts are made up for the test."""
    numbers = ["GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947",
               "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    ends = ["", ".", " BIC WESTGB2L", " 2024", " The rest", " A", "\nDE"]
    frame = spark.createDataFrame(list(enumerate(f"to {n}{end}" for n in numbers for end in ends)), "doc_id long, text string")
    found = by_id(personal_data.find_personal_data(frame), "findings")
    assert [[f["value"] for f in found[i] if f["kind"] == "iban"] for i in range(len(found))] == [[n] for n in numbers for _ in ends]


def test_token_counts_match_the_library(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    odd = ["", "  a  b\n\n c ", "it's we've 's's ''s", "x<|endoftext|>y", "é́ 你好 🙂🙂\t\t", "a" * 3000, "\r\n\x1c\x85 ½"]
    transducer = token_counts.Transducer(token_counts.Vocabulary(open(path, encoding="utf-8").read()))
    counts = token_counts.count_tokens(odd, transducer, token_counts.character_kinds())
    assert counts.tolist() == [len(e.ids) for e in library.encode_batch(odd, add_special_tokens=False)]
    found = by_id(token_counts.with_token_counts(docs, path), "n_tokens")
    assert found[3] == 0 and found[0] == len(library.encode(PROSE).ids) and found[7] == len(library.encode("word " * 30_000).ids)


def test_models_learn_from_other_documents(spark, sf):
    held = languages.document_languages(spark, sf).filter("held_out").join(spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert held.filter("lang_pred = lang").count() >= 0.97 * held.filter("lang is not null").count()
    scored = quality.document_quality(spark, sf).filter("held_out").join(spark.read.parquet(f"{sf}/labels.parquet"), "doc_id")
    assert scored.filter("predicted = quality").count() >= 0.9 * scored.count()


def test_language_of_odd_rows(docs):
    model = languages.ContextTrees({"en": [PROSE], "xx": ["zq zq qz qqz"]}, 100)
    found = {k: v["lang_pred"] for k, v in by_id(docs.withColumn("found", languages.language_of(model)("text")), "found").items()}
    assert found[0] == "en" and found[3] == found[4] == found[5] == "und"


def test_context_trees_give_distributions():
    """The frozen probabilities of all bytes after any context sum to one."""
    model = languages.ContextTrees({"a": [PROSE], "b": ["other words entirely"]}, 50)
    chances = np.exp2(-model.costs.astype(float)).reshape(-1, model.symbols, 2).sum(axis=1)
    assert np.allclose(chances, 1, atol=1e-4)


def test_top_matches_equal_brute_force(spark):
    random = np.random.default_rng(1)
    vectors = [v.tolist() for v in random.normal(0, 1, (600, 8)).round(1)]
    rows = [*enumerate(vectors), (600, None), (601, [float("nan")] * 8), (602, [None] * 8), (0, vectors[0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.exact_top_k(frame, lambda i: i % 50 == 0, 5, query_block=5, vector_block=100).toPandas()
    whole = np.floor(256 * np.array(vectors, dtype=np.float32).astype(float)).astype(int)
    assert found.groupby("query_id").size().eq(5).all() and found.query_id.nunique() == 12
    for query, group in found.sort_values("rank").groupby("query_id"):
        scores = whole @ whole[query]
        wanted = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:5]
        assert group.vec_id.tolist() == wanted and group.score.tolist() == scores[wanted].tolist()


def test_main_text_of_pages(spark):
    page = ('<html><head><title>t</title></head><body><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>'
            f'<div class="ad">Buy it now.</div><article><h1>Rain &amp; cats</h1><p>{PROSE.capitalize()}.</p><p>{PROSE.capitalize()} \n again.</p>'
            '</article><footer>&copy; x.example.com</footer></body></html>')
    frame = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<script>var a"), (5, page)], "page_id long, html string")
    labeller = page_text.page_labeller()
    found = {r["page_id"]: r["text"] for r in frame.select("page_id", page_text.main_text(labeller, "html").alias("text")).collect()}
    assert found[1] == found[5] == f"Rain & cats\n{PROSE.capitalize()}.\n{PROSE.capitalize()} again."
    assert found[2] == found[3] == found[4] == ""


@pytest.mark.parametrize("start", [
    "<html><head><title>t</title><meta charset=utf-8><script>var a = '<p>'</script><body>", "<head><title>t</title><link href=a>",
    "<head><title>t</head><body>", "<head><title/></head><body>", "<head><style>p {}</style></head><body><svg class='x'/>",
    "<body><svg><path d='M0'/></svg>", "<body><svg-icon></svg-icon>"])
def test_hidden_elements_end_before_the_text(start):
    assert [text for text, _, _ in page_text.blocks(f"{start}<p>One.</p><svg><text>no</text></svg><p>Two.</p>")] == ["One.", "Two."]


def test_empty_tables(docs):
    none = docs.limit(0)
    assert line_dedup.remove_repeated_lines(none).count() == 0
    assert similar_documents.similar_documents(none).count() == 0
    assert mixing.mix_sources(none, F.length("text")).count() == 0
    assert contamination.find_leaks(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert languages.train_languages(none).languages == []
    assert vector_search.exact_top_k(none.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding")), lambda i: i > 0, 3).count() == 0
