"""Dataset manifests against a tree computed directly, on small made-up tables."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from faultscope.llm import manifests

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, position string, tree string, size string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], row[1])])


def direct_tree(leaves, fanout):
    """The root of some leaves, and each leaf's siblings on the way up."""
    places, proofs = list(range(len(leaves))), [[] for _ in leaves]
    while len(leaves) > 1:
        for row, place in enumerate(places):
            start = place - place % fanout
            proofs[row] += [d for i, d in enumerate(leaves[start : start + fanout], start) if i != place]
        leaves = [digest(*leaves[i : i + fanout]) for i in range(0, len(leaves), fanout)]
        places = [place // fanout for place in places]
    return leaves[0], proofs


def direct_manifest(rows, fanout):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(((row[0] is not None, row[0]), leaf_of(row)))
    names = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: direct_tree([leaf for _, leaf in sorted(groups[lang])], fanout) for lang in names}
    root, upper = direct_tree([trees[lang][0] for lang in names], fanout)
    return sorted((leaf, trees[lang][0], root, digest(*proof, *upper[number])) for number, lang in enumerate(names)
                  for (_, leaf), proof in zip(sorted(groups[lang]), trees[lang][1], strict=True))


@pytest.fixture(scope="module")
def rows():
    """A large group, a lone document, a NULL group and an empty one, NULLs, a long text and a repeated row."""
    made = [(i, f"Text {i} é", "de" if i % 3 else "en", "s", i, "x", "x", "x") for i in range(100, 0, -1)]
    odd = [(200, None, "one", None, None, "x", "x", "x"), (201, "", None, "s", 0, "x", "x", "x"), (202, "B" * 500_000, "", "s", 1, "x", "x", "x"),
           (203, "A", None, "s", 0, "x", "x", "x"), (None, "A", "en", "s", 0, "x", "x", "x")]
    return [*made, *odd, made[0]] + [(300 + i, "c", f"l{i}", "s", 1, "x", "x", "x") for i in range(9)]


@pytest.mark.parametrize("fanout", [2, 8])
def test_manifest_equals_a_direct_tree(spark, rows, fanout):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaf = manifests.row_digest([F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")])
    found = manifests.merkle_manifest(docs, F.col("lang"), F.col("doc_id"), leaf, fanout=fanout)
    found = found.withColumn("siblings", manifests.digest_of(manifests.proof_siblings(F.col("proof"))))
    found = found.withColumn("folded", manifests.folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], r["siblings"]) for r in found) == direct_manifest(rows, fanout)
    assert all(r["folded"] == r["root"] for r in found)


def test_audit_finds_the_changed_documents(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = manifests.document_manifest(spark, str(tmp_path)).collect()
    changed = {r[0] for r in rows if r[0] is not None and zlib.crc32(str(r[0]).encode()) % 3 == 0
               and r[1] and r[1] != r[1].lower()}
    assert len(found) == len(rows) and {r["doc_id"] for r in found if not r["verified"]} == changed


def test_no_rows_make_no_manifest(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert manifests.document_manifest(spark, str(tmp_path)).count() == 0
