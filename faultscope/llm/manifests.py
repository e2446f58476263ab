"""Tamper-evident manifests of datasets: a Merkle tree per group of rows, and one over the groups' roots.

The nodes of a level are numbered. The first node of every run computes the numbers of its siblings, an
equijoin on these numbers brings their digests together, and the run's digests become the parent node. A
row's proof is the run it belongs to on each level, so a reader of one row can check it against the root
without any other row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultscope.llm.common import read_table
from faultscope.operators.metrics import in_ranges
from faultscope.session import cut_lineage


def digest_of(parts: Column) -> Column:
    """Lowercase hex SHA-256 of an array of texts put one after another."""
    return F.sha2(F.array_join(parts, ""), 256)


def row_digest(values: Iterable[Column]) -> Column:
    """The digest of a row's values: ``-`` for a NULL, else the UTF-8 length, a colon and the value."""
    fields = [value.cast("string") for value in values]
    return digest_of(F.array(*[
        F.coalesce(F.concat(F.octet_length(field).cast("string"), F.lit(":"), field), F.lit("-")) for field in fields]))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows with ``position``, counted from 0 in each ``tree``, and ``size``, the number of rows of the tree.

    Rows are dealt into ranges of (tree, order), so a tree of any size is numbered by many tasks.
    """
    ranged = in_ranges(rows, ["tree", *order], "range")
    parts = ranged.groupBy("tree", "range").agg(F.count("*").alias("members"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "range", F.coalesce(F.sum("members").over(before), F.lit(0)).alias("before"),
                         F.sum("members").over(tree).alias("size"))
    place = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order))
    return (ranged.withColumn("place", place).join(parts, ["tree", "range"])
            .withColumn("position", F.col("before") + F.col("place") - 1).drop("range", "before", "place"))


def siblings(position: Column, size: Column, fanout: int) -> Column:
    """The numbers of the nodes in the run that starts at ``position``, itself first."""
    if fanout == 2:
        return F.filter(F.array(position, position.bitwiseXOR(F.lit(1).cast("long"))), lambda number: number < size)
    return F.sequence(position, F.least(position + (fanout - 1), size - 1))


def parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """The next level: (tree, position, size, digest, run), where ``run`` holds the children's digests.

    The only node of a tree moves up as it is, with an empty run.
    """
    heads = nodes.filter(F.col("position") % fanout == 0)
    asked = heads.select("tree", F.col("position").alias("head"),
                         F.explode(siblings(F.col("position"), F.col("size"), fanout)).alias("position"))
    runs = (asked.join(nodes, ["tree", "position"]).groupBy("tree", "head")
            .agg(F.sort_array(F.collect_list(F.struct("position", "digest"))).alias("members"), F.first("size").alias("size")))
    run, alone = F.col("members.digest"), F.col("size") == 1
    return runs.select("tree", F.floor(F.col("head") / fanout).alias("position"), F.ceil(F.col("size") / fanout).alias("size"),
                       F.when(alone, run[0]).otherwise(digest_of(run)).alias("digest"),
                       F.when(alone, F.array().cast("array<string>")).otherwise(run).alias("run"))


def levels_above(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """All levels above the leaves, lowest first, each stored in the checkpoint folder; the last has one node a tree."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    levels = []
    while largest > 1 or not levels:
        nodes = cut_lineage(parents(nodes, fanout))
        levels.append(nodes)
        largest = -(-largest // fanout)
    return levels


def with_runs(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """Nodes with the columns of ``tops``, one row a tree, and their ``steps``: the run on each level with the node's slot.

    Runs are handed down level by level from parents to children, so no join key has more than ``fanout`` rows.
    """
    carried = [name for name in tops.columns if name != "tree"]
    above = levels[-1].select("tree", "position", F.array("run").alias("runs")).join(tops, "tree")
    for level in reversed(levels[:-1]):
        lower = level.select("tree", F.col("position").alias("child"), F.floor(F.col("position") / fanout).alias("position"), "run")
        above = lower.join(above, ["tree", "position"]).select(
            "tree", F.col("child").alias("position"), F.concat(F.array("run"), "runs").alias("runs"), *carried)
    below = nodes.withColumnRenamed("position", "child").withColumn("position", F.floor(F.col("child") / fanout))
    slot = lambda level: F.floor(F.col("child") / F.pow(F.lit(float(fanout)), level)) % fanout
    return below.join(above, ["tree", "position"]).withColumn(
        "steps", F.transform("runs", lambda run, level: F.struct(run.alias("run"), slot(level).cast("int").alias("slot")))
    ).drop("position", "child", "runs")


def merkle_manifest(rows: DataFrame, group: Column, order: Column, leaf: Column, keep: dict[str, Column] | None = None,
                    fanout: int = 8) -> DataFrame:
    """Every row's place in a two-tier Merkle tree: ``keep``'s columns, leaf, subroot, root and proof.

    The leaves of a group ascend by ``order`` (NULL first, ties by digest); groups ascend by their text in UTF-8, the
    NULL group first. Every ``fanout`` consecutive nodes become their digest until one is left, the group's subroot;
    the subroots become the root in the same way. Repeated rows are leaves of their own. Each step of ``proof`` holds
    a run's digests and the slot of the row's own node; an empty run is no step. An empty table has no rows.
    """
    kept = F.struct(*[value.alias(name) for name, value in (keep or {}).items()]) if keep else F.lit(None)
    tree = F.coalesce(F.concat(F.lit("+"), group.cast("string")), F.lit(""))
    leaves = numbered(rows.select(tree.alias("tree"), order.alias("key"), leaf.alias("digest"), kept.alias("kept")),
                      ["key", "digest"])
    nodes = leaves.select("tree", "position", "size", "digest")
    levels = levels_above(nodes, fanout)
    subroots = numbered(levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"), ["key"])
    upper = levels_above(subroots.select("tree", "position", "size", "digest"), fanout)
    roots = with_runs(subroots, upper, upper[-1].select("tree", F.col("digest").alias("root")), fanout)
    tops = roots.select(F.col("key").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("steps").alias("last_steps"))
    found = with_runs(leaves, levels, tops, fanout)
    return found.select(*[F.col(f"kept.{name}").alias(name) for name in keep or {}], F.col("digest").alias("leaf"), "subroot",
                        "root", F.concat("steps", "last_steps").alias("proof"))


def proof_siblings(proof: Column) -> Column:
    """The digests a reader needs beside the row's own, level by level, left to right."""
    return F.flatten(F.transform(proof, lambda step: F.filter(step["run"], lambda _, slot: slot != step["slot"])))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; a row is unchanged if it equals the manifest's root."""
    def fold(digest: Column, step: Column) -> Column:
        run = F.transform(step["run"], lambda other, slot: F.when(slot == step["slot"], digest).otherwise(other))
        return F.when(F.size(run) == 0, digest).otherwise(digest_of(run))

    return F.aggregate(proof, leaf, fold)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, and an audit of it in which every third document's capitals were lowered.

    ``folded_root`` follows from the document as the audit finds it; ``verified`` tells whether it is the root.
    """
    docs = read_table(spark, data_dir, "documents")
    digest = lambda text: row_digest([F.col(name) for name in ("doc_id", "source", "lang", "n_chars")] + [text])
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    audited = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, lowered).otherwise(F.col("text"))
    manifest = merkle_manifest(docs, F.col("lang"), F.col("doc_id"), digest(F.col("text")),
                               {"doc_id": F.col("doc_id"), "audited": digest(audited)})
    return manifest.select("doc_id", "leaf", "subroot", "root", digest_of(proof_siblings(F.col("proof"))).alias("proof_sha256"),
                           folded_root(F.col("audited"), F.col("proof")).alias("folded_root")
                           ).withColumn("verified", F.col("folded_root") == F.col("root"))
