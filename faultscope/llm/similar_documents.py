"""Documents whose word shingles overlap by a given Jaccard similarity, joined through count-vector R-trees.

A document's set of shingles is hashed into groups; its group counts are a point. Two sets share at
most the sum of the smaller counts, so a tree over the points skips whole nodes whose largest counts
bound the overlap too low, and the surviving pairs are verified on the sets themselves.

Equal sets form one class and are handled once. Similar sets must share one of their rarest shingles,
so classes are dealt out by these, and every rare shingle that several classes share is searched by a
tree of its own. Groups of copies are linked step by step: first each class to its nearest and to the
central one of its group, then components to one another, and last all pairs that are still apart. No
group emits pairs within what is connected already.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultscope.llm.common import free_names, read_table
from faultscope.llm.shingles import mixed, shingle_sets
from faultscope.session import cut_lineage

GROUPS = 256
LEAF = 64
# Shingle frequencies are counted in this many buckets, a table of 2 MB whatever the corpus.
BUCKETS = 1 << 18
SLICE = 1 << 10
# Sets that a task remembers, to leave out the rare shingles of copies.
REMEMBERED = 1_000_000
# Classes that may be similar (two numbers each) are broadcast to find their texts up to this many, and shuffled beyond.
BROADCAST_CLASSES = 1_000_000


def bucket_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(46)).astype(np.int64)


def node_of(shingles: np.ndarray) -> int:
    """A 64-bit hash of a whole set."""
    return int(mixed(mixed(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def packed_point(counts: np.ndarray) -> bytes:
    """Group counts with one byte each where they fit, else with four."""
    return counts.astype("<u1" if counts.max(initial=0) < 256 else "<u4").tobytes()


def points(packed: pd.Series) -> np.ndarray:
    return np.stack([np.frombuffer(p, dtype="<u1" if len(p) == GROUPS else "<u4") for p in packed]).astype(np.int64)


def shingle_frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """How many (document, shingle) pairs fall in each of ``BUCKETS`` buckets, over all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch["content"], size):
                np.add.at(total, bucket_of(shingles), 1)
        if total.any():
            yield pd.DataFrame({"part": range(BUCKETS // SLICE), "counts": list(total.reshape(-1, SLICE))})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": parts["part"].iloc[:1], "counts": [np.sum(parts["counts"].tolist(), axis=0)]})

    schema = "part int, counts array<long>"
    total = np.zeros((BUCKETS // SLICE, SLICE), dtype=np.int64)
    for row in texts.select("content").mapInPandas(count, schema).groupBy("part").applyInPandas(add, schema).collect():
        total[row["part"]] = row["counts"]
    return total.ravel()


def described(texts: DataFrame, size: int, percent: int, frequency: np.ndarray) -> DataFrame:
    """(doc, version, n, node, counts, rare) of each document.

    ``node`` identifies the set, ``counts`` is its point, and ``rare`` holds the shingles that a similar
    set must share one of: all but percent % of the set, the rarest first. Without words, node is NULL.
    """
    frequency = frequency.astype(np.uint32) if frequency.max(initial=0) < 2**32 else frequency

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch["content"], size):
                n = len(shingles)
                order = np.lexsort((shingles, frequency[bucket_of(shingles)]))
                rare = shingles[order[: n - math.ceil(percent * n / 100) + 1]] if n else shingles
                counts = np.bincount((shingles & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS)
                node = node_of(shingles) if n else None
                # Copies met in the same task need not be dealt out again.
                rows.append((n, node, packed_point(counts), rare.view(np.int64)[: 0 if node in seen else None]))
                if n and len(seen) < REMEMBERED:
                    seen.add(node)
            out = pd.DataFrame(rows, columns=["n", "node", "counts", "rare"])
            out["node"] = pd.array([row[1] for row in rows], dtype="Int64")
            out.insert(0, "version", batch["version"].array)
            out.insert(0, "doc", batch["doc"].array)
            yield out

    schema = f"doc {texts.schema['doc'].dataType.simpleString()}, version long, n long, node long, counts binary, rare array<long>"
    return texts.mapInPandas(describe, schema)


class CountTree:
    """An R-tree over the points of one group: leaves of ``LEAF`` points, packed by size and by their widest coordinate."""

    def __init__(self, counts: np.ndarray, percent: int):
        self.percent = percent
        sizes = counts.sum(axis=1)
        widest = counts[:, counts.std(axis=0).argmax()]
        slab = np.argsort(np.argsort(sizes, kind="stable"), kind="stable") // (LEAF * max(1, round(math.sqrt(len(sizes) / LEAF))))
        self.order = np.lexsort((widest, slab))
        small = np.uint8 if counts.max(initial=0) < 256 else np.uint32
        self.counts, self.sizes = counts[self.order].astype(small), sizes[self.order]
        # Each level holds its nodes' largest counts and smallest sizes; a node covers LEAF nodes of the level below.
        self.levels = [(self.counts, self.sizes)]
        while len(self.levels[-1][0]) > 1:
            high, low = self.levels[-1]
            starts = np.arange(0, len(low), LEAF)
            self.levels.append((np.maximum.reduceat(high, starts), np.minimum.reduceat(low, starts)))

    def reach(self, level: int, nodes: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The greatest possible overlap of boxes with ``nodes``, or -1 where it is too small to be similar."""
        other_high, other_low = self.levels[level]
        shared = np.minimum(high[:, None], other_high[nodes][None]).sum(axis=2, dtype=np.int64)
        needed = self.percent * (low[:, None] + other_low[nodes][None])
        return np.where((100 + self.percent) * shared >= needed, shared, -1)

    def search(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each leaf: its points, possible partners, and their bounds on the Jaccard similarity."""
        for start in range(0, len(self.sizes), LEAF):
            points = np.arange(start, min(start + LEAF, len(self.sizes)))
            high, low = self.counts[points], self.sizes[points]
            box, least = high.max(axis=0, keepdims=True), low.min(keepdims=True)
            nodes = np.zeros(1, dtype=np.int64)
            for level in range(len(self.levels) - 1, 0, -1):
                nodes = nodes[self.reach(level, nodes, box, least)[0] >= 0]
                below = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
                nodes = below[below < len(self.levels[level - 1][1])]
            for part in np.array_split(nodes, max(1, len(nodes) // 1024)):
                shared = self.reach(0, part, high, low)
                a, b = np.nonzero(shared >= 0)
                apart = points[a] != part[b]
                a, b = a[apart], b[apart]
                overlap = shared[a, b]
                union = low[a] + self.sizes[part[b]] - overlap
                yield self.order[points[a]], self.order[part[b]], overlap / np.maximum(union, 1)


def candidate_pairs(members: DataFrame, percent: int, step: str) -> DataFrame:
    """Distinct pairs (a, b), a < b, of nodes in one group that may be similar and lie in different components.

    ``members`` holds (bucket, group, node, label, counts). Step "near" gives each node's best partner and the
    group's central node, "join" its best partner in each other component, "rest" all partners.
    """

    def pairs_of(group: pd.DataFrame) -> Iterator[np.ndarray]:
        node, label = group["node"].to_numpy(), group["label"].to_numpy()
        if len(node) < 2 or (label == label[0]).all():
            return
        counts = points(group["counts"])
        centre = np.abs(counts - counts.mean(axis=0)).sum(axis=1).argmin()
        for a, b, bound in CountTree(counts, percent).search():
            other = label[a] != label[b]
            a, b, bound = a[other], b[other], bound[other]
            if step == "near":
                central = b == centre
                yield np.stack([node[a[central]], node[b[central]]], axis=1)
            if step != "rest":
                order = np.lexsort((node[b], -bound, label[b] if step == "join" else np.zeros(len(b)), a))
                a, b = a[order], b[order]
                first = np.diff(a, prepend=-1) != 0
                if step == "join":
                    first |= np.append(True, label[b[1:]] != label[b[:-1]])[: len(b)]
                a, b = a[first], b[first]
            yield np.stack([node[a], node[b]], axis=1)

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((0, 2), dtype=np.int64)]
        for _, group in rows.groupby("group", sort=False):
            found += pairs_of(group)
        pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return members.groupBy("bucket").applyInPandas(search, "a long, b long").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, label) of all linked nodes: the smallest node reachable by ``links`` (a, b).

    Every round takes the neighbours' smallest label and then the label of that label, until none changes.
    """
    edges = cut_lineage(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label"))
    while True:
        near = (edges.join(labels.select(F.col("node").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("label").alias("was"), F.least("label", "near").alias("label"))
        jump = lower.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = cut_lineage(lower.join(jump, "label").select("node", "was", F.least("label", "next").alias("label")))
        if labels.filter(F.col("was") != F.col("label")).isEmpty():
            return labels.select("node", "label")


def shared_groups(found: DataFrame, rows_per_group: int, rows_per_bucket: int) -> DataFrame:
    """(bucket, group, node): the classes that share a rare shingle, once for every distinct set of classes.

    A group of more than ``rows_per_group`` classes is cut into cells; every pair of cells then forms a group,
    so all pairs still meet and no task holds more than two cells of a group. Sets are told apart by their size and
    two sums of 40-bit hashes, which cannot overflow.
    """
    # Dealt out by hand and without NULLs, so that both uses below read the same exchange.
    rare = found.select("node", F.explode("rare").alias("key")).filter("key is not null").repartition("key")
    sharing = Window.partitionBy("key")
    counted = rare.select("node", "key", F.count("*").over(sharing).alias("members"),
                          F.sum(F.shiftright(F.xxhash64("node"), 24)).over(sharing).alias("mark"),
                          F.sum(F.shiftright(F.xxhash64(F.lit(1), "node"), 24)).over(sharing).alias("second_mark"),
                          (F.min("node").over(sharing) != F.max("node").over(sharing)).alias("shared")).filter("shared")
    same = ["members", "mark", "second_mark"]
    kept = counted.groupBy(*same).agg(F.min("key").alias("key"))
    cells = F.ceil(F.col("members") / rows_per_group).cast("int")
    own = F.pmod(F.xxhash64("node"), cells).cast("int")
    met = cut_lineage(counted.join(kept, [*same, "key"]).select(
        "node", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), cells - 1)).alias("other")).distinct())
    buckets = max(1, math.ceil(met.count() / rows_per_bucket))
    group = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    return met.select("node", group.alias("group"), F.pmod(group, F.lit(buckets)).alias("bucket"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80,
                      rows_per_group: int = 20_000, rows_per_bucket: int = 50_000) -> DataFrame:
    """(id, n_shingles, component_id, version) of every row of ``docs``; ``version`` is the text's hash.

    Two texts link when their sets of ``size``-word shingles have a Jaccard similarity of at least ``percent``
    percent; ``component_id`` is the smallest ID reachable by links. Words are compared without the case of A-Z. A
    text with fewer words is one shingle; a NULL text or one without words has none, links with nothing and is
    its own component. Repeated rows link like other equal texts, and rows that repeat an ID with another text are
    judged one by one. Sets and shingles are compared by 64-bit hashes.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("content"))
    found = cut_lineage(described(texts, size, percent, shingle_frequencies(texts, size)))
    groups = cut_lineage(shared_groups(found, rows_per_group, rows_per_bucket))

    near = groups.select("node").distinct()
    chosen = cut_lineage(found.filter("node is not null").groupBy("node").agg(
        F.min("doc").alias("doc"), F.first("counts").alias("counts")).join(near, "node", "left_semi"))

    def sets_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # A repeated ID may bring in other texts than the class's own.
            sets = [(node, s.view(np.int64)) for node, s in zip(batch["node"], shingle_sets(batch["content"], size), strict=True)
                    if node == node_of(s)]
            yield pd.DataFrame(sets, columns=["node", "shingles"])

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs that are similar; sets are computed again, for the classes in ``pairs`` only."""
        asked = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        owners = cut_lineage(chosen.join(asked, "node", "left_semi").select(F.col("doc").alias("owner"), "node"))
        owners = F.broadcast(owners) if owners.count() <= BROADCAST_CLASSES else owners
        # Both joins read the sets from the exchange that removes their copies.
        sets = (texts.join(owners, F.col("doc").eqNullSafe(F.col("owner"))).select("node", "content")
                .mapInPandas(sets_of, "node long, shingles array<long>").dropDuplicates(["node"]))
        first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
        second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
        shared = F.size(F.array_intersect("of_a", "of_b"))
        needed = percent * (F.size("of_a") + F.size("of_b"))
        return pairs.join(first, "a").join(second, "b").filter(shared * (100 + percent) >= needed).select("a", "b")

    labels = near.select("node", F.col("node").alias("label"))
    links = checked = None
    for step in ("near", "join", "rest"):
        members = groups.join(chosen.select("node", "counts"), "node").join(labels, "node", "left").withColumn(
            "label", F.coalesce("label", "node"))
        pairs = candidate_pairs(members, percent, step)
        pairs = cut_lineage(pairs if checked is None else pairs.join(checked, ["a", "b"], "left_anti"))
        if checked is not None and pairs.isEmpty():
            continue
        if checked is None:
            # Every class with a possible partner is in a pair by now; the others need no further search.
            partnered = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
            groups = cut_lineage(groups.join(partnered, "node", "left_semi"))
        checked = pairs if checked is None else checked.union(pairs)
        fresh = cut_lineage(verified(pairs))
        links = fresh if links is None else links.union(fresh)
        labels = connected(links)

    labelled = found.select("doc", "version", "n", "node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = labelled.filter(F.col("label").isNotNull()).groupBy("label").agg(F.min("doc").alias("component_id"))
    return labelled.join(smallest, "label", "left").select(
        F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id"), "version")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest ID.

    Groups are those of ``similar_documents``. Of repeated rows one stays; texts without words all stay.
    """
    doc, version = free_names(docs.columns, "_doc", "_version")
    groups = similar_documents(docs, id_col, text_col).select(F.col(id_col).alias("doc"), "version", "n_shingles", "component_id")
    alone = F.when(F.col("n_shingles") == 0, F.struct("doc", "version"))
    kept = (groups.groupBy("component_id", alone.alias("alone")).agg(F.min(F.struct("doc", "version")).alias("first"))
            .select(F.col("first.doc").alias(doc), F.col("first.version").alias(version)))
    marked = docs.withColumn(version, F.xxhash64(text_col))
    same = marked[id_col].eqNullSafe(kept[doc]) & (marked[version] == kept[version])
    return marked.join(kept, same, "left_semi").dropDuplicates([id_col, version]).select(*docs.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents: five-word shingles, similarity of 80 % or more."""
    return similar_documents(read_table(spark, data_dir, "documents"))
