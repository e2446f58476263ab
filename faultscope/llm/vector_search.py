"""Exact top-k search by inner product with vector-approximation files.

Every block of vectors keeps, beside its exact integer vectors, a coarse cell number per
component. A query first scans the cells, which bound each score from above, and then reads exact
vectors in the order of those bounds until no unread vector can reach the kth best score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultscope.llm.common import read_table

CELLS_PER_COMPONENT = 16
QUERIES_AT_ONCE = 256
MATCHES = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """(vec_id, vector) with every component x turned into floor(scale * x).

    Rows without an ID, a vector or with a NULL or non-finite component are left out. Rows that
    repeat an ID count once; if their vectors differ, the greatest in array order counts.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull())
        .filter(finite)
        .select(F.col(id_col).cast("long").alias("vec_id"),
                F.transform(vector_col, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))).alias("vector"))
        .groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )


def as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Integer vectors as rows of one matrix; shorter vectors are filled with zeros."""
    matrix = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in enumerate(vectors):
        matrix[row, : len(vector)] = vector
    return matrix


def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of the rows of ``a`` and ``b``; in doubles where these hold every sum exactly."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    if largest < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's k best vectors of one block: (query ID, vector IDs, scores)."""
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    width = (high - low) // CELLS_PER_COMPONENT + 1
    cells = ((vectors - low) // width).astype(np.uint8)
    # A cell spans [low + cell * width, low + (cell + 1) * width - 1]: twice its middle, and its extent.
    twice_middle = 2 * low + cells * (2 * width) + width - 1
    # Bounds are computed for some queries at a time, as each takes one number for every vector.
    bounds = (bound for rows in np.split(queries, range(QUERIES_AT_ONCE, len(queries), QUERIES_AT_ONCE))
              for bound in dot(rows, twice_middle) + (np.abs(rows) @ (width - 1))[:, None])
    for query_id, query, bound in zip(query_ids, queries, bounds, strict=True):
        bound[ids == query_id] = -np.iinfo(np.int64).max
        candidates = int((ids != query_id).sum())
        read = min(candidates, 8 * k)
        while True:
            nearest = np.argpartition(-bound, read - 1)[:read] if 0 < read < len(ids) else np.flatnonzero(ids != query_id)
            scores = dot(query[None, :], vectors[nearest])[0]
            best = np.lexsort((ids[nearest], -scores))[:k]
            if read >= candidates:
                break
            unread = np.partition(-bound, read)[read]
            if len(best) == k and -unread < 2 * scores[best[-1]]:
                break
            read = min(candidates, 4 * read)
        yield query_id, ids[nearest][best], scores[best]


def exact_top_k(vectors: DataFrame, is_query, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
                scale: float = 256.0, query_block: int = 4096, vector_block: int = 16384) -> DataFrame:
    """The k rows with the highest integer inner products for each query row, ties to the smaller ID.

    ``is_query`` is a condition on ``vec_id``; every other row is a candidate of a query. Queries
    and vectors are dealt into blocks of about the given numbers of rows, every pair of blocks is
    searched in one task, and the blocks' best k are merged. Returns (query_id, rank, vec_id,
    score). A query without candidates has no rows, as has an empty table. Vectors of different
    lengths are compared as if the shorter one went on with zeros. Products must fit in 64 bits.
    """
    usable = integer_vectors(vectors, id_col, vector_col, scale)
    counts = vectors.select(F.count("*").alias("n"), F.count_if(is_query(F.col(id_col))).alias("q")).first()
    query_blocks = max(1, math.ceil(counts["q"] / query_block))
    vector_blocks = max(1, math.ceil(counts["n"] / vector_block))
    place = F.xxhash64("vec_id")
    blocks_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = (usable.filter(is_query(F.col("vec_id")))
               .withColumn("q", F.pmod(place, F.lit(query_blocks)).cast("int")).withColumn("v", blocks_of(vector_blocks)))
    candidates = (usable.withColumn("v", F.pmod(place, F.lit(vector_blocks)).cast("int"))
                  .withColumn("q", blocks_of(query_blocks)))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            size = max(asked["vector"].map(len).max(), held["vector"].map(len).max())
            found = [pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores})
                     for query_id, ids, scores in search_block(
                         asked["vec_id"].to_numpy(), as_matrix(asked["vector"], size),
                         held["vec_id"].to_numpy(), as_matrix(held["vector"], size), k)]
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = queries.groupBy("v", "q").cogroup(candidates.groupBy("v", "q")).applyInPandas(search, MATCHES)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every embedding whose ID is divisible by 50."""
    return exact_top_k(read_table(spark, data_dir, "embeddings"), lambda vec_id: vec_id % 50 == 0, k=5)
