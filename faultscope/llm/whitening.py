"""Whitening of embeddings: their strongest directions, each scaled to unit variance.

The covariance matrix is never formed. Its products with a block of directions come from passes over the
centred vectors, which tasks sum up for their own rows. Chebyshev polynomials of these products damp the
directions that are not wanted; QR and a Rayleigh-Ritz step then turn the block into eigenvectors, until the
residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm.common import read_table
from faultscope.session import run_folder

LOW = 2**32


@dataclass
class Whitening:
    """What whitening needs: the vectors' count and sums, and unit directions (rows) with their variances."""

    count: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    trace: float = 0.0
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.count for total in self.sums])


def finite(vector: Column) -> Column:
    """Whether a vector has no NULL and no non-finite entry; false for a NULL vector."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def integer_entries(vector: Column, scale: float) -> Column:
    """Every entry c as the whole number floor(scale * c)."""
    return F.transform(vector, lambda c: F.floor(F.lit(float(scale)) * c.cast("double")))


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as blocks of doubles, with exact column sums in two parts that cannot overflow."""
    for batch in batches:
        if batch.num_rows:
            block = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
            high = block // LOW
            yield pa.RecordBatch.from_pydict({
                "members": [batch.num_rows], "high": [high.sum(axis=0)], "low": [(block - high * LOW).sum(axis=0)],
                "block": [block.astype(np.float64).tobytes()]})


def summed(blocks: DataFrame, width: int, columns: int, partial: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``partial``, a matrix with that many ``columns``, over all blocks of rows.

    Tasks add up their own blocks, then Spark adds up the tasks' matrices row by row, so the caller gets one
    matrix however many tasks there are.
    """
    names = [f"c{number}" for number in range(columns)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                found = partial(np.frombuffer(block.as_buffer(), dtype=np.float64).reshape(-1, width))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([str(row) for row in range(len(total))]), *map(pa.array, total.T.copy())],
                                             names=["row", *names])

    schema = ", ".join(["row string", *[f"{name} double" for name in names]])
    rows = blocks.select("block").mapInArrow(add, schema).groupBy("row").sum(*names).collect()
    return np.array([row[1:] for row in sorted(rows, key=lambda row: int(row["row"]))])


def strongest_directions(product: Callable[[np.ndarray], np.ndarray], width: int, wanted: int, spare: int = 28,
                         degree: int = 10, tolerance: float = 2e-14, most_cycles: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a positive semidefinite matrix, falling, and their unit eigenvectors as rows.

    ``product`` multiplies the matrix with a block of columns. Each cycle applies a Chebyshev polynomial that stays
    within [-1, 1] on the unwanted spectrum, from 0 to the block's smallest Ritz value, and grows beyond it. An
    eigenpair is certified when its residual is below ``tolerance`` times the largest eigenvalue, or when rounding
    keeps small residuals from falling further. Raises ArithmeticError if ``most_cycles`` don't get there.
    """
    columns = min(width, wanted + spare)
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((width, columns)))[0]
    best = np.inf
    for _ in range(most_cycles):
        image = product(basis)
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residual = np.linalg.norm(image - basis * values, axis=0)[:wanted].max() / max(values[0], np.finfo(float).tiny)
        if columns == width or residual <= tolerance or (residual < 1e-11 and residual > best / 4):
            return np.maximum(values[:wanted], 0), basis[:, :wanted].T
        best = min(best, residual)
        # Equal eigenvalues may fill the whole block, so the damped part ends a little below the last wanted one.
        middle = max(min(values[-1], 0.99 * values[min(wanted, columns) - 1]), 1e-12 * values[0]) / 2
        earlier, current = basis, image / middle - basis
        for _ in range(degree - 1):
            earlier, current = current, 2 * (product(current) / middle - current) - earlier
            size = np.abs(current).max()
            earlier, current = earlier / size, current / size
        basis = np.linalg.qr(current)[0]
    raise ArithmeticError(f"no certified directions after {most_cycles} cycles; the smallest residual was {best:g}")


def fit_whitening(vectors: DataFrame, vector: Column, components: int = 4) -> Whitening | None:
    """Learn the strongest ``components`` directions of the distinct vectors, arrays of whole numbers of one length.

    Directions without variance have no scale and are left out, so there may be fewer; without vectors there is no
    result. A direction's largest entry is positive.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "whitening")
    vectors.select(vector.alias("vector")).distinct().mapInArrow(
        pack, "members long, high array<long>, low array<long>, block binary").write.parquet(folder)
    blocks = spark.read.parquet(folder)
    exact = lambda name: F.sum(F.col(name).cast("decimal(38,0)"))
    sums = (blocks.select("members", F.posexplode(F.arrays_zip("high", "low")))
            .select("members", "pos", "col.high", "col.low").groupBy("pos")
            .agg(exact("high").alias("high"), exact("low").alias("low"), F.sum("members").alias("count")).orderBy("pos").collect())
    if not sums:
        return None
    found = Whitening(sums[0]["count"], [int(r["high"]) * LOW + int(r["low"]) for r in sums], np.empty(0), np.empty(0))
    mean, width, count = found.mean, len(sums), found.count

    def product(directions: np.ndarray) -> np.ndarray:
        return summed(blocks, width, directions.shape[1], lambda x: (x - mean).T @ ((x - mean) @ directions)) / count

    found.trace = float(summed(blocks, width, 1, lambda x: ((x - mean) ** 2).sum(axis=0)[:, None]).sum()) / count
    values, directions = strongest_directions(product, width, min(components, width))
    kept = values > 1e-12 * found.trace
    signs = np.sign(directions[np.arange(len(directions)), np.abs(directions).argmax(axis=1)])
    found.variances, found.directions = values[kept], (directions * signs[:, None])[kept]
    if kept.any():
        scaled = (found.directions / np.sqrt(found.variances)[:, None]).T
        covariance = summed(blocks, width, scaled.shape[1], lambda x: ((x - mean) @ scaled).T @ ((x - mean) @ scaled)) / count
        found.identity_error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return found


def deviations(vectors: np.ndarray, count: int, sums: list[int]) -> list[int | None]:
    """Exact sum of (count * x - sum)^2 over a vector's entries; NULL where 64 bits can't hold it."""
    largest = max(int(vectors.max()), -int(vectors.min())) * count + max(map(abs, sums))
    if largest**2 * len(sums) < 2**63:
        return list(((vectors * count - np.array(sums)) ** 2).sum(axis=1))
    exact = [sum((int(x) * count - total) ** 2 for x, total in zip(vector, sums, strict=True)) for vector in vectors]
    return [value if value < 2**63 else None for value in exact]


def whitened(model: Whitening, vector: Column) -> Column:
    """(deviation long, whitened array<double>) of vectors like those that ``model`` was fitted to."""
    scaled = (model.directions / np.sqrt(model.variances)[:, None]).T
    mean, count, sums = model.mean, model.count, model.sums

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for vectors in batches:
            rows = np.stack(vectors) if len(vectors) else np.empty((0, len(mean)), dtype=np.int64)
            yield pd.DataFrame({"deviation": pd.array(deviations(rows, count, sums) if len(rows) else [], dtype="Int64"),
                                "whitened": list((rows - mean) @ scaled)})

    return project(vector)


def whiten(rows: DataFrame, id_col: str, vector_col: str, components: int = 4, scale: float = 256.0) -> DataFrame:
    """Every row's coordinates along the strongest directions of the distinct vectors, one row per component.

    Vectors are taken as whole numbers floor(``scale`` * entry). Left out are NULL vectors, those with a NULL or
    non-finite entry and, since they have no place among the others, those of another than the most frequent
    length (of equally frequent ones the longest). Repeated rows are all returned. An empty table has no rows.
    Returns (id_col, component, n, deviation, whitened, explained, identity_error), components from 1 by falling variance.
    """
    usable = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(finite(F.col("vector")))
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    usable = usable.filter(F.size("vector") == (lengths["length"] if lengths else 0)).select(
        "id", integer_entries(F.col("vector"), scale).alias("vector"))
    model = fit_whitening(usable, F.col("vector"), components) if lengths and lengths["length"] else None
    if model is None or not len(model.variances):
        return rows.sparkSession.createDataFrame([], (
            f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, component int, n long, deviation long, "
            "whitened double, explained double, identity_error double"))
    shares = F.array(*[F.lit(float(value / model.trace)) for value in model.variances])
    return (usable.select("id", whitened(model, F.col("vector")).alias("found"))
            .select("id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("place")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their four strongest directions, each of unit variance."""
    return whiten(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", components=4)
