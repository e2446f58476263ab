"""Distributions: equal-width histograms and box-plot statistics.

Histogram bins follow the observed range: with ``lo``/``hi`` the minimum and
maximum and ``w = (hi - lo) / bins``, bin b holds ``lo + b*w <= x < lo + (b+1)*w``
and the last bin also holds ``hi``; a constant column spans ``lo +/- 0.5``.
All bins are returned, empty ones with 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.operators.labels import exact_quantiles
from faultscope.schema import SENSORS


def _range_cols(lo: Column, hi: Column, bins: int) -> tuple[Column, Column]:
    """Effective (low edge, width) of a range, widening a constant column to +/- 0.5."""
    const = lo == hi
    low = F.when(const, lo - F.lit(0.5)).otherwise(lo)
    width = F.when(const, F.lit(1.0 / bins)).otherwise((hi - lo) / F.lit(float(bins)))
    return low, width


def _bin_of(x: Column, low: Column, width: Column, bins: int) -> Column:
    """Bin index by the edge rule, robust to rounding in the division."""
    guess = F.floor((x - low) / width)
    adj = (
        F.when(x < low + guess * width, guess - 1)
        .when(x >= low + (guess + 1) * width, guess + 1)
        .otherwise(guess)
    )
    return F.least(F.lit(bins - 1), F.greatest(F.lit(0), adj)).cast("int")


def _edges(low: Column, width: Column) -> tuple[Column, Column]:
    b = F.col("bin")
    return low + b * width, low + (b + 1) * width


def probability_histogram(scored: DataFrame, bins: int = 50, value: str = "fault_probability") -> DataFrame:
    """Counts of readings in ``bins`` equal bins over the observed probability range.

    The range is one global aggregate (two numbers, read back as literals);
    the bin counts are a partial aggregation over at most ``bins`` keys.
    """
    rng = scored.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    spark = scored.sparkSession
    if rng is None or rng["lo"] is None:
        return spark.createDataFrame([], "bin int, bin_low double, bin_high double, row_count bigint")
    lo, hi = float(rng["lo"]), float(rng["hi"])
    low, width = (lo - 0.5, 1.0 / bins) if lo == hi else (lo, (hi - lo) / bins)
    low_c, width_c = F.lit(low), F.lit(width)
    counted = (
        scored.select(_bin_of(F.col(value), low_c, width_c, bins).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    )
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    lo_edge, hi_edge = _edges(low_c, width_c)
    return all_bins.join(counted, "bin", "left").select(
        "bin", lo_edge.alias("bin_low"), hi_edge.alias("bin_high"),
        F.coalesce("row_count", F.lit(0).cast("long")).alias("row_count"),
    )


def sensor_histograms(readings: DataFrame, bins: int = 50, key: str = "f_device") -> DataFrame:
    """Per device and sensor, counts in ``bins`` equal bins over that device's own observed range."""
    long_df = readings.select(
        F.col(key).alias("device_id"),
        F.explode(F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(s).alias("x")) for s in SENSORS])).alias("m"),
    ).select("device_id", "m.sensor", "m.x")
    ranges = long_df.groupBy("device_id", "sensor").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    low, width = _range_cols(F.col("lo"), F.col("hi"), bins)
    ranges = ranges.select("device_id", "sensor", low.alias("low"), width.alias("width"))
    counted = (
        long_df.join(ranges, ["device_id", "sensor"])
        .select("device_id", "sensor", _bin_of(F.col("x"), F.col("low"), F.col("width"), bins).alias("bin"))
        .groupBy("device_id", "sensor", "bin")
        .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    )
    all_bins = ranges.select(
        "device_id", "sensor", "low", "width", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    lo_edge, hi_edge = _edges(F.col("low"), F.col("width"))
    return all_bins.join(counted, ["device_id", "sensor", "bin"], "left").select(
        "device_id", "sensor", "bin", lo_edge.alias("bin_low"), hi_edge.alias("bin_high"),
        F.coalesce("row_count", F.lit(0).cast("long")).alias("row_count"),
    )


BOX_QUANTILES = [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]


def _whiskers(freq: DataFrame, quartiles: DataFrame, value: str, weight: Column) -> DataFrame:
    """Whiskers and outlier count from (device, value, weight) rows and per-device quartiles."""
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - F.lit(1.5) * iqr
    hi_fence = F.col("q3") + F.lit(1.5) * iqr
    x = F.col(value)
    joined = freq.join(quartiles, "device_id")
    return joined.groupBy("device_id", "q1", "median", "q3").agg(
        F.min(F.when(x >= lo_fence, x)).alias("whisker_low"),
        F.max(F.when(x <= hi_fence, x)).alias("whisker_high"),
        F.coalesce(F.sum(F.when((x < lo_fence) | (x > hi_fence), weight)), F.lit(0)).cast("long").alias("outliers"),
    )


def probability_box_stats(scored: DataFrame, value: str = "fault_probability") -> DataFrame:
    """Exact per-device quartiles (linear interpolation), whiskers within 1.5 IQR, and outlier counts.

    Works on the per-device frequency table of values, which a partial
    aggregation builds; probabilities on a fixed grid keep it small however
    many readings a device has.
    """
    rows = scored.select(F.col("f_device").alias("device_id"), F.col(value).alias("v"))
    long_df = rows.select(
        "device_id", "v",
        F.explode(F.array(*[F.struct(F.lit(n).alias("qn"), F.lit(q).alias("q")) for n, q in BOX_QUANTILES])).alias("m"),
    ).select("device_id", F.col("m.qn").alias("qn"), F.col("m.q").alias("q"), "v")
    q = exact_quantiles(long_df, ["device_id", "qn"], value="v", q="q")
    quartiles = q.groupBy("device_id").agg(
        *[F.max(F.when(F.col("qn") == n, F.col("quantile"))).alias(n) for n, _ in BOX_QUANTILES]
    )
    freq = rows.groupBy("device_id", "v").agg(F.count(F.lit(1)).alias("w"))
    return _whiskers(freq, quartiles, "v", F.col("w")).select(
        "device_id", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def probability_box_stats_approx(scored: DataFrame, value: str = "fault_probability", accuracy: int = 1_000) -> DataFrame:
    """Per-device box statistics with ``percentile_approx`` quartiles (rank error at most n / accuracy).

    Constant memory per device whatever its size; whiskers and outliers are
    exact with respect to the returned quartiles.
    """
    rows = scored.select(F.col("f_device").alias("device_id"), F.col(value).alias("v"))
    qs = rows.groupBy("device_id").agg(
        F.percentile_approx("v", [q for _, q in BOX_QUANTILES], accuracy).alias("qs")
    )
    quartiles = qs.select("device_id", *[F.col("qs")[i].alias(n) for i, (n, _) in enumerate(BOX_QUANTILES)])
    return _whiskers(rows, quartiles, "v", F.lit(1)).select(
        "device_id", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )
