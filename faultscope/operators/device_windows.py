"""Skew-safe ordered windows over each device's readings.

Rolling statistics, changes and forward fills need each device's readings in
order. A plain ``Window.partitionBy(device)`` sends a whole device to one
task, and one device may hold a third of all readings. Rows are therefore
counted per device first. Devices of up to ``rows_per_segment`` rows, as a rule
all of them, get that plain window. The rows of larger devices are dealt into
*segments*: ranges of (device, time, ID) of about equal size, as many as their
rows need, stored once in the checkpoint folder so that every use sees the same
ranges. What a segment cannot see -- the last few rows and the last non-null
values before its start -- comes from a summary table with one row per segment.
The results are exact: identical to one window per device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultscope.operators.metrics import in_ranges

DEFAULT_ROWS_PER_SEGMENT = 2_000_000


def lag_name(col: str, k: int) -> str:
    return f"{col}__lag{k}"


def fill_name(col: str) -> str:
    return f"{col}__ffill"


def sum_name(col: str) -> str:
    return f"{col}__sum"


def with_device_sequence(
    df: DataFrame,
    key: str,
    order: str,
    tiebreak: str,
    lag_cols: list[str] = (),
    depth: int = 1,
    fill_cols: list[str] = (),
    seq_col: str | None = None,
    rows_per_segment: int = DEFAULT_ROWS_PER_SEGMENT,
    counted: DataFrame | None = None,
    sum_cols: list[str] = (),
) -> DataFrame:
    """Add, per ``key`` in ``(order, tiebreak)`` order, exact look-back columns.

    * ``<c>__lag<k>`` for each column of ``lag_cols`` and k in 1..``depth``:
      the value k rows earlier in the same key, NULL before the first row.
    * ``<c>__ffill`` for each column of ``fill_cols``: the latest non-null
      value at or before the row, NULL if there is none.
    * ``<c>__sum`` for each column of ``sum_cols``: the sum up to the row.
    * ``seq_col`` (optional): the row's 1-based position within its key.

    ``counted`` may name a table with at least the same rows per key that is
    cheaper to count than ``df``. Rows with a NULL ``order`` value are not
    supported; filter them first.
    """
    lag_cols, fill_cols, sum_cols = list(lag_cols), list(fill_cols), list(sum_cols)
    sizes = (df if counted is None else counted).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    # At most one key for every ``rows_per_segment`` rows.
    large = sizes.filter(F.col("__n") > rows_per_segment).collect()
    if not large:
        return _in_windows(df, [key], order, tiebreak, lag_cols, depth, fill_cols, sum_cols, seq_col)
    keys = F.broadcast(df.sparkSession.createDataFrame(large, sizes.schema).select(key))
    rest = _in_windows(df.join(keys, key, "left_anti"), [key], order, tiebreak, lag_cols, depth, fill_cols, sum_cols, seq_col)
    # Ranges come from a sample, so they are planned a third smaller than allowed.
    segments = -(-3 * sum(row["__n"] for row in large) // (2 * rows_per_segment))
    rows = in_ranges(df.join(keys, key, "left_semi"), [key, order, tiebreak], "__seg", segments)
    return rest.unionByName(_in_segments(rows, key, order, tiebreak, lag_cols, depth, fill_cols, sum_cols, seq_col))


def _in_windows(df, keys, order, tiebreak, lag_cols, depth, fill_cols, sum_cols, seq_col) -> DataFrame:
    """The look-back columns within each group of ``keys``, which one task sorts."""
    w = Window.partitionBy(*keys).orderBy(order, tiebreak)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(
        "*",
        *[F.lag(c, k).over(w).alias(lag_name(c, k)) for c in lag_cols for k in range(1, depth + 1)],
        *[F.last(c, ignorenulls=True).over(upto).alias(fill_name(c)) for c in fill_cols],
        *[F.sum(c).over(upto).alias(sum_name(c)) for c in sum_cols],
        *([F.row_number().over(w).cast("long").alias(seq_col)] if seq_col else []),
    )


def _in_segments(rows, key, order, tiebreak, lag_cols, depth, fill_cols, sum_cols, seq_col) -> DataFrame:
    """The same columns for rows dealt into segments (column ``__seg``): windows per segment, then mended edges."""
    win = _in_windows(rows, [key, "__seg"], order, tiebreak, lag_cols, depth, fill_cols, sum_cols, "__rn")

    # Segment summaries: the last `depth` rows, the row count and the last
    # non-null fill values of every segment; at most `depth` rows per segment
    # survive into the aggregation.
    w_desc = Window.partitionBy(key, "__seg").orderBy(F.col(order).desc(), F.col(tiebreak).desc())
    w_desc_all = w_desc.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tail_struct = F.struct(*dict.fromkeys([order, tiebreak, *lag_cols]))
    tw = rows.select(
        key, "__seg", tail_struct.alias("__row"),
        F.row_number().over(w_desc).alias("__rd"),
        F.count(F.lit(1)).over(w_desc_all).alias("__cnt"),
        *[F.first(c, ignorenulls=True).over(w_desc_all).alias(f"{c}__seglast") for c in fill_cols],
        *[F.sum(c).over(w_desc_all).alias(f"{c}__segsum") for c in sum_cols],
    ).filter(F.col("__rd") <= F.lit(max(depth, 1)))
    seg_tbl = tw.groupBy(key, "__seg").agg(
        F.sort_array(F.collect_list("__row")).alias("__tail"),
        F.max("__cnt").alias("__segn"),
        *[F.first(f"{c}__seglast", ignorenulls=True).alias(f"{c}__seglast") for c in fill_cols],
        *[F.first(f"{c}__segsum").alias(f"{c}__segsum") for c in sum_cols],
    )
    wd = Window.partitionBy(key).orderBy("__seg")
    halo_all = F.flatten(F.collect_list("__tail").over(wd.rowsBetween(-max(depth, 1), -1)))
    halo_cols = [
        key,
        "__seg",
        halo_all.alias("__halo_all"),
        F.coalesce(F.sum("__segn").over(wd.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"),
    ]
    for c in fill_cols:
        halo_cols.append(
            F.last(f"{c}__seglast", ignorenulls=True)
            .over(wd.rowsBetween(Window.unboundedPreceding, -1))
            .alias(f"{c}__prev")
        )
    for c in sum_cols:
        halo_cols.append(F.sum(f"{c}__segsum").over(wd.rowsBetween(Window.unboundedPreceding, -1)).alias(f"{c}__before"))
    halo = seg_tbl.select(*halo_cols).withColumn(
        "__halo",
        F.slice("__halo_all", F.greatest(F.size("__halo_all") - F.lit(depth - 1), F.lit(1)), depth),
    ).drop("__halo_all")

    # Repair the segment edges. The halo table has one row per segment; the optimizer broadcasts it when it
    # is small, and otherwise the join reuses the window's (key, segment) partitioning.
    joined = win.join(halo, [key, "__seg"], "left")
    fixed = {}
    for c in lag_cols:
        for k in range(1, depth + 1):
            idx = F.size("__halo") - (F.lit(k) - F.col("__rn"))
            from_halo = F.when(F.col("__halo").isNotNull() & (idx >= 1),
                               F.element_at("__halo", idx.cast("int")).getField(c))
            fixed[lag_name(c, k)] = F.when(F.col("__rn") > k, F.col(lag_name(c, k))).otherwise(from_halo)
    for c in fill_cols:
        fixed[fill_name(c)] = F.coalesce(F.col(fill_name(c)), F.col(f"{c}__prev"))
    for c in sum_cols:
        here, before = F.col(sum_name(c)), F.col(f"{c}__before")
        fixed[sum_name(c)] = F.coalesce(here + before, here, before)
    out_cols = [fixed[c].alias(c) if c in fixed else F.col(c) for c in win.columns]
    if seq_col:
        out_cols.append((F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__rn")).cast("long").alias(seq_col))
    return joined.select(*out_cols).drop("__seg", "__rn")
