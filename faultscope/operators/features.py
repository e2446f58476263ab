"""The 29 model features per reading, computed per device in time order.

Feature groups (in model order, see ``faultscope.schema.FEATURE_COLUMNS``):

* raw sensors and the run signal;
* calendar: hour, day of week (Monday = 0), weekend and night flags;
* ``time_since_start``: hours since the device's first reading in the slice;
* for each sensor x: ``x_ma5`` and ``x_std5`` (mean and sample standard
  deviation of this reading and up to four before it), ``x_change``
  (difference from the previous reading) and ``x_dev`` (difference from the
  device's mean over the slice);
* derived: power, temperature per amp, speed per watt.

Features depend on the slice they are computed on, so callers filter first
(time range, devices) and then engineer. Missing values take the same
device's latest earlier value, else 0 -- a fill that never crosses devices.
Device-level statistics are partial aggregations and the ordered look-backs
come from :mod:`faultscope.operators.device_windows`, so one hot device is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.operators.device_windows import (
    DEFAULT_ROWS_PER_SEGMENT,
    fill_name,
    lag_name,
    sum_name,
    with_device_sequence,
)
from faultscope.schema import FEATURE_COLUMNS, SENSORS
from faultscope.sources.readings import has_infinite_sensor

ROLLING_ROWS = 5
EPS = 1e-8


def calendar_features(df: DataFrame, time_col: str = "f_time") -> DataFrame:
    """hour, day_of_week (Monday = 0), is_weekend (day >= 5), is_night (hour >= 22 or <= 6)."""
    hour = F.hour(time_col)
    dow = F.weekday(time_col)
    return (
        df.withColumn("hour", hour.cast("int"))
        .withColumn("day_of_week", dow.cast("int"))
        .withColumn("is_weekend", (dow >= 5).cast("int"))
        .withColumn("is_night", ((hour >= 22) | (hour <= 6)).cast("int"))
    )


def derived_features(df: DataFrame) -> DataFrame:
    """power = amp * vol; temp_amp_ratio = temp / (amp + 1e-8); efficiency = rate / (power + 1e-8).

    A zero denominator gives NULL (then filled like any missing value).
    """
    power = F.col("f_amp") * F.col("f_vol")
    return (
        df.withColumn("power", power)
        .withColumn("temp_amp_ratio", F.try_divide(F.col("f_temp"), F.col("f_amp") + F.lit(EPS)))
        .withColumn("efficiency", F.try_divide(F.col("f_rate"), power + F.lit(EPS)))
    )


def _frame_values(c: str, rows: int) -> list[Column]:
    return [F.col(c)] + [F.col(lag_name(c, k)) for k in range(1, rows)]


def rolling_mean(c: str, rows: int = ROLLING_ROWS) -> Column:
    """Mean of the row and up to ``rows - 1`` earlier rows (from the ``__lag`` columns)."""
    vals = _frame_values(c, rows)
    n = sum((v.isNotNull().cast("double") for v in vals), F.lit(0.0))
    total = sum((F.coalesce(v, F.lit(0.0)) for v in vals), F.lit(0.0))
    return total / n


def rolling_std(c: str, rows: int = ROLLING_ROWS, mean: Column | None = None) -> Column:
    """Sample standard deviation over the same frame; NULL for a one-row frame.

    Two-pass form (mean first, then squared deviations) for accuracy. An
    infinite value in the frame makes the result NaN. ``mean`` is the column of
    :func:`rolling_mean`, if the rows have it already.
    """
    vals = _frame_values(c, rows)
    n = sum((v.isNotNull().cast("double") for v in vals), F.lit(0.0))
    mean = rolling_mean(c, rows) if mean is None else mean
    ss = sum((F.when(v.isNotNull(), (v - mean) * (v - mean)).otherwise(F.lit(0.0)) for v in vals), F.lit(0.0))
    return F.when(n > 1, F.sqrt(ss / (n - F.lit(1.0))))


def device_profile(slice_df: DataFrame, key: str = "f_device") -> DataFrame:
    """Per device: first time, sensor means over the slice and whether any sensor is infinite."""
    return slice_df.groupBy(key).agg(
        F.min("f_time").alias("__t0"),
        *[F.avg(s).alias(f"{s}__mean") for s in SENSORS],
        F.max(has_infinite_sensor().cast("int")).alias("__has_inf"),
    )


def engineer_features(
    slice_df: DataFrame,
    exclude_infinite: bool = True,
    keep: list[str] = (),
    rows_per_segment: int = DEFAULT_ROWS_PER_SEGMENT,
    key: str = "f_device",
    extra: dict[str, Column] | None = None,
    to_date: bool = False,
) -> DataFrame:
    """The feature table of a slice of valid readings, one row per reading.

    ``slice_df`` needs reading_id, f_device, f_time, f_run_signal and the four
    sensors; columns named in ``keep`` are carried through. Devices with an
    infinite sensor in the slice cannot be scored and are left out when
    ``exclude_infinite`` is set. Returns reading_id, f_device, f_time, the
    carried columns, the 29 features, and ``x_change_raw`` (the unfilled change,
    NULL on a device's first row) for each sensor.

    ``key`` names the series a reading belongs to; the default is the device,
    and the monitor uses (tick, device) so features restart in every window.
    ``extra`` adds user features after the 29: name -> expression over the
    filled feature columns (pass the names to :func:`feature_vector` too).
    With ``to_date``, ``x_dev`` compares with the device's mean up to the reading
    instead of over the slice, so no feature knows later readings.
    """
    keep = list(keep)
    base_cols = ["reading_id", "f_device", "f_time", "f_run_signal", *SENSORS, *keep, key]
    rows = slice_df.select(*dict.fromkeys(base_cols))
    profile = device_profile(rows, key)
    if exclude_infinite:
        profile = profile.filter(F.col("__has_inf") == 0)
    seq = with_device_sequence(
        derived_features(rows.join(profile, key)),
        key=key,
        order="f_time",
        tiebreak="reading_id",
        lag_cols=SENSORS,
        depth=ROLLING_ROWS - 1,
        fill_cols=["f_run_signal", "temp_amp_ratio", "efficiency"],
        rows_per_segment=rows_per_segment,
        counted=rows,
        sum_cols=SENSORS if to_date else [],
        seq_col="__place" if to_date else None,
    )
    seq = calendar_features(seq)
    seq = seq.withColumn(
        "time_since_start",
        F.timestamp_diff("MICROSECOND", F.col("__t0"), F.col("f_time")).cast("double") / F.lit(3.6e9),
    )
    for s in SENSORS:
        mean = F.col(sum_name(s)) / F.col("__place") if to_date else F.col(f"{s}__mean")
        seq = (
            seq.withColumn(f"{s}_ma5", rolling_mean(s))
            .withColumn(f"{s}_std5", rolling_std(s, mean=F.col(f"{s}_ma5")))
            .withColumn(f"{s}_change_raw", F.col(s) - F.col(lag_name(s, 1)))
            .withColumn(f"{s}_dev", F.col(s) - mean)
        )
    # Fill: a missing value takes the device's latest earlier value, else 0.
    # The run signal and the two ratios (NULL on a zero denominator) are
    # forward-filled within the device, across segments; the standard
    # deviation and change are missing only on a device's first row, which
    # has no earlier value, so they take 0.
    filled = {
        "f_run_signal": F.coalesce(F.col(fill_name("f_run_signal")), F.lit(0)).cast("int"),
    }
    for s in SENSORS:
        filled[f"{s}_std5"] = F.coalesce(F.col(f"{s}_std5"), F.lit(0.0))
        filled[f"{s}_change"] = F.coalesce(F.col(f"{s}_change_raw"), F.lit(0.0))
    for c in ("temp_amp_ratio", "efficiency"):
        filled[c] = F.coalesce(F.col(fill_name(c)), F.lit(0.0))
    carried = [k for k in dict.fromkeys([*keep, key]) if k not in ("reading_id", "f_device", "f_time", "f_run_signal", *SENSORS)]
    out_cols = ["reading_id", "f_device", "f_time", *carried]
    feats = [filled[c].alias(c) if c in filled else F.col(c) for c in FEATURE_COLUMNS]
    raw_changes = [F.col(f"{s}_change_raw") for s in SENSORS]
    out = seq.select(*out_cols, *feats, *raw_changes)
    for name, expr in (extra or {}).items():
        out = out.withColumn(name, expr)
    return out


def feature_vector(df: DataFrame, name: str = "features", extra: list[str] = ()) -> Column:
    """The 29 features in model order, then any ``extra`` feature columns, as an ``array<double>``."""
    return F.array(*[F.col(c).cast("double") for c in [*FEATURE_COLUMNS, *extra]]).alias(name)


def rolling_sensor_stats(
    readings: DataFrame, rows_per_segment: int = DEFAULT_ROWS_PER_SEGMENT
) -> DataFrame:
    """Five-reading rolling mean and sample standard deviation of every sensor, unfilled.

    Runs over each device's whole history; the hot device is split into
    segments. An infinite value makes the means infinite and the deviations
    NaN wherever it falls in the frame; one-row frames have NULL deviation.
    """
    rows = readings.select("reading_id", "f_device", "f_time", *SENSORS)
    seq = with_device_sequence(
        rows, "f_device", "f_time", "reading_id", lag_cols=SENSORS, depth=ROLLING_ROWS - 1,
        rows_per_segment=rows_per_segment,
    )
    return seq.select(
        "reading_id", "f_device", "f_time",
        *[rolling_mean(s).alias(f"{s}_ma5") for s in SENSORS],
        *[rolling_std(s).alias(f"{s}_std5") for s in SENSORS],
    )
