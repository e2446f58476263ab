"""Table readers: every input is read through its declared schema and cast at the boundary."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the declared columns of table ``name``, in declared order."""
    schema = TABLE_SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the workload's tables with its declared schema.

    The parquet scan keeps column pruning and filter pushdown: the cast is a
    projection on top of the scan, and casts to the stored type are no-ops.
    """
    return conform(spark.read.parquet(table_path(data_dir, name)), name)


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def read_device_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_lists")


def read_alert_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_state")


def read_monitor_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monitor_log")


def read_readings_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    partition_column: str = "reading_id",
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 64,
) -> DataFrame:
    """Read readings from a database table in parallel, through the declared schema.

    The table is split into ``num_partitions`` ranges of ``partition_column``
    read by separate tasks; filters and column selections applied to the
    result are pushed into each range's SQL by the JDBC source. Bounds that
    are not given are the column's smallest and largest value, read first.
    """
    if lower_bound is None or upper_bound is None:
        asked = f"(SELECT MIN({partition_column}) AS low, MAX({partition_column}) AS high FROM {table}) bounds"
        low, high = spark.read.jdbc(url, asked, properties=properties).first()
        lower_bound = (low or 0) if lower_bound is None else lower_bound
        upper_bound = (high or 0) + 1 if upper_bound is None else upper_bound
    df = spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
        numPartitions=num_partitions, properties=properties,
    )
    return conform(df, "readings")
