"""Readers for landed log tables.

A landed log table has the record schema of a message log:
``partition INT, offset BIGINT, timestamp TIMESTAMP, key STRING, value STRING``.
Landing is at-least-once, so the same record (same partition and offset) can
appear more than once; every copy is identical, and jobs count it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_SCHEMA = ("partition INT, offset BIGINT, timestamp TIMESTAMP, "
              "key STRING, value STRING")
TYPED_TRANSFER_SCHEMA = ("partition INT, offset BIGINT, timestamp TIMESTAMP, "
                         "name STRING, amount BIGINT, time BIGINT")

TRANSFER_LOG = "transfer_log"
BALANCE_LOG = "balance_log"
TRANSFER_ROWS = "transfer_rows"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder.

    A large table is read as it is, one task per file split. A table so small
    that it yields fewer splits than the cluster has cores (one row group,
    say) is spread round-robin over the cores, so the per-row decoding that
    follows is not left to a single task; moving such a table costs little.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df


def read_transfer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRANSFER_LOG)


def read_balance_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BALANCE_LOG)


def read_transfer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRANSFER_ROWS)


def distinct_records(log: DataFrame, position=("partition", "offset")) -> DataFrame:
    """One row per record: copies share their position and all columns."""
    return log.dropDuplicates(list(position))
