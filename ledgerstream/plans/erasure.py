"""Erasing customers from every log that names them.

A customer is to be forgotten once its published balance has been deleted: the last
record of its key in the balance log has no value. Its records are then removed from
the transfer log, the typed transfers and the balance log, the deletion included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstream.operators import changelog as C
from ledgerstream.operators import decode as D
from ledgerstream.session import new_work_dir
from ledgerstream.sources import tables

RECORD = ["partition", "offset"]


def forgotten_names(balance_log: DataFrame) -> DataFrame:
    """The names whose last balance record deletes them."""
    return C.compact(balance_log).where(F.col("value").isNull()).select(F.col("key").alias("name"))


def records_naming(log: DataFrame, names: DataFrame, *named: Column) -> DataFrame:
    """Positions of the records of ``log`` in which one of the columns ``named`` is among ``names``.

    Only positions and names are shuffled, not the records.
    """
    mentions = F.explode(F.array_distinct(F.array_compact(F.array(*named)))).alias("name")
    return log.select(*RECORD, mentions).join(names, "name", "left_semi").select(*RECORD).distinct()


def erase_customers_to(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the three logs of ``data_dir`` without forgotten customers to ``out``, and what was removed to ``out/removed``.

    ``out`` can be read as a data folder. Records keep all their columns and copies. A
    transfer record that cannot be read stays unless its key is a forgotten name.
    """
    logs = {name: tables.read_table(spark, data_dir, name)
            for name in (tables.TRANSFER_LOG, tables.TRANSFER_ROWS, tables.BALANCE_LOG)}
    forgotten_names(logs[tables.BALANCE_LOG]).write.parquet(f"{out}/forgotten")
    names = spark.read.parquet(f"{out}/forgotten")
    parsed = D.parse_transfers(D.log_position(logs[tables.TRANSFER_LOG])).withColumnsRenamed(
        {"src_partition": "partition", "src_offset": "offset"})
    found = {
        tables.TRANSFER_LOG: records_naming(parsed, names, F.col("key"), F.when(F.col("keyable"), F.col("name"))),
        tables.TRANSFER_ROWS: records_naming(logs[tables.TRANSFER_ROWS], names, F.col("name")),
        tables.BALANCE_LOG: records_naming(logs[tables.BALANCE_LOG], names, F.col("key")),
    }
    for name, log in logs.items():
        found[name].write.parquet(f"{out}/removed/log={name}")
        # Positions are spread evenly, so a customer with many records weighs on no single task.
        removed = spark.read.parquet(f"{out}/removed/log={name}")
        log.join(removed, RECORD, "left_anti").select(*log.columns).write.parquet(tables.table_path(out, name))


def forget_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record removed from the logs because its customer is forgotten; cleaned logs are written beside it."""
    out = new_work_dir(spark, "forget_customers")
    erase_customers_to(spark, data_dir, out)
    return spark.read.parquet(f"{out}/removed").select("log", *RECORD)
