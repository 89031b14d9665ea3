"""Batch jobs over the published balance changelog.

The changelog is an independent feed of balance versions keyed by customer
name; a NULL value deletes the key. Copies of a record count once and
records with a NULL key are ignored by keyed operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstream.operators import changelog as C
from ledgerstream.operators import decode as D
from ledgerstream.operators import enrich as E
from ledgerstream.operators.encode import key_value_lines
from ledgerstream.plans.transfers import decoded
from ledgerstream.sources import tables

PUBLISHED_COLUMNS = ["src_partition", "src_offset", "name", "amount", "time",
                     "published_partition", "published_offset", "published_value"]


def keyed_balance_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records of the published changelog that have a key."""
    log = tables.read_balance_log(spark, data_dir)
    return tables.distinct_records(log.where(F.col("key").isNotNull()))


def changelog_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current table: latest value per key, deleted keys absent."""
    return C.current_table(tables.read_balance_log(spark, data_dir))


def compact_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compacted log: last record per key, deletion markers kept."""
    return C.compact(tables.read_balance_log(spark, data_dir))


def dedupe_balance_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changelog without copies and consecutive repeated versions."""
    return C.drop_repeated_versions(tables.read_balance_log(spark, data_dir))


def decode_balance_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed balance versions with a deletion flag."""
    return D.decode_balances(keyed_balance_records(spark, data_dir))


def scan_balance_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changelog from its start as ``key,value`` lines."""
    return key_value_lines(tables.distinct_records(tables.read_balance_log(spark, data_dir)))


def enrich_from_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers joined to their customer's current published balance."""
    tx = decoded(tables.read_transfer_log(spark, data_dir))
    current = C.current_table(tables.read_balance_log(spark, data_dir))
    return E.join_current_published(tx, current).select(*PUBLISHED_COLUMNS)


def enrich_asof_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers with the balance published at or before their arrival."""
    tx = decoded(tables.read_transfer_log(spark, data_dir))
    return E.asof_published(tx, keyed_balance_records(spark, data_dir)).select(*PUBLISHED_COLUMNS)
