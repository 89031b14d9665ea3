"""Batch jobs that write their output as logs or tables.

Every writer replaces its output folder as a whole (``mode("overwrite")``),
so a retried write leaves each record exactly once. Keyed logs use a
message-log layout: ``log_partition = pmod(hash(key), partitions)``, one
folder per log partition, and within a folder the files in name order hold
the records in arrival order, packed with zstd since their texts repeat much. The records are range-partitioned on
``(log_partition, arrival order)`` before writing, so a hot key's log
partition is written by several tasks rather than one.

The ``(spark, data_dir)`` functions write under a fresh folder of the
session's checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstream.operators import balance as B
from ledgerstream.operators import changelog as C
from ledgerstream.operators import decode as D
from ledgerstream.operators import enrich as E
from ledgerstream.operators.encode import publish_records
from ledgerstream.operators.running import CHUNK, DAY_MS, second_chunks
from ledgerstream.plans import transfers as TR
from ledgerstream.session import new_work_dir
from ledgerstream.sources import tables

DEFAULT_LOG_PARTITIONS = 12


def write_keyed_log(records: DataFrame, path: str, order: Sequence[str],
                    partitions: int = DEFAULT_LOG_PARTITIONS, key: str = "key",
                    finish: Callable[[DataFrame], DataFrame] = lambda placed: placed) -> None:
    """Write records as a keyed log: a key's records in one log partition,
    in ``order`` (see module notes). ``finish`` makes the final records row by row from those
    already in place, so that long texts need not be shuffled."""
    lp = F.pmod(F.hash(F.col(key)), F.lit(partitions)).alias("log_partition")
    cols = ["log_partition", *order]
    (finish(records.select("*", lp)
            .repartitionByRange(*cols)
            .sortWithinPartitions(*cols))
     .write.mode("overwrite").option("compression", "zstd").partitionBy("log_partition").parquet(path))


def read_keyed_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a keyed log back (the ``log_partition`` column included)."""
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def publish_transfers_to(typed_rows: DataFrame, path: str) -> None:
    """Encode typed transfers as unkeyed JSON records into a log folder."""
    write_table(publish_records(tables.distinct_records(typed_rows)), path)


def rekey_to(log: DataFrame, keyed_path: str, quarantine_path: str,
             partitions: int = DEFAULT_LOG_PARTITIONS) -> None:
    """Store the keyed transfer log and quarantine the unkeyable records."""
    records = tables.distinct_records(log)
    write_keyed_log(D.keyed_transfers(records), keyed_path,
                    ["ts", "src_partition", "src_offset"], partitions)
    write_table(D.unkeyable_transfers(records), quarantine_path)


def balance_job_to(log: DataFrame, changelog_path: str, quarantine_path: str,
                   partitions: int = DEFAULT_LOG_PARTITIONS) -> None:
    """The balance job: one JSON balance record per valid transfer, keyed by
    name and never coalesced; invalid records quarantined. The log is decoded once."""
    work = new_work_dir(log.sparkSession, "decoded_transfers")
    decode_to(log, work)
    decoded = log.sparkSession.read.parquet(work)
    run = B.with_running_balance(decoded.where("outcome = 'decoded'").drop("value", "reason", "outcome"),
                                 TR.ARRIVAL, second_chunks("ts", DAY_MS))
    records = run.select("src_partition", "src_offset", "ts", F.col("name").alias("key"),
                         E.balance_json(F.col("txn_count"), F.col("balance"),
                                        F.col("balance_time")).alias("value"))
    write_keyed_log(records, changelog_path, ["ts", "src_partition", "src_offset"], partitions)
    write_table(decoded.where("outcome = 'quarantined'").select("src_partition", "src_offset", "value", "reason"),
                quarantine_path)


def publish_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transfers published as unkeyed JSON records (written, read back)."""
    out = new_work_dir(spark, "publish_transfers")
    publish_transfers_to(tables.read_transfer_rows(spark, data_dir), out)
    return spark.read.parquet(out)


def rekey_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed transfer log (written, read back without its layout column)."""
    out = new_work_dir(spark, "rekey_transfers")
    rekey_to(tables.read_transfer_log(spark, data_dir), f"{out}/keyed", f"{out}/quarantine")
    return read_keyed_log(spark, f"{out}/keyed").select(
        "src_partition", "src_offset", "ts", "key", "value")


def balance_changelog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balance job run to a keyed changelog (written, read back)."""
    out = new_work_dir(spark, "balance_changelog")
    balance_job_to(tables.read_transfer_log(spark, data_dir), f"{out}/balances",
                   f"{out}/quarantine")
    return read_keyed_log(spark, f"{out}/balances").select(
        "src_partition", "src_offset", "key", "value")


def _written_enriched(spark: SparkSession, tx: DataFrame, job: str,
                      enrich: Callable[[DataFrame], DataFrame] = lambda tx: tx) -> DataFrame:
    """Transfer documents written as a keyed log, read back; ``enrich`` adds each one's balance."""
    out = new_work_dir(spark, job)
    write_keyed_log(tx, out, ["ts", "src_partition", "src_offset"], key="name",
                    finish=lambda placed: E.enriched_records(enrich(placed), "ts", "log_partition"))
    return read_keyed_log(spark, out).select("src_partition", "src_offset", "key", "value")


def enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer documents with the balance before each, written as a keyed log."""
    run = TR.running(tables.read_transfer_log(spark, data_dir), keep_value=True)
    return _written_enriched(spark, run, "enrich_prior_json", E.prior_from_running)


def inclusive_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer documents with the balance right after each, written as a keyed log."""
    run = TR.running(tables.read_transfer_log(spark, data_dir), keep_value=True)
    return _written_enriched(spark, run, "enrich_inclusive_json", E.inclusive_from_running)


def latest_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer documents with their customer's final balance, written as a keyed log."""
    return _written_enriched(spark, TR.with_final_balance(spark, data_dir), "enrich_latest_json")


def decode_to(log: DataFrame, path: str) -> None:
    """Write the decoded transfers and the quarantine table, as ``path/outcome=decoded``
    and ``path/outcome=quarantined``, in one pass over the log."""
    parsed = D.parse_transfers(D.log_position(log))
    bad = F.col("reason").isNotNull()
    write = parsed.select(
        "src_partition", "src_offset", "ts", "name", "amount", "time",
        F.when(bad, F.col("value")).alias("value"), "reason",
        F.when(bad, "quarantined").otherwise("decoded").alias("outcome")).distinct().write
    write.mode("overwrite").partitionBy("outcome").parquet(path)


def _decode_outcome(spark: SparkSession, data_dir: str, outcome: str) -> DataFrame:
    out = new_work_dir(spark, "decode_transfers")
    decode_to(tables.read_transfer_log(spark, data_dir), out)
    return spark.read.parquet(out).where(F.col("outcome") == outcome)


def decode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded transfers, numbered per name, with the quarantine table written beside them."""
    valid = _decode_outcome(spark, data_dir, "decoded").drop("value", "reason", "outcome")
    return TR.numbered(valid)


def quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table, written beside the decoded transfers."""
    return _decode_outcome(spark, data_dir, "quarantined").select("src_partition", "src_offset", "value", "reason")


def compact_changelog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compacted balance log (written, read back)."""
    out = new_work_dir(spark, "compact_changelog")
    write_table(C.compact(tables.read_balance_log(spark, data_dir)), out)
    return spark.read.parquet(out).select(*C.TABLE_COLUMNS)


def store_by_customer(tx: DataFrame, table: str, path: str, buckets: int = 64) -> None:
    """Store transfers as a table bucketed by name and second of arrival.

    Whatever runs per customer in arrival order then reads the rows where they lie; a
    hot customer's seconds are spread over all buckets. ``buckets`` should be a few per
    core of the cluster.
    """
    rows = tx.withColumn(CHUNK, second_chunks("ts")).repartition(buckets, "name", CHUNK)
    (rows.write.mode("overwrite").option("path", path).bucketBy(buckets, "name", CHUNK)
     .sortBy("name", CHUNK).saveAsTable(table))


def stored_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transfer with its balance, from a table stored by customer: no row is shuffled again."""
    table = f"transfers_by_customer_{uuid.uuid4().hex}"
    tx = TR.decoded(tables.read_transfer_log(spark, data_dir))
    store_by_customer(tx, table, f"{new_work_dir(spark, 'stored_transfers')}/table")
    return B.with_running_balance(spark.table(table), TR.ARRIVAL, None).select(*TR.RUNNING_COLUMNS)


def balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published balance with the span of time in which it held (written, read back)."""
    out = new_work_dir(spark, "balance_history")
    write_table(C.value_spans(tables.read_balance_log(spark, data_dir)), out)
    return spark.read.parquet(out)
