"""Batch jobs over the raw transfer log.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns the job's result as a DataFrame. The decoded
transfer frame is ``src_partition, src_offset, ts, name, amount, time``; a
customer's transfers are ordered by arrival: ``ts, src_partition,
src_offset``. Record copies from an at-least-once landing count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstream.operators import balance as B
from ledgerstream.operators import decode as D
from ledgerstream.operators import enrich as E
from ledgerstream.operators.running import DAY_MS, second_chunks
from ledgerstream.session import new_work_dir
from ledgerstream.sources import tables

ARRIVAL = ["ts", "src_partition", "src_offset"]
POSITION = ["src_partition", "src_offset"]
RUNNING_COLUMNS = ["src_partition", "src_offset", "name", "seq", "txn_count", "balance",
                   "last_ms", "max_ms", "balance_time"]


def decoded(log: DataFrame, keep_value: bool = False) -> DataFrame:
    """Valid transfers, one row per record (copies removed)."""
    return D.valid_transfers(log, keep_value).distinct()  # copies are equal in every column


def _with_odd_texts(log: DataFrame) -> DataFrame:
    return D.without_plain_text(D.valid_transfers(log, keep_value=True)).distinct()


def materialized(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a fresh folder of the checkpoint root and read it
    back. Jobs that read their decoded input more than once decode the JSON a
    single time this way, and the written table cuts the lineage, so a lost
    executor does not send the job back to the raw log."""
    spark = df.sparkSession
    path = new_work_dir(spark, job)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def running(log: DataFrame, keep_value: bool = False, chunk_ms: int = DAY_MS) -> DataFrame:
    """Valid transfers with their customer's state right after each one.

    The log is decoded and de-duplicated once into a typed table, which the
    running state then reads for its rows and its chunk summaries. With ``keep_value``
    it has the raw texts that the fields do not give (``decode.without_plain_text``).
    """
    tx = materialized(_with_odd_texts(log) if keep_value else decoded(log), "decoded_transfers")
    return B.with_running_balance(tx, ARRIVAL, second_chunks("ts", chunk_ms))


def decode_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transfers with ``seq``, their 1-based arrival rank per name."""
    return numbered(materialized(decoded(tables.read_transfer_log(spark, data_dir)), "decoded_transfers"))


def numbered(tx: DataFrame) -> DataFrame:
    """Decoded transfers with their arrival rank per name."""
    return B.with_running_balance(tx, ARRIVAL, second_chunks("ts", DAY_MS)).select(
        "src_partition", "src_offset", "ts", "name", "amount", "time", "seq")


def quarantine_invalid_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot be decoded, with their raw text and a reason."""
    return D.invalid_transfers(tables.read_transfer_log(spark, data_dir))


def balance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current balance per customer (see ``operators.balance``)."""
    log = tables.read_transfer_log(spark, data_dir)
    return B.balance_table(decoded(log), ARRIVAL)


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balance changelog as rows: the state after every transfer."""
    log = tables.read_transfer_log(spark, data_dir)
    return running(log).select(*RUNNING_COLUMNS)


def late_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers dated before an earlier-arrived transfer of the same name."""
    log = tables.read_transfer_log(spark, data_dir)
    return B.late_rows(running(log)).select("src_partition", "src_offset", "name", "seq",
                                            "time", "max_before", "lateness_ms")


def enrich_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transfer with its customer's final balance."""
    log = tables.read_transfer_log(spark, data_dir)
    tx = materialized(decoded(log), "decoded_transfers")
    return E.latest_join(tx, B.balance_table(tx, ARRIVAL)).select(*E.ENRICH_COLUMNS)


def enrich_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transfer but a customer's first, with the balance before it."""
    log = tables.read_transfer_log(spark, data_dir)
    return E.prior_from_running(running(log)).select(*E.ENRICH_COLUMNS)


def enrich_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transfer with the balance right after it."""
    log = tables.read_transfer_log(spark, data_dir)
    return E.inclusive_from_running(running(log)).select(*E.ENRICH_COLUMNS)


def enrich_prior_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original transfer documents with ``lastBalance`` = the prior balance."""
    log = tables.read_transfer_log(spark, data_dir)
    return E.enriched_records(E.prior_from_running(running(log, keep_value=True)))


def enrich_inclusive_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original transfer documents with ``lastBalance`` = the balance after."""
    log = tables.read_transfer_log(spark, data_dir)
    return E.enriched_records(E.inclusive_from_running(running(log, keep_value=True)))


def with_final_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transfer, with the raw texts that its fields do not give, and its customer's final balance."""
    log = tables.read_transfer_log(spark, data_dir)
    tx = materialized(_with_odd_texts(log), "decoded_transfers")
    return E.latest_join(tx, B.balance_table(tx.drop("value"), ARRIVAL))


def enrich_latest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original transfer documents with ``lastBalance`` = the final balance."""
    return E.enriched_records(with_final_balance(spark, data_dir))


def balance_records(run: DataFrame) -> DataFrame:
    """Running-balance rows as keyed JSON balance records."""
    return run.select("src_partition", "src_offset", F.col("name").alias("key"),
                      E.balance_json(F.col("txn_count"), F.col("balance"),
                                     F.col("balance_time")).alias("value"))


def balance_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balance job's output: one JSON balance record per transfer."""
    log = tables.read_transfer_log(spark, data_dir)
    return balance_records(running(log))


def rekeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyable records keyed by the text of Name, value unchanged."""
    log = tables.distinct_records(tables.read_transfer_log(spark, data_dir))
    return D.keyed_transfers(log)


def scan_transfer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log from its start as value lines."""
    from ledgerstream.operators.encode import value_lines
    return value_lines(tables.distinct_records(tables.read_transfer_log(spark, data_dir)))


def first_invalid_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a strict decode stops: the first undecodable record in arrival
    order, with its reason (no row when every record decodes)."""
    log = tables.read_transfer_log(spark, data_dir)
    bad = D.parse_transfers(D.log_position(log)).where(F.col("reason").isNotNull())
    first = bad.agg(F.min_by(F.struct("src_partition", "src_offset", "ts", "value", "reason"),
                             F.struct(*ARRIVAL)).alias("r"))
    return first.where(F.col("r").isNotNull()).select("r.*")


class UndecodableRecord(ValueError):
    """Raised by a strict decode at the first record it cannot decode."""


def validate_strict(log: DataFrame) -> DataFrame:
    """Decode a log the strict way, stopping at the first bad record.

    One aggregate finds the first undecodable record in arrival order (a
    single row reaches the driver); if there is one, ``UndecodableRecord``
    names its position and reason. Otherwise the decoded transfers are
    returned.
    """
    parsed = D.parse_transfers(D.log_position(log))
    first = (parsed.where(F.col("reason").isNotNull())
             .agg(F.min_by(F.struct("src_partition", "src_offset", "reason"),
                           F.struct(*ARRIVAL)).alias("bad"))
             .first())
    if first is not None and first["bad"] is not None:
        bad = first["bad"]
        raise UndecodableRecord(
            f"undecodable transfer record at partition {bad['src_partition']}, "
            f"offset {bad['src_offset']}: {bad['reason']}")
    return parsed.select("src_partition", "src_offset", "ts", "name", "amount", "time")
