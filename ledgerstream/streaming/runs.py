"""Streaming jobs run end to end over a data folder's log tables.

Each function takes ``(spark, data_dir)``, replays the named log table as an
ordered stream (``sources.replay``; micro-batches of about ``BATCH_RECORDS``
records, larger ones where that would take more than ``replay.MOST_SLICES``),
runs the job's streaming queries until the replayed log is drained, and
returns what the job wrote, read back as a batch DataFrame. All state,
checkpoints and outputs go to a fresh folder under the session's checkpoint
root.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerstream.operators import decode as D
from ledgerstream.operators import enrich as E
from ledgerstream.operators.changelog import TABLE_COLUMNS, compact
from ledgerstream.operators.encode import publish_records
from ledgerstream.operators.fold import Fields, Step
from ledgerstream.plans import accounts
from ledgerstream.session import new_work_dir, use_disk_backed_state
from ledgerstream.sources import replay, tables
from ledgerstream.streaming import jobs as J
from ledgerstream.streaming.folding import fold_writer
from ledgerstream.streaming.keyed_table import KeyedTable

BATCH_RECORDS = 5000
RUNNING_COLUMNS = ["src_partition", "src_offset", "name", "seq", "txn_count", "balance",
                   "last_ms", "max_ms", "balance_time"]
BALANCE_COLUMNS = ["name", "txn_count", "balance", "last_ms", "max_ms", "balance_time"]
BALANCE_TABLE_SCHEMA = ("name STRING, txn_count BIGINT, balance BIGINT, last_ms BIGINT, "
                        "max_ms BIGINT, balance_time STRING")
CHANGELOG_TABLE_SCHEMA = ("key STRING, value STRING, partition INT, offset BIGINT, "
                          "timestamp TIMESTAMP")


def stage(spark: SparkSession, data_dir: str, table: str, job: str,
          records: int = BATCH_RECORDS, most_files: int | None = replay.MOST_FILES) -> str:
    """Fresh work folder holding ``table`` replayed as a log folder ``log``."""
    use_disk_backed_state(spark)
    work = new_work_dir(spark, job)
    replay.write_log_folder(spark, tables.read_table(spark, data_dir, table),
                            f"{work}/log", records, most_files=most_files)
    return work


def log_stream(spark: SparkSession, work: str, schema: str = tables.LOG_SCHEMA) -> DataFrame:
    """The replayed log of a work folder as a stream."""
    return replay.read_log_stream(spark, f"{work}/log", replay.files_per_slice(spark, f"{work}/log"), schema)


def _drain(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def start_transfers(spark: SparkSession, work: str, fn: J.BatchWriter, name: str, keep_value: bool = False) -> StreamingQuery:
    """Hand the valid transfers of a work folder to ``fn``, each once; invalid records go to ``quarantine``.

    With ``keep_value`` they have the raw texts that their fields do not give (``decode.without_plain_text``).
    """
    quarantine = J.batch_folder_writer(f"{work}/quarantine")

    def run(new: DataFrame, batch_id: int) -> None:
        parsed = D.log_position(new)
        quarantine(J.quarantine_rows(parsed), batch_id)
        fn(J.valid_rows(parsed, keep_value), batch_id)

    parsed = D.parse_transfers(log_stream(spark, work).drop("key"))
    texts = D.without_plain_text(parsed) if keep_value else parsed.withColumn(
        "value", F.when(F.col("reason").isNotNull(), F.col("value")))
    return J.start_distinct(texts, run, f"{work}/arrivals", f"{work}/checkpoints/{name}")


def start_balance_job(spark: SparkSession, work: str, output: Callable[[DataFrame], DataFrame],
                      keep_value: bool = False) -> StreamingQuery:
    """The balance query of one work folder: ``output`` of every transfer with its
    running balance goes to ``output``, invalid records go to ``quarantine``."""
    write = J.batch_folder_writer(f"{work}/output")
    balances = J.balance_writer(f"{work}/totals", lambda rows, batch_id: write(output(rows), batch_id))
    return start_transfers(spark, work, balances, "output", keep_value)


def read_output(spark: SparkSession, work: str) -> DataFrame:
    """What the balance query of a work folder has written."""
    return spark.read.parquet(f"{work}/output").drop("batch_id")


def _balance_output(spark: SparkSession, data_dir: str, job: str,
                    output: Callable[[DataFrame], DataFrame]) -> DataFrame:
    work = stage(spark, data_dir, tables.TRANSFER_LOG, job)
    _drain(start_balance_job(spark, work, output))
    return read_output(spark, work)


def stream_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer state kept across batches; one balance row per transfer."""
    return _balance_output(spark, data_dir, "stream_running_balance", lambda run: run.select(*RUNNING_COLUMNS))


def stream_decode_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded transfers with per-name numbering continued across batches."""
    return _balance_output(spark, data_dir, "stream_decode_transfers", lambda run: run.select(
        "src_partition", "src_offset", "ts", "name", "amount", "time", "seq"))


def stream_enrich_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers written with the balance before them, as they arrive."""
    return _balance_output(spark, data_dir, "stream_enrich_prior",
                           lambda run: E.prior_from_running(run).select(*E.ENRICH_COLUMNS))


def unusual_transfers(run: DataFrame, times: int = 10, earlier: int = 10) -> DataFrame:
    """Transfers of more than ``times`` the mean absolute amount of their customer's
    earlier ones, of which there are at least ``earlier``. Compared without rounding."""
    wide = lambda c: c.cast("decimal(19,0)")
    prior = E.prior_from_running(run)
    above = wide(F.abs(F.col("amount"))) * wide(F.col("last_count")) > wide(F.col("last_balance")) * F.lit(times)
    return prior.where((F.col("last_count") >= earlier) & above).select(
        "src_partition", "src_offset", "name", "amount", "last_count", "last_balance")


def alert_unusual_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts on transfers far above what their customer has moved before, written as they arrive."""
    return _balance_output(spark, data_dir, "alert_unusual_transfers", unusual_transfers)


def start_withdrawals(spark: SparkSession, work: str, init: Callable[[], Fields] = accounts.no_decision,
                      step: Step = accounts.refuse_uncovered, inputs: Sequence[str] = ("amount", "time")) -> list[StreamingQuery]:
    """Fold the transfers of a work folder with the caller's start state and step, and write the
    state after every withdrawal to ``decisions``; invalid records go to ``quarantine``.
    ``inputs`` are the columns that the step reads."""
    write = J.batch_folder_writer(f"{work}/decisions")
    decide = fold_writer(f"{work}/funds", lambda rows, batch_id: write(rows.where("amount < 0"), batch_id), "name", J.ARRIVAL,
                         init, step, accounts.DECISION, inputs, ["src_partition", "src_offset", "amount"])
    return [start_transfers(spark, work, decide, "decisions")]


def authorize_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every withdrawal as it arrives: paid if the customer's funds cover it, else refused."""
    work = stage(spark, data_dir, tables.TRANSFER_LOG, "authorize_withdrawals")
    _drain(*start_withdrawals(spark, work))
    return spark.read.parquet(f"{work}/decisions").select(
        "src_partition", "src_offset", "name", "amount", F.col("before").alias("funds"), "paid")


def stream_balance_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesced updates (one per changed customer per batch); returns the
    last update of every customer."""
    work = stage(spark, data_dir, tables.TRANSFER_LOG, "stream_balance_updates")
    valid = J.valid_rows(J.parsed_stream(log_stream(spark, work)))
    q = J.start_batches(J.balance_updates(valid), J.batch_folder_writer(f"{work}/updates"),
                        f"{work}/checkpoints/updates", output_mode="update")
    _drain(q)
    updates = spark.read.parquet(f"{work}/updates")
    last = updates.groupBy("name").agg(
        F.max_by(F.struct(*BALANCE_COLUMNS), F.col("batch_id")).alias("r"))
    return last.select("r.*")


def publish_current_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch's changed balances into a current table keyed by
    name, beside an appended changelog of the updates; returns the table."""
    work = stage(spark, data_dir, tables.TRANSFER_LOG, "publish_current_balances")
    valid = J.valid_rows(J.parsed_stream(log_stream(spark, work)))
    current = KeyedTable(f"{work}/current", "name", BALANCE_TABLE_SCHEMA)
    append = J.batch_folder_writer(f"{work}/changelog")
    merge = J.merge_writer(current, lambda rows: rows.groupBy("name").agg(
        F.max_by(F.struct(*BALANCE_COLUMNS), "txn_count").alias("r")).select("r.*"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        append(batch, batch_id)
        merge(batch, batch_id)

    _drain(J.start_batches(J.balance_updates(valid), publish, f"{work}/checkpoints/current",
                           output_mode="update"))
    return current.read(spark)


def _compacted(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The last record of every key, merged batch by batch, deletions kept."""
    work = stage(spark, data_dir, tables.BALANCE_LOG, job)
    table = KeyedTable(f"{work}/table", "key", CHANGELOG_TABLE_SCHEMA)
    records = log_stream(spark, work).where(F.col("key").isNotNull())  # copies leave the last record as it is
    _drain(J.start_batches(records, J.merge_writer(table, compact), f"{work}/checkpoints/table"))
    return table.read(spark).select(*TABLE_COLUMNS)


def stream_changelog_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current published balances, upserted and deleted batch by batch."""
    return _compacted(spark, data_dir, "stream_changelog_to_table").where(F.col("value").isNotNull())


def stream_compact_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compacted published log, merged batch by batch, deletions kept."""
    return _compacted(spark, data_dir, "stream_compact_changelog")


def stream_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed transfer log appended as records arrive; unkeyable records are
    quarantined. Returns the keyed log."""
    work = stage(spark, data_dir, tables.TRANSFER_LOG, "stream_rekey")
    keyed, quarantine = (J.batch_folder_writer(f"{work}/{name}") for name in ("keyed", "quarantine"))

    def run(new: DataFrame, batch_id: int) -> None:
        parsed = D.log_position(new)
        text = F.coalesce("value", D.transfer_text()).alias("value")
        keyed(parsed.where("keyable").select("src_partition", "src_offset", "ts", F.col("name").alias("key"), text), batch_id)
        quarantine(parsed.where("not keyable").select("src_partition", "src_offset", "value", "reason"), batch_id)

    records = D.without_plain_text(D.parse_transfers(log_stream(spark, work).drop("key")))
    _drain(J.start_distinct(records, run, f"{work}/arrivals", f"{work}/checkpoints/keyed"))
    return spark.read.parquet(f"{work}/keyed").drop("batch_id")


def land_transfer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log landed into a folder, each record exactly once."""
    work = stage(spark, data_dir, tables.TRANSFER_LOG, "land_transfer_log")
    _drain(J.start_distinct(log_stream(spark, work), J.batch_folder_writer(f"{work}/landed"),
                            f"{work}/arrivals", f"{work}/checkpoints/landed"))
    return spark.read.parquet(f"{work}/landed").select(
        "partition", "offset", "timestamp", "key", "value")


def throttled_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log at most 5,000 records per batch, one batch every five
    seconds, into a folder; returns what was replayed."""
    work = stage(spark, data_dir, tables.TRANSFER_LOG, "throttled_replay", records=5000, most_files=None)
    q = J.start_distinct(replay.read_log_stream(spark, f"{work}/log"), J.batch_folder_writer(f"{work}/replayed"),
                         f"{work}/arrivals", f"{work}/checkpoints/replayed", trigger={"processingTime": "5 seconds"})
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return spark.read.parquet(f"{work}/replayed").select(
        "partition", "offset", "timestamp", "key", "value")


def stream_publish_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transfers published continuously as unkeyed JSON records."""
    work = stage(spark, data_dir, tables.TRANSFER_ROWS, "stream_publish_transfers")
    write = J.batch_folder_writer(f"{work}/published")
    _drain(J.start_distinct(log_stream(spark, work, tables.TYPED_TRANSFER_SCHEMA),
                            lambda new, batch_id: write(publish_records(new), batch_id),
                            f"{work}/arrivals", f"{work}/checkpoints/published"))
    return spark.read.parquet(f"{work}/published").drop("batch_id")


def stream_enrich_asof_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers joined to the balance changelog stream as of their append
    time. The two logs are replayed at different paces (transfers in larger
    batches than balances), each ending with an end-of-log marker."""
    from ledgerstream.streaming import asof
    work = new_work_dir(spark, "stream_enrich_asof_published")
    logs = {asof.TRANSFERS: (tables.read_transfer_log(spark, data_dir), 4 * BATCH_RECORDS),
            asof.PUBLISHED: (tables.read_balance_log(spark, data_dir), BATCH_RECORDS)}
    for feed, (log, records) in logs.items():
        replay.write_log_folder(spark, log, f"{work}/{feed}", records, end_marker=True, most_files=replay.MOST_FILES)
    partitions = {feed: [r["partition"] for r in log.select("partition").distinct().collect()] for feed, (log, _) in logs.items()}
    slices = {asof.TRANSFERS: replay.MOST_SLICES // 2, asof.PUBLISHED: replay.MOST_SLICES}
    streams = [replay.read_log_stream(spark, f"{work}/{feed}", replay.files_per_slice(spark, f"{work}/{feed}", slices[feed]))
               for feed in logs]
    _drain(asof.start_asof_join(*streams, partitions, work, J.batch_folder_writer(f"{work}/joined")))
    return spark.read.parquet(f"{work}/joined").drop("batch_id")
