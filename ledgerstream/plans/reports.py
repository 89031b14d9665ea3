"""Operational reports over the transfer feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstream.operators import balance as B
from ledgerstream.operators import changelog as C
from ledgerstream.operators import decode as D
from ledgerstream.operators.fold32 import fold32
from ledgerstream.operators.offsets import offset_runs, with_gaps
from ledgerstream.operators.running import second_chunks
from ledgerstream.operators.spans import busiest_spans, span_changes
from ledgerstream.plans.typed import typed_transfers
from ledgerstream.plans.transfers import ARRIVAL, POSITION, decoded, materialized
from ledgerstream.sources import tables


def utc_day(time: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_millis(time) / 86_400_000).cast("int"))


def overflowing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of the typed feed whose 32-bit balance has wrapped: the
    64-bit gross balance beside the 32-bit one, to size the effect of moving
    off 32-bit arithmetic. One row per such name."""
    tx = typed_transfers(tables.read_transfer_rows(spark, data_dir)).dropDuplicates(POSITION)
    wide = B.balance_table(tx, ARRIVAL).select("name", "txn_count", "balance")
    narrow = fold32(tx, ARRIVAL, second_chunks("ts"), last_only=True).select(
        "name", F.col("balance").alias("balance_int32"))
    return (wide.join(narrow, "name")
            .where(F.col("balance") != F.col("balance_int32").cast("bigint"))
            .select("name", "txn_count", "balance", "balance_int32"))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable transfer records per reason and UTC day of append time."""
    log = tables.distinct_records(tables.read_transfer_log(spark, data_dir))
    parsed = D.parse_transfers(D.log_position(log)).where(F.col("reason").isNotNull())
    return (parsed.groupBy("reason", utc_day(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("records")))


def balance_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published balances beside those recomputed from the transfer log.

    One row per name on either side; the drifts are published minus recomputed,
    a missing side counting as 0. A deleted key counts as not published.
    """
    current = C.current_table(tables.read_balance_log(spark, data_dir))
    published = D.decode_balances(current).select(
        F.col("key").alias("name"), F.col("count").alias("published_count"),
        F.col("balance").alias("published_balance"), F.col("time_ms").alias("published_ms"))
    recomputed = B.balance_table(decoded(tables.read_transfer_log(spark, data_dir)), ARRIVAL).select(
        "name", F.col("txn_count").alias("log_count"), F.col("balance").alias("log_balance"),
        F.col("last_ms").alias("log_ms"))
    drift = lambda a, b: F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0))
    return (published.join(recomputed, "name", "full")
            .withColumn("count_drift", drift("published_count", "log_count"))
            .withColumn("balance_drift", drift("published_balance", "log_balance"))
            .withColumn("time_drift_ms", F.col("published_ms") - F.col("log_ms")))


def daily_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and UTC day of arrival: opening balance, money in and out, closing balance.

    Transfers are summed up per day first, so the running sum goes over a customer's
    days, not over its transfers.
    """
    amount = F.col("amount")
    days = decoded(tables.read_transfer_log(spark, data_dir)).groupBy("name", utc_day(F.col("ts")).alias("day")).agg(
        F.count("*").alias("txn_count"), F.sum(F.greatest(amount, F.lit(0))).alias("money_in"),
        F.sum(F.greatest(-amount, F.lit(0))).alias("money_out"))
    upto = Window.partitionBy("name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    moved = F.col("money_in") + F.col("money_out")
    closing = days.withColumn("closing_balance", F.sum(moved).over(upto))
    return closing.select("name", "day", "txn_count", (F.col("closing_balance") - moved).alias("opening_balance"),
                          "money_in", "money_out", "closing_balance")


def double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transfers whose exact text was already in the log, with the position of its first record."""
    tx = materialized(decoded(tables.read_transfer_log(spark, data_dir), keep_value=True), "decoded_transfers")
    first = (tx.groupBy("value").agg(F.min(F.struct(*ARRIVAL)).alias("first"), F.count("*").alias("records"))
             .where("records > 1"))
    return (tx.join(first, "value").where(F.struct(*ARRIVAL) > F.col("first"))
            .select(*POSITION, "name", "amount", F.col("first.src_partition").alias("first_partition"),
                    F.col("first.src_offset").alias("first_offset")))


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset ranges of every log partition by how often they have landed: 0 times means lost."""
    positions = [tables.read_table(spark, data_dir, log).select(F.lit(log).alias("log"), "partition", "offset")
                 for log in (tables.TRANSFER_LOG, tables.TRANSFER_ROWS, tables.BALANCE_LOG)]
    by = ["log", "partition"]
    return with_gaps(offset_runs(reduce(DataFrame.unionByName, positions), by), by)


def restated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose figures late transfers have changed: as reported at the day's end, and as they are now.

    A transfer belongs to the UTC day of its own time, and is late when it arrived on a
    later one. Sums are exact beyond 64 bits.
    """
    day_of = lambda ms: F.expr(f"{ms} div 86400000 - IF({ms} % 86400000 < 0, 1, 0)")
    tx = decoded(tables.read_transfer_log(spark, data_dir)).withColumn("arrived", F.unix_millis("ts"))
    turnover = F.abs(F.col("amount").cast("decimal(20,0)"))
    late = F.col("late")
    total = lambda of: F.coalesce(F.sum(of), F.lit(0)).cast("decimal(38,0)")
    days = tx.withColumn("epoch_day", day_of("time")).withColumn("late", day_of("arrived") > F.col("epoch_day")).groupBy(
        "name", "epoch_day").agg(
        F.count_if(~late).alias("reported_count"), total(F.when(~late, turnover)).alias("reported_turnover"),
        F.count("*").alias("current_count"), total(turnover).alias("current_turnover"),
        F.max(F.when(late, F.col("ts"))).alias("changed_at"))
    return days.where(F.col("changed_at").isNotNull())


def peak_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's busiest 24 hours by arrival, as a basis for transfer limits."""
    changes = span_changes(decoded(tables.read_transfer_log(spark, data_dir)))
    return busiest_spans(materialized(changes, "span_changes"))
