"""Customer balances: the current table and the per-transfer changelog.

A customer's balance is the *gross turnover*: the sum of absolute amounts,
so a withdrawal adds to it. The state also holds the transfer count, the
time of the last-arrived transfer (``last_ms``, which moves back when a late
transfer arrives last) and the greatest transfer time (``max_ms``); both are
floored at the epoch. ``balance_time`` is ``last_ms`` as ISO-8601 UTC text.

Everything is 64-bit; a balance that would pass the greatest 64-bit value stays
there. ``ledgerstream.operators.fold32`` has the exact 32-bit
variant with silent overflow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstream.functions import floor_at_zero, iso_millis, magnitude, sum_capped
from ledgerstream.operators.running import running_state

BALANCE_COLUMNS = ["name", "txn_count", "balance", "last_ms", "max_ms", "balance_time"]


def balance_table(tx: DataFrame, order: Sequence[str], key: str = "name",
                  amount: str = "amount", time: str = "time") -> DataFrame:
    """One row per customer with its final state.

    Planned as a partial + final aggregate, so a hot customer is
    pre-aggregated on every map task before the shuffle. ``order`` fixes
    which transfer is the last one.
    """
    last = F.max_by(F.col(time), F.struct(*order))
    agg = tx.groupBy(key).agg(
        F.count(F.lit(1)).alias("txn_count"),
        sum_capped(magnitude(F.col(amount))).alias("balance"),
        floor_at_zero(last).alias("last_ms"),
        floor_at_zero(F.max(time)).alias("max_ms"))
    return agg.select(F.col(key).alias("name"), "txn_count",
                      F.col("balance").cast("bigint").alias("balance"),
                      "last_ms", "max_ms", iso_millis(F.col("last_ms")).alias("balance_time"))


def with_running_balance(tx: DataFrame, order: Sequence[str], chunk: Column | None,
                         key: str = "name", amount: str = "amount", time: str = "time",
                         dedupe_on: Sequence[str] | None = None,
                         seq_col: str | None = "seq",
                         carried: DataFrame | None = None) -> DataFrame:
    """Every transfer with its customer's state right after it.

    Adds ``txn_count`` (the 1-based arrival position, also written to
    ``seq_col`` when given), ``balance``, ``last_ms``, ``max_ms``,
    ``balance_time`` and the helper columns ``gross_before`` (the balance just
    before), ``prev_time`` and ``max_time_before`` (raw times, NULL for a
    customer's first transfer).
    ``carried`` is the state to continue from (see ``operators.running``).
    """
    state = running_state(tx, key, order, chunk, amount, time, dedupe_on, carried)
    if seq_col:
        state = state.withColumn(seq_col, F.col("position"))
    return (state
            .withColumn("txn_count", F.col("position"))
            .withColumn("balance", F.col("gross").cast("bigint"))
            .withColumn("last_ms", floor_at_zero(F.col(time)))
            .withColumn("max_ms", floor_at_zero(F.col("max_time")))
            .withColumn("balance_time", iso_millis(F.col("last_ms")))
            .drop("gross", "max_time", "position"))


def late_rows(running: DataFrame, time: str = "time") -> DataFrame:
    """Transfers dated before a transfer of the same customer that arrived
    earlier; ``lateness_ms`` is how far before (raw times, no flooring)."""
    return (running.where(F.col(time) < F.col("max_time_before"))
            .withColumn("max_before", F.col("max_time_before"))
            .withColumn("lateness_ms", F.col("max_time_before") - F.col(time)))
