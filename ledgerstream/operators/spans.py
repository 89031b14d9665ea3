"""Totals over moving spans of time, safe for hot keys.

A range window per customer would sort all of a customer's rows in one task. Here each
transfer is two changes of a running total instead: its amount enters when it arrives
and leaves when the span has passed. Changes at one moment are added up before the
shuffle, and the running total is a prefix scan over chunks of time, so no task holds
more than one chunk of a customer and a row for each of its chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def span_changes(tx: DataFrame, span_micros: int = MICROS_PER_DAY) -> DataFrame:
    """``name, at, arrives, amount, records``: how a span's total changes at each moment.

    ``arrives`` tells whether a transfer arrives then, or some only leave. Amounts are
    absolute and exact beyond 64 bits.
    """
    at, moved = F.unix_micros("ts"), F.abs(F.col("amount").cast("decimal(20,0)"))
    change = lambda at, arrives, amount, records: F.struct(
        at.alias("at"), F.lit(arrives).alias("arrives"), amount.alias("amount"), F.lit(records).alias("records"))
    both = F.array(change(at, True, moved, 1), change(at + span_micros, False, -moved, -1))
    return tx.select("name", F.inline(both)).groupBy("name", "at").agg(
        F.bool_or("arrives").alias("arrives"), F.sum("amount").alias("amount"), F.sum("records").alias("records"))


def busiest_spans(changes: DataFrame, chunk_micros: int = MICROS_PER_DAY) -> DataFrame:
    """``name, peak_turnover, peak_at, peak_count``: the span of each name in which most was moved.

    A span ends with a transfer, at ``peak_at``, and holds all that arrive at that moment;
    of equal spans the earliest counts. ``changes`` are read twice, so they should be a
    written table.
    """
    rows = changes.withColumn("chunk", F.floor(F.col("at") / chunk_micros))
    earlier = Window.partitionBy("name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("name", "chunk").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    chunks = rows.groupBy("name", "chunk").agg(F.sum("amount").alias("amount"), F.sum("records").alias("records"))
    starts = chunks.select("name", "chunk", *(
        F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("amount", "records")))
    total = lambda c: F.col(f"{c}_before") + F.sum(c).over(upto)
    spans = rows.join(starts, ["name", "chunk"]).select(
        "name", "at", "arrives", total("amount").cast("decimal(38,0)").alias("turnover"), total("records").alias("count"))
    peak = spans.where("arrives").groupBy("name").agg(
        F.max(F.struct("turnover", (-F.col("at")).alias("back"), "count")).alias("peak"))
    return peak.select("name", F.col("peak.turnover").alias("peak_turnover"),
                       F.timestamp_micros(-F.col("peak.back")).alias("peak_at"), F.col("peak.count").alias("peak_count"))
