"""Per-key running state in arrival order, safe for hot keys.

The balance changelog needs, for every transfer, the state of its customer
right after it: position, running gross sum, running maximum time, and the
previous transfer's time. A window partitioned by customer alone would put a
hot customer (a third of all rows, say) into a single task. Instead each
key's rows are cut into *chunks*, contiguous ranges of the arrival order
(a second or a day of append time, say):

1. each chunk is summarised (count, gross sum, max time, last time) by a
   partial + final aggregate, so a hot key is pre-aggregated before the
   shuffle; a small window over the chunk summaries, ordered by chunk, gives
   each chunk the totals of all earlier chunks of its key;
2. the rows are joined to those prefix totals on ``(key, chunk)``, which
   hash-partitions them once, and a window over ``(key, chunk)`` adds the
   in-chunk running values.

The input is read twice (rows and summaries), so it should be cheap to
read: a written table of decoded transfers rather than raw JSON.

A hot key thus spreads over as many tasks as it has chunks, and the only
window over a whole key runs on chunk summaries, not rows. The chunk
expression must be non-decreasing in the order columns.

A stream continues from the totals of earlier micro-batches: ``running_state``
takes them as one more chunk before all others, and ``closing_totals`` gives the
totals to carry on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.functions import add_capped, magnitude, sum_capped

CHUNK = "_chunk"
DAY_MS = 86_400_000  # most customers have few transfers a day, so day chunks leave few summaries; a hot one still has many days
BEFORE_ALL = -2**63  # the chunk that holds carried totals
TOTALS = ["count", "gross", "max_time", "last_time"]


def second_chunks(ts_col: str = "ts", width_ms: int = 1000) -> Column:
    """Chunk by append time: ``width_ms`` milliseconds per chunk."""
    return F.floor(F.unix_millis(F.col(ts_col)) / F.lit(width_ms)).cast("bigint")


def number_chunks(col: str, width: int = 4096) -> Column:
    """Chunk by a numeric leading order column, ``width`` values per chunk."""
    return F.floor(F.col(col) / F.lit(width)).cast("bigint")


def running_state(df: DataFrame, key: str, order: Sequence[str], chunk: Column | None,
                  amount: str = "amount", time: str = "time",
                  dedupe_on: Sequence[str] | None = None,
                  carried: DataFrame | None = None) -> DataFrame:
    """Add running per-key state to every row.

    Added columns:

    - ``position``: 1-based position of the row within its key, in ``order``;
    - ``gross``: sum of ``abs(amount)`` over the key's rows up to this one, and
      ``gross_before`` without it; both stop at the greatest 64-bit value;
    - ``max_time``: greatest raw ``time`` up to and including this row;
    - ``max_time_before``: greatest raw ``time`` of earlier rows (NULL first);
    - ``prev_time``: raw ``time`` of the previous row (NULL first).

    ``dedupe_on`` names columns that identify a record; copies (rows equal in
    them, and hence in every column) are counted once. ``key`` must not be
    NULL. Without ``chunk`` the column ``CHUNK`` of ``df`` is taken as it is stored, so
    a table bucketed by ``key`` and ``CHUNK`` is not shuffled. ``carried`` (``key`` and ``TOTALS``, one row per key) is the state
    that rows continue from.
    """
    order = list(order)
    # A non-nullable chunk keeps join-inferred null filters out of the scan.
    rows = df if chunk is None else df.withColumn(CHUNK, F.coalesce(chunk, F.lit(0).cast("bigint")))
    if dedupe_on:
        # Copies share (key, chunk): remove them inside the one exchange.
        rows = rows.repartition(key, CHUNK).dropDuplicates([key, CHUNK, *dedupe_on])
    absamt = magnitude(F.col(amount))
    stats = rows.groupBy(key, CHUNK).agg(
        F.count(F.lit(1)).alias("_n"),
        sum_capped(absamt).alias("_g"),
        F.max(time).alias("_mt"),
        F.max_by(F.col(time), F.struct(*order)).alias("_lt"))
    if carried is not None:
        stats = stats.unionByName(carried.select(
            key, F.lit(BEFORE_ALL).alias(CHUNK), F.col("count").alias("_n"), F.col("gross").alias("_g"),
            F.col("max_time").alias("_mt"), F.col("last_time").alias("_lt")))
    by_chunk = Window.partitionBy(key).orderBy(CHUNK)
    earlier = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    prefix = stats.select(
        key, CHUNK,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n0"),
        F.when(F.row_number().over(by_chunk) == 1, 0).otherwise(sum_capped(F.col("_g"), earlier)).alias("_g0"),
        F.max("_mt").over(earlier).alias("_m0"),
        F.lag("_lt").over(by_chunk).alias("_l0"))
    in_chunk = Window.partitionBy(key, CHUNK).orderBy(*order)
    first = F.row_number().over(in_chunk) == 1
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    joined = rows.join(prefix, [key, CHUNK])
    return (joined
            .withColumn("position", F.col("_n0") + F.row_number().over(in_chunk))
            .withColumn("gross_before", F.when(first, F.col("_g0")).otherwise(
                add_capped(F.col("_g0"), sum_capped(absamt, before))))
            .withColumn("gross", add_capped(F.col("gross_before"), absamt))
            .withColumn("max_time", F.greatest(F.col("_m0"), F.max(time).over(upto)))
            .withColumn("max_time_before",
                        F.greatest(F.col("_m0"), F.max(time).over(before)))
            .withColumn("prev_time", F.coalesce(F.lag(time).over(in_chunk), F.col("_l0")))
            .drop("_n0", "_g0", "_m0", "_l0", CHUNK))


def closing_totals(df: DataFrame, key: str, order: Sequence[str], carried: DataFrame,
                   amount: str = "amount", time: str = "time") -> DataFrame:
    """The state of every key of ``carried`` and ``df`` after the last row of ``df``."""
    new = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("count"), sum_capped(magnitude(F.col(amount))).alias("gross"),
        F.max(time).alias("max_time"), F.max_by(F.col(time), F.struct(*order)).alias("last_time"))
    both = (new.withColumn("_new", F.lit(1))
            .unionByName(carried.select(key, *TOTALS).withColumn("_new", F.lit(0))))
    return both.groupBy(key).agg(
        F.sum("count").alias("count"), sum_capped(F.col("gross")).alias("gross"),
        F.max("max_time").alias("max_time"), F.max_by("last_time", "_new").alias("last_time"))
