"""Changelog operations on a keyed log of balance versions.

A changelog record has a key, a value (NULL meaning *delete this key*) and a
position. A key's records are ordered by ``timestamp, partition, offset``
(a key can be spread over several log partitions).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOG_ORDER = ["timestamp", "partition", "offset"]
TABLE_COLUMNS = ["key", "value", "partition", "offset", "timestamp"]


def compact(log: DataFrame, order: Sequence[str] = LOG_ORDER) -> DataFrame:
    """The last record of every non-NULL key, deletion markers kept.

    One ``max_by`` aggregate, planned as partial + final aggregation, so
    a hot key is reduced on every map task before the shuffle; record copies
    need no separate removal because they are identical.
    """
    rec = F.struct(*[F.col(c) for c in TABLE_COLUMNS])
    last = (log.where(F.col("key").isNotNull())
            .groupBy("key")
            .agg(F.max_by(rec, F.struct(*order)).alias("_r")))
    return last.select(*[F.col(f"_r.{c}").alias(c) for c in TABLE_COLUMNS])


def current_table(log: DataFrame, order: Sequence[str] = LOG_ORDER) -> DataFrame:
    """Latest value per key, where a NULL value deletes the key."""
    return compact(log, order).where(F.col("value").isNotNull())


def previous_in_key(df: DataFrame, key: str, order: Sequence[str], chunk: Column,
                    cols: Sequence[str]) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``cols``: the value on the key's
    previous row in ``order``, and ``has_prev``.

    The lag runs per ``(key, chunk)``; a chunk's first row takes the values of
    the last row of the key's previous non-empty chunk, from a small window
    over chunk summaries, so a hot key is not processed by a single task.
    """
    order = list(order)
    rows = df.withColumn("_c", chunk).repartition(key, "_c")
    payload = F.struct(*[F.col(c).alias(c) for c in cols])
    summary = rows.groupBy(key, "_c").agg(F.max_by(payload, F.struct(*order)).alias("_last"))
    by_chunk = Window.partitionBy(key).orderBy("_c")
    starts = summary.select(key, "_c", F.lag("_last").over(by_chunk).alias("_start"))
    in_chunk = Window.partitionBy(key, "_c").orderBy(*order)
    out = rows.join(starts, [key, "_c"])
    first = F.row_number().over(in_chunk) == 1
    out = out.withColumn("_first", first)
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_first"), F.col(f"_start.{c}"))
                             .otherwise(F.lag(c).over(in_chunk)))
    out = out.withColumn("has_prev", ~F.col("_first") | F.col("_start").isNotNull())
    return out.drop("_c", "_start", "_first")


def drop_repeated_versions(log: DataFrame, chunk_ms: int = 1000) -> DataFrame:
    """Remove landing copies and consecutive identical versions of a key.

    A record is dropped when its key is not NULL and its value equals (as
    text, two NULLs counting as equal) the value of the key's previous record.
    Non-consecutive repeats and NULL-key records are kept.
    """
    records = log.dropDuplicates(["partition", "offset"])
    keyed = records.where(F.col("key").isNotNull())
    chunk = F.floor(F.unix_millis(F.col("timestamp")) / F.lit(chunk_ms)).cast("bigint")
    with_prev = previous_in_key(keyed, "key", LOG_ORDER, chunk, ["value"])
    kept = with_prev.where(~(F.col("has_prev") & F.col("value").eqNullSafe(F.col("prev_value"))))
    cols = ["partition", "offset", "timestamp", "key", "value"]
    return kept.select(*cols).unionByName(
        records.where(F.col("key").isNull()).select(*cols))


def value_spans(log: DataFrame, chunk_ms: int = 3_600_000) -> DataFrame:
    """``key, value, valid_from, valid_to`` for each longest span of time in which a key keeps its value.

    ``valid_to`` is NULL where the value still holds. A deleted key has no value until it
    comes back. Of versions with equal timestamps only the last one ever held. Records
    without a key are left out and copies change nothing.
    """
    moment = F.unix_micros("timestamp")
    chunk = lambda at: F.floor(at / F.lit(1000 * chunk_ms)).cast("bigint")
    held = log.where(F.col("key").isNotNull()).groupBy("key", "timestamp").agg(
        F.max_by("value", F.struct("partition", "offset")).alias("value"))
    changes = previous_in_key(held, "key", ["timestamp"], chunk(moment), ["value"]).where(
        ~(F.col("has_prev") & F.col("value").eqNullSafe(F.col("prev_value")))).select("key", "value", "timestamp")
    # Read backwards, the change before a change is the one that ends it.
    ended = previous_in_key(changes.withColumn("_back", -moment), "key", ["_back"], chunk(-moment), ["timestamp"])
    return ended.where(F.col("value").isNotNull()).select(
        "key", "value", F.col("timestamp").alias("valid_from"), F.col("prev_timestamp").alias("valid_to"))
