"""Enrich transfers with their customer's balance.

A live lookup of a balance table that another job keeps updating gives an
answer that depends on timing. These operators fix the timing explicitly:

- ``prior``: the balance just before the transfer; a customer's first
  transfer has none and is dropped, as an inner lookup drops it;
- ``inclusive``: the balance just after the transfer;
- ``latest``: the final balance once the table has caught up with all input.

Lookups of a *published* changelog (an independent feed of balance versions)
are either against its current table or as of each transfer's arrival time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.functions import floor_at_zero, iso_millis
from ledgerstream.operators.decode import transfer_text

ENRICH_COLUMNS = ["src_partition", "src_offset", "name", "amount", "time",
                  "last_count", "last_balance", "last_time"]


def prior_from_running(running: DataFrame) -> DataFrame:
    """State after the previous transfer, from ``with_running_balance`` rows."""
    return (running.where(F.col("txn_count") > 1)
            .withColumn("last_count", F.col("txn_count") - 1)
            .withColumn("last_balance", F.col("gross_before"))
            .withColumn("last_time", iso_millis(floor_at_zero(F.col("prev_time")))))


def inclusive_from_running(running: DataFrame) -> DataFrame:
    """State after the transfer itself, from ``with_running_balance`` rows."""
    return (running.withColumn("last_count", F.col("txn_count"))
            .withColumn("last_balance", F.col("balance"))
            .withColumn("last_time", iso_millis(F.col("last_ms"))))


def latest_join(tx: DataFrame, balances: DataFrame) -> DataFrame:
    """Join transfers to the final balance table on exact name.

    A plain equi-join; the planner broadcasts the balance table only when its
    measured size is under the broadcast threshold, and otherwise shuffles
    both sides, splitting a hot customer's partition (AQE skew join).
    """
    b = balances.select(F.col("name"), F.col("txn_count").alias("last_count"),
                        F.col("balance").alias("last_balance"),
                        F.col("balance_time").alias("last_time"))
    return tx.join(b, "name", "inner")


def balance_json(count: Column, balance: Column, time_text: Column) -> Column:
    """``{"count":C,"balance":B,"time":"S"}`` with no spaces, in that order."""
    return F.to_json(F.struct(count.cast("bigint").alias("count"),
                              balance.cast("bigint").alias("balance"),
                              time_text.alias("time")))


def set_last_balance(value: Column, balance_doc: Column) -> Column:
    """Return the JSON object text ``value`` with field ``lastBalance`` set.

    Every other field, unknown ones included, is kept as written. When the
    object already has a ``lastBalance`` it is replaced through a parsed
    map; otherwise the new field is appended before the closing brace, which
    leaves the original text untouched.
    """
    # Only a text that names the field, or has an escape that could spell it, is parsed to look for it.
    doc = F.when(value.contains("lastBalance") | value.contains("\\u"), F.try_parse_json(value))
    existing = F.try_variant_get(doc, "$['lastBalance']", "variant")
    fields = F.try_variant_get(doc, "$", "map<string,variant>")
    replaced = F.to_json(F.map_concat(
        F.map_filter(fields, lambda k, v: k != F.lit("lastBalance")),
        F.create_map(F.lit("lastBalance"), F.parse_json(balance_doc))))
    appended = F.concat(F.regexp_replace(value, r"\}\s*$", ""),
                        F.lit(',"lastBalance":'), balance_doc, F.lit("}"))
    return F.when(existing.isNotNull(), replaced).otherwise(appended)


def enriched_records(enriched: DataFrame, *more: str) -> DataFrame:
    """Enriched rows as keyed JSON records, with the columns ``more`` beside.

    ``value`` is the raw text, or NULL where the fields give it (``decode.without_plain_text``).
    """
    doc = balance_json(F.col("last_count"), F.col("last_balance"), F.col("last_time"))
    return enriched.select("src_partition", "src_offset", *more, F.col("name").alias("key"),
                           set_last_balance(F.coalesce("value", transfer_text()), doc).alias("value"))


def join_current_published(tx: DataFrame, current: DataFrame) -> DataFrame:
    """Join transfers to the current published table (key -> latest value)."""
    cur = current.select(F.col("key").alias("name"),
                         F.col("partition").alias("published_partition"),
                         F.col("offset").alias("published_offset"),
                         F.col("value").alias("published_value"))
    return tx.join(cur, "name", "inner")


def asof_published(tx: DataFrame, published: DataFrame, chunk_ms: int = 1000) -> DataFrame:
    """Match each transfer with the last published record of its name
    appended at or before the transfer's ``ts``; drop the transfer when there
    is none or when that record is a deletion (NULL value).

    Both sides are unioned into one stream per name, ordered by time with
    published records first on ties, and the latest published record is
    carried forward with ``last(..., ignorenulls)``. To keep a hot name out
    of a single task the carry runs per ``(name, chunk)`` of ``chunk_ms``
    append time; each chunk starts from the last published record of the
    name's earlier chunks, found by a small window over chunk summaries.

    ``tx`` needs ``name`` and ``ts``; ``published`` needs ``key, timestamp,
    partition, offset, value`` with one row per record and no NULL keys.
    Adds ``published_partition, published_offset, published_value``.
    """
    def chunk_of(c: Column) -> Column:
        return F.floor(F.unix_millis(c) / F.lit(chunk_ms)).cast("bigint")

    rec_type = "struct<p:int,o:bigint,v:string>"
    tx_cols = tx.columns
    left = tx.select(*tx_cols, F.col("ts").alias("_t"), F.lit(1).alias("_side"),
                     F.lit(None).cast("int").alias("_p"), F.lit(None).cast("bigint").alias("_o"),
                     F.lit(None).cast(rec_type).alias("_rec"))
    right = published.select(
        *[F.lit(None).cast(tx.schema[c].dataType).alias(c) for c in tx_cols if c != "name"],
        F.col("key").alias("name"), F.col("timestamp").alias("_t"), F.lit(0).alias("_side"),
        F.col("partition").alias("_p"), F.col("offset").alias("_o"),
        F.struct(F.col("partition").alias("p"), F.col("offset").alias("o"),
                 F.col("value").alias("v")).alias("_rec"))
    both = (left.unionByName(right.select(*left.columns))
            .withColumn("_c", chunk_of(F.col("_t")))
            .repartition("name", "_c"))
    chunk_last = both.groupBy("name", "_c").agg(
        F.max_by(F.col("_rec"), F.when(F.col("_side") == 0,
                                       F.struct("_t", "_p", "_o"))).alias("_last"))
    earlier = Window.partitionBy("name").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    starts = chunk_last.select("name", "_c",
                               F.last("_last", ignorenulls=True).over(earlier).alias("_start"))
    in_chunk = (Window.partitionBy("name", "_c").orderBy("_t", "_side", "_p", "_o")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (both.join(starts, ["name", "_c"])
               .withColumn("_hit", F.coalesce(F.last("_rec", ignorenulls=True).over(in_chunk),
                                              F.col("_start"))))
    return (carried.where((F.col("_side") == 1) & F.col("_hit.v").isNotNull())
            .select(*tx_cols,
                    F.col("_hit.p").alias("published_partition"),
                    F.col("_hit.o").alias("published_offset"),
                    F.col("_hit.v").alias("published_value")))
