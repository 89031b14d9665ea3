"""Decoding of raw transfer and balance records.

A raw transfer record is JSON text, normally ``{"Name":..,"amount":..,
"time":..}``. It is *keyable* when it parses as a JSON object with a ``Name``
field, and *valid* when it also has ``amount`` and ``time`` (exact spelling
and case; a field holding JSON null or a wrong type still counts as present).
Values are coerced leniently (see ``ledgerstream.functions.json_fields``).

Invalid records are never repaired. They carry a ``reason`` for the first
check they fail, in this order: null value, empty value, not JSON, not a JSON
object, missing Name, missing amount, missing time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstream.functions import json_fields as J

REASON_NULL = "null value"
REASON_EMPTY = "empty value"
REASON_NOT_JSON = "not valid JSON"
REASON_NOT_OBJECT = "not a JSON object"
REASON_NO_NAME = "missing field Name"
REASON_NO_AMOUNT = "missing field amount"
REASON_NO_TIME = "missing field time"

# The producer's own form: {"Name":"...","amount":N,"time":N} with no spaces,
# a name without escapes or control characters and integers without leading
# zeros. Such text is valid JSON whose fields read exactly as the groups say.
CANONICAL_TRANSFER = (r'^\{"Name":"([^"\\\x00-\x1f]*)",'
                      r'"amount":(-?(?:0|[1-9][0-9]{0,17})),'
                      r'"time":(-?(?:0|[1-9][0-9]{0,17}))\}$')


def _shape_reason(value: Column, doc: Column) -> Column:
    """Reason a value is not a JSON object, or NULL when it is one."""
    return (F.when(value.isNull(), F.lit(REASON_NULL))
            .when(value == "", F.lit(REASON_EMPTY))
            .when(doc.isNull(), F.lit(REASON_NOT_JSON))
            .when(~J.looks_like_object(value), F.lit(REASON_NOT_OBJECT)))


def parse_transfers(log: DataFrame, value_col: str = "value") -> DataFrame:
    """Add lenient transfer fields and a validity reason to log rows.

    Adds ``name``, ``amount``, ``time`` (meaningful for valid rows),
    ``keyable`` and ``reason`` (NULL for valid records); the input columns
    are kept.

    Records in the producer's own form (``CANONICAL_TRANSFER``, nearly all
    of them) are read with one anchored pattern and never parsed; the others
    are parsed once into a VARIANT, each field looked up once, in a
    projection. The derived fields come out of an ``inline`` generator,
    which filters on them cannot be pushed beneath, so a later
    ``where(reason IS NULL)`` does not re-parse the document.
    """
    value = F.col(value_col)
    canonical = F.col("_canonical")
    lookups = (log.withColumn("_canonical", F.coalesce(value.rlike(CANONICAL_TRANSFER),
                                                       F.lit(False)))
               .withColumn("_parsed", F.when(~canonical, J.parse(value)))
               .withColumn("_doc", J.document(F.col("_parsed")))
               .withColumn("_name", J.field(F.col("_doc"), "Name"))
               .withColumn("_amount", J.field(F.col("_doc"), "amount"))
               .withColumn("_time", J.field(F.col("_doc"), "time"))
               .withColumn("_name_s", F.try_variant_get(F.col("_name"), "$", "string")))
    name_v, amount_v, time_v = F.col("_name"), F.col("_amount"), F.col("_time")
    shape = _shape_reason(value, F.col("_doc"))
    reason = (F.when(canonical, F.lit(None).cast("string"))
              .when(shape.isNotNull(), shape)
              .when(name_v.isNull(), F.lit(REASON_NO_NAME))
              .when(amount_v.isNull(), F.lit(REASON_NO_AMOUNT))
              .when(time_v.isNull(), F.lit(REASON_NO_TIME)))
    # In the canonical form the name holds no quote, so the first '","amount":'
    # and '"amount":' and the last '"time":' are the field delimiters.
    canon_name = F.substring_index(F.substring_index(value, '","amount":', 1), '{"Name":"', -1)
    canon_amount = F.substring_index(F.substring_index(value, ',"time":', 1), '"amount":', -1)
    canon_time = F.substring_index(F.substring_index(value, '"time":', -1), "}", 1)
    derived = F.struct(
        reason.alias("reason"),
        F.when(canonical, canon_name).otherwise(J.as_text(name_v, F.col("_name_s"))).alias("name"),
        F.when(canonical, canon_amount.cast("bigint")).otherwise(J.as_long(amount_v))
        .alias("amount"),
        F.when(canonical, canon_time.cast("bigint")).otherwise(J.as_long(time_v)).alias("time"))
    return (lookups
            .select(*[F.col(c) for c in log.columns], F.inline(F.array(derived)))
            .withColumn("keyable", F.col("reason").isNull()
                        | F.col("reason").isin(REASON_NO_AMOUNT, REASON_NO_TIME)))


def log_position(log: DataFrame) -> DataFrame:
    """Rename log position columns to the ``src_`` names used downstream."""
    return (log.withColumnRenamed("partition", "src_partition")
               .withColumnRenamed("offset", "src_offset")
               .withColumnRenamed("timestamp", "ts"))


def valid_transfers(log: DataFrame, keep_value: bool = False) -> DataFrame:
    """Valid transfers of a raw log (copies not removed).

    Columns: ``src_partition, src_offset, ts, name, amount, time`` and, with
    ``keep_value``, the raw ``value`` text.
    """
    cols = ["src_partition", "src_offset", "ts", "name", "amount", "time"]
    if keep_value:
        cols.append("value")
    parsed = parse_transfers(log_position(log))
    return parsed.where(F.col("reason").isNull()).select(*cols)


def transfer_text() -> Column:
    """The text of a transfer in the producer's own form, from its decoded fields."""
    number = lambda c: F.col(c).cast("string")
    return F.concat(F.lit('{"Name":"'), "name", F.lit('","amount":'), number("amount"), F.lit(',"time":'), number("time"), F.lit("}"))


def without_plain_text(tx: DataFrame) -> DataFrame:
    """Transfers with ``value`` left out (NULL) where ``transfer_text`` gives exactly the same text.

    Shuffles and tables then carry only the texts that say more than their fields.
    """
    value = F.col("value")
    return tx.withColumn("value", F.when(~value.eqNullSafe(transfer_text()), value))


def invalid_transfers(log: DataFrame) -> DataFrame:
    """Quarantine rows: ``src_partition, src_offset, value, reason``."""
    parsed = parse_transfers(log_position(log))
    return (parsed.where(F.col("reason").isNotNull())
            .select("src_partition", "src_offset", "value", "reason")
            .dropDuplicates(["src_partition", "src_offset"]))


def unkeyable_transfers(log: DataFrame) -> DataFrame:
    """Records that cannot be keyed by Name, with a reason."""
    parsed = parse_transfers(log_position(log))
    return (parsed.where(~F.col("keyable"))
            .select("src_partition", "src_offset", "value", "reason")
            .dropDuplicates(["src_partition", "src_offset"]))


def keyed_transfers(log: DataFrame) -> DataFrame:
    """Key records by the text of their Name field, value unchanged.

    Columns: ``src_partition, src_offset, ts, key, value``; one row per
    keyable record (missing amount or time does not stop keying).
    """
    parsed = parse_transfers(log_position(log))
    return (parsed.where(F.col("keyable"))
            .select("src_partition", "src_offset", "ts",
                    F.col("name").alias("key"), "value"))


def decode_balances(log: DataFrame) -> DataFrame:
    """Decode published balance records into typed rows.

    Columns: ``partition, offset, timestamp, key, deleted, count, balance,
    time_ms``. ``count`` and ``balance`` use the lenient integer coercion and
    are NULL when the record is a deletion or not a JSON object; ``time_ms``
    takes an integer or ISO-8601 UTC text and is NULL otherwise.
    """
    value = F.col("value")
    count_v = J.field(F.col("_doc"), "count")
    balance_v = J.field(F.col("_doc"), "balance")
    time_v = J.field(F.col("_doc"), "time")
    return (log.withColumn("_parsed", F.when(J.looks_like_object(value), J.parse(value)))
            .withColumn("_doc", J.document(F.col("_parsed")))
            .select("partition", "offset", "timestamp", "key",
                    value.isNull().alias("deleted"),
                    F.when(F.col("_doc").isNotNull(), J.as_long(count_v)).alias("count"),
                    F.when(F.col("_doc").isNotNull(), J.as_long(balance_v)).alias("balance"),
                    F.when(F.col("_doc").isNotNull(), J.as_epoch_millis(time_v)).alias("time_ms")))
