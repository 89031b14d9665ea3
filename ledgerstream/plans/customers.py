"""Balances beyond one exact name and one unbroken log: merged spellings and recovery."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerstream.functions import add_capped, floor_at_zero, magnitude, sum_capped
from ledgerstream.operators import decode as D
from ledgerstream.plans.published import keyed_balance_records
from ledgerstream.plans.transfers import ARRIVAL, decoded
from ledgerstream.sources import tables

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def same_customer(name: str) -> str:
    """What all spellings of a name have in common: lower case, NFC, single spaces within."""
    return re.sub(" +", " ", unicodedata.normalize("NFC", name.lower())).strip(" ")


@F.pandas_udf(StringType())
def customer_of(names: pd.Series) -> pd.Series:
    """``same_customer`` as a column; Spark has no function for Unicode normal forms."""
    return names.map(same_customer)


def consolidated_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """One balance per real customer, over all spellings of its name.

    Transfers are summed up per exact name first, so only one row per name is
    normalised and a hot customer is reduced before any shuffle. ``main_name`` is the
    spelling with the most transfers, on a tie the first by code point.
    """
    last = F.max(F.struct(*ARRIVAL, "time"))
    names = decoded(tables.read_transfer_log(spark, data_dir)).groupBy("name").agg(
        F.count("*").alias("n"), sum_capped(magnitude(F.col("amount"))).alias("gross"), last.alias("last"))
    return (names.withColumn("customer", customer_of("name")).groupBy("customer")
            .agg(F.count("*").alias("spellings"),
                 F.min(F.struct(-F.col("n"), "name"))["name"].alias("main_name"),
                 F.sum("n").alias("txn_count"), sum_capped(F.col("gross")).alias("balance"),
                 floor_at_zero(F.max("last")["time"]).alias("last_ms")))


def recover_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances restored from the published changelog, plus the transfers appended since.

    A name's last readable record is its saved state; a deletion saves nothing, but
    transfers before it still do not count. Without any record all transfers count.
    """
    readable = D.decode_balances(keyed_balance_records(spark, data_dir)).where("deleted OR count IS NOT NULL")
    saved = readable.groupBy(F.col("key").alias("name")).agg(
        F.max(F.struct("timestamp", "partition", "offset", "deleted", "count", "balance", "time_ms")).alias("saved"))
    # The join is by name, where Spark splits a hot customer's rows; the sums start before the next shuffle.
    since = (decoded(tables.read_transfer_log(spark, data_dir)).join(saved, "name", "left")
             .where(F.col("saved").isNull() | (F.col("ts") >= F.col("saved.timestamp")))
             .groupBy("name").agg(F.count("*").alias("added"), sum_capped(magnitude(F.col("amount"))).alias("gross"),
                                  F.max_by("time", F.struct(*ARRIVAL)).alias("last")))
    kept = saved.where("NOT saved.deleted").select("name", "saved.count", "saved.balance", "saved.time_ms")
    zero = F.lit(0).cast("bigint")
    return since.join(kept, "name", "full").select(
        "name", F.coalesce("added", zero).alias("added"),
        (F.coalesce("count", zero) + F.coalesce("added", zero)).alias("txn_count"),
        F.when(F.col("added").isNull(), F.col("balance"))
        .otherwise(add_capped(magnitude(F.coalesce("balance", zero)), F.col("gross"))).alias("balance"),
        F.when(F.col("added").isNull(), F.col("time_ms")).otherwise(floor_at_zero(F.col("last"))).alias("last_ms"))
