"""Accounts whose funds must not fall below zero.

Unlike the gross balance, *funds* take the sign of an amount: deposits add to them
and withdrawals take from them. Two policies are given as folds: withdrawals beyond
the funds are refused, or the bank covers what is missing.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstream.operators.fold import Composition, Fields, parallel_fold
from ledgerstream.operators.running import DAY_MS, second_chunks
from ledgerstream.plans.transfers import ARRIVAL, decoded, materialized
from ledgerstream.sources import tables

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECISION = "funds DECIMAL(38,0), before DECIMAL(38,0), paid BOOLEAN"
COVERED = "funds DECIMAL(38,0), before DECIMAL(38,0), cover DECIMAL(38,0), total_cover DECIMAL(38,0)"


def no_decision() -> Fields:
    return {"funds": 0, "before": 0, "paid": True}


def refuse_uncovered(state: Fields, row: Fields) -> Fields:
    """Carry a transfer out unless it would take more than the funds."""
    funds = state["funds"]
    paid = funds + row["amount"] >= 0
    return {"funds": funds + row["amount"] if paid else funds, "before": funds, "paid": paid}


def no_cover() -> Fields:
    return {"funds": 0, "before": 0, "cover": 0, "total_cover": 0}


def cover_missing(state: Fields, row: Fields) -> Fields:
    """Carry a transfer out and let the bank add what the funds lack."""
    left = state["funds"] + row["amount"]
    cover = max(0, -left)
    return {"funds": left + cover, "before": state["funds"], "cover": cover, "total_cover": state["total_cover"] + cover}


def _then(f: Fields, g: Fields) -> Fields:
    change, least = g["change"], g["least"]
    if f["least"] is not None:
        raised = f["least"] + change
        least = raised if least is None or raised > least else least
    return {"change": f["change"] + change, "least": least}


def _cover(f: Fields, state: Fields) -> Fields:
    left = state["funds"] + f["change"]
    funds = left if f["least"] is None else max(left, f["least"])
    return {**state, "funds": funds, "total_cover": state["total_cover"] + funds - left}


#: Covered transfers in a row change the funds by a sum but leave a least amount behind.
COVERING = Composition("change DECIMAL(38,0), least DECIMAL(38,0)", {"change": 0, "least": None},
                       lambda row: {"change": row["amount"], "least": 0}, _then, _cover)


def overdraft_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transfer for which the bank had to add money, with the funds before it and the total added so far."""
    tx = materialized(decoded(tables.read_transfer_log(spark, data_dir)), "decoded_transfers")
    covered = parallel_fold(tx, "name", ARRIVAL, second_chunks("ts", DAY_MS), no_cover, cover_missing, COVERED, COVERING,
                            ["amount"], ["src_partition", "src_offset", "amount"])
    return covered.where("cover > 0").select(
        "src_partition", "src_offset", "name", "amount", F.col("before").alias("funds"), "cover", "total_cover")

