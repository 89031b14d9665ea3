"""Carried balances, tables merged by batch, and the chain on a caller's own source and sinks.

All records are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import json

import pytest
from pyspark.sql import functions as F

from ledgerstream.operators import balance as B
from ledgerstream.operators.running import closing_totals, second_chunks
from ledgerstream.sources import tables
from ledgerstream.streaming import runs
from ledgerstream.streaming import jobs as J
from tests.frames import assert_same_rows

BASE = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
TRANSFER = "src_partition INT, src_offset BIGINT, ts TIMESTAMP, name STRING, amount BIGINT, time BIGINT"


def _transfers(spark, rows):
    return spark.createDataFrame([(0, i, BASE + dt.timedelta(seconds=i // 3), name, amount, time)
                                  for i, name, amount, time in rows], TRANSFER)


def test_balances_continue_from_carried_totals(spark):
    rows = [(i, "ana" if i % 4 else "bo", (-1) ** i * i, 50 - i if i % 5 else i) for i in range(40)]
    whole = B.with_running_balance(_transfers(spark, rows), J.ARRIVAL, second_chunks("ts")).toPandas()
    carried = spark.createDataFrame([], "name STRING, count BIGINT, gross BIGINT, max_time BIGINT, last_time BIGINT")
    parts = []
    for part in (rows[:13], rows[13:14], rows[14:]):
        batch = _transfers(spark, part)
        parts.append(B.with_running_balance(batch, J.ARRIVAL, second_chunks("ts"), carried=carried))
        carried = closing_totals(batch, "name", J.ARRIVAL, carried)
    assert_same_rows(parts[0].union(parts[1]).union(parts[2]), whole)


def _merge(spark, table, batch_id, rows):
    newest = lambda both: both.groupBy("key").agg(F.max("n").alias("n"))
    J.merge_writer(table, newest)(spark.createDataFrame(rows, "key STRING, n INT"), batch_id)


def test_no_row_window_is_keyed_by_name_alone(spark):
    """Only the windows over chunk summaries may put a whole customer into one task."""
    carried = spark.createDataFrame([], "name STRING, count BIGINT, gross BIGINT, max_time BIGINT, last_time BIGINT")
    run = B.with_running_balance(_transfers(spark, [(0, "ana", 1, 1)]), J.ARRIVAL, second_chunks("ts"), carried=carried)
    plan = run._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    by_name = [w for w in windows if "_chunk" not in w.rsplit("], [", 2)[-2]]
    assert windows and by_name
    assert all("_n0" in w or "_g0" in w or "_m0" in w or "_l0" in w for w in by_name)


def test_unusual_transfers(spark):
    amounts = [10, -10] * 5 + [100, -101, 1000, 5]
    tx = _transfers(spark, [(i, "ana", a, i) for i, a in enumerate(amounts)] + [(99, "bo", 10**6, 1)])
    got = runs.unusual_transfers(B.with_running_balance(tx, J.ARRIVAL, second_chunks("ts"))).collect()
    # 100 is exactly ten times the mean of 10; then the mean is 200 / 11, and 301 / 12.
    assert sorted((r["src_offset"], r["last_count"], r["last_balance"]) for r in got) == [(12, 12, 301)]
