"""Erasing customers and moving totals, on the test tables and on small rows made up here."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerstream.operators.spans import busiest_spans, span_changes
from ledgerstream.plans import erasure
from ledgerstream.session import new_work_dir
from ledgerstream.sources import tables


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_cleaned_logs_keep_all_other_records(spark, folder, request):
    data_dir, out = request.getfixturevalue(folder), new_work_dir(spark, "cleaned")
    erasure.erase_customers_to(spark, data_dir, out)
    removed = spark.read.parquet(f"{out}/removed")
    assert removed.count() > 0
    for name in (tables.TRANSFER_LOG, tables.TRANSFER_ROWS, tables.BALANCE_LOG):
        before, after = (spark.read.parquet(tables.table_path(d, name)) for d in (data_dir, out))
        gone = removed.where(f"log = '{name}'").select("partition", "offset")
        expected = before.join(gone, ["partition", "offset"], "left_anti").select(*before.columns)
        assert after.columns == before.columns
        assert after.exceptAll(expected).isEmpty() and expected.exceptAll(after).isEmpty()
    assert erasure.forget_customers(spark, out).isEmpty()


@pytest.mark.parametrize("chunk_micros", [1_000_000, 60_000_000, 10**15])
def test_busiest_span(spark, chunk_micros):
    start = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
    hours = lambda h: start + dt.timedelta(hours=h)
    rows = [("ana", hours(0), 50), ("ana", hours(24), -30),  # exactly a day apart: never in one span
            ("ana", hours(24), -15), ("ana", hours(47), 0), ("ana", hours(60), 50),
            ("bo", hours(0), -2**63), ("bo", hours(1), -2**63), ("cy", hours(0), 0)]
    tx = spark.createDataFrame(rows, "name string, ts timestamp, amount long")
    got = busiest_spans(span_changes(tx), chunk_micros).selectExpr(
        "name", "cast(peak_turnover as string)", "unix_seconds(peak_at)", "peak_count").collect()
    seconds = lambda h: int(hours(h).timestamp())
    assert sorted(map(tuple, got)) == [("ana", "50", seconds(0), 1), ("bo", str(2**64), seconds(1), 2), ("cy", "0", seconds(0), 1)]


def test_no_moments_no_spans(spark):
    assert busiest_spans(span_changes(spark.createDataFrame([], "name string, ts timestamp, amount long"))).isEmpty()


def test_few_chunks_for_customers_with_few_transfers(spark):
    """A transfer an hour must not leave a summary row for each of them."""
    tx = spark.sql("SELECT 'ana' AS name, timestamp_seconds(3600 * id) AS ts, id AS amount FROM range(240)")
    changes = span_changes(tx)
    plan = busiest_spans(changes)._jdf.queryExecution().optimizedPlan().toString()
    assert "/ 8.64E10" in plan and busiest_spans(changes).first()["peak_turnover"] == sum(range(216, 240))
