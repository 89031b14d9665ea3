"""Reports checked against brute-force computations over the same table."""

from __future__ import annotations

import pandas as pd
import pytest
from ledgerstream.plans import reference_sql, reports
from tests.frames import assert_same_rows, duckdb_run


def test_quarantine_summary(spark, sf001):
    from ledgerstream.plans.transfers import quarantine_invalid_transfers
    log = pd.read_parquet(f"{sf001}/transfer_log.parquet").drop_duplicates(["partition", "offset"])
    log["day"] = log["timestamp"].dt.date
    bad = quarantine_invalid_transfers(spark, sf001).toPandas().merge(
        log, left_on=["src_partition", "src_offset"], right_on=["partition", "offset"])
    expected = bad.groupby(["reason", "day"]).size().to_dict()
    assert {(r["reason"], r["day"]): r["records"] for r in reports.quarantine_summary(spark, sf001).collect()} == expected


@pytest.mark.parametrize(("report", "sql"), [
    (reports.balance_drift, reference_sql.BALANCE_DRIFT_SQL),
    (reports.daily_statements, reference_sql.DAILY_STATEMENTS_SQL),
    (reports.double_postings, reference_sql.DOUBLE_POSTINGS_SQL),
])
def test_report_equals_sql(spark, sf0001, report, sql):
    assert_same_rows(report(spark, sf0001), duckdb_run(sf0001, sql))


def test_quarantine_days_are_utc(spark, sf0001):
    expected = reports.quarantine_summary(spark, sf0001).toPandas()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert_same_rows(reports.quarantine_summary(spark, sf0001), expected)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
