"""Physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from ledgerstream.plans import jobs, published, reports, transfers


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [transfers.balance_table, transfers.running_balance,
                                 transfers.enrich_prior, published.enrich_asof_published,
                                 reports.peak_turnover])
def test_batch_jobs_stay_in_the_jvm(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_json_is_parsed_once_per_scan(spark, sf0001):
    plan = plan_of(transfers.balance_table(spark, sf0001))
    scans = plan.count("FileScan parquet")
    assert plan.count("parseJson") == scans


def test_balance_table_pre_aggregates_before_shuffle(spark, sf0001):
    plan = plan_of(transfers.balance_table(spark, sf0001))
    assert "partial_count" in plan and "partial_try_sum" in plan and "partial_max_by" in plan


@pytest.mark.parametrize("job", [transfers.running_balance, reports.peak_turnover])
def test_row_window_is_keyed_by_name_and_chunk(spark, sf0001, job):
    """Windows over a whole customer see one row per chunk; rows are only sorted within a chunk."""
    plan = plan_of(job(spark, sf0001))
    windows = re.findall(r"Window \[.*\], \[([^\]]*)\], \[([^\]]*)\]", plan)
    assert any("chunk" in keys for keys, _ in windows), plan
    for keys, order in windows:
        assert "chunk" in keys or order.startswith(("_chunk", "chunk")), (keys, order)


def test_stored_transfers_are_not_shuffled_again(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as when the summaries are large
    try:
        plan = plan_of(jobs.stored_running_balance(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "src_offset" in line)
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    above, level = [], depth(lines[scan])
    for line in reversed(lines[:scan]):
        if depth(line) < level:
            above.append(line)
            level = depth(line)
    assert any("Window" in line for line in above) and not any("Exchange" in line for line in above), plan
