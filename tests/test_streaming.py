"""Streaming jobs give the same final result as their batch jobs.

The log is replayed in micro-batches of a few thousand records, so per-name
state has to carry across batches for the results to agree.
"""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerstream.plans import published, transfers
from ledgerstream.plans.jobs import publish_transfers
from ledgerstream.sources import replay, tables
from ledgerstream.streaming import jobs, runs
from tests.frames import assert_same_rows

PAIRS = {
    "stream_running_balance": (runs.stream_running_balance, transfers.running_balance),
    "stream_decode_transfers": (runs.stream_decode_transfers, transfers.decode_transfers),
    "stream_enrich_prior": (runs.stream_enrich_prior, transfers.enrich_prior),
    "stream_balance_updates": (runs.stream_balance_updates, transfers.balance_table),
    "publish_current_balances": (runs.publish_current_balances, transfers.balance_table),
    "stream_changelog_to_table": (runs.stream_changelog_to_table, published.changelog_to_table),
    "stream_compact_changelog": (runs.stream_compact_changelog, published.compact_changelog),
    "stream_rekey": (runs.stream_rekey, transfers.rekeyed),
    "stream_publish_transfers": (runs.stream_publish_transfers, publish_transfers),
    "stream_enrich_asof_published": (runs.stream_enrich_asof_published,
                                     published.enrich_asof_published),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_stream_equals_batch(spark, sf0001, name):
    stream_job, batch_job = PAIRS[name]
    expected = batch_job(spark, sf0001).toPandas()
    assert_same_rows(stream_job(spark, sf0001), expected)


def test_land_transfer_log_is_distinct_input(spark, sf0001):
    landed = runs.land_transfer_log(spark, sf0001)
    raw = spark.read.parquet(f"{sf0001}/transfer_log.parquet").distinct()
    assert_same_rows(landed, raw.toPandas())


def test_a_long_log_takes_few_micro_batches_in_order(spark, tmp_path):
    log = spark.range(2000).selectExpr("int(id % 3) AS partition", "id AS offset", "timestamp_seconds(id) AS timestamp",
                                       "string(null) AS key", "string(id) AS value")
    log.write.parquet(tables.table_path(str(tmp_path), tables.TRANSFER_LOG))
    work = runs.stage(spark, str(tmp_path), tables.TRANSFER_LOG, "long-log", records=5)
    seen = []
    jobs.start_batches(runs.log_stream(spark, work), lambda rows, batch_id: seen.append([r["offset"] for r in rows.collect()]),
                       f"{work}/checkpoint").awaitTermination()
    assert 1 < len(seen) <= replay.MOST_SLICES
    assert [sorted(batch) for batch in seen] == [list(range(min(b), max(b) + 1)) for b in seen]
    assert sorted(o for batch in seen for o in batch) == list(range(2000))
    assert all(max(a) < min(b) for a, b in zip(seen, seen[1:]))


@pytest.mark.parametrize("keep_value", [False, True])
def test_streams_keep_only_texts_that_are_needed(spark, tmp_path, monkeypatch, keep_value):
    """The records are made up; the last one is broken on purpose."""
    texts = ['{"Name":"Ana","amount":-5,"time":7}', '{"Name":"Ana","amount":5,"time":8,"more":1}', '{"Name":']
    log = spark.createDataFrame([(0, i, dt.datetime(2026, 3, 1), None, t) for i, t in enumerate(texts)] * 2, tables.LOG_SCHEMA)
    log.write.parquet(tables.table_path(str(tmp_path), tables.TRANSFER_LOG))
    work = runs.stage(spark, str(tmp_path), tables.TRANSFER_LOG, "texts")
    held, rows = [], []
    quarantine_rows = jobs.quarantine_rows
    monkeypatch.setattr(jobs, "quarantine_rows", lambda new: held.extend(new.collect()) or quarantine_rows(new))
    runs.start_transfers(spark, work, lambda new, batch_id: rows.extend(new.collect()), "texts", keep_value).awaitTermination()
    assert {r["src_offset"]: r["value"] for r in held} == {0: None, 1: texts[1] if keep_value else None, 2: texts[2]}
    assert sorted((r["src_offset"], r["name"], r["amount"], r["time"]) for r in rows) == [(0, "Ana", -5, 7), (1, "Ana", 5, 8)]
    assert [r["value"] for r in spark.read.parquet(f"{work}/quarantine").collect()] == [texts[2]]


def test_rekeyed_texts_stay_as_written(spark, tmp_path):
    """The records are made up; the last one is broken on purpose."""
    texts = ['{"Name":"Ana","amount":-5,"time":7}', '{"Name":"Ana", "amount":5}', '{"Name":null,"amount":1,"time":2}', None, '{"Name":']
    log = spark.createDataFrame([(0, i, dt.datetime(2026, 3, 1), None, t) for i, t in enumerate(texts)], tables.LOG_SCHEMA)
    log.write.parquet(tables.table_path(str(tmp_path), tables.TRANSFER_LOG))
    assert {r["src_offset"]: r["value"] for r in runs.stream_rekey(spark, str(tmp_path)).collect()} == dict(enumerate(texts[:3]))
