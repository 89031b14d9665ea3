"""Written outputs: exact round trips and the strict decode's stop point."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerstream.operators import decode, enrich
from ledgerstream.plans import jobs, transfers
from ledgerstream.session import new_work_dir
from ledgerstream.sources import tables
from tests.frames import assert_same_rows


def test_published_records_round_trip(spark, sf001):
    published = jobs.publish_transfers(spark, sf001)
    assert published.where(F.col("key").isNotNull()).count() == 0
    back = published.select(
        F.col("src_partition").alias("partition"), F.col("src_offset").alias("offset"),
        F.from_json("value", "Name STRING, amount BIGINT, time BIGINT").alias("r")
    ).select("partition", "offset", F.col("r.Name").alias("name"), "r.amount", "r.time")
    rows = (tables.read_transfer_rows(spark, sf001).dropDuplicates(["partition", "offset"])
            .select("partition", "offset", "name", "amount", "time"))
    assert_same_rows(back, rows.toPandas())
    assert published.where(~F.col("value").startswith('{"Name":')).count() == 0


def test_strict_decode_stops_at_first_bad_record(spark, sf001):
    log = tables.read_transfer_log(spark, sf001)
    first = transfers.first_invalid_transfer(spark, sf001).first()
    with pytest.raises(transfers.UndecodableRecord) as err:
        transfers.validate_strict(log)
    assert f"partition {first.src_partition}, offset {first.src_offset}" in str(err.value)


def test_strict_decode_passes_clean_log(spark, sf001):
    log = tables.read_transfer_log(spark, sf001)
    parsed = transfers.D.parse_transfers(transfers.D.log_position(log))
    clean = parsed.where(F.col("reason").isNull()).select(
        F.col("src_partition").alias("partition"), F.col("src_offset").alias("offset"),
        F.col("ts").alias("timestamp"), "key", "value")
    assert transfers.validate_strict(clean).count() == clean.count()


def test_keyed_log_layout(spark, sf0001):
    """A key lies in one log partition, whose files in name order hold the records in arrival order."""
    out = new_work_dir(spark, "layout")
    jobs.rekey_to(tables.read_transfer_log(spark, sf0001), f"{out}/keyed", f"{out}/quarantine")
    home, records = {}, 0
    for folder in glob.glob(f"{out}/keyed/log_partition=*"):
        files = sorted(glob.glob(f"{folder}/*.parquet"))
        rows = [r for f in files for r in pq.ParquetFile(f).read().to_pylist()]
        arrival = [(r["ts"], r["src_partition"], r["src_offset"]) for r in rows]
        assert arrival == sorted(arrival)
        records += len(rows)
        for r in rows:
            assert home.setdefault(r["key"], folder) == folder
    assert records == transfers.rekeyed(spark, sf0001).count()


def test_decoded_and_quarantined_share_out_the_log(spark, sf0001):
    out = new_work_dir(spark, "decoded")
    log = tables.read_transfer_log(spark, sf0001)
    jobs.decode_to(log, out)
    assert {r["outcome"]: r["count"] for r in spark.read.parquet(out).groupBy("outcome").count().collect()} == {
        "decoded": transfers.decoded(log).count(), "quarantined": transfers.D.invalid_transfers(log).count()}


def test_only_odd_texts_are_carried(spark):
    """Texts that the decoded fields give exactly are left out and come back as they were. All are made up."""
    plain = ['{"Name":"Ana","amount":-5,"time":7}', '{"Name":"","amount":0,"time":0}', '{"Name":"\u00e9 x","amount":1,"time":2}']
    odd = ['{"Name":"Ana","amount":-0,"time":7}', '{"Name":"Ana", "amount":5,"time":7}', '{"Name":"a\\"b","amount":5,"time":7}',
           '{"Name":"Ana","amount":5,"time":7,"more":1}', '{"Name":"Ana","amount":"5","time":7}', '{"Name":null,"amount":5,"time":7}',
           '{"time":7,"amount":5,"Name":"Ana"}', '{"Name":"Ana","amount":5,"time":7} ']
    log = spark.sql("SELECT 0 AS partition, id AS offset, timestamp_seconds(id) AS timestamp, CAST(NULL AS STRING) AS key, "
                    "element_at(:texts, CAST(id AS INT) + 1) AS value FROM range(:n)", {"texts": plain + odd, "n": len(plain + odd)})
    tx = decode.without_plain_text(decode.valid_transfers(log, keep_value=True))
    kept = {r.src_offset: (r.value, r.whole) for r in tx.withColumn("whole", F.coalesce("value", decode.transfer_text())).collect()}
    assert [kept[i] for i in range(len(kept))] == [(None, t) for t in plain] + [(t, t) for t in odd]
    records = enrich.enriched_records(tx.selectExpr("*", "1L AS last_count", "2L AS last_balance", "'t' AS last_time")).collect()
    assert {r.src_offset: r.value for r in records}[0] == plain[0][:-1] + ',"lastBalance":{"count":1,"balance":2,"time":"t"}}'


def test_logs_and_decoded_tables_are_packed(spark, tmp_path):
    rows = spark.range(10).selectExpr("string(id % 2) AS key", "id AS at", "string(id) AS value")
    jobs.write_keyed_log(rows, str(tmp_path / "log"), ["at"])
    files = [*(tmp_path / "log").rglob("*.parquet"), *transfers.materialized(rows, "packed").inputFiles()]
    assert files and all(str(f).endswith(".zstd.parquet") for f in files)
