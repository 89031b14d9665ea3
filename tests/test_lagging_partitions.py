"""Log partitions that lag hours behind lose nothing, and odd records are settled as documented.

All records are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerstream.functions import json_fields as J
from ledgerstream.operators import decode as D
from ledgerstream.session import new_work_dir
from ledgerstream.sources import replay
from ledgerstream.sources.tables import LOG_SCHEMA
from ledgerstream.streaming import asof
from ledgerstream.streaming import jobs as S

BASE = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def _record(partition, offset, minutes, key=None, value=None):
    value = value or f'{{"Name":"ana","amount":{10 + offset},"time":5}}'
    return partition, offset, BASE + dt.timedelta(minutes=minutes), key, value


def _arriving(spark, name, slices):
    """A log stream whose files arrive in the order of ``slices``, whatever their times."""
    folder = new_work_dir(spark, name)
    fs, _ = replay._hadoop_fs(spark, folder)
    seen = set()
    for i, rows in enumerate(slices):
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        for f in fs.listStatus(replay._hadoop_fs(spark, folder)[1]):
            if f.getPath().getName() not in seen:
                fs.setTimes(f.getPath(), 1_700_000_000_000 + 2000 * i, -1)
                seen.add(f.getPath().getName())
    return replay.read_log_stream(spark, folder)


def _run(spark, df, name):
    out = new_work_dir(spark, name)
    query = S.start_files(df, f"{out}/rows", f"{out}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{out}/rows")


LAGGING = [[_record(0, i, 200 + i) for i in range(4)], [_record(0, i, 300 + i) for i in range(4, 8)],
           [_record(1, i, i) for i in range(4)], [_record(1, i, i) for i in range(2, 6)]]


def test_every_record_lands_once(spark):
    landed = _run(spark, S.distinct_stream(_arriving(spark, "lag-in", LAGGING)), "lag-out")
    assert sorted((r["partition"], r["offset"]) for r in landed.collect()) == (
        [(0, i) for i in range(8)] + [(1, i) for i in range(6)])


def test_arrivals_stay_few_on_an_unbroken_log(spark):
    out = new_work_dir(spark, "runs-out")
    S.start_distinct(_arriving(spark, "runs-in", [*LAGGING, LAGGING[0], [_record(1, 9, 9)]]), S.batch_folder_writer(f"{out}/rows"),
                     f"{out}/arrivals", f"{out}/checkpoint").awaitTermination()
    landed = spark.read.parquet(f"{out}/rows").collect()
    assert sorted((r["partition"], r["offset"]) for r in landed) == (
        [(0, i) for i in range(8)] + [(1, i) for i in range(6)] + [(1, 9)])
    runs = spark.read.parquet(f"{out}/arrivals/batch_id=5").collect()
    assert sorted((r["partition"], r["first_offset"], r["last_offset"]) for r in runs) == [(0, 0, 7), (1, 0, 5), (1, 9, 9)]


def test_asof_join_waits_for_the_slowest_partition(spark):
    end = (-1, -1, BASE + dt.timedelta(days=3), None, None)
    published = [[_record(0, 0, -5, "ana", "v0"), _record(0, 1, 100, "ana", "v1")], [end]]
    out = new_work_dir(spark, "asof-out")
    asof.start_asof_join(_arriving(spark, "asof-tx", [*LAGGING, [end]]), _arriving(spark, "asof-pub", published),
                         {asof.TRANSFERS: [0, 1], asof.PUBLISHED: [0]}, out, S.batch_folder_writer(f"{out}/rows")).awaitTermination()
    got = spark.read.parquet(f"{out}/rows").collect()
    assert sorted((r["src_partition"], r["src_offset"], r["published_value"]) for r in got) == (
        [(0, i, "v1") for i in range(8)] + [(1, i, "v0") for i in range(6)])


def test_part_files_are_ordered_by_number():
    names = [f"part-{task:05d}-ab12-c{file:03d}.snappy.parquet" for task, file in
             [(99_999, 1), (99_999, 0), (100_000, 0), (10_001, 0), (10_001, 1000), (10_001, 999)]]
    assert [replay.file_order(n) for n in sorted(names, key=replay.file_order)] == [
        (10_001, 0), (10_001, 999), (10_001, 1000), (99_999, 0), (99_999, 1), (100_000, 0)]


def test_store_without_modification_times_is_an_error():
    class Store:
        def setTimes(self, *args):
            pass

        def getFileStatus(self, path):
            return self

        def getModificationTime(self):
            return 0

    with pytest.raises(RuntimeError, match="modification time"):
        replay._set_time(Store(), "part-0", 1_700_000_000_000)


@pytest.mark.parametrize(("value", "reason"), [
    ('{"Name":"a","amount":1,"time":2} x', D.REASON_NOT_JSON),
    ('{"Name":"a","amount":1,"time":2}{"q":1}', D.REASON_NOT_JSON),
    ('{"Name":"a","amount":1,"time":2},{"q":1}', D.REASON_NOT_JSON),
    ('{"Name":"a","amount":1,"time":2}],[{}', D.REASON_NOT_JSON),
    ('{"Name":"a","amount":1,"time":2}},{"q":{}', D.REASON_NOT_JSON),
    (' {"Name":"a", "amount":1, "time":2} ', None),
    ('{"Name":"a","amount":1,"amount":2,"time":2}', None),
])
def test_whole_text_must_be_one_object(spark, value, reason):
    row = D.parse_transfers(spark.createDataFrame([(value,)], "value string")).first()
    assert row["reason"] == reason


@pytest.mark.parametrize(("text", "number"), [
    ('"9007199254740993.5"', 9007199254740993), ('"12d"', 0), ('"-12.9"', -12), ('"1e3"', 1000), ("12.9", 12),
    ("true", 1), ("[1]", 0), ("null", 0), ('""', 0)])
def test_numbers_in_text(spark, text, number):
    df = spark.createDataFrame([(text,)], "value string")
    assert df.select(J.as_long(F.parse_json("value"))).first()[0] == number


def test_impossible_date_is_null(spark):
    rows = [('"2026-02-30T10:11:12Z"',), ('"2026-02-28T10:11:12.345Z"',)]
    got = spark.createDataFrame(rows, "value string").select(J.as_epoch_millis(F.parse_json("value"))).collect()
    assert [r[0] for r in got] == [None, 1772273472345]
