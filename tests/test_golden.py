"""Worked examples with small hand-built inputs (all rows are made up here).

They pin down the exact semantics: gross balances, last-arrived time,
epoch flooring, ISO time text, enrichment timing modes, 32-bit overflow,
lenient JSON coercion and changelog deletes.
"""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerstream.operators import balance as B
from ledgerstream.operators import changelog as C
from ledgerstream.operators import decode as D
from ledgerstream.operators import enrich as E
from ledgerstream.operators.running import second_chunks

ARRIVAL = ["ts", "src_partition", "src_offset"]
BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

# (seq, name, amount, time) in arrival order; invented customers.
RUNNING_ROWS = [
    (0, "ana", 100, 1700000000000),
    (1, "bo", 50, 1700000000120),
    (2, "ana", -30, 1700000002500),
    (3, "ana", 5, 1700000001000),
    (4, "bo", 50, 1700000000120),
    (5, "Ana", 0, -5),
]


def transfers(spark, rows, step_seconds=1):
    data = [(0, seq, BASE + dt.timedelta(seconds=step_seconds * seq), name, amount, time)
            for seq, name, amount, time in rows]
    return spark.createDataFrame(
        data, "src_partition INT, src_offset BIGINT, ts TIMESTAMP, name STRING, "
              "amount BIGINT, time BIGINT")


@pytest.mark.parametrize("chunk_ms", [1000, 3_600_000])
def test_running_balance(spark, chunk_ms):
    tx = transfers(spark, RUNNING_ROWS)
    run = B.with_running_balance(tx, ARRIVAL, second_chunks("ts", chunk_ms))
    got = run.orderBy("src_offset").select("txn_count", "balance", "balance_time").collect()
    assert [tuple(r) for r in got] == [
        (1, 100, "2023-11-14T22:13:20Z"),
        (1, 50, "2023-11-14T22:13:20.120Z"),
        (2, 130, "2023-11-14T22:13:22.500Z"),
        (3, 135, "2023-11-14T22:13:21Z"),
        (2, 100, "2023-11-14T22:13:20.120Z"),
        (1, 0, "1970-01-01T00:00:00Z"),
    ]


def test_balance_table(spark):
    table = {r["name"]: r for r in B.balance_table(transfers(spark, RUNNING_ROWS), ARRIVAL).collect()}
    assert set(table) == {"ana", "bo", "Ana"}
    assert (table["ana"].txn_count, table["ana"].balance) == (3, 135)
    assert table["ana"].last_ms == 1700000001000
    assert table["ana"].max_ms == 1700000002500
    assert table["ana"].balance_time == "2023-11-14T22:13:21Z"
    assert (table["bo"].txn_count, table["bo"].balance) == (2, 100)
    assert (table["Ana"].last_ms, table["Ana"].max_ms) == (0, 0)


def test_enrichment_modes(spark):
    tx = transfers(spark, RUNNING_ROWS)
    run = B.with_running_balance(tx, ARRIVAL, second_chunks("ts"))
    prior = {r.src_offset: (r.last_count, r.last_balance)
             for r in E.prior_from_running(run).collect()}
    inclusive = {r.src_offset: (r.last_count, r.last_balance)
                 for r in E.inclusive_from_running(run).collect()}
    latest = {r.src_offset: (r.last_count, r.last_balance)
              for r in E.latest_join(tx, B.balance_table(tx, ARRIVAL)).collect()}
    assert prior == {2: (1, 100), 3: (2, 130), 4: (1, 50)}
    assert inclusive == {0: (1, 100), 1: (1, 50), 2: (2, 130), 3: (3, 135), 4: (2, 100),
                         5: (1, 0)}
    assert latest == {0: (3, 135), 1: (2, 100), 2: (3, 135), 3: (3, 135), 4: (2, 100),
                      5: (1, 0)}


def test_enriched_document_keeps_unknown_fields(spark):
    value = '{"Name":"ana","amount":-30,"time":1700000002500,"memo":"x"}'
    df = spark.createDataFrame([(value, 1, 100, "2023-11-14T22:13:20Z")],
                               "value STRING, c BIGINT, b BIGINT, t STRING")
    doc = E.balance_json(F.col("c"), F.col("b"), F.col("t"))
    out = df.select(E.set_last_balance(F.col("value"), doc).alias("v")).first().v
    assert json.loads(out) == {"Name": "ana", "amount": -30, "time": 1700000002500, "memo": "x",
                               "lastBalance": {"count": 1, "balance": 100,
                                               "time": "2023-11-14T22:13:20Z"}}
    replaced = df.select(E.set_last_balance(F.lit('{"Name":"a","lastBalance":7}'), doc)
                         .alias("v")).first().v
    assert json.loads(replaced)["lastBalance"] == {"count": 1, "balance": 100,
                                                   "time": "2023-11-14T22:13:20Z"}


def test_late_rows(spark):
    run = B.with_running_balance(transfers(spark, RUNNING_ROWS), ARRIVAL, second_chunks("ts"))
    late = B.late_rows(run).select("src_offset", "max_before", "lateness_ms").collect()
    assert [tuple(r) for r in late] == [(3, 1700000002500, 1500)]


# (name, amount): the 32-bit fold wraps silently past 2**31 - 1.
OVERFLOW_ROWS = [("w", 2147483000), ("w", 1000), ("w", 10), ("w", 500),
                 ("n", 4294967301), ("m", -2147483648), ("m", 1)]


# Each value changes {"Name":"ana","amount":7,"time":1000}; made-up records.
IRREGULAR = [
    ('{"Name":"ana","amount":7,"time":1000,"memo":"x"}', None, "ana", 7, 1000),
    ('{"Name":"ana","amount":"12","time":1000}', None, "ana", 12, 1000),
    ('{"Name":"ana","amount":12.9,"time":1000}', None, "ana", 12, 1000),
    ('{"Name":"ana","amount":"12.9","time":1000}', None, "ana", 12, 1000),
    ('{"Name":"ana","amount":"abc","time":1000}', None, "ana", 0, 1000),
    ('{"Name":"ana","amount":null,"time":1000}', None, "ana", 0, 1000),
    ('{"Name":"ana","amount":[1],"time":1000}', None, "ana", 0, 1000),
    ('{"Name":"ana","amount":true,"time":1000}', None, "ana", 1, 1000),
    ('{"Name":"ana","amount":7,"time":"2023-11-14T22:13:20Z"}', None, "ana", 7, 0),
    ('{"Name":42,"amount":7,"time":1000}', None, "42", 7, 1000),
    ('{"Name":null,"amount":7,"time":1000}', None, "null", 7, 1000),
    ('{"Name":{"a":1},"amount":7,"time":1000}', None, "", 7, 1000),
    ('{ "time" : 1000, "amount" : 7, "Name" : "ana" }', None, "ana", 7, 1000),
    ('{"Name":"Zoë  Ån","amount":-0,"time":0}', None, "Zoë  Ån", 0, 0),
    ('{"Name":"a\\"b","amount":7,"time":1000}', None, 'a"b', 7, 1000),
    ('{"Name":"tab\\there","amount":7,"time":1000}', None, "tab\there", 7, 1000),
    ('{"Name":"ana","amount":01,"time":1000}', D.REASON_NOT_JSON, None, None, None),
    ('{"Name":"raw\ttab","amount":7,"time":1000}', D.REASON_NOT_JSON, None, None, None),
    ('{"name":"ana","amount":7,"time":1000}', D.REASON_NO_NAME, None, None, None),
    ('{"Name":"ana","time":1000}', D.REASON_NO_AMOUNT, None, None, None),
    ('{"Name":"ana","amount":7}', D.REASON_NO_TIME, None, None, None),
    ('{"Name":', D.REASON_NOT_JSON, None, None, None),
    ('{"Name":"ana","amount":7,"time":1000} junk', D.REASON_NOT_JSON, None, None, None),
    ('{"Name":"ana","amount":7,"time":1000},0] junk', D.REASON_NOT_JSON, None, None, None),
    ('{"Name":"ana","amount":7,"time":1000},"x"] junk', D.REASON_NOT_JSON, None, None, None),
    ('[1]', D.REASON_NOT_OBJECT, None, None, None),
    ('null', D.REASON_NOT_OBJECT, None, None, None),
    ('', D.REASON_EMPTY, None, None, None),
    (None, D.REASON_NULL, None, None, None),
]


def test_irregular_json(spark):
    df = spark.createDataFrame([(i, v) for i, (v, *_) in enumerate(IRREGULAR)],
                               "i INT, value STRING")
    got = {r.i: r for r in D.parse_transfers(df).collect()}
    for i, (_, reason, name, amount, time) in enumerate(IRREGULAR):
        row = got[i]
        assert row.reason == reason, (i, row)
        if reason is None:
            assert (row.name, row.amount, row.time) == (name, amount, time), (i, row)


def test_extreme_amounts_cap_the_balance(spark):
    most = 2**63 - 1
    rows = [(0, "ana", 5, 1), (1, "ana", -2**63, 2), (2, "ana", 7, 3), (3, "bo", 9 * 10**18, 4), (4, "bo", 9 * 10**18, 5),
            (5, "bo", 1, 6), (6, "cy", 3, 7)]
    tx = transfers(spark, rows)
    table = {r.name: (r.txn_count, r.balance) for r in B.balance_table(tx, ARRIVAL).collect()}
    assert table == {"ana": (3, most), "bo": (3, most), "cy": (1, 3)}
    for chunk_ms in (1000, 3_600_000):
        run = B.with_running_balance(tx, ARRIVAL, second_chunks("ts", chunk_ms))
        got = {r.src_offset: (r.gross_before, r.balance) for r in run.collect()}
        assert got == {0: (0, 5), 1: (5, most), 2: (most, most), 3: (0, 9 * 10**18), 4: (9 * 10**18, most),
                       5: (most, most), 6: (0, 3)}
        assert {r.src_offset: r.last_balance for r in E.prior_from_running(run).collect()} == {
            1: 5, 2: most, 4: 9 * 10**18, 5: most}


def test_changelog_deletes(spark):
    # offset, key, value: a NULL value deletes the key; made-up log.
    rows = [(0, "ana", "v1"), (1, "bo", "v1"), (2, "ana", "v2"), (3, "bo", None),
            (4, "cy", None), (5, "cy", "v1"), (6, None, "v9")]
    log = spark.createDataFrame(
        [(0, o, BASE + dt.timedelta(seconds=o), k, v) for o, k, v in rows],
        "partition INT, offset BIGINT, timestamp TIMESTAMP, key STRING, value STRING")
    current = {r.key: r.value for r in C.current_table(log).collect()}
    assert current == {"ana": "v2", "cy": "v1"}
    compacted = {r.key: r.value for r in C.compact(log).collect()}
    assert compacted == {"ana": "v2", "bo": None, "cy": "v1"}
    tx = transfers(spark, [(0, "bo", 5, 1), (1, "ana", 5, 1)])
    joined = E.join_current_published(tx, C.current_table(log)).collect()
    assert [r.name for r in joined] == ["ana"]


def test_repeated_versions(spark):
    # Consecutive equal values of a key collapse; made-up log with a copy.
    rows = [(0, "a", "x"), (1, "a", "x"), (2, "a", "y"), (3, "a", "x"), (4, "a", None),
            (5, "a", None), (6, None, "z"), (7, None, "z"), (0, "a", "x")]
    log = spark.createDataFrame(
        [(0, o, BASE + dt.timedelta(seconds=o), k, v) for o, k, v in rows],
        "partition INT, offset BIGINT, timestamp TIMESTAMP, key STRING, value STRING")
    kept = sorted(r.offset for r in C.drop_repeated_versions(log).collect())
    assert kept == [0, 2, 3, 4, 6, 7]


def test_hot_key_spread_over_chunks(spark):
    """One name holds most rows; chunked state equals a brute-force pass."""
    rng = np.random.default_rng(3)
    n = 6000
    names = np.where(rng.random(n) < 0.7, "hot", rng.choice(["a", "b", "c"], n))
    ts = np.sort(rng.integers(0, 600_000, n))
    pdf = pd.DataFrame({"src_partition": rng.integers(0, 3, n).astype("int32"),
                        "src_offset": np.arange(n), "ts_ms": ts, "name": names,
                        "amount": rng.integers(-9999, 9999, n),
                        "time": rng.integers(-10, 2_000_000_000_000, n)})
    df = (spark.createDataFrame(pdf)
          .withColumn("ts", F.timestamp_millis("ts_ms")).drop("ts_ms"))
    run = B.with_running_balance(df, ARRIVAL, second_chunks("ts", 1000)).toPandas()
    pdf = pdf.sort_values(["ts_ms", "src_partition", "src_offset"])
    g = pdf.groupby("name")
    pdf["txn_count"] = g.cumcount() + 1
    pdf["balance"] = pdf["amount"].abs().groupby(pdf["name"]).cumsum()
    pdf["max_ms"] = pdf.groupby("name")["time"].cummax().clip(lower=0)
    merged = pdf.merge(run, on="src_offset", suffixes=("", "_spark"))
    assert len(merged) == n
    for c in ("txn_count", "balance", "max_ms"):
        assert (merged[c] == merged[f"{c}_spark"]).all(), c


def _fold32_case(seed: int) -> list[tuple]:
    """Made-up transfers: a hot key that wraps early and then mostly moves by
    small amounts, a key fed only amounts near 2**31 (its blocks rarely
    converge), a key whose amounts halve from 2**30 to 1 in cycles (its
    blocks converge part-way), a few quiet keys, the empty name and the
    32-bit edge values."""
    rng = np.random.default_rng(seed)
    edges = [2**31 - 1, -2**31, 2**31, 2**32, -(2**32) - 3, 5921895698, 0, 1, -1]
    rows = []
    halving = [2**30] * 3
    for _ in range(8):
        halving += [2**k for k in range(30, -1, -1)] + rng.integers(-50, 50, 9).tolist()
    for i, amount in enumerate(halving):
        rows.append((0, len(rows), BASE + dt.timedelta(milliseconds=i), "halving",
                     int(amount), 0))
    for name, n in (("hot", 400), ("big", 120), ("", 15), ("q1", 3), ("q2", 1)):
        for i in range(n):
            if name == "big":
                amount = int(rng.integers(2**30, 2**31 + 2))
            elif name == "hot" and (i == 5 or rng.random() < 0.03):
                amount = int(rng.choice(edges))
            else:
                amount = int(rng.integers(-9999, 10000))
            rows.append((int(rng.integers(0, 3)), len(rows),
                         BASE + dt.timedelta(milliseconds=int(rng.integers(0, 60_000))),
                         name, amount, 0))
    return rows


def test_spellings_of_one_customer():
    from ledgerstream.plans.customers import same_customer
    spellings = ["  JOSÉ  Ruiz ", "josé ruiz", "José Ruiz"]  # composed and decomposed accents
    assert {same_customer(s) for s in spellings} == {"josé ruiz"}
    assert same_customer("jose ruiz") != same_customer(spellings[0])
    assert same_customer("a\tb ") == "a\tb" and same_customer("  ") == ""
