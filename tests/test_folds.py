"""A caller's own folds: batch in one task and in chunks, and on streams across restarts.

Names and amounts are made up.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from ledgerstream.plans import accounts
from ledgerstream.session import new_work_dir, use_disk_backed_state
from ledgerstream.sources import replay
from ledgerstream.streaming import folding, runs

ORDER = ["ts", "src_partition", "src_offset"]
BASE = dt.datetime(2026, 3, 1)


def _transfers(n=600):
    """(partition, offset, time, name, amount) in arrival order; one name has most rows, some amounts exceed 64 bits when summed."""
    rng = random.Random(2)
    amount = lambda: rng.choice([rng.randrange(-900, 900), rng.randrange(-900, 900), 9 * 10**18, -9 * 10**18, 0])
    at = sorted(rng.randrange(40_000) for _ in range(n))
    return [(i % 3, i, BASE + dt.timedelta(milliseconds=at[i]), "hot" if i % 4 else f"n{i % 5}", amount()) for i in range(n)]


def _by_hand(rows, init, step):
    states, out = {}, {}
    for partition, offset, _, name, amount in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        states[name] = step(states.get(name) or init(), {"amount": amount})
        out[partition, offset] = states[name]
    return out


def test_stream_fold_goes_on_after_a_stop(spark):
    rows = _transfers(300)
    use_disk_backed_state(spark)
    work = new_work_dir(spark, "withdrawals")
    text = lambda name, amount: f'{{"Name":"{name}","amount":{amount},"time":1}}'
    log = [(p, o, ts, None, text(name, amount)) for p, o, ts, name, amount in rows] + [(0, 10**6, BASE, None, "{broken")]
    schema = "partition INT, offset BIGINT, timestamp TIMESTAMP, key STRING, value STRING"
    records = spark.createDataFrame(log + log[:50], schema)  # some have landed twice
    half = BASE + dt.timedelta(milliseconds=20_000)
    for folder, part in (("log", records.where(records.timestamp < half)), ("late", records.where(records.timestamp >= half))):
        replay.write_log_folder(spark, part, f"{work}/{folder}", 100)
        if folder == "late":  # the second half arrives while the queries are stopped
            part.orderBy("timestamp", "partition", "offset").coalesce(1).write.mode("append").parquet(f"{work}/log")
        for query in runs.start_withdrawals(spark, work):
            query.awaitTermination()
    got = spark.read.parquet(f"{work}/decisions").collect()
    wanted = _by_hand(rows, accounts.no_decision, accounts.refuse_uncovered)
    withdrawals = {(p, o) for p, o, _, _, amount in rows if amount < 0}
    assert {(r.src_partition, r.src_offset): (int(r.before), r.paid) for r in got} == {
        k: (v["before"], v["paid"]) for k, v in wanted.items() if k in withdrawals} and len(got) == len(withdrawals)
    assert spark.read.parquet(f"{work}/quarantine").count() == 1


def test_stream_fold_keeps_its_states_in_a_table(spark):
    work = new_work_dir(spark, "kept-states")
    schema = "src_partition INT, src_offset BIGINT, ts TIMESTAMP, name STRING, amount BIGINT"
    out = {}
    run = folding.fold_writer(f"{work}/funds", lambda rows, batch_id: out.update({batch_id: rows.collect()}), "name", ORDER,
                              accounts.no_decision, accounts.refuse_uncovered, accounts.DECISION, ["amount"], ["src_offset"])
    batches = [[("ana", 5), ("bo", 1)], [("ana", -7), ("ana", -4)], [("ana", -1), ("cy", -1)]]
    for i in (0, 1, 1, 2):  # the second batch is replayed, as after a crash
        run(spark.createDataFrame([(0, 10 * i + j, BASE, *r) for j, r in enumerate(batches[i])], schema), i)
    assert sorted((r.src_offset, int(r.before), r.paid) for b in out.values() for r in b) == [
        (0, 0, True), (1, 0, True), (10, 5, False), (11, 5, True), (20, 1, True), (21, 0, False)]
