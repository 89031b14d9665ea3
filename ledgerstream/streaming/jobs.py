"""Structured Streaming jobs over a transfer or balance log stream.

Input streams have the log schema ``partition, offset, timestamp, key,
value`` (see ``ledgerstream.sources``) and deliver records in arrival order.
Each job is one ``StreamingQuery`` with its own checkpoint, so it resumes
from saved progress after a stop or crash:

- file sinks commit each micro-batch exactly once through their metadata
  log, so a batch replayed after a crash writes nothing twice;
- ``foreachBatch`` writers overwrite a folder named after the batch id, or
  write new versions of a table's buckets derived from those before the batch
  (``streaming.keyed_table``), so a replayed batch leaves the same result.

Copies of a record landed twice are dropped by ``(partition, offset)``, so no first
copy is ever dropped, however far its log partition lags behind the others.
``start_distinct`` keeps what has arrived as runs of offsets, a few per log partition.
Where Spark's own streaming state follows (aggregates, folds, file sinks),
``distinct_stream`` keeps every position in the state store instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerstream.functions import floor_at_zero, iso_millis, magnitude, sum_capped
from ledgerstream.operators import balance as B
from ledgerstream.operators import decode as D
from ledgerstream.operators.running import DAY_MS, closing_totals, second_chunks
from ledgerstream.streaming.frontier import Arrivals
from ledgerstream.streaming.keyed_table import KeyedTable

ARRIVAL = ["ts", "src_partition", "src_offset"]
BatchWriter = Callable[[DataFrame, int], None]


def distinct_stream(log_stream: DataFrame) -> DataFrame:
    """Drop copies of records (same partition and offset) from a log stream."""
    return log_stream.dropDuplicates(["partition", "offset"])


def parsed_stream(log_stream: DataFrame) -> DataFrame:
    """Distinct transfer records with decoded fields and a validity reason."""
    return D.parse_transfers(D.log_position(distinct_stream(log_stream)))


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    return (parsed.where(F.col("reason").isNotNull())
            .select("src_partition", "src_offset", "value", "reason"))


def valid_rows(parsed: DataFrame, keep_value: bool = False) -> DataFrame:
    cols = ["src_partition", "src_offset", "ts", "name", "amount", "time"]
    return parsed.where(F.col("reason").isNull()).select(*cols, *(["value"] if keep_value else []))


def balance_writer(totals_root: str, write: BatchWriter, key: str = "name",
                   order: Sequence[str] = ARRIVAL) -> BatchWriter:
    """A batch function that hands valid transfers with their running balance to ``write``.

    Each batch goes through the same chunked scan as the batch jobs, so a hot
    customer is spread over many tasks, and continues from the customers' totals
    after the batch before, kept in ``totals_root``. ``order`` begins with ``ts``.
    """
    totals = totals_table(totals_root, key)

    def run(batch: DataFrame, batch_id: int) -> None:
        carried = totals.read(batch.sparkSession, batch, below=batch_id)
        present = carried.join(batch.select(key).distinct(), key, "left_semi")  # of all customers in the buckets
        write(B.with_running_balance(batch, order, second_chunks("ts", DAY_MS), key, carried=present), batch_id)
        totals.write(closing_totals(batch, key, order, carried), batch_id)

    return run


def totals_table(root: str, key: str = "name") -> KeyedTable:
    """Every customer's count, gross balance, greatest and last time after the last finished batch."""
    return KeyedTable(root, key, f"{key} STRING, count BIGINT, gross BIGINT, max_time BIGINT, last_time BIGINT")


def balance_updates(valid: DataFrame) -> DataFrame:
    """Coalesced balance state: a streaming aggregate which, in ``update``
    mode, emits one row per customer changed by a micro-batch."""
    last = F.max_by(F.col("time"), F.struct(*ARRIVAL))
    agg = valid.groupBy("name").agg(
        F.count(F.lit(1)).alias("txn_count"),
        sum_capped(magnitude(F.col("amount"))).alias("balance"),
        floor_at_zero(last).alias("last_ms"),
        floor_at_zero(F.max("time")).alias("max_ms"))
    return agg.withColumn("balance_time", iso_millis(F.col("last_ms")))


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, name: str | None):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.trigger(**(trigger or {"availableNow": True}))


def start_files(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                name: str | None = None, partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append a stream to a Parquet folder, exactly once per record."""
    w = _writer(df, checkpoint, trigger, name).format("parquet").outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.start(path)


def start_batches(df: DataFrame, fn: BatchWriter, checkpoint: str,
                  output_mode: str = "append", trigger: dict | None = None,
                  name: str | None = None) -> StreamingQuery:
    """Hand every micro-batch to ``fn(batch, batch_id)``; ``fn`` must be
    idempotent per batch id, since a batch can be replayed after a crash.
    The batch is kept while ``fn`` runs, so several outputs compute it once."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()

    return _writer(df, checkpoint, trigger, name).outputMode(output_mode).foreachBatch(run).start()


def start_distinct(log_stream: DataFrame, fn: BatchWriter, state: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """As ``start_batches``, with every record of a log stream once; ``state`` is the folder of what has arrived."""
    arrivals = Arrivals(state)

    def run(batch: DataFrame, batch_id: int) -> None:
        new = arrivals.new_rows(batch, batch_id).persist()
        try:
            fn(new, batch_id)
            arrivals.note(new, batch_id)
        finally:
            new.unpersist()

    return _writer(log_stream, checkpoint, trigger, None).foreachBatch(run).start()  # a batch is read once, so it is not kept


def batch_folder_writer(root: str) -> BatchWriter:
    """Write each micro-batch to ``root/batch_id=N`` (replays overwrite)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
    return write


def merge_writer(table: KeyedTable, latest: Callable[[DataFrame], DataFrame]) -> BatchWriter:
    """Merge each micro-batch into ``table``; ``latest`` picks one row per key from old and new ones."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        before = table.read(batch.sparkSession, batch, below=batch_id)
        table.write(latest(before.unionByName(batch.select(*before.columns))), batch_id)
    return merge
