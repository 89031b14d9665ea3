"""Stream-stream as-of join of transfers to a published balance changelog.

Each transfer is matched with the last published record of its name appended at or
before the transfer's own append time, however far apart the two streams are in their
processing. A progress frontier over all partitions of both logs holds records back
until no earlier one can come; what it hands on goes through the same carried scan as
the batch join, which starts from each name's last published record. So a hot customer
spreads over many tasks, and the state is one record per name.

Ties on append time put the published record first. A transfer is dropped when no
published record precedes it or when the one that does is a deletion (NULL value).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerstream.operators.changelog import compact
from ledgerstream.operators.decode import log_position
from ledgerstream.operators.enrich import asof_published
from ledgerstream.streaming import jobs as J
from ledgerstream.streaming.feeds import TRANSFER, raw_transfers
from ledgerstream.streaming.frontier import Frontier
from ledgerstream.streaming.keyed_table import KeyedTable

OUTPUT = ["src_partition", "src_offset", "name", "amount", "time",
          "published_partition", "published_offset", "published_value"]
TRANSFERS, PUBLISHED = "transfers", "published"


def _in_transfer_form(published: DataFrame) -> DataFrame:
    none = lambda kind, name: F.lit(None).cast(kind).alias(name)
    return log_position(published).select(
        *TRANSFER[:3], F.col("key").alias("name"), none("bigint", "amount"), none("bigint", "time"), "value",
        none("string", "reason"))


def start_asof_join(transfers: DataFrame, published: DataFrame, partitions: Mapping[str, Sequence[int]], work: str,
                    write: J.BatchWriter, trigger: dict | None = None) -> StreamingQuery:
    """Join two log streams, the raw transfers and the published balances; ``write`` gets the ``OUTPUT`` rows.

    ``partitions`` lists the log partitions of ``TRANSFERS`` and of ``PUBLISHED``. State
    is kept in ``work``. Undecodable transfers and records without a key are left out.
    """
    frontier = Frontier(f"{work}/frontier", partitions)
    latest = KeyedTable(f"{work}/latest", "key", "key STRING, value STRING, partition INT, offset BIGINT, timestamp TIMESTAMP")
    merge = J.merge_writer(latest, compact)

    def run(batch: DataFrame, batch_id: int) -> None:
        _, ready = frontier.advance(batch, batch_id)
        ready = ready.where("reason is null and name is not null").persist()
        try:
            new = ready.where(F.col("feed") == PUBLISHED).select(
                F.col("name").alias("key"), "value", F.col("src_partition").alias("partition"),
                F.col("src_offset").alias("offset"), F.col("ts").alias("timestamp"))
            tx = ready.where(F.col("feed") == TRANSFERS)
            known = latest.read(batch.sparkSession, tx.withColumnRenamed("name", "key"), below=batch_id)
            write(asof_published(tx, known.unionByName(new)).select(*OUTPUT), batch_id)
            merge(new, batch_id)
        finally:
            ready.unpersist()

    both = raw_transfers(transfers).withColumn("feed", F.lit(TRANSFERS)).unionByName(
        _in_transfer_form(published).withColumn("feed", F.lit(PUBLISHED)))
    return J.start_batches(both, run, f"{work}/checkpoint", trigger=trigger)
