"""Kafka adapters for the log schema (need Spark's Kafka connector).

Reading keeps only committed records from the earliest offset; writing maps
``key``/``value`` columns to the record key and value. Spark's Kafka sink is
at-least-once: consumers that must not see a record twice de-duplicate on
the record's source position, which the jobs keep in their output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerstream.sources.replay import read_kafka_log

__all__ = ["read_kafka_log", "write_records", "stream_records"]


def write_records(records: DataFrame, servers: str, topic: str, **producer_options) -> None:
    """Write a batch of ``key, value`` records to a topic."""
    w = (records.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
         .write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic))
    for k, v in producer_options.items():
        w = w.option(f"kafka.{k}", v)
    w.save()


def stream_records(records: DataFrame, servers: str, topic: str, checkpoint: str,
                   **producer_options) -> StreamingQuery:
    """Append a stream of ``key, value`` records to a topic."""
    w = (records.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
         .writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).option("checkpointLocation", checkpoint))
    for k, v in producer_options.items():
        w = w.option(f"kafka.{k}", v)
    return w.start()
