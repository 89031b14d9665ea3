"""Replay a landed log table as an ordered stream.

A message log delivers records in order. A landed copy of it (a Parquet
table) is replayed as a stream by writing it into a *log folder*: files that
each hold a contiguous run of at most ``records_per_file`` records in
arrival order, with modification times rising in that order. Spark's file
stream source takes files oldest first, so with ``maxFilesPerTrigger`` every
micro-batch is the next slice of the log, as a broker would hand it out.

Every micro-batch has a fixed cost (planning, state, commits), however few records
it brings. A stream that catches up on a long log therefore takes larger slices:
``most_files`` bounds the number of files, and ``files_per_slice`` says how many of
them make up one of a bounded number of micro-batches.

The folder is written by one range-partitioned Spark job (sorting is split
over many tasks, not done in one); only the file listing and the timestamp
update happen on the driver, through the Hadoop FileSystem API.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstream.sources.tables import LOG_SCHEMA

LOG_ORDER = ("timestamp", "partition", "offset")
MOST_FILES = 128
MOST_SLICES = 8


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any store that Spark reads."""
    fs, p = _hadoop_fs(spark, path)
    return fs.exists(p)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself."""
    fs, p = _hadoop_fs(spark, path)
    fs.delete(p, True)


def file_order(name: str) -> tuple[int, int]:
    """Task number and file number of a Parquet part file, as numbers.

    Spark pads the task number to five digits only, so names do not sort by it
    beyond 99,999 tasks.
    """
    task, file = re.match(r"part-(\d+)-.*?(?:c(\d+))?(?:\.\w+)*$", name).groups()
    return int(task), int(file or 0)


def _set_time(fs, path, millis: int) -> None:
    """Set a file's modification time, which the stream reads files by.

    Some object stores ignore the call; the log would then be replayed in any
    order, so that is an error.
    """
    fs.setTimes(path, millis, -1)
    kept = fs.getFileStatus(path).getModificationTime()
    if abs(kept - millis) >= 1000:
        raise RuntimeError(f"{path} keeps no modification time; use a folder on a file system that does")


def write_log_folder(spark: SparkSession, log: DataFrame, folder: str,
                     records_per_file: int = 5000,
                     order: Sequence[str] = LOG_ORDER,
                     end_marker: bool = False, most_files: int | None = None) -> int:
    """Write ``log`` as an ordered log folder; returns the number of files.

    Files are range-partitioned on ``order`` (so the sort is spread over many
    tasks even when one key dominates), sorted within each task and cut at
    ``records_per_file`` records. Their modification times are then set to
    rise with their names, which follow the range order.

    With ``most_files`` a log too long for that many files gets larger ones.

    With ``end_marker`` a last file holds one control record (partition and
    offset -1, NULL key and value, append time two days after the last
    record). It moves event time past the end of a finite replay, so that
    operators waiting on the watermark can finish; jobs drop it like any
    record with a NULL key or value.
    """
    total = log.count()
    if most_files:
        records_per_file = max(records_per_file, -(-total // most_files))
    tasks = max(1, -(-total // max(records_per_file, 1)))
    (log.repartitionByRange(tasks, *order)
     .sortWithinPartitions(*order)
     .write.mode("overwrite")
     .option("maxRecordsPerFile", records_per_file)
     .parquet(folder))
    fs, root = _hadoop_fs(spark, folder)
    statuses = [s for s in fs.listStatus(root)
                if s.getPath().getName().endswith(".parquet")]
    statuses.sort(key=lambda s: file_order(s.getPath().getName()))
    base = min(s.getModificationTime() for s in statuses) if statuses else 0
    for i, s in enumerate(statuses):
        _set_time(fs, s.getPath(), base + 1000 * (i + 1))
    if end_marker:
        known = {s.getPath().getName() for s in statuses}
        last = log.agg(F.max("timestamp").alias("t"))
        marker = last.select(F.lit(-1).cast("int").alias("partition"),
                             F.lit(-1).cast("bigint").alias("offset"),
                             (F.col("t") + F.expr("INTERVAL 2 DAYS")).alias("timestamp"),
                             F.lit(None).cast("string").alias("key"),
                             F.lit(None).cast("string").alias("value"))
        marker.coalesce(1).write.mode("append").parquet(folder)
        for st in fs.listStatus(root):
            if st.getPath().getName().endswith(".parquet") and st.getPath().getName() not in known:
                _set_time(fs, st.getPath(), base + 1000 * (len(statuses) + 1))
        return len(statuses) + 1
    return len(statuses)


def files_per_slice(spark: SparkSession, folder: str, slices: int = MOST_SLICES) -> int:
    """How many files a micro-batch takes if the log folder is read in at most ``slices``."""
    fs, root = _hadoop_fs(spark, folder)
    files = sum(s.getPath().getName().endswith(".parquet") for s in fs.listStatus(root))
    return max(1, -(-files // slices))


def read_log_stream(spark: SparkSession, folder: str, files_per_batch: int = 1,
                    schema: str = LOG_SCHEMA) -> DataFrame:
    """Stream a log folder, ``files_per_batch`` files per micro-batch."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def read_kafka_log(spark: SparkSession, servers: str, topic: str,
                   max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream a Kafka topic with the log schema used by the jobs.

    Requires Spark's Kafka connector on the classpath. Reads from the
    earliest offset, committed records only.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("kafka.isolation.level", "read_committed"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load()
    return raw.selectExpr("partition", "offset", "timestamp",
                          "CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
