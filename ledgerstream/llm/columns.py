"""Helpers to run numpy code inside Spark tasks and to cut lineage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerstream.session import checkpoint_root


def map_columns(df: DataFrame, function: Callable[..., list[list]], schema: str) -> DataFrame:
    """Apply ``function`` to batches of ``df``; it gets and returns plain lists, one per column.

    The number of rows may change. Only the columns of ``schema`` come out.
    """
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = function(*[c.to_pylist() for c in batch.columns])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, out, strict=True)], schema=out)

    return df.mapInArrow(run, schema)


def map_groups(df: DataFrame, key: str, function: Callable[[pa.Table], pa.Table | None],
               schema: str, chunk_rows: int = 50_000) -> DataFrame:
    """Apply ``function`` to runs of whole groups of the long column ``key``.

    Rows are dealt out by the key and sorted by it, and each call gets a table
    of whole groups with about ``chunk_rows`` rows (more only where a single
    group is larger). This spares the cost of one call per group when most
    groups have a row or two. Keys must not be null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def flush(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if parts and (out := function(pa.Table.from_batches(parts))) is not None:
                yield from out.to_batches()

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            at = int(keys.searchsorted(keys[-1]))  # where the last, perhaps unfinished group begins
            if held and sum(b.num_rows for b in held) + at >= chunk_rows and (
                    at or held[-1].column(key)[-1].as_py() != keys[-1]):
                yield from flush([*held, batch.slice(0, at)])
                held = [batch.slice(at)]
            else:
                held.append(batch)
        yield from flush(held)

    return df.repartition(F.col(key)).sortWithinPartitions(key).mapInArrow(run, schema)


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder; survives lost executors."""
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def landed(df: DataFrame) -> DataFrame:
    """``df`` computed once into Parquet files in the shared checkpoint folder.

    For wide rows: what follows reads only the columns that it needs.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/landed-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
