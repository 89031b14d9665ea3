"""A caller's own fold over a stream, with one state per key kept for good.

The start state and the step are those of ``operators.fold``. The state of every key
after a micro-batch is written as a new version of a keyed table, so a restarted query
goes on where it stopped and a replayed batch ends the same. The rows that a
micro-batch brings for a key are sorted by Spark and folded in one task: the step may
depend on everything before it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerstream.operators.fold import Fields, Step, continued_fold
from ledgerstream.streaming.jobs import BatchWriter
from ledgerstream.streaming.keyed_table import KeyedTable


def fold_writer(root: str, write: BatchWriter, key: str, order: Sequence[str], init: Callable[[], Fields], step: Step,
                state_schema: str, inputs: Sequence[str], passthrough: Sequence[str] = ()) -> BatchWriter:
    """A batch function that hands the state after every row to ``write``, with the columns of ``ordered_fold``.

    The states are kept in the folder ``root``. Micro-batches must bring each key's rows
    in ``order``.
    """
    states = KeyedTable(root, key, f"{key} STRING, {state_schema}")
    names = T._parse_datatype_string(state_schema).fieldNames()
    state = F.struct(*names).alias("_state")

    def run(batch: DataFrame, batch_id: int) -> None:
        carried = states.read(batch.sparkSession, batch, below=batch_id)
        folded = continued_fold(batch, key, order, carried, init, step, state_schema, inputs,
                                list(dict.fromkeys([*passthrough, *order]))).persist()
        try:
            write(folded.select(key, *passthrough, *names), batch_id)
            new = folded.groupBy(key).agg(F.max_by(state, F.struct(*order)).alias("_state"), F.lit(1).alias("_new"))
            both = new.unionByName(carried.select(key, state, F.lit(0).alias("_new")))
            states.write(both.groupBy(key).agg(F.max_by("_state", "_new").alias("_state")).select(key, "_state.*"), batch_id)
        finally:
            folded.unpersist()

    return run
