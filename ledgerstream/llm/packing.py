"""Best-fit packing of documents into token sequences of a fixed capacity.

Two items longer than a third of the capacity fit into a sequence at most, so
these are matched first: from the longest down, each takes the longest other
one that still fits. Shorter items then go, longest first, where the gap they
leave is smallest, and open a new sequence only where no gap is wide enough.

An item's place depends on its length alone, and lengths are bounded by the
capacity. So the plan is made for *counts of lengths*: a few thousand entries
whatever the number of documents, with equal sequences handled as one group.
Documents then take the places planned for their length by their number among
documents of that length, which needs no sorting: each task numbers its own, and
starts where the tasks before it end. No step sees all documents.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from functools import lru_cache
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerstream.llm.columns import landed
from ledgerstream.llm.words import plain_words, splits_words

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 4096
END_ID = 1
PIECES = "doc_id long, piece int, start long, length long, task int, nth long, ids array<int>"


class TextEncoder:
    """Token ids of texts under a ``tokenizers`` file, given as its JSON text.

    For a lower-casing BPE with word ends, plain texts are encoded from the same
    merge ranks by ``tiktoken``, about ten times as fast; all other texts and
    vocabularies go through ``tokenizers``. The ids are the same.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._whole = Tokenizer.from_str(definition)
        self._fast = None
        parts = json.loads(definition)
        if splits_words(parts):
            self._fast = self._ranked(parts["model"]["vocab"], {t["content"] for t in parts["added_tokens"]})

    @staticmethod
    def _ranked(vocab: dict[str, int], special: set[str]):
        """The vocabulary as merge ranks, with a NUL byte for the end of a word."""
        import tiktoken

        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(byte[c] for c in w.removesuffix("</w>")) + b"\0" * w.endswith("</w>"): i
                 for w, i in vocab.items() if w not in special}
        if len(ranks) + len(special & vocab.keys()) != len(vocab):
            return None
        return tiktoken.Encoding("words", pat_str="[^\\x00]+\\x00", mergeable_ranks=ranks,
                                 special_tokens={})

    def __call__(self, text: str) -> np.ndarray:
        if self._fast and (words := plain_words(text)) is not None:
            return np.array(self._fast.encode_ordinary("\0".join(words) + "\0") if words else [], "<u4")
        return np.array(self._whole.encode(text, add_special_tokens=False).ids, "<u4")


@lru_cache(maxsize=2)
def _encoder(definition: str) -> TextEncoder:
    """One encoder per Python worker, kept between tasks."""
    return TextEncoder(definition)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                 end_id: int = END_ID) -> DataFrame:
    """Token pieces of ``docs`` (doc_id, text): each text's ids, then ``end_id``.

    Only what is longer than ``capacity`` is cut, into full pieces and a rest. A
    null text counts as empty and gives one piece of length 1. ``nth`` numbers the
    pieces of a length within their ``task``. The file is read where the job is
    started and travels with the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    out = to_arrow_schema(StructType.fromDDL(PIECES))

    def cut(batch: pa.RecordBatch, task: int, seen: Counter[int]) -> pa.RecordBatch:
        encode, rows, tokens = _encoder(shared.value), [], []
        for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            tokens.append(np.append(encode(text or ""), np.uint32(end_id)).astype(np.int32))
            size = len(tokens[-1])
            for piece, start in enumerate(range(0, size, capacity)):
                length = min(capacity, size - start)
                rows.append((doc_id, piece, start, length, task, seen[length]))
                seen[length] += 1
        columns = list(zip(*rows, strict=True))
        ends = pa.array(np.cumsum([0, *columns[3]]), pa.int32())
        columns.append(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(tokens))).cast(out.field("ids").type))
        return pa.RecordBatch.from_arrays(
            [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, out, strict=True)], schema=out)

    def run(batches):
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):  # so that few texts' ids are held at once
                yield cut(batch.slice(at, 500), task, seen)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, ...]]:
    """Places for ``counts[length]`` items of each length.

    Returns rows (length, first rank, first sequence, items per sequence,
    offset): items of that length from that rank on fill consecutive sequences
    from that one on, so many each, beginning at that offset. The number of rows
    depends on the capacity, not on the counts.
    """
    places: list[tuple[int, ...]] = []
    placed: Counter[int] = Counter()
    gaps: dict[int, list[tuple[int, int]]] = {}  # by width: first sequence and number of sequences
    widths: list[int] = []
    used = 0

    def put(length: int, first: int, n: int, each: int, offset: int) -> int:
        """Put ``each`` items into every one of ``n`` sequences; returns how far these are full."""
        places.append((length, placed[length], first, each, offset))
        placed[length] += n * each
        return offset + length * each

    def leave(filled: int, first: int, n: int) -> None:
        """Note the gaps of ``n`` sequences."""
        if (width := capacity - filled) and n:
            if width not in gaps:
                gaps[width] = []
                insort(widths, width)
            gaps[width].append((first, n))

    left = {n: count for n, count in counts.items() if count and 3 * n > capacity}
    large = sorted(left)
    while large:
        longest = large[-1]
        fitting = large[:bisect_right(large, capacity - longest)]
        if fitting and fitting[-1] == longest and left[longest] == 1:
            fitting.pop()
        if fitting and fitting[-1] == longest:
            n = left[longest] // 2
            filled = put(longest, used, n, 2, 0)
            left[longest] -= 2 * n
        else:
            n = min(left[x] for x in (longest, *fitting[-1:]))
            filled = 0
            for length in (longest, *fitting[-1:]):
                filled = put(length, used, n, 1, filled)
                left[length] -= n
        leave(filled, used, n)
        used += n
        large = [x for x in large if left[x]]

    for length in sorted((n for n, count in counts.items() if count and 3 * n <= capacity), reverse=True):
        todo = counts[length]
        while todo:
            at = bisect_left(widths, length)
            opened = at == len(widths)
            if opened:
                width, first, n = capacity, used, todo
            else:
                width = widths[at]
                first, n = gaps[width].pop()
                if not gaps[width]:
                    del gaps[width], widths[at]
            each = min(width // length, todo)
            taken = min(n, todo // each)
            leave(put(length, first, taken, each, capacity - width), first, taken)
            if opened:
                used += taken
            else:
                leave(capacity - width, first + taken, n - taken)
            todo -= taken * each
    return places


def _stride(n: int) -> int:
    """A step that visits each of ``n`` places once and takes neighbours far apart, small enough not to overflow."""
    step = max(1, min(n * 618 // 1000, 2**62 // n))
    while gcd(step, n) > 1:
        step += 1
    return step


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed gapless from 0.

    ``pieces`` has the columns ``length``, ``task`` and ``nth`` of ``token_pieces`` and
    any others, is read several times and so should be written. Pieces of a length that
    follow on each other, such as copies of a document, get places far apart, and so
    different sequences. Repeated rows are items of their own. An empty input gives an
    empty result.
    """
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = landed(pieces.groupBy("length", "task").count()  # at most capacity x tasks rows
                   .withColumn("skipped", F.coalesce(F.sum("count").over(before), F.lit(0))))
    counts = {r["length"]: r["n"] for r in
              parts.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # at most capacity rows
    plan = np.array(sorted(plan_sequences(counts, capacity)) or np.empty((0, 5)), np.int64)
    strides = np.ones((capacity + 1, 2), np.int64)  # by length: how far apart neighbours go, and the number of places
    for length, n in counts.items():
        strides[length] = _stride(n), n
    shared = pieces.sparkSession.sparkContext.broadcast((plan, strides))

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        plan, strides = shared.value
        length_ = length.to_numpy(zero_copy_only=False)
        rank_ = rank.to_numpy(zero_copy_only=False) * strides[length_, 0] % strides[length_, 1]
        order = (plan[:, 0] << 48) + plan[:, 1]
        row = plan[order.searchsorted((length_ << 48) + rank_, "right") - 1] if len(length_) else plan[:0]
        nth = rank_ - row[:, 1]
        return pa.StructArray.from_arrays(
            [pa.array(row[:, 2] + nth // row[:, 3]), pa.array(row[:, 4] + nth % row[:, 3] * length_)],
            ["sequence_id", "offset"])

    placed = (pieces.join(parts.drop("count"), ["length", "task"])
              .withColumn("place", place("length", F.col("skipped") + F.col("nth"))))
    return placed.select(*[c for c in pieces.columns if c not in ("task", "nth")], "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                   end_id: int = END_ID) -> DataFrame:
    """All ``docs`` as token pieces with their ids and places in sequences of ``capacity`` tokens."""
    return pack(landed(token_pieces(docs, tokenizer_path, capacity, end_id)), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed pieces put together: a row with all ``ids`` for each ``sequence_id``.

    ``pieces`` tells by offset which part of which document stands where, so that
    attention can be kept within documents.
    """
    whole = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(
        F.struct("offset", "length", "doc_id", "piece", "start", "ids"))).alias("parts"))  # at most `capacity` parts
    return whole.select("sequence_id", F.flatten("parts.ids").alias("ids"),
                        F.transform("parts", lambda p: p.dropFields("ids")).alias("pieces"))
