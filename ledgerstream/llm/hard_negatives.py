"""Hard negatives for contrastive training: rows almost as close as a positive.

An anchor's positives are its nearest rows of the same label. For each of them
the nearest rows of other labels are wanted whose score lies in a window below
the positive's. Scores are exact integers, so every run gives the same result.

Anchors meet all rows in cells of an anchor block and a row block. Each cell
passes on only what can still be in the result: first an anchor's best rows of
its own label, then, with the positives known, the best rows of each window.
These scored pairs get packed keys (anchor, falling score, positives first, id).
One shuffle deals them out by anchor and sorts them, and a pass over the sorted
pairs opens a window at every positive and emits the negatives that fall into it.
It holds the open windows of one anchor, never its pairs.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.llm.columns import durable

POSITIVES = 5
NEGATIVES = 3
#: Window of a negative's score, in percent of the positive's.
LOW, HIGH = 50, 95
SCALE = 256
ANCHOR_ROWS = 4_096
BLOCK_ROWS = 16_384

_LEAST, _MOST = -2**63, 2**63 - 1
_KEY = struct.Struct(">QQ?Q")
PAIRS = "anchor long, id long, score long"
MINED = ("anchor_id long, positive_id long, rank int, negative_id long, "
         "positive_score long, negative_score long")


def whole_numbers(vectors: pa.ChunkedArray, width: int, scale: int = SCALE) -> np.ndarray:
    """Vectors of one length as whole numbers, each component x being floor(scale * x)."""
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(flat.astype(np.float64).reshape(len(vectors), width) * scale)


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered rows, exact; what is beyond 64 bits becomes the nearest end of their range."""
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if most < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = lambda x: np.array([[int(v) if np.isfinite(v) else int(np.sign(v)) << 1024 for v in row] for row in x], object)
    found = whole(a).reshape(a.shape) @ whole(b).reshape(b.shape).T
    return np.clip(found, _LEAST, _MOST).astype(np.int64)


def score_window(score: np.ndarray, low: int = LOW, high: int = HIGH) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest whole score from ``low`` to ``high`` percent of ``score``, without overflow."""
    hundreds, rest = np.divmod(score, 100)
    return low * hundreds - (-low * rest) // 100, high * hundreds + high * rest // 100


def _heads(scores: np.ndarray, open_: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``n`` greatest open scores of every row; of equal ones the first columns."""
    rows, columns = [np.empty(0, int)], [np.empty(0, int)]
    for _ in range(n):
        left = np.flatnonzero(open_.any(axis=1))
        if not len(left):
            break
        at = np.where(open_[left], scores[left], _LEAST).argmax(axis=1)
        shut = ~open_[left, at]  # where all open ones have the least possible score
        at[shut] = open_[left[shut]].argmax(axis=1)
        open_[left, at] = False
        rows.append(left)
        columns.append(at)
    return np.concatenate(rows), np.concatenate(columns)


def _first_of_each(rows: pa.Table) -> pa.Table:
    """Rows in order of id; of those that share an id, the one with the least version."""
    rows = rows.sort_by([("id", "ascending"), ("version", "ascending")]).combine_chunks()
    ids = rows["id"].to_numpy()
    return rows.filter(pa.array(np.append(True, ids[1:] != ids[:-1])[:len(ids)]))


def best_of_cell(cell: pa.Table, positives: int, negatives: int, low: int, high: int, scale: int) -> pa.Table:
    """The pairs of a cell's anchors and rows that can be in the result.

    While an anchor's positives are not known (``tops`` is null), these are its best
    rows of the same label, then the best of other labels for each positive's score.
    """
    found = [np.empty((3, 0), np.int64)]
    anchors, rows = (_first_of_each(cell.filter(side)) for side in (cell["is_anchor"], pc.invert(cell["is_anchor"])))
    widths = [np.array([len(v) for v in side["vector"]], int) for side in (anchors, rows)]
    for width in np.intersect1d(*widths):
        a, b = (side.filter(pa.array(w == width)) for side, w in zip((anchors, rows), widths, strict=True))
        x, y = (whole_numbers(side["vector"], width, scale) for side in (a, b))
        ids, labels = b["id"].to_numpy(), b["label"].to_numpy()
        for at in range(0, len(a), 128):
            part = a.slice(at, 128)
            own, tops = part["id"].to_numpy(), part["tops"].to_pylist()
            scores = exact_scores(x[at:at + 128], y)
            same = part["label"].to_numpy()[:, None] == labels

            def note(of: np.ndarray, open_: np.ndarray, n: int) -> None:
                i, j = _heads(scores[of], open_, n)
                found.append(np.stack([own[of[i]], ids[j], scores[of[i], j]]))

            new = np.array([i for i, t in enumerate(tops) if t is None], int)
            note(new, same[new] & (own[new][:, None] != ids), positives)
            for nth in range(positives):
                known = np.array([i for i, t in enumerate(tops) if t and len(t) > nth], int)
                least, most = score_window(np.array([tops[i][nth] for i in known], np.int64), low, high)
                inside = (scores[known] >= least[:, None]) & (scores[known] <= most[:, None])
                note(known, ~same[known] & inside, negatives)
    return pa.table(list(np.concatenate(found, axis=1)), ["anchor", "id", "score"])


def pack_key(anchor: int, score: int, positive: bool, row_id: int) -> bytes:
    """A key whose byte order is by anchor, falling score, positives before others, and id."""
    return _KEY.pack(anchor - _LEAST, _MOST - score, not positive, row_id - _LEAST)


def unpack_key(key: bytes) -> tuple[int, int, bool, int]:
    anchor, fallen, other, row_id = _KEY.unpack(key)
    return anchor + _LEAST, _MOST - fallen, not other, row_id + _LEAST


def emit_negatives(keys: Iterator[bytes], positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low: int = LOW, high: int = HIGH) -> Iterator[tuple[int, ...]]:
    """Rows of ``MINED`` from the packed keys of scored pairs, which come in order and may repeat."""
    anchor = last = None
    windows: list[list[int]] = []  # positive, its score, least and greatest score, negatives so far
    for key in keys:
        if key == last:
            continue
        last = key
        of, score, positive, row_id = unpack_key(key)
        if of != anchor:
            anchor, windows = of, []
        if positive:
            if len(windows) < positives:
                windows.append([row_id, score, *map(int, score_window(np.int64(score), low, high)), 0])
            continue
        for window in windows:
            if window[4] < negatives and window[2] <= score <= window[3]:
                window[4] += 1
                yield anchor, window[0], window[4], row_id, window[1], score


def mine_negatives(vectors: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low: int = LOW, high: int = HIGH, scale: int = SCALE,
                   anchor_rows: int = ANCHOR_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (vec_id, label, embedding) for which ``anchor`` holds.

    Returns ``MINED``: for each of an anchor's first ``positives`` other rows of the
    same label, the first ``negatives`` rows of other labels scoring ``low`` to
    ``high`` percent of it. Higher scores come first, ties by smaller vec_id. A score
    is the inner product of the vectors with components floor(``scale`` * x), held
    within 64 bits. Anchors without positives, and positives without negatives, give
    no row.

    Rows with a null id or label, a null vector or null or non-finite components take
    no part, and vectors of different length do not meet. Of rows that share a
    vec_id, one counts, always the same. An empty table gives an empty result. Other
    columns are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    sound = F.forall(components, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    rows = (vectors.where(sound & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
            .select(F.col("vec_id").cast("long").alias("id"), F.xxhash64("label").alias("label"),
                    F.col("embedding").alias("vector"), F.xxhash64("label", "embedding").alias("version"),
                    F.coalesce(anchor, F.lit(False)).alias("is_anchor")))
    size = rows.agg(F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors")).first()
    groups, blocks = max(1, -(-size["anchors"] // anchor_rows)), max(1, -(-size["rows"] // block_rows))
    group, block = (F.pmod(F.xxhash64("id", F.lit(n)), F.lit(n)) for n in (groups, blocks))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    no_tops = F.lit(None).cast("array<long>").alias("tops")

    def best(anchors: DataFrame) -> DataFrame:
        """Each block of anchors meets each block of rows in a task of its own."""
        sides = anchors.select(group.alias("group"), every(blocks).alias("block"), "*").union(
            rows.withColumn("is_anchor", F.lit(False)).select(every(groups), block, "*", no_tops))
        return sides.groupBy("group", "block").applyInArrow(
            lambda cell: best_of_cell(cell, positives, negatives, low, high, scale), PAIRS)

    anchors = rows.where("is_anchor")
    nearest = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    near = durable(best(anchors.select("*", no_tops)).withColumn("nth", F.row_number().over(nearest))
                   .where(F.col("nth") <= positives))
    tops = near.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("nth", "score"))).alias("tops"))
    far = best(anchors.join(tops.select("id", F.col("tops.score").alias("tops")), "id")
               .select(*anchors.columns, "tops"))

    pairs = near.select("*", F.lit(True).alias("positive")).drop("nth").union(far.select("*", F.lit(False)))
    keys = pairs.rdd.map(lambda r: (pack_key(r["anchor"], r["score"], r["positive"], r["id"]), None))
    ordered = keys.repartitionAndSortWithinPartitions(
        max(groups * blocks, vectors.sparkSession.sparkContext.defaultParallelism), lambda key: zlib.crc32(key[:8]))
    mined = ordered.keys().mapPartitions(lambda part: emit_negatives(part, positives, negatives, low, high))
    return vectors.sparkSession.createDataFrame(mined, MINED)
