"""Near-equal embeddings: E8 lattice hashing with neighbour probing.

Each of several tables projects the unit vectors at random to eight dimensions
and rounds them to the nearest point of the E8 lattice, the densest packing
there, so cells are as round as they get. A vector lives in its own cell and
also visits the neighbouring cells nearest to it. Whoever meets in a cell is
compared by exact cosine. A pair that meets in several cells counts in the
first one only, which both vectors' cells tell, so links are counted on the spot
and pairs are never written out.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerstream.llm.columns import durable, map_groups
from ledgerstream.llm.components import components, join_labels

MIN_COSINE = 0.95
TABLES = 5
PROBES = 4
#: Lattice units for a distance of 1 between unit vectors, before projection.
SCALE = 1.0
CROWD_ROWS = 2_000


@lru_cache(maxsize=1)
def _steps() -> np.ndarray:
    """The 240 shortest vectors of E8: the ways to the neighbouring cells."""
    whole = [np.eye(8)[i] * a + np.eye(8)[j] * b
             for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    half = [np.array(s) / 2 for s in product((1, -1), repeat=8) if np.prod(s) > 0]
    return np.array(whole + half)


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The nearest E8 point to each row of ``x``.

    E8 is the whole-numbered points with an even sum, and the same moved by 1/2.
    """
    found = []
    for shift in (0.0, 0.5):
        near = np.rint(x - shift)
        off = x - shift - near
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(off[odd]).argmax(axis=1)
        near[odd, worst] += np.where(off[odd, worst] < 0, -1, 1)
        found.append(near + shift)
    far = ((x - found[0]) ** 2).sum(axis=1) > ((x - found[1]) ** 2).sum(axis=1)
    return np.where(far[:, None], found[1], found[0])


def cells(unit: np.ndarray, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """Cell numbers of unit vectors: [vector, table, own cell and then the visited ones]."""
    out = np.empty((len(unit), tables, 1 + probes), np.int64)
    for t in range(tables):
        rng = np.random.default_rng([t, unit.shape[1]])
        x = unit @ rng.standard_normal((unit.shape[1], 8)) * SCALE
        home = nearest_e8(x)
        towards = (x - home) @ _steps().T
        near = np.argpartition(-towards, probes, axis=1)[:, :probes]
        points = np.concatenate([home[:, None], home[:, None] + _steps()[near]], axis=1)
        factors = rng.integers(-2**62, 2**62, 8) | 1
        out[:, t] = (2 * points).astype(np.int64) @ factors + t
    return out


def _unit(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    x = vectors.flatten().to_numpy().astype(np.float64).reshape(-1, width)
    x /= np.abs(x).max(axis=1, keepdims=True)  # neither tiny nor huge components vanish when squared
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _visits(distinct: DataFrame, tables: int, probes: int, with_vector: bool) -> DataFrame:
    """A row for each cell that a vector lives in or visits."""
    kind = distinct.schema["vector"].dataType.simpleString()
    schema = "cell long, place int" + f", node long, size long, vector {kind}" * with_vector
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        for batch in batches:
            widths = np.diff(batch.column("vector").offsets.to_numpy())
            for width in np.unique(widths):
                rows = batch.filter(pa.array(widths == width))
                for at in range(0, rows.num_rows, 1_000):
                    part = rows.slice(at, 1_000)
                    unit = _unit(part.column("vector"), width)
                    found = cells(unit, tables, probes).reshape(len(unit), -1)
                    each = np.repeat(np.arange(len(unit)), found.shape[1])
                    columns = [found.ravel(), np.tile(np.arange(found.shape[1], dtype=np.int32), len(unit))]
                    if with_vector:
                        columns += [part.column(c).take(pa.array(each)) for c in ("node", "size", "vector")]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) if isinstance(c, np.ndarray) else c
                         for c, f in zip(columns, out, strict=True)], schema=out)

    return distinct.select("node", "size", "vector").mapInArrow(run, schema)


def _meeting(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """[pair, table]: 1 if they share their own cell, 2 if only x visits y's, 3 if y visits x's, else 0."""
    visits = (x[:, :, 1:] == y[:, :, :1]).any(axis=2)
    visited = (y[:, :, 1:] == x[:, :, :1]).any(axis=2)
    return np.select([x[:, :, 0] == y[:, :, 0], visits, visited], [1, 2, 3], 0)


def _count_links(rows: pa.Table, min_cosine: float, tables: int, probes: int) -> pa.Table | None:
    """Links of each vector found in whole cells, and the least row that it hangs together with."""
    column = lambda c: rows.column(c).to_numpy()
    key, place, node, size, block, mate = map(column, ("key", "place", "node", "size", "block", "mate"))
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
    labels, links = np.arange(len(key)), np.zeros(len(key), np.int64)
    vectors = rows.column("vector").combine_chunks()
    for lo, hi in zip(starts[:-1], starts[1:], strict=True):
        table, own = place[lo] // (1 + probes), place[lo:hi] % (1 + probes) == 0
        if hi - lo < 2 or not own.any():
            continue
        part = vectors.slice(lo, hi - lo)
        unit = _unit(part, len(part[0]))
        homes = np.flatnonzero(own)
        found = None
        for at in range(0, len(homes), 256):
            a = homes[at:at + 256]
            i, j = np.nonzero(unit[a] @ unit.T >= min_cosine)
            i = a[i]
            # two that live here meet once, visitors never meet each other, crowded cells meet block by block
            keep = (node[lo + i] != node[lo + j]) & (~own[j] | (node[lo + i] < node[lo + j]))
            keep &= (block[lo + i] == mate[lo + i]) | (block[lo + i] != block[lo + j])
            i, j = i[keep], j[keep]
            if not len(i):
                continue
            if found is None:
                found = cells(unit, tables, probes)
            for part_at in range(0, len(i), 50_000):
                x, y = i[part_at:part_at + 50_000], j[part_at:part_at + 50_000]
                how = _meeting(found[x], found[y])
                first = (how[:, :table] == 0).all(axis=1) & np.where(own[y], how[:, table] == 1, how[:, table] != 1)
                both = (found[x][:, table, 1:] == found[y][:, table, :1]).any(axis=1)
                first &= own[y] | ~both | (node[lo + y] < node[lo + x])  # each visits the other: once
                x, y = lo + x[first], lo + y[first]
                np.add.at(links, x, size[y])
                np.add.at(links, y, size[x])
                labels = join_labels(labels, x, y)
    linked = np.flatnonzero(links)
    return pa.table({"node": node[linked], "links": links[linked], "other": node[labels[linked]]}) if len(linked) else None


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, tables: int = TABLES,
                 probes: int = PROBES, crowd_rows: int = CROWD_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other rows with a cosine of at least ``min_cosine``;
    ``component_id`` is the least vec_id reachable over links. Equal vectors are
    compared as one. Null, empty or zero vectors and those with null or non-finite
    components link with nothing, nor do vectors of different length. The index
    misses a small share of links near ``min_cosine``. A cell with more than
    ``crowd_rows`` rows is compared block by block in tasks of its own. Other
    columns are dropped.
    """
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    vector = F.col("embedding").cast("array<float>" if single else "array<double>")
    sound = (F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
             & F.exists(vector, lambda x: x != 0))
    prints = vectors.select("vec_id", vector.alias("vector"), F.coalesce(sound, F.lit(False)).alias("sound")).select(
        "vec_id", "vector", "sound", F.xxhash64("vector").alias("p"), F.xxhash64(F.reverse("vector")).alias("q"))
    distinct = durable(prints.where("sound and vec_id is not null").groupBy("p", "q").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("size"), F.any_value("vector").alias("vector")))

    crowded = (_visits(distinct, tables, probes, with_vector=False).groupBy("cell").count()
               .where(F.col("count") > crowd_rows)
               .select("cell", F.ceil(F.col("count") / crowd_rows).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    met = (_visits(distinct, tables, probes, with_vector=True).join(durable(crowded), "cell", "left")
           .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
           .withColumn("mate", F.explode(F.sequence(F.lit(0), blocks - 1)))
           .withColumn("key", F.xxhash64("cell", F.least("block", "mate"), F.greatest("block", "mate"))))
    found = durable(map_groups(met.select("key", "place", "node", "size", "block", "mate", "vector"), "key",
                               lambda rows: _count_links(rows, min_cosine, tables, probes),
                               "node long, links long, other long", chunk_rows=20_000))
    named = (distinct.select("p", "q", "node", "size")
             .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(components(found.select(F.col("node").alias("a"), F.col("other").alias("b"))), "node", "left"))
    return (prints.select("vec_id", "sound", "p", "q").join(durable(named), ["p", "q"], "left")
            .select("vec_id",
                    F.when(F.col("sound") & F.col("size").isNotNull(), F.col("size") - 1 + F.coalesce("links", F.lit(0)))
                    .otherwise(0).alias("n_links"),
                    F.when(F.col("sound"), F.coalesce("component", "node")).otherwise(F.col("vec_id"))
                    .alias("component_id")))
