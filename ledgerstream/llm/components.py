"""Connected components of a graph of links, by alternating star operations.

Every round joins each node's larger neighbours, then its smaller ones, to the
least node around it, until only stars around the least node of each component
are left. The number of rounds grows with the logarithm of a component's size.
Links stay distributed and each round is checkpointed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.llm.columns import durable


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the least node it can reach.

    Links may repeat, point either way or join a node to itself; links with a
    null end count for nothing. Nodes that have no link to another are left out.
    """
    edges = durable(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                    .where("a is not null and b is not null and a <> b").distinct())
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.union(edges.select("other", "node"))
        larger = _hung(both, "other > node")
        edges = durable(_hung(larger, "other < node", with_node=True))
    return edges.withColumnRenamed("other", "component").union(
        edges.select("other", "other").distinct())


def _hung(edges: DataFrame, which: str, with_node: bool = False) -> DataFrame:
    """Hang the neighbours that ``which`` selects on the least one around each node."""
    least = durable(edges.groupBy("node").agg(F.min("other").alias("least"))
                    .withColumn("least", F.least("node", "least")))
    hung = (edges.join(least, "node").where(which)
            .select(F.col("other").alias("node"), F.col("least").alias("other")))
    return (hung.union(least) if with_node else hung).where("node <> other").distinct()


def _state(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("node", "other")
    return tuple(edges.agg(F.count("*"), F.bit_xor(mixed), F.sum(F.col("other").cast("decimal(38,0)"))).first())


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component labels of the rows 0..n after joining rows ``a`` with rows ``b``, inside a task."""
    while (differ := labels[a] != labels[b]).any():
        x, y = labels[a[differ]], labels[b[differ]]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (jumped := labels[labels]).tobytes() != labels.tobytes():
            labels = jumped
    return labels
