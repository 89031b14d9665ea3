"""Near copies of documents: SimHash fingerprints joined on a binary trie.

Two fingerprints link if they differ in few bits. Of ``max_bits + 2`` blocks of
bits, such a pair shares two whole blocks, so fingerprints are dealt out by the
values of each pair of blocks. Within such a group they form a binary trie, and
the trie is joined with itself: pairs of nodes go down together, the bits in
which they part add up, and a pair over the error budget is dropped with all
below it. Pairs whose leaves are known to hang together are dropped too, so a
crowd of near copies costs little more than its members.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.llm.columns import durable, map_columns, map_groups
from ledgerstream.llm.components import components, join_labels

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, signed; 0 without a word.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer words
    than a shingle has them all as its only shingle. A bit is set if it is set in
    over half of the shingles' XXH64 values.
    """
    words = (text or "").encode().lower().split()
    n = max(1, len(words) - shingle_words + 1)
    if not words:
        return 0
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65_536):
        part = words[at:min(at + 65_536, n) + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(min(shingle_words, len(words)))), strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def trie_components(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Join the trie of each key's ``prints`` with itself.

    Returns the rows ordered by key and fingerprint, and each one's label in that
    order: the first row that it hangs together with.
    """
    prints = prints.view(np.uint64)
    order = np.lexsort((prints, keys))
    keys, prints = keys[order], prints[order]
    labels = np.arange(len(keys))
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    roots = np.stack([edges[:-1], edges[1:]])[:, np.diff(edges) > 1]
    # a pair of nodes: rows from and to of one, of the other, and the bits that differ so far
    waiting = [(63, np.concatenate([roots, roots, np.zeros_like(roots[:1])]))]
    while waiting:
        bit, pairs = waiting.pop()
        changes = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])
        a, a_end, b, b_end, _ = pairs
        joined = (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1]) & (labels[a] == labels[b])
        pairs = pairs[:, ~joined]
        if pairs.shape[1] > 200_000:
            pairs = pairs[:, np.argsort(pairs[4], kind="stable")]
            half = pairs.shape[1] // 2
            waiting += [(bit, pairs[:, half:]), (bit, pairs[:, :half])]
            continue
        a, a_end, b, b_end, _ = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[single], b[single]
        near = np.bitwise_count(prints[x] ^ prints[y]) <= max_bits
        labels = join_labels(labels, x[near], y[near])
        pairs = pairs[:, ~single]
        if not pairs.shape[1]:
            continue
        zeros = np.concatenate([[0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1) == 0)])
        a, a_end, b, b_end, bits = pairs
        a_mid, b_mid = a + zeros[a_end] - zeros[a], b + zeros[b_end] - zeros[b]
        other = a != b
        down = np.concatenate([
            np.stack([a, a_mid, b, b_mid, bits]), np.stack([a_mid, a_end, b_mid, b_end, bits]),
            np.stack([a, a_mid, b_mid, b_end, bits + 1]),
            np.stack([a_mid, a_end, b, b_mid, bits + 1])[:, other]], axis=1)
        a, a_end, b, b_end, bits = down
        alone = (a == b) & (a_end - a == 1)
        down = down[:, (a < a_end) & (b < b_end) & (bits <= max_bits) & ~alone]
        if down.shape[1]:
            waiting.append((bit - 1, down))
    return order, labels


def _block_keys(prints: F.Column, max_bits: int) -> F.Column:
    """One key for each pair of bit blocks: the pair's number and the blocks' bits."""
    edges = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [F.shiftrightunsigned(prints, lo).bitwiseAND(F.lit((1 << hi - lo) - 1))
              for lo, hi in zip(edges, edges[1:], strict=False)]
    return F.array(*[F.xxhash64(F.lit(i), a, b) for i, (a, b) in enumerate(combinations(blocks, 2))])


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) links that join all ``prints`` (node, print) within ``max_bits`` of each other.

    Fingerprints must be distinct. The links are those of a spanning forest.
    """
    def join(rows: pa.Table) -> pa.Table | None:
        column = lambda c: rows.column(c).to_numpy()
        order, labels = trie_components(column("key"), column("print"), max_bits)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        nodes = column("node")[order]
        return pa.table({"a": nodes[linked], "b": nodes[labels[linked]]}) if len(linked) else None

    keyed = prints.select(F.explode(_block_keys(F.col("print"), max_bits)).alias("key"), "print", "node")
    return map_groups(keyed, "key", join, "a long, b long")


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, print, component_id, text_hash) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the least doc_id that can be reached over links of at
    most ``max_bits`` differing bits. Documents with equal fingerprints are joined
    as one. Texts that are null or have no word share fingerprint 0. A repeated row
    gives a repeated row; a null doc_id is kept and names no component. Other
    columns are dropped.
    """
    prints = durable(map_columns(
        docs.select("doc_id", "text", F.xxhash64("text")),
        lambda ids, texts, hashes: [ids, [fingerprint(t, shingle_words) for t in texts], hashes],
        "doc_id long, print long, text_hash long"))
    nodes = durable(prints.groupBy("print").agg(F.min("doc_id").alias("node")))
    groups = components(link_fingerprints(nodes.where("node is not null"), max_bits))
    named = durable(nodes.join(groups, "node", "left")
                    .select("print", F.coalesce("component", "node").alias("component_id")))
    return prints.join(named, "print").select("doc_id", "print", "component_id", "text_hash")


def drop_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of near copies, with all columns of ``docs`` as they are.

    The document with the least doc_id stays. Where several rows of a group share
    that doc_id, one of them stays. Rows without a doc_id go if a document with
    one is near; of the others, one row of each text stays.
    """
    groups = durable(near_copies(docs, shingle_words, max_bits))
    first = F.col("component_id").isNull() | F.col("doc_id").eqNullSafe(F.col("component_id"))
    surplus = groups.where(~first).select(F.col("doc_id").alias("copy_id"), "text_hash").distinct()
    kept = docs.join(surplus, docs["doc_id"].eqNullSafe(surplus["copy_id"])
                     & (F.xxhash64(docs["text"]) == surplus["text_hash"]), "left_anti")
    repeated = durable(groups.where(first).groupBy(F.col("doc_id").alias("repeated_id")).count()
                       .where("count > 1").select("repeated_id"))
    if repeated.isEmpty():
        return kept
    again = kept["doc_id"].eqNullSafe(repeated["repeated_id"])
    one = (kept.join(repeated, again, "left_semi")
           .groupBy("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("unnamed"))
           .agg(F.first(F.struct(*[kept[c] for c in docs.columns])).alias("row")))
    return kept.join(repeated, again, "left_anti").union(one.select("row.*"))
