"""Phrases that occur far more often than their parts would by chance.

Each shard of the corpus gets an FM-index over its word ids: the words in order of
what follows them (and, for the way back, of what precedes them), each with its
neighbour on the other side. A phrase is an interval of such an order, so extending
all phrases by a word on the left is one pass over their intervals; it yields counts,
and both intervals tell whether the same word always stands before or after. Phrases
have a few words at most, so the orders are sorted that deep only. Counts are then
summed over the shards.

A long phrase is only as frequent as each pair of words in it. Pairs are therefore
counted first, by hashes, and the texts are cut wherever a pair is rare in the
corpus. The second pass sees the remaining runs alone, which loses no frequent
phrase and spares the many rare ones their way through the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.llm.columns import durable, landed

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2_000
SHARD_BYTES = 8 << 20

SHARDS = "lang string, words array<string>, counts array<long>, ids binary"
PHRASES = "lang string, phrase string, n long, before long, after long"

#: What each byte is: 0 a gap between words, 1 an end of a piece, 2 part of a word.
_KINDS = np.full(256, 2, np.uint8)
_KINDS[[0x20, 0x09]] = 0
_KINDS[[*b".,;:!?\n\x0b\x0c\r"]] = 1


def _apart(ids: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """``ids`` with a 0 before each that opens a run, and at the end."""
    out = np.zeros(len(ids) + int(opens.sum()) + 1, np.int32)
    out[np.arange(len(ids)) + np.cumsum(opens)] = ids
    return out


def word_ids(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The words of ``texts`` as numbers from 1 with a 0 around every piece, and their spellings in that order."""
    texts = texts.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]].copy()
    data[(data >= 65) & (data <= 90)] += 32
    kinds = _KINDS[data]
    word = kinds == 2
    edge = np.zeros(len(data) + 1, bool)  # where a text begins
    edge[ends - ends[0]] = True
    first = np.flatnonzero(word & (edge[:-1] | ~np.append(False, word[:-1])))
    last = np.flatnonzero(word & (edge[1:] | ~np.append(word[1:], False)))
    if not len(first):
        return np.zeros(1, np.int32), pa.array([], pa.string())
    passed = np.cumsum(edge[:-1] | (kinds == 1), dtype=np.int64)
    opens = np.append(True, passed[first[1:]] != passed[last[:-1]])
    letters = data[word]
    starts = np.append(0, np.cumsum(last + 1 - first)).astype(np.int32)
    coded = pa.StringArray.from_buffers(len(first), pa.py_buffer(starts), pa.py_buffer(letters)).dictionary_encode()
    return _apart(coded.indices.to_numpy() + 1, opens), coded.dictionary


def shard_texts(batches: Iterator[pa.RecordBatch], shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """Shards of one language with about ``shard_bytes`` of text each; a longer text is a shard of its own."""
    held: dict[str, list[pa.Array]] = {}
    sizes: dict[str, int] = {}

    def flush(lang: str) -> pa.RecordBatch:
        ids, words = word_ids(pa.concat_arrays(held.pop(lang)))
        del sizes[lang]
        counts = np.bincount(ids, minlength=len(words) + 1)[1:]
        return pa.RecordBatch.from_arrays(
            [pa.array([lang]), *(pa.ListArray.from_arrays([0, len(c)], c) for c in (words, pa.array(counts))),
             pa.array([ids.tobytes()])], ["lang", "words", "counts", "ids"])

    for batch in batches:
        langs = batch.column("lang")
        for lang in langs.unique().to_pylist():
            texts = batch.column("text").filter(pc.equal(langs, lang)).fill_null("")
            cuts = np.cumsum(pc.binary_length(texts).to_numpy()) // shard_bytes
            edges = [0, *(np.flatnonzero(np.diff(cuts)) + 1), len(texts)]
            for a, b in zip(edges, edges[1:], strict=False):
                part = pa.concat_arrays([texts.slice(a, b - a)])
                held.setdefault(lang, []).append(part)
                sizes[lang] = sizes.get(lang, 0) + part.nbytes
                if sizes[lang] >= shard_bytes:
                    yield flush(lang)
        while sum(sizes.values()) >= 4 * shard_bytes:
            yield flush(max(sizes, key=sizes.get))
    for lang in list(held):
        yield flush(lang)


class PhraseIndex:
    """A bidirectional FM-index over word ids, with a 0 first, last and between pieces.

    Both orders are sorted by ``depth`` words, so phrases up to that long are
    intervals of them, and phrases one word longer can still be counted.
    """

    def __init__(self, ids: np.ndarray, depth: int):
        self.ids, self.depth = ids.astype(np.int64), depth
        self.symbols = int(self.ids.max(initial=0)) + 1
        order = self._order(1)
        self.previous = self.ids[order - 1]
        #: Where each row's suffix goes when its previous word is put before it.
        self.longer = np.empty(len(ids), np.int64)
        self.longer[np.argsort(self.previous, kind="stable")] = np.arange(len(ids))

    def _order(self, step: int) -> np.ndarray:
        """Positions in order of the ``depth`` words read from them forwards (1) or backwards (-1)."""
        keys, have = self.ids, 1
        while have < self.depth:
            ranks = keys if have == 1 else np.unique(keys, return_inverse=True)[1]
            add = min(have, self.depth - have)
            keys, have = ranks * (int(ranks.max()) + 1) + np.roll(ranks, -step * add), have + add
        return np.argsort(keys)

    @cached_property
    def following(self) -> np.ndarray:
        """The word after each row of the backward order, and 0 where there is none."""
        return np.roll(self.ids, -1)[self._order(-1)]

    def words(self) -> tuple[np.ndarray, ...]:
        """Every word as a phrase: its ids, count and first row in both orders."""
        counts = np.bincount(self.ids, minlength=self.symbols)
        rows = np.cumsum(counts) - counts
        found = np.flatnonzero(counts)
        found = found[found > 0]
        return found[:, None], counts[found], rows[found], rows[found]

    def extend(self, phrases: np.ndarray, counts: np.ndarray, rows: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, ...]:
        """All phrases with one more word on the left, in the same form."""
        of = np.repeat(np.arange(len(counts)), counts)
        each = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
        row = rows[of] + each
        keys = of * self.symbols + self.previous[row]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        many = np.diff(np.append(starts, len(keys)))
        parent, word = np.divmod(keys[starts], self.symbols)
        ahead = starts - (np.cumsum(counts) - counts)[parent]  # rows of the parent with a smaller word before it
        real = word > 0
        return (np.column_stack([word, phrases[parent]])[real], many[real],
                self.longer[row[order[starts]]][real], (back[parent] + ahead)[real])

    @staticmethod
    def constant(neighbours: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The one word in each interval of ``neighbours``; 0 if there are several or none."""
        changes = np.cumsum(np.append(0, neighbours[1:] != neighbours[:-1])[:len(neighbours)])
        return np.where(changes[rows] == changes[rows + counts - 1], neighbours[rows], 0)


def _pair_keys(prints: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each pair of words, alike in all shards."""
    return prints[left] * np.int64(-7046029254386353131) + prints[right]


def count_pairs(ids: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all pairs of neighbouring words in a shard, with their counts."""
    index = PhraseIndex(ids, 1)
    pairs, counts, _, _ = index.extend(*index.words())
    return _pair_keys(prints, pairs[:, 0], pairs[:, 1]), counts


def count_phrases(ids: np.ndarray, prints: np.ndarray, frequent: np.ndarray,
                  max_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Phrases of 2 to ``max_words`` words whose pairs are all ``frequent``: word ids and counts.

    Also the one word that stands before, and after, each of them in this shard; 0 if
    there are several or none, and for the longest phrases.
    """
    joined = (ids[:-1] > 0) & (ids[1:] > 0) & np.isin(_pair_keys(prints, ids[:-1], ids[1:]), frequent)
    joined = np.concatenate([[False], joined, [False]])
    kept = np.flatnonzero(joined[:-1] | joined[1:])
    index = PhraseIndex(_apart(ids[kept], ~joined[kept]), max_words - 1)
    level = index.words()
    for length in range(2, max_words + 1):
        level = phrases, counts, rows, back = index.extend(*level)
        if length < max_words:
            yield phrases, counts, index.constant(index.previous, rows, counts), index.constant(index.following, back, counts)
        else:
            yield phrases, counts, np.zeros_like(counts), np.zeros_like(counts)


def _pairs_of_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            shard, ids, prints = (batch.column(c)[row] for c in ("shard", "ids", "prints"))
            keys, counts = count_pairs(np.frombuffer(ids.as_py(), np.int32), np.append(0, prints.values))
            found = pa.RecordBatch.from_arrays(
                [pa.repeat(shard, len(keys)), pa.array(keys), pa.array(counts.astype(np.int32))], ["shard", "key", "n"])
            yield from (found.slice(at, 50_000) for at in range(0, len(found), 50_000))


def _phrases_of_shard(shard: pa.Table, frequent: pa.Table, max_words: int) -> pa.Table:
    lang, ids, words, prints = (shard.column(c)[0] for c in ("lang", "ids", "words", "prints"))
    known = np.append(0, prints.values)
    tables = []
    for phrases, counts, before, after in count_phrases(
            np.frombuffer(ids.as_py(), np.int32), known, frequent["key"].to_numpy(), max_words):
        texts = pc.binary_join_element_wise(*(words.values.take(pa.array(w - 1)) for w in phrases.T), " ")
        tables.append(pa.table(
            [pa.repeat(lang, len(counts)), texts, pa.array(counts),
             *(pa.array(known[side], mask=side == 0) for side in (before, after))],
            ["lang", "phrase", "n", "before", "after"]))
    return pa.concat_tables(tables)


def mine_phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP,
                 shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (lang, text) by how far they exceed chance.

    Texts are lower-cased (A-Z) and split into pieces at punctuation and line ends, and
    pieces into words at spaces and tabs. Phrases of 2 to ``max_words`` words that occur
    ``min_count`` times or more are candidates, except those that always stand next to
    the same word: the longer phrase takes their place. With ``n`` words in the
    language, a phrase found ``a`` times scores floor(1000 * a * n / (l * r)), where
    ``l`` and ``r`` count its two parts when cut where that score is lowest.

    Returns (lang, rank, phrase, a, l, r, n, score), ordered by falling score, falling
    ``a`` and phrase. A null text counts as empty, a null language as ``und``; repeated
    rows count as often as they occur; an empty table gives an empty result.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    shards = landed(docs.select(lang, "text").mapInArrow(lambda b: shard_texts(b, shard_bytes), SHARDS)
                    .withColumn("shard", F.monotonically_increasing_id()))
    hashed = shards.select("shard", "lang", "ids", "words", F.transform("words", lambda w: F.xxhash64(w)).alias("prints"))

    pairs = hashed.select("shard", "ids", "prints").mapInArrow(_pairs_of_shards, "shard long, key long, n int")
    everywhere = F.sum("n").over(Window.partitionBy("key"))  # a row per shard at most
    frequent = pairs.withColumn("n", everywhere).where(F.col("n") >= min_count).select("shard", "key")
    counted = hashed.groupBy("shard").cogroup(frequent.groupBy("shard")).applyInArrow(
        lambda shard, keys: _phrases_of_shard(shard, keys, max_words), PHRASES)
    fixed = lambda side: (F.count(side) == F.count("*")) & (F.min(side) == F.max(side))
    found = durable(counted.groupBy("lang", "phrase").agg(
        F.sum("n").alias("a"), (fixed("before") | fixed("after")).alias("part")).where(F.col("a") >= min_count))

    words = (shards.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w"))
             .groupBy("lang", F.col("w.words").alias("phrase")).agg(F.sum("w.counts").alias("a")))
    sizes = shards.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y)).alias("n"))
    known = durable(words.where(F.col("a") >= min_count).union(found.select("lang", "phrase", "a")))
    part = lambda at, size: F.array_join(F.slice("words", at, size), " ")
    cuts = (found.where("not coalesce(part, false)").withColumn("words", F.split("phrase", " "))
            .withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"),
                    part(F.col("cut") + 1, F.size("words")).alias("right")))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    score = F.expr("(cast(1000 * a as decimal(19)) * cast(n as decimal(18))) div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    scored = (cuts.join(sizes, "lang").groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct(score.cast("long").alias("score"), "cut", "l", "r")).alias("least"))
              .select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score"))

    best = [F.desc("score"), F.desc("a"), "phrase"]
    spread = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    ranked = (scored.withColumn("rank", F.row_number().over(spread)).where(F.col("rank") <= top)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
