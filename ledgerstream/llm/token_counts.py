"""Token counts of texts under a byte-pair vocabulary, without making tokens.

Each word starts as a linked list of its bytes. A heap gives the adjacent pair
of the lowest merge rank (the leftmost of several), which becomes one symbol and
may form new pairs with its neighbours. A word has as many tokens as it had
bytes, less the merges made. Words repeat, so their counts are kept per worker.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.llm.words import plain_words, splits_words

TOKEN_LIMIT = 2048
#: Words kept with their counts in each worker, and the longest of them.
KEPT_WORDS = 500_000
KEPT_LENGTH = 64


class _Kept(dict):
    """Counts of words, made when first asked for."""

    def __init__(self, count: Callable[[str], int]):
        self._count = count

    def __missing__(self, word: str) -> int:
        n = self._count(word)
        if len(word) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = n
        return n


class TokenCounter:
    """Counts the tokens of texts under a byte-level BPE ``tokenizers`` file, given as its JSON text.

    Special tokens written out in a text count as one each, as the library reads
    them by default; none is added.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        parts = json.loads(definition)
        model, added = parts["model"], parts["added_tokens"]
        if model["type"] != "BPE" or any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in added):
            raise ValueError("expected a byte-pair vocabulary with plain special tokens")
        self._library = Tokenizer.from_str(definition)
        self._plain = splits_words(parts)
        self._special = re.compile("|".join(
            re.escape(t["content"]) for t in sorted(added, key=lambda t: -len(t["content"]))) or "(?!)")
        self._end = model.get("end_of_word_suffix") or ""
        self._symbols = model["vocab"]
        self._merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self._merges[self._symbols[left], self._symbols[right]] = (rank, self._symbols[left + right])
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte = dict(zip(shown, map(chr, shown), strict=True)) | {b: chr(256 + i) for i, b in enumerate(hidden)}
        self._words = _Kept(lambda word: self.count_symbols("".join(byte[b] for b in word.encode())))
        self._pieces = _Kept(self.count_symbols)

    def count_symbols(self, word: str) -> int:
        """Tokens of one word, written with a character for each byte."""
        if not word:
            return 0
        symbols = [self._symbols[c] for c in word[:-1]] + [self._symbols[word[-1] + self._end]]
        size, merges = len(symbols), self._merges
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(merges[pair][0], i) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if pair in merges]
        heapify(heap)
        merged = 0
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            found = merges.get((symbols[i], symbols[j])) if j < size else None
            if found is None or found[0] != rank:
                continue  # one of the two has been merged with another neighbour since
            symbols[i], symbols[j] = found[1], -1
            merged += 1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (pair := merges.get((symbols[i], symbols[k]))):
                    heappush(heap, (pair[0], i))
            if (h := before[i]) >= 0 and (pair := merges.get((symbols[h], symbols[i]))):
                heappush(heap, (pair[0], h))
        return size - merged

    def __call__(self, text: str) -> int:
        if self._plain and (words := plain_words(text)) is not None:
            return sum(map(self._words.__getitem__, words))
        total, at = 0, 0
        for found in [*self._special.finditer(text), None]:
            part = text[at:found.start() if found else len(text)]
            if self._library.normalizer:
                part = self._library.normalizer.normalize_str(part)
            total += sum(self._pieces[piece] for piece, _ in self._library.pre_tokenizer.pre_tokenize_str(part))
            if found:
                total, at = total + 1, found.end()
        return total


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    """One counter per Python worker, kept between tasks."""
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs`` (doc_id, text).

    ``n_bytes`` is the length in UTF-8; ``over_limit`` tells whether there are more
    than ``limit`` tokens. A null text counts as empty and has none of either.
    Repeated rows and rows without a doc_id are counted like any other, an empty
    table gives an empty one, other columns are dropped. The vocabulary is read
    where the job is started and travels with the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        count = _counter(shared.value)
        return pa.array([count(text.as_py()) for text in texts], pa.int64())

    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
