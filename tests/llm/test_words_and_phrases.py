"""Token counts and phrases against the tokenizer and brute force, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerstream.llm import jobs, phrases, token_counts

SCHEMA = "doc_id long, text string, lang string, n long, n_tokens string, phrase string"
PARTS = ["don't", " ", "\n", "Été", "ß", "x1y2", "_", "…", "½", "é", "日本", "<|", "<|endoftext|>", "\x85", "Ж", "µ", "!?", "'s",
         "ΑΣ", "İ", "\0", "\x1c", "a" * 40]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    return [None, "", " \n", "word " * 9_000, "a" * 50_000, *("".join(rng.choices(PARTS, k=rng.randrange(12))) for _ in range(2_000))]


def test_token_counts_equal_the_tokenizer(spark, texts):
    docs = spark.createDataFrame([(i, t, None, 1, None, None) for i, t in enumerate(texts)] + [(None, "x", *[None] * 4)] * 2, SCHEMA)
    whole = Tokenizer.from_file(jobs.tokenizer_path())
    got = token_counts.count_tokens(docs, jobs.tokenizer_path()).collect()
    assert [tuple(r) for r in got if r["doc_id"] is None] == [(None, 1, 1, False)] * 2
    for r in got:
        if r["doc_id"] is not None:
            text = texts[r["doc_id"]] or ""
            n = len(whole.encode(text, add_special_tokens=False).ids)
            assert tuple(r)[1:] == (len(text.encode()), n, n > 2048)
    assert token_counts.count_tokens(docs.limit(0), jobs.tokenizer_path()).count() == 0


def _pieces(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [re.findall("[^ \t]+", piece) for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower)]


def _mined_by_hand(rows, min_count, top):
    counts = {}
    for _, text, lang, *_ in rows:
        found = counts.setdefault(lang or "und", Counter())
        for w in _pieces(text):
            found.update(tuple(w[i:i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {(p[i:j], a) for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        scored = []
        for p, a in often.items():
            if (p, a) not in inside:
                cuts = [(1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("shard_bytes", [1 << 23, 900])
def test_phrases_equal_brute_force(spark, texts, shard_bytes):
    rng = random.Random(1)
    words = ["The", "the", "a", "a", "of", "é", "É", "x\0y", "日本", "end."]
    prose = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", "\n"]) for _ in range(rng.randrange(60)))
    rows = [(i, prose() + "new york city, ", ["en", "en", None, "und", "de"][i % 5], 1, None, None) for i in range(150)]
    rows += [(None, t, "en", None, None, None) for t in texts[:5]]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = phrases.mine_phrases(docs, min_count=4, top=200, shard_bytes=shard_bytes)
    assert sorted(map(tuple, got.collect())) == _mined_by_hand(rows, 4, 200)
    assert phrases.mine_phrases(docs.limit(0)).count() == phrases.mine_phrases(docs.where("text is null")).count() == 0


def test_index_tells_the_only_neighbours():
    ids = np.array([0, 1, 2, 3, 0, 1, 2, 3, 0, 2, 3, 0])
    index = phrases.PhraseIndex(ids, 4)
    found, counts, rows, back = index.extend(*index.words())
    assert found.tolist() == [[1, 2], [2, 3]] and counts.tolist() == [2, 3]
    assert index.constant(index.previous, rows, counts).tolist() == [0, 0]
    assert index.constant(index.following, back, counts).tolist() == [3, 0]
