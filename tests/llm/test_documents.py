"""Document operators against brute force, on small rows made up for the tests.

Credentials, personal data and junk texts here are invented.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerstream.llm import (
    co_training, jobs, line_labels, mixing, packing, personal_data, secret_scan, simhash_dedup)
from ledgerstream.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string"
TEXTS = [
    "", None, " \n\t ", "one", "one two three four", "One two three four",
    "İstanbul ½ café ﬁ ²³ <|endoftext|> \x1c x́ 日本語 مرحبا", "it's they'll 42 -- ok_then",
    "word " * 9_000, "a" * 50_000, "same line here\nsame line here\nother", "same line here\nsame line here\nother",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls in every column, repeated rows, very long texts and columns that clash with results."""
    rows = [(i, t, None, ["b", "a", None][i % 3], None, "x", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], rows[8]], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_is_gapless_and_exact(docs):
    whole = Tokenizer.from_file(jobs.tokenizer_path())
    packed = packing.pack_documents(docs, jobs.tokenizer_path(), 64)
    got = jobs.with_checksums(packed).toPandas()
    for row in got.itertuples():
        ids = whole.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [1]
        part = np.array(ids[row.start:row.start + row.length], "<u4")
        assert (row.start, row.ids_crc32) == (64 * row.piece, zlib.crc32(part.tobytes()))
    got = got.sort_values(["sequence_id", "offset"])
    assert (got.groupby("sequence_id").length.cumsum() - got.length == got.offset).all()
    assert (got.offset + got.length <= 64).all()
    assert got.sequence_id.nunique() <= got.length.sum() / 64 + 2


def test_sequences_hold_every_token(docs):
    whole = Tokenizer.from_file(jobs.tokenizer_path())
    rows = packing.sequences(packing.pack_documents(docs, jobs.tokenizer_path(), 64)).collect()
    assert sorted(r["sequence_id"] for r in rows) == list(range(len(rows)))
    found = Counter()
    for row in rows:
        assert len(row["ids"]) == sum(p["length"] for p in row["pieces"]) <= 64
        for p in row["pieces"]:
            found[p["doc_id"], p["start"], tuple(row["ids"][p["offset"]:p["offset"] + p["length"]])] += 1
    wanted = Counter()
    for i in [*range(len(TEXTS)), 4, 8]:
        ids = whole.encode(TEXTS[i] or "", add_special_tokens=False).ids + [1]
        wanted.update((i, at, tuple(ids[at:at + 64])) for at in range(0, len(ids), 64))
    assert found == wanted


def test_copies_lie_in_different_sequences(spark):
    """Invented documents taken three times in a row, as a source mix repeats them."""
    words = ["alpha", "beta", "gamma", "delta"]
    rows = [(i, " ".join(words[(i + j) % 4] for j in range(9 + 5 * (i % 9)))) for i in range(400) for _ in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    packed = packing.pack_documents(docs, jobs.tokenizer_path(), 128).toPandas()
    assert len(packed) == 1200 and not packed.duplicated(["sequence_id", "doc_id", "piece"]).any()
    assert (packed.groupby("sequence_id").length.sum() <= 128).all()


def test_packing_against_brute_force():
    """First-fit decreasing, item by item, needs no fewer sequences than the plan by counts."""
    rng = random.Random(8)
    for _ in range(40):
        lengths = [rng.choice([rng.randrange(1, 101), rng.randrange(1, 34), 100]) for _ in range(rng.randrange(200))]
        plan = packing.plan_sequences(Counter(lengths), 100)
        gaps: list[int] = []
        for n in sorted(lengths, reverse=True):
            fit = next((i for i, gap in enumerate(gaps) if gap >= n), None)
            if fit is None:
                gaps.append(100 - n)
            else:
                gaps[fit] -= n
        filled = Counter()
        counts = Counter(lengths)
        for i, (length, start, first, each, _) in enumerate(sorted(plan)):
            later = [p[1] for p in sorted(plan)[i + 1:i + 2] if p[0] == length]
            for k in range(((later or [counts[length]])[0] - start) // each):
                filled[first + k] += each * length
        assert sum(filled.values()) == sum(lengths) and max(filled.values(), default=0) <= 100
        assert len(filled) <= len(gaps) + 1


def test_plan_matches_large_items_in_pairs():
    # 60+40, 60+40, 50+50, 50+50, and 40 with the five small ones
    plan = packing.plan_sequences({60: 2, 50: 4, 40: 3, 10: 5}, 100)
    assert sorted(plan) == [(10, 0, 4, 5, 40), (40, 0, 0, 1, 60), (40, 2, 4, 1, 0), (50, 0, 2, 2, 0), (60, 0, 0, 1, 0)]


def test_encoder_equals_tokenizer():
    rng = random.Random(0)
    with open(jobs.tokenizer_path(), encoding="utf-8") as f:
        encode = packing.TextEncoder(f.read())
    whole = Tokenizer.from_file(jobs.tokenizer_path())
    parts = ["don't", " ", "\n", "Été", "ß", "x1y2", "_", "__a", "…", "½", "é", "日本", "<|", "\x85", "Ж", "µ", "ª", "!?", "'s"]
    for _ in range(2_000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_base_counts():
    for text in TEXTS:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        inside = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert line_labels.base_counts(text) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_viterbi_finds_the_best_labels():
    rng = np.random.default_rng(0)
    for _ in range(50):
        field = line_labels.LineField(rng.standard_normal(line_labels.FEATURES), rng.standard_normal((2, 2)))
        x = rng.standard_normal((7, line_labels.FEATURES))
        total = lambda y: sum(y * (x @ field.weights)) + sum(field.moves[a, b] for a, b in zip(y, y[1:], strict=False))
        best = max(total(np.array([i >> k & 1 for k in range(7)])) for i in range(128))
        assert total(field.decode(x)) == pytest.approx(best)


def _junk_and_prose(spark, n=240):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdeilnorst", k=rng.randrange(2, 9)))
    prose = lambda: "\n".join(" ".join(word() for _ in range(rng.randrange(20, 60))) + "." for _ in range(4))
    junk = lambda: "\n".join(" ".join(word().upper() + "!!" for _ in range(40)) for _ in range(4))
    rows = [(i, prose() if i % 4 else junk(), "en", f"s{i % 5}", 900, None, None) for i in range(n)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, n, 2)], "doc_id long, quality int")
    return spark.createDataFrame(rows, SCHEMA), labels


def test_quality_on_held_out_documents(spark):
    docs, labels = _junk_and_prose(spark)
    field = line_labels.learn_field(docs, labels)
    model = co_training.learn_quality(docs, labels)
    for judged in (line_labels.judge_documents(docs, field), co_training.score_documents(docs, model)):
        kept = {r["doc_id"]: r["kept"] for r in judged.collect()}
        held = range(1, 240, 2)
        assert np.mean([kept[i] == (i % 4 > 0) for i in held]) > 0.95
    assert line_labels.keep_good(docs, field).columns == docs.columns


def test_junk_late_in_a_text_is_learned(spark):
    """Invented pages: forty lines of prose each, which every third page follows up with junk."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdeilnorst", k=rng.randrange(2, 9)))
    line = lambda: " ".join(word() for _ in range(12)) + "."
    junk = lambda: " | ".join(word().upper() for _ in range(12)) + " >>"
    rows = [(i, "\n".join([line() for _ in range(40)] + [junk() for _ in range(160 * (i % 3 == 0))])) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 150, 2)], "doc_id long, quality int")
    field = line_labels.learn_field(docs, labels)
    kept = {r["doc_id"]: r["kept"] for r in line_labels.judge_documents(docs, field).collect()}
    assert [kept[i] for i in range(1, 150, 2)] == [i % 3 > 0 for i in range(1, 150, 2)]


def test_few_judged_documents_in_a_large_corpus(spark):
    docs, labels = _junk_and_prose(spark)
    few = labels.where("doc_id < 40")
    more = spark.range(1_000, 6_000).selectExpr(
        "id", "'some words without a judgement'", "'en'", "'s1'", "30L", "null", "null")
    assert co_training.learn_quality(docs.union(more), few, 40) is not None


def test_near_copies_equal_brute_force(spark, docs):
    got = {r["doc_id"]: r for r in simhash_dedup.near_copies(docs).collect()}
    prints = {i: simhash_dedup.fingerprint(t) & (1 << 64) - 1 for i, t in enumerate(TEXTS)}
    for i, a in prints.items():
        assert got[i]["print"] & (1 << 64) - 1 == a
        near = {got[j]["component_id"] for j, b in prints.items() if (a ^ b).bit_count() <= 4}
        assert near == {got[i]["component_id"]} and got[i]["component_id"] <= i


def test_one_row_of_each_group_stays(spark, docs):
    a, b = "a text of some length that stays", "quite another text which has its own words"
    rows = [(5, a), (3, a), (5, b), (5, b), (None, b), (None, None), (None, ""), (None, "x y z"), (None, "x y z"), (8, b + " too")]
    odd = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, component_id string")
    got = simhash_dedup.drop_copies(odd)
    assert got.columns == odd.columns
    near = lambda x, y: (simhash_dedup.fingerprint(x) ^ simhash_dedup.fingerprint(y)) & (1 << 64) - 1
    apart = [(8, b + " too", "kept")] if near(b, b + " too").bit_count() > 4 else []
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got.collect()), key=key) == sorted(
        [(3, a, "kept"), (5, b, "kept"), (None, None, "kept"), (None, "", "kept"), (None, "x y z", "kept"), *apart], key=key)
    groups = {r["component_id"] for r in simhash_dedup.near_copies(docs).collect()}
    assert sorted(r["doc_id"] for r in simhash_dedup.drop_copies(docs).collect()) == sorted(groups)


def test_trie_join_of_dense_groups():
    rng = np.random.default_rng(2)
    for _ in range(30):
        prints = np.repeat(rng.integers(0, 2**63, 3), 30).astype(np.uint64)
        for _ in range(4):
            prints ^= np.uint64(1) << rng.integers(0, 64, len(prints)).astype(np.uint64)
        prints = np.unique(prints)
        order, labels = simhash_dedup.trie_components(np.zeros(len(prints), np.int64), prints.view(np.int64), 4)
        near = np.bitwise_count(prints[order][:, None] ^ prints[order][None]) <= 4
        reach = near.astype(np.int64)
        for _ in range(7):
            reach = (reach @ reach > 0).astype(np.int64)
        assert (labels == reach.argmax(axis=1)).all()


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)]
    got = dict(map(tuple, components(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


@pytest.mark.parametrize(("text", "spans"), [
    ("mail a.b@c-d.org, x@y z@q.io", "email:5:16,email:22:28"),
    ("1.2.3.4 300.1.1.1 0001.2.3.4", "ip:0:7,ip:18:28"),
    ("4532 0151 1283 0366 and 4532015112830367", "card:0:19"),
    ("+1 (386) 555-3733 +12", "phone:0:17"),
    ("IBAN GB82 WEST 1234 5698 7654 32", "iban:5:32"),
    ("IBAN AT61 1904 3002 3457 3201 BIC: X", "iban:5:29"),
    ("AT61 1904 3002 3457 3201 AT61 1904 3002 3457 3201 BANK", "iban:0:24,iban:25:49"),
    ("the latest: AT611904300234573201", "iban:12:32"),
    ("SSN 123-45-6789", "social:4:15"), ("invoice 123-45-6789", ""), ("invoices 123-45-6789 ssn", ""),
    ("SSN 123-45-6789, Department of Health", "social:4:15"),
    (None, ""),
])
def test_personal_data(text, spans):
    assert ",".join(f"{k}:{a}:{b}" for k, a, b in personal_data.find_personal_data(text)) == spans


def test_long_runs_take_linear_time():
    for text in ("a" * 200_000 + "@", "1" * 200_000, "1." * 100_000, "+" + "1 " * 100_000, "abcdef0" * 30_000):
        personal_data.find_personal_data(text)
        secret_scan.patterned(text)


def test_secrets(spark):
    rng = random.Random(3)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    rows = [(i, f'the token = "{key()}" of {"plain" * 5} words' if i % 3 else "antidisestablishment " * 5) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    network = secret_scan.learn_network(docs)
    unseen = f"so {key()[:31].upper()}9 was it"
    (sure, found), (_, clean) = secret_scan.find_secrets([f"password: hunter2hunter2 {unseen}", "counterrevolutionaries met"], network)
    assert [s[0] for s in sure] == ["assign"] and found[0] == sure[0] and not clean
    assert [s[0] for s in found[1:]] == ["learned"]
    masked = secret_scan.mask_secrets(docs, network).collect()
    assert all(("token" in (t or "")) == ("[secret]" in r["text"]) for r, (_, t) in zip(masked, rows, strict=True))


def test_recall_of_secrets_without_a_pattern():
    """Invented keys of a form that no pattern knows, in a corpus with assigned keys and a few bare tokens."""
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyz"
    mixed = lambda n: "".join(rng.choices(letters + letters.upper() + "0123456789", k=n))
    word = lambda n: "".join(rng.choices(letters, k=n))
    texts = [f"{word(5)} {word(7)} {x} {word(4)} {word(6)}" for _ in range(300) for x in (
        f"api_key = '{mixed(32)}'", f"ghp_{mixed(36)}", word(20), f"{word(6)}-{word(5)}/{word(9)}", str(rng.randrange(10**15, 10**16)))]
    rows = [x for t in texts for x in secret_scan.labelled(t)]
    rng.shuffle(rows)
    network = secret_scan.train_network([w for _, w in rows], np.array([label for label, _ in rows]))
    hits = lambda made: np.mean([bool(f) for _, f in secret_scan.find_secrets(made, network)])
    assert hits([f"{word(5)} {word(4)} {mixed(28)} {word(6)}" for _ in range(200)]) > 0.95
    path = lambda: "/".join(word(9) for _ in range(8))
    assert hits([f"see https://{word(9)}.org/{path()}/{mixed(32)} {word(6)}" for _ in range(200)]) > 0.95
    assert hits([f"see https://{word(9)}.org/{path()}/{path()} {word(6)}" for _ in range(200)]) < 0.05
    assert hits([f"{word(5)} {word(4)} {word(9)}-{word(12)} {word(6)}" for _ in range(200)]) < 0.05


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 7), ["a", "a", "a", "b", None][i % 5]) for i in range(2_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_report(docs).toPandas()
    got["source"] = [rows[i][2] or "" for i in got.doc_id]
    by = got.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"), own=("source_size", "first"))
    assert by.target.sum() == pytest.approx(got["size"].sum()) and (by.target <= 3 * by.own + 1e-6).all()
    assert ((by.target - by.taken).abs() <= 7).all() and (got.taken <= 3 * got["size"]).all()
    assert mixing.mix(docs).count() == (got.taken / got["size"]).sum()


@pytest.mark.parametrize("operator", [
    lambda d: packing.pack_documents(d, jobs.tokenizer_path()),
    lambda d: line_labels.judge_documents(d, None), lambda d: co_training.score_documents(d, None),
    simhash_dedup.near_copies, personal_data.scan_personal_data,
    lambda d: secret_scan.scan_secrets(d, secret_scan.learn_network(d)), mixing.mix_report])
def test_odd_and_empty_tables(docs, empty, operator):
    assert operator(empty).count() == 0
    assert {r["doc_id"] for r in operator(docs).collect()} == set(range(len(TEXTS)))
