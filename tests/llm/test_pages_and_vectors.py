"""Vectors, URLs and archives against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerstream.llm import hard_negatives, url_filter, vector_dedup, warc
from ledgerstream.session import new_work_dir


@pytest.mark.parametrize("crowd_rows", [2_000, 5])
def test_links_equal_brute_force(spark, crowd_rows):
    rng = np.random.default_rng(0)
    x = np.repeat(rng.standard_normal((30, 64)), 10, axis=0) + 0.1 * rng.standard_normal((300, 64))
    x[5] = x[6]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [1.0, None], [1.0, 0.0], [2.0, 0.0]]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r["vec_id"]: r for r in vector_dedup.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"), crowd_rows=crowd_rows).collect()}
    unit = x.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    links = np.array([got[i]["n_links"] for i in range(300)])
    assert (links <= near.sum(axis=1) - 1).all() and links.sum() >= 0.97 * (near.sum() - 300)
    assert [got[1000 + i]["n_links"] for i in range(7)] == [0, 0, 0, 0, 0, 1, 1] and got[1006]["component_id"] == 1005


def test_nearest_lattice_point():
    rng = np.random.default_rng(1)
    x = rng.standard_normal((500, 8)) * 2
    near = vector_dedup.nearest_e8(x)
    steps = near[:, None] + vector_dedup._steps()[None]
    assert (((x - near) ** 2).sum(axis=1)[:, None] <= ((x[:, None] - steps) ** 2).sum(axis=2) + 1e-9).all()


@pytest.mark.parametrize(("url", "rule", "verdict"), [
    ("https://A.example.NET/en/1", "example.net/en/", "allow"), ("http://b.net/x?y#z", "net/", "block"),
    ("http://b.net", None, "allow"), ("http://example.com/de/1", "example.com/de/", "block"),
    ("http://x.org/fr/", "org/fr/", "allow"), ("http://cheap-pills.shop/", None, "block"),
    ("http://notcheap-pillsy.shop/", None, "allow"), (None, None, "allow"), ("no scheme", None, "allow")])
def test_url_rules(spark, url, rule, verdict):
    row = url_filter.judge_urls(spark.createDataFrame([(1, url)], "page_id long, url string")).first()
    assert (row["rule"], row["verdict"]) == (rule, verdict)


def test_patterns_are_filed_under_their_rarest_token(spark):
    urls = spark.createDataFrame([("http://a/cheap/1",), ("http://a/cheap/pills",)], "url string")
    index = url_filter.index_patterns(("cheap-*-pills", "*"), urls)
    assert index.by_token.keys() == {"pills"} and [p.text for p in index.always] == ["*"]


def test_thousands_of_patterns_judge_as_running_them_all(spark):
    """Patterns and URLs of random words, made up here."""
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(1500)]
    joined = lambda picks, marks: "".join(w + str(rng.choice(marks)) for w in picks).strip("-/")
    patterns = sorted({joined(rng.choice(words, int(rng.integers(1, 4))), ["-", "/", "*", "-*-"]) for _ in range(3000)}
                      - set(words[:1200]))
    path = f"{new_work_dir(spark, 'patterns')}/list"
    spark.createDataFrame([(p,) for p in [*patterns, " " + patterns[0], "", "# a comment"]], "value string").write.text(path)
    assert url_filter.read_patterns(spark, path) == tuple(patterns)
    urls = ["http://h/" + joined(rng.choice(words, 12), ["-", "/", "."]) for _ in range(400)] + [None, ""]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages, (), tuple(patterns)).collect()}
    rules = [url_filter.UrlPattern(p).regex for p in patterns]
    expected = {i: "block" if any(r.search((u or "").lower()) for r in rules) else "allow" for i, u in enumerate(urls)}
    assert got == expected and {"block", "allow"} == set(got.values())


def test_archives_round_trip(spark):
    long = "ü" * 80
    rows = [(1, "http://a/\nb", long), (2, None, None), (3, "u", long), (4, "u", "short"), (5, "u", "short"), (6, "u", "\r\n" * 90)]
    path = f"{new_work_dir(spark, 'archives')}/pages"
    warc.write_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {r["page_id"]: tuple(r)[1:] for r in warc.archived_pages(spark, path).collect()}
    for page_id, _, html in rows:
        data = (html or "").encode()
        kind = ("revisit", 1) if page_id == 3 else ("response", None)
        assert got[page_id] == (len(data), hashlib.sha256(data).hexdigest(), *kind)
    revisits = warc.read_archives(spark, path).where("record_type = 'revisit'")
    assert [r["record_id"] for r in revisits.collect()] == ["<urn:page:3>"]
    assert warc.read_archives(spark, path, payload=False).where("payload is not null").count() == 0


def _mined_by_hand(rows):
    """All pairs of an anchor, sorted; one row for each id."""
    out = []
    for i, label, v in rows:
        if i % 3:
            continue
        score = lambda w: sum(int(np.floor(256 * a)) * int(np.floor(256 * b)) for a, b in zip(v, w, strict=True))
        others = sorted((-score(w), j, other) for j, other, w in rows if j != i)
        for top, p, _ in [x for x in others if x[2] == label][:5]:
            fit = [(j, s) for s, j, other in others if other != label and 50 * -top <= 100 * -s <= 95 * -top]
            out += [(i, p, n + 1, j, -top, -s) for n, (j, s) in enumerate(fit[:3])]
    return sorted(out)


@pytest.mark.parametrize("sizes", [(4_096, 16_384), (7, 11)])
def test_hard_negatives_equal_brute_force(spark, sizes):
    rng = np.random.default_rng(5)
    x = rng.integers(-4, 12, (120, 6)) / 8  # many ties
    x[10] = 0  # its positives score 0, and so must its negatives
    rows = [(i, i % 4, v.tolist()) for i, v in enumerate(x)]
    odd = [(200, None, [1.0] * 6), (201, 1, None), (202, 1, [None] * 6), (203, 1, [float("inf")] * 6), (None, 1, [1.0] * 6),
           (204, 1, [1.0]), (205, 1, []), rows[3], rows[3]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<double>, score string")
    mine = lambda t: hard_negatives.mine_negatives(t, F.col("vec_id") % 3 == 0, anchor_rows=sizes[0], block_rows=sizes[1])
    assert sorted(map(tuple, mine(table).collect())) == _mined_by_hand(rows)
    assert mine(table.limit(0)).count() == 0


def test_scores_beyond_exact_doubles():
    a, b = np.array([[2.0**40, 1.0]]), np.array([[2.0**20, 1.0], [2.0**40, 0.0], [-2.0**900, 0.0]])
    assert hard_negatives.exact_scores(a, b).tolist() == [[2**60 + 1, 2**63 - 1, -2**63]]
    assert [int(x) for x in hard_negatives.score_window(np.int64(2**63 - 1))] == [2**62, (2**63 - 1) * 95 // 100]


def test_keys_sort_by_anchor_score_and_id():
    rows = [(-1, 5, True, 3), (0, 9, True, 7), (0, 9, False, -2), (0, -2**63, True, 0), (2, 2**63 - 1, False, 2**63 - 1)]
    keys = [hard_negatives.pack_key(*r) for r in rows]
    assert sorted(keys) == keys and [hard_negatives.unpack_key(k) for k in keys] == rows


def test_archives_without_records(spark):
    schema = "page_id long, url string, html string, payload string"
    path = f"{new_work_dir(spark, 'archives')}/pages"
    warc.write_pages(spark.createDataFrame([], schema), path)
    assert warc.archived_pages(spark, path).count() == 0
    with open(f"{path}/0-empty.warc.gz", "wb"):
        pass
    warc.write_pages(spark.createDataFrame([(1, None, "x" * 3_000_000, None), (None, "u", "y", None)], schema), path)
    assert sorted((r["page_id"] or 0, r["payload_bytes"]) for r in warc.archived_pages(spark, path).collect()) == [(0, 1), (1, 3_000_000)]
    digests = {r["payload_digest"] for r in warc.read_archives(spark, path).collect()}
    assert digests == {"sha256:" + hashlib.sha256(d).hexdigest() for d in (b"x" * 3_000_000, b"y")}


def test_empty_tables_and_clashing_columns(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0], "x"), (2, [1.0, 0.0], "x")], "vec_id long, embedding array<float>, component_id string")
    pages = spark.createDataFrame([(1, "http://a.net/" + "x" * 2_000_000, "x"), (1, None, "x")], "page_id long, url string, verdict string")
    assert [r["component_id"] for r in vector_dedup.near_vectors(vectors).collect()] == [1, 1]
    assert sorted(r["verdict"] for r in url_filter.judge_urls(pages).collect()) == ["allow", "block"]
    assert vector_dedup.near_vectors(vectors.limit(0)).count() == url_filter.judge_urls(pages.limit(0)).count() == 0
