"""Document quality by co-training two classifiers on separate views.

One classifier sees only the text's content, the other only what is known about
the page: source, language and length. In every round each labels the sampled
documents that it is surest of, and the *other* one learns from them. In the end
both views are calibrated together on judged documents held out from training,
and score all documents.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.llm.columns import map_columns
from ledgerstream.llm.line_labels import FEATURES, line_features

SAMPLE_DOCUMENTS = 6_000
ROUNDS = 5
MIN_GOOD_KEPT = 0.995
SOURCE_SLOTS, LANG_SLOTS = 64, 16
_VIEWS = "text_view array<double>, page_view array<double>"


def text_view(text: str | None) -> np.ndarray:
    """Mean, worst and spread of the line features, by share of the text, and the number of lines."""
    rows, sizes = line_features(text)
    if not len(rows):
        return np.zeros(3 * FEATURES + 1)
    share = sizes / sizes.sum()
    mean = share @ rows
    return np.concatenate([mean, rows.max(axis=0), np.sqrt(share @ (rows - mean) ** 2), [np.log1p(len(rows)) / 5]])


def page_view(source: str | None, lang: str | None, n_chars: int | None) -> np.ndarray:
    """Source and language as hashed indicators, and the stated length."""
    out = np.zeros(SOURCE_SLOTS + LANG_SLOTS + 2)
    out[zlib.crc32((source or "").encode()) % SOURCE_SLOTS] = 1
    out[SOURCE_SLOTS + zlib.crc32((lang or "").encode()) % LANG_SLOTS] = 1
    out[-2:] = np.log1p(max(0, n_chars or 0)) / 10, n_chars is None
    return out


@dataclass
class Logistic:
    """A logistic regression on scaled features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def logit(self, x: np.ndarray) -> np.ndarray:
        scaled = np.clip((x - self.centre) / self.scale, -8, 8)
        return np.hstack([scaled, np.ones((len(x), 1))]) @ self.weights


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> Logistic:
    """Newton's method with a ridge penalty; both classes count the same."""
    model = Logistic(x.mean(axis=0), x.std(axis=0) + 1e-6, np.zeros(x.shape[1] + 1))
    scaled = np.hstack([np.clip((x - model.centre) / model.scale, -8, 8), np.ones((len(x), 1))])
    weigh = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(scaled @ model.weights, -30, 30)))
        slope = scaled.T @ (weigh * (y - p)) - ridge * model.weights
        curve = (scaled * (weigh * p * (1 - p))[:, None]).T @ scaled + ridge * np.eye(scaled.shape[1])
        model.weights = model.weights + np.linalg.solve(curve, slope)
    return model


@dataclass
class CoTrained:
    """Both views' classifiers, their joint calibration and the least score to keep."""

    text: Logistic
    page: Logistic
    joint: Logistic
    min_score: float

    def scores(self, text: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        logits = np.stack([self.text.logit(text), self.page.logit(page)], axis=1)
        chance = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        return chance(logits[:, 0]), chance(logits[:, 1]), chance(self.joint.logit(logits))


def co_train(text: np.ndarray, page: np.ndarray, quality: np.ndarray, rounds: int = ROUNDS,
             sure: float = 0.95, min_good_kept: float = MIN_GOOD_KEPT) -> CoTrained | None:
    """Train on rows with ``quality`` 1 or 0; -1 marks rows without a judgement.

    Every fourth judged row is held out for calibration. A round passes on at most
    a tenth of the open rows of each class, the surest first, if they are at least
    ``sure``. ``min_score`` keeps the given share of good held-out documents. None
    if either class is missing on either side.
    """
    judged = np.flatnonzero(quality >= 0)
    held, own = judged[::4], np.setdiff1d(judged, judged[::4])
    if min(len(set(quality[held])), len(set(quality[own]))) < 2:
        return None
    views = (text, page)
    taught = [np.where(np.isin(np.arange(len(quality)), own), quality, -1) for _ in views]
    models = [fit_logistic(v[t >= 0], t[t >= 0]) for v, t in zip(views, taught, strict=True)]
    for _ in range(rounds):
        for i, model in enumerate(models):
            other = taught[1 - i]
            unknown = np.flatnonzero((other < 0) & (quality < 0))
            if len(unknown):
                logit = model.logit(views[i][unknown])
                edge = np.log(sure / (1 - sure))
                for label, side in ((1, logit), (0, -logit)):
                    best = np.argsort(-side, kind="stable")[:len(unknown) // 10]
                    other[unknown[best[side[best] >= edge]]] = label
        models = [fit_logistic(v[t >= 0], t[t >= 0]) for v, t in zip(views, taught, strict=True)]
    logits = np.stack([m.logit(v[held]) for m, v in zip(models, views, strict=True)], axis=1)
    out = CoTrained(*models, fit_logistic(logits, quality[held]), 0.0)
    good = np.sort(out.scores(text[held], page[held])[2][quality[held] == 1])
    out.min_score = min(0.5, float(good[int((1 - min_good_kept) * len(good))]))
    return out


def learn_quality(docs: DataFrame, labels: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> CoTrained | None:
    """Co-train on up to ``documents`` rows of ``docs`` without a judgement and half as many good and bad ones each.

    ``labels`` (doc_id, quality) judges some of them. Each kind is drawn on its own, by
    a hash of doc_id, so a few judged documents are found in a corpus of any size.
    None if good or bad ones are missing.
    """
    judged = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    known = docs.select("doc_id").where("doc_id is not null").join(judged, "doc_id", "left")
    kinds = ((F.col("quality") == 1, documents // 2), (F.col("quality") == 0, documents // 2),
             (F.col("quality").isNull(), documents))
    drawn = [known.where(kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for kind, n in kinds]
    sample = docs.join(F.broadcast(drawn[0].union(drawn[1]).union(drawn[2]).distinct()), "doc_id")  # 2 x documents rows
    rows = _seen(sample, F.when(F.col("quality").isin(0, 1), F.col("quality")).otherwise(-1)).limit(4 * documents)
    rows = sorted(rows.collect(), key=lambda r: (zlib.crc32(str(r["key"]).encode()), r["key"]))
    if not rows:
        return None
    column = lambda c: np.array([r[c] for r in rows])
    return co_train(column("text_view"), column("page_view"), column("quality"))


def _seen(docs: DataFrame, quality: F.Column) -> DataFrame:
    """Both views of each document, with its judgement."""
    def run(ids, quality, texts, sources, langs, sizes):
        pages = [page_view(*x).tolist() for x in zip(sources, langs, sizes, strict=True)]
        return [ids, quality, [text_view(t).tolist() for t in texts], pages]

    return map_columns(docs.select("doc_id", quality.cast("int").alias("q"), "text", "source", "lang",
                                   F.col("n_chars").cast("long")), run, "key long, quality int, " + _VIEWS)


SCORED = "doc_id long, text_score double, page_score double, score double, kept boolean"


def score_documents(docs: DataFrame, model: CoTrained | None) -> DataFrame:
    """Scores from 0 to 1 for every row of ``docs`` (doc_id, text, source, lang, n_chars).

    Nulls count as empty or unknown. A text without a word scores 0 and is not
    kept. Without a model the scores are null and all other documents are kept.
    Other columns are dropped; repeated rows score alike.
    """
    def run(ids, texts, sources, langs, sizes):
        words = np.array([bool((t or "").split()) for t in texts], bool)
        if model is None or not ids:
            empty = [None] * len(ids)
            return [ids, empty, empty, empty, words.tolist()]
        text = np.array([text_view(t) for t in texts])
        page = np.array([page_view(*x) for x in zip(sources, langs, sizes, strict=True)])
        by_text, by_page, score = (np.where(words, s, 0) for s in model.scores(text, page))
        return [ids, by_text, by_page, score, (score >= model.min_score) & words]

    return map_columns(docs.select("doc_id", "text", "source", "lang", F.col("n_chars").cast("long")), run, SCORED)
