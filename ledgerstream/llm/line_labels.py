"""Document quality from line labels: a linear-chain conditional random field.

Every line is content or boilerplate. The field scores a line by its own
features and by the label of the line before it; Viterbi decoding finds the best
labels of a whole text. A document is kept if enough of its text is content.
Plain counts over words and lines come along, and reject very short and very
repetitive texts whatever the field says.

The field is fitted on documents that people have judged as a whole. A good
document's lines are taken as content. A bad one's lines are taken as
boilerplate at first; then the fitted field itself picks those that are.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.llm.columns import map_columns

SAMPLE_DOCUMENTS = 500
SAMPLE_LINES = 64
WINDOW_LINES = 16
MIN_CONTENT = 0.6
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SPACE = b" \t\n\v\f\r"
_FOLLOWING = bytes(range(0x80, 0xC0))  # all but the first byte of a code point
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_MARKS = b"#*$%&|<>!?{}[]()=_\\/~^+@"
FEATURES = 9


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines and words in repeated 3-word windows."""
    data = (text or "").encode()
    words = data.split()
    points = len(data.translate(None, _SPACE + _FOLLOWING))
    symbols = len(data) - len(data.translate(None, _SYMBOLS))
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        often = {w for w, n in Counter(windows).items() if n > 1}
        end = 0
        for at, window in enumerate(windows):
            if window in often:
                repeated += at + 3 - max(at, end)
                end = at + 3
    return len(words), points, symbols, len(lines) - len(set(lines)), repeated


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line that has a word, and the line's length in bytes."""
    rows, sizes, seen = [], [], set()
    for line in (text or "").encode().split(b"\n"):
        if not (words := line.split()):
            continue
        n, k = len(line), len(words)
        share = lambda kind: (n - len(line.translate(None, kind))) / n
        rows.append((1.0, np.log1p(k) / 5, share(_UPPER), share(_DIGITS), share(_MARKS),
                     3 * np.log(k / len(set(words))) / (1 + np.log1p(k)), line[-1] in b".!?:;\"'", line in seen, n / k / 20))
        sizes.append(n)
        seen.add(line)
    return np.array(rows, np.float64).reshape(-1, FEATURES), np.array(sizes, np.int64)


@dataclass
class LineField:
    """A fitted field: what speaks for content, and the score of each (label before, label)."""

    weights: np.ndarray
    moves: np.ndarray

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The best labels of a text's lines: 1 content, 0 boilerplate."""
        moves = self.moves.tolist()
        scores = (features @ self.weights).tolist()
        off, on, came = 0.0, 0.0, []
        for i, score in enumerate(scores):
            if i:
                to_off = moves[0][0] + off, moves[1][0] + on
                to_on = moves[0][1] + off, moves[1][1] + on
                came.append((to_off[1] > to_off[0], to_on[1] >= to_on[0]))
                off, on = max(to_off), max(to_on)
            on += score
        labels = [int(on >= off)] if scores else []
        for step in reversed(came):
            labels.append(int(step[labels[-1]]))
        return np.array(labels[::-1], np.int64)


def fit_field(texts: list[np.ndarray], good: np.ndarray, rounds: int = 3, steps: int = 80) -> LineField:
    """Fit a field to the line features of judged documents, by gradient ascent on the likelihood."""
    width = max(len(x) for x in texts)
    x = np.zeros((len(texts), width, FEATURES))
    real = np.zeros((len(texts), width), bool)
    for i, rows in enumerate(texts):
        x[i, :len(rows)], real[i, :len(rows)] = rows, True
    y = np.repeat(good.astype(np.int64)[:, None], width, axis=1)
    share = good.mean()
    weigh = np.where(good == 1, 0.5 / share, 0.5 / (1 - share))[:, None]
    field = LineField(np.zeros(FEATURES), np.zeros((2, 2)))
    for _ in range(rounds):
        flat = np.concatenate([field.weights, field.moves.ravel()])
        mean, spread = np.zeros_like(flat), np.zeros_like(flat)
        for step in range(1, steps + 1):
            slope = _slope(LineField(flat[:FEATURES], flat[FEATURES:].reshape(2, 2)), x, y, real, weigh)
            slope -= 1e-3 * flat
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
            flat = flat + 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
        field = LineField(flat[:FEATURES], flat[FEATURES:].reshape(2, 2))
        for i in np.flatnonzero(good == 0):
            labels = field.decode(texts[i])
            labels[(texts[i] @ field.weights).argmin()] = 0  # a bad document has a bad line at least
            y[i, :len(labels)] = labels
    return field


def _slope(field: LineField, x: np.ndarray, y: np.ndarray, real: np.ndarray, weigh: np.ndarray) -> np.ndarray:
    """Gradient of the mean log-likelihood: observed less expected features, by forward-backward."""
    n, width = real.shape
    score = np.stack([np.zeros((n, width)), x @ field.weights], axis=2)
    ahead, back = np.zeros((n, width, 2)), np.zeros((n, width, 2))
    ahead[:, 0] = score[:, 0]
    for t in range(1, width):
        into = np.logaddexp(ahead[:, t - 1, :1] + field.moves[0], ahead[:, t - 1, 1:] + field.moves[1])
        ahead[:, t] = np.where(real[:, t, None], into + score[:, t], ahead[:, t - 1])
    for t in range(width - 2, -1, -1):
        after = back[:, t + 1] + score[:, t + 1]
        out = np.logaddexp(after[:, :1] + field.moves[:, 0], after[:, 1:] + field.moves[:, 1])
        back[:, t] = np.where(real[:, t + 1, None], out, 0)
    total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None]
    is_on = np.exp(np.minimum(ahead[:, :, 1] + back[:, :, 1] - total, 0))
    weights = np.einsum("nt,ntf->f", np.where(real, y - is_on, 0) * weigh, x)
    both = real[:, 1:]
    moves = np.zeros((2, 2))
    for a in (0, 1):
        for b in (0, 1):
            expected = np.exp(np.minimum(ahead[:, :-1, a] + field.moves[a, b] + score[:, 1:, b] + back[:, 1:, b] - total, 0))
            moves[a, b] = (np.where(both, (y[:, :-1] == a) & (y[:, 1:] == b), 0) * weigh
                           - np.where(both, expected, 0) * weigh).sum()
    return np.concatenate([weights, moves.ravel()]) / real.sum()


def drawn_lines(features: np.ndarray, lines: int = SAMPLE_LINES) -> np.ndarray:
    """All lines of a text or, of one with more than ``lines``, windows drawn at random from all of it."""
    if len(features) <= lines:
        return features
    windows = np.array_split(features, -(-len(features) // WINDOW_LINES))
    drawn = np.random.default_rng(len(features)).choice(len(windows), max(1, lines // WINDOW_LINES), replace=False)
    return np.concatenate([windows[i] for i in sorted(drawn)])


def learn_field(docs: DataFrame, labels: DataFrame, documents: int = SAMPLE_DOCUMENTS,
                lines: int = SAMPLE_LINES) -> LineField | None:
    """Fit a field on up to ``documents`` good and as many bad documents, by up to ``lines`` lines of each.

    ``labels`` has doc_id and quality (1 good, 0 bad; others are passed over). The
    sample is drawn by a hash of doc_id, and lines from all parts of a text. None if good or bad ones are missing.
    """
    drawn = [labels.where(F.col("quality") == q).select("doc_id", "quality")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents) for q in (0, 1)]
    judged = docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")  # 2 x documents rows
    rows = map_columns(
        judged.select("quality", "text"),
        lambda quality, texts: [quality, [drawn_lines(line_features(t)[0], lines).ravel().tolist() for t in texts]],
        "quality int, features array<double>").where(F.size("features") > 0).limit(2 * documents).collect()
    good = np.array([r["quality"] for r in rows])
    if not (good == 0).any() or not (good == 1).any():
        return None
    return fit_field([np.array(r["features"]).reshape(-1, FEATURES) for r in rows], good)


def judge(text: str | None, field: LineField | None, min_content: float = MIN_CONTENT) -> tuple:
    """The base counts, whether they fail the text, the share of content, and whether it is kept."""
    counts = base_counts(text)
    failed = counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEATED_PERCENT * counts[0]
    features, sizes = line_features(text)
    content = 1.0
    if len(sizes) and field is not None:
        content = float((field.decode(features) * sizes).sum() / sizes.sum())
    return *counts, failed, content, not failed and content >= min_content


JUDGED = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, content_share double, kept boolean")


def judge_documents(docs: DataFrame, field: LineField | None, min_content: float = MIN_CONTENT) -> DataFrame:
    """A verdict with its counts for every row of ``docs`` (doc_id, text); other columns are dropped.

    A null text counts as empty and fails, as does every text under 50 words or
    with over half of its words in repeated 3-word windows. Without a field all
    lines count as content. Repeated rows are judged alike.
    """
    def run(ids, texts):
        return [ids, *zip(*(judge(t, field, min_content) for t in texts), strict=True)] if ids else [[]] * 9

    return map_columns(docs.select("doc_id", "text"), run, JUDGED)


def keep_good(docs: DataFrame, field: LineField | None, min_content: float = MIN_CONTENT) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns as they are."""
    def run(batches):
        for batch in batches:
            yield batch.filter([judge(t, field, min_content)[-1] for t in batch.column("text").to_pylist()])

    return docs.mapInArrow(run, docs.schema)
