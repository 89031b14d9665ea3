"""Credentials in texts: sure patterns, and a character network for the rest.

Patterns find assigned passwords and tokens, access keys and long hexadecimal
strings. Every other long run of key-like characters is a candidate, judged with
its surroundings by a small convolutional network over characters. The network
learns from the corpus itself. Findings are what a pattern confirms, assigned
values once more without the word that gives them away, and credentials of further
known forms. Other candidates are labelled clean, but those that look random are left
out, as nobody knows what they are. The scores are calibrated on candidates held out
from training, and the threshold is the highest that still recalls enough of the
held-out findings that the patterns do not see.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.llm.columns import durable, map_columns
from ledgerstream.llm.spans import Span, covered, digest, written

PATTERN_KINDS = ("assign", "access", "hex")
LEARNED_KIND = "learned"
SAMPLE_FINDINGS = 1_500
MIN_RECALL = 0.98
MASK = "[secret]"
BEFORE, WINDOW, STEP = 20, 64, 24
WIDTH, FILTERS = 5, 16

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
#: Tokens that a provider's prefix gives away, signed web tokens and the lines of private key files.
_KNOWN = re.compile(
    r"(?<![A-Za-z0-9])(?:gh[opsur]_[A-Za-z0-9]{20,}|github_pat_[A-Za-z0-9_]{20,}|glpat-[A-Za-z0-9_-]{16,}"
    r"|xox[abeprs]-[A-Za-z0-9-]{16,}|[prs]k_(?:live|test)_[A-Za-z0-9]{16,}|npm_[A-Za-z0-9]{30,}|AIza[A-Za-z0-9_-]{30,}"
    r"|eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+)"
    r"|(?<=PRIVATE KEY-----)[A-Za-z0-9+/=\s]+")
_RANDOM = re.compile(r"[A-Za-z][0-9]+[A-Za-z]+[0-9]")
MIN_SHOWN = 16  # characters of a secret in a window that is labelled one
CLEAN, PATTERNED, BARE = range(3)  # labels: no secret, one that the patterns see, one that they do not
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")

#: The network's alphabet: vowels, other small letters, capitals, digits, quotes, assignment, joints, space, other.
_CLASSES = ("aeiou", "bcdfghjklmnpqrstvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "\"'`", "=:", "+/_-.", " \t\n")
_CHANNELS = len(_CLASSES) + 2
_CLASS_OF = np.full(128, len(_CLASSES), np.int8)
for _i, _chars in enumerate(_CLASSES):
    _CLASS_OF[[ord(c) for c in _chars]] = _i


def patterned(text: str) -> list[Span]:
    """Spans that the patterns are sure of, by start and then by kind as listed."""
    found = []
    lower = text.lower()
    if any(w in lower for w in _ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], PATTERN_KINDS.index(s[0])))


def candidates(text: str) -> list[tuple[int, int]]:
    """Every run of 16 or more key-like characters."""
    return [m.span() for m in _CANDIDATE.finditer(text)]


def windows(text: str, start: int, end: int) -> list[tuple[int, int, str]]:
    """Overlapping views of the whole candidate and of what surrounds it on both sides.

    Each comes with the start and end of the candidate's part in it, and is
    NUL-padded at the text's ends and followed by where that part begins and ends.
    """
    found = []
    for at in range(start - BEFORE, max(start, end + BEFORE - WINDOW + STEP), STEP):
        seen = ("\0" * -at + text[max(0, at):at + WINDOW]).ljust(WINDOW, "\0")
        first, last = max(start, at), min(end, at + WINDOW)
        if first < last:
            found.append((first, last, seen + chr(first - at) + chr(last - at)))
    return found


def _encoded(windows: list[str]) -> np.ndarray:
    """[window, place, channel]: one-hot character classes and a mark on the candidate."""
    codes = np.array([[min(ord(c), 127) for c in w] for w in windows], np.int64).reshape(-1, WINDOW + 2)
    out = np.zeros((len(codes), WINDOW, _CHANNELS), np.float32)
    np.put_along_axis(out, _CLASS_OF[codes[:, :-2]][:, :, None].astype(np.int64), 1, axis=2)
    place = np.arange(WINDOW)
    out[:, :, -1] = (place >= codes[:, -2:-1]) & (place < codes[:, -1:])
    return out


@dataclass
class CharacterNetwork:
    """Convolution, ReLU, greatest and mean response, linear output; with calibration and threshold."""

    kernel: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        patches = np.lib.stride_tricks.sliding_window_view(x, WIDTH, axis=1).reshape(len(x), WINDOW - WIDTH + 1, -1)
        hidden = np.maximum(patches @ self.kernel + self.bias, 0)
        pooled = np.concatenate([hidden.max(axis=1), hidden.mean(axis=1), np.ones((len(x), 1), np.float32)], axis=1)
        return patches, hidden, pooled, pooled @ self.out

    def scores(self, windows: list[str]) -> np.ndarray:
        """Calibrated chance of each window's candidate to be a secret."""
        raw = [self._forward(_encoded(windows[i:i + 512]))[-1] for i in range(0, len(windows), 512)]
        z = self.slope * np.concatenate([*raw, np.empty(0)]) + self.shift
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train_network(windows: list[str], secret: np.ndarray, min_recall: float = MIN_RECALL,
                  epochs: int = 12, seed: int = 0) -> CharacterNetwork | None:
    """Train on windows labelled CLEAN, PATTERNED or BARE; every fourth is held out for calibration and threshold.

    None if clean ones or secrets are missing on either side.
    """
    held = np.arange(len(secret)) % 4 == 0
    if min(len(set(secret[held] > 0)), len(set(secret[~held] > 0))) < 2:
        return None
    rng = np.random.default_rng(seed)
    net = CharacterNetwork((rng.standard_normal((_CHANNELS * WIDTH, FILTERS)) * 0.2).astype(np.float32),
                           np.zeros(FILTERS, np.float32),
                           (rng.standard_normal(2 * FILTERS + 1) * 0.1).astype(np.float32))
    x, y = _encoded([w for w, h in zip(windows, held, strict=True) if not h]), (secret[~held] > 0).astype(np.float32)
    weigh = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())).astype(np.float32)
    params = [net.kernel, net.bias, net.out]
    mean, spread, step = [p * 0 for p in params], [p * 0 for p in params], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // 64)):
            patches, hidden, pooled, z = net._forward(x[rows])
            error = weigh[rows] * (1 / (1 + np.exp(-z)) - y[rows]) / len(rows)
            back = error[:, None] * net.out[None]
            to_hidden = np.repeat(back[:, None, FILTERS:-1] / hidden.shape[1], hidden.shape[1], axis=1)
            top = hidden.argmax(axis=1)[:, None]
            np.put_along_axis(to_hidden, top, np.take_along_axis(to_hidden, top, 1) + back[:, None, :FILTERS], 1)
            to_hidden *= hidden > 0
            slopes = [np.einsum("npk,npf->kf", patches, to_hidden, optimize=True), to_hidden.sum(axis=(0, 1)), error @ pooled]
            step += 1
            for p, g, m, v in zip(params, slopes, mean, spread, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    _calibrate(net, [w for w, h in zip(windows, held, strict=True) if h], secret[held], min_recall)
    return net


def _calibrate(net: CharacterNetwork, windows: list[str], secret: np.ndarray, min_recall: float) -> None:
    """Fit slope and shift of the raw score, then take the highest threshold with the recall.

    The recall is that of BARE secrets, which are what the network is there to find,
    or of all if there are none. An even chance is always enough, as secrets of a
    form that is not in the corpus score lower than those that are.
    """
    z = np.concatenate([net._forward(_encoded(windows[i:i + 512]))[-1] for i in range(0, len(windows), 512)])
    n, k = (secret > 0).sum(), (secret == 0).sum()
    goal = np.where(secret > 0, (n + 1) / (n + 2), 1 / (k + 2))  # never quite sure, as few are held out
    for _ in range(500):
        error = 1 / (1 + np.exp(-np.clip(net.slope * z + net.shift, -30, 30))) - goal
        net.slope -= 0.05 * float((error * z).mean())
        net.shift -= 0.05 * float(error.mean())
    scores = np.sort(net.scores(windows)[secret == BARE if (secret == BARE).any() else secret > 0])
    net.threshold = min(0.5, float(scores[int((1 - min_recall) * len(scores))]))


def labelled(text: str) -> list[tuple[int, str]]:
    """(label, window) of the text's candidates, as far as it is known what is in view."""
    sure, known = patterned(text), [m.span() for m in _KNOWN.finditer(text)]
    spans = [(PATTERNED, s, e) for _, s, e in sure] + [(BARE, s, e) for s, e in known]
    found = []
    for start, end in candidates(text):
        near = [x for x in spans if x[1] < end and start < x[2]]
        for first, last, seen in windows(text, start, end):
            shown = [(min(last, e) - max(first, s), label) for label, s, e in near if s < last and first < e]
            if shown:
                if max(shown)[0] >= min(MIN_SHOWN, end - start):
                    found.append((min(label for _, label in shown), seen))
            elif not _RANDOM.search(text, first, last):
                found.append((CLEAN, seen))
    for kind, start, end in sure:
        if kind == "assign":
            value = _ASSIGN.match(text, start).start(1)
            if end - value >= MIN_SHOWN and _RANDOM.search(text, value, end):
                before = text[max(0, start - BEFORE):start]
                bare = before + text[value:end + WINDOW]
                found += [(BARE, seen) for first, last, seen in windows(bare, len(before), len(before) + end - value)
                          if last - first >= MIN_SHOWN]
    return found


def labelled_findings(docs: DataFrame, findings: int = SAMPLE_FINDINGS) -> DataFrame:
    """(secret, rank, window): up to ``findings`` candidates of each label, drawn by a hash of their window."""
    def run(texts):
        rows = {(label, zlib.crc32(seen.encode("utf-8", "replace")), seen)
                for text in filter(None, texts) for label, seen in labelled(text)}
        ranked = sorted(rows)
        first = [r for label in (CLEAN, PATTERNED, BARE) for r in [x for x in ranked if x[0] == label][:findings]]
        return list(zip(*first, strict=True)) if first else [[]] * 3

    found = durable(map_columns(docs.select("text"), run, "secret int, rank long, window string"))
    drawn = [found.where(F.col("secret") == label).distinct().orderBy("rank", "window").limit(findings)
             for label in (CLEAN, PATTERNED, BARE)]
    return drawn[0].union(drawn[1]).union(drawn[2])


def learn_network(docs: DataFrame, findings: int = SAMPLE_FINDINGS,
                  min_recall: float = MIN_RECALL) -> CharacterNetwork | None:
    """A network trained on at most ``3 * findings`` labelled candidates of ``docs`` (text)."""
    rows = sorted((r["rank"], r["window"], r["secret"]) for r in labelled_findings(docs, findings).collect())
    return train_network([r[1] for r in rows], np.array([r[2] for r in rows]), min_recall) if rows else None


def find_secrets(texts: list[str | None], network: CharacterNetwork | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the patterned spans and all spans, by start and then by kind."""
    sure = [patterned(t or "") for t in texts]
    found = [list(s) for s in sure]
    if network is not None:
        open_ = [(i, start, end) for i, text in enumerate(texts) if text for start, end in candidates(text)
                 if not any(s < end and start < e for _, s, e in sure[i])]
        views = ((x, seen) for x in open_ for _, _, seen in windows(texts[x[0]], *x[1:]))
        secret = set()  # a candidate counts by its highest score
        for part in batched(views, 10_000):
            scores = network.scores([seen for _, seen in part])
            secret.update(x for (x, _), score in zip(part, scores, strict=True) if score >= network.threshold)
        for i, start, end in sorted(secret):
            found[i].append((LEARNED_KIND, start, end))
    order = (*PATTERN_KINDS, LEARNED_KIND).index
    return [(s, sorted(f, key=lambda x: (x[1], order(x[0])))) for s, f in zip(sure, found, strict=True)]


FOUND = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def scan_secrets(docs: DataFrame, network: CharacterNetwork | None) -> DataFrame:
    """Secrets of every row of ``docs`` (doc_id, text); other columns are dropped.

    Counts and ``base_sha256`` cover the patterned spans, ``spans`` all. A null text
    counts as empty; repeated rows are scanned alike. Without a network the
    patterns stand alone.
    """
    def run(ids, texts):
        rows = []
        for sure, found in find_secrets(texts, network):
            kinds = [s[0] for s in sure]
            rows.append((*map(kinds.count, PATTERN_KINDS), digest(sure), written(found)))
        return [ids, *zip(*rows, strict=True)] if rows else [[]] * 6

    return map_columns(docs.select("doc_id", "text"), run, FOUND)


def mask_secrets(docs: DataFrame, network: CharacterNetwork | None, mask: str = MASK) -> DataFrame:
    """``docs`` with every found secret in ``text`` replaced by ``mask``; all else stays as it is."""
    import pyarrow as pa

    def run(batches):
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = batch.column(at).to_pylist()
            clean = [covered(t, found, mask) if found else t
                     for t, (_, found) in zip(texts, find_secrets(texts, network), strict=True)]
            yield batch.set_column(at, batch.schema.field(at), pa.array(clean, batch.column(at).type))

    return docs.mapInArrow(run, docs.schema)
