"""Found spans of a text, and how they are written down."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

Span = tuple[str, int, int]  # kind, start, end: code points, end exclusive


def written(spans: Iterable[Span]) -> str:
    """``kind:start:end`` of every span, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(spans: Iterable[Span]) -> str:
    """SHA-256 of the written spans, to compare findings without them."""
    return hashlib.sha256(written(spans).encode()).hexdigest()


def covered(text: str, spans: Iterable[Span], mask: str) -> str:
    """``text`` with every stretch of overlapping spans replaced by ``mask``."""
    out, end = [], 0
    for _, start, stop in sorted(spans, key=lambda s: s[1:]):
        if start >= end:
            out += [text[end:start], mask]
        end = max(end, stop)
    return "".join([*out, text[end:]])
