"""Words of plain texts, split as a lower-casing word BPE splits them.

Most texts consist of characters that read the same in every Unicode form, so
Python's own regular expressions find their words; only other texts need the
tokenizer's normalizer. The words are the same.
"""

from __future__ import annotations

import re

#: Texts of these characters alone: already in NFC, and one reading of letters, digits and space.
_PLAIN = re.compile("[\\x01-\\x1b\\x20-\\x7fÀ-įı-ſЀ-ҁҊ-ӿ"
                    "‐-‧€]*")
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")


def splits_words(definition: dict) -> bool:
    """Whether a parsed ``tokenizers`` file splits texts as ``plain_words`` does."""
    pre = (definition.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    steps = [n["type"] for n in (definition.get("normalizer") or {}).get("normalizers", [])]
    return (steps == ["NFC", "Replace", "Lowercase"] and pre[0].get("pattern") == {"Regex": _SPLIT}
            and definition["model"].get("end_of_word_suffix") == "</w>")


def plain_words(text: str) -> list[str] | None:
    """The words of a plain text in lower case; None for a text that needs the normalizer."""
    return _WORDS.findall(text.lower()) if "<|" not in text and _PLAIN.fullmatch(text) else None
