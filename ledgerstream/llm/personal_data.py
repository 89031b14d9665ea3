"""Personal data in texts: patterns propose, checksums confirm, context decides.

Each kind has a pattern that proposes spans and a test that drops what cannot be
one: ranges of an address' parts, the Luhn sum of a card, the mod-97 sum of a bank
account. What is left starts with the kind's own score; words nearby that speak for
it add to that, words that speak against it take away. E-mail addresses, IP
addresses, full-length cards and international phone numbers are certain enough
to count in any context.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from ledgerstream.llm.columns import map_columns
from ledgerstream.llm.spans import Span, digest, written

CERTAIN = ("email", "ip", "card", "phone")
NEARBY_CHARS = 40
MIN_SCORE = 0.5

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SOCIAL = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

#: Characters of an account number in each country; for others every length is tried.
_IBAN_LENGTHS = {country: int(n) for n, countries in (
    row.split(":") for row in (
        "15:NO", "16:BE", "18:DK FI FO GL NL SD FK", "19:MK SI", "20:AT BA EE KZ LT LU XK MN", "21:CH HR LI LV",
        "22:BG BH CR DE GB GE IE ME RS VA", "23:AE GI IL IQ OM TL SO", "24:AD CZ ES MD PK RO SA SE SK TN VG",
        "25:LY PT ST", "26:IS TR", "27:BI DJ FR GR IT MC SM MR", "28:AL AZ BY CY DO GT HU LB PL SV NI",
        "29:BR EG PS QA UA", "30:JO KW MU YE", "31:MT SC", "32:LC", "33:RU")) for country in countries.split()}


def _words(words: str) -> re.Pattern[str]:
    """Any of ``words``, also in the plural, with no letter before or after."""
    return re.compile(rf"(?i)(?<![^\W\d_])(?:{words})s?(?![^\W\d_])")


#: Kind: own score, words nearby that speak for it, words that speak against it.
CONTEXT = {
    "iban": (0.6, _words(r"iban|account|[^\W\d_]*bank|bank[^\W\d_]*|[^\W\d_]*konto|konto[^\W\d_]*|compte|cuenta"),
             _words("example|sample|test")),
    "social": (0.3, _words("ssn|social security|taxpayer"), _words("order|part|version|invoice")),
}


def luhn(digits: str) -> bool:
    """Whether the digits' Luhn sum is a multiple of ten."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number leaves 1 when divided by 97."""
    moved = account[4:] + account[:4]
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def emails(text: str) -> list[Span]:
    """Addresses: the characters before each ``@`` that fit, and the domain after it.

    Goes from ``@`` to ``@``, so long stretches without one cost nothing.
    """
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        free = at + 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append(("email", start, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    return found


def _small(part: str) -> bool:
    return len(part := part.lstrip("0")) <= 3 and int(part or 0) <= 255


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _in_context(text: str, kind: str, start: int, end: int) -> float:
    score, speak_for, against = CONTEXT[kind]
    last = end + NEARBY_CHARS

    def near(words: re.Pattern[str]) -> bool:
        found = words.search(text, max(0, start - NEARBY_CHARS), last + 1)  # one more, to see where a word ends
        return found is not None and found.end() <= last

    return score + 0.4 * near(speak_for) - 0.3 * near(against)


def accounts(text: str) -> list[Span]:
    """Bank accounts with a right checksum, each cut at its country's length.

    Capitals that follow an account can look like more of it, so the search goes
    on right behind each account.
    """
    found, at = [], 0
    while m := _IBAN.search(text, at):
        at = m.start() + 4
        ends = [i + 1 for i, c in enumerate(m[0]) if c != " "]  # by number of characters
        length = _IBAN_LENGTHS.get(m[0][:2])
        for n in [length] if length else range(len(ends), 14, -1):
            if n <= len(ends) and not text[(end := m.start() + ends[n - 1]):end + 1].isalnum() and mod97(
                    text[m.start():end].replace(" ", "")):
                found.append(("iban", m.start(), end))
                at = end
                break
    return found


def find_personal_data(text: str | None, min_score: float = MIN_SCORE) -> list[Span]:
    """Personal data in ``text``, by kind as listed in CERTAIN and CONTEXT, then by place."""
    if not text:
        return []
    found = emails(text)
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_small, m.groups()))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    proposed = accounts(text)
    proposed += [("social", *m.span()) for m in _SOCIAL.finditer(text)]
    return found + [s for s in proposed if _in_context(text, *s) >= min_score]


FOUND = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
         "base_sha256 string, spans string")


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row of ``docs`` (doc_id, text); other columns are dropped.

    Counts and ``base_sha256`` cover the certain kinds, ``spans`` all kinds. A null
    text counts as empty. Repeated rows are scanned alike.
    """
    def run(ids, texts):
        rows = []
        for text in texts:
            found = find_personal_data(text)
            certain = [s for s in found if s[0] in CERTAIN]
            kinds = [s[0] for s in certain]
            rows.append((*map(kinds.count, CERTAIN), digest(certain), written(found)))
        return [ids, *zip(*rows, strict=True)] if rows else [[]] * 7

    return map_columns(docs.select("doc_id", "text"), run, FOUND)
