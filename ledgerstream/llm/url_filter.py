"""URL rules: host and path prefixes, and patterns indexed by their rarest token.

Host rules are looked up by each suffix of the URL's host. Pattern rules can be
many, so few of them should run on a URL. A pattern like ``cheap-*-pills`` can only
match a URL that has the tokens ``cheap`` and ``pills``. Each pattern is filed under
whichever of its tokens is rarest in the URLs at hand; a URL's tokens fetch the
patterns filed under them, and only those are run as regular expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstream.llm.columns import map_columns

#: (host, path, verdict): fits the host and its subdomains where the URL's path starts with the path.
HOST_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
#: Parts of URLs that mark spam, gambling, drug shops, adult pages, piracy and advertising; * is any text.
BLOCKED_PATTERNS = (
    "cheap-pills", "cheap-meds", "online-pharmacy", "viagra", "free-bets", "casino", "poker", "betting",
    "payday-loan*", "spam-farm", "link-farm", "porn", "xxx", "escort*", "warez", "torrent*", "keygen",
    "doubleclick", "adserver", "/ads/", "click?*adurl=",
)
_TOKEN = re.compile("[a-z0-9]+")


@dataclass
class UrlPattern:
    """A pattern with ``*`` for any text; it begins and ends at token borders unless with ``*``."""

    text: str
    tokens: list[str] = field(init=False)
    regex: re.Pattern = field(init=False)

    def __post_init__(self):
        low = self.text.lower()
        border = lambda part, edge: edge if part and part.isalnum() else ""
        self.tokens = [m[0] for m in _TOKEN.finditer(low)
                       if low[m.start() - 1:m.start()] != "*" and low[m.end():m.end() + 1] != "*"]
        self.regex = re.compile(border(low[:1], "(?<![a-z0-9])") + ".*".join(map(re.escape, low.split("*")))
                                + border(low[-1:], "(?![a-z0-9])"), re.DOTALL)


@dataclass
class PatternIndex:
    """Patterns by their rarest token; those without a token are run on every URL."""

    by_token: dict[str, list[UrlPattern]]
    always: list[UrlPattern]

    def matches(self, url: str) -> bool:
        low = url.lower()
        fetched = (p for token in set(_TOKEN.findall(low)) for p in self.by_token.get(token, ()))
        return any(p.regex.search(low) for group in (self.always, fetched) for p in group)


def read_patterns(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The patterns of a text file or folder in any store that Spark reads, one a line, each once and sorted.

    Spaces around a pattern, empty lines and lines that begin with ``#`` do not count.
    The list is held in memory.
    """
    line = F.trim("value")
    lines = spark.read.text(path).select(line.alias("line")).where((line != "") & ~line.startswith("#"))
    return tuple(sorted(r["line"] for r in lines.distinct().collect()))


def index_patterns(patterns: tuple[str, ...], urls: DataFrame | None = None) -> PatternIndex:
    """File each pattern under the token that is in the fewest of ``urls`` (url); ties go by the alphabet."""
    rules = [UrlPattern(p) for p in patterns if p]
    known = sorted({t for r in rules for t in r.tokens})
    counts: dict[str, int] = {}
    if urls is not None and known:
        tokens = F.array_distinct(F.regexp_extract_all(F.lower("url"), F.lit("[a-z0-9]+"), F.lit(0)))
        wanted = F.array_intersect(tokens, F.array(*map(F.lit, known)))
        counts = {r["token"]: r["count"] for r in
                  urls.select(F.explode(wanted).alias("token")).groupBy("token").count().collect()}  # tokens of rules only
    index = PatternIndex(defaultdict(list), [])
    for rule in rules:
        if rule.tokens:
            index.by_token[min(rule.tokens, key=lambda t: (counts.get(t, 0), t))].append(rule)
        else:
            index.always.append(rule)
    return index


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z lower-cased, and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host):])[0]
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), path


def fitting_rule(host: str, path: str, rules: dict[str, list[tuple[str, str]]]) -> tuple[str, str] | None:
    """The longest host rule that fits, as its text and verdict; ``rules`` has (path, verdict) by host."""
    fitting, suffix = [], host
    while suffix:
        fitting += [(suffix + start, verdict) for start, verdict in rules.get(suffix, ()) if path.startswith(start)]
        suffix = suffix.partition(".")[2]
    return max(fitting, key=lambda r: (len(r[0]), r), default=None)


JUDGED = "page_id long, host string, path string, rule string, verdict string"


def judge_urls(pages: DataFrame, host_rules: tuple = HOST_RULES, patterns: tuple[str, ...] = BLOCKED_PATTERNS) -> DataFrame:
    """A verdict, allow or block, for every row of ``pages`` (page_id, url); other columns are dropped.

    The longest fitting host rule decides; without one, a URL that a pattern matches
    is blocked and any other allowed. A null URL has an empty host and path and is
    allowed. Both rule lists travel with the tasks, so they must fit into memory.
    """
    by_host = defaultdict(list)
    for host, path, verdict in host_rules:
        by_host[host].append((path, verdict))
    index = index_patterns(patterns, pages.select("url"))

    def run(ids, urls):
        rows = []
        for url in urls:
            host, path = split_url(url)
            rule, verdict = fitting_rule(host, path, by_host) or (None, None)
            rows.append((host, path, rule, verdict or ("block" if index.matches(url or "") else "allow")))
        return [ids, *zip(*rows, strict=True)] if rows else [[]] * 5

    return map_columns(pages.select("page_id", "url"), run, JUDGED)
