"""URL filtering by pattern rules, looked up through their rarest token.

A rule is ``host/path``: it fits URLs on that host and on all its subdomains
whose path starts with the rule's path; ``*`` stands for any characters, and
``$`` at the end for the path's end. A host of ``*`` alone also stands for the
folders before the rule's path. Each
rule is filed under one literal token that every URL it fits must contain, the
one that the fewest URLs have. A URL fetches the rules filed under its own
tokens, and only their regular expressions run.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_TOKEN = re.compile(r"[0-9A-Za-z]+")

#: Pages that hold no prose to learn from: account, shop and search pages, and feeds.
UNWANTED_PAGES = ("login", "signup", "register", "cart", "checkout", "search", "wp-admin", "feed")
#: Words of host names that stand for gambling, adult content and advertising.
UNWANTED_HOSTS = ("casino", "bets", "betting", "poker", "porn", "xxx", "ads", "adserver")
GENERAL_RULES = (
    *(f"*/{page}{end}" for page in UNWANTED_PAGES for end in ("/", "$")),
    # The word may be a label of the host, or be joined to others by hyphens.
    *(f"{before}{word}{after}/" for word in UNWANTED_HOSTS for before in ("", "*-") for after in (".*", "-*")),
)


@dataclass(frozen=True)
class UrlRule:
    pattern: str
    verdict: str

    def regex(self) -> str:
        """Matches the start of host and path, joined, of each URL that the rule fits."""
        host, _, path = self.pattern.partition("/")
        host = ".*" if host == "*" else "[^/]*".join(map(re.escape, host.split("*")))
        path = ".*".join(map(re.escape, path.removesuffix("$").split("*")))
        return rf"(?:[^/]*\.)?{host}/{path}" + (r"\Z" if self.pattern.endswith("$") else "")

    def tokens(self) -> list[str]:
        """Whole tokens that every fitting URL has: neither a ``*`` nor an open end touches them."""
        text = self.pattern
        return [
            m[0].lower()
            for m in _TOKEN.finditer(text)
            if m.end() < len(text) and text[m.end()] != "*" and text[m.start() - 1 : m.start()] != "*"
        ]


class RuleIndex:
    """Rules by their rarest token; those without one (key ``""``) are tried on every URL."""

    def __init__(self, rules: Iterable[UrlRule], url_counts: dict[str, int]):
        self.by_token: dict[str, list[tuple[int, str, UrlRule]]] = defaultdict(list)
        for rule in rules:
            key = min(rule.tokens(), key=lambda t: (url_counts.get(t, 0), t), default="")
            self.by_token[key].append((len(rule.pattern), rule.pattern, rule))
        self.regexes = {r.pattern: re.compile(r.regex(), re.S) for own in self.by_token.values() for _, _, r in own}

    def longest(self, host: str, path: str) -> UrlRule | None:
        """The longest rule that fits; of equally long ones, the last by name."""
        address = host + path
        tokens = {t.lower() for t in _TOKEN.findall(address)} | {""}
        candidates = (c for t in tokens if t in self.by_token for c in self.by_token[t])
        return max((c for c in candidates if self.regexes[c[1]].match(address)), key=lambda c: c[:2], default=(None,))[-1]


def split_url(url_col: str) -> tuple[F.Column, F.Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    rest = f"substring(`{url_col}`, locate('://', `{url_col}`) + 3)"
    known = f"coalesce(locate('://', `{url_col}`), 0) > 0"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.expr(f"if({known}, translate(regexp_extract({rest}, '^[^/?#]*', 0), '{upper}', '{lower}'), '')")
    path = F.expr(f"if({known}, regexp_extract({rest}, '^[^/?#]*([^?#]*)', 1), '')")
    return host, path


def judge_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    general_rules: Iterable[UrlRule] = tuple(UrlRule(p, BLOCK) for p in GENERAL_RULES),
    default: str = ALLOW,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Host, path and verdict of every URL.

    The longest of ``rules`` that fits decides (``rule`` names it). Where none
    fits, the longest fitting one of ``general_rules`` does (``general_rule``),
    and ``default`` where none of those fits either. One row per input row;
    null URLs and ones without ``://`` have an empty host and path, which no
    rule fits. How many URLs hold a token is counted over all of them.
    """
    rules, general_rules = tuple(rules), tuple(general_rules)
    host, path = split_url(url_col)
    parts = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    wanted = sorted({t for r in (*rules, *general_rules) for t in r.tokens()})
    tokens = F.explode(F.array_distinct(F.split(F.lower(F.concat("host", "path")), "[^0-9a-z]+"))).alias("token")
    counts = parts.select(tokens).filter(F.col("token").isin(wanted)).groupBy("token").count()
    url_counts = {r["token"]: r["count"] for r in counts.collect()}  # one row a rule token at most

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, general = RuleIndex(rules, url_counts), RuleIndex(general_rules, url_counts)
        for batch in batches:
            found = []
            for host, path in zip(batch["host"], batch["path"]):
                rule = own.longest(host, path)
                fallback = None if rule else general.longest(host, path or "/")
                decided = rule or fallback
                found.append((
                    rule and rule.pattern, decided.verdict if decided else default, fallback and fallback.pattern
                ))
            yield batch.assign(**{
                name: pd.Series([f[i] for f in found], index=batch.index, dtype=object)
                for i, name in enumerate(("rule", "verdict", "general_rule"))
            })

    id_type = pages.schema[id_col].dataType.simpleString()
    judged = parts.mapInPandas(
        judge, f"id {id_type}, host string, path string, rule string, verdict string, general_rule string"
    )
    return judged.withColumnRenamed("id", id_col)
