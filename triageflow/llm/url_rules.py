"""URL filter: allow and block rules, indexed by their rarest literal token.

A rule is a host and a path prefix such as ``example.net/en/``; it fits that host and all its
subdomains. A pattern is a free text searched anywhere in host and path, with ``*`` for any run of
characters, such as ``*/login/``. Every rule is filed under one of the words it must contain: the
one that the fewest URLs of the table hold. A URL's own words fetch the rules filed under them, and
only those run their regular expression, so the cost of a URL does not grow with the rule list.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TO_LOWER = str.maketrans(UPPER, LOWER)
_WORD = re.compile("[a-z0-9]+")


@dataclass(frozen=True)
class UrlRule:
    """``action`` is ``allow`` or ``block``; ``text`` a host rule, or a pattern if it starts with ``*``."""

    action: str
    text: str

    @property
    def is_pattern(self) -> bool:
        return self.text.startswith("*")

    def regex(self) -> str:
        """An expression to match from the start of ``host + path``."""
        body = ".*".join(re.escape(part) for part in self.text.lstrip("*").split("*"))
        return f"(?s:.*{body})" if self.is_pattern else rf"(?:[^/]*\.)?{body}"

    def words(self) -> list[str]:
        """Words that every fitting URL holds whole: those with a literal border on both sides."""
        found, parts = [], self.text.split("*")
        for k, part in enumerate(parts):
            part = part.translate(_TO_LOWER)
            for m in _WORD.finditer(part):
                starts_whole = m.start() > 0 or (k == 0 and not self.is_pattern)
                if starts_whole and m.end() < len(part):
                    found.append(m[0])
        return found


@dataclass
class RuleIndex:
    """Rules by their rarest word; rules without a whole word are tried on every URL."""

    by_word: dict[str, list[tuple[int, str]]] = field(default_factory=lambda: defaultdict(list))
    always: list[tuple[int, str]] = field(default_factory=list)

    @classmethod
    def build(cls, rules: list[UrlRule], frequency: dict[str, int]) -> RuleIndex:
        index = cls()
        for i, rule in enumerate(rules):
            words = rule.words()
            if words:
                rarest = min(words, key=lambda w: (frequency.get(w, 0), w))
                index.by_word[rarest].append((i, rule.regex()))
            else:
                index.always.append((i, rule.regex()))
        return index

    def fitting(self, target: str) -> Iterator[int]:
        """Numbers of the rules that fit ``host + path``."""
        words = set(_WORD.findall(target.translate(_TO_LOWER)))
        for group in (self.always, *(self.by_word[w] for w in words if w in self.by_word)):
            for i, regex in group:
                if re.match(regex, target):
                    yield i


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def word_frequency(urls: DataFrame, rules: list[UrlRule]) -> dict[str, int]:
    """For each word of the rules, the number of rows whose ``target`` holds it.

    The words are as few as the rule list, which every worker holds anyway, so they are broadcast.
    """
    wanted = sorted({w for rule in rules for w in rule.words()})
    if not wanted:
        return {}
    words = F.array_distinct(F.split(F.translate("target", UPPER, LOWER), "[^a-z0-9]+"))
    wanted_rows = urls.sparkSession.createDataFrame([(w,) for w in wanted], "word string")
    counts = urls.select(F.explode(words).alias("word")).join(F.broadcast(wanted_rows), "word").groupBy("word").count()
    return {r["word"]: r["count"] for r in counts.collect()}


def judge_urls(pages: DataFrame, rules: list[UrlRule], id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``verdict`` and ``pattern``.

    The longest fitting host rule decides (of equally long ones an allowing rule); ``rule`` is its
    text. Without one, the longest fitting pattern decides the same way and is named in
    ``pattern``; without either, the verdict is ``default``. A null URL or one without ``://``
    has an empty host and path, which only a pattern could fit. Repeated rows are judged alike.
    """
    urls = pages.select(F.col(id_col).alias(id_col), url_host(F.col(url_col)).alias("host"),
                        url_path(F.col(url_col)).alias("path"))
    index = RuleIndex.build(rules, word_frequency(urls.select(F.concat("host", "path").alias("target")), rules))
    rank = {i: (len(r.text), r.action == "allow", r.text) for i, r in enumerate(rules)}

    @F.pandas_udf("rule string, pattern string, verdict string")
    def judge(target: pd.Series) -> pd.DataFrame:
        rows = []
        for text in target:
            fitting = list(index.fitting(text))
            hosts = [i for i in fitting if not rules[i].is_pattern]
            best = max(hosts or fitting, key=rank.get, default=None)
            if best is None:
                rows.append((None, None, default))
            else:
                r = rules[best]
                rows.append((None, r.text, r.action) if r.is_pattern else (r.text, None, r.action))
        return pd.DataFrame(rows, columns=["rule", "pattern", "verdict"])

    judged = urls.withColumn("judged", judge(F.concat("host", "path")))
    return judged.select(id_col, "host", "path", "judged.rule", "judged.verdict", "judged.pattern")
