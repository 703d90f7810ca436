"""URL filters: one sorted sweep over urls and nested rules.

A host is written with its labels reversed, so all hosts that a rule covers
lie in one interval of the sorted keys.  Within each partition urls are
sorted by key and swept once, next to the sorted rules.  A stack holds the
rules whose intervals contain the present key, outer ones below inner ones;
a url takes the longest of them whose path fits.  Urls are not shuffled, so a
host with many urls stays spread over the tasks that read it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules that are sent to every task in one piece; more are swept in several passes.
RULES_AT_ONCE = 200_000


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def rank(self) -> tuple[int, int, str, str]:
        return len(self.text), len(self.host), self.text, self.verdict


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def reversed_host(host: str) -> str:
    return "".join(label + "\0" for label in reversed(host.split(".")))


class Sweep:
    """Walks over ascending keys and keeps the rules whose intervals hold the present one."""

    def __init__(self, rules: list[Rule]):
        by_key = groupby(sorted(rules, key=lambda r: reversed_host(r.host)), key=lambda r: reversed_host(r.host))
        self.rules = [(key, sorted(same, key=Rule.rank, reverse=True)) for key, same in by_key]
        self.next = 0
        self.stack: list[tuple[str, list[Rule]]] = []

    def longest(self, key: str, host: str, path: str) -> Rule | None:
        while self.next < len(self.rules) and self.rules[self.next][0] <= key:
            self._leave(self.rules[self.next][0])
            self.stack.append(self.rules[self.next])
            self.next += 1
        self._leave(key)
        fitting = [next((r for r in rules if path.startswith(r.path) and f".{host}".endswith(f".{r.host}")), None)
                   for _, rules in self.stack]
        return max(filter(None, fitting), key=Rule.rank, default=None)

    def _leave(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()


def judge_urls(urls: DataFrame, rules: list[Rule], default: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host, path, rule, verdict`` to ``urls``.

    A rule covers its host and all subdomains where the url's path starts
    with the rule's path.  The longest rule wins; of equally long ones that
    with the longer host.  Without a rule the verdict is ``default``.  A null
    url, or one without ``://``, has an empty host and path.  Columns of
    ``urls`` with the names of new ones are replaced.
    """
    given = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    keyed = urls.select(F.struct(*given).alias("given"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"),
                        F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    key = F.concat(F.array_join(F.reverse(F.split("host", r"\.", -1)), "\0"), F.lit("\0"))
    keyed = keyed.withColumn("key", key)
    rules = sorted(rules, key=Rule.rank)  # whatever a later pass finds wins over the passes before
    for i in range(0, len(rules), RULES_AT_ONCE):
        keyed = _swept(keyed, rules[i:i + RULES_AT_ONCE])
    return keyed.select("given.*", "host", "path", "rule", "verdict")


def _swept(keyed: DataFrame, rules: list[Rule]) -> DataFrame:
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sweep = Sweep(rules)
        for df in parts:
            found = [sweep.longest(*x) for x in zip(df["key"], df["host"], df["path"])]
            yield df.assign(rule=[r.text if r else old for r, old in zip(found, df["rule"])],
                            verdict=[r.verdict if r else old for r, old in zip(found, df["verdict"])])
    return keyed.sortWithinPartitions("key").mapInPandas(run, keyed.schema)
