"""Credentials in texts, found by rules whose trigrams narrow the search."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torbido.llm.trigram_query import Query, trigrams_of


@dataclass(frozen=True)
class SecretRule:
    """A pattern whose leftmost matches count if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False


RULES = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               least=8, group=2, any_case=True),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=16),
    SecretRule("hex", r"[0-9a-f]+", least=32),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("repository_token", r"gh[opsur]_[A-Za-z0-9]+", least=40),
    # Only where a run of its characters starts, so that a long run is read once.
    SecretRule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

SPANS = "array<struct<kind:string,start:long,end:long>>"


class _Scanner:
    """Applies rules to the texts of one shard."""

    def __init__(self, rules: tuple[SecretRule, ...]):
        self.rules = rules
        self.patterns = [re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.any_case else 0)) for r in rules]
        self.queries: list[Query] = [trigrams_of(r.pattern) for r in rules]
        wanted = sorted({t for q in self.queries for one_of in q for t in one_of if t.isascii()})
        self.number = {t: i for i, t in enumerate(wanted)}
        self.codes = np.array([int.from_bytes(t.encode(), "big") for t in wanted], np.int32)
        self.lookup = np.full(1 << 24, -1, np.int16)
        self.lookup[self.codes] = np.arange(len(wanted))

    def postings(self, texts: list[str]) -> list[np.ndarray]:
        """Inverted index of a shard: for each trigram that a rule needs, the texts that have it."""
        encoded = [t.encode("utf-8", "replace").lower() for t in texts]
        found = []
        for n, data in enumerate(encoded):
            b = np.frombuffer(data, np.uint8).astype(np.int32)
            if len(b) > 2:
                own = self.lookup[(b[:-2] << 16) | (b[1:-1] << 8) | b[2:]]
                own = np.unique(own[own >= 0]).astype(np.int64)
                found.append(own * len(texts) + n)
        pairs = np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)
        edges = np.searchsorted(pairs, np.arange(len(self.codes) + 1) * len(texts))
        return [pairs[a:b] % len(texts) for a, b in zip(edges[:-1], edges[1:])]

    def candidates(self, query: Query, postings: list[np.ndarray], n: int) -> np.ndarray:
        """Texts that satisfy a query: unions of postings, intersected; all texts if it demands nothing."""
        left = np.arange(n)
        for one_of in query:
            if all(t in self.number for t in one_of):
                left = np.intersect1d(left, np.concatenate([postings[self.number[t]] for t in one_of]))
        return left

    def scan(self, texts: list[str]) -> list[list[dict]]:
        found: list[list[tuple]] = [[] for _ in texts]
        postings = self.postings(texts)
        for place, (rule, pattern, query) in enumerate(zip(self.rules, self.patterns, self.queries)):
            for n in self.candidates(query, postings, len(texts)):
                for m in pattern.finditer(texts[n]):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        found[n].append((m.start(), place, m.end()))
        return [[{"kind": self.rules[p].kind, "start": a, "end": b} for a, p, b in sorted(f)] for f in found]


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, text_col: str = "text",
                 into: str = "secrets") -> DataFrame:
    """``docs`` with an array of ``(kind, start, end)`` in characters, by start, then in the order of rules.

    Matches of one rule don't overlap; those of different rules may.  Each task builds a
    trigram index over the documents of an Arrow batch, so no text is shuffled.  The trigrams
    that a rule's pattern demands select candidates, and the pattern itself decides.  Rules
    without such trigrams search every text.  Null and empty texts have no secrets.
    """
    scanners: list[_Scanner] = []

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        if not scanners:
            scanners.append(_Scanner(rules))
        return pd.Series(scanners[0].scan([t or "" for t in texts]), dtype=object)

    return docs.withColumn(into, scan(F.col(text_col)))
