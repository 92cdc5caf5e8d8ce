"""Secrets in texts: assigned passwords and keys, and the known shapes of access tokens.

Every rule is a regular expression. From each one a Boolean query over trigrams is derived: what any
match must hold, as alternatives of trigrams that all have to occur. Texts are taken in segments;
each segment gets an inverted index from the trigrams that rules ask for to its texts, the postings
are intersected, and only the texts left are searched by the expression itself. A rule without
mandatory trigrams, such as a run of hexadecimal digits, searches all texts. No text moves between
tasks, and the index only spares work: what is found is what the expressions find.

Places are code points, ends exclusive. Null texts count as empty and hold nothing."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from re import _constants as op
from re import _parser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Alternatives of a query: each a set of trigrams that a match holds all of. One empty set asks nothing.
Query = frozenset[frozenset[bytes]]
ANYTHING: Query = frozenset([frozenset()])
#: Strings, and alternatives, that a query may grow to before it asks for less.
MOST = 64
SEGMENT_BYTES = 1 << 22
SPANS = "array<struct<kind:string,start:bigint,end:bigint,added:boolean>>"


class Rule(NamedTuple):
    """A kind of secret. A match counts if ``accept`` takes it; the search goes on after it either way."""

    kind: str
    pattern: re.Pattern[str]
    accept: Callable[[re.Match[str]], bool] = lambda m: True
    #: Whether matches that touch one of an earlier rule are left out.
    added: bool = False


def _rule(kind: str, pattern: str) -> Rule:
    return Rule(kind, re.compile(pattern, re.ASCII), added=True)


RULES = (
    Rule(
        "assign",
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE),
        lambda m: len(m[2]) >= 6,
    ),
    Rule("access", re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    Rule("hex", re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")),
    # Published token formats of code hosts, chat, cloud and payment services.
    _rule("code_host", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}|glpat-[A-Za-z0-9_-]{20,})"),
    _rule("chat", r"\bxox[abeoprs]-[A-Za-z0-9-]{10,}"),
    _rule("cloud_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    _rule("payment", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    _rule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*"),
    _rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"),
    _rule("url_login", r"://[A-Za-z0-9._~%+-]{1,64}:[^\s:/@]{3,128}@"),
)


def _both(a: Query, b: Query) -> Query:
    joined = frozenset(x | y for x in a for y in b)
    return joined if len(joined) <= MOST else min(a, b, key=len)


def _holds(strings: Iterable[str]) -> Query:
    """Holding one of ``strings``, in any case."""
    low = [s.encode().lower() for s in strings]
    return frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in low)


def _strings(item: tuple) -> set[str] | None:
    """All strings that a part of an expression matches, if they are few."""
    kind, value = item
    if kind is op.LITERAL:
        return {chr(value)}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v) for _, v in value}
    if kind is op.AT:
        return {""}
    if kind is op.SUBPATTERN:
        return _all_strings(value[-1])
    if kind is op.BRANCH:
        found = [_all_strings(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT) and value[1] == 1:
        inner = _all_strings(value[2])
        return inner if inner is None or value[0] else inner | {""}
    return None


def _all_strings(items: Iterable[tuple]) -> set[str] | None:
    out = {""}
    for item in items:
        found = _strings(item)
        if found is None or len(out) * len(found) > MOST:
            return None
        out = {a + b for a in out for b in found}
    return out


def _query(items: Iterable[tuple]) -> Query:
    """What every match of a sequence holds: the trigrams of its stretches of few strings, and what
    its longer parts ask for themselves."""
    asked, stretch = ANYTHING, {""}
    for item in items:
        found = _strings(item)
        if found is not None and len(found) * len(stretch) <= MOST:
            stretch = {a + b for a in stretch for b in found}
            continue
        asked, stretch = _both(asked, _holds(stretch)), {""}
        kind, value = item
        if kind is op.SUBPATTERN:
            asked = _both(asked, _query(value[-1]))
        elif kind is op.BRANCH:
            asked = _both(asked, frozenset().union(*(_query(branch) for branch in value[1])))
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT) and value[0]:
            asked = _both(asked, _query(value[2]))
    return _both(asked, _holds(stretch))


def trigram_query(pattern: re.Pattern[str]) -> Query:
    """The query for an expression, read from Python's own parse of it. Characters beyond ASCII ask for
    their UTF-8 bytes. Upper and lower case are told apart by the expression alone."""
    query = _query(_parser.parse(pattern.pattern, pattern.flags))
    return ANYTHING if frozenset() in query else query


class Postings:
    """An inverted index of a segment of texts: for each of ``trigrams``, the texts that hold it."""

    def __init__(self, texts: Sequence[str], trigrams: Sequence[bytes]):
        raw = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
        # Two zero bytes keep trigrams from crossing into the next text.
        whole = np.frombuffer(b"\0\0".join([*raw, b""]), np.uint8)
        ends = np.cumsum([len(r) + 2 for r in raw])
        wanted = np.zeros(1 << 24, bool)
        code = lambda t: t[0] << 16 | t[1] << 8 | t[2]
        wanted[[code(t) for t in trigrams]] = True
        found: list[np.ndarray] = []
        for at in range(0, max(0, len(whole) - 2), SEGMENT_BYTES):
            part = whole[at : at + SEGMENT_BYTES + 2].astype(np.uint32)
            codes = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
            hits = np.flatnonzero(wanted[codes])
            rows = np.searchsorted(ends, hits + at, side="right")
            found.append(np.unique(codes[hits].astype(np.int64) << 32 | rows))
        pairs = np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)
        self.count = len(texts)
        self.rows = {t: (pairs[slice(*np.searchsorted(pairs, [code(t) << 32, code(t) + 1 << 32]))] & 0xFFFFFFFF) for t in trigrams}

    def candidates(self, query: Query) -> np.ndarray:
        """Numbers of the texts that satisfy ``query``, in order."""
        left = np.zeros(self.count, bool)
        for trigrams in query:
            rows = np.arange(self.count)
            for t in trigrams:
                rows = np.intersect1d(rows, self.rows[t], assume_unique=True)
            left[rows] = True
        return np.flatnonzero(left)


def find(texts: Sequence[str], rules: Sequence[Rule] = RULES) -> list[list[tuple[str, int, int, bool]]]:
    """``kind, start, end, added`` of the secrets in each text, by start, then in the order of ``rules``."""
    queries = [trigram_query(r.pattern) for r in rules]
    trigrams = sorted({t for q in queries for alternative in q for t in alternative})
    out: list[list[tuple[str, int, int, bool]]] = [[] for _ in texts]
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size + len(texts[end]) <= SEGMENT_BYTES):
            size, end = size + len(texts[end]), end + 1
        index = Postings(texts[start:end], trigrams)
        for rule, query in zip(rules, queries, strict=True):
            for row in index.candidates(query).tolist():
                places = [m.span() for m in rule.pattern.finditer(texts[start + row]) if rule.accept(m)]
                if places:
                    out[start + row] += _free(out[start + row], places, rule) if rule.added else [(rule.kind, a, b, False) for a, b in places]
        start = end
    order = {r.kind: i for i, r in enumerate(rules)}
    return [sorted(found, key=lambda s: (s[1], order[s[0]])) for found in out]


def _free(taken: list[tuple[str, int, int, bool]], places: list[tuple[int, int]], rule: Rule) -> list[tuple[str, int, int, bool]]:
    """The places that touch none of ``taken``; both are walked once, in order."""
    out, reach = [], 0
    before = sorted((a, b) for _, a, b, _ in taken)
    at = 0
    for start, end in places:
        while at < len(before) and before[at][0] < end:
            reach, at = max(reach, before[at][1]), at + 1
        if reach <= start:
            out.append((rule.kind, start, end, True))
    return out


def spans(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """An array of ``kind, start, end, added`` for each text; see :func:`find`."""

    @F.pandas_udf(SPANS)
    def of(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "added")
        return pd.Series([[dict(zip(names, s)) for s in found] for found in find(texts.to_list(), rules)])

    return of(F.coalesce(text, F.lit("")))
