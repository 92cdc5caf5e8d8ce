"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find what is written by the rules. A character tagger (:mod:`char_tagger`), trained
here from labelled spans, adds what breaks them: phone numbers without a country code, card numbers
with a wrong check digit or several in a row. Every kind holds a digit or an at sign, so the tagger
reads all stretches of text around those, however many and long they are. A stretch is scored in
overlapping windows; where windows overlap their scores are averaged, weighted towards each
window's middle, and one best path is then sought through the whole stretch.

Places are code points, ends exclusive. Null texts count as empty and hold nothing."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.char_tagger import PADDING, Tagger, symbols
from tessera.llm.workers import tidy

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:bigint,end:bigint,added:boolean>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    added: bool = False


_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can't start inside a run of digits: it would have failed or succeeded from its start.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]")
_SPACE = re.compile(r"\s")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From at sign to at sign, so a long run of letters is read once."""
    end, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at + 1)
        while domain and start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]+", "", text)


def patterned(text: str) -> list[Span]:
    """What the fixed patterns find, by kind and start."""
    found = [Span("email", *place) for place in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(Span("ip", *m.span()))
    for m in _CARD.finditer(text):
        if 13 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append(Span("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append(Span("phone", *m.span()))
    return found


# The tagger's side. Tag 0 is "outside"; each kind has a tag for its first character and one for
# the others.
WINDOW, STRIDE, MARGIN = 64, 32, 16


def _plausible(kind: str, text: str) -> bool:
    n = len(_digits(text))
    return {
        "email": "@" in text[1:-1] and " " not in text,
        "ip": bool(re.fullmatch(r"[0-9]{1,3}(?:[.:][0-9]{1,3}){3}", text)),
        "card": 13 <= n <= 19 and bool(re.fullmatch(r"[0-9][0-9 -]*[0-9]", text)),
        "phone": 9 <= n <= 15 and bool(re.fullmatch(r"[+(]?[0-9][0-9 ().-]*[0-9]", text)),
    }[kind]


def labelled_windows(backgrounds: list[str], count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and tags of ``count`` windows: invented personal data, and numbers that are none,
    written into pieces of ``backgrounds``. None of the data belongs to anybody."""
    rng = np.random.default_rng(seed)
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    letters = lambda n: "".join(map(chr, rng.integers(97, 123, n)))
    pick = lambda *options: options[rng.integers(len(options))]
    blank = lambda: pick(" ", "-", "")

    def card() -> str:
        gap = blank()
        return gap.join(digits(4) for _ in range(4))

    def phone() -> str:
        gap, area = pick(" ", "-", "."), digits(3)
        local = f"{digits(3)}{pick('-', gap)}{digits(4)}"
        return pick("", "", f"+{digits(pick(1, 2))} ") + pick(f"({area}) ", f"{area}{gap}") + local

    make = {
        "email": lambda: f"{letters(rng.integers(2, 9))}{pick('.', '_', '')}{digits(rng.integers(0, 3))}@{letters(rng.integers(3, 9))}"
        f"{digits(rng.integers(0, 2))}.{pick('', letters(6) + '.')}{pick('com', 'org', 'net', 'de')}",
        "ip": lambda: ".".join(str(rng.integers(1, 256)) for _ in range(4)),
        "card": card,
        "phone": phone,
    }
    others = (
        lambda: f"{digits(1)}.{digits(1)}", lambda: digits(rng.integers(1, 8)), lambda: f"{digits(4)}-{digits(2)}-{digits(2)}",
        lambda: "".join(pick(*"0123456789abcdef") for _ in range(pick(32, 40))), lambda: f"{digits(2)}:{digits(2)}",
        lambda: f"{digits(2)},{digits(3)}.{digits(2)}", lambda: f"@{letters(6)}",
    )
    x, gold = np.full((count, WINDOW), PADDING), np.zeros((count, WINDOW), np.int64)
    for row in range(count):
        text, tags = "", []
        while len(text) < 2 * WINDOW:
            source = pick(*backgrounds) if backgrounds else ""
            at = int(rng.integers(0, max(1, len(source) - 40)))
            piece = _TRIGGER.sub("", source[at : at + int(rng.integers(3, 40))]) + pick(" ", " ", "\n", ": ", "(")
            piece = pick(piece, piece, piece, "")
            kind = pick(*KINDS, None)
            value = make[kind]() if kind else pick(*others)()
            first = 1 + 2 * KINDS.index(kind) if kind else 0
            text += piece + value + pick(" ", " ", ". ", ", ", "\n", "!! ")
            tags += [0] * len(piece) + ([first] + [first + 1] * (len(value) - 1) if kind else [0] * len(value))
            tags += [0] * (len(text) - len(tags))
        at = int(rng.integers(0, len(text) - WINDOW))
        x[row], gold[row] = symbols(text[at : at + WINDOW]), tags[at : at + WINDOW]
    return x, gold


def train(docs: DataFrame, text: str = "text", texts: int = 400, windows: int = 2500) -> Tagger:
    """A tagger for the corpus: its windows' background comes from about ``texts`` texts, chosen
    by hash over the whole table, of which the first 2,000 characters are used."""
    rows = docs.select(F.col(text).alias("text")).where("text is not null")
    share = texts / max(1, rows.count())
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    sample = sorted(r["text"] for r in chosen.select(F.substring("text", 1, 2000).alias("text")).limit(4 * texts).collect())
    tagger = Tagger(1 + 2 * len(KINDS))
    tagger.fit(*labelled_windows(sample, windows))
    return tagger


def _stretches(text: str) -> list[tuple[int, int]]:
    """The places of text within ``MARGIN`` of a digit or at sign, and of whole words with an at sign,
    joined where they touch."""
    out, word_end = [], 0
    for m in _TRIGGER.finditer(text):
        start, end = max(0, m.start() - MARGIN), m.end() + MARGIN
        if m[0] == "@" and m.start() >= word_end:
            word = m.start()
            while word and not text[word - 1].isspace():
                word -= 1
            space = _SPACE.search(text, m.end())
            word_end = space.start() if space else len(text)
            start, end = min(start, word), max(end, word_end)
        while out and start <= out[-1][1]:
            before = out.pop()
            start, end = min(start, before[0]), max(end, before[1])
        out.append((start, end))
    return [(start, min(end, len(text))) for start, end in out]


def _tag(tagger: Tagger, texts: list[str]) -> list[np.ndarray]:
    """The best tags of each text: scored in overlapping windows, decided over its whole length."""
    weight = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.float32)[:, None]
    padded = []
    for t in texts:
        n = max(0, -(-(len(t) - WINDOW) // STRIDE)) * STRIDE + WINDOW
        padded.append(np.concatenate([symbols(t), np.full(n - len(t), PADDING)]))
    views = [np.lib.stride_tricks.sliding_window_view(p, WINDOW)[::STRIDE] for p in padded]
    stacked = np.concatenate(views)
    scores = np.concatenate([tagger.scores(stacked[at : at + 1024]) for at in range(0, len(stacked), 1024)]) * weight
    out, at = [None] * len(texts), 0
    by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
    for i, (view, whole) in enumerate(zip(views, padded, strict=True)):
        total, weights = np.zeros((len(whole), tagger.tags), np.float32), np.zeros((len(whole), 1), np.float32)
        for k in range(len(view)):
            total[k * STRIDE : k * STRIDE + WINDOW] += scores[at + k]
            weights[k * STRIDE : k * STRIDE + WINDOW] += weight
        at += len(view)
        by_length.setdefault(len(whole), []).append((i, total / weights))
    for group in by_length.values():
        for (i, _), path in zip(group, tagger.best_path(np.array([s for _, s in group])), strict=True):
            out[i] = path[: len(texts[i])]
    return out


class _Taken:
    """A text's spans by start, so that those of a stretch are found without looking at all."""

    def __init__(self, spans: list[Span]):
        self.spans = sorted(spans, key=lambda s: s.start)
        self.starts = [s.start for s in self.spans]
        self.reached = list(accumulate((s.end for s in self.spans), max))

    def within(self, start: int, end: int) -> list[Span]:
        first, last = bisect_right(self.reached, start), bisect_left(self.starts, end)
        return [s for s in self.spans[first:last] if s.end > start]


def find(tagger: Tagger | None, texts: list[str]) -> list[list[Span]]:
    """All spans of each text, by kind and start; those of the tagger don't overlap others."""
    found = [patterned(t) for t in texts]
    if tagger is None:
        return found
    places = [(i, a, b) for i, t in enumerate(texts) for a, b in _stretches(t)]
    taken_in = [_Taken(spans) for spans in found]
    for at in range(0, len(places), 2048):
        part = places[at : at + 2048]
        for (i, a, b), tags in zip(part, _tag(tagger, [texts[i][a:b] for i, a, b in part]), strict=True):
            taken = taken_in[i].within(a, b)
            edges = np.flatnonzero(np.diff((tags + 1) // 2, prepend=0, append=0) | np.append(tags % 2, 0))
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                value = texts[i][a + start : a + end].rstrip(" .-()")
                span = Span(KINDS[(tags[start] - 1) // 2], a + start, a + start + len(value), True) if tags[start] else None
                if span and value and _plausible(span.kind, value) and all(s.end <= span.start or s.start >= span.end for s in taken):
                    found[i].append(span)
    return [sorted(spans, key=lambda s: (KINDS.index(s.kind), s.start)) for spans in found]


def spans(text: Column, tagger: Tagger | None) -> Column:
    """An array of ``kind, start, end, added`` (found by the tagger alone), by kind and start."""

    @F.pandas_udf(SPANS)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return tidy(pd.Series([[s._asdict() for s in found] for found in find(tagger, texts.to_list())]) for texts in batches)

    return of(F.coalesce(text, F.lit("")))


def redacted(text: Column, tagger: Tagger | None) -> Column:
    """The text with each span replaced by its kind in brackets, such as ``[EMAIL]``; spans that
    overlap are replaced as one, named after the first. Null stays null."""

    def mask(texts: pd.Series) -> pd.Series:
        out = []
        for t, found in zip(texts, find(tagger, texts.fillna("").to_list()), strict=True):
            parts, end = [], 0
            for s in sorted(found, key=lambda s: (s.start, -s.end)):
                if s.start >= end:
                    parts += [t[end : s.start], f"[{s.kind.upper()}]"]
                end = max(end, s.end)
            out.append("".join([*parts, t[end:]]) if found else t)
        return pd.Series(out, dtype=object)

    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return tidy(map(mask, batches))

    return of(text)


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
