"""Language identification in two steps: the language family, then the language within it.

A text is counted as hashed letter trigrams over its whole length. Linear support vector machines,
one for each pair of classes, vote first on the family and then, among that family's languages, on
the language. They are trained here, from labelled rows.

Training takes about ``per_language`` different texts of each language, chosen by a hash over the whole
table, and never more than twice as many; that bounds what reaches the driver, whatever the table's
size and however often a text is repeated.

Texts that are null or hold no letter are ``und`` (undetermined) with score 0, and so is every text
if no row is labelled."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.workers import tidy

UNDETERMINED = "und"
#: ISO 639-1 codes of languages by family. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
FEATURES = 2048
_LETTER = regex.compile(r"\p{L}")
_OTHERS = regex.compile(rb"[\x00-\x60\x7b-\x7f]+")


def trigrams(text: str) -> np.ndarray | None:
    """Square roots of the shares of hashed letter trigrams, a unit vector; null without letters."""
    if not _LETTER.search(text):
        return None
    letters = np.frombuffer(b" " + _OTHERS.sub(b" ", text.lower().encode()) + b"  ", np.uint8).astype(np.uint32)
    hashed = (letters[:-2] * 961 + letters[1:-1] * 31 + letters[2:]) * np.uint32(2654435761) >> np.uint32(21)
    counts = np.bincount(hashed, minlength=FEATURES)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def separate(x: np.ndarray, first: np.ndarray, decay: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Weights (the bias last) of a linear support vector machine with squared hinge loss, positive
    where ``first`` holds. Both classes weigh the same. Accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    y = np.where(first, 1.0, -1.0).astype(x.dtype)
    weight = np.where(first, 0.5 / max(1, first.sum()), 0.5 / max(1, (~first).sum())).astype(x.dtype)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    for t in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - (decay * ahead - 2 * x.T @ (weight * y * slack)) / (decay + 4)
        ahead = new + t / (t + 3) * (new - w)
        w = new
    return w


@dataclass
class Vote:
    """One machine for each pair of classes."""

    classes: list[str]
    machines: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @classmethod
    def trained(cls, x: np.ndarray, labels: np.ndarray) -> Vote:
        out = cls(sorted(set(labels)))
        for i, j in combinations(range(len(out.classes)), 2):
            rows = np.isin(labels, [out.classes[i], out.classes[j]])
            out.machines[i, j] = separate(x[rows], labels[rows] == out.classes[i])
        return out

    def winner(self, x: np.ndarray) -> tuple[str, float]:
        """The class with most pairs won (then the widest margins), and how sure its narrowest is."""
        votes, margins = np.zeros(len(self.classes)), np.zeros(len(self.classes))
        narrowest = np.full(len(self.classes), np.inf)
        for (i, j), w in self.machines.items():
            m = float(x @ w[:-1] + w[-1])
            votes[i if m > 0 else j] += 1
            for c, own in ((i, m), (j, -m)):
                margins[c] += own
                narrowest[c] = min(narrowest[c], own)
        best = max(range(len(self.classes)), key=lambda c: (votes[c], margins[c]))
        return self.classes[best], 1.0 / (1.0 + float(np.exp(-3 * min(narrowest[best], 200.0))))


@dataclass
class Model:
    families: Vote
    languages: dict[str, Vote]

    def predict(self, text: str | None) -> tuple[str, float]:
        x = trigrams(text) if text and self.languages else None
        if x is None:
            return UNDETERMINED, 0.0
        family, sure = self.families.winner(x)
        language, surer = self.languages[family].winner(x)
        return language, sure * surer


def train(labelled: DataFrame, per_language: int = 800, *, text: str = "text", lang: str = "lang") -> Model:
    """A model from the rows of ``labelled`` that have a text and a language."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    different = F.approx_count_distinct(F.xxhash64("text"), 0.05)
    sizes = {r["lang"]: max(1, r["n"]) for r in rows.groupBy("lang").agg(different.alias("n")).collect()}
    if not sizes:
        return Model(Vote([]), {})
    share = F.create_map(*(F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, per_language / n))))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).distinct()
    in_order = Window.partitionBy("lang").orderBy(F.xxhash64("text", F.lit(1)))
    chosen = chosen.withColumn("place", F.row_number().over(in_order)).where(F.col("place") <= 2 * per_language)

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([None if (x := trigrams(t)) is None else x.tobytes() for t in texts])

    sample = chosen.select("lang", features("text").alias("x")).where("x is not null").toPandas()
    x = np.frombuffer(b"".join(sample["x"]), np.float32).reshape(-1, FEATURES)
    languages = sample["lang"].to_numpy(str)
    family = {code: name for name, codes in FAMILIES.items() for code in codes}
    families = np.array([family.get(code, code) for code in languages])
    return Model(
        Vote.trained(x, families),
        {f: Vote.trained(x[families == f], languages[families == f]) for f in sorted(set(families))},
    )


def has_letters(text: Column) -> Column:
    """Whether a text can have a language at all; false for null."""

    @F.pandas_udf("boolean")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([bool(t and _LETTER.search(t)) for t in texts], dtype=bool)

    return of(text)


def predict(text: Column, model: Model) -> Column:
    """A struct of the predicted ``lang`` and a ``score`` from 0 to 1."""

    @F.pandas_udf("lang string, score double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return tidy(pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"]) for texts in batches)

    return of(text)
