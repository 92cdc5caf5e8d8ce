"""Phrase counts and scores against a plain count, on small texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm import phrases

SCHEMA = "doc_id bigint, text string, lang string, n bigint, phrase string, part string"
UPPER = {i: i + 32 for i in range(65, 91)}


def counted(rows, depth=5):
    """Occurrences of every phrase by language, and of all words under ''."""
    out = Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            out[lang or "und", ""] += len(words)
            for i in range(len(words)):
                for d in range(1, min(depth, len(words) - i) + 1):
                    out[lang or "und", " ".join(words[i : i + d])] += 1
    return out


def best(counts, least, top):
    by_lang = {}
    frequent = {k: n for k, n in counts.items() if n >= least and k[1]}
    for (lang, phrase), a in frequent.items():
        words = phrase.split(" ")
        inside = any(
            other == lang and a <= n and len(longer.split(" ")) > len(words) and f" {phrase} " in f" {longer} "
            for (other, longer), n in frequent.items()
        )
        if len(words) > 1 and not inside:
            n, cuts = counts[lang, ""], []
            for k in range(1, len(words)):
                left, right = counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])]
                cuts.append((1000 * a * n // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            by_lang.setdefault(lang, []).append((-score, -a, phrase.encode(), left, right, n))
    return [
        (lang, rank, p.decode(), -a, left, right, n, -score)
        for lang, found in by_lang.items()
        for rank, (score, a, p, left, right, n) in enumerate(sorted(found)[:top], 1)
    ]


def texts(seed, count):
    rng = random.Random(seed)
    words = ["The", "the", "new", "york", "öl", "a\x01", "a", "-", "x\x00y", "city", "É"]
    gap = lambda: rng.choice([" ", " ", " ", " ", "\t ", ", ", ".", "\n", " "])
    made = lambda n: "".join(rng.choice(words) + gap() for _ in range(n))
    return [(i, made(rng.randint(1, 60)), rng.choice(["en", "de", None]), 7, "clash", "clash") for i in range(count)]


@pytest.fixture(scope="module")
def rows():
    odd = [(900, None, "en", 1, "c", "c"), (901, "", None, 1, "c", "c"), (902, " .,\n\t", "en", 1, "c", "c"), (903, "one", "fr", 1, "c", "c")]
    return texts(1, 80) + odd + texts(1, 5)


@pytest.mark.parametrize("group_suffixes", [1 << 20, 40])
def test_counts_equal_a_plain_count(spark, rows, group_suffixes):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = phrases.phrase_counts(docs, 4, group_suffixes=group_suffixes).collect()
    expected = {k: n for k, n in counted(rows).items() if n >= 4 or not k[1]}
    assert sorted(map(tuple, found)) == sorted((*k, n) for k, n in expected.items())


def test_collocations_equal_a_plain_search(spark, rows):
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), min_count=4, top=12).collect()
    assert sorted(map(tuple, found)) == sorted(best(counted(rows), 4, 12))


def test_long_texts_are_cut_without_losing_a_phrase():
    text = " ".join(t for _, t, *_ in texts(5, 60)).encode()
    slots = 1 << phrases.TABLE_BITS - phrases.SLOT_BITS
    every = np.full(1 << phrases.TABLE_BITS - 3, 255, np.uint8)
    all_frequent = phrases.Frequent(every, every, np.zeros(slots, int), np.ones(slots, int))

    def suffixes(size):
        out = Counter()
        for block in phrases.blocks([text], "en", 5, size):
            found = phrases._suffixes(block, all_frequent, 5)
            for suffix, n in zip(found["suffix"].to_pylist(), found["n"].tolist(), strict=True):
                out[suffix] += n
        return out

    assert suffixes(50) == suffixes(1 << 22)


def test_scores_are_exact_beyond_64_bits(spark):
    n, a, left, right = 9_007_199_254_740_993, 3_000_000_000_001, 4_000_000_000_003, 5_000_000_000_009
    counts = [("en", "", n), ("en", "a", left), ("en", "b", right), ("en", "a b", a)]
    (row,) = phrases.scored(spark.createDataFrame(counts, "lang string, phrase string, n bigint")).collect()
    assert row["score"] == 1000 * a * n // (left * right)


def test_an_empty_table_gives_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA), min_count=2).collect() == []
