"""License notices, personal data, languages and vector search on small rows made up for the test."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import language_id, license_scan, pii, topk_search
from tessera.llm.char_tagger import Tagger

SCHEMA = "doc_id bigint, text string, words string, label string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], SCHEMA).repartition(4)


def filler(n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(["all", "rights", "of", "the", "under", "license", "and", "general", "eñe"]) for _ in range(n))


def test_phrase_places_equal_a_plain_scan(spark):
    texts = [None, "", "...", "CC BY", "cc-by by cc\nby", "General Public\nLicense", "all rights reserved " * 70, "ALL RIGHTS RESERVEDÉ"]
    texts += [f"{filler(n, n)} All rights reserved. {filler(n, 7)} cc by" for n in (0, 1, 29, 30, 31, 32, 33, 61, 62, 63, 64, 300)]
    texts += [texts[-1], filler(5000, 1)]
    phrases = {p.label: p.text.split() for p in license_scan.PHRASES}
    upper = {i: i + 32 for i in range(65, 91)}
    expected = {}
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(upper))
        hits = [(k, label) for label, p in phrases.items() for k in range(len(w)) if w[k : k + len(p)] == p]
        places = [k for k, _ in hits]
        expected[i] = (len(w), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in hits})))
    found = license_scan.scan(frame(spark, texts)).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in found} == expected
    assert all(0 <= r["score"] <= 1 and (r["score"] == 1 or not r["n_base"]) for r in found)


def test_every_block_above_the_threshold_is_found(spark):
    templates = [license_scan.Template(f"t{i}", filler(6 + i, 40 + i) + f" rare{i}") for i in range(5)]
    texts = [filler(70, i) + (f" rare{i % 5} " if i % 2 else " ") + filler(40, 90 + i) for i in range(30)]
    rows = frame(spark, texts).select(F.col("doc_id").alias("row"), "doc_id", "text")
    found = license_scan.matching_blocks(rows, tuple(templates), threshold=0.7).where("label is not null")
    expected = set()
    for i, t in enumerate(texts):
        w = t.split()
        for b in range(-(-len(w) // license_scan.STRIDE)):
            block = set(w[b * license_scan.STRIDE : (b + 2) * license_scan.STRIDE])
            for x in templates:
                need = set(x.text.split())
                if len(need & block) >= 0.7 * len(need):
                    expected.add((i, b, x.label, round(len(need & block) / len(need), 9)))
    rows = [(r["doc_id"], r["block_number"], r["label"], round(r["containment"], 9)) for r in found.collect()]
    # The last block of a text may repeat the end of the one before it; it is looked at if a rare word is near.
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_notices_need_the_name_of_their_license(spark):
    others = [
        "Licensed under the Eclipse Public License, Version 2.0", "This plugin was released under the GPL license",
        "the book was released last year under the terms of a license", "MIT released the report under a new license",
    ]
    own = ["Licensed under the Apache License, Version 2.0", "It is released under the MIT license."]
    found = license_scan.scan(frame(spark, others + own)).orderBy("doc_id").collect()
    assert [r["labels"] for r in found] == ["", "", "", "", "apache-2.0", "mit"]


def test_whole_license_texts_are_templates(spark):
    license_text = " ".join(f"clause{i} {filler(4, i)}" for i in range(60))
    kept = license_text.split()
    texts = [f"{filler(n, 3)} {' '.join(w for i, w in enumerate(kept) if i % every)} {filler(50, 4)}" for n, every in ((0, 400), (777, 9), (500, 3))]
    long = license_scan.Template("long", license_text)
    found = license_scan.scan(frame(spark, [*texts, "All rights reserved", None]), notices=(long,)).orderBy("doc_id").collect()
    assert [r["labels"] for r in found] == ["long", "long", "", "reserved", ""]


PERSONAL = [
    "mail a.b+c@mail.example.org, x@y, @z.de p@q.r.s@t.uv", "1.2.3.4 1.2.3.4.5.6.7.8 256.1.1.1 001.002.3.4", "4111 1111 1111 1111, 4111111111111112",
    "+1 (017) 555-7713 and +49 30 1234567 +1 2", "é𝒳 a@b.cd " * 300, "9" * 50_000, "a" * 300_000 + "@b.c", "+" * 2000 + "@" * 2000, "1 " * 3000, "", None,
]


def plain_spans(t):
    digits = lambda x: re.sub("[^0-9]", "", x)

    def luhn(x):
        x = [int(c) for c in reversed(x)]
        return sum(x[::2] + [c * 2 - 9 * (c > 4) for c in x[1::2]]) % 10 == 0

    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", t) if all(int(p) < 256 for p in m[0].split("."))]
    out += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", t) if 13 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", t) if 9 <= len(digits(m[0])) <= 15]


def test_patterns_equal_plain_regular_expressions():
    rng = random.Random(2)
    short = [t for t in PERSONAL if t and len(t) < 20_000]
    short += ["".join(rng.choice("0123456789.@+- ()ab%é") for _ in range(60)) for _ in range(3000)]
    for t in short:
        assert [s[:3] for s in pii.patterned(t)] == plain_spans(t), t


@pytest.fixture(scope="module")
def tagger(spark):
    texts = [filler(80, i) for i in range(60)]
    return pii.train(frame(spark, texts), windows=2000)


def test_tagger_reads_addresses_whole():
    # Made-up addresses.
    for address in ("a.very.long.name.of.somebody@bücher.example", "x1" + "y" * 50 + "2z@" + "ü" * 40 + ".example"):
        text = f"{filler(9, 1)} {address}\n{filler(9, 2)}"
        at = text.index(address)
        assert [(a <= at, b >= at + len(address)) for a, b in pii._stretches(text)] == [(True, True)]


def test_tagger_labels_unseen_windows(tagger):
    x, gold = pii.labelled_windows([filler(80, 999)], 300, seed=11)
    assert (tagger.best_path(tagger.scores(x)) == gold).mean() > 0.97


def test_gradients_equal_differences():
    tagger, rng = Tagger(4, 3, seed=1), np.random.default_rng(0)
    tagger.p = {k: v.astype(float) for k, v in tagger.p.items()}
    x, gold = rng.integers(0, 130, (3, 6)), rng.integers(0, 4, (3, 6))
    _, g = tagger.gradients(x, gold)
    for k, v in tagger.p.items():
        at = np.unravel_index(np.abs(g[k]).argmax(), v.shape)
        v[at] += 1e-3
        above = tagger.gradients(x, gold)[0]
        v[at] -= 2e-3
        below = tagger.gradients(x, gold)[0]
        v[at] += 1e-3
        assert g[k][at] == pytest.approx((above - below) / 2e-3, rel=1e-2, abs=1e-4)


def test_spans_keep_what_patterns_find_and_masking_leaves_the_rest(spark, tagger):
    texts = [*PERSONAL, "call 030-555-7713 now", "no data here, version 2.0"]
    rows = frame(spark, texts).select("doc_id", "text", pii.spans(F.col("text"), tagger).alias("s"), pii.redacted(F.col("text"), tagger).alias("m"))
    for r in rows.collect():
        found = [tuple(s) for s in r["s"]]
        assert [s[:3] for s in found if not s[3]] == [s[:3] for s in pii.patterned(r["text"] or "")]
        assert found == sorted(found, key=lambda s: (pii.KINDS.index(s[0]), s[1]))
        for a, b in combinations(found[:40], 2):
            assert not (a[3] or b[3]) or a[2] <= b[1] or b[2] <= a[1]
        assert (r["m"] == r["text"]) == (not found)
    masked = {r["doc_id"]: r["m"] for r in rows.collect()}
    assert masked[0].startswith("mail [EMAIL], ") and masked[len(texts) - 1] == texts[-1]


def language_rows(n, seed):
    # Invented words with the letters and endings that tell these languages apart.
    rng, out = random.Random(seed), []
    parts = {"en": ["the", "ing", "tion", "wh", "and", "ly"], "de": ["der", "sch", "ung", "ß", "und", "keit"], "es": ["ción", "que", "ñ", "los", "rr", "ado"],
             "fr": ["eau", "les", "ê", "oux", "tion", "ç"]}
    for lang, options in parts.items():
        for _ in range(n):
            out.append((" ".join("".join(rng.choices(options, k=rng.randint(1, 3))) for _ in range(rng.randint(4, 40))), lang))
    return out


def test_held_out_languages_are_recognised(spark):
    schema = "text string, lang string"
    model = language_id.train(spark.createDataFrame([*language_rows(80, 1), (None, "en"), ("the", None), ("...", "de")], schema))
    assert set(model.languages) == {"germanic", "romance"}
    rows = [*language_rows(50, 2), (None, "und"), ("", "und"), ("12 !?\n", "und"), ("the and " * 60_000, "en")]
    found = spark.createDataFrame(rows, schema).select("lang", language_id.predict(F.col("text"), model).alias("p")).collect()
    assert np.mean([r["lang"] == r["p"]["lang"] for r in found]) > 0.97
    assert all(r["p"]["lang"] == "und" and r["p"]["score"] == 0 for r in found if r["lang"] == "und")
    assert all(0 <= r["p"]["score"] <= 1 for r in found)


def test_without_labels_all_is_undetermined(spark):
    docs = spark.createDataFrame([("some words", None)], "text string, lang string")
    assert docs.select(language_id.predict(F.col("text"), language_id.train(docs))["lang"]).first()[0] == "und"


@pytest.mark.parametrize("block", [7, 10_000])
def test_search_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(topk_search, "BLOCK_ROWS", block)
    monkeypatch.setattr(topk_search, "QUERY_ROWS", block)
    rng = np.random.default_rng(4)
    vectors = [(i, (rng.integers(-3, 4, 6) / 4).tolist(), "x") for i in range(60)]
    vectors += [(100 + i, vectors[0][1], "x") for i in range(8)] + [(200, [0.0] * 6, "x"), (3, vectors[3][1], "x")]
    odd = [(300, None, "x"), (310, [None] + [1.0] * 5, "x"), (320, [float("nan")] * 6, "x"), (330, [float("inf")] * 6, "x"), (340, [1e30] * 6, "x"), (350, [1.0, 2.0], "x")]
    df = spark.createDataFrame([*vectors, *odd], "vec_id bigint, embedding array<float>, rank string")
    found = topk_search.search(df.where("vec_id % 10 = 0"), df, k=5, scale=256.0).collect()
    whole = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v, _ in vectors]
    expected = set()
    for a, (i, v) in enumerate(whole):
        if i % 10 == 0:
            best = sorted((-int(v @ w), j) for b, (j, w) in enumerate(whole) if a != b)[:5]
            expected |= {(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_large_vectors_take_part_with_exact_scores(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, (rng.integers(-4_000_000, 4_000_000, 6) // (1 if i % 3 else 10**6)).astype(float).tolist()) for i in range(300)]
    df = spark.createDataFrame([*vectors, (900, [2e7] * 6)], "vec_id bigint, embedding array<double>")
    found = {tuple(r) for r in topk_search.search(df.where("vec_id % 30 < 2"), df, k=4).collect()}
    whole, expected = [[int(256 * x) for x in v] for _, v in vectors], set()
    for i in (i for i in range(300) if i % 30 < 2):
        best = sorted((-sum(a * b for a, b in zip(whole[i], w, strict=True)), j) for j, w in enumerate(whole) if j != i)[:4]
        expected |= {(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)}
    assert found == expected


class Counted:
    """An array that notes how many values are read of it."""

    def __init__(self, values):
        self.values, self.dtype, self.read = values, values.dtype, 0

    def __getitem__(self, at):
        found = self.values[at]
        self.read += found.size
        return found


def test_lists_stop_before_their_end():
    vectors = np.random.default_rng(0).integers(-100, 100, (20_000, 2))
    lists = topk_search.SortedLists(np.arange(20_000), vectors)
    lists.vectors, lists.rows = Counted(lists.vectors), Counted(lists.rows)
    ids, scores = lists.top(np.array([3, -2]), 3)
    assert lists.vectors.read < 4000 and lists.rows.read < 4000
    assert scores.tolist() == sorted((vectors @ [3, -2]).tolist(), reverse=True)[:3] and len(ids) == 3


def test_lists_are_left_once_all_rows_are_met():
    vectors = np.random.default_rng(1).integers(-100, 100, (4000, 40))
    lists = topk_search.SortedLists(np.arange(4000), vectors)
    lists.rows, query = Counted(lists.rows), np.arange(-20, 20)
    found = sorted(zip((-(vectors @ query)).tolist(), range(4000), strict=True))[:5]
    ids, scores = lists.top(query, 5)
    assert list(zip((-scores).tolist(), ids.tolist(), strict=True)) == found and lists.rows.read < 4000 * 39 / 2


def test_empty_tables(spark):
    none = frame(spark, [])
    assert license_scan.scan(none).count() == 0
    assert none.select(pii.spans(F.col("text"), pii.train(none, windows=64))).count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert topk_search.search(vectors, vectors, k=5).count() == 0


def test_long_logs_take_time_in_proportion(monkeypatch):
    """Twice the text takes about twice the steps; the addresses are made up."""
    monkeypatch.setattr(pii, "_tag", lambda tagger, texts: [np.zeros(len(t), np.int64) for t in texts])
    steps = []

    class Counted(pii._Taken):
        def within(self, start, end):
            found = super().within(start, end)
            steps[-1] += 1 + len(found)
            return found

    monkeypatch.setattr(pii, "_Taken", Counted)
    for lines in (500, 1000):
        steps.append(0)
        text = "\n".join(f"10.0.{i % 256}.7 opened the page that was asked for and left" for i in range(lines))
        assert len(pii.find(object(), [text])[0]) == lines
    assert steps[1] < 2.2 * steps[0]


def test_a_text_that_is_repeated_many_times_is_one_of_the_sample(spark, monkeypatch):
    taken, plain = [], language_id.Vote.trained
    monkeypatch.setattr(language_id.Vote, "trained", classmethod(lambda cls, x, labels: taken.append(len(labels)) or plain(x, labels)))
    rows = [("the same old words", "en")] * 5000 + [(f"other words {filler(5, i)}", "en") for i in range(40)] + [("ganz andere Wörter", "de")]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), per_language=10)
    assert model.predict("the same old words")[0] == "en" and max(taken) <= 2 * 2 * 10
