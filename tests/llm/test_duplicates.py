"""Near-duplicates, repeated text and fingerprints against brute force on small made-up texts."""

from __future__ import annotations

import random

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.llm import bwt, fingerprints, simhash, suffix_dedup
from tessera.llm.components import components

SCHEMA = "doc_id bigint, text string, start string, fingerprint string"


def frame(spark, texts, first_id=0):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts, first_id)], SCHEMA).repartition(4)


def words(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    out = [None, "", " \n", "one", "One", "two three", "a b c d", "x" * 5000]
    for seed in range(12):
        base = words(200, seed)
        for change in range(6):
            copy = list(base)
            copy[17 * change] = "changed"
            out.append(" ".join(copy))
        out.append(" ".join(base).upper())
    return out


def plain_simhash(text):
    w = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(w[i : i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_of_near_duplicates_equal_brute_force(spark, texts):
    prints = [plain_simhash(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    assert len(set(group)) < len(texts) - 8
    found = simhash.near_duplicates(frame(spark, texts)).withColumn("fingerprint", simhash.as_hex(F.col("fingerprint")))
    assert {tuple(r) for r in found.collect()} == {(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group, strict=True))}


def around(value, most, rng):
    return value ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, most)))


def signed(values):
    return sorted({v - (1 << 64) if v >> 63 else v for v in values})


def joined(links, values):
    """The smallest member of each value's group."""
    group = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


@pytest.mark.parametrize(("bits", "crowded"), [(0, 2048), (2, 2048), (4, 2048), (6, 2048), (0, 3), (2, 3), (4, 3)])
def test_links_join_all_close_pairs_and_no_others(spark, bits, crowded):
    rng = random.Random(bits)
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [around(v, 7, rng) for v in values for _ in range(3)] + [around(values[0], 3, rng) for _ in range(60)]
    values = signed([*values, 0, 1, (1 << 64) - 1])
    df = spark.createDataFrame([(v,) for v in values], "fingerprint bigint").repartition(3)
    found = [tuple(r) for r in simhash.linked_fingerprints(df, bits, crowded).collect()]
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= bits
    assert joined(found, values) == joined([(a, b) for i, a in enumerate(values) for b in values[i + 1 :] if near(a, b)], values)


def test_links_grow_with_a_group_not_with_its_square(spark):
    rng = random.Random(8)
    values = signed(around(1 << 40, 2, rng) for _ in range(3000))
    links = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"), 4).count()
    assert len(values) > 1000 and links < 100 * len(values)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (201, 200), (200, 201), (300, 300)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@settings(max_examples=150, deadline=None)
@given(st.lists(st.binary(min_size=0, max_size=20).map(lambda b: bytes(x % 3 for x in b)), min_size=1, max_size=9), st.sampled_from([1, 2, 3, 4, 8]),
       st.sampled_from([4, 30, 10_000]))
def test_repeated_intervals_equal_a_dictionary(monkeypatch_shard, texts, length, shard):
    monkeypatch_shard(shard)
    expected, found = {}, {}
    for i, t in enumerate(texts):
        for j in range(len(t) - length + 1):
            expected.setdefault(t[j : j + length], set()).add((i, j))
    for g, i, j in zip(*(a.tolist() for a in bwt.repeated_intervals(texts, length)), strict=True):
        found.setdefault(g, set()).add((i, j))
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))


@pytest.fixture(scope="module")
def monkeypatch_shard():
    before = bwt.SHARD_BYTES
    yield lambda size: setattr(bwt, "SHARD_BYTES", size)
    bwt.SHARD_BYTES = before


def plain_cut(texts):
    seen, out = set(), []
    for t in texts:
        raw = (t or "").encode()
        keep = bytearray(b"\1" * len(raw))
        for j in range(len(raw) - 99):
            part = raw[j : j + 100]
            if part in seen:
                keep[j : j + 100] = bytes(100)
            seen.add(part)
        out.append((len(raw), keep.count(0), (b"\1" + keep).count(b"\1\0"), bytes(c for c, k in zip(raw, keep, strict=True) if k)))
    return out


def test_cut_text_equals_a_plain_scan(spark):
    rng = random.Random(3)
    shared = [" ".join(words(40, 100 + i)) for i in range(4)]
    texts = [None, "", "short", "ab" * 400, "é" * 300, shared[0], shared[0], shared[0][:99], "z" * 99, "z" * 101]
    for i in range(40):
        part = rng.choice(shared)
        at = rng.randint(0, 60)
        texts.append(" ".join(words(30, i)) + part[at : at + rng.randint(80, 200)] + " ".join(words(20, 50 + i)))
    found = {r["doc_id"]: tuple(r)[1:] for r in suffix_dedup.without_repeats(frame(spark, texts)).collect()}
    assert [(*found[i][:3], bytes(found[i][3])) for i in range(len(texts))] == plain_cut(texts)
    cut = suffix_dedup.cut(frame(spark, texts))
    assert cut.columns == ["doc_id", "text", "start", "fingerprint"]
    assert {r["doc_id"]: r["text"] for r in cut.collect()} == {i: r[3].decode("utf-8", "ignore") for i, r in enumerate(plain_cut(texts))}


def test_a_line_in_every_text_is_not_compared_in_one_task(spark, monkeypatch):
    compared, bound = suffix_dedup.compared, 20

    def bounded(batches):
        seen = {}

        def counted():
            for batch in batches:
                for anchor in batch["anchor"].to_pylist():
                    seen[anchor] = seen.get(anchor, 0) + 1
                    assert seen[anchor] <= bound
                yield batch

        yield from compared(counted())

    monkeypatch.setattr(suffix_dedup, "COMMON", bound, raising=False)
    monkeypatch.setattr(suffix_dedup, "compared", bounded)
    short, long = "".join(words(12, 70))[:45], "".join(words(40, 71))[:130]
    texts = [" ".join([*words(20, i), short, *words(25, 500 + i), long, *words(20, 900 + i)]) for i in range(150)]
    texts += [texts[3], texts[5][40:]]
    found = {r["doc_id"]: tuple(r)[1:] for r in suffix_dedup.without_repeats(frame(spark, texts)).collect()}
    assert [(*found[i][:3], bytes(found[i][3])) for i in range(len(texts))] == plain_cut(texts)


def test_copies_found_in_several_tasks_count_once(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "COMMON", 8)
    line, copied = "".join(words(40, 72))[:150], " ".join(words(60, 73))
    texts = ["ab" * 2000, *[copied] * 60, *(" ".join([*words(20, i), line, *words(20, 300 + i)]) for i in range(40)), copied[50:] + line]
    dealt = suffix_dedup._anchors_again(suffix_dedup._texts(frame(spark, texts), "doc_id", "text"))
    assert dealt.agg({"parts": "max"}).first()[0] > 4
    found = {r["doc_id"]: tuple(r)[1:] for r in suffix_dedup.without_repeats(frame(spark, texts)).collect()}
    assert [(*found[i][:3], bytes(found[i][3])) for i in range(len(texts))] == plain_cut(texts)


def test_long_text_is_cut_in_pieces_without_loss(spark, monkeypatch):
    text = "".join(words(400_000, 9))
    part = text[700_000:700_300]
    found = suffix_dedup.without_repeats(frame(spark, [text, part + text[:50]])).collect()
    assert len(text.encode()) > suffix_dedup.BLOCK
    assert {r["doc_id"]: r["n_removed"] for r in found} == {0: 0, 1: len(part.encode())}


def test_repeated_rows_and_rows_without_id_keep_their_text(spark):
    text = " ".join(words(60, 5))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id bigint, text string")
    found = sorted((r["doc_id"] or 0, r["n_removed"]) for r in suffix_dedup.without_repeats(docs).collect())
    assert found == [(0, 0), (1, 0), (1, 0), (2, len(text.encode()))]


def test_fingerprints_ignore_order_and_add_up(spark):
    rows = [("a\nb\nc", "c\na\nb", "a\nc", "b"), ("", "", "", ""), ("x" * 100_000, "x" * 100_000, "y", "z")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    df = df.select(*(fingerprints.fingerprint(F.col(c)).alias(c) for c in df.columns))
    first, empty, long = df.select("*", fingerprints.add(F.col("c"), F.col("d")).alias("sum"), fingerprints.remove(F.col("a"), F.col("d")).alias("rest"),
                                   fingerprints.likeness(F.col("a"), F.col("c")).alias("near")).collect()
    assert first["a"] == first["b"] == first["sum"] and first["rest"] == first["c"] != first["a"]
    assert 0.5 < first["near"] < 1 and empty["near"] == 1 and long["near"] < 0.5


@pytest.mark.parametrize("ranges", [1, 2, 7, 50])
def test_edited_texts_follow_the_next_document(spark, ranges):
    ids = [5, 9, -3, 20, 21, 1000, 1001, 7]
    texts = {i: f"{'é' * (i % 5)}text of {i}" for i in ids} | {9: "", 20: None}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id bigint, text string, range string")
    order = sorted(ids, reverse=True)
    found = fingerprints.with_next(docs, ["text"], ranges=ranges)
    assert {r["doc_id"]: r["next_text"] for r in found.collect()} == {i: texts[order[(k + 1) % len(order)]] for k, i in enumerate(order)}
    edited = {r["doc_id"]: r["edited"] for r in fingerprints.edited_likeness(docs).collect()}
    for k, i in enumerate(order):
        own, after = texts[i] or "", texts[order[(k + 1) % len(order)]] or ""
        half = len(own) // 2
        assert edited[i] == own[: len(own) - half] + after[:half]


def test_next_row_beside_columns_of_any_name(spark):
    schema = "doc_id bigint, text string, range int, place string, row string, next_text string"
    docs = spark.createDataFrame([(1, "a", 7, "p", "r", "old"), (2, "b", None, None, None, None), (None, "c", 9, "q", "s", "old")], schema)
    found = fingerprints.with_next(docs, ["text"], ranges=2)
    assert sorted(found.columns) == sorted(docs.columns)
    rows = {r["text"]: (r["doc_id"], r["range"], r["place"], r["row"], r["next_text"]) for r in found.collect()}
    assert rows == {"a": (1, 7, "p", "r", "c"), "b": (2, None, None, None, "a"), "c": (None, 9, "q", "s", "b")}


def test_empty_tables(spark):
    none = frame(spark, [])
    assert simhash.near_duplicates(none).count() == 0
    assert suffix_dedup.without_repeats(none).count() == 0
    assert fingerprints.edited_likeness(none).count() == 0
