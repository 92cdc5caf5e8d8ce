"""Encoding, token statistics and packing, against the tokenizer libraries on small made-up texts."""

from __future__ import annotations

import array
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import bpe, packing, token_counts

TEXTS = [
    None, "", " ", "The quick brown fox isn't 42 years old.", "naïve — 東京 𝒳 \n\n  end", "<|endoftext|> is text",
    "a" * 70_000, "word " * 30_000, " " * 200_000 + "x", "x" + "\n" * 5_000, "letters123" * 9_000, "The quick brown fox isn't 42 years old.",
]
ROWS = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", "clash"), (3, TEXTS[3], "clash")]
SCHEMA = "doc_id bigint, text string, ids string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(bpe.default_ranks("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return {t: tokenizer.encode(t or "", add_special_tokens=False).ids for _, t, _ in ROWS}


def test_ids_equal_those_of_the_whole_text_and_decode_to_its_bytes(docs, ranks, expected):
    out = docs.select("text", bpe.encode(F.col("text"), ranks).alias("found"))
    for r in out.select("text", "found", bpe.decode(F.col("found"), ranks).alias("back"), bpe.token_count(F.col("found")).alias("n")).collect():
        assert array.array("I", r["found"]).tolist() == expected[r["text"]]
        assert bytes(r["back"]) == (r["text"] or "").encode()
        assert r["n"] == len(expected[r["text"]])


def test_blocks_join_to_the_text():
    text = "ab cd12 ef\n" * 50
    blocks = [*bpe.safe_blocks(text, 7)]
    assert "".join(blocks) == text and len(blocks) > 40


def test_limits_equal_a_direct_count(docs, ranks, expected):
    lengths = np.array([len(expected[t]) for _, t, _ in ROWS])
    rows = token_counts.token_limits(docs, ranks).collect()
    assert sorted(r["limit_tokens"] for r in rows) == sorted(set(lengths.tolist()))
    for r in rows:
        limit = r["limit_tokens"]
        assert r["documents"] == (lengths == limit).sum()
        assert r["documents_longer"] == (lengths > limit).sum()
        assert r["truncated_total"] == np.minimum(lengths, limit).sum()
        assert r["total_tokens"] == lengths.sum()
        assert r["share_within"] == pytest.approx((lengths <= limit).mean())


def test_histogram_of_nothing_is_empty(spark, ranks):
    assert token_counts.token_limits(spark.createDataFrame([], SCHEMA), ranks).count() == 0


def check_packing(rows, limits, sizes):
    """Every id once, sequences without gaps and within all limits."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for doc, pieces in by_doc.items():
        covered = Counter()
        for p in pieces:
            covered.update(range(p["start"], p["start"] + p["length"]))
            assert p["doc_tokens"] == sizes[doc][0]
        assert covered == Counter({i: sizes[doc][1] for i in range(sizes[doc][0])})
    for pieces in by_sequence.values():
        pieces.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in pieces] == [0, *np.cumsum([p["length"] for p in pieces])[:-1]]
        total = sum(p["length"] for p in pieces)
        assert total == limits.tokens or total & (total - 1) == 0
        assert total <= limits.tokens and len(pieces) <= limits.segments
        assert sum(p["loss_tokens"] for p in pieces) <= limits.loss_tokens


def test_packed_pieces_hold_every_id_once(docs, ranks, expected):
    rows = packing.pack(docs, ranks).collect()
    sizes = {i: (len(expected[t]) + 1, 2 if i == 3 else 1) for i, t, _ in ROWS}
    assert {r["doc_id"] for r in rows} == set(sizes)
    check_packing(rows, packing.Limits(), sizes)
    texts = {i: t for i, t, _ in ROWS}
    for r in rows:
        ids = np.array([*expected[texts[r["doc_id"]]], 1], "<u4")[r["start"] : r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(ids.tobytes()) and bytes(r["ids"]) == ids.tobytes()


def test_all_three_limits_hold_for_instruction_data(spark, ranks):
    # Prompts and answers are made up for the test.
    rng = np.random.default_rng(1)
    rows = [(i, "ask " * int(rng.integers(0, 90)), "say " * int(rng.integers(0, 60))) for i in range(400)]
    limits = packing.Limits(tokens=128, segments=5, loss_tokens=48, pool=50)
    docs = spark.createDataFrame(rows, "doc_id bigint, question string, text string").coalesce(2)
    packed = packing.pack(docs, ranks, limits=limits, prompt="question").collect()
    enc = bpe.encoding(ranks)
    sizes = {i: (len(enc.encode_ordinary(q)) + len(enc.encode_ordinary(t)) + 1, 1) for i, q, t in rows}
    check_packing(packed, limits, sizes)
    assert sum(r["loss_tokens"] for r in packed) == sum(len(enc.encode_ordinary(t)) + 1 for _, _, t in rows)


def test_packing_nothing_gives_nothing(spark, ranks):
    assert packing.pack(spark.createDataFrame([], SCHEMA), ranks).count() == 0
