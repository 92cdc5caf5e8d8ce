"""The stages one after another, on a few made-up documents with odd rows among them."""

from __future__ import annotations

import random

import corpus_pipeline
import numpy as np
import pytest
from tessera.llm import bpe

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "anchor"]


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["the", "er", "ing", "on", "sh", "ea"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def stages(spark):
    passage = prose(60, 99)
    texts = [prose(120, i) for i in range(12)] + [None, "", "12 34 !!", prose(120, 3), prose(120, 4) + " end"]
    texts += [prose(90, 50) + "\n" + passage, prose(90, 51) + "\n" + passage, "Write to jo.doe@mail.example.com today " + prose(80, 60)]
    rows = [(i, t, "en", None if i % 5 else "src0", len(t or ""), "clash") for i, t in enumerate(texts)] + [(0, texts[0], "en", "src0", 1, "clash")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, anchor string")
    out = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "unused").persist()
        out[name] = docs
    return out


def ids(df):
    return sorted(r["doc_id"] for r in df.select("doc_id").collect())


def test_stages_keep_the_columns(stages):
    assert [df.columns for df in stages.values()][:-1] == [COLUMNS] * len(corpus_pipeline.STAGES)


def test_each_stage_takes_effect_and_leaves_clean_documents_alone(stages):
    assert ids(stages["language"]) == [0, *range(12), *range(15, 20)]
    near = ids(stages["near duplicates"])
    assert 15 not in near and set(range(12)) | {17, 18, 19} <= set(near) and len(near) == len(set(near))
    before = {r["doc_id"]: r["text"] for r in stages["near duplicates"].collect()}
    cut = {r["doc_id"]: r["text"] for r in stages["repeated text"].collect()}
    assert all(cut[i] == before[i] for i in (*range(12), 17, 19)) and len(cut[18]) < len(before[18]) - 100
    masked = {r["doc_id"]: r["text"] for r in stages["personal data"].collect()}
    assert masked[19] == cut[19].replace("jo.doe@mail.example.com", "[EMAIL]")
    assert all(masked[i] == cut[i] for i in masked if i != 19)


def test_packed_ids_are_the_texts_ids(stages):
    enc = bpe.encoding(bpe.read_ranks(bpe.default_ranks("byte_bpe_50k.tiktoken")))
    found = {}
    for r in sorted(stages["packing"].collect(), key=lambda r: (r["doc_id"], r["start"])):
        found[r["doc_id"]] = found.get(r["doc_id"], b"") + bytes(r["ids"])
    assert {i: np.frombuffer(b, "<u4")[:-1].tolist() for i, b in found.items()} == {
        r["doc_id"]: enc.encode_ordinary(r["text"]) for r in stages["personal data"].collect()
    }


def test_texts_with_letters_stay_where_no_language_is_known(spark):
    rows = [(0, "some words", None), (1, None, None), (2, "12 34 !!", None), (3, "", None), (4, "ж", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert ids(corpus_pipeline.keep_languages(spark, docs, "unused")) == [0, 4]


def test_a_near_duplicate_takes_no_other_text_of_its_id_along(spark):
    clean, repeated = prose(120, 70), prose(120, 71)
    docs = spark.createDataFrame([(3, repeated), (5, repeated), (5, clean)], "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "unused").collect()
    assert {tuple(r) for r in kept} == {(3, repeated), (5, clean)} and len(kept) == 2


def test_an_empty_table_stays_empty(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "unused")
    assert docs.count() == 0
