"""License notices in texts, found by an exact set-similarity join with short templates.

A text is its words (lower case; digits, a-z and everything beyond ASCII), cut into blocks of
``2 * stride`` words that start every ``stride`` words, so any stretch of up to ``stride`` words lies
within one block. The stride is ``STRIDE``, doubled until the template fits, so whole license texts
can be templates too. A template matches a block that contains at least ``threshold`` of the
template's distinct words and, if it has a ``name``, these words side by side: notices of different
licenses may differ in the name alone. The join finds every such pair:

* words are ordered by the number of documents that hold them, rarest first, over the whole table;
* prefix filter: a matching block holds one of the template's rarest words, so only blocks around
  those are looked at, and joined with templates on that word;
* length filter: the block holds enough template words at all;
* positional filter: enough words remain behind the first shared one, on both sides.

Phrases are templates whose words must also stand side by side; each place counts once. Only
DataFrame functions are used. Templates are a small catalog given by the caller; it is the only
thing that is broadcast."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRIDE = 32
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Templates are broadcast, so their number is checked.
MAX_TEMPLATES = 10_000


@dataclass(frozen=True)
class Template:
    """``phrase`` templates need all their words, side by side and in order; others need ``name`` so."""

    label: str
    text: str
    phrase: bool = False
    name: str = ""


#: Phrases that name a license or reserve all rights.
PHRASES = (
    Template("cc-by", "cc by", phrase=True),
    Template("gpl", "general public license", phrase=True),
    Template("reserved", "all rights reserved", phrase=True),
)
#: Opening words of common license notices.
NOTICES = (
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0", name="Apache License"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    Template("cc-by-notice", "This work is licensed under a Creative Commons Attribution International License", name="Creative Commons"),
    Template("gpl-notice", "This work is licensed under the GNU General Public License", name="General Public License"),
    Template("mit", "Released under the MIT License", name="MIT License"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    Template("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License", name="Mozilla Public License"),
)


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _catalog(templates: tuple[Template, ...], threshold: float) -> list[tuple]:
    if len(templates) > MAX_TEMPLATES:
        raise ValueError(f"{len(templates)} templates; at most {MAX_TEMPLATES} are broadcast")
    out = []
    for i, t in enumerate(templates):
        in_order, name = ([w for w in re.split(SEPARATORS, x.lower()) if w] for x in (t.text, t.name))
        if not in_order:
            raise ValueError(f"template {t.label!r} has no words")
        distinct, stride = len(set(in_order)), STRIDE
        while stride < len(in_order):
            stride *= 2
        need = distinct if t.phrase else math.ceil(threshold * distinct)
        out.append((i, t.label, t.phrase, in_order, need, stride, f" {' '.join(name)} " if name else ""))
    return out


def matching_blocks(texts: DataFrame, templates: tuple[Template, ...], threshold: float = 0.8) -> DataFrame:
    """Every (block, template) at or above the threshold, for ``texts (row, doc_id, text)``.

    Returns ``row, doc_id, n_words, stride, block_number, label, phrase, containment, starts``: ``starts``
    are the word numbers where a phrase begins in the first half of the block (each place lies in the
    first half of one block). A text without a match has rows with a null ``label`` only."""
    spark = texts.sparkSession
    catalog = _catalog(templates, threshold)
    vocabulary = sorted({w for t in catalog for w in t[3]})
    split = texts.select("row", "doc_id", words(F.col("text")).alias("words"))

    counts = (
        split.select(F.explode(F.array_distinct(F.filter("words", lambda w: w.isin(vocabulary)))).alias("word"))
        .groupBy("word").agg(F.count("*").alias("documents"))
    )
    found = {r["word"]: r["documents"] for r in counts.collect()}
    rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (found.get(w, 0), w)))}
    rows = []
    for i, label, phrase, in_order, need, stride, name in catalog:
        ordered = sorted(set(in_order), key=rank.__getitem__)
        rows += [(w, stride, i, label, phrase, in_order, ordered, need, name, at) for at, w in enumerate(ordered[: len(ordered) - need + 1])]
    prefixes = spark.createDataFrame(
        rows, "prefix string, stride int, template int, label string, phrase boolean, in_order array<string>, "
        "ordered array<string>, need int, name string, prefix_at int"
    )
    rare = sorted({r[0] for r in rows})
    by_rank = F.array(*(F.lit(w) for w in sorted(vocabulary, key=rank.__getitem__)))

    def blocks_near(stride: int, rarest: list[str]) -> Column:
        near = F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(rarest), F.floor(i / stride).cast("int"))))
        numbers = F.array_distinct(F.flatten(F.transform(F.array_distinct(near), lambda b: F.array(b, F.greatest(b - 1, F.lit(0))))))
        return F.transform(numbers, lambda b: F.struct(
            F.lit(stride).alias("stride"), b.alias("number"), F.slice("words", b * stride + 1, F.lit(2 * stride)).alias("words")))

    near = [blocks_near(s, sorted({r[0] for r in rows if r[1] == s})) for s in sorted({r[1] for r in rows})]
    blocks = split.select(
        "row", "doc_id", F.size("words").alias("n_words"), F.explode_outer(F.concat(*near)).alias("block")
    ).withColumn("stride", F.col("block.stride"))
    # The block's template words in global order, as the template's.
    known = blocks.withColumn("known", F.array_intersect(by_rank, F.col("block.words")))
    pairs = known.withColumn("prefix", F.explode_outer(F.filter("known", lambda w: w.isin(rare)))).join(
        F.broadcast(prefixes), ["prefix", "stride"], "left"
    )
    at = F.array_position("known", F.col("prefix"))
    left = F.least(F.size("known") - at + 1, F.size("ordered") - F.col("prefix_at"))
    shared = F.size(F.array_intersect("ordered", "known"))
    # The first shared word alone decides, so a pair counts once.
    first = F.get(F.array_intersect("ordered", "known"), F.lit(0)) == F.col("prefix")
    hit = (F.size("known") >= F.col("need")) & (left >= F.col("need")) & first & (shared >= F.col("need"))
    begins = F.filter(
        F.sequence(F.lit(0), F.col("stride") - 1),
        lambda i: F.slice(F.col("block.words"), i + 1, F.size("in_order")) == F.col("in_order"),
    )
    starts = F.when(hit & F.col("phrase"), F.transform(begins, lambda i: i + F.col("block.number") * F.col("stride")))
    named = F.concat(F.lit(" "), F.array_join("block.words", " "), F.lit(" ")).contains(F.col("name"))
    matched = hit & F.when(F.col("phrase"), F.size(starts) > 0).otherwise((F.col("name") == "") | named)
    return pairs.select(
        "row", "doc_id", "n_words", "stride", F.col("block.number").alias("block_number"),
        F.when(matched, F.col("label")).alias("label"),
        F.when(matched, F.col("phrase")).alias("phrase"),
        F.when(matched, shared / F.size("ordered")).alias("containment"),
        F.when(matched, starts).alias("starts"),
    )


def scan(docs: DataFrame, phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES,
         threshold: float = 0.8, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_words, n_base`` (places of phrases), ``first_word``
    and ``last_word`` (their smallest and largest start), ``base_labels`` (of phrases), ``labels``
    (of all templates; both distinct, sorted, comma-joined, empty if none) and ``score`` (the
    highest containment found, else 0). Null texts count as empty."""
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = matching_blocks(texts, (*phrases, *notices), threshold)
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return (
        found.groupBy("row", "doc_id", "n_words")
        .agg(
            F.coalesce(F.sum(F.size(F.coalesce("starts", F.array().cast("array<int>")))), F.lit(0)).cast("long").alias("n_base"),
            F.min(F.array_min("starts")).cast("long").alias("first_word"),
            F.max(F.array_max("starts")).cast("long").alias("last_word"),
            joined(F.collect_set(F.when(F.col("phrase"), F.col("label")))).alias("base_labels"),
            joined(F.collect_set("label")).alias("labels"),
            F.coalesce(F.max("containment"), F.lit(0.0)).alias("score"),
        )
        .select("doc_id", F.col("n_words").cast("long").alias("n_words"), "n_base", "first_word", "last_word",
                "base_labels", "labels", "score")
    )
