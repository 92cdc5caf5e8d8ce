"""Phrases whose words stand together more often than their parts would by chance.

Texts are cut into pieces at punctuation and line ends, and pieces into words; A-Z count as a-z. A
phrase's count is taken from a suffix tree over words, cut off at ``depth`` words, which is never
built as a whole:

1. Two passes count words and pairs, then longer phrases made of frequent pairs, in tables of hashed
   buckets. A bucket below ``min_count`` holds nothing frequent, so suffixes end where it would be
   entered. The tables have a fixed size.
2. They also tell how many suffixes start with each word. Words are grouped until a group reaches
   ``GROUP_SUFFIXES``; suffixes of more common words are grouped by their first two words, and
   those of more common pairs are spread.
3. A last pass sends every suffix to its group, equal ones of a block as one row with a count. Each
   group's subtrees are read off its sorted suffixes, a node at a time, so they never lie in memory.

What a group knows only in part (the root, and the first nodes of split words) is added up at the end.
All counts are exact: the tables only spare work, however crowded they get.

Null texts count as empty, a null language as ``und``. An empty table gives no phrases."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.workers import tidy
from tessera.sources.store import saved

#: Buckets of the hashed table, as a power of two; those that are packed into groups together; and those sent as one row.
TABLE_BITS, SLOT_BITS, SLICE_BITS = 24, 8, 14
#: Suffixes in a group of subtrees, and bytes of text that are taken apart at once.
GROUP_SUFFIXES, BLOCK_BYTES = 1 << 20, 1 << 22

_PIECE_END = re.compile(rb"[.,;:!?\x0A-\x0D]+")
_GAP = re.compile(rb"[.,;:!?\x09-\x0D\x20]")
_END = b"."
_MIX, _NEXT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _tokens(text: bytes) -> list[bytes]:
    """Words, and a full stop for each end of a piece."""
    return _PIECE_END.sub(b" . ", text.lower()).split()


class Block(NamedTuple):
    """Texts of one language as a row of words."""

    words: pa.Array
    ids: np.ndarray
    is_word: np.ndarray
    #: Words that suffixes may start from; the others only continue them.
    counted: np.ndarray
    hashes: np.ndarray


def blocks(texts: Iterable[bytes], lang: str, depth: int, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """``texts`` in blocks of about ``size`` bytes. A longer text is cut between two words, and each
    block but its last reads on for ``depth - 1`` words."""
    ahead = re.compile(rb"(?:[\x20\x09]*+[^\x20\x09.,;:!?\x0A-\x0D]++){0,%d}" % (depth - 1))
    tokens: list[bytes] = []
    runs: list[int] = []
    held = 0

    def block() -> Block:
        coded = pa.array(tokens, pa.binary()).dictionary_encode()
        ids, seed = coded.indices.to_numpy(), zlib.crc32(lang.encode())
        hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
        counted = np.repeat(np.arange(len(runs)) % 2 == 0, runs)
        is_word = ids != pc.index(coded.dictionary, _END).as_py()
        return Block(coded.dictionary, ids.astype(np.int64), is_word, counted & is_word, hashes[ids])

    for text in texts:
        start = 0
        while start < len(text):
            gap = _GAP.search(text, start + size)
            end = gap.start() if gap else len(text)
            own, more = _tokens(text[start:end]), [*_tokens(ahead.match(text, end)[0]), _END]
            tokens += own
            tokens += more
            runs += (len(own), len(more))
            held, start = held + end - start, end
            if held >= size:
                yield block()
                tokens, runs, held = [], [], 0
    if tokens:
        yield block()


def _phrases(block: Block, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of 1 to ``depth`` words: a hash of the one at each place, and where there is one."""
    hashes, whole = block.hashes, block.is_word
    yield hashes, whole
    for d in range(1, depth):
        hashes = hashes * _NEXT + np.append(block.hashes[d:], np.zeros(min(d, len(hashes)), np.uint64))
        hashes = hashes ^ hashes >> np.uint64(31)
        whole = whole & _ahead(block.is_word, d)
        yield hashes, whole


def _ahead(flags: np.ndarray, d: int) -> np.ndarray:
    """The flag ``d`` places on, false beyond the end."""
    return np.append(flags[d:], np.zeros(min(d, len(flags)), bool))


def _place(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes * _MIX >> np.uint64(64 - bits)).astype(np.int64)


def _named(bits: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """The bit of each bucket, eight of them to a byte."""
    return (bits[buckets >> 3] << (buckets & 7).astype(np.uint8) & 128).astype(bool)


def _short_buckets(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the word and of the pair at each place, in the table's two halves, and where there is a pair."""
    (word, _), (pair, has_next) = _phrases(block, 2)
    return _place(word, TABLE_BITS - 1), _place(pair, TABLE_BITS - 1) + (1 << TABLE_BITS - 1), has_next


def _by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    for batch in batches:
        rows = pd.DataFrame({"lang": batch["lang"].to_pylist(), "text": batch["text"].cast(pa.binary()).to_pylist()})
        for lang, group in rows.groupby("lang", sort=False):
            yield lang, group["text"].to_list()


class Frequent(NamedTuple):
    """What the counting passes leave: the buckets of short and of longer phrases that reach
    ``min_count``, and for each slot of short ones its first group and how many groups it needs."""

    short: np.ndarray
    longer: np.ndarray
    first_group: np.ndarray
    parts: np.ndarray

    def lengths(self, block: Block, depth: int) -> np.ndarray:
        """How many words of the suffix at each place may be a frequent phrase; 0 for rare words."""
        word, pair, has_next = _short_buckets(block)
        goes_on = has_next & _named(self.short, pair)
        alive = block.counted & _named(self.short, word)
        length = alive.astype(np.int8)
        for d, (hashes, _) in enumerate(_phrases(block, depth)):
            if d:
                alive = alive & _ahead(goes_on, d - 1)
                if d > 1:
                    alive = alive & _named(self.longer, _place(hashes, TABLE_BITS))
                length += alive
        return length


def _bucket_totals(docs: DataFrame, depth: int, buckets: Callable[[Block], Iterable[np.ndarray]], min_count: int) -> tuple[np.ndarray, np.ndarray]:
    """How often ``buckets`` names each bucket over all blocks of ``docs (lang, text)``: whether it
    reaches ``min_count``, and the totals of slots. The driver gets one bit a bucket and one number a
    slot, some three megabytes whatever the corpus holds."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << TABLE_BITS, np.uint32)
        for lang, texts in _by_language(batches):
            for block in blocks(texts, lang, depth):
                for named in buckets(block):
                    found, counts = np.unique(named, return_counts=True)
                    table[found] += counts.astype(np.uint32)
        for at, part in enumerate(table.reshape(-1, 1 << SLICE_BITS)):
            if part.any():
                yield pa.RecordBatch.from_pydict({"slice": [at], "counts": [pa.compress(part.tobytes(), "zstd", asbytes=True)]})

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch["slice"].to_pylist(), batch["counts"].to_pylist()):
                totals[at] = totals.get(at, 0) + np.frombuffer(pa.decompress(counts, 4 << SLICE_BITS, "zstd"), np.uint32).astype(np.int64)
        for at, counts in totals.items():
            bits, sizes = np.packbits(counts >= min_count), counts.reshape(-1, 1 << SLOT_BITS).sum(axis=1)
            yield pa.RecordBatch.from_pydict({"slice": [at], "bits": [bits.tobytes()], "sizes": [sizes.tobytes()]})

    counted = docs.mapInArrow(lambda batches: tidy(count(batches)), "slice bigint, counts binary").repartition("slice")
    found = np.zeros((1 << TABLE_BITS - SLICE_BITS, 1 << SLICE_BITS - 3), np.uint8)
    sizes = np.zeros((len(found), 1 << SLICE_BITS - SLOT_BITS), np.int64)
    for row in counted.mapInArrow(add, "slice bigint, bits binary, sizes binary").collect():
        found[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
        sizes[row["slice"]] = np.frombuffer(row["sizes"], np.int64)
    return found.ravel(), sizes.ravel()


def frequent_buckets(docs: DataFrame, min_count: int, depth: int, group_suffixes: int = GROUP_SUFFIXES) -> Frequent:
    def short(block: Block) -> Iterator[np.ndarray]:
        word, pair, has_next = _short_buckets(block)
        yield word[block.counted]
        yield pair[block.counted & has_next]

    found, sizes = _bucket_totals(docs, depth, short, min_count)
    every = Frequent(found, np.full(1 << TABLE_BITS - 3, 255, np.uint8), (sizes.cumsum() - sizes) // group_suffixes, 1 + sizes // group_suffixes)

    def longer(block: Block) -> Iterator[np.ndarray]:
        # Only phrases whose pairs are all frequent can be frequent themselves.
        length = every.lengths(block, depth)
        for d, (hashes, _) in enumerate(_phrases(block, depth)):
            if d > 1:
                yield _place(hashes[length > d], TABLE_BITS)

    return every._replace(longer=_bucket_totals(docs, depth, longer, min_count)[0]) if depth > 2 else every


def _suffixes(block: Block, frequent: Frequent, depth: int) -> dict[str, object]:
    """The block's suffixes as far as they may be frequent, equal ones once with their count. Each word
    is followed by a blank, so that all suffixes under a node stand together when sorted. Rare words
    count for the empty one. Nodes of ``cut`` words and more lie in the suffix's group as a whole."""
    length = frequent.lengths(block, depth)
    starts = np.flatnonzero(length)
    columns, key = [], np.zeros(len(starts), np.int64)
    for d in range(depth):
        columns.append(np.where(length[starts] > d, block.ids[np.minimum(starts + d, len(block.ids) - 1)], -1))
        key = pd.factorize(key * (len(block.words) + 1) + columns[-1] + 1)[0]
    counts = np.bincount(key)
    one = np.empty(len(counts), np.int64)
    one[key] = np.arange(len(key))
    starts, columns = starts[one], [c[one] for c in columns]
    texts = [block.words.take(pa.array(c, mask=c < 0)) for c in columns]
    joined = pc.binary_join_element_wise(*texts, pa.scalar(b""), pa.scalar(b" "), null_handling="skip")

    word, pair, _ = _short_buckets(block)
    word, pair = word[starts] >> SLOT_BITS, pair[starts] >> SLOT_BITS
    by_pair = frequent.parts[word] > 1
    by_all = by_pair & (length[starts] > 1) & (frequent.parts[pair] > 1)
    whole = np.zeros(len(starts), np.uint64)
    for d, c in enumerate(columns):
        whole = whole * _NEXT + np.where(c >= 0, block.hashes[np.minimum(starts + d, len(block.ids) - 1)], np.uint64(1))
    spread = _place(whole, 32) % np.where(by_all, frequent.parts[pair], 1)
    part = frequent.first_group[np.where(by_pair & (length[starts] > 1), pair, word)] + spread
    cut = np.where(by_all, depth + 1, np.where(by_pair, 2, 1))
    return {
        "part": np.append(part, 0), "cut": np.append(cut, 1), "n": np.append(counts, int((block.counted & (length == 0)).sum())),
        "suffix": pa.concat_arrays([joined.cast(pa.string()), pa.array([""])]),
    }


def node_totals(rows: Iterable[tuple[str, str, int, int]], min_count: int) -> Iterator[tuple[str, str, int]]:
    """``lang, phrase, n`` of the nodes above suffixes ``(lang, suffix, n, cut)``, which come in order.
    Only the open path is held. Nodes of ``cut`` words or more are whole here, and left out below
    ``min_count``."""
    path: list[str] = []
    totals, open_lang, open_cut = [0], None, 0

    def closed(down_to: int) -> Iterator[tuple[str, str, int]]:
        while len(path) > down_to:
            total = totals.pop()
            totals[-1] += total
            if total >= min_count or len(path) < open_cut:
                yield open_lang, " ".join(path), total
            path.pop()

    for lang, suffix, n, cut in rows:
        if (lang, cut) != (open_lang, open_cut):
            yield from closed(0)
            if open_lang is not None:
                yield open_lang, "", totals[0]
            totals, open_lang, open_cut = [0], lang, cut
        words = suffix.split(" ")[:-1]
        same = 0
        for a, b in zip(path, words):
            if a != b:
                break
            same += 1
        if same < len(path):
            yield from closed(same)
        for w in words[same:]:
            path.append(w)
            totals.append(0)
        totals[-1] += n
    yield from closed(0)
    if open_lang is not None:
        yield open_lang, "", totals[0]


def phrase_counts(docs: DataFrame, min_count: int = 100, depth: int = 5, *, text: str = "text", lang: str = "lang",
                  group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """``lang, phrase, n``: every phrase of up to ``depth`` words that occurs ``min_count`` times in a
    language, its words joined by blanks. The empty phrase counts all words of the language."""
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    frequent = frequent_buckets(rows, min_count, depth, group_suffixes)

    def suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            for block in blocks(texts, lang, depth):
                found = _suffixes(block, frequent, depth)
                yield pa.RecordBatch.from_pydict({"lang": pa.repeat(lang, len(found["n"])), **found})

    def totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaves = (row for b in batches for row in zip(*(b[c].to_pylist() for c in ("lang", "suffix", "n", "cut")), strict=True))
        out: list[tuple[str, str, int]] = []
        for node in node_totals(leaves, min_count):
            out.append(node)
            if len(out) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["lang", "phrase", "n"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["lang", "phrase", "n"])

    sent = rows.mapInArrow(lambda batches: tidy(suffixes(batches)), "lang string, part bigint, cut bigint, n bigint, suffix string")
    in_order = sent.repartition("part").sortWithinPartitions("cut", "lang", "suffix")
    nodes = in_order.mapInArrow(lambda batches: tidy(totals(batches)), "lang string, phrase string, n bigint")
    return nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("phrase") == ""))


def _joined(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def scored(counts: DataFrame, covered_percent: int = 100) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of the phrases of two words or more in ``counts``.

    A phrase is cut in two at each place: ``a``, ``l`` and ``r`` count the phrase and its parts, ``n``
    all words, and ``floor(1000 * a * n / (l * r))`` is the cut's score. The lowest counts, the first
    among equals. Phrases inside a longer one that occurs at least ``covered_percent`` as often are
    left out. Products are decimals of 38 digits, so counts up to about 10^17 give exact scores."""
    sized = counts.where("phrase != ''").withColumn("words", F.split("phrase", " "))
    phrases = sized.where(F.size("words") > 1)
    size = F.size("words")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", F.col("n").alias("a"), "k",
        _joined(F.col("words"), 1, F.col("k")).alias("first"), _joined(F.col("words"), F.col("k") + 1, size).alias("rest"),
    )
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    every = counts.where("phrase = ''").select("lang", "n")
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    up, down = (F.lit(1000).cast("decimal(4,0)") * wide("a")) * wide("n"), wide("l") * wide("r")
    whole = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(every, "lang")
    whole = whole.select("lang", "phrase", "a", "n", "k", "l", "r", up.alias("up"), down.alias("down"))
    lowest = whole.groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.first("n").alias("n"), F.min(F.struct(F.expr("up div down").alias("score"), "k", "l", "r")).alias("cut")
    )
    longer = phrases.where(size > 2).select(
        "lang", F.explode(F.array(_joined(F.col("words"), 1, size - 1), _joined(F.col("words"), 2, size))).alias("phrase"), F.col("n").alias("longer")
    ).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered_percent)
    )
    return kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, min_count: int = 100, depth: int = 5, top: int | None = 2000, *, text: str = "text",
                 lang: str = "lang", covered_percent: int = 100) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases by score, then count,
    then code point; all if ``top`` is None. See :func:`scored`. Counts are saved once in the shared
    checkpoint folder."""
    found = scored(saved(phrase_counts(docs, min_count, depth, text=text, lang=lang)), covered_percent)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best))
    ranked = ranked if top is None else ranked.where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
