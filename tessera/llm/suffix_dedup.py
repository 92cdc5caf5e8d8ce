"""Removing text that stood earlier in the corpus, byte by byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier: in a document with a
smaller id, or further up in the same one. Texts are read as UTF-8 bytes, whole; strings never reach
from one document into the next, and all are judged on the texts as they came.

1. Each string of ``LENGTH`` bytes has an anchor: of the short strings in it, the one with the
   smallest hash. Neighbouring strings mostly share theirs; together they form a region. Equal
   strings have equal anchors, so only regions whose anchor occurs again matter.
2. A region that occurs again as a whole goes at once, except for its first place.
3. Different regions with the same anchor meet in one task. Those that may share a string are
   compared by merging the Burrows-Wheeler transforms of shards (:mod:`tessera.llm.bwt`), whose
   repeated intervals give the first place of every string, and all later ones.
4. If an anchor has more than ``COMMON`` different regions, these don't meet. Their strings are told
   apart by hash instead, and each one's first place is the least of those found in parallel.
5. The places are gathered by document and cut out of its text.

``doc_id`` names a text: rows that repeat both count as one document, and each keeps the same.
Null texts count as empty; rows without an id are left as they are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.bwt import repeated_intervals
from tessera.llm.workers import tidy
from tessera.sources.store import saved

LENGTH = 100
#: Length of the strings that can be anchors.
ANCHOR = 40
#: Bytes that are hashed at a time, and bytes of regions that are compared at a time.
BLOCK, BUNDLE = 1 << 18, 1 << 19
#: Most different regions of one anchor that are compared in one task, at up to 2 KB of memory each.
#: Beyond, each string is shuffled by itself, which takes far more space than its region.
COMMON = 1 << 14
#: An anchor's places are dealt to several tasks if they are more than ``COMMON`` and than one in
#: ``SHARES`` of all, so fewer than ``SHARES`` anchors are.
SHARES = 10_000

REGIONS = "anchor bigint, content bigint, doc_id bigint, start bigint, length int"


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0x9E3779B97F4A7C15
_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of any strings in a block of at most ``BLOCK`` bytes, from one pass over it."""

    def __init__(self, block: np.ndarray):
        self.sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE[block] * _UP[: len(block)], out=self.sums[1:])

    def every(self, size: int) -> np.ndarray:
        """Of the strings of ``size`` bytes, by start."""
        n = max(0, len(self.sums) - size)
        return _mixed((self.sums[size : size + n] - self.sums[:n]) * _DOWN[:n])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * _DOWN[start] + (end - start).astype(np.uint64))


def _inside(n: int, ends: np.ndarray, length: int) -> np.ndarray:
    """Which of ``n`` starts leave room for ``length`` bytes before the next of ``ends``."""
    starts = np.arange(n)
    return starts + length <= ends[np.searchsorted(ends, starts, side="right")]


def regions_of(block: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``anchor, content`` (hashes), ``start, end`` of the regions in a block of texts that end at
    ``ends``. Of anchors with equal hashes the leftmost counts."""
    hashes, width = Hashes(block), LENGTH - ANCHOR + 1
    anchors = hashes.every(ANCHOR)
    place = np.uint64(BLOCK - 1)
    least = (anchors & ~place) | np.arange(len(anchors), dtype=np.uint64)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    at = np.where(_inside(len(least), ends, LENGTH), (least & place).astype(np.int64), -1)
    start = np.flatnonzero(np.diff(at, prepend=-2))
    end = np.append(start[1:], len(at)) - 1 + LENGTH
    start, end = start[at[start] >= 0], end[at[start] >= 0]
    return anchors[at[start]], hashes.of(start, end), start, end


def _blocks(ids: list[int], texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts side by side in blocks: bytes, and per piece its id, its place in the text, its end.
    Longer texts are cut so that each string of ``LENGTH`` bytes lies in one piece."""
    pieces, size = [], 0
    for key, text in zip(ids, texts, strict=True):
        for at in range(0, max(1, len(text) - LENGTH + 1), BLOCK - LENGTH + 1):
            piece = text[at : at + BLOCK]
            if len(piece) < LENGTH:
                continue
            if size + len(piece) > BLOCK:
                yield _joined(pieces)
                pieces, size = [], 0
            pieces.append((key, at, piece))
            size += len(piece)
    if pieces:
        yield _joined(pieces)


def _joined(pieces: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    keys, places, texts = zip(*pieces, strict=True)
    return np.frombuffer(b"".join(texts), np.uint8), np.array(keys), np.array(places), np.cumsum([len(t) for t in texts])


def regions(texts: DataFrame, anchors_only: bool = False) -> DataFrame:
    """The regions of ``texts (doc_id, bytes)``: hashes of anchor and content, and their places."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, keys, places, ends in _blocks(batch["doc_id"].to_pylist(), batch["bytes"].to_pylist()):
                anchor, content, start, end = regions_of(block, ends)
                out = {"anchor": anchor.view(np.int64)}
                if not anchors_only:
                    piece = np.searchsorted(ends, start, side="right")
                    begins = np.append(0, ends[:-1])
                    out |= {"content": content.view(np.int64), "doc_id": keys[piece],
                            "start": places[piece] + start - begins[piece], "length": (end - start).astype(np.int32)}
                yield pa.RecordBatch.from_pydict(out)

    return texts.mapInArrow(lambda batches: tidy(found(batches)), "anchor bigint" if anchors_only else REGIONS)


def _strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and offset of every string of ``LENGTH`` bytes in the contents of regions."""
    hashes, owners, offsets = [], [], []
    many = BLOCK // (2 * LENGTH)  # regions are shorter than two strings
    for at in range(0, len(texts), many):
        part = texts[at : at + many]
        ends = np.cumsum([len(t) for t in part])
        found = Hashes(np.frombuffer(b"".join(part), np.uint8)).every(LENGTH)
        starts = np.flatnonzero(_inside(len(found), ends, LENGTH))
        owner = np.searchsorted(ends, starts, side="right")
        hashes.append(found[starts])
        owners.append(at + owner)
        offsets.append(starts - np.append(0, ends)[owner])
    return np.concatenate(hashes), np.concatenate(owners), np.concatenate(offsets)


def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From regions ``anchor, doc_id, start, bytes`` in the order of their anchors: the places
    ``doc_id, start, end`` of strings that occur earlier in another region of the same anchor."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        table = pa.Table.from_batches(waiting)
        if table.nbytes >= 2 * BUNDLE:
            # The last anchor may go on in the next batch.
            anchors = table["anchor"].to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1]))
            if whole:
                yield from _later_places(table.slice(0, whole))
                waiting = table.slice(whole).combine_chunks().to_batches()
    if waiting:
        yield from _later_places(pa.Table.from_batches(waiting))


def _later_places(table: pa.Table) -> Iterator[pa.RecordBatch]:
    anchors, sizes = table["anchor"].to_numpy(), np.cumsum([len(b) for b in table["bytes"].to_pylist()])
    at = 0
    while at < len(anchors):
        # Whole anchors, up to a bundle's size if one alone is not larger.
        until = int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + BUNDLE, side="right"))
        if until < len(anchors):
            cut = int(np.searchsorted(anchors, anchors[until]))
            until = cut if cut > at else int(np.searchsorted(anchors, anchors[until], side="right"))
        yield _compared(table.slice(at, until - at))
        at = until


def _compared(table: pa.Table) -> pa.RecordBatch:
    texts = table["bytes"].to_pylist()
    keys, starts = table["doc_id"].to_numpy(), table["start"].to_numpy()
    # Only regions that hold a string whose hash occurs again can matter.
    hashes, owners, _ = _strings(texts)
    order = np.argsort(hashes)
    again = np.zeros(len(order), bool)
    same = hashes[order][1:] == hashes[order][:-1]
    again[1:] |= same
    again[:-1] |= same
    kept = np.unique(owners[order[again]])
    empty = np.empty(0, np.int64)
    if not len(kept):
        return pa.RecordBatch.from_pydict({"doc_id": empty, "start": empty, "end": empty})

    group, text, offset = repeated_intervals([texts[i] for i in kept], LENGTH)
    doc, place = keys[kept[text]], starts[kept[text]] + offset
    order = np.lexsort((place, doc, group))
    group, doc, place = group[order], doc[order], place[order]
    first = np.flatnonzero(np.diff(group, prepend=-1))
    size = np.diff(np.append(first, len(group)))
    later = (doc != np.repeat(doc[first], size)) | (place != np.repeat(place[first], size))
    doc, place = doc[later], place[later]
    order = np.lexsort((place, doc))
    doc, place = doc[order], place[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (place[1:] > place[:-1] + 1)
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(doc))[: len(begin)] - 1
    return pa.RecordBatch.from_pydict({"doc_id": doc[begin], "start": place[begin], "end": place[end] + LENGTH})


def _hashed_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            string, owner, offset = _strings(batch["bytes"].to_pylist())
            anchor, doc, start = (batch[c].to_numpy()[owner] for c in ("anchor", "doc_id", "start"))
            yield pa.RecordBatch.from_pydict({"anchor": anchor, "string": string.view(np.int64), "doc_id": doc, "start": start + offset})


def _later_by_hash(contents: DataFrame) -> DataFrame:
    """As ``compared``, for regions in any order and any number of them to an anchor."""
    strings = saved(contents).mapInArrow(_hashed_strings, "anchor bigint, string bigint, doc_id bigint, start bigint")
    places = strings.groupBy("anchor", "string").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("first"))
    # Saved, so that Spark can split the join where one string has very many places.
    first = saved(places.where("n > 1").select("anchor", "string", "first"))
    later = strings.join(first, ["anchor", "string"]).where(F.struct("doc_id", "start") != F.col("first"))
    return later.select("doc_id", "start", (F.col("start") + LENGTH).alias("end"))


def _contents(docs: DataFrame, asked: DataFrame) -> DataFrame:
    cut = F.substring("bytes", (F.col("start") + 1).cast("int"), F.col("length"))
    return docs.join(asked, F.col("doc_id").eqNullSafe(F.col("of"))).select("anchor", "doc_id", "start", cut.alias("bytes"))


def _anchors_again(texts: DataFrame) -> DataFrame:
    """``anchor, parts`` of anchors that occur more than once: among how many tasks to deal its places."""
    counts = saved(regions(texts, anchors_only=True).groupBy("anchor").count().where("count > 1"))
    share = max(COMMON, (counts.agg(F.sum("count")).first()[0] or 0) // SHARES)
    return counts.select("anchor", F.ceil(F.col("count") / share).alias("parts"))


def _ranked_regions(texts: DataFrame) -> DataFrame:
    """``anchor, doc_id, start, length`` of all regions whose anchor occurs again. ``first``: no equal
    region stands earlier; ``differ``: not all of the anchor's regions are equal; ``common``: more than
    ``COMMON`` are not."""
    again = _anchors_again(texts)
    part = F.pmod(F.xxhash64("doc_id", "start"), F.coalesce("parts", F.lit(1)))
    placed = regions(texts).join(F.broadcast(again.where("parts > 1")), "anchor", "left").withColumn("part", part).drop("parts")
    dealt = again.select("anchor", (F.col("parts") > 1).alias("dealt"), F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"))
    alike = Window.partitionBy("anchor", "part", "content", "length").orderBy("doc_id", "start")
    together = Window.partitionBy("anchor", "part")
    ranked = saved(
        placed.join(dealt.hint("shuffle_hash"), ["anchor", "part"])
        .withColumn("first", F.rank().over(alike) == 1)
        .withColumn("differ", F.min("content").over(together) != F.max("content").over(together))
        .withColumn("common", F.count_if("first").over(together) > COMMON)
        .select("anchor", "doc_id", "start", "length", "first", "differ", "common", F.when(F.col("dealt"), F.col("content")).alias("content"))
    )
    # Of an anchor dealt to several tasks, each has found its own first places; the least of them counts.
    settled = ranked.where("content is null or not first").drop("content")
    alike = Window.partitionBy("anchor", "content", "length").orderBy("doc_id", "start")
    leading = saved(ranked.where("content is not null and first").drop("differ", "common").withColumn("first", F.rank().over(alike) == 1))
    sizes = leading.where("first").groupBy("anchor").agg((F.min("content") != F.max("content")).alias("differ"), (F.count("*") > COMMON).alias("common"))
    return settled.unionByName(leading.join(F.broadcast(sizes), "anchor").drop("content"))


def repeated_places(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end`` (bytes) of what is to go from ``docs (doc_id, bytes)``; places may
    overlap or repeat."""
    ranked = _ranked_regions(docs.where("doc_id is not null"))
    whole = ranked.where("not first").select("doc_id", "start", (F.col("start") + F.col("length")).alias("end"))
    asked = ranked.where("first and differ").select(F.col("doc_id").alias("of"), "anchor", "start", "length", "common")
    contents = _contents(docs, asked.where("not common"))
    partly = contents.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(lambda batches: tidy(compared(batches)), "doc_id bigint, start bigint, end bigint")
    found = whole.unionByName(partly)
    # Saved, as Spark then knows how few these mostly are, and needn't shuffle the texts for them.
    common = saved(asked.where("common"))
    return found if common.isEmpty() else found.unionByName(_later_by_hash(_contents(docs, common)))


def _cut_out(values: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    """Each value without the places from ``starts`` to ``ends`` (null for none)."""
    rows = []
    for value, begin, end in zip(values, starts, ends, strict=True):
        parts, reached, spans, left = [], 0, 0, -1
        for a, b in sorted(zip(begin, end, strict=True)) if begin is not None else ():
            if a > left:
                spans += 1
                parts.append(value[reached:a])
            left = reached = max(left, b)
        kept = b"".join([*parts, value[reached:]])
        rows.append((len(value) - len(kept), spans, kept))
    return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])


def _whole_characters(values: pd.Series) -> pd.Series:
    """UTF-8 bytes as text, without characters that are not complete."""
    return pd.Series([v.decode("utf-8", "ignore") for v in values], dtype=object)


def _cut(value: Column) -> Column:
    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def of(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        return tidy(_cut_out(*batch) for batch in batches)

    return of(value, "starts", "ends")


def _by_document(texts: DataFrame) -> DataFrame:
    return repeated_places(texts).groupBy(F.col("doc_id").alias("of")).agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
    )


def _texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    # No alias for the id: it would keep two shuffles of the same texts apart.
    return docs.select(doc_id, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("bytes")).withColumnRenamed(doc_id, "doc_id")


def without_repeats(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans`` (unbroken stretches removed) and ``kept`` (the other
    bytes, joined), one row per row of ``docs``."""
    texts = _texts(docs, doc_id, text)
    # Joined as in the step that fetches regions, so that one shuffle of the texts serves both.
    joined = texts.join(_by_document(texts), F.col("doc_id").eqNullSafe(F.col("of")), "left")
    out = joined.select("doc_id", F.octet_length("bytes").cast("long").alias("n_bytes"), _cut(F.col("bytes")).alias("cut"))
    return out.select("doc_id", "n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept")


def cut(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with what is left of each text in its place. Characters of which a part went go."""
    places = _by_document(_texts(docs, doc_id, text))
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(places, F.col("row")[doc_id] == F.col("of"), "left")
    value = F.coalesce(F.col("row")[text], F.lit("")).cast("binary")
    left = F.pandas_udf(_whole_characters, "string")(_cut(value)["kept"])
    return joined.select(*(left.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))
