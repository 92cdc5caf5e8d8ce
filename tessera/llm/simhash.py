"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A text's words are what stands between blanks, with A-Z in lower case; its shingles are all runs
of ``size`` words (a shorter text is one shingle). A fingerprint bit is 1 if it is set in more than
half of the shingles' 64-bit hashes.

Close fingerprints are found in a space of bit counts: the 64 bits fall into 32 segments of two,
and a fingerprint's point has the number of ones in each. The Manhattan distance of two points
never exceeds the number of differing bits. So of fingerprints with at most ``d`` differing bits,
the points' low or high halves lie within ``d // 2``, and some cell of that half's grid lies within
half of that from both. Fingerprints that share a cell are compared bit by bit.

A group of near copies may hold any share of all documents, and then nearly all of its pairs are
close. So the pairs of a cell never leave the task that finds them, only enough links to hold the same
groups together. A cell with more than ``CROWDED`` fingerprints isn't compared pair by pair at all:
each of them gets a row for every value within half of ``d`` bits, and those that share a value are
linked in a chain. That finds the same groups, in a fixed number of rows to a fingerprint.

Equal fingerprints are one node throughout, however many documents share them. Null and empty
texts, and those of blanks alone, have fingerprint zero and are linked like any other."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.workers import tidy

Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

HASH_SEED = 42
#: Most fingerprints of a cell that are compared pair by pair.
CROWDED = 2048


def simhash(text: str, size: int) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends[:-1])]
    last = ends[size - 1 :] or ends[-1:]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, last)), np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, size: int = 4) -> Column:
    """The 64-bit fingerprint of each text, as a (signed) long."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return tidy(pd.Series([simhash(t, size) for t in texts], dtype="int64") for texts in batches)

    return of(F.coalesce(text, F.lit("")))


def as_hex(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def _cells(half: Column, radius: int) -> Column:
    """The grid cells within ``radius`` of a half's point, two bits a segment."""
    point = half - F.shiftright(half, 1).bitwiseAND(F.lit(0x55555555))
    cells = F.array(point)

    def around(cell: Column) -> Column:
        def steps(unit: Column) -> Column:
            count = F.floor(cell / unit) % 4
            return F.array(F.when(count < 2, cell + unit), F.when(count > 0, cell - unit))

        units = F.array(*(F.lit(1 << 2 * i) for i in range(16)))
        return F.concat(F.array(cell), F.flatten(F.transform(units, steps)))

    for _ in range(radius):
        cells = F.array_distinct(F.array_compact(F.flatten(F.transform(cells, around))))
    return cells


def _placed(prints: DataFrame, max_bits: int) -> DataFrame:
    """``cell, fingerprint``: every cell of each of ``prints``."""
    radius = (max_bits // 2 + 1) // 2
    low = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fingerprint", 32)
    cells = F.concat(
        F.transform(_cells(low, radius), lambda c: c),
        F.transform(_cells(high, radius), lambda c: c + F.lit(1 << 32)),
    )
    return prints.select(F.explode(cells).alias("cell"), "fingerprint")


def close_pairs(cells: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places ``i, j`` with equal cells, which stand together, and close fingerprints."""
    at, step, found = np.arange(len(cells)), 1, [np.empty((2, 0), np.int64)]
    while len(at := at[at + step < len(cells)]) and len(at := at[cells[at] == cells[at + step]]):
        near = at[np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= max_bits]
        found.append(np.stack([near, near + step]))
        step += 1
    i, j = np.concatenate(found, axis=1)
    return i, j


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each value but the smallest of its group to that one, for the groups that the links
    ``a, b`` make."""
    values, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = places.reshape(2, -1)
    root = np.arange(len(values))
    while (apart := root[i] != root[j]).any():
        x, y = root[i[apart]], root[j[apart]]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    linked = root != np.arange(len(values))
    return values[root[linked]], values[linked]


def _links_within_cells(max_bits: int, crowded: int) -> Batches:
    """From ``cell, fingerprint`` in order: ``a, b``, with null for ``b`` where ``a`` is in a crowded cell."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(cells: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            i, j = close_pairs(cells, prints, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in spanning_links(prints[i], prints[j])], ["a", "b"])

        cells = prints = np.empty(0, np.int64)
        full = -1  # the cell that is known to be crowded; others start from 0
        for batch in batches:
            cells = np.append(cells, batch["cell"].to_numpy())
            prints = np.append(prints, batch["fingerprint"].to_numpy())
            if not len(cells):
                continue
            sizes = np.unique(cells, return_counts=True)[1]
            many = (np.repeat(sizes, sizes) > crowded) | (cells == full)
            full = cells[-1] if many[-1] else -1
            if many.any():
                yield pa.RecordBatch.from_arrays([pa.array(prints[many]), pa.nulls(int(many.sum()), pa.int64())], ["a", "b"])
            # The last cell may go on in the next batch.
            last = (cells == cells[-1]) & ~many
            yield links(cells[~many & ~last], prints[~many & ~last])
            cells, prints = cells[last], prints[last]
        yield links(cells, prints)

    return found


def _values_around(radius: int) -> Batches:
    """``value, fingerprint`` for every value within ``radius`` bits of a fingerprint."""
    masks = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    flips = np.array(masks, np.uint64).view(np.int64)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                prints = batch["fingerprint"][at : at + 64].to_numpy()
                yield pa.RecordBatch.from_pydict({"value": (prints[:, None] ^ flips).ravel(), "fingerprint": np.repeat(prints, len(flips))})

    return found


def linked_fingerprints(prints: DataFrame, max_bits: int, crowded: int = CROWDED) -> DataFrame:
    """Links ``a, b`` between the distinct values of ``prints (fingerprint)`` that make the same groups
    as linking all that differ in at most ``max_bits`` bits, an even number. There are at most a fixed
    number of links to a fingerprint, however many are close to it."""
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    in_cells = _placed(prints, max_bits).repartition("cell").sortWithinPartitions("cell", "fingerprint")
    found = in_cells.mapInArrow(_links_within_cells(max_bits, crowded), "a bigint, b bigint").distinct().checkpoint()
    links, many = found.where("b is not null"), found.where("b is null").select(F.col("a").alias("fingerprint"))
    if many.isEmpty():
        return links
    values = many.mapInArrow(_values_around(max_bits // 2), "value bigint, fingerprint bigint")
    before = F.lag("fingerprint").over(Window.partitionBy("value").orderBy("fingerprint"))
    chained = values.select(before.alias("a"), F.col("fingerprint").alias("b")).where("a is not null")
    return links.unionByName(chained.distinct())


def near_duplicates(docs: DataFrame, size: int = 4, max_bits: int = 4, *, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id``, one row per row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits, an even number; the
    component is the smallest ``doc_id`` that links lead to. Rows that repeat an id stay apart as rows."""
    return groups(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), size).alias("fingerprint")).checkpoint(), max_bits)


def groups(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """:func:`near_duplicates` of documents whose fingerprints are stored: ``doc_id, fingerprint``. They
    are read several times."""
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(linked_fingerprints(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = rooted.select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")).checkpoint()
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
