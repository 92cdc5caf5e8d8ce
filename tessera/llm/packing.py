"""Packing documents into training sequences under several limits at once.

Each sequence holds at most ``tokens`` tokens, ``segments`` pieces and ``loss_tokens`` tokens that
bear loss. Documents longer than a sequence first fill whole sequences; what is left of them and
all shorter documents are placed by the dot-product rule of vector bin packing: of the pieces that
fit, the open sequence takes the one whose demand points most in the direction of the room left.
When no piece fits any more, one is cut to fill the sequence. A sequence that stays short, because
its segments are used up or its partition ends, is cut into lengths that are powers of two, which
need no padding.

Each partition is packed where it is read, from a pool of bounded size, so nothing is shuffled and
a task that is run again gives the same sequences. Sequence ids hold the partition's number above
their lower 40 bits."""

from __future__ import annotations

import array
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import bpe
from tessera.llm.workers import tidy

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, loss_tokens bigint, ids binary"
)


SCHEMA = pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.int64()) for c in PIECES.split(", ")])


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold. ``pool`` pieces are considered at a time."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048
    pool: int = 2048


@dataclass
class Piece:
    """Tokens ``start`` to ``start + len(ids)`` of a document; the first ``unscored`` ids of the
    document bear no loss."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int
    unscored: int

    def loss(self) -> int:
        return len(self.ids) - min(len(self.ids), max(0, self.unscored - self.start))

    def cut(self, at: int) -> tuple[Piece, Piece]:
        rest = Piece(self.doc_id, self.start + at, self.ids[at:], self.doc_tokens, self.unscored)
        return Piece(self.doc_id, self.start, self.ids[:at], self.doc_tokens, self.unscored), rest

    def fitting(self, tokens: int, loss: int) -> int:
        """How many of its first tokens fit into this room."""
        free = max(0, min(len(self.ids), self.unscored - self.start))
        return min(tokens, len(self.ids), free + loss)


class Packer:
    """Takes documents one by one and gives finished sequences, each a list of pieces."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.pool: list[Piece] = []

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        full = min(self.limits.tokens, self.limits.loss_tokens)
        while len(piece.ids) > full:
            head, piece = piece.cut(full)
            yield [head]
        self.pool.append(piece)
        if len(self.pool) >= 2 * self.limits.pool:
            yield from self._sequences(keep=self.limits.pool)

    def rest(self) -> Iterator[list[Piece]]:
        yield from self._sequences(keep=0)

    def _sequences(self, keep: int) -> Iterator[list[Piece]]:
        cap = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        pieces = self.pool
        demand = np.array([[len(p.ids) for p in pieces], [1] * len(pieces), [p.loss() for p in pieces]], float) / cap[:, None]
        alive = np.ones(len(pieces), bool)
        left = len(pieces)
        while left > keep:
            room, taken = np.ones(3), []
            while left:
                fits = alive.copy()
                for needed, free in zip(demand, room + 1e-9, strict=True):
                    fits &= needed <= free
                if fits.any():
                    i = int(np.argmax(np.where(fits, room @ demand, -1.0)))
                    taken.append(pieces[i])
                    alive[i] = False
                    left -= 1
                    room = room - demand[:, i]
                    continue
                tokens, segments, loss = np.rint(room * cap).astype(int)
                i = int(np.argmax(np.where(alive, demand[0], -1.0)))
                at = pieces[i].fitting(tokens, loss) if segments else 0
                if at:
                    head, pieces[i] = pieces[i].cut(at)
                    taken.append(head)
                    demand[:, i] = np.array([len(pieces[i].ids), 1, pieces[i].loss()]) / cap
                break
            yield taken
        self.pool = [p for p, a in zip(pieces, alive, strict=True) if a]


def powers_of_two(sequence: list[Piece]) -> Iterator[list[Piece]]:
    """The pieces again, cut into sequences whose lengths are powers of two."""
    left = sum(len(p.ids) for p in sequence)
    queue = list(sequence)
    while left:
        size = 1 << (left.bit_length() - 1)
        part, left = [], left - size
        while size:
            piece = queue.pop(0)
            if len(piece.ids) > size:
                piece, rest = piece.cut(size)
                queue.insert(0, rest)
            part.append(piece)
            size -= len(piece.ids)
        yield part


def pack(docs: DataFrame, ranks: bytes, end_id: int = 1, limits: Limits = Limits(), *, doc_id: str = "doc_id",
         text: str = "text", prompt: str | None = None, with_ids: bool = True) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset,
    loss_tokens`` and, unless switched off, the piece's ``ids`` (as in :mod:`tessera.llm.bpe`).

    A document is its text's ids and ``end_id``. For instruction data, ``prompt`` names a column
    with the text before the answer: its ids come first and bear no loss. Null texts count as
    empty, so such a document is ``end_id`` alone. Repeated rows are packed once each."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Not the kept encoding: idle workers would hold on to it.
        enc, packer = bpe.new_encoding(ranks), Packer(limits)
        number = TaskContext.get().partitionId() << 40

        def rows(sequences: Iterator[list[Piece]]) -> pa.RecordBatch:
            nonlocal number
            out = []
            for sequence in sequences:
                full = sum(len(p.ids) for p in sequence) == limits.tokens
                for part in [sequence] if full else powers_of_two(sequence):
                    offset = 0
                    for p in part:
                        raw = p.ids.tobytes()
                        out.append((p.doc_id, p.start, len(p.ids), zlib.crc32(raw), p.doc_tokens, number, offset, p.loss(),
                                    raw if with_ids else None))
                        offset += len(p.ids)
                    number += 1
            return pa.RecordBatch.from_pylist([dict(zip(SCHEMA.names, row, strict=True)) for row in out], SCHEMA)

        def finished(batch: pa.RecordBatch) -> Iterator[list[Piece]]:
            for key, before, body in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "prompt", "text")), strict=True):
                unscored = bpe.encode_text(enc, before) if before else []
                ids = np.frombuffer(array.array("I", [*unscored, *bpe.encode_text(enc, body), end_id]), "<u4")
                yield from packer.add(Piece(key, 0, ids, len(ids), len(unscored)))

        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                yield rows(finished(batch.slice(at, 1024)))
        yield rows(packer.rest())

    slim = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        (F.lit("") if prompt is None else F.coalesce(F.col(prompt), F.lit(""))).alias("prompt"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    out = slim.mapInArrow(lambda batches: tidy(packed(batches)), PIECES)
    return out if with_ids else out.drop("ids")
