"""Repeats among many short texts, by merging the Burrows-Wheeler transforms of shards.

Each shard of texts is sorted by itself. Its transform lists, in the order of its suffixes, what
stands before each. Shards are then interleaved without comparing suffixes again: an interleaving
that is right for the first ``n`` characters, read together with the characters before, gives one
that is right for ``n + 1``. Along the way it is known which neighbours still agree in all
characters so far; after ``length`` characters those groups are the repeated intervals. A round may
advance by several characters at once, as long as few enough combinations occur."""

from __future__ import annotations

import numpy as np

#: Bytes of text that one shard sorts.
SHARD_BYTES = 1 << 17


class Shard:
    """Some texts, each closed by an end sign (symbol 0; bytes count from 1), and their suffixes in
    order. Equal suffixes stand in the order of their texts."""

    def __init__(self, texts: list[bytes]):
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        self.symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int64) + 1
        self.symbols[ends] = 0
        self.end = np.repeat(ends, np.diff(ends, prepend=-1))
        places = np.arange(len(self.symbols))
        key, known = self.window(7), 7
        while True:
            order = np.argsort(key, kind="stable")
            rank = np.empty_like(key)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
            if known > max(map(len, texts)):
                break
            key = rank * len(key) + rank[np.minimum(places + known, self.end)]
            known *= 2
        self.order = order

    def window(self, size: int) -> np.ndarray:
        """The first ``size`` symbols of each suffix as one number; zeros after its end sign."""
        places, out = np.arange(len(self.symbols)), 0
        for i in range(size):
            out = out * 257 + self.symbols[np.minimum(places + i, self.end)]
        return out


def repeated_intervals(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``group, text, offset`` of every string of ``length`` bytes; equal strings share a group.

    Groups stand together and are numbered upwards."""
    first, size = [0], 0
    for i, t in enumerate(texts):
        if size and size + len(t) > SHARD_BYTES:
            first.append(i)
            size = 0
        size += len(t)
    shards = [Shard(texts[a:b]) for a, b in zip(first, [*first[1:], len(texts)], strict=True)]

    for stride in (s for s in (4, 2, 1) if length % s == 0):
        heads = [s.window(stride) for s in shards]
        letters = np.unique(np.concatenate(heads))
        if len(letters) <= 1 << 16:
            break
    before, short = [], []
    for shard, head in zip(shards, heads, strict=True):
        head = np.searchsorted(letters, head).astype(np.uint16)
        came = shard.order - stride
        begin = np.maximum.accumulate(np.where(np.diff(shard.end, prepend=-1) != 0, np.arange(len(head)), 0))
        inside = came >= begin[shard.order]
        before.append((head[np.maximum(came, 0)], inside))
        # Suffixes that end within the stride have nothing to come from; they enter anew each round.
        brief = shard.order[shard.order + stride > shard.end[shard.order]]
        short.append(head[brief])
    entering = np.repeat(np.arange(len(shards), dtype=np.uint8 if len(shards) < 256 else np.int32), [len(s) for s in short])
    entering_letters = np.concatenate(short)

    shard_of = np.repeat(np.arange(len(shards), dtype=entering.dtype), [len(s.order) for s in shards])
    group = np.zeros(len(shard_of), np.int64)
    letter, inside = np.empty(len(shard_of), np.uint16), np.empty(len(shard_of), bool)
    for _ in range(length // stride):
        for i, (letters_before, has) in enumerate(before):
            mine = shard_of == i
            letter[mine], inside[mine] = letters_before, has
        keys = np.concatenate([entering_letters, letter[inside]])
        order = np.argsort(keys, kind="stable")
        shard_of = np.concatenate([entering, shard_of[inside]])[order]
        came_from = np.concatenate([np.full(len(entering), -1), group[inside]])[order]
        keys = keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (came_from[1:] != came_from[:-1])
        group = np.cumsum(new)

    text, offset, long = (np.empty(len(group), t) for t in (np.int64, np.int64, bool))
    for i, (shard, a) in enumerate(zip(shards, first, strict=True)):
        mine, ends = shard_of == i, np.unique(shard.end)
        number = np.searchsorted(ends, shard.order)
        text[mine] = number + a
        offset[mine] = shard.order - np.concatenate([[0], ends[:-1] + 1])[number]
        long[mine] = shard.order + length <= shard.end[shard.order]
    return group[long], text[long], offset[long]
