"""Byte-level BPE: token ids of whole texts, and the bytes that ids stand for.

Ids travel as one binary value per text, unsigned 32-bit little-endian, so a long text costs one
value instead of a wide array. The rank file is read where the plan is built and shipped with the
tasks (under 1 MB), so executors need no copy of it.

Null texts count as empty; an empty text has no ids. Any text can be encoded, also one that holds
the string of a special token (it is ordinary text) or millions of equal characters."""

from __future__ import annotations

import array
import base64
import functools
import os
from collections.abc import Iterator

import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The split pattern of the rank files: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts longer than this many characters are encoded in pieces of about this length.
BLOCK_CHARS = 1 << 16

#: The pattern always ends a match between a character that is no white space and a blank or
#: newline, and between a letter and a digit, whatever stands around them.
_SAFE_CUT = regex.compile(r"(?<=[^\p{White_Space}\x1c-\x1f])(?=[ \n])|(?<=[A-Za-z])(?=[0-9])")
#: The pattern's look-ahead keeps a stack entry per character of such a run.
_LONG_BLANK = regex.compile(r"\p{White_Space}{4096,}")


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def default_ranks(name: str) -> str:
    """The path of a rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def new_encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file's content. It takes some 60 MB and a fifth of a second."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={}
    )


@functools.lru_cache(maxsize=1)
def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The same, kept by the worker process for functions that are called per batch."""
    return new_encoding(ranks, pattern)


def safe_blocks(text: str, size: int = BLOCK_CHARS) -> Iterator[str]:
    """``text`` in consecutive pieces that encode to the same ids as the whole."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(enc: tiktoken.Encoding, text: str) -> list[int]:
    if len(text) < 4096:
        return enc.encode_ordinary(text)
    ids: list[int] = []
    start = 0
    for blank in _LONG_BLANK.finditer(text):
        # The pattern takes a run of white space as one match, but for its last character if
        # more text follows: that one goes with the next match.
        end = blank.end() if blank.end() == len(text) else blank.end() - 1
        for block in safe_blocks(text[start : blank.start()]):
            ids += enc.encode_ordinary(block)
        ids += enc._encode_single_piece(text[blank.start() : end])
        start = end
    for block in safe_blocks(text[start:]):
        ids += enc.encode_ordinary(block)
    return ids


def encode(text: Column, ranks: bytes) -> Column:
    """The ids of each text as one binary value, four little-endian bytes an id."""

    @F.pandas_udf("binary")
    def ids_of(texts: pd.Series) -> pd.Series:
        enc = encoding(ranks)
        return pd.Series([array.array("I", encode_text(enc, t)).tobytes() for t in texts])

    return ids_of(F.coalesce(text, F.lit("")))


def decode(ids: Column, ranks: bytes) -> Column:
    """The raw bytes that the ids of :func:`encode` stand for; null for null."""

    @F.pandas_udf("binary")
    def bytes_of(values: pd.Series) -> pd.Series:
        enc = encoding(ranks)
        return pd.Series([None if v is None else enc.decode_bytes(array.array("I", v).tolist()) for v in values])

    return bytes_of(ids)


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")
