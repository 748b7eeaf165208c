"""Packing tokenised documents into training sequences of a fixed length.

Documents are cut only where they exceed a sequence.  Pieces are placed by the sum-of-squares
rule: each goes where the sum, over all gaps, of the squared number of open sequences with that gap
becomes smallest.  That keeps gaps of all sizes in stock, so later pieces fill them.  What is still open at
the end is packed again, each piece into the smallest gap that takes it.
Pieces are dealt at random to groups of bounded size, and groups are packed side by side.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.links import land

SEQUENCE_TOKENS = 1024
END_ID = 2
GROUP_PIECES = 50_000

# How the vocabulary's public definition splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256
# The fast encoder cannot split very long white space; the other one takes the same vocabulary.
LONG_SPACE = re.compile(r"\s{10000}")
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@cache
def _fast_encoder(ranks: bytes):
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    special = {END_OF_TEXT: END_OF_TEXT_ID}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens=special)
    return partial(encoding.encode, allowed_special="all")


@cache
def _encoder(definition: bytes):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(definition)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def _cut(batches: Iterator[pa.RecordBatch], ranks: bytes, definition: bytes, size: int) -> Iterator[pa.RecordBatch]:
    def encode(text: str) -> list[int]:
        return (_encoder(definition) if LONG_SPACE.search(text) else _fast_encoder(ranks))(text)

    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = np.array([*encode(text.as_py() or ""), END_ID], "<u4")
            cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)] if len(ids) > size else [0, len(ids)]
            rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def place_pieces(lengths: list[int], size: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset for each piece, in the order given."""
    open_by_gap = [[] for _ in range(size + 1)]
    stock = np.zeros(size + 1, "i8")
    free, sequence, offset = [], [], []
    for length in lengths:
        # Change of the sum of squares, halved, if a sequence of each gap from `length` up takes the piece.
        change = stock[: size + 1 - length] - stock[length:] + 1.0
        change[0] -= 0.5  # a full sequence is no longer open
        change[stock[length:] == 0] = np.inf
        change[-1] = stock[size - length] + 0.5 if length < size else 0  # a new sequence
        gap = int(change.argmin()) + length
        if gap == size:
            free.append(size)
            at = len(free) - 1
        else:
            at = open_by_gap[gap].pop()
            stock[gap] -= 1
        sequence.append(at)
        offset.append(size - free[at])
        free[at] -= length
        if free[at]:
            open_by_gap[free[at]].append(at)
            stock[free[at]] += 1
    _refill(lengths, sequence, offset, free, size)
    return sequence, offset


def _refill(lengths: list[int], sequence: list[int], offset: list[int], free: list[int], size: int) -> None:
    """Pack the pieces of all sequences that have a gap again, if that takes fewer of them."""
    again = sorted((i for i, at in enumerate(sequence) if free[at]), key=lambda i: -lengths[i])
    open_by_gap, in_stock = [[] for _ in range(size + 1)], np.zeros(size + 1, bool)
    gaps, places = [], []
    for i in again:
        gap = lengths[i] + int(in_stock[lengths[i] :].argmax())
        if in_stock[gap]:
            at = open_by_gap[gap].pop()
            in_stock[gap] = bool(open_by_gap[gap])
        else:
            at = len(gaps)
            gaps.append(size)
        places.append((at, size - gaps[at]))
        gaps[at] -= lengths[i]
        open_by_gap[gaps[at]].append(at)
        in_stock[gaps[at]] = True
    numbers = sorted({sequence[i] for i in again})
    if len(gaps) < len(numbers):
        for i, (at, start) in zip(again, places):
            sequence[i], offset[i] = numbers[at], start


def _pack(table: pa.Table, size: int) -> pa.Table:
    table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
    sequence, offset = place_pieces(table["length"].to_pylist(), size)
    first = table["group"][0].as_py() << 32
    table = table.drop_columns(["group"])
    table = table.append_column("sequence_id", pa.array(np.array(sequence, "i8") + first))
    return table.append_column("offset", pa.array(offset, pa.int64()))


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """One row for each piece of ``docs(doc_id, text)``: its place in the document and in a sequence.

    Null and empty texts are one piece with the end id alone.  Repeated rows are packed
    each for itself.  ``tokenizer_dir`` (by default TOKENIZER_DIR) holds the vocabulary.
    """
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    vocabulary = {"ranks": (folder / "byte_bpe_50k.tiktoken").read_bytes(), "definition": (folder / "byte_bpe_50k.json").read_bytes()}
    pieces = land(docs.select("doc_id", "text").mapInArrow(partial(_cut, **vocabulary, size=size), PIECES), "pieces")
    groups = max(1, -(-pieces.count() // group_pieces))
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).alias("group")
    dealt = pieces.select("*", group).groupBy("group")
    return dealt.applyInArrow(lambda table: _pack(table, size), f"{PIECES}, sequence_id long, offset long")
