"""Scoring texts with a trigram language model learned from the corpus itself.

Documents are read once and written in blocks of bounded size, with texts as word numbers.  Each block lists its
distinct words, pairs and triples with their counts.  The lists are summed by ranges of hashes, and each block gets back one total
for each entry, in its own order.  From these it builds a compact trie with its share of the model and scores its documents.  So
the whole model is never in one place, and only counts cross the network on the way back.

A triple's probability is its count mixed with the pair's probability as if that had been seen ``PRIORS[1]`` times after
each pair; a pair's is mixed in the same way with the word's own, seen ``PRIORS[0]`` times (Dirichlet smoothing).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.links import land
from eventide.llm.ngram_trie import TrigramTrie
from eventide.llm.texts import split_words, text_blocks

BLOCK_CHARS = 8_000_000
PRIORS = (1000.0, 10.0)
ADDED = 0.1
END = xxhash.xxh64_intdigest(b"\n")  # white space is never a word
WORDS, PAIRS, TRIPLES = range(3)
# Bits of the hash of a pair or triple, besides the range that it falls in.  Ranges grow in number with the corpus, so at any
# size about one new sequence in 4,000 is taken for a known one.
SEQUENCE_BITS = 32

BLOCKS = "block long, doc_id array<long>, held_out array<boolean>, hashes binary, words binary, lengths binary"
LISTS = "level int, range int, block long, keys binary, counts binary"
TOTALS = "block long, level int, range int, counts binary, tokens long, distinct long"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
BLOCK_TYPES = pa.schema(
    [("block", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_()))]
    + [("hashes", pa.binary()), ("words", pa.binary()), ("lengths", pa.binary())]
)
LIST_TYPES = pa.schema(
    [("level", pa.int32()), ("range", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())]
)
TOTAL_TYPES = pa.schema(
    [("block", pa.int64()), ("level", pa.int32()), ("range", pa.int32()), ("counts", pa.binary())]
    + [("tokens", pa.int64()), ("distinct", pa.int64())]
)


def _pack(numbers: np.ndarray) -> bytes:
    """Non-negative integers, compressed with their lowest bytes together, then the next ones, and so on."""
    return zstandard.compress(numbers.astype("<u8").view("u1").reshape(-1, 8).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), "u1").reshape(8, -1).T.copy().view("<u8").ravel()


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash for each two hashes."""
    both = (first * np.uint64(0x9E3779B97F4A7C15)) ^ second
    return (both ^ both >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


class _Block:
    """The words of a block's texts as places in ``keys[0]``, their sorted hashes, and the sorted hashes of the distinct
    pairs and triples (``keys[1]``, ``keys[2]``).

    Each text ends with an end mark, which also stands before its first word.  Triples lie within a text.
    """

    def __init__(self, hashes: np.ndarray, word: np.ndarray, lengths: np.ndarray, range_bits: int):
        self.word, self.lengths = word, lengths
        self.starts = np.cumsum(lengths) - lengths
        self.before = np.append(0, word[:-1])
        self.before[self.starts] = np.searchsorted(hashes, np.uint64(END))
        unused = np.uint64(64 - SEQUENCE_BITS - range_bits)
        pair = _joined(hashes[self.before], hashes[word])
        self.inner = np.delete(np.arange(word.size), self.starts)  # words with two others before them
        triple = _joined(pair[self.inner - 1], hashes[word[self.inner]])
        pairs, self.pair_at, self.pair = np.unique(pair >> unused, return_index=True, return_inverse=True)
        triples, self.triple_at, self.triple = np.unique(triple >> unused, return_index=True, return_inverse=True)
        self.keys = hashes, pairs, triples

    @classmethod
    def of_row(cls, row: dict, range_bits: int) -> _Block:
        hashes, word, lengths = (_unpack(row[c]) for c in ("hashes", "words", "lengths"))
        return cls(hashes, word.astype("i8"), lengths.astype("i8"), range_bits)

    def counts(self, learned: np.ndarray) -> list[np.ndarray]:
        """Occurrences of each key in the texts to learn from."""
        weight = np.repeat(learned, self.lengths)
        found = (self.word, weight), (self.pair, weight), (self.triple, weight[self.inner])
        return [np.bincount(at, w, keys.size).astype("i8") for keys, (at, w) in zip(self.keys, found)]


def _block_row(table: pa.Table) -> pa.RecordBatch:
    words, ends = split_words(table["text"].combine_chunks())
    coded = words.dictionary_encode()
    hashes = (xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist())
    hashes = np.append(np.fromiter(hashes, "u8", len(coded.dictionary)), np.uint64(END))
    hashes, place = np.unique(hashes, return_inverse=True)
    word = np.insert(place[coded.indices.to_numpy(zero_copy_only=False)], ends[1:], place[-1])
    row = {"block": uuid.uuid4().int >> 65, "doc_id": table["doc_id"].to_pylist(), "held_out": table["held_out"].to_pylist()}
    row |= {"hashes": _pack(hashes), "words": _pack(word), "lengths": _pack(np.diff(ends) + 1)}
    return pa.RecordBatch.from_pylist([row], BLOCK_TYPES)


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Whole texts gathered to blocks of about ``size`` bytes; a longer text is a block of its own."""
    waiting, held = [], 0
    for batch in batches:
        for at, texts in text_blocks(batch["text"], max(1, size // 8)):
            if waiting and held + texts.nbytes > size:
                yield _block_row(pa.Table.from_batches(waiting))
                waiting, held = [], 0
            part = batch.slice(at, len(texts))
            waiting.append(part.set_column(part.schema.get_field_index("text"), "text", texts))
            held += texts.nbytes
    if waiting:
        yield _block_row(pa.Table.from_batches(waiting))


def _lists(batches: Iterator[pa.RecordBatch], range_bits: int) -> Iterator[pa.RecordBatch]:
    """For each block, one row for each range of each list."""
    for row in (row.to_pylist()[0] for batch in batches for row in map(batch.slice, range(batch.num_rows), [1] * batch.num_rows)):
        block, rows = _Block.of_row(row, range_bits), []
        for level, (keys, own) in enumerate(zip(block.keys, block.counts(~np.array(row["held_out"])))):
            shift = np.uint64(64 - range_bits if level == WORDS else SEQUENCE_BITS)
            of_range = keys >> shift if range_bits else np.zeros(keys.size, "u8")
            starts = np.flatnonzero(np.diff(of_range, prepend=np.uint64(1 << 63)))
            for a, b in zip(starts, np.append(starts[1:], keys.size)):
                gaps = np.append(keys[a], np.diff(keys[a:b]))
                rows.append((level, int(of_range[a]), row["block"], _pack(gaps), _pack(own[a:b])))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), LIST_TYPES.types)], schema=LIST_TYPES)


def _sum_range(table: pa.Table) -> pa.Table:
    """The total of each entry of each list over all lists."""
    keys = [np.cumsum(_unpack(k.as_py()), dtype="u8") for k in table["keys"]]
    counts = np.concatenate([_unpack(c.as_py()) for c in table["counts"]])
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(at, counts, distinct.size).astype("i8")
    ends = np.cumsum([k.size for k in keys])
    found = [_pack(part) for part in np.split(totals[at], ends[:-1])]
    seen = [(int(totals.sum()), int((totals > 0).sum()))] + [(0, 0)] * (len(keys) - 1)
    columns = [table["block"], table["level"], table["range"], found, *zip(*seen)]
    return pa.table([c if isinstance(c, pa.ChunkedArray) else pa.array(c, t) for c, t in zip(columns, TOTAL_TYPES.types)], TOTAL_TYPES)


def _trie(block: _Block, counts: list[np.ndarray], alone: np.ndarray, priors: tuple[float, float]) -> TrigramTrie:
    """The block's share of the model: its words, and its pairs and triples that were learned."""
    words, pairs, triples = counts
    first, second = block.before[block.pair_at], block.word[block.pair_at]
    known = np.flatnonzero(pairs > 0)
    known = known[np.argsort(first[known] * words.size + second[known])]
    first, second, seen = first[known], second[known], pairs[known]
    after_one = (seen + priors[0] * 10 ** alone[second]) / (words[first] + priors[0])
    node = np.full(pairs.size, -1)
    node[known] = np.arange(known.size)

    last = block.inner[block.triple_at]
    context, last = node[block.pair[last - 1]], node[block.pair[last]]
    known = np.flatnonzero((triples > 0) & (context >= 0) & (last >= 0))
    known = known[second[context[known]] == first[last[known]]]  # not so where two pairs share a hash
    known = known[np.argsort(context[known] * seen.size + last[known])]
    context, last = context[known], last[known]
    after_two = (triples[known] + priors[1] * after_one[last]) / (seen[context] + priors[1])
    back_off = [np.log10(prior / (n + prior)) for prior, n in zip(priors, (words, seen))]
    after = [np.minimum(np.log10(p), 0) for p in (after_one, after_two)]
    return TrigramTrie(alone, back_off[0], (first, second), after[0], back_off[1], (context, last), after[1])


def _score_block(texts: pa.Table, totals: pa.Table, range_bits: int, tokens: int, distinct: int, priors: tuple[float, float]) -> pa.Table:
    row = texts.to_pylist()[0]
    block = _Block.of_row(row, range_bits)
    counts = [[], [], []]
    for part in totals.select(["level", "range", "counts"]).sort_by([("level", "ascending"), ("range", "ascending")]).to_pylist():
        counts[part["level"]].append(_unpack(part["counts"]).astype("i8"))
    counts = [np.concatenate(c) if c else np.zeros(0, "i8") for c in counts]
    alone = np.log10((counts[0] + ADDED) / (tokens + ADDED * (distinct + 1)))
    each = _trie(block, counts, alone, priors).log10(block.word, block.before, block.starts)
    known, base, score = (np.add.reduceat(x, block.starts) for x in ((counts[0][block.word] > 0).astype("i8"), alone[block.word], each))
    return pa.table(
        {
            "doc_id": pa.array(row["doc_id"], pa.int64()),
            "held_out": pa.array(row["held_out"], pa.bool_()),
            "n_tokens": block.lengths,
            "n_known": known,
            "base_score": base,
            "score": score,
        }
    )


def score_texts(docs: DataFrame, block_chars: int = BLOCK_CHARS, priors: tuple[float, float] = PRIORS) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for every row of
    ``docs(doc_id, text, held_out)``.

    Texts that are not held out are learned from; all are scored.  A text's tokens are its words in
    lower case and one end.  ``score`` is the model's log10 probability, ``base_score`` that of single words with
    ``ADDED`` added to each count.  Null texts count as empty; a null ``held_out`` as true.  Repeated rows count each.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("held_out", F.lit(True)).alias("held_out"))
    size = docs.agg(F.sum(F.length("text")).alias("n")).first().n or 0
    range_bits = min(24, (size // block_chars).bit_length())
    blocks = land(docs.mapInArrow(lambda batches: _blocks(batches, block_chars), BLOCKS), "ngram-blocks")
    lists = blocks.mapInArrow(lambda batches: _lists(batches, range_bits), LISTS)
    totals = land(lists.groupBy("level", "range").applyInArrow(_sum_range, TOTALS), "ngram-totals")
    seen = totals.where(F.col("level") == WORDS).agg(F.sum("tokens").alias("tokens"), F.sum("distinct").alias("distinct")).first()
    tokens, distinct = seen.tokens or 0, seen.distinct or 0

    def score(texts, found):
        return _score_block(texts, found, range_bits, tokens, distinct, priors)

    scored = blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score, SCORES)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
