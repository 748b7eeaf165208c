"""A quality classifier: logistic regression over hashed word n-grams.

An n-gram is a word, two neighbouring words, a word's shape (``Aa.`` for ``Then.``) or the shapes of
two neighbours, with a mark where a word repeats the one before.  Weights are learned with
follow-the-regularised-leader updates on a bounded sample of labelled texts.  A score is a sparse dot
product of n-gram frequencies and weights, computed for whole batches at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from eventide.llm.texts import split_words, text_blocks

BUCKETS = 1 << 20
SAMPLE_ROWS = 6000
PASSES = 3
LEARNING_RATE, SMOOTHING, L1, L2 = 1.0, 1.0, 1e-4, 1e-4
REPEATED = 0x9E3779B1


def _hashed(strings: pa.Array) -> np.ndarray:
    return np.fromiter((xxhash.xxh32_intdigest(s) for s in strings.to_pylist()), "i8", len(strings))


def _shapes(words: pa.Array) -> np.ndarray:
    """A hash of each word's shape: runs of capitals, small letters, digits and equal signs count once."""
    for pattern, sign in ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lt}\p{Lm}\p{Lo}]+", "a"), (r"\p{N}+", "0")):
        words = pc.replace_substring_regex(words, pattern, sign)
    kinds = words.dictionary_encode()
    signs = [re.sub(r"(.)\1+", r"\1", s)[:16] for s in kinds.dictionary.to_pylist()]
    return _hashed(pa.array(signs, pa.string()))[kinds.indices.to_numpy()]


def ngram_buckets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice of texts: its first row, where each text's words start, and a (4, words) array of buckets."""
    for first, block in text_blocks(texts):
        words, ends = split_words(block, lower=False)
        distinct = words.dictionary_encode()
        at = distinct.indices.to_numpy(zero_copy_only=False)
        shape = _shapes(distinct.dictionary)[at]
        following = np.append(shape[1:], 0)
        following[:-1][at[1:] == at[:-1]] = REPEATED
        word = _hashed(pc.utf8_lower(distinct.dictionary))[at]
        next_word = np.append(word[1:], 0)
        following[last := ends[1:][np.diff(ends) > 0] - 1] = next_word[last] = 0  # a text's last word has no neighbour
        shape_pairs = (shape * 31 + following * 17) % 0xFFFFFFFB
        word_pairs = (word * 37 + next_word * 19) % 0xFFFFFFFB
        yield first, ends, np.stack([word, word_pairs, shape, shape_pairs]) % BUCKETS


def score_texts(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text; one half where there is no word."""
    total = np.zeros(len(texts))
    for first, ends, buckets in ngram_buckets(texts):
        sums = np.append(0, np.cumsum(weights[buckets].sum(axis=0, dtype="f8")))
        words = np.diff(ends)
        total[first : first + words.size] = (sums[ends[1:]] - sums[ends[:-1]]) / np.maximum(words, 1)
    return 1 / (1 + np.exp(-total))


def fit_weights(rows: Iterator[tuple[np.ndarray, np.ndarray, int]], passes: int = PASSES) -> np.ndarray:
    """Follow the regularised leader over (buckets, frequencies, label) rows."""
    lead, squares = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(at):
        rate = (SMOOTHING + np.sqrt(squares[at])) / LEARNING_RATE + L2
        return -np.sign(lead[at]) * np.maximum(np.abs(lead[at]) - L1, 0) / rate

    rows = list(rows)
    for _ in range(passes):
        for at, x, label in rows:
            w = weights(at)
            slope = (1 / (1 + np.exp(-(w @ x))) - label) * x
            step = (np.sqrt(squares[at] + slope**2) - np.sqrt(squares[at])) / LEARNING_RATE
            lead[at] += slope - step * w
            squares[at] += slope**2
    return weights(np.arange(BUCKETS)).astype("f4")


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for _, ends, buckets in ngram_buckets(batch.column(0)):
            for a, b in zip(ends[:-1], ends[1:]):
                at, n = np.unique(buckets[:, a:b], return_counts=True)
                out.append((at, n / max(1, b - a)))
        columns = [pa.array([r[0] for r in out], pa.list_(pa.int32())), pa.array([r[1] for r in out], pa.list_(pa.float32()))]
        yield pa.RecordBatch.from_arrays([*columns, batch.column(1)], ["buckets", "frequencies", "label"])


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights learned from ``docs(doc_id, text)`` and ``labels(doc_id, label)``.

    At most ``sample_rows`` labels are used, those whose ids hash lowest.  Null labels and labels
    without a document are skipped.  Without any label all scores are one half.
    """
    usable = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("label is not null")
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label", "doc_id")
    rows = rows.mapInArrow(_frequencies, "buckets array<int>, frequencies array<float>, label int").toArrow()
    columns = [rows[c].to_pylist() if c == "label" else [x.values.to_numpy() for x in rows[c]] for c in rows.column_names]
    order = sorted(range(len(rows)), key=lambda i: xxhash.xxh64_intdigest(columns[0][i].tobytes()))
    return fit_weights((columns[0][i], columns[1][i], columns[2][i]) for i in order)


def with_quality(docs: DataFrame, weights: np.ndarray, out: str = "score") -> DataFrame:
    """``docs`` with the probability that ``text`` has label 1.  Null texts count as empty."""

    @F.arrow_udf(DoubleType())
    def score(text: pa.Array) -> pa.Array:
        return pa.array(score_texts(text, weights))

    return docs.withColumn(out, score("text"))
