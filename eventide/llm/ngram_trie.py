"""A trigram model in a compact trie.

The first level holds the words, the second the words that follow each word, the third those that follow each pair.
A word of the third level is kept as its place among the successors of the word before it, which is a smaller number
than the word's own.  Successors and the pointers between levels rise, so both are kept in Elias-Fano form: low bits as they are, high
bits in unary.  Look-ups search in that form.  Log probabilities are rounded to ``STEP``.  The arrays are mapped from
files that have no name any more, so they go when the process ends.
"""

from __future__ import annotations

import tempfile

import numpy as np

STEP = 1 / 4096
SLICE = 1 << 16  # look-ups at once, so that what they need in between stays in the processor's cache


def _mapped(values: np.ndarray) -> np.ndarray:
    """The array in a nameless temporary file."""
    if not values.size:
        return values
    with tempfile.TemporaryFile() as file:
        file.write(np.ascontiguousarray(values).data)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape).view(np.ndarray)


def _rounded(log10: np.ndarray) -> np.ndarray:
    steps = np.round(log10 / -STEP).astype("i8")
    return _mapped(steps.astype(np.min_scalar_type(int(steps.max(initial=0)))))


def _place_of_bit(bits: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Where the bit number ``n`` (from 0) among the set bits of each 64-bit word is."""
    place = np.zeros(n.size, "i8")
    for width in (32, 16, 8, 4, 2, 1):
        below = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype("i8")
        above = n >= below
        n = n - below * above
        step = above * width
        bits = bits >> step.astype("u8")
        place += step
    return place


class RisingSequence:
    """Non-decreasing non-negative integers in Elias-Fano form."""

    def __init__(self, values: np.ndarray):
        values = np.asarray(values, "i8")
        self.size = values.size
        top = int(values[-1]) + 1 if values.size else 1
        self.low_bits = max(0, (top // max(1, values.size)).bit_length() - 1)
        low = values & ((1 << self.low_bits) - 1)
        self.low = _mapped(low.astype(np.min_scalar_type((1 << self.low_bits) - 1)))
        high = np.zeros((int(top >> self.low_bits) + values.size) // 64 * 64 + 64, "u1")
        high[(values >> self.low_bits) + np.arange(values.size)] = 1
        words = np.packbits(high, bitorder="little").view("<u8")
        self.high = _mapped(words)
        self.ones = np.append(0, np.cumsum(np.bitwise_count(words), dtype="i8"))  # before each word of bits
        self.zeros = np.arange(self.ones.size) * 64 - self.ones

    def _one(self, n: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ones, n, side="right") - 1
        return word * 64 + _place_of_bit(self.high[word], n - self.ones[word])

    def _zero(self, n: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.zeros, n, side="right") - 1
        return word * 64 + _place_of_bit(~self.high[word], n - self.zeros[word])

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        return self._one(index) - index << self.low_bits | self.low[index].astype("i8")

    def successor(self, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first value at or above each target, or the size, and whether it equals the target."""
        high = np.minimum(target >> self.low_bits, self.zeros[-1] - 1)
        # Values with smaller high bits come before the zero that closes their group.
        at = np.where(high > 0, self._zero(np.maximum(high - 1, 0)) + 1 - high, 0)
        stop = self._zero(high) - high
        low, end = target & ((1 << self.low_bits) - 1), stop.copy()
        open_ = np.flatnonzero(at < end)
        while open_.size:  # halve what is left of the values with the same high bits
            middle = at[open_] + end[open_] >> 1
            less = self.low[middle] < low[open_]
            at[open_[less]] = middle[less] + 1
            end[open_[~less]] = middle[~less]
            open_ = open_[at[open_] < end[open_]]
        equal = at < stop
        equal[equal] = self.low[at[equal]] == low[equal]
        return at, equal & (high == target >> self.low_bits)


class Successors:
    """One level of the trie: the children of each node of the level above, as numbers that rise within a node."""

    def __init__(self, parent: np.ndarray, child: np.ndarray, parents: int):
        """``parent`` and ``child`` sorted by both."""
        first = np.searchsorted(parent, np.arange(parents + 1))
        self.first = RisingSequence(first)
        # A child is kept as its number plus the largest of each parent before, which makes all of them rise.
        most = np.zeros(parents, "i8")
        filled = np.flatnonzero(np.diff(first))
        most[filled] = child[first[filled + 1] - 1] + 1
        base = np.cumsum(most) - most
        self.base = RisingSequence(base)
        self.children = RisingSequence(base[parent] + child)

    def find(self, parent: np.ndarray, child: np.ndarray) -> np.ndarray:
        """The node of each child of a parent, or -1.  A negative parent or child is unknown."""
        node = np.full(parent.size, -1)
        asked = np.flatnonzero((parent >= 0) & (child >= 0))
        parent = parent[asked]
        at, equal = self.children.successor(self.base[parent] + child[asked])
        node[asked] = np.where(equal & (at < self.first[parent + 1]), at, -1)
        return node


class TrigramTrie:
    """Smoothed log10 probabilities of words (numbered from 0), alone and after one or two others."""

    def __init__(
        self,
        alone: np.ndarray,
        back_off: np.ndarray,
        pairs: tuple[np.ndarray, np.ndarray],
        after_one: np.ndarray,
        pair_back_off: np.ndarray,
        triples: tuple[np.ndarray, np.ndarray],
        after_two: np.ndarray,
    ):
        """``alone`` and ``back_off`` by word.  ``pairs``: first and second word, sorted.  ``triples``: the numbers of
        their first and last two words in ``pairs``, sorted.  A back-off is added where a longer sequence is unknown."""
        self.alone, self.back_off, self.after_one = _rounded(alone), _rounded(back_off), _rounded(after_one)
        self.pair_back_off, self.after_two = _rounded(pair_back_off), _rounded(after_two)
        self.seconds = Successors(*pairs, alone.size)
        first, last = triples
        self.thirds = Successors(first, last - np.searchsorted(pairs[0], pairs[1][first]), pairs[0].size)

    def log10(self, word: np.ndarray, before: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log10 probability of each word of a row of texts, whose first words are at ``starts``.
        ``before`` holds the word before each; a text's first word has no second one before it."""
        node = np.concatenate([self.seconds.find(before[a : a + SLICE], word[a : a + SLICE]) for a in range(0, word.size, SLICE)])
        parent = np.append(-1, node[:-1])
        parent[starts] = -1
        return np.concatenate([self._score(*(x[a : a + SLICE] for x in (word, before, node, parent))) for a in range(0, word.size, SLICE)])

    def _score(self, word: np.ndarray, before: np.ndarray, node: np.ndarray, parent: np.ndarray) -> np.ndarray:
        out = self.alone[word].astype("i8") + self.back_off[before]
        known, context = np.flatnonzero(node >= 0), np.flatnonzero(parent >= 0)
        out[known] = self.after_one[node[known]]
        out[context] += self.pair_back_off[parent[context]]
        both = known[parent[known] >= 0]
        third = self.thirds.find(parent[both], node[both] - self.seconds.first[before[both]])
        out[both[third >= 0]] = self.after_two[third[third >= 0]]
        return out * -STEP
