"""A compact n-gram model for one block of texts: an Elias-Fano trie.

Level 1 holds the block's words, level 2 the words that follow each of them, level 3
the words that follow each pair. A level is one monotone sequence: the number of the
context, then the successor within it. Triples name a successor by its place among the
successors of the shorter context, which keeps the numbers small. Probabilities are
smoothed beforehand and stored as 16-bit logarithms, so a query is one search per level.
"""

from __future__ import annotations

import tempfile

import numpy as np

_LOWEST = -20.0  # log10 of the smallest probability told apart
_STEPS = 65535


def encode_monotone(values: np.ndarray) -> bytes:
    """Elias-Fano code of a non-decreasing sequence of numbers from 0 below 2^62.

    Low bytes are stored as they are; what remains of each value is a one in a bit
    string, after as many zeros as its size.
    """
    values = np.asarray(values, np.int64)
    n = len(values)
    if not n:
        return bytes(9)
    low = -(-max(int(values[-1]) // n, 0).bit_length() // 8)
    ones = (values >> (8 * low)) + np.arange(n)
    bits = np.zeros(int(ones[-1]) + 1, np.uint8)
    bits[ones] = 1
    lows = np.ascontiguousarray(values).view(np.uint8).reshape(n, 8)[:, :low]
    return n.to_bytes(8, "little") + bytes([low]) + lows.tobytes("F") + np.packbits(bits).tobytes()


def decode_monotone(code: bytes | np.ndarray) -> np.ndarray:
    """The sequence behind ``encode_monotone``."""
    data = np.frombuffer(code, np.uint8)
    n, low = int(data[:8].view("<i8")[0]), int(data[8])
    if not n:
        return np.zeros(0, np.int64)
    end = 9 + n * low
    values = (np.flatnonzero(np.unpackbits(data[end:]))[:n] - np.arange(n)) << (8 * low)
    for i in range(low):
        values |= data[9 + i * n : 9 + (i + 1) * n].astype(np.int64) << (8 * i)
    return values


def quantised(probabilities: np.ndarray) -> np.ndarray:
    """Probabilities as 16-bit steps of their logarithm."""
    logs = np.log10(np.maximum(probabilities, 10.0**_LOWEST))
    return np.rint(logs / _LOWEST * _STEPS).astype(np.uint16)


def find(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted number in an increasing sequence, or -1."""
    at = np.minimum(np.searchsorted(values, wanted), max(len(values) - 1, 0))
    return np.where(values[at] == wanted, at, -1) if len(values) else np.full(len(wanted), -1)


def relative_triples(pairs: np.ndarray, words: int, first_pair: np.ndarray, last_pair: np.ndarray) -> np.ndarray:
    """Keys of triples: the first pair, then the place of the last word among the middle word's successors."""
    starts = np.searchsorted(pairs, np.arange(words) * words)
    return first_pair * words + last_pair - starts[pairs[last_pair] // words]


class NgramTrie:
    """Smoothed probabilities of words after none, one or two words, in a mapped file.

    Words are numbered from 0. ``pairs`` are increasing keys ``first * words + second``;
    ``triples`` are increasing keys from ``relative_triples``. Each comes with its
    probabilities.
    """

    def __init__(
        self, single: np.ndarray, pairs: np.ndarray, pair_p: np.ndarray, triples: np.ndarray, triple_p: np.ndarray
    ):
        self.words = len(single)
        levels = [encode_monotone(pairs), encode_monotone(triples), *(quantised(p).tobytes() for p in (single, pair_p, triple_p))]
        self.ends = np.cumsum([0, *map(len, levels)])
        with tempfile.TemporaryFile() as file:  # gone with the last reference to the map
            file.write(b"".join(levels))
            file.flush()
            self.map = np.memmap(file, np.uint8, "r")

    def _level(self, i: int) -> np.ndarray:
        return self.map[self.ends[i] : self.ends[i + 1]]

    def find_pairs(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Place of each pair of words, or -1. Queries in rising order are fastest."""
        return find(decode_monotone(self._level(0)), first * self.words + second)

    def log10(self, word: np.ndarray, last: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """log10 probability of each word from the longest context known.

        ``last`` is the place of the pair that ends with the word, ``before`` that of the
        pair of words before it; -1 where unknown.
        """
        single, pair_p, triple_p = (np.frombuffer(self._level(i), np.uint16) for i in (2, 3, 4))
        steps = single[word]
        steps[last >= 0] = pair_p[last[last >= 0]]
        if before is not None:
            pairs, triples = decode_monotone(self._level(0)), decode_monotone(self._level(1))
            both = np.flatnonzero((last >= 0) & (before >= 0))
            found = find(triples, relative_triples(pairs, self.words, before[both], last[both]))
            steps[both[found >= 0]] = triple_p[found[found >= 0]]
        return steps * (_LOWEST / _STEPS)
