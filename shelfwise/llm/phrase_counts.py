"""Counts of word sequences in whole texts, added up per task before the shuffle.

Texts are cut into words once per pass. A task numbers the words it meets, so that
sequences are counted as integers; only distinct ones leave the task, as text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import map_batches

FILTER_BITS = 27  # 16 MB; marks frequent words, and still tells words apart with 10^8 of them
MAX_TOKENS = 3_000_000  # words counted together in a task, some 200 MB with their sorting
MAX_WORDS = 1_000_000  # different words numbered at a time
_CHUNK = 1 << 21  # bytes split into words at a time
_BREAK = b"."
_LOWER = bytes.maketrans(bytes(range(65, 91)) + b",;:!?\n\x0b\x0c\r", bytes(range(97, 123)) + _BREAK * 9)

#: Seeds of a pass: for each language, phrases as tuples of words.
Seeds = dict[str, list[tuple[bytes, ...]]]


def _words(data: bytes) -> Iterator[list[bytes]]:
    """Lower-cased words of a text in order, with ``.`` wherever a piece ends."""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + _CHUNK)
        end = len(data) if end < 0 else end
        yield data[start:end].translate(_LOWER).replace(_BREAK, b" . ").split()
        start = end


class _Numbers(dict):
    """Numbers words in order of appearance; 0 stands for the end of a piece."""

    def __init__(self):
        super().__init__({_BREAK: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _slots(words: pa.Array) -> np.ndarray:
    return np.fromiter((zlib.crc32(w.as_py()) for w in words), np.int64, len(words)) & ((1 << FILTER_BITS) - 1)


def _joined(numbers: np.ndarray, base: int) -> np.ndarray:
    """One integer per row of word numbers; equal rows, and only they, have equal integers."""
    code = numbers[0]
    for column in numbers[1:]:
        if len(code) and int(code.max()) > (1 << 62) // base:
            code = np.unique(code, return_inverse=True)[1]
        code = code * base + column
    return code


class _Counter:
    """Counts phrases of ``size`` words over the texts given to it."""

    def __init__(self, size: int, frequent: np.ndarray | None, seeds: Seeds | None):
        self.size, self.frequent, self.seeds = size, frequent, seeds
        self.numbers, self.tokens, self.texts = _Numbers(), 0, {}

    def add(self, lang: str, data: bytes) -> None:
        parts = self.texts.setdefault(lang, [])
        for words in _words(data):
            parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
            self.tokens += len(words)
        parts.append(np.zeros(1, np.int64))

    def full(self) -> bool:
        return self.tokens > MAX_TOKENS or len(self.numbers) > MAX_WORDS

    def _seeded(self, lang: str, text: np.ndarray) -> np.ndarray:
        """For each place, whether a seed of this language starts there."""
        size, base = self.size - 1, len(self.numbers)
        get = self.numbers.get
        seeds = [ids for phrase in self.seeds.get(lang, ()) if None not in (ids := tuple(map(get, phrase)))]
        columns = np.array(seeds, np.int64).reshape(-1, size).T
        possible = np.ones(max(len(text) - size + 1, 0), bool)
        for i, column in enumerate(columns):
            known = np.zeros(base, bool)
            known[column] = True
            possible &= known[text[i : i + len(possible)]]
        places = np.flatnonzero(possible)
        here = np.stack([text[places + i] for i in range(size)])
        codes = _joined(np.concatenate([columns, here], axis=1), base)
        starts = np.zeros(len(text) + 1, bool)
        starts[places[np.isin(codes[len(seeds) :], codes[: len(seeds)])]] = True
        return starts

    def flush(self) -> Iterator[pa.RecordBatch]:
        words = pa.array(list(self.numbers), pa.binary())
        kept = np.ones(len(words), bool)
        if self.frequent is not None:
            slots = _slots(words)
            kept = (self.frequent[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
        kept[0] = False
        for lang, parts in self.texts.items():
            text = np.concatenate(parts)
            ends = max(len(text) - self.size + 1, 0)
            inside = kept[text]
            whole = np.ones(ends, bool)
            for i in range(self.size):
                whole &= inside[i : i + ends]
            if self.seeds is not None:
                starts = self._seeded(lang, text)
                whole &= starts[:ends] | starts[1 : ends + 1]
            places = np.flatnonzero(whole)
            codes = _joined(np.stack([text[places + i] for i in range(self.size)]), len(words))
            _, first, n = np.unique(codes, return_index=True, return_counts=True)
            for at in range(0, len(first), 200_000):
                rows = places[first[at : at + 200_000]]
                columns = [words.take(pa.array(text[rows + i])) for i in range(self.size)]
                phrase = pc.binary_join_element_wise(*columns, pa.scalar(b" ", pa.binary())) if self.size > 1 else columns[0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(rows), pa.string()), phrase.cast(pa.string()), pa.array(n[at : at + 200_000])],
                    ["lang", "phrase", "a"],
                )
        self.numbers, self.tokens, self.texts = _Numbers(), 0, {}


def count_phrases(
    texts: DataFrame, size: int, frequent: np.ndarray | None = None, seeds: Seeds | None = None
) -> DataFrame:
    """``lang``, ``phrase`` (words joined by blanks) and ``a``, its occurrences within pieces.

    ``texts`` has ``lang`` and binary ``text``. ``frequent`` (from ``frequent_words``)
    leaves out phrases with a rare word; ``seeds`` leaves only phrases that start or
    end with a seed one word shorter.
    """
    sent = texts.sparkSession.sparkContext.broadcast((frequent, seeds))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter(size, *sent.value)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counter.add(lang, text.as_py())
                if counter.full():
                    yield from counter.flush()
        yield from counter.flush()

    counted = map_batches(texts.select("lang", "text"), count, "lang string, phrase string, a long")
    return counted.groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def frequent_words(words: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that marks each ``phrase`` of one word (and some others)."""
    slot = F.crc32(F.col("phrase").cast("binary")) % (1 << FILTER_BITS)
    marks = words.select(slot.alias("slot")).groupBy(F.expr("slot div 8").alias("byte"))
    found = marks.agg(F.bit_or(F.expr("shiftleft(1, cast(slot & 7 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    bitmap[found["byte"].to_numpy()] = found["bits"].to_numpy()
    return bitmap
