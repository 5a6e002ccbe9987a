"""Finding benchmark questions and answers inside training documents.

Texts are compared as words: ASCII letters and digits and every other
non-ASCII character, lower-cased (A-Z). Each run of ``window`` consecutive words
of a benchmark item is a pattern. One Aho-Corasick automaton over all patterns
reads each document once; matches are mapped back to words and to character
offsets of the original text.

The benchmark is a stated test set and is sent to the workers, each of which builds
the automaton once. It takes some kilobytes of memory per pattern.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.common import map_batches, read, text_bytes

WINDOW = 10

#: Bytes of words as they are compared; every other ASCII byte separates words.
_FOLD = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """The compared words of a UTF-8 text."""
    return text.translate(_FOLD).split()


def _patterns(items: list[tuple[str, bytes]], window: int) -> list[tuple[str, int, tuple[str, ...]]]:
    """(pattern, its words, ids of the items that hold it), in first-seen order."""
    found: dict[str, tuple[int, dict[str, None]]] = {}
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(len(words) - window, 0) + 1 if words else 0):
            part = words[i : i + window]
            pattern = f" {b' '.join(part).decode('latin-1')} "
            found.setdefault(pattern, (len(part), {}))[1][item_id] = None
    return [(pattern, n, tuple(ids)) for pattern, (n, ids) in found.items()]


_BUILT: dict[str, object] = {}


def _automaton(key: str, patterns: list[tuple[str, int, tuple[str, ...]]]):
    """The worker's automaton over all patterns; that of the last benchmark is kept."""
    if key not in _BUILT:
        import ahocorasick

        _BUILT.clear()
        automaton = ahocorasick.Automaton()
        for pattern, n, ids in patterns:
            automaton.add_word(pattern, (n, ids))
        automaton.make_automaton()
        _BUILT[key] = automaton
    return _BUILT[key]


def _spans(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Character ranges of the original text that hold runs of hit words."""
    raw = np.frombuffer(text, np.uint8)
    inside = np.frombuffer(text.translate(_FOLD), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    chars = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    runs = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0]))))
    return [
        {"start": int(chars[starts[a]]), "end": int(chars[ends[b - 1]])} for a, b in zip(runs[::2], runs[1::2])
    ]


REPORT = (
    "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
    "items array<string>, spans array<struct<start:int,end:int>>"
)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document with the benchmark passages it holds.

    ``n_words``, ``n_hit`` (words inside a match), ``n_items`` and ``items``
    (items with a match, ids sorted as text), ``items_sha256`` (of those ids,
    comma-joined), ``contaminated``, and ``spans`` (character ranges of the
    original text). An item of fewer than ``window`` words is one pattern; items
    and documents without words match nothing. Null text has no words, a null
    item id is reported as empty text. Repeated rows are each reported. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    items = [
        ("" if r[0] is None else str(r[0]), bytes(r[1]))
        for r in benchmark.select("item_id", text_bytes("text")).toLocalIterator()
    ]
    patterns = _patterns(items, window)
    sent, name = spark.sparkContext.broadcast(patterns), uuid.uuid4().hex

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            hits: list[dict[int, int]] = [{} for _ in texts]
            held: list[set[str]] = [set() for _ in texts]
            counts = [0] * len(texts)
            automaton = _automaton(name, sent.value) if sent.value else None
            for i, text in enumerate(texts):
                words = words_of(text)
                counts[i] = len(words)
                if not words or automaton is None:
                    continue
                line = b" " + b" ".join(words) + b" "
                for end, (n, ids) in automaton.iter(line.decode("latin-1")):
                    hits[i][end] = max(n, hits[i].get(end, 0))
                    held[i].update(ids)
            rows = []
            for doc_id, text, n_words, ends, ids in zip(batch.column(0).to_pylist(), texts, counts, hits, held):
                n_hit, spans = 0, []
                if ends:
                    line = np.frombuffer(b" " + b" ".join(words_of(text)) + b" ", np.uint8)
                    last = np.searchsorted(np.flatnonzero(line == 32), np.fromiter(ends, np.int64))
                    cover = np.zeros(n_words + 1, np.int64)
                    np.add.at(cover, last - np.fromiter(ends.values(), np.int64), 1)
                    np.add.at(cover, last, -1)
                    hit = (np.cumsum(cover)[:-1] > 0).astype(np.int8)
                    n_hit, spans = int(hit.sum()), _spans(text, hit)
                names = sorted(ids)
                digest = hashlib.sha256(",".join(names).encode()).hexdigest()
                rows.append((doc_id, n_words, n_hit, len(names), digest, n_hit > 0, names, spans))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * len(_TYPES), _TYPES)], names=_NAMES
            )

    return map_batches(docs.select("doc_id", text_bytes("text").alias("text")), scan, REPORT)


_NAMES = [part.strip().split(" ")[0] for part in REPORT.split("struct")[0].split(", ")]
_TYPES = [
    pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.list_(pa.string()),
    pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
]


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage; all columns stay."""
    found = contamination(docs, benchmark).where("contaminated").select("doc_id").distinct()
    gone = found.withColumnRenamed("doc_id", "_gone_id")
    return docs.join(gone, docs["doc_id"] == gone["_gone_id"], "left_anti")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages inside the whole ``documents`` table."""
    return contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
