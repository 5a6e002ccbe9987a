"""Packing tokenised documents into fixed windows by best-fit decreasing.

A document is its token ids and one end id. Documents longer than a window are
first cut into full windows; what remains is placed, longest first, into the
open window with the least room that still fits. A segment tree over the
remaining room finds that window in a few steps.

Pieces are dealt by hash to groups of about ``group_pieces``, each packed in one
task; a group leaves at most a few windows unfilled, so padding stays small and
no task grows with the corpus.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import map_batches, read, stored
from shelfwise.llm.token_ids import token_ids, tokenizer_path

WINDOW = 4096
END_ID = 2
GROUP_PIECES = 50_000


class OpenWindows:
    """Open windows by remaining room, with the tightest fit found in a segment tree."""

    def __init__(self, window: int):
        self.base = 1 << window.bit_length()
        self.filled = [0] * (2 * self.base)  # open windows below each node
        self.at: list[list[int]] = [[] for _ in range(window + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.base
        while node:
            self.filled[node] += change
            node >>= 1

    def put(self, room: int, number: int) -> None:
        """Open a window again with ``room`` left; full windows are closed."""
        if room:
            self.at[room].append(number)
            self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Take the window with the least room of at least ``size``: (room, number)."""
        node = size + self.base
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.base:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.base
        self._count(room, -1)
        return room, self.at[room].pop()


def best_fit_decreasing(sizes: Iterable[int], window: int = WINDOW) -> list[tuple[int, int]]:
    """(window number, offset) for each size, in the order given; sizes are 1 to ``window``."""
    sizes = list(sizes)
    placed: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    free, opened = OpenWindows(window), 0
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = free.take(sizes[i])
        if found is None:
            found, opened = (window, opened), opened + 1
        room, number = found
        placed[i] = (number, window - room)
        free.put(room - sizes[i], number)
    return placed


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Tokenise whole texts and cut them into pieces of at most one window."""
    end = array("I", [end_id]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(tokenizer)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = memoryview(encoder.encode(text.as_py()) + end)
                total = len(ids) // 4
                for start in range(0, total, window):
                    part = ids[4 * start : 4 * (start + window)]
                    rows.append((doc_id, start, len(part) // 4, zlib.crc32(part), total))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            )

    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    return map_batches(docs.select(F.col("doc_id").cast("long"), text), cut, PIECES)


def pack(
    docs: DataFrame,
    tokenizer: str,
    window: int = WINDOW,
    end_id: int = END_ID,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Place every token of every document in a sequence of at most ``window`` tokens.

    One row per piece: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``
    (gapless from 0 in each sequence). Null and empty texts are one end id.
    Rows repeating an id are packed as documents of their own; a null id is
    carried along. Other columns are ignored; an empty table gives no pieces.
    """
    cut = stored(pieces(docs, tokenizer, window, end_id), "pieces")
    groups = cut.count() // group_pieces + 1

    def place(frame):
        spots = best_fit_decreasing(frame["length"].tolist(), window)
        first = int(frame["pack_group"].iloc[0]) << 32 if len(frame) else 0
        frame["sequence_id"] = [first + number for number, _ in spots]
        frame["offset"] = [offset for _, offset in spots]
        return frame.drop(columns="pack_group")

    spread = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups))
    return (
        cut.withColumn("pack_group", spread)
        .groupBy("pack_group")
        .applyInPandas(place, f"{PIECES}, sequence_id long, offset long")
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packing plan of the whole ``documents`` table into windows of 4096 tokens."""
    return pack(read(spark, folder, "documents"), tokenizer_path())
