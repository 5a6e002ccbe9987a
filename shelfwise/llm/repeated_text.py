"""Removing passages that repeat across a corpus, with merged Burrows-Wheeler transforms.

Every byte covered by a string of ``LENGTH`` bytes that also starts earlier in the
corpus is removed. Sorting all suffixes of a corpus is out of reach, so only text
that can repeat is indexed:

1. Each window of ``LENGTH`` bytes is named by the smallest hash of its 32-byte
   grams. Equal windows have equal names, and neighbouring windows mostly share
   one, so a text falls into short segments.
2. A bitmap of fixed size marks names met at least twice. Other segments are
   unique and go no further.
3. Equal segments collapse to their first occurrence, by hash and place alone. The
   texts of names with several distinct segments then meet in one task. They are indexed in shards; the shards' transforms are
   merged by refining their interleave, one block of ``STEP`` bytes a round. After
   five rounds, rows whose common prefix reaches ``LENGTH`` bytes are neighbours, and
   all but the earliest of them repeat.
4. Names with more than ``crowd`` distinct segments would not fit in a task. Their
   windows are compared one by one in a grouped aggregate instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import map_batches, read, stored, text_bytes

LENGTH = 100
STEP = 20  # bytes per symbol of the transforms
GRAM = 32
GRAMS = LENGTH - GRAM + 1  # in a window
RUN = GRAMS  # most windows in a segment; longer runs repeat their smallest gram. It spans at most eight symbols
FILTER_BITS = 28  # one bit per name hash: 32 MB
PIECE_BITS = 20
SHARD = 1_000
PACK = 4_000
CROWD = 50_000

_rng = np.random.default_rng(20240615)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_MIX = _rng.integers(1, 1 << 63, 8, dtype=np.uint64) | np.uint64(1)


def _rolling(raw: np.ndarray, length: int) -> np.ndarray:
    """64-bit hash of the ``length`` bytes from each position, by doubling."""
    powers, h, size = [(1, _BYTE[raw])], None, 1
    while size * 2 <= length:
        last = powers[-1][1]
        powers.append((size * 2, last[:-size] * _MIX[size.bit_length() - 1] + last[size:]))
        size *= 2
    done = 0
    for size, part in reversed(powers):
        if length - done >= size:
            h = part if h is None else h[: len(raw) - done - size + 1] * _MIX[6] + part[done:]
            done += size
    h = (h ^ (h >> np.uint64(31))) * _MIX[7]
    return h ^ (h >> np.uint64(29))


def segments(text: bytes, grams_of: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(name, start, windows) of the runs of windows that share a name.

    ``grams_of``: the text's rolling gram hashes, where they are known already.
    """
    if len(text) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    low, width, grams = grams_of, 1, GRAMS
    if low is None:
        low = _rolling(np.frombuffer(text, np.uint8), GRAM)
    while width * 2 <= grams:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < grams:
        low = np.minimum(low[: width - grams], low[grams - width :])
    starts = np.concatenate(([0], np.flatnonzero(low[1:] != low[:-1]) + 1))
    sizes = np.diff(np.append(starts, len(low)))
    if sizes.max() > RUN:
        cuts = -(-sizes // RUN)
        nth = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        starts, ends = np.repeat(starts, cuts) + nth * RUN, np.repeat(starts + sizes, cuts)
        sizes = np.minimum(ends - starts, RUN)
    return low[starts], starts, sizes


def _slots(names: np.ndarray) -> np.ndarray:
    """Bitmap slots; names are smallest hashes, so they are mixed again to spread them."""
    return ((names * _MIX[5]) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _met(text: bytes) -> np.ndarray:
    """Names of the segments of a text; once more for those that can repeat within themselves.

    Two equal windows in one segment need its smallest gram at two places.
    """
    if len(text) < LENGTH:
        return np.zeros(0, np.uint64)
    grams = _rolling(np.frombuffer(text, np.uint8), GRAM)
    names, starts, sizes = segments(text, grams)
    grams = np.append(grams, np.zeros(RUN, np.uint64))
    again = [names]
    for i in range(0, len(names), 4_096):
        part, span = names[i : i + 4_096, None], np.arange(RUN + GRAMS - 1)
        inside = span < (sizes[i : i + 4_096] + GRAMS - 1)[:, None]
        equal = (grams[starts[i : i + 4_096, None] + span] == part) & inside
        again.append(part[equal.sum(axis=1) > 1, 0])
    return np.concatenate(again)


def _packed(slots: np.ndarray) -> pa.RecordBatch:
    """Ascending slots as one row per piece of the bitmap."""
    piece = 1 << PIECE_BITS
    cuts = np.searchsorted(slots, np.arange(0, (1 << FILTER_BITS) + 1, piece))
    low = (slots % piece).astype(np.uint32)
    rows = [(i, low[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    pieces, packed = list(zip(*rows)) or [()] * 2
    return pa.RecordBatch.from_arrays([pa.array(pieces, pa.int32()), pa.array(packed, pa.binary())], ["piece", "slots"])


def _bitmap(packed: DataFrame, least: int) -> np.ndarray:
    """Bitmap of the slots that occur at least ``least`` (1 or 2) times."""
    piece = 1 << PIECE_BITS

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, seen = None, np.zeros(piece, np.uint8)

        def marked() -> pa.RecordBatch:
            bits = np.packbits(seen >= least).tobytes()
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([bits])], ["piece", "bits"])

        for batch in batches:
            for number, slots in zip(batch.column(0).to_pylist(), batch.column(1)):
                if number != current:
                    if current is not None:
                        yield marked()
                    current, seen = number, np.zeros(piece, np.uint8)
                slot, n = np.unique(np.frombuffer(slots.as_py(), np.uint32), return_counts=True)
                seen[slot] = np.minimum(seen[slot] + n, 2)
        if current is not None:
            yield marked()

    dealt = packed.repartition("piece").sortWithinPartitions("piece")
    bitmap = np.zeros(((1 << FILTER_BITS) // piece, piece // 8), np.uint8)
    for number, bits in map_batches(dealt, combine, "piece int, bits binary").collect():
        bitmap[number] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def _marked(bitmap: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (bitmap[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1


def _repeated_names(docs: DataFrame) -> np.ndarray:
    """Bitmap of name hashes met at least twice in the corpus."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [_met(text) for text in batch.column(0).to_pylist()]
            slot, n = np.unique(_slots(np.concatenate([*names, np.zeros(0, np.uint64)])), return_counts=True)
            yield _packed(np.repeat(slot, np.minimum(n, 2)))

    return _bitmap(map_batches(docs.select("text"), slots, "piece int, slots binary"), 2)


_PLACE = ["name", "content", "doc_id", "start", "windows", "inner", "copy"]


def _candidates(docs: DataFrame) -> DataFrame:
    """Places of segments that may repeat, without their text.

    ``content`` hashes the text, ``inner`` marks segments that may repeat within themselves,
    and ``copy`` marks later copies within one batch, which need no further look.
    """
    sent = docs.sparkSession.sparkContext.broadcast(_repeated_names(docs))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                names, starts, sizes = segments(text)
                keep = _marked(sent.value, _slots(names))
                for name, start, size in zip(names[keep].view(np.int64).tolist(), starts[keep].tolist(), sizes[keep].tolist()):
                    part = text[start : start + size + LENGTH - 1]
                    content = int.from_bytes(hashlib.blake2b(part, digest_size=8).digest(), "little", signed=True)
                    rows.append((name, content, doc_id, start, size, _may_repeat(part)))
            table = np.array(rows, np.int64).reshape(-1, 6)
            table = table[np.lexsort((table[:, 3], table[:, 2], table[:, 1], table[:, 0]))]
            copy = np.zeros(len(table), bool)
            copy[1:] = (table[1:, :2] == table[:-1, :2]).all(axis=1)
            columns = [pa.array(table[:, i]) for i in range(5)] + [pa.array(table[:, 5] == 1), pa.array(copy)]
            yield pa.RecordBatch.from_arrays(columns, _PLACE)

    kind = "name long, content long, doc_id long, start long, windows long, inner boolean, copy boolean"
    return stored(map_batches(docs.select("doc_id", "text"), cut, kind), "segments")


def _settle(found: DataFrame) -> DataFrame:
    """Tell copies from first occurrences: ``doc_id``, ``start``, ``windows`` and ``open``.

    Rows of one name stream by in order of content and place. A later row of
    equal content is a copy. A first one stays open when its name has other
    contents too, or when it may repeat within itself; others are dropped.
    """
    names = ["doc_id", "start", "windows", "open"]

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, waiting = None, None  # last (name, content); the only first occurrence of the current name so far
        for batch in batches:
            if not batch.num_rows:
                continue
            table = np.stack([batch.column(i).to_numpy() for i in range(5)], axis=1)
            inner = batch.column(5).to_numpy(zero_copy_only=False)
            before = np.concatenate([[last if last is not None else ~table[0, :2]], table[:-1, :2]])
            new_name = table[:, 0] != before[:, 0]
            first = new_name | (table[:, 1] != before[:, 1])
            at = np.flatnonzero(first)
            opened = inner[at] | ~new_name[at] | np.append(~new_name[at[1:]], False)[: len(at)]
            rows = [table[~first, 2:], table[at[opened], 2:]]
            if len(at):
                if waiting is not None and not new_name[at[0]]:
                    rows.append(waiting)
                waiting = table[at[-1:], 2:] if new_name[at[-1]] and not opened[-1] else None
            last = table[-1, :2]
            out = np.concatenate(rows)
            still = np.arange(len(out)) >= len(rows[0])
            yield pa.RecordBatch.from_arrays([*(pa.array(out[:, i]) for i in range(3)), pa.array(still)], names)

    dealt = found.where("not copy").drop("copy").repartition("name")
    dealt = dealt.sortWithinPartitions("name", "content", "doc_id", "start")
    return stored(map_batches(dealt, stream, "doc_id long, start long, windows long, open boolean"), "settled")


def _place_slots(doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    h = (doc_id.astype(np.uint64) * _MIX[0]) ^ (start.astype(np.uint64) * _MIX[1])
    return _slots(h ^ (h >> np.uint64(32)))


def _open_segments(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Name, place and text of the segments at the given places.

    Places are sent as a bitmap; the few others that share a bit are copies or
    lone segments, which do not change the result.
    """

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _packed(np.unique(_place_slots(*(c.to_numpy() for c in batch.columns))))

    packed = map_batches(places.select("doc_id", "start"), slots, "piece int, slots binary")
    sent = docs.sparkSession.sparkContext.broadcast(_bitmap(packed, 1))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                names, starts, sizes = segments(text)
                keep = _marked(sent.value, _place_slots(np.full(len(starts), doc_id), starts))
                for name, start, size in zip(names[keep].view(np.int64).tolist(), starts[keep].tolist(), sizes[keep].tolist()):
                    rows.append((name, doc_id, start, text[start : start + size + LENGTH - 1]))
            columns = list(zip(*rows)) or [()] * 4
            types = [pa.int64()] * 3 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["name", "doc_id", "start", "text"])

    return stored(map_batches(docs.select("doc_id", "text"), cut, "name long, doc_id long, start long, text binary"), "open")


def _order(key: np.ndarray) -> np.ndarray:
    """Stable sorting order; small keys carry their position, which plain sorting handles faster."""
    bits = len(key).bit_length()
    if not len(key) or key.min() < 0 or int(key.max()).bit_length() + bits > 63:
        return np.argsort(key, kind="stable")
    return np.sort((key << bits) | np.arange(len(key))) & ((1 << bits) - 1)


def _ranks(key: np.ndarray) -> np.ndarray:
    """Dense ranks from 1 of integer keys."""
    order = _order(key)
    ranks = np.empty(len(key), np.int64)
    ranks[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]] - 1) != 0)
    return ranks


def _suffix_order(symbols: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Sorting order of one shard's suffixes, ends of strings first."""
    span = max(len(symbols), int(symbols.max(initial=0))) + 2  # symbols are numbered over all shards
    rank, step = symbols, following
    for _ in range(3):  # eight symbols: whole strings
        rank = _ranks(rank * span + np.where(symbols > 0, rank[step], 0))
        step = np.where(symbols[step] > 0, following[step], step)
    return _order((symbols > 0) * span + rank)


def merged_classes(symbols: np.ndarray, following: np.ndarray, shard: np.ndarray, rounds: int) -> np.ndarray:
    """Number the suffixes so that those alike in their first ``rounds`` symbols share a number.

    ``symbols[i]`` (0: end of string) heads suffix ``i``, and ``following[i]`` is the next
    suffix of its string. ``shard`` is ascending. Each shard's suffixes are sorted once, by themselves.
    The shards are then merged from their transforms alone: starting from the
    shards one after another, every round deals the rows out by their preceding
    symbol, which refines the interleave by one symbol. Ends of strings keep
    their place.
    """
    n = len(symbols)
    cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), n]
    order = np.concatenate([a + _suffix_order(symbols[a:b], following[a:b] - a) for a, b in zip(cuts, cuts[1:])])
    before = np.zeros(n, np.int64)  # the symbol that precedes a suffix; 0 at the start of a string
    inner = symbols > 0
    before[following[inner]] = symbols[inner]
    transform, ends = before[order], shard[~inner]
    interleave, start = shard.copy(), np.zeros(n, bool)
    for _ in range(rounds):
        rows = _order(interleave)
        preceding = np.empty(n, np.int64)
        preceding[rows] = transform
        dealt = _order(preceding)
        group, head = np.cumsum(start)[dealt], preceding[dealt]
        interleave = interleave[dealt]
        interleave[: len(ends)] = ends
        start = np.concatenate(([False], (head[1:] != head[:-1]) | (group[1:] != group[:-1])))
        start[: len(ends) + 1] = True
    classes = np.empty(n, np.int64)
    classes[order] = np.cumsum(start)[_order(interleave)]
    return classes


def repeated_windows(texts: list[bytes]) -> list[np.ndarray]:
    """For each segment, which of its windows also start earlier in the list."""
    sizes = np.array([len(t) for t in texts])
    raw = np.frombuffer(b"".join(texts) + bytes(STEP), np.uint8)
    blocks = _ranks(_rolling(raw, STEP).view(np.int64))
    # One row per byte that heads a whole block, and STEP ends per segment.
    first = np.cumsum(sizes + 1) - sizes - 1
    n = int((sizes + 1).sum())
    owner = np.repeat(np.arange(len(texts)), sizes + 1)
    at = np.arange(n) - first[owner]
    whole = at + STEP <= sizes[owner]
    symbols = np.where(whole, blocks[np.minimum(at + (np.cumsum(sizes) - sizes)[owner], len(blocks) - 1)], 0)
    following = np.where(whole, np.arange(n) + STEP, np.arange(n))
    classes = merged_classes(symbols, following, owner // SHARD, LENGTH // STEP)
    window = np.flatnonzero(at + LENGTH <= sizes[owner])
    again = np.ones(n, bool)
    again[window[np.unique(classes[window], return_index=True)[1]]] = False
    return [again[a : a + size - LENGTH + 1] for a, size in zip(first, sizes)]


def _runs(again: np.ndarray) -> np.ndarray:
    """[from, to) of the runs of true values, as rows."""
    return np.flatnonzero(np.diff(np.concatenate(([0], again.astype(np.int8), [0])))).reshape(-1, 2)


_RANGE = ["doc_id", "start", "end"]


def _may_repeat(text: bytes) -> bool:
    """Whether a lone segment can hold two equal windows: all its windows share the bytes searched for."""
    return text.find(text[RUN - 1 : LENGTH]) < RUN - 1


def _merge_repeats(distinct: DataFrame) -> DataFrame:
    """Byte ranges of first occurrences whose windows lie in an earlier, different segment."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        group: list[tuple] = []

        def close() -> None:
            """Keep the segments of one name, unless it has only one that cannot repeat."""
            if len(group) > 1 or group and _may_repeat(group[0][3]):
                held.extend(group)
            group.clear()

        def repeats() -> pa.RecordBatch:
            held.sort(key=lambda row: row[1:3])
            rows = [
                (doc_id, start + int(a), start + int(b) - 1 + LENGTH)
                for (_, doc_id, start, _), again in zip(held, repeated_windows([row[3] for row in held]))
                for a, b in _runs(again)
            ]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*rows)) or [()] * 3], _RANGE)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if group and row[0] != group[0][0]:
                    close()
                    if len(held) >= PACK:
                        yield repeats()
                        held.clear()
                group.append(row)
        close()
        if held:
            yield repeats()

    dealt = distinct.select("name", "doc_id", "start", "text").repartition("name").sortWithinPartitions("name")
    return map_batches(dealt, compare, "doc_id long, start long, end long")


def _compare_windows(distinct: DataFrame) -> DataFrame:
    """The same ranges for crowded names, window by window, with partial aggregation."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (hashlib.blake2b(text[i : i + LENGTH], digest_size=16).digest(), doc_id, start + i)
                for doc_id, start, text in zip(*(c.to_pylist() for c in batch.columns))
                for i in range(len(text) - LENGTH + 1)
            ]
            columns = list(zip(*rows)) or [()] * 3
            types = [pa.binary(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["window", "doc_id", "start"])

    windows = map_batches(distinct.select("doc_id", "start", "text"), explode, "window binary, doc_id long, start long")
    windows = stored(windows, "windows")
    first = windows.groupBy(F.col("window").alias("same")).agg(F.min(F.struct("doc_id", "start")).alias("first"))
    later = windows.join(stored(first, "first-windows"), F.col("window") == F.col("same"))
    later = later.where("doc_id <> first.doc_id or start <> first.start")
    return later.select("doc_id", "start", (F.col("start") + LENGTH).alias("end"))


def repeated_ranges(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Byte ranges (``doc_id``, ``start``, ``end``, overlapping) that also start earlier."""
    found = _candidates(docs)
    settled = _settle(found)
    copies = found.where("copy").select("doc_id", "start", "windows").unionByName(settled.where("not open").drop("open"))
    copies = copies.select("doc_id", "start", (F.col("start") + F.col("windows") - 1 + LENGTH).alias("end"))
    distinct = _open_segments(docs, settled.where("open"))
    names = distinct.groupBy(F.col("name").alias("crowded")).agg(F.count(F.lit(1)).alias("n"))
    names = stored(names.where(F.col("n") > crowd).select("crowded"), "crowded")
    same = F.col("name") == F.col("crowded")
    merged = _merge_repeats(distinct.join(names, same, "left_anti"))
    return copies.unionByName(merged).unionByName(_compare_windows(distinct.join(names, same, "left_semi")))


REPORT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"


def remove_repeats(docs: DataFrame, crowd: int = CROWD, with_text: bool = True) -> DataFrame:
    """Each document without the bytes that repeat from earlier text.

    One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept_sha256`` and, with ``with_text``, ``kept_text`` (characters cut in half are
    replaced). Repeats are judged on the input, by document id and position, and
    never span documents. Null text is empty. Ids are expected to be unique: rows
    sharing one are treated as one text seen twice. A row without id is returned
    whole. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    ranges = repeated_ranges(texts.where("doc_id is not null"), crowd)
    ranges = ranges.groupBy(F.col("doc_id").alias("cut_id")).agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
    )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, ends in zip(*(c.to_pylist() for c in batch.columns)):
                change = np.zeros(len(text) + 1, np.int64)
                np.add.at(change, np.minimum(np.array(starts or [], np.int64), len(text)), 1)
                np.add.at(change, np.minimum(np.array(ends or [], np.int64), len(text)), -1)
                gone = np.cumsum(change)[:-1] > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                shown = kept.decode("utf-8", "replace") if with_text else None
                rows.append((doc_id, len(text), int(gone.sum()), len(_runs(gone)), hashlib.sha256(kept).hexdigest(), shown))
            types = [pa.int64()] * 4 + [pa.string()] * 2
            columns = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 6, types)]
            yield pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in REPORT.split(", ")])

    joined = texts.join(ranges, F.col("doc_id") == F.col("cut_id"), "left").select("doc_id", "text", "starts", "ends")
    report = map_batches(joined, apply, REPORT)
    return report if with_text else report.drop("kept_text")


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """What repeats across the whole ``documents`` table."""
    return remove_repeats(read(spark, folder, "documents"), with_text=False)
