"""Near-duplicate groups by MinHash bands, sequential Bayesian pruning and exact checks.

A document is its set of 5-word shingles; two documents are linked when their
sets overlap by at least 75 % (Jaccard). The steps:

1. Equal sets are collapsed to one representative first, so exact copies never
   form pairs.
2. ``BANDS`` bands of ``ROWS`` MinHash values put likely pairs in one bucket; at 75 %
   a pair misses all of them 5 times in a million.
3. Every member of a bucket is paired with the bucket's smallest id only. That
   gives as many pairs as members, and joins large groups of copies at once.
4. A pair's signatures are compared batch by batch. It is dropped as soon as the
   posterior probability of reaching 75 % falls below ``MISS``; survivors are checked
   on their full shingle sets.
5. Buckets whose members still lie in different components are compared in full
   across components, in blocks of bounded size, and pass the same two checks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import map_batches, read, stored, text_bytes
from shelfwise.llm.components import connected_components

SHINGLE = 5
PERCENT = 75
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
BATCH = 16  # signature values compared at a time
MISS = 1e-4
BLOCK_ROWS = 2_048

_rng = np.random.default_rng(20240501)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_MIX = _rng.integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)
_A = _rng.integers(1, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
_B = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint32)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_STEP = 0x9E3779B97F4A7C15
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64."""
    steps = [np.full(1 << bits, x, np.uint64) for x in (_STEP, pow(_STEP, -1, 1 << 64))]
    for s in steps:
        s[0] = 1
    return np.multiply.accumulate(steps[0]), np.multiply.accumulate(steps[1])


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX[14]
    return h ^ (h >> np.uint64(29))


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the 5-word shingles of a UTF-8 text.

    Words are runs without ASCII white space, A-Z in lower case. Fewer than five
    words are one shingle; no words give none.
    """
    raw = np.frombuffer(text.translate(_LOWER), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _BLANK[raw], [True])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(max(16, int(len(raw)).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[raw] * up[: len(raw)])))
    words = _mix((sums[ends] - sums[starts]) * down[starts])
    n = min(len(words), SHINGLE)
    h = np.full(len(words) - n + 1, _MIX[15] * np.uint64(n), np.uint64)
    for i in range(n):
        h += words[i : len(words) - n + 1 + i] * _MIX[i]
    return np.unique(_mix(h))


def min_hashes(found: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``HASHES`` hash functions over the shingles."""
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    x = (found >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(x), 512):
        low = np.minimum(low, (x[i : i + 512, None] * _A + _B).min(axis=0))
    return low


def sketches(docs: DataFrame) -> DataFrame:
    """Per document: set size, a key equal for equal sets, signature bytes and band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _MIX[:ROWS]
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found = shingles(text.as_py())
                low = min_hashes(found)
                bands = _mix((low.reshape(BANDS, ROWS) * weights).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))
                key = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                rows.append((len(found), key, (low >> np.uint32(8)).astype(np.uint8).tobytes(), bands.view(np.int64)))
            n, keys, signatures, bands = list(zip(*rows)) or [()] * 4
            columns = [
                batch.column(0), pa.array(n, pa.int64()), pa.array(keys, pa.binary()),
                pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "signature", "bands"])

    kind = "doc_id long, n_shingles long, set_key binary, signature binary, bands array<long>"
    return map_batches(docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")), sketch, kind)


@lru_cache(maxsize=4)
def least_matches(miss: float = MISS, percent: int = PERCENT) -> tuple[int, ...]:
    """After each batch, the fewest equal signature bytes that keep a pair in play.

    With a flat prior on the similarity, fewer matches put the posterior
    probability of reaching ``percent`` below ``miss``. Unequal MinHash values share
    a byte once in 256.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    match = s + (1 - s) / 256
    least = []
    for n in range(BATCH, HASHES + 1, BATCH):
        for k in range(n + 1):
            like = k * np.log(match) + (n - k) * np.log1p(-match)
            like = np.exp(like - like.max())
            if like[s >= percent / 100].sum() >= miss * like.sum():
                break
        least.append(k)
    return tuple(least)


def plausible(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Positions of the rows of two signature matrices that survive every batch."""
    left, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for i, least in enumerate(least_matches()):
        part = slice(i * BATCH, (i + 1) * BATCH)
        matches = matches + (a[left, part] == b[left, part]).sum(axis=1)
        keep = matches >= least
        left, matches = left[keep], matches[keep]
    return left


def _matrix(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, HASHES)


def _prune(pairs: DataFrame, marks: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) whose signatures leave a link plausible."""

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = plausible(_matrix(batch.column(2)), _matrix(batch.column(3)))
            yield pa.RecordBatch.from_arrays([batch.column(i).take(pa.array(keep)) for i in (0, 1)], ["a", "b"])

    for side in ("a", "b"):
        signature = marks.select(F.col("doc_id").alias(f"id_{side}"), F.col("signature").alias(f"signature_{side}"))
        pairs = pairs.join(signature, F.col(side) == F.col(f"id_{side}")).drop(f"id_{side}")
    return map_batches(pairs.select("a", "b", "signature_a", "signature_b"), prune, "a long, b long")


def _verify(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs whose full shingle sets overlap by at least ``PERCENT``."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None
        for batch in batches:
            keep = []
            for a, text_a, text_b in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3)):
                if known is None or a != last:
                    last, known = a, shingles(text_a.as_py())
                other = shingles(text_b.as_py())
                both = len(np.intersect1d(known, other, assume_unique=True))
                keep.append(100 * both >= PERCENT * (len(known) + len(other) - both))
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(pa.array(keep, pa.bool_())) for i in (0, 1)], ["a", "b"])

    pairs = stored(pairs, "plausible")
    for side in ("b", "a"):
        text = docs.select(F.col("doc_id").cast("long").alias(f"id_{side}"), text_bytes().alias(f"text_{side}"))
        pairs = pairs.join(text, F.col(side) == F.col(f"id_{side}")).drop(f"id_{side}")
    return stored(map_batches(pairs.select("a", "b", "text_a", "text_b"), verify, "a long, b long"), "linked")


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Runs of rows that agree in the first ``keys`` integer columns."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        key = np.stack([batch.column(i).to_numpy() for i in range(keys)])
        cuts = [0, *(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            part = batch.slice(start, end - start)
            if held and part.num_rows and any(part.column(i)[0] != held[0].column(i)[0] for i in range(keys)):
                yield pa.Table.from_batches(held)
                held = []
            held += [part] if part.num_rows else []
    if held:
        yield pa.Table.from_batches(held)


def links_across(ids: np.ndarray, component: np.ndarray, marks: np.ndarray, texts: list) -> list[tuple[int, int]]:
    """One confirmed link for every document and foreign component that have any.

    Each document outside the largest component meets the later ones of other
    components. Pairs that the signatures leave plausible are checked in full.
    """
    names, place, sizes = np.unique(component, return_inverse=True, return_counts=True)
    order = np.argsort(place == sizes.argmax(), kind="stable")
    sets: dict[int, np.ndarray] = {}

    def shingled(row: int) -> np.ndarray:
        if row not in sets:
            sets[row] = shingles(texts[row].as_py())
        return sets[row]

    found = []
    for i, row in enumerate(order[: len(order) - int(sizes.max())]):
        later = order[i + 1 :]
        later = later[place[later] != place[row]]
        near = later[plausible(np.broadcast_to(marks[row], (len(later), HASHES)), marks[later])]
        if not len(near):
            continue
        own, others = shingled(row), [shingled(j) for j in near]
        joined, size = np.concatenate(others), np.array([len(x) for x in others])
        at = np.minimum(np.searchsorted(own, joined), len(own) - 1)
        both = np.add.reduceat((own[at] == joined).astype(np.int64), np.cumsum(size) - size)
        linked = near[100 * both >= PERCENT * (len(own) + size - both)]
        _, first = np.unique(place[linked], return_index=True)
        found += [(int(ids[row]), int(ids[j])) for j in linked[first]]
    return found


def _across(members: DataFrame) -> DataFrame:
    """Confirmed links between components that share a bucket, in blocks of bounded size.

    ``members``: ``band``, ``doc_id``, ``component``, ``signature``, ``text`` and ``parts``, the
    number of blocks that the bucket is cut into. Every two blocks meet in one
    group. Pairs never leave the task, only links do.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    spread = members.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    spread = spread.select(
        "band", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        "doc_id", "component", "signature", "text",
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, 3):
            ids, component = group.column(3).to_numpy(), group.column(4).to_numpy()
            found = links_across(ids, component, _matrix(group.column(5)), group.column(6))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

    dealt = spread.repartition("band", "low", "high").sortWithinPartitions("band", "low", "high")
    return stored(map_batches(dealt, compare, "a long, b long"), "linked")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Near-duplicate group of every document.

    Columns: ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (smallest
    doc_id reachable over links, itself included) and ``kept`` (the document with
    that id). Null, empty and blank texts have no shingles and no links. Rows that
    repeat an id are each returned; a null id is linked with nothing. Other columns
    are ignored.
    """
    marks = stored(sketches(docs), "sketches")
    shingled = marks.where("n_shingles > 0 and doc_id is not null")
    sets = stored(shingled.groupBy("set_key").agg(F.min("doc_id").alias("first_id")), "sets")
    firsts = sets.select("first_id")
    chosen = stored(
        shingled.join(firsts, F.col("doc_id") == F.col("first_id"), "left_semi")
        .select("doc_id", "signature", "bands")
        .dropDuplicates(["doc_id"]),
        "representatives",
    )

    banded = chosen.select(F.explode("bands").alias("band"), "doc_id")
    buckets = banded.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.count(F.lit(1)).alias("n"))
    buckets = stored(buckets.where("n > 1").withColumnRenamed("band", "bucket"), "buckets")
    members = stored(banded.join(buckets, F.col("band") == F.col("bucket")).drop("bucket"), "members")
    stars = members.where("doc_id <> pivot").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = _verify(_prune(stars, chosen), docs)
    labels = connected_components(links)

    # Buckets whose members lie in several components may hide links that no pivot showed.
    labelled = members.join(labels, F.col("doc_id") == F.col("node"), "left").select(
        "band", "doc_id", "pivot", "n", F.coalesce("component", "doc_id").alias("component")
    )
    labelled = stored(labelled, "labelled")
    open_buckets = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_buckets = stored(open_buckets.where("low < high").select(F.col("band").alias("open")), "open")
    left = labelled.where("doc_id <> pivot and n > 2").join(open_buckets, F.col("band") == F.col("open"), "left_semi")
    signature = chosen.select(F.col("doc_id").alias("id"), "signature")
    text = docs.select(F.col("doc_id").cast("long").alias("text_id"), text_bytes().alias("text"))
    left = left.join(signature, F.col("doc_id") == F.col("id")).join(text, F.col("doc_id") == F.col("text_id"))
    links = links.unionByName(_across(left.withColumn("parts", F.expr(f"cast(n div {BLOCK_ROWS} + 1 as int)"))))
    labels = connected_components(links)

    grouped = sets.join(labels, F.col("first_id") == F.col("node"), "left").select(
        F.col("set_key").alias("key"), F.coalesce("component", "first_id").alias("component")
    )
    grouped = stored(grouped, "set-groups")
    return marks.join(grouped, (F.col("set_key") == F.col("key")) & (F.col("n_shingles") > 0), "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group (the smallest id); all columns stay."""
    gone = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("_gone_id")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone_id"], "left_anti")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read(spark, folder, "documents"))
