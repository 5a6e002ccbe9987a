"""Language-model scores of texts: how likely each is, given the training texts.

The model is an interpolated trigram model over all training texts. It is never held in
one place. Texts are packed into blocks of bounded size, and each block asks for the
n-grams that it contains:

1. A block sends its distinct n-grams, as hashes, with their counts in its training texts.
2. Each range of hashes adds up the counts of all blocks and answers every block.
3. With the answers a block builds its own slice of the model, an Elias-Fano trie of
   smoothed probabilities, and scores its texts with it.

Ranges and blocks keep their size however large the corpus; there are only more of them.
Hashes of single words have 56 bits within a range, those of longer n-grams 40, so about
one longer n-gram in a million is taken for another.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import held_out, map_batches, read, stored, text_bytes
from shelfwise.llm.ngram_trie import NgramTrie, decode_monotone, encode_monotone, relative_triples

BLOCK_TOKENS = 1_000_000  # some 200 MB in a task
RANGE_TOKENS = 2_000_000  # of all blocks, per range of hashes
PRIOR = {2: 500.0, 3: 20.0}  # weight of the shorter context's probability, in occurrences
_KEY_BITS = {1: 56, 2: 40, 3: 40}
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_CHUNK = 1 << 21
_END = 0  # the number of the end token in every block
_BLOCK = (
    "block long, hashes binary, tokens binary, context int, origins array<long>, numbers array<int>, "
    "doc_ids array<long>, held_out array<boolean>, lengths array<int>, n_tokens long"
)


def pack(values: np.ndarray) -> bytes:
    """Numbers from 0 in the smallest type that holds them, compressed."""
    kind = np.min_scalar_type(int(values.max()) if len(values) else 0)
    planes = values.astype(kind).view(np.uint8).reshape(-1, kind.itemsize).T
    return kind.char.encode() + zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    kind = np.dtype(data[:1].decode())
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(kind.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1).astype(np.int64)


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class _Block:
    """Texts of one block; ``context`` holds up to two words before its first token."""

    def __init__(self, context: list[bytes]):
        self.id = int.from_bytes(os.urandom(8), "little") >> 1
        self.numbers = _Numbers({b"": _END})
        self.parts = [np.array([self.numbers[w] for w in context], np.int64)]
        self.context, self.size, self.docs = len(context), 0, []

    def add(self, origin: int, number: int, doc_id: int | None, out: bool, words: list[bytes]) -> None:
        self.parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
        self.size += len(words)
        if self.docs and self.docs[-1][:2] == (origin, number):
            words_before = self.docs.pop()[4]
        else:
            words_before = 0
        self.docs.append((origin, number, doc_id, out, words_before + len(words)))

    def row(self) -> pa.RecordBatch:
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.numbers), np.uint64, len(self.numbers))
        columns = [list(c) for c in zip(*self.docs)]
        values = [self.id, hashes.tobytes(), pack(np.concatenate(self.parts)), self.context, *columns, self.size]
        types = [pa.int64(), pa.binary(), pa.binary(), pa.int32(), *map(pa.list_, (pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.int32())), pa.int64()]
        names = [field.split()[0] for field in _BLOCK.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)


def _pieces(data: bytes) -> Iterator[list[bytes]]:
    """The lower-cased words of a text, then the end token, in lists of bounded length."""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + _CHUNK)
        end = len(data) if end < 0 else end
        yield data[start:end].translate(_LOWER).split()
        start = end
    yield [b""]


def blocks_of(docs: DataFrame, train: Column, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Pack whole texts into blocks of numbered words; longer texts go on in the next block."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, number = _Block([b""]), 0
        for batch in batches:
            for doc_id, out, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                origin, number = block.id, number + 1
                last: list[bytes] = [b""]
                for words in _pieces(text.as_py()):
                    for at in range(0, len(words), block_tokens):
                        some = words[at : at + block_tokens]
                        if block.size and block.size + len(some) > block_tokens:
                            yield block.row()
                            block = _Block(last)
                        block.add(origin, number, doc_id, out, some)
                        last = [*last, *some][-2:]
        if block.size:
            yield block.row()

    rows = docs.select(F.col("doc_id").cast("long"), (~train).alias("held_out"), text_bytes().alias("text"))
    return map_batches(rows, build, _BLOCK)


class _Grams:
    """Distinct n-grams of a block, their hashes and their place in every text."""

    def __init__(self, block: dict, range_bits: int):
        self.hashes = np.frombuffer(block["hashes"], np.uint64)
        self.words, self.tokens = len(self.hashes), unpack(block["tokens"])
        self.range_bits, start, t = range_bits, block["context"], self.tokens
        self.third, second = t[start:], t[start - 1 : -1]
        self.pairs, ending_here = np.unique(t[:-1] * self.words + t[1:], return_inverse=True)
        self.pair_of = ending_here[start - 1 :]
        # A token has two words before it unless its text, or the task's first block, starts with the second.
        self.with_two = np.flatnonzero((second != _END) & (np.arange(len(second)) + start >= 2))
        triples = ending_here[self.with_two + start - 2] * len(self.pairs) + self.pair_of[self.with_two]
        self.triples, self.triple_of = np.unique(triples, return_inverse=True)

    def counts(self, size: int, train: np.ndarray) -> np.ndarray:
        """Occurrences of each n-gram in training texts."""
        places, number = {
            1: (self.third, self.words),
            2: (self.pair_of, len(self.pairs)),
            3: (self.triple_of, len(self.triples)),
        }[size]
        return np.bincount(places, train[self.with_two] if size == 3 else train, number).astype(np.int64)

    def keys(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Order of the n-grams by range and hash; then their ranges and keys in that order."""
        h = self.hashes
        if size > 1:
            second = h[self.pairs % self.words]
            h = _mixed(h[self.pairs // self.words], second)
        if size > 2:
            h = _mixed(h[self.triples // len(self.pairs)], second[self.triples % len(self.pairs)])
        order = np.argsort(h)
        h = h[order]
        ranges = (h >> np.uint64(63 - self.range_bits) >> np.uint64(1)).astype(np.int64)
        keys = (h << np.uint64(self.range_bits) >> np.uint64(64 - _KEY_BITS[size])).astype(np.int64)
        return order, ranges, keys


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = (a ^ (a >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _train_flags(block: dict) -> np.ndarray:
    return np.repeat(~np.array(block["held_out"], bool), block["lengths"]).astype(np.float64)


def _asked(blocks: DataFrame, range_bits: int) -> DataFrame:
    """What each block asks of each range: keys of its n-grams and their counts in the block."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                grams, train = _Grams(block, range_bits), _train_flags(block)
                for size in (1, 2, 3):
                    order, ranges, keys = grams.keys(size)
                    if not len(keys):
                        continue
                    counts = grams.counts(size, train)[order]
                    found, starts = np.unique(ranges, return_index=True)
                    ends = [*starts[1:], len(ranges)]
                    rows = [(encode_monotone(keys[a:b]), pack(counts[a:b])) for a, b in zip(starts, ends)]
                    columns = [[block["block"]] * len(found), [size] * len(found), found, *map(list, zip(*rows))]
                    types = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, types)], ["block", "size", "range", "keys", "counts"]
                    )

    return map_batches(blocks, ask, "block long, size int, range long, keys binary, counts binary")


def _answered(asked: DataFrame) -> DataFrame:
    """Counts over all blocks, per block in the order of its keys.

    Ranges of single words also report, under no block, all training tokens and how
    many of them are different.
    """

    def answer(table: pa.Table) -> pa.Table:
        blocks, size, at = table["block"].to_pylist(), table["size"][0].as_py(), table["range"][0].as_py()
        keys = [decode_monotone(k.as_py()) for k in table["keys"]]
        _, which = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(which, np.concatenate([unpack(c.as_py()) for c in table["counts"]])).astype(np.int64)
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        totals = [pack(part) for part in np.split(sums[which], cuts)]
        tokens, words = [None] * len(blocks), [None] * len(blocks)
        if size == 1:
            blocks, totals = [*blocks, None], [*totals, None]
            tokens, words = [*tokens, int(sums.sum())], [*words, int((sums > 0).sum())]
        columns = [blocks, [size] * len(blocks), [at] * len(blocks), totals, tokens, words]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
        names = ["block", "size", "range", "totals", "all_tokens", "all_words"]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names)

    schema = "block long, size int, range long, totals binary, all_tokens long, all_words long"
    return asked.groupBy("size", "range").applyInArrow(answer, schema)


def _model_slice(grams: _Grams, totals: dict[int, np.ndarray], tokens: int, words: int) -> NgramTrie:
    """The trie of a block from the counts of its n-grams over all training texts."""
    single = (totals[1] + 0.5) / (tokens + 0.5 * (words + 1))
    first, second = np.divmod(grams.pairs, grams.words)
    pair_p = (totals[2] + PRIOR[2] * single[second]) / (totals[1][first] + PRIOR[2])
    before, last = np.divmod(grams.triples, len(grams.pairs))
    triple_p = (totals[3] + PRIOR[3] * pair_p[last]) / (totals[2][before] + PRIOR[3])
    triples = relative_triples(grams.pairs, grams.words, before, last)
    return NgramTrie(single, grams.pairs, pair_p, triples, triple_p)


def _token_scores(grams: _Grams, model: NgramTrie) -> np.ndarray:
    """log10 probability of each token; equal n-grams are looked up once, in the order of the trie."""
    first, second = np.divmod(grams.pairs, grams.words)
    places = model.find_pairs(first, second)
    scores = model.log10(second, places)[grams.pair_of]
    before, last = np.divmod(grams.triples, len(grams.pairs))
    scores[grams.with_two] = model.log10(second[last], places[last], places[before])[grams.triple_of]
    return scores


def _scored(blocks: DataFrame, answers: DataFrame, range_bits: int, tokens: int, words: int) -> DataFrame:
    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        block = texts.to_pylist()[0]
        grams, totals = _Grams(block, range_bits), {}
        rows = sorted(zip(counts["size"].to_pylist(), counts["range"].to_pylist(), counts["totals"]), key=lambda r: r[:2])
        for size in (1, 2, 3):
            order = grams.keys(size)[0]
            parts = [unpack(packed.as_py()) for n, _, packed in rows if n == size]
            totals[size] = np.zeros(len(order), np.int64)
            totals[size][order] = np.concatenate(parts) if parts else 0
        seen = totals[1][grams.third]
        per_token = [
            np.ones(len(seen)),
            seen > 0,
            np.log10((seen + 0.5) / (tokens + 0.5 * (words + 1))),
            _token_scores(grams, _model_slice(grams, totals, tokens, words)),
        ]
        doc = np.repeat(np.arange(len(block["lengths"])), block["lengths"])
        sums = [np.bincount(doc, x) for x in per_token]
        columns = [block[c] for c in ("origins", "numbers", "doc_ids", "held_out")]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.bool_(), *[pa.float64()] * 4]
        names = ["origin", "number", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"]
        return pa.table([pa.array(c, t) for c, t in zip([*columns, *sums], types)], names)

    schema = (
        "origin long, number int, doc_id long, held_out boolean, "
        "n_tokens double, n_known double, base_score double, score double"
    )
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)


def score_texts(
    docs: DataFrame, train: Column, block_tokens: int = BLOCK_TOKENS, range_tokens: int = RANGE_TOKENS
) -> DataFrame:
    """log10 probability of every text under a model of the rows where ``train`` is true.

    Letters A-Z are lower-cased; tokens are runs without white space and one end per text.
    Columns: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in
    training), ``train_tokens`` (all of training), ``base_score`` (single words only) and
    ``score``. Null and empty texts are a lone end token; repeated rows are each learned
    from and scored; other columns are ignored. An empty table gives no rows.
    """
    blocks = stored(blocks_of(docs, train, block_tokens), "text-blocks")
    size = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    range_bits = max(size // range_tokens, 0).bit_length()
    answers = stored(_answered(_asked(blocks, range_bits)), "ngram-counts")
    tokens, words = answers.where("block is null").agg(F.sum("all_tokens"), F.sum("all_words")).first()
    parts = _scored(blocks, answers.where("block is not null"), range_bits, tokens or 0, words or 0)
    whole = parts.groupBy("origin", "number", "doc_id", "held_out").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("n_tokens", "n_known")],
        *[F.sum(c).alias(c) for c in ("base_score", "score")],
    )
    return whole.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens or 0).cast("long").alias("train_tokens"), "base_score", "score"
    )


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the whole ``documents`` table, a fifth of which the model has not seen."""
    return score_texts(read(spark, folder, "documents"), ~held_out(folds=5))
