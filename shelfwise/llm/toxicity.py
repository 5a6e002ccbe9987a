"""Toxicity scores from the nearest labelled examples.

Texts are compared by TF-IDF cosine over byte 5-grams of folded words. Whole
texts resemble each other by subject, not by insults, so only grams that tell
about the labels are compared; their number is not limited. They are found in a
bounded sample of labelled documents, in two steps: grams whose rates differ
clearly between the labels, then, in toxic examples that none of these explains,
rare grams that several such examples share and few other documents hold.
Document frequencies come from all documents. The examples form an inverted
index in blocks. For each gram and block the index keeps the
largest weight, which bounds what any example of the block can reach, so that
whole blocks are passed over and the nearest examples are still exact.

The nearest examples vote with their similarity. A logistic curve fitted on the
examples' own leave-one-out votes turns votes into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import held_out, map_batches, read, stored, text_bytes

SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS
MAX_PER_LABEL = 4_000
NEIGHBOURS = 25
BLOCK = 64
FALSE_GRAMS = 0.1  # accepted share of chance finds among the rare grams
THRESHOLD = 0.7

#: ASCII letters in lower case, digits and other bytes as they are, ASCII marks as blanks.
_FOLD = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))


def gram_hashes(text: bytes) -> np.ndarray:
    """32-bit hashes of the byte 5-grams of the folded text that lie in one word, blanks at its ends included."""
    line = np.frombuffer(b" ".join([b"", *text.translate(_FOLD).split(), b""]), np.uint8).astype(np.uint32)
    if len(line) < 5:
        return np.zeros(0, np.uint32)
    h = line[:-4]
    for i in range(1, 5):
        h = h * np.uint32(0x01000193) + line[i : len(line) - 4 + i]
    h = h[(line[1:-3] != 32) & (line[2:-2] != 32) & (line[3:-1] != 32)]
    return (h ^ (h >> np.uint32(15))) * np.uint32(0x9E3779B1)


_SHIFT = np.uint32(32 - SLOT_BITS)


class Vocabulary:
    """The compared grams in ascending order; a table of slots passes over most others."""

    def __init__(self, grams: np.ndarray):
        self.grams = np.unique(np.asarray(grams, np.uint32))
        self.slots = np.zeros(SLOTS, bool)
        self.slots[self.grams >> _SHIFT] = True

    def terms(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the compared grams in a text, and how often each occurs."""
        h = gram_hashes(text)
        h = h[self.slots[h >> _SHIFT]]
        term = np.searchsorted(self.grams, h)
        known = term < len(self.grams)
        term, h = term[known], h[known]
        return np.unique(term[self.grams[term] == h], return_counts=True)


class NearestExamples:
    """A block-max inverted index over unit vectors of labelled examples."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], grams: int):
        n = len(vectors)
        lead = [int(t[w.argmax()]) if len(t) else -1 for t, w in vectors]
        self.order = np.argsort(lead, kind="stable")  # examples alike share blocks
        rank = np.empty(n, np.int64)
        rank[self.order] = np.arange(n)
        term = np.concatenate([t for t, _ in vectors] or [np.zeros(0, np.int64)]).astype(np.int64)
        weight = np.concatenate([w for _, w in vectors] or [np.zeros(0)])
        example = np.repeat(rank, [len(t) for t, _ in vectors])
        by_term = np.lexsort((example, term))
        self.example, self.weight, term = example[by_term], weight[by_term], term[by_term]
        self.n, self.blocks = n, -(-n // BLOCK)
        cell = term * self.blocks + self.example // BLOCK
        self.cells = np.searchsorted(cell, np.arange(grams * self.blocks + 1))
        top = np.zeros(grams * self.blocks, np.float32)
        np.maximum.at(top, cell, np.nextafter(self.weight.astype(np.float32), np.float32(2)))
        self.top = top.reshape(grams, self.blocks)

    def _scores(self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        cell = terms[:, None] * self.blocks + blocks[None, :]
        start, size = self.cells[cell].ravel(), (self.cells[cell + 1] - self.cells[cell]).ravel()
        at = np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)
        part = np.repeat(np.repeat(weights, len(blocks)), size) * self.weight[at]
        return np.bincount(self.example[at], part, minlength=self.n)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(examples, cosines) of the ``k`` nearest with a cosine above 0; ties: any."""
        if not len(terms) or not self.n:
            return np.zeros(0, np.int64), np.zeros(0)
        bound = weights @ self.top[terms]
        ranked = np.argsort(-bound)
        first, rest = ranked[: 2 + k // BLOCK], ranked[2 + k // BLOCK :]
        scores = self._scores(terms, weights, first)
        least = np.partition(scores, -k)[-k] if self.n > k else 0.0
        rest = rest[(bound[rest] * 1.0001 >= least) & (bound[rest] > 0)]
        if len(rest):
            scores += self._scores(terms, weights, rest)
        best = np.argpartition(-scores, k)[:k] if self.n > k else np.arange(self.n)
        best = best[scores[best] > 1e-9]
        best = best[np.argsort(-scores[best], kind="stable")]
        return self.order[best], scores[best]


class ToxicityModel:
    """Compared grams with their weights, the index of examples and the calibration."""

    def __init__(self, vocabulary: Vocabulary, idf, examples, prior: float, k: int = NEIGHBOURS):
        """examples: (doc_id, toxic, weight of its class, terms, counts)."""
        self.vocabulary = vocabulary
        self.idf, self.prior, self.k = idf, prior, k
        self.ids = [e[0] for e in examples]
        self.toxic = np.array([e[1] for e in examples], float)
        self.class_weight = np.array([e[2] for e in examples], float)
        vectors = [self.vector(e[3], e[4]) for e in examples]
        self.index = NearestExamples(vectors, max(len(vocabulary.grams), 1))
        votes = np.array([self.vote(*v, without=i)[0] for i, v in enumerate(vectors)])
        self.curve = fit_curve(votes, self.toxic, self.class_weight)

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        terms = np.asarray(terms, np.int64)
        weights = (1 + np.log(np.maximum(counts, 1))) * self.idf[terms]
        return terms, weights / max(np.linalg.norm(weights), 1e-9)

    def vote(self, terms, weights, without: int = -1) -> tuple[float, np.ndarray, np.ndarray]:
        """Share of toxic votes among the nearest, drawn to the prior where evidence is thin."""
        found, cosine = self.index.nearest(terms, weights, self.k + (without >= 0))
        cosine, found = cosine[found != without], found[found != without]
        votes = cosine * self.class_weight[found]
        evidence = votes @ self.toxic[found] + self.prior * 0.5
        return float(evidence / (votes.sum() + 0.5)), found, cosine

    def score(self, text: bytes) -> tuple[float, list[dict]]:
        """Probability of label 1 and the five nearest examples behind it."""
        vote, found, cosine = self.vote(*self.vector(*self.vocabulary.terms(text)))
        near = [{"doc_id": self.ids[i], "toxic": int(self.toxic[i]), "cosine": float(c)} for i, c in zip(found[:5], cosine)]
        return float(1 / (1 + np.exp(-np.polyval(self.curve, _logit(vote))))), near


def _logit(p):
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def fit_curve(votes: np.ndarray, toxic: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Slope and offset of the logistic curve over vote log-odds, by Newton's method."""
    x, curve = np.stack([_logit(votes), np.ones(len(votes))], 1), np.array([1.0, 0.0])
    for _ in range(25 if len(votes) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (weight * (p - toxic)) + ridge * (curve - [1.0, 0.0])
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(2), slope)
        curve = curve - np.clip(step, -2, 2)
    return curve


def _slot_counts(sample: DataFrame) -> DataFrame:
    """Sampled documents of each label that hold a gram, by slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, SLOTS), np.int32)
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[toxic, np.unique(gram_hashes(text) >> _SHIFT)] += 1
        slots = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(slots.astype(np.int32)), pa.array(seen[1, slots]), pa.array(seen[0, slots])], ["slot", "bad", "good"]
        )

    counted = map_batches(sample.select("toxic", "text"), count, "slot int, bad int, good int")
    return counted.groupBy("slot").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))


def _choose_grams(sample: DataFrame, slots: np.ndarray) -> np.ndarray:
    """The commonest sampled gram of each chosen slot."""
    chosen = np.zeros(SLOTS, bool)
    chosen[slots] = True
    sent = sample.sparkSession.sparkContext.broadcast(chosen)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(h[sent.value[h >> _SHIFT]]) for h in map(gram_hashes, batch.column(0).to_pylist())]
            yield _gram_counts(found)

    counted = map_batches(sample.select("text"), count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    slot = F.shiftright("gram", 32 - SLOT_BITS)
    best = counted.groupBy(slot.alias("slot")).agg(F.max(F.struct("n", "gram")).alias("best"))
    return np.array([r[0] for r in best.select("best.gram").collect()], np.uint32)


def _gram_counts(found: list[np.ndarray]) -> pa.RecordBatch:
    grams, n = np.unique(np.concatenate([*found, np.zeros(0, np.uint32)]), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(grams.astype(np.int64)), pa.array(n, pa.int64())], ["gram", "n"])


def _rare_grams(sample: DataFrame, insults: np.ndarray, good: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Grams shared by toxic examples that hold none of the known insults' grams.

    Returns the grams in at least two such examples and relatively rarer in the
    ``good`` examples of label 0, how many of those examples hold each, the number
    of those examples and of all their grams.
    """
    sent = sample.sparkSession.sparkContext.broadcast(Vocabulary(insults))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            yield batch.filter(pa.array([not t or not len(sent.value.terms(x)[0]) for t, x in zip(batch[0].to_pylist(), texts)], pa.bool_()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _gram_counts([np.unique(gram_hashes(text)) for text in batch.column(0).to_pylist()])

    left = stored(map_batches(sample.select("toxic", "text"), keep, "toxic int, text binary"), "unexplained")
    open_cases = left.where("toxic = 1").select("text")
    size = open_cases.count()
    if size < 2:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), size, 0
    held = map_batches(open_cases, count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    held = stored(held, "unexplained-grams")
    usual = map_batches(left.where("toxic = 0").select("text"), count, "gram long, n long")
    usual = usual.groupBy("gram").agg(F.sum("n").alias("usual"))
    rare = held.where("n > 1").join(usual, "gram", "left").where(F.col("n") * max(good, 1) > 5 * size * F.coalesce("usual", F.lit(0)))
    found = rare.select("gram", "n").toPandas().sort_values("gram")
    return found["gram"].to_numpy(np.uint32), found["n"].to_numpy(np.int64), size, held.count()


def _unlikely(n: np.ndarray, expected: np.ndarray, tested: int) -> np.ndarray:
    """Which counts exceed a Poisson expectation, at a false discovery rate of ``FALSE_GRAMS`` among ``tested``."""
    factorials = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, n.max(initial=0) + 1)))])
    expected = np.maximum(expected, 1e-12)
    tail = np.exp(n * np.log(expected) - expected - factorials[n]) / np.maximum(1 - expected / (n + 1), 1e-12)
    chance = np.where(n > expected, np.minimum(tail, 1), 1.0)
    ranked = np.sort(chance)
    passed = ranked[ranked <= FALSE_GRAMS * np.arange(1, len(n) + 1) / max(tested, 1)]
    return chance <= passed.max(initial=-1.0)


def _document_frequencies(docs: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, int]:
    """Documents that hold each compared gram, and all documents."""
    sent, size = docs.sparkSession.sparkContext.broadcast(vocabulary), len(vocabulary.grams)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size + 1, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen[sent.value.terms(text)[0]] += 1
                seen[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1, dtype=np.int32)), pa.array(seen)], ["term", "n"])

    counted = map_batches(docs.select(text_bytes().alias("text")), count, "term int, n long")
    df = np.zeros(size + 1, np.int64)
    for term, n in counted.groupBy("term").agg(F.sum("n")).collect():
        df[term] = n
    return df[:-1], int(df[-1])


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = MAX_PER_LABEL,
    k: int = NEIGHBOURS,
) -> ToxicityModel:
    """Learn from about ``max_per_label`` documents of each label (``toxic`` 0 or 1).

    Labels that are null or name no document are left out. Equal texts count once,
    as toxic if any of them is labelled so.
    """
    known = labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("label_id"), F.col("toxic").cast("int"))
    sizes = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("label_id", F.lit("toxicity sample")), F.lit(1 << 30)) / float(1 << 30)
    size = F.when(F.col("toxic") == 1, sizes.get(1, 0)).otherwise(sizes.get(0, 0))
    chosen = known.where(draw * size < max_per_label)  # bounded by max_per_label, so it may be broadcast
    sample = docs.select("doc_id", text_bytes().alias("text")).join(F.broadcast(chosen), F.col("doc_id") == F.col("label_id"))
    first = F.min(F.struct((-F.col("toxic")).alias("order"), "doc_id", "toxic")).alias("first")
    sample = stored(sample.groupBy("text").agg(first).select("first.doc_id", "first.toxic", "text"), "labelled")
    drawn = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    bad, good = drawn.get(1, 0), drawn.get(0, 0)

    # Grams in at least five sampled documents whose rates differ clearly between the labels.
    rate_bad, rate_good = F.col("bad") / max(bad, 1), F.col("good") / max(good, 1)
    spread = (F.col("bad") + F.col("good")) / max(bad + good, 1)
    chi = (rate_bad - rate_good) ** 2 / (spread * (1 - spread) + 1e-9) * (bad * good / max(bad + good, 1))
    insult = (rate_bad > 20 * rate_good).alias("insult")
    telling = _slot_counts(sample).where("bad + good >= 5").where(chi > 25).select("slot", insult).toPandas()
    common = _choose_grams(sample, telling["slot"].to_numpy(np.int64))
    strong = np.isin(common >> _SHIFT, telling["slot"][telling["insult"]].to_numpy(np.int64))
    rare, shared, cases, tested = _rare_grams(sample, common[strong], good)
    vocabulary = Vocabulary(np.concatenate([common, rare]))
    df, total = _document_frequencies(docs, vocabulary)

    # A rare gram stays if far more unexplained examples hold it than its frequency in all documents suggests.
    expected = df[np.searchsorted(vocabulary.grams, rare)] * cases / max(total, 1)
    kept = np.isin(vocabulary.grams, np.concatenate([common, rare[_unlikely(shared, expected, tested)]]))
    vocabulary, df = Vocabulary(vocabulary.grams[kept]), df[kept]
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(2).to_pylist():
                terms, counts = sent.value.terms(text)
                rows.append((terms.tolist(), counts.tolist()))
            both = [pa.array([r[i] for r in rows], pa.list_(pa.int32())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *both], ["doc_id", "toxic", "terms", "counts"])

    kind = "doc_id long, toxic int, terms array<int>, counts array<int>"
    found = map_batches(sample.select(F.col("doc_id").cast("long"), "toxic", "text"), vectors, kind).collect()
    weight = {label: sizes.get(label, 0) / max(drawn.get(label, 0), 1) for label in (0, 1)}
    scale = max(min(weight.values()), 1e-9)
    examples = [(r[0], r[1], weight[r[1]] / scale, np.array(r[2], np.int64), np.array(r[3])) for r in sorted(found)]
    prior = sizes.get(1, 0) / max(sum(sizes.values()), 1)
    return ToxicityModel(vocabulary, np.log((1 + total) / (1 + df)) + 1, examples, prior, k)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score``, ``predicted`` and ``evidence`` for each row's whole text.

    Null and empty texts hold no evidence and get the score of such examples.
    Repeated rows are each scored; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    near = pa.list_(pa.struct([("doc_id", pa.int64()), ("toxic", pa.int32()), ("cosine", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored = [sent.value.score(text) for text in batch.column(1).to_pylist()]
            columns = [
                batch.column(0),
                pa.array([s for s, _ in scored], pa.float64()),
                pa.array([int(s >= threshold) for s, _ in scored], pa.int32()),
                pa.array([e for _, e in scored], near),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted", "evidence"])

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")),
        score,
        "doc_id long, score double, predicted int, evidence array<struct<doc_id:long,toxic:int,cosine:double>>",
    )


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labels of two thirds of the ids and score all documents."""
    scored = score_toxicity(docs, train_toxicity_model(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted", "evidence")


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document of the ``documents`` table."""
    return toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))
