"""Language identification by sparse multinomial logistic regression.

A text is its character 2- and 3-grams, hashed to ``SLOTS`` slots and weighted by
TF-IDF. Document frequencies come from all training documents. The weights are
fitted on a bounded sample (``per_language`` documents of each language) by
follow-the-regularised-leader with elastic-net penalties, which leaves most
weights at zero; a fifth of the sample sets the softmax temperature, so that
scores read as probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import held_out, map_batches, read

SLOT_BITS = 15
SLOTS = 1 << SLOT_BITS
PER_LANGUAGE = 800
UNDETERMINED = "und"


def gram_slots(text: str) -> np.ndarray:
    """Slots of all character 2- and 3-grams of the lower-cased text, blanks around it."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
    triples = (pairs[:-1] ^ (pairs[:-1] >> np.uint32(15))) * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
    return np.concatenate([pairs, triples]) >> np.uint32(32 - SLOT_BITS)


def gram_counts(text: str) -> np.ndarray:
    return np.bincount(gram_slots(text), minlength=SLOTS)


@dataclass
class LanguageModel:
    """Learned languages, slot weights (inverse document frequency included) and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, counts: np.ndarray) -> np.ndarray:
        vector = counts * self.idf
        return vector @ self.weights / max(np.sqrt(vector @ vector), 1e-9)

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, probability); undetermined at 0 without text, letters or languages."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        p = softmax(self.logits(gram_counts(text)) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray, int]],
    classes: int,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.01,
    epochs: int = 4,
    seed: int = 7,
) -> np.ndarray:
    """Multinomial weights (slots x classes) from (slots, values, class) rows.

    FTRL-proximal keeps, per weight, a gradient sum ``z`` and a squared sum
    ``n``; weights whose ``z`` stays within ``l1`` are exactly zero.
    """
    z, n = np.zeros((SLOTS, classes)), np.zeros((SLOTS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n)) / alpha + l2)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            slots, x, label = rows[i]
            zi, ni = z[slots], n[slots]
            w = weights(zi, ni)
            error = softmax(x @ w)
            error[label] -= 1
            g = np.outer(x, error)
            z[slots] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[slots] = ni + g * g
    return weights(z, n)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which held-back rows are likeliest."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.05, 5, 60)
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def _document_frequencies(train: DataFrame) -> tuple[np.ndarray, int]:
    """Documents per slot and all documents; each task adds up its own first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SLOTS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen[:SLOTS] += gram_counts(text.as_py()) > 0
                seen[SLOTS] += 1
        yield pa.RecordBatch.from_arrays([pa.array(range(SLOTS + 1), pa.int32()), pa.array(seen)], ["slot", "n"])

    counted = map_batches(train.select("text"), count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    df = np.zeros(SLOTS + 1, np.int64)
    for slot, n in counted.collect():
        df[slot] = n
    return df[:SLOTS], int(df[SLOTS])


def _sample(train: DataFrame, per_language: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """(language, slots, counts) of about ``per_language`` documents of each language."""
    sizes = train.groupBy("lang").agg(F.count(F.lit(1)).alias("size")).withColumnRenamed("lang", "size_lang")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 30)) / float(1 << 30)
    chosen = train.join(F.broadcast(sizes), F.col("lang") == F.col("size_lang")).where(
        draw * F.col("size") < per_language
    )

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, text in zip(*batch.columns):
                counts = gram_counts(text.as_py())
                slots = np.flatnonzero(counts)
                rows.append((lang.as_py(), slots.astype(np.int32).tobytes(), counts[slots].astype(np.int32).tobytes()))
            columns = list(zip(*rows)) or [()] * 3
            types = [pa.string(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "slots", "n"])

    found = map_batches(chosen.select("lang", "text"), sparse, "lang string, slots binary, n binary").collect()
    found = sorted((r[0], bytes(r[1]), bytes(r[2])) for r in found)
    return [(lang, np.frombuffer(s, np.int32), np.frombuffer(c, np.int32)) for lang, s, c in found]


def train_language_model(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from rows with a text and a language; other rows are left out."""
    train = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    df, total = _document_frequencies(train)
    idf = np.log((1 + total) / (1 + df)) + 1
    sample = _sample(train, per_language)
    languages = sorted({lang for lang, _, _ in sample})
    rows = []
    for lang, slots, counts in sample:
        x = counts * idf[slots]
        rows.append((slots, x / max(np.linalg.norm(x), 1e-9), languages.index(lang)))
    order = np.random.default_rng(11).permutation(len(rows))
    held, used = order[: len(rows) // 5], order[len(rows) // 5 :]
    weights = fit_ftrl([rows[i] for i in used], len(languages)) if languages else np.zeros((SLOTS, 0))
    logits = np.array([rows[i][1] @ weights[rows[i][0]] for i in held]).reshape(len(held), len(languages))
    temperature = fit_temperature(logits, np.array([rows[i][2] for i in held], int))
    return LanguageModel(languages, idf, weights, temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for each row, from the whole text alone.

    Null texts and texts without a letter are ``und`` at score 0. Repeated rows
    are each answered; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.predict(text.as_py()) for text in batch.column(1)]
            columns = [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), predict, "doc_id long, lang_pred string, score double"
    )


def predict_languages(docs: DataFrame) -> DataFrame:
    """Train on two thirds of the documents (by id) and answer for all of them.

    Adds ``held_out``: true for the third that the model has not seen.
    """
    model = train_language_model(docs.where(~held_out()))
    answers = identify_languages(docs, model)
    return answers.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def drop_undetermined(docs: DataFrame, min_score: float = 0.3) -> DataFrame:
    """The documents whose language is determined with at least ``min_score``; all columns stay."""
    rejected = predict_languages(docs).where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < min_score))
    gone = rejected.select(F.col("doc_id").alias("_gone_id")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone_id"], "left_anti")


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of the ``documents`` table."""
    return predict_languages(read(spark, folder, "documents"))
