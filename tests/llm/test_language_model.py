import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.llm.common import held_out
from shelfwise.llm.language_model import PRIOR, score_texts
from shelfwise.llm.ngram_trie import decode_monotone, encode_monotone
from tests.llm.documents import SCHEMA, frame, odd_texts, sentence


def by_hand(rows, in_training):
    """rows: (doc_id, text); the same model from plain dictionaries."""
    c1, c2, c3 = Counter(), Counter(), Counter()
    texts = []
    for doc_id, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        tokens = ["", *re.findall(r"[^\x20\x09-\x0D]+", lowered), ""]
        texts.append((doc_id, tokens))
        if in_training(doc_id):
            c1.update(tokens[1:])
            c2.update(zip(tokens, tokens[1:]))
            c3.update(zip(tokens, tokens[1:], tokens[2:]))
    n, v = sum(c1.values()), len(c1)
    out = []
    for doc_id, tokens in texts:
        base = score = 0.0
        for i in range(1, len(tokens)):
            w, ctx = tokens[i], tokens[i - 1]
            p = (c1[w] + 0.5) / (n + 0.5 * (v + 1))
            base += math.log10(p)
            p = (c2[ctx, w] + PRIOR[2] * p) / (c1[ctx] + PRIOR[2])
            if i > 1:
                p = (c3[tokens[i - 2], ctx, w] + PRIOR[3] * p) / (c2[tokens[i - 2], ctx] + PRIOR[3])
            score += math.log10(p)
        known = sum(c1[w] > 0 for w in tokens[1:])
        out.append((doc_id, not in_training(doc_id), len(tokens) - 1, known, n, base, score))
    return out


def compare(found, expected):
    found = sorted(map(tuple, found.collect()), key=lambda r: (r[0], r[2], r[5]))
    expected = sorted(expected, key=lambda r: (r[0], r[2], r[5]))
    assert [r[:5] for r in found] == [r[:5] for r in expected]
    for a, b in zip(found, expected):
        assert a[5] == pytest.approx(b[5], rel=1e-9)
        assert a[6] == pytest.approx(b[6], abs=2e-4 * b[2])  # probabilities are quantised


@pytest.mark.parametrize("block,share", [(2_000_000, 2_000_000), (40, 100)])
def test_scores_equal_plain_counts(spark, block, share):
    rng = random.Random(4)
    texts = odd_texts() + [" ".join(rng.choices("the a cat Dog sat on it. and".split(), k=rng.randint(0, 90))) for _ in range(60)]
    docs = frame(spark, texts)
    docs = docs.unionByName(docs.where("doc_id in (3, 30)"))  # repeated rows
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    found = score_texts(docs.repartition(3), ~held_out(folds=5), block, share)
    assert found.columns == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    compare(found, by_hand(rows, lambda i: zlib.crc32(str(i).encode()) % 5 != 1))


def test_context_helps_on_texts_not_learned_from(spark):
    rng = random.Random(5)
    phrases = [sentence(i, 4) for i in range(40)]
    docs = frame(spark, [" ".join(rng.choices(phrases, k=12)) for _ in range(200)])
    total = score_texts(docs, ~held_out(folds=5)).where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert total[1] > 0.6 * total[0]


def test_without_training_texts_and_without_rows(spark):
    docs = frame(spark, ["a b", None])
    compare(score_texts(docs, F.lit(False)), by_hand([(0, "a b"), (1, None)], lambda i: False))
    assert score_texts(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


@given(st.lists(st.integers(0, 1 << 56)))
def test_monotone_codes_round_trip(values):
    values = np.sort(np.array(values, np.int64))
    assert decode_monotone(encode_monotone(values)).tolist() == values.tolist()
