"""Classifiers on made-up documents: accuracy on held-out rows, and odd rows."""

import random
import zlib

import numpy as np

from shelfwise.llm.language_id import drop_undetermined, identify_languages, predict_languages, train_language_model
from shelfwise.llm.toxicity import NearestExamples, toxicity, train_toxicity_model
from tests.llm.documents import SCHEMA, frame, odd_texts

SOUNDS = {"aa": ["ka", "lo", "mi", "ru"], "bb": ["sch", "ung", "ber", "ein"], "cc": ["eau", "ille", "ou", "ré"]}


def text(rng, sounds, words=30):
    return " ".join("".join(rng.choices(sounds, k=rng.randint(1, 4))) for _ in range(words))


def languages(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, SOUNDS[lang]), lang, None, None, "x") for i, lang in enumerate(list(SOUNDS) * 60)]
    return spark.createDataFrame(rows + [(900, None, "aa", None, None, "x"), (901, "12 34 !", None, None, None, "x")], SCHEMA)


def test_languages_of_unseen_documents(spark):
    docs = languages(spark)
    truth = {r["doc_id"]: r["lang"] for r in docs.collect()}
    rows = predict_languages(docs).collect()
    assert len(rows) == len(truth) and all(0 <= r["score"] <= 1 for r in rows)
    unseen = [r for r in rows if r["held_out"] and r["doc_id"] < 900]
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in unseen) >= 0.97 * len(unseen)
    assert {r["lang_pred"] for r in rows if r["doc_id"] >= 900} == {"und"}
    assert {r["doc_id"] for r in drop_undetermined(docs).collect()} == set(truth) - {900, 901}


def test_language_without_training_rows(spark):
    model = train_language_model(spark.createDataFrame([], SCHEMA))
    rows = identify_languages(frame(spark, odd_texts()), model).collect()
    assert len(rows) == len(odd_texts()) and {r["lang_pred"] for r in rows} == {"und"}


def test_toxicity_of_unseen_documents(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(900):
        toxic = i % 3 == 0
        words = text(rng, SOUNDS["aa"], 60).split()
        for _ in range(3 if toxic else 0):  # made-up insults
            words.insert(rng.randrange(len(words)), rng.choice(["grobblak", "snirfelk", "vuzzpot"]))
        rows.append((i, " ".join(words), "aa", None, None, "x"))
        labels.append((i, int(toxic), None))
    rows += [(900 + i, t, None, None, None, "x") for i, t in enumerate(odd_texts())]
    known = spark.createDataFrame(labels + [(5_000, 1, None), (901, None, None)], "doc_id long, toxic int, text string")
    scored = toxicity(spark.createDataFrame(rows, SCHEMA), known).collect()
    assert len(scored) == len(rows) and all(0 <= r["score"] <= 1 for r in scored)
    unseen = [r for r in scored if r["held_out"] and r["doc_id"] < 900]
    assert sum(r["predicted"] == (r["doc_id"] % 3 == 0) for r in unseen) >= 0.97 * len(unseen)
    assert [(r["doc_id"], r["score"], r["evidence"]) for r in scored if r["doc_id"] >= 900 and r["predicted"]] == []


def test_insults_in_only_five_documents(spark):
    rng = random.Random(5)
    trained = [i for i in range(1_500) if zlib.crc32(str(i).encode()) % 3 != 1]
    unseen = [i for i in range(1_500) if zlib.crc32(str(i).encode()) % 3 == 1]
    insult = {}
    for n in range(60):  # made-up insults, each in three labelled and two unseen documents
        word = "".join(rng.choice("bdgkpt") + rng.choice("xyzqw") for _ in range(4))
        insult |= dict.fromkeys(trained[3 * n : 3 * n + 3] + unseen[2 * n : 2 * n + 2], word)
    insult |= {i: rng.choice(["grobblak", "snirfelk"]) for i in trained[180:260] + unseen[120:160]}
    rows = [(i, f"{text(rng, SOUNDS['aa'])} {insult.get(i, '')} {text(rng, SOUNDS['aa'])}", "aa", None, None, "x") for i in range(1_500)]
    known = spark.createDataFrame([(i, int(i in insult)) for i in range(1_500)], "doc_id long, toxic int")
    found = {r["doc_id"]: r["predicted"] for r in toxicity(spark.createDataFrame(rows, SCHEMA), known).collect()}
    assert sum(found[i] for i in unseen[:120]) >= 0.9 * 120
    assert sum(found[i] for i in unseen[120:160]) >= 0.9 * 40
    assert sum(found[i] for i in unseen[160:]) <= 0.01 * len(unseen[160:])


def test_equal_texts_with_different_labels_count_as_toxic(spark):
    docs = spark.createDataFrame([(i, f"same words {i // 2}") for i in range(8)], "doc_id long, text string")
    known = spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id long, toxic int")
    model = train_toxicity_model(docs, known)
    assert sorted(model.ids) == [1, 3, 5, 7] and model.toxic.all()


def test_toxicity_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity(frame(spark, odd_texts()), none).count() == len(odd_texts())


def test_nearest_examples_equal_all_cosines():
    rng = np.random.default_rng(3)
    dense = rng.random((500, 40)) * (rng.random((500, 40)) < 0.1)
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
    index = NearestExamples([(np.flatnonzero(v), v[v > 0]) for v in dense], 40)
    for v in dense[:100]:
        cosines = np.sort(dense @ v)[::-1][:7]
        found, near = index.nearest(np.flatnonzero(v), v[v > 0], 7)
        assert np.allclose(near, cosines[cosines > 1e-9]) and np.allclose(dense[found] @ v, near)
