import hashlib
import random

import numpy as np

from shelfwise.llm import repeated_text
from shelfwise.llm.repeated_text import remove_repeats, repeated_windows
from tests.llm.documents import SCHEMA, frame, odd_texts, sentence


def by_hand(texts):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for at in range(len(raw) - 99):
            part = raw[at : at + 100]
            if part in seen:
                gone[at : at + 100] = [True] * 100
            seen.add(part)
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        out[i] = (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def corpus():
    passage = sentence(70, 80)
    shared = [f"{sentence(500 + i, i % 30)} {passage[i * 7 :]} {sentence(600 + i, 25)}" for i in range(20)]
    exact = [passage[:100], passage[1:100], "ab" * 300, sentence(71, 30) * 3]
    return odd_texts() + shared + exact


def test_equals_a_search_of_every_window(spark):
    texts = corpus()
    for crowd in (50_000, 3):  # with 3, names of common passages are compared window by window
        rows = remove_repeats(frame(spark, texts), crowd=crowd).drop("kept_text").collect()
        assert len(rows) == len(texts)
        assert {r["doc_id"]: tuple(r)[1:] for r in rows} == by_hand(texts)


def test_merged_shards_equal_a_plain_search():
    rng = random.Random(5)
    base = bytes(rng.choices(b"abcd", k=400))
    texts = []
    for _ in range(2_500):  # three shards
        at = rng.randrange(240)
        texts.append(base[at : at + rng.randint(100, 160)] if rng.random() < 0.3 else bytes(rng.choices(b"ab", k=110)))
    seen, found = set(), repeated_windows(texts)
    for text, again in zip(texts, found):
        assert len(again) == len(text) - 99
        for i, repeated in enumerate(again):
            assert repeated == (text[i : i + 100] in seen)
            seen.add(text[i : i + 100])


def test_shards_are_sorted_by_themselves_and_then_merged(monkeypatch):
    sizes, ranks = [], repeated_text._ranks
    monkeypatch.setattr(repeated_text, "_ranks", lambda key: sizes.append(len(key)) or ranks(key))
    rng = random.Random(1)
    strings = [[rng.choice((1, 2, 900)) for _ in range(5)] + [0] for _ in range(60)]
    symbols = np.array(sum(strings, []))
    following = np.arange(len(symbols)) + (symbols > 0)
    classes = repeated_text.merged_classes(symbols, following, np.arange(len(symbols)) // 120, 5)
    assert max(sizes) == 120
    whole = [(tuple(s), int(classes[6 * i])) for i, s in enumerate(strings)]
    assert len({s for s, _ in whole}) == len({c for _, c in whole}) == len(set(whole))


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
