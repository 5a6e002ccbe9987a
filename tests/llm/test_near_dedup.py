import random
import re

import numpy as np

from shelfwise.llm.components import connected_components
from shelfwise.llm.near_dedup import drop_near_duplicates, least_matches, near_duplicates, shingles
from tests.llm.documents import SCHEMA, frame, odd_texts, sentence


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def by_hand(texts):
    sets = [plain_set(t) for t in texts]
    label = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                b = sets[j]
                if a and b and 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return {i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)}


def near_copies():
    """Groups of edited copies, chains of small edits, and documents sharing one passage."""
    rng, texts, passage = random.Random(3), [], sentence(99, 60)
    for group in range(6):
        words = sentence(200 + group, 120).split()
        for _ in range(8):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = sentence(rng.randrange(10**6), 1)
            texts.append(" ".join(copy))
            if group % 2:
                words = copy
    texts += [f"{sentence(300 + i, 40)} {passage} {sentence(400 + i, 40)}" for i in range(12)]
    return texts


def test_shingle_counts_equal_plain_sets():
    for text in odd_texts() + near_copies():
        assert len(shingles((text or "").encode())) == len(plain_set(text))


def test_groups_equal_all_pairs(spark):
    texts = odd_texts() + near_copies()
    rows = near_duplicates(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == by_hand(texts)


def test_one_document_of_each_group_stays(spark):
    docs = frame(spark, near_copies())
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {i for i, r in by_hand(near_copies()).items() if r[2]}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_linked_pairs_rarely_fall_to_pruning():
    """Simulated signatures of pairs at exactly 75 %: at most a few in a thousand are dropped."""
    rng = np.random.default_rng(1)
    matches = np.cumsum((rng.random((100_000, 8, 16)) < 0.75).sum(axis=2), axis=1)
    assert (matches < np.array(least_matches())).any(axis=1).mean() < 2e-3


def test_components_of_chains(spark):
    edges = [(i + 1, i) for i in range(40)] + [(50, 51), (52, 51), (60, 60)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {i: 0 for i in range(41)} | {50: 50, 51: 50, 52: 50, 60: 60}
    assert {r["node"]: r["component"] for r in found} == expected
