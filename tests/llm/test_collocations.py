import random
import re
from collections import Counter, defaultdict

from shelfwise.llm import collocations as module
from shelfwise.llm import phrase_counts
from shelfwise.llm.collocations import collocations
from tests.llm.documents import SCHEMA


def by_hand(rows, top, least):
    """All phrases counted and compared in full."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        dropped = set()
        for longer, b in candidates.items():
            for n in range(2, len(longer)):
                for i in range(len(longer) - n + 1):
                    if 100 * b >= 80 * candidates[longer[i : i + n]]:
                        dropped.add(longer[i : i + n])
        scored = []
        for p, a in candidates.items():
            if p not in dropped:
                cut = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                phrase = " ".join(p)
                scored.append((-cut[0], -a, phrase.encode(), phrase, f[p[: cut[1]]], f[p[cut[1] :]]))
        for rank, (score, a, _, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase, -a, left, right, total[lang], -score))
    return sorted(out)


def texts(seed=3):
    """Made-up word mixes with set phrases of two to five words, some inside others."""
    rng = random.Random(seed)
    idioms = ["new york", "by and large", "at the end of the", "the end", "ça va bien", "over and over and over", "a a a"]
    rows = []
    for i in range(220):
        words = []
        for _ in range(rng.randint(0, 60)):
            words += rng.choice(idioms).split() if rng.random() < 0.35 else [f"W{int(rng.paretovariate(0.9)) % 40}"]
            words[-1] += rng.choice(["", "", "", "", ",", ".\n", "\t", " "])
        rows.append((rng.choice(["en", "en", "fr", None]), " ".join(words)))
    return [*rows, rows[0], ("en", None), ("de", ""), ("es", "alone"), (None, " \t.\r\n"), ("en", "the end of the " * 500)]


def check(spark, rows, top, least):
    docs = spark.createDataFrame([(i, t, lang, None, None, "extra") for i, (lang, t) in enumerate(rows)], SCHEMA)
    found = collocations(docs.repartition(3), top, least)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == by_hand(rows, top, least)


def test_equals_full_counts_when_bars_are_lowered(spark):
    check(spark, texts(), 12, 5)


def test_small_passes_and_fewer_phrases_than_wanted(spark, monkeypatch):
    monkeypatch.setattr(module, "FRONTIER", 150)
    check(spark, texts(8), 500, 8)


def test_counts_do_not_depend_on_flushes(monkeypatch):
    monkeypatch.setattr(phrase_counts, "_CHUNK", 5)
    counter = phrase_counts._Counter(2, None, None)
    counter.add("en", "One two, three one  TWO\tthree".encode())
    rows = [row for batch in counter.flush() for row in batch.to_pylist()]
    assert {r["phrase"]: r["a"] for r in rows} == {"one two": 2, "three one": 1, "two three": 1}


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
