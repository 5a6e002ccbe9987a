"""Small made-up documents for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string"


def sentence(seed: int, words: int) -> str:
    """Invented prose: the same seed gives the same words."""
    rng = random.Random(seed)
    syllables = ["an", "der", "tho", "lun", "ré", "sta", "mi", "ko", "ßen", "qua", "vel", "tir"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


def odd_texts() -> list[str | None]:
    base = sentence(1, 60)
    return [
        base, base, base + " ", base.upper(), base.replace(" ", "  \t"), None, "", " \n\t ", "a", "A b",
        sentence(2, 5), sentence(3, 4), "naïve   ＦＵＬＬ don't <|endoftext|> 12 34", "\x00\x1f  x", "日本語 " * 30,
        "x" * 5000, sentence(4, 9000), base + " " + sentence(5, 200), "…\r\n\r\nWARC/1.1\r\n\r\n", "🙂" * 40,
    ]


def frame(spark, texts):
    """Documents numbered from 0, with a column whose name operators use inside."""
    rows = [(i, t, "en", None, None, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
