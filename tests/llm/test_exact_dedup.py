import hashlib
import re

from shelfwise.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, with_suspects, text_digests
from tests.llm.documents import SCHEMA, frame, odd_texts


def by_hand(texts):
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    out = {}
    for text, members in groups.items():
        for _, i in members:
            keep = min(members)[1]
            out[i] = (keep, len(members), i == keep, hashlib.sha256(text.encode()).hexdigest())
    return out


def test_groups_equal_texts_with_any_filter_size(spark):
    texts = odd_texts()
    for bits in (7, 26):  # filters of 128 slots need several ranges
        rows = exact_duplicates(frame(spark, texts), filter_bits=bits).collect()
        assert {r["doc_id"]: tuple(r)[1:] for r in rows} == by_hand(texts)
        assert len(rows) == len(texts)


def test_few_unique_texts_are_suspects_however_small_the_filter(spark):
    texts = [f"text {i}" for i in range(3_000)] + ["text 7"] * 500
    digests = text_digests(frame(spark, texts)).cache()
    rows = with_suspects(digests, filter_bits=13).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(3_500))
    suspects = {r["doc_id"] for r in rows if r["suspect"]}
    assert {7, *range(3_000, 3_500)} <= suspects
    assert len(suspects) < 501 + 150


def test_drops_later_copies_and_keeps_columns(spark):
    docs = frame(spark, odd_texts())
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {i for i, r in by_hand(odd_texts()).items() if r[2]}


def test_empty_table_and_null_id(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(None, "a"), (3, "a"), (None, "b")], "doc_id long, text string")
    assert {(r["doc_id"], r["keep_id"], r["kept"]) for r in exact_duplicates(rows).collect()} == {
        (None, 3, False), (3, 3, True), (None, None, True),
    }
