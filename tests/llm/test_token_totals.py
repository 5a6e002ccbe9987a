import os

import pytest
from tokenizers import Tokenizer

from shelfwise.llm.token_ids import tokenizer_path
from shelfwise.llm.token_totals import commit_changes, count_tokens, deleted, inserted, revised, token_totals
from tests.llm.documents import SCHEMA, frame, odd_texts

COUNTS = "doc_id long, source string, lang string, tokenizer string, tokens long"


def totals(spark, store):
    return {tuple(r)[:3]: tuple(r)[3:] for r in token_totals(spark, store).collect()}


def test_changes_add_up_and_commit_once(spark, scratch):
    first = spark.createDataFrame([(1, "web", "en", "v1", 5), (2, "web", None, "v1", 7), (3, "web", "en", "v1", 1)], COUNTS)
    assert totals(spark, scratch) == {}
    assert commit_changes(spark, scratch, "day/1", inserted(first))
    assert not commit_changes(spark, scratch, "day/1", inserted(first))
    assert totals(spark, scratch) == {("web", "en", "v1"): (2, 6), ("web", None, "v1"): (1, 7)}
    later = spark.createDataFrame([(1, "web", "en", "v2", 4)], COUNTS)
    assert commit_changes(spark, scratch, "day/2", revised(first.where("doc_id = 1"), later))
    assert commit_changes(spark, scratch, "day/3", deleted(first.where("doc_id = 2")))
    assert totals(spark, scratch) == {("web", "en", "v1"): (1, 1), ("web", "en", "v2"): (1, 4)}


def test_batch_ids_never_share_a_folder(spark, scratch):
    counts = spark.createDataFrame([(1, "web", "en", "v1", 5)], COUNTS)
    ids = ["day/1", "day_2F1", "day_1", "day%1"]
    assert all(commit_changes(spark, scratch, batch, inserted(counts)) for batch in ids)
    assert totals(spark, scratch) == {("web", "en", "v1"): (4, 20)}


def test_unfinished_attempts_do_not_count(spark, scratch):
    counts = spark.createDataFrame([(1, "web", "en", "v1", 5)], COUNTS)
    os.makedirs(os.path.join(scratch, "batch-a", "attempt-0"))
    assert commit_changes(spark, scratch, "a", inserted(counts))
    assert totals(spark, scratch) == {("web", "en", "v1"): (1, 5)}


def test_counts_equal_the_tokenizer(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs a tokenizer file")
    whole, texts = Tokenizer.from_file(tokenizer_path()), odd_texts()
    rows = count_tokens(frame(spark, texts), tokenizer_path(), "v1").collect()
    expected = {i: len(whole.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["tokens"] for r in rows} == expected
    assert count_tokens(spark.createDataFrame([], SCHEMA), tokenizer_path(), "v1").count() == 0
