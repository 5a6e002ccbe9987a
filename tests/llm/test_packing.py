import os
import zlib
from array import array

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwise.llm.packing import best_fit_decreasing, pack
from shelfwise.llm.token_ids import TokenIds, tokenizer_path
from tests.llm.documents import SCHEMA, frame, odd_texts


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs a tokenizer file")
    return tokenizer_path()


@given(st.lists(st.integers(1, 50), max_size=60))
def test_best_fit_equals_a_plain_search(sizes):
    rooms = []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = [r for r in rooms if r >= sizes[i]]
        best = min(fits, default=None)
        if best is None:
            rooms.append(50 - sizes[i])
        else:
            rooms[rooms.index(best)] -= sizes[i]
    spots = best_fit_decreasing(sizes, 50)
    used = {}
    for (window, offset), size in sorted(zip(spots, sizes)):
        assert offset == used.get(window, 0)
        used[window] = offset + size
    assert sorted(50 - u for u in used.values()) == sorted(rooms)
    assert all(u <= 50 for u in used.values())


def test_remembered_ids_equal_the_tokenizer(path):
    whole, remembered = Tokenizer.from_file(path), TokenIds(path)

    @settings(deadline=None, max_examples=300)
    @given(st.text(max_size=80) | st.text("aB's 'LL <|>\n\u0130\u0301é9", max_size=20))
    def equal(text):
        expected = array("I", whole.encode(text, add_special_tokens=False).ids).tobytes()
        assert remembered.encode(text) == expected

    equal()


def test_every_token_lies_in_one_piece(spark, path):
    texts = odd_texts()
    whole = Tokenizer.from_file(path)
    rows = pack(frame(spark, texts), path, window=64, group_pieces=50).collect()
    ids = {i: whole.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    sequences = {}
    for i, expected in ids.items():
        at = 0
        for r in sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"]):
            part = expected[at : at + r["length"]]
            assert (r["start"], r["doc_tokens"]) == (at, len(expected))
            assert r["ids_crc32"] == zlib.crc32(array("I", part).tobytes())
            sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
            at += r["length"]
        assert at == len(expected)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64


def test_empty_table(spark, path):
    assert pack(spark.createDataFrame([], SCHEMA), path).count() == 0
