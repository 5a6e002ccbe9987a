import hashlib
import re

from shelfwise.llm.decontaminate import contamination, drop_contaminated
from tests.llm.documents import SCHEMA, frame, odd_texts, sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items):
    own, hit, held = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        for part in [w[i : i + 10] for i in range(max(1, len(w) - 9))] if w else []:
            for i in range(len(own) - len(part) + 1):
                if own[i : i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    held.add(str(item_id))
    digest = hashlib.sha256(",".join(sorted(held)).encode()).hexdigest()
    return len(own), len(hit), len(held), digest, bool(hit)


def inputs():
    question = sentence(50, 30)
    items = [(1, question), (2, "Short one here"), (10, sentence(4, 9000)[2000:2300]), (3, None), (4, "?!"), (5, question)]
    part = " ".join(question.split()[4:17])
    texts = odd_texts() + [
        f"{sentence(7, 20)} {part.upper()}! {sentence(8, 20)}", f"so, SHORT-one\nhere; short one", question.replace(" ", " -- "),
        " ".join(question.split()[:9]),
    ]
    return texts, items


def test_equals_a_plain_search(spark):
    texts, items = inputs()
    bench = spark.createDataFrame(items, "item_id int, text string")
    rows = contamination(frame(spark, texts), bench).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:6] == by_hand(texts[r["doc_id"]], items)
        text = texts[r["doc_id"]] or ""
        assert sum(len(words(text[s["start"] : s["end"]])) for s in r["spans"]) == r["n_hit"]


def test_clean_documents_stay(spark):
    texts, items = inputs()
    docs = frame(spark, texts)
    left = drop_contaminated(docs, spark.createDataFrame(items, "item_id int, text string"))
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {i for i, t in enumerate(texts) if not by_hand(t, items)[4]}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id int, text string")
    assert contamination(spark.createDataFrame([], SCHEMA), none).count() == 0
    assert {r["contaminated"] for r in contamination(frame(spark, odd_texts()), none).collect()} == {False}
