import base64
import gzip
import hashlib
import os

from hypothesis import given
from hypothesis import strategies as st

from shelfwise.llm.warc import LoserTree, archive, merge_captures, read_captures, record, url_key
from tests.llm.documents import odd_texts


def pages(spark, texts):
    urls = [None, "http://b.example/x?q=1", "https://www.a.example/", "not a url\r\nX: y", "http://[bad"]
    rows = [(i, urls[i % 5], t, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, digest string")


def test_archives_give_back_every_payload(spark):
    texts = odd_texts() * 2
    for least in (0, 50):
        rows = archive(pages(spark, texts), revisit_bytes=least).collect()
        assert len(rows) == len(texts)
        for r in rows:
            payload = (texts[r["page_id"]] or "").encode()
            first = next(i for i, t in enumerate(texts) if (t or "").encode() == payload)
            refers = first if first != r["page_id"] and len(payload) >= least else None
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            kind = "response" if refers is None else "revisit"
            assert tuple(r)[1:5] == (len(payload), digest, kind, refers)
        keys = [(r["url_key"], r["captured_at"], r["page_id"]) for r in rows]
        assert keys == sorted(keys)


def test_captures_of_one_url_are_ordered_by_time(spark):
    times = ["2024-03-01 10:00:00.5", None, "2023-05-01 00:00:00", "2024-03-01 10:00:00"]
    rows = [(i, "http://a.example/", "same", t) for i, t in enumerate(times)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, seen string")
    table = table.withColumn("seen", table["seen"].cast("timestamp_ntz"))
    found = archive(table, time_column="seen").collect()
    assert [(r["page_id"], r["captured_at"], r["refers_to"]) for r in found] == [
        (2, "2023-05-01T00:00:00.000000Z", None),
        (1, "2024-01-01T00:00:00.000000Z", 2),
        (3, "2024-03-01T10:00:00.000000Z", 2),
        (0, "2024-03-01T10:00:00.500000Z", 2),
    ]


def test_reads_archives_of_other_writers(spark, scratch):
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: 4\r\n\r\na: b\r\n\r\n"
    http = b"HTTP/1.1 200 OK\r\ncontent-length: 2\r\nServer: x\r\n\r\nhi"
    plain = (
        b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:2>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
        b"WARC-Target-URI: http://a.example/\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(http), http)
    )
    ours = [record(str(i), "http://b.example/", b"x" * i, None if i else "7", "2024-01-01T00:00:00Z") for i in range(3)]
    with open(os.path.join(scratch, "made-up.warc.gz"), "wb") as file:
        file.write(b"".join(gzip.compress(part) for part in [info, plain, *ours]))
    found = merge_captures(read_captures(spark, scratch)).collect()
    assert [(r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in found] == [
        (None, 2, "response", None), (0, 0, "revisit", 7), (1, 1, "response", None), (2, 2, "response", None),
    ]


def test_empty_table(spark):
    assert archive(pages(spark, [])).count() == 0


@given(st.lists(st.lists(st.integers(0, 20)), max_size=9))
def test_loser_tree_merges_sorted_runs(runs):
    merged = [x[0] for x in LoserTree([[(x, None) for x in sorted(run)] for run in runs])]
    assert merged == sorted(x for run in runs for x in run)


def test_url_keys_group_hosts():
    assert url_key("HTTPS://www.Shop.Example.com/A?b=1") == "com,example,shop)/a?b=1"
    assert url_key("") == ")/"
