"""Web archives: writing WARC files, reading them back, and a global capture index.

Writing stores each distinct payload once, as a ``response`` record; later
captures of an equal payload become ``revisit`` records that name it. Files are
written by Spark's own text writer (a record ends in CR LF CR LF, so its last
line feed is the writer's separator) and can lie in any storage Spark reaches.

Reading parses records by their Content-Length and checks payload digests. Each
file gives a run of captures sorted by URL key, time and id. The runs are cut
into key ranges, and each range is merged by a loser tree, so captures come out
in global order without sorting them again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import map_batches, read, stored, text_bytes, work_folder

RECORDS_PER_FILE = 2_000
CAPTURED_AT = "2024-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def url_key(url: str) -> str:
    """Sort key of a URL: host labels reversed, then path and query, in lower case."""
    try:
        parts = urlsplit(url.strip().lower())
        host = parts.hostname or ""
    except ValueError:
        return url.lower()
    labels = host.removeprefix("www.").split(".")
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(labels))}){parts.path or '/'}{query}"


def warc_date(moment: datetime) -> str:
    """UTC with six decimals, so that dates sort as text; a time without a zone counts as UTC."""
    if moment.tzinfo is not None:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return f"{moment.isoformat(timespec='microseconds')}Z"


def record(page_id: str, url: str | None, payload: bytes, refers_to: str | None, captured_at: str) -> bytes:
    """One WARC record holding an HTTP response; a revisit keeps only the HTTP header."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    header = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{quote(page_id)}>",
        f"WARC-Date: {captured_at}",
        "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        header.append("WARC-Target-URI: " + "".join(quote(c) if c <= " " else c for c in url))
    if refers_to is not None:
        header.append(f"WARC-Refers-To: <urn:page:{quote(refers_to)}>")
        header.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, headers by lower-case name, block) of each record of an uncompressed archive."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        length = int(headers["content-length"])
        yield at, headers, archive[end + 4 : end + 4 + length]
        at = end + 4 + length + 4


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 0,
    captured_at: str = CAPTURED_AT,
    records_per_file: int = RECORDS_PER_FILE,
    time_column: str | None = None,
) -> None:
    """Write one record per page as gzipped WARC files below ``folder``.

    Capture times come from the timestamps in ``time_column``; pages without one
    get ``captured_at``. Of equal payloads of at least ``revisit_bytes`` bytes, the
    earliest capture, or of several the smallest page_id, is stored and the others
    refer to it. Null html is an empty payload, a null url leaves out the target.
    Other columns are ignored.
    """
    html = text_bytes("html")
    moment, earliest = F.lit(None).cast("timestamp"), F.min("page_id")
    if time_column is not None:
        moment = F.coalesce(F.col(time_column), F.lit(captured_at).cast(pages.schema[time_column].dataType))
        earliest = F.min(F.struct("moment", "page_id"))["page_id"]
    narrow = stored(
        pages.select(
            "page_id",
            F.unhex(F.sha1(html)).alias("digest"),
            F.octet_length(html).alias("size"),
            moment.alias("moment"),
        ),
        "payloads",
    ).where(F.col("size") >= revisit_bytes)
    first = narrow.groupBy("digest").agg(earliest.alias("refers_to"), F.count(F.lit(1)).alias("n"))
    first = stored(first.where("n > 1"), "first-pages")  # as a plain table, so that the join can split a large group
    revisits = (
        narrow.join(first, "digest")
        .where("page_id <> refers_to")
        .select(F.col("page_id").alias("revisit_id"), "refers_to")
        .distinct()
    )
    rows = pages.select("page_id", "url", html.alias("html"), moment.alias("moment"))
    rows = rows.join(revisits, rows["page_id"] == revisits["revisit_id"], "left").select(
        "page_id", "url", "html", "refers_to", "moment"
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                built = []
                for page_id, url, payload, refers_to, at in zip(*(c.to_pylist() for c in part.columns)):
                    names = ["" if x is None else str(x) for x in (page_id, refers_to)]
                    date = captured_at if at is None else warc_date(at)
                    whole = record(names[0], url, payload, None if refers_to is None else names[1], date)
                    built.append(whole[:-1].decode())
                yield pa.RecordBatch.from_arrays([pa.array(built, pa.string())], ["value"])

    writer = map_batches(rows, build, "value string").write.option("maxRecordsPerFile", records_per_file)
    writer.text(folder, compression="gzip", lineSep="\n")


CAPTURE = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "url_key string, captured_at string, file string, offset long"
)
_CAPTURE = pa.schema(
    [
        ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url_key", pa.string()),
        ("captured_at", pa.string()), ("file", pa.string()), ("offset", pa.int64()),
    ]
)


def _page_id(name: str | None) -> int | None:
    """The page a record id names; ids that other writers gave name none."""
    number = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(number[1]) if number else None


def _payload_size(http: bytes) -> int | None:
    """The payload's size as its HTTP header states it."""
    stated = re.search(rb"(?im)^content-length:[ \t]*(\d+)[ \t]*\r?$", http)
    return int(stated[1]) if stated else None


def _order(capture: dict) -> tuple:
    """Captures are ordered by URL key, time and id; a missing id comes first."""
    return capture["url_key"], capture["captured_at"], capture["page_id"] is not None, capture["page_id"] or 0


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Captures of all archives below ``folder``; each file gives one sorted run.

    Files may be compressed as a whole or record by record. Captures are records of
    type ``response`` and ``revisit``; others, such as ``warcinfo``, are passed over.
    Records with ids from other writers have a null ``page_id``. A response without a
    SHA-1 digest gets its own; one with a wrong digest raises an error.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                name, run = path.as_py().rsplit("/", 1)[-1], []
                for offset, headers, block in records(gzip.GzipFile(fileobj=io.BytesIO(content.as_py())).read()):
                    if headers["warc-type"] not in ("response", "revisit"):
                        continue
                    http, _, payload = block.partition(b"\r\n\r\n")
                    kind, _, digest = headers.get("warc-payload-digest", "").partition(":")
                    digest, size = digest if kind.lower() == "sha1" else None, _payload_size(http)
                    if headers["warc-type"] == "response":
                        found, size = payload_digest(payload), len(payload)
                        if digest not in (None, found):
                            raise ValueError(f"damaged payload in {name} at byte {offset}")
                        digest = found
                    run.append(
                        {
                            "page_id": _page_id(headers["warc-record-id"]),
                            "payload_bytes": size,
                            "payload_digest": digest,
                            "record_type": headers["warc-type"],
                            "refers_to": _page_id(headers.get("warc-refers-to")),
                            "url_key": url_key(headers.get("warc-target-uri", "")),
                            "captured_at": headers["warc-date"],
                            "file": name,
                            "offset": offset,
                        }
                    )
                yield pa.RecordBatch.from_pylist(sorted(run, key=_order), _CAPTURE)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return map_batches(files.select("path", "content"), parse, CAPTURE)


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match.

    After the winner leaves, only the matches on its own path are played again.
    """

    _END = (1,)

    def __init__(self, runs: Iterable[Iterable[tuple]]):
        self.runs = [iter(run) for run in runs]
        self.heads = [self._next(i) for i in range(len(self.runs))]
        k = len(self.runs)
        self.losers = [0] * max(k, 1)
        winners = [0] * k + list(range(k))
        for node in range(k - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self.heads[a] <= self.heads[b] else (b, a)
        self.winner = winners[1] if k > 1 else 0

    def _next(self, run: int) -> tuple:
        item = next(self.runs[run], None)
        return self._END if item is None else (0, item[0], run, item)

    def __iter__(self) -> Iterator[tuple]:
        heads, losers, k = self.heads, self.losers, len(self.runs)
        while k and heads[self.winner] is not self._END:
            winner = self.winner
            yield heads[winner][3]
            heads[winner] = self._next(winner)
            node = (winner + k) >> 1
            while node:
                if heads[losers[node]] < heads[winner]:
                    winner, losers[node] = losers[node], winner
                node >>= 1
            self.winner = winner


def merge_captures(captures: DataFrame) -> DataFrame:
    """Merge the sorted runs of all files into one globally ordered index.

    Partitions of the result are consecutive key ranges. The full key includes
    the page id, so even a URL captured very often is spread over ranges.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                runs.setdefault(row["file"], []).append((_order(row), row))
        for run in runs.values():  # blocks of one run may arrive out of turn
            if any(a[0] > b[0] for a, b in zip(run, run[1:])):
                run.sort(key=lambda item: item[0])
        block: list[dict] = []
        for _, row in LoserTree(runs.values()):
            block.append(row)
            if len(block) == 5_000:
                yield pa.RecordBatch.from_pylist(block, _CAPTURE)
                block = []
        yield pa.RecordBatch.from_pylist(block, _CAPTURE)

    index = stored(captures, "capture-runs")
    return map_batches(index.repartitionByRange("url_key", "captured_at", "page_id"), merge, CAPTURE)


def archive(pages: DataFrame, revisit_bytes: int = 0, time_column: str | None = None) -> DataFrame:
    """Write pages as WARC files, read them back and return the merged capture index.

    One row per page with its full payload's size and digest, whether it is
    stored (``response``) or refers to another page (``revisit``), its URL key,
    time, file and offset. An empty table gives an empty index.
    """
    folder = work_folder(pages.sparkSession, "warc")
    write_archives(pages, folder, revisit_bytes, time_column=time_column)
    return merge_captures(read_captures(pages.sparkSession, folder))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive and index the whole ``pages`` table."""
    return archive(read(spark, folder, "pages"))
