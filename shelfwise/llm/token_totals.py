"""Token totals kept up to date from signed changes instead of recounting.

Totals are kept by source, language and tokenizer version. A batch of changes
holds inserts, deletes and revised counts; it is reduced to one signed delta per
group and committed under its batch id. Committing an id again changes nothing,
so a failed or repeated job can simply run once more. Totals are the sum of all
committed deltas.

A store is a folder: ``<batch id>/<attempt>/`` holds the deltas of one attempt.
An attempt counts once Spark has marked it complete; should two attempts of a
batch complete, readers take the first by name.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import map_batches, read, stored, work_folder
from shelfwise.llm.exact_dedup import exact_duplicates
from shelfwise.llm.token_ids import token_ids, tokenizer_path

KEYS = ["source", "lang", "tokenizer"]
_DELTA = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` (the version) and ``tokens`` of whole texts; null text: 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(tokenizer)
        for batch in batches:
            n = [len(encoder.encode(text.as_py() or "")) // 4 for text in batch.column(3)]
            columns = [*batch.columns[:3], pa.array(n, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source", "lang", "tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), "source", "lang", "text")
    counted = map_batches(rows, count, "doc_id long, source string, lang string, tokens long")
    return counted.withColumn("tokenizer", F.lit(version))


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add documents."""
    return counts.select(*KEYS, F.lit(1).alias("documents"), "tokens")


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take back documents as they were counted."""
    return counts.select(*KEYS, F.lit(-1).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace earlier counts, possibly under another key."""
    return deleted(before).unionByName(inserted(after))


def _committed(spark: SparkSession, store: str, batch: str = "*") -> list[str]:
    """One completed attempt of each matching batch."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{store}/{batch}/*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    first: dict[str, str] = {}
    for attempt in sorted(status.getPath().getParent().toString() for status in found):
        first.setdefault(attempt.rpartition("/")[0], attempt)
    return list(first.values())


def commit_changes(spark: SparkSession, store: str, batch_id: str, changes: DataFrame) -> bool:
    """Commit a batch once; False when its id was committed before.

    ``changes`` has the key columns and signed ``documents`` and ``tokens``. Null keys are
    groups of their own; null amounts count as 0.
    """
    batch = "batch-" + quote(batch_id, safe="").replace("_", "%5F").replace("%", "_")
    if _committed(spark, store, batch):
        return False
    deltas = changes.groupBy(*KEYS).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("documents", "tokens")]
    )
    deltas.write.parquet(f"{store}/{batch}/attempt-{uuid.uuid4().hex}")
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer over all committed batches.

    Groups whose documents have all been deleted are left out; a store without
    batches gives no rows.
    """
    found = _committed(spark, store)
    deltas = spark.read.schema(_DELTA).parquet(*found) if found else spark.createDataFrame([], _DELTA)
    totals = deltas.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents <> 0 or tokens <> 0")


def corpus_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of the ``documents`` table without its exact copies.

    One batch inserts every document; a second takes back the later copies of
    equal texts, without counting anything again.
    """
    docs, store = read(spark, folder, "documents"), work_folder(spark, "token-totals")
    counts = stored(count_tokens(docs, tokenizer_path(), "word_bpe_49k"), "token-counts")
    commit_changes(spark, store, "load", inserted(counts))
    copies = exact_duplicates(docs).where("not kept").select(F.col("doc_id").alias("copy_id"))
    commit_changes(spark, store, "copies", deleted(counts.join(copies, F.col("doc_id") == F.col("copy_id"), "left_semi")))
    return token_totals(spark, store)
