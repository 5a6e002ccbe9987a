"""Exact de-duplication of texts, built from DataFrame functions only.

Texts are equal when they agree after removing ASCII white space. Two passes
over a Bloom filter keep the shuffle small:

1. Every text sets two slots of a counting filter; slots hit at least twice are
   kept as 64-bit words, few enough to be broadcast.
2. A text whose two slots are not both marked is certainly unique and passes
   straight through. Only the others are shuffled by digest and grouped exactly.

A filter tells texts apart while it has many more slots than texts. The digests are
therefore split into as many ranges as the corpus needs, each with a filter of its own.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import read, stored, work_folder
from shelfwise.sources.tables import path_exists

WHITE_SPACE = " \t\n\x0b\f\r"
FILTER_BITS = 29  # slots of a filter as a power of two; its marked words take some 100 MB when broadcast
SLOTS_PER_TEXT = 16  # two of them set: about one unique text in 70 meets two marked slots by chance
TASK_TEXTS = 1 << 24


def text_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id, code points and SHA-256 of the text without white space (null: empty)."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(
        F.col(id_column).alias("doc_id"),
        F.length(text).alias("chars"),
        F.unhex(F.sha2(F.translate(text, WHITE_SPACE, "").cast("binary"), 256)).alias("digest"),
    )


def _with_slots(digests: DataFrame, filter_bits: int) -> DataFrame:
    """Add the two filter slots of each digest, one in either half of the filter."""
    half = 1 << (filter_bits - 1)
    return digests.withColumns(
        {
            "slot_a": F.pmod(F.xxhash64("digest"), F.lit(half)),
            "slot_b": F.pmod(F.xxhash64("digest", F.lit(1)), F.lit(half)) + half,
        }
    )


def repeated_slots(slotted: DataFrame) -> DataFrame:
    """Filter words (``word``, ``bits``) marking the slots hit more than once."""
    slot = F.explode(F.array("slot_a", "slot_b")).alias("slot")
    hits = slotted.select(slot).groupBy("slot").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    return hits.groupBy(F.expr("slot div 64").alias("word")).agg(F.bit_or(bit).alias("bits"))


def _tested(digests: DataFrame, filter_bits: int) -> DataFrame:
    """Digests with ``suspect``, false only where no other text can be equal."""
    slotted = _with_slots(digests, filter_bits)
    marks = stored(repeated_slots(slotted), "filter")
    tested = slotted
    for slot in ("slot_a", "slot_b"):
        side = F.broadcast(marks.select(F.col("word").alias(f"{slot}_word"), F.col("bits").alias(f"{slot}_bits")))
        tested = tested.join(side, F.expr(f"{slot} div 64") == F.col(f"{slot}_word"), "left")
    marked = [
        F.coalesce(F.expr(f"getbit({slot}_bits, cast({slot} & 63 as int)) = 1"), F.lit(False))
        for slot in ("slot_a", "slot_b")
    ]
    return tested.select("doc_id", "chars", "digest", (marked[0] & marked[1]).alias("suspect"))


def with_suspects(digests: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Test stored digests range by range, so that no filter gets more texts than it can tell apart.

    Digests are sorted into ranges inside tasks of some ``TASK_TEXTS`` texts, without a shuffle.
    """
    spark, texts = digests.sparkSession, digests.count()
    ranges = ceil(texts * SLOTS_PER_TEXT / (1 << filter_bits))
    if ranges <= 1:
        return _tested(digests, filter_bits)
    parts, results = work_folder(spark, "digest-ranges"), work_folder(spark, "tested")
    part = F.pmod(F.xxhash64("digest", F.lit(2)), F.lit(ranges)).alias("part")
    digests.coalesce(ceil(texts / TASK_TEXTS)).select("*", part).write.partitionBy("part").parquet(parts)
    for number in range(ranges):
        path = f"{parts}/part={number}"
        if path_exists(spark, path):
            tested = _tested(spark.read.schema(digests.schema).parquet(path), filter_bits)
            tested.write.mode("append").parquet(results)
    return spark.read.schema(tested.schema).parquet(results)


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", filter_bits: int = FILTER_BITS
) -> DataFrame:
    """Group equal texts; one row per input row.

    Columns: ``doc_id``, ``keep_id`` (the row that stays: most code points in
    the original text, then smallest id), ``group_size``, ``kept``,
    ``text_sha256``. Null text counts as empty, so all empty, blank and null
    texts are one group. A null id stays only when its group has no other.
    Rows repeating one id are counted singly and share their fate. Other
    columns are ignored. An empty table gives an empty result.
    """
    tested = with_suspects(stored(text_digests(docs, id_column, text_column), "digests"), filter_bits)

    suspects = tested.where("suspect").select("doc_id", "chars", "digest")
    best = F.min(F.struct((-F.col("chars")).alias("less"), F.col("doc_id").isNull().alias("no_id"), "doc_id"))
    groups = suspects.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
    groups = stored(groups, "groups")  # as a plain table, so that the join can split a large group
    grouped = suspects.join(groups, "digest").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", "digest"
    )
    unique = tested.where("not suspect").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest"
    )
    return unique.unionByName(grouped).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without later copies of equal texts; all columns stay."""
    gone = exact_duplicates(docs).where("not kept").select(F.col("doc_id").alias("_gone_id")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone_id"], "left_anti")


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over the whole ``documents`` table."""
    return exact_duplicates(read(spark, folder, "documents"))
