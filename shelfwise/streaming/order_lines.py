"""Streaming ingestion and continuously maintained aggregates of order lines.

Landed raw lines are read as a file stream. Re-sent lines are recognised however
late they arrive: every micro-batch stores a short digest of each line that it saw
first, beside the stream's checkpoint, and leaves out lines whose digest an earlier one
stored. The digests stay on storage, so memory does not grow with the lines seen.

Aggregates work alike. Every micro-batch writes what its new lines add to each key, and
readers merge that by key. A micro-batch replayed after a failure looks at earlier
ones only and writes its own folders again, so nothing is lost or counted twice.
``compact_aggregate`` merges the changes so far into one row per key, which keeps reads short.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.numeric import MONEY, money
from shelfwise.functions.timeparse import parse_order_timestamp
from shelfwise.operators.cleaning import line_financials, parse_lines
from shelfwise.operators.joins import lookup_join
from shelfwise.sources.schemas import ORDER_LINE_COLUMNS, RAW_ORDER_LINES
from shelfwise.sources.tables import current_version, publish_version

MERGE_EVERY = 50  # micro-batches after which the digests of rows seen are merged

STREAM_LINE_COLUMNS = [
    "order_id",
    "customer_id",
    "order_timestamp",
    "order_date",
    "order_year_month",
    "channel",
    "payment_method",
    "product_id",
    "quantity",
    "shipping_cost",
    "order_status",
    "is_return",
    "gross_revenue",
    "net_revenue",
    "cogs",
    "realized_net_revenue",
    "realized_gross_margin",
]


def read_landed_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw order lines landing as Parquet files, as a stream (declared schema)."""
    reader = spark.readStream.schema(RAW_ORDER_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _digest(columns: list[str]) -> F.Column:
    """The first 16 bytes of a SHA-256 over the named values, NULLs included."""
    text = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def first_seen(rows: DataFrame, store: str, batch_id: int) -> DataFrame:
    """The distinct rows of a micro-batch that no earlier one had; kept in the cache until unpersisted.

    ``store`` has one folder of digests per micro-batch. Every ``MERGE_EVERY``-th holds those
    of all earlier ones too, so few are read; older folders may be deleted by their owner.
    """
    # One shuffle by digest serves both the distinct rows and the search among earlier ones.
    new = rows.withColumn("_sw_digest", _digest(rows.columns)).repartition("_sw_digest").distinct()
    earlier = None
    if batch_id:
        first = max(batch_id // MERGE_EVERY * MERGE_EVERY - 1, 0)
        folders = [os.path.join(store, f"batch_id={i}") for i in range(first, batch_id)]
        earlier = rows.sparkSession.read.schema("_sw_digest binary").parquet(*folders)
        new = new.join(earlier, "_sw_digest", "left_anti")
    new = new.persist()
    digests = new.select("_sw_digest")
    if earlier is not None and (batch_id + 1) % MERGE_EVERY == 0:
        digests = digests.unionByName(earlier)
    append_batches(store)(digests, batch_id)
    return new


def clean_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Readable lines cleaned as in the batch job."""
    readable = lines.filter(parse_order_timestamp("order_timestamp").isNotNull())
    costed = lookup_join(parse_lines(readable), products, "product_id", columns=["product_id", "unit_cost"])
    return line_financials(costed)


@dataclass
class StreamRun:
    """Locations used by one streaming job; a new job needs a new checkpoint folder."""

    checkpoint: str
    output: str
    quarantine: str | None = None

    def seen(self, what: str) -> str:
        """Where the digests of rows seen so far lie."""
        return os.path.join(self.checkpoint, "seen", what)


def _start(df: DataFrame, name: str, checkpoint: str, batch_fn: Callable, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.queryName(name).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(batch_fn)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def append_batches(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink appending a micro-batch under its own batch folder.

    A replayed batch overwrites its own folder, so retries never duplicate.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    return write


def start_clean_order_lines(
    spark: SparkSession,
    landing_dir: str,
    products: DataFrame,
    run: StreamRun,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream landed lines into the clean line table, quarantining unreadable ones.

    One query: lines are de-duplicated once, with two outputs per micro-batch.
    """
    raw = read_landed_lines(spark, landing_dir, max_files_per_trigger).select(*ORDER_LINE_COLUMNS)
    clean_out = append_batches(run.output)
    quarantine_out = append_batches(run.quarantine or os.path.join(run.output + "_quarantine"))

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = first_seen(batch, run.seen("lines"), batch_id)
        clean_out(clean_lines(lines, products).select(*STREAM_LINE_COLUMNS), batch_id)
        bad = lines.filter(parse_order_timestamp("order_timestamp").isNull()).select(*ORDER_LINE_COLUMNS)
        reason = F.when(F.col("order_timestamp").isNull(), F.lit("missing order_timestamp")).otherwise(
            F.lit("unreadable order_timestamp")
        )
        quarantine_out(bad.withColumn("quarantine_reason", reason), batch_id)
        lines.unpersist()

    return _start(raw, "clean_order_lines", run.checkpoint, write, available_now)


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("batch_id")


def read_aggregate(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Current rows of a continuously maintained aggregate, one per key."""
    snapshot = current_version(spark, os.path.join(path, "snapshots"))
    rows = spark.read.parquet(os.path.join(path, "updates"))
    if snapshot:
        rows = rows.where(F.col("batch_id") > int(os.path.basename(snapshot)[:12]))
    rows = rows.drop("batch_id")
    if snapshot:
        rows = rows.unionByName(spark.read.parquet(snapshot))
    _, keys, lowest, highest = AGGREGATES[kind]

    def merged(name: str) -> F.Column:
        if name in lowest or name in highest:
            return (F.min if name in lowest else F.max)(name)
        total = F.sum(name)
        return money(total) if rows.schema[name].dataType == MONEY else total

    return rows.groupBy(*keys).agg(*[merged(c).alias(c) for c in rows.columns if c not in keys])


def compact_aggregate(spark: SparkSession, path: str, kind: str) -> None:
    """Write the current rows as a snapshot, one per key; later reads start from it.

    Run it while the stream is stopped or between its micro-batches. Updates older
    than a published snapshot are no longer read and may be deleted by their owner.
    """
    last = spark.read.parquet(os.path.join(path, "updates")).agg(F.max("batch_id")).first()[0]
    snapshots, version = os.path.join(path, "snapshots"), f"{last:012d}-{uuid.uuid4().hex[:8]}"
    read_aggregate(spark, path, kind).write.parquet(os.path.join(snapshots, version))
    publish_version(spark, snapshots, version)


def _completed() -> F.Column:
    return F.col("order_status") == "Completed"


def daily_revenue_updates(clean: DataFrame, unseen: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per order date: what new lines add to Completed lines, distinct orders, revenue and margin.

    ``unseen`` gives the (date, order) pairs that come for the first time, which
    count as one order each.
    """
    done = clean.filter(_completed())
    line_rows = done.select(
        "order_date",
        F.lit(1).alias("_lines"),
        F.lit(0).alias("_orders"),
        F.col("net_revenue").alias("_net"),
        F.col("realized_gross_margin").alias("_margin"),
    )
    order_rows = unseen(done.select("order_date", "order_id")).select(
        "order_date",
        F.lit(0).alias("_lines"),
        F.lit(1).alias("_orders"),
        F.lit(None).cast(MONEY).alias("_net"),
        F.lit(None).cast(MONEY).alias("_margin"),
    )
    return line_rows.unionByName(order_rows).groupBy("order_date").agg(
        F.sum("_lines").cast("long").alias("completed_lines"),
        F.sum("_orders").cast("long").alias("completed_orders"),
        money(F.coalesce(F.sum("_net"), F.lit(0))).alias("net_revenue"),
        money(F.coalesce(F.sum("_margin"), F.lit(0))).alias("gross_margin"),
    )


def customer_activity_updates(clean: DataFrame, unseen: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per customer, from new lines: last order, last Completed order, Completed orders and revenue."""
    line_rows = clean.select(
        "customer_id",
        F.col("order_timestamp").alias("_ts"),
        F.when(_completed(), F.col("order_timestamp")).alias("_done_ts"),
        F.lit(0).alias("_orders"),
        F.when(_completed(), F.col("net_revenue")).alias("_net"),
    )
    order_rows = unseen(clean.filter(_completed()).select("customer_id", "order_id")).select(
        "customer_id",
        F.lit(None).cast("timestamp_ntz").alias("_ts"),
        F.lit(None).cast("timestamp_ntz").alias("_done_ts"),
        F.lit(1).alias("_orders"),
        F.lit(None).cast(MONEY).alias("_net"),
    )
    return line_rows.unionByName(order_rows).groupBy("customer_id").agg(
        F.max("_ts").alias("last_order_at"),
        F.max("_done_ts").alias("last_completed_at"),
        F.sum("_orders").cast("long").alias("completed_orders"),
        money(F.coalesce(F.sum("_net"), F.lit(0))).alias("completed_net_revenue"),
    )


def order_rollup_updates(clean: DataFrame, unseen: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per order, from new lines: header values, line and item counts, return flag and money sums.

    An order with several customers or statuses has a row for each, which readers merge;
    grouping by these texts needs no sort, unlike their minimum.
    """
    return clean.groupBy("order_id", "customer_id", "order_status").agg(
        F.min("shipping_cost").alias("shipping_cost"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("quantity").cast("long")).alias("item_count"),
        F.max(F.col("is_return").cast("int")).alias("is_returned"),
        money(F.sum("gross_revenue")).alias("gross_amount"),
        money(F.sum("net_revenue")).alias("net_amount"),
        money(F.coalesce(F.sum("cogs"), F.lit(0))).alias("cogs_amount"),
    )


# What new lines add, the key, and the columns whose lowest or highest value counts; others are summed.
AGGREGATES = {
    "daily_revenue": (daily_revenue_updates, ["order_date"], [], []),
    "customer_activity": (customer_activity_updates, ["customer_id"], [], ["last_order_at", "last_completed_at"]),
    "order_rollup": (order_rollup_updates, ["order_id"], ["customer_id", "order_status", "shipping_cost"], ["is_returned"]),
}


def start_aggregate(
    spark: SparkSession,
    kind: str,
    landing_dir: str,
    products: DataFrame,
    run: StreamRun,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start one continuously maintained aggregate ('daily_revenue', 'customer_activity', 'order_rollup')."""
    raw = read_landed_lines(spark, landing_dir, max_files_per_trigger).select(*ORDER_LINE_COLUMNS)
    sink = append_batches(os.path.join(run.output, "updates"))

    def write(batch: DataFrame, batch_id: int) -> None:
        cached = [first_seen(batch, run.seen("lines"), batch_id)]

        def unseen(orders: DataFrame) -> DataFrame:
            cached.append(first_seen(orders, run.seen("orders"), batch_id))
            return cached[-1]

        sink(AGGREGATES[kind][0](clean_lines(cached[0], products), unseen), batch_id)
        for rows in cached:
            rows.unpersist()

    return _start(raw, kind, run.checkpoint, write, available_now)
