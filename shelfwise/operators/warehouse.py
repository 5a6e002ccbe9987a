"""Star schema: calendar, channel, product and customer dimensions and two facts.

Surrogate keys are dense 1..n numbers in natural-key order, assigned with the
distributed ordering helper instead of a single-partition window. Dimension
lookups are joins: small dimensions (channel, calendar, catalogue) are
broadcast after a size check, the customer dimension is shuffle-joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.numeric import MONEY, money
from shelfwise.functions.timeparse import ntz_literal
from shelfwise.operators.joins import lookup_join
from shelfwise.operators.ordering import global_row_number, global_running_sum

DEFAULT_CALENDAR = ("2024-01-01", "2025-12-31")

# Sales channels of the channel dimension: (key, canonical name, platform type).
CHANNELS = [
    (1, "Web", "Desktop / Mobile Browser"),
    (2, "Mobile App", "iOS / Android Native"),
    (3, "In-Store", "Brick & Mortar POS"),
]


def load_time(created_at: dt.datetime | None = None) -> F.Column:
    """One load timestamp for a whole load, as ``timestamp_ntz``."""
    value = created_at or dt.datetime.now().replace(microsecond=0)
    return ntz_literal(value)


def date_key(date_col) -> F.Column:
    """yyyymmdd integer key of a date."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def dim_date(spark: SparkSession, start: str = DEFAULT_CALENDAR[0], end: str = DEFAULT_CALENDAR[1]) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; Monday is day 1."""
    n_days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1
    days = spark.range(0, n_days, numPartitions=max(1, min(8, n_days // 4000))).select(F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("d"))
    d = F.col("d")
    dow = (F.weekday(d) + 1).cast("int")
    month = F.month(d)
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        month.alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("calendar_quarter"),
        F.year(d).alias("calendar_year"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.when(dow >= 6, 1).otherwise(0).alias("is_weekend"),
        F.when(((month == 11) & (F.dayofmonth(d) >= 15)) | (month == 12), 1).otherwise(0).alias("is_holiday_season"),
    )


def dim_channel(spark: SparkSession) -> DataFrame:
    """The three canonical sales channels with their keys and platform types."""
    return spark.createDataFrame(CHANNELS, "channel_key bigint, channel_name string, platform_type string")


def surrogate_keys(df: DataFrame, order_by: list, name: str) -> DataFrame:
    """Dense 1..n keys in ``order_by`` order (a total order over the rows)."""
    return global_row_number(df, order_by, name)


def dim_product(products: DataFrame, created_at: dt.datetime | None = None) -> DataFrame:
    """Product dimension keyed 1..n in product_id order."""
    keyed = surrogate_keys(products, ["product_id"], "product_key")
    return keyed.select(
        "product_key",
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "unit_cost",
        "unit_price",
        "standard_margin_rate",
        "supplier_lead_time_days",
        load_time(created_at).alias("created_at"),
    )


def dim_customer(customers: DataFrame, created_at: dt.datetime | None = None) -> DataFrame:
    """Customer dimension keyed 1..n in customer_id order."""
    keyed = surrogate_keys(customers, ["customer_id"], "customer_key")
    return keyed.select(
        "customer_key",
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "age",
        "age_group",
        "income_bracket",
        "region",
        "acquisition_channel",
        "acquisition_date",
        "loyalty_tier",
        load_time(created_at).alias("created_at"),
    )


def order_rollup(lines: DataFrame) -> DataFrame:
    """Roll clean lines up to one row per order_id (natural keys only).

    Header fields are equal on every line of an order; ``min`` picks them
    deterministically. Money and quantities are summed; shipping is an order fee
    repeated on each line and is not summed.
    """
    return lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("channel").alias("channel"),
        F.min("order_timestamp").alias("order_timestamp"),
        F.min("order_date").alias("order_date"),
        F.min("order_status").alias("order_status"),
        F.min("payment_method").alias("payment_method"),
        F.max(F.col("is_return").cast("int")).alias("is_returned"),
        money(F.sum("gross_revenue")).alias("gross_amount"),
        money(F.sum("discount_amount")).alias("discount_amount"),
        money(F.sum("net_revenue")).alias("net_amount"),
        money(F.coalesce(F.sum("cogs"), F.lit(0).cast(MONEY))).alias("cogs_amount"),
        F.sum(F.col("quantity").cast("long")).alias("item_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.min("shipping_cost").alias("shipping_cost"),
        F.min("delivery_days").alias("delivery_days"),
    ).withColumn("gross_margin", money(F.col("net_amount") - F.col("cogs_amount")))


FACT_ORDER_COLUMNS = [
    "order_key",
    "order_id",
    "customer_key",
    "date_key",
    "channel_key",
    "order_timestamp",
    "order_status",
    "payment_method",
    "is_returned",
    "gross_amount",
    "discount_amount",
    "net_amount",
    "cogs_amount",
    "gross_margin",
    "item_count",
    "shipping_cost",
    "delivery_days",
]


def customer_keys(dim_cust: DataFrame) -> DataFrame:
    return dim_cust.select("customer_id", "customer_key")


def fact_orders(
    lines: DataFrame,
    dim_cust: DataFrame,
    dim_chan: DataFrame,
    with_order_key: bool = True,
) -> DataFrame:
    """Order-grain fact: order roll-up with surrogate keys (NULL when unmatched).

    Without ``with_order_key`` the order_key column is NULL and no global
    numbering pass runs; analytical queries that never read order_key use that.
    """
    orders = order_rollup(lines)
    orders = orders.join(customer_keys(dim_cust), "customer_id", "left")
    orders = lookup_join(orders, dim_chan, "channel", columns=[F.col("channel_name").alias("channel"), "channel_key"])
    orders = orders.withColumn("date_key", date_key("order_date"))
    if with_order_key:
        orders = surrogate_keys(orders, ["order_id"], "order_key")
    else:
        orders = orders.withColumn("order_key", F.lit(None).cast("long"))
    return orders.select(*FACT_ORDER_COLUMNS)


FACT_ITEM_COLUMNS = [
    "item_key",
    "order_key",
    "order_id",
    "customer_key",
    "product_key",
    "date_key",
    "channel_key",
    "quantity",
    "unit_price",
    "unit_cost",
    "discount_percent",
    "gross_revenue",
    "discount_amount",
    "net_revenue",
    "cogs",
    "gross_profit",
    "order_status",
    "is_returned",
]

# Clean-line columns that follow order_id and product_id in the item order.
_ITEM_TIEBREAK = [
    "customer_id",
    "order_timestamp",
    "channel",
    "payment_method",
    "quantity",
    "unit_price",
    "discount_percent",
    "shipping_cost",
    "order_status",
    "delivery_days",
    "is_return",
    "unit_cost",
]


def _number_items(items: DataFrame, lines: DataFrame) -> DataFrame:
    """Dense 1..n item keys in the order of the clean-line columns.

    Only one count per order is put into a global order; items are numbered within their order.
    """
    counts = lines.where("order_id IS NOT NULL").groupBy("order_id").agg(F.count(F.lit(1)).alias("_sw_size"))
    upto = global_running_sum(counts, ["order_id"], {"_sw_upto": "_sw_size"})
    nulls = lines.where("order_id IS NULL").count()
    before = upto.select("order_id", (F.col("_sw_upto").cast("long") - F.col("_sw_size") + nulls).alias("_sw_before"))
    within = Window.partitionBy("order_id").orderBy(*[F.col(c).asc_nulls_first() for c in ["product_id", *_ITEM_TIEBREAK]])
    numbered = items.join(before, "order_id", "left")
    key = F.coalesce("_sw_before", F.lit(0)) + F.row_number().over(within)
    return numbered.withColumn("item_key", key.cast("long")).drop("_sw_before")


def fact_order_items(
    lines: DataFrame,
    dim_cust: DataFrame,
    dim_prod: DataFrame,
    dim_chan: DataFrame,
    orders: DataFrame | None = None,
    with_item_key: bool = True,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Line-grain fact with keys to the order and every dimension and gross profit.

    ``keep`` names extra clean-line columns to carry after the fact columns.
    """
    items = lines.join(customer_keys(dim_cust), "customer_id", "left")
    items = lookup_join(items, dim_prod, "product_id", columns=["product_id", "product_key"])
    items = lookup_join(items, dim_chan, "channel", columns=[F.col("channel_name").alias("channel"), "channel_key"])
    if orders is not None:
        items = items.join(orders.select("order_id", "order_key"), "order_id", "left")
    else:
        items = items.withColumn("order_key", F.lit(None).cast("long"))
    items = items.withColumns(
        {
            "date_key": date_key("order_date"),
            "gross_profit": money(F.col("net_revenue") - F.col("cogs")),
            "is_returned": F.col("is_return").cast("int"),
        }
    )
    if with_item_key:
        items = _number_items(items, lines)
    else:
        items = items.withColumn("item_key", F.lit(None).cast("long"))
    return items.select(*FACT_ITEM_COLUMNS, *keep)
