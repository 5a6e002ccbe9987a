"""Cleaning of the three raw inputs and the line-grain analytical mart.

Every step is a column expression or a keyed aggregate, so the whole job is a
single lazy plan: de-duplication is one hash aggregate per entity, lead-time
and age imputation are aggregates over bounded value domains, and the product
cost lookup joins against the catalogue, which is bounded in size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numeric import MONEY, RATE, money
from shelfwise.functions.text import canonical_channel, strip_ws, title_words
from shelfwise.functions.timeparse import parse_order_timestamp
from shelfwise.operators.joins import lookup_join
from shelfwise.sources.schemas import ORDER_LINE_COLUMNS

# Lead time used when a subcategory has no known lead time at all.
DEFAULT_LEAD_TIME_DAYS = 5

# Right-closed age bins: (lower bound exclusive, upper bound inclusive, label).
AGE_BINS = [(0, 25, "18-25"), (25, 35, "26-35"), (35, 50, "36-50"), (50, 65, "51-65"), (65, 120, "65+")]

CUSTOMER_TEXT_COLUMNS = ["first_name", "last_name", "email", "region", "acquisition_channel", "loyalty_tier"]


def dedup_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key; rows sharing a key are copies of each other."""
    return df.dropDuplicates(keys)


def dedup_exact(df: DataFrame, columns: list[str], partition_by: str | None = None) -> DataFrame:
    """Keep one row per distinct value of ``columns`` (before any normalising).

    With ``partition_by`` (one of ``columns``) the rows are hash-partitioned on
    that column first; the de-duplication then needs no further shuffle and
    later aggregates keyed by that column reuse the partitioning.
    """
    if partition_by:
        df = df.repartition(F.col(partition_by))
    return df.dropDuplicates(columns)


def impute_group_median(df: DataFrame, column: str, by: str, fallback: float) -> DataFrame:
    """Fill ``column`` with the exact median of its group, else ``fallback``.

    The median aggregate keeps a value->count map per group, so its memory is
    bounded by the number of distinct values, not by the row count.
    """
    medians = df.groupBy(by).agg(F.median(column).alias("_sw_median"))
    filled = df.join(medians, by, "left").withColumn(
        column, F.coalesce(F.col(column), F.col("_sw_median"), F.lit(float(fallback)))
    )
    return filled.drop("_sw_median")


def bin_ages(age) -> F.Column:
    """Right-closed age bins; NULL outside (0, 120]."""
    age = F.col(age) if isinstance(age, str) else age
    expr = None
    for low, high, label in AGE_BINS:
        cond = (age > low) & (age <= high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def clean_products(raw: DataFrame) -> DataFrame:
    """De-duplicated, normalised catalogue with imputed lead times and standard margin."""
    p = dedup_by_key(raw, ["product_id"]).withColumns(
        {
            "product_name": strip_ws("product_name"),
            "subcategory": strip_ws("subcategory"),
            "category": title_words(strip_ws("category")),
        }
    )
    p = impute_group_median(p, "supplier_lead_time_days", "subcategory", DEFAULT_LEAD_TIME_DAYS)
    margin = money(F.col("unit_price") - F.col("unit_cost"))
    return p.select(
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "unit_price",
        "unit_cost",
        F.col("supplier_lead_time_days").cast("int").alias("supplier_lead_time_days"),
        margin.alias("standard_margin"),
        F.round(F.try_divide(margin, F.col("unit_price")), 4).try_cast(RATE).alias("standard_margin_rate"),
    )


def median_age(customers: DataFrame) -> float | None:
    """Exact median of known ages over de-duplicated customers (a fitted statistic)."""
    row = customers.agg(F.median("age").alias("m")).first()
    return None if row is None else row["m"]


def clean_customers(raw: DataFrame) -> DataFrame:
    """De-duplicated customer master with normalised text, imputed age and age groups."""
    c = dedup_by_key(raw, ["customer_id"])
    c = c.withColumns({name: strip_ws(name) for name in CUSTOMER_TEXT_COLUMNS})
    c = c.withColumn("email", F.lower("email"))
    fill_age = median_age(c)
    age = F.coalesce(F.col("age"), F.lit(fill_age).cast("double")).cast("int")
    c = c.withColumn("age", age)
    return c.select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "age",
        F.coalesce("income_bracket", F.lit("Unknown")).alias("income_bracket"),
        "region",
        "acquisition_channel",
        F.try_to_date("acquisition_date", "yyyy-MM-dd").alias("acquisition_date"),
        "loyalty_tier",
        bin_ages("age").alias("age_group"),
    )


CLEAN_LINE_COLUMNS = [
    "order_id",
    "customer_id",
    "order_timestamp",
    "channel",
    "payment_method",
    "product_id",
    "quantity",
    "unit_price",
    "discount_percent",
    "shipping_cost",
    "order_status",
    "delivery_days",
    "order_date",
    "order_year_month",
    "is_return",
    "unit_cost",
    "gross_revenue",
    "discount_amount",
    "net_revenue",
    "cogs",
    "realized_net_revenue",
    "realized_cogs",
    "realized_gross_margin",
]


@dataclass(frozen=True)
class CleanedLines:
    """Clean order lines and the lines set aside because their time is unreadable."""

    clean: DataFrame
    quarantine: DataFrame


def line_financials(lines: DataFrame) -> DataFrame:
    """Return flag, absolute quantity and decimal line money (discount rounded half up)."""
    gross = money(F.col("quantity") * F.col("unit_price"))
    completed = F.col("order_status") == "Completed"
    zero = F.lit(0).cast(MONEY)
    out = lines.withColumns(
        {
            "is_return": (F.col("order_status") == "Returned") | (F.col("quantity") < 0),
            "quantity": F.abs("quantity"),
        }
    )
    out = out.withColumn("gross_revenue", gross)
    out = out.withColumn(
        "discount_amount", money(F.round(F.col("gross_revenue") * F.col("discount_percent"), 2))
    )
    out = out.withColumns(
        {
            "net_revenue": money(F.col("gross_revenue") - F.col("discount_amount")),
            "cogs": money(F.col("quantity") * F.col("unit_cost")),
        }
    )
    out = out.withColumns(
        {
            "realized_net_revenue": F.when(completed, F.col("net_revenue")).otherwise(zero),
            "realized_cogs": F.when(completed, F.col("cogs")).otherwise(zero),
        }
    )
    return out.withColumn(
        "realized_gross_margin", money(F.col("realized_net_revenue") - F.col("realized_cogs"))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Canonical channel and parsed order time (NULL when unreadable) with date and month."""
    out = lines.withColumns(
        {
            "channel": canonical_channel("channel"),
            "order_timestamp": parse_order_timestamp("order_timestamp"),
        }
    )
    return out.withColumns(
        {
            "order_date": F.to_date("order_timestamp"),
            "order_year_month": F.date_format("order_timestamp", "yyyy-MM"),
        }
    )


def split_order_lines(raw: DataFrame, products: DataFrame) -> CleanedLines:
    """Exact-deduplicate raw lines, then clean the readable ones and quarantine the rest.

    ``products`` is a clean catalogue; its unit cost is looked up by product_id.
    Quarantined lines keep their raw values plus a ``quarantine_reason``.
    """
    # Copies of a line share its order_id: partitioning on it de-duplicates in
    # place and leaves the lines clustered for order-level roll-ups.
    deduped = dedup_exact(raw, ORDER_LINE_COLUMNS, partition_by="order_id").select(*ORDER_LINE_COLUMNS)
    readable = parse_order_timestamp("order_timestamp").isNotNull()
    reason = F.when(F.col("order_timestamp").isNull(), F.lit("missing order_timestamp")).otherwise(
        F.lit("unreadable order_timestamp")
    )
    quarantine = deduped.filter(~readable).withColumn("quarantine_reason", reason)
    good = lookup_join(
        parse_lines(deduped.filter(readable)), products, "product_id", columns=["product_id", "unit_cost"]
    )
    clean = line_financials(good).select(*CLEAN_LINE_COLUMNS)
    return CleanedLines(clean=clean, quarantine=quarantine)


def clean_order_lines(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Clean order lines (quarantined lines left out)."""
    return split_order_lines(raw, products).clean


MART_CUSTOMER_COLUMNS = [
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
]
MART_PRODUCT_COLUMNS = ["product_name", "category", "subcategory", "standard_margin_rate", "supplier_lead_time_days"]


def analytical_mart(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with customer and product attributes; lines with unknown keys are dropped.

    The customer join is a shuffle join on customer_id (adaptive execution splits
    the partition of a very large account); the catalogue is a bounded lookup.
    """
    cust = customers.select("customer_id", *MART_CUSTOMER_COLUMNS)
    mart = lines.join(cust, "customer_id", "inner")
    mart = lookup_join(mart, products, "product_id", how="inner", columns=["product_id", *MART_PRODUCT_COLUMNS])
    # acquisition_date is a midnight, so whole days down equal the date difference.
    tenure = F.datediff(F.col("order_date"), F.col("acquisition_date"))
    return mart.select(
        *CLEAN_LINE_COLUMNS,
        *MART_CUSTOMER_COLUMNS,
        *MART_PRODUCT_COLUMNS,
        tenure.cast("int").alias("customer_tenure_days_at_order"),
    )


def cleaning_audit(
    raw_products: DataFrame,
    raw_customers: DataFrame,
    raw_lines: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    cleaned: CleanedLines,
) -> DataFrame:
    """Rows in, duplicates out, quarantined and cleaned rows per entity, as one table."""
    spark = raw_products.sparkSession
    n_raw_p = raw_products.count()
    n_p = products.count()
    cust_stats = raw_customers.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("age").isNull()).alias("missing")
    ).first()
    n_c = customers.count()
    n_raw_l = raw_lines.count()
    n_quarantine = cleaned.quarantine.count()
    status = cleaned.clean.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("order_status") == "Completed").alias("completed"),
        F.count_if(F.col("order_status") == "Returned").alias("returned"),
        F.count_if(F.col("order_status") == "Cancelled").alias("cancelled"),
    ).first()
    rows = [
        ("products", n_raw_p, n_raw_p - n_p, 0, n_p, None, None, None, None),
        ("customers", cust_stats["n"], cust_stats["n"] - n_c, 0, n_c, cust_stats["missing"], None, None, None),
        (
            "order_lines",
            n_raw_l,
            n_raw_l - n_quarantine - status["n"],  # every distinct line is either clean or quarantined
            n_quarantine,
            status["n"],
            None,
            status["completed"],
            status["returned"],
            status["cancelled"],
        ),
    ]
    schema = (
        "entity string, initial_rows bigint, duplicates_removed bigint, quarantined_rows bigint, "
        "cleaned_rows bigint, missing_ages_imputed bigint, completed_lines bigint, "
        "returned_lines bigint, cancelled_lines bigint"
    )
    return spark.createDataFrame(rows, schema)
