"""Declared schemas of the three raw inputs (nothing is inferred at ingest)."""

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)

RAW_PRODUCTS = StructType(
    [
        StructField("product_id", StringType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("subcategory", StringType()),
        StructField("unit_price", MONEY),
        StructField("unit_cost", MONEY),
        StructField("supplier_lead_time_days", DoubleType()),
    ]
)

RAW_CUSTOMERS = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("email", StringType()),
        StructField("age", DoubleType()),
        StructField("income_bracket", StringType()),
        StructField("region", StringType()),
        StructField("acquisition_channel", StringType()),
        StructField("acquisition_date", StringType()),
        StructField("loyalty_tier", StringType()),
    ]
)

RAW_ORDER_LINES = StructType(
    [
        StructField("order_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("order_timestamp", StringType()),
        StructField("channel", StringType()),
        StructField("payment_method", StringType()),
        StructField("product_id", StringType()),
        StructField("quantity", IntegerType()),
        StructField("unit_price", MONEY),
        StructField("discount_percent", DecimalType(6, 4)),
        StructField("shipping_cost", MONEY),
        StructField("order_status", StringType()),
        StructField("delivery_days", IntegerType()),
        StructField("ingested_at", TimestampNTZType()),
    ]
)

RAW_SCHEMAS = {
    "raw_products": RAW_PRODUCTS,
    "raw_customers": RAW_CUSTOMERS,
    "raw_order_lines": RAW_ORDER_LINES,
}

# The twelve logged columns of an order line; ingested_at is load metadata.
ORDER_LINE_COLUMNS = [f.name for f in RAW_ORDER_LINES.fields if f.name != "ingested_at"]
