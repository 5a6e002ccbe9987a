"""Lazy assembly of clean tables and the star schema from the raw inputs."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import cleaning, warehouse
from shelfwise.operators.ordering import materialize
from shelfwise.sources.tables import RawTables, read_raw, table_path


class RetailModel:
    """Clean tables and star schema over one set of raw inputs.

    Each table is built on first use and shared by everything that reads it,
    so one report's plan contains each cleaning step once. Tables that need
    surrogate keys run a distributed numbering pass when first built.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: RawTables | None,
        calendar: tuple[str, str] = warehouse.DEFAULT_CALENDAR,
        created_at: dt.datetime | None = None,
        materialize_lines: bool = True,
    ):
        self.spark = spark
        self.raw = raw
        self.calendar = calendar
        self.created_at = created_at
        self.materialize_lines = materialize_lines

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, fmt: str = "parquet", **kwargs) -> "RetailModel":
        return cls(spark, read_raw(spark, folder, fmt), **kwargs)

    @classmethod
    def from_clean(cls, spark: SparkSession, folder: str, **kwargs) -> "RetailModel":
        """Start from the clean tables that the cleaning job wrote to ``folder``."""
        model = cls(spark, None, materialize_lines=False, **kwargs)
        model.products, model.customers, model.lines = (
            spark.read.parquet(table_path(folder, name)) for name in ("products", "customers", "order_lines")
        )
        return model

    # clean layer
    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw.products)

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw.customers)

    @cached_property
    def cleaned_lines(self) -> cleaning.CleanedLines:
        return cleaning.split_order_lines(self.raw.order_lines, self.products)

    @cached_property
    def lines(self) -> DataFrame:
        """Clean order lines, checkpointed once when ``materialize_lines`` is set.

        Reports with several branches over the lines (features, profiles,
        checks) then read one stored copy instead of repeating the
        de-duplication per branch; the order_id partitioning is kept.
        """
        clean = self.cleaned_lines.clean
        return materialize(clean) if self.materialize_lines else clean

    @cached_property
    def mart(self) -> DataFrame:
        return cleaning.analytical_mart(self.lines, self.customers, self.products)

    # star schema
    @cached_property
    def dim_date(self) -> DataFrame:
        return warehouse.dim_date(self.spark, *self.calendar)

    @cached_property
    def dim_channel(self) -> DataFrame:
        return warehouse.dim_channel(self.spark)

    @cached_property
    def dim_product(self) -> DataFrame:
        return warehouse.dim_product(self.products, self.created_at)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return warehouse.dim_customer(self.customers, self.created_at)

    @cached_property
    def customer_lookup(self) -> DataFrame:
        """Customer attributes keyed by the natural key (customer_key = customer_id).

        Reports that use customer_key only to identify known customers read
        this instead of the numbered dimension and skip the numbering pass.
        """
        return self.customers.withColumn("customer_key", F.col("customer_id"))

    @cached_property
    def product_lookup(self) -> DataFrame:
        """Product attributes keyed by the natural key (product_key = product_id)."""
        return self.products.withColumn("product_key", F.col("product_id"))

    @cached_property
    def fact_orders(self) -> DataFrame:
        return warehouse.fact_orders(self.lines, self.dim_customer, self.dim_channel)

    @cached_property
    def orders(self) -> DataFrame:
        """Order fact keyed by natural keys, for reports that never read surrogate keys."""
        return warehouse.fact_orders(self.lines, self.customer_lookup, self.dim_channel, with_order_key=False)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return warehouse.fact_order_items(
            self.lines, self.dim_customer, self.dim_product, self.dim_channel, self.fact_orders
        )

    @cached_property
    def items(self) -> DataFrame:
        """Line fact keyed by natural keys, for reports that never read surrogate keys."""
        return warehouse.fact_order_items(
            self.lines, self.customer_lookup, self.product_lookup, self.dim_channel, None, with_item_key=False
        )

    def star_tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date,
            "dim_channel": self.dim_channel,
            "dim_product": self.dim_product,
            "dim_customer": self.dim_customer,
            "fact_orders": self.fact_orders,
            "fact_order_items": self.fact_order_items,
        }
