"""Builders for small hand-made inputs used across the tests.

All names, e-mail addresses and ids in the tests are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfwise.sources.schemas import RAW_CUSTOMERS, RAW_ORDER_LINES, RAW_PRODUCTS

INGESTED = dt.datetime(2024, 1, 1, 12, 0, 0)


def products(spark, rows):
    """rows: (product_id, name, category, subcategory, price, cost, lead_time)."""
    return spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], Decimal(str(r[4])), Decimal(str(r[5])), r[6]) for r in rows], RAW_PRODUCTS
    )


def customers(spark, rows):
    """rows: (customer_id, first, last, email, age, income, region, channel, acq_date, tier)."""
    return spark.createDataFrame(rows, RAW_CUSTOMERS)


def line(order_id, customer_id, ts, product_id, qty=1, price="10.00", disc="0.0000", status="Completed",
         channel="Web", payment="Credit Card", shipping="0.00", days=3, ingested=INGESTED):
    return (order_id, customer_id, ts, channel, payment, product_id, qty, Decimal(price), Decimal(disc),
            Decimal(shipping), status, days, ingested)


def lines(spark, rows):
    return spark.createDataFrame(rows, RAW_ORDER_LINES)


def simple_catalogue(spark):
    return products(
        spark,
        [
            ("PRD-1", "Lamp", "Home Office", "Lighting", "10.00", "4.00", 5.0),
            ("PRD-2", "Desk", "Home Office", "Desks", "20.00", "12.00", 7.0),
            ("PRD-3", "Pan", "Kitchen & Dining", "Cookware", "30.00", "15.00", 3.0),
        ],
    )


def simple_customers(spark):
    return customers(
        spark,
        [
            ("C1", "Ann", "Lee", "ann@x.example", 30.0, "30k-60k", "Eastvale", "Direct", "2024-01-01", "Gold"),
            ("C2", "Bo", "Kim", "bo@x.example", 40.0, None, "Westmarch", "Search", "2024-02-01", "Bronze"),
            ("C3", "Cy", "Ng", "cy@x.example", None, "under 30k", "Northland", "Social", "2024-03-01", "Silver"),
        ],
    )
