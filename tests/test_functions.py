import datetime as dt

from pyspark.sql import functions as F

from shelfwise.functions import canonical_channel, parse_order_timestamp, round_half_away, strip_ws, title_words


def test_strip_and_title(spark):
    df = spark.createDataFrame([("\t  GARDEN & PATIO \n",), ("home office",), ("Personal Care",)], "c string")
    out = [r[0] for r in df.select(title_words(strip_ws("c"))).collect()]
    assert out == ["Garden & Patio", "Home Office", "Personal Care"]


def test_canonical_channel_is_case_sensitive_and_passes_unknowns(spark):
    values = ["Web", "web", "WEB", "Online-Web", "APP", "mobile_app", "INSTORE", "Physical Store", "Marketplace", None, "wEb"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    out = [r[0] for r in df.select(canonical_channel("c")).collect()]
    assert out == ["Web", "Web", "Web", "Web", "Mobile App", "Mobile App", "In-Store", "In-Store", "Marketplace", None, "wEb"]


def test_parse_order_timestamp_strict(spark):
    values = [
        "2024-03-05 10:11:12",
        "2024/03/05 10:11:12",
        "2024-02-29 23:59:59",
        "2025-02-29 10:00:00",  # not a leap year
        "2025-02-30 11:00:00",
        "2024-03-05 24:00:00",
        "31.12.2024 10:00",
        "N/A",
        "",
        None,
        "2024-03/05 10:11:12",  # mixed separators
        "2024-03-05",
    ]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    out = [r[0] for r in df.select(parse_order_timestamp("c")).collect()]
    assert out[0] == dt.datetime(2024, 3, 5, 10, 11, 12)
    assert out[1] == dt.datetime(2024, 3, 5, 10, 11, 12)
    assert out[2] == dt.datetime(2024, 2, 29, 23, 59, 59)
    assert out[3:] == [None] * 9


def test_round_half_away(spark):
    df = spark.createDataFrame([(3.125,), (-3.125,), (2.675,), (0.005,), (None,)], "x double")
    out = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    assert out[:2] == [3.13, -3.13]
    assert out[3] == 0.01
    assert out[4] is None
    assert df.select(round_half_away(F.lit(12.5), 0)).first()[0] == 13.0


def test_exact_ties_round_away_from_zero(spark):
    from shelfwise.functions.numeric import pct, rounded_ratio

    rows = spark.createDataFrame([(23, 4000), (-23, 4000), (1, 0), (1, 8)], "n long, d long")
    got = [tuple(r) for r in rows.select(pct("n", "d"), rounded_ratio("n", "d", 2)).collect()]
    assert got == [(0.58, 0.01), (-0.58, -0.01), (None, None), (12.5, 0.13)]
