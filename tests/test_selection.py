import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators.ml import exact_medians
from shelfwise.operators.selection import keys_at_ranks, with_ntiles


@pytest.fixture(scope="module")
def scores(spark):
    """Values of which one makes up a third of all rows, decimals, and NULLs."""
    rng = random.Random(5)
    rows = [
        (f"id{i:05d}", 7 if rng.random() < 0.34 else rng.randint(0, 500), rng.random() * 9 if i % 10 else None)
        for i in range(6_003)
    ]
    return spark.createDataFrame(rows, "id string, score bigint, amount double").repartition(5).cache()


@pytest.mark.parametrize("sample_rows", [60, 100_000])
def test_ntiles_equal_a_global_window(scores, sample_rows):
    orders = {"up": [F.col("score"), F.col("id")], "down": [-F.col("score"), F.col("id")]}
    ours = with_ntiles(scores, orders, 5, sample_rows)
    for name, order in (("up", ["score", "id"]), ("down", [F.desc("score"), "id"])):
        expected = scores.select("id", F.ntile(5).over(Window.orderBy(*order)).alias("tile"))
        assert ours.join(expected, "id").where(F.col(name) != F.col("tile")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 3, 7])
def test_few_rows(spark, n):
    df = spark.range(n).select(F.lit(1).alias("score"), "id")
    tiles = [r["tile"] for r in with_ntiles(df, {"tile": [F.col("score"), F.col("id")]}, 5).orderBy("id").collect()]
    assert tiles == {0: [], 1: [1], 3: [1, 2, 3], 7: [1, 1, 2, 2, 3, 4, 5]}[n]


def test_ranks_among_repeated_values(scores):
    values = sorted(r["score"] for r in scores.collect())
    ranks = [1, 30, 500, 2_000, 2_200, 6_003]
    found = keys_at_ranks(scores, {"score": [F.col("score")]}, lambda n: ranks, sample_rows=50)
    assert found == {"score": {rank: (values[rank - 1],) for rank in ranks}}


def test_medians_leave_out_missing_values(spark, scores):
    expected = scores.agg(F.median("score"), F.median("amount")).first()
    none = scores.withColumn("none", F.lit(None).cast("double"))
    medians = exact_medians(none, ["score", "amount", "none"])
    assert [medians["score"], medians["amount"], medians["none"]] == [*expected, None]
