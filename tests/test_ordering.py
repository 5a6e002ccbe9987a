import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators.ordering import global_ntile, global_row_number, global_running_sum


def _data(spark, n=997, seed=7):
    rng = random.Random(seed)
    rows = [(f"id{i:05d}", rng.randint(0, 40), rng.choice(["a", "b", "c"]), rng.random() * 100 - 20) for i in range(n)]
    return spark.createDataFrame(rows, "id string, score int, grp string, amount double").repartition(5)


def test_row_number_matches_window(spark):
    df = _data(spark)
    ours = global_row_number(df, [F.col("score").desc(), F.col("id")], "rn", num_partitions=7)
    ref = df.withColumn("ref", F.row_number().over(Window.orderBy(F.col("score").desc(), "id")))
    joined = ours.join(ref.select("id", "ref"), "id")
    assert joined.filter(F.col("rn") != F.col("ref")).count() == 0
    assert ours.agg(F.min("rn"), F.max("rn")).first() == (1, 997)


def test_ntile_matches_sql_ntile(spark):
    df = _data(spark, n=23)
    ours = global_ntile(df, [F.col("score"), F.col("id")], 5, "tile", num_partitions=3)
    ref = df.withColumn("ref", F.ntile(5).over(Window.orderBy("score", "id")))
    assert ours.join(ref.select("id", "ref"), "id").filter(F.col("tile") != F.col("ref")).count() == 0


def test_seven_equal_rows_give_tiles_1_1_2_2_3_4_5(spark):
    df = spark.createDataFrame([(f"C{i}", 1) for i in range(1, 8)], "id string, f int")
    out = global_ntile(df, [F.col("f"), F.col("id")], 5, "tile", num_partitions=4).orderBy("id")
    assert [r["tile"] for r in out.collect()] == [1, 1, 2, 2, 3, 4, 5]


def test_running_sum_with_and_without_groups(spark):
    df = _data(spark)
    ours = global_running_sum(df, [F.col("amount").desc(), F.col("id")], {"cum": "amount"}, num_partitions=6)
    w = Window.orderBy(F.col("amount").desc(), "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ref = df.withColumn("ref", F.sum("amount").over(w))
    bad = ours.join(ref.select("id", "ref"), "id").filter(F.abs(F.col("cum") - F.col("ref")) > 1e-6)
    assert bad.count() == 0
    grouped = global_running_sum(df, ["grp", F.col("amount").desc(), "id"], {"cum": "amount"}, group_by=["grp"], num_partitions=6)
    wg = Window.partitionBy("grp").orderBy(F.col("amount").desc(), "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    refg = df.withColumn("ref", F.sum("amount").over(wg))
    badg = grouped.join(refg.select("id", "ref"), "id").filter(F.abs(F.col("cum") - F.col("ref")) > 1e-6)
    assert badg.count() == 0
