import os
import random
from pyspark.sql import functions as F

from shelfwise.operators import features as fe
from shelfwise.operators import ml


def _planted(spark, n=600, seed=3):
    """Feature rows whose label depends on recency and not on a noise column."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        recency = rng.uniform(0, 400)
        label = 1 if recency + rng.gauss(0, 40) > 150 else 0
        row = {c: rng.uniform(0, 10) for c in fe.NUMERIC_FEATURES}
        row.update(recency_days=recency, age=None if i % 17 == 0 else rng.randint(18, 80))
        for c in fe.CATEGORICAL_FEATURES:
            row[c] = rng.choice(["x", "y", "z", None])
        row.update(customer_id=f"C{i:05d}", churn_90d=label)
        rows.append(row)
    cols = ["customer_id", *fe.MODEL_INPUTS, "churn_90d"]
    types = {c: "double" for c in fe.NUMERIC_FEATURES}
    types.update({c: "string" for c in fe.CATEGORICAL_FEATURES})
    types.update(age="int", customer_id="string", churn_90d="int")
    schema = ", ".join(f"{c} {types[c]}" for c in cols)
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def test_split_folds_and_weights(spark):
    df = _planted(spark)
    split = ml.stratified_split(df, seed=11)
    counts = {(r["split"], r["churn_90d"]): r["count"] for r in split.groupBy("split", "churn_90d").count().collect()}
    n0 = counts[("train", 0)] + counts[("test", 0)]
    n1 = counts[("train", 1)] + counts[("test", 1)]
    assert counts[("test", 0)] + counts[("test", 1)] == 120
    assert abs(counts[("test", 0)] - 0.2 * n0) <= 1 and abs(counts[("test", 1)] - 0.2 * n1) <= 1
    again = ml.stratified_split(df.repartition(7), seed=11)
    assert split.select("customer_id", "split").exceptAll(again.select("customer_id", "split")).count() == 0
    train = split.filter("split = 'train'")
    folds = ml.stratified_folds(train, seed=11)
    sizes = folds.groupBy("churn_90d", "fold").count().groupBy("churn_90d").agg((F.max("count") - F.min("count")).alias("d"))
    assert sizes.agg(F.max("d")).first()[0] <= 1
    w = ml.balanced_weights(train).groupBy("churn_90d").agg(F.sum("weight").alias("s")).collect()
    assert all(abs(r["s"] - train.count() / 2) < 1e-9 for r in w)


def test_preprocessing_fits_on_train_only(spark):
    df = _planted(spark)
    split = ml.stratified_split(df, seed=1)
    long = ml.scale_numeric(split)
    train_stats = long.filter("split = 'train'").groupBy("feature").agg(F.avg("scaled_value").alias("m"), F.stddev_pop("scaled_value").alias("s"))
    assert train_stats.filter((F.abs("m") > 1e-9) | (F.abs(F.col("s") - 1) > 1e-9)).count() == 0
    enc = ml.encode_categorical(split)
    levels = sorted({r["level"] for r in enc.filter("feature = 'region'").collect()})
    assert levels == ["x", "y", "z"]  # 'Unknown' sorts first and is dropped


def test_baseline_share_within_band(spark):
    df = _planted(spark, n=2000, seed=9)
    split = ml.stratified_split(df, seed=2)
    train, test = split.filter("split = 'train'"), split.filter("split = 'test'")
    baseline = ml.fit_model(train, "baseline", seed=4)
    rate = baseline.rate
    scored = ml.churn_probability(baseline, test)
    n = test.count()
    share = scored.agg(F.avg("predicted_label")).first()[0]
    assert abs(share - rate) <= 4 * (rate * (1 - rate) / n) ** 0.5
    again = ml.churn_probability(ml.fit_model(train, "baseline", seed=4), test)
    assert scored.exceptAll(again).count() == 0


def test_permutation_importance_finds_recency(spark):
    df = _planted(spark, n=500, seed=4)
    split = ml.stratified_split(df, seed=8)
    model = ml.fit_model(split.filter("split = 'train'"), "forest")
    imp = ml.permutation_importance(model, split.filter("split = 'test'"), repeats=3, top=24)
    rows = imp.orderBy("rank").collect()
    assert rows[0]["feature"] == "recency_days" and rows[0]["importance"] > 0.05
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    # Permuting a constant input changes nothing, so its importance is exactly 0.
    const = split.withColumn("avg_discount_received", F.lit(0.5))
    model2 = ml.fit_model(const.filter("split = 'train'"), "forest")
    imp2 = {r["feature"]: r for r in ml.permutation_importance(model2, const.filter("split = 'test'"), repeats=2, top=24).collect()}
    assert imp2["avg_discount_received"]["importance"] == 0.0


def test_backtest_scores_each_cutoff_with_the_model_before(spark):
    tables = {day: _planted(spark, n=400, seed=i) for i, day in enumerate(("2024-10-01", "2025-01-01", "2025-04-01"))}
    rows = ml.backtest_churn_model(tables, kind="logistic").orderBy("cutoff").collect()
    assert [str(r["cutoff"]) for r in rows] == ["2025-01-01", "2025-04-01"]
    assert all(r["customers"] == 400 and r["roc_auc"] > 0.8 and 0 < r["brier"] < 0.25 for r in rows)
