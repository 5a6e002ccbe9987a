import os

from shelfwise.operators import ml
from tests.test_ml import _planted

# A small search grid: the job's mechanics, not model quality, are under test.
SMALL_GRID = {"rounds": [10, 20], "learning_rate": [0.1], "max_depth": [3], "regularisation": [5]}


def test_tuning_keeps_training_rows_off_the_driver(spark, monkeypatch):
    folds = ml.stratified_folds(_planted(spark, n=300), k=2, seed=3)
    collected = []
    for name in ("toArrow", "toPandas", "collect"):
        read = getattr(type(folds), name)
        monkeypatch.setattr(type(folds), name, lambda df, read=read: collected.append(df.columns) or read(df))
    assert ml.tune_model(folds, k=2, grid=SMALL_GRID, rows=100).count() == 2
    assert collected and not any({"x", "features", "packed"} & set(columns) for columns in collected)
