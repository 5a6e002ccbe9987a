"""Churn-model training and evaluation with pyspark.ml.

* Splits and folds are seeded hash orders within each label class, so they
  do not depend on partitioning and keep class shares exactly.
* Preprocessing (median imputation + population z-score for numeric inputs,
  drop-first one-hot for categorical inputs) is fitted on training rows only
  and frozen into an ``SQLTransformer`` plus ``VectorAssembler``; with the
  classifier it forms one ``PipelineModel`` that saves and reloads as a unit.
* Every fit is a distributed Spark job; only fitted statistics (medians,
  means, levels, class counts) and metrics reach the driver.
"""

from __future__ import annotations

import itertools
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.numeric import round_half_away
from shelfwise.operators import boosting
from shelfwise.operators.features import CATEGORICAL_FEATURES, LABEL, MODEL_INPUTS, NUMERIC_FEATURES
from shelfwise.operators.metrics import (
    BAND_LIMITS,
    PACKED_SCORES,
    average_precisions,
    classification_metrics,
    pack_scores,
    packed_batches,
    packed_groups,
    ranking_metrics,
)
from shelfwise.operators.ordering import global_row_number, materialize
from shelfwise.operators.selection import keys_at_ranks
from shelfwise.session import share_package

DEFAULT_SEED = 42
UNKNOWN_LEVEL = "Unknown"
FEATURES_VECTOR = "features"
WEIGHT = "weight"
PROBABILITY = "churn_probability"

# A forest draws its samples per partition, so training rows always lie in this
# many partitions, by customer and in order.
FOREST_PARTITIONS = 64
BACKTEST_PARTITIONS = 16

# Tuned models are fitted on at most this many training rows, some 20 MB.
SAMPLE_ROWS = 100_000
# One boosted model is fitted in one task on up to this many rows, some 600 MB there. Each level of a
# tree is a job of its own on more rows, which takes longer than the sums of so few.
TASK_ROWS = 1_000_000


def _class_ranks(df: DataFrame, label: str, seed: int, key: str, name: str) -> tuple[DataFrame, dict]:
    """Rank rows 1..n_c within each label class in seeded hash order; return class sizes."""
    hashed = df.withColumn("_sw_u", F.xxhash64(F.lit(int(seed)), F.col(key)))
    numbered = global_row_number(hashed, [F.col(label).asc(), F.col("_sw_u").asc(), F.col(key).asc()], "_sw_rn")
    sizes = {r[label]: r["n"] for r in numbered.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    starts, acc = {}, 0
    for cls in sorted(sizes, key=lambda v: (v is None, v)):
        starts[cls] = acc
        acc += sizes[cls]
    start_expr = None
    for cls, s in starts.items():
        cond = F.col(label).isNull() if cls is None else F.col(label) == cls
        start_expr = F.when(cond, s) if start_expr is None else start_expr.when(cond, s)
    ranked = numbered.withColumn(name, (F.col("_sw_rn") - start_expr).cast("long")).drop("_sw_rn", "_sw_u")
    return ranked, sizes


def test_allocation(sizes: dict, test_share: float) -> dict:
    """Test rows per class: ceil(share * n) in total, each class within 1 of its share."""
    total = sum(sizes.values())
    n_test = math.ceil(test_share * total - 1e-9)
    exact = {c: test_share * n for c, n in sizes.items()}
    alloc = {c: math.floor(v) for c, v in exact.items()}
    left = n_test - sum(alloc.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - alloc[c]), str(c)))[: max(left, 0)]:
        alloc[c] += 1
    return alloc


def stratified_split(
    features: DataFrame, label: str = LABEL, test_share: float = 0.2, seed: int = DEFAULT_SEED, key: str = "customer_id"
) -> DataFrame:
    """Add ``split`` = 'train' / 'test', keeping each class's share in the test set."""
    ranked, sizes = _class_ranks(features, label, seed, key, "_sw_rank")
    alloc = test_allocation(sizes, test_share)
    limit = None
    for cls, k in alloc.items():
        cond = F.col(label) == cls
        limit = F.when(cond, k) if limit is None else limit.when(cond, k)
    split = F.when(F.col("_sw_rank") <= limit, "test").otherwise("train")
    return ranked.withColumn("split", split).drop("_sw_rank")


def stratified_folds(
    train: DataFrame, label: str = LABEL, k: int = 5, seed: int = DEFAULT_SEED, key: str = "customer_id"
) -> DataFrame:
    """Add ``fold`` 0..k-1; within each class fold sizes differ by at most one."""
    ranked, _ = _class_ranks(train, label, seed + 1, key, "_sw_rank")
    return ranked.withColumn("fold", ((F.col("_sw_rank") - 1) % k).cast("int")).drop("_sw_rank")


# ------------------------------------------------------------------ preprocessing


def exact_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact medians (mean of the two middle values) of several columns.

    NULL and NaN are left out; a column without values has the median None.
    """
    values = {c: [F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))] for c in cols}
    middle = keys_at_ranks(df, values, lambda n: [(n + 1) // 2, (n + 2) // 2] if n else [])
    return {c: (min(found.values())[0] + max(found.values())[0]) / 2 if found else None for c, found in middle.items()}


def _sql_str(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass
class Preprocessing:
    """Fitted statistics of the model inputs (training rows only)."""

    medians: dict[str, float]
    means: dict[str, float]
    stds: dict[str, float]
    levels: dict[str, list[str]]

    def scaled_expr(self, c: str) -> str:
        m = self.medians[c] if self.medians[c] is not None else 0.0
        return f"((COALESCE(CAST(`{c}` AS DOUBLE), {m!r}) - {self.means[c]!r}) / {self.stds[c]!r})"

    def indicator_expr(self, c: str, level: str) -> str:
        return f"(CASE WHEN COALESCE(`{c}`, '{UNKNOWN_LEVEL}') = {_sql_str(level)} THEN 1.0 ELSE 0.0 END)"

    def output_columns(self) -> list[tuple[str, str]]:
        cols = [(f"z__{c}", self.scaled_expr(c)) for c in NUMERIC_FEATURES]
        for c in CATEGORICAL_FEATURES:
            for i, level in enumerate(self.levels[c][1:], start=1):
                cols.append((f"oh__{c}__{i}", self.indicator_expr(c, level)))
        return cols

    def stages(self) -> list:
        cols = self.output_columns()
        statement = "SELECT *, " + ", ".join(f"{expr} AS `{name}`" for name, expr in cols) + " FROM __THIS__"
        return [
            SQLTransformer(statement=statement),
            VectorAssembler(inputCols=[n for n, _ in cols], outputCol=FEATURES_VECTOR, handleInvalid="keep"),
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        return PipelineModel(self.stages()).transform(df)


def fit_preprocessing(train: DataFrame) -> Preprocessing:
    """Fit medians, means, population deviations and one-hot levels on training rows."""
    medians = exact_medians(train, NUMERIC_FEATURES)
    filled = train.select(
        *[F.coalesce(F.col(c).cast("double"), F.lit(medians[c] if medians[c] is not None else 0.0)).alias(c) for c in NUMERIC_FEATURES]
    )
    row = filled.agg(
        *[F.avg(c).alias(f"mu_{c}") for c in NUMERIC_FEATURES],
        *[F.stddev_pop(c).alias(f"sd_{c}") for c in NUMERIC_FEATURES],
    ).first()
    means = {c: float(row[f"mu_{c}"] or 0.0) for c in NUMERIC_FEATURES}
    stds = {c: float(row[f"sd_{c}"] or 0.0) or 1.0 for c in NUMERIC_FEATURES}
    stack = ", ".join(f"'{c}', COALESCE(`{c}`, '{UNKNOWN_LEVEL}')" for c in CATEGORICAL_FEATURES)
    long = train.selectExpr(f"stack({len(CATEGORICAL_FEATURES)}, {stack}) AS (feature, level)").distinct()
    levels: dict[str, list[str]] = {c: [] for c in CATEGORICAL_FEATURES}
    for r in long.collect():
        levels[r["feature"]].append(r["level"])
    levels = {c: sorted(v, key=lambda s: s.encode("utf-8")) for c, v in levels.items()}
    return Preprocessing(medians=medians, means=means, stds=stds, levels=levels)


def scale_numeric(split: DataFrame) -> DataFrame:
    """Long table of z-scored numeric inputs, statistics from 'train' rows only."""
    prep = fit_preprocessing(split.filter(F.col("split") == "train"))
    stack = ", ".join(f"'{c}', {prep.scaled_expr(c)}" for c in NUMERIC_FEATURES)
    return split.selectExpr(
        "customer_id", "split", f"stack({len(NUMERIC_FEATURES)}, {stack}) AS (feature, scaled_value)"
    )


def encode_categorical(split: DataFrame) -> DataFrame:
    """Long table of one-hot indicators for training levels after the first (sorted) level."""
    prep = fit_preprocessing(split.filter(F.col("split") == "train"))
    items = [
        (c, level, prep.indicator_expr(c, level)) for c in CATEGORICAL_FEATURES for level in prep.levels[c][1:]
    ]
    stack = ", ".join(f"'{c}', {_sql_str(level)}, CAST({expr} AS INT)" for c, level, expr in items)
    return split.selectExpr(
        "customer_id", "split", f"stack({len(items)}, {stack}) AS (feature, level, indicator)"
    )


def balanced_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Add ``weight`` = n / (2 x class size): each class weighs n / 2 in total."""
    sizes = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(sizes.values())
    expr = None
    for cls, size in sizes.items():
        w = n / (2.0 * size)
        cond = F.col(label) == cls
        expr = F.when(cond, w) if expr is None else expr.when(cond, w)
    return train.withColumn(WEIGHT, expr if expr is not None else F.lit(1.0))


# ------------------------------------------------------------------ classifiers


def logistic_estimator(n_train: int) -> LogisticRegression:
    """L2 logistic regression with inverse strength C = 1 on the summed weighted log-loss.

    Spark averages the weighted loss, so the equivalent penalty is 1 / sum(weights),
    which is 1 / n with balanced weights.
    """
    return LogisticRegression(
        featuresCol=FEATURES_VECTOR,
        labelCol=LABEL,
        weightCol=WEIGHT,
        maxIter=1000,
        regParam=1.0 / max(n_train, 1),
        elasticNetParam=0.0,
        standardization=False,
    )


def forest_estimator(seed: int = DEFAULT_SEED) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol=FEATURES_VECTOR,
        labelCol=LABEL,
        weightCol=WEIGHT,
        numTrees=150,
        maxDepth=7,
        minInstancesPerNode=4,
        featureSubsetStrategy="sqrt",
        seed=seed,
    )


# Boosted trees have at least ``boosting.MIN_ROWS`` rows per leaf and at most ``boosting.MAX_BINS`` bins per input.
BOOSTING = {"rounds": 150, "learning_rate": 0.05, "max_depth": 5, "l2": 0.0}
BOOSTING_PARTITIONS = 32  # at most, and one per this many rows:
BOOSTING_ROWS = 60_000


class PriorBaseline:
    """Predicts 1 with the training churn rate, independently per row and repeatably."""

    def __init__(self, rate: float, seed: int = DEFAULT_SEED, key: str = "customer_id"):
        self.rate, self.seed, self.key = rate, seed, key

    def transform(self, df: DataFrame) -> DataFrame:
        u = F.xxhash64(F.lit(self.seed), F.col(self.key)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
        pred = F.when(u < self.rate, 1).otherwise(0)
        return df.withColumn("predicted_label", pred.cast("int")).withColumn(PROBABILITY, pred.cast("double"))


def fit_baseline(train: DataFrame, seed: int = DEFAULT_SEED) -> PriorBaseline:
    rate = train.agg(F.avg(F.col(LABEL).cast("double"))).first()[0] or 0.0
    return PriorBaseline(float(rate), seed)


def fit_model(train: DataFrame, kind: str, seed: int = DEFAULT_SEED, prep: Preprocessing | None = None, **params):
    """Fit preprocessing, unless given, and one classifier on training rows; return a scorer.

    ``kind`` is 'baseline', 'logistic', 'forest' or 'boosting'. Logistic and forest models
    are ``PipelineModel``s (preprocessing stages + classifier). Boosting gives a
    ``HistogramModel``; ``params`` replace its settings in ``BOOSTING``. 'histogram' is
    another name for it.
    """
    if kind == "baseline":
        return fit_baseline(train, seed)
    prep = prep or fit_preprocessing(train)
    if kind in ("boosting", "histogram"):
        return _fit_boosting(train, prep, **params)
    weighted = balanced_weights(train)
    prepared = prep.transform(weighted)
    if kind == "logistic":
        est = logistic_estimator(weighted.count())
    elif kind == "forest":
        est = forest_estimator(seed)
        prepared = prepared.repartition(FOREST_PARTITIONS, "customer_id").sortWithinPartitions("customer_id")
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    model = est.fit(prepared)
    return PipelineModel([*prep.stages(), model])


def _fit_boosting(train: DataFrame, prep: Preprocessing, rows: int = TASK_ROWS, **params) -> boosting.HistogramModel:
    """Boosted trees on all training rows: in one task up to ``rows`` of them, else spread over the cluster."""
    settings, count = BOOSTING | params, train.count()
    prepared = prep.transform(balanced_weights(train))
    if count <= rows:
        trees = boosting.fit_task_trees(prepared, "customer_id", LABEL, **settings)
    else:
        sample = boosting.sample_rows(prepared, "customer_id", LABEL, SAMPLE_ROWS)
        partitions = min(BOOSTING_PARTITIONS, math.ceil(count / BOOSTING_ROWS))
        trees = boosting.fit_spread_trees(prepared, "customer_id", LABEL, sample, partitions, **settings)
    return boosting.HistogramModel(PipelineModel(prep.stages()), trees, PROBABILITY)


def churn_probability(scorer, df: DataFrame) -> DataFrame:
    """Score rows: probability of churn_90d = 1 as a double column."""
    out = scorer.transform(df)
    if isinstance(scorer, (PriorBaseline, boosting.HistogramModel)):
        return out
    prob = vector_to_array(F.col("probability"))[1]
    keep = [c for c in df.columns]
    return out.select(*keep, prob.alias(PROBABILITY))


MODEL_KINDS = ["baseline", "logistic", "forest", "boosting"]


def _fold_sets(folds: DataFrame, k: int):
    for f in range(k):
        yield f, folds.filter(F.col("fold") != f), folds.filter(F.col("fold") == f)


def cross_validated_scores(
    folds: DataFrame, kinds: list[str], k: int = 5, seed: int = DEFAULT_SEED, parallelism: int = 4, **params
) -> DataFrame:
    """Held-out scores of each model kind on each fold (refitted on the other folds)."""
    fitted = any(kind != "baseline" for kind in kinds)

    def run(job):
        kind, f, tr, va, prep = job
        scorer = fit_model(tr, kind, seed, prep, **params)
        scored = churn_probability(scorer, va).select(LABEL, PROBABILITY)
        return scored.withColumn("model", F.lit(kind)).withColumn("fold", F.lit(f))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        sets = list(_fold_sets(folds, k))
        preps = pool.map(lambda s: fit_preprocessing(s[1]) if fitted else None, sets)
        jobs = [(kind, *fold, prep) for fold, prep in zip(sets, preps) for kind in kinds]
        parts = list(pool.map(run, jobs))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fold_metrics(scores: DataFrame, group_by: list[str]) -> DataFrame:
    """Ranking and classification metrics per group (model, fold, ...)."""
    rank = ranking_metrics(scores, LABEL, PROBABILITY, group_by)
    cls = classification_metrics(scores, 0.5, LABEL, PROBABILITY, group_by)
    return rank.join(cls.select(*group_by, "f1", "precision", "recall"), group_by)


def benchmark_models(
    folds: DataFrame, k: int = 5, seed: int = DEFAULT_SEED, kinds: list[str] | None = None, parallelism: int = 4
) -> DataFrame:
    """Mean and deviation of fold metrics per model, rounded to 4 decimals."""
    scores = materialize(cross_validated_scores(folds, kinds or MODEL_KINDS, k, seed, parallelism))
    per_fold = fold_metrics(scores, ["model", "fold"])
    agg = per_fold.groupBy("model").agg(
        F.avg("roc_auc").alias("roc_auc_mean"),
        F.stddev_pop("roc_auc").alias("roc_auc_std"),
        F.avg("average_precision").alias("pr_auc_mean"),
        F.stddev_pop("average_precision").alias("pr_auc_std"),
        F.avg("f1").alias("f1_mean"),
        F.avg("precision").alias("precision_mean"),
        F.avg("recall").alias("recall_mean"),
    )
    cols = ["roc_auc_mean", "roc_auc_std", "pr_auc_mean", "pr_auc_std", "f1_mean", "precision_mean", "recall_mean"]
    return agg.select("model", *[round_half_away(c, 4).alias(c) for c in cols]).orderBy("model")


def backtest_churn_model(features_at: dict[str, DataFrame], kind: str = "boosting", seed: int = DEFAULT_SEED) -> DataFrame:
    """Quality of a churn model on the customers of the next cutoff, one row per scored cutoff.

    ``features_at`` has the labelled features of each cutoff, in order of time. Each table
    but the last trains a model, which then scores the table after it.
    """
    # A fixed row order, so that the same features always give the same trees.
    tables = [
        (cutoff, materialize(t.repartition(BACKTEST_PARTITIONS, "customer_id").sortWithinPartitions("customer_id")))
        for cutoff, t in features_at.items()
    ]

    def score(step) -> DataFrame:
        (_, before), (cutoff, now) = step
        scored = churn_probability(fit_model(before, kind, seed), now).select(LABEL, PROBABILITY)
        return scored.withColumn("cutoff", F.lit(cutoff).cast("date"))

    with ThreadPoolExecutor(max_workers=4) as pool:
        scores = materialize(reduce(DataFrame.unionByName, pool.map(score, itertools.pairwise(tables))))
    counts = scores.groupBy("cutoff").agg(F.count(F.lit(1)).alias("customers"), F.avg(LABEL).alias("churn_rate"))
    ranking = ranking_metrics(scores, LABEL, PROBABILITY, ["cutoff"])
    errors = classification_metrics(scores, 0.5, LABEL, PROBABILITY, ["cutoff"])
    return (
        counts.join(ranking, "cutoff")
        .join(errors, "cutoff")
        .select("cutoff", "customers", "churn_rate", "roc_auc", "average_precision", "brier")
    )


# Boosting search grid; regularisation is the L2 penalty on leaf values.
TUNING_GRID = {
    "rounds": [100, 150, 200],
    "learning_rate": [0.03, 0.05, 0.1],
    "max_depth": [4, 6, 8],
    "regularisation": [0.0, 1.0, 5.0],
}
SETTING = ["rounds", "learning_rate", "max_depth", "regularisation"]


def grid_settings(grid: dict | None = None) -> list[dict]:
    grid = grid or TUNING_GRID
    return [dict(zip(SETTING, values)) for values in itertools.product(*[grid[k] for k in SETTING])]


def _fold_margins(held: DataFrame, models: list[tuple[int, boosting.Trees]], rounds: list[int], k: int, fold: int) -> DataFrame:
    """Packed margins of held-out rows under every model (with its place) and round count.

    The group is (place x round counts + place of the round count) x k + fold. Boosting is
    deterministic, so the first trees of a longer fit are the shorter fit; its margin orders
    rows like its probability, which is all that ranking needs.
    """
    share_package(held.sparkSession)
    sent = held.sparkSession.sparkContext.broadcast(models)
    limits = np.log(BAND_LIMITS / (1 - BAND_LIMITS))

    def score(batches):
        for labels, x in boosting.row_blocks(batches):
            for place, trees in sent.value:
                found = trees.block_margins(x, rounds)
                groups = [(place * len(rounds) + i) * k + fold for i in range(len(rounds))]
                packed = (pack_scores(group, margins, labels, limits) for group, margins in zip(groups, found))
                yield from packed_batches(itertools.chain.from_iterable(packed))

    rows = held.select(F.col(LABEL).cast("long"), vector_to_array(FEATURES_VECTOR, "float32"))
    return rows.mapInArrow(score, PACKED_SCORES)


def tune_model(folds: DataFrame, k: int = 5, grid: dict | None = None, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Mean cross-validated average precision of every boosting setting; best marked.

    Each (learning rate, depth, penalty, fold) is one fit with the largest round count, in a
    Spark task of its own, on at most ``rows`` training rows; smaller round counts are its
    leading trees. All held-out rows are scored.
    """
    spark = folds.sparkSession
    grid = grid or TUNING_GRID
    rounds = sorted(grid["rounds"])
    shapes = [dict(zip(SETTING[1:], v)) for v in itertools.product(*[grid[c] for c in SETTING[1:]])]

    def prepare(fold: tuple) -> tuple[DataFrame, DataFrame]:
        f, tr, va = fold
        prep = fit_preprocessing(tr)
        sample = boosting.binned_sample(prep.transform(balanced_weights(tr)), "customer_id", LABEL, rows)
        return sample.select(F.lit(f).cast("long").alias("sample"), "packed"), prep.transform(va)

    with ThreadPoolExecutor(max_workers=4) as pool:
        samples, held = zip(*pool.map(prepare, _fold_sets(folds, k)))
    jobs = [
        {"sample": f, "rounds": rounds[-1], "learning_rate": s["learning_rate"], "max_depth": s["max_depth"], "l2": s["regularisation"]}
        for s in sorted(shapes, key=lambda s: -s["max_depth"])  # long fits first
        for f in range(k)
    ]
    fitted = materialize(boosting.fit_many(materialize(reduce(DataFrame.unionByName, samples)), jobs))
    scores = []
    for f in range(k):
        models = []
        for row in fitted.where(F.col("setting").isin([i for i, job in enumerate(jobs) if job["sample"] == f])).collect():
            job = jobs[row["setting"]]
            shape = {"learning_rate": job["learning_rate"], "max_depth": job["max_depth"], "regularisation": job["l2"]}
            models.append((shapes.index(shape), boosting.trees_of(row, rounds[-1])))
        scores.append(_fold_margins(held[f], models, rounds, k, f))
    precisions = average_precisions(reduce(DataFrame.unionByName, scores))
    scored = [
        (i * len(rounds) + j, r, float(s["learning_rate"]), s["max_depth"], float(s["regularisation"]))
        for i, s in enumerate(shapes)
        for j, r in enumerate(rounds)
    ]
    names = spark.createDataFrame(scored, "_set long, rounds int, learning_rate double, max_depth int, regularisation double")
    per_set = precisions.groupBy(F.expr(f"group DIV {k}").alias("_set")).agg(F.avg("average_precision").alias("_ap"))
    per_setting = materialize(names.join(per_set, "_set").drop("_set"))
    table = spark.createDataFrame(
        [(i, s["rounds"], float(s["learning_rate"]), s["max_depth"], float(s["regularisation"])) for i, s in enumerate(grid_settings(grid))],
        "setting int, rounds int, learning_rate double, max_depth int, regularisation double",
    )
    out = table.join(per_setting, SETTING, "left").withColumn("cv_average_precision", round_half_away("_ap", 4))
    # One row per setting (81 by default): a plain window ranks them.
    best_first = Window.orderBy(F.col("cv_average_precision").desc_nulls_last(), F.col("setting").asc())
    out = out.withColumn("is_best", F.row_number().over(best_first) == 1)
    return out.orderBy("setting").select(*SETTING, "cv_average_precision", "is_best")


def best_setting(tuned: DataFrame) -> dict:
    """The best row of ``tune_model`` as settings of ``fit_model(..., "boosting")``."""
    row = tuned.filter("is_best").first()
    return {
        "rounds": row["rounds"],
        "learning_rate": row["learning_rate"],
        "max_depth": row["max_depth"],
        "l2": row["regularisation"],
    }


# ------------------------------------------------------------------ permutation importance


def permutation_importance(
    model: PipelineModel | boosting.HistogramModel,
    test: DataFrame,
    repeats: int = 10,
    top: int = 15,
    seed: int = DEFAULT_SEED,
    key: str = "customer_id",
) -> DataFrame:
    """Mean drop in average precision when each model input is shuffled among test rows.

    All (input, repeat) permutations are scored in one distributed job. Only the value that a
    permutation moves travels to its new row: the row whose number is the value's rank by a
    seeded hash. Hashes are ranked band by band, so no table is put into a global order.
    """
    base = materialize(test.select(key, LABEL, *MODEL_INPUTS))
    base = global_row_number(base, [F.col(key).asc()], "_row")
    names, n_groups = MODEL_INPUTS, len(MODEL_INPUTS) * repeats
    kinds = dict(base.dtypes)
    numbers, texts = ([c for c in names if (kinds[c] == "string") == text] for text in (False, True))
    hashed = base.select(
        key,
        F.col("_row").alias("_from"),
        F.array(*[F.col(c).cast("double") for c in numbers]).alias("_numbers"),
        F.array(*[F.col(c) for c in texts]).alias("_texts"),
        F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))).alias("_g"),
    ).withColumn("_h", F.xxhash64(F.lit(int(seed)), F.col("_g"), F.col(key)))
    hashed = hashed.withColumn("_band", F.shiftright("_h", 58))

    def place(members: list[str]) -> F.Column:
        """Place of a group's input among ``members``, beyond them for others."""
        places = [members.index(c) if c in members else len(members) for c in names]
        return F.element_at(F.array(*[F.lit(i) for i in places]), (F.floor(F.col("_g") / repeats) + 1).cast("int"))

    sizes = hashed.groupBy("_g", "_band").agg(F.count(F.lit(1)).alias("_size"))
    lower = Window.partitionBy("_g").orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_g", "_band", F.coalesce(F.sum("_size").over(lower), F.lit(0)).alias("_before"))
    values = hashed.select(
        "_g", "_band", "_h", "_from", F.get("_numbers", place(numbers)).alias("_number"), F.get("_texts", place(texts)).alias("_text")
    )
    within = Window.partitionBy("_g", "_band").orderBy("_h", "_from")
    ranked = values.withColumn("_rank", F.row_number().over(within)).join(F.broadcast(before), ["_g", "_band"])
    moved = ranked.select("_g", (F.col("_before") + F.col("_rank")).alias("_row"), "_number", "_text")
    joined = moved.join(base, "_row")
    feature = F.element_at(F.array(*[F.lit(c) for c in names]), (F.floor(F.col("_g") / repeats) + 1).cast("int"))
    permuted = joined.select(
        key,
        LABEL,
        "_g",
        *[
            F.when(feature == c, F.col("_text" if c in texts else "_number").cast(kinds[c])).otherwise(F.col(c)).alias(c)
            for c in names
        ],
    )
    precisions = average_precisions(packed_groups(churn_probability(model, permuted), "_g", PROBABILITY, LABEL))
    per_group = precisions.withColumn("feature", F.element_at(F.array(*[F.lit(c) for c in names]), F.expr(f"CAST(group DIV {repeats} + 1 AS INT)")))
    base_ap = ranking_metrics(churn_probability(model, base.select(key, LABEL, *names))).first()["average_precision"]
    # Sums run in different orders for the base and permuted scores; rounding
    # to 12 decimals removes that float noise, so an ignored input scores 0.
    drops = per_group.select("feature", F.round(F.lit(base_ap) - F.col("average_precision"), 12).alias("drop"))
    agg = drops.groupBy("feature").agg(F.avg("drop").alias("importance"), F.stddev_pop("drop").alias("importance_std"))
    # One row per model input (24): a plain window ranks them.
    order = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return agg.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).orderBy("rank")
