"""Whole jobs: clean, load the star schema, build features, train, score.

Each job reads its inputs from written tables and writes its outputs,
replacing earlier output, so steps hand data on through storage and any
step can be rerun alone. Outputs go under a folder the caller names. The named
reports publish theirs as versions under the session setting
``spark.shelfwise.output.dir`` or, when that is unset, under the session's
checkpoint folder (shared storage on a cluster).
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections.abc import Callable
from pathlib import Path

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import functions as F

from shelfwise.functions.numeric import round_half_away
from shelfwise.operators import cleaning, features, ml, quality, scoring, warehouse
from shelfwise.operators.boosting import HistogramModel
from shelfwise.operators.metrics import best_threshold, classification_metrics, profit_curve, ranking_metrics
from shelfwise.operators.ordering import materialize
from shelfwise.session import ensure_checkpoint_dir
from shelfwise.sources.tables import (
    current_version,
    new_version,
    publish_version,
    read_raw,
    read_texts,
    table_path,
    write_table,
)

STAR_TABLES = ["dim_date", "dim_channel", "dim_product", "dim_customer", "fact_orders", "fact_order_items"]


def output_folder(spark: SparkSession, job: str) -> str:
    """The place on shared storage where all versions of a job's outputs lie."""
    root = spark.conf.get("spark.shelfwise.output.dir", None)
    return os.path.join(root or os.path.join(ensure_checkpoint_dir(spark), "shelfwise-output"), job)


def publish_output(spark: SparkSession, job: str, build: Callable[[str], DataFrame]) -> tuple[DataFrame, str]:
    """Let ``build`` write into a new version folder, then publish it; returns its result and the folder.

    ``current_version(spark, output_folder(spark, job))`` finds the outputs later.
    """
    folder, version = output_folder(spark, job), new_version()
    path = os.path.join(folder, version)
    result = build(path)
    publish_version(spark, folder, version)
    return result, path


# ------------------------------------------------------------------ cleaning


def clean_raw_data(spark: SparkSession, raw_folder: str, out_folder: str, fmt: str = "parquet") -> DataFrame:
    """Clean the three raw inputs, write clean tables, mart, quarantine, rule report and audit.

    Returns the cleaning audit (one row per entity), read back from its written table.
    """
    raw = read_raw(spark, raw_folder, fmt)
    write_table(cleaning.clean_products(raw.products), out_folder, "products")
    products = spark.read.parquet(table_path(out_folder, "products"))
    write_table(cleaning.clean_customers(raw.customers), out_folder, "customers")
    customers = spark.read.parquet(table_path(out_folder, "customers"))
    split = cleaning.split_order_lines(raw.order_lines, products)
    write_table(split.clean, out_folder, "order_lines", partition_by=["order_year_month"], csv_compression="gzip")
    write_table(split.quarantine, out_folder, "quarantined_order_lines", formats=("parquet",))
    lines = spark.read.parquet(table_path(out_folder, "order_lines"))
    quarantine = spark.read.parquet(table_path(out_folder, "quarantined_order_lines"))
    write_table(cleaning.analytical_mart(lines, customers, products), out_folder, "analytical_mart", formats=("parquet",))
    write_table(quality.check_business_rules(products, customers, lines), out_folder, "business_rule_report", formats=("parquet", "json"))
    audit = cleaning.cleaning_audit(
        raw.products, raw.customers, raw.order_lines, products, customers, cleaning.CleanedLines(lines, quarantine)
    )
    write_table(audit, out_folder, "cleaning_audit", formats=("parquet", "json"))
    return spark.read.parquet(table_path(out_folder, "cleaning_audit"))


def read_clean(spark: SparkSession, clean_folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(spark.read.parquet(table_path(clean_folder, n)) for n in ("products", "customers", "order_lines"))


# ------------------------------------------------------------------ warehouse


def load_star_schema(
    spark: SparkSession,
    clean_folder: str,
    out_folder: str,
    calendar: tuple[str, str] = warehouse.DEFAULT_CALENDAR,
    created_at: dt.datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the six star tables from clean tables, publish them by name, return row counts.

    With ``strict`` a failed data check stops the load first, and the published tables stay as they are.

    Tables are written under a new version folder. Once all six are complete, one
    commit makes them current for every session (see ``open_star_schema``).
    """
    products, customers, lines = read_clean(spark, clean_folder)
    if strict:
        quality.require_quality(quality.quality_gate(products, customers, lines))
    name_of_version = new_version()
    version = os.path.join(out_folder, name_of_version)
    d_date = warehouse.dim_date(spark, *calendar)
    d_chan = warehouse.dim_channel(spark)
    d_prod = warehouse.dim_product(products, created_at)
    d_cust = warehouse.dim_customer(customers, created_at)
    written = {}
    for name, df in (("dim_date", d_date), ("dim_channel", d_chan), ("dim_product", d_prod), ("dim_customer", d_cust)):
        df.write.mode("overwrite").parquet(table_path(version, name))
        written[name] = spark.read.parquet(table_path(version, name))
    orders = warehouse.fact_orders(lines, written["dim_customer"], written["dim_channel"])
    orders.write.mode("overwrite").parquet(table_path(version, "fact_orders"))
    written["fact_orders"] = spark.read.parquet(table_path(version, "fact_orders"))
    items = warehouse.fact_order_items(
        lines, written["dim_customer"], written["dim_product"], written["dim_channel"], written["fact_orders"]
    )
    items.write.mode("overwrite").parquet(table_path(version, "fact_order_items"))
    written["fact_order_items"] = spark.read.parquet(table_path(version, "fact_order_items"))
    publish_version(spark, out_folder, name_of_version)
    tables = open_star_schema(spark, out_folder)
    rows = [(name, df.count()) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def open_star_schema(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Make the current star tables of ``folder`` known by name in this session, all of one version."""
    version = current_version(spark, folder)
    if version is None:
        raise ValueError(f"no star schema has been published in {folder}")
    tables = {name: spark.read.parquet(table_path(version, name)) for name in STAR_TABLES}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def require_select(spark: SparkSession, statement: str) -> str:
    """The statement without its final semicolon; an error unless it is a query.

    Only queries are also valid as a subquery. Its tables need not exist yet.
    """
    text = statement.strip().rstrip(";")
    try:
        spark.sql(f"SELECT * FROM (\n{text}\n) LIMIT 0")
    except ParseException as error:
        raise ValueError("only SELECT statements are accepted") from error
    except AnalysisException:
        pass  # names are checked when the statement runs
    return text


def run_sql(spark: SparkSession, statement: str) -> DataFrame:
    """Run a user's SELECT over the published star schema (Spark SQL dialect).

    Comments are welcome. Anything that writes or changes settings is refused.
    """
    return spark.sql(require_select(spark, statement))


def run_sql_file(spark: SparkSession, path: str) -> DataFrame:
    """Run the SELECT in a text file that Spark can read."""
    return run_sql(spark, spark.read.text(path, wholetext=True).first()[0])


# Reports over the star tables that come with the library; a folder of other files works alike.
STAR_REPORTS = Path(__file__).with_name("star_reports").as_uri()


def check_report_files(spark: SparkSession, sql_folder: str = STAR_REPORTS) -> None:
    """Raise an error if a ``.sql`` file of the folder holds anything but a SELECT."""
    for text in read_texts(spark, sql_folder, ".sql").values():
        require_select(spark, text)


def run_report_files(spark: SparkSession, star_folder: str, out_folder: str, sql_folder: str = STAR_REPORTS) -> DataFrame:
    """Run each ``.sql`` file of a folder over the published star tables and write its result.

    Returns one row per file: ``report`` and ``row_count``. All files are checked first, so one
    that holds anything but a SELECT stops the job before any report runs.
    """
    open_star_schema(spark, star_folder)
    results = {name: run_sql(spark, text) for name, text in read_texts(spark, sql_folder, ".sql").items()}
    rows = []
    for name, result in results.items():
        write_table(result, out_folder, name, formats=("parquet",))
        rows.append((name, spark.read.parquet(table_path(out_folder, name)).count()))
    return spark.createDataFrame(rows, "report string, row_count bigint")


# ------------------------------------------------------------------ features


def build_churn_features(
    spark: SparkSession,
    clean_folder: str,
    out_folder: str,
    cutoff: str = features.DEFAULT_CUTOFF,
    horizon_days: int = features.DEFAULT_HORIZON_DAYS,
) -> DataFrame:
    """Write the point-in-time feature table (Parquet and CSV) and its checks; return the features."""
    products, customers, lines = read_clean(spark, clean_folder)
    feats = features.customer_features(lines, customers, products, cutoff, horizon_days)
    write_table(feats, out_folder, "churn_features")
    written = spark.read.parquet(table_path(out_folder, "churn_features"))
    write_table(features.check_features(written), out_folder, "feature_checks", formats=("parquet", "json"))
    return written


# ------------------------------------------------------------------ training


def _metric_rows(section: str, row, names: list[str]) -> list[tuple[str, str, float]]:
    return [(section, n, None if row[n] is None else round(float(row[n]), 4)) for n in names]


def tune_churn_model(
    folds: DataFrame, model_folder: str, seed: int = ml.DEFAULT_SEED, grid: dict | None = None, k: int = 5
) -> tuple[DataFrame, HistogramModel]:
    """Search the boosting settings, refit the best on all folds and save it with the search results."""
    spark = folds.sparkSession
    write_table(ml.tune_model(folds, k=k, grid=grid), model_folder, "tuning_results", formats=("parquet",))
    tuned = spark.read.parquet(table_path(model_folder, "tuning_results"))
    model = ml.fit_model(folds, "boosting", seed, **ml.best_setting(tuned))
    model.save(spark, os.path.join(model_folder, "churn_model"))
    return tuned, model


def train_churn_model(
    spark: SparkSession,
    features_path: str,
    model_folder: str,
    seed: int = ml.DEFAULT_SEED,
    grid: dict | None = None,
    parallelism: int = 8,
    k: int = 5,
) -> DataFrame:
    """Split, benchmark four classifiers, tune boosting, evaluate on the holdout, save.

    Writes the tuned model (preprocessing and trees) to ``model_folder/churn_model``,
    a new folder, and the metrics report as JSON; returns the report as (section,
    metric, value) rows.
    """
    feats = materialize(spark.read.parquet(features_path))
    split = materialize(ml.stratified_split(feats, seed=seed))
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    folds = materialize(ml.stratified_folds(train, k=k, seed=seed))

    rows: list[tuple[str, str, float]] = []
    bench = ml.benchmark_models(folds, k=k, seed=seed, parallelism=parallelism)
    for r in bench.collect():
        rows += _metric_rows(f"benchmark:{r['model']}", r, [c for c in bench.columns if c != "model"])

    tuned, model = tune_churn_model(folds, model_folder, seed, grid, k)
    scored = materialize(ml.churn_probability(model, test))
    rank = ranking_metrics(scored).first()
    cls = classification_metrics(scored).first()
    holdout = {
        "roc_auc": rank["roc_auc"],
        "pr_auc": rank["average_precision"],
        "f1": cls["f1"],
        "precision": cls["precision"],
        "recall": cls["recall"],
        "brier": cls["brier"],
        "tn": cls["tn"],
        "fp": cls["fp"],
        "fn": cls["fn"],
        "tp": cls["tp"],
    }
    rows += [("holdout", k, None if v is None else round(float(v), 4)) for k, v in holdout.items()]
    thr = best_threshold(profit_curve(scored)).first()
    rows += _metric_rows(
        "threshold", thr, ["best_threshold", "max_profit", "profit_at_0_5", "scaled_profit", "lift", "precision", "recall", "f1"]
    )
    report = spark.createDataFrame(rows, "section string, metric string, value double")
    write_table(report, model_folder, "evaluation_metrics", formats=("parquet",))
    summary = {
        "metrics": [{"section": s, "metric": m, "value": v} for s, m, v in rows],
        "best_setting": ml.best_setting(tuned),
        "numeric_features": features.NUMERIC_FEATURES,
        "categorical_features": features.CATEGORICAL_FEATURES,
    }
    spark.createDataFrame([(json.dumps(summary),)], "report string").coalesce(1).write.mode("overwrite").text(
        os.path.join(model_folder, "evaluation_report.json")
    )
    return spark.read.parquet(table_path(model_folder, "evaluation_metrics"))


# ------------------------------------------------------------------ scoring


def score_customers(model: PipelineModel | HistogramModel, feats: DataFrame) -> DataFrame:
    """Churn probability (4 decimals), risk tier and action for every feature row."""
    scored = ml.churn_probability(model, feats)
    scored = scored.withColumn("churn_probability", round_half_away("churn_probability", 4))
    return scoring.prescribe_actions(scored)


def score_churn_batch(spark: SparkSession, features_path: str, model_path: str, out_folder: str) -> DataFrame:
    """Load the saved model, score every feature row and write the scored table."""
    model = HistogramModel.load(spark, model_path)
    scored = score_customers(model, spark.read.parquet(features_path))
    write_table(scored, out_folder, "scored_customers")
    out = spark.read.parquet(table_path(out_folder, "scored_customers"))
    return out.select(
        "customer_id", "total_net_spend", "loyalty_tier", "churn_90d", "churn_probability", "risk_tier", "prescribed_action"
    )


# ------------------------------------------------------------------ whole batch


def run_full_batch(spark: SparkSession, raw_folder: str, work_folder: str, **train_options) -> DataFrame:
    """Clean, load, build features, train and score in order, through written tables.

    Returns one row per step with its output location and row count.
    """
    clean_dir = os.path.join(work_folder, "clean")
    star_dir = os.path.join(work_folder, "warehouse")
    feat_dir = os.path.join(work_folder, "features")
    model_dir = os.path.join(work_folder, "models")
    score_dir = os.path.join(work_folder, "scored")
    steps = []
    audit = clean_raw_data(spark, raw_folder, clean_dir)
    steps.append(("clean", clean_dir, audit.count()))
    counts = load_star_schema(spark, clean_dir, star_dir)
    steps.append(("load", star_dir, counts.count()))
    feats = build_churn_features(spark, clean_dir, feat_dir)
    steps.append(("features", feat_dir, feats.count()))
    report = train_churn_model(spark, table_path(feat_dir, "churn_features"), model_dir, **train_options)
    steps.append(("train", model_dir, report.count()))
    scored = score_churn_batch(
        spark, table_path(feat_dir, "churn_features"), os.path.join(model_dir, "churn_model"), score_dir
    )
    steps.append(("score", score_dir, scored.count()))
    return spark.createDataFrame(steps, "step string, output string, row_count bigint")
