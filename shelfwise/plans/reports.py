"""Named reports: each reads the raw inputs in ``folder`` and returns a DataFrame.

These are the library's entry points for analysts. Each builds its whole plan
from the three raw tables (cleaning, star schema, then the report), so its
work grows with the data it is given. In place of ``folder`` the reports also take a
``RetailModel``; ``RetailModel.from_clean`` starts from the clean tables that the
cleaning job wrote, so that filters and column selection reach their files.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import activity as act
from shelfwise.operators import analytics as an
from shelfwise.operators import drift
from shelfwise.operators import features as fe
from shelfwise.operators import measures as me
from shelfwise.operators import metrics as mt
from shelfwise.operators import ml
from shelfwise.operators import quality as qa
from shelfwise.operators import scoring as sc
from shelfwise.operators import trends as tr
from shelfwise.operators import warehouse
from shelfwise.operators.boosting import HistogramModel
from shelfwise.operators.approx import approx_monthly_active_customers as _approx_mac
from shelfwise.operators.approx import approx_order_value_quantiles as _approx_q
from shelfwise.operators.ordering import materialize
from shelfwise.operators.recommend import recommend_products as _recommend
from shelfwise.plans import incremental, jobs
from shelfwise.plans.model import RetailModel
from shelfwise.sources.tables import current_version, new_version, table_path, write_table


def _model(spark: SparkSession, source: str | RetailModel) -> RetailModel:
    """The clean and star tables behind a report; its clean lines are stored once and read by every pass."""
    return source if isinstance(source, RetailModel) else RetailModel.from_folder(spark, source)


def _one_pass(spark: SparkSession, source: str | RetailModel) -> RetailModel:
    """The same for reports that read the clean lines once and need no stored copy."""
    return source if isinstance(source, RetailModel) else RetailModel.from_folder(spark, source, materialize_lines=False)


# ------------------------------------------------------------------ cleaning


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).products


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).customers


def clean_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _one_pass(spark, folder).lines


def analytical_mart(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).mart


def check_business_rules(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return qa.check_business_rules(m.products, m.customers, m.lines)


def check_keys(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return qa.check_keys({"products": m.products, "customers": m.customers, **m.star_tables()})


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    tables = {"order_lines": m.lines, "products": m.products, "customers": m.customers, **m.star_tables()}
    return qa.check_references(tables)


def reconcile_line_financials(spark: SparkSession, folder: str) -> DataFrame:
    return qa.reconcile_line_financials(_model(spark, folder).lines)


def quality_gate(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """All data checks on the clean tables; with ``strict`` a failed one raises ``QualityError``."""
    m = _model(spark, folder)
    gate = materialize(qa.quality_gate(m.products, m.customers, m.lines))
    if strict:
        qa.require_quality(gate)
    return gate


# ------------------------------------------------------------------ star schema


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).dim_product


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).dim_customer


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _one_pass(spark, folder).fact_orders


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).fact_order_items


# ------------------------------------------------------------------ analytics


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return an.executive_kpis(_one_pass(spark, folder).orders)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return an.cohort_retention(_one_pass(spark, folder).orders)


def cohort_matrix(spark: SparkSession, folder: str, last_cohort: str = "2025-06") -> DataFrame:
    return an.cohort_matrix(_one_pass(spark, folder).orders, last_cohort)


def rfm_scores(spark: SparkSession, folder: str, snapshot: str = "2025-12-31 00:00:00") -> DataFrame:
    m = _model(spark, folder)
    return an.rfm_scores(m.orders, m.customer_lookup, snapshot)


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return an.rfm_segments(rfm_scores(spark, folder))


def product_pareto(spark: SparkSession, folder: str) -> DataFrame:
    m = _one_pass(spark, folder)
    return an.product_pareto(m.items, m.product_lookup)


def abc_summary(spark: SparkSession, folder: str) -> DataFrame:
    return an.abc_summary(product_pareto(spark, folder))


def pareto_curve(spark: SparkSession, folder: str, cut: float = 80.0) -> DataFrame:
    m = _one_pass(spark, folder)
    return an.pareto_curve(m.items, m.product_lookup, cut)


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return an.customer_lifetime_value(m.customer_lookup, m.orders)


def channel_clv(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return an.channel_clv(an.customer_lifetime_value(m.customer_lookup, m.orders, keep_exact=True))


def discount_bands(spark: SparkSession, folder: str) -> DataFrame:
    return an.discount_bands(_one_pass(spark, folder).items)


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    m = _one_pass(spark, folder)
    return an.monthly_trend(m.orders, m.dim_date)


def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return an.headline_kpis(_one_pass(spark, folder).lines)


def channel_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return an.channel_revenue_share(_one_pass(spark, folder).lines)


def category_margin(spark: SparkSession, folder: str) -> DataFrame:
    m = _one_pass(spark, folder)
    return an.category_margin(m.lines, m.products)


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    return tr.payment_method_mix(_one_pass(spark, folder).lines)


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    return tr.late_arrival_profile(_one_pass(spark, folder).raw.order_lines)


def repurchase_curve(spark: SparkSession, folder: str, days: int = 365) -> DataFrame:
    return tr.repurchase_curve(_one_pass(spark, folder).lines, days)


def discount_cap_what_if(spark: SparkSession, folder: str, cap: float = 0.20) -> DataFrame:
    return tr.discount_cap_what_if(_one_pass(spark, folder).lines, cap)


def recommend_products(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    m = _one_pass(spark, folder)
    return _recommend(m.lines, m.products, k)


# ------------------------------------------------------------------ BI measures


def revenue_measures(spark: SparkSession, folder: str) -> DataFrame:
    m = _one_pass(spark, folder)
    return me.revenue_measures(m.orders, m.dim_date)


def order_measures(spark: SparkSession, folder: str) -> DataFrame:
    m = _one_pass(spark, folder)
    return me.order_measures(m.orders, m.dim_date, m.dim_channel)


def customer_measures(spark: SparkSession, folder: str) -> DataFrame:
    m = _one_pass(spark, folder)
    return me.customer_measures(m.orders, m.dim_date, m.customer_lookup)


def revenue_yoy(spark: SparkSession, folder: str) -> DataFrame:
    m = _one_pass(spark, folder)
    return me.revenue_yoy(m.orders, m.dim_date)


def revenue_mom(spark: SparkSession, folder: str) -> DataFrame:
    m = _one_pass(spark, folder)
    return me.revenue_mom(m.orders, m.dim_date)


def rolling_revenue_90d(spark: SparkSession, folder: str, days: int = 90) -> DataFrame:
    m = _one_pass(spark, folder)
    return me.rolling_revenue(m.orders, m.dim_date, days)


def slice_orders(spark: SparkSession, folder: str, **filters) -> DataFrame:
    m = _model(spark, folder)
    return me.slice_orders(m.fact_orders, m.dim_channel, m.dim_customer, **filters).select(
        "order_id", "order_key", "customer_key", "channel_key", "date_key", "order_status", "net_amount", "gross_margin"
    )


def revenue_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return me.revenue_decomposition(m.items, m.product_lookup, m.customer_lookup, m.dim_channel)


def category_discount_profile(spark: SparkSession, folder: str) -> DataFrame:
    m = _one_pass(spark, folder)
    return me.category_discount_profile(m.items, m.product_lookup)


def margin_leakage(spark: SparkSession, folder: str, points: float = 5.0) -> DataFrame:
    m = _model(spark, folder)
    return me.margin_leakage(m.items, m.product_lookup, points)


def approx_monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _approx_mac(_one_pass(spark, folder).lines)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    m = _one_pass(spark, folder)
    return _approx_q(m.orders, m.dim_channel)


# ------------------------------------------------------------------ features


def churn_features(spark: SparkSession, folder: str, cutoff: str = fe.DEFAULT_CUTOFF) -> DataFrame:
    m = _model(spark, folder)
    return fe.customer_features(m.lines, m.customers, m.products, cutoff)


def churn_labels(spark: SparkSession, folder: str, cutoff: str = fe.DEFAULT_CUTOFF) -> DataFrame:
    return fe.churn_labels(_one_pass(spark, folder).lines, cutoff)


def customer_spend_features(spark: SparkSession, folder: str, cutoff: str = fe.DEFAULT_CUTOFF) -> DataFrame:
    return fe.customer_spend_features(_one_pass(spark, folder).lines, cutoff)


def customer_friction_features(spark: SparkSession, folder: str, cutoff: str = fe.DEFAULT_CUTOFF) -> DataFrame:
    return fe.customer_friction_features(_one_pass(spark, folder).lines, cutoff)


def customer_velocity_features(spark: SparkSession, folder: str, cutoff: str = fe.DEFAULT_CUTOFF) -> DataFrame:
    return fe.customer_velocity_features(_one_pass(spark, folder).lines, cutoff)


def customer_preferences(spark: SparkSession, folder: str, cutoff: str = fe.DEFAULT_CUTOFF) -> DataFrame:
    return fe.customer_preferences(_one_pass(spark, folder).lines, cutoff)


def category_breadth(spark: SparkSession, folder: str, cutoff: str = fe.DEFAULT_CUTOFF) -> DataFrame:
    m = _one_pass(spark, folder)
    return fe.category_breadth(m.lines, m.products, cutoff)


def check_features(spark: SparkSession, folder: str) -> DataFrame:
    return fe.check_features(churn_features(spark, folder))


# ------------------------------------------------------------------ stand-in scores


def stand_in_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows with the recency-based stand-in churn probability."""
    return sc.with_stand_in_scores(churn_features(spark, folder))


def ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return mt.ranking_metrics(stand_in_scores(spark, folder))


def classification_metrics(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    return mt.classification_metrics(stand_in_scores(spark, folder), threshold)


def profit_curve(spark: SparkSession, folder: str) -> DataFrame:
    return mt.profit_curve(stand_in_scores(spark, folder))


def best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return mt.best_threshold(profit_curve(spark, folder))


def _actions(spark: SparkSession, folder: str) -> DataFrame:
    return sc.prescribe_actions(stand_in_scores(spark, folder))


def prescribe_actions(spark: SparkSession, folder: str) -> DataFrame:
    return _actions(spark, folder).select(
        "customer_id", "loyalty_tier", "total_net_spend", "churn_probability", "risk_tier", "prescribed_action"
    )


def risk_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return sc.risk_distribution(_actions(spark, folder))


def campaign_what_if(spark: SparkSession, folder: str, threshold: float = 0.13) -> DataFrame:
    return sc.campaign_what_if(_actions(spark, folder), threshold)


def retention_worklist(spark: SparkSession, folder: str, tier: str | None = None, n: int = 100) -> DataFrame:
    return sc.retention_worklist(_actions(spark, folder), tier, n)


def churn_measures(spark: SparkSession, folder: str) -> DataFrame:
    return sc.churn_measures(_actions(spark, folder))


def activation_list(spark: SparkSession, folder: str, export_folder: str | None = None) -> DataFrame:
    """Campaign contact list; also exported as CSV with a header for the marketing tool."""
    m = _model(spark, folder)
    rfm = an.rfm_scores(m.orders, m.customer_lookup)
    actions = sc.prescribe_actions(sc.with_stand_in_scores(fe.customer_features(m.lines, m.customers, m.products)))
    contacts = materialize(sc.activation_list(rfm, actions, m.customers))

    def export(out: str) -> DataFrame:
        write_table(contacts, out, "activation_list", formats=("csv",))
        return contacts

    return export(export_folder) if export_folder else jobs.publish_output(spark, "activation", export)[0]


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return an.customer_360(
        m.customers,
        an.customer_lifetime_value(m.customer_lookup, m.orders),
        an.rfm_scores(m.orders, m.customer_lookup),
        m.lines,
        fe.churn_labels(m.lines),
    )


# ------------------------------------------------------------------ whole jobs


def _cleaned(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    return jobs.publish_output(spark, "clean", lambda out: jobs.clean_raw_data(spark, folder, out))


def clean_raw_data(spark: SparkSession, folder: str) -> DataFrame:
    return _cleaned(spark, folder)[0]


def load_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.load_star_schema(spark, _cleaned(spark, folder)[1], jobs.output_folder(spark, "warehouse"))


# Example question for run_sql: Completed revenue and orders per year and channel.
EXAMPLE_STAR_QUERY = """
SELECT d.calendar_year, c.channel_name,
       COUNT(*) AS completed_orders, SUM(f.net_amount) AS net_revenue
FROM fact_orders f
JOIN dim_date d ON f.date_key = d.date_key
LEFT JOIN dim_channel c ON f.channel_key = c.channel_key
WHERE f.order_status = 'Completed'
GROUP BY d.calendar_year, c.channel_name
ORDER BY d.calendar_year, c.channel_name
"""


def run_sql(spark: SparkSession, folder: str, statement: str = EXAMPLE_STAR_QUERY) -> DataFrame:
    m = _model(spark, folder)
    for name, df in m.star_tables().items():
        df.createOrReplaceTempView(name)
    return jobs.run_sql(spark, statement)


def run_report_files(spark: SparkSession, folder: str, sql_folder: str = jobs.STAR_REPORTS) -> DataFrame:
    """Load the star schema, then refresh the SQL reports of ``sql_folder`` over it.

    A file that holds anything but a SELECT stops the job before a new schema is published.
    """
    jobs.check_report_files(spark, sql_folder)
    load_star_schema(spark, folder)
    star = jobs.output_folder(spark, "warehouse")
    return jobs.publish_output(spark, "reports", lambda out: jobs.run_report_files(spark, star, out, sql_folder))[0]


def build_churn_features(spark: SparkSession, folder: str) -> DataFrame:
    clean = _cleaned(spark, folder)[1]
    return jobs.publish_output(spark, "features", lambda out: jobs.build_churn_features(spark, clean, out))[0]


def build_dashboard_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the table behind the sales dashboard; a new version replaces the last one."""
    m = _model(spark, folder)
    customers = materialize(m.dim_customer)
    orders = materialize(warehouse.fact_orders(m.lines, customers, m.dim_channel, with_order_key=False))

    def build(out: str) -> DataFrame:
        write_table(act.customer_words(orders, m.dim_channel), out, "customer_words", formats=("parquet",))
        words = spark.read.parquet(table_path(out, "customer_words"))
        extract = act.dashboard_extract(
            act.sliced_sums(orders, m.dim_channel, customers), act.sliced_customers(words, customers)
        )
        write_table(extract, out, "dashboard_extract", formats=("parquet",))
        return spark.read.parquet(table_path(out, "dashboard_extract"))

    return jobs.publish_output(spark, "dashboard", build)[0]


# ------------------------------------------------------------------ model inputs and models


def _split(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(ml.stratified_split(materialize(churn_features(spark, folder))))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return _split(spark, folder).select("customer_id", "churn_90d", "split")


def _folds(spark: SparkSession, folder: str) -> DataFrame:
    split = _split(spark, folder)
    return materialize(ml.stratified_folds(split.filter("split = 'train'")))


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    return _folds(spark, folder).select("customer_id", "churn_90d", "fold")


def scale_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return ml.scale_numeric(_split(spark, folder))


def encode_categorical(spark: SparkSession, folder: str) -> DataFrame:
    return ml.encode_categorical(_split(spark, folder))


def balanced_weights(spark: SparkSession, folder: str) -> DataFrame:
    train = _split(spark, folder).filter("split = 'train'")
    return ml.balanced_weights(train).select("customer_id", "churn_90d", "weight")


def _holdout_scores(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    split = _split(spark, folder)
    scorer = ml.fit_model(split.filter("split = 'train'"), kind)
    return ml.churn_probability(scorer, split.filter("split = 'test'"))


def baseline_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return _holdout_scores(spark, folder, "baseline").select(
        "customer_id", "churn_90d", "predicted_label", "churn_probability"
    )


def logistic_model(spark: SparkSession, folder: str) -> DataFrame:
    return _holdout_scores(spark, folder, "logistic").select("customer_id", "churn_90d", "churn_probability")


def forest_model(spark: SparkSession, folder: str) -> DataFrame:
    return _holdout_scores(spark, folder, "forest").select("customer_id", "churn_90d", "churn_probability")


def boosted_model(spark: SparkSession, folder: str) -> DataFrame:
    return _holdout_scores(spark, folder, "boosting").select("customer_id", "churn_90d", "churn_probability")


def benchmark_models(spark: SparkSession, folder: str) -> DataFrame:
    return ml.benchmark_models(_folds(spark, folder))


# First day of each quarter with 90 days of outcomes after it.
BACKTEST_CUTOFFS = ("2024-10-01", "2025-01-01", "2025-04-01", "2025-07-01", "2025-10-01")


def backtest_churn_model(spark: SparkSession, folder: str, cutoffs: tuple[str, ...] = BACKTEST_CUTOFFS) -> DataFrame:
    """Train on each cutoff's customers and score those of the next; cutoffs lie at least 90 days apart."""
    m = _one_pass(spark, folder)
    activity = materialize(fe.daily_activity(m.lines, m.products))
    return ml.backtest_churn_model({day: fe.features_at(activity, m.customers, day) for day in cutoffs})


def feature_drift(
    spark: SparkSession, folder: str, baseline: str = "2025-10-01", current: str = "2025-12-31"
) -> DataFrame:
    """Move of every model input between the feature rows of two days, from one pass over the lines."""
    m = _one_pass(spark, folder)
    activity = materialize(fe.daily_activity(m.lines, m.products))
    return drift.feature_drift(*[materialize(fe.features_at(activity, m.customers, day)) for day in (baseline, current)])


def _tuned_models(folder: str) -> str:
    """Where the tuned models of one raw folder are published."""
    return os.path.join("models", hashlib.sha256(folder.encode()).hexdigest()[:16])


def tune_model(spark: SparkSession, folder: str) -> DataFrame:
    """Search the boosting settings; the best is refitted on all training rows and published."""
    folds = _folds(spark, folder)
    return jobs.publish_output(spark, _tuned_models(folder), lambda out: jobs.tune_churn_model(folds, out)[0])[0]


def _tuned_model(spark: SparkSession, folder: str) -> str:
    """Path of the model last tuned on this folder; tunes one where there is none."""
    published = jobs.output_folder(spark, _tuned_models(folder))
    if current_version(spark, published) is None:
        tune_model(spark, folder)
    return os.path.join(current_version(spark, published), "churn_model")


def permutation_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Permutation importance of the tuned model's inputs on the holdout."""
    model = HistogramModel.load(spark, _tuned_model(spark, folder))
    return ml.permutation_importance(model, _split(spark, folder).filter("split = 'test'"))


def train_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    def train(out: str) -> DataFrame:
        churn_features(spark, folder).write.parquet(table_path(out, "churn_features"))
        return jobs.train_churn_model(spark, table_path(out, "churn_features"), out)

    return jobs.publish_output(spark, _tuned_models(folder), train)[0]


def score_churn_batch(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Score every feature row with a saved model, by default the one last tuned on this folder."""
    saved = model_path or _tuned_model(spark, folder)

    def score(out: str) -> DataFrame:
        path = table_path(out, "churn_features")
        churn_features(spark, folder).write.parquet(path)
        return jobs.score_churn_batch(spark, path, saved, out)

    return jobs.publish_output(spark, "score", score)[0]


def run_full_batch(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.publish_output(spark, "batch", lambda out: jobs.run_full_batch(spark, folder, out))[0]


def incremental_star_refresh(spark: SparkSession, folder: str, runs: int = 4) -> DataFrame:
    """Load the raw lines in ``runs`` arrival-ordered increments; return the final fact_orders.

    Increment boundaries are arrival-time quantiles; any boundaries give the
    same final table.
    """
    m = _model(spark, folder)
    state = os.path.join(jobs.output_folder(spark, "incremental"), new_version())
    raw = m.raw.order_lines
    shares = [i / runs for i in range(1, runs)]
    bounds = raw.agg(F.percentile_approx("ingested_at", shares, 1000).alias("b")).first()["b"] if shares else []
    uptos = list(bounds) + [None]
    products, customers = materialize(m.products), materialize(m.customers)
    for upto in uptos:
        incremental.refresh_star(spark, raw, products, customers, state, upto)
    return incremental.read_star_table(spark, state, "fact_orders").select(
        "order_key",
        "order_id",
        "customer_key",
        "order_status",
        "is_returned",
        "gross_amount",
        "net_amount",
        "cogs_amount",
        "gross_margin",
        "item_count",
        "shipping_cost",
    )


def quarantined_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order lines set aside because their order time is unreadable, with the reason."""
    return _model(spark, folder).cleaned_lines.quarantine
