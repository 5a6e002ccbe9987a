"""How far the inputs of the churn model have moved between two sets of feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numeric import ratio
from shelfwise.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from shelfwise.operators.ordering import global_running_sum, materialize


def _value_counts(rows: DataFrame, columns: list[str], kind: str, side: str) -> DataFrame:
    """Rows per input and value, so that later steps handle distinct values only."""
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("value")) for c in columns]
    return rows.select(F.inline(F.array(*entries))).groupBy("feature", "value").agg(F.count(F.lit(1)).alias(side))


def _both_counts(baseline: DataFrame, current: DataFrame, columns: list[str], kind: str) -> DataFrame:
    sides = _value_counts(baseline, columns, kind, "baseline").unionByName(
        _value_counts(current, columns, kind, "current"), allowMissingColumns=True
    )
    merged = sides.groupBy("feature", "value").agg(*[F.sum(c).alias(c) for c in ("baseline", "current")])
    return materialize(merged.fillna(0, ["baseline", "current"]))


def feature_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Distance between the two distributions of every model input, and its shares of missing values.

    Numeric inputs: the largest difference between the shares of values up to any
    number (Kolmogorov-Smirnov). Categories: half the summed differences of their shares
    (total variation). Both run from 0 to 1, leave out missing values, and are NULL when
    one side has no values. Value order is found in a distributed way.
    """
    parts = []
    for kind, columns, data_type in (
        ("numeric", NUMERIC_FEATURES, "double"),
        ("categorical", CATEGORICAL_FEATURES, "string"),
    ):
        counts = _both_counts(baseline, current, columns, data_type)
        known = F.col("value").isNotNull()
        totals = counts.groupBy("feature").agg(
            *[F.sum(c).alias(f"{c}_rows") for c in ("baseline", "current")],
            *[F.sum(F.when(known, F.col(c)).otherwise(0)).alias(f"{c}_known") for c in ("baseline", "current")],
        )
        values = counts.where(known)
        if kind == "numeric":
            up_to = {"baseline_sum": "baseline", "current_sum": "current"}
            values = global_running_sum(values, ["feature", "value"], up_to, group_by=["feature"])
            values = values.select("feature", F.col("baseline_sum").alias("baseline"), F.col("current_sum").alias("current"))
        gap = F.abs(ratio("baseline", "baseline_known") - ratio("current", "current_known"))
        distance = F.max(gap) if kind == "numeric" else F.sum(gap) / 2
        gaps = values.join(F.broadcast(totals), "feature").groupBy("feature").agg(distance.alias("distance"))
        parts.append(
            totals.join(gaps, "feature", "left").select(
                "feature",
                F.lit(kind).alias("kind"),
                *[
                    ratio(F.col(f"{c}_rows") - F.col(f"{c}_known"), f"{c}_rows").alias(f"{c}_nulls")
                    for c in ("baseline", "current")
                ],
                "distance",
            )
        )
    return parts[0].unionByName(parts[1])
