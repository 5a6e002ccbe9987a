"""Connected components of a stored edge table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges``.

    ``edges`` has two long columns ``a`` and ``b``; direction, repeats and loops
    don't matter. Every round takes the smallest label among the neighbours and
    then follows labels one step further, so long chains close in few rounds.
    Labels are written to shared storage each round.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = stored(both.distinct(), "links")
    labels = stored(
        links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
            "node", F.least("node", "near").alias("component")
        ),
        "labels",
    )
    while True:
        seen = links.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(seen, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("next")
        )
        lower = stored(lower, "labels")
        target = lower.select(F.col("node").alias("target"), F.col("next").alias("further"))
        jumped = stored(
            lower.join(target, F.col("next") == F.col("target")).select(
                "node", "old", F.least("next", "further").alias("component")
            ),
            "labels",
        )
        labels = jumped.select("node", "component")
        if not jumped.where("component <> old").limit(1).count():
            return labels
