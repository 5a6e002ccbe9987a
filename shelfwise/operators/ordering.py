"""Global ordering without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task.
These helpers give the same answers (dense row numbers, n-tiles, running sums)
with the work spread over all tasks:

1. range-partition on the sort key, sort within partitions and checkpoint, so
   the partition boundaries cannot move between evaluations and the table
   survives executor loss;
2. number rows inside each partition (``monotonically_increasing_id`` encodes
   partition id and position) or run a per-partition window;
3. add per-partition offsets; the offsets are one number per partition.
"""

from __future__ import annotations

from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir

_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the session's reliable checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _sorted_partitions(df: DataFrame, order_by: list, num_partitions: int | None) -> DataFrame:
    n = _partitions(df, num_partitions)
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    return materialize(ranged)


def _offset_lookup(totals: dict[int, int | float | Decimal], num: int, zero) -> Column:
    """Literal array: element p+1 is the sum of the totals of partitions before p."""
    per_partition = [totals.get(p, zero) for p in range(num)]
    starts = [zero] + list(accumulate(per_partition))[:-1]
    return F.array(*[F.lit(v) for v in starts])


def global_row_number(
    df: DataFrame,
    order_by: list,
    name: str = "row_number",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add 1..n row numbers following ``order_by`` (make it a total order)."""
    ranged = _sorted_partitions(df, order_by, num_partitions)
    mid = F.monotonically_increasing_id()
    tagged = ranged.withColumn("_sw_mid", mid)
    pid = F.shiftright(F.col("_sw_mid"), _ROW_BITS)
    counts = {
        r["_pid"]: r["n"]
        for r in tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("n")).collect()
    }
    num = (max(counts) + 1) if counts else 1
    starts = _offset_lookup(counts, num, 0)
    row = F.element_at(starts, (pid + 1).cast("int")) + (F.col("_sw_mid").bitwiseAND(F.lit(_ROW_MASK))) + 1
    return tagged.withColumn(name, row.cast("long")).drop("_sw_mid")


def ntile_from_row_number(row_number, total, k: int) -> Column:
    """SQL ``NTILE(k)`` from a 1-based row number and the row count.

    With n = q*k + r the first r tiles hold q+1 rows and the rest q rows.
    """
    rn = F.col(row_number) if isinstance(row_number, str) else row_number
    n = F.col(total) if isinstance(total, str) else total
    q = F.floor(n / k)
    r = n - q * k
    big = r * (q + 1)
    first = F.ceil(rn / (q + 1))
    rest = r + F.ceil((rn - big) / F.greatest(q, F.lit(1)))
    return F.when(rn <= big, first).otherwise(rest).cast("int")


def global_ntile(
    df: DataFrame,
    order_by: list,
    k: int,
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``NTILE(k)`` over the whole table in ``order_by`` order."""
    numbered = global_row_number(df, order_by, "_sw_rn", num_partitions)
    total = numbered.count()
    return numbered.withColumn(name, ntile_from_row_number("_sw_rn", F.lit(total), k)).drop("_sw_rn")


def global_running_sum(
    df: DataFrame,
    order_by: list,
    values: dict[str, str],
    group_by: list[str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add running sums (including the current row) in ``order_by`` order.

    ``values`` maps an output column to the column it accumulates; money (decimals)
    stays exact, so the last running sum equals the total. With
    ``group_by`` the sums restart in every group; the groups must lead
    ``order_by`` so each group is a contiguous run of the order.
    """
    group_by = group_by or []
    kinds = dict(df.dtypes)

    def amount(src: str) -> Column:
        return F.col(src) if kinds[src].startswith("decimal") else F.col(src).cast("double")

    ranged = _sorted_partitions(df, order_by, num_partitions)
    tagged = ranged.withColumn("_sw_mid", F.monotonically_increasing_id()).withColumn(
        "_sw_pid", F.shiftright(F.col("_sw_mid"), _ROW_BITS).cast("int")
    )
    within = Window.partitionBy("_sw_pid").orderBy("_sw_mid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals_rows = tagged.groupBy("_sw_pid").agg(
        *[F.sum(amount(src)).alias(out) for out, src in values.items()]
    ).collect()
    num = (max(r["_sw_pid"] for r in totals_rows) + 1) if totals_rows else 1
    out = tagged
    for out_name, src in values.items():
        zero = Decimal(0) if kinds[src].startswith("decimal") else 0.0
        totals = {r["_sw_pid"]: r[out_name] or zero for r in totals_rows}
        starts = _offset_lookup(totals, num, zero)
        running = F.sum(amount(src)).over(within)
        out = out.withColumn(out_name, running + F.element_at(starts, F.col("_sw_pid") + 1))
    if group_by:
        # Cumulative value just before each group's first row (the id grows
        # along the global order), subtracted so the sums restart per group.
        before = out.groupBy(*group_by).agg(
            *[
                F.min_by(F.col(o) - amount(s), F.col("_sw_mid")).alias(f"_sw_before_{o}")
                for o, s in values.items()
            ]
        )
        out = out.join(before, group_by, "left")
        for o in values:
            out = out.withColumn(o, F.col(o) - F.col(f"_sw_before_{o}")).drop(f"_sw_before_{o}")
    return out.drop("_sw_mid", "_sw_pid")
