"""Join helper for lookups of a few columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_join(df: DataFrame, lookup: DataFrame, on, how: str = "left", columns: list | None = None) -> DataFrame:
    """Join the named columns of a lookup table.

    Spark picks the join by the size of the table in bytes, and adaptive
    execution corrects the choice at run time; nothing is counted beforehand.
    """
    return df.join(lookup.select(*columns) if columns else lookup, on, how)
