"""Exact order statistics (borders of n-tiles, medians) without sorting a table.

A sample of the rows still in question brackets every wanted rank, one counting pass
settles which side of the bracket each rank lies on, and only rows inside a bracket stay
in question. Each pass leaves a few per cent of them, whatever the distribution: values
shared by many rows are bracket ends themselves and are counted, never gathered. The
last ``SAMPLE_ROWS`` rows are ranked directly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from math import ceil, sqrt
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000


@dataclass
class _Search:
    """A wanted rank, and the keys strictly between which it lies (None: no end yet)."""

    name: str
    rank: int
    below: int  # rows up to and including the lower end
    size: int  # rows between the ends
    low: tuple | None = None
    high: tuple | None = None

    def holds(self, key: tuple | None) -> bool:
        return key is not None and (self.low is None or key > self.low) and (self.high is None or key < self.high)


def keys_at_ranks(
    df: DataFrame,
    keys: dict[str, list[Column]],
    ranks: Callable[[int], Iterable[int]],
    sample_rows: int = SAMPLE_ROWS,
) -> dict[str, dict[int, tuple]]:
    """For every named sort key of ``df``, the key values at the 1-based ranks ``ranks(row count)``.

    A key is a list of columns in ascending order of importance to the sort. Rows whose
    first key column is NULL are left out of that key's order; other key columns must not be
    NULL, and no column NaN. Pass a stored table, as it is read several times.
    """
    single = {name for name, cols in keys.items() if len(cols) == 1}  # compared as plain values, which is faster
    keyed = df.select(
        *[
            (
                cols[0]
                if name in single
                else F.when(cols[0].isNotNull(), F.struct(*[c.alias(f"k{i}") for i, c in enumerate(cols)]))
            ).alias(name)
            for name, cols in keys.items()
        ]
    )
    types = {f.name: f.dataType for f in keyed.schema}

    def literal(name: str, key: tuple) -> Column:
        if name in single:
            return F.lit(key[0]).cast(types[name])
        fields = zip(types[name], key)
        return F.struct(*[F.lit(value).cast(f.dataType).alias(f.name) for f, value in fields])

    def key_of(row, name: str) -> tuple | None:
        value = row[name]
        return None if value is None else (value,) if name in single else tuple(value)

    def inside(s: _Search) -> Column:
        test = F.col(s.name).isNotNull()
        test = test if s.low is None else test & (F.col(s.name) > literal(s.name, s.low))
        return test if s.high is None else test & (F.col(s.name) < literal(s.name, s.high))

    counts = keyed.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(name).alias(name) for name in keys]).first()
    searches = [_Search(name, rank, 0, counts[name]) for name in keys for rank in sorted(set(ranks(counts[name])))]
    found: dict[str, dict[int, tuple]] = {name: {} for name in keys}
    rows, seed = counts["_rows"], 0
    while searches:
        near = keyed.where(reduce(or_, [inside(s) for s in searches]))
        rows = min(rows, sum(s.size for s in searches))
        whole = rows <= sample_rows
        seed += 1
        sample = (near if whole else near.sample(sample_rows / rows, seed)).collect()
        brackets = []
        for s in searches:
            values = sorted(key for key in (key_of(row, s.name) for row in sample) if s.holds(key))
            if whole:
                found[s.name][s.rank] = values[s.rank - s.below - 1]
            elif values:
                middle, margin = len(values) * (s.rank - s.below) / s.size, 2 * sqrt(len(values)) + 1
                ends = max(0, int(middle - margin)), min(len(values) - 1, ceil(middle + margin))
                brackets.append((s, values[ends[0]], values[ends[1]]))
        if whole:
            break
        if brackets:
            searches = [s for s in searches if all(s is not b[0] for b in brackets)]
            searches += _narrowed(keyed, brackets, literal, found)
    return found


def _narrowed(keyed: DataFrame, brackets: list, literal: Callable, found: dict) -> list[_Search]:
    """Count the rows around every bracket in one pass; the searches that go on, each with its new ends."""
    tests = []
    for i, (s, low, high) in enumerate(brackets):
        key = F.col(s.name)
        for end, value in (("low", literal(s.name, low)), ("high", literal(s.name, high))):
            tests += [F.count_if(key < value).alias(f"{end}_before_{i}"), F.count_if(key <= value).alias(f"{end}_upto_{i}")]
    n = keyed.agg(*tests).first()
    going = []
    for i, (s, low, high) in enumerate(brackets):
        before_low, upto_low = n[f"low_before_{i}"], n[f"low_upto_{i}"]
        before_high, upto_high = n[f"high_before_{i}"], n[f"high_upto_{i}"]
        if s.rank <= before_low:
            going.append(_Search(s.name, s.rank, s.below, before_low - s.below, s.low, low))
        elif s.rank <= upto_low:
            found[s.name][s.rank] = low
        elif s.rank <= before_high:
            going.append(_Search(s.name, s.rank, upto_low, before_high - upto_low, low, high))
        elif s.rank <= upto_high:
            found[s.name][s.rank] = high
        else:
            going.append(_Search(s.name, s.rank, upto_high, s.below + s.size - upto_high, high, s.high))
    return going


def with_ntiles(
    df: DataFrame, orders: dict[str, list[Column]], k: int, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Add SQL ``NTILE(k)`` for each named sort key; a key must differ on every row. Pass a stored table."""

    def first_ranks(n: int) -> list[int]:
        q, r = divmod(n, k)
        return [rank for rank in (tile * q + min(tile, r) + 1 for tile in range(1, k)) if rank <= n]

    borders = keys_at_ranks(df, orders, first_ranks, sample_rows)
    tiles = {}
    for name, cols in orders.items():
        key = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(cols)])
        kinds = df.select(key.alias("key")).schema["key"].dataType
        tile = F.lit(1)
        for border in borders[name].values():
            start = F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for f, v in zip(kinds, border)])
            tile = tile + (key >= start).cast("int")
        tiles[name] = tile
    return df.withColumns(tiles)
