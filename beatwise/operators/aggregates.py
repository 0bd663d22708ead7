"""Grouped counts and rates.

All of these plan as a two-phase hash aggregate: a partial aggregate inside each map task and a
final one after the shuffle, so a hot key (one area holding a large share of the rows) sends one
partial row per task rather than its raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys, name: str = "rows") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*_as_list(keys)).agg(F.count(F.lit(1)).alias(name))


def rate_pct(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` as double; dividing first keeps the value stable to the last bit."""
    return part.cast("double") / whole * F.lit(100.0)


def rate_by(df: DataFrame, keys, flag: str, rows: str = "reports", hits: str = "closed",
            rate: str = "closed_rate_pct") -> DataFrame:
    """Row count, flagged-row count and the flagged percentage per key."""
    return (df.groupBy(*_as_list(keys))
            .agg(F.count(F.lit(1)).alias(rows), F.sum(flag).cast("long").alias(hits))
            .withColumn(rate, rate_pct(F.col(hits), F.col(rows))))


def rows_and_distinct(df: DataFrame, keys, distinct_col: str, rows: str = "rows",
                      distinct: str = "reports") -> DataFrame:
    """Rows and distinct non-null ``distinct_col`` values per key, in two grouped steps.

    Counting both in one aggregate makes Spark expand every row into two before the shuffle;
    grouping first by (key, value) collapses repeated rows in each task, and the second step
    sums and counts one row per distinct value.
    """
    keys = _as_list(keys)
    per_value = df.groupBy(*keys, distinct_col).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy(*keys).agg(F.sum("_n").alias(rows),
                                        F.count(F.col(distinct_col)).alias(distinct))


def first_per_key(df: DataFrame, keys, cols, order_by=None) -> DataFrame:
    """One row per key, its columns taken from a single row.

    Without ``order_by`` any one row is kept (the first the aggregate sees). With ``order_by``
    (a column name or list) the row with the smallest ordering value is kept, so the choice
    repeats across runs; ties on the ordering fall back to the smallest row. Both forms are
    grouped aggregates with a map-side partial step, so a hot key never gathers its raw rows.
    """
    cols = _as_list(cols)
    if order_by is None:
        return df.groupBy(*_as_list(keys)).agg(*[F.first(c).alias(c) for c in cols])
    order = F.struct(*[F.col(c) for c in _as_list(order_by)], *[F.col(c) for c in cols])
    picked = df.groupBy(*_as_list(keys)).agg(F.min_by(F.struct(*cols), order).alias("_row"))
    return picked.select(*_as_list(keys), *[F.col(f"_row.{c}").alias(c) for c in cols])


def mean_count_by(df: DataFrame, keys, value: str, mean: str, count: str) -> DataFrame:
    """Mean of ``value`` (NULLs skipped) and the row count (NULLs counted) in one pass."""
    return df.groupBy(*_as_list(keys)).agg(F.avg(value).alias(mean),
                                           F.count(F.lit(1)).alias(count))


def _as_list(x):
    return list(x) if isinstance(x, (list, tuple)) else [x]
