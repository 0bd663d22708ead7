"""Joins of the large incident table to small dimension tables.

A dimension is broadcast only after its size has been checked: ``bounded_rows`` fetches at most
``max_rows + 1`` one-column rows (a single-stage scan that stops as soon as it has enough). Above the bound the join is left
to the planner, which uses a shuffle (sort-merge) join, so a dimension that unexpectedly grows
never floods executor memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows a dimension may hold and still be broadcast. Station, code-book and ZIP tables hold a few
# hundred rows; one hundred thousand narrow rows stay far below executor memory.
DEFAULT_BROADCAST_ROWS = 100_000


def bounded_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1``."""
    return len(df.select(F.lit(1)).take(max_rows + 1)) <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its row count is within ``max_rows``, else unchanged."""
    return F.broadcast(df) if bounded_rows(df, max_rows) else df


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner",
                   max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join facts to a small table; broadcast the small side when its size is proven small.

    ``on`` is a column name, a list of names or a join condition, as for ``DataFrame.join``.
    NULL keys never match, so facts with an unknown key drop out of an inner join.
    """
    return fact.join(broadcast_if_bounded(dim, max_rows), on, how)


def join_cast_key(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  dtype: str = "int", how: str = "inner",
                  max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join after coercing both keys to ``dtype``; keys that do not convert never match."""
    cond: Column = left[left_key].try_cast(dtype) == right[right_key].try_cast(dtype)
    return left.join(broadcast_if_bounded(right, max_rows), cond, how)
