"""Applying a user-supplied Python function to a column.

The function runs in Python workers with Arrow-batched transfer (``useArrow=True``), which moves
whole column batches instead of pickling row by row. Built-in expressions remain faster and are
what the library uses elsewhere; this operator exists for logic a user keeps in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def classify_with(df: DataFrame, col: str, fn, schema: T.DataType, name: str) -> DataFrame:
    """Add column ``name`` holding ``fn(value)`` for each value of ``col`` (NULLs included)."""
    func = F.udf(fn, schema, useArrow=True)
    return df.withColumn(name, func(F.col(col)))
