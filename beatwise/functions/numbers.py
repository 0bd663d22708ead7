"""Numeric conversions that never fail the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cast_numeric(c: Column | str, dtype: T.DataType | str) -> Column:
    """``c`` converted to ``dtype``; values that do not convert give NULL (ANSI mode on or off)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast(dtype)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double; NULL when either is NULL or the divisor is zero."""
    return F.try_divide(num.cast("double"), den.cast("double"))
