"""Exact quantiles over a small value domain.

Counting per (group, value) first bounds the work by the number of distinct values (victim ages
take at most 120), not by the number of rows, so no group is ever sorted row by row. The
p-quantile is the smallest value whose running count reaches ceil(p * n).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, group: str, value: str, probs: dict[str, float],
                    mean: str | None = None) -> DataFrame:
    """``group, n, <name>...`` with each named p-quantile as the value at position ceil(p*n);
    with ``mean`` also the mean of ``value`` under that name, from the same counts."""
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    running = (counts.withColumn("_cum", F.sum("_c").over(w))
               .withColumn("_n", F.sum("_c").over(Window.partitionBy(group))))
    aggs = [F.first("_n").alias("n")]
    for name, p in probs.items():
        # position = ceil(p * n), computed exactly for probabilities written as decimals
        num, den = _fraction(p)
        position = F.expr(f"CAST(ceil(_n * {num} / {den}) AS BIGINT)")
        aggs.append(F.min(F.when(F.col("_cum") >= F.greatest(position, F.lit(1)), F.col(value)))
                    .alias(name))
    if mean:
        aggs.append((F.sum(F.col(value) * F.col("_c")) / F.sum("_c")).alias(mean))
    return running.groupBy(group).agg(*aggs)


def _fraction(p: float) -> tuple[int, int]:
    den = 10 ** 6
    num = round(p * den)
    g = math.gcd(num, den)
    return num // g, den // g
