"""Ranking, numbering and top-k.

Per-group ranks use a window partitioned by the group key; Spark adds a ``WindowGroupLimit``
before the shuffle when the rank is filtered, so each task ships at most k rows per group.

A rank over the whole table would move every row into one partition. ``global_top_n_with_ties``
avoids that: it finds the n best distinct values with a distributed ordered limit, ranks those
n values (a table of n rows), and joins them back with a broadcast of proven size n.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatwise.operators.lineage import cut_lineage


def _cols(xs):
    return [F.col(x) if isinstance(x, str) else x for x in (xs if isinstance(xs, (list, tuple)) else [xs])]


def rank_within(df: DataFrame, keys, order_by, name: str = "rank") -> DataFrame:
    """Gapless (dense) rank within each group; equal values share a rank."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order_by))
    return df.withColumn(name, F.dense_rank().over(w))


def number_within(df: DataFrame, keys, order_by, name: str = "rank") -> DataFrame:
    """Position 1, 2, 3, ... within each group in the given order."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order_by))
    return df.withColumn(name, F.row_number().over(w))


def top_n_with_ties(df: DataFrame, keys, order_by, n: int, name: str = "rank") -> DataFrame:
    """Rows holding the n best distinct values per group (may return more than n rows)."""
    return rank_within(df, keys, order_by, name).where(F.col(name) <= n)


def top_n_strict(df: DataFrame, keys, order_by, n: int, name: str = "rank") -> DataFrame:
    """At most n rows per group; ``order_by`` should end with a unique tie-breaker."""
    return number_within(df, keys, order_by, name).where(F.col(name) <= n)


def global_top_n_with_ties(df: DataFrame, measure: str, n: int, name: str = "rank",
                           descending: bool = True, materialize: bool = True) -> DataFrame:
    """Rows whose ``measure`` is among the n best distinct values, with their dense rank.

    NULL measures are never ranked. Works without a single-partition window: the distinct
    values are reduced by a distributed ordered limit, so only n values meet in one place.
    ``df`` is read twice (for the threshold and for the rows); with ``materialize`` it is
    computed once and its lineage cut, which pays off when it is an aggregate of a large scan.
    """
    if materialize:
        df = cut_lineage(df)
    order = F.col(measure).desc() if descending else F.col(measure).asc()
    best = (df.where(F.col(measure).isNotNull()).select(measure).distinct()
            .orderBy(order).limit(n))
    ranked = best.withColumn(name, F.row_number().over(Window.orderBy(order)))
    return df.join(F.broadcast(ranked), measure, "inner")


def head_rows(df: DataFrame, order_by, n: int = 20) -> DataFrame:
    """The first n rows in the given order (a distributed ordered limit)."""
    return df.orderBy(*_cols(order_by)).limit(n)


def sort_desc(df: DataFrame, col: str, *tiebreak: str | Column) -> DataFrame:
    """Global sort by a measure, largest first, then by the tie-breakers ascending."""
    return df.orderBy(F.col(col).desc(), *_cols(list(tiebreak)))


def dense_rank_all(df: DataFrame, measure: str, name: str = "rank",
                   descending: bool = True, partitions: int | None = None) -> DataFrame:
    """Rows of ``df`` with the dense rank of ``measure`` over the whole table (NULLs unranked).

    The distinct values are range-partitioned in rank order; each partition numbers its own
    values, and a partition's offset is the number of values in the partitions before it (a
    table of one row per partition, broadcast). No step gathers all values in one task.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(measure).desc() if descending else F.col(measure).asc()
    values = df.where(F.col(measure).isNotNull()).select(measure).distinct()
    ranged = cut_lineage(values.repartitionByRange(n, order)
                         .withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn("_pos", F.row_number().over(Window.partitionBy("_part").orderBy(order)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranks = (local.join(F.broadcast(offsets), "_part")
             .select(measure, (F.col("_pos") + F.col("_offset")).cast("int").alias(name)))
    return df.join(ranks, measure)
