"""Answering questions with SQL over named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose each DataFrame to SQL under its name (session-scoped temporary views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run one SQL statement; ``args`` binds named parameters such as ``:n``."""
    return spark.sql(text, args=args or {})
