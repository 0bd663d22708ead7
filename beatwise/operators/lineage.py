"""Cutting the lineage of iterative jobs.

Iterative jobs (connected components) store each round as a table in the shared folder, so that
plans stay short and a lost executor recomputes one round, not the whole history. Reading a table
back also gives the planner its true size. ``checkpoint()`` would keep the constraints it inferred
from the old plan, which multiply with every round.

The folder is the one the cluster names in ``spark.checkpoint.dir``; only a local session may do
without. Like Spark's own checkpoints, the tables stay until that folder is cleared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from beatwise.session import fresh_output_path


def cut_lineage(df: DataFrame) -> DataFrame:
    """A stored copy of ``df`` whose plan no longer carries its history."""
    path = fresh_output_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
