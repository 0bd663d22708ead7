"""Partitioned exports.

Incident reports are written under ``year=<y>/area_id=<a>/`` folders. With dynamic partition
overwrite a run replaces only the partitions present in its data and leaves the others alone,
so a re-run for some years rewrites just those years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.functions.dates import year_of
from beatwise.plans import _sql


def with_report_year(incidents: DataFrame) -> DataFrame:
    return incidents.withColumn("year", year_of("reported_at"))


def export_partitioned(df: DataFrame, path: str, partition_cols=("year", "area_id")) -> None:
    """Write ``df`` partitioned by ``partition_cols``, overwriting only the partitions present.

    Rows are gathered by partition, and adaptive execution evens out the tasks by size: a hot
    area is split over as many as it needs, and small partitions share one and give few files.
    """
    cols = list(partition_cols)
    (df.hint("rebalance", *cols)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols)
     .parquet(path))


def partition_counts(spark, path: str, partition_cols=("year", "area_id")) -> DataFrame:
    """Rows per partition of a partitioned folder."""
    cols = list(partition_cols)
    return spark.read.parquet(path).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))


# Rows per partition of the export of every incident row, restated over the stored table.
PARTITIONED_INCIDENT_EXPORT_SQL = f"""
SELECT {_sql.strict_year('reported_at')} AS year, area_id, CAST(count(*) AS BIGINT) AS rows
FROM incident_reports GROUP BY 1, 2
"""
