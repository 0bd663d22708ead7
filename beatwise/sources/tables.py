"""Loading the stored tables from a folder of Parquet tables.

Each table lives at ``<folder>/<name>.parquet``. Paths are any Hadoop-compatible URI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatwise.sources.files import scan_parquet

INCIDENTS = "incident_reports"
REVISIONS = "report_revisions"
STATIONS = "police_stations"
CODE_LINES = "mo_code_lines"
INCOME = "zip_income"
CENSUS = "zip_census"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name``; columns not selected later are pruned from the scan."""
    return scan_parquet(spark, table_path(folder, name))


def incidents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INCIDENTS)


def revisions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REVISIONS)


def stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STATIONS)


def code_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CODE_LINES)


def income(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INCOME)


def census(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CENSUS)
