"""One-time conversion of the raw source files into five Parquet tables.

Sources: the incident reports as several CSV files (for example one per era) read as one table
by the header names of the first, the station, income and census CSV files, and the code book as plain text.
Nothing is cleaned or de-duplicated: every source line becomes one row. The code-book table keeps
each whole line and adds its code (text before the first blank) and description (text after it,
NULL when the line has no blank). Destinations must not exist yet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.operators.tokens import parse_code_book
from beatwise.schemas import CENSUS_SCHEMA, INCIDENT_SCHEMA, INCOME_SCHEMA, RAW_INCIDENT_NAMES, STATION_SCHEMA
from beatwise.sources.files import scan_csv, scan_csv_by_header, scan_text, write_parquet

# Names of the five written tables, in the order they are written.
INGEST_TABLES = ["incidents", "stations", "income", "census", "code_book"]


@dataclass
class SourceFiles:
    incident_csvs: list[str]
    stations_csv: str
    income_csv: str
    census_csv: str
    code_book_txt: str
    null_value: str = ""


def read_sources(spark: SparkSession, sources: SourceFiles) -> dict[str, DataFrame]:
    """The five tables as DataFrames, with declared column types."""
    nv = sources.null_value
    return {
        "incidents": scan_csv_by_header(spark, sources.incident_csvs, INCIDENT_SCHEMA, RAW_INCIDENT_NAMES, nv),
        "stations": scan_csv(spark, sources.stations_csv, STATION_SCHEMA, nv),
        "income": scan_csv(spark, sources.income_csv, INCOME_SCHEMA, nv),
        "census": scan_csv(spark, sources.census_csv, CENSUS_SCHEMA, nv),
        "code_book": parse_code_book(scan_text(spark, sources.code_book_txt)),
    }


def ingest(spark: SparkSession, sources: SourceFiles, out_dir: str) -> DataFrame:
    """Write the five tables under ``out_dir`` and return ``table, rows`` for each.

    Each table is written once with mode ``errorifexists``; its row count is then read back
    from the written Parquet footers, so the count costs no second pass over the raw files.
    """
    counts = []
    for name, df in read_sources(spark, sources).items():
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        write_parquet(df, path)
        counts.append(spark.read.parquet(path).select(F.lit(name).alias("table"))
                      .groupBy("table").agg(F.count(F.lit(1)).alias("rows")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def load_incidents(spark: SparkSession, paths: list[str], out_path: str, null_value: str = "") -> DataFrame:
    """Write the raw incident files as one typed table, with columns found by their header names.

    Every record becomes one row. ``out_path`` must not exist. Returns the stored table.
    """
    write_parquet(scan_csv_by_header(spark, paths, INCIDENT_SCHEMA, RAW_INCIDENT_NAMES, null_value), out_path)
    return spark.read.parquet(out_path)
