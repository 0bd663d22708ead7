"""Data-quality views of the incident table: repeats, conflicting versions, column profiles,
name mismatches and row validation.

Exact repeats are found by grouping on every column, for validation only among rows whose hash
occurs again. The group-by runs a partial aggregate in each task, so even a row copied onto a large
share of the table leaves each task as a single partial row with a count.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatwise.functions.dates import parse_report_ts
from beatwise.functions.text import strip_white
from beatwise.operators.joins import broadcast_if_bounded, join_dimension
from beatwise.operators.lineage import cut_lineage
from beatwise.plans import _sql
from beatwise.schemas import INCIDENT_FIELDS


def distinct_rows_with_copies(df: DataFrame, name: str = "copies", label: Callable[[DataFrame], DataFrame] | None = None,
                              usual: tuple[str, str] | None = None) -> DataFrame:
    """Every distinct row once (NULL equals NULL) with the number of rows equal to it.

    A row whose hash occurs once has no copy. Only the others are grouped by all columns, so a task
    keeps hashes in memory, not all of its rows.

    ``label`` adds columns that follow from the row's own values. ``usual`` names one of them and the
    value most rows have there. All other rows, and those that may have copies, are then stored apart,
    so a filter on that column reads either them or the large table, not both several times.
    """
    rows = df.withColumn("_hash", F.xxhash64(*df.columns))
    again = (rows.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
             .select("_hash", F.lit(True).alias("_again")))
    marked = rows.join(again.hint("shuffle_hash"), "_hash", "left").drop("_hash")
    marked = cut_lineage(label(marked) if label else marked)
    columns = [c for c in marked.columns if c != "_again"]
    parts = []
    if usual:
        column, value = usual
        plain = F.col("_again").isNull() & F.col(column).eqNullSafe(value)
        parts.append(marked.where(plain).withColumn(column, F.lit(value)))
        marked = cut_lineage(marked.where(~plain))
    parts.append(marked.where("_again IS NULL"))
    once = reduce(DataFrame.unionByName, parts).select(*columns, F.lit(1).cast("long").alias(name))
    return once.unionByName(marked.where("_again").groupBy(*columns).agg(F.count(F.lit(1)).alias(name)))


def distinct_report_rows(incidents: DataFrame) -> DataFrame:
    """Incident rows with exact repeats removed; differing versions of a report all kept."""
    return incidents.distinct()


def repeated_report_numbers(incidents: DataFrame) -> DataFrame:
    """Report numbers on more than one row, with the number of distinct versions.

    Rows are told apart by two 64-bit hashes of their values and of which are NULL, so the shuffle
    carries three numbers a version instead of all columns.
    """
    values = [F.col(c) for c in incidents.columns] + [F.col(c).isNull() for c in incidents.columns]
    versions = (incidents.select("incident_id", F.xxhash64(*values).alias("_h1"), F.xxhash64(F.lit(1), *values).alias("_h2"))
                .groupBy("incident_id", "_h1", "_h2").agg(F.count(F.lit(1)).alias("copies")))
    return (versions.groupBy("incident_id")
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") > 1)
            .withColumn("conflicting", F.col("versions") > 1))


def profile_columns(df: DataFrame) -> DataFrame:
    """``column_name, rows, nulls, distinct_values`` for every column of ``df``.

    Columns are unpivoted to (name, value-as-text) pairs and counted in two grouped passes,
    which is one shuffle of distinct pairs instead of one distinct aggregate per column.
    Floating values are compared by value (0.0 and -0.0 are one value).
    """
    def as_text(field: T.StructField):
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        return c.cast("string")

    pairs = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), as_text(f).alias("value"))
        for f in df.schema.fields]))
    values = (df.select(pairs.alias("p")).select("p.*")
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    counts = (values.groupBy("column_name")
              .agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
                   F.count("value").alias("distinct_values")))
    # an empty table has no values, but all its columns
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(name) for name in df.columns])).alias("column_name"))
    return names.join(counts, "column_name", "left").select(
        "column_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "nulls", "distinct_values")])


def profile_incident_columns(incidents: DataFrame) -> DataFrame:
    return profile_columns(incidents.select(*INCIDENT_FIELDS))


def area_name_mismatches(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per precinct: rows whose area name differs from the division name, raw and after
    trimming white space and lower-casing both."""
    joined = join_dimension(incidents.select("area_id", "area_name"),
                            stations.select("area_id", "division"), "area_id")
    raw = F.col("area_name") != F.col("division")
    real = F.lower(strip_white("area_name")) != F.lower(strip_white("division"))
    return (joined.groupBy("area_id")
            .agg(F.first("division").alias("division"), F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(raw, 1)).alias("raw_mismatch"),
                 F.count(F.when(real, 1)).alias("real_mismatch")))


# Validation outcomes in the order the rules are applied.
OUTCOMES = ["repeat", "bad_report_date", "unknown_area", "bad_age", "valid"]
MIN_AGE, MAX_AGE = 0, 120


def classify_rows(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct rows with ``copies`` and the first failing rule in ``outcome``."""
    known = broadcast_if_bounded(stations.select(F.col("area_id").alias("_station")).distinct())
    age = F.col("victim_age")
    outcome = (F.when(parse_report_ts("reported_at").isNull(), "bad_report_date")
               .when(F.col("_station").isNull(), "unknown_area")
               .when(age.isNotNull() & ((age < MIN_AGE) | (age > MAX_AGE)), "bad_age")
               .otherwise("valid"))

    def with_outcome(rows: DataFrame) -> DataFrame:
        return (rows.join(known, rows["area_id"] == known["_station"], "left")
                .withColumn("outcome", outcome).drop("_station"))

    return distinct_rows_with_copies(incidents.select(*INCIDENT_FIELDS), label=with_outcome, usual=("outcome", "valid"))


def validate_incident_reports(incidents: DataFrame, stations: DataFrame, out_dir: str) -> DataFrame:
    """Write valid rows (``reported_at`` as a timestamp) to ``<out_dir>/valid`` and failing rows
    with their reason to ``<out_dir>/quarantine``; return ``outcome, rows`` counts.

    Exact repeats of an earlier row are counted as ``repeat`` and kept once; in the quarantine
    table they appear as one row with reason ``repeat`` and the number of extra copies. Valid rows
    are counted while they are written, the others from the quarantine table.
    """
    classified = classify_rows(incidents, stations)
    valid = (classified.where(F.col("outcome") == "valid")
             .withColumn("reported_at", parse_report_ts("reported_at"))
             .select(*INCIDENT_FIELDS))
    failing = classified.where(F.col("outcome") != "valid").select(
        *INCIDENT_FIELDS, F.col("outcome").alias("reason"), F.lit(1).cast("long").alias("copies"))
    repeats = classified.where(F.col("copies") > 1).select(
        *INCIDENT_FIELDS, F.lit("repeat").alias("reason"), (F.col("copies") - 1).alias("copies"))
    base, written = out_dir.rstrip("/"), Observation()
    valid.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(f"{base}/valid")
    failing.unionByName(repeats).write.mode("errorifexists").parquet(f"{base}/quarantine")
    spark = incidents.sparkSession
    counts = (spark.read.parquet(f"{base}/quarantine").groupBy(F.col("reason").alias("outcome"))
              .agg(F.sum("copies").alias("rows")))
    return (counts.union(spark.range(1).select(F.lit("valid"), F.lit(written.get["rows"]).cast("long")))
            .where(F.col("rows") > 0))


DISTINCT_REPORT_ROWS_SQL = "SELECT DISTINCT * FROM incident_reports"

REPEATED_REPORT_NUMBERS_SQL = """
WITH v AS (SELECT *, count(*) AS c FROM incident_reports GROUP BY ALL)
SELECT incident_id, CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions,
       count(*) > 1 AS conflicting
FROM v GROUP BY incident_id HAVING sum(c) > 1
"""

PROFILE_INCIDENT_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS nulls, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM incident_reports"
    for c in INCIDENT_FIELDS)

AREA_NAME_MISMATCHES_SQL = """
SELECT i.area_id, min(s.division) AS division, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE i.area_name <> s.division) AS BIGINT) AS raw_mismatch,
  CAST(count(*) FILTER (WHERE lower(regexp_replace(i.area_name, '^\\s+|\\s+$', '', 'g'))
                           <> lower(regexp_replace(s.division, '^\\s+|\\s+$', '', 'g'))) AS BIGINT) AS real_mismatch
FROM incident_reports i JOIN police_stations s ON i.area_id = s.area_id
GROUP BY i.area_id
"""

VALIDATE_INCIDENT_REPORTS_SQL = f"""
WITH v AS (SELECT *, count(*) AS c FROM incident_reports GROUP BY ALL),
o AS (SELECT c, CASE WHEN {_sql.strict_ts('reported_at')} IS NULL THEN 'bad_report_date'
                     WHEN area_id IS NULL OR area_id NOT IN (SELECT area_id FROM police_stations) THEN 'unknown_area'
                     WHEN victim_age IS NOT NULL AND (victim_age < 0 OR victim_age > 120) THEN 'bad_age'
                     ELSE 'valid' END AS outcome FROM v),
u AS (SELECT outcome, 1 AS n FROM o UNION ALL SELECT 'repeat', c - 1 FROM o)
SELECT outcome, CAST(sum(n) AS BIGINT) AS rows FROM u GROUP BY outcome HAVING sum(n) > 0
"""
