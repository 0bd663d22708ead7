"""Weekly report revisions: the current version of every report and the history of changes.

``report_revisions`` holds one row per report and weekly extract in which the report changed.
Base rows (``incident_reports``) count as older than every revision, and among revisions the
latest ``extracted_at`` wins whatever order the rows arrive in. The current version is chosen by
one grouped ``max`` over the union of both tables: a single shuffle by report number, with a
partial aggregate per task so repeated copies of a hot report never meet as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatwise.functions.dates import parse_report_date, year_of
from beatwise.functions.status import CLEARED_CODES, closed_flag
from beatwise.operators.joins import join_dimension
from beatwise.operators.lineage import cut_lineage
from beatwise.plans import _sql
from beatwise.schemas import INCIDENT_FIELDS

BASE, REVISION = "base", "revision"


def _versions(incidents: DataFrame, revisions: DataFrame) -> DataFrame:
    base = incidents.select(*INCIDENT_FIELDS, F.lit(None).cast("timestamp_ntz").alias("extracted_at"),
                            F.lit(BASE).alias("source"))
    rev = revisions.select(*INCIDENT_FIELDS, "extracted_at", F.lit(REVISION).alias("source"))
    return base.unionByName(rev)


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per report number: its latest revision, else one of its base rows.

    Rows that tie are ordered by their own values, so the choice never depends on arrival order.
    """
    is_revision = (F.col("source") == REVISION).alias("_is_revision")
    values = [c for c in versions.columns if c not in ("incident_id", "extracted_at")]
    return (versions.groupBy("incident_id").agg(F.max(F.struct(is_revision, "extracted_at", *values)).alias("v"))
            .select(*["incident_id" if c == "incident_id" else f"v.{c}" for c in versions.columns]))


def current_versions(incidents: DataFrame, revisions: DataFrame) -> DataFrame:
    """The current version of every report number of either table."""
    return latest_versions(_versions(incidents, revisions))


def merge_report_revisions(incidents: DataFrame, revisions: DataFrame, out_path: str) -> DataFrame:
    """Write the current version of every report to ``out_path`` and return it read back.

    The write replaces the folder, so running again with the same revisions gives the same
    table.
    """
    current = current_versions(incidents, revisions)
    current.write.mode("overwrite").parquet(out_path)
    return incidents.sparkSession.read.parquet(out_path)


def current_rows(incidents: DataFrame, revisions: DataFrame, cols=None) -> DataFrame:
    """Current rows: each report's latest revision if it has one, else all its base rows.

    ``cols`` limits the carried columns (default: all incident columns); the latest revision is
    picked with a partial-aggregated ``max_by`` and only those columns are ever read. The latest
    revisions are stored, as they serve twice: as rows, and to leave out older base rows.
    """
    cols = [c for c in (cols or INCIDENT_FIELDS) if c != "incident_id"]
    latest = cut_lineage(revisions.groupBy("incident_id")
                         .agg(F.max_by(F.struct(*cols), F.col("extracted_at")).alias("v"))
                         .select("incident_id", *[F.col(f"v.{c}").alias(c) for c in cols]))
    base = (incidents.select("incident_id", *cols)
            .join(latest.select("incident_id"), "incident_id", "left_anti"))
    return base.unionByName(latest)


def current_closure_rates(incidents: DataFrame, revisions: DataFrame,
                          stations: DataFrame) -> DataFrame:
    """Per (year, division): distinct reports with a current row there and how many of them
    have a closed current row there."""
    rows = current_rows(incidents, revisions, ["reported_at", "area_id", "status"]).select(
        "incident_id", "area_id", year_of("reported_at").alias("year"),
        closed_flag("status").alias("closed"))
    joined = join_dimension(rows, stations.select("area_id", "division"), "area_id")
    per_report = joined.groupBy("year", "division", "incident_id").agg(F.max("closed").alias("closed"))
    return (per_report.groupBy("year", "division")
            .agg(F.count(F.lit(1)).alias("reports"), F.sum("closed").cast("long").alias("closed"))
            .withColumn("closed_rate_pct", F.col("closed").cast("double") / F.col("reports") * 100.0))


def status_transitions(revisions: DataFrame) -> DataFrame:
    """Each change of status code between consecutive extracts of a report.

    The window is partitioned by report number; a report has at most one row per weekly
    extract, so a partition is bounded by the number of weeks, not by the data volume.
    """
    rows = revisions.select("incident_id", "extracted_at", "status_code").distinct()
    w = Window.partitionBy("incident_id").orderBy("extracted_at")
    with_prev = rows.select("incident_id", "extracted_at",
                            F.lag("status_code").over(w).alias("from_status"),
                            F.col("status_code").alias("to_status"),
                            F.row_number().over(w).alias("n"))
    return (with_prev.where((F.col("n") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
            .drop("n"))


def days_to_clearance(revisions: DataFrame, stations: DataFrame) -> DataFrame:
    """Per division: reports first seen cleared, mean and largest days from report to the
    extract that first shows them cleared."""
    cleared = revisions.where(F.upper(F.trim("status_code")).isin(*CLEARED_CODES))
    first = (cleared.groupBy("incident_id")
             .agg(F.min_by(F.struct("extracted_at", "reported_at", "area_id"),
                           F.col("extracted_at")).alias("c"))
             .select("incident_id", "c.*"))
    days = first.select(
        "incident_id", "area_id",
        F.datediff(F.to_date("extracted_at"), parse_report_date("reported_at")).alias("days"))
    joined = join_dimension(days.where(F.col("days").isNotNull()),
                            stations.select("area_id", "division"), "area_id")
    return joined.groupBy("division").agg(F.count(F.lit(1)).alias("cleared_reports"),
                                          F.avg("days").alias("mean_days"),
                                          F.max("days").alias("max_days"))


_COLS = ", ".join(INCIDENT_FIELDS)

CURRENT_CLOSURE_RATES_SQL = f"""
WITH latest AS (SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY extracted_at DESC) AS k FROM report_revisions)
  WHERE k = 1),
cur AS (SELECT {_COLS} FROM incident_reports WHERE incident_id NOT IN (SELECT incident_id FROM report_revisions)
        UNION ALL SELECT {_COLS} FROM latest),
r AS (SELECT {_sql.strict_year('c.reported_at')} AS year, s.division, c.incident_id, {_sql.closed('c.status')} AS closed
      FROM cur c JOIN police_stations s ON c.area_id = s.area_id)
SELECT year, division, CAST(count(DISTINCT incident_id) AS BIGINT) AS reports,
       CAST(count(DISTINCT incident_id) FILTER (WHERE closed = 1) AS BIGINT) AS closed,
       count(DISTINCT incident_id) FILTER (WHERE closed = 1) / count(DISTINCT incident_id) * 100.0 AS closed_rate_pct
FROM r GROUP BY year, division
"""

STATUS_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT incident_id, extracted_at, status_code FROM report_revisions),
l AS (SELECT incident_id, extracted_at, lag(status_code) OVER w AS from_status, status_code AS to_status,
             row_number() OVER w AS n
      FROM d WINDOW w AS (PARTITION BY incident_id ORDER BY extracted_at))
SELECT incident_id, extracted_at, from_status, to_status FROM l
WHERE n > 1 AND from_status IS DISTINCT FROM to_status
"""

DAYS_TO_CLEARANCE_SQL = f"""
WITH c AS (SELECT * FROM report_revisions WHERE upper(trim(status_code)) IN ('AA','AO','JA','JO')),
f AS (SELECT * FROM (SELECT incident_id, reported_at, area_id, extracted_at,
             row_number() OVER (PARTITION BY incident_id ORDER BY extracted_at) AS k FROM c) WHERE k = 1),
d AS (SELECT incident_id, area_id, CAST(extracted_at AS DATE) - {_sql.strict_date('reported_at')} AS days FROM f)
SELECT s.division, CAST(count(*) AS BIGINT) AS cleared_reports, avg(days) AS mean_days, CAST(max(days) AS INTEGER) AS max_days
FROM d JOIN police_stations s ON d.area_id = s.area_id WHERE days IS NOT NULL GROUP BY s.division
"""
