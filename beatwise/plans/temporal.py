"""Counts over time: report dates, months, weeks, rolling windows, delays and hours.

Dates come from ``reported_at``/``occurred_at`` parsed strictly; rows whose date does not parse
are left out unless a question keeps them as a NULL group. Windows run over per-area daily or
weekly counts, so a window partition holds at most one row per calendar day or week of an area,
however many reports that area has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatwise.functions.dates import parse_local_ts, parse_report_date, year_of
from beatwise.operators.aggregates import rows_and_distinct
from beatwise.operators.joins import join_dimension
from beatwise.plans import _sql


def parse_report_dates(incidents: DataFrame) -> DataFrame:
    """``incident_id, reported_at, reported_ts, year`` for every row; ``reported_ts`` is the
    local date-time written in the report (no time-zone shift)."""
    ts = parse_local_ts("reported_at")
    return incidents.select("incident_id", "reported_at", ts.alias("reported_ts"),
                            F.year(ts).alias("year"))


def latest_reports_head(incidents: DataFrame, n: int = 20) -> DataFrame:
    """The first n rows by report time descending, then report number descending, then
    offense; rows whose date does not parse are left out. Planned as a distributed ordered
    limit: each task keeps its own n best rows."""
    rows = incidents.select("incident_id", parse_local_ts("reported_at").alias("reported_ts"),
                            "area_id", "offense").where(F.col("reported_ts").isNotNull())
    return rows.orderBy(F.col("reported_ts").desc(), F.col("incident_id").desc(),
                        F.col("offense").asc()).limit(n)


def monthly_incident_counts(incidents: DataFrame) -> DataFrame:
    """Rows and distinct reports per (area, first day of the report month)."""
    rows = (incidents.select("area_id", "incident_id",
                             F.trunc(parse_report_date("reported_at"), "month").alias("month"))
            .where(F.col("month").isNotNull()))
    return rows_and_distinct(rows, ["area_id", "month"], "incident_id")


def incident_count_year_over_year(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct reports per (division, year) with the previous year's count and the change.

    The previous row of the division (a window over at most one row per calendar year) counts
    only when it is exactly ``year - 1``, so a missing year gives NULL instead of bridging to an
    earlier one.
    """
    rows = (incidents.select("incident_id", "area_id", year_of("reported_at").alias("year"))
            .where(F.col("year").isNotNull()))
    joined = join_dimension(rows, stations.select("area_id", "division"), "area_id")
    per_year = joined.groupBy("division", "year").agg(F.count_distinct("incident_id").alias("reports"))
    w = Window.partitionBy("division").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("reports").over(w))
    return (per_year.withColumn("prev_reports", prev)
            .select("division", "year", "reports", "prev_reports",
                    (F.col("reports") - F.col("prev_reports")).alias("change")))


def rolling_28_day_counts(incidents: DataFrame, days: int = 28) -> DataFrame:
    """Daily rows per area with the total over the trailing ``days`` calendar days.

    The window is a range over the day number, so days without rows count as zero without
    being materialised.
    """
    daily = (incidents.select("area_id", parse_report_date("reported_at").alias("report_date"))
             .where(F.col("report_date").isNotNull())
             .groupBy("area_id", "report_date").agg(F.count(F.lit(1)).alias("daily")))
    w = (Window.partitionBy("area_id").orderBy(F.unix_date("report_date"))
         .rangeBetween(-(days - 1), 0))
    return daily.withColumn("trailing_28", F.sum("daily").over(w))


def reporting_delay_by_division(incidents: DataFrame, stations: DataFrame,
                                late_days: int = 30) -> DataFrame:
    """Per division: rows, mean and largest delay in days from occurrence to report, and the
    share of rows reported more than ``late_days`` days late."""
    rows = incidents.select(
        "area_id",
        F.datediff(parse_report_date("reported_at"), parse_report_date("occurred_at")).alias("delay"))
    rows = rows.where(F.col("delay").isNotNull())
    joined = join_dimension(rows, stations.select("area_id", "division"), "area_id")
    return joined.groupBy("division").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("delay").alias("mean_delay_days"),
        F.max("delay").alias("max_delay_days"),
        F.avg(F.when(F.col("delay") > late_days, 1.0).otherwise(0.0)).alias("late_share"))


def occurrence_hour_profile(incidents: DataFrame) -> DataFrame:
    """Rows per (area, hour of occurrence) and the hour's share of the area's rows."""
    hhmm = F.col("occurred_hhmm")
    valid = (hhmm >= 0) & (hhmm <= 2359) & (hhmm % 100 <= 59)
    counts = (incidents.where(valid)
              .groupBy("area_id", (hhmm / 100).cast("int").alias("hour"))
              .agg(F.count(F.lit(1)).alias("rows")))
    return counts.withColumn("share",
                             F.col("rows") / F.sum("rows").over(Window.partitionBy("area_id")))


def weekday_hour_profile(incidents: DataFrame) -> DataFrame:
    """Rows per day of the week (1 = Sunday ... 7 = Saturday) and hour of occurrence, with the
    share of all counted rows: the weekly rhythm used for patrol planning. Rows whose
    occurrence date does not parse or whose time is not a valid HHMM are left out."""
    hhmm = F.col("occurred_hhmm")
    rows = (incidents.select(F.dayofweek(parse_report_date("occurred_at")).alias("weekday"),
                             (hhmm / 100).cast("int").alias("hour"),
                             ((hhmm >= 0) & (hhmm <= 2359) & (hhmm % 100 <= 59)).alias("ok"))
            .where(F.col("ok") & F.col("weekday").isNotNull()))
    counts = rows.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("rows"))
    # one window over at most 7 * 24 rows, so the reports are read once
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


def weekly_count_anomalies(incidents: DataFrame, z_min: float = 3.0) -> DataFrame:
    """Weeks (starting Monday) in which an area's row count lies more than ``z_min`` population
    standard deviations above the area's mean weekly count.

    The mean and deviation cover every week from the area's first to its last week with rows,
    empty weeks counting 0. Empty weeks are never materialised: they enter the mean through the
    week count and the deviation as ``empty_weeks * mean^2``.
    """
    weekly = (incidents
              .select("area_id", F.date_trunc("week", parse_report_date("reported_at"))
                      .cast("date").alias("week_start"))
              .where(F.col("week_start").isNotNull())
              .groupBy("area_id", "week_start").agg(F.count(F.lit(1)).alias("rows")))
    # one partition per area, at most one row per calendar week; both windows share it
    area = Window.partitionBy("area_id")
    with_mean = (weekly
                 .withColumn("weeks", F.datediff(F.max("week_start").over(area),
                                                 F.min("week_start").over(area)) / 7 + 1)
                 .withColumn("busy_weeks", F.count(F.lit(1)).over(area))
                 .withColumn("mean", F.sum("rows").over(area) / F.col("weeks")))
    scored = (with_mean
              .withColumn("std", F.sqrt((F.sum(F.pow(F.col("rows") - F.col("mean"), 2)).over(area)
                                         + (F.col("weeks") - F.col("busy_weeks"))
                                         * F.pow(F.col("mean"), 2)) / F.col("weeks")))
              .where(F.col("std") > 0)
              .withColumn("z", (F.col("rows") - F.col("mean")) / F.col("std")))
    return scored.where(F.col("z") > z_min).select("area_id", "week_start", "rows", "z")


PARSE_REPORT_DATES_SQL = f"""
SELECT incident_id, reported_at, {_sql.strict_ts('reported_at')} AS reported_ts,
       {_sql.strict_year('reported_at')} AS year
FROM incident_reports
"""

MONTHLY_INCIDENT_COUNTS_SQL = f"""
WITH r AS (SELECT area_id, incident_id, CAST(date_trunc('month', {_sql.strict_date('reported_at')}) AS DATE) AS month
           FROM incident_reports)
SELECT area_id, month, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT incident_id) AS BIGINT) AS reports
FROM r WHERE month IS NOT NULL GROUP BY area_id, month
"""

INCIDENT_COUNT_YEAR_OVER_YEAR_SQL = f"""
WITH r AS (SELECT s.division, {_sql.strict_year('i.reported_at')} AS year, i.incident_id
           FROM incident_reports i JOIN police_stations s ON i.area_id = s.area_id),
y AS (SELECT division, year, CAST(count(DISTINCT incident_id) AS BIGINT) AS reports
      FROM r WHERE year IS NOT NULL GROUP BY division, year)
SELECT a.division, a.year, a.reports, b.reports AS prev_reports, a.reports - b.reports AS change
FROM y a LEFT JOIN y b ON a.division = b.division AND b.year = a.year - 1
"""

ROLLING_28_DAY_COUNTS_SQL = f"""
WITH d AS (SELECT area_id, {_sql.strict_date('reported_at')} AS report_date, CAST(count(*) AS BIGINT) AS daily
           FROM incident_reports GROUP BY 1, 2)
SELECT area_id, report_date, daily,
       CAST(sum(daily) OVER (PARTITION BY area_id ORDER BY report_date
            RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS trailing_28
FROM d WHERE report_date IS NOT NULL
"""

REPORTING_DELAY_BY_DIVISION_SQL = f"""
WITH r AS (SELECT s.division, {_sql.strict_date('i.reported_at')} - {_sql.strict_date('i.occurred_at')} AS delay
           FROM incident_reports i JOIN police_stations s ON i.area_id = s.area_id)
SELECT division, CAST(count(*) AS BIGINT) AS rows, avg(delay) AS mean_delay_days,
       CAST(max(delay) AS INTEGER) AS max_delay_days, avg(CASE WHEN delay > 30 THEN 1.0 ELSE 0.0 END) AS late_share
FROM r WHERE delay IS NOT NULL GROUP BY division
"""

OCCURRENCE_HOUR_PROFILE_SQL = """
WITH r AS (SELECT area_id, CAST(occurred_hhmm // 100 AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS rows
           FROM incident_reports
           WHERE occurred_hhmm BETWEEN 0 AND 2359 AND occurred_hhmm % 100 <= 59 GROUP BY 1, 2)
SELECT area_id, hour, rows, rows / sum(rows) OVER (PARTITION BY area_id) AS share FROM r
"""

WEEKLY_COUNT_ANOMALIES_SQL = f"""
WITH w AS (SELECT area_id, CAST(date_trunc('week', {_sql.strict_date('reported_at')}) AS DATE) AS week_start,
                  count(*) AS rows
           FROM incident_reports GROUP BY 1, 2),
w2 AS (SELECT * FROM w WHERE week_start IS NOT NULL),
span AS (SELECT area_id, min(week_start) AS lo, max(week_start) AS hi FROM w2 GROUP BY area_id),
grid AS (SELECT s.area_id, CAST(g.week AS DATE) AS week_start
         FROM span s, LATERAL generate_series(s.lo, s.hi, INTERVAL 7 DAY) AS g(week)),
full_weeks AS (SELECT g.area_id, g.week_start, coalesce(w2.rows, 0) AS rows
               FROM grid g LEFT JOIN w2 ON g.area_id = w2.area_id AND g.week_start = w2.week_start),
st AS (SELECT area_id, avg(rows) AS mean, stddev_pop(rows) AS sd FROM full_weeks GROUP BY area_id)
SELECT f.area_id, f.week_start, CAST(f.rows AS BIGINT) AS rows, (f.rows - st.mean) / st.sd AS z
FROM full_weeks f JOIN st ON f.area_id = st.area_id
WHERE st.sd > 0 AND (f.rows - st.mean) / st.sd > 3
"""

LATEST_REPORTS_HEAD_SQL = f"""
SELECT incident_id, {_sql.strict_ts('reported_at')} AS reported_ts, area_id, offense
FROM incident_reports WHERE {_sql.strict_ts('reported_at')} IS NOT NULL
ORDER BY reported_ts DESC, incident_id DESC, offense LIMIT 20
"""

WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH r AS (SELECT CAST(dayofweek({_sql.strict_date('occurred_at')}) + 1 AS INTEGER) AS weekday,
                  CAST(occurred_hhmm // 100 AS INTEGER) AS hour
           FROM incident_reports
           WHERE occurred_hhmm BETWEEN 0 AND 2359 AND occurred_hhmm % 100 <= 59),
c AS (SELECT weekday, hour, CAST(count(*) AS BIGINT) AS rows FROM r WHERE weekday IS NOT NULL GROUP BY 1, 2)
SELECT weekday, hour, rows, rows / sum(rows) OVER () AS share FROM c
"""
