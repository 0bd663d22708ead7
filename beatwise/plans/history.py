"""Report versions over time, from the weekly extracts.

A report shows up in each extract in which it changed. ``version_periods`` turns the extracts into
periods in which chosen columns held; backlog and history are read from those periods. Extracts that
are copies count once, and arrival order changes nothing: every step orders by extract time.
Windows run within one report, which has at most one row per weekly extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatwise.functions.dates import parse_report_date
from beatwise.functions.status import closed_flag
from beatwise.operators.joins import join_dimension
from beatwise.plans import _sql
from beatwise.schemas import INCIDENT_FIELDS


def version_periods(extracts: DataFrame, fields: list[str]) -> DataFrame:
    """``incident_id, version, valid_from, valid_to`` and ``fields``: when each state of a report held.

    A new version starts when any of ``fields`` differs from the extract before (NULL equals NULL).
    The last version has no ``valid_to``.
    """
    by_time = Window.partitionBy("incident_id").orderBy("extracted_at")
    state = F.struct(*fields)
    changed = F.lag("extracted_at").over(by_time).isNull() | ~F.lag(state).over(by_time).eqNullSafe(state)
    starts = (extracts.select("incident_id", "extracted_at", *fields).distinct()
              .withColumn("_new", changed).where("_new"))
    return starts.select("incident_id", F.row_number().over(by_time).alias("version"),
                         F.col("extracted_at").alias("valid_from"),
                         F.lead("extracted_at").over(by_time).alias("valid_to"), *fields)


def report_version_history(revisions: DataFrame) -> DataFrame:
    """Every version of every report with the period in which it held."""
    fields = [f for f in INCIDENT_FIELDS if f != "incident_id"]
    return version_periods(revisions, fields)


def open_case_backlog(revisions: DataFrame, stations: DataFrame) -> DataFrame:
    """Open and closed reports per division at the end of each month, as known by then.

    A report enters a division's count at the first month end of its period and leaves at the first
    month end of its next one. Running totals of these changes give the counts, so no row is made for
    each report and month.
    """
    span = revisions.agg(F.min(F.to_date("extracted_at")).alias("first"), F.max(F.to_date("extracted_at")).alias("last")).first()
    months = F.explode(F.sequence(F.trunc(F.lit(span["first"]).cast("date"), "month"),
                                  F.trunc(F.lit(span["last"]).cast("date"), "month"), F.expr("INTERVAL 1 MONTH")))
    calendar = stations.select("division", months.alias("month")).distinct()
    periods = version_periods(revisions.select("incident_id", "extracted_at", "area_id", closed_flag("status").alias("closed")),
                              ["area_id", "closed"])
    change = F.explode(F.array(F.struct(F.trunc("valid_from", "month").alias("month"), F.lit(1).alias("n")),
                               F.struct(F.trunc("valid_to", "month").alias("month"), F.lit(-1).alias("n"))))
    per_area = (periods.select("area_id", "closed", change.alias("c")).where("c.month IS NOT NULL")
                .groupBy("area_id", "c.month").agg(F.sum(F.expr("IF(closed = 0, c.n, 0)")).alias("open"),
                                                   F.sum(F.expr("IF(closed = 1, c.n, 0)")).alias("closed")))
    changes = (join_dimension(per_area, stations.select("area_id", "division"), "area_id")
               .groupBy("division", "month").agg(F.sum("open").alias("open"), F.sum("closed").alias("closed")))
    so_far = Window.partitionBy("division").orderBy("month")
    return (calendar.join(changes, ["division", "month"], "left")
            .select(F.last_day("month").alias("month_end"), "division",
                    F.coalesce(F.sum("open").over(so_far), F.lit(0)).alias("open_reports"),
                    F.coalesce(F.sum("closed").over(so_far), F.lit(0)).alias("closed_reports")))


def open_case_survival(revisions: DataFrame, stations: DataFrame) -> DataFrame:
    """Per division, the estimated share of reports still open after each number of weeks.

    The product-limit estimate: of the reports followed for at least so many weeks, the share that did
    not close then, multiplied over all earlier weeks. Reports never closed are followed to the latest
    extract, so they count as long as they were seen open.
    """
    last = revisions.agg(F.max(F.to_date("extracted_at")).alias("last")).first()["last"]
    reports = revisions.groupBy("incident_id").agg(
        F.min(F.struct("extracted_at", "area_id", "reported_at")).alias("first"),
        F.min(F.when(closed_flag("status") == 1, F.col("extracted_at"))).alias("closed_at"))
    start = parse_report_date("first.reported_at")
    days = F.date_diff(F.coalesce(F.to_date("closed_at"), F.lit(last).cast("date")), start)
    followed = reports.select(F.col("first.area_id").alias("area_id"), F.floor(days / 7).cast("int").alias("weeks"),
                              F.col("closed_at").isNotNull().cast("long").alias("closed")).where("weeks >= 0")
    per_week = (join_dimension(followed, stations.select("area_id", "division"), "area_id")
                .groupBy("division", "weeks").agg(F.count("*").alias("reports"), F.sum("closed").alias("closed")))
    later = Window.partitionBy("division").orderBy(F.desc("weeks"))
    earlier = Window.partitionBy("division").orderBy("weeks")
    at_risk = per_week.withColumn("at_risk", F.sum("reports").over(later)).where("closed > 0")
    # a product, not a sum of logarithms: the share can reach 0
    shares = F.collect_list(1 - F.col("closed") / F.col("at_risk")).over(earlier)
    return at_risk.select("division", "weeks", "at_risk", "closed",
                          F.reduce(shares, F.lit(1.0), lambda product, share: product * share).alias("open_share"))


_VALUES = ", ".join(f for f in INCIDENT_FIELDS if f != "incident_id")

REPORT_VERSION_HISTORY_SQL = f"""
WITH extracts AS (SELECT DISTINCT incident_id, extracted_at, {_VALUES} FROM report_revisions),
marked AS (SELECT *, lag(extracted_at) OVER w IS NULL OR row({_VALUES}) IS DISTINCT FROM lag(row({_VALUES})) OVER w AS starts
           FROM extracts WINDOW w AS (PARTITION BY incident_id ORDER BY extracted_at))
SELECT incident_id, CAST(row_number() OVER w AS INTEGER) AS version, extracted_at AS valid_from,
       lead(extracted_at) OVER w AS valid_to, {_VALUES}
FROM marked WHERE starts WINDOW w AS (PARTITION BY incident_id ORDER BY extracted_at)
"""

# Looks up each report's latest extract anew for every month end.
OPEN_CASE_BACKLOG_SQL = f"""
WITH span AS (SELECT date_trunc('month', min(extracted_at)) AS a, date_trunc('month', max(extracted_at)) AS b FROM report_revisions),
months AS (SELECT CAST(last_day(CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE)) AS DATE) AS month_end FROM span),
known AS (SELECT m.month_end, r.incident_id, arg_max(r.area_id, r.extracted_at) AS area_id,
                 arg_max({_sql.closed('r.status')}, r.extracted_at) AS closed
          FROM months m JOIN report_revisions r ON CAST(r.extracted_at AS DATE) <= m.month_end GROUP BY ALL)
SELECT m.month_end, s.division, count(DISTINCT CASE WHEN k.closed = 0 THEN k.incident_id END) AS open_reports,
       count(DISTINCT CASE WHEN k.closed = 1 THEN k.incident_id END) AS closed_reports
FROM months m CROSS JOIN police_stations s LEFT JOIN known k ON k.month_end = m.month_end AND k.area_id = s.area_id
GROUP BY ALL
"""

OPEN_CASE_SURVIVAL_SQL = f"""
WITH reports AS (
  SELECT incident_id, arg_min({{a: area_id}}, extracted_at).a AS area_id,
         {_sql.strict_date("arg_min({r: reported_at}, extracted_at).r")} AS start, min(CASE WHEN {_sql.closed()} = 1 THEN extracted_at END) AS closed_at
  FROM report_revisions GROUP BY incident_id),
followed AS (
  SELECT s.division, closed_at IS NOT NULL AS closed,
         date_diff('day', start, CAST(coalesce(closed_at, (SELECT max(extracted_at) FROM report_revisions)) AS DATE)) AS days
  FROM reports JOIN police_stations s USING (area_id)),
weekly AS (SELECT division, CAST(days // 7 AS INTEGER) AS weeks, closed FROM followed WHERE days >= 0),
counts AS (
  SELECT w.division, w.weeks, (SELECT count(*) FROM weekly o WHERE o.division = w.division AND o.weeks >= w.weeks) AS at_risk,
         count(*) AS closed
  FROM weekly w WHERE closed GROUP BY w.division, w.weeks)
SELECT division, weeks, at_risk, closed,
       (SELECT product(1 - o.closed / o.at_risk) FROM counts o WHERE o.division = c.division AND o.weeks <= c.weeks) AS open_share
FROM counts c
"""
