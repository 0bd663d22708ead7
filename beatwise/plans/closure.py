"""Closed-case rates.

A row is closed when its status contains neither ``UNK`` nor ``Invest Cont`` (case-sensitive);
a NULL status is open. The report year is the calendar year of ``reported_at`` parsed strictly;
unparsable dates give a NULL year, which forms its own group. Rows join their division through
the station of their area; areas without a station drop out. Every row counts.

Only the incident table grows. The station table is broadcast after a size check, so the join
needs no shuffle, and each rate is a two-phase aggregate whose shuffle carries one partial row per
(task, year, division). Ranking then runs over years x divisions rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatwise.functions.dates import year_of
from beatwise.functions.numbers import ratio
from beatwise.functions.status import closed_flag, status_class
from beatwise.operators.aggregates import rate_by, rate_pct
from beatwise.operators.joins import join_dimension
from beatwise.operators.ranking import top_n_strict, top_n_with_ties
from beatwise.operators.sql import register_views, run_sql
from beatwise.plans import _sql


def closure_rows(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """``year, division, closed`` for every incident row with a station."""
    rows = incidents.select("area_id", year_of("reported_at").alias("year"),
                            closed_flag("status").alias("closed"))
    return (join_dimension(rows, stations.select("area_id", "division"), "area_id")
            .select("year", "division", "closed"))


def closure_rates_by_division_year(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """``year, division, reports, closed, closed_rate_pct`` for every (year, division)."""
    return rate_by(closure_rows(incidents, stations), ["year", "division"], "closed")


def _rates(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    return (closure_rows(incidents, stations).groupBy("year", "division")
            .agg(rate_pct(F.sum("closed"), F.count(F.lit(1))).alias("closed_rate_pct")))


def top_closure_divisions(incidents: DataFrame, stations: DataFrame, n: int = 3) -> DataFrame:
    """Per year, divisions holding the n highest distinct rates (dense rank, ties kept)."""
    ranked = top_n_with_ties(_rates(incidents, stations), "year",
                             [F.col("closed_rate_pct").desc()], n)
    return (ranked.select("year", "division", "closed_rate_pct", F.col("rank").cast("int"))
            .orderBy(F.col("year").asc_nulls_first(), "rank", "division"))


def top_closure_divisions_strict(incidents: DataFrame, stations: DataFrame,
                                 n: int = 3) -> DataFrame:
    """Per year, at most n divisions: rate descending, ties broken by division name."""
    ranked = top_n_strict(_rates(incidents, stations), "year",
                          [F.col("closed_rate_pct").desc(), F.col("division").asc()], n)
    return (ranked.select("year", "division", "closed_rate_pct", F.col("rank").cast("int"))
            .orderBy(F.col("year").asc_nulls_first(), "rank"))


# The top-closure question as one Spark SQL statement over two registered views.
TOP_CLOSURE_SPARK_SQL = """
WITH base AS (
  SELECT year(try_to_timestamp(i.reported_at, 'MM/dd/yyyy hh:mm:ss a')) AS year,
         s.division,
         CASE WHEN i.status IS NULL OR i.status LIKE '%UNK%' OR i.status LIKE '%Invest Cont%'
              THEN 0 ELSE 1 END AS closed
  FROM {incidents} i JOIN {stations} s ON i.area_id = s.area_id
), rates AS (
  SELECT year, division, CAST(sum(closed) AS DOUBLE) / count(*) * 100.0 AS closed_rate_pct
  FROM base GROUP BY year, division
), ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY year ORDER BY closed_rate_pct DESC) AS rank
  FROM rates
)
SELECT year, division, closed_rate_pct, CAST(rank AS INT) AS rank
FROM ranked WHERE rank <= :n
ORDER BY year NULLS FIRST, rank, division
"""


def top_closure_divisions_sql(spark: SparkSession, incidents: DataFrame, stations: DataFrame,
                              n: int = 3, incidents_view: str = "beatwise_incident_reports",
                              stations_view: str = "beatwise_police_stations") -> DataFrame:
    """The same rows as :func:`top_closure_divisions`, answered by one SQL statement.

    The two tables are registered as session views under the given names (prefixed by default,
    so a caller's own views of the same tables are left alone); ``n`` is passed as a named
    parameter.
    """
    register_views({incidents_view: incidents, stations_view: stations})
    text = TOP_CLOSURE_SPARK_SQL.format(incidents=incidents_view, stations=stations_view)
    return run_sql(spark, text, {"n": n})


def closure_rate_rollup(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Rates per (year, division), per year and overall, labelled by ``level``.

    One ``ROLLUP`` aggregate computes all three levels; ``grouping_id`` tells a year subtotal
    from a group whose year is NULL because its dates did not parse.
    """
    rows = closure_rows(incidents, stations)
    agg = (rows.rollup("year", "division")
           .agg(F.count(F.lit(1)).alias("reports"), F.sum("closed").cast("long").alias("closed"),
                F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, "division").when(F.col("gid") == 1, "year")
             .otherwise("total"))
    return agg.select(level.alias("level"), "year", "division", "reports", "closed",
                      rate_pct(F.col("closed"), F.col("reports")).alias("closed_rate_pct"))


def closure_rate_by_offense(incidents: DataFrame) -> DataFrame:
    """Per offense code over the whole history, with the smallest description seen."""
    rows = incidents.select("offense_code", "offense", closed_flag("status").alias("closed"))
    return (rows.groupBy("offense_code")
            .agg(F.min("offense").alias("offense"), F.count(F.lit(1)).alias("reports"),
                 F.sum("closed").cast("long").alias("closed"))
            .withColumn("closed_rate_pct", rate_pct(F.col("closed"), F.col("reports"))))


def closure_rate_by_weapon(incidents: DataFrame) -> DataFrame:
    """Per weapon code, with its smallest non-null weapon text, and for reports without a code."""
    rows = incidents.select("weapon_code", "weapon", closed_flag("status").alias("closed"))
    return (rows.groupBy("weapon_code")
            .agg(F.when(F.col("weapon_code").isNotNull(), F.min("weapon")).alias("weapon"), F.count(F.lit(1)).alias("reports"),
                 F.sum("closed").cast("long").alias("closed"))
            .withColumn("closed_rate_pct", rate_pct(F.col("closed"), F.col("reports"))))


def offense_adjusted_closure(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Closed cases per division and year against what city-wide rates of the same offenses would give.

    The expected number adds up, over the division's reports, the share of closed cases of that offense
    in that year over all divisions. Rates come from a window over counts, which hold at most one row for
    each division, year and offense.
    """
    rows = incidents.select("area_id", "offense_code", year_of("reported_at").alias("year"), closed_flag("status").alias("closed"))
    counts = (join_dimension(rows, stations.select("area_id", "division"), "area_id").groupBy("year", "offense_code", "division")
              .agg(F.count("*").alias("reports"), F.sum("closed").cast("long").alias("closed")))
    city = Window.partitionBy("year", "offense_code")
    rate = F.sum("closed").over(city) / F.sum("reports").over(city)
    return (counts.withColumn("expected", F.col("reports") * rate).groupBy("year", "division")
            .agg(F.sum("reports").alias("reports"), F.sum("closed").alias("closed"), F.sum("expected").alias("expected_closed"))
            .withColumn("ratio", ratio(F.col("closed"), F.col("expected_closed"))))


def status_mix_by_division(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Open, cleared and unknown counts per division from the status codes."""
    rows = incidents.select("area_id", status_class("status_code").alias("cls"))
    joined = join_dimension(rows, stations.select("area_id", "division"), "area_id")
    counts = joined.groupBy("division").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("cls") == "open", 1)).alias("open"),
        F.count(F.when(F.col("cls") == "cleared", 1)).alias("cleared"),
        F.count(F.when(F.col("cls") == "unknown", 1)).alias("unknown"))
    return counts.withColumn("cleared_share", F.col("cleared") / F.col("rows"))


def closure_rate_by_age_band(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per division and victim age band: rows, closed rows and the closed-case rate, to see
    whether cases with young or old victims are cleared more often. Bands as in the victim
    counts (NULL ages are Seniors); every row counts."""
    from beatwise.functions.bands import age_band
    rows = incidents.select("area_id", age_band("victim_age")["category"].alias("age_group_description"),
                            closed_flag("status").alias("closed"))
    joined = join_dimension(rows, stations.select("area_id", "division"), "area_id")
    return rate_by(joined, ["division", "age_group_description"], "closed", rows="reports")


_RATES_CTE = f"""
WITH base AS (
  SELECT {_sql.strict_year('i.reported_at')} AS year, s.division, {_sql.closed('i.status')} AS closed
  FROM incident_reports i JOIN police_stations s ON i.area_id = s.area_id),
rates AS (
  SELECT year, division, CAST(count(*) AS BIGINT) AS reports, CAST(sum(closed) AS BIGINT) AS closed,
         CAST(sum(closed) AS DOUBLE) / count(*) * 100.0 AS closed_rate_pct
  FROM base GROUP BY year, division)
"""

CLOSURE_RATES_BY_DIVISION_YEAR_SQL = _RATES_CTE + "SELECT * FROM rates"

TOP_CLOSURE_DIVISIONS_SQL = _RATES_CTE + """
SELECT year, division, closed_rate_pct, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, dense_rank() OVER (PARTITION BY year ORDER BY closed_rate_pct DESC) AS rank FROM rates)
WHERE rank <= 3 ORDER BY year NULLS FIRST, rank, division
"""

TOP_CLOSURE_DIVISIONS_STRICT_SQL = _RATES_CTE + """
SELECT year, division, closed_rate_pct, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY closed_rate_pct DESC, division) AS rank
  FROM rates)
WHERE rank <= 3 ORDER BY year NULLS FIRST, rank
"""

CLOSURE_RATE_ROLLUP_SQL = _RATES_CTE + """
SELECT 'division' AS level, year, division, reports, closed, closed_rate_pct FROM rates
UNION ALL
SELECT 'year', year, NULL, CAST(sum(reports) AS BIGINT), CAST(sum(closed) AS BIGINT),
       CAST(sum(closed) AS DOUBLE) / sum(reports) * 100.0 FROM rates GROUP BY year
UNION ALL
SELECT 'total', NULL, NULL, CAST(sum(reports) AS BIGINT), CAST(sum(closed) AS BIGINT),
       CAST(sum(closed) AS DOUBLE) / sum(reports) * 100.0 FROM rates
"""

CLOSURE_RATE_BY_OFFENSE_SQL = f"""
SELECT offense_code, min(offense) AS offense, CAST(count(*) AS BIGINT) AS reports,
       CAST(sum({_sql.closed()}) AS BIGINT) AS closed,
       CAST(sum({_sql.closed()}) AS DOUBLE) / count(*) * 100.0 AS closed_rate_pct
FROM incident_reports GROUP BY offense_code
"""

CLOSURE_RATE_BY_WEAPON_SQL = f"""
SELECT weapon_code, CASE WHEN weapon_code IS NOT NULL THEN min(weapon) END AS weapon, CAST(count(*) AS BIGINT) AS reports,
       CAST(sum({_sql.closed()}) AS BIGINT) AS closed,
       CAST(sum({_sql.closed()}) AS DOUBLE) / count(*) * 100.0 AS closed_rate_pct
FROM incident_reports GROUP BY weapon_code
"""

STATUS_MIX_BY_DIVISION_SQL = """
WITH r AS (
  SELECT s.division, upper(trim(i.status_code)) AS c
  FROM incident_reports i JOIN police_stations s ON i.area_id = s.area_id)
SELECT division, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE c = 'IC') AS BIGINT) AS open,
  CAST(count(*) FILTER (WHERE c IN ('AA','AO','JA','JO')) AS BIGINT) AS cleared,
  CAST(count(*) FILTER (WHERE c IS NULL OR c NOT IN ('IC','AA','AO','JA','JO')) AS BIGINT) AS unknown,
  count(*) FILTER (WHERE c IN ('AA','AO','JA','JO')) / count(*) AS cleared_share
FROM r GROUP BY division
"""

CLOSURE_RATE_BY_AGE_BAND_SQL = f"""
SELECT s.division, {_sql.band_category('i.victim_age')} AS age_group_description,
       CAST(count(*) AS BIGINT) AS reports, CAST(sum({_sql.closed('i.status')}) AS BIGINT) AS closed,
       CAST(sum({_sql.closed('i.status')}) AS DOUBLE) / count(*) * 100.0 AS closed_rate_pct
FROM incident_reports i JOIN police_stations s ON i.area_id = s.area_id
GROUP BY 1, 2
"""

OFFENSE_ADJUSTED_CLOSURE_SQL = f"""
WITH rows AS (SELECT {_sql.strict_year('reported_at')} AS year, division, offense_code, {_sql.closed()} AS closed
              FROM incident_reports JOIN police_stations USING (area_id)),
city AS (SELECT year, offense_code, avg(closed) AS rate FROM rows GROUP BY ALL)
SELECT r.year, r.division, count(*) AS reports, CAST(sum(r.closed) AS BIGINT) AS closed, sum(c.rate) AS expected_closed,
       sum(r.closed) / nullif(sum(c.rate), 0) AS ratio
FROM rows r JOIN city c ON r.year IS NOT DISTINCT FROM c.year AND r.offense_code IS NOT DISTINCT FROM c.offense_code
GROUP BY r.year, r.division
"""
