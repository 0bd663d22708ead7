"""Victims, offenses, premises and weapons per division."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatwise.functions.text import strip_white
from beatwise.operators.joins import join_dimension
from beatwise.operators.quantiles import exact_quantiles
from beatwise.operators.ranking import top_n_with_ties

# Recorded victim ages: 0, negatives, larger values and NULLs mean the age was not recorded.
MIN_RECORDED_AGE, MAX_RECORDED_AGE = 1, 120
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def code_or_unknown(c: str):
    """A one-letter victim code, trimmed and upper-cased; UNKNOWN where none is given."""
    v = F.upper(strip_white(c))
    return F.when(v.isNull() | (v == "") | (v == "-"), F.lit("UNKNOWN")).otherwise(v)


def victim_demographics(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Rows per (division, victim sex, victim descent), codes trimmed and upper-cased."""
    rows = incidents.select("area_id", code_or_unknown("victim_sex").alias("victim_sex"),
                            code_or_unknown("victim_descent").alias("victim_descent"))
    joined = join_dimension(rows, stations.select("area_id", "division"), "area_id")
    return (joined.groupBy("division", "victim_sex", "victim_descent")
            .agg(F.count(F.lit(1)).alias("victims")))


def recorded_ages(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    rows = incidents.select("area_id", "victim_age").where(
        F.col("victim_age").between(MIN_RECORDED_AGE, MAX_RECORDED_AGE))
    return join_dimension(rows, stations.select("area_id", "division"), "area_id")


def victim_age_quartiles(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Exact quartiles (value at position ceil(p*n)) and mean of recorded ages per division.

    Ages are first counted per (division, age), so the quantile step sees at most 120 rows per
    division whatever the data volume.
    """
    q = exact_quantiles(recorded_ages(incidents, stations), "division", "victim_age", QUARTILES,
                        mean="mean_age")
    return q.select("division", F.col("n").alias("ages"), F.col("q1").cast("int"),
                    F.col("median").cast("int"), F.col("q3").cast("int"), "mean_age")


def approx_victim_age_quartiles(incidents: DataFrame, stations: DataFrame,
                                accuracy: int = 10_000) -> DataFrame:
    """Quartiles per division from Spark's bounded-memory quantile sketch (rank error about
    ``1 / accuracy`` of n), with the exact age count."""
    ages = recorded_ages(incidents, stations)
    q = F.percentile_approx("victim_age", list(QUARTILES.values()), accuracy)
    return (ages.groupBy("division").agg(F.count(F.lit(1)).alias("ages"), q.alias("q"))
            .select("division", "ages", F.col("q")[0].cast("int").alias("q1"),
                    F.col("q")[1].cast("int").alias("median"), F.col("q")[2].cast("int").alias("q3")))


def top_offenses_per_division(incidents: DataFrame, stations: DataFrame, n: int = 5) -> DataFrame:
    """Per division, offense codes with the n highest distinct-report counts (ties kept)."""
    rows = incidents.select("incident_id", "area_id", "offense_code", "offense")
    joined = join_dimension(rows, stations.select("area_id", "division"), "area_id")
    per_report = joined.groupBy("division", "offense_code", "incident_id").agg(
        F.min("offense").alias("offense"))
    counts = per_report.groupBy("division", "offense_code").agg(
        F.count(F.lit(1)).alias("reports"), F.min("offense").alias("offense"))
    # the description of a code is its smallest one over all joined rows, not per division
    counts = counts.withColumn("offense", F.min("offense").over(Window.partitionBy("offense_code")))
    ranked = top_n_with_ties(counts, "division", [F.col("reports").desc()], n)
    return ranked.select("division", "offense_code", "offense", "reports",
                         F.col("rank").cast("int"))


def premise_weapon_counts(incidents: DataFrame) -> DataFrame:
    """Distinct reports per (premise code, weapon code), NULL being a value of each, with the
    smallest non-null text seen for each code anywhere in the table.

    One scan: reports are first made distinct within each code pair, then counted; the text of a
    code is the minimum over the (small) table of code pairs.
    """
    per_report = incidents.groupBy("premise_code", "weapon_code", "incident_id").agg(
        F.min("premise").alias("p"), F.min("weapon").alias("w"))
    counts = per_report.groupBy("premise_code", "weapon_code").agg(
        F.count(F.lit(1)).alias("reports"), F.min("p").alias("p"), F.min("w").alias("w"))
    return counts.select(
        "premise_code", F.min("p").over(Window.partitionBy("premise_code")).alias("premise"),
        "weapon_code", F.min("w").over(Window.partitionBy("weapon_code")).alias("weapon"),
        "reports")


_DIV_ROWS = "FROM incident_reports i JOIN police_stations s ON i.area_id = s.area_id"

VICTIM_DEMOGRAPHICS_SQL = f"""
WITH r AS (SELECT s.division, upper(regexp_replace(i.victim_sex, '^\\s+|\\s+$', '', 'g')) AS sx, upper(regexp_replace(i.victim_descent, '^\\s+|\\s+$', '', 'g')) AS ds {_DIV_ROWS})
SELECT division,
  CASE WHEN sx IS NULL OR sx IN ('', '-') THEN 'UNKNOWN' ELSE sx END AS victim_sex,
  CASE WHEN ds IS NULL OR ds IN ('', '-') THEN 'UNKNOWN' ELSE ds END AS victim_descent,
  CAST(count(*) AS BIGINT) AS victims
FROM r GROUP BY 1, 2, 3
"""

VICTIM_AGE_QUARTILES_SQL = f"""
WITH a AS (SELECT s.division, i.victim_age AS age {_DIV_ROWS} WHERE i.victim_age BETWEEN 1 AND 120),
o AS (SELECT division, age, row_number() OVER (PARTITION BY division ORDER BY age) AS pos,
             count(*) OVER (PARTITION BY division) AS n FROM a)
SELECT division, CAST(max(n) AS BIGINT) AS ages,
  CAST(max(age) FILTER (WHERE pos = CAST(ceil(n * 0.25) AS BIGINT)) AS INTEGER) AS q1,
  CAST(max(age) FILTER (WHERE pos = CAST(ceil(n * 0.5) AS BIGINT)) AS INTEGER) AS median,
  CAST(max(age) FILTER (WHERE pos = CAST(ceil(n * 0.75) AS BIGINT)) AS INTEGER) AS q3,
  avg(age) AS mean_age
FROM o GROUP BY division
"""

TOP_OFFENSES_PER_DIVISION_SQL = f"""
WITH c0 AS (SELECT s.division, i.offense_code, CAST(count(DISTINCT i.incident_id) AS BIGINT) AS reports
            {_DIV_ROWS} GROUP BY 1, 2),
d AS (SELECT i.offense_code, min(i.offense) AS offense {_DIV_ROWS} GROUP BY 1),
c AS (SELECT c0.division, c0.offense_code, d.offense, c0.reports FROM c0 JOIN d ON c0.offense_code IS NOT DISTINCT FROM d.offense_code),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY division ORDER BY reports DESC) AS INTEGER) AS rank FROM c)
SELECT division, offense_code, offense, reports, rank FROM r WHERE rank <= 5
"""

PREMISE_WEAPON_COUNTS_SQL = """
WITH c AS (SELECT premise_code, weapon_code, CAST(count(DISTINCT incident_id) AS BIGINT) AS reports
           FROM incident_reports GROUP BY 1, 2),
p AS (SELECT premise_code, min(premise) AS premise FROM incident_reports GROUP BY 1),
w AS (SELECT weapon_code, min(weapon) AS weapon FROM incident_reports GROUP BY 1)
SELECT c.premise_code, p.premise, c.weapon_code, w.weapon, c.reports
FROM c LEFT JOIN p ON c.premise_code IS NOT DISTINCT FROM p.premise_code
       LEFT JOIN w ON c.weapon_code IS NOT DISTINCT FROM w.weapon_code
"""
