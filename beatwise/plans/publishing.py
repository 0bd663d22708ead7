"""Victim counts that may be published.

A small group can single a victim out, so only groups with at least ``MIN_REPORTS`` reports are shown.
The rows of smaller groups are counted again with one detail less, level by level. What a level
leaves over is small, fewer than ``MIN_REPORTS`` reports for each of its groups, so only the first
level works on the whole table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatwise.functions.bands import age_band_column
from beatwise.functions.dates import year_of
from beatwise.operators.joins import broadcast_if_bounded, join_dimension
from beatwise.operators.lineage import cut_lineage
from beatwise.plans import _sql
from beatwise.plans.demographics import code_or_unknown

MIN_REPORTS = 10
DETAILS = ["year", "division", "age_group", "victim_sex", "victim_descent"]
# The level that leaves a detail out first.
LEFT_OUT_FROM = {"victim_descent": 2, "victim_sex": 3, "age_group": 4}


def anonymous_victim_counts(incidents: DataFrame, stations: DataFrame, min_reports: int = MIN_REPORTS) -> DataFrame:
    """``level``, the details (NULL where the level leaves them out) and ``reports`` of each published group.

    Rows without a report number count nowhere.
    """
    rows = incidents.where("incident_id IS NOT NULL").select(
        "incident_id", "area_id", year_of("reported_at").alias("year"), age_band_column("victim_age", "category").alias("age_group"),
        *[code_or_unknown(c).alias(c) for c in ("victim_sex", "victim_descent")])
    left = cut_lineage(join_dimension(rows, stations.select("area_id", "division"), "area_id")
                       .select("incident_id", *DETAILS).distinct())
    published = []
    for level in range(1, 5):
        kept = [d for d in DETAILS if level < LEFT_OUT_FROM.get(d, 5)]
        groups = cut_lineage(left.groupBy(*kept).agg(F.count_distinct("incident_id").alias("reports")))
        published.append(groups.where(F.col("reports") >= min_reports).select(
            F.lit(level).alias("level"), *[F.col(d) if d in kept else F.lit(None).cast("string").alias(d) for d in DETAILS], "reports"))
        if level < 4:
            small = broadcast_if_bounded(groups.where(F.col("reports") < min_reports).select(*[F.col(d).alias(f"_{d}") for d in kept]))
            same = reduce(Column.__and__, [F.col(d).eqNullSafe(F.col(f"_{d}")) for d in kept])
            left = cut_lineage(left.join(small, same, "left_semi"))
    return reduce(DataFrame.unionByName, published)


def _level_sql(level: int) -> str:
    kept = [d for d in DETAILS if level < LEFT_OUT_FROM.get(d, 5)]
    same = " AND ".join(f"r.{d} IS NOT DISTINCT FROM g.{d}" for d in kept)
    return f"""
g{level} AS (SELECT {', '.join(kept)}, count(DISTINCT incident_id) AS reports FROM r{level} GROUP BY ALL),
r{level + 1} AS (SELECT r.* FROM r{level} r JOIN g{level} g ON {same} WHERE g.reports < {MIN_REPORTS})"""


ANONYMOUS_VICTIM_COUNTS_SQL = f"""
WITH r1 AS (
  SELECT incident_id, {_sql.strict_year('reported_at')} AS year, division, {_sql.band_category()} AS age_group,
         coalesce(nullif(nullif(upper(regexp_replace(victim_sex, '^\\s+|\\s+$', '', 'g')), ''), '-'), 'UNKNOWN') AS victim_sex,
         coalesce(nullif(nullif(upper(regexp_replace(victim_descent, '^\\s+|\\s+$', '', 'g')), ''), '-'), 'UNKNOWN') AS victim_descent
  FROM incident_reports JOIN police_stations USING (area_id)),
{','.join(_level_sql(level) for level in range(1, 5))}
SELECT 1 AS level, year, division, age_group, victim_sex, victim_descent, reports FROM g1 WHERE reports >= {MIN_REPORTS}
UNION ALL SELECT 2, year, division, age_group, victim_sex, NULL, reports FROM g2 WHERE reports >= {MIN_REPORTS}
UNION ALL SELECT 3, year, division, age_group, NULL, NULL, reports FROM g3 WHERE reports >= {MIN_REPORTS}
UNION ALL SELECT 4, year, division, NULL, NULL, NULL, reports FROM g4 WHERE reports >= {MIN_REPORTS}
"""
