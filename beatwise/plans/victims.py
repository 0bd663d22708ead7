"""Victims of aggravated assault by age band.

Rows whose offense contains the offense text (case-sensitive, anywhere in the text) are banded
by victim age: under 18 Minor, 18-24 Young Adult, 25-64 Adult, anything else - NULL included -
Senior. Every row counts, repeated report numbers included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatwise.functions.bands import AGE_BANDS, age_band, band_function
from beatwise.functions.dates import year_of
from beatwise.operators.filters import filter_contains, unpack_struct
from beatwise.operators.joins import join_dimension
from beatwise.operators.udf import classify_with
from beatwise.plans import _sql

OFFENSE_TEXT = "AGGRAVATED ASSAULT"

BAND_SCHEMA = T.StructType([T.StructField("label", T.StringType(), True),
                            T.StructField("category", T.StringType(), True)])


def assaults(incidents: DataFrame, offense_text: str = OFFENSE_TEXT) -> DataFrame:
    """Rows whose offense contains ``offense_text``; NULL offenses never match.

    The substring test is offered to the Parquet scan as a pushed filter.
    """
    return filter_contains(incidents, "offense", offense_text)


def _count_bands(banded: DataFrame) -> DataFrame:
    return (banded.groupBy("age_group", "age_group_description")
            .agg(F.count(F.lit(1)).alias("victims"))
            .orderBy(F.col("victims").desc(), "age_group"))


def victims_by_age_band(incidents: DataFrame, offense_text: str = OFFENSE_TEXT,
                        bands=AGE_BANDS) -> DataFrame:
    """``age_group, age_group_description, victims`` for each band present, largest first."""
    band = age_band("victim_age", bands)
    return _count_bands(assaults(incidents, offense_text).select(
        band["label"].alias("age_group"), band["category"].alias("age_group_description")))


def victims_by_age_band_function(incidents: DataFrame, fn=None,
                                 offense_text: str = OFFENSE_TEXT) -> DataFrame:
    """Same result, with the band assigned by a Python function ``fn(age) -> (label, category)``
    (by default :func:`band_function` over the standard bands).

    The function must accept NULL ages. It runs as an Arrow-batched Python UDF after the offense
    filter, so only matching rows leave the JVM.
    """
    fn = fn or band_function()
    rows = assaults(incidents, offense_text).select("victim_age")
    banded = unpack_struct(classify_with(rows, "victim_age", fn, BAND_SCHEMA, "band"), "band")
    return _count_bands(banded.select(F.col("label").alias("age_group"),
                                      F.col("category").alias("age_group_description")))


def victims_by_age_band_division(incidents: DataFrame, stations: DataFrame,
                                 offense_text: str = OFFENSE_TEXT) -> DataFrame:
    """``division, age_group_description, victims`` for assault rows with a known station."""
    rows = assaults(incidents, offense_text).select("area_id", "victim_age")
    joined = join_dimension(rows, stations.select("area_id", "division"), "area_id")
    return (joined.groupBy("division", age_band("victim_age")["category"].alias("age_group_description"))
            .agg(F.count(F.lit(1)).alias("victims")))


# Pivoted band columns: (output column, band category).
PIVOT_BANDS = [("minor", "Minor"), ("young_adult", "Young Adult"), ("adult", "Adult"),
               ("senior", "Senior")]


def age_band_pivot_by_year(incidents: DataFrame, offense_text: str = OFFENSE_TEXT) -> DataFrame:
    """One row per report year (NULL for unparsable dates) with a count column per band.

    The pivot values are given, so Spark needs no extra pass to discover them and plans one
    aggregate with a conditional count per band.
    """
    rows = assaults(incidents, offense_text).select(
        year_of("reported_at").alias("year"),
        age_band("victim_age")["category"].alias("band"))
    pivoted = (rows.groupBy("year").pivot("band", [c for _, c in PIVOT_BANDS])
               .agg(F.count(F.lit(1))))
    out = pivoted.select("year", *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("long").alias(n)
                                   for n, c in PIVOT_BANDS])
    return out.withColumn("total", sum(F.col(n) for n, _ in PIVOT_BANDS))


VICTIMS_BY_AGE_BAND_SQL = f"""
SELECT {_sql.band_label()} AS age_group, {_sql.band_category()} AS age_group_description,
       CAST(count(*) AS BIGINT) AS victims
FROM incident_reports
WHERE contains(offense, 'AGGRAVATED ASSAULT')
GROUP BY 1, 2
ORDER BY victims DESC, age_group
"""

VICTIMS_BY_AGE_BAND_DIVISION_SQL = f"""
SELECT s.division, {_sql.band_category('i.victim_age')} AS age_group_description,
       CAST(count(*) AS BIGINT) AS victims
FROM incident_reports i JOIN police_stations s ON i.area_id = s.area_id
WHERE contains(i.offense, 'AGGRAVATED ASSAULT')
GROUP BY 1, 2
"""

AGE_BAND_PIVOT_BY_YEAR_SQL = f"""
WITH r AS (
  SELECT {_sql.strict_year('reported_at')} AS year, {_sql.band_category()} AS band
  FROM incident_reports WHERE contains(offense, 'AGGRAVATED ASSAULT'))
SELECT year,
  CAST(count(*) FILTER (WHERE band = 'Minor') AS BIGINT) AS minor,
  CAST(count(*) FILTER (WHERE band = 'Young Adult') AS BIGINT) AS young_adult,
  CAST(count(*) FILTER (WHERE band = 'Adult') AS BIGINT) AS adult,
  CAST(count(*) FILTER (WHERE band = 'Senior') AS BIGINT) AS senior,
  CAST(count(*) AS BIGINT) AS total
FROM r GROUP BY year
"""
