"""Maps for patrols and new stations, on grid cells of a hundredth of a degree.

Both analyses reduce the reports to counts first: per cell and month, or per position. Positions have
four decimals, so these counts are bounded by the city's area and the calendar, not by the reports.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatwise.functions.dates import parse_report_date
from beatwise.functions.geo import EARTH_RADIUS_KM, haversine_km
from beatwise.operators.joins import broadcast_if_bounded
from beatwise.operators.lineage import cut_lineage
from beatwise.operators.ranking import top_n_strict
from beatwise.plans import _sql


# Stations compared within a row; positions are joined to more of them.
MAX_STATION_COLUMNS = 300
# Sites tried first in each round; what they save rules out most others.
TRIED_FIRST = 30


def cell_of(degrees: str) -> Column:
    """Index of the grid cell; whole ten-thousandths are taken first, as 33.89 may be stored as 33.8899999."""
    return F.floor(F.round(F.col(degrees) * 10000) / 100).cast("int")


def positioned(incidents: DataFrame) -> DataFrame:
    """Rows whose coordinates are both finite and not zero."""
    return incidents.where(" AND ".join(f"{c} <> 0 AND abs({c}) < double('infinity')" for c in ("lat", "lon")))


def hotspot_map_hit_rate(incidents: DataFrame, cells: int = 100, months: int = 12) -> DataFrame:
    """``month, reports, hits, hit_pct``: reports in the cells that had most reports in the ``months`` before.

    Months start to count once the earliest one lies ``months`` back. A report counts once per month and cell.
    """
    place = ["cell_lat", "cell_lon"]
    reports = (positioned(incidents)
               .select("incident_id", F.trunc(parse_report_date("reported_at"), "month").alias("month"),
                       cell_of("lat").alias("cell_lat"), cell_of("lon").alias("cell_lon"))
               .where("month IS NOT NULL").distinct())
    counts = cut_lineage(reports.groupBy("month", *place).agg(F.count("*").alias("n")))
    later = F.explode(F.sequence(F.lit(1), F.lit(months)))
    past = (counts.select("month", *place, "n", later.alias("k"))
            .groupBy(F.add_months("month", F.col("k")).alias("month"), *place).agg(F.sum("n").alias("past")))
    marked = top_n_strict(past, "month", [F.desc("past"), *place], cells).select("month", *place, F.lit(True).alias("marked"))
    start = counts.agg(F.add_months(F.min("month"), months)).first()[0]
    return (counts.where(F.col("month") >= F.lit(start).cast("date")).join(marked, ["month", *place], "left")
            .groupBy("month").agg(F.sum("n").alias("reports"), F.sum(F.when(F.col("marked"), F.col("n")).otherwise(0)).alias("hits"))
            .withColumn("hit_pct", F.col("hits") / F.col("reports") * 100))


def _on_globe(lat: Column, lon: Column) -> list[Column]:
    """Coordinates in a globe of radius one."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def _placed(rows: DataFrame, lat: Column, lon: Column, prefix: str) -> DataFrame:
    return rows.withColumns({f"{prefix}{axis}": value for axis, value in zip("xyz", _on_globe(lat, lon))})


def _closer(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Points (``lat, lon, km``) with each site (``band, site_lat, site_lon``) closer than ``km``, as ``site_km``.

    They meet by bands of latitude: a site within ``km`` lies in a band that the distance reaches. The
    straight line through the globe, never longer than the way around it, rules most sites out cheaply.
    """
    low, high = sites.agg(F.min("band"), F.max("band")).first()
    reach = F.degrees(F.col("km") / EARTH_RADIUS_KM)
    first = F.greatest(F.floor((F.col("lat") - reach) * 100) - 1, F.lit(low))
    last = F.least(F.floor((F.col("lat") + reach) * 100) + 1, F.lit(high))
    bands = F.explode(F.when(first <= last, F.sequence(first, last)))
    straight = sum(((F.col(f"p{axis}") - F.col(f"s{axis}")) * (F.col(f"p{axis}") - F.col(f"s{axis}")) for axis in "xyz"), F.lit(0.0))
    own = _placed(points, F.col("lat"), F.col("lon"), "p").withColumn("most", F.pow(F.col("km") / EARTH_RADIUS_KM, 2) * 1.000001 + 1e-14)
    others = cut_lineage(_placed(sites, F.col("site_lat"), F.col("site_lon"), "s")).withColumnRenamed("band", "site_band")
    near = haversine_km(F.col("lat"), F.col("lon"), F.col("site_lat"), F.col("site_lon"))
    return (own.withColumn("band", bands)
            .join(broadcast_if_bounded(others), (F.col("band") == F.col("site_band")) & (straight <= F.col("most")))
            .withColumn("site_km", near).where("site_km < km"))


def _spread(positions: DataFrame) -> DataFrame:
    """Stored positions in as many files as tasks: they take little room, but each meets many sites."""
    return cut_lineage(positions.repartition(int(positions.sparkSession.conf.get("spark.sql.shuffle.partitions"))))


def _rated(positions: DataFrame, cells: DataFrame) -> DataFrame:
    """Cells with the kilometres that a station there ``saved``, in whole millimetres, so that the order of adding up decides no tie."""
    saved = (_closer(positions, cells).groupBy("cell_lat", "cell_lon")
             .agg(F.sum(F.col("reports") * (F.col("km") - F.col("site_km"))).alias("saved")))
    return cells.drop("saved").join(saved, ["cell_lat", "cell_lon"], "left").withColumn("saved", F.round(F.coalesce("saved", F.lit(0.0)), 6))


def new_station_sites(incidents: DataFrame, stations: DataFrame, sites: int = 5) -> DataFrame:
    """``site, cell_lat, cell_lon, mean_km``: cells whose centres bring reports closest to a station, best first.

    Each site is the one that lowers the mean distance most, given the stations and the sites before it.
    A site only matters to positions that it is closer to than their station, so only those are compared.
    A site never saves more once others are chosen. So all cells are rated once, and later only those that
    could still save as much as the best of a few. Without any station the first site is the cell that is closest to all reports.
    """
    positions = _spread(positioned(incidents).select("incident_id", "lat", "lon").distinct()
                        .groupBy("lat", "lon").agg(F.count("*").alias("reports"))
                        .withColumn("km", F.lit(math.pi * EARTH_RADIUS_KM)))
    existing = stations.where("station_lat IS NOT NULL AND station_lon IS NOT NULL").select(
        F.floor(F.col("station_lat") * 100).alias("band"), F.col("station_lat").alias("site_lat"), F.col("station_lon").alias("site_lon"))
    places = existing.select("site_lat", "site_lon").distinct().take(MAX_STATION_COLUMNS + 1)
    if 0 < len(places) <= MAX_STATION_COLUMNS:
        near = [haversine_km(F.col("lat"), F.col("lon"), F.lit(lat), F.lit(lon)) for lat, lon in places]
        positions = _spread(positions.withColumn("km", F.least("km", *near)))
    elif places:
        positions = _spread(_closer(positions, existing).groupBy("lat", "lon", "reports").agg(F.min("site_km").alias("km")))
    centre = [((F.col(c) + 0.5) / 100).alias(n) for c, n in (("cell_lat", "site_lat"), ("cell_lon", "site_lon"))]
    cells = cut_lineage(positions.select(cell_of("lat").alias("cell_lat"), cell_of("lon").alias("cell_lon")).distinct()
                        .select("*", F.col("cell_lat").cast("long").alias("band"), *centre))
    order = [F.desc("saved"), "cell_lat", "cell_lon"]
    chosen, rated = [], None
    while len(chosen) < sites:
        taken = F.lit(False)
        for _, lat, lon, _ in chosen:
            taken |= (F.col("cell_lat") == lat) & (F.col("cell_lon") == lon)
        free = (rated or cells).where(~taken)
        if free.isEmpty():
            break
        if rated is None:
            rated = cut_lineage(_rated(positions, free))
            best = rated.orderBy(*order).first()
        else:
            reached = _rated(positions, cut_lineage(free.orderBy(*order).limit(TRIED_FIRST))).agg(F.max("saved")).first()[0]
            best = _rated(positions, free.where(F.col("saved") >= reached - 1e-5)).orderBy(*order).first()
        here = haversine_km(F.col("lat"), F.col("lon"), F.lit(best["site_lat"]), F.lit(best["site_lon"]))
        positions = _spread(positions.withColumn("km", F.least("km", here)))
        mean = positions.agg(F.sum(F.col("reports") * F.col("km")) / F.sum("reports")).first()[0]
        chosen.append((len(chosen) + 1, best["cell_lat"], best["cell_lon"], mean))
    return incidents.sparkSession.createDataFrame(chosen, "site int, cell_lat int, cell_lon int, mean_km double")


HOTSPOT_MAP_HIT_RATE_SQL = f"""
WITH r AS (
  SELECT DISTINCT incident_id, CAST(date_trunc('month', {_sql.strict_date('reported_at')}) AS DATE) AS month,
         floor(round(lat * 10000) / 100) AS y, floor(round(lon * 10000) / 100) AS x
  FROM incident_reports
  WHERE {_sql.strict_date('reported_at')} IS NOT NULL AND lat <> 0 AND lon <> 0 AND isfinite(lat) AND isfinite(lon)),
m AS (SELECT DISTINCT month FROM r WHERE month >= (SELECT min(month) FROM r) + INTERVAL 12 MONTH),
past AS (SELECT m.month, y, x, row_number() OVER (PARTITION BY m.month ORDER BY count(*) DESC, y, x) AS place
         FROM m JOIN r ON r.month < m.month AND r.month >= m.month - INTERVAL 12 MONTH GROUP BY m.month, y, x)
SELECT m.month, count(*) AS reports, count(p.place) AS hits, count(p.place) / count(*) * 100 AS hit_pct
FROM m JOIN r USING (month) LEFT JOIN past p ON p.month = r.month AND p.y = r.y AND p.x = r.x AND p.place <= 100
GROUP BY m.month
"""
