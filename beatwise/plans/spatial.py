"""Where incidents happen: grid cells, hot locations, station distances and clusters.

A report is located when its latitude and longitude are both non-null and non-zero. Questions
about the nearest station compare each report with every station. A station table of the usual
size is read once and each station becomes one distance expression, so the search is a per-row
expression with no join at all. Larger tables are searched by grid cells, with the same answer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.functions.geo import haversine_km, planar_distance
from beatwise.functions.text import normalise_address
from beatwise.operators.aggregates import rows_and_distinct
from beatwise.operators.filters import filter_located
from beatwise.operators.joins import join_dimension
from beatwise.operators.lineage import cut_lineage
from beatwise.operators.ranking import global_top_n_with_ties

# Stations compared within a row; more of them are searched by grid cells.
MAX_STATION_COLUMNS = 300


def located(df: DataFrame) -> DataFrame:
    """Rows with both coordinates non-null and non-zero."""
    return filter_located(df, "lon", "lat")


def spatial_grid_density(incidents: DataFrame, cell: float = 0.01) -> DataFrame:
    """Rows and distinct reports per cell of a ``cell``-degree grid (indices in cells).

    Coordinates are rounded to whole ten-thousandths before flooring, which removes binary
    noise such as 33.89 being stored as 33.8899999.
    """
    per_cell = round(cell * 10000)
    rows = located(incidents).select(
        "incident_id",
        F.floor(F.round(F.col("lat") * 10000) / per_cell).cast("int").alias("cell_lat"),
        F.floor(F.round(F.col("lon") * 10000) / per_cell).cast("int").alias("cell_lon"))
    return rows_and_distinct(rows, ["cell_lat", "cell_lon"], "incident_id")


def report_hot_locations(incidents: DataFrame, n: int = 20) -> DataFrame:
    """The n busiest normalised street locations by distinct reports (dense rank, ties kept)."""
    rows = (incidents.select("incident_id", normalise_address("location").alias("location"))
            .where(F.col("location") != ""))
    counts = rows.groupBy("location").agg(F.count_distinct("incident_id").alias("reports"))
    return global_top_n_with_ties(counts, "reports", n).select(
        "location", "reports", F.col("rank").cast("int"))


def fill_missing_positions(incidents: DataFrame) -> DataFrame:
    """Rows without a position, with the mean position of located rows at the same address.

    An address is an area and a street location, whatever its blanks and case; an empty location
    matches nothing. Donors are added up per address first and stored, so the planner can still split
    the rows of a busy address between tasks.
    """
    street = F.lower(F.trim(F.regexp_replace("location", r"[ \t\r\n]+", " ")))
    rows = incidents.select("incident_id", "area_id", "location", "lat", "lon", F.when(street != "", street).alias("_street"),
                            F.coalesce((F.col("lat") != 0) & (F.col("lon") != 0), F.lit(False)).alias("_located"))
    donors = cut_lineage(rows.where("_located AND _street IS NOT NULL").groupBy("area_id", "_street")
                         .agg(F.count("*").alias("donors"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon")))
    return (rows.where("NOT _located").drop("lat", "lon").join(donors, ["area_id", "_street"], "left")
            .select("incident_id", "area_id", "location", F.coalesce("donors", F.lit(0)).alias("donors"), "lat", "lon"))


def _station_rows(stations: DataFrame, max_rows: int = MAX_STATION_COLUMNS):
    """The stations as Python rows ``(area_id, division, lon, lat)``, smallest area first; None
    when there are more than ``max_rows``, which call for a search by grid cells instead."""
    rows = stations.select("area_id", "division", "station_lon", "station_lat").take(max_rows + 1)
    if len(rows) > max_rows:
        return None
    return sorted((r["area_id"], r["division"], float(r["station_lon"]), float(r["station_lat"]))
                  for r in rows)


def nearest_by_grid(points: DataFrame, stations: DataFrame, other_areas: bool = False) -> DataFrame:
    """Each different ``lat, lon`` of ``points`` with its nearest station as ``distance,
    nearest_area_id, nearest_division``, for station tables of any size.

    With ``other_areas``, positions also carry ``area_id`` and stations of that area do not count.
    Positions meet the stations of their own and the eight adjoining grid cells. A station nearer
    than one cell's width is the nearest of all; positions without one go on with cells twice as
    wide, until a cell covers everything. Ties go to the smaller area id.
    """
    place = ["lat", "lon", *(["area_id"] if other_areas else [])]
    left = cut_lineage(points.select(*place).distinct())
    sites = cut_lineage(stations.select(F.col("area_id").alias("_area"), "division", "station_lon", "station_lat"))
    spread = [F.struct(F.min(x), F.max(x)) for x in ("lon", "lat")]
    ends = left.select("lon", "lat").union(sites.select("station_lon", "station_lat")).agg(*spread).first()
    side = max([high - low for low, high in ends if low is not None] + [1e-9])
    width = side / max(1.0, sites.count() ** 0.5)
    near_by = F.explode(F.array(*[F.lit(k) for k in (-1, 0, 1)]))
    found = []
    while not left.isEmpty():
        def cell(column: str):
            return F.floor(F.col(column) / width)
        spots = left.select(*place, cell("lon").alias("_x"), cell("lat").alias("_y"))
        around = (sites.withColumn("_dx", near_by).withColumn("_dy", near_by)
                  .withColumns({"_x": cell("station_lon") + F.col("_dx"), "_y": cell("station_lat") + F.col("_dy")}))
        met = spots.join(around, ["_x", "_y"])
        if other_areas:
            met = met.where("area_id <> _area")
        distance = planar_distance(F.col("lon"), F.col("lat"), F.col("station_lon"), F.col("station_lat"))
        best = cut_lineage(met.groupBy(*place).agg(F.min(F.struct(distance.alias("distance"), "_area", "division")).alias("_near")))
        last = width > side
        done = best if last else best.where(F.col("_near.distance") < 0.999 * width)
        found.append(done)
        if last:
            break
        left = cut_lineage(left.join(done, place, "left_anti"))
        width *= 2
    if not found:
        found = [left.withColumn("_near", F.lit(None).cast("struct<distance:double,_area:int,division:string>"))]
    return reduce(DataFrame.unionByName, found).select(
        *place, "_near.distance", F.col("_near._area").cast("int").alias("nearest_area_id"),
        F.col("_near.division").alias("nearest_division"))


def _distance_columns(rows, lon, lat):
    """One planar-distance expression per station, in the order of ``rows``."""
    return [planar_distance(lon, lat, F.lit(x), F.lit(y)) for _, _, x, y in rows]


def _first_match(rows, dists, best, field: int):
    """``CASE WHEN d1 = best THEN v1 WHEN d2 = best THEN v2 ...``: the first (smallest area id)
    station at the best distance."""
    expr = None
    for r, d in zip(rows, dists):
        value = F.lit(r[field])
        expr = F.when(d == best, value) if expr is None else expr.when(d == best, value)
    return expr


def nearest_station(incidents: DataFrame, stations: DataFrame,
                    max_columns: int = MAX_STATION_COLUMNS) -> DataFrame:
    """For each distinct located (report, position): the nearest station by planar distance,
    ties going to the smaller area id.

    Each station's distance is one projected column; ``least`` takes the best and a ``CASE``
    picks the first station at that distance. Plain arithmetic inside whole-stage code
    generation, with no join and no per-row collections.
    """
    rows = _station_rows(stations, max_columns)
    points = located(incidents).select("incident_id", "lat", "lon").distinct()
    if rows is None:
        return (points.join(nearest_by_grid(points, stations), ["lat", "lon"])
                .select("incident_id", "lat", "lon", "nearest_area_id", "nearest_division", "distance"))
    if not rows:
        return points.select("incident_id", "lat", "lon", F.lit(None).cast("int").alias("nearest_area_id"),
                             F.lit(None).cast("string").alias("nearest_division"), F.lit(None).cast("double").alias("distance")).limit(0)
    names = [f"_d{i}" for i in range(len(rows))]
    with_d = points.select("incident_id", "lat", "lon", *[
        d.alias(n) for d, n in zip(_distance_columns(rows, F.col("lon"), F.col("lat")), names)])
    dists = [F.col(n) for n in names]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    with_best = with_d.withColumn("distance", best)
    return with_best.select(
        "incident_id", "lat", "lon",
        _first_match(rows, dists, F.col("distance"), 0).cast("int").alias("nearest_area_id"),
        _first_match(rows, dists, F.col("distance"), 1).alias("nearest_division"),
        "distance")


def incidents_nearer_other_station(incidents: DataFrame, stations: DataFrame,
                                   max_columns: int = MAX_STATION_COLUMNS) -> DataFrame:
    """Per division: located reports, and how many lie strictly closer to another station."""
    rows = _station_rows(stations, max_columns)
    points = (located(incidents).select("incident_id", "area_id", "lat", "lon").distinct())
    points = join_dimension(points, stations.select("area_id", "division", "station_lon",
                                                    "station_lat"), "area_id")
    own = planar_distance(F.col("lon"), F.col("lat"), F.col("station_lon"), F.col("station_lat"))
    if rows is None:
        with_d = points.join(nearest_by_grid(points, stations, other_areas=True), ["lat", "lon", "area_id"], "left")
        nearest_other = F.col("distance")
    else:
        names = [f"_d{i}" for i in range(len(rows))]
        with_d = points.select("area_id", "division", "lat", "lon", "station_lon", "station_lat", *[
            d.alias(n) for d, n in zip(_distance_columns(rows, F.col("lon"), F.col("lat")), names)])
        others = [F.when(F.col("area_id") != F.lit(r[0]), F.col(n)) for r, n in zip(rows, names)]
        nearest_other = F.least(F.lit(None), F.lit(None), *others).cast("double")
    flagged = with_d.select("division",
                            F.coalesce(nearest_other < own, F.lit(False)).alias("elsewhere"))
    return (flagged.groupBy("division")
            .agg(F.count(F.lit(1)).alias("located"),
                 F.count(F.when(F.col("elsewhere"), 1)).alias("nearer_elsewhere"))
            .withColumn("share", F.col("nearer_elsewhere") / F.col("located")))


def station_distance_km(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per division: located reports and their mean and largest great-circle distance (km)."""
    points = located(incidents).select("incident_id", "area_id", "lat", "lon").distinct()
    joined = join_dimension(points, stations.select("area_id", "division", "station_lon",
                                                    "station_lat"), "area_id")
    km = haversine_km(F.col("lat"), F.col("lon"), F.col("station_lat"), F.col("station_lon"))
    return joined.groupBy("division").agg(F.count(F.lit(1)).alias("located"),
                                          F.avg(km).alias("avg_km"), F.max(km).alias("max_km"))


def hotspot_clusters(incidents: DataFrame, k: int = 20, seed: int = 7,
                     max_iter: int = 40) -> DataFrame:
    """k-means clusters of located incident rows (Spark ML, k-means|| initialisation).

    Returns per cluster its centre, the rows and distinct reports in it, and the mean distance
    of its rows from the centre in degrees.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    points = located(incidents).select("incident_id", "lat", "lon")
    features = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(features)
    centres = model.clusterCenters()
    centre_lat = F.array(*[F.lit(float(c[0])) for c in centres])
    centre_lon = F.array(*[F.lit(float(c[1])) for c in centres])
    assigned = model.transform(features).select(
        "incident_id", "lat", "lon", F.col("cluster").cast("int").alias("cluster"))
    assigned = assigned.withColumns({"centre_lat": F.get(centre_lat, F.col("cluster")),
                                     "centre_lon": F.get(centre_lon, F.col("cluster"))})
    return assigned.groupBy("cluster").agg(
        F.first("centre_lat").alias("centre_lat"), F.first("centre_lon").alias("centre_lon"),
        F.count(F.lit(1)).alias("rows"), F.count_distinct("incident_id").alias("reports"),
        F.avg(planar_distance(F.col("lon"), F.col("lat"), F.col("centre_lon"),
                              F.col("centre_lat"))).alias("mean_distance"))


SPATIAL_GRID_DENSITY_SQL = """
WITH r AS (SELECT incident_id, CAST(floor(round(lat * 10000) / 100) AS INTEGER) AS cell_lat,
                  CAST(floor(round(lon * 10000) / 100) AS INTEGER) AS cell_lon
           FROM incident_reports WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0)
SELECT cell_lat, cell_lon, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT incident_id) AS BIGINT) AS reports
FROM r GROUP BY 1, 2
"""

REPORT_HOT_LOCATIONS_SQL = """
WITH r AS (SELECT incident_id, upper(trim(regexp_replace(location, '\\s+', ' ', 'g'))) AS location FROM incident_reports),
c AS (SELECT location, CAST(count(DISTINCT incident_id) AS BIGINT) AS reports FROM r WHERE location <> '' GROUP BY 1),
k AS (SELECT *, CAST(dense_rank() OVER (ORDER BY reports DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM k WHERE rank <= 20
"""

_LOCATED = """(SELECT DISTINCT incident_id, area_id, lat, lon FROM incident_reports
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0)"""

NEAREST_STATION_SQL = """
WITH p AS (SELECT DISTINCT incident_id, lat, lon FROM incident_reports
           WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0),
d AS (SELECT p.incident_id, p.lat, p.lon, s.area_id, s.division,
             sqrt(pow(p.lon - s.station_lon, 2) + pow(p.lat - s.station_lat, 2)) AS distance
      FROM p CROSS JOIN police_stations s),
r AS (SELECT *, row_number() OVER (PARTITION BY incident_id, lat, lon ORDER BY distance, area_id) AS k FROM d)
SELECT incident_id, lat, lon, area_id AS nearest_area_id, division AS nearest_division, distance
FROM r WHERE k = 1
"""

INCIDENTS_NEARER_OTHER_STATION_SQL = f"""
WITH p AS (SELECT l.*, s.division, sqrt(pow(l.lon - s.station_lon, 2) + pow(l.lat - s.station_lat, 2)) AS own
           FROM {_LOCATED} l JOIN police_stations s ON l.area_id = s.area_id),
f AS (SELECT p.division, EXISTS (SELECT 1 FROM police_stations o WHERE o.area_id <> p.area_id
        AND sqrt(pow(p.lon - o.station_lon, 2) + pow(p.lat - o.station_lat, 2)) < p.own) AS elsewhere FROM p)
SELECT division, CAST(count(*) AS BIGINT) AS located,
       CAST(count(*) FILTER (WHERE elsewhere) AS BIGINT) AS nearer_elsewhere,
       count(*) FILTER (WHERE elsewhere) / count(*) AS share
FROM f GROUP BY division
"""

STATION_DISTANCE_KM_SQL = f"""
WITH p AS (SELECT s.division, 2 * 6371.0088 * asin(least(1.0, sqrt(
              pow(sin(radians(s.station_lat - l.lat) / 2), 2)
              + cos(radians(l.lat)) * cos(radians(s.station_lat)) * pow(sin(radians(s.station_lon - l.lon) / 2), 2)))) AS km
           FROM {_LOCATED} l JOIN police_stations s ON l.area_id = s.area_id)
SELECT division, CAST(count(*) AS BIGINT) AS located, avg(km) AS avg_km, max(km) AS max_km
FROM p GROUP BY division
"""

FILL_MISSING_POSITIONS_SQL = r"""
WITH rows AS (SELECT *, lower(trim(regexp_replace(location, '[ \t\r\n]+', ' ', 'g'))) AS street,
                     coalesce(lat <> 0 AND lon <> 0, false) AS located FROM incident_reports)
SELECT r.incident_id, r.area_id, r.location, count(d.lat) AS donors, avg(d.lat) AS lat, avg(d.lon) AS lon
FROM (SELECT *, row_number() OVER () AS n FROM rows WHERE NOT located) r
LEFT JOIN rows d ON d.located AND d.area_id = r.area_id AND d.street = r.street AND r.street <> ''
GROUP BY r.n, r.incident_id, r.area_id, r.location
"""
