"""Weapon-related incidents.

A modus-operandi code is weapon-related when its code-book description contains one of the
weapon words (case-sensitive, so ``begun`` matches and ``GUN`` does not). An incident row is
weapon-related when one of its code tokens equals such a code exactly, and located when its
coordinates, rounded to 32-bit floats, are non-null and non-zero.

A code book of the usual size is read once and its weapon codes are matched per row against an
array literal, so only qualifying rows reach the per-report shuffle. Longer lists are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.functions.dates import year_of
from beatwise.functions.geo import planar_distance
from beatwise.operators.filters import filter_regex
from beatwise.operators.joins import join_dimension
from beatwise.operators.tokens import code_matches, explode_codes, matching_codes, parse_code_book
from beatwise.plans import _sql

# Description words that mark a code as weapon-related, matched case-sensitively.
WEAPON_WORDS = ["gun", "Gun", "weapon", "Weapon"]
# The same words as a pattern, and a pattern for whole words in any case.
USUAL_PATTERN = "gun|weapon|Gun|Weapon"
WHOLE_WORD_PATTERN = "(?i)(^|[^a-z])((hand|shot)?guns?|weapons?)([^a-z]|$)"
# Codes tested within a row; more of them are joined.
MAX_LISTED_CODES = 2000


def weapon_codes(code_lines: DataFrame, words=WEAPON_WORDS) -> DataFrame:
    """Distinct codes whose description contains one of ``words``, or matches it if it is a pattern.

    A pattern is one text: a regular expression that is searched anywhere in the description. All
    functions here that take ``words`` accept either form.
    """
    if isinstance(words, str):
        return filter_regex(parse_code_book(code_lines), "description", words).where("code <> ''").select("code").distinct()
    return matching_codes(parse_code_book(code_lines), words)


def weapon_code_list(code_lines: DataFrame, words=WEAPON_WORDS,
                     max_codes: int = MAX_LISTED_CODES) -> list[str] | None:
    """The weapon-related codes as a Python list, for tests within a row; None when there are
    more than ``max_codes``, which call for a join instead."""
    rows = weapon_codes(code_lines, words).take(max_codes + 1)
    return sorted(r["code"] for r in rows) if len(rows) <= max_codes else None


def weapon_flag(codes_col, codes_list: list[str]):
    """True when one of the row's code tokens is in ``codes_list``; False for NULL codes.

    A per-row expression over an array literal of the (size-checked) weapon codes: no explode,
    no join, no shuffle.
    """
    lit = F.array(*[F.lit(c) for c in codes_list]) if codes_list else F.array().cast("array<string>")
    return F.coalesce(F.arrays_overlap(F.split(codes_col, " ", -1), lit), F.lit(False))


def with_weapon_flag(rows: DataFrame, code_lines: DataFrame, words=WEAPON_WORDS,
                     max_codes: int = MAX_LISTED_CODES) -> DataFrame:
    """``rows`` with a boolean ``_weapon``: whether ``codes`` holds a weapon-related code.

    A short list of codes is tested within the row, in the scan's own stage. A longer one is
    joined to the different code texts, with the same answer.
    """
    listed = weapon_code_list(code_lines, words, max_codes)
    if listed is not None:
        return rows.withColumn("_weapon", weapon_flag(F.col("codes"), listed))
    hits = code_matches(rows, weapon_codes(code_lines, words)).select("codes", F.lit(True).alias("_weapon"))
    return rows.join(hits, "codes", "left").withColumn("_weapon", F.coalesce("_weapon", F.lit(False)))


def weapon_rows(incidents: DataFrame, code_lines: DataFrame, words=WEAPON_WORDS,
                keep=("incident_id", "area_id", "reported_at")) -> DataFrame:
    """Located incident rows with a weapon-related code; ``lon``/``lat`` as 32-bit floats."""
    placed = (incidents.select(*keep, "codes", F.col("lon").cast("float").alias("lon"),
                               F.col("lat").cast("float").alias("lat"))
              .where((F.col("lon") != 0) & (F.col("lat") != 0)))
    return with_weapon_flag(placed, code_lines, words).where("_weapon").drop("_weapon", "codes")


def weapon_incident_distance(incidents: DataFrame, code_lines: DataFrame, stations: DataFrame,
                             words=WEAPON_WORDS) -> DataFrame:
    """Per division: weapon-related located reports and their mean planar distance (degrees)
    from the division's own station, largest count first.

    Each report counts once. Where its qualifying rows disagree, one row's area and position are
    kept together (the smallest by area, longitude, latitude), never a mix of rows.
    """
    rows = weapon_rows(incidents, code_lines, words, keep=("incident_id", "area_id"))
    per_report = (rows.groupBy("incident_id")
                  .agg(F.min(F.struct("area_id", "lon", "lat")).alias("r"))
                  .select("incident_id", "r.area_id", "r.lon", "r.lat"))
    joined = join_dimension(per_report,
                            stations.select("area_id", "division", "station_lon", "station_lat"),
                            "area_id")
    dist = planar_distance(F.col("lon"), F.col("lat"), F.col("station_lon"), F.col("station_lat"))
    return (joined.groupBy("division")
            .agg(F.avg(dist).alias("avg_distance"), F.count(F.lit(1)).alias("incidents"))
            .orderBy(F.col("incidents").desc(), "division"))


def weapon_incidents_by_year(incidents: DataFrame, code_lines: DataFrame, stations: DataFrame,
                             words=WEAPON_WORDS) -> DataFrame:
    """Distinct weapon-related located reports per (division, report year)."""
    rows = weapon_rows(incidents, code_lines, words)
    joined = join_dimension(rows.select("incident_id", "area_id", "reported_at"),
                            stations.select("area_id", "division"), "area_id")
    return (joined.groupBy("division", year_of("reported_at").alias("year"))
            .agg(F.count_distinct("incident_id").alias("reports")))


def weapon_pattern_review(code_lines: DataFrame, incidents: DataFrame, usual: str = USUAL_PATTERN,
                          whole_word: str = WHOLE_WORD_PATTERN) -> DataFrame:
    """Code-book entries on which two weapon patterns disagree, with the reports that carry each code."""
    entries = (parse_code_book(code_lines).where("description IS NOT NULL").select("code", "description").distinct()
               .select("*", F.col("description").rlike(usual).alias("usual"), F.col("description").rlike(whole_word).alias("whole_word"))
               .where("usual <> whole_word"))
    used = join_dimension(explode_codes(incidents).distinct(), entries.select("code").distinct(), "code", "left_semi")
    counts = used.groupBy("code").agg(F.count("*").alias("reports"))
    return entries.join(counts, "code", "left").select("code", "description", "usual", "whole_word",
                                                       F.coalesce("reports", F.lit(0)).alias("reports"))


def weapon_closure_rates(incidents: DataFrame, code_lines: DataFrame, stations: DataFrame,
                         words=WEAPON_WORDS) -> DataFrame:
    """Per division: rows with and without a weapon-related code, and the closed-case rate of
    each, to see whether weapon cases are cleared more or less often.

    Closed as everywhere: status contains neither ``UNK`` nor ``Invest Cont``; NULL is open.
    Every row counts; location does not matter.
    """
    from beatwise.functions.status import closed_flag
    from beatwise.operators.aggregates import rate_pct

    flagged = with_weapon_flag(incidents.select("area_id", "codes", closed_flag("status").alias("closed")),
                               code_lines, words)
    joined = join_dimension(flagged, stations.select("area_id", "division"), "area_id")
    w, c = F.col("_weapon"), F.col("closed")
    agg = joined.groupBy("division").agg(
        F.count(F.when(w, 1)).alias("weapon_rows"),
        F.sum(F.when(w, c).otherwise(0)).cast("long").alias("weapon_closed"),
        F.count(F.when(~w, 1)).alias("other_rows"),
        F.sum(F.when(~w, c).otherwise(0)).cast("long").alias("other_closed"))
    return agg.select(
        "division", "weapon_rows",
        F.when(F.col("weapon_rows") > 0, rate_pct(F.col("weapon_closed"), F.col("weapon_rows")))
        .alias("weapon_closed_pct"),
        "other_rows",
        F.when(F.col("other_rows") > 0, rate_pct(F.col("other_closed"), F.col("other_rows")))
        .alias("other_closed_pct"))


_WEAPON_ROWS_CTE = f"""
WITH book AS (SELECT DISTINCT {_sql.book_code()} AS code FROM mo_code_lines
              WHERE contains({_sql.book_desc()}, 'gun') OR contains({_sql.book_desc()}, 'Gun')
                 OR contains({_sql.book_desc()}, 'weapon') OR contains({_sql.book_desc()}, 'Weapon')),
located AS (SELECT incident_id, area_id, reported_at, codes,
                   CAST(lon AS FLOAT) AS lon, CAST(lat AS FLOAT) AS lat
            FROM incident_reports WHERE CAST(lon AS FLOAT) <> 0 AND CAST(lat AS FLOAT) <> 0),
tokens AS (SELECT incident_id, area_id, reported_at, lon, lat, unnest(string_split(codes, ' ')) AS token
           FROM located WHERE codes IS NOT NULL),
wrows AS (SELECT * FROM tokens WHERE token IN (SELECT code FROM book))
"""

WEAPON_INCIDENT_DISTANCE_SQL = _WEAPON_ROWS_CTE + """,
per AS (SELECT incident_id, min((area_id, lon, lat)) AS r FROM wrows GROUP BY incident_id)
SELECT s.division,
       avg(sqrt(pow(CAST(per.r[2] AS DOUBLE) - s.station_lon, 2)
              + pow(CAST(per.r[3] AS DOUBLE) - s.station_lat, 2))) AS avg_distance,
       CAST(count(*) AS BIGINT) AS incidents
FROM per JOIN police_stations s ON per.r[1] = s.area_id
GROUP BY s.division ORDER BY incidents DESC, s.division
"""

WEAPON_INCIDENTS_BY_YEAR_SQL = _WEAPON_ROWS_CTE + f"""
SELECT s.division, {_sql.strict_year('w.reported_at')} AS year,
       CAST(count(DISTINCT w.incident_id) AS BIGINT) AS reports
FROM wrows w JOIN police_stations s ON w.area_id = s.area_id
GROUP BY 1, 2
"""

WEAPON_CLOSURE_RATES_SQL = f"""
WITH book AS (SELECT DISTINCT {_sql.book_code()} AS code FROM mo_code_lines
              WHERE contains({_sql.book_desc()}, 'gun') OR contains({_sql.book_desc()}, 'Gun')
                 OR contains({_sql.book_desc()}, 'weapon') OR contains({_sql.book_desc()}, 'Weapon')),
r AS (SELECT row_number() OVER () AS rid, area_id, codes, {_sql.closed()} AS closed FROM incident_reports),
hit AS (SELECT DISTINCT rid FROM (SELECT rid, unnest(string_split(codes, ' ')) AS token FROM r
                                  WHERE codes IS NOT NULL) WHERE token IN (SELECT code FROM book)),
f AS (SELECT r.area_id, r.closed, hit.rid IS NOT NULL AS weapon FROM r LEFT JOIN hit ON r.rid = hit.rid)
SELECT s.division,
  CAST(count(*) FILTER (WHERE weapon) AS BIGINT) AS weapon_rows,
  CASE WHEN count(*) FILTER (WHERE weapon) > 0
       THEN CAST(sum(closed) FILTER (WHERE weapon) AS DOUBLE) / count(*) FILTER (WHERE weapon) * 100.0 END AS weapon_closed_pct,
  CAST(count(*) FILTER (WHERE NOT weapon) AS BIGINT) AS other_rows,
  CASE WHEN count(*) FILTER (WHERE NOT weapon) > 0
       THEN CAST(sum(closed) FILTER (WHERE NOT weapon) AS DOUBLE) / count(*) FILTER (WHERE NOT weapon) * 100.0 END AS other_closed_pct
FROM f JOIN police_stations s ON f.area_id = s.area_id
GROUP BY s.division
"""

WEAPON_PATTERN_REVIEW_SQL = f"""
WITH book AS (
  SELECT DISTINCT {_sql.book_code()} AS code, {_sql.book_desc()} AS description FROM mo_code_lines WHERE contains(value, ' ')),
judged AS (SELECT *, regexp_matches(description, '{USUAL_PATTERN}') AS usual,
                  regexp_matches(description, '{WHOLE_WORD_PATTERN}') AS whole_word FROM book),
tokens AS (SELECT incident_id, unnest(string_split(codes, ' ')) AS code FROM incident_reports)
SELECT code, description, usual, whole_word, count(DISTINCT incident_id) AS reports
FROM judged LEFT JOIN tokens USING (code) WHERE usual <> whole_word GROUP BY ALL
"""
