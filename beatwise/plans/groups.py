"""Chains of reports at the same address on the same or adjacent days.

Nodes are distinct (report, address, day): the address normalised (trimmed, inner white space
collapsed, upper-cased; empty addresses left out) and the day of occurrence parsed strictly. Two
reports are linked when they have nodes at the same address at most one day apart; groups are the
connected components of that relation.

Linking every pair of reports at an address would grow with the square of a busy address. At
one address, every report on day d is linked to every report on days d-1, d and d+1, so the
reports of a run of consecutive busy days form one block. Each node is therefore attached to its
run (address, first day of the run) and linked to the smallest report of that run, which needs
one edge per node; connected components then merge runs that share a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatwise.functions.dates import parse_report_date
from beatwise.functions.text import normalise_address
from beatwise.operators.graph import connected_components, group_links
from beatwise.operators.lineage import cut_lineage
from beatwise.plans import _sql


def report_nodes(incidents: DataFrame) -> DataFrame:
    """Distinct ``incident_id, address, day`` nodes."""
    return (incidents.select("incident_id", normalise_address("location").alias("address"),
                             parse_report_date("occurred_at").alias("day"))
            .where((F.col("address") != "") & F.col("day").isNotNull())
            .distinct())


def day_runs(nodes: DataFrame) -> DataFrame:
    """``address, day, run_start``: each busy day of an address mapped to the first day of its
    run of consecutive busy days (gaps and islands over distinct days, so a window partition
    holds at most one row per calendar day of an address)."""
    days = nodes.select("address", "day").distinct()
    w = Window.partitionBy("address").orderBy("day")
    island = F.date_sub(F.col("day"), F.row_number().over(w).cast("int"))
    return (days.withColumn("island", island)
            .withColumn("run_start", F.min("day").over(Window.partitionBy("address", "island")))
            .drop("island"))


def linked_incident_groups(incidents: DataFrame) -> DataFrame:
    """``incident_id, group_id, group_size`` for reports in groups of at least two reports;
    ``group_id`` is the smallest report number of the group."""
    nodes = cut_lineage(report_nodes(incidents))
    runs = nodes.join(day_runs(nodes), ["address", "day"]).select("incident_id", "address", "run_start")
    links = group_links(runs.distinct(), "incident_id", ["address", "run_start"])
    labels = connected_components(links, "src", "dst", "incident_id", "group_id")
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("incident_id", "group_id", "group_size")


# The same groups by brute force (all linked pairs, then their transitive closure); quadratic in
# the size of a group, so it suits checking small inputs only.
LINKED_INCIDENT_GROUPS_SQL = f"""
WITH RECURSIVE n AS (
  SELECT DISTINCT incident_id, upper(trim(regexp_replace(location, '\\s+', ' ', 'g'))) AS address,
         {_sql.strict_date('occurred_at')} AS day
  FROM incident_reports),
m AS (SELECT * FROM n WHERE address <> '' AND day IS NOT NULL),
e AS (SELECT DISTINCT a.incident_id AS src, b.incident_id AS dst
      FROM m a JOIN m b ON a.address = b.address AND abs(a.day - b.day) <= 1),
reach(src, dst) AS (SELECT src, dst FROM e UNION SELECT r.src, e.dst FROM reach r JOIN e ON r.dst = e.src),
g AS (SELECT src AS incident_id, min(dst) AS group_id, count(DISTINCT dst) AS group_size FROM reach GROUP BY src)
SELECT incident_id, group_id, CAST(group_size AS BIGINT) AS group_size FROM g WHERE group_size >= 2
"""
