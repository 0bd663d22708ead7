"""Allow and block rules for URLs, matched by a sorted sweep over nested intervals.

A rule names a host and the start of a path. It fits its host and all subdomains, if the URL's
path starts with the rule's path; of several fitting rules the longest decides. Hosts are written
with their labels reversed (``org.example.www``), so the hosts that a URL belongs to are the
leading parts of its own key. Below one host, a rule covers the interval of all paths that start
with its own; such intervals are nested or apart. A sweep over the sorted paths and interval ends
therefore needs only a stack: the running number of open intervals is its height, and the rule
last opened at that height is the longest that fits.

A host with very many URLs is swept in several parts, each with its own copy of the host's rules.
The number of parts follows the host's URLs and rules, so the copies are never more than the URLs.

Odd rows: a URL without ``://`` and a NULL URL have an empty host and path, which no rule fits.
Of two rules with the same host and path, the block rule counts. Rules without a host fit nothing.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# URLs of one host that are swept in one part, if its rules are not more.
PART_URLS = 256
START, URL, END = 0, 1, 2


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host (with user and port, if given) and path of a URL."""
    at = F.instr(url, F.lit("://"))
    rest = F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, rule, verdict`` for each distinct ``host, path`` of ``urls`` that a rule fits."""
    named = (rules.where("host <> ''")
             .groupBy(F.array_join(_reversed_labels(F.col("host")), ".").alias("_site"),
                      F.coalesce("path", F.lit("")).alias("_start"), F.concat("host", F.coalesce("path", F.lit(""))).alias("rule"))
             .agg(F.max("verdict").alias("verdict"), F.max(F.size(_reversed_labels(F.col("host")))).alias("_depth")))
    deepest = named.agg(F.max("_depth")).first()[0] or 0
    if not deepest:
        return urls.select("host", "path", F.lit(None).cast("string").alias("rule"),
                           F.lit(None).cast("string").alias("verdict")).limit(0)
    labels = _reversed_labels(F.col("host"))
    site = F.transform(F.sequence(F.lit(1), F.least(F.size("_labels"), F.lit(deepest))),
                       lambda k: F.array_join(F.slice("_labels", F.lit(1), k), "."))
    under = (urls.where("host <> ''").select("host", "path").distinct()
             .select("host", "path", F.slice(labels, 1, deepest).alias("_labels"))
             .select("host", "path", F.explode(site).alias("_site")))
    per_site = (under.groupBy("_site").agg(F.count("*").alias("_urls"))
                .join(named.groupBy("_site").agg(F.count("*").alias("_rules")), "_site")
                .select("_site", F.ceil(F.col("_urls") / F.greatest("_rules", F.lit(PART_URLS)))
                        .cast("int").alias("_parts")))
    key = F.encode("_start", "UTF-8")
    spread = (named.join(per_site, "_site")
              .select("_site", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"),
                      F.explode(F.array(F.struct(F.lit(START).alias("kind"), key.alias("key")),
                                        F.struct(F.lit(END).alias("kind"),
                                                 F.concat(key, F.lit(b"\xff")).alias("key")))).alias("_edge"),
                      F.struct("rule", "verdict").alias("_rule"))
              .select("_site", "_part", "_edge.kind", "_edge.key", "_rule",
                      F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path")))
    met = (under.join(per_site, "_site")
           .select("_site", F.pmod(F.xxhash64("host", "path"), F.col("_parts")).cast("int").alias("_part"),
                   F.lit(URL).alias("kind"), F.encode("path", "UTF-8").alias("key"),
                   F.lit(None).cast("struct<rule:string,verdict:string>").alias("_rule"), "host", "path"))
    step = F.when(F.col("kind") == START, 1).when(F.col("kind") == END, -1).otherwise(0)
    sweep = Window.partitionBy("_site", "_part").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    level = Window.partitionBy("_site", "_part", "_height").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    opened = F.when(F.col("kind") == START, F.col("_rule"))
    found = (spread.unionByName(met).withColumn("_height", F.sum(step).over(sweep))
             .withColumn("_top", F.last(opened, ignorenulls=True).over(level))
             .where((F.col("kind") == URL) & (F.col("_height") > 0)))
    best = F.max(F.struct(F.length("_top.rule").alias("n"), F.length("_site").alias("s"), "_top"))
    return (found.groupBy("host", "path").agg(best.alias("_best"))
            .select("host", "path", "_best._top.rule", "_best._top.verdict"))


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict``; ``rules`` holds ``host, path, verdict``.

    Columns of those four names are replaced. ``rule`` is NULL and the verdict ``otherwise`` where
    no rule fits.
    """
    host, path = url_parts(F.col(url))
    added = ("host", "path", "rule", "verdict")
    own = [F.col(f"`{c}`") for c in pages.columns if c not in added]
    parts = pages.select(*own, host.alias("host"), path.alias("path"))
    hits = match_rules(parts, rules).select(F.col("host").alias("_h"), F.col("path").alias("_p"), "rule", "verdict")
    return (parts.join(hits, (F.col("host") == F.col("_h")) & (F.col("path") == F.col("_p")), "left")
            .select(*own, "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict")))


# Each page with the longest rule that fits its URL, by testing every rule against every page.
URL_VERDICTS_SQL = r"""
WITH rules(host, path, verdict) AS (VALUES
  ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
  ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
rest AS (
  SELECT page_id, CASE WHEN strpos(url, '://') > 0 THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS r
  FROM pages),
parts AS (
  SELECT page_id, translate(regexp_extract(r, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(r, '^[^/?#]*([^?#]*)', 1) AS path
  FROM rest),
fits AS (
  SELECT p.page_id, p.host, p.path, r.host || r.path AS rule, r.verdict,
         row_number() OVER (PARTITION BY p.host, p.path, p.page_id ORDER BY length(r.host || r.path) DESC) AS n
  FROM parts p JOIN rules r ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path))
SELECT p.page_id, p.host, p.path, f.rule, coalesce(f.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN (SELECT * FROM fits WHERE n = 1) f
  ON p.page_id IS NOT DISTINCT FROM f.page_id AND p.host = f.host AND p.path = f.path
"""
