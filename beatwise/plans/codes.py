"""Modus-operandi codes: the code book, token usage, co-occurrence and frequent code sets.

Tokens are the pieces of a report's code string split at every single blank, compared exactly
(no trimming or zero padding). The code book is small and fixed and is broadcast after a size
check; token tables grow with the incident data and are aggregated with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatwise.functions.text import book_code
from beatwise.operators.aggregates import rows_and_distinct
from beatwise.operators.joins import broadcast_if_bounded, join_dimension
from beatwise.operators.lineage import cut_lineage
from beatwise.operators.ranking import global_top_n_with_ties
from beatwise.operators.tokens import (code_descriptions, code_sets, explode_codes,
                                       parse_code_book)
from beatwise.plans import _sql


def explode_incident_codes(incidents: DataFrame) -> DataFrame:
    """``incident_id, position, code``: one row per token, empty tokens included."""
    return explode_codes(incidents, keep=("incident_id",), with_position=True)


def tokens(incidents: DataFrame, keep=("incident_id",)) -> DataFrame:
    """Non-empty tokens of every row, repeats included."""
    return explode_codes(incidents, keep=keep, drop_empty=True)


def top_mo_codes(incidents: DataFrame, code_lines: DataFrame, n: int = 20) -> DataFrame:
    """The n most-reported codes (distinct reports, dense rank, ties kept) with descriptions."""
    per_code = (code_sets(incidents).groupBy("code")
                .agg(F.count(F.lit(1)).alias("reports")))
    top = global_top_n_with_ties(per_code, "reports", n)
    desc = code_descriptions(parse_code_book(code_lines))
    return (join_dimension(top, desc, "code", "left")
            .select("code", "description", "reports", F.col("rank").cast("int")))


def unknown_mo_codes(incidents: DataFrame, code_lines: DataFrame) -> DataFrame:
    """Tokens that no code-book line defines, with occurrences and distinct reports."""
    book = (code_lines.select(book_code("value").alias("code")).where(F.col("code") != "")
            .distinct())
    unknown = tokens(incidents).join(broadcast_if_bounded(book), "code", "left_anti")
    return rows_and_distinct(unknown, "code", "incident_id", rows="occurrences")


def number_key(code) -> Column:
    """A code of digits as a whole number of any length, written without leading zeros; else NULL."""
    return F.when(F.col(code).rlike(r"^[0-9]+\z"), F.regexp_replace(code, "^0+(?=[0-9])", ""))


def repaired_mo_codes(incidents: DataFrame, code_lines: DataFrame) -> DataFrame:
    """Tokens that no code-book line defines as text, but as a number, with the codes they stand for.

    Tokens are counted before they are matched, so each different one is compared once.
    """
    book = code_lines.select(book_code("value").alias("code")).distinct()
    counted = rows_and_distinct(tokens(incidents), "code", "incident_id", rows="occurrences").withColumnRenamed("code", "token")
    undefined = join_dimension(counted, book, F.col("token") == F.col("code"), "left_anti")
    return (join_dimension(undefined.withColumn("_number", number_key("token")), book.withColumn("_number", number_key("code")), "_number")
            .select("token", "code", "occurrences", "reports"))


def code_book_conflicts(code_lines: DataFrame) -> DataFrame:
    """Codes listed on two or more lines, with their distinct trimmed descriptions."""
    book = code_lines.select(
        book_code("value").alias("code"),
        F.trim(F.get(F.split("value", " ", 2), 1)).alias("description"))
    return (book.where(F.col("code") != "").groupBy("code")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("description").alias("descriptions"))
            .where(F.col("lines") >= 2)
            .withColumn("conflicting", F.col("descriptions") > 1))


def approx_top_codes(incidents: DataFrame, share: float = 0.01) -> DataFrame:
    """Codes making up at least ``share`` of all token occurrences, with their counts.

    Counting per code is a partial-aggregated group-by whose output is bounded by the code
    vocabulary, so the counts are exact at no extra cost; they satisfy any approximation bound.
    """
    per_code = cut_lineage(
        tokens(incidents).groupBy("code").agg(F.count(F.lit(1)).alias("approx_occurrences")))
    total = per_code.agg(F.sum("approx_occurrences")).first()[0] or 0
    return per_code.where(F.col("approx_occurrences") >= F.lit(total) * F.lit(share))


def approx_distinct_codes_by_division(incidents: DataFrame, stations: DataFrame,
                                      rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-empty tokens per division (bounded memory)."""
    rows = tokens(incidents, keep=("area_id",))
    joined = join_dimension(rows, stations.select("area_id", "division"), "area_id")
    return joined.groupBy("division").agg(
        F.approx_count_distinct("code", rsd).cast("long").alias("approx_codes"))


def mo_code_pairs(incidents: DataFrame, n: int = 50, seed_codes: int = 100) -> DataFrame:
    """Pairs of different codes on the same report: top n counts (dense rank, ties kept).

    A pair is on at most as many reports as its rarer code, so pairs with at least t reports
    involve only codes with at least t reports. The pairs are first counted among codes whose
    own count reaches a threshold t (taken from the ``seed_codes``-th most reported code); when
    that yields n distinct counts of at least t the answer is exact, otherwise t is lowered,
    down to 1 where nothing is pruned. The pair self-join is keyed by report.
    """
    sets = cut_lineage(code_sets(incidents))
    per_code = cut_lineage(sets.groupBy("code").agg(F.count(F.lit(1)).alias("reports")))
    seed = (per_code.orderBy(F.col("reports").desc()).limit(seed_codes)
            .agg(F.min("reports")).first()[0])
    threshold = int(seed or 1)
    while True:
        keep = per_code.where(F.col("reports") >= threshold).select("code")
        restricted = sets.join(broadcast_if_bounded(keep), "code", "left_semi")
        a = restricted.select("incident_id", F.col("code").alias("code_a"))
        b = restricted.select("incident_id", F.col("code").alias("code_b"))
        pairs = (a.join(b, "incident_id").where(F.col("code_a") < F.col("code_b"))
                 .groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("reports"))
                 .where(F.col("reports") >= threshold))
        top = cut_lineage(global_top_n_with_ties(pairs, "reports", n, materialize=True))
        found = top.agg(F.max("rank")).first()[0] or 0
        if found >= n or threshold <= 1:
            return top.select("code_a", "code_b", "reports", F.col("rank").cast("int"))
        threshold = max(1, threshold // 4)


# Code sets of reports in one partition while frequent sets are mined: each is held in memory there.
SETS_PER_PARTITION = 100_000


def frequent_code_sets(incidents: DataFrame, min_share: float = 0.01,
                       partitions: int | None = None) -> DataFrame:
    """Every code set held by at least ``min_share`` of coded reports (FP-growth).

    Each report contributes the set of its distinct non-empty tokens over all its rows. Spark's
    parallel FP-growth mines the sets; the support threshold is then re-applied exactly.
    """
    from pyspark.ml.fpm import FPGrowth

    baskets = (code_sets(incidents).groupBy("incident_id")
               .agg(F.collect_set("code").alias("items")))
    baskets = cut_lineage(baskets)
    n_reports = baskets.count()
    if n_reports == 0:
        spark = incidents.sparkSession
        return spark.createDataFrame([], "codes array<string>, size int, reports bigint, support double")
    fp = FPGrowth(itemsCol="items", minSupport=min_share * (1 - 1e-9), minConfidence=1.0)
    if partitions:
        fp = fp.setNumPartitions(partitions)
    spread = baskets.repartition(8 + n_reports // SETS_PER_PARTITION, "incident_id")
    sets = fp.fit(spread).freqItemsets
    return (sets.where(F.col("freq") >= F.lit(min_share) * F.lit(n_reports))
            .select(F.array_sort("items").alias("codes"), F.size("items").alias("size"),
                    F.col("freq").cast("long").alias("reports"),
                    (F.col("freq") / F.lit(n_reports)).alias("support")))


PARSE_CODE_BOOK_SQL = f"""
SELECT value, {_sql.book_code()} AS code, {_sql.book_desc()} AS description FROM mo_code_lines
"""

EXPLODE_INCIDENT_CODES_SQL = """
SELECT incident_id, CAST(generate_subscripts(string_split(codes, ' '), 1) AS INTEGER) AS position,
       unnest(string_split(codes, ' ')) AS code
FROM incident_reports WHERE codes IS NOT NULL
"""

_TOKENS_CTE = """
WITH tok AS (SELECT incident_id, area_id, unnest(string_split(codes, ' ')) AS code
             FROM incident_reports WHERE codes IS NOT NULL),
t AS (SELECT * FROM tok WHERE code <> '')
"""

TOP_MO_CODES_SQL = _TOKENS_CTE + f""",
book AS (SELECT {_sql.book_code()} AS code, min({_sql.book_desc()}) AS description
         FROM mo_code_lines GROUP BY 1),
per AS (SELECT code, CAST(count(DISTINCT incident_id) AS BIGINT) AS reports FROM t GROUP BY code),
ranked AS (SELECT *, CAST(dense_rank() OVER (ORDER BY reports DESC) AS INTEGER) AS rank FROM per)
SELECT r.code, b.description, r.reports, r.rank FROM ranked r LEFT JOIN book b ON r.code = b.code
WHERE r.rank <= 20
"""

UNKNOWN_MO_CODES_SQL = _TOKENS_CTE + f""",
book AS (SELECT DISTINCT {_sql.book_code()} AS code FROM mo_code_lines)
SELECT code, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT incident_id) AS BIGINT) AS reports
FROM t WHERE code NOT IN (SELECT code FROM book WHERE code <> '') GROUP BY code
"""

CODE_BOOK_CONFLICTS_SQL = f"""
WITH b AS (SELECT {_sql.book_code()} AS code, trim({_sql.book_desc()}) AS description FROM mo_code_lines)
SELECT code, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT description) AS BIGINT) AS descriptions,
       count(DISTINCT description) > 1 AS conflicting
FROM b WHERE code <> '' GROUP BY code HAVING count(*) >= 2
"""

MO_CODE_PAIRS_SQL = _TOKENS_CTE + """,
s AS (SELECT DISTINCT incident_id, code FROM t),
p AS (SELECT a.code AS code_a, b.code AS code_b, CAST(count(*) AS BIGINT) AS reports
      FROM s a JOIN s b ON a.incident_id = b.incident_id AND a.code < b.code GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (ORDER BY reports DESC) AS INTEGER) AS rank FROM p)
SELECT * FROM r WHERE rank <= 50
"""

REPAIRED_MO_CODES_SQL = f"""
WITH tokens AS (SELECT incident_id, unnest(string_split(codes, ' ')) AS token FROM incident_reports),
book AS (SELECT DISTINCT {_sql.book_code()} AS code FROM mo_code_lines)
SELECT token, code, count(*) AS occurrences, count(DISTINCT incident_id) AS reports
FROM tokens JOIN book ON regexp_full_match(token, '[0-9]+') AND regexp_full_match(code, '[0-9]+')
  AND lpad(token, 200, '0') = lpad(code, 200, '0')
WHERE token NOT IN (SELECT code FROM book) GROUP BY token, code
"""
