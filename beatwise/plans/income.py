"""Income per capita by ZIP code.

Median household income arrives as text (``$52,341``); every ``$`` and ``,`` is removed and the
rest, ignoring surrounding blanks, is read as a decimal number rounded to a 32-bit float, else
NULL. Income is divided by the average household size of the same ZIP code; a size of 0 gives
NULL. The ZIP tables are small and fixed, so the census side is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.functions.money import parse_amount
from beatwise.functions.numbers import ratio
from beatwise.operators.joins import join_dimension
from beatwise.operators.ranking import dense_rank_all
from beatwise.plans import _sql
from beatwise.schemas import CENSUS_SCHEMA, INCOME_SCHEMA
from beatwise.sources.files import load_table


def parse_income_amounts(income: DataFrame) -> DataFrame:
    """``zip_code, community, median_income, median_income_value`` for every row."""
    return income.select("zip_code", "community", "median_income",
                         parse_amount("median_income").alias("median_income_value"))


def _per_capita(amount, size):
    return ratio(amount, size)


def income_pairs(income: DataFrame, census: DataFrame, census_cols=()) -> DataFrame:
    """Joined (income row, census row) pairs with ``income_per_capita``; repeats multiply."""
    parsed = income.select("zip_code", parse_amount("median_income").alias("amount"))
    joined = join_dimension(parsed, census.select("zip_code", "household_size", *census_cols),
                            "zip_code")
    return joined.withColumn("income_per_capita",
                             _per_capita(F.col("amount"), F.col("household_size")))


def income_per_capita(income: DataFrame, census: DataFrame) -> DataFrame:
    """``zip_code, income_per_capita`` for each ZIP code present in both tables."""
    return income_pairs(income, census).select("zip_code", "income_per_capita")


def income_per_capita_from_files(spark: SparkSession, income_path: str, census_path: str,
                                 fmt: str, null_value: str = "") -> DataFrame:
    """Income per capita read straight from the files, CSV (with header) or Parquet.

    The format is checked before anything is read. Declared schemas keep ZIP codes as integers
    whatever a reader would infer.
    """
    income = load_table(spark, income_path, fmt, INCOME_SCHEMA, null_value)
    census = load_table(spark, census_path, fmt, CENSUS_SCHEMA, null_value)
    return income_per_capita(income, census)


def income_per_capita_ranked(income: DataFrame, census: DataFrame) -> DataFrame:
    """Rows with a known income per capita, dense-ranked highest first over all rows.

    The rank is computed without a single-partition window (see ``dense_rank_all``).
    """
    rows = income_per_capita(income, census).where(F.col("income_per_capita").isNotNull())
    return dense_rank_all(rows, "income_per_capita").select("zip_code", "income_per_capita", "rank")


def population_weighted_income(income: DataFrame, census: DataFrame) -> DataFrame:
    """One row: pairs, population and the population-weighted income per capita."""
    pairs = (income_pairs(income, census, ["total_population"])
             .where(F.col("income_per_capita").isNotNull() & (F.col("total_population") > 0)))
    return pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("total_population").cast("long").alias("population"),
        (F.sum(F.col("income_per_capita") * F.col("total_population"))
         / F.sum("total_population")).alias("weighted_income_per_capita"))


def zip_coverage_reconciliation(income: DataFrame, census: DataFrame) -> DataFrame:
    """Per ZIP code in either table: row counts in each and where it is covered."""
    i = income.groupBy("zip_code").agg(F.count(F.lit(1)).alias("income_rows"))
    c = census.groupBy("zip_code").agg(F.count(F.lit(1)).alias("census_rows"))
    both = i.join(c, "zip_code", "full_outer")
    return both.select(
        "zip_code",
        F.coalesce("income_rows", F.lit(0)).alias("income_rows"),
        F.coalesce("census_rows", F.lit(0)).alias("census_rows"),
        F.when(F.col("income_rows").isNotNull() & F.col("census_rows").isNotNull(), "both")
        .when(F.col("income_rows").isNotNull(), "income_only").otherwise("census_only")
        .alias("coverage"))


PARSE_INCOME_AMOUNTS_SQL = f"""
SELECT zip_code, community, median_income, {_sql.amount()} AS median_income_value
FROM zip_income
"""

INCOME_PER_CAPITA_SQL = f"""
SELECT i.zip_code,
       CASE WHEN c.household_size <> 0 THEN CAST({_sql.amount('i.median_income')} AS DOUBLE)
            / c.household_size END AS income_per_capita
FROM zip_income i JOIN zip_census c ON i.zip_code = c.zip_code
"""

INCOME_PER_CAPITA_RANKED_SQL = f"""
WITH r AS ({INCOME_PER_CAPITA_SQL})
SELECT zip_code, income_per_capita,
       CAST(dense_rank() OVER (ORDER BY income_per_capita DESC) AS INTEGER) AS rank
FROM r WHERE income_per_capita IS NOT NULL
"""

POPULATION_WEIGHTED_INCOME_SQL = f"""
WITH r AS (
  SELECT CASE WHEN c.household_size <> 0 THEN CAST({_sql.amount('i.median_income')} AS DOUBLE)
              / c.household_size END AS ipc, c.total_population AS pop
  FROM zip_income i JOIN zip_census c ON i.zip_code = c.zip_code)
SELECT CAST(count(*) AS BIGINT) AS pairs, CAST(sum(pop) AS BIGINT) AS population,
       sum(ipc * pop) / sum(pop) AS weighted_income_per_capita
FROM r WHERE ipc IS NOT NULL AND pop > 0
"""

ZIP_COVERAGE_RECONCILIATION_SQL = """
WITH i AS (SELECT zip_code, count(*) AS n FROM zip_income GROUP BY zip_code),
     c AS (SELECT zip_code, count(*) AS n FROM zip_census GROUP BY zip_code)
SELECT coalesce(i.zip_code, c.zip_code) AS zip_code,
       CAST(coalesce(i.n, 0) AS BIGINT) AS income_rows, CAST(coalesce(c.n, 0) AS BIGINT) AS census_rows,
       CASE WHEN i.n IS NOT NULL AND c.n IS NOT NULL THEN 'both'
            WHEN i.n IS NOT NULL THEN 'income_only' ELSE 'census_only' END AS coverage
FROM i FULL OUTER JOIN c ON i.zip_code = c.zip_code
"""
