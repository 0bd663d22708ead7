"""Generic operators on small made-up tables."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from beatwise.operators import aggregates, ranking
from beatwise.operators.joins import bounded_rows, broadcast_if_bounded, join_cast_key
from beatwise.operators.quantiles import exact_quantiles
from beatwise.operators.sql import register_views, run_sql
from beatwise.sources.files import scan_csv


def test_size_checked_broadcast(spark):
    small = spark.range(5)
    assert bounded_rows(small, 5) and not bounded_rows(small, 4)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        small.join(broadcast_if_bounded(spark.range(3), 10), "id").explain()
    assert "Broadcast" in out.getvalue()
    assert spark.range(50).join(broadcast_if_bounded(spark.range(40), 10), "id").count() == 40


def test_join_cast_key_drops_bad_keys(spark):
    left = spark.createDataFrame([("1", "a"), ("x", "b"), (None, "c")], "k string, v string")
    right = spark.createDataFrame([(1, "one")], "k2 int, w string")
    assert [tuple(r) for r in join_cast_key(left, right, "k", "k2").select("v", "w").collect()] == [("a", "one")]


def test_counts_rates_first_and_mean(spark):
    df = spark.createDataFrame([("a", 1, 2.0), ("a", 0, None), ("b", 1, 4.0)], "k string, f int, v double")
    assert sorted(map(tuple, aggregates.count_by(df, "k").collect())) == [("a", 2), ("b", 1)]
    rates = {r["k"]: r["closed_rate_pct"] for r in aggregates.rate_by(df, "k", "f").collect()}
    assert rates == {"a": 50.0, "b": 100.0}
    mc = {r["k"]: (r["m"], r["n"]) for r in aggregates.mean_count_by(df, "k", "v", "m", "n").collect()}
    assert mc == {"a": (2.0, 2), "b": (4.0, 1)}
    assert aggregates.first_per_key(df, "k", ["f"]).count() == 2
    ordered = {r["k"]: (r["f"], r["v"]) for r in aggregates.first_per_key(df, "k", ["f", "v"], order_by="f").collect()}
    assert ordered == {"a": (0, None), "b": (1, 4.0)}


def test_ranks_with_ties(spark):
    df = spark.createDataFrame([("g", "a", 3), ("g", "b", 3), ("g", "c", 2), ("g", "d", 1), ("h", "e", 5)],
                               "g string, n string, v int")
    dense = sorted(map(tuple, ranking.top_n_with_ties(df, "g", [F.col("v").desc()], 2).collect()))
    assert dense == [("g", "a", 3, 1), ("g", "b", 3, 1), ("g", "c", 2, 2), ("h", "e", 5, 1)]
    strict = sorted(map(tuple, ranking.top_n_strict(df, "g", [F.col("v").desc(), "n"], 2).collect()))
    assert strict == [("g", "a", 3, 1), ("g", "b", 3, 2), ("h", "e", 5, 1)]
    glob = sorted(map(tuple, ranking.global_top_n_with_ties(df, "v", 2, materialize=False)
                      .select("n", "v", "rank").collect()))
    assert glob == [("a", 3, 2), ("b", 3, 2), ("e", 5, 1)]
    assert [r["n"] for r in ranking.sort_desc(df, "v", "n").collect()] == ["e", "a", "b", "c", "d"]
    assert ranking.head_rows(df, ["n"], 2).count() == 2


def test_exact_quantiles_positions(spark):
    df = spark.createDataFrame([("a", v) for v in [1, 2, 3, 4]] + [("b", 7)], "g string, v int")
    got = {r["g"]: (r["n"], r["q1"], r["median"], r["q3"])
           for r in exact_quantiles(df, "g", "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}).collect()}
    assert got == {"a": (4, 1, 2, 3), "b": (1, 7, 7, 7)}


def test_views_and_parameters(spark):
    register_views({"made_up_numbers": spark.range(10)})
    assert run_sql(spark, "SELECT count(*) FROM made_up_numbers WHERE id < :n", {"n": 4}).first()[0] == 4


def test_csv_header_check_is_opt_in(spark, scratch):
    path = f"{scratch}/h.csv"
    with open(path, "w") as fh:
        fh.write("a,b\n1,2\n")
    by_position = scan_csv(spark, path, schema=spark.createDataFrame([], "x int, y int").schema)
    assert [tuple(r) for r in by_position.collect()] == [(1, 2)]
    with pytest.raises(Exception):
        scan_csv(spark, path, schema=spark.createDataFrame([], "x int, y int").schema,
                 check_header=True).collect()


def test_dense_rank_all_matches_window(spark):
    from pyspark.sql import Window
    rows = [(i, None if v is None else float(v))
            for i, v in enumerate([5, 3, 3, 9, 1, 5, 7, 7, 7, 2, 0, None, 8, 8, 4])]
    df = spark.createDataFrame(rows, "id int, v double")
    want = {r["id"]: r["rank"] for r in df.where("v IS NOT NULL").withColumn(
        "rank", F.dense_rank().over(Window.orderBy(F.col("v").desc()))).collect()}
    for parts in (1, 3, 7, 40):
        got = {r["id"]: r["rank"] for r in ranking.dense_rank_all(df, "v", partitions=parts).collect()}
        assert got == want


def test_rows_and_distinct_counts(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("a", None), ("b", None)], "k string, id long")
    got = {r["k"]: (r["rows"], r["reports"]) for r in aggregates.rows_and_distinct(df, "k", "id").collect()}
    assert got == {"a": (4, 2), "b": (1, 0)}
    assert dict(aggregates.rows_and_distinct(df, "k", "id").dtypes) == {"k": "string", "rows": "bigint", "reports": "bigint"}
