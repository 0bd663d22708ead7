"""Jobs that write tables: the merged current table and the validated/quarantine tables."""

import os
from collections import Counter

from pyspark.sql import functions as F

from beatwise.plans import quality, revisions
from beatwise.sources import tables as t


def test_merge_is_idempotent_and_newest_wins(spark, odd_dir, scratch):
    inc, rev = t.incidents(spark, odd_dir), t.revisions(spark, odd_dir)
    path = f"{scratch}/current"
    first = Counter(tuple(r) for r in revisions.merge_report_revisions(inc, rev, path).collect())
    second = Counter(tuple(r) for r in revisions.merge_report_revisions(inc, rev, path).collect())
    assert first == second
    current = spark.read.parquet(path)
    assert current.count() == current.select("incident_id").distinct().count()
    ids = inc.select("incident_id").union(rev.select("incident_id")).distinct().count()
    assert current.count() == ids
    latest = rev.groupBy("incident_id").agg(F.max("extracted_at").alias("m"))
    joined = current.where("source = 'revision'").join(latest, "incident_id")
    assert joined.where(F.col("extracted_at") != F.col("m")).count() == 0
    assert current.where("source = 'base'").join(latest, "incident_id").count() == 0


def test_only_rows_with_copies_are_grouped_by_all_columns(spark, monkeypatch):
    rows = [(1, None, 0.0), (1, None, -0.0), (2, "a", None), (3, None, float("nan")), (3, None, float("nan")), (3, "b", 1.0)]
    stored = []
    monkeypatch.setattr(quality, "cut_lineage", lambda df: stored.append(df) or df)
    found = quality.distinct_rows_with_copies(spark.createDataFrame(rows, "k int, name string, x double"))
    assert sorted((r["k"], r["name"] or "", r["copies"]) for r in found.collect()) == [(1, "", 2), (2, "a", 1), (3, "", 2), (3, "b", 1)]
    assert [df.where("_again").count() for df in stored] == [4]


def test_failing_and_repeated_rows_are_read_apart_from_the_others(spark, odd_dir):
    rows = quality.classify_rows(t.incidents(spark, odd_dir), t.stations(spark, odd_dir))

    def tables(condition):
        return {os.path.dirname(file) for file in rows.where(condition).inputFiles()}

    assert len(tables("true")) == 2
    assert len(tables("outcome <> 'valid'")) == 1 and tables("copies > 1") == tables("outcome <> 'valid'")
