"""The quality classifier on held-out labels and on tables that give it little to learn from."""

import os

import pytest
from pyspark.sql import functions as F

from beatwise.llm import jobs, quality


def test_held_out_accuracy(spark, sf_medium):
    labels = spark.read.parquet(os.path.join(sf_medium, "labels.parquet"))
    scored = jobs.quality_scores(spark, sf_medium)
    assert scored.count() == spark.read.parquet(os.path.join(sf_medium, "documents.parquet")).count()
    rates = {r["quality"]: r["rate"] for r in scored.where("held_out").join(labels, "doc_id").groupBy("quality")
             .agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("rate")).collect()}
    assert rates[1] > 0.95 and rates[0] > 0.8


def test_odd_tables(spark, odd_dir):
    rows = jobs.quality_scores(spark, odd_dir).collect()
    assert rows and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1), (2, None)], 1.0), ([(1, 0)], 0.0), ([(8, 0), (9, 1)], 0.5)])
def test_without_examples_of_both_labels(spark, labels, score):
    docs = spark.createDataFrame([(1, "text", 3), (2, None, 3), (3, "", 3)], "doc_id long, text string, score int")
    model = quality.train_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    got = [r[0] for r in docs.select(model.score(F.col("text"))).collect()]
    assert got == pytest.approx([score] * 3, abs=1e-9)
    assert docs.limit(0).select(model.score(F.col("text"))).count() == 0


def test_few_examples_still_tell_texts_apart(spark):
    good, bad = "the plain words of a calm sentence. ", "BUY!! NOW!! $$$ CHEAP!! "
    docs = spark.createDataFrame([(i, (bad if i % 2 else good) * (1 + i % 5)) for i in range(40)], "doc_id long, text string")
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    scores = quality.train_quality(docs, labels).scores([good * 3, bad * 3, None])
    assert scores[0] > 0.9 > 0.1 > scores[1] and 0 <= scores[2] <= 1
