"""The whole pipeline on the stored tables."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from beatwise.llm import jobs, mixing


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_stages_keep_columns_and_pack_everything(spark, request, folder):
    folder = request.getfixturevalue(folder)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        if name != "mixing":
            docs = docs.persist()
            assert 0 < docs.count() <= before, name
            before = docs.count()
    packed = corpus_pipeline.run(spark, folder)
    ends = packed.groupBy("sequence_id").agg((F.sum(F.length("ids")) / 4).alias("n"), F.max("offset").alias("last"))
    assert packed.count() > 0 and ends.where("n > 1024 OR last >= n").count() == 0


def test_empty_documents(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf_small).count() == 0


def test_mixing_never_cuts_a_text(spark):
    # made-up documents; many have no id, or the same one
    rows = [(k if k % 3 == 0 else 7 if k % 3 == 1 else None, " ".join(f"w{k}x{n}" for n in range(5 + k)), "abc"[k % 7 % 3])
            for k in range(90)]
    rows += [(None, "the same words without an id", "d")] * 40
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = [tuple(r) for r in corpus_pipeline.mix_sources(spark, docs, "").collect()]
    assert set(mixed) <= set(rows) and {r[2] for r in mixed} == set("abcd")
    sizes = mixing.document_sizes(docs).persist()
    plan = mixing.mixing_plan(sizes, mixing.cyclic_weights(sizes, jobs.SOURCE_WEIGHTS), jobs.MIX_SHARE, jobs.MIX_EPOCHS)
    for source in plan.where("source <> 'd'").collect():
        words = sum(len(text.split()) for _, text, s in mixed if s == source["source"])
        assert -1 < words - source["target"] < 95
