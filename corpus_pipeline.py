"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step before it
left, and the folder of the stored tables. All but the last return documents with the same columns.
``run`` writes each step's result as a Parquet table in the shared folder and reads it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.llm import jobs, lines, mixing, near_copies, packing
from beatwise.operators.lineage import cut_lineage
from beatwise.session import fresh_output_path
from beatwise.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from the stored labels, does not reject."""
    model = jobs.quality_model(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    return docs.where(model.score(F.col("text")) >= 0.5)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share; ``n_chars`` follows the text."""
    types = dict(docs.dtypes)
    left = lines.drop_shared_lines(docs).select(*docs.columns)
    return left.withColumn("n_chars", F.length("text").cast(types["n_chars"])) if "n_chars" in types else left


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents, repeated or sampled so that the sources meet their target weights."""
    sizes = cut_lineage(mixing.document_sizes(docs))
    weights = mixing.cyclic_weights(sizes, jobs.SOURCE_WEIGHTS)
    plan = mixing.mixing_plan(sizes, weights, jobs.MIX_SHARE, jobs.MIX_EPOCHS)
    return mixing.mixed_documents(docs, plan, whole=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of training sequences with their token ids."""
    return packing.pack_documents(docs, jobs.tokenizer_ranks())


STAGES = [
    ("quality", keep_good_documents),
    ("shared_lines", remove_shared_lines),
    ("near_copies", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_output_path(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
