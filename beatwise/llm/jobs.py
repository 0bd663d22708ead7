"""The corpus operators applied to the stored tables, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatwise.llm import (alignment, chats, context_tree, lines, mixing, near_copies, near_vectors,
                          neighbours, packing, periodic, pieces, quality, urls)
from beatwise.operators.lineage import cut_lineage
from beatwise.sources.tables import read_table

# Sources in code-point order weigh 5, 2, 1, 5, 2, 1, ...
SOURCE_WEIGHTS = (5, 2, 1)
# The mix holds one and a half times the words of the corpus, and no source more than twice.
MIX_SHARE, MIX_EPOCHS = 1.5, 2.0
# (host, start of the path, verdict)
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def url_rules(spark: SparkSession, rules=URL_RULES) -> DataFrame:
    named = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in rules]
    return spark.range(1).select(F.inline(F.array(*named)))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    sizes = cut_lineage(mixing.document_sizes(read_table(spark, folder, "documents")))
    weights = mixing.cyclic_weights(sizes, SOURCE_WEIGHTS)
    return mixing.mixed_sizes(sizes, mixing.mixing_plan(sizes, weights, MIX_SHARE, MIX_EPOCHS))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its lines, the shared ones dropped, and a hash of the text that is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return lines.drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                                F.sha2("text", 256).alias("kept_sha256"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged conversation that no longer one starts with, as one training text."""
    return chats.render_conversations(read_table(spark, folder, "conversations"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page with its host and path, the URL rule that decides and the verdict."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return urls.filter_urls(pages, url_rules(spark)).select("page_id", "host", "path", "rule", "verdict")


def fold(doc_id: str, folds: int):
    """The fold a document falls into, fixed by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")), F.lit(0)) % folds


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> quality.QualityModel:
    """The classifier learnt from the stored labels, without those of the held-out fold 1 of 3."""
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 3) != 1)
    return quality.train_quality(docs, labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the probability that it would be labelled good."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality_model(spark, docs, folder)
    return (docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0)))


def tokenizer_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The rank file of a tokenizer in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def piece_model_file(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The SentencePiece model in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number and a hash of its piece ids, and a hash of the text they decode to."""
    codec = pieces.PieceCodec(spark, piece_model_file())
    found = read_table(spark, folder, "documents").select("doc_id", codec.round_trip("text").alias("own"))
    return found.select("doc_id", F.size("own.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("own.ids", ","), 256).alias("ids_sha256"),
                        F.sha2("own.text", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common their pairs are."""
    hashed = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    found = alignment.align_tokens(read_table(spark, folder, "documents"), tokenizer_ranks(), piece_model_file(), hashed)
    return found.withColumnRenamed("groups", "groups_sha256")


def repetition_summary(docs: DataFrame) -> DataFrame:
    """Per document its repeated stretches of words, the most repeated one, and hashes of the whole result."""
    found = periodic.collapse_repetitions(docs)
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    # exact comparison of length / period; the first of equals stays
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    return (found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"),
                         F.concat(F.array_join(listed, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")).alias("listed"), "text")
            .select("doc_id", "n_runs", "most.start", "most.length", "most.period",
                    F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
                    F.sha2("listed", 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    docs = read_table(spark, folder, "documents")
    return packing.pack_documents(docs, tokenizer_ranks()).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the smallest id among its near copies, and whether it is the one to keep."""
    return near_copies.near_copies(read_table(spark, folder, "documents")).drop("text_id")


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding with its number of near ones and the smallest id that links reach."""
    return near_vectors.near_vectors(read_table(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each document under a model learnt from nine of ten documents."""
    held_out = fold("doc_id", 10) == 0
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("train"))
    return context_tree.score_texts(docs).select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known",
                                                 "train_tokens", "base_score", "score")
