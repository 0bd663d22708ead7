"""Piece ids and decoded texts equal those of the sentencepiece library."""

import os
import random

import pytest
import sentencepiece

from beatwise.llm import jobs, pieces


@pytest.fixture(scope="module")
def model():
    return jobs.piece_model_file()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


PARTS = ["a", "b", "the", " ", "  ", "\n", "\t", "\r", "▁", "é", "日", "本", "\U0001F600", "\x00", "12", "ing", "<s>", "<0x0A>",
         "ﬁ", "͸", "\xa0", " " * 40]


def test_ids_and_texts_of_odd_texts(model, library):
    rng, own = random.Random(1), pieces.PieceModel(model)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(30))) for _ in range(3000)]
    ids = own.encode(texts)
    assert [i.tolist() for i in ids] == library.encode(texts)
    assert [own.decode(i.tolist()) for i in ids] == [library.decode(i) for i in library.encode(texts)]


def test_any_ids_decode_alike(model, library):
    rng, own = random.Random(2), pieces.PieceModel(model)
    for _ in range(3000):
        ids = [rng.randrange(rng.choice([4, 300, 32000])) for _ in range(rng.randrange(8))]
        assert own.decode(ids) == library.decode(ids), ids


@pytest.mark.parametrize("unit", [" ", "\n", "a", "ab", "日", "qzjx", "͸"])
def test_very_long_runs(model, library, unit):
    text = "x" + unit * 100_000 + "y z"
    assert pieces.PieceModel(model).encode([text])[0].tolist() == library.encode(text)


def test_words_are_forgotten_but_not_changed(model, library, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 3)
    own, texts = pieces.PieceModel(model), [f"word{i} and some more, {i * i}" for i in range(50)]
    for text in texts * 2:
        assert own.encode([text])[0].tolist() == library.encode(text)


def test_columns(spark, model, library):
    rows = [(1, None), (2, ""), (2, ""), (3, " a  b "), (None, "zebra é"), (4, "long words " * 20_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string")
    codec = pieces.PieceCodec(spark, model)
    found = docs.select("doc_id", "text", codec.encode("text").alias("own")).select("*", codec.decode("own").alias("back")).collect()
    assert [(r["doc_id"], r["text"]) for r in found] == rows
    assert all(r["own"] == library.encode(r["text"] or "") and r["back"] == (r["text"] or "") for r in found)
    assert docs.limit(0).select(codec.encode("text")).count() == 0
    assert spark.sql("SELECT CAST(NULL AS array<int>) AS ids").select(codec.decode("ids")).first()[0] == ""


def test_stored_documents(spark, library, sf_small, odd_dir):
    from hashlib import sha256
    for folder in (sf_small, odd_dir):
        texts = {}
        for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect():
            texts.setdefault(r["doc_id"], set()).add(r["text"])
        for r in jobs.piece_ids(spark, folder).collect():
            assert any((r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == (
                len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(library.decode(ids).encode()).hexdigest())
                for ids in (library.encode(t or "") for t in texts[r["doc_id"]]))
