"""Packing keeps every token id exactly once and leaves almost no padding."""

import itertools
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from beatwise.llm import jobs
from beatwise.llm.packing import fullest_set, pack_documents, text_encoder, token_ids


@pytest.fixture(scope="module")
def ranks():
    return jobs.tokenizer_ranks()


@pytest.fixture(scope="module")
def whole():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_those_of_the_tokenizer_definition(ranks, whole):
    rng = random.Random(3)
    parts = ["a", "The", " ", "  ", "\n", "\t", "\r", "\x0b", "\x1c", "\x85", "\xa0", chr(0x2003), chr(0x3000), "'s",
             "12", "é", "!", "<|endoftext|>", "word,", chr(0x1F600), "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    for text in texts:
        ids = memoryview(token_ids(text_encoder(ranks), text)).cast("I").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("run", [" ", "\n"])
def test_millions_of_blanks_have_the_same_ids(ranks, whole, run):
    text = f"a{run * 2_000_000}b"
    assert np.frombuffer(token_ids(text_encoder(ranks), text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("run", [" ", "\n", "\u3000", " \n", "a", "-"])
def test_long_runs_have_the_same_ids(ranks, whole, run):
    long = run * 12_000
    for text in (f"a{long}b", f"{long}<|endoftext|>  c", f"a {long}", f"x{long}é{long}\n"):
        assert np.frombuffer(token_ids(text_encoder(ranks), text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_fullest_set_matches_trying_every_set():
    rng = random.Random(4)
    for _ in range(300):
        pieces = [rng.randrange(1, 30) for _ in range(rng.randrange(9))]
        capacity = rng.randrange(60)
        counts = {n: pieces.count(n) for n in pieces}
        best = max(sum(s) for k in range(len(pieces) + 1) for s in itertools.combinations(pieces, k) if sum(s) <= capacity)
        chosen = fullest_set(counts, capacity)
        assert sum(n * c for n, c in chosen.items()) == best
        assert all(0 < c <= counts[n] for n, c in chosen.items())


@pytest.mark.parametrize("capacity", [16, 1024])
def test_pieces_cover_each_document_and_fill_sequences(spark, ranks, whole, capacity):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["one", "two", "three,"], k=rng.choice([0, 3, 40, 700]))), "x") for i in range(150)]
    rows += [(900, None, "x"), (901, "", "x"), (902, "long " * 30_000, "x"), (903, "long " * 5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    packed = pack_documents(docs.repartition(3), ranks, capacity).collect()
    for doc, text, _ in rows:
        own = sorted((r for r in packed if r["doc_id"] == doc), key=lambda r: r["start"])
        ids = b"".join(bytes(r["ids"]) for r in own)
        assert memoryview(ids).cast("I").tolist() == whole.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r["start"] for r in own] == [0, *itertools.accumulate(len(r["ids"]) // 4 for r in own)][:-1]
        assert {r["doc_tokens"] for r in own} == {len(ids) // 4}
    lengths = []
    for _, part in itertools.groupby(sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])), lambda r: r["sequence_id"]):
        end = 0
        for r in part:
            assert r["offset"] == end
            end += len(r["ids"]) // 4
        lengths.append(end)
    assert max(lengths) <= capacity and all(n & n - 1 == 0 for n in lengths)


def test_packing_an_empty_table(spark, ranks):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0
