"""Aligned tokens against a comparison of all token pairs of each text."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from beatwise.llm import alignment, jobs


@pytest.fixture(scope="module")
def spans():
    """The ids of both tokenizers with the bytes that each token covers."""
    byte_level = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    library = sentencepiece.SentencePieceProcessor(model_proto=jobs.piece_model_file())
    # how byte-level vocabularies write bytes: printable ones as themselves, the others from U+0100 on
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    written = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}

    def cover(ids, spelled):
        at, found = 0, []
        for i in ids:
            token = spelled(i)
            found.append((i, at, at + len(token), token))
            at += len(token)
        return found

    def both(text):
        a = cover(byte_level.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(written[c] for c in byte_level.id_to_token(i)))
        b = cover(library.encode(text), lambda i: bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i)
                  else library.id_to_piece(i).replace("▁", " ").encode())
        whole = (" " + text).encode()
        same = text and b"".join(t for *_, t in a) == whole == b"".join(t for *_, t in b)
        return ([s[:3] for s in a], [s[:3] for s in b]) if same else ([], [])
    return both


def expected(texts, spans):
    tokens = [spans(text or "") for text in texts]
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in tokens]
    count = Counter(pair for own in links for pair in set(own))
    best = defaultdict(int)
    for (i, _), n in count.items():
        best[i] = max(best[i], n)
    for (a, b), own in zip(tokens, links):
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [(",".join(str(i) for i, _, e in a if lo < e <= hi), ",".join(str(i) for i, _, e in b if lo < e <= hi))
                  for lo, hi in zip([0, *cuts], cuts)]
        yield (len(a), len(b), len(groups), len(own), ";".join(map("|".join, groups)),
               sum(count[p] == best[p[0]] for p in own), sum(count[p] for p in own))


def test_links_and_counts(spark, spans, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK", 300)
    rng = random.Random(7)
    parts = ["the ", "nation", "Straße", " ", "   ", "\n", "日本", "\U0001F600", "123", "<|endoftext|>", "unbelievable", "x=1;", "\x00", "▁"]
    texts = ["".join(rng.choices(parts, cum_weights=[*range(10, 140, 10), 131], k=rng.randrange(1, 25))) for _ in range(120)]
    texts += ["", None, "the nation", "the nation", "a▁b", "x" * 500]
    rows = [(i if i % 9 else 9, t, "own") for i, t in enumerate(texts)] + [(None, "the nation", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, chunk string").repartition(3)
    found = alignment.align_tokens(docs, jobs.tokenizer_ranks(), jobs.piece_model_file()).collect()
    want = [(i, *own) for (i, *_), own in zip(rows, expected([t for _, t, _ in rows], spans))]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert alignment.align_tokens(docs.limit(0), jobs.tokenizer_ranks(), jobs.piece_model_file()).count() == 0


def test_gallop_finds_the_first_place_that_is_no_less():
    rng = np.random.default_rng(8)
    for _ in range(200):
        table = np.sort(rng.integers(0, 50, rng.integers(1, 60)))
        low, values = rng.integers(0, len(table) + 1, 20), rng.integers(-2, 55, 20)
        want = [a + np.searchsorted(table[a:], v) for v, a in zip(values, low)]
        assert alignment.gallop(values, table, low).tolist() == want


def test_stored_documents(spark, spans, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).where("length(text) < 1500").select("doc_id", "text")
    rows = docs.collect()
    found = {r["doc_id"]: tuple(r)[1:] for r in alignment.align_tokens(docs, jobs.tokenizer_ranks(), jobs.piece_model_file()).collect()}
    assert found == dict(zip((r["doc_id"] for r in rows), expected([r["text"] for r in rows], spans)))
