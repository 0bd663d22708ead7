"""The language model against a plain recursive context tree, and its baseline against counting."""

import math
import os
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatwise.llm import context_tree as ct
from beatwise.llm import jobs


def plain_model(texts):
    """Log10 probability of a text by the definition: recursive weighting at every node."""
    counts = Counter()
    for text in texts:
        data = [0xFF] * ct.DEPTH + list(b" ".join(text.encode().lower().split())) + [0xFF]
        for i in range(ct.DEPTH, len(data)):
            for bit in range(8):
                node = 1 << bit | data[i] >> 8 - bit
                for depth in range(ct.DEPTH + 1):
                    counts[tuple(data[i - depth:i]), node, data[i] >> 7 - bit & 1] += 1
    seen = {(context, node) for context, node, _ in counts}

    def estimate(context, node):
        a, b = counts[context, node, 0], counts[context, node, 1]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def below(context, node):
        return sum(weight((byte, *context), node) for byte in range(256) if ((byte, *context), node) in seen)

    def weight(context, node):
        own = estimate(context, node)
        return own if len(context) == ct.DEPTH else np.logaddexp(own, below(context, node)) - math.log(2)

    def one(context, node, past):
        a, b = counts[context, node, 0], counts[context, node, 1]
        own = (b + 0.5) / (a + b + 1)
        longer = tuple(past[len(past) - len(context) - 1:])
        if len(context) == ct.DEPTH or (longer, node) not in seen:
            return own
        log = estimate(context, node)
        share = math.exp(log - np.logaddexp(log, below(context, node)))
        return share * own + (1 - share) * one(longer, node, past)

    def score(text):
        data = [0xFF] * ct.DEPTH + list(b" ".join(text.encode().lower().split())) + [0xFF]
        total = 0.0
        for i in range(ct.DEPTH, len(data)):
            for bit in range(8):
                p = one((), 1 << bit | data[i] >> 8 - bit, data[i - ct.DEPTH:i])
                total += math.log10(p if data[i] >> 7 - bit & 1 else 1 - p)
        return total
    return score


def test_scores_match_the_definition(spark, monkeypatch):
    monkeypatch.setattr(ct, "CHUNK", 40)
    texts = ["abra cadabra", "Abra  abra", "the cat sat on the mat", "", None, "zebra é", "cad"]
    rows = [(i, t, i % 3 != 2, "own") for i, t in enumerate(texts)] + [(None, "abra", None, "own"), (0, texts[0], True, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean, score string")
    score = plain_model([t or "" for _, t, train, _ in rows if train])
    got = sorted(((r["doc_id"], r["score"]) for r in ct.score_texts(docs).collect()), key=str)
    want = sorted(((i, score(t or "")) for i, t, _, _ in rows), key=str)
    assert [g[0] for g in got] == [w[0] for w in want]
    assert [g[1] for g in got] == pytest.approx([w[1] for w in want], rel=1e-6)
    assert ct.score_texts(docs.limit(0)).count() == 0


def test_evenly_split_contexts_keep_their_weight(spark):
    # after "a", both outcomes of one decision are equally frequent
    texts = ["ab ac bbb", "xab"]
    docs = spark.createDataFrame([(k, t, k == 0) for k, t in enumerate(texts)], "doc_id long, text string, train boolean")
    scores = {r["doc_id"]: r["score"] for r in ct.score_texts(docs).collect()}
    assert scores == pytest.approx({k: plain_model(texts[:1])(t) for k, t in enumerate(texts)}, rel=1e-6)


def test_word_counts_match_counting(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()]
        tokens = [(i, [*re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (t or "").encode())), None]) for i, t in rows]
        held = {i: i is not None and crc32(str(i).encode()) % 10 == 0 or i is None for i, _ in rows}
        counts = Counter(w for i, own in tokens if not held[i] for w in own)
        unit = math.log10(counts.total() + 0.1 * (len(counts) + 1))
        want = [(i, held[i], len(own), sum(counts[w] > 0 for w in own), counts.total(),
                 round(sum(math.log10(counts[w] + 0.1) - unit for w in own), 4)) for i, own in tokens]
        got = [(r["doc_id"], r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 4))
               for r in jobs.text_scores(spark, folder).collect()]
        for a, b in zip(sorted(got, key=str), sorted(want, key=str)):
            assert a[:5] == b[:5] and a[5] == pytest.approx(b[5], abs=0.01)


def test_model_beats_word_counts_on_held_out_texts(spark, sf_medium):
    rows = jobs.text_scores(spark, sf_medium)
    assert rows.count() == spark.read.parquet(os.path.join(sf_medium, "documents.parquet")).count()
    totals = rows.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert 0 > totals[0] > totals[1]


def test_log_gamma():
    x = np.array([0.5, 1.0, 3.7, 1e3, 1e9])
    assert ct.log_gamma(x) == pytest.approx([math.lgamma(v) for v in x], rel=1e-10, abs=1e-10)
