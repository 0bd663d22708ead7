"""Near copies and nearest neighbours among vectors, against comparing all pairs in double precision."""

import os
from collections import Counter

import numpy as np
import pytest

from beatwise.llm import jobs, near_vectors, neighbours

SCHEMA = "vec_id long, embedding array<float>, first_id string"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: groups with cosines around 0.9, a chain, equal and scaled ones, and unusable ones."""
    rng = np.random.default_rng(13)
    vectors = []
    for spread in (0.02, 0.05, 0.08):
        for centre in rng.standard_normal((6, 24)):
            vectors += list(centre + spread * np.linalg.norm(centre) * rng.standard_normal((12, 24)))
    turn = np.linspace(0, 3, 12)
    vectors += [np.r_[np.cos(t), np.sin(t), np.zeros(22)] for t in turn]
    vectors += [vectors[0], vectors[0], 3 * vectors[0]] + list(rng.standard_normal((60, 24)))
    found = [[float(np.float32(x)) for x in v] for v in vectors]
    found += [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [1.0] * 23, found[5][:8], found[5][:8]]
    return [(k * 7 % 1009, v, "own") for k, v in enumerate(found)]


def usable(vector):
    return bool(vector) and all(x is not None and np.isfinite(x) for x in vector) and any(vector)


def cosine(a, b):
    a, b = np.array(a), np.array(b)
    return a @ b / np.sqrt((a @ a) * (b @ b)) if len(a) == len(b) else -2.0


def expected_groups(rows):
    links, label = Counter(), {i: i for i, *_ in rows}
    good = [(i, v) for i, v, *_ in rows if usable(v)]
    for k, (i, a) in enumerate(good):
        for j, b in good[:k]:
            if cosine(a, b) >= 0.9:
                links.update([i, j])
                low, high = sorted((label[i], label[j]))
                label = {n: low if x == high else x for n, x in label.items()} if low != high else label
    return {i: (links[i], label[i], label[i] == i) for i, *_ in rows}


@pytest.mark.parametrize("block", [128, 5])
def test_near_vectors_match_all_pairs(spark, rows, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    table = spark.createDataFrame(rows, SCHEMA)
    found = {r["vec_id"]: tuple(r)[1:] for r in near_vectors.near_vectors(table).collect()}
    want = expected_groups(rows)
    assert found.keys() == want.keys()
    # pairs right at the limit can miss all tables; a link is never invented
    assert sum(n for n, *_ in found.values()) >= 0.99 * sum(n for n, *_ in want.values())
    assert all(found[i][0] <= want[i][0] for i in want) and sum(found[i][1:] != want[i][1:] for i in want) <= 2
    assert near_vectors.near_vectors(table.limit(0)).count() == 0


def test_repeated_and_missing_ids(spark):
    rows = [(1, [1.0, 2.0], ""), (1, [1.0, 2.0], ""), (2, [2.0, 4.0], ""), (None, [1.0, 2.0], ""), (3, None, "")]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (None, 0, None, True), (3, 0, 3, True)], key=str)


def recall(found, rows, queries, k):
    good = [(i, v) for i, v, *_ in rows if usable(v)]
    hits = total = 0
    for query, own in queries:
        scores = sorted((-cosine(own, v), i) for i, v in good if i != query and len(v) == len(own))[:k]
        mine = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, len(scores) + 1))
        assert [(-r["score"], r["vec_id"]) for r in mine] == sorted((-r["score"], r["vec_id"]) for r in mine)
        for r in mine:
            assert r["score"] == pytest.approx(cosine(own, dict(good)[r["vec_id"]]), abs=1e-9)
        total += len(scores)
        hits += sum(r["score"] >= -scores[-1][0] - 1e-9 for r in mine)
    return hits / total


@pytest.mark.parametrize("block", [2048, 40])
def test_neighbours_match_all_pairs(spark, rows, monkeypatch, block):
    monkeypatch.setattr(neighbours, "ROWS", block)
    monkeypatch.setattr(neighbours, "QUERIES", block)
    table = spark.createDataFrame(rows, SCHEMA)
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 5 = 0"), 5).collect()
    queries = [(i, v) for i, v, *_ in rows if i % 5 == 0 and usable(v)]
    assert {r["query_id"] for r in found} == {i for i, _ in queries}
    assert recall(found, rows, queries, 5) >= 0.95
    assert neighbours.nearest_neighbours(table.limit(0), table, 5).count() == 0


def test_stored_embeddings(spark, sf_small):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(sf_small, "embeddings.parquet")).select("vec_id", "embedding").collect()]
    queries = [(i, v) for i, v in rows if i % 50 == 0 and usable(v)]
    assert recall(jobs.nearest_embeddings(spark, sf_small).collect(), rows, queries, 5) >= 0.9
