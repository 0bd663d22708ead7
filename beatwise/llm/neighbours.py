"""Nearest neighbours by cosine, found in the order of low-dimensional random projections.

Scaled to length one, the vectors nearest by cosine are the nearest by distance. Each block of
vectors is projected on ``PROJECTED`` random normal directions and indexed by a kd-tree. A query
takes the leaves in the order of their distance from its own projection and computes the exact
cosines of their vectors. The squared projected distance over the squared true one follows a
chi-square distribution, so the search ends when the next leaf is so far that a vector better than
the worst one found would lie closer with a probability of ``SURE``.

Every row is indexed. Rows and queries are split into blocks of bounded size, and each pair of
blocks is searched by its own task; the best of all blocks are then merged per query. Equal vectors
are searched once and give as many neighbours as the query asks for, smallest ids first.

Vectors that are NULL, empty, zero or hold NULL or non-finite components take no part. A query is
compared with vectors of its own length, and not with rows that have its own id.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatwise.llm.near_vectors import usable

PROJECTED, SURE = 12, 0.99
ROWS, QUERIES, LEAF = 2048, 2048, 32


def chi_square_quantile(p: float, degrees: int) -> float:
    """The value below which a chi-square variable with an even number of degrees lies with ``p``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(degrees // 2))
        low, high = (x, high) if 1 - above < p else (low, x)
    return high


class ProjectionIndex:
    """A kd-tree over random projections of vectors of length one."""

    def __init__(self, unit: np.ndarray, seed: int = 0):
        self.unit = unit
        self.directions = np.random.default_rng([seed, unit.shape[1]]).standard_normal((unit.shape[1], PROJECTED))
        self.reach = chi_square_quantile(SURE, PROJECTED)
        points = unit @ self.directions
        self.leaves, open_ = [], [np.arange(len(unit))]
        while open_:
            rows = open_.pop()
            if len(rows) <= LEAF:
                self.leaves.append(rows)
                continue
            widest = np.ptp(points[rows], axis=0).argmax()
            order = rows[np.argsort(points[rows, widest], kind="stable")]
            open_ += [order[:len(order) // 2], order[len(order) // 2:]]
        self.low = np.array([points[r].min(axis=0) for r in self.leaves])
        self.high = np.array([points[r].max(axis=0) for r in self.leaves])

    def nearest(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows of the ``k`` vectors nearest to a query of length one."""
        at = query @ self.directions
        gaps = np.maximum(0, np.maximum(self.low - at, at - self.high))
        gaps = (gaps * gaps).sum(axis=1)
        order = np.argsort(gaps, kind="stable")
        found, cosines = np.empty(0, dtype=np.int64), np.empty(0)
        done, step = 0, 4
        while done < len(order):
            if len(found) == k and gaps[order[done]] > self.reach * max(0.0, 2 - 2 * cosines.min()):
                break
            rows = np.concatenate([self.leaves[leaf] for leaf in order[done:done + step]])
            found, cosines = np.r_[found, rows], np.r_[cosines, self.unit[rows] @ query]
            best = np.argsort(-cosines, kind="stable")[:k]
            found, cosines = found[best], cosines[best]
            done, step = done + step, step * 2
        return found


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _search(k: int):
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for length, own in queries.groupby(queries["embedding"].str.len()):
            others = rows[rows["embedding"].str.len() == length].sort_values("vec_id")
            if others.empty:
                continue
            vectors, place = np.unique(_unit(_matrix(others["embedding"])), axis=0, return_inverse=True)
            ids = others["vec_id"].groupby(place.ravel()).apply(lambda x: x.unique()[:k + 1]).to_list()
            index = ProjectionIndex(vectors)
            for query, unit in zip(own["vec_id"], _unit(_matrix(own["embedding"]))):
                # one vector more than asked for, as the query's own row may be among them
                near = index.nearest(unit, k + 1)
                scores = (vectors[near] * unit).sum(axis=1)
                mine = sorted((-score, other) for row, score in zip(near, scores) for other in ids[row] if other != query)
                found += [(query, other, -score) for score, other in mine[:k]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"})
    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of ``vectors`` nearest to each query.

    Both hold ``vec_id, embedding``; a query id that comes twice is searched with one of its vectors.
    """
    def blocks(table: DataFrame, size: int) -> tuple[DataFrame, int]:
        good = table.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
        return good, max(1, math.ceil(good.count() / size))

    rows, row_blocks = blocks(vectors, ROWS)
    asked, query_blocks = blocks(queries, QUERIES)
    asked = asked.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    def spread(table: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return table.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    pairs = [spread(asked, "q", query_blocks, "r", row_blocks), spread(rows, "r", row_blocks, "q", query_blocks)]
    found = (pairs[0].groupBy("q", "r").cogroup(pairs[1].groupBy("q", "r"))
             .applyInPandas(_search(k), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
