"""Near copies among embeddings by Euclidean locality-sensitive hashing.

Vectors are scaled to length one, projected on random normal directions and cut into steps of
``STEP``. ``PROJECTIONS`` such numbers form a bucket, and each vector has a bucket in ``TABLES``
tables. Two vectors with a cosine of 0.9 share a bucket in 99 of 100 cases, closer ones nearly
always, and unrelated ones hardly ever. Vectors that share a bucket are linked if their exact
cosine is at least 0.9. More projections and tables suit tables of many millions of vectors.

Equal vectors are collapsed first. Of buckets with the same members only that of the first table is
compared. A link counts in the first table in which its two vectors share a bucket, and nowhere else:
each bucket adds up the links of its vectors and keeps those that connect something, which give the
components. Large buckets are split into blocks, and each pair of blocks is compared on its own, so no
task holds a whole bucket and pairs are never written out.

Vectors that are NULL, empty, zero or hold NULL or non-finite components link with nothing, and so
do vectors of different lengths. Each row of the table gets a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatwise.operators.graph import connected_components
from beatwise.operators.lineage import cut_lineage

NEAR = 0.9
STEP, PROJECTIONS, TABLES = 2.0, 18, 155
# Vectors of a block: a bucket has up to 32 blocks, and more only where they would pass the larger size.
BLOCK, LARGE_BLOCK = 128, 2048


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


@lru_cache(maxsize=8)
def _projections(length: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Directions and shifts of all tables, and the numbers that make one hash of a table's steps."""
    rng = np.random.default_rng([seed, length])
    return (rng.standard_normal((length, TABLES * PROJECTIONS)), rng.uniform(0, STEP, TABLES * PROJECTIONS),
            rng.integers(0, 2**62, (TABLES, PROJECTIONS)) * 2 + 1, rng.integers(0, 2**62, TABLES))


def buckets(rows: np.ndarray, first: int = 0, last: int = TABLES, seed: int = 0) -> np.ndarray:
    """The bucket of each row in the tables from ``first`` to before ``last``, as 64-bit hashes."""
    directions, shifts, factors, offsets = _projections(rows.shape[1], seed)
    own = slice(first * PROJECTIONS, last * PROJECTIONS)
    steps = np.floor((rows @ directions[:, own] + shifts[own]) / STEP).astype(np.int64)
    return (steps.reshape(-1, last - first, PROJECTIONS) * factors[first:last]).sum(axis=2) + offsets[first:last]


def first_shared(unit: np.ndarray, a: np.ndarray, b: np.ndarray, table: int) -> np.ndarray:
    """Which pairs of rows share no bucket in the tables before ``table``.

    Near vectors mostly share one of the first tables, so few pairs are left after a few of them.
    """
    left, at, width = np.arange(len(a)), 0, 4
    while at < table and len(left):
        stop = min(at + width, table)
        rows, place = np.unique(np.r_[a[left], b[left]], return_inverse=True)
        own = buckets(unit[rows], at, stop)
        left = left[~(own[place[:len(left)]] == own[place[len(left):]]).any(axis=1)]
        at, width = stop, width * 2
    return left


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = np.array(batch.column("embedding").value_lengths())
        for length in np.unique(lengths):
            own = batch.filter(pa.array(lengths == length))
            for at in range(0, len(own), 1000):
                part = own.slice(at, 1000)
                keys = buckets(unit_rows(part.column("embedding")))
                offsets = pa.array(np.arange(len(part) + 1, dtype=np.int32) * TABLES)
                yield pa.RecordBatch.from_arrays(
                    [part.column("first_id"), pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))],
                    names=["first_id", "bucket"])


def _block_pairs(members: DataFrame, vectors: DataFrame) -> DataFrame:
    """Rows of ``members`` (``first_id, tab, key``) with their vectors, once per pair of blocks of the key.

    Buckets with the members of an earlier table's bucket are left out: they hold no new pair.
    """
    prints = [F.sum(F.xxhash64(F.lit(k), "first_id").cast("decimal(20,0)")).alias(f"print{k}") for k in (0, 1)]
    size = F.greatest(F.lit(BLOCK), F.least(F.col("n") / 32, F.lit(LARGE_BLOCK)))
    sizes = (members.groupBy("tab", "key").agg(F.count("*").alias("n"), *prints).where("n > 1")
             .groupBy("n", "print0", "print1").agg(F.min(F.struct("tab", "key")).alias("bucket"))
             .select("bucket.*", F.ceil(F.col("n") / size).cast("int").alias("parts")))
    placed = (members.join(sizes, ["tab", "key"])
              .select("first_id", "tab", "key", F.pmod(F.xxhash64("first_id"), F.col("parts")).cast("int").alias("own"),
                      F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
              .select("first_id", "tab", "key", "own", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high")))
    groups = ["tab", "key", "low", "high"]
    return placed.join(vectors, "first_id").repartition(*groups).sortWithinPartitions(*groups)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Whole groups of sorted rows with the bounds of each group."""
    rest = None
    for batch in chain(batches, [None]):
        if batch is not None:
            rest = batch if rest is None else pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        if rest is None or not len(rest):
            continue
        keys = np.column_stack([rest.column(c).to_numpy(zero_copy_only=False) for c in ("tab", "key", "low", "high")])
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        bounds = np.r_[starts, len(rest)] if batch is None else starts
        if len(bounds) > 1:
            yield rest.slice(0, bounds[-1]), bounds
            rest = rest.slice(bounds[-1])


def _near_pairs(rows: pa.RecordBatch, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of near vectors that meet in each group first; in a pair of blocks only those across it."""
    own, tables = rows.column("own").to_numpy(), rows.column("tab").to_numpy()
    across = rows.column("low").to_numpy() != rows.column("high").to_numpy()
    lengths = np.array(rows.column("embedding").value_lengths())
    for first, last in zip(bounds[:-1], bounds[1:]):
        for length in np.unique(lengths[first:last]) if last - first > 1 else ():
            at = first + np.flatnonzero(lengths[first:last] == length)
            unit = unit_rows(rows.column("embedding").take(pa.array(at)))
            near = np.triu(unit @ unit.T >= NEAR, 1)
            if across[first]:
                near &= own[at][:, None] != own[at][None, :]
            a, b = np.nonzero(near)
            fresh = first_shared(unit, a, b, tables[first])
            if len(fresh):
                yield at[a[fresh]], at[b[fresh]]


def _connecting(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, int]]:
    """Of all links between positions, enough to connect what they connect."""
    label = {k: k for k in np.unique(np.r_[a, b]).tolist()}
    for x, y in zip(a.tolist(), b.tolist()):
        while label[x] != x:
            label[x] = x = label[label[x]]
        while label[y] != y:
            label[y] = y = label[label[y]]
        if x != y:
            label[y] = x
            yield x, y


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect (``src, dst``), and link counts of vectors (``src, near``; no ``dst``)."""
    for rows, bounds in _runs(batches):
        ids, copies = rows.column("first_id").to_numpy(), rows.column("copies").to_numpy()
        count, links = np.zeros(len(rows), dtype=np.int64), []
        for a, b in _near_pairs(rows, bounds):
            np.add.at(count, a, copies[b])
            np.add.at(count, b, copies[a])
            links += _connecting(a, b)
        ends = np.array(links, dtype=np.int64).reshape(-1, 2)
        some = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[ids[ends[:, 0]], ids[some]]),
             pa.concat_arrays([pa.array(ids[ends[:, 1]]), pa.nulls(len(some), pa.int64())]),
             pa.array(np.r_[np.zeros(len(ends), dtype=np.int64), count[some]])], names=["src", "dst", "near"])


def near_vectors(table: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``table`` (``vec_id, embedding``)."""
    identity = [F.xxhash64("embedding").alias("k1"), F.xxhash64(F.lit(1), "embedding").alias("k2")]
    vectors = cut_lineage(table.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).groupBy("embedding")
                          .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
                          .select("first_id", "copies", "embedding", *identity))
    keyed = (vectors.mapInArrow(_hashed, "first_id long, bucket array<long>")
             .select("first_id", F.posexplode("bucket").alias("tab", "key")))
    links = cut_lineage(_block_pairs(cut_lineage(keyed), vectors.select("first_id", "copies", "embedding"))
                        .mapInArrow(_linked, "src long, dst long, near long"))
    groups = connected_components(links.where("dst IS NOT NULL"), "src", "dst", "first_id", "key")
    counts = links.where("dst IS NULL").groupBy(F.col("src").alias("first_id")).agg(F.sum("near").alias("near"))
    known = (vectors.join(groups, "first_id", "left").join(counts, "first_id", "left")
             .select("k1", "k2", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("_links"),
                     F.coalesce("key", "first_id").alias("_component")))
    hit = usable(F.col("embedding")) & F.col("vec_id").isNotNull()
    rows = table.select("vec_id", *[F.when(hit, k).alias(n) for k, n in zip(identity, ("k1", "k2"))])
    component = F.coalesce("_component", "vec_id")
    return (rows.join(known, ["k1", "k2"], "left")
            .select("vec_id", F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))
