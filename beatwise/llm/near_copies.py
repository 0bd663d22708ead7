"""Near copies of documents by Order MinHash and banded alignment.

Two texts are near copies when an alignment matches at least 80% of the longer one's words, in order and
within a band around the diagonal. So are texts that share 80% of their different five-word runs, most
of them in the same order, such as a text and the same text pasted twice.

A sketch samples, for each of ``TABLES`` hash functions, the ``SAMPLED`` smallest five-word runs labelled
with their occurrence, and hashes them in text order. Texts with equal sketches in any table are
candidates. In a short text one changed word breaks most five-word runs, so short texts are also sketched
from runs of two words. A text with repeated runs is sketched once more from the first occurrence of each.

Exact copies are joined by their hash first and count as one text. Candidates form clusters by
connected components over the sketches, so each text is sent once and not once per table. Within a
cluster, matrix products count the words and runs that all pairs share; an alignment can't match more
words than a pair shares, so only pairs above the limit are aligned, and only while they are not yet
connected. Large clusters are split into blocks and every pair of blocks is a group of its own: no group
grows with the cluster, and only links that connect something are returned. The work of a cluster still
grows with the square of its different texts.

Odd rows: NULL is an empty text and all texts without words are copies; texts under five words are
one run. Different texts with the same id are grouped each on its own, so a copy of one says nothing
about the others; rows without an id link with nothing and are kept.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatwise.llm.words import mix, shingles, word_hashes
from beatwise.operators.graph import connected_components, group_links
from beatwise.operators.joins import broadcast_if_bounded
from beatwise.operators.lineage import cut_lineage

RUN, SIMILAR = 5, 0.8
# With one word in twenty changed, texts share 63% of their runs: four sampled runs agree in one table in
# six, and 32 tables miss 4 pairs in 1,000.
SAMPLED, TABLES = 4, 32
# Texts of up to SHORT runs are also sketched from shorter runs.
SHORT, SHORT_RUN, SHORT_SAMPLED, SHORT_TABLES = 40, 2, 3, 16
SEEDS = mix(np.arange(1, TABLES + SHORT_TABLES + 1, dtype=np.uint64))
# Texts per block of a large cluster, and runs compared in one matrix product.
BLOCK, COLUMNS = 128, 8192
LARGEST = np.iinfo(np.uint64).max


def different_runs(runs: np.ndarray) -> np.ndarray:
    """The first occurrence of each run, in order."""
    ranked = np.sort(runs)
    if (ranked[1:] != ranked[:-1]).all():
        return runs
    return runs[np.sort(np.unique(runs, return_index=True)[1])]


def labelled(runs: np.ndarray) -> np.ndarray:
    """Runs told apart by how often each has occurred before; first occurrences stay as they are."""
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    new = np.r_[True, ranked[1:] != ranked[:-1]]
    if new.all():
        return runs
    first = np.flatnonzero(new)
    seen = np.empty(len(runs), dtype=np.uint64)
    seen[order] = np.arange(len(runs)) - np.repeat(first, np.diff(np.r_[first, len(runs)]))
    return runs ^ mix(seen * np.uint64(0xA24BAED4963EE407))


def smallest(ranks: np.ndarray, count: int) -> np.ndarray:
    """The places of the ``count`` smallest ranks of each row, in order; ``ranks`` is overwritten.

    For a few of them, one quick search each takes less time than a partition of the whole row.
    """
    places, row = np.empty((len(ranks), count), dtype=np.intp), np.arange(len(ranks))
    for k in range(count):
        places[:, k] = ranks.argmin(axis=1)
        ranks[row, places[:, k]] = LARGEST
    places.sort(axis=1)
    return places


def table_keys(runs: np.ndarray, sampled: int, seeds: np.ndarray) -> np.ndarray:
    """One hash per seed of the runs it samples, in their order."""
    if len(runs) > sampled:
        step = max(1, 32_768 // len(runs))  # tables at a time, so that the ranks of long texts stay in the cache
        chosen = runs[np.concatenate([smallest(mix(runs ^ seeds[at:at + step, None]), sampled) for at in range(0, len(seeds), step)])]
    else:
        chosen = np.broadcast_to(runs, (len(seeds), len(runs)))
    keys = seeds
    for k in range(chosen.shape[1]):
        keys = mix(keys + chosen[:, k])
    return keys


def sketch(text: str | None) -> np.ndarray:
    """The hashes of a text in all tables it takes part in."""
    words = word_hashes(text)
    tables = [(RUN, SAMPLED, SEEDS[:TABLES])]
    if len(words) < SHORT + RUN:
        tables.append((SHORT_RUN, SHORT_SAMPLED, SEEDS[TABLES:]))
    keys = []
    for size, sampled, seeds in tables:
        runs = shingles(words, size)
        once = different_runs(runs)
        keys += [table_keys(form, sampled, seeds) for form in ([once] if len(once) == len(runs) else [once, labelled(runs)])]
    return np.concatenate(keys)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [sketch(text.as_py()).view(np.int64) for text in batch.column("text")]
        flat = pa.array(np.concatenate(keys) if keys else np.empty(0, np.int64))
        offsets = pa.array(np.cumsum([0, *map(len, keys)]).astype(np.int32))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_id"),
                                          pa.ListArray.from_arrays(offsets, flat)], names=["doc_id", "text_id", "sketch"])


def rising_chain(values: np.ndarray) -> np.ndarray:
    """Places of a longest rising subsequence."""
    if (np.diff(values) > 0).all():
        return np.arange(len(values))
    tops: list[int] = []
    at: list[int] = []
    before = []
    for place, value in enumerate(values.tolist()):
        k = bisect_left(tops, value)
        tops[k:k + 1], at[k:k + 1] = [value], [place]
        before.append(at[k - 1] if k else -1)
    chain = [at[-1]]
    while before[chain[-1]] >= 0:
        chain.append(before[chain[-1]])
    return np.array(chain[::-1])


def banded_matches(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """The most words that two texts have in common in the same order, at most ``band`` places apart."""
    best = np.zeros(len(b) + 1, dtype=np.int32)
    for place, word in enumerate(a):
        low, high = max(0, place - band), min(len(b), place + band + 1)
        if low < high:
            best[low + 1:high + 1] = np.maximum(best[low + 1:high + 1], best[low:high] + (b[low:high] == word))
            np.maximum.accumulate(best[low:high + 1], out=best[low:high + 1])
    return int(best.max())


def aligned_share(a: np.ndarray, b: np.ndarray) -> float:
    """The share of the longer text's words that an alignment of two texts matches.

    Shared runs in rising order anchor a quick alignment, and words between two anchors are compared
    along the diagonals of both. If that matches too few, all words in the band are compared. The band is
    as wide as a share of ``SIMILAR`` allows.
    """
    longer = max(len(a), len(b))
    if len(a) == len(b) and (a == b).all():
        return 1.0
    (runs_a, at_a), (runs_b, at_b) = (np.unique(shingles(words, RUN), return_index=True) for words in (a, b))
    _, in_a, in_b = np.intersect1d(runs_a, runs_b, assume_unique=True, return_indices=True)
    in_a, in_b = at_a[in_a], at_b[in_b]
    order = np.argsort(in_a)
    order = order[np.abs(in_b - in_a)[order] <= (1 - SIMILAR) * longer]
    in_a, in_b = in_a[order], in_b[order]
    if len(in_a):
        chain = rising_chain(in_b)
        in_a, in_b = in_a[chain], in_b[chain]
    shifts = np.concatenate([[0], in_b - in_a, [len(b) - len(a)]])
    place = np.arange(len(a))
    anchor = np.searchsorted(in_a, place, "right")
    # no word is matched twice
    matched_a, matched_b = np.zeros(len(a), dtype=bool), np.zeros(len(b), dtype=bool)
    for shift in (shifts[anchor], shifts[anchor + 1]):
        other = place + shift
        fits = (other >= 0) & (other < len(b))
        fits[fits] = a[fits] == b[other[fits]]
        matched_a |= fits
        matched_b[other[fits]] = True
    quick = min(np.count_nonzero(matched_a), np.count_nonzero(matched_b)) / longer
    return quick if quick >= SIMILAR else banded_matches(a, b, int((1 - SIMILAR) * longer) + 1) / longer


def aligned(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether most runs shared by two texts come in the same order, within a band.

    Both hold each run once, at its first place. The band is as wide as the runs not shared and
    lies around the diagonal of the middle shared run, so a short passage moved to the front,
    which shifts all the others, leaves them in it.
    """
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    order = np.argsort(in_a)
    shift = (in_b - in_a)[order]
    band = len(a) + len(b) - 2 * len(in_a) + RUN
    rising: list[int] = []
    for other in in_b[order][np.abs(shift - np.median(shift)) <= band].tolist() if len(shift) else ():
        place = bisect_left(rising, other)
        rising[place:place + 1] = [other]
    return len(rising) >= SIMILAR * len(in_a)


def shared_counts(texts: list[np.ndarray]) -> np.ndarray:
    """How many hashes all pairs of texts share; no text holds one twice."""
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    _, column, held = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    shared = held[column] > 1
    owner = owner[shared]
    column = np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(texts), len(texts)))
    columns = int(column[-1]) + 1 if len(column) else 0
    for first in range(0, columns, COLUMNS):
        part = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        table = np.zeros((len(texts), min(COLUMNS, columns - first)), dtype=np.float32)
        table[owner[part], column[part] - first] = 1
        common += table @ table.T
    return common


def _links(group: pd.DataFrame) -> pd.DataFrame:
    """Links from the smallest id of each set of connected near copies in one group to the others."""
    # most groups hold a few texts, for which plain lists take far less time than operations on a data frame
    own, low, high = (group[c].to_numpy() for c in ("own", "low", "high"))
    placed: dict[tuple[int, str], int] = {}
    for place, key in enumerate(zip(group["doc_id"].tolist(), group["text"].tolist())):
        placed.setdefault(key, place)
    keys = sorted(placed)
    order = [placed[key] for key in keys]
    # texts without words are copies of each other
    words = [w if len(w) else np.zeros(1, dtype=np.uint64) for w in (word_hashes(text) for _, text in keys)]
    runs = [different_runs(shingles(w, RUN)) for w in words]
    sizes, lengths = (np.array([len(t) for t in texts], dtype=float) for texts in (runs, words))
    common = shared_counts(runs)
    in_runs = common / (sizes[:, None] + sizes - common)
    near = np.triu(np.maximum(in_runs, shared_counts([labelled(w) for w in words]) / np.maximum(lengths[:, None], lengths)), 1)
    blocks, across = own[order], (low != high)[order]
    near[across[:, None] & (blocks[:, None] == blocks[None, :])] = 0
    label = np.arange(len(words))
    rows, columns = np.nonzero(near >= SIMILAR)
    for k in np.argsort(-near[rows, columns], kind="stable"):
        a, b = rows[k], columns[k]
        if label[a] != label[b] and (aligned_share(words[a], words[b]) >= SIMILAR
                                     or in_runs[a, b] >= SIMILAR and aligned(runs[a], runs[b])):
            first, other = sorted((label[a], label[b]))
            label[label == other] = first
    ids = np.array([doc_id for doc_id, _ in keys], dtype=np.int64)
    joined = label != np.arange(len(words))
    return pd.DataFrame({"src": ids[label[joined]], "dst": ids[joined]})


def _text_id() -> Column:
    return F.md5(F.coalesce("text", F.lit("")))


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, text_id, component_id, kept`` for each row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id among the near copies of the row's text, and ``kept`` marks
    the rows with that id. ``text_id`` is a hash of the text.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), _text_id().alias("text_id"))
    sketches = cut_lineage(texts.mapInArrow(_sketched, "doc_id long, text_id string, sketch array<long>"))
    different = cut_lineage(sketches.where("doc_id IS NOT NULL").groupBy("text_id", "sketch")
                            .agg(F.min("doc_id").alias("first_id")).withColumn("node", F.xxhash64("text_id")))
    alike = group_links(different.select("node", F.explode("sketch").alias("bucket")), "node", ["bucket"])
    clusters = cut_lineage(connected_components(alike, "src", "dst", "node", "cluster"))
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    blocks = (clusters.join(sizes, "cluster")
              .withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
              .join(different.select("node", "first_id", "text_id"), "node"))
    # the join has brought equal rows together, so one of each is kept without another shuffle
    placed = (texts.join(blocks.withColumnRenamed("first_id", "doc_id"), ["doc_id", "text_id"])
              .dropDuplicates(["doc_id", "text_id"])
              .select(F.col("node").alias("doc_id"), "text", "cluster", "own",
                      F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
              .select("doc_id", "text", "cluster", "own", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high")))
    links = placed.groupBy("cluster", "low", "high").applyInPandas(_links, "src long, dst long")
    groups = cut_lineage(connected_components(links, "src", "dst", "node", "group")
                         .join(different.select("node", "first_id"), "node"))
    smallest = groups.groupBy("group").agg(F.min("first_id").alias("component_id"))
    # stored, so that the planner can split the rows of a text with very many copies
    classes = cut_lineage(different.join(groups.join(smallest, "group").select("node", "component_id"), "node", "left")
                          .select("text_id", F.coalesce("component_id", "first_id").alias("component_id")))
    return (sketches.select("doc_id", "text_id").join(classes, "text_id", "left")
            .select("doc_id", "text_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
                    (F.col("doc_id").isNull() | (F.col("doc_id") == F.col("component_id"))).alias("kept")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document left of each group of near copies, and the same columns.

    Only the row with the copied text goes, not other texts with its id. Of rows with the same id
    and text one stays.
    """
    # stored first: rows still grouped by text could not be split between tasks
    marked = cut_lineage(near_copies(docs.select("doc_id", "text")))
    found = cut_lineage(marked.where("doc_id IS NOT NULL")
                        .groupBy(F.col("doc_id").alias("_doc_id"), F.col("text_id").alias("_found_id"))
                        .agg(F.first("kept").alias("_kept"), F.count("*").alias("_n")).where("NOT _kept OR _n > 1"))
    rows = docs.withColumn("_text_id", _text_id())
    same = (F.col("doc_id") == F.col("_doc_id")) & (F.col("_text_id") == F.col("_found_id"))
    repeated = rows.join(broadcast_if_bounded(found.where("_kept")), same, "left_semi")
    return (rows.join(found, same, "left_anti").union(repeated.dropDuplicates(["doc_id", "_text_id"]))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
