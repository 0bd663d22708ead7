"""Aligning the tokens of two tokenizers over the same text.

Both token sequences are lists of the bytes at which tokens end. The shorter list drives a galloping
intersection: for each of its ends, steps that double and then a binary search give its place in the
longer list. Ends found in both lists cut the text into groups, and the differences between successive
places say which tokens of the longer list each token overlaps. Texts end at the same byte in both
lists, so about ``CHUNK`` characters of them are aligned as one.

To say how well two tokens match, each linked pair of ids is counted once per document over the whole
corpus. A chunk asks once for each of its different pairs, so a frequent pair doesn't travel with every
document that holds it; documents only keep the numbers of their pairs within the chunk.

NULL and empty texts have no tokens, nor do texts that a tokenizer doesn't give back byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatwise.llm.packing import text_encoder
from beatwise.llm.pieces import piece_model
from beatwise.operators.lineage import cut_lineage

CHUNK = 3_000_000
STRIDES = (512, 64, 8, 1)
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
ALIGNED = ("chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "linked array<int>, times array<int>, pairs array<long>, held array<int>")


def gallop(values: np.ndarray, table: np.ndarray, low: np.ndarray) -> np.ndarray:
    """For each value the first place from ``low`` on at which the sorted table holds no less."""
    low, high, step = low.copy(), np.full(len(low), len(table), dtype=low.dtype), 1
    live = np.flatnonzero(low < len(table))
    while len(live):
        at = np.minimum(low[live] + step, len(table)) - 1
        less = table[at] < values[live]
        high[live[~less]] = at[~less]
        live = live[less]
        low[live] = at[less] + 1
        live = live[low[live] < len(table)]
        step *= 2
    live = np.flatnonzero(low < high)
    while len(live):
        middle = (low[live] + high[live]) // 2
        less = table[middle] < values[live]
        low[live[less]] = middle[less] + 1
        high[live[~less]] = middle[~less]
        live = live[low[live] < high[live]]
    return low


def overlaps(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens, as places in two lists of token ends, and which pairs end a group."""
    place = np.zeros(1, dtype=np.int32)
    for stride, before in zip(STRIDES, (len(short), *STRIDES)):
        # each end is searched from the place of an earlier one
        some = short[::stride]
        place = gallop(some, long, np.repeat(place, -(-before // stride))[:len(some)])
    common = long[place] == short
    first = np.concatenate([[0], (place + common)[:-1]])
    sizes = place - first + 1
    ends = np.cumsum(sizes)
    driver = np.repeat(np.arange(len(short)), sizes)
    return driver, np.arange(len(driver)) + (first - ends + sizes)[driver], ends[common] - 1


def group_texts(a_ids: np.ndarray, b_ids: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, ends: np.ndarray) -> list[str]:
    """The ids of each text by group, like ``a1,a2|b1;a3|b2,b3``.

    ``a_last`` and ``b_last`` are the places of each group's last tokens, ``ends`` the number of tokens
    of both kinds up to the end of each text.
    """
    def written(ids, last, inner, end):
        top = int(ids.max(initial=0)) + 1
        known = np.unique(ids)
        table = np.empty(2 * top, dtype=object)
        table[known], table[known + top] = [f"{i}{inner}" for i in known], [f"{i}{end}" for i in known]
        places = ids.astype(np.int64)
        places[last] += top
        return table[places]

    def before(last, other):
        """For each token the tokens of the other kind that are written before its group's."""
        return np.repeat(other, np.diff(last, prepend=-1))

    tokens = np.empty(len(a_ids) + len(b_ids), dtype=object)
    tokens[np.arange(len(a_ids)) + before(a_last, np.concatenate([[0], b_last + 1])[:len(a_last)])] = written(a_ids, a_last, ",", "|")
    tokens[np.arange(len(b_ids)) + before(b_last, a_last + 1)] = written(b_ids, b_last, ",", ";")
    return ["".join(tokens[start:end].tolist())[:-1] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist())]


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values, kind))


class _Aligner:
    """Both tokenizers of a task, with the number of bytes of each token."""

    def __init__(self, ranks: bytes, model: bytes):
        self.a, self.b = text_encoder(ranks), piece_model(model)
        self.a_sizes = np.zeros(max(self.a.ranks.values()) + 1, dtype=np.int64)
        self.a_sizes[list(self.a.ranks.values())] = [len(token) for token in self.a.ranks]
        self.b_sizes = np.array([len(piece) for piece in self.b.spelled])

    def tokens(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        a = [self.a.ids(" " + text, special=False) if text else np.empty(0, np.uint32) for text in texts]
        b = self.b.encode(texts)
        for k, text in enumerate(texts):
            if text and not len(text.encode()) + 1 == self.a_sizes[a[k]].sum() == self.b_sizes[b[k]].sum():
                a[k], b[k] = a[k][:0], b[k][:0]
        return a, b

    def align(self, chunk: int, ids: list, texts: list[str | None]) -> pa.RecordBatch:
        """A row for each text, and one with the different pairs of ids and in how many texts each is linked."""
        a, b = self.tokens(texts)
        n_a, n_b = np.array([len(t) for t in a]), np.array([len(t) for t in b])
        a_ids, b_ids = np.concatenate(a).astype(np.int64), np.concatenate(b).astype(np.int64)
        a_ends, b_ends = (np.cumsum(sizes, dtype=np.int32) for sizes in (self.a_sizes[a_ids], self.b_sizes[b_ids]))
        if not len(a_ids):
            a_token = b_token = last = np.empty(0, dtype=np.int64)
        elif len(a_ids) <= len(b_ids):
            a_token, b_token, last = overlaps(a_ends, b_ends)
        else:
            b_token, a_token, last = overlaps(b_ends, a_ends)
        text = np.repeat(np.arange(len(texts)), n_a)
        a_last, b_last = a_token[last], b_token[last]
        groups = group_texts(a_ids, b_ids, a_last, b_last, np.cumsum(n_a + n_b))
        # the text, its A id and its B id in one number
        links = np.sort((text[a_token] * len(self.a_sizes) + a_ids[a_token]) * len(self.b_sizes) + b_ids[b_token])
        starts = np.flatnonzero(np.diff(links, prepend=-1))
        times = np.diff(starts, append=len(links))
        owner, keys = np.divmod(links[starts], len(self.a_sizes) * len(self.b_sizes))
        pairs, linked, held = np.unique(keys, return_inverse=True, return_counts=True)
        a_id, b_id = np.divmod(pairs, len(self.b_sizes))

        own = np.bincount(owner, minlength=len(texts))
        n = [n_a, n_b, np.bincount(text[a_last], minlength=len(texts)), np.bincount(text[a_token], minlength=len(texts))]
        none = [0] * len(texts)
        columns = [pa.array([chunk] * (len(texts) + 1), pa.int64()), pa.array([*ids, None], pa.int64()),
                   *[pa.array([*c.tolist(), None], pa.int64()) for c in n], pa.array([*groups, None], pa.string()),
                   _lists(linked, [*own, 0], pa.int32()), _lists(times, [*own, 0], pa.int32()),
                   _lists(a_id << 32 | b_id, [*none, len(pairs)], pa.int64()), _lists(held, [*none, len(pairs)], pa.int32())]
        return pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in ALIGNED.split(", ")])


def _aligned(ranks, model):
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, chunk = _Aligner(ranks.value, model.value), TaskContext.get().partitionId() << 33
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc, text in zip(batch.column("doc_id"), batch.column("text")):
                ids.append(doc.as_py())
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= CHUNK:
                    yield aligner.align(chunk, ids, texts)
                    chunk, ids, texts, size = chunk + 1, [], [], 0
            if ids:
                yield aligner.align(chunk, ids, texts)
                chunk += 1
    return aligned


def _supported(docs: pa.Table, known: pa.Table) -> pa.Table:
    """Adds up the counts of each document's pairs in one chunk."""
    count, best = (np.zeros(len(known) + 1, dtype=np.int64) for _ in range(2))
    place = known["place"].to_numpy()
    count[place], best[place] = known["documents"].to_numpy(), known["best"].to_numpy()
    linked, times = (docs[name].combine_chunks() for name in ("linked", "times"))
    owner = np.repeat(np.arange(len(docs)), linked.value_lengths().to_numpy())
    linked, times = linked.flatten().to_numpy(), times.flatten().to_numpy()
    sums = [np.bincount(owner, weights=times * value, minlength=len(docs)).astype(np.int64)
            for value in ((count == best)[linked], count[linked])]
    return docs.drop_columns(["chunk", "linked", "times"]).append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))


def align_tokens(docs: DataFrame, ranks: bytes, model: bytes, groups: Column | None = None) -> DataFrame:
    """The aligned tokens of each row of ``docs`` (``doc_id, text``).

    Tokenizer A is given by its rank file and reads the text with a blank in front, B by its
    SentencePiece model, which adds that blank itself. Returns ``doc_id``, the number of tokens
    ``n_a, n_b``, of groups ``n_groups`` and of overlapping token pairs ``n_links``; ``groups``, the ids
    of each group, like ``a1,a2|b1;a3|b2,b3``; ``n_best``, the links for which no other B id is linked
    with the A id in more documents; and ``count_sum``, over the links the number of documents in which
    the two ids are linked. An expression of the column ``groups``, such as a hash, can take its place.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(ranks), context.broadcast(model)
    found = docs.select("doc_id", "text").mapInArrow(_aligned(*shared), ALIGNED)
    stored = cut_lineage(found if groups is None else found.withColumn("groups", groups))
    asked = (stored.where("n_a IS NULL").select(F.col("chunk").alias("asking"), F.posexplode(F.arrays_zip("pairs", "held")).alias("place", "own"))
             .select("asking", "place", F.col("own.pairs").alias("pair"), F.col("own.held").alias("held")))
    counts = cut_lineage(asked.groupBy("pair").agg(F.sum("held").alias("documents")))
    # one row for each id of the vocabulary at most
    best = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("documents").alias("best"))
    known = asked.drop("held").join(
        counts.join(F.broadcast(best), F.shiftright("pair", 32) == F.col("a")).select("pair", "documents", "best"), "pair")
    rows = stored.where("n_a IS NOT NULL").select("chunk", "doc_id", *COUNTS, "groups", "linked", "times")
    kept = rows.drop("chunk", "linked", "times").schema
    return rows.groupBy("chunk").cogroup(known.groupBy("asking")).applyInArrow(
        _supported, kept.add("n_best", "long").add("count_sum", "long"))
