"""Scoring texts with a language model by context-tree weighting over bytes.

A text is read as its lower-cased words with one blank between them and an end mark. Each byte is
eight binary decisions; for each decision, every context of the last 0 to ``DEPTH`` bytes has a
Krichevsky-Trofimov estimate from its counts, and the context tree weighs all depths against each
other by how well they explain the corpus. Contexts that never occurred in training leave the
decision to the longest one that did. As a plain baseline, each text also gets the smoothed
probability of its words, counted over the same documents.

Nothing is broadcast that grows with the corpus. Documents form chunks of about ``CHUNK`` bytes.
Each chunk sends its different byte runs and words, with counts, to the blocks of the model; a block
adds them up and answers each chunk with the predictions it asked for, and the chunks then score
their texts. Only the two top levels of the tree, at most 65,280 nodes, pass through the driver.

NULL texts are empty; rows without a training flag are scored but not learnt from.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.llm.words import mix, word_hashes
from beatwise.operators.lineage import cut_lineage

DEPTH = 5
CHUNK = 6_000_000
END = 0xFF  # never part of UTF-8
END_WORD = np.uint64(0x5851F42D4C957F2D)
BYTES, WORDS = 0, 1
SENT = "kind int, block long, chunk long, keys binary, counts binary"
ANSWERED = "kind int, block long, chunk long, answers binary, total long, different long"


def byte_runs(text: str | None) -> np.ndarray:
    """A key for each byte of a text: its context, latest byte first, and then the byte itself."""
    line = b" ".join((text or "").encode().lower().split())
    data = np.frombuffer(bytes([END]) * DEPTH + line + bytes([END]), dtype=np.uint8).astype(np.uint64)
    size = len(line) + 1
    keys = np.zeros(size, dtype=np.uint64)
    for back in range(1, DEPTH + 1):
        keys = keys << np.uint64(8) | data[DEPTH - back:DEPTH - back + size]
    return keys << np.uint64(8) | data[DEPTH:]


def text_words(text: str | None) -> np.ndarray:
    return np.r_[word_hashes(text), END_WORD]


READERS = {BYTES: byte_runs, WORDS: text_words}
# How a block's answers are sent: logarithms in single precision, counts exactly.
SENT_AS = {BYTES: "<f4", WORDS: "<f8"}


def _block(kind: int, keys: np.ndarray, blocks: int) -> np.ndarray:
    """Keys with the same two latest bytes share a block, so that it holds whole subtrees."""
    return mix(keys >> np.uint64(8 * (DEPTH - 1)) if kind == BYTES else keys) % np.uint64(blocks)


def _packed(keys: np.ndarray) -> bytes:
    """Sorted keys as their small differences, which compress well."""
    return np.diff(keys, prepend=np.uint64(0)).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, dtype=np.uint64), dtype=np.uint64)


def _requests(blocks: int):
    def requests(docs: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for kind, read in READERS.items():
            parts = [read(text) for text in docs["text"]]
            known = np.unique(np.concatenate(parts))
            counts = np.zeros(len(known), dtype=np.int64)
            learnt = [p for p, train in zip(parts, docs["train"]) if train]
            if learnt:
                seen, times = np.unique(np.concatenate(learnt), return_counts=True)
                counts[np.searchsorted(known, seen)] = times
            owner = _block(kind, known, blocks)
            for block in np.unique(owner):
                own = owner == block
                rows.append((kind, int(block), docs["chunk"].iloc[0], _packed(known[own]), counts[own].astype("<u4").tobytes()))
        return pd.DataFrame(rows, columns=["kind", "block", "chunk", "keys", "counts"])
    return requests


def _merged(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The different keys of all chunks and their total counts."""
    keys = np.concatenate([_unpacked(k) for k in group["keys"]])
    counts = np.concatenate([np.frombuffer(c, dtype="<u4") for c in group["counts"]])
    known, place = np.unique(keys, return_inverse=True)
    return known, np.bincount(place, weights=counts, minlength=len(known))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after a shift that makes it exact to about 1e-12."""
    shift = np.ones_like(x)
    for k in range(8):
        shift *= x + k
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) - np.log(shift) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - 1 / (1680 * y**7)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - math.log(math.pi)


def weighted(own: np.ndarray, children: np.ndarray) -> np.ndarray:
    return np.logaddexp(own, children) - math.log(2)


def _levels(keys: np.ndarray, counts: np.ndarray, bit: int):
    """For one decision of the byte: contexts of ``DEPTH`` down to 2 bytes, deepest first.

    Yields the node ids, each key's place among them, their counts of 0 and 1, their own log
    estimates and the summed log weights of their children (0 for the deepest).
    """
    symbol = keys & np.uint64(0xFF)
    node = np.uint64(1 << bit) | symbol >> np.uint64(8 - bit)
    value = (symbol >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)
    below = None
    for depth in range(DEPTH, 1, -1):
        ids, first, place = np.unique((keys >> np.uint64(8 * (DEPTH - depth + 1))) << np.uint64(8) | node,
                                      return_index=True, return_inverse=True)
        ones = np.bincount(place, weights=counts * value, minlength=len(ids))
        zeros = np.bincount(place, weights=counts * ~value, minlength=len(ids))
        own = log_estimate(zeros, ones)
        children = np.zeros(len(ids))
        if below is not None:
            np.add.at(children, place[below[0]], below[1])
        total = own if below is None else weighted(own, children)
        total = np.where(zeros + ones > 0, total, 0.0)
        yield ids, place, zeros, ones, own, children, total
        below = first, total


def _top_sums(group: pd.DataFrame) -> pd.DataFrame:
    """What a block adds to the contexts of one byte: counts and log weights of their children."""
    keys, counts = _merged(group)
    found = []
    for bit in range(8):
        *_, (ids, _, zeros, ones, _, _, total) = _levels(keys, counts, bit)
        upper = (ids >> np.uint64(16) << np.uint64(8) | ids & np.uint64(0xFF)).astype(np.int64)
        found.append(pd.DataFrame({"node": upper, "zeros": zeros, "ones": ones, "below": total}))
    return pd.concat(found).groupby("node", as_index=False).sum()


def top_levels(sums: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For contexts of no and of one byte: the weight of their own estimate, that of a 1, and whether
    the corpus holds them."""
    weight, one = np.full((2, 256 * 256), 0.5), np.full((2, 256 * 256), 0.5)
    held = np.zeros((2, 256 * 256), dtype=bool)
    level = sums.set_index("node")
    for depth in (1, 0):
        zeros, ones, below = (level[c].to_numpy() for c in ("zeros", "ones", "below"))
        own, at = log_estimate(zeros, ones), level.index.to_numpy()
        weight[depth, at] = np.exp(own - np.logaddexp(own, below))
        one[depth, at] = (ones + 0.5) / (zeros + ones + 1)
        held[depth, at] = zeros + ones > 0
        level = level.assign(below=np.where(zeros + ones > 0, weighted(own, below), 0.0)).groupby(level.index & 0xFF).sum()
    return weight, one, held


def byte_log10(keys: np.ndarray, counts: np.ndarray, top: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """The log10 probability of each key's byte after its context."""
    result = np.zeros(len(keys))
    symbol = (keys & np.uint64(0xFF)).astype(np.int64)
    latest = (keys >> np.uint64(8 * DEPTH)).astype(np.int64)
    for bit in range(8):
        one = seen = None
        for ids, place, zeros, ones, own, children, _ in _levels(keys, counts, bit):
            estimate, used = ((ones + 0.5) / (zeros + ones + 1))[place], (zeros + ones > 0)[place]
            if one is None:
                one = estimate
            else:
                share = np.exp(own - np.logaddexp(own, children))[place]
                one = np.where(seen, share * estimate + (1 - share) * one, estimate)
            seen = used
        node = 1 << bit | symbol >> 8 - bit
        for depth, at in ((1, latest << 8 | node), (0, node)):
            share, estimate, used = (level[depth, at] for level in top)
            one = np.where(seen, share * estimate + (1 - share) * one, estimate)
            seen = seen | used
        result += np.log10(np.where(symbol >> 7 - bit & 1, one, 1 - one))
    return result


def _answers(top):
    def answers(group: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _merged(group)
        kind = group["kind"].iloc[0]
        values = byte_log10(keys, counts, top) if kind == BYTES else counts
        parts = [values[np.searchsorted(keys, _unpacked(k))].astype(SENT_AS[kind]).tobytes() for k in group["keys"]]
        first = np.arange(len(group)) == 0
        return pd.DataFrame({"kind": kind, "block": group["block"], "chunk": group["chunk"], "answers": parts,
                             "total": np.where(first, int(counts.sum()), 0), "different": np.where(first, int((counts > 0).sum()), 0)})
    return answers


def _scores(blocks: int):
    def scores(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        found = {}
        for kind, read in READERS.items():
            # only sums per text are needed, and sorted keys are found faster
            parts = [np.sort(read(text)) for text in docs["text"]]
            keys = np.concatenate(parts) if parts else np.empty(0, dtype=np.uint64)
            known = np.unique(keys)
            owner, values = _block(kind, known, blocks), np.zeros(len(known))
            for block, own in answers[answers["kind"] == kind][["block", "answers"]].itertuples(index=False):
                values[owner == np.uint64(block)] = np.frombuffer(own, dtype=SENT_AS[kind])
            starts = np.cumsum([0, *map(len, parts)])[:-1]
            found[kind] = values[np.searchsorted(known, keys)], starts, list(map(len, parts))
        (logs, at, _), (counts, start, sizes) = found[BYTES], found[WORDS]
        if not len(docs):
            return pd.DataFrame(columns=["doc_id", "train", "n_tokens", "n_known", "word_logs", "score"])
        return pd.DataFrame({
            "doc_id": docs["doc_id"].astype("Int64"), "train": docs["train"], "n_tokens": sizes,
            "n_known": np.add.reduceat((counts > 0).astype(np.int64), start),
            "word_logs": np.add.reduceat(np.log10(counts + 0.1), start), "score": np.add.reduceat(logs, at)})
    return scores


def score_texts(docs: DataFrame, train: str = "train") -> DataFrame:
    """``doc_id, train, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``docs``.

    ``docs`` holds ``doc_id, text`` and a boolean column ``train``. Scores are log10 probabilities
    of whole texts, ``base_score`` by word counts with 0.1 added to each.
    """
    size = docs.agg(F.sum(F.octet_length("text")).alias("n"), F.count("*").alias("rows")).first()
    chunks = max(1, math.ceil((size["n"] or 0) / CHUNK))
    blocks = max(8, chunks // 2)
    parts = docs.select("doc_id", "text", F.coalesce(F.col(train), F.lit(False)).alias("train"),
                        F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(chunks)).cast("long").alias("chunk"))
    sent = cut_lineage(parts.groupBy("chunk").applyInPandas(_requests(blocks), SENT))
    sums = (sent.where(F.col("kind") == BYTES).groupBy("block")
            .applyInPandas(_top_sums, "node long, zeros double, ones double, below double")
            .groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]))
    top = top_levels(sums.orderBy("node").toPandas())
    answered = cut_lineage(sent.groupBy("kind", "block").applyInPandas(_answers(top), ANSWERED))
    words = answered.where(F.col("kind") == WORDS).agg(F.sum("total").alias("n"), F.sum("different").alias("v")).first()
    total, different = words["n"] or 0, words["v"] or 0
    scored = (parts.groupBy("chunk").cogroup(answered.groupBy("chunk"))
              .applyInPandas(_scores(blocks), "doc_id long, train boolean, n_tokens long, n_known long, word_logs double, score double"))
    unit = math.log10(total + 0.1 * (different + 1))
    return scored.select("doc_id", "train", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                         (F.col("word_logs") - F.col("n_tokens") * F.lit(unit)).alias("base_score"), "score")
