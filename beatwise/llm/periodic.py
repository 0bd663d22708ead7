"""Repetitions of word runs within a text, found online with catchers over power-of-two blocks.

A run is a stretch of words with smallest period p (words p apart are equal) that no neighbouring word
extends. The texts of a task form one stream of words, with a mark that equals nothing after each.
The stream is appended in parts. Whenever a block of half of 2^k words and the words it has to be
compared with are complete, its catcher looks for the same block 2^k to 2^(k+1) - 1 words later. Such
a repeat is extended by comparing suffixes and prefixes until two words differ, and squares with the
same period and start merge into one run. A run that reaches the end of the stream grows with the
next part. Blocks inside a run whose period is at most their size are skipped, as they could only
repeat at a multiple of that period.

Blocks and extensions are compared by hashes; every run is then checked word by word, so the answer is
exact. A stream of n words takes about 2n comparisons for each power of two up to the longest period.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from beatwise.llm.words import BASE, mix

# Words appended at a time, and words per stream: they bound the memory of a task for texts of usual length.
PART, STREAM = 1 << 18, 1 << 20
RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class SquareCatcher:
    """Runs of at least ``repeats`` periods (3 or more) and ``shortest`` words in a growing stream."""

    def __init__(self, repeats: int = 4, shortest: int = 6, longest_period: int = 1 << 40):
        self.repeats, self.shortest, self.longest = repeats, shortest, longest_period
        self.words = np.empty(0, dtype=np.int64)
        self.sums = np.zeros(1, dtype=np.uint64)
        self.powers = np.ones(1, dtype=np.uint64)
        self.runs = np.empty((3, 0), dtype=np.int64)  # start, end, period
        self.checked: dict[int, int] = {}

    def append(self, words: np.ndarray) -> None:
        """Add word numbers to the stream; equal words have equal numbers."""
        old = len(self.words)
        self.words = np.concatenate([self.words, words])
        size = len(self.words)
        steps = np.full(size + 1 - len(self.powers), BASE, dtype=np.uint64)
        self.powers = np.concatenate([self.powers, self.powers[-1] * np.multiply.accumulate(steps)])
        terms = mix(words.astype(np.uint64) + np.uint64(BASE)) * self.powers[old:size]
        self.sums = np.concatenate([self.sums, self.sums[-1] + np.cumsum(terms, dtype=np.uint64)])
        start, end, period = self.runs
        growing = np.flatnonzero(end == old)
        end[growing] += self._extension(end[growing] - period[growing], end[growing], 1)
        level = 1
        while level <= self.longest and 2 * level < size:
            self._catch(level)
            level *= 2

    def _equal(self, low: np.ndarray, high: np.ndarray, size) -> np.ndarray:
        """Whether the windows of ``size`` words at two places have the same hash."""
        return (self.sums[low + size] - self.sums[low]) * self.powers[high - low] == self.sums[high + size] - self.sums[high]

    def _extension(self, low: np.ndarray, high: np.ndarray, direction: int) -> np.ndarray:
        """How many words from two places on (or before them) are equal, up to the ends of the stream."""
        found = np.zeros(len(low), dtype=np.int64)
        room = len(self.words) - high if direction > 0 else low
        for bit in reversed(range(int(room.max(initial=0)).bit_length())):
            step = 1 << bit
            at = np.flatnonzero(found + step <= room)
            shift = found[at] if direction > 0 else -found[at] - step
            found[at[self._equal(low[at] + shift, high[at] + shift, step)]] += step
        return found

    def _catch(self, level: int) -> None:
        """Compare complete blocks with the words ``level`` to twice ``level`` later."""
        block = max(1, level // 2)
        first = self.checked.get(level, 0)
        count = (len(self.words) - (2 * level - 1 + block) - first) // block + 1
        if count <= 0:
            return
        self.checked[level] = first + count * block
        sums = self.sums[first:first + (count - 1) * block + 2 * level + block]
        # times the power that is left to the end, a window's hash is the same wherever it stands
        windows = (sums[block:] - sums[:-block]) * self.powers[len(sums) - block - 1::-1]
        low, period = [], []
        later = np.lib.stride_tricks.sliding_window_view(windows[level:], level)[::block][:count]
        rows = max(1, (1 << 22) // level)
        for at in range(0, count, rows):
            row, column = np.nonzero(later[at:at + rows] == windows[:count * block:block][at:at + rows, None])
            low.append(first + (at + row) * block)
            period.append(level + column)
        self._merge(np.concatenate(low), np.concatenate(period), block)

    def _merge(self, low: np.ndarray, period: np.ndarray, block: int) -> None:
        """Extend repeated blocks to squares and add them to the runs."""
        start, end, own = self.runs
        small = np.flatnonzero(own <= block)
        if len(small):
            small = small[np.argsort(start[small])]
            reach = np.concatenate([[0], np.maximum.accumulate(end[small])])
            low, period = (a[reach[np.searchsorted(start[small], low, "right")] < low + period + block] for a in (low, period))
        # most repeats end at once on both sides
        ahead, behind = np.minimum(low + period + block, len(self.words) - 1), np.maximum(low - 1, 0)
        some = (self.words[ahead] == self.words[ahead - period]) | (self.words[behind] == self.words[behind + period])
        some |= block >= (self.repeats - 1) * period
        low, period = low[some], period[some]
        start = low - self._extension(low, low + period, -1)
        end = low + period + self._extension(low, low + period, 1)
        keep = (end - start >= np.maximum(self.shortest, self.repeats * period)) | (end == len(self.words))
        runs = np.concatenate([self.runs, np.stack([start, end, period])[:, keep]], axis=1)
        order = np.lexsort((-runs[1], runs[2], runs[0]))
        runs = runs[:, order]
        new = np.ones(runs.shape[1], dtype=bool)
        new[1:] = (runs[0, 1:] != runs[0, :-1]) | (runs[2, 1:] != runs[2, :-1])
        self.runs = runs[:, new]

    def found(self) -> np.ndarray:
        """Start, length and smallest period of all runs so far, by start and then period."""
        exact = []
        for start, end, period in self.runs.T.tolist():
            same = self.words[start:end - period] == self.words[start + period:end]
            if same.all():
                exact.append((start, end, period))
            else:  # two windows had the same hash by chance
                edges = np.flatnonzero(np.diff(same, prepend=False, append=False)).reshape(-1, 2)
                exact += [(start + a, start + b + period, period) for a, b in edges.tolist()]
        start, end, period = np.array(exact, dtype=np.int64).reshape(-1, 3).T
        keep = end - start >= np.maximum(self.shortest, self.repeats * period)
        start, end, period = start[keep], end[keep], period[keep]
        order = np.lexsort((period, end, start))
        start, end, period = start[order], end[order], period[order]
        # a stretch also repeats at the multiples of its smallest period
        new = np.ones(len(start), dtype=bool)
        new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
        runs = np.stack([start, end - start, period])[:, new]
        return runs[:, np.lexsort((runs[2], runs[0]))]


def _stream_runs(texts: list[list[bytes]], repeats: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of several texts as one stream, and where each text starts in it."""
    numbers: dict[bytes, int] = {}
    starts = np.cumsum([0, *(len(words) + 1 for words in texts)])
    stream = np.fromiter((n for k, words in enumerate(texts) for n in
                          [*[numbers.setdefault(word, len(numbers)) for word in words], -1 - k]), np.int64, starts[-1])
    catcher = SquareCatcher(repeats, shortest, max(map(len, texts)) // repeats)
    for at in range(0, len(stream), PART):
        catcher.append(stream[at:at + PART])
    return catcher.found(), starts


def _rows(ids: list, texts: list[list[bytes]], repeats: int, shortest: int) -> pa.RecordBatch:
    runs, starts = _stream_runs(texts, repeats, shortest)
    drop = np.zeros(starts[-1] + 1, dtype=np.int64)
    np.add.at(drop, runs[0] + runs[2], 1)
    np.add.at(drop, runs[0] + runs[1], -1)
    keep = np.cumsum(drop) == 0
    bounds = np.searchsorted(runs[0], starts)
    own = pa.StructArray.from_arrays([pa.array(runs[0] - starts[np.searchsorted(starts, runs[0], "right") - 1]),
                                      pa.array(runs[1]), pa.array(runs[2])], fields=list(_RUN))
    left = [b" ".join(words if a == b else compress(words, keep[start:start + len(words)].tolist())).decode()
            for words, start, a, b in zip(texts, starts.tolist(), bounds.tolist(), bounds[1:].tolist())]
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.ListArray.from_arrays(bounds.astype(np.int32), own),
                                       pa.array(left, pa.string())], names=["doc_id", "runs", "text"])


def collapse_repetitions(docs: DataFrame, repeats: int = 4, shortest: int = 6) -> DataFrame:
    """``doc_id, runs, text`` for each row of ``docs`` (``doc_id, text``).

    Words are separated by ASCII white space. ``runs`` lists the start (a word number from 0), length
    and smallest period of all stretches of at least ``repeats`` periods and ``shortest`` words, by start and
    then period. ``text`` keeps the first period of each run and the words outside runs, with one blank
    between words. NULL and empty texts have no runs and an empty text.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc, text in zip(batch.column("doc_id"), batch.column("text")):
                ids.append(doc.as_py())
                texts.append((text.as_py() or "").encode().split())
                size += len(texts[-1])
                if size > STREAM:
                    yield _rows(ids, texts, repeats, shortest)
                    ids, texts, size = [], [], 0
            if ids:
                yield _rows(ids, texts, repeats, shortest)

    return docs.select("doc_id", "text").mapInArrow(collapse, RUNS)
