"""Packing tokenised documents into training sequences by minimum bin slack.

A document is cut into full sequences and one remaining piece. Each task pools the pieces of its
own rows. A window starts with the longest piece in the pool; a bitset of reachable sums then finds
the lengths that fill it closest to capacity, and backtracking gives how many of each to take. If
no set of pieces fills the window, the next piece is cut to fit. What is left of a task's rows, less
than one sequence, is cut into sequences whose lengths are powers of two, which need no padding.

Nothing is shuffled, and a task holds at most ``POOL`` pieces and one document at a time. Sequence
ids carry the task's number, so they are unique, and a task that runs again gives the same rows.
"""

from __future__ import annotations

import base64
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

POOL = 4096
END_OF_DOCUMENT = (0).to_bytes(4, "little")
# How byte-level BPE splits a text before merging: contractions, letters, digits, signs, white space.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
SPECIAL = {"<|endoftext|>": 50256}
# The splitting pattern steps back through white space and fails on runs of about a million characters.
# It splits such a run in front of its last character, or not at all at the end of a text.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


class TextEncoder:
    """Byte-level BPE with the ranks of a file (lines of a base64 token and its id)."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.split = tiktoken.Encoding("byte-level BPE", pat_str=SPLIT, special_tokens=SPECIAL, mergeable_ranks=self.ranks)
        self.whole = tiktoken.Encoding("one piece", pat_str="(?s).+", special_tokens={}, mergeable_ranks=self.ranks)

    def ids(self, text: str, special: bool = True) -> np.ndarray:
        """The ids of a text. With ``special`` unset, the names of special tokens are ordinary text."""
        named = SPECIAL if special else ()
        parts, at = [], 0
        for run in LONG_SPACE.finditer(text):
            last = run.end() == len(text) or text.startswith(tuple(named), run.end())
            end = run.end() if last else run.end() - 1
            parts.append(self.split.encode_to_numpy(text[at:run.start()], allowed_special=set(named), disallowed_special=()))
            parts.append(self.whole.encode_to_numpy(text[run.start():end]))
            at = end
        rest = self.split.encode_to_numpy(text[at:], allowed_special=set(named), disallowed_special=())
        return np.concatenate([*parts, rest]) if parts else rest


@lru_cache(maxsize=2)
def text_encoder(ranks: bytes) -> TextEncoder:
    """The encoder of a rank file; one per worker process."""
    return TextEncoder(ranks)


def token_ids(encoder: TextEncoder, text: str | None) -> bytes:
    """The ids of a text as unsigned little-endian 32-bit numbers."""
    return encoder.ids(text or "").astype("<u4").tobytes()


def fullest_set(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length come closest to ``capacity`` without passing it."""
    reach, items, goal = 1, [], 1 << capacity
    within = (goal << 1) - 1
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length], capacity // length)):
            wider = (reach | reach << length) & within
            if wider == reach:
                break
            items.append((length, reach))
            reach = wider
        if reach & goal:
            break
    left, chosen = reach.bit_length() - 1, {}
    for length, before in reversed(items):
        if not before >> left & 1:
            chosen[length] = chosen.get(length, 0) + 1
            left -= length
    return chosen


class _Packer:
    """The pool of one task. A piece is (document, first token, ids, tokens of the document)."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.pool: dict[int, deque] = {}
        self.pieces = 0
        self.rows: list[tuple] = []

    def add(self, piece) -> None:
        self.pool.setdefault(len(piece[2]) // 4, deque()).append(piece)
        self.pieces += 1

    def take(self, length: int):
        pieces = self.pool[length]
        piece = pieces.popleft()
        if not pieces:
            del self.pool[length]
        self.pieces -= 1
        return piece

    def emit(self, pieces) -> None:
        at = 0
        for doc, start, ids, tokens in pieces:
            self.rows.append((doc, start, ids, tokens, self.next_id, at))
            at += len(ids) // 4
        self.next_id += 1

    def cut(self, piece, length: int):
        """The first ``length`` tokens of a piece; the rest goes back to the pool."""
        doc, start, ids, tokens = piece
        if len(ids) > 4 * length:
            self.add((doc, start + length, ids[4 * length:], tokens))
        return doc, start, ids[:4 * length], tokens

    def window(self) -> None:
        """Pack one sequence, and all others that the same lengths can fill."""
        longest = max(self.pool)
        counts = {length: len(p) for length, p in self.pool.items()}
        counts[longest] -= 1
        chosen = fullest_set({n: c for n, c in counts.items() if c}, self.capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        slack = self.capacity - sum(n * c for n, c in chosen.items())
        repeats = 1 if slack else min(len(self.pool[n]) // c for n, c in chosen.items())
        for _ in range(repeats):
            pieces = [self.take(n) for n, c in chosen.items() for _ in range(c)]
            if slack and self.pool:
                pieces.append(self.cut(self.take(max(self.pool)), slack))
            self.emit(pieces)

    def finish(self) -> None:
        """Pack all pieces, then the last ones into sequences of power-of-two lengths."""
        left = sum(n * len(p) for n, p in self.pool.items())
        while left >= self.capacity:
            self.window()
            left = sum(n * len(p) for n, p in self.pool.items())
        while left:
            size = 1 << left.bit_length() - 1
            pieces, room = [], size
            while room:
                longest = max(self.pool)
                pieces.append(self.cut(self.take(longest), min(room, longest)))
                room -= len(pieces[-1][2]) // 4
            self.emit(pieces)
            left -= size


def pack_documents(docs: DataFrame, ranks: bytes, capacity: int = 1024) -> DataFrame:
    """One row per piece: ``doc_id, start, ids, doc_tokens, sequence_id, offset``.

    ``docs`` holds ``doc_id, text`` (NULL: empty) and may repeat ids; ``ranks`` is the content of a
    tokenizer's rank file. ``ids`` are the piece's token
    ids as unsigned little-endian 32-bit numbers; every document ends with id 0. ``start`` counts
    the document's ids before the piece and ``offset`` the sequence's.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 33)

        def ready() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [()] * len(_SCHEMA)
            packer.rows = []
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA)], schema=_SCHEMA)

        for batch in batches:
            for doc, text in zip(batch.column("doc_id"), batch.column("text")):
                doc, ids = doc.as_py(), token_ids(encoder, text.as_py()) + END_OF_DOCUMENT
                tokens = len(ids) // 4
                for start in range(0, tokens, capacity):
                    piece = (doc, start, ids[4 * start:4 * (start + capacity)], tokens)
                    if start + capacity <= tokens:
                        packer.emit([piece])
                    else:
                        packer.add(piece)
                while packer.pieces > POOL:
                    packer.window()
                if len(packer.rows) > 2000:
                    yield ready()
        packer.finish()
        yield ready()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
