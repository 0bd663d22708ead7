"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

A text gets a blank in front and is cut into words, each with the blanks before it. The words of a
batch that are new to the task lie in one flat array of symbols, cut once more between characters
that no piece holds side by side. In each round every segment merges the pair with the best score,
the leftmost of equals; segments in which no pair forms a piece leave the array, and the rounds end
when it is empty. Segments over ``LONG`` characters, such as a long run of blanks, merge in the same
order from a heap, as a round for each of their merges would take time with the square of their
length. Characters without a piece become their UTF-8 bytes.

The ids are those of the sentencepiece library, which only reads the model file here. NULL and empty
texts have no ids; NULL or no ids are an empty text.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

BLANK = "▁"  # how pieces write a blank
LONG = 256
# Different words that a task remembers with their ids before it starts afresh.
REMEMBERED = 200_000
# Bytes of text, or ids, that a task turns at a time.
PART = 3_000_000
NO_PIECE = np.int64(1) << np.int64(30)  # the rank of a pair that forms no piece
WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


def _replacement(error: UnicodeDecodeError) -> tuple[str, int]:
    """One replacement character for each byte that is not part of valid UTF-8."""
    return "�", error.start + 1


codecs.register_error("each_byte", _replacement)


class PieceModel:
    """The pieces of a BPE model with byte fallback that leaves texts as they are."""

    def __init__(self, model: bytes):
        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [reader.id_to_piece(i) for i in range(reader.get_piece_size())]
        self.byte_ids = [i for i in range(len(names)) if reader.is_byte(i)]
        plain = [i for i in range(len(names)) if not (reader.is_byte(i) or reader.is_control(i) or reader.is_unknown(i))]
        self.pieces = {names[i]: i for i in plain}
        if (len(self.byte_ids) != 256 or any(map(reader.is_unused, plain))
                or "".join(reader.encode(" a  b ", out_type=str)) != " a  b ".replace(" ", BLANK).join([BLANK, ""])
                or any(c not in self.pieces for name in self.pieces for c in name)
                or any(a != BLANK and b == BLANK for name in self.pieces for a, b in zip(name, name[1:]))):
            raise ValueError("the model must be BPE with byte fallback, keep all blanks and have pieces within words")
        #: the bytes that each id stands for
        self.spelled = [b""] * len(names)
        for i in plain:
            self.spelled[i] = names[i].replace(BLANK, " ").encode()
        for byte, i in enumerate(self.byte_ids):
            self.spelled[i] = bytes([byte])
        self.spelled[reader.unk_id()] = " ⁇ ".encode()
        self.silent = {i for i in range(len(names)) if not self.spelled[i]}
        self.blank_first = {i for i in plain if names[i][0] == BLANK}

        order = {score: rank for rank, score in enumerate(sorted({reader.get_score(i) for i in plain}, reverse=True))}
        self.rank = np.full(len(names), NO_PIECE)
        self.rank[plain] = [order[reader.get_score(i)] for i in plain]
        merges = {(self.pieces[name[:k]] << 32) + self.pieces[name[k:]]: i for name, i in self.pieces.items()
                  for k in range(1, len(name)) if name[:k] in self.pieces and name[k:] in self.pieces}
        self.merges = merges
        self.pairs = np.array(sorted(merges))
        self.merged = np.array([merges[pair] for pair in self.pairs.tolist()])
        self.symbols = np.full(0x110000, -1, dtype=np.int64)
        singles = [name for name in self.pieces if len(name) == 1]
        self.symbols[[ord(c) for c in singles]] = [self.pieces[c] for c in singles]
        self.neighbours = np.unique([ord(a) << 32 | ord(b) for name in self.pieces for a, b in zip(name, name[1:])])
        self.known: dict[str, bytes] = {}

    def _formed(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair of symbols forms, and its rank."""
        keys = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        found = (self.pairs[at] == keys) & (left >= 0) & (right >= 0)
        return self.merged[at], np.where(found, self.rank[self.merged[at]], NO_PIECE)

    def _merge_rounds(self, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The merged symbols of all segments and the place of each; ``first`` marks where segments start."""
        place, done = np.arange(len(symbols)), []
        piece, rank = np.zeros(len(symbols), dtype=np.int64), np.full(len(symbols), NO_PIECE)
        changed = np.flatnonzero(~first) - 1
        while len(symbols):
            piece[changed], rank[changed] = self._formed(symbols[changed], symbols[changed + 1])
            starts = np.flatnonzero(first)
            best = np.minimum.reduceat((rank << 32) + np.arange(len(rank)), starts)
            merging = best < NO_PIECE << 32
            keep = np.repeat(merging, np.diff(starts, append=len(symbols)))
            done.append((symbols[~keep], place[~keep]))
            left = best[merging] & 0xFFFFFFFF
            symbols[left] = piece[left]
            rank[left] = NO_PIECE
            keep[left + 1] = False
            left = (np.cumsum(keep) - 1)[left]
            symbols, place, first, piece, rank = (a[keep] for a in (symbols, place, first, piece, rank))
            follows = np.append(~first, False)
            changed = np.concatenate([left[follows[left + 1]], left[follows[left]] - 1])
        symbols, place = (np.concatenate(parts) for parts in zip(*done))
        order = np.argsort(place)
        return symbols[order], place[order]

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The same merges for one long segment, from a heap of its pairs."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        ranks, end = self.rank.tolist(), len(symbols)

        def entry(i: int):
            j = after[i] if i >= 0 else end
            piece = self.merges.get((symbols[i] << 32) + symbols[j]) if j < end and symbols[i] >= 0 <= symbols[j] else None
            return None if piece is None else (ranks[piece], i, symbols[i], symbols[j], piece)

        heap = [e for e in map(entry, range(end)) if e]
        heapify(heap)
        gone = bytearray(end)
        while heap:
            _, i, left, right, piece = heappop(heap)
            j = after[i]
            if gone[i] or j == end or symbols[i] != left or symbols[j] != right:
                continue
            symbols[i], gone[j], after[i] = piece, 1, after[j]
            if after[j] < end:
                before[after[j]] = i
            for e in (entry(before[i]), entry(i)):
                if e:
                    heappush(heap, e)
        return [s for s, out in zip(symbols, gone) if not out]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as 32-bit numbers."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        ends = np.cumsum([len(w) for w in words])
        symbols = self.symbols[codes]
        first = ~np.isin((codes[:-1] << 32) + codes[1:], self.neighbours)
        first = np.concatenate([[True], first])
        first[ends[:-1]] = True
        starts = np.flatnonzero(first)
        sizes = np.diff(starts, append=len(codes))
        long = np.repeat(sizes > LONG, sizes)
        merged, place = self._merge_rounds(symbols[~long], first[~long]) if not long.all() else (symbols[:0], symbols[:0])
        place = np.flatnonzero(~long)[place]
        for k in np.flatnonzero(sizes > LONG):
            own = self._merge_long(symbols[starts[k]:starts[k] + sizes[k]].tolist())
            # the places inside a segment only keep the order
            merged, place = np.append(merged, own), np.append(place, starts[k] + np.arange(len(own)))
        order = np.argsort(place, kind="stable")
        merged, place = merged[order], place[order]
        unknown = np.flatnonzero(merged < 0)
        bounds = np.searchsorted(place, ends)
        if len(unknown):
            spelled = [[self.byte_ids[b] for b in chr(c).encode()] for c in codes[place[unknown]].tolist()]
            count = np.ones(len(merged), dtype=np.int64)
            count[unknown] = [len(s) for s in spelled]
            at = np.concatenate([[0], np.cumsum(count)])
            merged = np.repeat(merged, count)
            merged[merged < 0] = np.concatenate(spelled)
            bounds = at[bounds]
        merged = merged.astype("<i4")
        return [merged[a:b].tobytes() for a, b in zip([0, *bounds[:-1].tolist()], bounds.tolist())]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text."""
        split = [WORD.findall(BLANK + text.replace(" ", BLANK)) if text else [] for text in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list({word for words in split for word in words if word not in self.known})
        if new:
            self.known.update(zip(new, self._encode_words(new)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype="<i4") for words in split]

    def decode(self, ids: list[int] | None) -> str:
        """The text that ids stand for, without the blank that encoding puts in front."""
        lead = next((i for i in ids or () if self.spelled[i]), None)
        # bytes on both sides of a control id never form one character
        parts = [ids or ()] if self.silent.isdisjoint(ids or ()) else [list(own) for _, own in groupby(ids, self.silent.__contains__)]
        text = "".join(b"".join([self.spelled[i] for i in part]).decode(errors="each_byte") for part in parts)
        return text[lead in self.blank_first:]


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    """The pieces of a model file; one per worker process."""
    return PieceModel(model)


def _parts(column: pa.Array, lengths: pa.Array) -> Iterator[pa.Array]:
    """Successive slices of a column, whose values have the given lengths."""
    part = np.cumsum(lengths.fill_null(0).to_numpy(zero_copy_only=False)) // PART
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1)).tolist()
    for start, end in zip(cuts, cuts[1:]):
        yield column.slice(start, end - start)


def _encoded(model: PieceModel, texts: pa.Array) -> tuple[list[np.ndarray], pa.ListArray]:
    ids = model.encode(texts.to_pylist())
    offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return ids, pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids), pa.int32()))


def _decoded(model: PieceModel, ids: list[np.ndarray]) -> pa.Array:
    return pa.array([model.decode(own.tolist()) for own in ids], pa.string())


class PieceCodec:
    """Column functions over the content of a model file.

    ``encode`` turns texts into arrays of ids, ``decode`` turns such arrays into texts, and ``round_trip``
    gives both the ``ids`` of a text and the ``text`` they decode to, in one pass over the data.
    """

    def __init__(self, spark: SparkSession, model: bytes):
        shared = spark.sparkContext.broadcast(model)

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for texts in _parts(batch, pc.binary_length(batch)):
                    yield _encoded(piece_model(shared.value), texts)[1]

        @arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for lists in _parts(batch, pc.list_value_length(batch)):
                    ends = np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy())
                    yield _decoded(piece_model(shared.value), np.split(lists.flatten().to_numpy(), ends[:-1]))

        @arrow_udf("struct<ids: array<int>, text: string>")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for texts in _parts(batch, pc.binary_length(batch)):
                    ids, lists = _encoded(piece_model(shared.value), texts)
                    yield pa.StructArray.from_arrays([lists, _decoded(piece_model(shared.value), ids)], names=["ids", "text"])

        self.encode, self.decode, self.round_trip = encode, decode, round_trip
