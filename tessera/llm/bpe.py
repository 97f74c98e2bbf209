"""Byte-level BPE: texts to token ids and back.

Texts are split into pieces (see ``pretokens``), each piece is merged by the
vocabulary's ranks, and merged pieces are remembered.  Beside the ids, the
byte position where each token ends is kept; decoding writes every token's
bytes to its place at once.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from .pretokens import piece_starts

MOST_REMEMBERED = 250_000  # pieces; the memory is emptied when it is full
USUAL_POINTS = 40  # longer pieces are merged singly
POINTS_AT_ONCE = 1 << 18  # a longer text is still split in one go


class Merges(dict):
    """The token ids of pieces of text, worked out once for each piece; maps
    a piece to its number in the arrays ``starts`` and ``sizes`` over ``ids``.

    New pieces of usual length are merged together, one step of all of them
    at a time; long ones singly, with a heap of their mergeable pairs.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.forget()
        self.ranks = ranks
        self.width = max(ranks.values()) + 1
        pairs = {
            ranks[token[:i]] * self.width + ranks[token[i:]]: rank
            for token, rank in ranks.items() for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.pairs = np.array(sorted(pairs))
        self.joined = np.array([pairs[p] for p in self.pairs.tolist()])
        self.single = np.array([ranks[bytes([b])] for b in range(256)])

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        self.new.append(piece)
        return number

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(number of tokens of each piece, all token ids)."""
        if len(self) >= MOST_REMEMBERED:
            self.forget()
        which = np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces))
        self.learn()
        sizes = self.sizes[which]
        shift = np.repeat(self.starts[which] - np.cumsum(sizes) + sizes, sizes)
        return sizes, self.ids[shift + np.arange(len(shift))]

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.ids, self.starts, self.sizes = (np.zeros(0, np.int64) for _ in range(3))

    def learn(self) -> None:
        """Merge the pieces met for the first time and append their ids."""
        usual = np.array([len(p) <= USUAL_POINTS for p in self.new], bool)
        owner, ids = self.merge_all([p.encode() for p in self.new if len(p) <= USUAL_POINTS])
        owners, parts = [np.flatnonzero(usual)[owner]], [ids]
        for i in np.flatnonzero(~usual).tolist():
            parts.append(np.array(self.merge(self.new[i].encode())))
            owners.append(np.full(len(parts[-1]), i))
        owner, ids = np.concatenate(owners), np.concatenate(parts)
        sizes = np.bincount(owner, minlength=len(usual))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.ids = np.append(self.ids, ids[np.argsort(owner, kind="stable")])
        self.new = []

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.joined[at], self.width)

    def merge_all(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """In every piece join the neighbouring parts of lowest rank, leftmost
        first, until no piece has two neighbours that form a token.  Returns
        (piece number, id) of all tokens, in order within each piece."""
        if not pieces:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        none = self.width  # the rank of neighbours that form no token
        ids = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        rank = np.full(len(ids), none)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inside] = self._ranks(ids[inside], ids[inside + 1])
        done = []
        while len(ids):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(ids))))
            final = lowest == none
            done.append((owner[final], ids[final]))
            best = np.flatnonzero((rank == lowest) & ~final)
            best = best[np.append(True, owner[best][1:] != owner[best][:-1])[: len(best)]]
            ids[best] = rank[best]
            stays = ~final
            stays[best + 1] = False
            moved = np.cumsum(stays) - 1
            ids, owner, rank = ids[stays], owner[stays], rank[stays]
            # Only the new part's pairs with its neighbours have new ranks.
            best = moved[best]
            rank[best] = none
            left = np.concatenate([best, best[best > 0] - 1])
            left = left[left + 1 < len(ids)]
            left = left[owner[left] == owner[left + 1]]
            rank[left] = self._ranks(ids[left], ids[left + 1])
        owner, ids = (np.concatenate(x) for x in zip(*done))
        return owner, ids

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """The same for one piece, in time that grows little faster than its length."""
        rank = self.ranks.get
        n = len(piece)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        current = [rank(piece[i : i + 2]) for i in range(n)]
        current[-1] = None
        heap = [(r, i) for i, r in enumerate(current) if r is not None]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            if current[i] != r:
                continue
            gone = after[i]
            current[gone] = None
            end = after[i] = after[gone]
            if end < n:
                before[end] = i
                current[i] = new = rank(piece[i : after[end]])
                if new is not None:
                    heapq.heappush(heap, (new, i))
            else:
                current[i] = None
            left = before[i]
            if left >= 0:
                current[left] = new = rank(piece[left:end])
                if new is not None:
                    heapq.heappush(heap, (new, left))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return tuple(ids)


def _ranks(lines: bytes) -> dict[bytes, int]:
    pairs = (line.split() for line in lines.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class Tokens:
    """The bytes of a rank file's tokens, one after the other."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.array([len(t) for t in tokens], np.int32)
        self.starts = np.cumsum(self.sizes, dtype=np.int32) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        shift = np.repeat(self.starts[ids] - (ends - sizes), sizes)
        return self.bytes[shift + np.arange(len(shift))].tobytes()


class Vocabulary(Tokens):
    """A rank file's tokens and merges."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__(ranks)
        self.merges = Merges(ranks)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(number of tokens per text, all ids, each token's end in its text's bytes)."""
        joined = "\n".join(texts) + "\n"
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = piece_starts(np.frombuffer(joined.encode("utf-32-le"), np.uint32), ends)
        stops = np.append(starts[1:], len(joined))
        real = ~np.isin(starts, ends, assume_unique=True)
        starts, stops = starts[real], stops[real]
        pieces = [joined[a:b] for a, b in zip(starts.tolist(), stops.tolist())]
        sizes, ids = self.merges.encode(pieces)
        upto = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, ends)]  # tokens up to each text's end
        counts = np.diff(upto, prepend=0)
        last = np.cumsum(self.sizes[ids])
        earlier = np.concatenate([[0], last])[upto - counts]
        return counts, ids, last - np.repeat(earlier, counts)


@lru_cache(1)
def _vocabulary(lines: bytes) -> Vocabulary:
    return Vocabulary(_ranks(lines))


@lru_cache(1)
def _tokens(lines: bytes) -> Tokens:
    return Tokens(_ranks(lines))


def _chunks(texts: pa.Array):
    """The texts (null: empty) in lists of bounded length."""
    held, points = [], 0
    for value in texts:
        held.append(value.as_py() or "")
        points += len(held[-1])
        if points >= POINTS_AT_ONCE:
            yield held
            held, points = [], 0
    if held:
        yield held


def _list(counts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32()))


class Codec:
    """Encodes and decodes columns with the vocabulary of a rank file
    (lines of base64 token and rank).  The file is read once, where the
    session runs, and sent to the tasks; its size does not depend on the
    data."""

    def __init__(self, spark: SparkSession, rank_file: str):
        with open(rank_file, "rb") as lines:
            self.lines = spark.sparkContext.broadcast(lines.read())

    def encode(self, docs: DataFrame, text: str = "text", decode: bool = False) -> DataFrame:
        """``docs`` with, in place of the text, ``ids`` (array of int) and
        ``ends`` (where each token ends in the text's UTF-8 bytes); columns
        that already have these names are replaced.  Null and empty texts have
        no tokens.  Special tokens' names are ordinary text.

        With ``decode`` the ids are at once turned back into bytes, as the
        column ``decoded``.  Results leave a task in small portions, so it
        never holds the ids of many documents.
        """
        shared = self.lines
        kept = [c for c in docs.columns if c not in (text, "ids", "ends", "decoded")]
        rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text).cast("string").alias("text"))
        schema = StructType(rows.schema.fields[:-1]).add("ids", ArrayType(IntegerType())).add("ends", ArrayType(IntegerType()))
        if decode:
            schema = schema.add("decoded", BinaryType())

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabulary = _vocabulary(shared.value)
            for batch in batches:
                at = 0
                for held in _chunks(batch.column(len(kept))):
                    counts, ids, ends = vocabulary.encode(held)
                    columns = [*batch.slice(at, len(held)).columns[:-1], _list(counts, ids), _list(counts, ends)]
                    if decode:
                        cuts = np.cumsum(counts)
                        parts = zip(cuts - counts, cuts)
                        columns.append(pa.array([vocabulary.decode(ids[a:b], ends[a:b]) for a, b in parts], pa.binary()))
                    at += len(held)
                    yield pa.RecordBatch.from_arrays(columns, schema.names)

        return rows.mapInArrow(encode, schema)

    def decode(self, encoded: DataFrame, to: str = "decoded") -> DataFrame:
        """``encoded`` with the binary column ``to``: the bytes of its ``ids``."""
        shared = self.lines

        @F.arrow_udf("binary")
        def decode(ids: pa.Array, ends: pa.Array) -> pa.Array:
            vocabulary = _tokens(shared.value)
            at = ids.offsets.to_numpy()
            flat, stops = ids.values.to_numpy(), ends.values.to_numpy()
            return pa.array([vocabulary.decode(flat[a:b], stops[a:b]) for a, b in zip(at, at[1:])], pa.binary())

        return encoded.withColumn(to, decode("ids", "ends"))
