"""Byte-level byte-pair encoding and decoding as a tree reduction.

Encodings of two neighbouring stretches of bytes can be joined without starting over: only the
tokens near the seam may change. A stretch is halved down to short leaves, and neighbours are
joined up the tree by encoding a window around the seam again. The window grows until the tokens
beside it are sure to stay: a sequence of tokens is the encoding of its bytes exactly when every
two neighbours, encoded together, stay as they are. Decoding joins the bytes of tokens up the
same kind of tree.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from logtally.llm.splitting import PieceMemo

#: Stretches up to this length are encoded in one go, and remembered.
LEAF_BYTES = 6
#: Encodings of leaves and seams kept per task; dropped and refilled when full.
SHORT_ENTRIES = 400_000
#: Tokens that a leaf of the decoding tree holds.
LEAF_TOKENS = 4096


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairCodec:
    """Encodes and decodes bytes by merge ranks; ids are the ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = dict(zip(ranks.values(), ranks))
        self._settled: dict[tuple[int, int], bool] = {}
        self._short: dict[bytes, list[int]] = {}
        self.memo = PieceMemo(lambda p: array("i", self.encode_piece(p)).tobytes(), b"".join)

    def _merge(self, data: bytes) -> list[int]:
        """The encoding of a stretch in one go: merge the lowest-ranked neighbours, leftmost first."""
        rank, n = self.ranks.get, len(data)
        ends, before = list(range(1, n + 1)), list(range(-1, n - 1))
        alive = bytearray(b"\1") * n
        waiting = [(r, i, i + 2) for i in range(n - 1) if (r := rank(data[i : i + 2])) is not None]
        heapq.heapify(waiting)
        while waiting:
            _, left, end = heapq.heappop(waiting)
            right = ends[left]
            if not alive[left] or right >= n or ends[right] != end:
                continue
            alive[right], ends[left] = 0, end
            if end < n:
                before[end] = left
                if (r := rank(data[left : ends[end]])) is not None:
                    heapq.heappush(waiting, (r, left, ends[end]))
            if (back := before[left]) >= 0 and (r := rank(data[back:end])) is not None:
                heapq.heappush(waiting, (r, back, end))
        return [self.ranks[data[i : ends[i]]] for i in range(n) if alive[i]]

    def _direct(self, data: bytes) -> list[int]:
        """As `_merge`, remembering short stretches: the same leaves and seams come up all the time."""
        found = self._short.get(data)
        if found is None:
            found = self._merge(data)
            if len(data) <= 4 * LEAF_BYTES:
                if len(self._short) >= SHORT_ENTRIES:
                    self._short.clear()
                self._short[data] = found
        return found

    def _stays(self, left: int, right: int) -> bool:
        """Whether two neighbours, encoded together, are these two tokens again."""
        known = self._settled.get((left, right))
        if known is None:
            if len(self._settled) > 100_000:
                self._settled.clear()
            pair = self.tokens[left] + self.tokens[right]
            known = self._settled[left, right] = self._merge(pair) == [left, right]
        return known

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two stretches in a row, from the encodings of each."""
        if not left or not right or self._stays(left[-1], right[0]):
            return left + right
        width = 1
        while True:
            kept, rest = left[:-width], right[width:]
            seam = b"".join(map(self.tokens.__getitem__, left[-width:] + right[:width]))
            window = self._direct(seam)
            if (not kept or self._stays(kept[-1], window[0])) and (
                not rest or self._stays(window[-1], rest[0])
            ):
                return kept + window + rest
            width *= 2

    def encode_piece(self, data: bytes) -> list[int]:
        """The ids of one piece of a split text."""
        if (whole := self.ranks.get(data)) is not None:
            return [whole]
        if len(data) <= LEAF_BYTES:
            return self._direct(data)
        middle = len(data) // 2
        return self.join(self.encode_piece(data[:middle]), self.encode_piece(data[middle:]))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text; special tokens are ordinary text."""
        return np.frombuffer(b"".join(self.memo.over(text)), dtype=np.int32)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a sequence of ids."""
        if len(ids) <= LEAF_TOKENS:
            return b"".join(map(self.tokens.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def _codec(path: str) -> BytePairCodec:
    return BytePairCodec(load_ranks(path))


def _encoded(codec: BytePairCodec, texts: pa.Array) -> pa.ListArray:
    ids = [np.zeros(0, dtype=np.int32), *(codec.encode(text.as_py() or "") for text in texts)]
    ends = np.cumsum([len(i) for i in ids]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(ids))


def _decoded(codec: BytePairCodec, ids: pa.ListArray) -> pa.Array:
    return pa.array([codec.decode(row.values.to_numpy().tolist() if row.is_valid else []) for row in ids], pa.binary())


def encode_text(text: Column | str, ranks_path: str) -> Column:
    """The token ids of a text column, as array<int>; null and empty texts give an empty array.

    `ranks_path` must be readable on every executor.
    """

    @F.arrow_udf(returnType=ArrayType(IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        return _encoded(_codec(ranks_path), texts)

    return encode(text)


def decode_tokens(ids: Column | str, ranks_path: str) -> Column:
    """The bytes that an array of token ids stands for; null gives empty bytes."""

    @F.arrow_udf(returnType=BinaryType())
    def decode(rows: pa.Array) -> pa.Array:
        return _decoded(_codec(ranks_path), rows)

    return decode(ids)


def round_trip(text: Column | str, ranks_path: str) -> Column:
    """The token ids of a text column and the bytes they decode to, as struct<ids, decoded>.

    The same as `encode_text` and then `decode_tokens`, but each text is encoded once: Spark joins
    these two into one step that encodes for the ids and again for the decoding.
    """

    @F.arrow_udf(returnType="ids array<int>, decoded binary")
    def both(texts: pa.Array) -> pa.Array:
        codec = _codec(ranks_path)
        ids = _encoded(codec, texts)
        return pa.StructArray.from_arrays([ids, _decoded(codec, ids)], ["ids", "decoded"])

    return both(text)
