"""Counting the tokens of texts by byte-pair merging, without making any ids."""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from logtally.llm.splitting import PieceMemo


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file, and the byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenCounter:
    """Counts tokens by a list of merges, lowest rank first.

    `special` lists strings that count as one token wherever they stand.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]], special: list[str]) -> None:
        symbol = {bytes([b]): b for b in range(256)}
        self.ranks: dict[int, int] = {}
        for rank, (left, right) in enumerate(merges):
            self.ranks[symbol[left] << 32 | symbol[right]] = rank
            symbol[left + right] = 256 + rank
        ordered = sorted(special, key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, ordered))) if special else None
        self.memo = PieceMemo(self.count_piece, sum)

    @classmethod
    def from_file(cls, path: str) -> TokenCounter:
        """Read the merges and special tokens of a byte-level vocabulary in JSON."""
        with open(path, encoding="utf-8") as source:
            stored = json.load(source)
        byte_of = byte_symbols()
        raw = lambda symbol: bytes(byte_of[c] for c in symbol)
        pairs = (m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"])
        return cls(
            [(raw(a), raw(b)) for a, b in pairs],
            [t["content"] for t in stored["added_tokens"]],
        )

    def count_piece(self, data: bytes) -> int:
        """Symbols of the piece less the merges made.

        Symbols form a linked list; a heap holds the mergeable neighbours by rank, then place. An
        entry is stale, and skipped, when its place no longer has that rank.
        """
        n, rank, push = len(data), self.ranks.get, heapq.heappush
        symbols, after, before = list(data), list(range(1, n + 1)), list(range(-1, n - 1))
        now = [rank(a << 32 | b, -1) for a, b in zip(data, data[1:])] + [-1]
        heap = [r * n + i for i, r in enumerate(now) if r >= 0]
        heapq.heapify(heap)
        merges = 0
        while heap:
            r, left = divmod(heapq.heappop(heap), n)
            if now[left] != r:
                continue
            merges += 1
            symbols[left] = merged = 256 + r
            gone = after[left]
            now[gone] = now[left] = -1
            after[left] = following = after[gone]
            if following < n:
                before[following] = left
                now[left] = r = rank(merged << 32 | symbols[following], -1)
                if r >= 0:
                    push(heap, r * n + left)
            if (back := before[left]) >= 0:
                now[back] = r = rank(symbols[back] << 32 | merged, -1)
                if r >= 0:
                    push(heap, r * n + back)
        return n - merges

    def count(self, text: str) -> int:
        """The number of tokens of a whole text."""
        if self.special is None:
            return sum(self.memo.over(text))
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(self.memo.over(part)) for part in parts)


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter.from_file(path)


def count_tokens(text: Column | str, vocabulary_path: str) -> Column:
    """The number of tokens of a text column; null and empty texts have none.

    `vocabulary_path` must be readable on every executor.
    """

    @F.arrow_udf(returnType="long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(vocabulary_path)
        return pa.array([counter.count(text.as_py() or "") for text in texts], pa.int64())

    return count(text)
