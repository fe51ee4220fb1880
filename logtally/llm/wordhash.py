"""64-bit hashes of words and of runs of words, computed over whole byte arrays with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at once; longer texts are cut at a byte between words.
CHUNK_BYTES = 1 << 20
#: Texts handled together at most.
GROUP_TEXTS = 1 << 11

_BASE = 0x9E3779B97F4A7C15
_RUN_BASE = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[str, np.ndarray] = {}


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each value over the whole 64-bit range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE^i and its inverse modulo 2^64 for i below n."""
    if len(_powers.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


class WordHasher:
    """Hashes the words of a text. Words are maximal runs of bytes that `is_word` accepts.

    `is_word` takes a byte value; A-Z count as a-z. Equal words have equal hashes whatever text
    they stand in; different words differ but for 64-bit collisions.
    """

    def __init__(self, is_word) -> None:
        folded = [b + 32 if 65 <= b <= 90 else b for b in range(256)]
        self.word = np.array([is_word(b) for b in folded], dtype=bool)
        self.value = _mix(np.array(folded, dtype=np.uint64) + np.uint64(1))

    def _hash_chunk(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word starts, and its hash."""
        mask = np.zeros(len(data) + 2, dtype=bool)
        mask[1:-1] = self.word[data]
        edges = np.flatnonzero(mask[1:] != mask[:-1])
        starts, ends = edges[::2], edges[1::2]
        up, down = _power_tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.value[data] * up[: len(data)], out=sums[1:])
        words = (sums[ends] - sums[starts]) * down[starts]
        return starts, _mix(words + (ends - starts).astype(np.uint64))

    def hashes(self, text: bytes) -> np.ndarray:
        """The hash of every word of a UTF-8 text, in order."""
        data = np.frombuffer(text, dtype=np.uint8)
        if len(data) <= CHUNK_BYTES:
            return self._hash_chunk(data)[1]
        parts, at = [], 0
        while at < len(data):
            end, reach = min(at + CHUNK_BYTES, len(data)), CHUNK_BYTES
            while end < len(data):
                gaps = np.flatnonzero(~self.word[data[at : at + reach]])
                if len(gaps):
                    end = at + int(gaps[-1]) + 1
                    break
                reach *= 2  # one word fills the chunk
                end = min(at + reach, len(data))
            parts.append(self._hash_chunk(data[at:end])[1])
            at = end
        return np.concatenate(parts)

    def groups(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Handle many texts at once: the first row of each group, the words of each text, all hashes.

        Groups cover every row in order; null texts have no words. A line feed must not be part
        of a word, as it keeps the texts of a group apart.
        """
        sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1])
        first = 0
        while first < len(texts):
            reach = np.searchsorted(np.cumsum(sizes[first : first + GROUP_TEXTS]), CHUNK_BYTES // 2)
            last = min(first + max(1, int(reach)), len(texts))
            group = [t or b"" for t in texts.slice(first, last - first).cast(pa.binary()).to_pylist()]
            if last == first + 1:
                words = self.hashes(group[0])
                yield first, np.array([len(words)]), words
            else:
                starts, words = self._hash_chunk(np.frombuffer(b"\n".join(group), np.uint8))
                ends = np.cumsum([len(t) + 1 for t in group])
                yield first, np.diff(np.searchsorted(starts, ends), prepend=0), words
            first = last


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of `length` consecutive words; none if there are fewer."""
    count = len(words) - length + 1
    if count <= 0:
        return words[:0]
    total = words[:count].copy()
    for i in range(1, length):
        total = total * _RUN_BASE + words[i : i + count]
    return _mix(total + np.uint64(length))
