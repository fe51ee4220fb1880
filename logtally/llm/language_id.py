"""Telling the language of texts by character models with interpolated Kneser-Ney smoothing.

A text gets the language whose model needs the fewest bits per character for it. Texts that even
the best model finds strange, judged by texts of known language, are marked as not accepted.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
#: Texts of each language that the models are fitted on at most; a tenth calibrates rejection.
SAMPLE_TEXTS = 400
UNKNOWN = "und"
#: Share of texts of known languages that may be rejected.
REJECTED_SHARE = 0.005
#: How fast the score falls as other languages come closer, per bit and character.
SHARPNESS = 8.0

_BITS = np.uint64(15)
_GROUP_CHARS = 1 << 19


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case letter of each code point, 0 for what is no letter."""
    found = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        if (c := chr(point)).isalpha():
            found[point] = ord(c.lower()[0])
    return found


def _points(text: str) -> np.ndarray:
    """Lower-case letters of a text, with one 0 around and between words; empty without letters."""
    found = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
    kept = (found[1:] != 0) | (found[:-1] != 0)
    return found[np.append(True, kept)] if kept.any() else found[:0]


def _grams(codes: np.ndarray, order: int) -> np.ndarray:
    """The runs of `order` character codes as single numbers."""
    count = len(codes) - order + 1
    total = np.zeros(max(count, 0), np.uint64)
    for i in range(order if count > 0 else 0):
        total = total << _BITS | codes[i : i + count]
    return total


def _text_grams(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The run that ends in each character of texts in a row; the gap between words fills their starts."""
    before = ORDER - 1
    places = np.arange(len(codes)) + before * np.repeat(np.arange(len(sizes)), sizes)
    padded = np.zeros(len(codes) + before * len(sizes), np.uint64)
    padded[places + before] = codes
    return _grams(padded, ORDER)[places]


class CharacterModel:
    """One language's probabilities, in sorted arrays of the runs seen, by length."""

    def __init__(self, texts: list[np.ndarray], characters: int) -> None:
        self.floor, self.levels = 1 / (characters + 1), []
        codes = np.concatenate(texts or [np.zeros(0, np.uint64)])
        grams = _text_grams(codes, np.array([len(t) for t in texts], np.int64))
        keys, counts = np.unique(grams, return_counts=True)
        tables = [(keys, counts)]
        for order in range(ORDER - 1, 0, -1):  # a shorter run counts once for each character before it
            shorter = tables[-1][0] & np.uint64((1 << int(_BITS) * order) - 1)
            tables.append(np.unique(shorter, return_counts=True))
        for keys, counts in reversed(tables):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
            contexts, at = np.unique(keys >> _BITS, return_inverse=True)
            totals = np.bincount(at, counts, len(contexts))
            left = discount * np.bincount(at, minlength=len(contexts)) / np.maximum(totals, 1)
            self.levels.append((keys, (counts - discount) / totals[at], contexts, left))

    def probabilities(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """The probability of the last character of each run after those before it."""
        if order == 0:
            return np.full(len(grams), self.floor)
        keys, seen, contexts, left = self.levels[order - 1]
        shorter = grams & np.uint64((1 << int(_BITS) * (order - 1)) - 1)
        lower = self.probabilities(shorter, order - 1)
        own, own_found = _look_up(keys, grams)
        context, found = _look_up(contexts, grams >> _BITS)
        weight = np.where(found, left[context], 1.0) if len(left) else 1.0
        return weight * lower + (np.where(own_found, seen[own], 0.0) if len(seen) else 0.0)


def _look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


class LanguageModels:
    """The models of all languages, with the bits of every known run in one sorted table."""

    def __init__(self, texts: dict[str, list[str]]) -> None:
        self.languages = sorted(texts)
        points = {k: [p for t in texts[k] if len(p := _points(t))] for k in self.languages}
        known = np.unique(np.concatenate([np.zeros(1, np.uint32), *(p for v in points.values() for p in v)]))
        self.characters = known[: (1 << int(_BITS)) - 1]
        coded = {k: [self._codes(p) for p in v] for k, v in points.items()}
        fitted = {k: [t for i, t in enumerate(v) if i % 10 or len(v) < 10] for k, v in coded.items()}
        self.models = [CharacterModel(fitted[k], len(self.characters)) for k in self.languages]
        self.keys = np.unique(np.concatenate([m.levels[-1][0] for m in self.models] or [np.zeros(0, np.uint64)]))
        self.bits = self._bits(self.keys)
        self.limit = np.inf
        rest = [t for v in coded.values() if len(v) >= 10 for t in v[::10]]
        if rest:
            entropies = self.entropies(np.concatenate(rest), np.array([len(t) for t in rest]))
            self.limit = float(np.quantile(entropies.min(axis=1), 1 - REJECTED_SHARE)) * 1.1

    def _codes(self, points: np.ndarray) -> np.ndarray:
        """The place of each character among the known ones; unknown letters share a code."""
        at, found = _look_up(self.characters, points)
        return np.where(found, at, len(self.characters)).astype(np.uint64)

    def _bits(self, grams: np.ndarray) -> np.ndarray:
        return np.stack([-np.log2(m.probabilities(grams)) for m in self.models], axis=1).astype(np.float32)

    def entropies(self, codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Bits per character of texts in a row, one column for each language."""
        grams = _text_grams(codes, sizes)
        at, found = _look_up(self.keys, grams)
        bits = self.bits[at]
        if len(new := np.flatnonzero(~found)):
            fresh, back = np.unique(grams[new], return_inverse=True)
            bits[new] = self._bits(fresh)[back]
        starts = np.cumsum(sizes) - sizes
        return np.add.reduceat(bits, starts, axis=0, dtype=np.float64) / sizes[:, None]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and acceptance of each text."""
        points = [_points(t) for t in texts]
        sizes = np.array([len(p) for p in points], dtype=np.int64)
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        accepted = np.zeros(len(texts), bool)
        lettered = np.flatnonzero(sizes)
        if len(lettered) and self.languages:
            codes = self._codes(np.concatenate(points))
            entropies = self.entropies(codes, sizes[lettered])
            best = entropies.argmin(axis=1)
            least = entropies.min(axis=1, keepdims=True)
            scores[lettered] = 1 / np.exp2(SHARPNESS * (least - entropies)).sum(axis=1)
            accepted[lettered] = least[:, 0] <= self.limit
            for i, k in zip(lettered, best):
                names[i] = self.languages[k]
        return names, scores, accepted


def fit_languages(sample: DataFrame) -> LanguageModels:
    """Fit models on (label, text) rows, where label is a language; the rows are collected."""
    texts: dict[str, list[str]] = {}
    for label, text in sample.where("text IS NOT NULL").distinct().orderBy("label", F.xxhash64("text")).collect():
        texts.setdefault(label, []).append(text)
    return LanguageModels(texts)


def identify_language(docs: DataFrame, models: LanguageModels) -> Column:
    """struct<lang, score, accepted> for the text column of `docs`.

    lang is `und` for null texts and those without letters, and if no language is known.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf(returnType="struct<lang:string,score:double,accepted:boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores, accepted, group, size = [], [np.zeros(0)], [np.zeros(0, bool)], [], 0
        for i, text in enumerate(texts, 1):
            group.append(text.as_py() or "")
            size += len(group[-1])
            if size >= _GROUP_CHARS or i == len(texts):
                found = shared.value.predict(group)
                names += found[0]
                scores.append(found[1])
                accepted.append(found[2])
                group, size = [], 0
        columns = pa.array(names, pa.string()), pa.array(np.concatenate(scores)), pa.array(np.concatenate(accepted))
        return pa.StructArray.from_arrays(columns, ["lang", "score", "accepted"])

    return identify(docs["text"])
