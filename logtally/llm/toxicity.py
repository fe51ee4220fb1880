"""Scoring toxicity by how well two dictionaries compress a text.

One zstandard dictionary is trained on toxic text and one on ordinary text. Windows of a text are
compressed with both; where toxic language stands, the toxic dictionary saves more bytes. Windows
begin at every word, so that none of them has to cut a passage; those without a word of the toxic
dictionary save nothing and are passed over. The
largest saving of any window, held against a threshold calibrated on other labelled texts, gives
the score.

Words go in as codes of equal width, so that a short word weighs as much as a long one. The
dictionaries are trained on the words by which the two kinds of text differ: what both have, both
would compress alike.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.wordhash import WordHasher, run_hashes

#: Labelled texts of each kind that a model is fitted on at most; half calibrate the threshold.
SAMPLE_TEXTS = 3000
WINDOW_WORDS = 16
DICTIONARY_BYTES = 4096
CODE_BYTES = 16
#: A word marks a kind of text if this share of its texts has it, and so many times the other's.
LEAST_SHARE = 0.01
LEAST_LIFT = 10
#: Fewer texts than this say nothing about a word.
LEAST_TEXTS = 8
#: Share of toxic texts to expect; weighs missed texts against false alarms.
TOXIC_SHARE = 0.1
#: Bytes saved beyond the threshold that raise the score from 0.5 to 0.73.
SCORE_BYTES = 4.0

_WORDS = WordHasher(lambda b: 0x61 <= b <= 0x7A or b >= 0x80)


@dataclass(frozen=True)
class ToxicityModel:
    """The contents of both dictionaries and the saving from which on a text is toxic."""

    toxic: bytes
    ordinary: bytes
    threshold: float


def _codes(words: np.ndarray) -> bytes:
    return np.stack([words, run_hashes(words, 1)], axis=1).tobytes()


def _marking(own: list[np.ndarray], other: list[np.ndarray]) -> list[bytes]:
    """The texts of one kind, reduced to the words that mark it."""
    count = lambda texts: Counter(w for words in texts for w in np.unique(words).tolist())
    here, there = count(own), count(other)
    share = lambda word: (there[word] + 0.5) / (len(other) + 1)
    marks = np.array(
        [
            w
            for w, n in here.items()
            if n >= LEAST_TEXTS and n / len(own) >= max(LEAST_SHARE, LEAST_LIFT * share(w))
        ],
        dtype=np.uint64,
    )
    return [_codes(kept) for words in own if len(kept := words[np.isin(words, marks)])]


def _dictionary(samples: list[bytes]) -> bytes:
    """Trained dictionary content; with too few samples to train on, their end."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=64, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, write_content_size=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS
    )
    kind = zstandard.DICT_TYPE_RAWCONTENT
    stored = zstandard.ZstdCompressionDict(content, dict_type=kind) if content else None
    return zstandard.ZstdCompressor(dict_data=stored, compression_params=settings)


def _savings(model: ToxicityModel):
    """A function from the words of a text to the largest saving of any window; 0 without words."""
    toxic, ordinary = _compressor(model.toxic).compress, _compressor(model.ordinary).compress
    half = CODE_BYTES // 2
    # A dictionary may cut a code, so either half of it tells that the word is there.
    places = range(len(model.toxic) - half + 1)
    held = np.frombuffer(b"".join(model.toxic[at : at + half] for at in places), np.uint64)

    def largest(words: np.ndarray) -> int:
        known = np.flatnonzero(np.isin(words, held) | np.isin(run_hashes(words, 1), held))
        last = max(0, len(words) - WINDOW_WORDS)
        starts = {at for k in known.tolist() for at in range(max(0, k - WINDOW_WORDS + 1), min(k, last) + 1)}
        codes = _codes(words)
        windows = {codes[CODE_BYTES * at : CODE_BYTES * (at + WINDOW_WORDS)] for at in starts}
        return max((len(ordinary(w)) - len(toxic(w)) for w in windows), default=0)

    return largest


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Fit a model on (label, text) rows, label 1 for toxic; the rows are collected.

    Without toxic or without ordinary texts, the model calls nothing toxic.
    """
    texts = sample.where("text IS NOT NULL").distinct().orderBy(F.xxhash64("text")).collect()
    words = [(row.label, _WORDS.hashes(row.text.encode())) for row in texts]
    kinds = [[w for label, w in words if (label == 1) == toxic] for toxic in (True, False)]
    fitted = [own[::2] for own in kinds]
    if not all(fitted):
        return ToxicityModel(b"", b"", 1.0)
    model = ToxicityModel(
        _dictionary(_marking(fitted[0], fitted[1])), _dictionary(_marking(fitted[1], fitted[0])), 1.0
    )
    largest = _savings(model)
    rest = [np.array([largest(w) for w in own[1::2] or own]) for own in kinds]
    levels = range(1, max(2, int(max(r.max() for r in rest)) + 1))
    missed, alarms = (lambda x: (rest[0] < x).mean()), (lambda x: (rest[1] >= x).mean())
    errors = [(TOXIC_SHARE * missed(x) + (1 - TOXIC_SHARE) * alarms(x), x) for x in levels]
    fewest = min(errors)[0]
    best = [x for wrong, x in errors if wrong == fewest]
    return ToxicityModel(model.toxic, model.ordinary, float(best[len(best) // 2]) - 0.5)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """A score from 0 to 1 for a text column; toxic from 0.5 on. Null and empty texts save nothing."""

    @F.arrow_udf(returnType="double")
    def score(texts: pa.Array) -> pa.Array:
        largest, found = _savings(model), [np.zeros(0)]
        for _, counts, words in _WORDS.groups(texts):
            own = np.split(words, np.cumsum(counts)[:-1])
            found.append(np.array([largest(w) for w in own], dtype=float))
        beyond = (np.concatenate(found) - model.threshold) / SCORE_BYTES
        return pa.array(1 / (1 + np.exp(-np.clip(beyond, -30, 30))))

    return score(text)
