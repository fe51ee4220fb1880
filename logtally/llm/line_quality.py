"""Judging texts line by line with a linear-chain conditional random field.

Every line that is not blank is labelled good or bad, by features of its own and of the lines around
it, and by the labels of its neighbours. A text's quality is the mean probability of its lines to be
good, weighted by their length.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts of each kind that a model is fitted on at most.
SAMPLE_TEXTS = 1000
#: Neighbouring lines that fitting takes from one text at most, from its middle.
SAMPLE_LINES = 100
#: Steps of the fitting, their size, and how strongly weights are drawn to zero.
STEPS, STEP_SIZE, SHRINKAGE = 100, 0.15, 3e-4
#: Keeps probabilities away from exact 0 and 1.
LARGEST_LOGIT = 30.0
_GROUP_LINES = 1 << 14

_SIGNS = re.compile(r"[^\w\s]")
_DOUBLED_SIGNS = re.compile(r"([^\w\s])\1")
_LONE_SIGNS = re.compile(r"(?<!\S)[^\w\s]+(?!\S)")
_DIGITS = re.compile(r"\d")
OWN_FEATURES = 12


def _line_features(line: str, before: str) -> tuple[float, ...]:
    """What a line looks like; `before` is the line before it."""
    words = line.split()
    count = len(words)
    return (
        np.log1p(len(line)) / 5,
        len(line) / count / 10,
        sum(a == b for a, b in pairwise(words)) / count,
        len(set(words)) / count,
        sum(map(str.isupper, words)) / count,
        len(_SIGNS.findall(line)) / len(line),
        len(_DOUBLED_SIGNS.findall(line)) / count,
        len(_LONE_SIGNS.findall(line)) / count,
        len(_DIGITS.findall(line)) / len(line),
        words[0][0].isupper(),
        words[-1][-1] in ".!?…:;\"'”»)",
        line == before,
    )


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features and lengths of the lines of a text that are not blank.

    Each row holds the features of a line, of the one before and of the one after, and whether it is
    the first or last. A text without such lines counts as one line that has no features.
    """
    lines = [line for line in (text or "").split("\n") if line.strip()]
    own = np.zeros((max(len(lines), 1) + 2, OWN_FEATURES), np.float32)
    for i, line in enumerate(lines, 1):
        own[i] = _line_features(line, lines[i - 2] if i > 1 else "")
    edges = np.zeros((len(own) - 2, 3), np.float32)
    edges[:, 0] = edges[0, 1] = edges[-1, 2] = 1
    lengths = np.array([len(line) for line in lines] or [1], np.int64)
    return np.hstack([own[1:-1], own[:-2], own[2:], edges]), lengths


def _chained(steps: np.ndarray, longest: int) -> np.ndarray:
    """Products of each matrix with up to `longest` before it, each scaled to a sum of 1.

    Matrices lie along the last axis, which keeps every operation on long arrays.
    """
    reach = 1
    while reach < longest:
        joined = steps.copy()
        joined[..., reach:] = np.einsum("ijn,jkn->ikn", steps[..., :-reach], steps[..., reach:])
        steps = joined / joined.sum(axis=(0, 1))
        reach *= 2
    return steps


@dataclass(frozen=True)
class LineModel:
    """Weights of the features, and the log-odds of neighbours to have the same label, good or bad."""

    weights: np.ndarray
    switches: np.ndarray

    def marginals(self, features: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of the labels (bad, good) of lines, and of those of each line and the one before.

        The last axis is that of the lines. The lines of several texts stand in a row, `sizes` of each; texts do not affect each other.
        Products of transition matrices are formed pairwise over growing distances, forward and
        backward, so that long texts take no more steps than the logarithm of their lines.
        """
        logits = np.clip(features @ self.weights, -LARGEST_LOGIT, LARGEST_LOGIT)
        good = 1 / (1 + np.exp(-logits))
        own = np.stack([1 - good, good]).clip(1e-13)
        starts = np.cumsum(sizes) - sizes
        between = np.repeat(np.exp(np.clip(self.switches, -5, 5))[:, :, None], own.shape[1], axis=2)
        between[..., starts] = 1  # a text knows nothing of the one before
        steps = between * own
        longest = int(sizes.max(initial=1)) + 1
        forward = _chained(steps / steps.sum(axis=(0, 1)), longest).sum(axis=0)
        # Backward, the same products come from the transposed matrices in reverse.
        following = np.concatenate([steps[..., 1:], np.ones((2, 2, 1))], axis=2)
        backward = _chained(following.transpose(1, 0, 2)[..., ::-1], longest).sum(axis=0)[:, ::-1]
        single = forward * backward
        pairs = np.zeros_like(steps)
        pairs[..., 1:] = forward[:, None, :-1] * between[..., 1:] * (own * backward)[:, 1:]
        pairs[..., starts] = 0
        total = pairs.sum(axis=(0, 1))
        return single / single.sum(axis=0), pairs / np.where(total, total, 1)

    def qualities(self, texts: list[str | None]) -> np.ndarray:
        """The mean probability of a line to be good in each text, weighted by length."""
        parts = [line_features(text) for text in texts]
        sizes = np.array([len(lengths) for _, lengths in parts], np.int64)
        good = self.marginals(np.vstack([rows for rows, _ in parts]), sizes)[0][1]
        lengths = np.concatenate([lengths for _, lengths in parts])
        starts = np.cumsum(sizes) - sizes
        return np.add.reduceat(good * lengths, starts) / np.add.reduceat(lengths, starts)


def _sampled_features(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts.to_pylist():
        found = line_features(text)[0]
        first = max(0, (len(found) - SAMPLE_LINES) // 2)
        rows.append(found[first : first + SAMPLE_LINES].tobytes())
    return pa.array(rows, pa.binary())


def fit_lines(sample: DataFrame) -> LineModel:
    """Fit a model on (label, text) rows, where label 1 marks good texts and 0 bad ones.

    Lines take the label of their text, and both kinds of text weigh the same. Only features come to
    the driver: at most SAMPLE_LINES lines of each text. Without texts of both labels, every line is
    as likely good as bad.
    """
    features = F.arrow_udf(_sampled_features, returnType="binary")
    rows = sample.select("label", features(F.coalesce("text", F.lit(""))).alias("lines"))
    rows = sorted((int(row.label), bytes(row.lines)) for row in rows.collect())
    width = 3 * OWN_FEATURES + 3
    model = LineModel(np.zeros(width), np.zeros((2, 2)))
    if len({label for label, _ in rows}) < 2:
        return model
    chains = [np.frombuffer(lines, np.float32).reshape(-1, width) for _, lines in rows]
    x, sizes = np.vstack(chains).astype(np.float64), np.array([len(c) for c in chains])
    labels = np.array([label for label, _ in rows])
    kinds = np.bincount(labels, minlength=2)
    share = np.repeat(1 / (2 * kinds[labels] * sizes), sizes)  # each text counts once
    truth = np.repeat(labels, sizes)
    first = np.zeros(len(x), bool)
    first[np.cumsum(sizes) - sizes] = True
    same = np.stack([(truth == 0) & ~first, np.zeros(len(x), bool), np.zeros(len(x), bool), (truth == 1) & ~first])
    mean, square = np.zeros(width + 4), np.zeros(width + 4)
    for step in range(1, STEPS + 1):
        single, pairs = model.marginals(x, sizes)
        slope = x.T @ (share * (truth - single[1])) - SHRINKAGE * model.weights
        turns = (same - pairs.reshape(4, -1)) @ share - SHRINKAGE * 10 * model.switches.ravel()
        slopes = np.concatenate([slope, turns])
        mean, square = 0.9 * mean + 0.1 * slopes, 0.99 * square + 0.01 * slopes**2
        move = STEP_SIZE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        model = LineModel(model.weights + move[:width], model.switches + move[width:].reshape(2, 2))
    return model


def text_quality(text: Column, model: LineModel) -> Column:
    """The quality of a text from 0 to 1. Null and empty texts are judged as one line without features."""

    @F.arrow_udf(returnType="double")
    def quality(texts: pa.Array) -> pa.Array:
        found, group, lines = [np.zeros(0)], [], 0
        for i, value in enumerate(texts, 1):
            group.append(value.as_py())
            lines += 1 + (group[-1] or "").count("\n")
            if lines >= _GROUP_LINES or i == len(texts):
                found.append(model.qualities(group))
                group, lines = [], 0
        return pa.array(np.concatenate(found))

    return quality(text)
