"""Grouping spelling variants: words one edit apart, each led to a more frequent form.

Letters are reduced to a few symbols. If two words differ by one edit, their reductions differ by at
most one. So each reduction looks up all that are within one edit of it among those of the
vocabulary, and the words behind them are compared letter by letter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.tables import stored

#: A form has to be this many times as frequent as the words that it replaces.
FORM_LIFT = 2
#: With one word in the vocabulary for each reduction of this length, few false candidates come up.
TYPICAL_LENGTH = 7
LEAST_SYMBOLS = 4

_BASE = 0x9E3779B97F4A7C15
#: Codes that one group of equally long words may have at once.
_GROUP_CODES = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base % (1 << 64), np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _symbols(words: list[str], count: int) -> np.ndarray:
    """One row per word of equal length, one column per letter: numbers from 1 to `count`."""
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    return (points.reshape(len(words), -1) % count + 1).astype(np.uint64)


def _code(symbols: np.ndarray) -> np.ndarray:
    """The reduced words as 64-bit numbers; different ones differ but for rare collisions."""
    return (symbols * _powers(_BASE, symbols.shape[1])).sum(axis=1, dtype=np.uint64)


def _codes_nearby(symbols: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all reduced words at most one edit away, one row per word, and which to keep of them."""
    rows, length = symbols.shape
    up = _powers(_BASE, length + 1)
    terms = symbols * up[:length]
    before = np.zeros((rows, length + 1), np.uint64)  # the part of the code before each place
    np.cumsum(terms, axis=1, out=before[:, 1:])
    whole = before[:, -1:]
    after = whole - before
    every = np.arange(1, count + 1, dtype=np.uint64)
    # One symbol less: of a run of equal ones, only the first is taken out.
    less = before[:, :-1] + after[:, 1:] * np.uint64(pow(_BASE, -1, 1 << 64))
    first = np.ones((rows, length), bool)
    first[:, 1:] = symbols[:, 1:] != symbols[:, :-1]
    other = every != symbols[:, :, None]
    changed = (whole - terms)[:, :, None] + every * up[:length, None]
    # One symbol more: before an equal one it would give the same word as after it.
    more = (before + after * np.uint64(_BASE))[:, :, None] + every * up[:, None]
    new = np.concatenate([other, np.ones((rows, 1, count), bool)], axis=1)
    flat = lambda a: a.reshape(rows, -1)
    codes = np.concatenate([whole, less, flat(changed), flat(more)], axis=1)
    kept = np.concatenate([np.ones((rows, 1), bool), first, flat(other), flat(new)], axis=1)
    return codes, kept


def _by_length(words: list[str], count: int):
    """Rows of equally long words with their symbols, in groups of bounded size."""
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    order = np.argsort(lengths, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
        step = max(1, _GROUP_CODES // (2 * count * (int(lengths[rows[0]]) + 1)))
        for part in (rows[i : i + step] for i in range(0, len(rows), step)):
            yield part, _symbols([words[i] for i in part], count)


def reduced_code(word: Column, symbols: int) -> Column:
    """A number for the reduction of a word to an alphabet of `symbols`."""

    @F.arrow_udf(returnType="bigint")
    def code(words: pa.Array) -> pa.Array:
        found = np.zeros(len(words), np.uint64)
        for rows, reduced in _by_length(words.to_pylist(), symbols):
            found[rows] = _code(reduced)
        return pa.array(found.view(np.int64))

    return code(word)


def nearby_codes(word: Column, symbols: int) -> Column:
    """The numbers of all reductions that are at most one edit from that of a word."""

    @F.arrow_udf(returnType="array<bigint>")
    def codes(words: pa.Array) -> pa.Array:
        parts, order, sizes = [np.zeros(0, np.int64)], [], []
        for rows, reduced in _by_length(words.to_pylist(), symbols):
            found, kept = _codes_nearby(reduced, symbols)
            parts.append(found[kept].view(np.int64))
            sizes.append(kept.sum(axis=1))
            order.append(rows)
        if not order:
            return pa.array([], pa.list_(pa.int64()))
        ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts)))
        return lists.take(pa.array(np.argsort(np.concatenate(order))))

    return codes(word)


def _roots(forms: DataFrame) -> DataFrame:
    """The word at which each chain of forms ends: columns word, root. Chains halve in each round."""
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(further, "root", "left"))
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further IS NOT NULL").isEmpty():
            return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """Lead every word to a more frequent one that differs from it by one letter.

    `words` has word and n, its frequency; rows of the same word are added up, those without a word
    are left out, and further columns are ignored. Two words are near if one letter
    inserted, deleted or replaced turns one into the other. The form of a word is its most frequent
    near word, of several the first in the order of code points, if that is at least FORM_LIFT
    times as frequent. Following the forms to the last gives the root; a word without a form is
    its own root.

    Returns word, n, form, root, n_near (number of near words) and form_n (the form's n).
    """
    total = F.coalesce(F.sum("n"), F.lit(0)).cast("long")
    words = stored(words.where("word IS NOT NULL").groupBy("word").agg(total.alias("n")))
    symbols = max(LEAST_SYMBOLS, int(np.ceil(words.count() ** (1 / TYPICAL_LENGTH))))
    coded = words.withColumn("code", reduced_code(F.col("word"), symbols))
    one_each = coded.groupBy("code").agg(F.min("word").alias("word"))
    nearby = F.explode(nearby_codes(F.col("word"), symbols)).alias("other_code")
    # Both reductions of a pair would find each other, so the one with the larger code is left out.
    codes = one_each.select("code", nearby).where("code <= other_code")
    codes = codes.join(one_each.select(F.col("code").alias("other_code")), "other_code")
    others = coded.select(F.col("code").alias("other_code"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = codes.join(coded, "code").join(others, "other_code").where("code < other_code OR word < other")
    pairs = stored(pairs.where(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n"))
    near = pairs.select("word", "other", "other_n").union(pairs.select("other", "word", "n"))
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best")
    )
    frequent = -F.col("best.n") >= FORM_LIFT * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.other")).alias("form"), F.when(frequent, -F.col("best.n")).alias("form_n"),
    ))
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n"
    )
