"""Approximate counts in bounded memory: distinct counts, heavy hitters and quantiles.

Distinct counts use Spark's HyperLogLog sketches (``approx_count_distinct``, or
``hll_sketch_agg`` where sketches are merged across groups) and quantiles its
Greenwald-Khanna summary (``percentile_approx``); both merge partial sketches map-side.
Heavy hitters use its frequent-items sketch (``approx_top_k``), of a fixed size per task and group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog sketch size 2^14 (relative error about 0.8 %), mergeable across batches.
HLL_LG_CONFIG_K = 14
# Relative standard deviation that keeps a 2 % bound at four standard deviations.
DISTINCT_KEYS_RSD = 0.005
# percentile_approx accuracy: rank error at most 1 / accuracy of the group's count.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, by: list[str], column: str, rsd: float, name: str = "estimate") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ``column`` values per group (0 when none)."""
    return df.groupBy(*by).agg(F.approx_count_distinct(column, rsd).cast("bigint").alias(name))


def approx_quantiles(
    df: DataFrame, by: list[str], column: str, qs: list[float], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """``by + [q, value]``: approximate quantiles of ``column`` per group.

    Each value is a value of some row, within rank error count / accuracy.
    """
    agg = df.groupBy(*by).agg(F.percentile_approx(column, qs, accuracy).alias("_values"))
    return agg.select(
        *by,
        F.inline(
            F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_values").alias("value"))
        ),
    ).select(*by, F.col("q").cast("double"), F.col("value").cast("bigint"))


def approx_top_words(
    words: DataFrame,
    by: str = "topic",
    support: float = 0.001,
    error: float = 0.0001,
) -> DataFrame:
    """Words whose share of their group's tokens is at least about ``support``.

    ``words`` holds one row per token with columns ``by`` and ``word``. Every word with count >=
    support * N is reported and none below (support - error) * N. Estimates exceed the exact
    count by at most error * N: a sketch with m slots is off by at most 3.5 * N / m, and it has
    more slots than the number of tracked words asked for here.
    """
    reported, tracked = math.ceil(2 / support), math.ceil(5 / error)
    found = words.groupBy(by).agg(
        F.count("word").alias("_N"), F.expr(f"approx_top_k(word, {reported}, {tracked})").alias("_top")
    )
    return (
        found.select(by, "_N", F.inline("_top"))
        .filter(F.col("count") >= F.col("_N") * F.lit(support))
        .select(by, F.col("item").alias("word"), F.col("count").cast("bigint").alias("estimate"))
    )
