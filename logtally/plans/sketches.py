"""Approximate reports with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.text import decode_utf8, token_count
from logtally.operators import sketches as S
from logtally.operators.messages import delivered_words, distinct_records, record_words
from logtally.sources.tables import Tables

QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct words per delivery batch and topic, and per whole topic.

    One HyperLogLog sketch per (topic, batch) is built from the tokens with map-side partial
    aggregation; the whole-topic rows (batch_id null) merge those small sketches instead of
    re-reading the tokens (both branches share one shuffle of sketches). Batches whose rows
    yield no tokens get 0.
    """
    words = delivered_words(Tables(spark, tables_dir).message_log, ["topic", "batch_id"], outer=True)
    per_batch = words.groupBy("topic", "batch_id").agg(
        F.hll_sketch_agg("word", S.HLL_LG_CONFIG_K).alias("_sketch")
    )
    batches = per_batch.select("topic", "batch_id", F.hll_sketch_estimate("_sketch").alias("estimate"))
    topics = per_batch.groupBy("topic").agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sketch", True)).alias("estimate")
    ).select("topic", F.lit(None).cast("bigint").alias("batch_id"), "estimate")
    return batches.unionByName(topics).select("topic", "batch_id", F.col("estimate").cast("bigint"))


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-null producer keys per topic and partition.

    Replays carry the same key, so the log is sketched directly without de-duplication.
    """
    log = Tables(spark, tables_dir).message_log.select("topic", "partition", "key")
    return S.approx_distinct(log, ["topic", "partition"], "key", S.DISTINCT_KEYS_RSD)


def approx_token_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of tokens per record for each topic."""
    records = distinct_records(Tables(spark, tables_dir).message_log, ["value"])
    counts = records.select("topic", token_count(decode_utf8("value")).alias("tokens"))
    return S.approx_quantiles(counts, ["topic"], "tokens", QUANTILES)


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic's heavy-hitter words (share >= 0.1 %) with counts within 0.01 % of its tokens."""
    words = record_words(Tables(spark, tables_dir).message_log, ["topic"])
    return S.approx_top_words(words, "topic", support=0.001, error=0.0001)
