"""Health reports on a message log: replays, coverage, sizes, skew, idle batches, bad bytes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.text import (
    byte_length,
    decode_utf8,
    is_blank,
    is_valid_utf8,
    replacement_count,
    token_count,
    tokenize,
)
from logtally.operators.counts import top_ranked
from logtally.operators.messages import distinct_records, spread
from logtally.operators.offsets import small_side


def replayed_messages(log: DataFrame) -> DataFrame:
    """Records delivered more than once, with their number of deliveries and batches."""
    return (
        log.groupBy("topic", "partition", "offset")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("batch_id").alias("batches"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
        )
        .filter(F.col("deliveries") > 1)
    )


def deduplicate_messages(log: DataFrame) -> DataFrame:
    """One row per record, its first delivery; bytes kept as stored."""
    return distinct_records(log).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "timestamp_type",
        F.col("first_batch_id").alias("batch_id"),
    )


def batch_offset_coverage(log: DataFrame, partitions: DataFrame) -> DataFrame:
    """Per partition: records, offset extremes, holes, replayed records, records below retention."""
    records = log.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_d"))
    starts = small_side(
        partitions.select("topic", "partition", "log_start_offset").dropDuplicates(["topic", "partition"])
    )
    return (
        records.join(starts, ["topic", "partition"], "left")
        .groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.sum(F.when(F.col("_d") > 1, 1).otherwise(0)).cast("bigint").alias("replayed"),
            F.sum(
                F.when(F.col("offset") < F.col("log_start_offset"), 1).otherwise(0)
            ).cast("bigint").alias("below_start"),
        )
        .select(
            "topic", "partition", "records", "min_offset", "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
            "replayed", "below_start",
        )
    )


def batch_throughput(log: DataFrame) -> DataFrame:
    """Per delivery batch and topic: rows, distinct records, body bytes and tokens."""
    rows = spread(log.select("batch_id", "topic", "partition", "offset", "value"))
    return rows.groupBy("batch_id", "topic").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("partition", "offset").alias("records"),
        F.sum(byte_length("value")).cast("bigint").alias("value_bytes"),
        F.sum(token_count(decode_utf8("value"))).cast("bigint").alias("tokens"),
    )


def batches_to_commit(log: DataFrame) -> DataFrame:
    """Batches that carry messages (and so must commit), with their token counts."""
    rows = spread(log.select("batch_id", "value"))
    return rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(token_count(decode_utf8("value"))).cast("bigint").alias("tokens"),
    )


def empty_token_messages(log: DataFrame) -> DataFrame:
    """Records without tokens that still advance the offset: tombstones and blank bodies."""
    records = distinct_records(log, ["value"])
    text = decode_utf8("value")
    kind = F.when(F.col("value").isNull(), F.lit("tombstone")).when(is_blank(text), F.lit("blank"))
    return records.select("topic", "partition", "offset", kind.alias("kind")).filter(
        F.col("kind").isNotNull()
    )


def invalid_utf8_messages(log: DataFrame) -> DataFrame:
    """Records whose key or value is not valid UTF-8, with the number of repairs."""
    records = distinct_records(log, ["key", "value"])
    fields = F.array(
        F.struct(F.lit("key").alias("field"), F.col("key").alias("raw")),
        F.struct(F.lit("value").alias("field"), F.col("value").alias("raw")),
    )
    return (
        records.select("topic", "partition", "offset", F.inline(fields))
        .filter(F.col("raw").isNotNull() & ~is_valid_utf8("raw"))
        .select("topic", "partition", "offset", "field", replacement_count("raw").alias("replacements"))
    )


def message_size_stats(log: DataFrame) -> DataFrame:
    """Per topic: records, tombstones, largest and mean body bytes, mean tokens."""
    records = distinct_records(log, ["value"])
    size = F.octet_length("value")
    return records.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("bigint").alias("tombstones"),
        F.max(size).cast("bigint").alias("max_bytes"),
        F.avg(size).alias("mean_bytes"),
        F.avg(token_count(decode_utf8("value"))).alias("mean_tokens"),
    )


def late_producer_timestamps(
    log: DataFrame,
    span_start: str = "2026-03-02 08:00:00",
    batch_seconds: int = 5,
    tolerance_seconds: int = 60,
) -> DataFrame:
    """Records whose create time lies more than ``tolerance_seconds`` before their first batch.

    Batch b starts at ``span_start`` (UTC, whatever the session time zone) plus
    ``batch_seconds * b``. Append-time records and records without a timestamp are never listed.
    """
    records = distinct_records(log, ["timestamp", "timestamp_type"])
    span_micros = int(
        dt.datetime.fromisoformat(span_start).replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000
    )
    start_micros = F.lit(span_micros) + F.col("first_batch_id") * (batch_seconds * 1_000_000)
    delay_micros = start_micros - F.unix_micros("timestamp")
    return records.filter(
        (F.col("timestamp_type") == 0) & (delay_micros > tolerance_seconds * 1_000_000)
    ).select(
        "topic", "partition", "offset", "first_batch_id",
        (delay_micros / F.lit(1_000_000.0)).alias("delay_seconds"),
    )


def partition_skew(log: DataFrame) -> DataFrame:
    """How records, tokens and bytes spread over each topic's partitions."""
    records = distinct_records(log, ["value"])
    per_partition = records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(token_count(decode_utf8("value"))).cast("bigint").alias("tokens"),
        F.sum(byte_length("value")).cast("bigint").alias("value_bytes"),
    )
    w = Window.partitionBy("topic")
    return per_partition.withColumn("share", F.col("records") / F.sum("records").over(w))


def hot_keys(log: DataFrame, limit: int = 20) -> DataFrame:
    """The producer keys with the most records per topic, with their share of the topic.

    Keys compare as bytes; ties rank by key bytes ascending. The per-topic total includes
    keyless records. The ranking keeps ``limit`` rows per topic before its shuffle.
    """
    records = distinct_records(log, ["key"])
    per_key = records.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = per_key.groupBy("topic").agg(F.sum("records").alias("_all"))
    ranked = top_ranked(
        per_key.filter(F.col("key").isNotNull()), ["topic"], [F.col("records").desc(), F.col("key")], limit
    )
    return ranked.join(totals, "topic").select(
        "topic", F.col("rank").cast("int"), "key", "records", (F.col("records") / F.col("_all")).alias("share")
    )


def idle_batches(log: DataFrame, first_batch: int = 0, last_batch: int = 1439) -> DataFrame:
    """Maximal runs of consecutive batches in which a topic received nothing.

    The span is ``first_batch`` to ``last_batch``; batches outside it do not count. Sentinels just outside it close runs at the
    span's start and end. Each topic's distinct batches are few (bounded by the span).
    """
    present = log.select("topic", "batch_id").distinct()
    topics = present.select("topic").distinct()
    present = present.filter(F.col("batch_id").between(first_batch, last_batch))
    edges = F.array(F.lit(first_batch - 1).cast("bigint"), F.lit(last_batch + 1).cast("bigint"))
    sentinels = topics.select("topic", F.explode(edges).alias("batch_id"))
    w = Window.partitionBy("topic").orderBy("batch_id")
    return (
        present.unionByName(sentinels)
        .withColumn("_prev", F.lag("batch_id").over(w))
        .filter(F.col("batch_id") - F.col("_prev") > 1)
        .select(
            "topic",
            (F.col("_prev") + 1).alias("first_batch"),
            (F.col("batch_id") - 1).alias("last_batch"),
        )
        .withColumn("batches", F.col("last_batch") - F.col("first_batch") + 1)
    )


def key_word_stats(log: DataFrame) -> DataFrame:
    """Per topic and key (bytes, null for keyless): records, tokens and distinct words."""
    records = distinct_records(log, ["key", "value"])
    words = records.select("topic", "key", F.explode_outer(tokenize(decode_utf8("value"))).alias("word"))
    per_word = words.groupBy("topic", "key", "word").agg(F.count("word").alias("n"))
    stats = per_word.groupBy("topic", "key").agg(
        F.sum("n").cast("bigint").alias("tokens"), F.count("word").alias("distinct_words")
    ).withColumnRenamed("topic", "_t").withColumnRenamed("key", "_k")
    counts = records.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    on = (F.col("topic") == F.col("_t")) & F.col("key").eqNullSafe(F.col("_k"))
    return counts.join(stats, on, "left").select(
        "topic", "key", "records",
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words"),
    )
