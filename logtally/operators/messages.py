"""Record-level operators on a message log: decoding, de-duplication and tokens.

A message log has Kafka's columns ``topic, partition, offset, key, value`` plus the
``batch_id`` of the delivery batch a row arrived in (``timestamp`` and ``timestamp_type`` when
the log keeps them). (topic, partition, offset) names one record; an at-least-once copier may
deliver a record several times, so "records" and "deliveries" differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.text import decode_utf8, tokenize

RECORD_KEY = ["topic", "partition", "offset"]


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition when the input has fewer splits than the cluster has cores.

    A log stored as one Parquet row group is read by a single task; tokenising it there would
    leave the other cores idle. Inputs that already have enough splits (any large log) are
    returned unchanged, so this adds no shuffle at scale.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the input's own splits.
        return df
    if splits < target:
        return df.repartition(target)
    return df


def decode_messages(log: DataFrame) -> DataFrame:
    """Raw records to text keys and values, invalid UTF-8 replaced; one row per delivery."""
    return log.select(
        "topic",
        "partition",
        "offset",
        "batch_id",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
    )


def distinct_records(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per record (topic, partition, offset), taken from its first delivery.

    ``first_batch_id`` is the smallest batch_id among the record's deliveries and
    ``deliveries`` their number; the ``columns`` kept (the fewer, the smaller the shuffle) come
    from a delivery in that first batch. The aggregate is partial on the map side, so
    repeated rows within an input split are merged before the exchange.
    """
    columns = columns if columns is not None else ["key", "value", "timestamp", "timestamp_type"]
    aggs = [F.min("batch_id").alias("first_batch_id"), F.count(F.lit(1)).alias("deliveries")]
    if columns:
        aggs.append(F.min_by(F.struct(*columns), "batch_id").alias("_first"))
    out = log.groupBy(*RECORD_KEY).agg(*aggs)
    if columns:
        out = out.select(*RECORD_KEY, "first_batch_id", "deliveries", *[F.col(f"_first.{c}").alias(c) for c in columns])
    return out


def explode_tokens(
    df: DataFrame, keep: list[str], text: Column | str = "text", outer: bool = False
) -> DataFrame:
    """One row per token with the ``keep`` columns and ``word``.

    With ``outer`` a row without tokens gives one row with a null word, so that groups made
    only of null or blank bodies still appear in counts.
    """
    tokens = tokenize(text)
    gen = F.explode_outer(tokens) if outer else F.explode(tokens)
    return df.select(*keep, gen.alias("word"))


def delivered_words(log: DataFrame, keep: list[str], outer: bool = False) -> DataFrame:
    """Tokens of every delivered row (replays and repeated rows included)."""
    rows = spread(log.select(*keep, "value"))
    return explode_tokens(rows, keep, decode_utf8("value"), outer=outer)


def record_words(log: DataFrame, keep: list[str], outer: bool = False) -> DataFrame:
    """Tokens of each record once, however often it was delivered.

    ``keep`` may name record-key columns and ``first_batch_id``.
    """
    records = distinct_records(log, ["value"])
    return explode_tokens(records, keep, decode_utf8("value"), outer=outer)
