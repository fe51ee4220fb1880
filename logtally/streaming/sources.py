"""Streaming readers for a message log: a folder of Parquet files or a Kafka topic.

Both give the message-log columns ``topic, partition, offset, key, value, timestamp,
timestamp_type, batch_id``. For Kafka, ``batch_id`` is null in the source and is filled with
the micro-batch id by the jobs.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.sources.tables import MESSAGE_LOG_SCHEMA


def read_log_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Stream a folder of message-log Parquet files with the declared schema.

    Files are taken in modification-time order, ``max_files_per_trigger`` per micro-batch,
    so a folder that receives one file per delivery batch is replayed batch by batch.
    """
    reader = spark.readStream.schema(MESSAGE_LOG_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_starting_offsets(
    positions: dict[tuple[str, int], int], partitions: list[tuple[str, int]]
) -> str:
    """The ``startingOffsets`` JSON for Kafka from stored positions.

    ``positions`` maps (topic, partition) to the next offset to read. Kafka's source needs every
    partition of the subscribed topics, which ``partitions`` lists; those without a stored
    offset get -2, the earliest record. Positions of other partitions are left out.
    """
    spec: dict[str, dict[str, int]] = {}
    for topic, partition in partitions:
        spec.setdefault(topic, {})[str(partition)] = int(positions.get((topic, partition), -2))
    return json.dumps(spec, sort_keys=True)


def kafka_options(
    bootstrap_servers: str,
    topics: list[str],
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
) -> dict[str, str]:
    """Reader options of Spark's Kafka source for one subscription.

    ``starting_offsets`` is ``earliest``, ``latest`` or a JSON of per-partition offsets. A
    stored offset older than the broker's retention fails the query (``failOnDataLoss``),
    rather than silently skipping records. Spark applies the starting offsets only when the
    checkpoint is new; afterwards the checkpoint decides.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true" if fail_on_data_loss else "false",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def kafka_log_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Stream a Kafka subscription as message-log columns (needs the Kafka connector jar)."""
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.select(
        "topic",
        "partition",
        "offset",
        "key",
        "value",
        "timestamp",
        F.col("timestampType").alias("timestamp_type"),
        F.lit(None).cast("bigint").alias("batch_id"),
    )
