"""Command-line entry point for the streaming jobs.

    python -m logtally.streaming.cli durable_word_count --group wc-durable --topics chatter \\
        --log /shared/log-files --store /shared/durable/wc-durable --checkpoint /shared/cp/wc \\
        --interval-ms 5000

The source is a folder of message-log Parquet files (``--log``) or a Kafka subscription
(``--kafka host:9092``; needs Spark's Kafka connector). Without ``--available-now`` a job runs on
its fixed interval until it is stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from logtally.operators import offsets as O
from logtally.session import build_session
from logtally.sources.tables import KV_STORE_SCHEMA, OFFSET_COMMITS_SCHEMA, ZK_NODES_SCHEMA, Tables
from logtally.streaming import jobs as J
from logtally.streaming.commits import CommitLog
from logtally.streaming.sources import kafka_log_stream, kafka_options, read_log_stream
from logtally.streaming.stores import VersionedTable

JOBS = [
    "batch_word_count",
    "running_word_count",
    "resumable_echo",
    "durable_word_count",
    "counter_store_increment",
    "archive_message_log",
]


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="logtally.streaming.cli", description=__doc__.splitlines()[0])
    p.add_argument("job", choices=JOBS)
    p.add_argument("--group", required=True, help="consumer group id")
    p.add_argument("--topics", required=True, help="comma-separated topics")
    p.add_argument("--log", help="folder of message-log Parquet files to stream")
    p.add_argument("--kafka", help="Kafka bootstrap servers, instead of --log")
    p.add_argument("--starting-offsets", default="earliest", help="Kafka startingOffsets, or 'stored': from --store")
    p.add_argument("--checkpoint", required=True, help="streaming checkpoint folder (shared)")
    p.add_argument("--output", help="output folder of per-batch results")
    p.add_argument("--store", help="commit log, node-tree or key-value store folder")
    p.add_argument("--layout", choices=["zk", "kv"], default="zk", help="offset layout for resumable_echo")
    p.add_argument("--tables", help="folder with group_configs and topic_partitions (kv layouts)")
    p.add_argument("--prefix", default="wordcount:", help="counter key prefix")
    p.add_argument("--start-batch", type=int, help="first delivery batch of a group started at latest")
    p.add_argument("--interval-ms", type=int, default=5000)
    p.add_argument("--mode", choices=["fold", "aggregate"], default="fold", help="running_word_count mode")
    p.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    p.add_argument("--max-files-per-trigger", type=int, default=1)
    return p.parse_args(argv)


def stored_start(spark: SparkSession, a: argparse.Namespace) -> str:
    """Kafka starting offsets of a job from what its group stored in ``--store``.

    ``--tables`` lists the group and the partitions. An offset that is invalid or no longer held
    fails the job before it reads.
    """
    nodes, kv, commits = (
        spark.createDataFrame([], s) for s in (ZK_NODES_SCHEMA, KV_STORE_SCHEMA, OFFSET_COMMITS_SCHEMA)
    )
    if a.job == "durable_word_count":
        commits = CommitLog(spark, a.store, a.group).offsets()
    elif a.job == "resumable_echo" and a.layout == "zk":
        nodes = VersionedTable(spark, a.store, ZK_NODES_SCHEMA).read()
    else:
        kv = VersionedTable(spark, a.store, KV_STORE_SCHEMA).read()
    tables = Tables(spark, a.tables)
    group = tables.group_configs.where(F.col("group_id") == a.group)
    found = O.broker_start_offsets(O.resume_positions(group, tables.topic_partitions, nodes, kv, commits)).first()
    if found is None:
        raise ValueError(f"group {a.group} has no partitions, or a stored offset it cannot start from")
    return found["starting_offsets"]


def start(spark: SparkSession, a: argparse.Namespace):
    topics = [t for t in a.topics.split(",") if t]
    if a.kafka:
        offsets = stored_start(spark, a) if a.starting_offsets == "stored" else a.starting_offsets
        stream = kafka_log_stream(spark, kafka_options(a.kafka, topics, offsets))
    else:
        stream = read_log_stream(spark, a.log, max_files_per_trigger=a.max_files_per_trigger)
    common = dict(interval_ms=a.interval_ms, available_now=a.available_now)
    tables = Tables(spark, a.tables) if a.tables else None
    if a.job == "batch_word_count":
        return J.batch_word_count(stream, a.group, topics, a.output, a.checkpoint, a.start_batch, **common)
    if a.job == "running_word_count":
        return J.running_word_count(
            stream, a.group, topics, a.output, a.checkpoint, a.start_batch, mode=a.mode, **common
        )
    if a.job == "resumable_echo":
        schema = ZK_NODES_SCHEMA if a.layout == "zk" else KV_STORE_SCHEMA
        return J.resumable_echo(
            stream, a.group, topics, a.layout, VersionedTable(spark, a.store, schema), a.output, a.checkpoint,
            groups=tables.group_configs if tables else None,
            partitions=tables.topic_partitions if tables else None,
            **common,
        )
    if a.job == "durable_word_count":
        return J.durable_word_count(stream, a.group, topics, CommitLog(spark, a.store, a.group), a.checkpoint, **common)
    if a.job == "counter_store_increment":
        return J.counter_store_increment(
            stream, a.group, topics, a.prefix, VersionedTable(spark, a.store, KV_STORE_SCHEMA),
            tables.group_configs, a.checkpoint, **common,
        )
    return J.archive_message_log(stream, CommitLog(spark, a.store, J.ARCHIVE_GROUP), a.checkpoint, **common)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = build_session(app_name=f"logtally-{args.job}-{args.group}")
    J.run(start(spark, args))


if __name__ == "__main__":
    main()
