"""Readers for the message log and the stores that consumers keep, with declared schemas.

Every table is one Parquet dataset ``<tables_dir>/<name>.parquet`` (a file or a folder of
files). Reads name their columns so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

TOPIC_PARTITIONS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("leader_broker", T.IntegerType()),
        T.StructField("log_start_offset", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

GROUP_CONFIGS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("topics", T.ArrayType(T.StringType())),
        T.StructField("offset_layout", T.StringType()),
        T.StructField("start_from", T.StringType()),
        T.StructField("interval_ms", T.IntegerType()),
        T.StructField("counter_prefix", T.StringType()),
        T.StructField("first_batch_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

KV_STORE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("expires_at", T.TimestampType()),
    ]
)

ZK_NODES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("data", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("mtime", T.TimestampType()),
    ]
)

OFFSET_COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

COUNT_DELTAS_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("word", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

DOCUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

SCHEMAS = {
    "message_log": MESSAGE_LOG_SCHEMA,
    "topic_partitions": TOPIC_PARTITIONS_SCHEMA,
    "group_configs": GROUP_CONFIGS_SCHEMA,
    "kv_store": KV_STORE_SCHEMA,
    "zk_nodes": ZK_NODES_SCHEMA,
    "offset_commits": OFFSET_COMMITS_SCHEMA,
    "count_deltas": COUNT_DELTAS_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a table folder, with its declared column order."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[f.name for f in schema.fields])


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
