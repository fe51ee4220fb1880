"""An index of a stored message log: which offsets each file holds.

A reader that starts near the end of a long log can leave out all files that end before its
positions. The index is a small table, one row per file and topic partition in it, kept beside the log
and brought up to date by reading only the files that are new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.sources.tables import MESSAGE_LOG_SCHEMA
from logtally.streaming.commits import read_or_empty

INDEX_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("first_offset", T.LongType()),
        T.StructField("last_offset", T.LongType()),
    ]
)


def _files(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.schema(MESSAGE_LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(*paths)


def refresh_index(spark: SparkSession, log_path: str, index_path: str) -> DataFrame:
    """Add the log's new files to the index and return it. Files must not change once written.

    A file without rows is read again each time.
    """
    known = {r["file"] for r in read_or_empty(spark, index_path, INDEX_SCHEMA).select("file").distinct().collect()}
    new = [f for f in _files(spark, [log_path]).inputFiles() if f not in known]
    if new:
        # Seen from a file's rows, its path must read as in the list of files.
        rows = _files(spark, new).groupBy(F.input_file_name().alias("file"), "topic", "partition").agg(
            F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
        )
        rows.coalesce(1).write.mode("append").parquet(index_path)
    return read_or_empty(spark, index_path, INDEX_SCHEMA)


def read_log_after(spark: SparkSession, index: DataFrame, positions: DataFrame) -> DataFrame:
    """The message log without the files that hold nothing for the readers.

    ``positions`` has ``topic, partition, position``, where a reader starts; several readers of a
    partition may have a row each, and a null position starts at the earliest record. Files are left
    out whole, so rows before a position may remain, and partitions without a row may appear.
    """
    starts = positions.groupBy("topic", "partition").agg(F.min(F.coalesce("position", F.lit(0))).alias("_start"))
    wanted = index.join(starts, ["topic", "partition"]).filter(F.col("last_offset") >= F.col("_start"))
    files = [r["file"] for r in wanted.select("file").distinct().orderBy("file").collect()]
    return _files(spark, files) if files else spark.createDataFrame([], MESSAGE_LOG_SCHEMA)
