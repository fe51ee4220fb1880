"""A commit protocol for stream outputs that must count every record exactly once.

A job keeps a folder per consumer group::

    <root>/offsets/          offset-table rows (group_id, topic, partition, next_offset, seq,
                             committed_at), appended once per commit -- the commit itself
    <root>/<output>/seq=<n>/ the output of commit n, overwritten when the batch is replayed

Per micro-batch: read the positions and the next seq, drop records handled before (see
``logtally.streaming.handled``), overwrite the outputs of that seq, and append the offsets last. A crash before the offsets
write leaves outputs of an uncommitted seq, which readers ignore and the replay overwrites; a
crash after it makes the replay find nothing new. Everything lives under a folder that the
caller gives, normally inside the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.operators.offsets import current_offsets
from logtally.sources.tables import OFFSET_COMMITS_SCHEMA


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one with ``schema`` when nothing is there yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.columns
        return df
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class CommitLog:
    """Offsets and per-seq outputs of one writer, consumer group ``group_id``, under ``root``."""

    def __init__(self, spark: SparkSession, root: str, group_id: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.group_id = group_id

    @property
    def offsets_path(self) -> str:
        return f"{self.root}/offsets"

    def output_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def offsets(self) -> DataFrame:
        """The group's committed offset rows (empty before the first commit)."""
        rows = read_or_empty(self.spark, self.offsets_path, OFFSET_COMMITS_SCHEMA)
        return rows.filter(F.col("group_id") == self.group_id)

    def seed(self, offsets: DataFrame, outputs: dict[str, DataFrame] | None = None) -> None:
        """Start the log from existing state: offset rows and per-seq outputs (``seq`` column).

        Outputs are written first and offsets last, as in a normal commit.
        """
        for name, df in (outputs or {}).items():
            df.write.mode("overwrite").partitionBy("seq").parquet(self.output_path(name))
        offsets.select(*OFFSET_COMMITS_SCHEMA.fieldNames()).write.mode("append").parquet(self.offsets_path)

    def positions(self) -> DataFrame:
        """``topic, partition, position`` of the group: next_offset at its highest seq."""
        return current_offsets(self.offsets()).select(
            "topic", "partition", F.col("next_offset").alias("position")
        )

    def next_seq(self) -> int:
        """The group's highest committed seq + 1 (1 when it has none)."""
        row = self.offsets().agg(F.max("seq")).first()
        return int(row[0] or 0) + 1

    def last_commit(self) -> tuple[int, list[tuple[str, int, int]]]:
        """The highest committed seq (0 without any) and the positions, from one read of the offsets.

        There is one position for each partition the group has read, the same list that a Kafka
        reader needs.
        """
        rows = current_offsets(self.offsets()).select("topic", "partition", "next_offset", "seq").collect()
        positions = [(r["topic"], r["partition"], r["next_offset"]) for r in rows]
        return max((r["seq"] for r in rows), default=0), positions

    def write_output(self, name: str, df: DataFrame, seq: int) -> None:
        """Overwrite the output of ``seq`` (a replay of the same seq replaces it)."""
        df.write.mode("overwrite").parquet(f"{self.output_path(name)}/seq={seq}")

    def commit(self, seq: int, advanced: DataFrame) -> None:
        """Append the offsets of ``seq``: one row per advanced partition, in one write."""
        rows = advanced.select(
            F.lit(self.group_id).alias("group_id"),
            "topic",
            F.col("partition").cast("int"),
            F.col("next_offset").cast("bigint"),
            F.lit(seq).cast("bigint").alias("seq"),
            F.current_timestamp().alias("committed_at"),
        )
        rows.coalesce(1).write.mode("append").parquet(self.offsets_path)

    def committed_output(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Rows of output ``name`` whose seq was committed, with a ``seq`` column.

        ``schema`` (including ``seq`` and any folder-partition columns such as ``topic``) pins
        the column types instead of inferring them from folder names, and gives no rows where
        nothing was written yet.
        """
        seqs = self.offsets().select("seq").distinct()
        path = self.output_path(name)
        out = self.spark.read.parquet(path) if schema is None else read_or_empty(self.spark, path, schema)
        return out.join(seqs, "seq", "left_semi")
