"""Which records a job has handled, so that it takes each once in whatever order they arrive.

A stored position is one number for each partition. It cannot tell that records below it are still
to come, as happens when the files of a log arrive out of order. A job therefore keeps, beside its
positions, the ranges of offsets that it has handled. A gap in the offsets ends a range, since its
records may yet arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.operators.ranges import PARTITION_KEY, RANGE_SCHEMA, merge_ranges, offset_runs
from logtally.streaming.commits import read_or_empty

_STORED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("from_offset", T.LongType()),
        T.StructField("until_offset", T.LongType()),
        T.StructField("turn", T.LongType()),
    ]
)


class HandledOffsets:
    """The handled ranges of one consumer group after each of its commits ("turns"), under ``root``.

    ``add`` comes before the commit of the positions, and ``read`` takes the latest turn that
    agrees with the positions then stored. A crash between the two thus leaves the ranges of the
    turn before in force. Where no turn agrees, as in a group that is new here or was set back by
    hand, a partition's position alone counts: all below it is handled.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.written: list[int] = []

    def _stored(self) -> DataFrame:
        return read_or_empty(self.spark, self.root, _STORED_SCHEMA)

    def read(self, positions: list[tuple[str, int, int]], last_turn: int | None = None) -> tuple[int, DataFrame]:
        """The latest turn and the ranges that hold for ``(topic, partition, position)`` rows.

        With ``last_turn``, later ones are ignored: they were never committed. Both the positions
        and the ends compared with them are one row for each partition.
        """
        stored = self._stored()
        ends = stored.groupBy("turn", *PARTITION_KEY).agg(F.max("until_offset").alias("end")).collect()
        turns: dict[int, dict] = {}
        for row in ends:
            turns.setdefault(row["turn"], {})[row["topic"], row["partition"]] = row["end"]
        latest = max(turns, default=0)
        usable = sorted((t for t in turns if last_turn is None or t <= last_turn), reverse=True)
        wanted = {(topic, partition): position for topic, partition, position in positions}
        whole = [t for t in usable if all(turns[t].get(p) == end for p, end in wanted.items())]
        chosen, alone = [], []
        for (topic, partition), position in wanted.items():
            agreeing = [t for t in whole or usable if turns[t].get((topic, partition)) == position]
            if agreeing:
                chosen.append((topic, partition, agreeing[0]))
            else:
                alone.append((topic, partition, 0, position))
        below = self.spark.createDataFrame(alone, RANGE_SCHEMA)
        if not chosen:
            return latest, below
        keys = self.spark.createDataFrame(chosen, "topic string, partition int, turn bigint")
        kept = stored.join(F.broadcast(keys), [*PARTITION_KEY, "turn"], "left_semi")
        return latest, kept.drop("turn").unionByName(below)

    def add(self, handled: DataFrame, records: DataFrame, turn: int) -> DataFrame:
        """Store the handled ranges with those of new ``records``, and return the new positions.

        These are ``topic, partition, next_offset`` for the partitions with new records: one more
        than the largest offset handled. Older turns that this object wrote are emptied.
        """
        path = f"{self.root}/turn={turn}"
        merge_ranges(handled.unionByName(offset_runs(records))).write.mode("overwrite").parquet(path)
        self.written.append(turn)
        while self.written[0] < turn - 1:
            old = f"{self.root}/turn={self.written.pop(0)}"
            self.spark.createDataFrame([], RANGE_SCHEMA).write.mode("overwrite").parquet(old)
        ends = self.spark.read.parquet(path).groupBy(*PARTITION_KEY).agg(F.max("until_offset").alias("next_offset"))
        return ends.join(records.select(*PARTITION_KEY).distinct(), PARTITION_KEY, "left_semi")
