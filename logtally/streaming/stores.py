"""Versioned tables for the stores that consumers read and rewrite: node trees, key-value.

``VersionedTable`` suits small ones, ``KeyedTable`` large ones of which a batch changes little. Each version is written whole to ``<root>/v=<n>/`` and becomes visible only when its number is
appended to ``<root>/_versions`` afterwards, so readers never see a half-written store and a
crashed write leaves only an unlisted folder. These stand in for an external coordination or
key-value service; with a real service, ``push_increments`` writes through a client instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.streaming.commits import read_or_empty

#: Makes new rows of a table from its present ones and from changes.
Merge = Callable[[DataFrame, DataFrame], DataFrame]

_VERSION_SCHEMA = T.StructType([T.StructField("version", T.LongType())])


class VersionedTable:
    """A table whose every write is a new, atomically published version.

    The version before the latest stays for readers that still use it; older ones that this
    object wrote are emptied.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.written: list[int] = []

    def latest_version(self) -> int | None:
        versions = read_or_empty(self.spark, f"{self.root}/_versions", _VERSION_SCHEMA)
        row = versions.agg(F.max("version")).first()
        return None if row[0] is None else int(row[0])

    def read(self) -> DataFrame:
        """The latest published version (empty before the first write)."""
        version = self.latest_version()
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={version}")

    def write(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and publish it; returns the version number."""
        version = (self.latest_version() or 0) + 1
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/v={version}")
        self.spark.createDataFrame([(version,)], _VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_versions"
        )
        self.written.append(version)
        while self.written[0] < version - 1:
            old = self.written.pop(0)
            self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(f"{self.root}/v={old}")
        return version


    def update(self, changes: DataFrame, merge: Merge) -> int:
        """Write ``merge(table, changes)`` as the next version."""
        return self.write(merge(self.read(), changes))


_BUCKET_SCHEMA = T.StructType(
    [T.StructField("version", T.LongType()), T.StructField("live", T.ArrayType(T.LongType()))]
)


class KeyedTable(VersionedTable):
    """A versioned table whose updates rewrite only the buckets that they touch.

    Rows are dealt to a fixed number of buckets by the hash of column ``key``. A version is a folder
    with the buckets that it changed, and a list of the version in which each bucket stands now;
    appending that list publishes it. Choose ``buckets`` so that one fits a task. Within a bucket, rows
    lie in the order of keys, so that a search for keys by their beginning reads little.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, buckets: int = 256):
        super().__init__(spark, root, schema)
        self.buckets = buckets

    def _live(self) -> tuple[int, list[int]]:
        """The latest version, and the one that holds each bucket (0 for an empty bucket)."""
        lists = read_or_empty(self.spark, f"{self.root}/_buckets", _BUCKET_SCHEMA)
        row = lists.agg(F.max("version"), F.max_by("live", "version")).first()
        return (0, [0] * self.buckets) if row[0] is None else (row[0], list(row[1]))

    def latest_version(self) -> int | None:
        return self._live()[0] or None

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(self.buckets)).cast("int")

    def _read_buckets(self, live: list[int], wanted: list[int]) -> DataFrame:
        paths = [f"{self.root}/v={live[b]}/bucket={b}" for b in wanted if live[b]]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        return self._read_buckets(self._live()[1], list(range(self.buckets)))

    def write(self, df: DataFrame) -> int:
        """Replace all rows. ``df`` may have been read from this table."""
        return self._publish(df, list(range(self.buckets)))

    def update(self, changes: DataFrame, merge: Merge) -> int:
        """Apply ``merge(rows, changes)`` to the buckets that hold the keys of ``changes``.

        ``merge`` gets all rows of these buckets. It may add, change and drop rows, but only with keys
        that it was given.
        """
        touched = [r[0] for r in changes.select(self._bucket()).distinct().collect()]
        return self._publish(merge(self._read_buckets(self._live()[1], touched), changes), touched)

    def _publish(self, rows: DataFrame, touched: list[int]) -> int:
        latest, live = self._live()
        before = list(live)
        version, path = latest + 1, f"{self.root}/v={latest + 1}"
        dealt = rows.select(*self.schema.fieldNames(), self._bucket().alias("bucket")).repartition("bucket")
        dealt.sortWithinPartitions("bucket", "key").write.mode("overwrite").partitionBy("bucket").parquet(path)
        # A bucket without rows has no folder.
        stored = self.spark.read.schema("bucket int").parquet(path).select("bucket").distinct().collect()
        filled = {r["bucket"] for r in stored}
        for bucket in touched:
            live[bucket] = version if bucket in filled else 0
        self.spark.createDataFrame([(version, live)], _BUCKET_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_buckets"
        )
        self.written.append(version)
        # Readers may still use the version before, so what it replaced goes with the next one.
        for old in [v for v in self.written if v < version - 1 and v not in live and v not in before]:
            self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(f"{self.root}/v={old}")
            self.written.remove(old)
        return version


def push_increments(
    increments: DataFrame, client_factory: Callable[[], object], key: str = "key", n: str = "n"
) -> None:
    """Add each row's ``n`` to counter ``key`` of an external store, one client per partition.

    ``client_factory`` builds a client with ``incrby(key, amount)`` and ``close()`` (a Redis
    client has both). Increments are at-least-once: a retried task adds them again, so use the
    delta tables of ``durable_word_count`` where totals must be exact.
    """

    def send(rows: Iterable) -> None:
        client = client_factory()
        try:
            for row in rows:
                client.incrby(row[key], int(row[n]))
        finally:
            client.close()

    increments.select(key, n).foreachPartition(send)
