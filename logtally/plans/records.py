"""Reports on the records of a message log: replays, coverage, load, sizes, skew and bad bytes.

Constants named ``*_SQL`` state the same result in plain SQL over the tables as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import quality as Q
from logtally.operators.offsets import offset_ranges as _offset_ranges
from logtally.sources.tables import Tables

REPLAYED_MESSAGES_SQL = """
SELECT topic, "partition", "offset", count(*) AS deliveries, count(DISTINCT batch_id) AS batches,
       min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM message_log GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

DEDUPLICATE_MESSAGES_SQL = """
WITH r AS (
  SELECT topic, "partition", "offset",
         arg_min({'k': key, 'v': value, 't': "timestamp", 'tt': timestamp_type}, batch_id) AS f,
         min(batch_id) AS batch_id
  FROM message_log GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", "offset", f.k AS key, f.v AS value, f.t AS "timestamp",
       f.tt AS timestamp_type, batch_id
FROM r
"""

BATCH_OFFSET_COVERAGE_SQL = """
WITH r AS (
  SELECT topic, "partition", "offset", count(*) AS d FROM message_log GROUP BY ALL
), s AS (
  SELECT DISTINCT topic, "partition", log_start_offset FROM topic_partitions
)
SELECT r.topic, r."partition", count(*) AS records, min(r."offset") AS min_offset,
       max(r."offset") AS max_offset, max(r."offset") - min(r."offset") + 1 - count(*) AS missing,
       CAST(sum(CASE WHEN d > 1 THEN 1 ELSE 0 END) AS BIGINT) AS replayed,
       CAST(sum(CASE WHEN r."offset" < s.log_start_offset THEN 1 ELSE 0 END) AS BIGINT) AS below_start
FROM r LEFT JOIN s ON r.topic = s.topic AND r."partition" = s."partition"
GROUP BY r.topic, r."partition"
"""

OFFSET_RANGES_SQL = """
SELECT batch_id, topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(*) AS messages
FROM message_log GROUP BY batch_id, topic, "partition"
"""

LATE_PRODUCER_TIMESTAMPS_SQL = """
WITH r AS (
  SELECT topic, "partition", "offset", min(batch_id) AS first_batch_id,
         arg_min({'ts': "timestamp", 'tt': timestamp_type}, batch_id) AS f
  FROM message_log GROUP BY ALL
), r2 AS (
  SELECT topic, "partition", "offset", first_batch_id, f.ts AS ts, f.tt AS tt FROM r
)
SELECT topic, "partition", "offset", first_batch_id,
       (epoch_us(TIMESTAMPTZ '2026-03-02 08:00:00+00' + to_seconds(5 * first_batch_id)) - epoch_us(ts)) / 1e6
         AS delay_seconds
FROM r2
WHERE tt = 0
  AND epoch_us(TIMESTAMPTZ '2026-03-02 08:00:00+00' + to_seconds(5 * first_batch_id)) - epoch_us(ts) > 60000000
"""

HOT_KEYS_SQL = """
WITH r AS (
  SELECT topic, "partition", "offset", arg_min({'k': key}, batch_id).k AS key FROM message_log GROUP BY ALL
), k AS (
  SELECT topic, key, count(*) AS records FROM r GROUP BY ALL
), t AS (
  SELECT topic, sum(records) AS total FROM k GROUP BY topic
), ranked AS (
  SELECT topic, key, records, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key) AS rank
  FROM k WHERE key IS NOT NULL
)
SELECT ranked.topic, CAST(rank AS INTEGER) AS rank, key, records, records / total AS share
FROM ranked JOIN t USING (topic) WHERE rank <= 20
"""

IDLE_BATCHES_SQL = """
WITH p AS (
  SELECT DISTINCT topic, batch_id FROM message_log
  UNION SELECT DISTINCT topic, -1 FROM message_log
  UNION SELECT DISTINCT topic, 1440 FROM message_log
), l AS (
  SELECT topic, batch_id, lag(batch_id) OVER (PARTITION BY topic ORDER BY batch_id) AS prev FROM p
)
SELECT topic, prev + 1 AS first_batch, batch_id - 1 AS last_batch, batch_id - prev - 1 AS batches
FROM l WHERE batch_id - prev > 1
"""


def replayed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the at-least-once copier delivered more than once, and in which batches."""
    return Q.replayed_messages(Tables(spark, tables_dir).message_log)


def deduplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record, its first delivery, bytes as stored."""
    return Q.deduplicate_messages(Tables(spark, tables_dir).message_log)


def batch_offset_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: holes, replays and records below retention among delivered offsets."""
    t = Tables(spark, tables_dir)
    return Q.batch_offset_coverage(t.message_log, t.topic_partitions)


def offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half-open offset range each delivery batch covers in each topic partition."""
    return _offset_ranges(Tables(spark, tables_dir).message_log)


def batch_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load of each delivery batch per topic: rows, records, bytes, tokens."""
    return Q.batch_throughput(Tables(spark, tables_dir).message_log)


def batches_to_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery batches with messages, which must commit even without tokens."""
    return Q.batches_to_commit(Tables(spark, tables_dir).message_log)


def empty_token_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records without tokens that still advance the offset."""
    return Q.empty_token_messages(Tables(spark, tables_dir).message_log)


def invalid_utf8_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose key or value is not valid UTF-8, with the number of repairs."""
    return Q.invalid_utf8_messages(Tables(spark, tables_dir).message_log)


def message_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record sizes per topic."""
    return Q.message_size_stats(Tables(spark, tables_dir).message_log)


def late_producer_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records created more than a minute before the batch that first delivered them."""
    return Q.late_producer_timestamps(Tables(spark, tables_dir).message_log)


def partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How records, tokens and bytes spread over each topic's partitions."""
    return Q.partition_skew(Tables(spark, tables_dir).message_log)


def hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty producer keys with the most records per topic, and their share."""
    return Q.hot_keys(Tables(spark, tables_dir).message_log)


def idle_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive delivery batches in which a topic received nothing."""
    return Q.idle_batches(Tables(spark, tables_dir).message_log)


def key_word_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and producer key: records, tokens and distinct words, each record once.

    Shows which producers dominate a topic's vocabulary. Keyless records form the null key.
    Both aggregations are partial before their shuffles, so a key holding a large share of
    the log costs one row per task and word, not one per token.
    """
    return Q.key_word_stats(Tables(spark, tables_dir).message_log)
