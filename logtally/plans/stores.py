"""Reports on durable totals: committed deltas, crash leftovers, compaction and counters.

Constants named ``*_SQL`` state the same result in plain SQL over the tables as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from logtally.operators import stores as St
from logtally.session import scratch_dir
from logtally.sources.tables import Tables
from logtally.streaming.stores import VersionedTable

COMMITTED_TOTALS_SQL = """
SELECT d.group_id, d.word, CAST(sum(d.n) AS BIGINT) AS total
FROM count_deltas d SEMI JOIN (SELECT DISTINCT group_id, seq FROM offset_commits) c
  ON d.group_id = c.group_id AND d.seq = c.seq
GROUP BY d.group_id, d.word
"""

UNCOMMITTED_DELTAS_SQL = """
SELECT d.group_id, d.seq, count(*) AS words, CAST(sum(d.n) AS BIGINT) AS n_total,
       min(d.written_at) AS first_written, max(d.written_at) AS last_written
FROM count_deltas d ANTI JOIN (SELECT DISTINCT group_id, seq FROM offset_commits) c
  ON d.group_id = c.group_id AND d.seq = c.seq
GROUP BY d.group_id, d.seq
"""

COMPACT_DELTAS_SQL = """
WITH c AS (SELECT DISTINCT group_id, seq FROM offset_commits),
f AS (SELECT group_id, max(seq) - 10 AS fold FROM c GROUP BY group_id),
d AS (
  SELECT d.*, f.fold, f.fold >= 1 AND d.seq <= f.fold AS old
  FROM count_deltas d SEMI JOIN c ON d.group_id = c.group_id AND d.seq = c.seq
  JOIN f ON d.group_id = f.group_id
)
SELECT group_id, fold AS seq, word, CAST(sum(n) AS BIGINT) AS n, 'snapshot' AS kind FROM d WHERE old
GROUP BY group_id, fold, word
UNION ALL
SELECT group_id, seq, word, n, 'delta' AS kind FROM d WHERE NOT old
"""

READ_COUNTER_STORE_SQL = """
WITH p AS (SELECT DISTINCT counter_prefix AS prefix FROM group_configs WHERE counter_prefix IS NOT NULL)
SELECT p.prefix, substr(k.key, length(p.prefix) + 1) AS word,
       CASE WHEN regexp_full_match(k.value, '[0-9]+') THEN TRY_CAST(k.value AS BIGINT) END AS total
FROM kv_store k JOIN p ON starts_with(k.key, p.prefix)
"""

FORMAT_COUNTER_KEYS_SQL = """
WITH t AS (""" + COMMITTED_TOTALS_SQL + """)
SELECT t.group_id, g.counter_prefix || t.word AS key, CAST(t.total AS VARCHAR) AS value
FROM t JOIN group_configs g ON g.group_id = t.group_id
WHERE g.counter_prefix IS NOT NULL AND g.offset_layout = 'table'
"""

COUNTER_RECONCILIATION_SQL = """
WITH g AS (
  SELECT group_id, counter_prefix AS prefix FROM group_configs
  WHERE counter_prefix IS NOT NULL AND offset_layout = 'table'
), s AS (
  SELECT g.group_id, substr(k.key, length(g.prefix) + 1) AS word,
         CASE WHEN regexp_full_match(k.value, '[0-9]+') THEN TRY_CAST(k.value AS BIGINT) END AS stored
  FROM kv_store k JOIN g ON starts_with(k.key, g.prefix)
), t AS (
  SELECT * FROM (""" + COMMITTED_TOTALS_SQL + """) WHERE group_id IN (SELECT group_id FROM g)
)
SELECT coalesce(s.group_id, t.group_id) AS group_id, coalesce(s.word, t.word) AS word,
       s.stored, t.total AS committed, s.stored - t.total AS difference
FROM s FULL OUTER JOIN t ON s.group_id = t.group_id AND s.word = t.word
"""


COMPACTION_PLAN_SQL = """
WITH c AS (SELECT DISTINCT group_id, seq FROM offset_commits),
g AS (
  SELECT group_id, count(*) AS committed_seqs, max(seq) AS highest_seq,
         CASE WHEN max(seq) - 10 >= 1 THEN max(seq) - 10 END AS fold_seq
  FROM c GROUP BY group_id
),
d AS (
  SELECT d.group_id, d.seq, d.word, g.fold_seq
  FROM count_deltas d SEMI JOIN c ON d.group_id = c.group_id AND d.seq = c.seq
  JOIN g ON d.group_id = g.group_id
),
f AS (
  SELECT group_id, count(*) AS delta_rows,
         sum(CASE WHEN fold_seq IS NOT NULL AND seq <= fold_seq THEN 1 ELSE 0 END) AS rows_to_fold,
         count(DISTINCT CASE WHEN fold_seq IS NOT NULL AND seq <= fold_seq THEN word END) AS snapshot_words
  FROM d GROUP BY group_id
),
u AS (
  SELECT d.group_id, count(*) AS uncommitted_rows
  FROM count_deltas d ANTI JOIN c ON d.group_id = c.group_id AND d.seq = c.seq
  GROUP BY d.group_id
)
SELECT g.group_id, g.committed_seqs, g.highest_seq, g.fold_seq,
       coalesce(f.delta_rows, 0) AS delta_rows, CAST(coalesce(f.rows_to_fold, 0) AS BIGINT) AS rows_to_fold,
       coalesce(f.snapshot_words, 0) AS snapshot_words, coalesce(u.uncommitted_rows, 0) AS uncommitted_rows
FROM g LEFT JOIN f ON g.group_id = f.group_id LEFT JOIN u ON g.group_id = u.group_id
"""


def compaction_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group, how much a compaction keeping the last ten commits would fold and drop."""
    t = Tables(spark, tables_dir)
    return St.compaction_plan(t.count_deltas, t.offset_commits)


def committed_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Durable word totals per group: the sum of its committed deltas."""
    t = Tables(spark, tables_dir)
    return St.committed_totals(t.count_deltas, t.offset_commits)


def uncommitted_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deltas written for a commit number that was never committed."""
    t = Tables(spark, tables_dir)
    return St.uncommitted_deltas(t.count_deltas, t.offset_commits)


COMPACTED_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("word", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("kind", T.StringType()),
    ]
)


def compact_deltas(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The delta store with old committed deltas folded into one snapshot per word.

    The compacted store is written as a new version of a versioned table at ``store_root`` (a
    new folder by default) and published only once complete, so readers never see it half
    written; the returned DataFrame reads that version.
    """
    t = Tables(spark, tables_dir)
    store = VersionedTable(spark, store_root or scratch_dir(spark, "compacted-deltas"), COMPACTED_SCHEMA)
    store.write(St.compact_deltas(t.count_deltas, t.offset_commits))
    return store.read()


def read_counter_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counters under each configured prefix of the key-value store."""
    t = Tables(spark, tables_dir)
    return St.read_counter_store(t.kv_store, St.counter_prefixes(t.group_configs))


def format_counter_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed totals rendered as counter entries under each owning group's prefix."""
    t = Tables(spark, tables_dir)
    return St.format_counter_keys(St.committed_totals(t.count_deltas, t.offset_commits), t.group_configs)


def counter_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored counters compared with the committed totals of the group owning their prefix."""
    t = Tables(spark, tables_dir)
    totals = St.committed_totals(t.count_deltas, t.offset_commits)
    return St.counter_reconciliation(t.kv_store, totals, t.group_configs)
