"""Reports and conversions on stored consumer offsets.

Constants named ``*_SQL`` state the same result in plain SQL over the tables as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import offsets as O
from logtally.operators.messages import distinct_records
from logtally.session import scratch_dir
from logtally.sources.log_index import read_log_after, refresh_index
from logtally.sources.tables import KV_STORE_SCHEMA, Tables, table_path
from logtally.streaming.stores import VersionedTable

CURRENT_OFFSETS_SQL = """
SELECT group_id, topic, "partition", arg_max(next_offset, seq) AS next_offset, max(seq) AS seq,
       arg_max(committed_at, seq) AS committed_at
FROM offset_commits GROUP BY group_id, topic, "partition"
"""

OFFSETS_FROM_ZK_LAYOUT_SQL = """
SELECT regexp_extract(path, '^/consumers/([^/]+)/offsets/([^/]+)/([0-9]{1,9})$', 1) AS group_id,
       regexp_extract(path, '^/consumers/([^/]+)/offsets/([^/]+)/([0-9]{1,9})$', 2) AS topic,
       CAST(regexp_extract(path, '^/consumers/([^/]+)/offsets/([^/]+)/([0-9]{1,9})$', 3) AS INTEGER)
         AS "partition",
       CASE WHEN regexp_full_match(data, '[0-9]+') THEN TRY_CAST(data AS BIGINT) END AS next_offset
FROM zk_nodes WHERE regexp_full_match(path, '/consumers/[^/]+/offsets/[^/]+/[0-9]{1,9}')
"""

OFFSETS_FROM_KV_LAYOUT_SQL = """
WITH s AS (
  SELECT group_id, unnest(list_distinct(topics)) AS topic FROM group_configs WHERE offset_layout = 'kv'
)
SELECT s.group_id, s.topic,
       CAST(substr(k.key, length(s.group_id) + length(s.topic) + 3) AS INTEGER) AS "partition",
       CASE WHEN regexp_full_match(k.value, '[0-9]+') THEN TRY_CAST(k.value AS BIGINT) END AS next_offset
FROM kv_store k JOIN s
  ON starts_with(k.key, s.group_id || ':' || s.topic || ':')
 AND regexp_full_match(substr(k.key, length(s.group_id) + length(s.topic) + 3), '[0-9]{1,9}')
"""

PARSE_OFFSET_ENTRIES_SQL = """
SELECT key,
       regexp_extract(key, '^([^:]*):(.*):([0-9]{1,9})$', 1) AS group_id,
       regexp_extract(key, '^([^:]*):(.*):([0-9]{1,9})$', 2) AS topic,
       CAST(regexp_extract(key, '^([^:]*):(.*):([0-9]{1,9})$', 3) AS INTEGER) AS "partition",
       CASE WHEN regexp_full_match(value, '[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS next_offset
FROM kv_store WHERE regexp_full_match(key, '[^:]*:.*:[0-9]{1,9}')
"""

FORMAT_OFFSET_KEYS_SQL = """
WITH c AS (""" + CURRENT_OFFSETS_SQL + """)
SELECT group_id, topic, "partition",
       group_id || ':' || topic || ':' || CAST("partition" AS VARCHAR) AS kv_key,
       '/consumers/' || group_id || '/offsets/' || topic || '/' || CAST("partition" AS VARCHAR) AS zk_path,
       CAST(next_offset AS VARCHAR) AS value
FROM c
"""

OFFSETS_TO_TABLE_SQL = """
SELECT group_id, topic, "partition", next_offset, 'zk' AS source
FROM (""" + OFFSETS_FROM_ZK_LAYOUT_SQL + """) WHERE next_offset IS NOT NULL
UNION ALL
SELECT group_id, topic, "partition", next_offset, 'kv' AS source
FROM (""" + OFFSETS_FROM_KV_LAYOUT_SQL + """) WHERE next_offset IS NOT NULL
"""

READ_FROM_OFFSETS_SQL = """
WITH s AS (
  SELECT group_id, unnest(list_distinct(topics)) AS topic FROM group_configs WHERE offset_layout = 'table'
), c AS (""" + CURRENT_OFFSETS_SQL + """), r AS (
  SELECT topic, "partition", "offset", min(batch_id) AS first_batch_id FROM message_log GROUP BY ALL
)
SELECT s.group_id, r.topic, r."partition", r."offset", r.first_batch_id
FROM r JOIN s ON r.topic = s.topic
LEFT JOIN c ON c.group_id = s.group_id AND c.topic = r.topic AND c."partition" = r."partition"
WHERE c.next_offset IS NULL OR r."offset" >= c.next_offset
"""

# Each group's stored offset entries in its own layout (zk and kv entries of subscribed topics,
# the table's positions), shared by the statements below.
STORED_ENTRIES_CTE = """
WITH subs AS (
  SELECT group_id, unnest(list_distinct(topics)) AS topic, offset_layout, start_from
  FROM group_configs
), zk AS (""" + OFFSETS_FROM_ZK_LAYOUT_SQL + """), kv AS (""" + OFFSETS_FROM_KV_LAYOUT_SQL + """),
cur AS (""" + CURRENT_OFFSETS_SQL + """),
entries AS (
  SELECT zk.group_id, zk.topic, zk."partition", zk.next_offset AS stored, 'zk' AS offset_layout
  FROM zk JOIN subs ON subs.group_id = zk.group_id AND subs.topic = zk.topic AND subs.offset_layout = 'zk'
  UNION ALL
  SELECT group_id, topic, "partition", next_offset, 'kv' FROM kv
  UNION ALL
  SELECT cur.group_id, cur.topic, cur."partition", cur.next_offset, 'table'
  FROM cur JOIN subs ON subs.group_id = cur.group_id AND subs.topic = cur.topic AND subs.offset_layout = 'table'
), parts AS (
  SELECT DISTINCT topic, "partition", log_start_offset FROM topic_partitions
), positions AS (
  SELECT s.group_id, s.topic, p."partition", e.stored,
         CASE WHEN e.group_id IS NOT NULL AND e.stored IS NULL THEN 'invalid'
              WHEN e.group_id IS NOT NULL AND e.stored < p.log_start_offset THEN 'out_of_range'
              WHEN e.group_id IS NOT NULL THEN 'stored'
              WHEN s.start_from = 'earliest' THEN 'earliest'
              ELSE 'latest' END AS status,
         p.log_start_offset
  FROM subs s JOIN parts p ON p.topic = s.topic
  LEFT JOIN entries e ON e.group_id = s.group_id AND e.topic = s.topic AND e."partition" = p."partition"
  WHERE s.offset_layout IN ('zk', 'kv', 'table')
)
"""

RESUME_POSITIONS_SQL = STORED_ENTRIES_CTE + """
SELECT group_id, topic, "partition", stored, status,
       CASE WHEN status = 'stored' THEN stored WHEN status = 'earliest' THEN log_start_offset END AS start_offset
FROM positions
"""

BROKER_START_OFFSETS_SQL = """
SELECT group_id, '{' || string_agg('"' || topic || '":{' || starts || '}', ',' ORDER BY topic) || '}' AS starting_offsets
FROM (
  SELECT group_id, topic, bool_or(status IN ('invalid', 'out_of_range')) AS failed,
         string_agg('"' || "partition" || '":' ||
                    CASE status WHEN 'stored' THEN start_offset WHEN 'earliest' THEN -2 ELSE -1 END,
                    ',' ORDER BY "partition") AS starts
  FROM (""" + RESUME_POSITIONS_SQL + """) GROUP BY group_id, topic
) GROUP BY group_id HAVING NOT bool_or(failed)
"""

CONSUMER_LAG_SQL = STORED_ENTRIES_CTE + """
, starts AS (
  SELECT group_id, topic, "partition",
         CASE WHEN status = 'stored' THEN stored WHEN status = 'earliest' THEN log_start_offset END AS start_offset
  FROM positions
), recs AS (
  SELECT DISTINCT topic, "partition", "offset" FROM message_log
), ends AS (
  SELECT p.topic, p."partition", coalesce(max(r."offset") + 1, any_value(p.log_start_offset)) AS log_end
  FROM parts p LEFT JOIN recs r ON r.topic = p.topic AND r."partition" = p."partition"
  GROUP BY p.topic, p."partition"
)
SELECT s.group_id, s.topic, s."partition", s.start_offset, e.log_end,
       CAST(greatest(e.log_end - s.start_offset, 0) AS BIGINT) AS lag_offsets,
       (SELECT count(*) FROM recs r
        WHERE r.topic = s.topic AND r."partition" = s."partition" AND r."offset" >= s.start_offset) AS lag_records
FROM starts s JOIN ends e ON e.topic = s.topic AND e."partition" = s."partition"
WHERE s.start_offset IS NOT NULL
"""

COMMITTED_PARTITIONS_SQL = STORED_ENTRIES_CTE + """
SELECT group_id, topic, offset_layout, count(DISTINCT "partition") AS partitions,
       list_sort(list_distinct(list("partition"))) AS partition_list
FROM entries GROUP BY group_id, topic, offset_layout
"""

MIGRATE_ZK_OFFSETS_TO_KV_SQL = """
WITH moved AS (
  SELECT DISTINCT group_id || ':' || topic || ':' || CAST("partition" AS VARCHAR) AS key,
         CAST(next_offset AS VARCHAR) AS value
  FROM (""" + OFFSETS_FROM_ZK_LAYOUT_SQL + """) WHERE next_offset IS NOT NULL
)
SELECT coalesce(m.key, k.key) AS key,
       CASE WHEN m.key IS NOT NULL THEN m.value ELSE k.value END AS value,
       CASE WHEN m.key IS NOT NULL THEN NULL ELSE k.expires_at END AS expires_at
FROM kv_store k FULL OUTER JOIN moved m ON m.key = k.key
"""

COMMIT_HISTORY_AUDIT_SQL = """
WITH once AS (
  SELECT DISTINCT ON (group_id, topic, "partition", seq) group_id, topic, "partition", seq, next_offset
  FROM offset_commits
), lagged AS (
  SELECT *, lag(next_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY seq) AS prev FROM once
), seqs AS (
  SELECT DISTINCT group_id, seq FROM offset_commits
), gaps AS (
  SELECT group_id, unnest(range(prev + 1, seq)) AS seq
  FROM (SELECT group_id, seq, coalesce(lag(seq) OVER (PARTITION BY group_id ORDER BY seq), 0) AS prev FROM seqs)
  WHERE seq - prev > 1
)
SELECT group_id, topic, "partition", seq, 'repeated_row' AS kind, count(*) AS detail
FROM offset_commits GROUP BY group_id, topic, "partition", seq, next_offset, committed_at
HAVING count(*) > 1
UNION ALL
SELECT group_id, topic, "partition", seq, 'rewind', prev FROM lagged WHERE next_offset < prev
UNION ALL
SELECT group_id, NULL, NULL, seq, 'seq_gap', NULL FROM gaps
"""

OFFSET_STORE_VALIDATION_SQL = """
WITH kv AS (
  SELECT regexp_extract(key, '^([^:]+):([^:]+):(.*)$', 1) AS group_id,
         regexp_extract(key, '^([^:]+):([^:]+):(.*)$', 2) AS t,
         regexp_extract(key, '^([^:]+):([^:]+):(.*)$', 3) AS x,
         key AS entry, value AS raw, 'kv' AS offset_layout
  FROM kv_store WHERE regexp_full_match(key, '[^:]+:[^:]+:.*')
), zk AS (
  SELECT regexp_extract(path, '^/consumers/([^/]+)/offsets/([^/]+)/([^/]+)$', 1) AS group_id,
         regexp_extract(path, '^/consumers/([^/]+)/offsets/([^/]+)/([^/]+)$', 2) AS t,
         regexp_extract(path, '^/consumers/([^/]+)/offsets/([^/]+)/([^/]+)$', 3) AS x,
         path AS entry, data AS raw, 'zk' AS offset_layout
  FROM zk_nodes WHERE regexp_full_match(path, '/consumers/[^/]+/offsets/[^/]+/[^/]+')
), e AS (
  SELECT u.*, g.topics FROM (SELECT * FROM kv UNION ALL SELECT * FROM zk) u
  JOIN group_configs g ON g.group_id = u.group_id AND g.offset_layout = u.offset_layout
), p AS (
  SELECT DISTINCT topic AS t, CAST("partition" AS VARCHAR) AS x, log_start_offset FROM topic_partitions
), checked AS (
  SELECT e.group_id, e.offset_layout, e.entry,
         CASE WHEN NOT list_contains(e.topics, e.t) THEN 'other_topic'
              WHEN NOT regexp_full_match(e.x, '[0-9]{1,9}') THEN 'bad_partition'
              WHEN e.raw IS NULL OR NOT regexp_full_match(e.raw, '[0-9]+') THEN 'bad_value'
              WHEN p.log_start_offset IS NULL THEN 'unknown_partition'
              WHEN TRY_CAST(e.raw AS BIGINT) < p.log_start_offset THEN 'below_log_start' END AS reason
  FROM e LEFT JOIN p ON p.t = e.t AND p.x = e.x
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""

GROUP_OVERVIEW_SQL = """
WITH cp AS (""" + COMMITTED_PARTITIONS_SQL + """), lag AS (""" + CONSUMER_LAG_SQL + """),
zk AS (
  SELECT regexp_extract(path, '^/consumers/([^/]+)/offsets/([^/]+)/([0-9]{1,9})$', 1) AS group_id, mtime
  FROM zk_nodes WHERE regexp_full_match(path, '/consumers/[^/]+/offsets/[^/]+/[0-9]{1,9}')
)
SELECT g.group_id, g.offset_layout,
       coalesce((SELECT sum(partitions) FROM cp WHERE cp.group_id = g.group_id), 0) AS stored_partitions,
       CASE WHEN g.offset_layout = 'table'
              THEN (SELECT max(committed_at) FROM offset_commits c WHERE c.group_id = g.group_id)
            WHEN g.offset_layout = 'zk'
              THEN (SELECT max(mtime) FROM zk WHERE zk.group_id = g.group_id) END AS last_commit,
       (SELECT sum(lag_records) FROM lag WHERE lag.group_id = g.group_id) AS lag_records
FROM group_configs g
"""


COMMIT_DELAY_SQL = """
WITH c AS (
  SELECT DISTINCT group_id, topic, "partition", seq, next_offset FROM offset_commits
), covered AS (
  SELECT *, lag(next_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY seq) AS previous FROM c
), delivered AS (
  SELECT v.group_id, v.seq, min(m.batch_id) AS first_batch_id
  FROM covered v JOIN message_log m
    ON m.topic = v.topic AND m."partition" = v."partition" AND m."offset" < v.next_offset
   AND (v.previous IS NULL OR m."offset" >= v.previous)
  GROUP BY v.group_id, v.seq
)
SELECT o.group_id, o.seq, d.first_batch_id, o.committed_at,
       (epoch_us(o.committed_at)
        - epoch_us(TIMESTAMPTZ '2026-03-02 08:00:00+00' + to_seconds(5 * d.first_batch_id))) / 1e6 AS delay_seconds,
       g.interval_ms
FROM (SELECT group_id, seq, max(committed_at) AS committed_at FROM offset_commits GROUP BY group_id, seq) o
LEFT JOIN delivered d ON d.group_id = o.group_id AND d.seq = o.seq
LEFT JOIN group_configs g ON g.group_id = o.group_id
"""


def current_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group's current position per partition: the next offset at its highest seq."""
    return O.current_offsets(Tables(spark, tables_dir).offset_commits)


def offsets_from_zk_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start positions from offset nodes, the partition taken from each path."""
    return O.offsets_from_zk_layout(Tables(spark, tables_dir).zk_nodes).select(
        "group_id", "topic", "partition", "next_offset"
    )


def offsets_from_kv_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start positions of kv-layout groups from ``<group>:<topic>:<partition>`` entries."""
    t = Tables(spark, tables_dir)
    return O.offsets_from_kv_layout(t.kv_store, t.group_configs).select(
        "group_id", "topic", "partition", "next_offset"
    )


def parse_offset_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key-value entry shaped like an offset key, parsed."""
    return O.parse_offset_entries(Tables(spark, tables_dir).kv_store)


def format_offset_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current positions rendered as key-value keys and node paths."""
    return O.format_offset_keys(O.current_offsets(Tables(spark, tables_dir).offset_commits))


def resume_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each group resumes in every partition of its topics, and why."""
    t = Tables(spark, tables_dir)
    return O.resume_positions(
        t.group_configs, t.topic_partitions, t.zk_nodes, t.kv_store, t.offset_commits
    ).select("group_id", "topic", "partition", "stored", "status", "start_offset")


def broker_start_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where a Kafka read for each group starts, as the source's ``startingOffsets`` JSON.

    Partitions whose stored offset is invalid or no longer held are printed; their groups get no row.
    """
    resume = resume_positions(spark, tables_dir)
    for r in resume.filter(F.col("status").isin("invalid", "out_of_range")).toLocalIterator():
        print(f"group {r['group_id']} cannot start: {r['topic']}/{r['partition']} is {r['status']}")
    return O.broker_start_offsets(resume)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each group's resume position lies behind the end of the log."""
    t = Tables(spark, tables_dir)
    positions = O.resume_positions(
        t.group_configs, t.topic_partitions, t.zk_nodes, t.kv_store, t.offset_commits
    ).filter(F.col("start_offset").isNotNull())
    records = distinct_records(t.message_log, [])
    return O.consumer_lag(positions, records, t.topic_partitions)


def commit_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether commits keep up: the time from the first delivery of a commit's records to the commit."""
    t = Tables(spark, tables_dir)
    return O.commit_delay(t.offset_commits, t.message_log, t.group_configs)


def committed_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and topic, the partitions with a stored offset entry."""
    t = Tables(spark, tables_dir)
    return O.committed_partitions(t.group_configs, t.zk_nodes, t.kv_store, t.offset_commits).select(
        "group_id", "topic", "offset_layout", "partitions", "partition_list"
    )


def offset_store_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored entries that a resuming job must ignore or would fail on, with the reason."""
    t = Tables(spark, tables_dir)
    return O.offset_store_validation(t.group_configs, t.kv_store, t.zk_nodes, t.topic_partitions)


def commit_history_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated rows, rewound positions and missing commit numbers of the offset table."""
    return O.commit_history_audit(Tables(spark, tables_dir).offset_commits)


def offsets_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets of the node-tree and key-value layouts as offset-table rows."""
    t = Tables(spark, tables_dir)
    return O.offsets_to_table(t.zk_nodes, t.kv_store, t.group_configs)


def migrate_zk_offsets_to_kv(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The key-value store after copying every parsable node-tree offset into it.

    The merged store is written as a new table (a published version at ``store_root``, a new
    folder by default); the returned DataFrame reads it.
    """
    t = Tables(spark, tables_dir)
    store = VersionedTable(spark, store_root or scratch_dir(spark, "kv-store"), KV_STORE_SCHEMA)
    store.write(O.migrate_zk_offsets_to_kv(t.zk_nodes, t.kv_store))
    return store.read()


def group_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configured group: layout, stored partitions, last commit and total lag."""
    t = Tables(spark, tables_dir)
    groups = t.group_configs
    stored = (
        O.committed_partitions(groups, t.zk_nodes, t.kv_store, t.offset_commits)
        .groupBy("group_id")
        .agg(F.sum("partitions").alias("_stored"))
    )
    table_last = t.offset_commits.groupBy("group_id").agg(F.max("committed_at").alias("_table_last"))
    zk_last = (
        O.offsets_from_zk_layout(t.zk_nodes).groupBy("group_id").agg(F.max("mtime").alias("_zk_last"))
    )
    lag = consumer_lag(spark, tables_dir).groupBy("group_id").agg(F.sum("lag_records").alias("_lag"))
    joined = (
        groups.select("group_id", "offset_layout")
        .join(stored, "group_id", "left")
        .join(table_last, "group_id", "left")
        .join(zk_last, "group_id", "left")
        .join(lag, "group_id", "left")
    )
    return joined.select(
        "group_id",
        "offset_layout",
        F.coalesce("_stored", F.lit(0)).cast("bigint").alias("stored_partitions"),
        F.when(F.col("offset_layout") == "table", F.col("_table_last"))
        .when(F.col("offset_layout") == "zk", F.col("_zk_last"))
        .alias("last_commit"),
        F.col("_lag").cast("bigint").alias("lag_records"),
    )


def read_from_offsets(spark: SparkSession, tables_dir: str, index_path: str | None = None) -> DataFrame:
    """Records of each table-layout group from its stored next offset, inclusive.

    With ``index_path``, where an index of the log's files is kept, files that end before all
    positions are not read.
    """
    t = Tables(spark, tables_dir)
    groups = t.group_configs.filter(F.col("offset_layout") == "table")
    subs = O.subscriptions(groups).select("group_id", "topic")
    positions = O.positions_for_table_groups(groups, t.offset_commits)
    log = t.message_log
    if index_path:
        index = refresh_index(spark, table_path(tables_dir, "message_log"), index_path)
        parts = index.select("topic", "partition").distinct()
        starts = subs.join(parts, "topic").join(positions, ["group_id", "topic", "partition"], "left")
        log = read_log_after(spark, index, starts)
    records = distinct_records(O.subscribed_rows(log, subs), [])
    return O.records_from_positions(records, subs, positions).select(
        "group_id", "topic", "partition", "offset", "first_batch_id"
    )


def commit_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next commit of each table-layout group: advanced partitions and their next offset.

    The rows a job appends to the offset table after a batch that covers every record at or
    above the group's positions; all rows of a group share the group's next seq.
    """
    t = Tables(spark, tables_dir)
    groups = t.group_configs.filter(F.col("offset_layout") == "table")
    subs = O.subscriptions(groups).select("group_id", "topic")
    positions = O.positions_for_table_groups(groups, t.offset_commits)
    records = distinct_records(O.subscribed_rows(t.message_log, subs), [])
    pending = O.records_from_positions(records, subs, positions)
    return O.next_commit(pending, t.offset_commits)
