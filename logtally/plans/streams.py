"""Reports that streaming jobs make, run over the message_log table as a stream.

The table is streamed where it lies. All of its files go into one micro-batch, so that the order of
files cannot bring a later offset before an earlier one. Stores that jobs rewrite (node tree,
key-value store, offset and delta tables) are copied into fresh folders first, since the given
tables are read-only.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import counts as C
from logtally.operators import offsets as O
from logtally.operators.messages import distinct_records
from logtally.operators.stores import compact_deltas
from logtally.session import scratch_dir
from logtally.sources.tables import KV_STORE_SCHEMA, ZK_NODES_SCHEMA, Tables, table_path
from logtally.streaming import jobs as J
from logtally.streaming import keyed_state as K
from logtally.streaming.commits import CommitLog
from logtally.streaming.sources import read_log_stream
from logtally.streaming.stores import KeyedTable, VersionedTable


#: Buckets of the counter store that the report keeps.
COUNTER_BUCKETS = 32


def _groups(spark: SparkSession, sf_dir: str, condition) -> list:
    """Configured groups matching ``condition`` (the configuration table is small)."""
    return Tables(spark, sf_dir).group_configs.filter(condition).orderBy("group_id").collect()


def _union(frames: list[DataFrame], empty: DataFrame) -> DataFrame:
    out = empty
    for f in frames:
        out = out.unionByName(f)
    return out


def _stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_log_stream(spark, table_path(sf_dir, "message_log"), max_files_per_trigger=None)


def batch_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts of each delivery batch, for every group that counts batches."""
    frames = []
    for g in _groups(spark, sf_dir, F.col("job") == "batch_word_count"):
        out, cp = scratch_dir(spark, "bwc-out"), scratch_dir(spark, "bwc-cp")
        start = g["first_batch_id"] if g["start_from"] == "latest" else None
        q = J.batch_word_count(
            _stream(spark, sf_dir), g["group_id"], list(g["topics"]), out, cp,
            start_batch=start, interval_ms=g["interval_ms"], available_now=True,
        )
        J.run(q)
        frames.append(J.read_batch_word_count(spark, out))
    empty = spark.createDataFrame([], "group_id string, batch_id bigint, word string, n bigint")
    return _union(frames, empty)


def running_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running totals per trigger, for every group that keeps them."""
    frames = []
    for g in _groups(spark, sf_dir, F.col("job") == "running_word_count"):
        out, cp = scratch_dir(spark, "rwc-out"), scratch_dir(spark, "rwc-cp")
        start = g["first_batch_id"] if g["start_from"] == "latest" else None
        q = J.running_word_count(
            _stream(spark, sf_dir), g["group_id"], list(g["topics"]), out, cp,
            start_batch=start, interval_ms=g["interval_ms"], available_now=True,
            snapshots=scratch_dir(spark, "rwc-snapshots"),
        )
        J.run(q)
        frames.append(J.read_running_word_count(spark, out))
    empty = spark.createDataFrame([], "group_id string, trigger_id bigint, word string, total bigint")
    return _union(frames, empty)


def running_counts_snapshot(
    spark: SparkSession, sf_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """After every batch of a topic, the running total of every word seen so far.

    A streaming job keeps the totals in its checkpoint. Given the output and checkpoint folders of
    an earlier call, it reads only what is new and goes on from there.
    """
    output, checkpoint = output or scratch_dir(spark, "totals-out"), checkpoint or scratch_dir(spark, "totals-cp")
    J.run(J.topic_running_counts(_stream(spark, sf_dir), output, checkpoint, available_now=True))
    snapshots = Tables(spark, sf_dir).message_log.select("topic", "batch_id").distinct()
    return C.running_snapshots(J.read_topic_running_counts(spark, output), snapshots, ["topic"])


def _echo(spark: SparkSession, sf_dir: str, layout: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    schema = ZK_NODES_SCHEMA if layout == "zk" else KV_STORE_SCHEMA
    store = VersionedTable(spark, scratch_dir(spark, f"{layout}-store"), schema)
    store.write(t.zk_nodes if layout == "zk" else t.kv_store)
    frames = []
    cond = (F.col("job") == "resumable_echo") & (F.col("offset_layout") == layout)
    for g in _groups(spark, sf_dir, cond):
        out, cp = scratch_dir(spark, "echo-out"), scratch_dir(spark, "echo-cp")
        try:
            q = J.resumable_echo(
                _stream(spark, sf_dir), g["group_id"], list(g["topics"]), layout, store, out, cp,
                groups=t.group_configs, partitions=t.topic_partitions,
                interval_ms=g["interval_ms"], available_now=True,
            )
        except PySparkException as error:
            if error.getCondition() != "USER_RAISED_EXCEPTION":
                raise
            print(f"group {g['group_id']} cannot resume: {error}")
            continue
        J.run(q)
        frames.append(J.read_echo(spark, out))
    empty = spark.createDataFrame([], "group_id string, topic string, partition int, offset bigint, value string")
    return _union(frames, empty)


def resumable_echo_zk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bodies that each echoing group reads from its offsets in the node tree."""
    return _echo(spark, sf_dir, "zk")


def resumable_echo_kv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bodies that each echoing group reads from its offsets in the key-value store.

    A group whose stored offsets are corrupt or below the log start reads nothing.
    """
    return _echo(spark, sf_dir, "kv")


def durable_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact word totals of every group with an offset table, resumed from its commits."""
    t = Tables(spark, sf_dir)
    frames = []
    for g in _groups(spark, sf_dir, F.col("offset_layout") == "table"):
        gid = g["group_id"]
        log = CommitLog(spark, scratch_dir(spark, f"durable-{gid}"), gid)
        commits = t.offset_commits.filter(F.col("group_id") == gid)
        prior = compact_deltas(t.count_deltas.filter(F.col("group_id") == gid), commits, keep=0)
        log.seed(commits, {"deltas": prior.select("group_id", "seq", "word", "n")})
        q = J.durable_word_count(
            _stream(spark, sf_dir), gid, list(g["topics"]), log, scratch_dir(spark, "durable-cp"),
            interval_ms=g["interval_ms"], available_now=True,
        )
        J.run(q)
        frames.append(J.durable_totals(log))
    empty = spark.createDataFrame([], "group_id string, word string, total bigint")
    return _union(frames, empty)


def counter_store_increment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The key-value store after the groups that count in it have read the log."""
    t = Tables(spark, sf_dir)
    store = KeyedTable(spark, scratch_dir(spark, "kv-store"), KV_STORE_SCHEMA, COUNTER_BUCKETS)
    store.write(t.kv_store)
    cond = (F.col("job") == "durable_word_count") & (F.col("offset_layout") == "kv")
    for g in _groups(spark, sf_dir, cond):
        q = J.counter_store_increment(
            _stream(spark, sf_dir), g["group_id"], list(g["topics"]), g["counter_prefix"], store,
            t.group_configs, scratch_dir(spark, "counter-cp"), interval_ms=g["interval_ms"],
            available_now=True,
        )
        J.run(q)
    return store.read()


def commit_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each table-layout group's next commit, appended to a copy of its offset table.

    The group's offset rows are copied into a commit log; the rows covering every record at or
    above its positions are appended as one write (the commit), one group at a time; the
    appended rows are read back.
    """
    t = Tables(spark, sf_dir)
    frames = []
    for g in _groups(spark, sf_dir, F.col("offset_layout") == "table"):
        gid = g["group_id"]
        log = CommitLog(spark, scratch_dir(spark, f"offsets-{gid}"), gid)
        log.seed(t.offset_commits.filter(F.col("group_id") == gid))
        one = t.group_configs.filter(F.col("group_id") == gid)
        subs = O.subscriptions(one).select("group_id", "topic")
        positions = O.positions_for_table_groups(one, log.offsets())
        records = distinct_records(O.subscribed_rows(t.message_log, subs), [])
        pending = O.records_from_positions(records, subs, positions)
        seq = log.next_seq()
        advanced = pending.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
        if advanced.isEmpty():
            continue
        log.commit(seq, advanced)
        frames.append(log.offsets().filter(F.col("seq") == seq))
    empty = spark.createDataFrame(
        [], "group_id string, topic string, partition int, next_offset bigint, seq bigint, committed_at timestamp"
    )
    return _union(frames, empty)


def archive_message_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The log as decoded records, each once, without invalid UTF-8."""
    log = CommitLog(spark, scratch_dir(spark, "archive"), J.ARCHIVE_GROUP)
    q = J.archive_message_log(_stream(spark, sf_dir), log, scratch_dir(spark, "archive-cp"), available_now=True)
    J.run(q)
    return J.read_archive(log)


def read_earliest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every delivered row, from each partition's earliest."""
    out = scratch_dir(spark, "earliest-out")
    J.run(J.read_earliest(_stream(spark, sf_dir), out, scratch_dir(spark, "earliest-cp"), available_now=True))
    return J.read_output(
        spark, out, ["topic", "partition", "offset", "key", "value", "timestamp", "timestamp_type", "batch_id"]
    )


def read_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rows that each group started at the latest position is given."""
    frames = []
    cond = (F.col("start_from") == "latest") & F.col("first_batch_id").isNotNull()
    for g in _groups(spark, sf_dir, cond):
        out = scratch_dir(spark, "latest-out")
        q = J.read_latest(
            _stream(spark, sf_dir), g["group_id"], list(g["topics"]), g["first_batch_id"], out,
            scratch_dir(spark, "latest-cp"), available_now=True,
        )
        J.run(q)
        frames.append(
            J.read_output(
                spark, out,
                ["group_id", "topic", "partition", "offset", "key", "value", "timestamp", "timestamp_type", "batch_id"],
            )
        )
    empty = spark.createDataFrame(
        [],
        "group_id string, topic string, partition int, offset bigint, key binary, value binary, "
        "timestamp timestamp, timestamp_type int, batch_id bigint",
    )
    return _union(frames, empty)


# Silence of more than this ends a producer's session.
SESSION_GAP_US = 5 * 60 * 1_000_000


def producer_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """When each producer was active: sessions of messages without a silence of over five minutes.

    Records without a key or a time are left out. Of deliveries that differ, the earliest counts:
    the replayed records, which are few, are looked up while streaming.
    """
    log = Tables(spark, sf_dir).message_log
    record = ["topic", "partition", "offset"]
    replayed = log.groupBy(*record).agg(F.min("batch_id").alias("_first"), F.max("batch_id").alias("_last"))
    replayed = replayed.filter("_first < _last").drop("_last")
    first = _stream(spark, sf_dir).join(replayed, record, "left").filter("_first IS NULL OR batch_id = _first")
    rows = first.filter("key IS NOT NULL AND timestamp_type <> -1").select(
        *record, "key", F.unix_micros("timestamp").alias("time_us")
    )
    out, by = scratch_dir(spark, "sessions-out"), ["topic", "key"]
    J.run(K.keyed_state(
        rows, by, K.session_update(SESSION_GAP_US), K.SESSION_STATE, out, scratch_dir(spark, "sessions-cp"),
        available_now=True, prepare=lambda records: K.partial_sessions(records, by, SESSION_GAP_US),
    ))
    return K.session_rows(K.read_keyed_state(spark, out, by), by)


# The last delivery batch that the running counts read before they move to durable tables.
LAST_RUNNING_BATCH = 719


def migrate_running_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word totals of the running counts after their move to durable tables halfway through the log.

    Each running count stops, its totals are read from its checkpoint and become the first commit
    of a durable count, which goes on with the records that come after.
    """
    log, frames = Tables(spark, sf_dir).message_log, []
    for g in _groups(spark, sf_dir, F.col("job") == "running_word_count"):
        gid, topics, checkpoint = g["group_id"], list(g["topics"]), scratch_dir(spark, "moved-cp")
        until_now = F.col("batch_id") <= LAST_RUNNING_BATCH
        J.run(J.running_word_count(
            _stream(spark, sf_dir).filter(until_now), gid, topics, scratch_dir(spark, "moved-out"), checkpoint,
            start_batch=g["first_batch_id"], available_now=True, preview_rows=0, mode="aggregate",
        ))
        durable = CommitLog(spark, scratch_dir(spark, "moved"), gid)
        delivered = log.filter(until_now & F.col("topic").isin(topics))
        ends = delivered.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
        J.adopt_totals(durable, J.read_stored_totals(spark, checkpoint), ends)
        J.run(J.durable_word_count(
            _stream(spark, sf_dir), gid, topics, durable, scratch_dir(spark, "moved-cp"), available_now=True
        ))
        frames.append(J.durable_totals(durable))
    return _union(frames, spark.createDataFrame([], "group_id string, word string, total bigint"))


READ_EARLIEST_SQL = """
SELECT topic, "partition", "offset", key, value, "timestamp", timestamp_type, batch_id FROM message_log
"""

READ_LATEST_SQL = """
SELECT g.group_id, m.topic, m."partition", m."offset", m.key, m.value, m."timestamp", m.timestamp_type,
       m.batch_id
FROM message_log m
JOIN (SELECT group_id, first_batch_id, unnest(list_distinct(topics)) AS topic FROM group_configs
      WHERE start_from = 'latest' AND first_batch_id IS NOT NULL) g
  ON m.topic = g.topic AND m.batch_id >= g.first_batch_id
"""
