"""Structured Streaming jobs: word counts, running totals, resumable echo, durable totals.

Every job takes a streaming message-log DataFrame (see ``logtally.streaming.sources``), the
consumer group, its topics, output and checkpoint folders, and a trigger. ``interval_ms`` runs
the job on a fixed processing-time trigger until it is stopped; ``available_now=True`` instead
processes what is there and stops, in bounded micro-batches. Outputs are written per
micro-batch (or per commit) with overwrite semantics, so a micro-batch that Spark replays after
a failure replaces its own output instead of adding to it.

Jobs that commit positions also keep the ranges of offsets that they have handled. A record is taken
once, whether replayed or late: neither the order of files nor how many of them make a micro-batch
changes a result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.functions.keys import kv_offset_key, strict_long, zk_offset_path
from logtally.functions.text import decode_utf8, is_valid_utf8, tokenize
from logtally.operators import counts as C
from logtally.operators import offsets as O
from logtally.operators.messages import decode_messages, distinct_records, explode_tokens
from logtally.operators.ranges import outside_ranges
from logtally.operators.stores import add_to_counters
from logtally.streaming.commits import CommitLog, read_or_empty
from logtally.streaming.handled import HandledOffsets
from logtally.streaming.stores import VersionedTable, push_increments

BatchFn = Callable[[DataFrame, int], None]

ECHO_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)


def start_job(
    stream: DataFrame,
    process: BatchFn,
    checkpoint: str,
    interval_ms: int,
    available_now: bool,
    name: str,
    output_mode: str = "append",
):
    """Run ``process`` on each micro-batch: every ``interval_ms`` until stopped, or once over all there is."""
    writer = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .queryName(name)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{int(interval_ms)} milliseconds")
    return writer.start()


def run(query) -> None:
    """Wait for a bounded run to finish (or forever for a processing-time trigger)."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _with_batch(df: DataFrame, epoch_id: int) -> DataFrame:
    """Fill a missing delivery batch (Kafka sources) with the micro-batch id."""
    return df.withColumn("batch_id", F.coalesce(F.col("batch_id"), F.lit(epoch_id).cast("bigint")))


def _print_preview(title: str, rows: list, columns: list[str]) -> None:
    print("-" * 60)
    print(title)
    print("-" * 60)
    print("\t".join(columns))
    for r in rows:
        print("\t".join("" if v is None else str(v) for v in r))


def _new_records(df: DataFrame, handled: DataFrame) -> DataFrame:
    """Records of a micro-batch that were not handled before, each once.

    ``first_batch_id`` is the smallest delivery batch of the record within the micro-batch.
    """
    return outside_ranges(distinct_records(df, ["key", "value", "timestamp", "timestamp_type"]), handled)


def _position_list(positions: DataFrame) -> list[tuple[str, int, int]]:
    """A group's positions on the driver: one for each partition, the same list a Kafka reader needs."""
    return [tuple(r) for r in positions.select("topic", "partition", "position").collect()]


def _handled_beside(store: VersionedTable, group_id: str) -> HandledOffsets:
    """What a group has handled, kept beside the store that has its positions."""
    name = hashlib.sha256(group_id.encode()).hexdigest()[:16]
    return HandledOffsets(store.spark, f"{store.root}-handled/{name}")


# ---------------------------------------------------------------------------------------------
# Per-batch counts


def batch_word_count(
    stream: DataFrame,
    group_id: str,
    topics: list[str],
    output: str,
    checkpoint: str,
    start_batch: int | None = None,
    interval_ms: int = 5000,
    available_now: bool = False,
    preview_rows: int = 10,
):
    """Count each word per delivery batch for a group; print each batch's top words.

    A group started at the latest position (``start_batch``: the first delivery batch after it
    started; with Kafka use ``startingOffsets=latest`` instead) sees only later deliveries.
    Every delivered row counts, replays included; nothing carries between batches. Output
    rows ``group_id, batch_id, word, n`` go to ``output/epoch=<id>``.
    """
    rows = stream.filter(F.col("topic").isin(topics))
    if start_batch is not None:
        rows = rows.filter(F.col("batch_id") >= F.lit(start_batch))

    def process(df: DataFrame, epoch_id: int) -> None:
        messages = decode_messages(_with_batch(df, epoch_id))
        words = explode_tokens(messages, ["batch_id"], "value")
        counts = C.count_words(words, ["batch_id"]).select(
            F.lit(group_id).alias("group_id"), "batch_id", "word", F.col("n").cast("bigint")
        )
        counts.write.mode("overwrite").parquet(f"{output}/epoch={epoch_id}")
        if preview_rows:
            written = df.sparkSession.read.parquet(f"{output}/epoch={epoch_id}")
            top = C.top_ranked(written, ["batch_id"], [F.col("n").desc(), F.col("word")], preview_rows)
            by_batch: dict[int, list] = {}
            for r in top.orderBy("batch_id", "rank").collect():
                by_batch.setdefault(r["batch_id"], []).append((r["word"], r["n"]))
            for b in sorted(by_batch):
                _print_preview(f"Batch: {b} ({group_id})", by_batch[b], ["word", "n"])

    return start_job(rows, process, checkpoint, interval_ms, available_now, f"batch_word_count_{group_id}")


def read_batch_word_count(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select("group_id", "batch_id", "word", "n")


# ---------------------------------------------------------------------------------------------
# Running totals in Spark state



class _StoredTotals:
    """Total per word after each micro-batch, kept in the job's checkpoint folder.

    Micro-batch n adds to the totals after n - 1 and writes those after n, so one that Spark
    replays gives the same totals again. Older totals that this run wrote are emptied.
    """

    def __init__(self, checkpoint: str, by: list[str]):
        self.root = f"{checkpoint.rstrip('/')}/totals"
        self.by = by
        self.schema = ", ".join([*(f"{c} string" for c in by), "word string, total bigint"])
        self.written: set[int] = set()

    def before(self, spark: SparkSession, epoch_id: int) -> DataFrame:
        if epoch_id == 0:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.root}/epoch={epoch_id - 1}")

    def add(self, updates: DataFrame, epoch_id: int) -> None:
        spark = updates.sparkSession
        rows = self.before(spark, epoch_id).unionByName(updates.select(*self.by, "word", "total"))
        totals = rows.groupBy(*self.by, "word").agg(F.max("total").alias("total"))
        totals.write.mode("overwrite").parquet(f"{self.root}/epoch={epoch_id}")
        self.written.add(epoch_id)
        if epoch_id - 2 in self.written:
            spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(
                f"{self.root}/epoch={epoch_id - 2}"
            )
            self.written.remove(epoch_id - 2)


def _write_running_updates(
    tokens: DataFrame,
    by: list[str],
    step: str,
    stored: _StoredTotals,
    output: str,
    epoch_id: int,
    snapshots: str | None = None,
) -> DataFrame:
    """Write the running totals that a micro-batch's tokens raise, and read them back.

    With ``snapshots``, the totals of all words after each step go there, see ``C.standing_totals``.
    """
    counts = C.count_words(tokens, [*by, step])
    path = f"{output}/epoch={epoch_id}"
    prior = stored.before(tokens.sparkSession, epoch_id)
    C.running_updates(counts, by, step, prior).write.mode("overwrite").parquet(path)
    written = tokens.sparkSession.read.parquet(path)
    if snapshots:
        standing = C.standing_totals(written, prior, by, step)
        standing.write.mode("overwrite").parquet(f"{snapshots}/epoch={epoch_id}")
    stored.add(written, epoch_id)
    return written


def topic_running_counts(
    stream: DataFrame, output: str, checkpoint: str, interval_ms: int = 5000, available_now: bool = False
):
    """Running total per topic and word after each delivery batch, in update rows.

    Rows ``topic, batch_id, word, total`` for the words that a batch holds. The totals are in the
    checkpoint folder, so a restart on it goes on from them.
    """
    stored = _StoredTotals(checkpoint, ["topic"])

    def process(df: DataFrame, epoch_id: int) -> None:
        tokens = explode_tokens(decode_messages(_with_batch(df, epoch_id)), ["topic", "batch_id"], "value")
        _write_running_updates(tokens, ["topic"], "batch_id", stored, output, epoch_id)

    return start_job(stream, process, checkpoint, interval_ms, available_now, "topic_running_counts")


def read_topic_running_counts(spark: SparkSession, output: str) -> DataFrame:
    """Update rows per topic, batch and word; a batch split over micro-batches keeps its last total."""
    rows = spark.read.parquet(output)
    return rows.groupBy("topic", "batch_id", "word").agg(F.max("total").alias("total"))


class _Leaderboard:
    """The top words of the full running state, kept on the driver (a fixed ten rows).

    Totals only grow, so the top after a trigger is the top of the previous board merged with
    the trigger's updated words; a word outside both cannot overtake them.
    """

    def __init__(self, size: int):
        self.size = size
        self.board: dict[str, int] = {}

    def merge(self, rows: list[tuple[str, int]]) -> list[tuple[str, int]]:
        for word, total in rows:
            self.board[word] = total
        ranked = sorted(self.board.items(), key=lambda kv: (-kv[1], kv[0]))[: self.size]
        self.board = dict(ranked)
        return ranked


def running_word_count(
    stream: DataFrame,
    group_id: str,
    topics: list[str],
    output: str,
    checkpoint: str,
    start_batch: int | None = None,
    interval_ms: int = 10000,
    available_now: bool = False,
    preview_rows: int = 10,
    batch_ms: int = 5000,
    mode: str = "fold",
    snapshots: str | None = None,
):
    """Running total per word since the group started, kept in the checkpoint folder.

    Rows ``group_id, trigger_id, word, total`` are emitted for the words whose count rose in a
    trigger, and the top ``preview_rows`` of all totals are printed per trigger. With ``snapshots``,
    a folder, every trigger also writes every word seen so far, changed or not, with its total; see
    ``read_running_snapshot``. Restarting on the same checkpoint
    resumes the totals; a new checkpoint starts from zero and needs an output folder of its own.

    ``mode="fold"`` takes triggers from the data: trigger t holds the delivery batches with
    ``batch_id * batch_ms div interval_ms = t``, and one micro-batch may hold several triggers
    (a replay or a catch-up). Rows without a delivery batch, as Kafka gives them, belong to the
    trigger of their micro-batch's time. Each micro-batch counts its words per trigger and adds
    them to the stored totals, which are rewritten. ``mode="aggregate"`` is for live streams with
    large vocabularies, where every micro-batch is one processing-time trigger: a streaming
    aggregation updates only the touched words in the state store. It runs in complete output mode
    if snapshots are wanted. ``read_stored_totals`` reads its totals from the checkpoint.
    """
    rows = stream.filter(F.col("topic").isin(topics))
    if start_batch is not None:
        rows = rows.filter(F.col("batch_id") >= F.lit(start_batch))
    now = F.unix_millis(F.current_timestamp())
    delivered = now if mode == "aggregate" else F.coalesce(F.col("batch_id") * F.lit(batch_ms), now)
    trigger = F.floor(delivered / F.lit(interval_ms)).cast("bigint")
    tokens = rows.select(
        F.lit(group_id).alias("group_id"),
        trigger.alias("trigger_id"),
        F.explode(tokenize(decode_utf8("value"))).alias("word"),
    )
    if mode == "aggregate":
        tokens = tokens.groupBy("group_id", "word").agg(
            F.count(F.lit(1)).alias("total"), F.max("trigger_id").alias("trigger_id")
        ).select("group_id", "trigger_id", "word", "total")
    stored = _StoredTotals(checkpoint, ["group_id"])
    board = _Leaderboard(preview_rows)
    restored = {"done": False}

    def process(df: DataFrame, epoch_id: int) -> None:
        spark = df.sparkSession
        if mode == "aggregate":
            if snapshots:
                df = _write_snapshot(df, f"{snapshots}/epoch={epoch_id}")
            df.write.mode("overwrite").parquet(f"{output}/epoch={epoch_id}")
            written = spark.read.parquet(f"{output}/epoch={epoch_id}")
        else:
            written = _write_running_updates(df, ["group_id"], "trigger_id", stored, output, epoch_id, snapshots)
        if not preview_rows:
            return
        if not restored["done"]:
            restored["done"] = True
            earlier = spark.read.parquet(output).filter(F.col("epoch") < F.lit(epoch_id))
            latest = earlier.groupBy("word").agg(F.max("total").alias("total"))
            top_prior = latest.orderBy(F.col("total").desc(), "word").limit(preview_rows).collect()
            board.merge([(r["word"], r["total"]) for r in top_prior])
        top = C.top_ranked(written, ["trigger_id"], [F.col("total").desc(), F.col("word")], preview_rows)
        per_trigger: dict[int, list] = {}
        for r in top.collect():
            per_trigger.setdefault(r["trigger_id"], []).append((r["word"], r["total"]))
        for t in sorted(per_trigger):
            _print_preview(f"Trigger: {t} ({group_id})", board.merge(per_trigger[t]), ["word", "total"])

    return start_job(
        tokens, process, checkpoint, interval_ms, available_now, f"running_word_count_{group_id}",
        "append" if mode != "aggregate" else "complete" if snapshots else "update",
    )


def _write_snapshot(totals: DataFrame, path: str) -> DataFrame:
    """Write all totals of a trigger as its snapshot, and return those that it raised."""
    trigger = totals.agg(F.max("trigger_id")).first()[0]
    first, last = (F.lit(trigger).cast("bigint").alias(c) for c in ("from_trigger_id", "until_trigger_id"))
    totals.select("group_id", "word", "total", first, last).write.mode("overwrite").parquet(path)
    return totals.filter(F.col("trigger_id") == F.lit(trigger))


def read_running_snapshot(spark: SparkSession, snapshots: str, trigger_id: int) -> DataFrame:
    """``group_id, word, total`` of every word seen up to a trigger that had words."""
    rows = spark.read.parquet(snapshots).filter(F.lit(trigger_id).between(F.col("from_trigger_id"), F.col("until_trigger_id")))
    return rows.groupBy("group_id", "word").agg(F.max("total").alias("total"))


def read_stored_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``group_id, word, total`` from the checkpoint of a running count that has stopped.

    For counts with ``mode="aggregate"``, whose totals are in Spark's state store. Its reader gives
    each key once, as of the last micro-batch that ended.
    """
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.group_id", "key.word", F.col("value.count").alias("total"))


def read_running_word_count(spark: SparkSession, output: str) -> DataFrame:
    """Update rows of a running count; a trigger split over micro-batches keeps its last total."""
    rows = spark.read.parquet(output)
    return rows.groupBy("group_id", "trigger_id", "word").agg(F.max("total").alias("total"))


# ---------------------------------------------------------------------------------------------
# Resumable echo with offsets in a node tree or a key-value store


def zk_positions(nodes: DataFrame, group_id: str, topics: list[str]) -> DataFrame:
    """``topic, partition, position`` from the group's offset nodes; fails on corrupt data."""
    entries = O.offsets_from_zk_layout(nodes).filter(
        (F.col("group_id") == group_id) & F.col("topic").isin(topics)
    )
    return entries.select("topic", "partition", strict_long("raw_value").alias("position"))


def kv_positions(kv: DataFrame, groups: DataFrame, group_id: str) -> DataFrame:
    """``topic, partition, position`` from the group's exact offset keys; fails on corrupt values."""
    entries = O.offsets_from_kv_layout(kv, groups.filter(F.col("group_id") == group_id))
    return entries.select("topic", "partition", strict_long("raw_value").alias("position"))


def check_positions(positions: DataFrame, partitions: DataFrame) -> DataFrame:
    """Fail when a stored position lies below its partition's oldest retained offset."""
    starts = partitions.select("topic", "partition", "log_start_offset").dropDuplicates(["topic", "partition"])
    checked = positions.join(O.small_side(starts), ["topic", "partition"], "left").select(
        "topic",
        "partition",
        F.when(
            F.col("log_start_offset").isNotNull() & (F.col("position") < F.col("log_start_offset")),
            F.raise_error(F.lit("stored offset below the log start")),
        ).otherwise(F.col("position")).alias("position"),
    )
    return checked


def commit_zk(nodes: DataFrame, group_id: str, advanced: DataFrame) -> DataFrame:
    """The node tree after writing the group's next offsets (data, version + 1, mtime now)."""
    new = advanced.select(
        zk_offset_path(F.lit(group_id), "topic", "partition").alias("path"),
        F.col("next_offset").cast("string").alias("_data"),
    )
    return nodes.join(new, "path", "full").select(
        "path",
        F.coalesce("_data", "data").alias("data"),
        F.when(F.col("_data").isNotNull(), F.coalesce(F.col("version") + 1, F.lit(0))).otherwise(F.col("version")).cast("int").alias("version"),
        F.when(F.col("_data").isNotNull(), F.current_timestamp()).otherwise(F.col("mtime")).alias("mtime"),
    )


def kv_offset_entries(group_id: str, advanced: DataFrame) -> DataFrame:
    """The group's next offsets as entries of the key-value store: ``key, value``."""
    key = kv_offset_key(F.lit(group_id), "topic", "partition")
    return advanced.select(key.alias("key"), F.col("next_offset").cast("string").alias("value"))


def set_values(kv: DataFrame, entries: DataFrame) -> DataFrame:
    """The key-value store after writing ``key, value`` entries; keys that exist keep their expiry."""
    return kv.join(entries.withColumnRenamed("value", "_value"), "key", "full").select(
        "key", F.coalesce("_value", "value").alias("value"), "expires_at"
    )


def _echo_partitions(records: DataFrame) -> None:
    """Print bodies in offset order within each partition, which one task therefore prints."""

    def show(rows) -> None:
        for r in rows:
            print(r["value"])

    (
        records.select("topic", "partition", "offset", "value")
        .repartition("topic", "partition")
        .sortWithinPartitions("topic", "partition", "offset")
        .foreachPartition(show)
    )


def resumable_echo(
    stream: DataFrame,
    group_id: str,
    topics: list[str],
    layout: str,
    store: VersionedTable,
    output: str,
    checkpoint: str,
    groups: DataFrame | None = None,
    partitions: DataFrame | None = None,
    interval_ms: int = 5000,
    available_now: bool = False,
    echo: bool = True,
):
    """Echo every message body of the group's topics from its stored offsets, then commit.

    ``layout`` is ``zk`` (node paths ``/consumers/<group>/offsets/<topic>/<partition>``) or
    ``kv`` (keys ``<group>:<topic>:<partition>``); ``store`` holds that layout. Partitions
    without an entry start at their earliest record. A corrupt stored value, or a kv start
    below the partition's log start (``partitions``), fails the job before it reads. Each
    micro-batch echoes the records not handled before, each once, writes them to
    ``output/run=<checkpoint>/epoch=<id>``, then stores each read partition's next offset. A new
    checkpoint counts epochs from 0 again, so its output has a folder of its own.
    """
    run = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def positions_now() -> DataFrame:
        current = store.read()
        if layout == "zk":
            return zk_positions(current, group_id, topics)
        return kv_positions(current, groups, group_id)

    first = positions_now()
    if layout == "kv" and partitions is not None:
        first = check_positions(first, partitions)
    first.collect()
    done = _handled_beside(store, group_id)
    rows = stream.filter(F.col("topic").isin(topics))

    def process(df: DataFrame, epoch_id: int) -> None:
        df = _with_batch(df, epoch_id)
        turn, handled = done.read(_position_list(positions_now()))
        records = _new_records(df, handled).persist()
        try:
            if records.isEmpty():
                return
            echoed = records.select(
                F.lit(group_id).alias("group_id"), "topic", "partition", "offset",
                decode_utf8("value").alias("value"),
            )
            echoed.write.mode("overwrite").parquet(f"{output}/run={run}/epoch={epoch_id}")
            if echo:
                _echo_partitions(echoed)
            advanced = done.add(handled, records, turn + 1)
            if layout == "zk":
                store.write(commit_zk(store.read(), group_id, advanced))
            else:
                store.update(kv_offset_entries(group_id, advanced), set_values)
        finally:
            records.unpersist()

    return start_job(rows, process, checkpoint, interval_ms, available_now, f"resumable_echo_{group_id}")


def read_echo(spark: SparkSession, output: str) -> DataFrame:
    """Everything a group has echoed into a folder; no rows if it had nothing to echo yet."""
    return read_or_empty(spark, output, ECHO_SCHEMA).select(*ECHO_SCHEMA.names)


# ---------------------------------------------------------------------------------------------
# Durable totals: per-commit deltas plus offsets, exactly once


DELTA_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("word", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]
)


def durable_word_count(
    stream: DataFrame,
    group_id: str,
    topics: list[str],
    log: CommitLog,
    checkpoint: str,
    interval_ms: int = 5000,
    available_now: bool = False,
    on_step: Callable[[str, int], None] | None = None,
):
    """Add each batch's word counts to durable totals and commit offsets, exactly once.

    Per micro-batch: positions and next seq from the commit log; records not handled before,
    each once; skip the batch when none remain; overwrite the seq's delta
    (``group_id, word, n``); then append the advanced partitions' offsets as the commit. A
    batch whose records yield no tokens still commits. Totals read only committed deltas,
    so crashes and replays never count a record twice, however batches are cut.
    ``on_step(step, seq)`` is called after the ``delta`` and ``commit`` writes (for
    monitoring; an exception raised there stops the query like a crash would).
    """

    done = HandledOffsets(log.spark, log.output_path("handled"))
    rows = stream.filter(F.col("topic").isin(topics))

    def process(df: DataFrame, epoch_id: int) -> None:
        df = _with_batch(df, epoch_id)
        last, positions = log.last_commit()
        seq, (_, handled) = last + 1, done.read(positions, last)
        records = _new_records(df, handled).persist()
        try:
            if records.isEmpty():
                return
            words = explode_tokens(records, [], decode_utf8("value"))
            delta = C.count_words(words, []).select(
                F.lit(group_id).alias("group_id"), "word", F.col("n").cast("bigint")
            )
            log.write_output("deltas", delta, seq)
            if on_step:
                on_step("delta", seq)
            log.commit(seq, done.add(handled, records, seq))
            if on_step:
                on_step("commit", seq)
        finally:
            records.unpersist()

    return start_job(rows, process, checkpoint, interval_ms, available_now, f"durable_word_count_{group_id}")


def adopt_totals(log: CommitLog, totals: DataFrame, ends: DataFrame) -> bool:
    """Make totals that another job has counted the first commit of a durable word count.

    ``totals`` holds ``group_id, word, total`` and ``ends`` the offset in each ``topic, partition`` at
    which the durable count goes on. The totals count only once the offsets are written, so a crash
    in between leaves neither. A log that has commits already is left as it is; returns whether
    the totals were taken over.
    """
    if log.next_seq() > 1:
        return False
    log.write_output("deltas", totals.select("group_id", "word", F.col("total").cast("bigint").alias("n")), 1)
    log.commit(1, ends)
    return True


def durable_totals(log: CommitLog) -> DataFrame:
    """``group_id, word, total`` from the committed deltas, words with total > 0."""
    deltas = log.committed_output("deltas", DELTA_SCHEMA).filter(F.col("group_id") == log.group_id)
    return (
        deltas.groupBy("group_id", "word")
        .agg(F.sum("n").cast("bigint").alias("total"))
        .filter(F.col("total") > 0)
    )


# ---------------------------------------------------------------------------------------------
# Counters in a key-value store, at least once


def _log_partitions(counts: DataFrame) -> None:
    """Print each partition's words and counts, sorted by word."""

    def show(rows) -> None:
        for r in rows:
            print(f"{r['topic']}/{r['partition']}: ({r['word']},{r['n']})")

    counts.repartition("topic", "partition").sortWithinPartitions("topic", "partition", "word").foreachPartition(show)


def counter_store_increment(
    stream: DataFrame,
    group_id: str,
    topics: list[str],
    prefix: str,
    store: VersionedTable,
    groups: DataFrame,
    checkpoint: str,
    interval_ms: int = 5000,
    available_now: bool = False,
    log_partitions: bool = True,
    on_step: Callable[[str, int], None] | None = None,
    client_factory: Callable[[], object] | None = None,
):
    """Add each batch's word counts to ``<prefix><word>`` counters, then commit kv offsets.

    Positions come from the group's exact ``<group>:<topic>:<partition>`` keys (earliest where
    absent). Per micro-batch with messages: records not handled before, each once;
    counters incremented (missing ones created); each partition's word counts logged; then
    the next offset keys written. The two writes are separate, so a crash between them counts
    the batch again on restart (at-least-once, like increments to an external store).
    ``on_step(step, epoch_id)`` is called after the ``counters`` and ``offsets`` writes. With a
    ``KeyedTable`` as the store, a batch rewrites only the buckets of its words. With a
    ``client_factory`` (see ``push_increments``) the increments go to an external store instead.
    """

    done = _handled_beside(store, group_id)
    rows = stream.filter(F.col("topic").isin(topics))

    def process(df: DataFrame, epoch_id: int) -> None:
        df = _with_batch(df, epoch_id)
        own = store.read().filter(F.col("key").startswith(f"{group_id}:"))
        turn, handled = done.read(_position_list(kv_positions(own, groups, group_id)))
        records = _new_records(df, handled).persist()
        try:
            if records.isEmpty():
                return
            words = explode_tokens(records, ["topic", "partition"], decode_utf8("value"))
            per_partition = C.count_words(words, ["topic", "partition"]).persist()
            if log_partitions:
                _log_partitions(per_partition)
            increments = per_partition.groupBy("word").agg(F.sum("n").alias("n")).select(
                F.concat(F.lit(prefix), F.col("word")).alias("key"), "n"
            )
            if client_factory:
                push_increments(increments, client_factory)
            else:
                store.update(increments, add_to_counters)
            per_partition.unpersist()
            if on_step:
                on_step("counters", epoch_id)
            store.update(kv_offset_entries(group_id, done.add(handled, records, turn + 1)), set_values)
            if on_step:
                on_step("offsets", epoch_id)
        finally:
            records.unpersist()

    return start_job(rows, process, checkpoint, interval_ms, available_now, f"counter_store_increment_{group_id}")


# ---------------------------------------------------------------------------------------------
# Archive of decoded records with a quarantine


ARCHIVE_GROUP = "archive"


def archive_message_log(
    stream: DataFrame,
    log: CommitLog,
    checkpoint: str,
    interval_ms: int = 5000,
    available_now: bool = False,
):
    """Land the record stream as a de-duplicated table of decoded records, by topic.

    Per micro-batch: records not archived before, each once, with
    ``first_batch_id`` their smallest delivery batch; records whose value is null or valid
    UTF-8 go to ``records`` (partitioned by topic, value as text), the others to
    ``quarantine`` with their raw bytes; the positions are committed last. A restart on the same
    checkpoint neither loses nor repeats a record, including records the source replays.
    """
    done = HandledOffsets(log.spark, log.output_path("handled"))

    def process(df: DataFrame, epoch_id: int) -> None:
        df = _with_batch(df, epoch_id)
        last, positions = log.last_commit()
        seq, (_, handled) = last + 1, done.read(positions, last)
        recs = _new_records(df, handled).persist()
        try:
            if recs.isEmpty():
                return
            valid = F.col("value").isNull() | is_valid_utf8("value")
            good = recs.filter(valid).select(
                "topic", "partition", "offset", "key", decode_utf8("value").alias("value"),
                "timestamp", "timestamp_type", "first_batch_id",
            )
            bad = recs.filter(~valid).select(
                "topic", "partition", "offset", "key", "value", "timestamp", "timestamp_type", "first_batch_id"
            )
            good.write.mode("overwrite").partitionBy("topic").parquet(f"{log.output_path('records')}/seq={seq}")
            bad.write.mode("overwrite").parquet(f"{log.output_path('quarantine')}/seq={seq}")
            log.commit(seq, done.add(handled, recs, seq))
        finally:
            recs.unpersist()

    return start_job(stream, process, checkpoint, interval_ms, available_now, "archive_message_log")


ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("first_batch_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("topic", T.StringType()),
    ]
)


def read_archive(log: CommitLog) -> DataFrame:
    """Committed archive records; folder names give ``seq`` and ``topic`` with pinned types."""
    return log.committed_output("records", ARCHIVE_SCHEMA).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "timestamp_type", "first_batch_id"
    )


# ---------------------------------------------------------------------------------------------
# Plain readers


def read_earliest(
    stream: DataFrame, output: str, checkpoint: str, interval_ms: int = 5000, available_now: bool = False
):
    """Copy every delivered row unchanged, in delivery order, from each partition's earliest."""

    def process(df: DataFrame, epoch_id: int) -> None:
        df = _with_batch(df, epoch_id)
        df.sortWithinPartitions("topic", "partition", "batch_id", "offset").write.mode("overwrite").parquet(
            f"{output}/epoch={epoch_id}"
        )

    return start_job(stream, process, checkpoint, interval_ms, available_now, "read_earliest")


def read_latest(
    stream: DataFrame,
    group_id: str,
    topics: list[str],
    start_batch: int,
    output: str,
    checkpoint: str,
    interval_ms: int = 5000,
    available_now: bool = False,
):
    """Give a group started at the latest position only the rows delivered after it started."""
    rows = stream.filter(F.col("topic").isin(topics) & (F.col("batch_id") >= F.lit(start_batch)))

    def process(df: DataFrame, epoch_id: int) -> None:
        df.select(F.lit(group_id).alias("group_id"), *[c for c in df.columns]).write.mode("overwrite").parquet(
            f"{output}/epoch={epoch_id}"
        )

    return start_job(rows, process, checkpoint, interval_ms, available_now, f"read_latest_{group_id}")


def read_output(spark: SparkSession, output: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(output).select(*columns)
