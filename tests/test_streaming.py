"""Streaming jobs on small logs built here, including restarts and crashes between writes."""

from __future__ import annotations

import tempfile
import time

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from logtally.operators.stores import add_to_counters
from logtally.plans.offsets import broker_start_offsets
from logtally.plans.streams import running_counts_snapshot
from logtally.session import scratch_dir
from logtally.sources.tables import GROUP_CONFIGS_SCHEMA, KV_STORE_SCHEMA, MESSAGE_LOG_SCHEMA, ZK_NODES_SCHEMA
from logtally.streaming import jobs as J
from logtally.streaming.commits import CommitLog
from logtally.streaming.sources import kafka_options, kafka_starting_offsets, read_log_stream
from logtally.streaming.stores import KeyedTable, VersionedTable, push_increments


def msg(topic, partition, offset, value, batch_id, key=None):
    raw = None if value is None else (value if isinstance(value, bytes) else value.encode("utf-8"))
    return (topic, partition, offset, key, raw, None, 0, batch_id)


def add_batches(spark, folder, batches):
    """Append one file per batch to ``folder``, in order (an empty batch is an empty file)."""
    for rows in batches:
        spark.createDataFrame(rows, MESSAGE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


# Four delivery batches; the third carries no messages.
FOUR_BATCHES = [
    [msg("t", 0, 0, "a b a", 0), msg("t", 0, 1, "b c", 0)],
    [msg("t", 0, 2, "a  d ", 1)],
    [],
    [msg("t", 0, 3, "c", 3)],
]


def rows_of(df):
    return {tuple(r) for r in df.collect()}


def test_batch_counts_carry_nothing_over(spark):
    src, out, cp = (scratch_dir(spark, n) for n in ("src", "out", "cp"))
    add_batches(spark, src, FOUR_BATCHES)
    J.run(J.batch_word_count(read_log_stream(spark, src), "g", ["t"], out, cp, available_now=True))
    assert rows_of(J.read_batch_word_count(spark, out)) == {
        ("g", 0, "a", 2), ("g", 0, "b", 2), ("g", 0, "c", 1),
        ("g", 1, "", 1), ("g", 1, "a", 1), ("g", 1, "d", 1),
        ("g", 3, "c", 1),
    }


EXPECTED_UPDATES = {
    ("g", 0, "a", 2), ("g", 0, "b", 2), ("g", 0, "c", 1),
    ("g", 1, "", 1), ("g", 1, "a", 3), ("g", 1, "d", 1),
    ("g", 3, "c", 2),
}


@pytest.mark.parametrize("files_per_batch", [1, 4])
def test_running_totals_any_batching(spark, files_per_batch):
    src, out, cp = (scratch_dir(spark, n) for n in ("src", "out", "cp"))
    add_batches(spark, src, FOUR_BATCHES)
    stream = read_log_stream(spark, src, max_files_per_trigger=files_per_batch)
    J.run(J.running_word_count(stream, "g", ["t"], out, cp, interval_ms=5000, available_now=True))
    assert rows_of(J.read_running_word_count(spark, out)) == EXPECTED_UPDATES


def test_running_totals_resume_from_checkpoint(spark):
    src, out, cp = (scratch_dir(spark, n) for n in ("src", "out", "cp"))
    add_batches(spark, src, FOUR_BATCHES[:2])
    J.run(J.running_word_count(read_log_stream(spark, src), "g", ["t"], out, cp, interval_ms=5000, available_now=True))
    add_batches(spark, src, FOUR_BATCHES[2:])
    J.run(J.running_word_count(read_log_stream(spark, src), "g", ["t"], out, cp, interval_ms=5000, available_now=True))
    assert rows_of(J.read_running_word_count(spark, out)) == EXPECTED_UPDATES
    fresh_out, fresh_cp = scratch_dir(spark, "out"), scratch_dir(spark, "cp")
    late = scratch_dir(spark, "src")
    add_batches(spark, late, FOUR_BATCHES[3:])
    J.run(J.running_word_count(read_log_stream(spark, late), "g", ["t"], fresh_out, fresh_cp, interval_ms=5000, available_now=True))
    assert rows_of(J.read_running_word_count(spark, fresh_out)) == {("g", 3, "c", 1)}


def test_running_totals_aggregate_mode(spark):
    src, out, cp = (scratch_dir(spark, n) for n in ("src", "out", "cp"))
    add_batches(spark, src, FOUR_BATCHES)
    J.run(J.running_word_count(read_log_stream(spark, src), "g", ["t"], out, cp, available_now=True, mode="aggregate"))
    final = {r["word"]: r["total"] for r in J.read_running_word_count(spark, out).groupBy("word").agg(F.max("total").alias("total")).collect()}
    assert final == {"a": 3, "b": 2, "c": 2, "d": 1, "": 1}


def test_rows_without_delivery_batch_belong_to_the_present_trigger(spark):
    src, out, cp = (scratch_dir(spark, n) for n in ("src", "out", "cp"))
    add_batches(spark, src, [[msg("t", 0, 0, "a " * 5000 + "b", None)]])
    J.run(J.running_word_count(read_log_stream(spark, src), "g", ["t"], out, cp, interval_ms=5000, available_now=True))
    rows = J.read_running_word_count(spark, out).collect()
    assert {(r["word"], r["total"]) for r in rows} == {("a", 5000), ("b", 1)}
    assert all(abs(r["trigger_id"] * 5 - time.time()) < 3600 for r in rows)


def test_snapshots_go_on_from_their_checkpoint(spark):
    folder, out, cp = (scratch_dir(spark, n) for n in ("tables", "out", "cp"))
    add_batches(spark, f"{folder}/message_log.parquet", FOUR_BATCHES[:1])
    first = {("t", 0, "a", 2), ("t", 0, "b", 2), ("t", 0, "c", 1)}
    assert rows_of(running_counts_snapshot(spark, folder, out, cp)) == first
    add_batches(spark, f"{folder}/message_log.parquet", FOUR_BATCHES[3:])
    later = {("t", 3, "a", 2), ("t", 3, "b", 2), ("t", 3, "c", 2)}
    assert rows_of(running_counts_snapshot(spark, folder, out, cp)) == first | later


# A log with a replayed record (offset 1 again in batch 1), a repeated row, a null body and a
# blank body, over two partitions.
DURABLE_BATCHES = [
    [msg("t", 0, 0, "x y", 0), msg("t", 0, 1, "y", 0), msg("t", 1, 0, "z", 0), msg("t", 1, 0, "z", 0)],
    [msg("t", 0, 1, "y", 1), msg("t", 0, 2, None, 1), msg("t", 1, 1, "   ", 1)],
    [msg("t", 0, 3, "x", 2), msg("u", 0, 0, "other topic", 2)],
    [msg("t", 1, 2, "z z", 3)],
]
DURABLE_TOTALS = {("g", "x"): 2, ("g", "y"): 2, ("g", "z"): 3}


class Crash(Exception):
    pass


def totals(log):
    return {(r["group_id"], r["word"]): r["total"] for r in J.durable_totals(log).collect()}


@pytest.mark.parametrize("crash_at", ["delta", "commit"])
def test_durable_totals_exact_after_crash(spark, crash_at):
    src, root, cp = (scratch_dir(spark, n) for n in ("src", "durable", "cp"))
    add_batches(spark, src, DURABLE_BATCHES)
    log = CommitLog(spark, root, "g")
    fired = {"done": False}

    def crash_once(step, seq):
        if step == crash_at and seq == 2 and not fired["done"]:
            fired["done"] = True
            raise Crash(f"crash after {step} of seq {seq}")

    with pytest.raises(Exception):
        J.run(J.durable_word_count(read_log_stream(spark, src), "g", ["t"], log, cp, available_now=True, on_step=crash_once))
    assert fired["done"]
    J.run(J.durable_word_count(read_log_stream(spark, src), "g", ["t"], log, cp, available_now=True))
    assert totals(log) == DURABLE_TOTALS
    positions = {(r["topic"], r["partition"]): r["position"] for r in log.positions().collect()}
    assert positions == {("t", 0): 4, ("t", 1): 3}


def test_durable_totals_resume_with_new_checkpoint_and_batching(spark):
    src, root = scratch_dir(spark, "src"), scratch_dir(spark, "durable")
    add_batches(spark, src, DURABLE_BATCHES[:2])
    log = CommitLog(spark, root, "g")
    J.run(J.durable_word_count(read_log_stream(spark, src), "g", ["t"], log, scratch_dir(spark, "cp"), available_now=True))
    add_batches(spark, src, DURABLE_BATCHES[2:])
    stream = read_log_stream(spark, src, max_files_per_trigger=10)
    J.run(J.durable_word_count(stream, "g", ["t"], log, scratch_dir(spark, "cp"), available_now=True))
    assert totals(log) == DURABLE_TOTALS
    seqs = sorted({r["seq"] for r in log.offsets().collect()})
    assert seqs == list(range(1, len(seqs) + 1))


def test_token_less_batch_still_commits(spark):
    src, root = scratch_dir(spark, "src"), scratch_dir(spark, "durable")
    add_batches(spark, src, [[msg("t", 0, 0, None, 0), msg("t", 0, 1, "  ", 0)]])
    log = CommitLog(spark, root, "g")
    J.run(J.durable_word_count(read_log_stream(spark, src), "g", ["t"], log, scratch_dir(spark, "cp"), available_now=True))
    assert totals(log) == {}
    assert {(r["topic"], r["partition"], r["next_offset"], r["seq"]) for r in log.offsets().collect()} == {("t", 0, 2, 1)}


def test_archive_drops_replays_across_restarts(spark):
    src, root, cp = (scratch_dir(spark, n) for n in ("src", "archive", "cp"))
    # A value with invalid UTF-8 bytes, made up for the test.
    bad = b"ok\xff"
    add_batches(spark, src, DURABLE_BATCHES[:2])
    log = CommitLog(spark, root, J.ARCHIVE_GROUP)
    J.run(J.archive_message_log(read_log_stream(spark, src), log, cp, available_now=True))
    add_batches(spark, src, [DURABLE_BATCHES[2] + [msg("t", 0, 1, "y", 2), msg("t", 0, 4, bad, 2)]])
    J.run(J.archive_message_log(read_log_stream(spark, src), log, cp, available_now=True))
    got = {(r["topic"], r["partition"], r["offset"], r["value"], r["first_batch_id"]) for r in J.read_archive(log).collect()}
    assert got == {
        ("t", 0, 0, "x y", 0), ("t", 0, 1, "y", 0), ("t", 1, 0, "z", 0), ("t", 0, 2, None, 1),
        ("t", 1, 1, "   ", 1), ("t", 0, 3, "x", 2), ("u", 0, 0, "other topic", 2),
    }
    quarantined = log.committed_output("quarantine").collect()
    assert [(r["offset"], bytes(r["value"])) for r in quarantined] == [(4, bad)]


def test_resumable_echo_commits_next_offsets(spark):
    src, out, cp = (scratch_dir(spark, n) for n in ("src", "out", "cp"))
    add_batches(spark, src, DURABLE_BATCHES)
    nodes = VersionedTable(spark, scratch_dir(spark, "zk"), ZK_NODES_SCHEMA)
    nodes.write(spark.createDataFrame(
        [("/consumers/g/offsets/t/0", "1", 3, None), ("/consumers/g/owners/t/0", "w-1", 1, None)], ZK_NODES_SCHEMA
    ))
    J.run(J.resumable_echo(read_log_stream(spark, src), "g", ["t"], "zk", nodes, out, cp, available_now=True, echo=False))
    echoed = {(r["partition"], r["offset"], r["value"]) for r in J.read_echo(spark, out).collect()}
    assert echoed == {(0, 1, "y"), (0, 2, None), (0, 3, "x"), (1, 0, "z"), (1, 1, "   "), (1, 2, "z z")}
    store = {r["path"]: (r["data"], r["version"]) for r in nodes.read().collect()}
    assert store["/consumers/g/offsets/t/0"][0] == "4"
    assert store["/consumers/g/offsets/t/1"][0] == "3"
    assert store["/consumers/g/owners/t/0"] == ("w-1", 1)


def test_resumable_echo_fails_on_corrupt_kv_offset(spark):
    src = scratch_dir(spark, "src")
    add_batches(spark, src, DURABLE_BATCHES[:1])
    kv = VersionedTable(spark, scratch_dir(spark, "kv"), KV_STORE_SCHEMA)
    kv.write(spark.createDataFrame([("g:t:0", "x", None)], KV_STORE_SCHEMA))
    groups = spark.createDataFrame(
        [("g", "resumable_echo", ["t"], "kv", "earliest", 5000, None, None, None)],
        "group_id string, job string, topics array<string>, offset_layout string, start_from string, "
        "interval_ms int, counter_prefix string, first_batch_id bigint, created_at timestamp",
    )
    with pytest.raises(Exception):
        J.resumable_echo(
            read_log_stream(spark, src), "g", ["t"], "kv", kv, scratch_dir(spark, "out"), scratch_dir(spark, "cp"),
            groups=groups, available_now=True,
        )


def test_counter_store_increment_adds_and_commits(spark):
    src = scratch_dir(spark, "src")
    add_batches(spark, src, DURABLE_BATCHES)
    kv = VersionedTable(spark, scratch_dir(spark, "kv"), KV_STORE_SCHEMA)
    kv.write(spark.createDataFrame(
        [("wordcount:x", "10", None), ("g:t:1", "1", None), ("g:t2:0", "7", None), ("lock:1", "on", None)],
        KV_STORE_SCHEMA,
    ))
    groups = spark.createDataFrame(
        [("g", "durable_word_count", ["t"], "kv", "earliest", 5000, "wordcount:", None, None)],
        "group_id string, job string, topics array<string>, offset_layout string, start_from string, "
        "interval_ms int, counter_prefix string, first_batch_id bigint, created_at timestamp",
    )
    J.run(J.counter_store_increment(
        read_log_stream(spark, src), "g", ["t"], "wordcount:", kv, groups, scratch_dir(spark, "cp"), available_now=True,
    ))
    store = {r["key"]: r["value"] for r in kv.read().collect()}
    assert store == {
        "wordcount:x": "12", "wordcount:y": "2", "wordcount:z": "2",
        "g:t:0": "4", "g:t:1": "3", "g:t2:0": "7", "lock:1": "on",
    }


def test_an_update_writes_only_the_buckets_it_touches(spark):
    table = KeyedTable(spark, scratch_dir(spark, "keyed"), KV_STORE_SCHEMA, buckets=100)
    assert table.read().isEmpty() and table.latest_version() is None
    want = {f"wordcount:{i}": i for i in range(2000)}
    table.write(spark.createDataFrame([(k, str(n), None) for k, n in want.items()], KV_STORE_SCHEMA))
    table.update(spark.createDataFrame([("wordcount:7", 5), ("new", 1)], "key string, n long"), add_to_counters)
    assert {r["key"]: int(r["value"]) for r in table.read().collect()} == want | {"wordcount:7": 12, "new": 1}
    written = spark.read.parquet(f"{table.root}/v=2")
    assert written.select("bucket").distinct().count() == 2 and written.count() < 100
    table.update(spark.createDataFrame([("new", "x")], "key string, n string"), lambda rows, gone: rows.join(gone, "key", "left_anti"))
    assert table.read().count() == 2000


def test_corrupt_counter_fails(spark):
    kv = spark.createDataFrame([("wordcount:x", "1O", None)], KV_STORE_SCHEMA)
    with pytest.raises(Exception, match="corrupt stored number"):
        add_to_counters(kv, spark.createDataFrame([("wordcount:x", 1)], "key string, n long")).collect()


def test_group_without_deltas_has_no_totals(spark):
    assert totals(CommitLog(spark, scratch_dir(spark, "durable"), "g")) == {}


def test_kafka_reader_options():
    start = kafka_starting_offsets({("t", 0): 5, ("x", 1): 9}, [("t", 0), ("t", 1), ("u", 0)])
    opts = kafka_options("b1:9092,b2:9092", ["t", "u"], start)
    assert opts["subscribe"] == "t,u"
    assert opts["failOnDataLoss"] == "true"
    assert opts["startingOffsets"] == '{"t": {"0": 5, "1": -2}, "u": {"0": -2}}'


def test_push_increments_one_client_per_partition(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    class FileClient:
        """A stand-in for a key-value client that appends increments to a local file."""

        def __init__(self):
            import uuid

            self.path = f"{folder}/{uuid.uuid4().hex}.txt"
            self.lines = []

        def incrby(self, key, amount):
            self.lines.append(f"{key}\t{amount}")

        def close(self):
            with open(self.path, "w") as fh:
                fh.write("\n".join(self.lines))

    df = spark.createDataFrame([("wordcount:a", 2), ("wordcount:b", 1)], "key string, n long").repartition(2)
    push_increments(df, FileClient)
    import glob

    lines = sorted(line for p in glob.glob(f"{folder}/*.txt") for line in open(p).read().splitlines() if line)
    assert lines == ["wordcount:a\t2", "wordcount:b\t1"]


def test_command_line_entry_runs_a_job(spark):
    from logtally.streaming import cli

    src, out, cp = (scratch_dir(spark, n) for n in ("src", "out", "cp"))
    add_batches(spark, src, FOUR_BATCHES)
    args = cli.parse_args([
        "batch_word_count", "--group", "g", "--topics", "t", "--log", src, "--output", out,
        "--checkpoint", cp, "--interval-ms", "5000", "--start-batch", "1", "--available-now",
    ])
    J.run(cli.start(spark, args))
    assert rows_of(J.read_batch_word_count(spark, out)) == {
        ("g", 1, "", 1), ("g", 1, "a", 1), ("g", 1, "d", 1), ("g", 3, "c", 1),
    }


def test_kafka_start_from_the_store_of_a_job(spark):
    from logtally.sources.tables import Tables
    from logtally.streaming import cli

    folder = data_dir("sf0.001")
    expected = {r["group_id"]: r["starting_offsets"] for r in broker_start_offsets(spark, folder).collect()}
    tables = Tables(spark, folder)
    groups = tables.group_configs.where("offset_layout = 'table'").collect()
    group = next(g["group_id"] for g in groups if g["group_id"] in expected)
    store = scratch_dir(spark, "durable")
    CommitLog(spark, store, group).seed(tables.offset_commits.where(F.col("group_id") == group))
    args = cli.parse_args([
        "durable_word_count", "--group", group, "--topics", "t", "--kafka", "b1:9092", "--store", store,
        "--tables", folder, "--checkpoint", scratch_dir(spark, "cp"), "--starting-offsets", "stored",
    ])
    assert cli.stored_start(spark, args) == expected[group]


# The same log with the later offsets first, a gap at offset 4 of partition 0, and a late replay.
LATE_BATCHES = [
    [msg("t", 0, 5, "e", 3), msg("t", 0, 3, "c d", 3)],
    [msg("t", 1, 0, "z", 0)],
    [msg("t", 0, 0, "a b", 0), msg("t", 0, 5, "e", 4)],
    [msg("t", 0, 1, "a", 1), msg("t", 0, 2, None, 1), msg("t", 1, 0, "z", 1)],
]
LATE_WORDS = {"a": 2, "b": 1, "c": 1, "d": 1, "e": 1, "z": 1}
LATE_RECORDS = {("t", 0, n) for n in (0, 1, 2, 3, 5)} | {("t", 1, 0)}
KV_GROUP = [("g", "durable_word_count", ["t"], "kv", "earliest", 5000, "wordcount:", None, None)]


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_jobs_take_each_record_once_in_any_order(spark, files_per_batch):
    src = scratch_dir(spark, "src")
    add_batches(spark, src, LATE_BATCHES)
    stream = lambda: read_log_stream(spark, src, files_per_batch)
    new = lambda: scratch_dir(spark, "any-order")

    log = CommitLog(spark, new(), "g")
    J.run(J.durable_word_count(stream(), "g", ["t"], log, new(), available_now=True))
    assert totals(log) == {("g", w): n for w, n in LATE_WORDS.items()}
    assert {(r["partition"], r["position"]) for r in log.positions().collect()} == {(0, 6), (1, 1)}
    # A new checkpoint reads the whole log again and finds nothing new.
    J.run(J.durable_word_count(stream(), "g", ["t"], log, new(), available_now=True))
    assert totals(log) == {("g", w): n for w, n in LATE_WORDS.items()}

    archive = CommitLog(spark, new(), J.ARCHIVE_GROUP)
    J.run(J.archive_message_log(stream(), archive, new(), available_now=True))
    rows = J.read_archive(archive).select("topic", "partition", "offset").collect()
    assert sorted(map(tuple, rows)) == sorted(LATE_RECORDS)

    nodes, out = VersionedTable(spark, new(), ZK_NODES_SCHEMA), new()
    J.run(J.resumable_echo(stream(), "g", ["t"], "zk", nodes, out, new(), available_now=True, echo=False))
    rows = J.read_echo(spark, out).select("topic", "partition", "offset").collect()
    assert sorted(map(tuple, rows)) == sorted(LATE_RECORDS)

    kv = KeyedTable(spark, new(), KV_STORE_SCHEMA, buckets=5)
    groups = spark.createDataFrame(KV_GROUP, GROUP_CONFIGS_SCHEMA)
    J.run(J.counter_store_increment(stream(), "g", ["t"], "wordcount:", kv, groups, new(), available_now=True))
    store = {r["key"]: int(r["value"]) for r in kv.read().collect()}
    assert store == {f"wordcount:{w}": n for w, n in LATE_WORDS.items()} | {"g:t:0": 6, "g:t:1": 1}


@pytest.mark.parametrize("crash_at", ["delta", "commit"])
def test_late_records_survive_a_crash(spark, crash_at):
    src, cp = scratch_dir(spark, "src"), scratch_dir(spark, "cp")
    add_batches(spark, src, LATE_BATCHES)
    log, fired = CommitLog(spark, scratch_dir(spark, "durable"), "g"), []

    def crash_once(step, seq):
        if step == crash_at and seq == 3 and not fired:
            fired.append(seq)
            raise Crash

    job = lambda: J.durable_word_count(read_log_stream(spark, src), "g", ["t"], log, cp, available_now=True, on_step=crash_once)
    with pytest.raises(Exception):
        J.run(job())
    J.run(job())
    assert fired and totals(log) == {("g", w): n for w, n in LATE_WORDS.items()}


def test_a_position_set_back_by_hand_reads_again(spark):
    src, log = scratch_dir(spark, "src"), CommitLog(spark, scratch_dir(spark, "durable"), "g")
    add_batches(spark, src, DURABLE_BATCHES)
    run = lambda: J.run(J.durable_word_count(read_log_stream(spark, src, 9), "g", ["t"], log, scratch_dir(spark, "cp"), available_now=True))
    run()
    log.commit(2, spark.createDataFrame([("t", 1, 2)], "topic string, partition int, next_offset bigint"))
    run()
    assert totals(log) == DURABLE_TOTALS | {("g", "z"): 5}
