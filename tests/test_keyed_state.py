"""Keyed state, full snapshots of running totals and totals read from a checkpoint, on small streams."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from test_streaming import FOUR_BATCHES, add_batches, msg, rows_of, totals

from logtally.plans.streams import migrate_running_totals
from logtally.session import scratch_dir
from logtally.streaming import jobs as J
from logtally.streaming import keyed_state as K
from logtally.streaming.commits import CommitLog
from logtally.streaming.sources import read_log_stream


def test_any_function_keeps_state_across_restarts(spark):
    def longest_value(new, state):
        """The longest body of a key and how many it had: no sum."""
        longest, count = state or (b"", 0)
        return max([longest, *map(bytes, new["value"])], key=lambda v: (len(v), v)), count + len(new)

    src, out, cp = (scratch_dir(spark, n) for n in ("src", "out", "cp"))
    batches = [
        [msg("t", 0, 0, "aaa", 0, b"k"), msg("t", 0, 1, "b", 0, b"\xff")],
        [msg("t", 0, 2, "cc", 1, b"k"), msg("t", 0, 0, "aaa", 1, b"k")],
        [msg("t", 0, 3, "dddd", 2, b"k"), msg("u", 0, 0, "e", 2, b"k")],
    ]
    by = ["topic", "key"]

    def run():
        stream = read_log_stream(spark, src)
        J.run(K.keyed_state(stream, by, longest_value, "longest binary, messages bigint", out, cp, available_now=True))
        rows = K.read_keyed_state(spark, out, by).collect()
        return {(r["topic"], bytes(r["key"])): (bytes(r["longest"]), r["messages"]) for r in rows}

    add_batches(spark, src, batches[:2])
    assert run() == {("t", b"k"): (b"aaa", 2), ("t", b"\xff"): (b"b", 1)}
    add_batches(spark, src, batches[2:])
    assert run() == {("t", b"k"): (b"dddd", 3), ("t", b"\xff"): (b"b", 1), ("u", b"k"): (b"e", 1)}


def test_sessions_do_not_depend_on_order():
    import pandas as pd

    draw, update = random.Random(6), K.session_update(10)
    for _ in range(50):
        times = [draw.randrange(120) for _ in range(draw.randrange(1, 25))]
        want, ordered = [], sorted(times)
        for t in ordered:
            if want and t - want[-1][1] <= 10:
                want[-1] = (want[-1][0], t, want[-1][2] + 1)
            else:
                want.append((t, t, 1))
        state = None
        while times:
            piece, times = times[:4], times[4:]
            state = update(pd.DataFrame({"start_us": piece, "end_us": piece, "messages": 1}), state)
        assert list(zip(*state)) == want


def test_tasks_join_sessions_of_their_own_records(spark):
    rows = [("t", b"k", 5), ("t", b"k", 25), ("t", b"k", 15), ("t", b"k", 36), ("t", b"j", 1), ("u", b"k", 26)]
    records = spark.createDataFrame(rows, "topic string, key binary, time_us long").coalesce(1)
    parts = K.partial_sessions(records, ["topic", "key"], 10)
    found = {(r["topic"], bytes(r["key"]), r["start_us"], r["end_us"], r["messages"]) for r in parts.collect()}
    assert found == {("t", b"k", 5, 25, 3), ("t", b"k", 36, 36, 1), ("t", b"j", 1, 1, 1), ("u", b"k", 26, 26, 1)}
    assert K.partial_sessions(records.limit(0), ["topic", "key"], 10).isEmpty()


def test_session_rows(spark):
    start = datetime(2026, 3, 2, 8)
    us = int((start - datetime(1970, 1, 1)) / timedelta(microseconds=1))
    states = spark.createDataFrame([("t", [us, us + 9], [us, us + 10], [1, 2])], f"topic string, {K.SESSION_STATE}")
    assert rows_of(K.session_rows(states, ["topic"])) == {
        ("t", start, start, 1), ("t", start + timedelta(microseconds=9), start + timedelta(microseconds=10), 2)
    }


@pytest.mark.parametrize("files_per_batch", [1, 4])
def test_every_trigger_writes_all_words(spark, files_per_batch):
    src, snapshots = scratch_dir(spark, "src"), scratch_dir(spark, "snapshots")
    add_batches(spark, src, FOUR_BATCHES)
    J.run(J.running_word_count(
        read_log_stream(spark, src, files_per_batch), "g", ["t"], scratch_dir(spark, "out"), scratch_dir(spark, "cp"),
        interval_ms=5000, available_now=True, snapshots=snapshots,
    ))
    seen = Counter()
    for trigger, words in ((0, "aabbc"), (1, ["a", "", "d"]), (3, "c")):
        seen.update(words)
        assert rows_of(J.read_running_snapshot(spark, snapshots, trigger)) == {("g", w, n) for w, n in seen.items()}


def test_complete_mode_and_totals_from_the_checkpoint(spark):
    src, out, cp, snapshots = (scratch_dir(spark, n) for n in ("src", "out", "cp", "snapshots"))
    add_batches(spark, src, FOUR_BATCHES[:2])
    J.run(J.running_word_count(
        read_log_stream(spark, src), "g", ["t"], out, cp, available_now=True, mode="aggregate", snapshots=snapshots
    ))
    everything = {("g", "a", 3), ("g", "b", 2), ("g", "c", 1), ("g", "d", 1), ("g", "", 1)}
    assert rows_of(J.read_stored_totals(spark, cp)) == everything
    last = spark.read.parquet(snapshots).agg(F.max("epoch"), F.max("until_trigger_id")).first()
    assert last[0] == 1 and rows_of(J.read_running_snapshot(spark, snapshots, last[1])) >= everything - {("g", "b", 2)}


def test_adopted_totals_count_once(spark):
    log = CommitLog(spark, scratch_dir(spark, "moved"), "g")
    counted = spark.createDataFrame([("g", "a", 3)], "group_id string, word string, total bigint")
    ends = spark.createDataFrame([("t", 0, 3)], "topic string, partition int, next_offset bigint")
    log.write_output("deltas", counted.withColumnRenamed("total", "n"), 1)  # a move that crashed before its commit
    assert totals(log) == {}
    assert J.adopt_totals(log, counted, ends) and not J.adopt_totals(log, counted, ends)
    assert totals(log) == {("g", "a"): 3}
    src = scratch_dir(spark, "src")
    add_batches(spark, src, FOUR_BATCHES)
    J.run(J.durable_word_count(read_log_stream(spark, src), "g", ["t"], log, scratch_dir(spark, "cp"), available_now=True))
    assert totals(log) == {("g", "a"): 3, ("g", "c"): 1}


def test_migrated_totals_have_every_group_once(spark):
    moved = migrate_running_totals(spark, data_dir("sf0.001"))
    assert moved.groupBy("group_id", "word").count().where("count > 1").isEmpty() and not moved.isEmpty()
