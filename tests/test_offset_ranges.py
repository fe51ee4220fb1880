"""Ranges of offsets, and reading a log by its index, against plain sets."""

from __future__ import annotations

import random

from test_streaming import add_batches, msg

from logtally.operators.quality import idle_batches
from logtally.operators.ranges import BLOCK_OFFSETS, RANGE_SCHEMA, offset_runs, outside_ranges
from logtally.session import scratch_dir
from logtally.sources.log_index import read_log_after, refresh_index


def test_ranges_hold_exactly_their_records(spark):
    draw = random.Random(8)
    whole = {("t", p, o) for p in (0, 1) for o in range(3 * BLOCK_OFFSETS + 5)}
    handled = {r for r in whole if r[1] == 0 or r[2] % 700} - set(draw.sample(sorted(whole), 40))
    records = lambda rows: spark.createDataFrame(sorted(rows), "topic string, partition int, offset long")
    runs = offset_runs(records(handled))
    found = [(r["partition"], r["from_offset"], r["until_offset"]) for r in runs.collect()]
    assert {("t", p, o) for p, a, b in found for o in range(a, b)} == handled
    assert all((p, b) not in {(q, a) for q, a, _ in found} for p, _, b in found)
    assert {tuple(r) for r in outside_ranges(records(whole), runs).collect()} == whole - handled
    assert outside_ranges(records(whole), spark.createDataFrame([], RANGE_SCHEMA)).count() == len(whole)


def test_index_leaves_out_files_before_all_positions(spark):
    log, index_path = scratch_dir(spark, "log"), scratch_dir(spark, "index")
    batches = [[msg("t", p, 10 * b + i, "x", b) for p in (0, 1) for i in range(10)] for b in range(4)]
    add_batches(spark, log, batches[:3])
    assert refresh_index(spark, log, index_path).count() == 6
    add_batches(spark, log, batches[3:])
    index = refresh_index(spark, log, index_path)
    assert index.count() == 8 and refresh_index(spark, log, index_path).count() == 8
    starts = lambda *rows: spark.createDataFrame(rows, "topic string, partition int, position long")
    near_end = read_log_after(spark, index, starts(("t", 0, 35), ("t", 1, 29)))
    assert len(near_end.inputFiles()) == 2 and near_end.count() == 40
    assert read_log_after(spark, index, starts(("t", 0, None), ("t", 0, 39))).count() == 80
    assert read_log_after(spark, index, starts(("t", 0, 40))).isEmpty()


def test_idle_runs_stay_within_their_span(spark):
    log = spark.createDataFrame([("t", 1), ("t", 2), ("t", 9), ("u", 12)], "topic string, batch_id long")
    assert {tuple(r) for r in idle_batches(log, 2, 6).collect()} == {("t", 3, 6, 4), ("u", 2, 6, 5)}
