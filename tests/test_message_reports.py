"""Word-count and log-health reports against plain-Python versions, on real and odd tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

import brute
from conftest import data_dir
from logtally.plans import records as pr
from logtally.plans import sketches as ps
from logtally.plans import streams as cs
from logtally.plans import words as pw

DATASETS = ["sf0.01", "odd"]


def rows_of(df):
    return {tuple(bytes(v) if isinstance(v, (bytearray, memoryview)) else v for v in r) for r in df.collect()}


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request):
    folder = data_dir(request.param)
    return folder, brute.load(folder, "message_log")


def test_batch_counts(spark, dataset):
    folder, log = dataset
    assert rows_of(pw.batch_counts(spark, folder)) == brute.batch_counts(log)


def test_partition_counts_sum_to_batch_counts(spark, dataset):
    folder, log = dataset
    got = rows_of(pw.partition_counts(spark, folder))
    assert got == brute.partition_counts(log)
    summed = Counter()
    for b, t, _, w, n in got:
        summed[(b, t, w)] += n
    assert {k + (v,) for k, v in summed.items()} == brute.batch_counts(log)


def test_message_counts(spark, dataset):
    folder, log = dataset
    assert rows_of(pw.message_counts(spark, folder)) == brute.message_counts(log)


def test_word_totals_by_topic(spark, dataset):
    folder, log = dataset
    assert rows_of(pw.word_totals_by_topic(spark, folder)) == brute.word_totals_by_topic(log)


def test_top_words_ranks_by_total_then_code_points(spark, dataset):
    folder, log = dataset
    totals = brute.word_totals_by_topic(log)
    expected = {
        (g, rank, t[1], t[2])
        for g, rank, t in brute.ranked(totals, lambda t: t[0], lambda t: (-t[2], brute.utf8_key(t[1])), 100)
    }
    assert rows_of(pw.top_words(spark, folder)) == expected


def test_preview_top_words(spark, dataset):
    folder, log = dataset
    counts = brute.batch_counts(log)
    expected = {
        (g[0], g[1], rank, t[2], t[3])
        for g, rank, t in brute.ranked(
            counts, lambda t: (t[0], t[1]), lambda t: (-t[3], brute.utf8_key(t[2])), 10
        )
    }
    assert rows_of(pw.preview_top_words(spark, folder)) == expected


def test_distinct_words_per_batch(spark, dataset):
    folder, log = dataset
    assert rows_of(pw.distinct_words_per_batch(spark, folder)) == brute.distinct_words_per_batch(log)


def test_update_state_counts(spark, dataset):
    folder, log = dataset
    assert rows_of(pw.update_state_counts(spark, folder)) == brute.running_updates(log)


def test_vocabulary_growth(spark, dataset):
    folder, log = dataset
    assert rows_of(pw.vocabulary_growth(spark, folder)) == brute.vocabulary_growth(log)


def test_running_counts_snapshot_small(spark):
    folder = data_dir("sf0.001")
    log = brute.load(folder, "message_log")
    df = cs.running_counts_snapshot(spark, folder)
    assert rows_of(df) == brute.running_snapshots(log)


def test_log_partition_counts(spark, dataset):
    folder, log = dataset
    got = {
        (b, t, p, tuple((x["word"], x["n"]) for x in counts))
        for b, t, p, counts in pw.log_partition_counts(spark, folder).collect()
    }
    per = defaultdict(list)
    keys = {(r["batch_id"], r["topic"], r["partition"]) for r in log}
    for b, t, p, w, n in brute.partition_counts(log):
        per[(b, t, p)].append((w, n))
    expected = {k + (tuple(sorted(per.get(k, []), key=lambda x: brute.utf8_key(x[0]))),) for k in keys}
    assert got == expected


def test_tokenize_messages_positions(spark, dataset):
    folder, log = dataset
    expected = set()
    for k, r in brute.records(log).items():
        for i, w in enumerate(brute.tokens(r)):
            expected.add(k + (i, w))
    assert rows_of(pw.tokenize_messages(spark, folder)) == expected


def test_decode_messages(spark, dataset):
    folder, log = dataset
    got = Counter(tuple(r) for r in pw.decode_messages(spark, folder).collect())
    expected = Counter(
        (r["topic"], r["partition"], r["offset"], r["batch_id"], brute.decode(r["key"]), brute.decode(r["value"]))
        for r in log
    )
    assert got == expected


def test_batch_throughput_and_commit_batches(spark, dataset):
    folder, log = dataset
    agg = defaultdict(lambda: [0, set(), 0, 0])
    per_batch = defaultdict(lambda: [0, 0])
    for r in log:
        a = agg[(r["batch_id"], r["topic"])]
        a[0] += 1
        a[1].add((r["partition"], r["offset"]))
        a[2] += 0 if r["value"] is None else len(r["value"])
        a[3] += len(brute.tokens(r))
        per_batch[r["batch_id"]][0] += 1
        per_batch[r["batch_id"]][1] += len(brute.tokens(r))
    expected = {k + (v[0], len(v[1]), v[2], v[3]) for k, v in agg.items()}
    assert rows_of(pr.batch_throughput(spark, folder)) == expected
    assert rows_of(pr.batches_to_commit(spark, folder)) == {(b, m, t) for b, (m, t) in per_batch.items()}


def test_empty_token_and_invalid_utf8(spark, dataset):
    folder, log = dataset
    recs = brute.records(log)
    empty = set()
    bad = set()
    for k, r in recs.items():
        v = r["value"]
        if v is None:
            empty.add(k + ("tombstone",))
        elif len(v) > 0 and set(bytes(v)) == {0x20}:
            empty.add(k + ("blank",))
        for field in ("key", "value"):
            raw = r[field]
            if raw is None:
                continue
            try:
                bytes(raw).decode("utf-8")
            except UnicodeDecodeError:
                bad.add(k + (field, brute.replacements(raw)))
    assert rows_of(pr.empty_token_messages(spark, folder)) == empty
    assert rows_of(pr.invalid_utf8_messages(spark, folder)) == bad


def test_message_size_stats_and_skew(spark, dataset):
    folder, log = dataset
    recs = brute.records(log)
    per_topic = defaultdict(list)
    for k, r in recs.items():
        per_topic[k[0]].append(r)
    got = {r["topic"]: r for r in pr.message_size_stats(spark, folder).collect()}
    for topic, rs in per_topic.items():
        sizes = [len(r["value"]) for r in rs if r["value"] is not None]
        g = got[topic]
        assert g["records"] == len(rs)
        assert g["tombstones"] == sum(r["value"] is None for r in rs)
        assert g["max_bytes"] == max(sizes)
        assert math.isclose(g["mean_bytes"], sum(sizes) / len(sizes))
        assert math.isclose(g["mean_tokens"], sum(len(brute.tokens(r)) for r in rs) / len(rs))
    skew = {(r["topic"], r["partition"]): r for r in pr.partition_skew(spark, folder).collect()}
    for (topic, part), s in skew.items():
        rs = [r for k, r in recs.items() if k[0] == topic and k[1] == part]
        assert s["records"] == len(rs)
        assert s["tokens"] == sum(len(brute.tokens(r)) for r in rs)
        assert s["value_bytes"] == sum(0 if r["value"] is None else len(r["value"]) for r in rs)
        assert math.isclose(s["share"], len(rs) / len(per_topic[topic]))


def test_sketches_within_bounds(spark, dataset):
    folder, log = dataset
    exact_words = defaultdict(set)
    for r in log:
        for w in brute.tokens(r):
            exact_words[(r["topic"], r["batch_id"])].add(w)
            exact_words[(r["topic"], None)].add(w)
    for r in ps.approx_distinct_words(spark, folder).collect():
        exact = len(exact_words.get((r["topic"], r["batch_id"]), set()))
        assert abs(r["estimate"] - exact) <= max(1, 0.05 * exact)

    keys = defaultdict(set)
    for r in log:
        if r["key"] is not None:
            keys[(r["topic"], r["partition"])].add(bytes(r["key"]))
    for r in ps.approx_distinct_keys(spark, folder).collect():
        exact = len(keys.get((r["topic"], r["partition"]), set()))
        assert abs(r["estimate"] - exact) <= max(1, 0.02 * exact)

    counts = defaultdict(list)
    for k, r in brute.records(log).items():
        counts[k[0]].append(len(brute.tokens(r)))
    for r in ps.approx_token_quantiles(spark, folder).collect():
        vals = counts[r["topic"]]
        n = len(vals)
        assert r["value"] in vals
        assert sum(v <= r["value"] for v in vals) >= (r["q"] - 0.01) * n
        assert sum(v < r["value"] for v in vals) <= (r["q"] + 0.01) * n

    totals = defaultdict(Counter)
    for t, w, n in brute.word_totals_by_topic(log):
        totals[t][w] = n
    got = {(r["topic"], r["word"]): r["estimate"] for r in ps.approx_top_words(spark, folder).collect()}
    for t, c in totals.items():
        n_tokens = sum(c.values())
        for w, exact in c.items():
            if exact >= 0.001 * n_tokens:
                assert (t, w) in got
            if exact < 0.0005 * n_tokens:
                assert (t, w) not in got
            if (t, w) in got:
                assert abs(got[(t, w)] - exact) <= math.ceil(0.0001 * n_tokens)


def test_key_word_stats(spark, dataset):
    folder, log = dataset
    per_key = defaultdict(lambda: [0, 0, set()])
    for (topic, _, _), r in brute.records(log).items():
        key = None if r["key"] is None else bytes(r["key"])
        a = per_key[(topic, key)]
        a[0] += 1
        a[1] += len(brute.tokens(r))
        a[2].update(brute.tokens(r))
    expected = {k + (v[0], v[1], len(v[2])) for k, v in per_key.items()}
    assert rows_of(pr.key_word_stats(spark, folder)) == expected


def test_document_offset_ranges_tile_each_partition(spark):
    rows = pw.document_offset_ranges(spark, data_dir("sf0.01")).collect()
    per = defaultdict(list)
    for r in rows:
        per[r["partition"]].append((r["batch_id"], r["from_offset"], r["until_offset"]))
    for part, ranges in per.items():
        ranges.sort()
        assert ranges[0][1] == 0
        for (_, _, until), (_, start, _) in zip(ranges, ranges[1:]):
            assert start == until
    assert {p: max(u for _, _, u in rs) for p, rs in per.items()} == {0: 334, 1: 333, 2: 333}
