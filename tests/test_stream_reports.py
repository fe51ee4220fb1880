"""Streaming queries on the replayed message_log against plain-Python versions."""

from __future__ import annotations

import re
from collections import Counter

import pytest

import brute
from conftest import data_dir

from logtally.plans import streams as cs
from logtally.session import scratch_dir
from logtally.sources.tables import KV_STORE_SCHEMA, Tables, table_path
from logtally.streaming import jobs as J
from logtally.streaming.sources import read_log_stream
from logtally.streaming.stores import VersionedTable


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = data_dir(request.param)
    return folder, {n: brute.load(folder, n) for n in
                    ["message_log", "group_configs", "kv_store", "zk_nodes", "offset_commits",
                     "count_deltas", "topic_partitions"]}


def current_positions(commits, group):
    best = {}
    for r in commits:
        if r["group_id"] != group:
            continue
        k = (r["topic"], r["partition"])
        if k not in best or r["seq"] > best[k][0]:
            best[k] = (r["seq"], r["next_offset"])
    return {k: v[1] for k, v in best.items()}


def kv_positions(kv, group, topics):
    out = {}
    for r in kv:
        for t in topics:
            prefix = f"{group}:{t}:"
            rest = r["key"][len(prefix):]
            if r["key"].startswith(prefix) and re.fullmatch(r"[0-9]{1,9}", rest):
                out[(t, int(rest))] = r["value"]
    return out


def rows_of(df):
    return {tuple(bytes(v) if isinstance(v, (bytearray, memoryview)) else v for v in r) for r in df.collect()}


def test_batch_word_count(spark, tables):
    folder, t = tables
    expected = Counter()
    for g in t["group_configs"]:
        if g["job"] != "batch_word_count":
            continue
        for r in t["message_log"]:
            if r["topic"] in g["topics"] and r["batch_id"] >= g["first_batch_id"]:
                for w in brute.tokens(r):
                    expected[(g["group_id"], r["batch_id"], w)] += 1
    assert rows_of(cs.batch_word_count(spark, folder)) == {k + (v,) for k, v in expected.items()}


def test_running_word_count(spark, tables):
    folder, t = tables
    expected = set()
    for g in t["group_configs"]:
        if g["job"] != "running_word_count":
            continue
        per = Counter()
        for r in t["message_log"]:
            if r["topic"] in g["topics"] and r["batch_id"] >= g["first_batch_id"]:
                trig = r["batch_id"] * 5000 // g["interval_ms"]
                for w in brute.tokens(r):
                    per[(w, trig)] += 1
        running = Counter()
        for (w, trig) in sorted(per, key=lambda k: k[1]):
            running[w] += per[(w, trig)]
            expected.add((g["group_id"], trig, w, running[w]))
    assert rows_of(cs.running_word_count(spark, folder)) == expected


def test_durable_word_count(spark, tables):
    folder, t = tables
    expected = {}
    recs = brute.records(t["message_log"])
    for g in t["group_configs"]:
        if g["offset_layout"] != "table":
            continue
        gid = g["group_id"]
        committed = {r["seq"] for r in t["offset_commits"] if r["group_id"] == gid}
        totals = Counter()
        for d in t["count_deltas"]:
            if d["group_id"] == gid and d["seq"] in committed:
                totals[d["word"]] += d["n"]
        pos = current_positions(t["offset_commits"], gid)
        for (topic, part, off), r in recs.items():
            if topic in g["topics"] and off >= pos.get((topic, part), -1):
                for w in brute.tokens(r):
                    totals[w] += 1
        for w, n in totals.items():
            if n > 0:
                expected[(gid, w)] = n
    got = {(r[0], r[1]): r[2] for r in cs.durable_word_count(spark, folder).collect()}
    assert got == expected


def test_counter_store_increment(spark, tables):
    folder, t = tables
    store = {
        r["key"]: (r["value"], r["expires_at"].replace(tzinfo=None) if r["expires_at"] else None)
        for r in t["kv_store"]
    }
    recs = brute.records(t["message_log"])
    for g in t["group_configs"]:
        if not (g["job"] == "durable_word_count" and g["offset_layout"] == "kv"):
            continue
        pos = {k: int(v) for k, v in kv_positions(t["kv_store"], g["group_id"], g["topics"]).items()}
        inc = Counter()
        last = {}
        for (topic, part, off), r in recs.items():
            if topic in g["topics"] and off >= pos.get((topic, part), -1):
                for w in brute.tokens(r):
                    inc[g["counter_prefix"] + w] += 1
                last[(topic, part)] = max(last.get((topic, part), -1), off)
        for k, n in inc.items():
            old = store.get(k, ("0", None))
            store[k] = (str(int(old[0]) + n), old[1])
        for (topic, part), off in last.items():
            k = f"{g['group_id']}:{topic}:{part}"
            store[k] = (str(off + 1), store.get(k, (None, None))[1])
    got = {r["key"]: (r["value"], r["expires_at"]) for r in cs.counter_store_increment(spark, folder).collect()}
    assert got == store


def test_archive_message_log(spark, tables):
    folder, t = tables
    expected = set()
    for k, r in brute.records(t["message_log"]).items():
        v = r["value"]
        if v is not None:
            try:
                v = bytes(v).decode("utf-8")
            except UnicodeDecodeError:
                continue
        key = None if r["key"] is None else bytes(r["key"])
        expected.add(k + (key, v, r["timestamp"].replace(tzinfo=None) if r["timestamp"] else None,
                          r["timestamp_type"], r["first_batch_id"]))
    got = set()
    for r in cs.archive_message_log(spark, folder).collect():
        key = None if r["key"] is None else bytes(r["key"])
        got.add((r["topic"], r["partition"], r["offset"], key, r["value"], r["timestamp"],
                 r["timestamp_type"], r["first_batch_id"]))
    assert {x[:3] + x[4:5] + x[6:] for x in got} == {x[:3] + x[4:5] + x[6:] for x in expected}
    assert {x[:4] for x in got} == {x[:4] for x in expected}


def _echo_expected(t, layout):
    recs = brute.records(t["message_log"])
    out = set()
    for g in t["group_configs"]:
        if not (g["job"] == "resumable_echo" and g["offset_layout"] == layout):
            continue
        gid = g["group_id"]
        if layout == "zk":
            pos = {}
            for n in t["zk_nodes"]:
                m = re.fullmatch(r"/consumers/([^/]+)/offsets/([^/]+)/([0-9]{1,9})", n["path"])
                if m and m.group(1) == gid and m.group(2) in g["topics"]:
                    pos[(m.group(2), int(m.group(3)))] = int(n["data"])
        else:
            raw = kv_positions(t["kv_store"], gid, g["topics"])
            if any(not re.fullmatch(r"[0-9]+", v) for v in raw.values()):
                continue
            pos = {k: int(v) for k, v in raw.items()}
            starts = {(p["topic"], p["partition"]): p["log_start_offset"] for p in t["topic_partitions"]}
            if any(v < starts.get(k, 0) for k, v in pos.items()):
                continue
        for (topic, part, off), r in recs.items():
            if topic in g["topics"] and off >= pos.get((topic, part), -1):
                out.add((gid, topic, part, off, brute.decode(r["value"])))
    return out


def test_resumable_echo_zk(spark, tables):
    folder, t = tables
    assert rows_of(cs.resumable_echo_zk(spark, folder)) == _echo_expected(t, "zk")


def test_resumable_echo_kv(spark, tables):
    folder, t = tables
    assert rows_of(cs.resumable_echo_kv(spark, folder)) == _echo_expected(t, "kv")


def test_crash_between_counters_and_offsets_counts_one_batch_twice(spark, tables):
    folder, _ = tables
    exact = {r["key"]: r["value"] for r in cs.counter_store_increment(spark, folder).collect()}
    t = Tables(spark, folder)
    store = VersionedTable(spark, scratch_dir(spark, "kv-store"), KV_STORE_SCHEMA)
    store.write(t.kv_store)
    for g in t.group_configs.where("job = 'durable_word_count' AND offset_layout = 'kv'").orderBy("group_id").collect():
        cp, crashed = scratch_dir(spark, "counter-cp"), []

        def crash(step, epoch_id):
            if step == "counters" and epoch_id == 0 and not crashed:
                crashed.append(epoch_id)
                raise RuntimeError("crash after the counters")

        def start():
            stream = read_log_stream(spark, table_path(folder, "message_log"), max_files_per_trigger=None)
            return J.counter_store_increment(
                stream, g["group_id"], list(g["topics"]), g["counter_prefix"], store, t.group_configs, cp,
                available_now=True, log_partitions=False, on_step=crash,
            )

        with pytest.raises(Exception, match="crash after the counters"):
            J.run(start())
        J.run(start())
    after = {r["key"]: r["value"] for r in store.read().collect()}
    changed = {k for k in after if after[k] != exact[k]}
    assert changed and all(k.startswith("wordcount:") for k in changed)
    assert all(int(after[k]) > int(exact[k]) for k in changed)
    assert any(k.startswith("wc-kv:") for k in after) and after.keys() == exact.keys()
