"""Reports that have a plain-SQL statement of their result, compared with DuckDB on the tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from conftest import data_dir
from logtally.plans import offsets as po
from logtally.plans import records as pr
from logtally.plans import stores as pst
from logtally.plans import words as pw

TABLES = ["message_log", "topic_partitions", "group_configs", "kv_store", "zk_nodes",
          "offset_commits", "count_deltas", "documents"]

STATEMENTS = {
    "document_word_totals": (pw.document_word_totals, pw.DOCUMENT_WORD_TOTALS_SQL),
    "document_batch_counts": (pw.document_batch_counts, pw.DOCUMENT_BATCH_COUNTS_SQL),
    "document_offset_ranges": (pw.document_offset_ranges, pw.DOCUMENT_OFFSET_RANGES_SQL),
    "replayed_messages": (pr.replayed_messages, pr.REPLAYED_MESSAGES_SQL),
    "deduplicate_messages": (pr.deduplicate_messages, pr.DEDUPLICATE_MESSAGES_SQL),
    "batch_offset_coverage": (pr.batch_offset_coverage, pr.BATCH_OFFSET_COVERAGE_SQL),
    "offset_ranges": (pr.offset_ranges, pr.OFFSET_RANGES_SQL),
    "late_producer_timestamps": (pr.late_producer_timestamps, pr.LATE_PRODUCER_TIMESTAMPS_SQL),
    "hot_keys": (pr.hot_keys, pr.HOT_KEYS_SQL),
    "idle_batches": (pr.idle_batches, pr.IDLE_BATCHES_SQL),
    "current_offsets": (po.current_offsets, po.CURRENT_OFFSETS_SQL),
    "offsets_from_zk_layout": (po.offsets_from_zk_layout, po.OFFSETS_FROM_ZK_LAYOUT_SQL),
    "offsets_from_kv_layout": (po.offsets_from_kv_layout, po.OFFSETS_FROM_KV_LAYOUT_SQL),
    "parse_offset_entries": (po.parse_offset_entries, po.PARSE_OFFSET_ENTRIES_SQL),
    "format_offset_keys": (po.format_offset_keys, po.FORMAT_OFFSET_KEYS_SQL),
    "offsets_to_table": (po.offsets_to_table, po.OFFSETS_TO_TABLE_SQL),
    "read_from_offsets": (po.read_from_offsets, po.READ_FROM_OFFSETS_SQL),
    "resume_positions": (po.resume_positions, po.RESUME_POSITIONS_SQL),
    "broker_start_offsets": (po.broker_start_offsets, po.BROKER_START_OFFSETS_SQL),
    "consumer_lag": (po.consumer_lag, po.CONSUMER_LAG_SQL),
    "commit_delay": (po.commit_delay, po.COMMIT_DELAY_SQL),
    "committed_partitions": (po.committed_partitions, po.COMMITTED_PARTITIONS_SQL),
    "migrate_zk_offsets_to_kv": (po.migrate_zk_offsets_to_kv, po.MIGRATE_ZK_OFFSETS_TO_KV_SQL),
    "commit_history_audit": (po.commit_history_audit, po.COMMIT_HISTORY_AUDIT_SQL),
    "offset_store_validation": (po.offset_store_validation, po.OFFSET_STORE_VALIDATION_SQL),
    "group_overview": (po.group_overview, po.GROUP_OVERVIEW_SQL),
    "committed_totals": (pst.committed_totals, pst.COMMITTED_TOTALS_SQL),
    "uncommitted_deltas": (pst.uncommitted_deltas, pst.UNCOMMITTED_DELTAS_SQL),
    "compact_deltas": (pst.compact_deltas, pst.COMPACT_DELTAS_SQL),
    "read_counter_store": (pst.read_counter_store, pst.READ_COUNTER_STORE_SQL),
    "format_counter_keys": (pst.format_counter_keys, pst.FORMAT_COUNTER_KEYS_SQL),
    "counter_reconciliation": (pst.counter_reconciliation, pst.COUNTER_RECONCILIATION_SQL),
    "compaction_plan": (pst.compaction_plan, pst.COMPACTION_PLAN_SQL),
}


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    c.sql("SET TimeZone='UTC'")
    for t in TABLES:
        c.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql(spark, folder, con, name):
    plan, sql = STATEMENTS[name]
    got = Counter(tuple(norm(x) for x in r) for r in plan(spark, folder).collect())
    want = Counter(tuple(norm(x) for x in r) for r in con.sql(sql).fetchall())
    assert got == want


def test_compacted_store_sums_to_committed_totals(spark, folder):
    from collections import defaultdict

    compacted = defaultdict(int)
    for r in pst.compact_deltas(spark, folder).collect():
        compacted[(r["group_id"], r["word"])] += r["n"]
    totals = {(r["group_id"], r["word"]): r["total"] for r in pst.committed_totals(spark, folder).collect()}
    assert dict(compacted) == totals
