"""Physical plans: counts stay in the JVM, aggregate before shuffling, and read only needed columns."""

from __future__ import annotations

import re

import pytest

from conftest import data_dir
from logtally.operators.counts import standing_totals
from logtally.plans import offsets as po
from logtally.plans import records as pr
from logtally.plans import words as pw

PYTHON_OPERATORS = ("EvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas", "ArrowEvalPython")

JVM_COUNTS = {
    "document_word_totals": pw.document_word_totals,
    "batch_counts": pw.batch_counts,
    "partition_counts": pw.partition_counts,
    "message_counts": pw.message_counts,
    "word_totals_by_topic": pw.word_totals_by_topic,
    "distinct_words_per_batch": pw.distinct_words_per_batch,
    "update_state_counts": pw.update_state_counts,
}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JVM_COUNTS))
def test_counts_run_in_the_jvm_with_partial_aggregation(spark, name):
    plan = plan_of(JVM_COUNTS[name](spark, data_dir("sf0.001")))
    assert not any(op in plan for op in PYTHON_OPERATORS)
    # Every final count has its partial count on the map side, so a frequent word costs one
    # row per task before the shuffle.
    finals = len(re.findall(r"functions=\[count\(", plan))
    partials = len(re.findall(r"functions=\[partial_count\(", plan))
    # The words of a record are counted inside its row, without any groups.
    assert partials >= finals and (finals == 0 if name == "message_counts" else finals >= 1)


def test_word_totals_read_only_needed_columns(spark):
    plan = plan_of(pw.word_totals_by_topic(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas
    for schema in schemas:
        assert "timestamp" not in schema and "key:" not in schema


def test_rankings_limit_before_the_shuffle(spark):
    for df in (pw.top_words(spark, data_dir("sf0.001")), pr.hot_keys(spark, data_dir("sf0.001"))):
        plan = plan_of(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_offset_reports_broadcast_configuration_tables(spark):
    plan = plan_of(po.resume_positions(spark, data_dir("sf0.001")))
    assert "BroadcastExchange" in plan
    assert not any(op in plan for op in PYTHON_OPERATORS)


@pytest.fixture
def no_small_tables(spark):
    """Joins are planned as for tables too large to be broadcast, unless a join says otherwise."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_records_stay_where_they_are_when_positions_are_joined(spark, no_small_tables):
    assert "SortMergeJoin" not in plan_of(pw.consumed_word_counts(spark, data_dir("sf0.001")))


def test_totals_of_a_group_are_not_sorted_by_one_task(spark, no_small_tables):
    updates = spark.createDataFrame([("g", 3, "a", 2), ("g", 5, "b", 1)], "g string, t long, word string, total long")
    prior = spark.createDataFrame([("g", "b", 7)], "g string, word string, total long")
    standing = standing_totals(updates, prior, ["g"], "t")
    assert "SortMergeJoin" not in plan_of(standing)
    assert {tuple(r) for r in standing.collect()} == {("g", "a", 2, 3, 5), ("g", "b", 7, 3, 4), ("g", "b", 1, 5, 5)}
