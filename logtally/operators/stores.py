"""Durable word totals: count deltas per commit, counters in a key-value store.

Replay-safe totals keep one delta table row per group, commit number (``seq``) and word. A
delta counts only once its seq appears in the offset table, which is written last; a crash
before that leaves a delta that readers ignore and the replayed batch overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.keys import counter_key, decimal_text, digits_to_long, strict_long
from logtally.operators.offsets import committed_seqs, small_side

COMPACT_KEEP = 10


def committed_deltas(deltas: DataFrame, commits: DataFrame) -> DataFrame:
    """Delta rows whose seq the group committed (a semi join; leftovers never count)."""
    return deltas.join(committed_seqs(commits), ["group_id", "seq"], "left_semi")


def committed_totals(deltas: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group and word the sum of committed deltas."""
    return (
        committed_deltas(deltas, commits)
        .groupBy("group_id", "word")
        .agg(F.sum("n").cast("bigint").alias("total"))
    )


def uncommitted_deltas(deltas: DataFrame, commits: DataFrame) -> DataFrame:
    """Deltas left behind by crashes: written for a seq the group never committed."""
    return (
        deltas.join(committed_seqs(commits), ["group_id", "seq"], "left_anti")
        .groupBy("group_id", "seq")
        .agg(
            F.count(F.lit(1)).alias("words"),
            F.sum("n").cast("bigint").alias("n_total"),
            F.min("written_at").alias("first_written"),
            F.max("written_at").alias("last_written"),
        )
    )


def compact_deltas(deltas: DataFrame, commits: DataFrame, keep: int = COMPACT_KEEP) -> DataFrame:
    """Fold old committed deltas into one snapshot per word; keep the last ``keep`` commits.

    For a group with highest committed seq S, deltas with seq <= S - keep become one row per
    word at seq S - keep (kind ``snapshot``); later ones stay (kind ``delta``); uncommitted
    deltas are dropped. Summing n per group and word still gives the committed totals.
    """
    live = committed_deltas(deltas, commits)
    fold_at = committed_seqs(commits).groupBy("group_id").agg((F.max("seq") - keep).alias("_fold"))
    tagged = live.join(fold_at, "group_id").withColumn(
        "_old", (F.col("_fold") >= 1) & (F.col("seq") <= F.col("_fold"))
    )
    snapshot = (
        tagged.filter("_old")
        .groupBy("group_id", "_fold", "word")
        .agg(F.sum("n").cast("bigint").alias("n"))
        .select("group_id", F.col("_fold").alias("seq"), "word", "n", F.lit("snapshot").alias("kind"))
    )
    recent = tagged.filter(~F.col("_old")).select(
        "group_id", "seq", "word", F.col("n").cast("bigint"), F.lit("delta").alias("kind")
    )
    return snapshot.unionByName(recent)


def compaction_plan(deltas: DataFrame, commits: DataFrame, keep: int = COMPACT_KEEP) -> DataFrame:
    """Per group, what ``compact_deltas`` with ``keep`` would fold, keep and drop.

    ``committed_seqs`` and ``highest_seq`` of the offset table; ``fold_seq`` = highest - keep
    (null when below 1, nothing to fold); ``delta_rows`` committed delta rows,
    ``rows_to_fold`` those at or below the fold line, ``snapshot_words`` the rows the snapshot
    would hold, and ``uncommitted_rows`` the crash leftovers a compaction drops.
    """
    seqs = committed_seqs(commits)
    per_group = seqs.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("committed_seqs"), F.max("seq").alias("highest_seq")
    ).withColumn("fold_seq", F.when(F.col("highest_seq") - keep >= 1, F.col("highest_seq") - keep))
    live = committed_deltas(deltas, commits).join(per_group.select("group_id", "fold_seq"), "group_id")
    old = F.col("fold_seq").isNotNull() & (F.col("seq") <= F.col("fold_seq"))
    folded = live.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("delta_rows"),
        F.sum(F.when(old, 1).otherwise(0)).cast("bigint").alias("rows_to_fold"),
        F.count_distinct(F.when(old, F.col("word"))).alias("snapshot_words"),
    )
    leftovers = (
        deltas.join(seqs, ["group_id", "seq"], "left_anti")
        .groupBy("group_id")
        .agg(F.count(F.lit(1)).alias("uncommitted_rows"))
    )
    return (
        per_group.join(folded, "group_id", "left")
        .join(leftovers, "group_id", "left")
        .select(
            "group_id", "committed_seqs", "highest_seq", "fold_seq",
            F.coalesce("delta_rows", F.lit(0)).cast("bigint").alias("delta_rows"),
            F.coalesce("rows_to_fold", F.lit(0)).cast("bigint").alias("rows_to_fold"),
            F.coalesce("snapshot_words", F.lit(0)).cast("bigint").alias("snapshot_words"),
            F.coalesce("uncommitted_rows", F.lit(0)).cast("bigint").alias("uncommitted_rows"),
        )
    )


def counter_prefixes(groups: DataFrame) -> DataFrame:
    """Distinct non-null counter prefixes of the configured groups."""
    return groups.filter(F.col("counter_prefix").isNotNull()).select(
        F.col("counter_prefix").alias("prefix")
    ).distinct()


def read_counter_store(kv: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Counters under each prefix as ``prefix, word, total``.

    A key belongs to every prefix it starts with (byte-exact, case-sensitive); the word is the
    rest of the key, possibly empty or holding colons. The prefix list is tiny and broadcast;
    the store is scanned once with a ``startswith`` join condition.
    """
    joined = kv.join(small_side(prefixes), F.col("key").startswith(F.col("prefix")))
    return joined.select(
        "prefix",
        F.substring(F.col("key"), F.length("prefix") + 1, F.lit(1 << 30)).alias("word"),
        digits_to_long("value").alias("total"),
    )


def prefixed_groups(groups: DataFrame) -> DataFrame:
    """Table-layout groups with a counter prefix: the owners of committed totals."""
    return groups.filter(
        F.col("counter_prefix").isNotNull() & (F.col("offset_layout") == "table")
    ).select("group_id", F.col("counter_prefix").alias("prefix"))


def format_counter_keys(totals: DataFrame, groups: DataFrame) -> DataFrame:
    """Committed totals rendered as counter entries under each group's prefix."""
    owners = small_side(prefixed_groups(groups))
    return totals.join(owners, "group_id").select(
        "group_id", counter_key("prefix", "word").alias("key"), decimal_text("total").alias("value")
    )


def counter_reconciliation(kv: DataFrame, totals: DataFrame, groups: DataFrame) -> DataFrame:
    """Stored counters next to the committed totals of the group owning their prefix."""
    owners = small_side(prefixed_groups(groups))
    stored = read_counter_store(kv, owners.select("prefix").distinct()).join(owners, "prefix")
    committed = totals.join(owners.select("group_id"), "group_id", "left_semi")
    return (
        stored.select("group_id", "word", F.col("total").alias("stored"))
        .join(committed.select("group_id", "word", F.col("total").alias("committed")), ["group_id", "word"], "full")
        .select(
            "group_id",
            "word",
            "stored",
            "committed",
            (F.col("stored") - F.col("committed")).alias("difference"),
        )
    )


def add_to_counters(kv: DataFrame, increments: DataFrame) -> DataFrame:
    """The store after adding ``increments`` (``key, n``) to counters, missing ones as 0.

    Existing counter values must be decimal integers, else the query fails; the sum is written back in decimal and
    new keys get no expiry.
    """
    inc = increments.groupBy("key").agg(F.sum("n").cast("bigint").alias("_inc"))
    return kv.join(inc, "key", "full").select(
        "key",
        F.when(
            F.col("_inc").isNotNull(),
            decimal_text(F.when(F.col("value").isNull(), 0).otherwise(strict_long("value")) + F.col("_inc")),
        ).otherwise(F.col("value")).alias("value"),
        "expires_at",
    )
