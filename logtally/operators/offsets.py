"""Consumer offsets: ranges per batch, the offset table, the node-tree and key-value layouts.

Positions are "next offset to read" values. The offset table keeps one row per group,
partition and commit (``seq``); the current position is the row with the highest seq.
Small configuration tables (group configs, topic partitions, a group's position list) are
broadcast only after ``small_side`` has checked their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.keys import (
    DIGITS_PATTERN,
    ZK_OFFSETS_PATH_PATTERN,
    digits_to_long,
    is_partition_text,
    kv_offset_key,
    zk_offset_path,
)
from logtally.operators.ranges import BLOCK_OFFSETS, block_of, split_at_blocks

# Largest row count of a side that is broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows, else leave it.

    For configuration tables read from storage (groups, topic partitions, prefixes): the check
    reads at most ``max_rows + 1`` rows, and a side above the limit is joined by a shuffle
    instead, so a table that grows unexpectedly never overflows memory. Groups' positions are passed
    here as well: computing them twice costs less than shuffling records by partition, which
    leaves all records of a busy partition to one task.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def offset_ranges(log: DataFrame) -> DataFrame:
    """Half-open offset range each delivery batch covers in each topic partition.

    Every row counts, including null and blank bodies, so they advance the range.
    """
    return log.groupBy("batch_id", "topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("messages"),
    )


def current_offsets(commits: DataFrame) -> DataFrame:
    """Each group's position per partition: next_offset of the row with the highest seq.

    A rewind at the highest seq stands; it is not the largest next_offset. Repeated rows are
    equal, so whichever copy ``max_by`` picks is the same.
    """
    return commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by("next_offset", "seq").alias("next_offset"),
        F.max("seq").alias("seq"),
        F.max_by("committed_at", "seq").alias("committed_at"),
    )


def committed_seqs(commits: DataFrame) -> DataFrame:
    """Distinct ``group_id, seq`` of the offset table: the commits that happened."""
    return commits.select("group_id", "seq").distinct()


def subscriptions(groups: DataFrame) -> DataFrame:
    """One row per configured group and subscribed topic, with the group's settings."""
    return groups.select(
        "group_id",
        "job",
        F.explode(F.array_distinct("topics")).alias("topic"),
        "offset_layout",
        "start_from",
        "interval_ms",
        "counter_prefix",
        "first_batch_id",
    )


def subscribed_rows(log: DataFrame, subs: DataFrame) -> DataFrame:
    """Rows of the log whose topic some group in ``subs`` reads (a broadcast semi join).

    Run before de-duplication so that topics nobody reads are never shuffled.
    """
    topics = small_side(subs.select("topic").distinct())
    return log.join(topics, "topic", "left_semi")


def offsets_from_zk_layout(nodes: DataFrame) -> DataFrame:
    """Offsets kept as nodes ``/consumers/<group>/offsets/<topic>/<partition>``.

    The partition comes from the path, so gaps stay gaps. ``next_offset`` is the node data
    when it is ASCII digits only, else null (white space included). ``mtime`` is kept for
    reports of the last commit.
    """
    path = F.col("path")
    return nodes.filter(F.regexp_like(path, F.lit(ZK_OFFSETS_PATH_PATTERN))).select(
        F.regexp_extract(path, ZK_OFFSETS_PATH_PATTERN, 1).alias("group_id"),
        F.regexp_extract(path, ZK_OFFSETS_PATH_PATTERN, 2).alias("topic"),
        F.regexp_extract(path, ZK_OFFSETS_PATH_PATTERN, 3).cast("int").alias("partition"),
        digits_to_long("data").alias("next_offset"),
        F.col("data").alias("raw_value"),
        "path",
        "mtime",
    )


def _kv_split(kv: DataFrame) -> DataFrame:
    """Key-value entries whose key ends in ``:<digits>``, split at the last colon."""
    pattern = r"(?s)^(.*:)([0-9]{1,9})\z"
    return kv.filter(F.regexp_like("key", F.lit(pattern))).select(
        "key",
        F.regexp_extract("key", pattern, 1).alias("_prefix"),
        F.regexp_extract("key", pattern, 2).cast("int").alias("partition"),
        "value",
    )


def offsets_from_kv_layout(kv: DataFrame, groups: DataFrame) -> DataFrame:
    """Offsets kept as key-value entries ``<group>:<topic>:<partition>`` of kv-layout groups.

    Matching is exact and case-sensitive: the key's text before its last colon must equal
    ``<group>:<topic>:`` for a subscribed topic, so another topic sharing a prefix (``t2``
    under ``t``), look-alike groups and non-numeric suffixes give nothing. ``next_offset`` is
    null when the value is not ASCII digits only; a job resuming from it must fail.
    """
    subs = subscriptions(groups.filter(F.col("offset_layout") == "kv")).select(
        "group_id", "topic", F.concat_ws(":", "group_id", "topic", F.lit("")).alias("_prefix")
    )
    return (
        _kv_split(kv)
        .join(small_side(subs), "_prefix")
        .select(
            "group_id",
            "topic",
            "partition",
            digits_to_long("value").alias("next_offset"),
            F.col("value").alias("raw_value"),
            "key",
        )
    )


def parse_offset_entries(kv: DataFrame) -> DataFrame:
    """Every key shaped ``<group>:<topic>:<partition>``, whatever its group.

    The group is the text before the first colon, the topic the text between the first and
    the last colon (it may contain colons), the partition one to nine digits after the last.
    """
    pattern = r"(?s)^([^:]*):(.*):([0-9]{1,9})\z"
    return kv.filter(F.regexp_like("key", F.lit(pattern))).select(
        "key",
        F.regexp_extract("key", pattern, 1).alias("group_id"),
        F.regexp_extract("key", pattern, 2).alias("topic"),
        F.regexp_extract("key", pattern, 3).cast("int").alias("partition"),
        digits_to_long("value").alias("next_offset"),
    )


def format_offset_keys(current: DataFrame) -> DataFrame:
    """Render positions as key-value keys and node-tree paths with decimal values."""
    return current.select(
        "group_id",
        "topic",
        "partition",
        kv_offset_key("group_id", "topic", "partition").alias("kv_key"),
        zk_offset_path("group_id", "topic", "partition").alias("zk_path"),
        F.col("next_offset").cast("string").alias("value"),
    )


def stored_entries(
    groups: DataFrame, nodes: DataFrame, kv: DataFrame, commits: DataFrame
) -> DataFrame:
    """Each group's stored offset entries in its own layout.

    ``group_id, topic, partition, stored, offset_layout, last_commit`` for groups with layout
    zk, kv or table: zk and kv entries of subscribed topics (``stored`` null when unparsable)
    and the table's current positions.
    """
    subs = small_side(subscriptions(groups).select("group_id", "topic", "offset_layout"))
    zk = (
        offsets_from_zk_layout(nodes)
        .join(subs.filter(F.col("offset_layout") == "zk"), ["group_id", "topic"])
        .select(
            "group_id", "topic", "partition", F.col("next_offset").alias("stored"),
            "offset_layout", F.col("mtime").alias("last_commit"),
        )
    )
    kvs = offsets_from_kv_layout(kv, groups).select(
        "group_id", "topic", "partition", F.col("next_offset").alias("stored"),
        F.lit("kv").alias("offset_layout"), F.lit(None).cast("timestamp").alias("last_commit"),
    )
    table = (
        current_offsets(commits)
        .join(subs.filter(F.col("offset_layout") == "table"), ["group_id", "topic"])
        .select(
            "group_id", "topic", "partition", F.col("next_offset").alias("stored"),
            "offset_layout", F.col("committed_at").alias("last_commit"),
        )
    )
    return zk.unionByName(kvs).unionByName(table)


def resume_positions(
    groups: DataFrame,
    partitions: DataFrame,
    nodes: DataFrame,
    kv: DataFrame,
    commits: DataFrame,
) -> DataFrame:
    """Where each group resumes in every partition of its topics.

    status is ``invalid`` for an entry that does not parse, ``out_of_range`` for an entry below
    the partition's log start, ``stored`` otherwise; without an entry it is the group's
    ``start_from`` (``earliest`` or ``latest``). A partition added after the last commit has no
    entry and so starts from the earliest record (or the latest, for latest-starting groups).
    """
    subs = subscriptions(groups.filter(F.col("offset_layout").isin("zk", "kv", "table"))).select(
        "group_id", "topic", "start_from"
    )
    parts = partitions.select("topic", "partition", "log_start_offset").dropDuplicates(
        ["topic", "partition"]
    )
    grid = small_side(subs).join(parts, "topic")
    entries = stored_entries(groups, nodes, kv, commits).select(
        "group_id", "topic", "partition", "stored", F.lit(True).alias("_has_entry")
    )
    joined = grid.join(entries, ["group_id", "topic", "partition"], "left")
    status = (
        F.when(F.col("_has_entry") & F.col("stored").isNull(), F.lit("invalid"))
        .when(F.col("_has_entry") & (F.col("stored") < F.col("log_start_offset")), F.lit("out_of_range"))
        .when(F.col("_has_entry"), F.lit("stored"))
        .when(F.col("start_from") == "earliest", F.lit("earliest"))
        .otherwise(F.lit("latest"))
    )
    return joined.select(
        "group_id",
        "topic",
        "partition",
        "stored",
        status.alias("status"),
        "log_start_offset",
    ).withColumn(
        "start_offset",
        F.when(F.col("status") == "stored", F.col("stored"))
        .when(F.col("status") == "earliest", F.col("log_start_offset")),
    )


def broker_start_offsets(resume: DataFrame) -> DataFrame:
    """Each group's ``resume_positions`` as the ``startingOffsets`` JSON of Spark's Kafka source.

    Every partition of the group's topics is listed, with -2 for the earliest and -1 for the latest
    record where none is stored. Groups with an invalid or lost offset get no row.
    """
    start = (
        F.when(F.col("status") == "stored", F.col("stored"))
        .when(F.col("status") == "earliest", F.lit(-2))
        .otherwise(F.lit(-1))
    )
    topics = resume.groupBy("group_id", "topic").agg(
        F.array_sort(F.collect_list(F.struct("partition", start.cast("bigint").alias("offset")))).alias("starts"),
        F.bool_or(F.col("status").isin("invalid", "out_of_range")).alias("failed"),
    )
    groups = topics.groupBy("group_id").agg(
        F.array_sort(F.collect_list(F.struct("topic", "starts"))).alias("topics"), F.bool_or("failed").alias("failed")
    )
    offsets = lambda t: F.map_from_entries(
        F.transform(t["starts"], lambda p: F.struct(p["partition"].cast("string"), p["offset"]))
    )
    spec = F.map_from_entries(F.transform("topics", lambda t: F.struct(t["topic"], offsets(t))))
    return groups.filter(~F.col("failed")).select("group_id", F.to_json(spec).alias("starting_offsets"))


def offset_blocks(records: DataFrame) -> DataFrame:
    """The offsets of distinct records in blocks: ``topic, partition, block, offsets``.

    A block is a bounded stretch of a partition, so its list is short however large the log is.
    """
    return records.groupBy("topic", "partition", block_of("offset").alias("block")).agg(
        F.collect_list("offset").alias("offsets")
    )


def consumer_lag(positions: DataFrame, records: DataFrame, partitions: DataFrame) -> DataFrame:
    """How far each resume position lies behind the log end, in offsets and in records.

    ``positions`` holds ``group_id, topic, partition, start_offset`` (non-null);
    ``records`` one row per record with ``topic, partition, offset``. Records are counted once, by
    blocks of offsets. A position then adds the running count of all blocks after its own to the
    records that follow it within its block, whatever the number of groups.
    """
    key = ["topic", "partition"]
    blocks = offset_blocks(records)
    sizes = blocks.select(*key, "block", F.size("offsets").alias("_n"), (F.array_max("offsets") + 1).alias("_end"))
    ends = sizes.groupBy(*key).agg(F.max("_end").alias("_end"))
    starts = partitions.select(*key, "log_start_offset").dropDuplicates(key)
    log_ends = starts.join(ends, key, "full").select(*key, F.coalesce("_end", "log_start_offset").alias("log_end"))
    placed = positions.select("group_id", *key, "start_offset", block_of("start_offset").alias("block"))
    both = sizes.drop("_end").unionByName(placed.withColumn("_n", F.lit(0)), allowMissingColumns=True)
    later = Window.partitionBy(*key).orderBy(F.col("block").desc()).rangeBetween(Window.unboundedPreceding, -1)
    after = both.withColumn("_after", F.coalesce(F.sum("_n").over(later), F.lit(0))).filter("group_id IS NOT NULL")
    within = F.coalesce(F.size(F.filter("offsets", lambda o: o >= F.col("start_offset"))), F.lit(0))
    return (
        after.join(blocks, [*key, "block"], "left")
        .join(log_ends, key, "left")
        .select(
            "group_id",
            "topic",
            "partition",
            "start_offset",
            "log_end",
            F.greatest(F.col("log_end") - F.col("start_offset"), F.lit(0)).cast("bigint").alias("lag_offsets"),
            (F.col("_after") + F.when(F.col("offsets").isNull(), 0).otherwise(within)).cast("bigint").alias("lag_records"),
        )
    )


def commit_delay(
    commits: DataFrame,
    log: DataFrame,
    groups: DataFrame,
    log_start: str = "2026-03-02 08:00:00",
    batch_seconds: int = 5,
) -> DataFrame:
    """Seconds from the first delivery of each commit's records to the commit.

    A commit covers each of its partitions from the group's position before up to its own. Both these
    ranges and the log are cut into blocks of offsets, which meet by equality: a commit reads the
    blocks it covers, not the records. Delivery batch ``b`` starts ``b * batch_seconds`` after
    ``log_start`` (UTC). The delay is null for a commit without records, and negative if it came first.
    """
    key = ["topic", "partition"]
    # Dealt by block, both groupings below find their rows in one place: the log is shuffled once.
    rows = log.select(*key, block_of("offset").alias("block"), "offset", "batch_id").repartition(*key, "block")
    records = rows.groupBy(*key, "block", "offset").agg(F.min("batch_id").alias("batch_id"))
    blocks = records.groupBy(*key, "block").agg(
        F.min("batch_id").alias("_first"), F.collect_list(F.struct("offset", "batch_id")).alias("_records")
    )
    ends = log.groupBy(*key).agg(F.min("offset").alias("_low"), F.max("offset").alias("_high"))
    order = Window.partitionBy("group_id", *key).orderBy("seq")
    covered = (
        commits.dropDuplicates(["group_id", *key, "seq"])
        .withColumn("_before", F.lag("next_offset").over(order))
        .join(ends, key)
        .select(
            "group_id", "seq", *key,
            F.greatest(F.coalesce("_before", "_low"), "_low").alias("from_offset"),
            F.least("next_offset", F.col("_high") + 1).alias("until_offset"),
        )
    )
    inside = F.filter("_records", lambda r: (r["offset"] >= F.col("from_offset")) & (r["offset"] < F.col("until_offset")))
    whole = F.col("until_offset") - F.col("from_offset") == BLOCK_OFFSETS
    first = F.when(whole, F.col("_first")).otherwise(F.array_min(F.transform(inside, lambda r: r["batch_id"])))
    delivered = (
        split_at_blocks(covered).join(blocks, [*key, "block"])
        .groupBy("group_id", "seq").agg(F.min(first).alias("first_batch_id"))
    )
    started = F.unix_micros(F.to_timestamp(F.lit(f"{log_start}+00:00"))) + F.col("first_batch_id") * (batch_seconds * 1_000_000)
    return (
        commits.groupBy("group_id", "seq").agg(F.max("committed_at").alias("committed_at"))
        .join(delivered, ["group_id", "seq"], "left")
        .join(small_side(groups.select("group_id", "interval_ms")), "group_id", "left")
        .select(
            "group_id", "seq", "first_batch_id", "committed_at",
            ((F.unix_micros("committed_at") - started) / 1e6).alias("delay_seconds"), "interval_ms",
        )
    )


def committed_partitions(
    groups: DataFrame, nodes: DataFrame, kv: DataFrame, commits: DataFrame
) -> DataFrame:
    """Per group and topic, the partitions with a stored entry, parsable or not."""
    entries = stored_entries(groups, nodes, kv, commits)
    return entries.groupBy("group_id", "topic", "offset_layout").agg(
        F.count_distinct("partition").alias("partitions"),
        F.array_sort(F.collect_set("partition")).alias("partition_list"),
    )


def offset_store_validation(
    groups: DataFrame, kv: DataFrame, nodes: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Stored entries of configured groups that a resuming job must ignore or would fail on.

    Entries are key-value keys ``<group>:<t>:<x>`` of kv groups and node paths
    ``/consumers/<group>/offsets/<t>/<x>`` of zk groups. The first failing check names the
    reason: other_topic, bad_partition, bad_value, unknown_partition, below_log_start.
    """
    group_layout = small_side(groups.select("group_id", "offset_layout", "topics"))
    kv_pattern = r"(?s)^([^:]+):([^:]+):(.*)\z"
    kv_entries = kv.filter(F.regexp_like("key", F.lit(kv_pattern))).select(
        F.regexp_extract("key", kv_pattern, 1).alias("group_id"),
        F.regexp_extract("key", kv_pattern, 2).alias("t"),
        F.regexp_extract("key", kv_pattern, 3).alias("x"),
        F.col("key").alias("entry"),
        F.col("value").alias("raw"),
        F.lit("kv").alias("offset_layout"),
    )
    zk_pattern = r"^/consumers/([^/]+)/offsets/([^/]+)/([^/]+)\z"
    zk_entries = nodes.filter(F.regexp_like("path", F.lit(zk_pattern))).select(
        F.regexp_extract("path", zk_pattern, 1).alias("group_id"),
        F.regexp_extract("path", zk_pattern, 2).alias("t"),
        F.regexp_extract("path", zk_pattern, 3).alias("x"),
        F.col("path").alias("entry"),
        F.col("data").alias("raw"),
        F.lit("zk").alias("offset_layout"),
    )
    entries = kv_entries.unionByName(zk_entries).join(group_layout, ["group_id", "offset_layout"])
    parts = small_side(
        partitions.select(
            F.col("topic").alias("t"), F.col("partition").cast("string").alias("x"), "log_start_offset"
        ).dropDuplicates(["t", "x"])
    )
    checked = entries.join(parts, ["t", "x"], "left")
    value = F.col("raw")
    reason = (
        F.when(~F.array_contains("topics", F.col("t")), F.lit("other_topic"))
        .when(~is_partition_text("x"), F.lit("bad_partition"))
        .when(value.isNull() | ~F.regexp_like(value, F.lit(DIGITS_PATTERN)), F.lit("bad_value"))
        .when(F.col("log_start_offset").isNull(), F.lit("unknown_partition"))
        .when(digits_to_long(value) < F.col("log_start_offset"), F.lit("below_log_start"))
    )
    return (
        checked.select("group_id", "offset_layout", "entry", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def commit_history_audit(commits: DataFrame) -> DataFrame:
    """Findings in the offset table's history: repeated rows, rewinds and missing seqs."""
    cols = ["group_id", "topic", "partition", "seq"]
    all_cols = commits.columns
    repeated = (
        commits.groupBy(*all_cols)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .filter(F.col("_copies") > 1)
        .select(*cols, F.lit("repeated_row").alias("kind"), F.col("_copies").cast("bigint").alias("detail"))
    )
    once = commits.dropDuplicates(cols)
    w = Window.partitionBy("group_id", "topic", "partition").orderBy("seq")
    rewinds = (
        once.withColumn("_prev", F.lag("next_offset").over(w))
        .filter(F.col("next_offset") < F.col("_prev"))
        .select(*cols, F.lit("rewind").alias("kind"), F.col("_prev").cast("bigint").alias("detail"))
    )
    seqs = commits.select("group_id", "seq").distinct()
    gw = Window.partitionBy("group_id").orderBy("seq")
    gaps = (
        seqs.withColumn("_prev", F.coalesce(F.lag("seq").over(gw), F.lit(0)))
        .filter(F.col("seq") - F.col("_prev") > 1)
        .select("group_id", F.explode(F.sequence(F.col("_prev") + 1, F.col("seq") - 1)).alias("seq"))
        .select(
            "group_id",
            F.lit(None).cast("string").alias("topic"),
            F.lit(None).cast("int").alias("partition"),
            "seq",
            F.lit("seq_gap").alias("kind"),
            F.lit(None).cast("bigint").alias("detail"),
        )
    )
    return repeated.unionByName(rewinds).unionByName(gaps)


def offsets_to_table(nodes: DataFrame, kv: DataFrame, groups: DataFrame) -> DataFrame:
    """Parsable offsets of both layouts as offset-table rows, tagged with their source."""
    zk = offsets_from_zk_layout(nodes).filter(F.col("next_offset").isNotNull()).select(
        "group_id", "topic", "partition", "next_offset", F.lit("zk").alias("source")
    )
    kvs = offsets_from_kv_layout(kv, groups).filter(F.col("next_offset").isNotNull()).select(
        "group_id", "topic", "partition", "next_offset", F.lit("kv").alias("source")
    )
    return zk.unionByName(kvs)


def upsert_kv(kv: DataFrame, updates: DataFrame) -> DataFrame:
    """The store after writing ``updates`` (``key, value, expires_at``) over ``kv``.

    Written keys take the new value and expiry; other keys keep theirs. A full outer join on
    the key, so both sides stay distributed.
    """
    new = updates.select("key", F.col("value").alias("_v"), F.col("expires_at").alias("_e"), F.lit(True).alias("_w"))
    return kv.join(new, "key", "full").select(
        "key",
        F.when(F.col("_w"), F.col("_v")).otherwise(F.col("value")).alias("value"),
        F.when(F.col("_w"), F.col("_e")).otherwise(F.col("expires_at")).alias("expires_at"),
    )


def migrate_zk_offsets_to_kv(nodes: DataFrame, kv: DataFrame) -> DataFrame:
    """Copy every parsable node-tree offset into the key-value store, overwriting keys."""
    moved = offsets_from_zk_layout(nodes).filter(F.col("next_offset").isNotNull()).select(
        kv_offset_key("group_id", "topic", "partition").alias("key"),
        F.col("next_offset").cast("string").alias("value"),
        F.lit(None).cast("timestamp").alias("expires_at"),
    )
    return upsert_kv(kv, moved.dropDuplicates(["key"]))


def positions_for_table_groups(groups: DataFrame, commits: DataFrame) -> DataFrame:
    """``group_id, topic, partition, position`` for table-layout groups from their commits."""
    subs = small_side(
        subscriptions(groups.filter(F.col("offset_layout") == "table")).select("group_id", "topic")
    )
    return current_offsets(commits).join(subs, ["group_id", "topic"]).select(
        "group_id", "topic", "partition", F.col("next_offset").alias("position")
    )


def records_from_positions(
    records: DataFrame, subs: DataFrame, positions: DataFrame
) -> DataFrame:
    """Records of each group's topics at or above its position (all records without one).

    ``records`` is one row per record; ``subs`` is ``group_id, topic``; ``positions`` is
    ``group_id, topic, partition, position``. The subscriptions and the positions are broadcast
    after a size check, so records are not shuffled here.
    """
    by_topic = records.join(small_side(subs), "topic")
    return (
        by_topic.join(small_side(positions), ["group_id", "topic", "partition"], "left")
        .filter(F.col("position").isNull() | (F.col("offset") >= F.col("position")))
        .drop("position")
    )


def next_commit(pending: DataFrame, commits: DataFrame) -> DataFrame:
    """Offset-table rows of each group's next commit, covering the ``pending`` records.

    One row per partition with pending records: next_offset is its largest offset + 1 and
    seq the group's highest seq + 1 (1 for a first commit), shared by all rows of the group.
    Partitions without pending records get no row and keep their position.
    """
    last = commits.groupBy("group_id").agg(F.max("seq").alias("_last"))
    return (
        pending.groupBy("group_id", "topic", "partition")
        .agg((F.max("offset") + 1).alias("next_offset"))
        .join(last, "group_id", "left")
        .select(
            "group_id",
            "topic",
            "partition",
            "next_offset",
            (F.coalesce("_last", F.lit(0)) + 1).cast("bigint").alias("seq"),
            F.current_timestamp().alias("committed_at"),
        )
    )
