"""Word counts: per batch, per partition, per record, totals, running totals and rankings.

Inputs are token rows (one row per token, column ``word``) as made by
``logtally.operators.messages``. Every count is a ``groupBy`` with a partial aggregate before
the exchange, so a very frequent word costs one row per task, not one per token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.text import word_counts


def count_words(words: DataFrame, by: list[str], name: str = "n") -> DataFrame:
    """``by + [word, name]``: the number of equal tokens per group."""
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias(name))


def batch_counts(words: DataFrame) -> DataFrame:
    """Each word within each delivery batch and topic; nothing carries between batches."""
    return count_words(words, ["batch_id", "topic"])


def partition_counts(words: DataFrame) -> DataFrame:
    """Each word within one topic partition (the stored partition column) of one batch."""
    return count_words(words, ["batch_id", "topic", "partition"])


def message_counts(records: DataFrame, text: Column | str = "text") -> DataFrame:
    """Each word within each single record, from one row per record.

    A record's words are counted inside its row. Grouping all words by record would hold as
    many groups as there are words, and spill them.
    """
    return records.select("topic", "partition", "offset", F.inline(word_counts(text)))


def word_totals(words: DataFrame, by: list[str], name: str = "total") -> DataFrame:
    """Totals per group and word over all the token rows given."""
    return count_words(words, by, name)


def top_ranked(
    df: DataFrame, by: list[str], order: list, limit: int, rank_name: str = "rank"
) -> DataFrame:
    """Keep the first ``limit`` rows of each group in ``order`` and number them from 1.

    ``row_number() <= limit`` lets Spark insert a per-task group limit before the shuffle, so
    each task sends at most ``limit`` rows per group however large a group is.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= limit)


def running_updates(
    counts: DataFrame, by: list[str], batch: str = "batch_id", prior: DataFrame | None = None
) -> DataFrame:
    """Fold per-batch counts ``by + [batch, word, n]`` into running totals.

    One row per group, batch and word counted in that batch: ``total`` is the word's count
    over the group's batches up to and including this one, on top of its ``prior`` total
    (``by + [word, total]``) if given. Words absent from a batch emit nothing there, as a
    stateful operator in update mode does.
    """
    if prior is not None:
        before = prior.select(*by, F.lit(None).cast("bigint").alias(batch), "word", F.col("total").alias("n"))
        counts = counts.select(*by, batch, "word", "n").unionByName(before)
    w = (
        Window.partitionBy(*by, "word")
        .orderBy(F.col(batch).asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = counts.select(*by, batch, "word", F.sum("n").over(w).cast("bigint").alias("total"))
    return totals if prior is None else totals.filter(F.col(batch).isNotNull())


def running_snapshots(
    updates: DataFrame, snapshots: DataFrame, by: list[str], batch: str = "batch_id"
) -> DataFrame:
    """Full running totals after every snapshot batch, as complete output mode emits them.

    ``updates`` holds ``by + [batch, word, total]`` as ``running_updates`` gives them;
    ``snapshots`` holds ``by + [batch]``, the batches after which a snapshot is taken, those of
    the updates among them. Each word gets one row per snapshot batch at or after its first
    batch; words never expire.

    Plan: only the updates are shuffled, to find each word's next one. A total then stands for
    the slice of its group's sorted batch list before that next update, and ``explode`` of the
    slice gives the rows where they are. No range join and no cross join.
    """
    batch_lists = snapshots.groupBy(*by).agg(F.array_sort(F.collect_set(batch)).alias("_batches"))
    following = F.lead(batch).over(Window.partitionBy(*by, "word").orderBy(batch))
    spans = updates.select(*by, "word", "total", F.col(batch).alias("_from"), following.alias("_next"))
    first = F.array_position("_batches", F.col("_from"))
    after = F.coalesce(F.array_position("_batches", F.col("_next")), F.size("_batches") + 1)
    standing = F.slice("_batches", first.cast("int"), (after - first).cast("int"))
    return spans.join(F.broadcast(batch_lists), by).select(*by, F.explode(standing).alias(batch), "word", "total")


def standing_totals(updates: DataFrame, prior: DataFrame, by: list[str], batch: str = "batch_id") -> DataFrame:
    """The totals of all words after every batch of ``updates``, with the batches they hold for.

    ``prior`` holds ``by + [word, total]`` from before. A row ``by + [word, total]`` stands for all
    batches from ``from_<batch>`` to ``until_<batch>``, so a word that does not change costs one row.
    """
    ends = updates.groupBy(*by).agg(F.min(batch).alias("_low"), F.max(batch).alias("_high"))
    before = prior.select(*by, F.lit(None).cast("bigint").alias(batch), "word", "total")
    # One row per group. Shuffled by group, all words of a group would be sorted by one task.
    rows = updates.select(*by, batch, "word", "total").unionByName(before).join(F.broadcast(ends), by)
    following = F.lead(batch).over(Window.partitionBy(*by, "word").orderBy(F.col(batch).asc_nulls_first()))
    first, last = F.coalesce(F.col(batch), "_low"), F.coalesce(following - 1, "_high")
    return rows.select(
        *by, "word", "total", first.alias(f"from_{batch}"), last.alias(f"until_{batch}")
    ).filter(F.col(f"from_{batch}") <= F.col(f"until_{batch}"))


def vocabulary_growth(words: DataFrame, by: list[str], batch: str = "batch_id") -> DataFrame:
    """New words per batch and the vocabulary seen so far, per group.

    ``words`` holds ``by + [batch, word]`` with a null word for rows without tokens, so that
    every batch with rows gets a line.
    """
    present = words.select(*by, batch).distinct()
    firsts = (
        words.filter(F.col("word").isNotNull())
        .groupBy(*by, "word")
        .agg(F.min(batch).alias(batch))
        .groupBy(*by, batch)
        .agg(F.count(F.lit(1)).alias("new_words"))
    )
    w = Window.partitionBy(*by).orderBy(batch).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        present.join(firsts, [*by, batch], "left")
        .withColumn("new_words", F.coalesce("new_words", F.lit(0)).cast("bigint"))
        .withColumn("vocabulary", F.sum("new_words").over(w).cast("bigint"))
        .select(*by, batch, "new_words", "vocabulary")
    )


def sorted_pairs(counts: DataFrame, by: list[str], name: str = "counts") -> DataFrame:
    """Collect each group's ``(word, n)`` pairs into one list sorted by word.

    ``counts`` holds ``by + [word, n]`` with a null word for groups without tokens, which get an
    empty list. The list of a group is bounded by its distinct words.
    """
    pair = F.when(F.col("word").isNotNull(), F.struct(F.col("word"), F.col("n").cast("bigint").alias("n")))
    return counts.groupBy(*by).agg(F.array_sort(F.collect_list(pair)).alias(name))
