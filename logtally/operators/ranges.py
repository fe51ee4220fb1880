"""Ranges of offsets within topic partitions, and joins of records with them.

A range is ``topic, partition, from_offset, until_offset``, the end excluded. Ranges and records
meet through blocks of consecutive offsets: a range is cut at the borders of blocks, so that an
equality join on the block finds it, and a block is a bounded amount of work wherever it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offsets in one block.
BLOCK_OFFSETS = 1024
PARTITION_KEY = ["topic", "partition"]
RANGE_SCHEMA = "topic string, partition int, from_offset bigint, until_offset bigint"


def block_of(offset: Column | str) -> Column:
    """The number of the block that holds an offset."""
    column = F.col(offset) if isinstance(offset, str) else offset
    return F.floor(column / BLOCK_OFFSETS).cast("bigint")


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """The same offsets in as few ranges as possible: those that touch or overlap become one."""
    order = Window.partitionBy(*PARTITION_KEY).orderBy("from_offset")
    reach = F.max("until_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.select(*PARTITION_KEY, "from_offset", "until_offset", reach.alias("_reach"))
    number = F.count_if(F.col("_reach").isNull() | (F.col("from_offset") > F.col("_reach"))).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    numbered = starts.withColumn("_number", number)
    return numbered.groupBy(*PARTITION_KEY, "_number").agg(
        F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset")
    ).drop("_number")


def offset_runs(records: DataFrame) -> DataFrame:
    """The offsets of distinct records as ranges.

    Runs are found within blocks, which spreads a large partition over many tasks; only the runs
    of a partition are then merged in one place.
    """
    within = Window.partitionBy(*PARTITION_KEY, "_block").orderBy("offset")
    numbered = records.select(*PARTITION_KEY, "offset", block_of("offset").alias("_block")).withColumn(
        "_run", F.col("offset") - F.row_number().over(within)
    )
    runs = numbered.groupBy(*PARTITION_KEY, "_block", "_run").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")
    )
    return merge_ranges(runs)


def split_at_blocks(ranges: DataFrame) -> DataFrame:
    """Each range cut at the borders of blocks, with column ``block`` and all its other columns."""
    blocks = F.sequence(block_of("from_offset"), block_of(F.col("until_offset") - 1))
    return (
        ranges.filter(F.col("from_offset") < F.col("until_offset"))
        .withColumn("block", F.explode(blocks))
        .withColumn("from_offset", F.greatest("from_offset", F.col("block") * BLOCK_OFFSETS))
        .withColumn("until_offset", F.least("until_offset", (F.col("block") + 1) * BLOCK_OFFSETS))
    )


def outside_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """The records whose offset lies in none of the merged ranges.

    Ranges are first cut to the offsets between each partition's first and last record, so a long
    range costs only the blocks that the records span.
    """
    span = records.groupBy(*PARTITION_KEY).agg(F.min("offset").alias("_low"), F.max("offset").alias("_high"))
    near = ranges.join(span, PARTITION_KEY).select(
        *PARTITION_KEY,
        F.greatest("from_offset", "_low").alias("from_offset"),
        F.least("until_offset", F.col("_high") + 1).alias("until_offset"),
    )
    pieces = split_at_blocks(near).groupBy(*PARTITION_KEY, F.col("block").alias("_block")).agg(
        F.collect_list(F.struct("from_offset", "until_offset")).alias("_ranges")
    )
    inside = F.exists("_ranges", lambda r: (F.col("offset") >= r["from_offset"]) & (F.col("offset") < r["until_offset"]))
    return (
        records.withColumn("_block", block_of("offset"))
        .join(pieces, [*PARTITION_KEY, "_block"], "left")
        .filter(F.col("_ranges").isNull() | ~inside)
        .drop("_block", "_ranges")
    )
