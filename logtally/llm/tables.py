"""Steps that several text operators share: stored intermediate tables and connected groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.session import scratch_dir


def stored(df: DataFrame) -> DataFrame:
    """Write a table to the checkpoint folder that the cluster shares, and go on from there.

    Its rows stay as they are even if executors are lost. Needs `spark.checkpoint.dir`.
    """
    return df.checkpoint()


def restored(df: DataFrame) -> DataFrame:
    """Like `stored`, for a table that a loop makes from its last state again and again.

    A checkpoint keeps the size that Spark estimated for its plan. A join's estimate is the product of
    both sides', so joining a state with itself doubles the digits in each round, until they fill the
    driver's memory. Parquet files have the size that they have.
    """
    path = scratch_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, from (a, b) rows: columns node, label.

    Each round gives a node the smallest label among its neighbours, then the label of that
    label, so that chains shorten by half or more; it ends when no label changes.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    both = stored(both.union(both.select("other", "node")).distinct())
    labels = stored(both.groupBy("node").agg(F.min("other").alias("low")).select(
        "node", F.least("node", "low").alias("label")
    ))
    while True:
        near = both.join(labels.select(F.col("node").alias("other"), "label"), "other")
        lowest = (
            near.select("node", "label").union(labels).groupBy("node").agg(F.min("label").alias("label"))
        )
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        moved = lowest.join(jump, "label", "left").select(
            "node", F.coalesce("further", "label").alias("label")
        )
        before = labels.withColumnRenamed("label", "before")
        checked = restored(moved.join(before, "node"))
        labels = checked.select("node", "label")
        if checked.where("label <> before").isEmpty():
            return labels
