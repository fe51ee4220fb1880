"""Bounded samples of labelled rows, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_texts(labels: DataFrame, docs: DataFrame, per_label: int) -> DataFrame:
    """Texts of at most `per_label` documents of each label: columns label and text.

    `labels` has doc_id and label; `docs` has doc_id and text. Documents are chosen by the hash of
    their id. Only the chosen ids are broadcast, so `per_label` and the number of labels bound them.

    Hashes spread evenly, so the lowest `per_label` lie in the lowest share that holds about twice
    as many. Only those are ranked, which keeps the ranking small however many rows a label has.
    """
    known = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select(
        "doc_id", "label", F.xxhash64("doc_id").alias("hash")
    )
    sizes = known.groupBy("label").agg(F.count("*").alias("size"))
    share = F.col("hash") / F.lit(2.0**64) + 0.5
    low = known.join(F.broadcast(sizes), "label").where(share * F.col("size") <= 2 * per_label)
    order = Window.partitionBy("label").orderBy("hash", "doc_id")
    ranked = low.select("doc_id", "label", F.row_number().over(order).alias("rank"))
    chosen = ranked.where(F.col("rank") <= per_label).drop("rank")
    return docs.join(F.broadcast(chosen), "doc_id").select("label", "text")
