"""A document table viewed as a message log.

Each document becomes one message on topic ``docs``, spread round-robin over three partitions
and cut into four delivery batches by position. This gives a text-heavy, string-valued log
for smoke checks and comparisons with plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_TOPIC = "docs"
DOCUMENT_PARTITIONS = 3
DOCUMENT_BATCHES = 4


def documents_as_messages(documents: DataFrame) -> DataFrame:
    """``topic, partition, offset, key, value, batch_id`` for each document.

    partition = doc_id mod 3, offset = doc_id div 3, key = source, value = text and
    batch_id = doc_id * 4 div the number of documents. The document count is a scalar
    subquery, computed once by a global aggregate, not collected to the driver; the integer
    division is exact (``(a - a % n) / n``).
    """
    n_docs = documents.agg(F.count(F.lit(1))).scalar()
    doc_id = F.col("doc_id")
    scaled = doc_id * DOCUMENT_BATCHES
    return documents.select(
        F.lit(DOCUMENT_TOPIC).alias("topic"),
        (doc_id % DOCUMENT_PARTITIONS).cast("int").alias("partition"),
        ((doc_id - doc_id % DOCUMENT_PARTITIONS) / DOCUMENT_PARTITIONS).cast("bigint").alias("offset"),
        F.col("source").alias("key"),
        F.col("text").alias("value"),
        ((scaled - scaled % n_docs) / n_docs).cast("bigint").alias("batch_id"),
    )
