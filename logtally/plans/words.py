"""Word-count reports over a folder of tables.

Each function takes a session and the folder holding the tables and returns a DataFrame.
"Deliveries" counts every row of the message log, replays included; "records" counts each
(topic, partition, offset) once. Constants named ``*_SQL`` state the same result in plain SQL
over the tables as views, for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.text import decode_utf8, tokenize
from logtally.operators import counts as C
from logtally.operators.messages import delivered_words, distinct_records, explode_tokens, record_words, spread
from logtally.operators.offsets import positions_for_table_groups, small_side, subscribed_rows, subscriptions
from logtally.session import scratch_dir
from logtally.sources.documents import documents_as_messages
from logtally.sources.tables import Tables

# Messages and tokens of the documents log, shared by the document checks below.
DOCUMENT_WORDS_CTE = """
WITH messages AS (
  SELECT 'docs' AS topic,
         CAST(doc_id % 3 AS INTEGER) AS "partition",
         CAST(doc_id // 3 AS BIGINT) AS "offset",
         source AS key,
         text AS value,
         CAST(doc_id * 4 // (SELECT count(*) FROM documents) AS BIGINT) AS batch_id
  FROM documents
), words AS (
  SELECT batch_id, topic, "partition", "offset",
         unnest(CASE WHEN value IS NULL THEN []::VARCHAR[]
                     WHEN value = '' THEN ['']
                     WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM messages
)
"""

DOCUMENT_WORD_TOTALS_SQL = DOCUMENT_WORDS_CTE + """
SELECT word, CAST(count(*) AS BIGINT) AS total FROM words GROUP BY word
"""

DOCUMENT_BATCH_COUNTS_SQL = DOCUMENT_WORDS_CTE + """
SELECT batch_id, word, CAST(count(*) AS BIGINT) AS n FROM words GROUP BY batch_id, word
"""

DOCUMENT_OFFSET_RANGES_SQL = DOCUMENT_WORDS_CTE + """
SELECT batch_id, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset
FROM messages GROUP BY batch_id, "partition"
"""


def _document_words(spark: SparkSession, tables_dir: str, keep: list[str]) -> DataFrame:
    messages = spread(documents_as_messages(Tables(spark, tables_dir).documents))
    return explode_tokens(messages, keep, "value")


def document_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of the documents, each document taken as one message."""
    return C.word_totals(_document_words(spark, tables_dir, []), [])


def document_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word within each of the four batches the documents form as a log."""
    return C.count_words(_document_words(spark, tables_dir, ["batch_id"]), ["batch_id"])


def document_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half-open offset range of each batch in each partition of the documents log."""
    messages = documents_as_messages(Tables(spark, tables_dir).documents)
    return messages.groupBy("batch_id", "partition").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")
    )


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery with its key and value decoded as text, invalid UTF-8 repaired."""
    log = Tables(spark, tables_dir).message_log
    return log.select(
        "topic", "partition", "offset", "batch_id",
        decode_utf8("key").alias("key"), decode_utf8("value").alias("value"),
    )


def tokenize_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record and token with the token's 0-based position."""
    records = distinct_records(Tables(spark, tables_dir).message_log, ["value"])
    return records.select(
        "topic", "partition", "offset", F.posexplode(tokenize(decode_utf8("value"))).alias("pos", "word")
    ).select("topic", "partition", "offset", F.col("pos").cast("int"), "word")


def batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word within each delivery batch and topic, over deliveries."""
    words = delivered_words(Tables(spark, tables_dir).message_log, ["batch_id", "topic"])
    return C.batch_counts(words)


def partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word within each topic partition of each delivery batch, over deliveries."""
    words = delivered_words(Tables(spark, tables_dir).message_log, ["batch_id", "topic", "partition"])
    return C.partition_counts(words)


def message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word within each single record."""
    records = distinct_records(Tables(spark, tables_dir).message_log, ["value"])
    return C.message_counts(records, decode_utf8("value"))


def word_totals_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word over each topic's records, each record once."""
    words = record_words(Tables(spark, tables_dir).message_log, ["topic"])
    return C.word_totals(words, ["topic"])


def top_words(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """The ``limit`` most frequent words of each topic over its records."""
    totals = word_totals_by_topic(spark, tables_dir)
    ranked = C.top_ranked(totals, ["topic"], [F.col("total").desc(), F.col("word")], limit)
    return ranked.select("topic", F.col("rank").cast("int"), "word", "total")


def preview_top_words(
    spark: SparkSession, tables_dir: str, limit: int = 10, show: bool = True
) -> DataFrame:
    """The ``limit`` most frequent words of each delivery batch and topic, repeatable order.

    With ``show`` the preview is printed: a header per batch and topic, then its rows in rank
    order, untruncated. The result is stored once for both uses. Rows reach the driver one
    partition at a time (``toLocalIterator``), so a long span is never held there whole.
    """
    counts = batch_counts(spark, tables_dir)
    ranked = C.top_ranked(counts, ["batch_id", "topic"], [F.col("n").desc(), F.col("word")], limit)
    result = ranked.select("batch_id", "topic", F.col("rank").cast("int"), "word", "n")
    if show:
        path = scratch_dir(spark, "preview")
        result.write.parquet(path)
        result = spark.read.parquet(path)
        print_preview(result)
    return result


def print_preview(ranked: DataFrame) -> None:
    """Print ``batch_id, topic, rank, word, n`` rows with a header per batch and topic."""
    current = None
    for r in ranked.orderBy("batch_id", "topic", "rank").toLocalIterator():
        if (r["batch_id"], r["topic"]) != current:
            current = (r["batch_id"], r["topic"])
            print("-" * 60)
            print(f"Batch: {r['batch_id']} topic: {r['topic']}")
            print("-" * 60)
        print(f"{r['rank']}\t{r['word']}\t{r['n']}")


def distinct_words_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct words and tokens of each delivery batch and topic (0 for token-less batches)."""
    words = delivered_words(Tables(spark, tables_dir).message_log, ["batch_id", "topic"], outer=True)
    per_word = words.groupBy("batch_id", "topic", "word").agg(F.count("word").alias("n"))
    return per_word.groupBy("batch_id", "topic").agg(
        F.count("word").alias("distinct_words"), F.sum("n").cast("bigint").alias("tokens")
    )


def vocabulary_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New words per batch and distinct words seen so far, per topic."""
    words = delivered_words(Tables(spark, tables_dir).message_log, ["topic", "batch_id"], outer=True)
    per_word = words.groupBy("topic", "batch_id", "word").agg(F.count(F.lit(1)).alias("_n"))
    return C.vocabulary_growth(per_word, ["topic"])


def log_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per topic partition and delivery batch holding all its word counts."""
    words = delivered_words(
        Tables(spark, tables_dir).message_log, ["batch_id", "topic", "partition"], outer=True
    )
    per_word = words.groupBy("batch_id", "topic", "partition", "word").agg(F.count(F.lit(1)).alias("n"))
    return C.sorted_pairs(per_word, ["batch_id", "topic", "partition"])


def update_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals per topic and word, emitted only for the batches that touch a word."""
    counts = batch_counts(spark, tables_dir)
    return C.running_updates(counts, ["topic"])


def consumed_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the records each table-layout group has consumed (below its position)."""
    t = Tables(spark, tables_dir)
    groups = t.group_configs.filter(F.col("offset_layout") == "table")
    subs = subscriptions(groups).select("group_id", "topic")
    positions = positions_for_table_groups(groups, t.offset_commits)
    records = distinct_records(subscribed_rows(t.message_log, subs), ["value"])
    consumed = (
        records.join(small_side(subs), "topic")
        .join(small_side(positions), ["group_id", "topic", "partition"])
        .filter(F.col("offset") < F.col("position"))
    )
    words = explode_tokens(consumed, ["group_id"], decode_utf8("value"))
    return C.count_words(words, ["group_id"])

