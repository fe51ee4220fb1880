"""Cleaning a document table for language-model training, stage by stage.

Each stage takes the documents that the one before kept and decides on them: toxic documents go,
one document of each group of near copies stays, documents with passages of benchmark items go,
credentials are blanked out, and what is left is turned into tokens.

Null and empty texts are neither toxic nor copies of anything, and hold no passages or secrets, so
they pass every stage and have no tokens. Rows without an id are treated like all others. Repeated
rows stay until near copies are dropped, which keeps one of each. Further columns of any name are
passed on, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.byte_pair import round_trip
from logtally.llm.decontamination import find_items
from logtally.llm.reports import tokenizer_file, toxicity_model
from logtally.llm.secret_scan import find_secrets, redact
from logtally.llm.shingle_join import link_documents
from logtally.llm.toxicity import toxicity_score
from logtally.session import scratch_dir
from logtally.sources.tables import read_table


def _matched(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of whole documents with found (doc_id, text_hash) rows, nulls included."""
    keys = lambda text_hash: (F.xxhash64("doc_id", text_hash).alias("key"), text_hash.alias("text_hash"))
    rows = docs.select(F.struct("*").alias("row"), *keys(F.xxhash64("text")))
    return rows.join(found.select(*keys(F.col("text_hash"))), ["key", "text_hash"], how)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not call toxic."""
    return docs.where(toxicity_score("text", toxicity_model(spark, sf_dir, docs)) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar documents; repeated rows once."""
    linked = link_documents(docs)
    first = linked.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return _matched(docs, first, "left_semi").dropDuplicates(["key", "text_hash"]).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    found = find_items(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit > 0")
    return _matched(docs, found, "left_anti").select("row.*")


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each credential; n_chars follows the text."""
    found = docs.select(F.struct("*").alias("row"), find_secrets("text").alias("secrets"))
    text = F.when(F.size("secrets") > 0, redact(F.col("row.text"), F.col("secrets")))
    blanked = found.select("row", F.coalesce(text, F.col("row.text")).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return blanked.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids, and whether these decode to the very same bytes.

    Columns that are already called token_ids, n_tokens or decodes are replaced.
    """
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    text, trip = F.coalesce("text", F.lit("")).cast("binary"), round_trip("text", ranks)
    return docs.withColumns(
        {
            "token_ids": trip["ids"],
            "n_tokens": F.size(trip["ids"]).cast("long"),
            "decodes": trip["decoded"] == text,
        }
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("secrets", blank_secrets),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each is written as Parquet for the next one."""
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
