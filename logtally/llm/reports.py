"""Reports of the text operators over a folder of tables: `(spark, tables_dir) -> DataFrame`."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.byte_pair import round_trip
from logtally.llm.clusters import cluster
from logtally.llm.decontamination import find_items
from logtally.llm.language_id import SAMPLE_TEXTS as LANGUAGE_SAMPLE
from logtally.llm.language_id import fit_languages, identify_language
from logtally.llm.line_quality import SAMPLE_TEXTS as QUALITY_SAMPLE
from logtally.llm.line_quality import fit_lines, text_quality
from logtally.llm.main_text import fit_labeller, main_text
from logtally.llm.neighbours import nearest_neighbours
from logtally.llm.samples import labelled_texts
from logtally.llm.secret_scan import KNOWN_SHAPES, find_secrets
from logtally.llm.shingle_join import link_documents
from logtally.llm.spelling import spelling_variants
from logtally.llm.token_counts import count_tokens
from logtally.llm.toxicity import SAMPLE_TEXTS as TOXICITY_SAMPLE
from logtally.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score
from logtally.sources.tables import table_path

#: Texts from this quality on are worth keeping.
GOOD_QUALITY = 0.7
#: The cluster report: components of a vector, steps that one unit is cut into, centroids, moves.
COMPONENTS, STEPS, CENTROIDS, MOVES = 64, 64, 16, 3
#: Runs of letters without and with accents.
LETTERS = re.compile("[A-Za-z\u00C0-\u00FF]+")
ERROR_SPACING = 97
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 200_000
#: Shorter and rarer words are too alike, or too likely errors, to be led anywhere.
LEAST_LETTERS, LEAST_OCCURRENCES = 5, 3
#: Texts with more tokens do not fit the context window that the token report plans for.
CONTEXT_TOKENS = 1024


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file of the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests.

    One row per document: n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded bytes). Null and empty texts have no tokens and the digests
    of empty input.
    """
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    tokens = docs.select("doc_id", round_trip("text", ranks).alias("trip")).select("doc_id", "trip.*")
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it overruns the context window."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens("text", tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts of the known shapes and all spans as text.

    `spans` lists kind:start:end of every finding; base_sha256 digests those of known shape.
    """
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    found = docs.select("doc_id", find_secrets("text").alias("found"))
    known = F.filter("found", lambda s: s["kind"].isin(*KNOWN_SHAPES))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KNOWN_SHAPES],
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the size of its shingle set and the group of similar documents it is in."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    return link_documents(docs).select("doc_id", "n_shingles", "component_id")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the words inside passages of benchmark items, and a digest of the items."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    found = find_items(docs, _table(spark, tables_dir, "benchmark", "item_id", "text"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _fold(folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo the number of folds."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def toxicity_model(spark: SparkSession, tables_dir: str, docs: DataFrame) -> ToxicityModel:
    """A model fitted on labelled documents, without the fold that is held out for judging it."""
    labels = _table(spark, tables_dir, "labels", "doc_id", F.col("toxic").alias("label"))
    return fit_toxicity(labelled_texts(labels.where(_fold(5) != 0), docs, TOXICITY_SAMPLE))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, and whether its label was kept from the model."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    score = toxicity_score("text", toxicity_model(spark, tables_dir, docs))
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document by its text, and whether the models could have seen it."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    labels = _table(spark, tables_dir, "documents", "doc_id", F.col("lang").alias("label"))
    sample = labelled_texts(labels.where(_fold(4) != 2), docs, LANGUAGE_SAMPLE)
    found = identify_language(docs, fit_languages(sample)).alias("found")
    return docs.select("doc_id", (_fold(4) == 2).alias("held_out"), found).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length in code points."""
    pages = _table(spark, tables_dir, "pages", "page_id", "url", "html")
    text = main_text("html", fit_labeller(pages)).alias("text")
    return pages.select("page_id", "url", text).withColumn("n_chars", F.length("text").cast("long"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, searched for among all."""
    vectors = _table(
        spark, tables_dir, "embeddings", F.col("vec_id").alias("id"), F.col("embedding").alias("vector")
    )
    found = nearest_neighbours(vectors, vectors.where("id % 100 = 0"))
    return found.withColumnRenamed("id", "vec_id")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of (doc_id, text) rows with their counts; a word may come several times."""
    counts: Counter[str] = Counter()
    for batch in batches:
        for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
            # Bytes have only A-Z to put into lower case.
            for word, n in Counter(LETTERS.findall((text or "").encode().lower().decode())).items():
                drawn = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
                if drawn % ERROR_SPACING == 0:
                    at = drawn % len(word)
                    word = word[:at] + word[at + 1 :]
                counts[word] += n
            if len(counts) >= COUNTED_WORDS:
                yield pa.record_batch([list(counts), list(counts.values())], ["word", "n"])
                counts.clear()
    if counts:
        yield pa.record_batch([list(counts), list(counts.values())], ["word", "n"])


def word_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The frequent words of all documents, each with the form that it is probably a variant of.

    Words are runs of letters, A-Z in lower case. One in ERROR_SPACING pairs of document and word
    loses a letter, always the same one, so that there are errors to find whatever the texts are.
    """
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    counts = docs.mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return spelling_variants(counts.where((F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_OCCURRENCES)))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings in clusters, with each one's distance and how tight the clusters are.

    Components are rounded down to steps, so that all sums are exact. Embeddings that are null, of
    another length, or hold null or non-finite components are left out. The vectors whose ids have
    the lowest hashes are the first centroids; if there are fewer vectors, all are.
    """
    table = _table(spark, tables_dir, "embeddings", F.col("vec_id").alias("id"), "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS))
    vectors = table.where((F.size("embedding") == COMPONENTS) & finite).select("id", whole.alias("vector"))
    order = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    first = [row.vector for row in vectors.orderBy(order, "vector").limit(CENTROIDS).collect()]
    rows, points, inertia = cluster(vectors, np.array(first, np.int64).reshape(-1, COMPONENTS), MOVES)
    facts = spark.createDataFrame(
        [(n, inertia.get(n, 0), ",".join(map(str, point))) for n, point in enumerate(points.tolist())],
        "cluster int, cluster_inertia long, centroid string",
    )
    return rows.join(F.broadcast(facts), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia",
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), F.sha2("centroid", 256).alias("centroid_sha256"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, and whether its label was kept from the model."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    labels = _table(spark, tables_dir, "labels", "doc_id", F.col("quality").alias("label"))
    model = fit_lines(labelled_texts(labels.where(_fold(4) != 2), docs, QUALITY_SAMPLE))
    scored = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), text_quality(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))
