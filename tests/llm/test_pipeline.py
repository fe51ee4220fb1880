"""What each stage of the document pipeline keeps and changes, on small tables with odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string, key string, text_hash string, secrets string"
STAGE = dict(STAGES)
WORDS = [a + b + c for a in ("ba", "de", "fi", "go") for b in ("lu", "ma", "ne") for c in ("ro", "sit", "tun")]
#: Invented words that stand for insults.
INSULTS = "zorky blurgh snarfle"


def _text(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choices(WORDS, k=words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with labels and benchmark items that the test makes up."""
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, i % 2) for i in range(1000, 1200)] + [(None, 1), (1000, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [("a", _text(7, 12)), ("b", None), ("c", "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _docs(spark, texts):
    rows = [(i, t, None, "s", len(t or ""), "r", "k", "h", None) for i, t in texts]
    return spark.createDataFrame(rows, COLUMNS)


ODD = [(1, None), (2, ""), (3, _text(3)), (3, _text(3)), (None, _text(4)), (None, None)]


def _apply(spark, stage, texts, tables):
    docs = _docs(spark, texts)
    kept = STAGE[stage](spark, docs, tables)
    assert kept.columns[: len(docs.columns)] == docs.columns
    assert STAGE[stage](spark, docs.limit(0), tables).isEmpty()
    return kept


def _rows(kept):
    return sorted(((r.doc_id, r.text) for r in kept.select("doc_id", "text").collect()), key=str)


def test_toxic_documents_go(spark, tables):
    labelled = [(i, _text(i) + (f" {INSULTS}" if i % 2 else "")) for i in range(1000, 1200)]
    kept = _apply(spark, "toxicity", labelled + ODD, tables)
    clean = [(i, t) for i, t in labelled if i % 2 == 0]
    assert _rows(kept) == sorted(clean + ODD, key=str)


def test_one_near_copy_stays(spark, tables):
    copy = _text(3, 300)
    near = copy.rsplit(" ", 1)[0] + " other"
    kept = _apply(spark, "near copies", [*ODD, (9, near), (8, copy), (10, copy)], tables)
    once = [(1, None), (2, ""), (3, _text(3)), (None, _text(4)), (None, None), (8, copy)]
    assert _rows(kept) == sorted(once, key=str)


def test_benchmark_passages_go(spark, tables):
    tainted = f"{_text(5)} {_text(7, 12)} {_text(6)}"
    kept = _apply(spark, "benchmark passages", [*ODD, (9, tainted), (None, tainted)], tables)
    assert _rows(kept) == sorted(ODD, key=str)


def test_secrets_are_blanked(spark, tables):
    kept = _apply(spark, "secrets", [*ODD, (9, "see token=abc1234 here")], tables)  # made up
    assert _rows(kept) == sorted([*ODD, (9, "see [REDACTED] here")], key=str)
    assert kept.where("doc_id = 9").first().n_chars == len("see [REDACTED] here")


def test_tokens_decode(spark, tables):
    kept = _apply(spark, "tokens", [*ODD, (9, "é \U0001f600  x")], tables)
    assert _rows(kept) == sorted([*ODD, (9, "é \U0001f600  x")], key=str)
    assert kept.where("NOT decodes OR n_tokens <> size(token_ids)").isEmpty()
    assert kept.where(F.coalesce("text", F.lit("")) == "").where("n_tokens > 0").isEmpty()
