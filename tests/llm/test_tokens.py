"""Token ids and counts against the public tokenizer libraries, on every odd text and by chance."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpus_pipeline import to_tokens
from logtally.llm.byte_pair import BytePairCodec, decode_tokens, encode_text, load_ranks, round_trip
from logtally.llm.reports import byte_pair_round_trip
from logtally.llm.splitting import SPLIT_PATTERN
from logtally.llm.token_counts import TokenCounter, count_tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
RANKS, VOCABULARY = f"{FOLDER}/byte_bpe_multi_50k.tiktoken", f"{FOLDER}/byte_bpe_50k.json"
ODD = [None, "", " ", "a  b \n c", "\n \n x ", "word, word.", "<|endoftext|> it's", "é漢😀ß", "x" * 5000, "ab" * 3000]


@pytest.fixture(scope="module")
def libraries():
    tiktoken, tokenizers = pytest.importorskip("tiktoken"), pytest.importorskip("tokenizers")
    ranks = load_ranks(RANKS)
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    counted = tokenizers.Tokenizer.from_file(VOCABULARY)
    return plain.encode_ordinary, lambda t: len(counted.encode(t, add_special_tokens=False).ids), BytePairCodec(ranks)


@settings(max_examples=300, deadline=None)
@given(parts=st.lists(st.sampled_from([*"ab '.,!\n\t é漢1", " the", "tion", "<|endoftext|>"]), max_size=60))
def test_any_text(libraries, parts):
    text = "".join(parts)
    ids, count, codec = libraries
    found = codec.encode(text).tolist()
    assert found == ids(text)
    assert codec.decode(found) == text.encode()
    assert TEXT_COUNTER.count(text) == count(text)


TEXT_COUNTER = TokenCounter.from_file(VOCABULARY) if FOLDER else None


def test_columns(spark, libraries):
    ids, count, _ = libraries
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    rows = docs.select("text", encode_text("text", RANKS).alias("ids"), count_tokens("text", VOCABULARY).alias("n"))
    for row in rows.withColumn("decoded", decode_tokens("ids", RANKS)).collect():
        text = row.text or ""
        assert (row.ids, row.n, bytes(row.decoded)) == (ids(text), count(text), text.encode())
    assert docs.limit(0).select(encode_text("text", RANKS)).collect() == []


def test_round_trip_equals_encoding_and_decoding(spark):
    docs = spark.createDataFrame([(t,) for t in ODD], "text string")
    apart = docs.select(encode_text("text", RANKS).alias("ids")).select("ids", decode_tokens("ids", RANKS))
    assert docs.select(round_trip("text", RANKS).alias("trip")).select("trip.*").collect() == apart.collect()


def test_each_text_is_encoded_once(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for made in byte_pair_round_trip(spark, str(tmp_path)), to_tokens(spark, docs, str(tmp_path)):
        plan = made._jdf.queryExecution().executedPlan().toString()
        step = next(line for line in plan.splitlines() if "ArrowEvalPython" in line)
        assert (plan.count("ArrowEvalPython"), step.count("(text#")) == (1, 1)
