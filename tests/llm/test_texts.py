"""Secrets, toxicity, language, page text, neighbours and quotations on small rows.

All credentials, chat turns and pages here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtally.llm import neighbours
from logtally.llm.language_id import fit_languages, identify_language
from logtally.llm.main_text import PATH_FEATURES, SHAPE_FEATURES, block_features, fit_labeller, leaf_blocks, main_text
from logtally.llm.neighbours import nearest_neighbours
from logtally.llm.quotations import conversations, reply_links
from logtally.llm.secret_scan import find_secrets, highest_entropy, redact
from logtally.llm.toxicity import SCORE_BYTES, fit_toxicity, toxicity_score


def test_secrets(spark):
    key = "AKIA" + "Q7" * 8  # made up
    random_text = "x9Kq2LmZ7vRt4WpB8sYd3NfG6hJc"  # made up
    texts = [
        None, "", "é token = abcdef12 end", "secret:token:abcdefgh", f"{key} and {'0a' * 12}",
        f"see {random_text} here", "averyveryverylongwordwithoutanysecret", "password: 'short'", "a" * 100_000,
    ]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    found = rows.select("id", "text", find_secrets("text").alias("s")).select(
        "id", F.expr("transform(s, x -> concat_ws(':', x.kind, x.start, x.end))").alias("spans"),
        redact(F.col("text"), F.col("s")).alias("clean"),
    )
    got = {r.id: (r.spans, r.clean) for r in found.collect()}
    assert [got[i][0] for i in range(8)] == [
        [], [], ["assign:2:18"], [], ["access:0:20", "hex:25:49"], ["random_text:4:32"], [], []
    ]
    assert got[2][1] == "é [REDACTED] end" and got[4][1] == "[REDACTED] and [REDACTED]"
    assert got[8][0] == ["hex:0:100000"]


def test_known_shapes_against_patterns(spark):
    """Thousands of findings in one text, and repeated rows, as Python's own patterns find them."""
    draw = random.Random(7)
    parts = [  # made up
        "token=abc1234", "Secret : 'xy'", 'api_key="A1b2C3d4"', "passwd:=no", "password=token=abcdef", "plain words",
        "AKIA" + "Z9" * 8, "AKIA" + "Z9" * 7, "0a" * 12, "0a" * 11, "é\U0001f600", "AKIAAKIA" + "Q" * 20, "\n",
    ]
    texts = [draw.choice(["", " ", ";"]).join(draw.choices(parts, k=k)) for k in (1, 3, 9, 127, 128, 129, 400, 5000)]
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    expected = {}
    for text in texts:
        found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        expected[text] = sorted(found)
    rows = spark.createDataFrame([(t,) for t in texts * 2], "text string")
    known = F.filter(find_secrets("text"), lambda s: s["place"] < 3)
    got = rows.select("text", known.alias("s")).select("text", "s", redact(F.col("text"), F.col("s")).alias("clean")).collect()
    assert len(got) == 2 * len(texts)
    for row in got:
        assert [(s.start, s.place, s.end) for s in row.s] == expected[row.text]
        clean, at = "", 0
        for start, _, end in expected[row.text]:
            if start >= at:
                clean += row.text[at:start] + "[REDACTED]"
            at = max(at, end)
        assert row.clean == clean + row.text[at:]


def test_random_letters_are_no_words(spark):
    texts = {
        "xKqLmZvRtWpBsYdNfGhJ": 1,  # made up
        "Averyveryverylongwordwithoutanysecret": 0, "Science/Technology/Society": 0, "MAXIMUM_CONNECTION_LIMIT": 0,
        "xKqLmZvRtWExamplepBsYdNfGhJ": 0,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert dict(rows.select("text", F.size(find_secrets("text"))).collect()) == texts


def test_window_entropy(spark):
    draw, letters = random.Random(1), "abcdefgh"
    texts = ["".join(draw.choice(letters) for _ in range(n)) for n in (5, 20, 21, 60)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    entropy = lambda w: -sum(n / 20 * math.log2(n / 20) for n in Counter(w).values())
    for row in rows.select("text", highest_entropy(F.col("text"), letters).alias("h")).collect():
        windows = [row.text[i : i + 20] for i in range(len(row.text) - 19)]
        assert row.h == pytest.approx(max(map(entropy, windows), default=0), abs=1e-9)


def _sentences(draw, words, count):
    return [" ".join(draw.choice(words) for _ in range(60)) for _ in range(count)]


def test_toxicity(spark):
    draw = random.Random(2)
    plain = ["".join(draw.choice("aeioubdglmnrst") for _ in range(6)) for _ in range(300)]
    clean, base = _sentences(draw, plain, 200), _sentences(draw, plain, 200)
    bad = [f"{t[:100]} zorky {t[100:]} Blurgh!" for t in base]  # invented insults
    sample = [(0, t) for t in clean[:150]] + [(1, t) for t in bad[:150]] + [(1, None)]
    model = fit_toxicity(spark.createDataFrame(sample, "label int, text string"))
    rows = [(0, t) for t in clean[150:]] + [(1, t) for t in bad[150:]] + [(0, None), (0, "")]
    docs = spark.createDataFrame(rows, "label int, text string")
    scored = docs.select("label", toxicity_score("text", model).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == (r.label == 1) for r in scored]) >= 0.98
    nothing = fit_toxicity(docs.limit(0))
    assert docs.where(toxicity_score("text", nothing) >= 0.5).isEmpty()


def test_toxic_passage_at_any_place(spark):
    draw = random.Random(2)
    plain = ["".join(draw.choice("aeioubdglmnrst") for _ in range(6)) for _ in range(300)]
    passage = "zorky blurgh snarfle"  # invented insults
    clean = _sentences(draw, plain, 100)
    sample = [(0, t) for t in clean] + [(1, f"{t} {passage}") for t in _sentences(draw, plain, 100)]
    model = fit_toxicity(spark.createDataFrame(sample, "label int, text string"))
    words = clean[0].split()
    texts = [" ".join([*words[:at], passage, *words[at:]]) for at in range(16, len(words) - 16)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    scores = np.array([r.score for r in docs.select(toxicity_score("text", model).alias("score")).collect()])
    saved = SCORE_BYTES * np.log(scores / (1 - scores))
    assert np.ptp(saved) < 12  # a word cut off would cost more


def test_language(spark):
    draw = random.Random(3)
    words = {"xx": ["kala", "mato", "lika", "tamo"], "yy": ["schrü", "gelt", "wurch", "zent"]}
    sample = [(k, t) for k, w in words.items() for t in _sentences(draw, w, 30)]
    models = fit_languages(spark.createDataFrame(sample, "label string, text string"))
    rows = [("xx", "Mato kala lika"), ("yy", "gelt, wurch"), ("und", None), ("und", "12 ."), ("und", "")]
    docs = spark.createDataFrame(rows, "want string, text string")
    for row in docs.select("want", identify_language(docs, models).alias("found")).collect():
        assert row.found.lang == row.want and 0 <= row.found.score <= 1


def test_language_does_not_depend_on_other_texts(spark):
    draw = random.Random(3)
    words = {"xx": ["kala", "mato", "lika", "tamo"], "yy": ["schrü", "gelt", "wurch", "zent"]}
    sample = [(k, t) for k, w in words.items() for t in _sentences(draw, w, 30)]
    models = fit_languages(spark.createDataFrame(sample, "label string, text string"))
    texts = [draw.choice(words["xx"] + words["yy"])[: draw.randint(1, 5)] for _ in range(200)] + ["", "x" * 300_000]
    draw.shuffle(texts)
    together = models.predict(texts)
    alone = [models.predict([t]) for t in texts]
    assert together[0] == [names[0] for names, _, _ in alone]
    assert together[1] == pytest.approx([scores[0] for _, scores, _ in alone])


def test_pages_without_closing_tags():
    body = "<body><article><h1>Title</h1><p>Text one.<p>Text two.</article>"
    blocks = leaf_blocks(f"<html><head><title>t</title><meta charset=x></head>{body}")
    assert [t for _, t in blocks] == ["Title", "Text one.", "Text two."]
    assert leaf_blocks(f"<html><head><title>t</title><meta charset=x>{body}") == blocks


@pytest.mark.parametrize("piece", ["<a ", "<div>x", "<div></p>", "<a '", '<a "x>', "<!", "<script ", "<", "</div", "<b>"])
def test_long_broken_pages_take_one_pass(piece):
    started = time.process_time()
    leaf_blocks(piece * (1_000_000 // len(piece)))
    leaf_blocks("<div>" * 100_000 + "</div>" * 100_000)
    assert time.process_time() - started < 10


def test_page_text(spark):
    page = (
        "<html><head><title>t</title><script>var a='<p>';</script></head><body><nav><a>Home</a></nav>"
        "<article><h1>Head &amp; line {i}</h1><p>First  part,\n number {i}.<p>Second <b>bold</b> part.</article>"
        "<footer>&copy; someone</footer></body></html>"
    )
    assert [t for _, t in leaf_blocks("a <i>b</i><br>c<!-- d --> &lt;")] == ["a b", "c <"]
    rows = [(i, page.replace("{i}", str(i))) for i in range(60)] + [(60, None), (61, "")]
    pages = spark.createDataFrame(rows, "id long, html string")
    found = dict(pages.select("id", main_text("html", fit_labeller(pages))).collect())
    assert found[60] == found[61] == ""
    right = [found[i] == f"Head & line {i}\n\nFirst part, number {i}.\n\nSecond bold part." for i in range(60)]
    assert np.mean(right) >= 0.95


def test_long_blocks_are_judged_whole():
    start = "word " * 100
    one, other = (block_features([(("p.",), start + end)]) for end in ("and so on", "yes! no! why? who?"))
    assert (one[0, PATH_FEATURES:-SHAPE_FEATURES] != other[0, PATH_FEATURES:-SHAPE_FEATURES]).any()
    assert one[0, -SHAPE_FEATURES + 1] == 0 < other[0, -SHAPE_FEATURES + 1]


@pytest.mark.parametrize("scale", [1e6, 1e-9, 1e60])
def test_neighbours_of_vectors_of_any_size(spark, scale):
    vectors = np.random.default_rng(7).normal(size=(101, 8)) * scale
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "id long, vector array<double>")
    found = nearest_neighbours(rows, rows.where("id = 0")).orderBy("rank").collect()
    distances = np.sqrt(((vectors / scale - vectors[0] / scale) ** 2).sum(axis=1))
    assert [r.id for r in found] == np.argsort(distances)[1:11].tolist()
    assert [r.score / scale for r in found] == pytest.approx(np.sort(distances)[1:11])


def test_few_and_no_neighbours(spark):
    rows = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 3.0]), (2, [1.0, 2.0])], "id long, vector array<double>")
    found = nearest_neighbours(rows, rows.where("id = 0")).orderBy("rank").collect()
    assert [(r.rank, r.id, r.score) for r in found] == [(1, 2, 0.0), (2, 1, 1.0)]
    assert nearest_neighbours(rows.limit(0), rows).isEmpty()


def test_neighbours(spark):
    draw = np.random.default_rng(4)
    points = draw.normal(size=(600, 8)).round(3)
    points[300:340] = points[7]  # copies
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (1000, [0.0] * 8), (1100, [float("nan")] * 8), (1200, [1.0]), (1300, [None] * 8)]
    vectors = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    found = nearest_neighbours(vectors, vectors.where("id % 100 = 0")).collect()
    hits = 0
    for query in range(0, 600, 100):
        apart = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        apart[query] = np.inf
        nearest = np.lexsort((np.arange(600), apart))[:10].tolist()
        own = sorted((r.rank, r.id) for r in found if r.query_id == query)
        hits += len({i for _, i in own} & set(nearest))
    assert hits >= 57 and {r.query_id for r in found} == set(range(0, 600, 100))


def test_graph_is_refined_until_it_is_stable(spark, monkeypatch):
    """From random edges, three rounds would not reach the nearest nodes."""
    draw, size = np.random.default_rng(8), 3000
    points = draw.normal(size=(size, 4)).astype(np.float32)
    nodes = spark.createDataFrame([(i, p.tobytes()) for i, p in enumerate(points)], "node long, code binary")
    apart = np.sqrt(((points[:, None].astype(np.float32) - points) ** 2).sum(axis=2))
    np.fill_diagonal(apart, np.inf)
    edges = [(i, int(j), float(apart[i, j])) for i in range(size) for j in draw.choice(size, 10, replace=False) if i != j]
    first = spark.createDataFrame(edges, "node long, other long, distance float")
    monkeypatch.setattr(neighbours, "DEGREE", 10)
    monkeypatch.setattr(neighbours, "_first_graph", lambda nodes, total: first)
    found = {(r.node, r.other) for r in neighbours.neighbour_graph(nodes).collect()}
    nearest = np.argsort(apart, axis=1)[:, :10]
    assert np.mean([(i, j) in found for i in range(size) for j in nearest[i].tolist()]) >= 0.95


def test_size_estimates_do_not_grow_with_the_rounds(spark):
    points = np.random.default_rng(6).normal(size=(1500, 8)).astype(np.float32)
    nodes = spark.createDataFrame([(i, p.tobytes()) for i, p in enumerate(points)], "node long, code binary")
    graph = neighbours.neighbour_graph(nodes)
    assert graph._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**30


def test_conversations(spark):
    first, second = "Shall we meet on Tuesday then?", "Tuesday suits me very well."
    rows = [
        (1, 1, first), (2, 2, f"{second}\n\nOn Monday A wrote:\n> Shall we meet\n> on Tuesday then?"),
        (3, 3, f"Good, see you there.\n> {second}\n>\n> > {first}"), (4, 4, f"I cannot come.\n> {first}"),
        (5, 5, None), (6, 6, ""), (7, 7, "> Nobody ever wrote this line."),
    ]
    found = conversations(spark.createDataFrame(rows, "message_id long, sent long, text string"))
    got = {r.message_id: (r.conversation_id, r.parent_id, r.text) for r in found.collect()}
    assert got == {
        1: (1, None, first), 2: (1, 1, second), 3: (1, 2, "Good, see you there."), 4: (1, 1, "I cannot come."),
        5: (5, None, ""), 6: (6, None, ""), 7: (7, None, ""),
    }


def test_replies_to_short_and_shared_turns(spark):
    opening, yes = "Shall we meet on Tuesday then?", "Yes, do it."  # made-up turns
    rows = []
    for talk, other in ((10, "Tuesday suits me well."), (20, "No, I am away all week.")):
        turns = [opening, other, yes, f"Done, number {talk}."]
        for i, turn in enumerate(turns):
            quotes = [f"{'> ' * k}{turns[i - k]}" for k in (1, 2) if i >= k]
            rows.append((talk + i, i, "\n\n".join([turn, *quotes])))
    found = conversations(spark.createDataFrame(rows, "message_id long, sent long, text string"))
    parents = {r.message_id: r.parent_id for r in found.collect()}
    # The second turns quote only the opening, which both talks have word for word.
    assert parents == {10: None, 11: 10, 12: 11, 13: 12, 20: None, 21: 10, 22: 21, 23: 22}


def test_reply_to_one_of_many_that_wrote_the_same(spark):
    greeting, closing = "Hello to all of you.", "See you soon."  # made-up messages
    rows = [(i, i, greeting if i % 2 else closing) for i in range(1, 141)]
    rows += [(i, i, f"{greeting}\n\n{closing}\n\nThis is part {i}.") for i in range(200, 260)]
    rows.append((300, 300, f"Thanks.\n\n> {greeting}\n\n> {closing}"))
    rows.append((301, 301, f"Fine.\n\n> {greeting}\n\n> {closing}\n\n> This is part 230."))
    rows.append((302, 302, f"Good.\n\n> {closing}"))
    links = reply_links(spark.createDataFrame(rows, "message_id long, sent long, text string"))
    assert dict(links.collect()) == {300: 200, 301: 230, 302: 2}
