"""Spelling variants, line quality and clusters against plain versions on small rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtally.llm.clusters import Centroids, cluster
from logtally.llm.line_quality import LineModel, fit_lines, line_features, text_quality
from logtally.llm.spelling import spelling_variants


def _one_edit(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    less = {a + b[1:] for a, b in cuts if b}
    changed = {a + c + b[1:] for a, b in cuts if b for c in letters}
    return (less | changed | {a + c + b for a, b in cuts for c in letters}) - {word}


def test_spelling_variants(spark):
    draw, letters = random.Random(5), "abcdé"
    counts = {"".join(draw.choices(letters, k=draw.randint(1, 7))): draw.randint(1, 60) for _ in range(700)}
    counts |= {"x" * 30_000: 9, "x" * 30_001: 3, "": 2}
    near = {w: _one_edit(w, letters) & set(counts) for w in counts if len(w) < 100}
    near |= {"x" * 30_000: {"x" * 30_001}, "x" * 30_001: {"x" * 30_000}}
    forms = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w.encode()), default=None)
        if best is not None and counts[best] >= 2 * n:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    rows = [(w, n, "x") for w, n in counts.items()] + [(None, 5, "x")]
    words = spark.createDataFrame(rows, "word string, n long, other string")
    found = spelling_variants(words).collect()
    assert len(found) == len(counts)
    for row in found:
        form = forms.get(row.word)
        want = (counts[row.word], form, root(row.word), len(near[row.word]), counts.get(form))
        assert (row.n, row.form, row.root, row.n_near, row.form_n) == want


def test_spelling_of_repeated_rows_and_no_rows(spark):
    words = spark.createDataFrame([("spelling", 3), ("spelling", 3), ("speling", 3), ("speling", None)], "word string, n int")
    assert {(r.word, r.n, r.form) for r in spelling_variants(words).collect()} == {
        ("spelling", 6, None), ("speling", 3, "spelling")
    }
    assert spelling_variants(words.limit(0)).isEmpty()


def test_line_labels_match_all_labellings():
    draw = np.random.default_rng(0)
    model = LineModel(draw.normal(size=3), draw.normal(size=(2, 2)))
    rows, sizes = draw.normal(size=(12, 3)), np.array([1, 5, 2, 4])
    single, pairs = model.marginals(rows, sizes)
    for start, size in zip(np.cumsum(sizes) - sizes, sizes):
        logits = rows[start : start + size] @ model.weights
        labellings = np.array(list(itertools.product((0, 1), repeat=size)))
        switches = model.switches[labellings[:, :-1], labellings[:, 1:]].sum(axis=1)
        weights = np.exp(labellings @ logits + switches)
        weights /= weights.sum()
        assert single[1, start : start + size] == pytest.approx(weights @ labellings)
        for i in range(1, size):
            both = (labellings[:, i - 1] == 0) & (labellings[:, i] == 1)
            assert pairs[0, 1, start + i] == pytest.approx(weights[both].sum())


def _prose(draw, lines):
    words = ["stone", "river", "walks", "to", "the", "green", "of", "seldom", "lamp"]
    return "\n".join(" ".join(draw.choices(words, k=12)).capitalize() + "." for _ in range(lines))


def test_text_quality(spark):
    draw = random.Random(4)
    junk = lambda lines: "\n".join(" | ".join(draw.choices(["BUY", "NOW!!", "$$$", "click"], k=9)) for _ in range(lines))
    texts = [(1, _prose(draw, i % 7 + 1)) for i in range(80)] + [(0, junk(i % 7 + 1)) for i in range(80)]
    model = fit_lines(spark.createDataFrame(texts[::2], "label int, text string"))
    odd = [None, "", " \n\n ", "\x00", "a" * 300_000, "\n".join("ab" * 50_000)]
    held_out = texts[1::2] + [(None, t) for t in odd]
    docs = spark.createDataFrame(held_out, "label int, text string").coalesce(1)
    scores = [r.score for r in docs.select(text_quality(F.col("text"), model).alias("score")).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert scores[80:82] == pytest.approx(scores[81:83])
    assert all((s >= 0.7) == (label == 1) for s, (label, _) in zip(scores[:80], held_out))
    # A text's score does not depend on those around it.
    assert scores[:80] == pytest.approx([model.qualities([t])[0] for _, t in held_out[:80]])
    mixed = model.qualities([_prose(draw, 10) + "\n" + junk(10)])[0]
    assert 0.2 < mixed < 0.8


def test_quality_without_labels(spark):
    model = fit_lines(spark.createDataFrame([(1, "Some text.")], "label int, text string"))
    assert model.qualities(["Some text.", None]) == pytest.approx([0.5, 0.5])


def test_line_features_see_neighbours():
    rows, lengths = line_features("One line.\n\nAnother  one\nlast!")
    assert lengths.tolist() == [9, 12, 5] and len(rows) == 3
    width = (rows.shape[1] - 3) // 3
    assert (rows[1, width : 2 * width] == rows[0, :width]).all() and (rows[1, 2 * width : -3] == rows[2, :width]).all()


def test_nearest_centroid_by_sorted_lists():
    draw = np.random.default_rng(1)
    for size, count in ((1, 1), (2, 9), (8, 16), (64, 16)):
        points, vectors = draw.integers(-4, 5, (count, size)), draw.integers(-6, 7, (300, size))
        distances = ((vectors[:, None] - points) ** 2).sum(axis=2)
        found, least = Centroids(points).nearest(vectors)
        assert (found == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()


def test_clusters(spark):
    draw = np.random.default_rng(2)
    vectors = draw.integers(-50, 50, (200, 5))
    vectors[:9] = vectors[0]
    points = vectors[[0, 0, 20, 30]]  # at first, the second gets no vectors
    rows = [(i, v, "x") for i, v in enumerate(vectors.tolist())]
    odd = [(900, None, "x"), (901, [1, 2], "x"), (902, [1, 2, None, 4, 5], "x")]
    table = spark.createDataFrame(rows + odd, "id long, vector array<int>, cluster string").repartition(3)
    found, centroids, inertia = cluster(table, points, 3)
    want = points.copy()
    for step in range(4):
        distances = ((vectors[:, None] - want) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for k in set(nearest.tolist()) if step < 3 else ():
            want[k] = vectors[nearest == k].sum(axis=0) // (nearest == k).sum()
    assert (centroids == want).all() and set(inertia) == set(nearest.tolist())
    assert sum(inertia.values()) == distances.min(axis=1).sum()
    got = {r.id: (r.cluster, r.distance) for r in found.collect()}
    assert got == {i: (k, d) for i, (k, d) in enumerate(zip(nearest, distances.min(axis=1)))}


def test_clusters_of_nothing(spark):
    empty = spark.createDataFrame([], "id long, vector array<long>")
    found, _, inertia = cluster(empty, np.zeros((0, 3), np.int64), 2)
    assert found.isEmpty() and inertia == {}
