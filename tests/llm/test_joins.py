"""Similar documents and benchmark passages against brute force."""

from __future__ import annotations

import random
import re

from conftest import data_dir

from logtally.llm import shingle_join
from logtally.llm.decontamination import find_items
from logtally.llm.shingle_join import link_documents

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_groups(rows):
    """Set size and smallest reachable id of each (id, text) row, by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if one and other and 100 * len(one & other) >= 80 * len(one | other) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    return sorted(
        (i, len(s), min(rows[k][0] for k in range(len(rows)) if group[k] == g))
        for (i, _), s, g in zip(rows, sets, group)
    )


def test_groups_of_near_copies(spark):
    """Chains of edits, exact copies, very short, empty and null texts, and texts of one long word."""
    draw = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    base = [draw.choice(words) for _ in range(120)]
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "One TWO"), (6, "x" * 3_000_000)]
    for i in range(10, 60):
        copy = list(base)
        for _ in range(draw.randrange(6)):
            copy[draw.randrange(len(copy))] = draw.choice(words)
        rows.append((i, " ".join(copy)))
        base = copy if i % 3 == 0 else base
    rows += [(i, " ".join(draw.choice(words) for _ in range(40))) for i in range(60, 80)] + [rows[10]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = link_documents(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found)) == brute_groups(rows)
    assert link_documents(docs.limit(0)).collect() == []


def test_groups_in_divided_blocks(spark, monkeypatch):
    """Texts a little below the threshold, in a block that is searched in several parts."""
    monkeypatch.setattr(shingle_join, "PART_SHINGLES", 400)
    base, rows = [f"w{i}" for i in range(100)], [(0, " ".join(f"w{i}" for i in range(100)))]
    for part in range(10):
        for kind in "xy":
            text = list(base)
            text[10 * part : 10 * part + 10] = [f"{kind}{part}-{i}" for i in range(10)]
            # Both have the replaced part in common, so other texts lack shingles that are shared.
            rows += [(len(rows), " ".join(text)), (len(rows) + 1, " ".join(text[:-1] + [f"{kind}{part}"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = link_documents(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found)) == brute_groups(rows)


def test_item_passages(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    pattern, windows = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", {}
    for row in items.collect():
        words = re.findall(pattern, (row.text or "").translate(FOLD))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(row.item_id))
    expected = []
    for row in docs.collect():
        words, hit, found = re.findall(pattern, (row.text or "").translate(FOLD)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (window := tuple(words[i : i + size])) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[window]
        expected.append((row.doc_id, len(words), len(hit), sorted(found)))
    got = find_items(docs, items).select("doc_id", "n_words", "n_hit", "item_ids").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert find_items(docs, items.limit(0)).where("n_hit > 0").isEmpty()
