"""Plain-Python versions of the reports, for checking the Spark plans row for row.

They read the Parquet tables with pyarrow and loop over rows; they are meant for small
tables only.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq


def java_split(text: str | None) -> list[str]:
    """Java's ``String.split(" ")``: trailing empty strings removed, "" gives [""]."""
    if text is None:
        return []
    if text == "":
        return [""]
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def decode(raw) -> str | None:
    return None if raw is None else bytes(raw).decode("utf-8", "replace")


def replacements(raw: bytes) -> int:
    """U+FFFD that decoding inserts, counted by decoding piece by piece."""
    text = bytes(raw).decode("utf-8", "replace")
    return text.count("�") - bytes(raw).count(b"\xef\xbf\xbd")


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def records(rows: list[dict]) -> dict[tuple, dict]:
    """One row per (topic, partition, offset) with ``first_batch_id`` and ``deliveries``."""
    out: dict[tuple, dict] = {}
    for r in rows:
        k = (r["topic"], r["partition"], r["offset"])
        if k not in out:
            out[k] = dict(r, first_batch_id=r["batch_id"], deliveries=1)
        else:
            deliveries = out[k]["deliveries"] + 1
            if r["batch_id"] < out[k]["first_batch_id"]:
                out[k] = dict(r, first_batch_id=r["batch_id"])
            out[k]["deliveries"] = deliveries
    return out


def tokens(row: dict) -> list[str]:
    return java_split(decode(row["value"]))


def batch_counts(rows):
    c = Counter()
    for r in rows:
        for w in tokens(r):
            c[(r["batch_id"], r["topic"], w)] += 1
    return {k + (v,) for k, v in c.items()}


def partition_counts(rows):
    c = Counter()
    for r in rows:
        for w in tokens(r):
            c[(r["batch_id"], r["topic"], r["partition"], w)] += 1
    return {k + (v,) for k, v in c.items()}


def message_counts(rows):
    c = Counter()
    for k, r in records(rows).items():
        for w in tokens(r):
            c[k + (w,)] += 1
    return {k + (v,) for k, v in c.items()}


def word_totals_by_topic(rows):
    c = Counter()
    for k, r in records(rows).items():
        for w in tokens(r):
            c[(k[0], w)] += 1
    return {k + (v,) for k, v in c.items()}


def ranked(items, group, order_key, limit):
    """items: tuples; group(t) -> group key; order_key(t) -> sort key."""
    groups = defaultdict(list)
    for t in items:
        groups[group(t)].append(t)
    out = []
    for g, ts in groups.items():
        for i, t in enumerate(sorted(ts, key=order_key)[:limit], start=1):
            out.append((g, i, t))
    return out


def utf8_key(word: str) -> bytes:
    return word.encode("utf-8", "surrogatepass")


def distinct_words_per_batch(rows):
    seen = defaultdict(set)
    n = Counter()
    for r in rows:
        k = (r["batch_id"], r["topic"])
        seen[k]
        for w in tokens(r):
            seen[k].add(w)
            n[k] += 1
    return {k + (len(v), n[k]) for k, v in seen.items()}


def running_updates(rows):
    """(topic, batch_id, word, total) for the batches where a word occurs."""
    per = batch_counts(rows)
    by_word = defaultdict(list)
    for b, t, w, n in per:
        by_word[(t, w)].append((b, n))
    out = set()
    for (t, w), lst in by_word.items():
        total = 0
        for b, n in sorted(lst):
            total += n
            out.add((t, b, w, total))
    return out


def running_snapshots(rows):
    per = batch_counts(rows)
    batches = defaultdict(set)
    for r in rows:
        batches[r["topic"]].add(r["batch_id"])
    by_word = defaultdict(dict)
    for b, t, w, n in per:
        by_word[(t, w)][b] = n
    out = set()
    for (t, w), counts in by_word.items():
        first = min(counts)
        total = 0
        for b in sorted(batches[t]):
            total += counts.get(b, 0)
            if b >= first:
                out.add((t, b, w, total))
    return out


def vocabulary_growth(rows):
    first = {}
    for r in sorted(rows, key=lambda r: r["batch_id"]):
        for w in tokens(r):
            first.setdefault((r["topic"], w), r["batch_id"])
    new = Counter((t, b) for (t, _), b in first.items())
    present = sorted({(r["topic"], r["batch_id"]) for r in rows})
    out, running = set(), Counter()
    for t, b in present:
        running[t] += new[(t, b)]
        out.add((t, b, new[(t, b)], running[t]))
    return out
