"""Finding texts whose sets of word shingles overlap, by T-occurrence search.

Two texts are linked when the Jaccard similarity of their shingle sets reaches a threshold. The
search inverts the sets into lists, by shingle, of the sets that hold it. Lists of one set can
link nothing and go first; with them go the sets that have too few shingles left. What remains
is brought together in blocks: the shingles of a set are ordered from rare to frequent, and it goes
to the block of the smallest set on each of the few lists of its prefix. So linked sets always
meet, and passages that many texts share bring few others together. Within a block, the lists of a query are split
as DivideSkip does: the short ones are merged by a heap, and the sets that occur often enough are
looked up in the long ones by binary search.

Equal sets count once, whatever the number of texts that have them. Links within a group of near
copies are not all listed: a few sets of each block are searched for first, and only sets which
that leaves apart are searched for in turn.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.tables import connected, stored
from logtally.llm.wordhash import WordHasher, run_hashes

SHINGLE_WORDS = 5
#: Least Jaccard similarity of linked texts, in percent.
LEAST_PERCENT = 80
#: Shingles that one task inverts at a time.
BUCKET_SHINGLES = 1_500_000
#: Shingles that a task gathers before it deals them out.
GATHERED_SHINGLES = 1_000_000
#: Sets of a block searched for first.
FIRST_QUERIES = 8
#: Shingles that one search inverts at a time; larger blocks are cut into parts.
PART_SHINGLES = 1_000_000
#: Steps of the order by frequency for each doubling.
FREQUENCY_STEPS = 16
#: Weight of a binary search against a heap step, for the choice of long lists.
PROBE_WEIGHT = 0.01

_WORDS = WordHasher(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
_PACKED = "bucket int, sets binary, sizes binary, counts binary, shingles binary"
_NARROW, _WIDE = 5, 8


def shingle_sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per group of texts: set ids, set sizes, and the sorted distinct shingles of each in turn.

    A text of fewer words than a shingle has one shingle of all of them. Shingles are 52-bit
    hashes; a set id is a 64-bit hash of the set, 0 for the empty one.
    """
    for _, counts, words in _WORDS.groups(texts):
        owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
        runs = run_hashes(words, SHINGLE_WORDS)
        whole = owner[: len(runs)] == owner[len(owner) - len(runs) :]
        keys = [owner[: len(runs)][whole] << np.uint64(52) | runs[whole] >> np.uint64(12)]
        starts = np.cumsum(counts) - counts
        for i in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
            run = run_hashes(words[starts[i] : starts[i] + counts[i]], int(counts[i]))
            keys.append(np.uint64(i) << np.uint64(52) | run >> np.uint64(12))
        found = np.sort(np.concatenate(keys))
        found = found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found
        sizes = np.bincount((found >> np.uint64(52)).astype(np.int64), minlength=len(counts))
        shingles = found & np.uint64((1 << 52) - 1)
        spread = run_hashes(shingles, 1)
        totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread, dtype=np.uint64)])
        ends = np.cumsum(sizes)
        ids = run_hashes(totals[ends] - totals[ends - sizes] + sizes.astype(np.uint64), 1)
        yield np.where(sizes > 0, ids, np.uint64(0)), sizes, shingles


def describe_set(text: Column | str) -> Column:
    """struct<set_id long, size long> of a text column; the id is 0 and the size 0 without words."""

    @F.arrow_udf(returnType="struct<set_id:long,size:long>")
    def describe(texts: pa.Array) -> pa.Array:
        parts = [(ids, sizes) for ids, sizes, _ in shingle_sets(texts)]
        ids = np.concatenate([p[0] for p in parts]).view(np.int64) if parts else []
        sizes = np.concatenate([p[1] for p in parts]) if parts else []
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64())], ["set_id", "size"]
        )

    return describe(text)


def _pack(bucket, sets, sizes, shingles, width: int) -> dict:
    """One row of shingles grouped by set, each set's id and size written once."""
    first = np.concatenate([[True], sets[1:] != sets[:-1]])
    at = np.flatnonzero(first)
    counts = np.diff(np.append(at, len(sets)))
    cut = np.ascontiguousarray(shingles).view(np.uint8).reshape(-1, 8)[:, :width]
    return {
        "bucket": int(bucket), "sets": sets[at].tobytes(), "shingles": cut.tobytes(),
        "sizes": sizes[at].astype(np.uint32).tobytes(), "counts": counts.astype(np.uint32).tobytes(),
    }


def _unpack(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Set id, set size and shingle of each entry of the packed rows."""
    whole = lambda name: b"".join(table[name].to_pylist())
    counts = np.frombuffer(whole("counts"), np.uint32)
    cut = np.frombuffer(whole("shingles"), np.uint8).reshape(-1, width)
    shingles = np.zeros((len(cut), 8), np.uint8)
    shingles[:, :width] = cut
    return (
        np.repeat(np.frombuffer(whole("sets"), np.uint64), counts),
        np.repeat(np.frombuffer(whole("sizes"), np.uint32), counts),
        shingles.view(np.uint64).ravel(),
    )


def _dealt(buckets, sets, sizes, shingles, width: int) -> Iterator[pa.RecordBatch]:
    """Packed rows, one for each bucket, of entries that are in order of their sets."""
    if not len(sets):
        return
    order = np.argsort(buckets, kind="stable")
    buckets, sets, sizes, shingles = buckets[order], sets[order], sizes[order], shingles[order]
    at = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]]))
    rows = [
        _pack(buckets[a], sets[a:b], sizes[a:b], shingles[a:b], width)
        for a, b in zip(at, np.append(at[1:], len(buckets)))
    ]
    yield from pa.Table.from_pylist(rows, _arrow_schema()).to_batches()


def _arrow_schema() -> pa.Schema:
    binary = [(n, pa.binary()) for n in ("sets", "sizes", "counts", "shingles")]
    return pa.schema([("bucket", pa.int32()), *binary])


def shared_shingles(docs: DataFrame, buckets: int) -> DataFrame:
    """Sets of which enough shingles occur in other sets: set_id, size, shingles (those, rarest first).

    The upper bits of a shingle tell how frequent it is, so that plain order puts rare ones first.
    A link needs LEAST_PERCENT of a set in the other one, so sets with fewer shared shingles have
    no link. A shingle met twice by one task is known to be shared; only one set with it is sent
    to where its list is made, so a list has at most as many entries as there are such tasks.
    """
    known = np.uint64(1 << 39)

    def gather(batches):
        held, total = [], 0
        for batch in batches:
            for ids, sizes, shingles in shingle_sets(batch.column(0)):
                held.append((np.repeat(ids, sizes), np.repeat(sizes, sizes), shingles))
                total += len(shingles)
                if total >= GATHERED_SHINGLES:
                    yield from deal(held)
                    held, total = [], 0
        if held:
            yield from deal(held)

    def deal(held):
        sets, sizes, shingles = (np.concatenate([h[i] for h in held]) for i in range(3))
        order = np.lexsort((shingles, sets))
        sets, sizes, shingles = sets[order], sizes[order], shingles[order]
        new = np.ones(len(sets), bool)
        new[1:] = (sets[1:] != sets[:-1]) | (shingles[1:] != shingles[:-1])
        sets, sizes, shingles = sets[new], sizes[new], shingles[new]
        order = np.argsort(shingles, kind="stable")
        ordered = shingles[order]
        first = np.ones(len(sets), bool)
        first[1:] = ordered[1:] != ordered[:-1]
        last = np.append(first[1:], True)[: len(first)]
        sent, repeated = np.zeros(len(sets), bool), np.zeros(len(sets), bool)
        sent[order], repeated[order] = first, ~(first & last)
        bucket = (shingles % np.uint64(buckets)).astype(np.int32)
        value = shingles // np.uint64(buckets) & (known - np.uint64(1))
        marked = value | np.where(repeated, known, np.uint64(0))
        yield from _dealt(bucket[sent], sets[sent], sizes[sent], marked[sent], _NARROW)
        # Shared for sure: these pass the next step unread, in rows with a negative bucket.
        yield from _dealt(-1 - bucket[repeated], sets[repeated], sizes[repeated], value[repeated], _NARROW)

    def invert(key, table):
        bucket = np.uint64(key[0].as_py())
        passed = table.filter(pa.compute.less(table["bucket"], 0))
        sets, sizes, marked = _unpack(table.filter(pa.compute.greater_equal(table["bucket"], 0)), _NARROW)
        value, sure = marked & (known - np.uint64(1)), marked >= known
        order = np.argsort(value, kind="stable")
        sets, sizes, value, sure = sets[order], sizes[order], value[order], sure[order]
        if len(value):
            at = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]]))
            several = np.minimum.reduceat(sets, at) != np.maximum.reduceat(sets, at)
            several |= np.maximum.reduceat(sure, at)
            keep = np.repeat(several, np.diff(np.append(at, len(value)))) & ~sure
            sets, sizes, value = sets[keep], sizes[keep], value[keep]
        more = _unpack(passed, _NARROW)
        sets, sizes, value = (np.concatenate(x) for x in zip((sets, sizes, value), more))
        _, at, counts = np.unique(value, return_inverse=True, return_counts=True)
        frequency = np.ceil(np.log2(counts) * FREQUENCY_STEPS).astype(np.uint64)[at]
        shingles = frequency << np.uint64(52) | value * np.uint64(buckets) + bucket
        order = np.argsort(sets, kind="stable")
        sets, sizes, shingles = sets[order], sizes[order], shingles[order]
        yield from _dealt((sets % np.uint64(buckets)).astype(np.int32), sets, sizes, shingles, _WIDE)

    def regroup(key, table):
        sets, sizes, shingles = _unpack(table, _WIDE)
        order = np.lexsort((shingles, sets))
        sets, sizes, shingles = sets[order], sizes[order], shingles[order]
        new = np.ones(len(sets), bool)
        new[1:] = (sets[1:] != sets[:-1]) | (shingles[1:] != shingles[:-1])
        sets, sizes, shingles = sets[new], sizes[new], shingles[new]
        at = np.flatnonzero(np.concatenate([[True], sets[1:] != sets[:-1]]))
        counts = np.diff(np.append(at, len(sets)))
        enough = 100 * counts >= LEAST_PERCENT * sizes[at].astype(np.int64)
        kept = np.repeat(enough, counts)
        ends = np.concatenate([[0], np.cumsum(counts[enough])]).astype(np.int32)
        return pa.table({
            "set_id": sets[at][enough].view(np.int64),
            "size": sizes[at][enough].astype(np.int64),
            "shingles": pa.ListArray.from_arrays(ends, shingles[kept].view(np.int64)),
        })

    list_of = F.when(F.col("bucket") < 0, -1 - F.col("bucket")).otherwise(F.col("bucket"))
    lists = docs.select("text").mapInArrow(gather, _PACKED).withColumn("list", list_of)
    inverted = lists.groupBy("list").applyInArrow(_as_table(invert), _PACKED)
    return inverted.groupBy("bucket").applyInArrow(
        regroup, "set_id long, size long, shingles array<long>"
    )


def _as_table(function):
    """For a function that yields batches: one that returns them as a table."""

    def whole(key, table):
        return pa.Table.from_batches(function(key, table), _arrow_schema())

    return whole


class InvertedLists:
    """Lists, by shingle, of the sets of a block that hold it."""

    def __init__(self, sizes: list[int], sets: list[np.ndarray]) -> None:
        self.sizes, self.sets = sizes, sets
        shingles = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.argsort(shingles, kind="stable")
        self.keys, starts = np.unique(shingles[order], return_index=True)
        self.starts, self.owners = np.append(starts, len(order)), owner[order].tolist()

    def search(self, query: np.ndarray, size: int) -> list[int]:
        """Places of the sets linked with a query set that has `size` shingles in all."""
        at = np.searchsorted(self.keys, query)
        inside = at < len(self.keys)
        at, query = at[inside], query[inside]
        at = at[self.keys[at] == query]
        lists = sorted((self.owners[self.starts[i] : self.starts[i + 1]] for i in at), key=len)
        least = ceil(LEAST_PERCENT * size / 100)
        if len(lists) < least:
            return []
        n_long = min(least - 1, int(least / (PROBE_WEIGHT * log2(len(lists[-1]) + 1) + 1)))
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
        found = []
        for place, overlap in Counter(heapq.merge(*short)).items():
            if overlap < least - n_long:
                continue
            # Enough for the Jaccard threshold: I >= t / (1 + t) * (|A| + |B|).
            enough = LEAST_PERCENT * (size + self.sizes[place]) / (100 + LEAST_PERCENT)
            for left, entries in zip(range(n_long, 0, -1), long):
                if overlap + left < enough:
                    break
                i = bisect_left(entries, place)
                overlap += i < len(entries) and entries[i] == place
            if (100 + LEAST_PERCENT) * overlap >= LEAST_PERCENT * (size + self.sizes[place]):
                found.append(place)
        return found


def search_blocks(members: DataFrame, queries: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between the queries and the members of each block.

    Rows are (block, set_id, n), n being the shingles of the set. Large blocks are cut into parts,
    and their queries go to every part.
    """
    cut = members.groupBy("block").agg(F.ceil(F.sum("n") / PART_SHINGLES).alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1).cast("long"))
    held = members.join(cut, "block", "left").select(
        "block", "set_id", "n", F.pmod(F.xxhash64("set_id"), parts).alias("part"), F.lit(False).alias("asked")
    )
    asked = queries.join(cut, "block", "left").select(
        "block", "set_id", "n", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"), F.lit(True).alias("asked")
    )
    placed = stored(held.union(asked))
    bundles = max(1, ceil((placed.agg(F.sum("n")).first()[0] or 0) / PART_SHINGLES))
    rows = placed.drop("n").join(sets, "set_id")
    bundle = F.pmod(F.xxhash64("block", "part"), F.lit(bundles))

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("part", "ascending"), ("set_id", "ascending")])
        blocks, parts_ = table["block"].to_numpy(), table["part"].to_numpy()
        ids, sizes, asked_ = table["set_id"].to_numpy(), table["size"].to_numpy(), table["asked"].to_numpy(zero_copy_only=False)
        shingles = table["shingles"].combine_chunks()
        ends, values = shingles.offsets.to_numpy(), shingles.values.to_numpy()
        cuts = np.flatnonzero((blocks[1:] != blocks[:-1]) | (parts_[1:] != parts_[:-1])) + 1
        links = []
        for rows_ in np.split(np.arange(len(ids)), cuts):
            inside = [i for i in rows_ if not asked_[i]]
            if not inside:
                continue
            lists = InvertedLists([int(sizes[i]) for i in inside], [values[ends[i] : ends[i + 1]] for i in inside])
            for q in (i for i in rows_ if asked_[i]):
                near = lists.search(values[ends[q] : ends[q + 1]], int(sizes[q]))
                links += [(ids[q], ids[inside[p]]) for p in near if ids[inside[p]] != ids[q]]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return rows.withColumn("bundle", bundle).groupBy("bundle").applyInArrow(search, "a long, b long")


def set_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that join all linked sets to the same groups as all their links would."""
    needed = F.ceil(F.col("size") * LEAST_PERCENT / 100)
    prefix = F.slice("shingles", 1, (F.size("shingles") - needed + 1).cast("int"))
    entries = sets.select("set_id", F.size("shingles").alias("n"), F.explode(prefix).alias("shingle"))
    lists = entries.groupBy("shingle").agg(F.min("set_id").alias("block"), F.max("set_id").alias("high"))
    met = entries.join(lists.where("block < high"), "shingle").select("block", "set_id", "n")
    members = stored(met.distinct())
    rank = F.row_number().over(Window.partitionBy("block").orderBy("set_id"))
    first = members.withColumn("rank", rank).where(F.col("rank") <= FIRST_QUERIES).drop("rank")
    links = stored(search_blocks(members, first, sets))
    groups = connected(links).select(F.col("node").alias("set_id"), "label")
    placed = stored(
        members.join(groups, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    )
    shares = placed.groupBy("block", "label").count()
    main = shares.groupBy("block").agg(
        F.max_by("label", "count").alias("main"), F.count("*").alias("groups"), F.sum("count").alias("sets")
    ).where((F.col("groups") > 1) & (F.col("sets") > FIRST_QUERIES))
    apart = placed.join(main.select("block", "main"), "block")
    rest = search_blocks(
        apart.select("block", "set_id", "n"), apart.where("label <> main").select("block", "set_id", "n"), sets
    )
    return links.union(rest)


def link_documents(docs: DataFrame) -> DataFrame:
    """Per row of (doc_id, text): doc_id, text_hash, n_shingles and component_id.

    component_id is the smallest doc_id among the rows that links reach, the row itself included.
    Rows without words are linked with nothing. Null ids count as larger than any other; text_hash
    is xxhash64 of the text, to tell rows that share an id. Repeated rows come back repeated.
    """
    described = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), describe_set("text").alias("set")
    )
    rows = stored(described.select("doc_id", "text_hash", "set.set_id", "set.size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    sets = stored(shared_shingles(docs, max(1, ceil(total / BUCKET_SHINGLES))))
    labels = connected(set_links(sets)).select(F.col("node").alias("set_id"), "label")
    lowest = rows.where("size > 0").groupBy("set_id").agg(F.min("doc_id").alias("low"))
    lowest = lowest.join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    reached = lowest.groupBy("label").agg(F.min("low").alias("component_id"))
    known = lowest.join(reached, "label").select("set_id", "component_id")
    return rows.join(known, "set_id", "left").select(
        "doc_id", "text_hash", F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )
