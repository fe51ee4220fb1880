"""Finding passages of benchmark items in documents, by a prefix-filtered join of shingles.

An item is cut into windows of consecutive words. Each window is known by its shingles; a
document that holds the window holds all of them, so it is enough to join on the one that is
rarest among the documents. Candidates must leave room for the whole window before and after the
shingle, and are then compared with it word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.tables import stored
from logtally.llm.wordhash import WordHasher, run_hashes

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Bits of the map of item shingles that every task gets: 2 MB, however many items there are.
MAP_BITS = 1 << 24
#: Bits that one row of Spark's bitmap aggregation holds.
_ROW_BITS = 1 << 15

_WORDS = WordHasher(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80)
_WINDOWS = "item_id {kind}, words array<long>, shingles array<long>"
_HIT = "struct<at:int,shingle:long,around:array<long>>"


def item_windows(items: DataFrame) -> DataFrame:
    """The windows of (item_id, text) rows: item_id, words and shingles, as hashes.

    An item of fewer words than a window is one window; one without words has none.
    """
    kind = dict(items.dtypes)["item_id"]

    def cut(batches):
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0), batch.column(1)):
                words = _WORDS.hashes((text.as_py() or "").encode())
                size = min(len(words), WINDOW_WORDS)
                for at in range(len(words) - size + 1 if size else 0):
                    window = words[at : at + size]
                    shingles = run_hashes(window, min(size, SHINGLE_WORDS))
                    rows.append((item.as_py(), window.view(np.int64), shingles.view(np.int64)))
            columns = zip(*rows) if rows else ((), (), ())
            kinds = batch.schema.field(0).type, pa.list_(pa.int64()), pa.list_(pa.int64())
            arrays = [pa.array(list(c), k) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays(arrays, ["item_id", "words", "shingles"])

    return items.select("item_id", "text").mapInArrow(cut, _WINDOWS.format(kind=kind))


def shingle_map(windows: DataFrame) -> np.ndarray:
    """A map of MAP_BITS bits in which the bit of every window shingle is set."""
    shingles = windows.select(F.explode("shingles").alias("shingle"))
    bits = shingles.select(F.pmod("shingle", F.lit(MAP_BITS)).alias("bit"))
    rows = bits.groupBy(F.floor(F.col("bit") / _ROW_BITS).alias("row"))
    filled = rows.agg(F.bitmap_construct_agg(F.pmod("bit", F.lit(_ROW_BITS))).alias("bits"))
    found = np.zeros((MAP_BITS // _ROW_BITS, _ROW_BITS // 8), np.uint8)
    for row, bits in filled.collect():  # MAP_BITS / _ROW_BITS rows at most
        found[row] = np.frombuffer(bits, np.uint8)
    return found.ravel()


def _shingle_hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Per document its number of words, and where item shingles stand with the words around them."""
    shared = docs.sparkSession.sparkContext.broadcast(shingle_map(windows))

    @F.arrow_udf(returnType=f"struct<n_words:long,hits:array<{_HIT}>>")
    def find(texts: pa.Array) -> pa.Array:
        bits, n_words, n_hits, columns = shared.value, [], [], ([], [], [])
        side = WINDOW_WORDS - 1
        for _, counts, words in _WORDS.groups(texts):
            ends = np.cumsum(counts)
            owner = np.repeat(np.arange(len(counts)), counts)
            hit_at, hit_key = [], []
            for length in range(1, SHINGLE_WORDS + 1):
                runs = run_hashes(words, length)
                bit = runs & np.uint64(MAP_BITS - 1)
                on = bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1
                at = np.flatnonzero(on)
                at = at[owner[at] == owner[at + length - 1]]
                hit_at.append(at)
                hit_key.append(runs[at])
            at, key = np.concatenate(hit_at), np.concatenate(hit_key)
            order = np.argsort(at, kind="stable")
            at, key = at[order], key[order]
            places = at[:, None] + np.arange(-side, side + 1)
            starts = (ends - counts)[owner[at]]
            inside = (places >= starts[:, None]) & (places < ends[owner[at]][:, None])
            padded = np.where(inside, places, 0)
            around = np.where(inside, words[padded], np.uint64(0)) if len(at) else np.zeros((0, 2 * side + 1), np.uint64)
            n_words.append(counts)
            n_hits.append(np.bincount(owner[at], minlength=len(counts)))
            for column, values in zip(columns, (at - starts, key, around)):
                column.append(values)
        if not n_words:
            return pa.array([], pa.struct([("n_words", pa.int64()), ("hits", pa.list_(_hit_type()))]))
        at, key, around = map(np.concatenate, columns)
        offsets = np.arange(len(at) + 1, dtype=np.int32) * around.shape[1]
        lists = pa.ListArray.from_arrays(offsets, around.ravel().view(np.int64))
        hits = pa.StructArray.from_arrays(
            [pa.array(at.astype(np.int32)), pa.array(key.view(np.int64)), lists], fields=list(_hit_type())
        )
        ends = np.concatenate([[0], np.cumsum(np.concatenate(n_hits))]).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(n_words).astype(np.int64)), pa.ListArray.from_arrays(ends, hits)],
            ["n_words", "hits"],
        )

    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), find("text").alias("found"))
    return found.select("doc_id", "text_hash", "found.*")


def _hit_type() -> pa.DataType:
    return pa.struct([("at", pa.int32()), ("shingle", pa.int64()), ("around", pa.list_(pa.int64()))])


def _covered(spans):
    """How many words a sorted array of (start, end) spans covers."""
    start = F.struct(F.lit(0).alias("done"), F.lit(0).cast("long").alias("words"))

    def add(total, span):
        new = F.greatest(span["end"] - F.greatest(span["start"], total["done"]), F.lit(0))
        return F.struct(
            F.greatest(total["done"], span["end"]).alias("done"), (total["words"] + new).alias("words")
        )

    return F.aggregate(spans, start, add, lambda total: total["words"])


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per row of docs (doc_id, text): doc_id, text_hash, n_words, n_hit and item_ids.

    n_hit counts the words inside any occurrence of a window of an item, item_ids lists the items
    with such windows, as sorted strings. Texts without words, and null ones, have no hits; with
    no items, no document has any. Repeated rows come back repeated; text_hash is xxhash64 of the
    text, to tell rows that share an id.
    """
    windows = stored(item_windows(items))
    rows = stored(_shingle_hits(docs, windows)).withColumn("row", F.monotonically_increasing_id())
    hits = rows.where(F.size("hits") > 0).select("row", "n_words", F.explode("hits").alias("hit")).select(
        "row", "n_words", "hit.*"
    )
    rarity = hits.groupBy("shingle").count()
    ranked = windows.select("item_id", "words", F.posexplode("shingles").alias("offset", "shingle"))
    rarest = (
        ranked.join(rarity, "shingle", "left")
        .groupBy("item_id", "words")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset")).alias("by"))
        .where("by.count > 0")
        .select("item_id", "words", F.size("words").alias("size"), "by.shingle", "by.offset")
    )
    start = F.col("at") - F.col("offset")
    fits = (start >= 0) & (start + F.col("size") <= F.col("n_words"))
    same = F.slice("around", WINDOW_WORDS - F.col("offset"), F.col("size")) == F.col("words")
    met = hits.join(rarest, "shingle").where(fits & same)
    spans = F.struct(start.alias("start"), (start + F.col("size")).alias("end"))
    by_row = met.groupBy("row").agg(
        _covered(F.array_sort(F.collect_set(spans))).alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"),
    )
    return rows.drop("hits").join(by_row, "row", "left").select(
        "doc_id", "text_hash", "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
