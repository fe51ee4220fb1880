"""Building conversations from messages that quote each other.

Quoted lines start with one `>` for each level. Lines of one level in a row form a passage, a
blank line ends it. A message replied to stands in the reply one level deeper, with all that it
quotes itself. So every earlier message that wrote a quoted passage is compared at all levels, and
the one that has most of the quoted text is the one replied to. Replies then follow their message,
with quotes taken out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.tables import restored, stored

#: Up to so many messages with a passage in common are compared one by one. Of more, first the earliest
#: is, and the earliest of those that also have the same text around it; then all that may have more.
FEW_WRITERS = 50
_QUOTE = r"^((?:[ \t]*>)+)[ \t]?"
#: The line that mail programs put above a quote.
_ATTRIBUTION = r"(?i)^[ \t]*on .{3,200} wrote:[ \t]*$"


def passages(text: Column) -> Column:
    """The passages of a text in order, as array<struct<level, text>>; level 0 is the author's own.

    Null and empty texts have none. Lines that announce a quote are left out.
    """
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), r"\r?\n", -1), lambda x: ~x.rlike(_ATTRIBUTION))
    signs = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, _QUOTE, 1), "[^>]", ""))
    levelled = F.transform(
        lines, lambda line: F.struct(signs(line).alias("level"), F.regexp_replace(line, _QUOTE, "").alias("text"))
    )
    kind = "array<struct<level:int,text:string>>"
    blank = lambda line: F.trim(line["text"]) == ""

    def add(done: Column, line: Column) -> Column:
        last = F.element_at(done["found"], -1)
        joined = F.struct(last["level"], F.concat_ws("\n", last["text"], line["text"]).alias("text"))
        before = F.slice(done["found"], 1, F.greatest(F.size(done["found"]) - 1, F.lit(0)))
        goes_on = done["open"] & (F.try_element_at(done["found"], F.lit(-1))["level"] == line["level"])
        found = F.when(blank(line), done["found"]).when(
            goes_on, F.concat(before, F.array(joined)).cast(kind)
        ).otherwise(F.concat(done["found"], F.array(line)).cast(kind))
        return F.struct((~blank(line)).alias("open"), found.alias("found"))

    start = F.struct(F.lit(False).alias("open"), F.array().cast(kind).alias("found"))
    return F.aggregate(levelled, start, add, lambda done: done["found"])


def normal_hash(passage: Column) -> Column:
    """A hash that case, signs and line breaks do not change, unless there are only signs."""
    words = F.trim(F.regexp_replace(F.lower(passage), r"[^\p{L}\p{N}]+", " "))
    return F.xxhash64(F.when(words == "", F.trim(passage)).otherwise(words))


def _keys(parts: Column, level: Column) -> Column:
    """What tells who wrote a level: each passage, all of them, and both with the next level."""
    at = lambda n: F.transform(F.filter(parts, lambda p: p["level"] == n), lambda p: p["hash"])
    own, next_ = at(level), at(level + 1)
    alone = F.array_append(own, F.xxhash64(own))
    both = F.transform(alone, lambda key: F.xxhash64(key, next_))
    return F.array_distinct(F.when(F.size(next_) > 0, F.concat(alone, both)).otherwise(alone))


def _votes_among_many(found: DataFrame, asked: DataFrame, crowded: DataFrame) -> DataFrame:
    """Who has how much of quotes that share a passage with many messages: message_id, level, writer, chars.

    `crowded` has message_id, sent, level and `least`, the most text that a compared message had. Of
    messages with the same passages only the earliest counts, and equal quotes are looked up once.
    A message with `least` or more has one of the rarer passages of the quote, as the common ones
    together have less. So messages are found by the rarer ones, and none that could win is missed.
    """
    marks = F.transform("parts", lambda p: F.struct(p["level"].alias("depth"), p["hash"].alias("hash")))
    kinds = found.where("sent IS NOT NULL").groupBy(F.array_sort(F.array_distinct(marks)).alias("marks")).agg(
        F.min(F.struct("sent", "message_id")).alias("writer")
    )
    has = stored(kinds.select("writer", F.inline("marks")))
    part = F.struct((F.col("at") - F.col("level")).alias("depth"), "hash", "chars")
    quotes = crowded.join(asked, "message_id").where("at >= level").groupBy("message_id", "sent", "level", "least").agg(
        F.xxhash64(F.array_sort(F.collect_list(part))).alias("quote"), F.collect_list(part).alias("parts")
    )
    quotes = stored(quotes)
    wanted = quotes.groupBy("quote").agg(F.min("least").alias("least"), F.first("parts").alias("parts"))
    wanted = stored(wanted.select("quote", "least", F.inline("parts")))
    spread = has.groupBy("depth", "hash").agg(F.count("*").alias("writers"))
    order = Window.partitionBy("quote").orderBy(F.desc("writers"), "depth", "hash")
    rarer = wanted.join(spread, ["depth", "hash"]).withColumn("so_far", F.sum("chars").over(order)).where("so_far >= least")
    pairs = rarer.join(has, ["depth", "hash"]).select("quote", "writer").distinct()
    shared = pairs.join(wanted, "quote").join(has, ["writer", "depth", "hash"]).groupBy("quote", "writer").agg(
        F.sum("chars").alias("chars"), F.min("depth").alias("depth")
    )
    best = shared.where("depth = 0").groupBy("quote", "chars").agg(F.min("writer").alias("writer"))
    return quotes.join(best, "quote").where("writer.sent < sent").select("message_id", "level", "writer", "chars")


def reply_links(messages: DataFrame) -> DataFrame:
    """Which earlier message each of (message_id, sent, text) replies to: message_id, parent_id.

    Messages without quotes, or whose quotes nobody is known to have written before, are missing.
    Of messages that have equally much of the quoted text, the earliest counts.
    """
    described = F.transform(
        passages(F.col("text")),
        lambda p: F.struct(p["level"].alias("level"), normal_hash(p["text"]).alias("hash"), F.length(p["text"]).alias("chars")),
    )
    found = stored(messages.select("message_id", "sent", described.alias("parts")))
    levels = F.array_distinct(F.transform("parts", lambda p: p["level"]))
    keyed = found.select("message_id", "sent", "parts", F.explode(levels).alias("level")).select(
        "message_id", "sent", "level", F.explode(_keys(F.col("parts"), F.col("level"))).alias("key")
    )
    written = keyed.where("level = 0").select("key", F.struct("sent", "message_id").alias("writer"))
    known = written.groupBy("key").agg(F.min("writer").alias("first"), F.count("*").alias("writers"))
    quoted = keyed.where("level > 0").join(known, "key").where("first.sent < sent")
    few = known.where(F.col("writers").between(2, FEW_WRITERS)).select("key").join(written, "key")
    columns = ["message_id", "level", "writer"]
    candidates = quoted.withColumnRenamed("first", "writer").select(columns).union(
        quoted.join(few, "key").where("writer.sent < sent").select(columns)
    ).distinct()
    parts = found.select("message_id", F.explode("parts").alias("part")).select("message_id", "part.*")
    parts = parts.groupBy("message_id", "level", "hash").agg(F.max("chars").alias("chars"))
    asked = parts.where("level > 0").withColumnRenamed("level", "at")
    has = parts.select(F.col("message_id").alias("by"), F.col("level").alias("depth"), "hash")
    compared = candidates.join(asked, "message_id").where("at >= level").select(
        *columns, "chars", "hash", F.col("writer.message_id").alias("by"), (F.col("at") - F.col("level")).alias("depth")
    )
    votes = compared.join(has, ["by", "depth", "hash"]).groupBy(columns).agg(F.sum("chars").alias("chars"))
    crowded = quoted.where(F.col("writers") > FEW_WRITERS).select("message_id", "sent", "level").distinct()
    if not crowded.isEmpty():
        votes = stored(votes)
        least = votes.groupBy("message_id").agg(F.max("chars").alias("least"))
        votes = votes.unionByName(_votes_among_many(found, asked, crowded.join(least, "message_id")))
    best = F.min_by("writer.message_id", F.struct(-F.col("chars"), "level", "writer"))
    return votes.groupBy("message_id").agg(best.alias("parent_id"))


def conversations(messages: DataFrame) -> DataFrame:
    """Messages without quotes, placed in conversations.

    `messages` has message_id (unique, not null), sent (any type with an order) and text. Returns
    conversation_id (the message that began it), message_id, parent_id, depth, path and text.
    `path` lists the ids from the first message to this one; ordered by it, each message is
    followed by the replies to it. A message that only quotes has an empty text.
    """
    messages = messages.where("message_id IS NOT NULL")
    own = F.filter(passages(F.col("text")), lambda p: p["level"] == 0)
    texts = messages.select("message_id", F.array_join(F.transform(own, lambda p: p["text"]), "\n\n").alias("text"))
    links = stored(reply_links(messages))
    placed = messages.select("message_id").join(links, "message_id", "left").select(
        "message_id", "parent_id", F.col("parent_id").alias("above"), F.array("message_id").alias("path")
    )
    while True:  # each round doubles how far up a path reaches
        placed = restored(placed)
        if placed.where("above IS NOT NULL").isEmpty():
            break
        upper = placed.select(F.col("message_id").alias("above"), F.col("above").alias("next"), F.col("path").alias("before"))
        placed = placed.join(upper, "above", "left").select(
            "message_id", "parent_id", F.col("next").alias("above"),
            F.when(F.col("before").isNull(), F.col("path")).otherwise(F.concat("before", "path")).alias("path"),
        )
    return placed.join(texts, "message_id").select(
        F.col("path")[0].alias("conversation_id"), "message_id", "parent_id",
        (F.size("path") - 1).alias("depth"), "path", "text",
    )
