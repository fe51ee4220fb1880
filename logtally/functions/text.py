"""Column expressions for record bodies: UTF-8 repair, the tokenizer and size measures.

All of them are built-in Spark expressions, so they run inside whole-stage code generation and
never ship rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# U+FFFD REPLACEMENT CHARACTER, inserted once per maximal ill-formed UTF-8 subsequence.
REPLACEMENT_CHAR = "�"
# The UTF-8 encoding of U+FFFD (EF BF BD) viewed byte-for-byte as ISO-8859-1 text.
REPLACEMENT_BYTES_LATIN1 = "ï¿½"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Bytes to text, each maximal ill-formed subsequence replaced by one U+FFFD.

    This is Unicode's recommended practice (and what a JVM ``StringDecoder`` produces): the
    bytes 61 FF 62 give ``a\\ufffdb`` and a truncated multi-byte sequence at the end gives a
    single U+FFFD. Valid text passes unchanged (no trimming, normalisation or BOM removal)
    and null stays null.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def is_valid_utf8(c: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (null for null)."""
    return F.is_valid_utf8(_col(c).cast("string"))


def replacement_count(c: Column | str) -> Column:
    """Number of U+FFFD that decoding inserts into the bytes ``c``.

    Counts the U+FFFD of the decoded text and subtracts the ones that were already present as
    valid EF BF BD sequences. EF is never a continuation byte, so every EF BF BD of the input
    decodes to a genuine U+FFFD and the difference is exactly the number of repairs.
    """
    raw = _col(c)
    decoded = decode_utf8(raw)
    in_output = F.length(decoded) - F.length(F.replace(decoded, F.lit(REPLACEMENT_CHAR), F.lit("")))
    latin1 = F.decode(raw, "ISO-8859-1")
    already = (
        F.length(latin1) - F.length(F.replace(latin1, F.lit(REPLACEMENT_BYTES_LATIN1), F.lit("")))
    ) / F.lit(3)
    return (in_output - already).cast("bigint")


def tokenize(text: Column | str) -> Column:
    """Split text into words the way Java's ``String.split(" ")`` does.

    Only U+0020 separates words. Leading and interior empty tokens are kept, trailing empty
    tokens are dropped, an empty text is one empty token, and an all-space or null text gives
    no tokens. Tabs, newlines and other Unicode spaces are part of words, and case and
    punctuation are kept. Spark's own ``split`` keeps trailing empty tokens, hence the
    right-trim of spaces first.
    """
    t = _col(text)
    trimmed = F.rtrim(t)
    return (
        F.when(t.isNull(), F.array().cast("array<string>"))
        .when(t == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def token_count(text: Column | str) -> Column:
    """Number of tokens ``tokenize`` yields; 0 for null or all-space text."""
    return F.size(tokenize(text)).cast("bigint")


def word_counts(text: Column | str) -> Column:
    """The distinct words of ``tokenize`` with their numbers, as ``array<struct<word, n>>``.

    Words are sorted, so equal ones form runs; a run's length is the distance to the next one.
    """
    bind = lambda value, use: F.transform(F.array(value), use)[0]  # evaluates a value once for many uses

    def runs(words: Column) -> Column:
        begins = F.transform(words, lambda w, i: F.when((i == 0) | (w != F.get(words, i - 1)), i))
        size = lambda starts, k, at: F.coalesce(F.get(starts, k + 1), F.size(words)) - at
        counted = lambda starts: F.transform(
            starts,
            lambda at, k: F.struct(F.get(words, at).alias("word"), size(starts, k, at).cast("bigint").alias("n")),
        )
        return bind(F.array_compact(begins), counted)

    return bind(F.sort_array(tokenize(text)), runs)


def byte_length(c: Column | str) -> Column:
    """Byte length of a binary or string value, 0 for null."""
    return F.coalesce(F.octet_length(_col(c)), F.lit(0)).cast("bigint")


def is_blank(text: Column | str) -> Column:
    """True for text of one or more U+0020 and nothing else."""
    t = _col(text)
    return (F.length(t) > 0) & (F.rtrim(t) == F.lit(""))
