"""Key formats of the offset and counter stores, and parsing of their text values.

Three layouts keep the same facts:

* key-value offsets: key ``<group>:<topic>:<partition>``, value the next offset in decimal;
* node-tree offsets: path ``/consumers/<group>/offsets/<topic>/<partition>``, data the same;
* counters: key ``<prefix><word>`` (default prefix ``wordcount:``), value the total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of key-value offset keys.
KV_SEPARATOR = ":"
# Node-tree path of consumer offsets: /consumers/<group>/offsets/<topic>/<partition>. Patterns end
# in \z, not $, since $ also matches before a final line break.
ZK_OFFSETS_PATH_PATTERN = r"^/consumers/([^/]+)/offsets/([^/]+)/([0-9]{1,9})\z"
# A partition written as one to nine ASCII digits (fits an int).
PARTITION_DIGITS_PATTERN = r"^[0-9]{1,9}\z"
# A stored number written as ASCII digits only.
DIGITS_PATTERN = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_partition_text(c: Column | str) -> Column:
    """True when text is one to nine ASCII digits."""
    return F.coalesce(F.regexp_like(_col(c), F.lit(PARTITION_DIGITS_PATTERN)), F.lit(False))


def digits_to_long(c: Column | str) -> Column:
    """Text of ASCII digits only as a 64-bit integer; null for anything else or overflow.

    White space, signs, fractions and non-ASCII digits make the value null rather than
    failing, so a report can show the bad entry.
    """
    t = _col(c)
    return F.when(F.regexp_like(t, F.lit(DIGITS_PATTERN)), t.try_cast("bigint"))


def strict_long(c: Column | str) -> Column:
    """Text as a 64-bit integer, failing the query on anything that is not a decimal integer.

    Jobs use this on the offsets they start from and on the counters they add to: a corrupt stored
    number must stop the job, not silently reset it.
    """
    t = _col(c)
    return F.when(
        F.regexp_like(t, F.lit(DIGITS_PATTERN)), t.cast("bigint")
    ).otherwise(F.raise_error(F.concat(F.lit("corrupt stored number: "), F.coalesce(t, F.lit("null")))))


def kv_offset_key(group: Column | str, topic: Column | str, partition: Column | str) -> Column:
    """``<group>:<topic>:<partition>`` with the partition in decimal."""
    return F.concat_ws(
        KV_SEPARATOR, _col(group), _col(topic), _col(partition).cast("string")
    )


def zk_offset_path(group: Column | str, topic: Column | str, partition: Column | str) -> Column:
    """``/consumers/<group>/offsets/<topic>/<partition>``."""
    return F.concat(
        F.lit("/consumers/"), _col(group), F.lit("/offsets/"), _col(topic), F.lit("/"),
        _col(partition).cast("string"),
    )


def counter_key(prefix: Column | str, word: Column | str) -> Column:
    """The counter key: the prefix followed by the word verbatim (the empty word gives the prefix)."""
    return F.concat(_col(prefix), _col(word))


def decimal_text(c: Column | str) -> Column:
    """A long in decimal without sign, padding or fraction."""
    return _col(c).cast("bigint").cast("string")
