"""Finding credentials in texts with built-in expressions only.

Two kinds of findings: strings of a known shape, and strings that look random. For the latter,
each run of characters of one class is a candidate; a window slides over it, the counts of the
characters in it are updated by the one that enters and the one that leaves, and so is the sum
that their Shannon entropy follows from. A candidate is a finding when some window reaches the
entropy of its class. Candidates on the allow list never count.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGNMENT = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: Shortest value that counts as assigned.
ASSIGNED_CHARS = 6
# A greedy run of at least so many characters is the whole run, so the length stands in the pattern.
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"

#: Characters of a window over a candidate; shorter candidates are not judged.
WINDOW = 20
#: Findings of a text that are handled together.
BLOCK = 128


@dataclass(frozen=True)
class CharacterClass:
    """Characters a candidate consists of, and the bits per character that tell a random one."""

    kind: str
    characters: str
    least_entropy: float


CLASSES = (
    CharacterClass("random_hex", "0123456789ABCDEF", 3.0),
    CharacterClass(
        "random_text",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-",
        3.8,
    ),
)
#: Words, also several joined by signs; plain numbers and times; counting and alphabet runs.
#: Case tells words from random letters: only the first letter of a word, or all in a joined name, are capitals.
ALLOWED = (
    r"^([A-Z]?[a-z]+([-_/+]+[A-Z]?[a-z]+)*|[A-Z]+([-_/+]+[A-Z]+)+|[0-9_/+-]+"
    r"|(?i:.*(0123456789|abcdefghij).*|.*example.*))$"
)

KNOWN_SHAPES = ("assign", "access", "hex")
KINDS = (*KNOWN_SHAPES, *(c.kind for c in CLASSES))
SPAN = "struct<start:int,place:int,end:int,kind:string>"


def _let(value: Column, use) -> Column:
    """`use(value)` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _blocks(values: Column) -> Column:
    """An array cut into arrays of BLOCK entries; an empty one gives one empty block."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK))
    return F.transform(starts, lambda at: F.slice(values, at, BLOCK))


def running_before(values: Column, combine) -> Column:
    """What `combine` makes of all entries before each one of an array<int>, beginning with 0.

    Results are gathered in blocks, so no long list is copied for each entry.
    """
    full = lambda done: F.size(done["block"]) >= BLOCK
    add = lambda done, x: F.struct(
        F.when(full(done), F.array_append(done["blocks"], done["block"])).otherwise(done["blocks"]).alias("blocks"),
        F.when(full(done), F.array(done["last"])).otherwise(F.array_append(done["block"], done["last"])).alias("block"),
        combine(done["last"], x).alias("last"),
    )
    start = F.struct(
        F.array().cast("array<array<int>>").alias("blocks"),
        F.array().cast("array<int>").alias("block"),
        F.lit(0).alias("last"),
    )
    return F.aggregate(values, start, add, lambda done: F.flatten(F.array_append(done["blocks"], done["block"])))


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches of a pattern, with the matched strings.

    The text between the matches comes from one split; places follow from the lengths of both.
    """
    place = KINDS.index(kind)
    sized = lambda found: F.zip_with(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)),
        found,
        lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("chars"), match.alias("match")),
    )
    span = lambda m, before: F.struct(
        (before + m["gap"]).alias("start"),
        F.lit(place).alias("place"),
        (before + m["gap"] + m["chars"]).alias("end"),
        F.lit(kind).alias("kind"),
        m["match"].alias("match"),
    )
    lengths = lambda matches: F.transform(matches, lambda m: m["gap"] + m["chars"])
    placed = lambda matches: F.zip_with(
        matches, running_before(lengths(matches), lambda a, b: a + b), span
    )
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string,match:string>>")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return _let(found, lambda found: F.when(F.size(found) == 0, none).otherwise(_let(sized(found), placed)))


def highest_entropy(candidate: Column, characters: str, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any window over a string.

    With n of a character in a window of w, the entropy is log2(w) - sum(n * log2(n)) / w; one
    step changes two of the counts and their terms. Strings shorter than the window give 0.
    """
    terms = F.array(*[F.lit(n * log2(n) if n else 0.0) for n in range(window + 2)])
    place = lambda at: F.call_function("locate", candidate.substr(at, F.lit(1)), F.lit(characters))
    term = lambda count: F.element_at(terms, count + 1)

    def change(counts: Column, total: Column, at: Column, by: int) -> Column:
        count = F.element_at(counts, at)
        changed = F.transform(counts, lambda n, i: F.when(i == at - 1, n + by).otherwise(n))
        return F.struct(
            changed.alias("counts"), (total + term(count + by) - term(count)).alias("total")
        )

    def step(state: Column, at: Column) -> Column:
        entered = change(state["now"]["counts"], state["now"]["total"], place(at), 1)
        full = F.when(
            at > window, change(entered["counts"], entered["total"], place(at - window), -1)
        ).otherwise(entered)
        return F.struct(
            full.alias("now"),
            F.when(at >= window, F.least(state["least"], full["total"]))
            .otherwise(state["least"])
            .alias("least"),
        )

    start = F.struct(
        F.struct(
            F.array_repeat(F.lit(0), len(characters)).alias("counts"), F.lit(0.0).alias("total")
        ).alias("now"),
        F.lit(window * log2(window)).alias("least"),
    )
    places = F.sequence(F.lit(1), F.greatest(F.length(candidate), F.lit(1)))
    return F.aggregate(places, start, step, lambda s: F.lit(log2(window)) - s["least"] / window)


def find_secrets(text: Column | str) -> Column:
    """The findings of a text as array<struct<start, place, end, kind>>, ordered by start and kind.

    Positions count code points; `end` is exclusive and `place` orders the kinds. Random strings
    inside a finding of known shape are not reported again. Null and empty texts have none.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    value = lambda s: F.regexp_extract(s["match"], ASSIGNMENT, 2)
    known = F.concat(
        F.filter(_spans(text, ASSIGNMENT, "assign"), lambda s: F.length(value(s)) >= ASSIGNED_CHARS),
        _spans(text, ACCESS_KEY, "access"),
        _spans(text, HEX_STRING, "hex"),
    )
    plain = lambda spans: F.transform(
        spans, lambda s: F.struct(s["start"], s["place"], s["end"], s["kind"])
    ).cast(f"array<{SPAN}>")

    def random(of: CharacterClass) -> Column:
        runs = _spans(text, f"[{of.characters}]{{{WINDOW},}}", of.kind)
        return F.filter(
            F.filter(runs, lambda s: ~s["match"].rlike(ALLOWED)),
            lambda s: highest_entropy(s["match"], of.characters) >= of.least_entropy,
        )

    def apart(spans: Column) -> Column:
        """Leaves out random strings inside a finding of an earlier kind; spans are in order."""
        reach = lambda place: running_before(
            F.transform(spans, lambda s: F.when(s["place"] < place, s["end"]).otherwise(0)), F.greatest
        )
        first = len(KNOWN_SHAPES)
        marked = F.arrays_zip(spans.alias("span"), *[reach(first + i).alias(f"r{i}") for i in range(len(CLASSES))])
        inside = lambda m, i: (m["span"]["place"] == first + i) & (m["span"]["end"] <= m[f"r{i}"])
        kept = F.filter(marked, lambda m: ~reduce(or_, [inside(m, i) for i in range(len(CLASSES))]))
        return F.transform(kept, lambda m: m["span"])

    return _let(F.array_sort(plain(F.concat(known, *map(random, CLASSES)))), apart)


def redact(text: Column, spans: Column, mark: str = "[REDACTED]") -> Column:
    """The text with each finding, or stretch of overlapping findings, replaced by a mark.

    `spans` must be in order of their starts. Each block of findings is cut out of its own stretch
    of the text, so that many findings don't mean reading a long text as many times.
    """
    part = lambda of, start, end: of.substr(start + 1, F.greatest(end - start, F.lit(0)))
    ends = lambda spans: F.transform(spans, lambda s: s["end"])
    kept = lambda spans: F.zip_with(
        spans,
        running_before(ends(spans), F.greatest),
        lambda s, before: F.struct(before.alias("start"), s["start"].alias("end")),
    )
    apart = lambda spans: F.filter(kept(spans), lambda k: (k["end"] >= k["start"]) | (k["start"] == 0))

    def cut(block: Column) -> Column:
        first = block[0]["start"]
        pieces = lambda stretch: F.transform(
            block, lambda k: F.concat(part(stretch, k["start"] - first, k["end"] - first), F.lit(mark))
        )
        return F.array_join(_let(part(text, first, F.element_at(block, -1)["end"]), pieces), "")

    rest = text.substr(F.coalesce(F.array_max(ends(spans)), F.lit(0)) + 1, F.length(text))
    blanked = _let(apart(spans), lambda gaps: F.array_join(F.transform(_blocks(gaps), cut), ""))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(blanked, rest))
