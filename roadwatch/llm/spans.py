"""Find pattern matches with their places in a text, as Spark expressions.

A span is a struct of kind, start, end (code points, end exclusive) and
value.  Patterns are Java regular expressions; every match is non-empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values combined, and characters held, in one block.
BLOCK, CHARACTERS = 64, 256
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,value:string>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, although ``use`` may name it inside a loop."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array of non-negative numbers, all earlier ones combined (0 at the first).

    Blocks are combined first, so the time grows with the length and not with its square.
    """
    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda a, b: combine(a, b))

    def places(numbers: Column) -> Column:
        last = F.greatest(F.ceil(F.size(numbers) / BLOCK).cast("int") - 1, F.lit(0))
        blocks = F.transform(F.sequence(F.lit(0), last), lambda b: total(F.slice(numbers, b * BLOCK + 1, BLOCK)))
        before = bound(blocks, lambda sums: F.transform(sums, lambda _, b: total(F.slice(sums, 1, b))))
        return bound(before, lambda sums: F.transform(numbers, lambda _, i: combine(
            sums[F.floor(i / BLOCK).cast("int")], total(F.slice(numbers, i - i % BLOCK + 1, i % BLOCK)))))

    return bound(values, places)


def find_spans(text: Column, kind: str, pattern: str) -> Column:
    """All leftmost non-overlapping matches in order.

    The matches and the pieces between them are taken separately; running
    lengths of both give the places.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    both = bound(matches, lambda found: F.arrays_zip(found.alias("value"), F.slice(F.split(text, pattern), 1, F.size(found)).alias("gap")))

    def span(pair: Column, before: Column) -> Column:
        start = before + F.length(pair["gap"])
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(pair["value"])).alias("end"), pair["value"].alias("value"))

    def place(pairs: Column) -> Column:
        lengths = F.transform(pairs, lambda p: F.length(p["gap"]) + F.length(p["value"]))
        return bound(running(lengths, lambda a, b: a + b), lambda before: F.transform(pairs, lambda p, i: span(p, before[i])))

    return F.when(F.regexp_like(text, F.lit(pattern)), bound(both, place)).otherwise(F.array().cast(SPAN_TYPE))


def ordered(spans: Column, kinds: list[str]) -> Column:
    """Spans by start, then by kind in the order of ``kinds``, then by end."""
    order = F.create_map(*[x for i, k in enumerate(kinds) for x in (F.lit(k), F.lit(i))])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("rank"),
                                                  s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value")))
    return F.array_sort(keyed)


def listed(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def replace_spans(text: Column, spans: Column, mark: str) -> Column:
    """The text with every span replaced by ``mark`` and its kind; overlapping spans give one mark.

    ``spans`` must be ordered by start.
    """
    def between(blocks: Column, start: Column, end: Column) -> Column:
        # Counting characters from the start of the text each time would take too long.
        first = F.floor(start / CHARACTERS).cast("int")
        few = F.slice(blocks, first + 1, F.floor(end / CHARACTERS).cast("int") - first + 1)
        return F.substring(F.array_join(few, ""), start % CHARACTERS + 1, end - start)

    def parts(blocks: Column, found: Column, done: Column) -> Column:
        return F.transform(found, lambda s, i: F.when(s["start"] < done[i], F.lit("")).otherwise(
            F.concat(between(blocks, done[i], s["start"]), F.lit(f"[{mark} "), F.upper(s["kind"]), F.lit("]"))))

    def replaced(blocks: Column, found: Column) -> Column:
        ends = F.transform(found, lambda s: s["end"])
        cut = bound(running(ends, lambda a, b: F.greatest(a, b)), lambda done: parts(blocks, found, done))
        return F.concat(F.array_join(cut, ""), between(blocks, F.array_max(ends), F.length(text)))

    blocks = F.regexp_extract_all(text, F.lit("(?s).{1,%d}" % CHARACTERS), F.lit(0))
    return F.when(F.size(spans) > 0, bound(blocks, lambda b: bound(spans, lambda found: replaced(b, found)))).otherwise(text)
