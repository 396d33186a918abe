"""Pattern matches with their positions, in built-in functions only.

``regexp_extract_all`` returns matched texts without positions. ``split`` by the
same pattern returns what lies between them, so running sums of both lengths
give every start and end in code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,order:int,end:int,kind:string,match:string,before:string>"
CONTEXT = 64
BLOCK = 256


def matches(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches and the gaps around them.

    The gaps are cut only where there is a match; a null text has neither.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.rlike(pattern), F.zip_with(found, F.split(text, pattern, -1), lambda m, gap: F.struct(m.alias("match"), gap.alias("gap"))))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is mentioned."""
    return F.get(F.transform(F.array(value), use), 0)


def located(found: Column, kind: str, order: int) -> Column:
    """Turn :func:`matches` into an array of :data:`SPAN` (empty where null).

    Positions are summed in blocks, which are then shifted by what precedes them. One
    sum over all matches would copy the list of spans at every step.
    """
    empty = F.array().cast(f"array<{SPAN}>")
    zero = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def step(acc: Column, piece: Column) -> Column:
        start = acc["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        span = F.struct(
            start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind).alias("kind"),
            piece["match"].alias("match"), F.right(piece["gap"], F.lit(CONTEXT)).alias("before"),
        )
        return F.struct(
            F.coalesce(end, start).alias("at"),
            F.when(piece["match"].isNull(), acc["spans"]).otherwise(F.concat(acc["spans"], F.array(span))).alias("spans"),
        )

    def shifted(block: Column, by: Column) -> Column:
        return F.transform(block["spans"], lambda s: s.withField("start", s["start"] + by).withField("end", s["end"] + by))

    def placed(blocks: Column) -> Column:
        begins = F.aggregate(blocks, F.array(F.lit(0)), lambda acc, b: F.concat(acc, F.array(F.element_at(acc, -1) + b["at"])))
        return F.flatten(F.zip_with(blocks, F.slice(begins, F.lit(1), F.size(blocks)), shifted))

    def in_blocks(pieces: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(pieces), F.lit(BLOCK))
        blocks = F.transform(firsts, lambda first: F.aggregate(F.slice(pieces, first, F.lit(BLOCK)), zero, step))
        return F.when(F.size(pieces) > 0, once(blocks, placed))

    return F.coalesce(once(found, in_blocks), empty)


def apart(spans: Column, taken: Column) -> Column:
    """Those of ``spans``, which are in order, that overlap none of ``taken``.

    Each block of spans first looks up what lies in its reach, so that a text with
    very many of both is not compared pair by pair.
    """

    def overlap(s: Column, start: Column, end: Column) -> Column:
        return (s["start"] < end) & (start < s["end"])

    def free(block: Column, others: Column) -> Column:
        reach = F.filter(others, lambda s: overlap(s, F.get(block, 0)["start"], F.element_at(block, -1)["end"]))
        return once(reach, lambda near: F.filter(block, lambda o: ~F.exists(near, lambda s: overlap(s, o["start"], o["end"]))))

    def in_blocks(pair: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(pair["spans"]), F.lit(BLOCK))
        blocks = F.transform(firsts, lambda first: once(F.slice(pair["spans"], first, F.lit(BLOCK)), lambda block: free(block, pair["taken"])))
        return F.when((F.size(pair["spans"]) > 0) & (F.size(pair["taken"]) > 0), F.flatten(blocks)).otherwise(pair["spans"])

    return once(F.struct(spans.alias("spans"), taken.alias("taken")), in_blocks)


def spelled(spans: Column) -> Column:
    """``kind:start:end`` of every span by start, then kind order, comma-joined."""
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
