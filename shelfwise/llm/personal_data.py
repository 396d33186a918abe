"""Find personal data by patterns, and more of it by the contexts they stand in.

Plain patterns find e-mail and IP addresses, card and phone numbers. These seeds
then teach contexts: the last word and the last two words before an identifier.
Contexts and the values seen in them form a graph, over which trust spreads in
rounds. A context is trusted if nearly all it introduces is known already; what
else it introduces is then known too, and may teach further contexts. Trusted
contexts reveal identifiers that no pattern describes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import spans as sp
from shelfwise.llm.storage import stash

LOCAL = "A-Za-z0-9._%+-"
BYTE = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
"""Possessive repeats and the conditions on where a match begins keep the search
linear in long runs of one kind of character; they change no match."""

CANDIDATE = r"(?<![A-Za-z0-9@._+-])(?=[A-Za-z@._+-]*+[0-9])[A-Za-z0-9@._+-]*+"
"""Whatever looks like an identifier: a run with a digit in it."""

GROUPED = r"(?<![A-Za-z0-9@._+-])\(?[0-9]++\)?(?:[\x20.-]{0,2}+\(?[0-9]{2,}+\)?){1,9}(?![A-Za-z0-9@_])"
"""A number written in groups, with spaces or brackets between them."""


def luhn(digits: Column) -> Column:
    """Whether a number passes the check-sum of payment cards."""
    backwards = F.reverse(digits)

    def value(i: Column) -> Column:
        d = F.substr(backwards, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).otherwise(F.when(d > 4, 2 * d - 9).otherwise(2 * d))

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda acc, i: acc + value(i))
    return total % 10 == 0


def seeds(text: Column) -> Column:
    """Array of the spans that the plain patterns find."""
    valid = {
        "email": lambda m: F.lit(True),
        "ip": lambda m: m.rlike(rf"^{BYTE}(\.{BYTE}){{3}}$"),
        "card": lambda m: F.length(F.regexp_replace(m, "[ -]", "")).between(14, 19) & luhn(F.regexp_replace(m, "[ -]", "")),
        "phone": lambda m: F.length(F.regexp_replace(m, "[^0-9]", "")).between(10, 15),
    }

    def accepted(order: int, kind: str) -> Column:
        return F.filter(sp.located(sp.matches(text, PATTERNS[kind]), kind, order), lambda s: valid[kind](s["match"]))

    return F.concat(*[accepted(order, kind) for order, kind in enumerate(PATTERNS)])


def candidates(text: Column, known: Column) -> Column:
    """Spans that may be identifiers and overlap none of the ``known`` ones.

    Numbers in groups are taken whole if they have as many digits as a phone or
    card number; everything else ends at a space.
    """
    digits = lambda s: F.length(F.regexp_replace(s["match"], "[^0-9]", ""))
    numbers = F.filter(sp.located(sp.matches(text, GROUPED), "", 9), lambda s: digits(s).between(7, 19))
    others = sp.located(sp.matches(text, CANDIDATE), "", 9)
    return sp.once(sp.apart(numbers, known), lambda grouped: F.concat(grouped, sp.apart(others, F.concat(known, grouped))))


def contexts(before: Column) -> Column:
    """The last word before an identifier and the last two, lower-cased, as far as there are any."""
    last = F.lower(F.regexp_extract(before, r"(\S+)\s*$", 1))
    previous = F.lower(F.regexp_extract(before, r"(\S+)\s+\S+\s*$", 1))
    return F.filter(F.array(last, F.when(previous != "", F.concat_ws(" ", previous, last))), lambda c: c != "")


def trusted_contexts(seen: DataFrame, min_values: int = 20, confidence: float = 0.9, rounds: int = 10) -> DataFrame:
    """Contexts that introduce one kind of identifier: ``context``, ``kind``, ``trust``.

    ``seen`` has ``context``, ``value`` and ``kind`` (null for candidates). A context
    needs ``min_values`` different known values of the kind. Its trust is the mean
    over all its values, where a seed counts 1, a value known from contexts trusted
    in earlier rounds as much as the best of these, and any other 0. A context thus
    never vouches for itself. Rounds end when no context is added.
    """
    values = seen.select("context", "value").distinct()
    sizes = values.groupBy("context").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_values)
    graph = stash(values.join(sizes, "context"), "context-graph")
    known = stash(seen.filter("kind is not null").groupBy("value").agg(F.max("kind").alias("kind"), F.lit(1.0).alias("trust")), "known-values")
    trusted = None
    for _ in range(rounds):
        scored = graph.join(known, "value").groupBy("context", "kind").agg((F.sum("trust") / F.first("n")).alias("trust"), F.count(F.lit(1)).alias("known"))
        added = scored.filter((F.col("known") >= min_values) & (F.col("trust") >= confidence)).drop("known")
        added = stash(added if trusted is None else added.join(trusted, "context", "left_anti"), "context-trust")
        trusted = added if trusted is None else trusted.union(added)
        if added.isEmpty():
            break
        gained = graph.join(added, "context").join(known, "value", "left_anti").groupBy("value").agg(F.max_by("kind", "trust").alias("kind"), F.max("trust").alias("trust"))
        known = known.union(stash(gained, "known-values"))
    return trusted


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per input row: its columns but ``text``, ``seeds`` and ``found``.

    ``seeds`` holds the spans of the plain patterns, ``found`` those spans and the
    ones that trusted contexts add. Null and empty texts have neither.
    """
    text = F.col("text")
    columns = [c for c in docs.columns if c not in ("text", "seeds", "found")]
    with_digits = F.when(text.rlike("[0-9@]"), text)
    spans = docs.select(*columns, with_digits.alias("text")).select(*columns, text, seeds(text).alias("seeds"))
    spans = stash(spans.select(*columns, "seeds", candidates(text, F.col("seeds")).alias("others")), "personal-data")
    each = spans.select(F.explode(F.concat("seeds", "others")).alias("s"))
    seen = each.select(F.explode(contexts(F.col("s.before"))).alias("context"), F.col("s.match").alias("value"), F.when(F.col("s.kind") != "", F.col("s.kind")).alias("kind"))
    trusted = trusted_contexts(seen)
    # candidates are looked up one by one; the rows they came from are rejoined by number
    rows = spans.withColumn("row", F.monotonically_increasing_id())
    lookups = rows.filter(F.size("others") > 0).select("row", F.explode("others").alias("s"))
    order = F.array_position(F.array(*[F.lit(k) for k in PATTERNS]), F.col("kind")).cast("int") - 1
    told = lookups.select("row", "s", F.explode(contexts(F.col("s.before"))).alias("context")).join(trusted, "context")
    best = told.groupBy("row", "s").agg(F.max_by("kind", "trust").alias("kind"))
    revealed = best.select("row", F.col("s").withField("kind", F.col("kind")).withField("order", order).alias("s"))
    more = revealed.groupBy("row").agg(F.collect_list("s").alias("more"))
    none = F.array().cast(f"array<{sp.SPAN}>")
    return rows.join(more, "row", "left").select(*columns, "seeds", F.concat("seeds", F.coalesce("more", none)).alias("found"))
