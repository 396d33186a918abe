"""Column expressions for typing raw values and exact decimal arithmetic.

Money is carried as ``decimal(18,2)`` and summed as ``decimal(38,2)`` so that
totals are exact. Ratios that are reported rounded (average ticket, city
shares) are rounded with integer arithmetic, halves away from zero, so the
result does not depend on floating-point representation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.schemas import MONEY, TOTAL

MICROS_PER_DAY = 86_400_000_000


def money(col: Column | str) -> Column:
    """A raw amount as an exact two-decimal value; null stays null."""
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


def parse_date(col: Column | str) -> Column:
    """``YYYY-MM-DD`` text as a date."""
    return F.to_date(F.col(col) if isinstance(col, str) else col, "yyyy-MM-dd")


def line_total(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """``quantity * unit_price`` exactly, as ``decimal(38,2)``; null if the price is null."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return (q.cast("decimal(20,0)") * p).cast(TOTAL)


def utc_day(ts: Column | str) -> Column:
    """Days since 1970-01-01 of a timestamp's UTC date, independent of session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(t) / F.lit(MICROS_PER_DAY))


def rounded_ratio(numerator: Column, denominator: Column, scale: int, result_precision: int = 38) -> Column:
    """``numerator / denominator`` rounded to ``scale`` decimals, halves away from zero.

    ``numerator`` may be an integer or an exact decimal with at most ``scale``
    decimals; ``denominator`` a positive integer. The quotient is taken in
    whole units of ``10**-scale`` by exact integer division (``a - a mod b`` is
    a multiple of ``b``), so no intermediate rounding can move a value across
    a half, however large the denominator. Null when the denominator is 0.
    """
    units = (numerator * F.lit(10**scale)).cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    den2 = (den * F.lit(2)).cast("decimal(38,0)")
    twice = (F.abs(units) * F.lit(2) + den).cast("decimal(38,0)")
    whole = ((twice - F.pmod(twice, den2)) / den2).cast("decimal(38,0)")
    signed = F.when(units < 0, -whole).otherwise(whole)
    return F.when(den2 > 0, (signed / F.lit(10**scale)).cast(f"decimal({result_precision},{scale})"))
