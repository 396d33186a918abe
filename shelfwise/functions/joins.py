"""Joins whose broadcast side is checked, not assumed, to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.stash import stash

DEFAULT_BROADCAST_ROWS = 2_000_000
"""Largest row count shipped to every executor by :func:`join_bounded`."""

DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
"""Largest measured data size shipped to every executor by :func:`join_bounded`."""


def _row_bytes(df: DataFrame):
    """Approximate in-memory width of a row: text and binary lengths plus 8 bytes per other column."""
    parts = []
    for field in df.schema.fields:
        name = field.dataType.typeName()
        if name in ("string", "binary"):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)) + F.lit(8))
        else:
            parts.append(F.lit(8))
    total = parts[0] if parts else F.lit(0)
    for part in parts[1:]:
        total = total + part
    return total


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether ``df`` (already stored) has at most ``max_rows`` rows and ``max_bytes`` of data."""
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(_row_bytes(df)).alias("bytes")).first()
    return row["rows"] <= max_rows and (row["bytes"] or 0) <= max_bytes


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return the stored copy."""
    return stash(df, "bounded")


def join_bounded(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
    store: bool = True,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only if it is measured to be small.

    With ``store`` (for a ``small`` that is costly to compute) it is stored
    once, so measuring it does not compute it twice; a ``small`` read from a
    stored table or built on the driver is measured as it is. It is broadcast
    when it has at most ``max_rows`` rows and ``max_bytes`` of data. Beyond the
    bound the join is left to the planner (sort-merge, with adaptive skew
    splitting for hot keys on ``big``).
    """
    stored = materialize(small) if store else small
    if fits_broadcast(stored, max_rows, max_bytes):
        return big.join(F.broadcast(stored), on, how)
    return big.join(stored, on, how)
