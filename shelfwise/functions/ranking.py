"""Ranking helpers that stay distributed.

``top_n_per_group`` is written as ``row_number`` over a window followed by a
filter, which Spark plans as a partial ``WindowGroupLimit`` before the shuffle:
every map task keeps only its first ``n`` rows per group, so a group holding a
large share of all rows (a house account) never reaches one task whole.

``global_rank`` numbers the rows of a table by a total order without a window
over the whole table: rows are range-partitioned and sorted, each partition
numbers its rows locally, and a table of per-partition counts (one row per
partition) supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.stash import stash

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order_cols``, numbered 1..n.

    ``order_cols`` must make the order total within a group so that ranks are
    deterministic.
    """
    window = Window.partitionBy(*group_cols).orderBy(*_cols(order_cols))
    return df.withColumn(rank_col, F.row_number().over(window)).filter(F.col(rank_col) <= n)


def global_rank(df: DataFrame, order_cols: Sequence[Column | str], rank_col: str = "rank", partitions: int | None = None, group_cols: Sequence[str] = ()) -> DataFrame:
    """Number all rows 1..N by ``order_cols`` (a total order), without one big task.

    With ``group_cols`` the numbering restarts at 1 in each group; groups are
    ordered first and each group's first position is subtracted.

    The sorted, locally numbered table is written once to the session's
    checkpoint folder, which fixes the numbering (so both uses of it agree)
    and cuts the lineage. Only the per-partition counts, one row per partition, are
    broadcast.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _cols([*group_cols, *order_cols])
    sorted_ids = (
        df.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    numbered = (
        stash(sorted_ids, "ranked")
        .withColumn("_part", F.shiftright("_row_id", _POSITION_BITS))
        .withColumn("_pos", F.col("_row_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
    )
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = numbered.join(F.broadcast(offsets), "_part").withColumn(rank_col, F.col("_offset") + F.col("_pos") + F.lit(1))
    if group_cols:
        firsts = ranked.groupBy(*group_cols).agg(F.min(rank_col).alias("_first"))
        ranked = ranked.join(firsts, list(group_cols)).withColumn(rank_col, F.col(rank_col) - F.col("_first") + F.lit(1)).drop("_first")
    return ranked.drop("_row_id", "_part", "_pos", "_offset")


def running_total(df: DataFrame, order_cols: Sequence[str], amount: str) -> DataFrame:
    """Add ``total``: the sum of ``amount`` over a row and all before it, without one big task.

    As in :func:`global_rank`, rows are sorted in ranges and stored once; each range
    then starts from the sum of those before it.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(partitions, *order_cols).withColumn("_part", F.spark_partition_id())
    placed = stash(placed, "ranges")
    sums = placed.groupBy("_part").agg(F.sum(amount).alias("_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))  # one row per range
    within = F.sum(amount).over(Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return placed.join(F.broadcast(offsets), "_part").withColumn("total", F.col("_offset") + within).drop("_part", "_offset")
