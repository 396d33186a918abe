"""Stored tables that streaming jobs keep current without rewriting them.

A table is a log of runs. Every micro-batch appends a run that holds only what
the batch itself contributed, so a small batch costs a small write however large
the table is. Whenever ``fanout`` runs of one size have gathered, they are merged
into one run of the next size: a row is rewritten once per size, and a reader
meets at most ``fanout`` - 1 runs of each.

Which runs make up the table follows from the batch number alone. A batch that
is replayed after a failure writes the same folders again from the same
untouched inputs, so nothing is lost or counted twice. Runs that a reader may
still use are never changed: the table as of an earlier batch stays readable. A
marker table records the last batch whose tables were all written, for readers
outside the stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.tables import is_missing

FANOUT = 8
BATCH = T.StructField("_batch", T.LongType())


def runs(batches: int, fanout: int = FANOUT) -> list[tuple[int, int]]:
    """First batch and number of batches of each run, once ``batches`` have been stored."""
    found, first, size = [], 0, 1
    while size * fanout <= batches:
        size *= fanout
    while size:
        while first + size <= batches:
            found.append((first, size))
            first += size
        size //= fanout
    return found


class RunTable:
    """A stored table made of runs; subclasses say how rows of one key combine."""

    def __init__(self, spark: SparkSession, base: str, schema: T.StructType, keys: Sequence[str], fanout: int = FANOUT):
        self.spark = spark
        self.base = base.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.fanout = fanout

    def _combine(self, rows: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _path(self, run: tuple[int, int]) -> str:
        return f"{self.base}/run-{run[0]}-{run[0] + run[1] - 1}"

    def _read(self, chosen: list[tuple[int, int]], only: DataFrame | None = None) -> DataFrame:
        stored = self.spark.read.schema(T.StructType([*self.schema.fields, BATCH]))
        rows = stored.parquet(*[self._path(run) for run in chosen])
        if only is not None:
            rows = rows.join(only, only.columns, "left_semi")
        return rows if len(chosen) == 1 else self._combine(rows)

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Store what ``batch_id`` contributes, then merge runs if enough have gathered."""
        own = (batch_id, 1)
        tagged = rows.select(*self.schema.names, F.lit(batch_id).cast("long").alias(BATCH.name))
        tagged.write.mode("overwrite").parquet(self._path(own))
        merged = runs(batch_id + 1, self.fanout)[-1]
        if merged != own:
            inputs = [run for run in runs(batch_id, self.fanout) if run[0] >= merged[0]]
            self._read([*inputs, own]).write.mode("overwrite").parquet(self._path(merged))

    def at(self, batch_id: int | None, only: DataFrame | None = None) -> DataFrame:
        """The table as of the end of ``batch_id`` (empty if no batch ran).

        ``only`` restricts it to the keys in that DataFrame, before runs are combined.
        """
        if batch_id is None or batch_id < 0:
            return self.spark.createDataFrame([], self.schema)
        return self._read(runs(batch_id + 1, self.fanout), only).select(*self.schema.names)

    def touched(self, batch_id: int, keys: DataFrame) -> DataFrame:
        """The table as of the end of ``batch_id`` for ``keys``, which are those that the batch itself has rows of.

        After the first batch these are all keys, so nothing has to be looked up.
        """
        return self.at(batch_id, only=None if batch_id == 0 else keys)


class SumTable(RunTable):
    """Sums per key. A batch appends its partial sums, one row per key."""

    def _combine(self, rows: DataFrame) -> DataFrame:
        sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields if f.name not in self.keys]
        return rows.groupBy(*self.keys).agg(*sums, F.max(BATCH.name).alias(BATCH.name))


class LatestTable(RunTable):
    """Rows per key that replace the key's earlier ones. A batch appends all rows of each key it touches."""

    def _combine(self, rows: DataFrame) -> DataFrame:
        newest = rows.groupBy(*self.keys).agg(F.max(BATCH.name).alias(BATCH.name))
        return rows.join(newest, [*self.keys, BATCH.name], "left_semi")


class BatchMarker:
    """Last batch id whose tables were all written."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.path = f"{base.rstrip('/')}/_last_batch"

    def write(self, batch_id: int) -> None:
        self.spark.createDataFrame([(int(batch_id),)], "batch_id bigint").coalesce(1).write.mode("overwrite").parquet(self.path)

    def read(self) -> int | None:
        try:
            row = self.spark.read.parquet(self.path).first()
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return None
        return None if row is None else int(row["batch_id"])
