"""Stored intermediates that leave no shuffle files behind."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions import stash as stored


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as their write has ended, not when memory is next cleaned."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stash(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return the stored copy."""
    with shuffles_removed(df.sparkSession):
        return stored.stash(df, label)
