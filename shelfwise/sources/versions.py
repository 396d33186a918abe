"""Sets of tables published as whole versions.

Every version has a folder of its own that is written once. A log names the
published versions in order; the last entry is the current one. Publishing adds one
file to the log, which Spark's commit makes visible at once, so readers see either
the earlier set of tables or the new one, never a mixture. A build that stops midway
adds nothing to the log. Older versions stay readable; remove their folders by the
storage's own retention rules.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.tables import is_missing, table_path

LOG_SCHEMA = "entry bigint, version string, published_at timestamp"


def new_version(base: str) -> tuple[str, str]:
    """Name and folder of a version to be built; nothing refers to it yet."""
    version = uuid.uuid4().hex
    return version, version_folder(base, version)


def version_folder(base: str, version: str) -> str:
    return f"{base.rstrip('/')}/versions/{version}"


def published(spark: SparkSession, base: str) -> DataFrame:
    """All publications under ``base``: ``entry`` (from 1), ``version``, ``published_at``."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{base.rstrip('/')}/published")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def publish(spark: SparkSession, base: str, version: str) -> None:
    """Make a version that is completely written the current one.

    Also goes back to an earlier version. One job at a time may publish under ``base``.
    """
    entry = (published(spark, base).agg(F.max("entry")).first()[0] or 0) + 1
    row = spark.range(1).select(F.lit(entry).cast("bigint").alias("entry"), F.lit(version).alias("version"), F.current_timestamp().alias("published_at"))
    row.coalesce(1).write.mode("append").parquet(f"{base.rstrip('/')}/published")


def current_version(spark: SparkSession, base: str) -> str | None:
    """The version published last; null before the first."""
    return published(spark, base).agg(F.max_by("version", "entry")).first()[0]


def read_version(spark: SparkSession, base: str, names: Iterable[str], version: str | None = None) -> dict[str, DataFrame]:
    """The named tables of one version, by default the current one."""
    chosen = version or current_version(spark, base)
    if chosen is None:
        raise ValueError(f"nothing is published under {base}")
    return {name: spark.read.parquet(table_path(version_folder(base, chosen), name)) for name in names}


def changed_rows(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """One row: ``rows_before``, ``rows_after`` and ``changed``, the common keys with another value.

    Both tables have the same columns and hold each ``key`` once. Rows of one key are
    compared by a 64-bit hash of their other columns, so only keys and hashes are shuffled.
    """
    rest = [F.col(c) for c in after.columns if c not in key]
    # nulls don't change a hash, so their places are hashed too
    digest = F.xxhash64(*rest, *[c.isNull() for c in rest])
    sides = before.select(*key, digest.alias("old"), F.lit(None).cast("bigint").alias("new"))
    both = sides.unionByName(after.select(*key, F.lit(None).cast("bigint").alias("old"), digest.alias("new")))
    rows = both.groupBy(*key).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    return rows.agg(F.count("old").alias("rows_before"), F.count("new").alias("rows_after"), F.count_if(F.col("old") != F.col("new")).alias("changed"))
