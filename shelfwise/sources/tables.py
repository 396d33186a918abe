"""Table access with declared schemas.

Sources are read with a declared schema so that Spark never samples files to
infer types, and so that projection and filters reach the scan. Writes replace
a table as a whole (Spark's overwrite commit), one table per folder.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfwise.schemas import RAW_SCHEMAS

SOURCE_TABLES = ("customers", "products", "purchases")
OPTIONAL_SOURCE_TABLES = ("segment_assignments",)


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``base``: ``base/name.fmt``."""
    return f"{base.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", options: Mapping[str, str] | None = None) -> DataFrame:
    """Read one table with a declared schema."""
    reader = spark.read.format(fmt).schema(schema)
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def is_missing(error: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in (error.getCondition() or "") or "Path does not exist" in str(error)


def read_sources(spark: SparkSession, base: str, fmt: str = "parquet", tables: Iterable[str] | None = None, options: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """Read the raw source tables stored under ``base`` as ``name.fmt``.

    ``customers``, ``products`` and ``purchases`` are required. The segment
    table is optional: it is returned only if present, and only a missing path
    counts as absent; any other read error is raised.
    """
    wanted = list(tables) if tables is not None else [*SOURCE_TABLES, *OPTIONAL_SOURCE_TABLES]
    result: dict[str, DataFrame] = {}
    for name in wanted:
        try:
            df = read_table(spark, table_path(base, name, fmt), RAW_SCHEMAS[name], fmt, options)
        except AnalysisException as error:
            if name in OPTIONAL_SOURCE_TABLES and is_missing(error):
                continue
            raise
        result[name] = df
    return result


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a relational source table in parallel and cast it to ``schema``.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries instead of one, so a large source is not read by one task.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    by_lower = {c.lower(): c for c in df.columns}
    return df.select([df[by_lower[f.name.lower()]].cast(f.dataType).alias(f.name) for f in schema.fields])


def write_tables(tables: Mapping[str, DataFrame], target: str, fmt: str = "parquet", options: Mapping[str, str] | None = None) -> dict[str, str]:
    """Replace each named table under ``target``; returns name -> path.

    Each write is Spark's overwrite commit of one folder, so rerunning after a
    stop rewrites the same tables from the same input.
    """
    paths = {}
    for name, df in tables.items():
        path = table_path(target, name, fmt)
        writer = df.write.mode("overwrite").format(fmt)
        if options:
            writer = writer.options(**options)
        writer.save(path)
        paths[name] = path
    return paths


def read_warehouse(spark: SparkSession, target: str, names: Iterable[str], fmt: str = "parquet") -> dict[str, DataFrame]:
    """Load stored tables by name; a table whose folder is missing is left out."""
    result = {}
    for name in names:
        try:
            df = spark.read.format(fmt).load(table_path(target, name, fmt))
        except AnalysisException as error:
            if is_missing(error):
                continue
            raise
        result[name] = df
    return result
