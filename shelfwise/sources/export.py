"""CSV export with a header, a time-stamped name and lossless quoting."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "nullValue": "\u0000",
}
"""Reader options for exports. Only an empty *unquoted* field means null: the
parser hands such fields over as the null marker, while a quoted empty field
stays the empty string."""


def csv_line(df: DataFrame) -> Column:
    """A row as CSV text (RFC 4180).

    Fields with commas, quotes, line breaks or spaces at an edge are quoted, and
    so is the empty string; null is an empty unquoted field.
    """

    def field(name: str) -> Column:
        text = F.col(f"`{name}`").cast("string")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when(text.rlike(r'[,"\r\n]|^\s|\s$|^$'), quoted).otherwise(text), F.lit(""))

    return F.concat_ws(",", *[field(name) for name in df.columns])


def run_stamp(now: datetime | None = None) -> str:
    """``YYYYMMDD_HHMMSS`` of ``now`` (UTC by default)."""
    return (now or datetime.now(timezone.utc)).strftime("%Y%m%d_%H%M%S")


def export_csv(df: DataFrame, folder: str, prefix: str, stamp: str | None = None) -> str:
    """Write ``df`` as CSV to ``folder/prefix_<stamp>``; returns that path.

    Every task writes its own part file, whose first line names the columns, so
    the export scales with the data; without rows, one file holds that line alone. Reading the path back as CSV with
    :func:`read_export` returns the written values. Column names hold none of
    the characters that need quotes.
    """
    path = f"{folder.rstrip('/')}/{prefix}_{stamp or run_stamp()}"
    lines = df.select(csv_line(df).alias("line"), F.monotonically_increasing_id().bitwiseAND(2**33 - 1).alias("place"))
    header = F.lit(",".join(df.columns) + "\n")
    lines.select(F.when(F.col("place") == 0, F.concat(header, "line")).otherwise(F.col("line")).alias("value")).write.mode("overwrite").text(path)
    if df.sparkSession.read.text(path).isEmpty():
        df.sparkSession.range(1).coalesce(1).select(F.lit(",".join(df.columns)).alias("value")).write.mode("overwrite").text(path)
    return path


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export written by :func:`export_csv` with its declared schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
