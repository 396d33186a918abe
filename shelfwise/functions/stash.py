"""Lineage cuts through tables written to the shared checkpoint folder.

An eager ``Dataset.checkpoint()`` runs its input twice (once for the action
and once to write the checkpoint files) and stores rows in a serialised row
format. ``stash`` instead writes the DataFrame once as a Parquet table in a
fresh folder under the session's checkpoint directory and returns the stored
copy, so later uses read columns from shared storage and a lost executor
never forces the upstream work to run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from shelfwise.session import ensure_checkpoint_dir


def stash_path(df: DataFrame, label: str = "table") -> str:
    """A new folder for one stored intermediate table."""
    base = ensure_checkpoint_dir(df.sparkSession).rstrip("/")
    return f"{base}/shelfwise-stash/{label}-{uuid.uuid4().hex}"


def stash(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` once to the checkpoint folder and return the stored copy."""
    path = stash_path(df, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
