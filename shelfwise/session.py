"""Session settings and shared storage locations.

Jobs that cut lineage or write results need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``;
this module only creates a local folder when the setting is absent, which is
the case for ad-hoc local sessions and tests. On a cluster an absent setting is
an error, since every executor would write to a disk of its own.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}
"""Settings every job expects: adaptive execution with skew-join splitting
(one customer may hold a large share of all purchases) and UTC session time."""


def build_session(master: str | None = None, app_name: str = "shelfwise", conf: dict | None = None) -> SparkSession:
    """Create or get a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a local one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="shelfwise-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when no target is given.

    ``spark.shelfwise.output.dir`` wins; otherwise a ``shelfwise-output``
    folder beside the checkpoint folder is used, which is shared storage on a
    cluster.
    """
    configured = spark.conf.get("spark.shelfwise.output.dir", None)
    if configured:
        return configured.rstrip("/")
    checkpoint = ensure_checkpoint_dir(spark).rstrip("/")
    return os.path.dirname(checkpoint).rstrip("/") + "/shelfwise-output"
