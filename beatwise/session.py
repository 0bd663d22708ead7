"""Session helpers.

Library functions never create or stop a session: the caller owns it. ``build_session`` is a
convenience for command-line use; ``output_root`` finds the shared folder that jobs write their
result tables and streaming progress to when the caller names none.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Settings a production session should carry; values are sized for many executors and are
# overridden per cluster by spark-submit.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "beatwise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Where jobs write their result tables when the caller names no folder.

    The shared checkpoint folder when the cluster names one. Only a local session may fall back
    to its warehouse folder: on a cluster that folder can be local to each machine, so there a
    missing ``spark.checkpoint.dir`` is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = spark.conf.get("spark.sql.warehouse.dir")
    return configured.rstrip("/")


def fresh_output_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name below :func:`output_root` for one run of a job."""
    return f"{output_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
