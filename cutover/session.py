"""Spark session settings the jobs rely on, and the shared working folder.

The jobs are plain DataFrame code and run in any session. These helpers only
make the settings they assume explicit: UTC session time, adaptive execution
with skew-join splitting, and a reliable checkpoint folder for lineage cuts and
the versioned store.
"""

from __future__ import annotations

import logging
import os
import re
import tempfile

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Input splits and post-shuffle partitions are sized by bytes, so the partition count follows
# the data volume; callers set spark.sql.shuffle.partitions (the upper bound before adaptive
# coalescing) for their cluster.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "cutover", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above (``conf`` overrides)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster the session must name it, and it must be on shared storage, as tasks
    on other machines couldn't read a local folder. Only a local session that
    leaves it unset (tests, trials) gets a fresh folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not current:
        current = _local_folder(spark.sparkContext.master)
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def _local_folder(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError("spark.checkpoint.dir must name a folder on shared storage; it is unset")
    folder = tempfile.mkdtemp(prefix="cutover-ckpt-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s", folder)
    return folder


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), *parts)
