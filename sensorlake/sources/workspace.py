"""Where jobs keep what they write: tables, reports, models, stream checkpoints.

The location is shared storage that every executor can reach. It is read
from the session: ``spark.sensorlake.workspace`` when set, otherwise a
``sensorlake`` folder inside the cluster's checkpoint directory
(``spark.checkpoint.dir``), otherwise inside the session's table warehouse
(``spark.sql.warehouse.dir``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.sensorlake.workspace"


def workspace_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs, from the session's settings."""
    explicit = spark.conf.get(WORKSPACE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        checkpoint = spark.conf.get("spark.sql.warehouse.dir")
    return f"{checkpoint.rstrip('/')}/sensorlake"


def dataset_tag(folder: str) -> str:
    """A short stable tag naming the outputs derived from one input folder."""
    return hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]


def output_path(spark: SparkSession, folder: str, *parts: str) -> str:
    """Path of an output derived from the tables in ``folder``."""
    return "/".join([workspace_dir(spark), dataset_tag(folder), *parts])
