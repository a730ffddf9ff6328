"""Stored layers: the silver tables written once and read by every gold job.

A layer is keyed by a fingerprint of its input files (path, size,
modification time), so changed inputs give a new layer and a stale one is
never read. A layer is only read once its write has committed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sensorlake.sources.tables import table_path
from sensorlake.sources.workspace import output_path


# Raise this whenever cleaning or model rules change, so that stored results of older rules are left aside.
RULES_VERSION = 4


def input_fingerprint(spark: SparkSession, folder: str, names: list[str]) -> str:
    """Hash of the rules version and the input files' paths, sizes and modification times.

    No contents are read.
    """
    files = (
        spark.read.format("binaryFile")
        .load([table_path(folder, n) for n in names])
        .select("path", "length", "modificationTime")
        .collect()
    )
    text = f"{RULES_VERSION}|" + "|".join(sorted(f"{r['path']}:{r['length']}:{r['modificationTime']}" for r in files))
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def stored_layer(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read the committed layer at ``path``; build and write it first when absent.

    The rows lie in ``<path>/rows``. ``<path>/committed`` is written after
    them, so a layer left half-written by a stopped run is built again.
    """
    rows, committed = f"{path}/rows", f"{path}/committed"
    if not is_table(spark, committed):
        build().write.mode("overwrite").parquet(rows)
        spark.range(1).write.mode("overwrite").parquet(committed)
    return spark.read.parquet(rows)


def is_table(spark: SparkSession, path: str) -> bool:
    """Whether Parquet files lie at ``path``."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def silver_layer(spark: SparkSession, folder: str, name: str, inputs: list[str],
                 build: Callable[[], DataFrame]) -> DataFrame:
    """The stored silver table ``name`` built from ``inputs`` of ``folder``."""
    key = input_fingerprint(spark, folder, inputs)
    return stored_layer(spark, output_path(spark, folder, "layers", name, key), build)
