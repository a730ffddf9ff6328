"""Intermediate tables in the cluster's shared folder, and the train/held-out split by id."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.sources.workspace import workspace_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to shared storage and return it read back.

    This computes an expensive step once and cuts its lineage; the files
    survive lost executors because they lie in the folder the session names
    for checkpoints. They are deleted when the application ends.
    """
    spark = df.sparkSession
    path = f"{workspace_dir(spark)}/tables/{uuid.uuid4().hex}"
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(place)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(id_col: Column, folds: int, fold: int) -> Column:
    """True where the CRC-32 of the id's text falls in ``fold`` of ``folds``; null ids are never held out."""
    return F.coalesce(F.crc32(id_col.cast("string")) % folds == fold, F.lit(False))
