"""Continuous landing: deliveries arrive as a stream and the manifest stays current.

Each micro-batch lands the files of its deliveries (dynamic partition
overwrite, so a same-day re-delivery replaces the earlier copy) and appends
its manifest rows to a log. The manifest is the latest delivery per landing
key over that log; the checkpoint makes a restart land nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.sources.landing import landing_manifest, write_contents
from sensorlake.streaming.readings import each_batch, files_stream

LANDING_KEY = ("source", "ingest_date", "file_name")


def manifest_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current manifest: per landing key, the greatest (delivered_at, delivery_id) logged."""
    log = spark.read.parquet(f"{out_dir}/manifest_log")
    w = Window.partitionBy(*LANDING_KEY).orderBy(F.col("delivered_at").desc(), F.col("delivery_id").desc())
    return log.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").select(
        "source", "ingest_date", "file_name", "delivery_id", "origin_path", "delivered_at",
        "modified_at", "size_kb", "layer",
    )


def landing_stream(spark: SparkSession, deliveries_dir: str, schema: StructType, contents: dict[str, DataFrame],
                   out_dir: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Land deliveries as they arrive; returns the current manifest."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        manifest = landing_manifest(batch, contents).persist()
        write_contents(contents, manifest, f"{out_dir}/bronze")
        manifest.write.mode("overwrite").parquet(f"{out_dir}/manifest_log/batch_id={batch_id}")
        manifest.unpersist()

    each_batch(files_stream(spark, schema, deliveries_dir, max_files), checkpoint, sink)
    return manifest_table(spark, out_dir)
