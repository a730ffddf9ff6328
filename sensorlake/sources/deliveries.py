"""Delivered raw files held in a table with their bytes: landing them, and reading sensor CSV files.

A delivery is a row ``(file_id, source, file_name, origin_path, delivered_at,
content)``; ``content`` is NULL when the file was missing at its origin.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from sensorlake.functions.numeric import round_half_even
from sensorlake.sources.files import CSV_COLUMNS

# Functions travel to the workers by value; these need only PySpark and the standard library there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REQUIRED = ("aqi", "pm25", "sensor_location", "created_at")
BLOCK_RECORDS = 20_000


def csv_records(content: bytes | None) -> Iterator[list[str]]:
    """Records of a CSV file, header included, without blank lines and byte order mark."""
    csv.field_size_limit(2**31 - 1)
    text = io.StringIO(bytes(content or b"").decode("utf-8-sig", "replace"), newline="")
    return (record for record in csv.reader(text) if record)


@F.pandas_udf(ArrayType(StringType()))
def _header(content: pd.Series) -> pd.Series:
    return pd.Series([next(csv_records(c), []) for c in content], dtype=object)


def csv_deliveries(files: DataFrame) -> DataFrame:
    """Deliveries with ``status`` (loaded, refused or missing) and the required columns that each lacks."""
    lacks = F.array_except(F.array(*map(F.lit, REQUIRED)), _header("content"))
    files = files.withColumn("lacks", F.when(F.octet_length("content") > 0, lacks))
    status = F.when(F.col("content").isNull(), "missing").when(F.size("lacks") == 0, "loaded").otherwise("refused")
    return files.withColumn("status", status)


def _lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for file_id, name, content in zip(batch["file_id"], batch["file_name"], batch["content"]):
            records, first = csv_records(content), 1
            header = next(records, [])
            place = {c: header.index(c) if c in header else len(header) for c in CSV_COLUMNS}
            while block := list(islice(records, BLOCK_RECORDS)):
                values = {c: [(r[i] or None) if i < min(len(r), len(header)) else None for r in block]
                          for c, i in place.items()}
                yield pd.DataFrame({"file_id": file_id, "file_name": name,
                                    "line_no": range(first, first + len(block)), **values})
                first += len(block)


def reading_lines(files: DataFrame) -> DataFrame:
    """Every data record of the sensor CSV deliveries as text, numbered per file from 1.

    Columns are found by their header name; absent columns and empty fields are
    NULL. Files without a required column give no rows.
    """
    text = ", ".join(f"{c} string" for c in CSV_COLUMNS)
    loaded = csv_deliveries(files).where("status = 'loaded'").select("file_id", "file_name", "content")
    return loaded.mapInPandas(_lines, f"file_id long, file_name string, line_no long, {text}")


def _written(area: str, path: Column, content: Column) -> Column:
    """``path``, after writing ``content`` to it inside ``area``; a repeated task writes the same file again."""
    root = re.sub("^file:/+", "/", area)

    @F.pandas_udf("string")
    def write(paths: pd.Series, contents: pd.Series) -> pd.Series:
        from pyarrow import fs

        system, base = fs.FileSystem.from_uri(root)
        for name, data in zip(paths, contents):
            target = f"{base}/{name}"
            system.create_dir(target.rpartition("/")[0], recursive=True)
            with system.open_output_stream(target) as out:
                out.write(data)
        return paths

    return write.asNondeterministic()(path, content)


def can_land(files: DataFrame) -> Column:
    """Whether a delivery has content and a plain file name, which cannot lead out of the landing area."""
    return files["content"].isNotNull() & ~files["file_name"].rlike(r"[/\\]|^\.{0,2}$")


def land_deliveries(files: DataFrame, area: str) -> DataFrame:
    """Write delivered files unchanged into ``area`` and return the stored manifest, one row per landed file.

    Of deliveries of one source, day and name the last one remains. Missing
    files, and names with a path in them (:func:`can_land`), are skipped and
    replace nothing. Executors write the files; their
    bytes never reach Spark's driver.
    """
    day = F.to_date("delivered_at")
    present = files.where(can_land(files)).withColumn("ingest_date", day)
    last = present.groupBy("source", "ingest_date", "file_name").agg(
        F.max(F.struct("delivered_at", "file_id"))["file_id"].alias("file_id"))
    path = F.concat(F.lit("fonte="), "source", F.lit("/data="), F.date_format("ingest_date", "yyyy-MM-dd"),
                    F.lit("/"), "file_name")
    manifest = present.join(last.select("file_id"), "file_id", "left_semi").select(
        "source", "ingest_date", "file_name", "file_id", "origin_path",
        _written(f"{area}/files", path, F.col("content")).alias("landed_path"),
        F.col("delivered_at").cast("timestamp_ntz").alias("ingested_at"),
        round_half_even(F.octet_length("content") / F.lit(1024.0), 1).alias("size_kb"),
        F.md5("content").alias("md5"), F.lit("bronze").alias("layer"))
    manifest.write.mode("overwrite").parquet(f"{area}/manifest")
    return files.sparkSession.read.parquet(f"{area}/manifest")
