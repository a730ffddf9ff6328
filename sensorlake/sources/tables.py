"""Loading the input tables of a data folder.

Every table lives as ``<folder>/<name>.parquet``. Raw feed tables keep all
values as text; parsing happens in the silver jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS = "aq_readings"
STATION_SHEET = "station_sheet"
LANDINGS = "landings"
RIDE_SCENARIOS = "ride_scenarios"
QUALITY_RULES = "quality_rules"
RAW_FILES = "raw_files"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread an under-partitioned input over the cluster's cores.

    A table stored as a few large row groups scans in a few tasks, which
    would serialise all row-wise parsing. Only then is it redistributed, by
    the hash of its first two columns, which name a row in every input table:
    dealing rows in turn would sort them first, to be repeatable. A wide input (many files or row groups) is left as it is, so at
    scale this adds no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *df.columns[:2])
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of ``folder``, spread over the cores when it is narrow."""
    return spread(spark.read.parquet(table_path(folder, name)))


def count_rows(spark: SparkSession, folder: str, name: str) -> int:
    """Rows of an input table; only file footers are read."""
    return spark.read.parquet(table_path(folder, name)).count()


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Landed sensor CSV lines: one row per line, values as text."""
    return read_table(spark, folder, READINGS)


def station_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Station workbook rows: one row per sheet row, values as text."""
    return read_table(spark, folder, STATION_SHEET)


def landings(spark: SparkSession, folder: str) -> DataFrame:
    """File deliveries to the raw landing area."""
    return read_table(spark, folder, LANDINGS)


def ride_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Conditions submitted for a riding forecast."""
    return read_table(spark, folder, RIDE_SCENARIOS)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Expectation presets, one row per rule."""
    return read_table(spark, folder, QUALITY_RULES)


def raw_files(spark: SparkSession, folder: str, source: str | None = None) -> DataFrame:
    """Delivered files with their bytes, of one source or of all."""
    files = read_table(spark, folder, RAW_FILES)
    return files if source is None else files.where(files["source"] == source)
