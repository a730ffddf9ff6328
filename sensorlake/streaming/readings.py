"""Structured Streaming jobs over landed sensor files.

Every job reads a folder where sensor CSV contents land as Parquet files,
uses a checkpoint folder so a restart neither loses nor repeats input, and
runs with ``availableNow`` so one call processes everything that has landed
(the same code runs continuously with a processing-time trigger).

* :func:`clean_stream` - row-wise cleaning, appended to a cleaned-lines table.
* :func:`dedup_stream` - first line per reading key. Each batch adds its first
  lines to a log partitioned by batch and day; the table is the log's smallest
  line per key, so a smaller line arriving later replaces an earlier one.
* :func:`hourly_means_stream` - hourly windows per sensor over the
  de-duplicated stream; each batch recomputes only the windows it touched.
* :func:`silver_upsert_stream` - the silver table, rebuilt where a batch changes it.
* :func:`frozen_alerts_stream` - an alert on every stuck reading of that table.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sensorlake.functions.calendar import clock_hour, clock_micros
from sensorlake.plans import silver
from sensorlake.plans.reports import plain_name
from sensorlake.presets import FAVOURABLE_AQI_BELOW, FAVOURABLE_TEMP_BELOW

READINGS_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("line_no", LongType())]
    + [StructField(c, StringType()) for c in (
        "created_at", "sensor_location", "aqi", "pm25", "aqi_category", "temperature",
        "humidity", "wind_speed",
    )]
)
LINE_COLUMNS = (
    "file_name", "line_no", "sensor_location", "created_at", "aqi", "pm25", "aqi_category",
    "temperature", "humidity", "wind_speed",
)
KEY = ("sensor_location", "created_at")


# Landed bytes that one micro-batch takes: every batch has fixed costs, so their number must not follow the number of files.
BATCH_BYTES = 1 << 30


def files_stream(spark: SparkSession, schema: StructType, landed_dir: str, max_files: int | None = None) -> DataFrame:
    """Landed Parquet files as a stream of whole files: :data:`BATCH_BYTES` per micro-batch, or ``max_files``."""
    size = ("maxBytesPerTrigger", BATCH_BYTES) if max_files is None else ("maxFilesPerTrigger", max_files)
    return spark.readStream.schema(schema).option(*size).parquet(landed_dir)


def readings_stream(spark: SparkSession, landed_dir: str, max_files: int | None = None) -> DataFrame:
    """Landed sensor files as a stream.

    ``landed_dir`` is a folder or a glob of files; new files are picked up
    in modification-time order.
    """
    return files_stream(spark, READINGS_SCHEMA, landed_dir, max_files)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def each_batch(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None]) -> None:
    """Give every micro-batch of what has landed, and its id, to ``sink``."""
    _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink).trigger(availableNow=True).start())


# ------------------------------------------------------------------ clean


def clean_stream(spark: SparkSession, landed_dir: str, out_dir: str, checkpoint: str,
                 max_files: int | None = None) -> DataFrame:
    """Row-wise cleaning of every landed line, appended exactly once to ``out_dir``."""
    cleaned = silver.clean_readings(readings_stream(spark, landed_dir, max_files)).select(*LINE_COLUMNS)
    q = (
        cleaned.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return spark.read.schema(cleaned.schema).parquet(out_dir)


# ------------------------------------------------------------------ dedup


def _first_line() -> Column:
    """Aggregate: the smallest line by file name and line number."""
    return F.min(F.struct(*[c for c in LINE_COLUMNS if c not in KEY]))


def dedup_table(spark: SparkSession, out_dir: str, days: list[datetime.date] | None = None,
                batch_id: int | None = None) -> DataFrame:
    """The de-duplicated lines, of some days or all: the smallest line per key over the update log.

    With ``batch_id`` the column ``changed`` is 1 for keys that this batch brought.
    """
    log = spark.read.parquet(f"{out_dir}/log")
    if days is not None:
        log = log.where(F.col("day").isin(days))
    changed = [] if batch_id is None else [F.max(F.when(F.col("batch_id") == batch_id, 1)).alias("changed")]
    best = log.groupBy(*KEY).agg(_first_line().alias("l"), *changed)
    columns = [F.col(f"l.{c}").alias(c) if c not in KEY else F.col(c) for c in LINE_COLUMNS]
    return best.select(*columns, *["changed" for _ in changed])


def _write_updates(batch: DataFrame, batch_id: int, out_dir: str) -> DataFrame:
    """Write a batch's first line per key and return them read back, so later steps don't run the batch again.

    The lines are dealt by day, so each day of a batch is one file.
    """
    path = f"{out_dir}/log/batch_id={batch_id}"
    best = batch.withColumn("day", F.to_date("created_at")).repartition("day").groupBy("day", *KEY).agg(_first_line().alias("line"))
    rows = best.select(*KEY, "line.*", "day")
    rows.write.mode("overwrite").partitionBy("day").parquet(path)
    return batch.sparkSession.read.schema(rows.schema).parquet(path)


def dedup_stream(spark: SparkSession, landed_dir: str, out_dir: str, checkpoint: str,
                 max_files: int | None = None, on_batch=None) -> DataFrame:
    """Keep the first line per reading key across all batches, restarts included.

    The log is the state: it holds every key's lines and is never expired, so
    a key is never dropped as too late. Each batch's keys are written to
    ``<out>/log/batch_id=<n>`` with overwrite, so a replayed batch rewrites
    its own output instead of duplicating it.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = _write_updates(batch, batch_id, out_dir)
        if on_batch is not None:
            on_batch(rows, batch_id)

    each_batch(silver.clean_readings(readings_stream(spark, landed_dir, max_files)), checkpoint, sink)
    return dedup_table(spark, out_dir)


# --------------------------------------------------------- hourly windows

HOURLY_COLUMNS = ("sensor_location", "window_start", "window_end", "n_rows", "aqi_mean", "pm25_mean")


def _hourly(lines: DataFrame, changed: str = "true") -> DataFrame:
    """Hourly windows of ``lines``: those with a line for which ``changed`` holds."""
    from sensorlake.functions.numeric import exact_mean

    start = clock_hour(F.col("created_at"))
    return lines.groupBy("sensor_location", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        exact_mean("aqi").alias("aqi_mean"),
        exact_mean("pm25").alias("pm25_mean"),
        F.bool_or(F.expr(changed)).alias("changed"),
    ).where("changed").select(
        "sensor_location", "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "n_rows", "aqi_mean", "pm25_mean",
    )


def hourly_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest result per (sensor, window) over the window results log."""
    log = spark.read.parquet(f"{out_dir}/hourly")
    w = Window.partitionBy("sensor_location", "window_start").orderBy(F.col("batch_id").desc())
    return log.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").select(*HOURLY_COLUMNS)


def hourly_means_stream(spark: SparkSession, landed_dir: str, out_dir: str, checkpoint: str,
                        max_files: int | None = None) -> DataFrame:
    """Hourly windows per sensor over the de-duplicated stream; late rows update their window.

    A replaced line can lower or raise a window's mean, so windows are not
    folded incrementally: every batch recomputes just the windows it
    touched from the de-duplicated log (read only for the touched days).
    """

    def recompute(rows: DataFrame, batch_id: int) -> None:
        days = [r["day"] for r in rows.select("day").distinct().collect()]
        if not days:
            return
        windows = _hourly(dedup_table(spark, out_dir, days, batch_id), "changed is not null")
        windows.write.mode("overwrite").parquet(f"{out_dir}/hourly/batch_id={batch_id}")

    dedup_stream(spark, landed_dir, out_dir, checkpoint, max_files, on_batch=recompute)
    return hourly_table(spark, out_dir)


# ---------------------------------------------------------- stuck alerts


def frozen_alerts_stream(spark: SparkSession, landed_dir: str, out_dir: str, checkpoint: str,
                         max_files: int | None = None) -> DataFrame:
    """Alert on each reading whose sensor repeated the same AQI six times in a row.

    Late and re-sent lines change which readings are neighbours, so alerts come
    from the silver rows that each batch rebuilds around its changes: a late
    line can raise an alert or withdraw one.
    """
    silver_upsert_stream(spark, landed_dir, out_dir, checkpoint, max_files)
    return _newest_rows(spark, out_dir, ["aqi", "sensor_frozen"]).where("sensor_frozen = 1").select(*KEY, "aqi")


# ---------------------------------------------------------- silver upsert


SERIES_COLUMNS = ("sensor_frozen", "aqi_roll3h", "aqi_roll6h", "aqi_lag1h", "aqi_lag3h", "aqi_delta1h")


def _newest_rows(spark: SparkSession, out_dir: str, columns: Sequence[str]) -> DataFrame:
    """Each key's ``columns`` from its newest rebuild."""
    log = spark.read.parquet(f"{out_dir}/silver")
    return log.groupBy(*KEY).agg(F.max_by(F.struct(*columns), "batch_id").alias("r")).select(*KEY, "r.*")


def silver_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The incrementally maintained silver table; calendar columns follow from the time and aren't stored."""
    return silver.silver_columns(_newest_rows(spark, out_dir, [*silver.READING_VALUES, *SERIES_COLUMNS]))


def _near_changes(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    """``(sensor_location, day)`` that the rows around a batch's changes can lie on.

    The log of days names the days on which each sensor has readings. Features
    read five rows back, and each of these days has a row at least, so five days
    with readings on either side of a change always hold its neighbours.
    """
    days = spark.read.parquet(f"{out_dir}/days").groupBy("sensor_location", "day").agg(
        F.max(F.col("batch_id") == batch_id).alias("changed"))
    around = Window.partitionBy("sensor_location").orderBy("day").rowsBetween(-silver.SENSOR_LOOKBACK, silver.SENSOR_LOOKBACK)
    return days.withColumn("near", F.max("changed").over(around)).where("near").select("sensor_location", "day")


def silver_upsert_stream(spark: SparkSession, landed_dir: str, out_dir: str, checkpoint: str,
                         max_files: int | None = None) -> DataFrame:
    """Merge landed lines into the sensor silver table by reading key, batch by batch.

    The log of first lines decides which line holds each key (an earlier
    line by file order replaces a later one; a line landed twice changes
    nothing). A changed reading alters its own row and the next five of its
    series, so each batch rewrites just these, from the days around its
    changes; other days of the log are not read. Reading the table takes each
    key's row from its newest rewrite. The checkpoint records the processed
    files, so a restart resumes after the last committed batch and a replayed
    batch overwrites its own output.
    """

    def rebuild(rows: DataFrame, batch_id: int) -> None:
        rows.select("sensor_location", "day").distinct().write.mode("overwrite").parquet(f"{out_dir}/days/batch_id={batch_id}")
        near = _near_changes(spark, out_dir, batch_id)
        days = [r["day"] for r in near.select("day").distinct().collect()]
        lines = dedup_table(spark, out_dir, days, batch_id).withColumn("day", F.to_date("created_at"))
        lines = lines.join(near, ["sensor_location", "day"], "left_semi")

        def due(w: WindowSpec) -> list[Column]:
            return [F.max("changed").over(w.rowsBetween(-silver.SENSOR_LOOKBACK, 0)).alias("due")]

        rebuilt = silver.dedupe_and_features(lines, extra=due, extra_inputs=("changed",)).where("due = 1")
        rebuilt.select(*KEY, *silver.READING_VALUES, *SERIES_COLUMNS).write.mode("overwrite").parquet(
            f"{out_dir}/silver/batch_id={batch_id}")
        rows.select("file_name").distinct().write.mode("overwrite").parquet(
            f"{out_dir}/files/batch_id={batch_id}"
        )

    dedup_stream(spark, landed_dir, out_dir, checkpoint, max_files, on_batch=rebuild)
    return silver_table(spark, out_dir)


# ------------------------------------------------------- current conditions

CURRENT_VALUES = ("aqi", "pm25", "temperature", "humidity", "wind_speed")


def current_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest reading of every sensor and whether it favours riding; can be read while the stream runs."""
    log = spark.read.parquet(f"{out_dir}/current")
    latest = log.groupBy("sensor").agg(F.min("line").alias("line")).select("sensor", "line.*")
    favourable = (F.col("aqi") < FAVOURABLE_AQI_BELOW) & (F.col("temperature") < FAVOURABLE_TEMP_BELOW)
    return latest.select("sensor", "created_at", *CURRENT_VALUES, F.coalesce(favourable, F.lit(False)).alias("favourable"))


def current_conditions_stream(spark: SparkSession, landed_dir: str, out_dir: str, checkpoint: str,
                              max_files: int | None = None) -> DataFrame:
    """Keep the latest reading of every sensor current as files land.

    Spellings of one sensor's name are brought to one form. The newest line
    wins; of several with one time, the first by file name and line number, so
    late lines, lines landed twice and the order of files change nothing. Each
    batch writes the latest line of the sensors it brought under its own id,
    with overwrite, so a replayed batch changes nothing either.
    """
    cleaned = silver.clean_readings(readings_stream(spark, landed_dir, max_files))
    # newest first, so that the smallest struct is the line to keep
    line = F.struct((-clock_micros(F.col("created_at"))).alias("age"), "file_name", "line_no", "created_at", *CURRENT_VALUES)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spelled = batch.groupBy("sensor_location").agg(F.min(line).alias("line"))
        latest = spelled.groupBy(plain_name("sensor_location").alias("sensor")).agg(F.min("line").alias("line"))
        latest.write.mode("overwrite").parquet(f"{out_dir}/current/batch_id={batch_id}")

    each_batch(cleaned, checkpoint, sink)
    return current_table(spark, out_dir)
