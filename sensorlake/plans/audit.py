"""Audits of the cleaning jobs: step counts, rejected lines, duplicate keys, stuck episodes.

Step counts come from a few aggregations with conditional counts, never
one job per step. The one-row results are turned into the small audit
table on the driver.
"""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.operators.clean import null_outside, require_columns
from sensorlake.operators.series import frozen_flag, keep_first, series_window
from sensorlake.plans import silver
from sensorlake.presets import SENSOR_RANGES, STATUS_NOT_FOUND, TWO_STATION_CLAMPS

AUDIT_SCHEMA = (
    "step_no int, step string, before bigint, after bigint, removed bigint, "
    "pct_removed double, affected bigint, detail string"
)
STATION_AUDIT_SCHEMA = (
    "step_no int, step string, station string, measure string, before bigint, after bigint, "
    "removed bigint, pct_removed double, affected bigint, detail string"
)


def _pct(removed: int, before: int) -> float:
    """100·removed/before rounded half to even to 2 decimals; 0 when before is 0."""
    from decimal import ROUND_HALF_EVEN, Decimal

    if before == 0:
        return 0.0
    return float((Decimal(100 * removed) / Decimal(before)).quantize(Decimal("0.01"), ROUND_HALF_EVEN))


# ---------------------------------------------------------- rejected lines


def _typed_with_text(raw: DataFrame) -> DataFrame:
    return silver.typed_readings(raw.withColumn("created_at_text", F.col("created_at")))


def rejected_readings(raw: DataFrame) -> DataFrame:
    """Every input line that does not become a silver row, with the first reason."""
    t = _typed_with_text(raw)
    reason = (
        F.when(F.col("created_at").isNull(), F.lit("bad_time"))
        .when(F.col("sensor_location").isNull(), F.lit("no_sensor"))
        .when(F.coalesce(F.col("aqi_category") == STATUS_NOT_FOUND, F.lit(False)), F.lit("status_not_found"))
    )
    early = t.withColumn("reason", reason)
    valid = early.filter(F.col("reason").isNull())
    w = Window.partitionBy("sensor_location", "created_at").orderBy("file_name", "line_no")
    dups = valid.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") > 1).withColumn(
        "reason", F.lit("duplicate")
    )
    cols = ["file_name", "line_no", "sensor_location", F.col("created_at_text").alias("created_at"), "reason"]
    return early.filter(F.col("reason").isNotNull()).select(*cols).unionByName(dups.select(*cols))


def duplicate_reading_keys(raw: DataFrame) -> DataFrame:
    """Reading keys held by two or more valid lines, the winning line and whether copies differ.

    Copies of one (file_name, line_no) are the same landed line, so lines are
    counted once per key in a first group-by and compared in a second; both
    run on one hash partitioning by the reading key.
    """
    t = raw.withColumn("__ts", silver.reading_time("created_at"))
    valid = t.filter(
        F.col("__ts").isNotNull() & F.col("sensor_location").isNotNull()
        & (F.col("aqi_category").isNull() | (F.col("aqi_category") != STATUS_NOT_FOUND))
    ).repartition("sensor_location", "__ts")
    values = F.struct("aqi", "pm25", "aqi_category", "temperature", "humidity", "wind_speed")
    lines = valid.groupBy("sensor_location", "__ts", "file_name", "line_no").agg(
        F.count(F.lit(1)).alias("__copies"), F.min(values).alias("__v"), F.max(values).alias("__w"),
    )
    agg = lines.groupBy("sensor_location", F.col("__ts").alias("created_at")).agg(
        F.sum("__copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.min(F.struct("file_name", "line_no")).alias("__first"),
        F.min("__v").alias("__lo"),
        F.max("__w").alias("__hi"),
    )
    return agg.filter(F.col("n_rows") >= 2).select(
        "sensor_location", "created_at", "n_rows", "n_lines",
        F.col("__first.file_name").alias("first_file"), F.col("__first.line_no").alias("first_line"),
        (~F.col("__lo").eqNullSafe(F.col("__hi"))).alias("values_differ"),
    )


# -------------------------------------------------------- sensor audit


def iqair_clean_for_audit(raw: DataFrame, bucketed: bool = True) -> DataFrame:
    """The standalone sensor cleaning: as silver, but a NULL sensor is an ordinary series."""
    t = silver.typed_readings(raw)
    kept = t.filter(F.col("created_at").isNotNull()).filter(
        F.col("aqi_category").isNull() | (F.col("aqi_category") != STATUS_NOT_FOUND)
    )
    kept = kept.withColumns({k: null_outside(k, lo, hi) for k, (lo, hi) in SENSOR_RANGES.items()})

    def flag(w):
        return [frozen_flag("aqi", 6, w).alias("sensor_frozen_aqi")]

    return silver.dedupe_and_series(kept, flag, bucketed)


def iqair_cleaning_audit(spark: SparkSession, raw: DataFrame, cleaned: DataFrame | None = None) -> DataFrame:
    """Rows before and after each cleaning step, with values changed, one row per step."""
    require_columns(raw, silver.SENSOR_REQUIRED)
    t = silver.typed_readings(raw)
    has_time = F.col("created_at").isNotNull()
    status_ok = F.col("aqi_category").isNull() | (F.col("aqi_category") != STATUS_NOT_FOUND)
    kept = has_time & status_ok
    aggs = [
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if(has_time).alias("n_time"),
        F.count_if(kept).alias("n_status"),
        F.count_distinct(F.when(kept, F.struct("sensor_location", "created_at"))).alias("n_keys"),
    ]
    for c, (lo, hi) in SENSOR_RANGES.items():
        aggs.append(F.count_if(kept & F.col(c).isNotNull() & ~F.col(c).between(lo, hi)).alias(f"null_{c}"))
    a = t.agg(*aggs).collect()[0]
    cleaned = cleaned if cleaned is not None else iqair_clean_for_audit(raw)
    n_frozen = cleaned.agg(F.sum("sensor_frozen_aqi")).collect()[0][0] or 0

    rows = []

    def step(name: str, before: int, after: int, affected: int | None = None, detail: str = ""):
        removed = before - after
        rows.append((len(rows) + 1, name, before, after, removed, _pct(removed, before),
                     removed if affected is None else affected, detail))

    step("drop_invalid_datetime", a["n_raw"], a["n_time"], detail="created_at not a reading time")
    step("drop_invalid_status", a["n_time"], a["n_status"], detail=f"aqi_category = '{STATUS_NOT_FOUND}'")
    for c, (lo, hi) in SENSOR_RANGES.items():
        step(f"nullify_range_{c}", a["n_status"], a["n_status"], a[f"null_{c}"],
             detail=f"{c} outside [{lo}, {hi}] set to NULL")
    step("drop_duplicates", a["n_status"], a["n_keys"], detail="first line per (sensor_location, created_at)")
    step("flag_frozen", a["n_keys"], a["n_keys"], int(n_frozen), detail="six equal non-NULL aqi values")
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


# ------------------------------------------------------- station audit


def inmet_cleaning_audit(spark: SparkSession, n_sheet: int, cleaned: DataFrame) -> DataFrame:
    """Step audit of the two-station cleaning, with one clip row per station and measure.

    ``cleaned`` is the table of :func:`silver.two_station_with_groups`, whose
    rows say what the cleaning did to their group, so the ``n_sheet`` sheet rows
    are not read again. Block 2 keeps every row with a time.
    """
    counts = cleaned.groupBy("station").agg(
        F.count("*").alias("kept"), F.sum("group_rows").alias("rows"), F.sum("group_block1").alias("block1"),
        F.sum("group_stuck").alias("stuck")).collect()
    clipped = cleaned.select("station", F.explode("group_clipped").alias("measure")).groupBy("station", "measure").count().collect()
    clips = {(r["station"], r["measure"]): r["count"] for r in clipped}
    n_union, n_block1, n_frozen, n_clean = (sum(r[c] for r in counts) for c in ("rows", "block1", "stuck", "kept"))
    n_parsed = n_union - n_block1

    rows = []

    def step(name, before, after_, station=None, measure=None, affected=None, detail=""):
        removed = before - after_
        rows.append((len(rows) + 1, name, station, measure, before, after_, removed,
                     _pct(removed, before), removed if affected is None else affected, detail))

    step("drop_invalid_datetime", n_sheet, n_parsed, detail="data_hora not a reading time")
    step("status_pm25_ok", n_parsed, n_block1, detail="block 1 kept when PM2.5 status is 'Ok'")
    for r in sorted(counts, key=lambda r: (r["station"] is None, r["station"] or "")):
        for m, (lo, hi) in sorted(TWO_STATION_CLAMPS.items()):
            if (r["station"], m) in clips:
                step("clip", r["rows"], r["rows"], r["station"], m, clips[r["station"], m], detail=f"{m} clamped to [{lo}, {hi}]")
    step("union_stations", n_union, n_union, detail="block 1 and block 2 rows")
    step("flag_frozen", n_union, n_union, affected=n_frozen, detail="six equal non-NULL pm25 values")
    step("drop_duplicates", n_union, n_clean, detail="first row per (station, datetime)")
    return spark.createDataFrame(rows, STATION_AUDIT_SCHEMA)


def null_profile(two_station: DataFrame, measures=("pm25", "temp", "rh", "rain", "no2", "co")) -> DataFrame:
    """Percent of NULL values per measure over all rows of the two-station table."""
    agg = two_station.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(m).isNull()).alias(m) for m in measures],
    )
    cells = [F.struct(F.lit(m).alias("measure"), F.col(m).alias("k")) for m in measures]
    return agg.select("n", F.inline(F.array(*cells))).select(
        "measure",
        F.when(F.col("n") > 0, F.col("k") * F.lit(100.0) / F.col("n")).alias("null_pct"),
        F.col("n").alias("n_rows"),
    )


def retention(spark: SparkSession, tables: list[tuple[str, int, int]]) -> DataFrame:
    """Percent of rows kept for each ``(table, rows in, rows out)``."""
    out = []
    for name, inp, n in tables:
        pct = 0.0 if inp == 0 else float(
            (Decimal(100 * n) / Decimal(inp)).quantize(Decimal("0.1"), ROUND_HALF_EVEN))
        out.append((name, inp, n, pct))
    return spark.createDataFrame(out, "output string, n_raw bigint, n_clean bigint, pct_kept double")


# ------------------------------------------------------------------ gaps


def sensor_gaps(iq: DataFrame, longest: str = "INTERVAL 1 HOUR") -> DataFrame:
    """Pairs of consecutive readings of a sensor that lie more than ``longest`` apart.

    Windows that count rows reach across such gaps. The previous reading comes
    from the day-bucketed series window, so no task holds a whole series.
    """
    times = series_window(
        iq.select("sensor_location", "created_at"), ["sensor_location"], ["created_at"], 1,
        lambda w: [F.lag("created_at").over(w).alias("gap_start")], bucket=F.date_trunc("day", F.col("created_at")))
    gap = F.col("created_at") - F.col("gap_start")
    seconds = [F.date_part(F.lit(part), gap).cast("double") * size
               for part, size in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1))]
    return times.where(gap > F.expr(longest)).select(
        "sensor_location", "gap_start", F.col("created_at").alias("gap_end"),
        (seconds[0] + seconds[1] + seconds[2] + seconds[3]).alias("gap_seconds"))


# ---------------------------------------------------- stuck-sensor runs


def episode_marks(w) -> list:
    """Window columns that start episodes: the previous row's stuck flag and the row five back.

    The previous row's flag is recomputed from its own six-row frame, so the
    marks come from the same series pass as the silver features.
    """
    prev = w.rowsBetween(-6, -1)
    aqi = F.col("aqi")
    prev_stuck = (F.count(aqi).over(prev) == 6) & (F.min(aqi).over(prev) == F.max(aqi).over(prev))
    return [
        F.when(prev_stuck, F.lit(1)).otherwise(F.lit(0)).alias("__prev"),
        F.lag("created_at", 5).over(w).alias("__stuck_from"),
    ]


def stuck_sensor_episodes(iq: DataFrame) -> DataFrame:
    """Maximal runs of flagged readings per sensor, with span, length and the stuck value.

    Run starts are found with a one-row lag on the day-bucketed series
    window. Each flagged row is assigned to its run's start: within a day by
    a running maximum, across days by carrying the open run of the previous
    day through a small per-day table. Runs are then plain group-bys, so no
    task holds a whole series.
    """
    day = F.date_trunc("day", F.col("created_at"))
    if "__prev" in iq.columns:
        marked = iq.select("sensor_location", "created_at", "aqi", "sensor_frozen", "__prev", "__stuck_from")
    else:
        base = iq.select("sensor_location", "created_at", "aqi", "sensor_frozen")
        marked = series_window(base, ["sensor_location"], ["created_at"], 6, episode_marks, bucket=day)
    flagged = F.col("sensor_frozen") == 1
    is_start = flagged & (F.col("__prev").isNull() | (F.col("__prev") != 1))
    rows = marked.withColumn("__day", day).withColumn(
        "__start", F.when(is_start, F.col("created_at"))
    )
    in_day = Window.partitionBy("sensor_location", "__day").orderBy("created_at")
    rows = rows.withColumn(
        "__local_start",
        F.max("__start").over(in_day.rowsBetween(Window.unboundedPreceding, 0)),
    )
    days = rows.groupBy("sensor_location", "__day").agg(
        F.max_by("sensor_frozen", "created_at").alias("__ends_flagged"),
        F.max("__start").alias("__last_start"),
    )
    by_day = Window.partitionBy("sensor_location").orderBy("__day")
    days = days.withColumn(
        "__open", F.when(F.col("__ends_flagged") == 1, F.col("__last_start"))
    ).withColumn(
        "__carry_in",
        F.lag(F.when(F.col("__ends_flagged") == 1, F.lit(True)).otherwise(F.lit(False)), 1).over(by_day),
    ).withColumn(
        "__carried",
        F.last("__last_start", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)),
    )
    carry = days.select(
        "sensor_location", "__day",
        F.when(F.coalesce(F.col("__carry_in"), F.lit(False)), F.col("__carried")).alias("__carry"),
    )
    runs = rows.filter(flagged).join(carry, ["sensor_location", "__day"], "left").withColumn(
        "__run", F.coalesce("__local_start", "__carry")
    )
    return runs.groupBy("sensor_location", "__run").agg(
        F.min("created_at").alias("start_at"),
        F.max("created_at").alias("end_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("aqi").alias("aqi"),
        F.min_by("__stuck_from", "created_at").alias("first_stuck_at"),
    ).select("sensor_location", "start_at", "end_at", "n_rows", "aqi", "first_stuck_at")

