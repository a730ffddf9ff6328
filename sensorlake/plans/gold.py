"""Gold aggregates over the silver tables: the dashboard and export figures.

Every function takes cleaned DataFrames and returns one tidy DataFrame.
Aggregations run map-side first (partial aggregation), so a hot sensor only
costs one partial row per task. Dense grids (24 hours, 12 months, histogram
bins) are completed from a spine of group keys times slots.

Rounded means are exact: see :mod:`sensorlake.functions.numeric`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.calendar import month_abbrev, season
from sensorlake.functions.numeric import (
    exact_mean,
    mean_half_even,
    mean_of_means,
    percent_half_even,
    round_half_even,
)
from sensorlake.operators.stats import densify, least_squares, pair_count, pearson, with_quantiles
from sensorlake.presets import (
    CORRELATION_MEASURES,
    DESCRIBE_LABELS,
    RAIN_CLASSES,
    WHO_PM25_DAILY,
)

# ------------------------------------------------------------- sensor feed


def feed_summary(iq: DataFrame) -> DataFrame:
    """Headline numbers of the cleaned sensor feed (one row, unrounded)."""
    stats = iq.agg(
        F.count(F.lit(1)).alias("total"),
        exact_mean("aqi").alias("aqi_mean"),
        F.max("aqi").alias("aqi_max"),
        exact_mean("pm25").alias("pm25_mean"),
        exact_mean("temperature").alias("temp_mean"),
        exact_mean("humidity").alias("rh_mean"),
    )
    return with_quantiles(stats, iq, [], "aqi", [0.5]).select(
        "total", "aqi_mean", "aqi_max", F.col("__q")[0].alias("aqi_median"), "pm25_mean", "temp_mean", "rh_mean")


def sensor_list(iq: DataFrame) -> DataFrame:
    """Distinct sensors in code-point order, numbered from 1, with their count.

    The window runs over the distinct sensor names only.
    """
    from pyspark.sql import Window

    names = iq.select("sensor_location").filter(F.col("sensor_location").isNotNull()).distinct()
    w = Window.orderBy("sensor_location")
    return names.select(
        "sensor_location",
        F.row_number().over(w).alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("n_sensors"),
    )


def sensor_stats(iq: DataFrame) -> DataFrame:
    """Per sensor: readings with AQI, AQI mean/max/deviation, other means; 2 decimals."""
    return iq.groupBy("sensor_location").agg(
        F.count("aqi").alias("records"),
        mean_half_even("aqi", 2).alias("aqi_mean"),
        round_half_even(F.max("aqi"), 2).alias("aqi_max"),
        round_half_even(F.stddev_samp("aqi"), 2).alias("aqi_std"),
        mean_half_even("pm25", 2).alias("pm25_mean"),
        mean_half_even("temperature", 2).alias("temp_mean"),
        mean_half_even("humidity", 2).alias("rh_mean"),
    )


def hourly_by_sensor(iq: DataFrame) -> DataFrame:
    """Mean AQI per sensor and hour of day; all 24 hours, absent hours 0."""
    agg = iq.groupBy("sensor_location", F.col("hour")).agg(
        mean_half_even("aqi", 2).alias("aqi_mean"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    groups = iq.select("sensor_location").distinct()
    return densify(agg, groups, "hour", 0, 23, {"aqi_mean": 0.0, "n_rows": 0}).select(
        "sensor_location", F.col("hour").cast("int"), "aqi_mean",
        F.col("n_rows").cast("bigint"),
    )


def daily_by_sensor(iq: DataFrame) -> DataFrame:
    """Mean AQI per sensor and calendar day it reported."""
    return iq.groupBy("sensor_location", F.to_date("created_at").alias("date")).agg(
        mean_half_even("aqi", 2).alias("aqi_mean"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def daily_by_sensor_wide(daily: DataFrame) -> DataFrame:
    """One row per date with a map of each reporting sensor's daily mean.

    Each map holds at most one entry per sensor, so the collected lists are
    bounded by the number of sensors, not by readings.
    """
    entries = F.array_sort(F.collect_list(F.struct("sensor_location", "aqi_mean")))
    return daily.groupBy("date").agg(F.map_from_entries(entries).alias("aqi_by_sensor")).select(
        "date", "aqi_by_sensor", F.size("aqi_by_sensor").alias("n_sensors"),
    )


def sensor_box_stats(iq: DataFrame) -> DataFrame:
    """Exact box-plot statistics of AQI per sensor (linear-interpolated quartiles)."""
    stats = iq.groupBy("sensor_location").agg(
        F.min("aqi").alias("min"), F.max("aqi").alias("max"), exact_mean("aqi").alias("mean"))
    return with_quantiles(stats, iq, ["sensor_location"], "aqi", [0.25, 0.5, 0.75]).select(
        "sensor_location", "min",
        F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"),
        "max", "mean",
    )


def box_outliers(rows: DataFrame, stats: DataFrame, key: str, value: str) -> DataFrame:
    """Fences at 1.5 IQR, whiskers and outlier counts, from per-key quartiles.

    ``stats`` has one row per key, so the join is broadcast at runtime by
    adaptive execution when it is small, or shuffled with skew splitting.
    """
    fences = stats.filter(F.col("q1").isNotNull()).select(
        key,
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("upper_fence"),
    )
    v = F.col(value)
    lo, hi = F.col("lower_fence"), F.col("upper_fence")
    joined = rows.select(key, value).filter(v.isNotNull()).join(fences, on=key)
    return joined.groupBy(key, "lower_fence", "upper_fence").agg(
        F.min(F.when(v >= lo, v)).alias("whisker_low"),
        F.max(F.when(v <= hi, v)).alias("whisker_high"),
        F.count_if((v < lo) | (v > hi)).alias("n_outliers"),
        F.count(v).alias("n_values"),
    )


def sensor_box_outliers(iq: DataFrame, stats: DataFrame) -> DataFrame:
    return box_outliers(iq, stats, "sensor_location", "aqi").select(
        "sensor_location", "lower_fence", "upper_fence", "whisker_low", "whisker_high",
        "n_outliers", "n_values",
    )


def daily_sensor_rollup(iq: DataFrame) -> DataFrame:
    """Feed-wide daily means of AQI, temperature, humidity and PM2.5 (unrounded)."""
    return iq.groupBy(F.to_date("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        exact_mean("aqi").alias("aqi_mean"),
        exact_mean("temperature").alias("temp_mean"),
        exact_mean("humidity").alias("rh_mean"),
        exact_mean("pm25").alias("pm25_mean"),
    )


def daily_temp_aqi_correlation(rollup: DataFrame) -> DataFrame:
    """Pearson r of daily mean temperature and daily mean AQI."""
    return rollup.agg(
        pearson("temp_mean", "aqi_mean").alias("r"),
        pair_count("temp_mean", "aqi_mean").alias("n_days"),
    )


def daily_aqi_temperature_trend(rollup: DataFrame) -> DataFrame:
    """OLS line of daily mean AQI on daily mean temperature."""
    slope, intercept, r2, n = least_squares("temp_mean", "aqi_mean")
    return rollup.agg(
        slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2"), n.alias("n_days"),
    )


def favourable_conditions(summary: DataFrame) -> DataFrame:
    """Mobile card verdict from the feed's mean AQI and temperature."""
    from sensorlake.presets import (
        FAVOURABLE_AQI_BELOW,
        FAVOURABLE_INDEX,
        FAVOURABLE_LABELS,
        FAVOURABLE_TEMP_BELOW,
        LIGHT_JACKET_ABOVE,
    )

    aqi, temp = F.col("aqi_mean"), F.col("temp_mean")
    fav = F.coalesce((aqi < FAVOURABLE_AQI_BELOW) & (temp < FAVOURABLE_TEMP_BELOW), F.lit(False))
    return summary.select(
        "aqi_mean", "temp_mean",
        fav.alias("favourable"),
        F.when(fav, F.lit(FAVOURABLE_INDEX[0])).otherwise(F.lit(FAVOURABLE_INDEX[1])).alias("index"),
        F.when(fav, F.lit(FAVOURABLE_LABELS[0])).otherwise(F.lit(FAVOURABLE_LABELS[1])).alias("label"),
        F.when(temp > LIGHT_JACKET_ABOVE, F.lit("light")).otherwise(F.lit("heavy")).alias("jacket"),
    )


# ------------------------------------------------------------ station feed


def station_summary(st: DataFrame) -> DataFrame:
    """Per-station PM2.5 summary (unrounded)."""
    stats = st.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_rows"),
        exact_mean("pm25").alias("pm25_mean"),
        F.max("pm25").alias("pm25_max"),
        F.stddev_samp("pm25").alias("pm25_std"),
    )
    return with_quantiles(stats, st, ["station"], "pm25", [0.5]).select(
        "station", "n_rows", "pm25_mean", "pm25_max", F.col("__q")[0].alias("pm25_median"), "pm25_std")


def monthly_pm25_stats(st: DataFrame) -> DataFrame:
    """PM2.5 by month of year per station: mean, median, P75, max (years pooled)."""
    stats = st.groupBy("station", "month").agg(exact_mean("pm25").alias("mean"), F.max("pm25").alias("max"))
    return with_quantiles(stats, st, ["station", "month"], "pm25", [0.5, 0.75]).select(
        "station", "month", month_abbrev("month").alias("month_name"), "mean",
        F.col("__q")[0].alias("median"), F.col("__q")[1].alias("p75"), "max",
    )


def monthly_exceedance(st: DataFrame, limit: float = WHO_PM25_DAILY) -> DataFrame:
    """Percent of rows above ``limit`` per station and month; NULL PM2.5 counts in the base."""
    agg = st.groupBy("station", "month").agg(
        percent_half_even(F.count_if(F.col("pm25") > limit), F.count(F.lit(1)), 2).alias("pct_above"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    groups = st.select("station").distinct()
    return densify(agg, groups, "month", 1, 12, {"pct_above": 0.0, "n_rows": 0}).select(
        "station", F.col("month").cast("int"), "pct_above", F.col("n_rows").cast("bigint"),
    )


def hourly_by_season(st: DataFrame) -> DataFrame:
    """Mean PM2.5 per station, season present and hour 0-23."""
    st = st.withColumn("season_name", season("month", title=True))
    agg = st.groupBy("station", "season_name", "hour").agg(
        mean_half_even("pm25", 2).alias("pm25_mean"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    groups = st.select("station", "season_name").distinct()
    return densify(agg, groups, "hour", 0, 23, {"pm25_mean": 0.0, "n_rows": 0}).select(
        "station", F.col("season_name").alias("season"), F.col("hour").cast("int"),
        "pm25_mean", F.col("n_rows").cast("bigint"),
    )


def hourly_profile(st: DataFrame, key: str = "station") -> DataFrame:
    """Mean PM2.5 by hour of day per station, all 24 hours."""
    agg = st.groupBy(key, "hour").agg(
        mean_half_even("pm25", 2).alias("pm25_mean"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    groups = st.select(key).distinct()
    return densify(agg, groups, "hour", 0, 23, {"pm25_mean": 0.0, "n_rows": 0}).select(
        key, F.col("hour").cast("int"), "pm25_mean", F.col("n_rows").cast("bigint"),
    )


def hour_month_heatmap(st: DataFrame) -> DataFrame:
    """24 x 12 grid of mean PM2.5 per station; empty or all-NULL cells are 0."""
    agg = st.groupBy("station", "hour", "month").agg(
        mean_half_even("pm25", 2).alias("pm25_mean"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    hours = st.select("station").distinct().select(
        "station", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    )
    grid = densify(agg, hours, "month", 1, 12, {"n_rows": 0})
    return grid.select(
        "station", F.col("hour").cast("int"), F.col("month").cast("int"),
        F.coalesce(F.col("pm25_mean"), F.lit(0.0)).alias("pm25_mean"),
        F.col("n_rows").cast("bigint"),
    )


def pollutant_correlation(st: DataFrame, measures=CORRELATION_MEASURES) -> DataFrame:
    """Pearson matrix of the measures per station: 25 ordered pairs, 3 decimals.

    One aggregation computes every unordered pair; the result is exploded
    into both orders, so r(x, y) = r(y, x) by construction.
    """
    pairs = [(a, b) for i, a in enumerate(measures) for b in measures[i:]]
    aggs = []
    for a, b in pairs:
        aggs.append(pearson(a, b).alias(f"r__{a}__{b}"))
        aggs.append(pair_count(a, b).alias(f"n__{a}__{b}"))
    wide = st.groupBy("station").agg(*aggs)
    cells = []
    for a, b in pairs:
        for x, y in {(a, b), (b, a)}:
            cells.append(F.struct(
                F.lit(x).alias("x"), F.lit(y).alias("y"),
                F.col(f"r__{a}__{b}").alias("r"), F.col(f"n__{a}__{b}").alias("n_pairs"),
            ))
    long = wide.select("station", F.inline(F.array(*cells)))
    return long.select(
        "station", "x", "y", F.upper("x").alias("label_x"), F.upper("y").alias("label_y"),
        round_half_even("r", 3).alias("r"), "n_pairs",
    )


def daily_station_rollup(st: DataFrame) -> DataFrame:
    """Per station and day: mean PM2.5 and total rain (0 when all rain is NULL)."""
    from sensorlake.functions.numeric import micro_sum

    rain = micro_sum("rain").cast("double") / F.lit(1e6)
    return st.groupBy("station", F.to_date("datetime").alias("date")).agg(
        exact_mean("pm25").alias("pm25_mean"),
        F.coalesce(rain, F.lit(0.0)).alias("rain_total"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def rain_class(c: Column | str) -> tuple[Column, Column]:
    """Right-closed rain class of a daily total: (label, order 1-4); NULL outside."""
    c = F.col(c) if isinstance(c, str) else c
    label = None
    order = None
    for i, (lo, hi, name) in enumerate(RAIN_CLASSES, start=1):
        cond = (c > lo) & (c <= hi)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        order = F.when(cond, F.lit(i)) if order is None else order.when(cond, F.lit(i))
    return label, order


def rain_effect(daily: DataFrame) -> DataFrame:
    """Unweighted mean of daily mean PM2.5 per station and rain class."""
    label, order = rain_class("rain_total")
    classed = daily.select("station", "pm25_mean", label.alias("rain_class"), order.alias("class_order"))
    return classed.filter(F.col("rain_class").isNotNull()).groupBy(
        "station", "rain_class", "class_order"
    ).agg(
        mean_of_means("pm25_mean", 2).alias("pm25"),
        F.count(F.lit(1)).alias("n_days"),
    ).select("station", "rain_class", F.col("class_order").cast("int"), "pm25", "n_days")


def describe_measures(light: DataFrame, measures=DESCRIBE_LABELS) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max per station and measure; 2 decimals."""
    names = [m for m, _ in measures]
    long = light.select(
        "station",
        F.inline(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
            for m in names
        ])),
    )
    agg = long.groupBy("station", "measure").agg(
        F.count("value").alias("count"),
        mean_half_even("value", 2).alias("mean"),
        round_half_even(F.stddev_samp("value"), 2).alias("std"),
        round_half_even(F.min("value"), 2).alias("min"),
        round_half_even(F.max("value"), 2).alias("max"),
    )
    agg = with_quantiles(agg, long, ["station", "measure"], "value", [0.25, 0.5, 0.75])
    label = None
    for m, text in measures:
        cond = F.col("measure") == m
        label = F.when(cond, F.lit(text)) if label is None else label.when(cond, F.lit(text))
    return agg.select(
        "station", "measure", label.alias("label"), "count", "mean", "std", "min",
        round_half_even(F.col("__q")[0], 2).alias("p25"),
        round_half_even(F.col("__q")[1], 2).alias("p50"),
        round_half_even(F.col("__q")[2], 2).alias("p75"),
        "max",
    )


def peak_hours(st: DataFrame, key: str = "station", value: str = "pm25") -> DataFrame:
    """Hour of the highest and lowest hourly mean per key; ties to the earliest hour."""
    hourly = st.groupBy(key, "hour").agg(exact_mean(value).alias("m")).filter(F.col("m").isNotNull())
    return hourly.groupBy(key).agg(
        F.min_by(F.struct("hour", "m"), F.struct(-F.col("m"), F.col("hour"))).alias("__peak"),
        F.min_by(F.struct("hour", "m"), F.struct(F.col("m"), F.col("hour"))).alias("__low"),
    ).select(
        key,
        F.col("__peak.hour").cast("int").alias("peak_hour"), F.col("__peak.m").alias("peak_mean"),
        F.col("__low.hour").cast("int").alias("low_hour"), F.col("__low.m").alias("low_mean"),
    )


def season_histogram(light: DataFrame, width: float = 2.5, bins: int = 40) -> DataFrame:
    """Fixed bins of ``width`` from 0 per station and season (PM2.5 below bins·width)."""
    top = width * bins
    rows = light.filter(F.col("pm25") < top)
    b = (F.floor(F.col("pm25") / F.lit(width)) + 1).cast("int")
    agg = rows.groupBy("station", "season", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    groups = rows.select("station", "season").distinct()
    out = densify(agg, groups, "bin", 1, bins, {"count": 0})
    center = round_half_even(F.lit(width) * F.col("bin") - F.lit(width / 2), 1)
    return out.select(
        "station", "season", F.col("bin").cast("int"), center.alias("bin_center"),
        F.col("count").cast("bigint"),
    )


def _bin_lower(b: Column) -> Column:
    return F.col("lo") + (b - 1) * F.col("width")


def _bin_upper(b: Column) -> Column:
    return F.col("lo") + b * F.col("width")


def season_histogram_auto(light: DataFrame, bins: int = 30) -> DataFrame:
    """Equal bins spanning each station and season's own PM2.5 range; last bin closed."""
    rows = light.filter(F.col("pm25").isNotNull()).select("station", "season", "pm25")
    bounds = rows.groupBy("station", "season").agg(
        F.min("pm25").alias("__mn"), F.max("pm25").alias("__mx")
    ).select(
        "station", "season",
        F.when(F.col("__mn") == F.col("__mx"), F.col("__mn") - 0.5).otherwise(F.col("__mn")).alias("lo"),
        F.when(F.col("__mn") == F.col("__mx"), F.col("__mx") + 0.5).otherwise(F.col("__mx")).alias("hi"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(bins))
    guess = F.least(F.greatest(F.floor((F.col("pm25") - F.col("lo")) / F.col("width")) + 1, F.lit(1)), F.lit(bins))
    joined = rows.join(bounds, on=["station", "season"]).withColumn("__g", guess.cast("int"))
    g = F.col("__g")
    fixed = (
        F.when((g > 1) & (F.col("pm25") < _bin_lower(g)), g - 1)
        .when((g < bins) & (F.col("pm25") >= _bin_upper(g)), g + 1)
        .otherwise(g)
    )
    agg = joined.groupBy("station", "season", fixed.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    out = densify(agg, bounds.select("station", "season"), "bin", 1, bins, {"count": 0})
    out = out.join(bounds, on=["station", "season"])
    return out.select(
        "station", "season", F.col("bin").cast("int"),
        _bin_lower(F.col("bin")).alias("lower"), _bin_upper(F.col("bin")).alias("upper"),
        F.col("count").cast("bigint"),
    )


def no2_pm25_trend_by_season(light: DataFrame) -> DataFrame:
    """OLS line of PM2.5 on NO2 per season over rows with PM2.5 below 100."""
    rows = light.filter((F.col("pm25") < 100) & F.col("no2").isNotNull())
    slope, intercept, r2, n = least_squares("no2", "pm25")
    return rows.groupBy("season").agg(
        slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2"), n.alias("n"),
    )


# ------------------------------------------------------------- both feeds


def compare_hourly_feeds(light_st: DataFrame, light_iq: DataFrame) -> DataFrame:
    """Station PM2.5 and sensor AQI by hour of day, side by side (2 decimals)."""
    st = light_st.groupBy("hour").agg(
        mean_half_even("pm25", 2).alias("inmet_pm25"), F.lit(True).alias("__st")
    )
    iq = light_iq.filter(F.col("created_at").isNotNull()).groupBy("hour").agg(
        mean_half_even("aqi", 2).alias("iqair_aqi"), F.lit(True).alias("__iq")
    )
    spine = st.sparkSession.range(0, 24).select(F.col("id").cast("int").alias("hour"))
    out = spine.join(st, "hour", "left").join(iq, "hour", "left")
    return out.select(
        "hour",
        F.when(F.col("__st").isNull(), F.lit(0.0)).otherwise(F.col("inmet_pm25")).alias("inmet_pm25"),
        F.when(F.col("__iq").isNull(), F.lit(0.0)).otherwise(F.col("iqair_aqi")).alias("iqair_aqi"),
    )


def cross_validate_feeds(st_rows: DataFrame, iq: DataFrame) -> DataFrame:
    """Peak and low hours of both feeds, their concordance and overall means.

    Both feeds go through one union and two small aggregations (per feed
    and hour, then per feed), so no join is needed to put them side by side.
    """
    from sensorlake.functions.numeric import micro_sum, rounded_ratio

    values = st_rows.select(F.lit("inmet").alias("feed"), "hour", F.col("pm25").alias("v")).unionByName(
        iq.select(F.lit("iqair").alias("feed"), "hour", F.col("aqi").alias("v"))
    )
    hourly = values.groupBy("feed", "hour").agg(
        micro_sum("v").alias("units"), F.count("v").alias("n"), exact_mean("v").alias("m"),
    )
    ranked = F.when(F.col("m").isNotNull(), F.struct("hour", "m"))
    per_feed = hourly.groupBy("feed").agg(
        F.min_by(ranked, F.when(F.col("m").isNotNull(), F.struct(-F.col("m"), F.col("hour")))).alias("peak"),
        F.min_by(ranked, F.when(F.col("m").isNotNull(), F.struct(F.col("m"), F.col("hour")))).alias("low"),
        F.sum("units").alias("units"),
        F.sum("n").alias("n"),
    ).withColumn(
        "mean",
        rounded_ratio(F.col("units"), F.col("n") * F.lit(10**4)).cast("double") / F.lit(100.0),
    )

    def pick(feed: str, c: Column) -> Column:
        return F.max(F.when(F.col("feed") == feed, c))

    one = per_feed.agg(
        pick("inmet", F.col("peak.hour")).cast("int").alias("inmet_peak_hour"),
        pick("iqair", F.col("peak.hour")).cast("int").alias("iqair_peak_hour"),
        pick("inmet", F.col("low.hour")).cast("int").alias("inmet_low_hour"),
        pick("iqair", F.col("low.hour")).cast("int").alias("iqair_low_hour"),
        pick("inmet", F.col("mean")).alias("inmet_pm25_mean"),
        pick("iqair", F.col("mean")).alias("iqair_aqi_mean"),
    )
    return one.select(
        "inmet_peak_hour", "iqair_peak_hour", "inmet_low_hour", "iqair_low_hour",
        (F.abs(F.col("inmet_peak_hour") - F.col("iqair_peak_hour")) <= 3).alias("peak_concordant"),
        (F.abs(F.col("inmet_low_hour") - F.col("iqair_low_hour")) <= 3).alias("low_concordant"),
        "inmet_pm25_mean", "iqair_aqi_mean",
    )


def total_records(iq: DataFrame, st: DataFrame) -> DataFrame:
    """Cleaned rows of both feeds and their sum, as the headline counter."""
    tagged = iq.select(F.lit(True).alias("is_iq")).unionByName(st.select(F.lit(False).alias("is_iq")))
    return tagged.agg(
        F.count_if(F.col("is_iq")).alias("iqair_rows"),
        F.count_if(~F.col("is_iq")).alias("inmet_rows"),
    ).select(
        "iqair_rows", "inmet_rows", (F.col("iqair_rows") + F.col("inmet_rows")).alias("total_rows"),
    )


# ------------------------------------------------------- sketches at scale

APPROX_ACCURACY = 10_000  # percentile_approx relative rank error 1/accuracy


def approx_monthly_pm25_quantiles(st: DataFrame) -> DataFrame:
    """Approximate monthly median and P75 per station from mergeable quantile sketches."""
    rows = st.filter(F.col("pm25").isNotNull())
    q = F.percentile_approx("pm25", [0.5, 0.75], APPROX_ACCURACY)
    return rows.groupBy("station", "month").agg(F.count("pm25").alias("n"), q.alias("__q")).select(
        "station", F.col("month").cast("int"), "n",
        F.col("__q")[0].alias("median"), F.col("__q")[1].alias("p75"),
    )


def approx_sensor_box_stats(iq: DataFrame) -> DataFrame:
    """Approximate AQI quartiles per sensor with exact count, minimum, maximum and mean."""
    rows = iq.filter(F.col("aqi").isNotNull())
    q = F.percentile_approx("aqi", [0.25, 0.5, 0.75], APPROX_ACCURACY)
    return rows.groupBy("sensor_location").agg(
        F.count("aqi").alias("n"), F.min("aqi").alias("min"), q.alias("__q"),
        F.max("aqi").alias("max"), exact_mean("aqi").alias("mean"),
    ).select(
        "sensor_location", "n", "min",
        F.greatest(F.col("__q")[0], F.col("min")).alias("q1"),
        F.col("__q")[1].alias("median"),
        F.least(F.col("__q")[2], F.col("max")).alias("q3"),
        "max", "mean",
    )


EXACT_BELOW = 100


def approx_daily_active_sensors(iq: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct sensors per day from a HyperLogLog sketch, made exact for small days.

    Days whose sketch estimate is small (well under twice the exactness
    bound) are recounted exactly from their distinct (date, sensor) pairs,
    which are few by construction; large days keep the sketch (about 1%
    relative error at this setting).
    """
    days = iq.select(F.to_date("created_at").alias("date"), "sensor_location")
    approx = days.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("sensor_location", rsd).alias("__approx"),
    )
    small = approx.filter(F.col("__approx") < 2 * EXACT_BELOW).select("date")
    exact = (
        days.join(small, "date", "left_semi")
        .filter(F.col("sensor_location").isNotNull())
        .distinct()
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("__exact"))
    )
    return approx.join(exact, "date", "left").select(
        "date", "n_rows", F.coalesce("__exact", "__approx").cast("bigint").alias("active_sensors"),
    )


# ----------------------------------------------------------------- samples

SAMPLE_SEED = 42


def _sample_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("file_name"), F.col("row_no"))


def pm25_sample(light: DataFrame, n: int = 800, seed: int = SAMPLE_SEED) -> DataFrame:
    """``min(n, rows)`` distinct station hours with PM2.5 below 100, seeded and uniform.

    The rows with the ``n`` smallest seeded hashes of their row key: a
    bounded top-k, so each task keeps at most ``n`` rows.
    """
    rows = light.filter(F.col("pm25") < 100)
    picked = rows.orderBy(_sample_key(seed), "file_name", "row_no").limit(n)
    return picked.select(
        "file_name", "row_no", "season",
        round_half_even("no2", 2).alias("no2"), round_half_even("pm25", 2).alias("pm25"),
    )


def season_sample(light: DataFrame, n: int = 200, seed: int = SAMPLE_SEED) -> DataFrame:
    """Up to ``n`` seeded random station hours per season (two-stage top-k, salted)."""
    from sensorlake.operators.stats import top_k_per_group

    keyed = light.withColumn("__h", _sample_key(seed))
    picked = top_k_per_group(keyed, ["season"], [F.col("__h"), F.col("file_name"), F.col("row_no")], n)
    return picked.select("file_name", "row_no", "season", "pm25", "no2")
