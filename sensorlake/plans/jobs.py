"""Named jobs over a data folder: each takes ``(spark, folder)`` and returns a DataFrame.

A folder holds the input tables as ``<name>.parquet``. These functions wire
the loaders, silver jobs and aggregates together; results are lazy unless a
job must write (models, landing area, reports), which it does under the
session's workspace (:mod:`sensorlake.sources.workspace`).
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.clock import rolling_hours
from sensorlake.plans import advice, audit, delivered, forecast, gold, hourly, model, quality, reports, runs, silver
from sensorlake.sources import deliveries, landing, layers, tables, workbooks
from sensorlake.sources.files import load_table, save_table, write_report
from sensorlake.sources.workspace import output_path

# ------------------------------------------------------------------ inputs


def _iq(spark: SparkSession, folder: str) -> DataFrame:
    """The sensor silver table, from the stored layer (built once per input version)."""
    return layers.silver_layer(
        spark, folder, "iqair_silver", [tables.READINGS],
        lambda: silver.iqair_silver(tables.readings(spark, folder)),
    )


def _st(spark: SparkSession, folder: str) -> DataFrame:
    """The station silver table, from the stored layer (built once per input version)."""
    return layers.silver_layer(
        spark, folder, "inmet_silver", [tables.STATION_SHEET],
        lambda: silver.inmet_silver(tables.station_sheet(spark, folder)),
    )


def _two(spark: SparkSession, folder: str) -> DataFrame:
    """The two-station table with its group columns, from the stored layer."""
    return layers.silver_layer(
        spark, folder, "two_station", [tables.STATION_SHEET],
        lambda: silver.two_station_with_groups(tables.station_sheet(spark, folder)),
    )


def _light_st(spark: SparkSession, folder: str) -> DataFrame:
    return silver.light_load_inmet(tables.station_sheet(spark, folder))


def _light_iq(spark: SparkSession, folder: str) -> DataFrame:
    return silver.light_load_iqair(tables.readings(spark, folder))


def _report(spark: SparkSession, folder: str, name: str, report: DataFrame) -> DataFrame:
    """Append a small report (one row per table, step or rule) to the workspace and return its rows."""
    report = spark.createDataFrame(report.collect(), report.schema)
    write_report(report, output_path(spark, folder, "reports", name))
    return report


# ------------------------------------------------------------------ silver


def iqair_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor silver table: typed, filtered, de-duplicated in file order, stuck flag, calendar and rolling AQI."""
    table = _iq(spark, folder)
    _report(spark, folder, "iqair_silver", audit.retention(
        spark, [("iqair_silver", tables.count_rows(spark, folder, tables.READINGS), table.count())]))
    return table


def inmet_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Station silver table: first station of each workbook, typed, clamped, de-duplicated, with features."""
    table = _st(spark, folder)
    _report(spark, folder, "inmet_silver", audit.retention(
        spark, [("inmet_silver", tables.count_rows(spark, folder, tables.STATION_SHEET), table.count())]))
    return table


def inmet_two_station_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Both stations of every workbook as one long table, with status masks, clamps and features."""
    table = _two(spark, folder)
    _report(spark, folder, "inmet_two_station_steps",
            audit.inmet_cleaning_audit(spark, tables.count_rows(spark, folder, tables.STATION_SHEET), table))
    _report(spark, folder, "inmet_two_station_nulls", audit.null_profile(table))
    return table.drop(*silver.GROUP_COLUMNS)


def light_load_iqair(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard load of the sensor feed: typed values and calendar keys, nothing dropped."""
    return _light_iq(spark, folder)


def light_load_inmet(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard load of the first station: status filter, clamps, PM2.5 range and season."""
    return _light_st(spark, folder)


def time_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar features for every distinct parsed reading time."""
    return silver.time_dimension(tables.readings(spark, folder))


# ------------------------------------------------------------ sensor gold


def feed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline numbers of the cleaned sensor feed."""
    return gold.feed_summary(_iq(spark, folder))


def sensor_list(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct sensors with their position and count."""
    return gold.sensor_list(_iq(spark, folder))


def sensor_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor AQI count, mean, maximum, deviation and other means (2 decimals)."""
    return gold.sensor_stats(_iq(spark, folder))


def hourly_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Mean AQI per sensor and hour of day, all 24 hours."""
    return gold.hourly_by_sensor(_iq(spark, folder))


def daily_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Mean AQI per sensor and reporting day."""
    return gold.daily_by_sensor(_iq(spark, folder))


def daily_by_sensor_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Daily AQI means of all sensors aligned by date in one map per date."""
    return gold.daily_by_sensor_wide(gold.daily_by_sensor(_iq(spark, folder)))


def sensor_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Exact box-plot statistics of AQI per sensor."""
    return gold.sensor_box_stats(_iq(spark, folder))


def sensor_box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Fences, whiskers and outlier counts of each sensor's AQI at 1.5 IQR."""
    iq = _iq(spark, folder)
    return gold.sensor_box_outliers(iq, gold.sensor_box_stats(iq))


def daily_sensor_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Feed-wide daily means of AQI, temperature, humidity and PM2.5."""
    return gold.daily_sensor_rollup(_iq(spark, folder))


def daily_temp_aqi_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of daily mean temperature and daily mean AQI."""
    return gold.daily_temp_aqi_correlation(gold.daily_sensor_rollup(_iq(spark, folder)))


def daily_aqi_temperature_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of daily mean AQI on daily mean temperature."""
    return gold.daily_aqi_temperature_trend(gold.daily_sensor_rollup(_iq(spark, folder)))


def favourable_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Mobile card verdict from the feed's mean AQI and temperature."""
    return gold.favourable_conditions(gold.feed_summary(_iq(spark, folder)))


# ----------------------------------------------------------- station gold


def station_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-station PM2.5 rows, mean, maximum, median and deviation."""
    return gold.station_summary(_st(spark, folder))


def monthly_pm25_stats(spark: SparkSession, folder: str) -> DataFrame:
    """PM2.5 mean, median, P75 and maximum per station and month of year."""
    return gold.monthly_pm25_stats(_st(spark, folder))


def monthly_exceedance(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of hours above the WHO daily PM2.5 guideline per station and month."""
    return gold.monthly_exceedance(_st(spark, folder))


def hourly_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Mean PM2.5 per station, season and hour of day."""
    return gold.hourly_by_season(_st(spark, folder))


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean PM2.5 per station and hour of day over all days."""
    return gold.hourly_profile(_st(spark, folder))


def hour_month_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """24 x 12 grid of mean PM2.5 per station, gaps as zero."""
    return gold.hour_month_heatmap(_st(spark, folder))


def pollutant_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson matrix of PM2.5, NO2, CO, O3 and rain per station."""
    return gold.pollutant_correlation(_st(spark, folder))


def daily_station_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and day: mean PM2.5 and total rain."""
    return gold.daily_station_rollup(_st(spark, folder))


def rain_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily PM2.5 per class of daily rain, per station."""
    return gold.rain_effect(gold.daily_station_rollup(_st(spark, folder)))


def peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of the highest and lowest mean PM2.5 per station."""
    return gold.peak_hours(_st(spark, folder))


def describe_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, minimum, quartiles and maximum of six station measures."""
    return gold.describe_measures(_light_st(spark, folder))


def season_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """PM2.5 histogram per station and season in 40 fixed bins of 2.5."""
    return gold.season_histogram(_light_st(spark, folder))


def season_histogram_auto(spark: SparkSession, folder: str) -> DataFrame:
    """PM2.5 histogram per station and season in 30 bins over its own range."""
    return gold.season_histogram_auto(_light_st(spark, folder))


def no2_pm25_trend_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of PM2.5 on NO2 per season."""
    return gold.no2_pm25_trend_by_season(_light_st(spark, folder))


# -------------------------------------------------------------- both feeds


def compare_hourly_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Station PM2.5 and sensor AQI by hour of day, side by side."""
    return gold.compare_hourly_feeds(_light_st(spark, folder), _light_iq(spark, folder))


def cross_validate_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Whether both feeds peak and bottom out within three hours, with both means."""
    two = _two(spark, folder)
    return gold.cross_validate_feeds(two.filter(F.col("block") == 1), _iq(spark, folder))


def total_records(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows of both feeds and their sum."""
    return gold.total_records(_iq(spark, folder), _st(spark, folder))


# ------------------------------------------------------------------ advice


def ride_outlook_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Riding score, bands and gear for every measured station hour."""
    return advice.ride_outlook_by_hour(_st(spark, folder))


def weather_gear_by_reading(spark: SparkSession, folder: str) -> DataFrame:
    """The nine weather-and-air gear rules on every cleaned station hour."""
    return advice.weather_gear_by_reading(_two(spark, folder))


def season_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Static seasonal riding level for each submitted scenario."""
    return advice.season_advice(tables.ride_scenarios(spark, folder))


# ----------------------------------------------------------------- landing


def _contents(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {"iqair": tables.readings(spark, folder), "inmet": tables.station_sheet(spark, folder)}


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    """What the landing area holds, stored once per version of the deliveries and read by all later jobs."""
    return layers.silver_layer(
        spark, folder, "landing_manifest", [tables.LANDINGS, tables.READINGS, tables.STATION_SHEET],
        lambda: landing.landing_manifest(tables.landings(spark, folder), _contents(spark, folder)))


def land_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land every delivered file under source and ingest date and write the manifest."""
    return landing.land_files(
        tables.landings(spark, folder), _contents(spark, folder), output_path(spark, folder, "bronze"), _manifest(spark, folder)
    )


def latest_landed_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, the landed file with the newest modification time."""
    return landing.latest_landed_file(_manifest(spark, folder))


# ----------------------------------------------------------------- quality


def _verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_suite(
        spark, tables.quality_rules(spark, folder),
        {"iqair": _iq(spark, folder), "inmet": _st(spark, folder)},
    )


def quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """One verdict per expectation rule against both silver tables."""
    return _report(spark, folder, "quality", _verdicts(spark, folder))


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Totals by severity per feed and whether the run may go on."""
    return quality.quality_gate(tables.quality_rules(spark, folder), _verdicts(spark, folder))


# ------------------------------------------------------------------- model


def model_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows of the PM2.5 model from the station silver table (parity rules)."""
    return model.model_features(_st(spark, folder))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffled 80/20 split of the feature rows, exact and stable for seed 42."""
    return model.train_test_split(model_features(spark, folder)).select("station", "datetime", "split")


def model_folders(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Where runs and models of the present station input are kept."""
    key = layers.input_fingerprint(spark, folder, [tables.STATION_SHEET])
    return output_path(spark, folder, "runs", key), output_path(spark, folder, "models", key)


def pm25_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate, save and record the boosted-tree PM2.5 model."""
    runs, models = model_folders(spark, folder)
    _, run = model.train_parity(spark, model_features(spark, folder), runs, models)
    return run


def _parity_model(spark: SparkSession, folder: str):
    runs, models = model_folders(spark, folder)
    found = model.latest_model(spark, runs, "parity")
    if found is None:
        found, _ = model.train_parity(spark, model_features(spark, folder), runs, models)
    return found


def pm25_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted PM2.5 for every feature row with the recorded model."""
    split = model.train_test_split(model_features(spark, folder))
    return model.predictions(_parity_model(spark, folder), split)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of each model feature, ranked, with percent and label."""
    return model.feature_importance(spark, _parity_model(spark, folder))


def actual_vs_predicted(spark: SparkSession, folder: str) -> DataFrame:
    """Actual and predicted PM2.5 for the first 120 test rows."""
    return model.actual_vs_predicted(pm25_predictions(spark, folder))


def scenario_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows for submitted riding scenarios."""
    return model.scenario_features(tables.ride_scenarios(spark, folder))


def scenario_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted PM2.5, score, band and gear for each submitted scenario."""
    return model.scenario_advice(tables.ride_scenarios(spark, folder), _parity_model(spark, folder))


def causal_pm25_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and evaluate the forecast-honest model (past rows, temporal split)."""
    runs, models = model_folders(spark, folder)
    return model.train_causal(spark, _st(spark, folder), runs, models)


# ------------------------------------------------------------------ audits


def rejected_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed sensor line the silver cleaning drops, with the first reason."""
    return layers.silver_layer(
        spark, folder, "rejected_readings", [tables.READINGS],
        lambda: audit.rejected_readings(tables.readings(spark, folder)),
    )


def duplicate_reading_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Reading keys held by several valid lines, the winning line and whether copies differ."""
    return audit.duplicate_reading_keys(tables.readings(spark, folder))


def iqair_cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before and after each sensor cleaning step, with values changed."""
    raw = tables.readings(spark, folder)
    cleaned = layers.silver_layer(
        spark, folder, "iqair_cleaned", [tables.READINGS], lambda: audit.iqair_clean_for_audit(raw))
    return _report(spark, folder, "iqair_cleaning", audit.iqair_cleaning_audit(spark, raw, cleaned))


def inmet_cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Step audit of the two-station cleaning with clamped values per station and measure."""
    steps = audit.inmet_cleaning_audit(spark, tables.count_rows(spark, folder, tables.STATION_SHEET), _two(spark, folder))
    return _report(spark, folder, "inmet_cleaning", steps)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of missing values per measure in the two-station table."""
    return audit.null_profile(_two(spark, folder))


def silver_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows in, cleaned rows out and percent kept per cleaned table."""
    n_raw, n_sheet = (tables.count_rows(spark, folder, n) for n in (tables.READINGS, tables.STATION_SHEET))
    return _report(spark, folder, "silver_retention", audit.retention(spark, [
        ("iqair_silver", n_raw, _iq(spark, folder).count()), ("inmet_silver", n_sheet, _st(spark, folder).count()),
        ("inmet_two_station_clean", 2 * n_sheet, _two(spark, folder).count()),
    ]))


def sensor_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps of more than an hour between consecutive readings of a sensor."""
    return audit.sensor_gaps(_iq(spark, folder))


def stuck_sensor_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal runs of stuck readings per sensor with span, length and value."""
    return audit.stuck_sensor_episodes(_iq(spark, folder))


# --------------------------------------------------------------- sketches


def approx_monthly_pm25_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based monthly PM2.5 median and P75 per station."""
    return gold.approx_monthly_pm25_quantiles(_st(spark, folder))


def approx_sensor_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based AQI quartiles per sensor with exact count, min, max and mean."""
    return gold.approx_sensor_box_stats(_iq(spark, folder))


def approx_daily_active_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sensors per day from a sketch, exact for small days."""
    return gold.approx_daily_active_sensors(_iq(spark, folder))


# ----------------------------------------------------------------- samples


def pm25_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded uniform sample of 800 station hours with PM2.5 below 100."""
    return gold.pm25_sample(_light_st(spark, folder))


def season_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 200 seeded random station hours per season."""
    return gold.season_sample(_light_st(spark, folder))


# -------------------------------------------------------------------- runs


def gold_aggregations(spark: SparkSession, folder: str) -> DataFrame:
    """Build the eleven gold aggregates from stored silver tables in one run."""
    out = output_path(spark, folder, "gold_run")
    tabs = runs.write_silver(spark, folder, out)
    return runs.build_gold(spark, tabs["iqair"], tabs["inmet"], out)


def web_export_document(spark: SparkSession, folder: str) -> DataFrame:
    """Write the single nested export document of aggregates, samples and model outputs."""
    r, m = model_folders(spark, folder)
    return runs.web_export(spark, folder, output_path(spark, folder, "export_run"), r, m)


def medallion_run(spark: SparkSession, folder: str) -> DataFrame:
    """The run's step records; a failed quality gate is the last record."""
    r, m = model_folders(spark, folder)
    out = runs.run_folder(spark, folder)
    try:
        return runs.medallion_run(spark, folder, out, r, m)
    except runs.QualityGateFailed:
        return spark.read.parquet(f"{out}/_run_state")


def standalone_clean_run(spark: SparkSession, folder: str) -> DataFrame:
    """Clean both feeds with audits, cross-check them and write one run report."""
    return runs.standalone_clean_run(spark, folder, output_path(spark, folder, "standalone"))


# --------------------------------------------------------- delivered files


def ingest_sensor_files(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines of the delivered sensor CSV files; refused and missing files go to a report."""
    files = tables.raw_files(spark, folder, "iqair")
    left_out = deliveries.csv_deliveries(files).where("status != 'loaded'").select("file_id", "file_name", "status", "lacks")
    write_report(left_out, output_path(spark, folder, "reports", "sensor_files"))
    return deliveries.reading_lines(files)


def landed_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Land delivered files byte for byte and list them; missing files and names with a path go to a report."""
    files = tables.raw_files(spark, folder)
    skipped = files.where(~deliveries.can_land(files)).select("file_id", "source", "file_name", "origin_path")
    write_report(skipped, output_path(spark, folder, "reports", "skipped_deliveries"))
    return deliveries.land_deliveries(files, output_path(spark, folder, "delivered"))


def extract_workbook_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows of the delivered station workbooks as text, in the layout that the station cleaning reads."""
    files = tables.raw_files(spark, folder, "inmet").select("file_id", "file_name", "content")
    return workbooks.to_station_sheet(workbooks.workbook_rows(files))


def _delivered_silver(spark: SparkSession, folder: str, source: str, name: str, extract: Callable[[DataFrame], DataFrame],
                      clean: Callable[[DataFrame], DataFrame], choice: Collection[str] | str | None, fmt: str) -> DataFrame:
    """Clean the chosen deliveries of ``source``, store the table as ``fmt`` and report files and rows."""
    files = tables.raw_files(spark, folder, source)
    chosen = delivered.chosen_deliveries(files, choice)
    place = output_path(spark, folder, name)
    save_table(extract(chosen), f"{place}/text")  # the files are parsed once, for cleaning and report
    text = spark.read.parquet(f"{place}/text")
    table = clean(text)
    save_table(table, f"{place}/{fmt}", fmt)
    table = load_table(spark, f"{place}/{fmt}", fmt, table.schema)
    _report(spark, folder, f"{name}_files", delivered.file_outcomes(files, chosen, text).where("status in ('missing', 'refused')"))
    _report(spark, folder, name, audit.retention(spark, [(name, text.count(), table.count())]))
    return table


def sensor_files_to_silver(spark: SparkSession, folder: str, choice: Collection[str] | str | None = None,
                           fmt: str = "parquet") -> DataFrame:
    """The sensor silver table straight from the delivered CSV files: all, some by name, or the latest."""
    return _delivered_silver(spark, folder, "iqair", "sensor_files_to_silver", deliveries.reading_lines, silver.iqair_silver, choice, fmt)


def workbooks_to_silver(spark: SparkSession, folder: str, choice: Collection[str] | str | None = None,
                        fmt: str = "parquet") -> DataFrame:
    """The station silver table straight from the delivered workbooks: all, some by name, or the latest."""

    def sheet(files: DataFrame) -> DataFrame:
        return workbooks.to_station_sheet(workbooks.workbook_rows(files.select("file_id", "file_name", "content")))

    return _delivered_silver(spark, folder, "inmet", "workbooks_to_silver", sheet, silver.inmet_silver, choice, fmt)


# ----------------------------------------------------------------- reports

DRY_MONTHS = (7, 8, 9, 10)


def dashboard_selection(spark: SparkSession, folder: str, months=DRY_MONTHS, sensors=("Eixo Central Norte",)) -> DataFrame:
    """Summary cards for a choice of months (stations) and sensors."""
    return reports.selection_cards(_light_st(spark, folder), _light_iq(spark, folder), months, sensors)


def rolling_time_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling means per sensor over the last 3, 6 and 24 hours of clock time."""
    return rolling_hours(_iq(spark, folder), "sensor_location", "created_at", ("aqi", "pm25"), (3, 6, 24))


def sensor_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of a sensor's name with the one that stands for it."""
    return reports.sensor_spellings(_iq(spark, folder))


def headline_findings(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's five headline findings, computed from the cleaned feeds."""
    iq, st = _iq(spark, folder), _st(spark, folder)
    return reports.headline_findings(iq, st, gold.daily_station_rollup(st), reports.sensor_spellings(iq))


def layer_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Figures of every layer of a full run; each layer's report is stored with its run time."""
    iq, st = _iq(spark, folder), _st(spark, folder)
    landed = _manifest(spark, folder)
    per_source = landed.groupBy("source").agg(F.count("*").alias("n"))
    sources = tables.landings(spark, folder).select("source").distinct().join(per_source, "source", "left")
    n_iq, n_st = iq.count(), st.count()
    kept = audit.retention(spark, [
        ("iqair_silver", tables.count_rows(spark, folder, tables.READINGS), n_iq),
        ("inmet_silver", tables.count_rows(spark, folder, tables.STATION_SHEET), n_st)])
    rows = spark.createDataFrame([("iqair", n_iq), ("inmet", n_st)], "feed string, n_rows long")
    figures = reports.layer_figures("bronze", sources.select("source", F.coalesce("n", F.lit(0)).alias("n_files")), "source", ["n_files"])
    for layer, table, item, metrics in (
        ("silver", kept, "output", ["n_raw", "n_clean", "pct_kept"]),
        ("quality", quality_gate(spark, folder), "feed", ["n_rules", "n_passed", "n_warning", "n_critical"]),
        ("gold", rows, "feed", ["n_rows"]),
    ):
        figures = figures.unionByName(reports.layer_figures(layer, table, item, metrics))
    figures = spark.createDataFrame(figures.collect(), figures.schema)  # a few rows per feed
    for layer in ("bronze", "silver", "quality", "gold"):
        write_report(figures.where(F.col("layer") == layer).withColumn("run_at", F.current_timestamp()),
                     output_path(spark, folder, "reports", "layers", layer))
    return figures


def export_model_section(spark: SparkSession, folder: str) -> DataFrame:
    """The export document's model part: scores, set sizes, importances and the fit plot's pairs."""
    found = _parity_model(spark, folder)
    pairs = model.actual_vs_predicted(model.predictions(found, model.train_test_split(model_features(spark, folder))))
    return model.model_section(spark.read.parquet(model_folders(spark, folder)[0]), found, pairs)


def pm25_forecast_6h(spark: SparkSession, folder: str) -> DataFrame:
    """PM2.5 per station six hours ahead, for the latest fifth of the hours."""
    return forecast.forecasts(spark, _st(spark, folder), *model_folders(spark, folder))


# ------------------------------------------------------------ hourly series


def _sensors(spark: SparkSession, folder: str) -> DataFrame:
    iq = _iq(spark, folder)
    return hourly.sensor_rows(iq, reports.sensor_spellings(iq))


def _station_series(spark: SparkSession, folder: str) -> DataFrame:
    """The stations' hourly series, stored once per version of the workbooks."""
    return layers.silver_layer(
        spark, folder, "hourly_stations", [tables.STATION_SHEET],
        lambda: hourly.station_series(hourly.station_rows(_two(spark, folder))))


def hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Regular hourly series of every station and sensor, stored once per input version, short gaps filled and marked."""
    sensors = layers.silver_layer(
        spark, folder, "hourly_sensors", [tables.READINGS], lambda: hourly.sensor_series(_sensors(spark, folder)))
    return sensors.unionByName(_station_series(spark, folder))


def ride_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's best and worst three hours to ride on every day."""
    return hourly.ride_windows(_station_series(spark, folder))


def sensor_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's PM2.5 calibrated against the stations; its corrected hours are stored as ``corrected_pm25``."""
    paired, fitted, place = (output_path(spark, folder, n) for n in ("paired_hours", "calibration_lines", "corrected_pm25"))
    save_table(hourly.paired_hours(hourly_series(spark, folder)), paired)  # read by the lines and by the correction
    pairs = spark.read.parquet(paired)
    save_table(hourly.calibration_lines(pairs), fitted)
    lines = spark.read.parquet(fitted)
    save_table(hourly.corrected_hours(pairs, lines), place)
    return hourly.sensor_calibration(spark.read.parquet(place), lines)


def data_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage, records, parameters and frequency of every station and sensor."""
    return hourly.data_inventory(_sensors(spark, folder), hourly.station_rows(_two(spark, folder)))


def smoke_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days above the WHO daily PM2.5 guideline, per station."""
    return hourly.smoke_episodes(gold.daily_station_rollup(_st(spark, folder)))


# ---------------------------------------------------------------- forecasts


def ride_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Riding advice for every six-hour forecast; rows where it changes are stored as ``ride_notices``, to be sent."""
    predicted = forecast.forecasts(spark, _st(spark, folder), *model_folders(spark, folder), keep=("no2", "rain_acc6h"))
    place = output_path(spark, folder, "ride_advice")
    save_table(forecast.ride_advice(predicted), place)
    advised = forecast.with_notices(spark.read.parquet(place))
    save_table(advised.where("notify"), output_path(spark, folder, "ride_notices"))
    return advised


def forecast_model_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Kinds of six-hour forecaster compared quarter by quarter on later data; the best is fitted anew and saved."""
    place = output_path(spark, folder, "forecast_rows")
    save_table(forecast.usable_rows(_st(spark, folder)), place)
    return forecast.choose_forecaster(spark, spark.read.parquet(place), *model_folders(spark, folder))
