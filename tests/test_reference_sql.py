"""Each deterministic job against its reference SQL, on the small and the odd tables."""

import os

import pytest

from oracle_compare import compare
from sensorlake.plans import hourly_sql, jobs
from sensorlake.plans import reference_sql as sql

PAIRS = {
    "iqair_silver": sql.IQAIR_SILVER_SQL,
    "time_dimension": sql.TIME_DIMENSION_SQL,
    "inmet_silver": sql.INMET_SILVER_SQL,
    "inmet_two_station_clean": sql.INMET_TWO_STATION_CLEAN_SQL,
    "light_load_iqair": sql.LIGHT_LOAD_IQAIR_SQL,
    "light_load_inmet": sql.LIGHT_LOAD_INMET_SQL,
    "feed_summary": sql.FEED_SUMMARY_SQL,
    "favourable_conditions": sql.FAVOURABLE_CONDITIONS_SQL,
    "sensor_list": sql.SENSOR_LIST_SQL,
    "sensor_stats": sql.SENSOR_STATS_SQL,
    "hourly_by_sensor": sql.HOURLY_BY_SENSOR_SQL,
    "daily_by_sensor": sql.DAILY_BY_SENSOR_SQL,
    "sensor_box_stats": sql.SENSOR_BOX_STATS_SQL,
    "sensor_box_outliers": sql.SENSOR_BOX_OUTLIERS_SQL,
    "daily_sensor_rollup": sql.DAILY_SENSOR_ROLLUP_SQL,
    "station_summary": sql.STATION_SUMMARY_SQL,
    "monthly_pm25_stats": sql.MONTHLY_PM25_STATS_SQL,
    "monthly_exceedance": sql.MONTHLY_EXCEEDANCE_SQL,
    "hourly_by_season": sql.HOURLY_BY_SEASON_SQL,
    "hourly_profile": sql.HOURLY_PROFILE_SQL,
    "hour_month_heatmap": sql.HOUR_MONTH_HEATMAP_SQL,
    "daily_station_rollup": sql.DAILY_STATION_ROLLUP_SQL,
    "rain_effect": sql.RAIN_EFFECT_SQL,
    "peak_hours": sql.PEAK_HOURS_SQL,
    "describe_measures": sql.DESCRIBE_MEASURES_SQL,
    "season_histogram": sql.SEASON_HISTOGRAM_SQL,
    "no2_pm25_trend_by_season": sql.NO2_PM25_TREND_BY_SEASON_SQL,
    "compare_hourly_feeds": sql.COMPARE_HOURLY_FEEDS_SQL,
    "total_records": sql.TOTAL_RECORDS_SQL,
    "ride_outlook_by_hour": sql.RIDE_OUTLOOK_BY_HOUR_SQL,
    "weather_gear_by_reading": sql.WEATHER_GEAR_BY_READING_SQL,
    "season_advice": sql.SEASON_ADVICE_SQL,
    "scenario_features": sql.SCENARIO_FEATURES_SQL,
    "model_features": sql.MODEL_FEATURES_SQL,
    "latest_landed_file": sql.LATEST_LANDED_FILE_SQL,
    "rejected_readings": sql.REJECTED_READINGS_SQL,
    "duplicate_reading_keys": sql.DUPLICATE_READING_KEYS_SQL,
    "hourly_series": hourly_sql.HOURLY_SERIES_SQL,
    "ride_windows": hourly_sql.RIDE_WINDOWS_SQL,
    "sensor_calibration": hourly_sql.SENSOR_CALIBRATION_SQL,
    "data_inventory": hourly_sql.DATA_INVENTORY_SQL,
    "smoke_episodes": hourly_sql.SMOKE_EPISODES_SQL,
}


def _folders():
    base = os.environ["TEST_DATA_DIR"]
    return [f for f in (f"{base}/sf0.001", f"{base}/odd") if os.path.isdir(f)]


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, name, folder):
    problems = compare(getattr(jobs, name)(spark, folder), folder, PAIRS[name])
    assert not problems, "\n".join(problems)


def test_landing_manifest_matches_reference_sql(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    spark.conf.set("spark.sensorlake.workspace", scratch)
    try:
        first = jobs.land_raw_files(spark, folder)
        problems = compare(first, folder, sql.LAND_RAW_FILES_SQL)
        assert not problems, "\n".join(problems)
        first_rows = sorted(first.collect())
        # landing the same deliveries again gives the same manifest
        again = sorted(jobs.land_raw_files(spark, folder).collect())
        assert again == first_rows
    finally:
        spark.conf.unset("spark.sensorlake.workspace")
