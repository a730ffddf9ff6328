"""Advice jobs: riding outlook per measured hour, weather gear, seasonal level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.advice import (
    ride_gear,
    ride_score,
    score_band,
    season_level,
    top_priority,
    weather_gear,
)
from sensorlake.presets import BANDS_FOUR, BANDS_SIX


def ride_outlook_by_hour(st: DataFrame) -> DataFrame:
    """Score, four- and six-band labels and gear for every station hour with PM2.5."""
    rows = st.filter(F.col("pm25").isNotNull())
    p = F.greatest(F.col("pm25"), F.lit(0.0))
    score = ride_score(p, F.col("is_dry_season"))
    return rows.select(
        "station", "datetime",
        score.alias("score"),
        score_band(score, BANDS_FOUR).alias("band4"),
        score_band(score, BANDS_SIX).alias("band6"),
        ride_gear(p, F.col("no2"), F.col("rain_acc6h"), F.col("month")).alias("gear"),
    )


def weather_gear_by_reading(two_station: DataFrame) -> DataFrame:
    """The nine weather-and-air gear rules on every cleaned station hour."""
    wind_kmh = F.col("wind_speed") * F.lit(3.6)
    gear = weather_gear(F.col("pm25"), F.col("temp"), F.col("rh"), wind_kmh, F.col("rain"))
    return two_station.select("station", "datetime", gear.alias("gear")).select(
        "station", "datetime", "gear", top_priority(F.col("gear")).alias("top_priority"),
    )


def season_advice(scenarios: DataFrame) -> DataFrame:
    """Seasonal riding level for each submitted scenario's month."""
    s, level = season_level("month")
    return scenarios.select("scenario_id", "month", s.alias("season"), level.alias("level"))
