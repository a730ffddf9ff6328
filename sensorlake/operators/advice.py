"""Riding advice: score, bands, gear rules, seasonal level.

All rules are column expressions, so they run inside whole-stage codegen and
work unchanged on batch and streaming DataFrames. A comparison with NULL
never fires a rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.functions.calendar import season
from sensorlake.presets import BANDS_FOUR, SEASON_LEVELS, WHO_PM25_DAILY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ride_score(pm25: Column | str, dry: Column | str) -> Column:
    """``round(100 - pm25/50·80 - 10·dry)`` half to even, clamped to 0-100, as int."""
    raw = F.lit(100.0) - _col(pm25) / F.lit(50.0) * F.lit(80.0) - F.lit(10.0) * _col(dry)
    rounded = F.bround(raw, 0)
    return F.least(F.greatest(rounded, F.lit(0.0)), F.lit(100.0)).cast("int")


def score_band(score: Column | str, bands: Sequence = BANDS_FOUR) -> Column:
    """Label of the first band whose lower bound the score reaches."""
    s = _col(score)
    out = None
    for lower, label in bands:
        if lower is None:
            out = out.otherwise(F.lit(label)) if out is not None else F.lit(label)
            break
        cond = s >= lower
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.when(s.isNotNull(), out)


def fired(rules: Sequence[tuple[Column, str]]) -> Column:
    """Codes of the rules whose condition is true, in rule order."""
    return F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for cond, code in rules]),
        lambda x: x.isNotNull(),
    )


def ride_gear(pm25: Column, no2: Column, rain_6h: Column, month: Column, who_warning: bool = False) -> Column:
    """Gear list for a riding hour; ``standard_gear`` when no rule fires.

    ``who_warning`` adds a warning above the WHO daily guideline.
    """
    rules = [
        (pm25 > 12, "filtered_helmet"),
        *([(pm25 > WHO_PM25_DAILY, "who_warning")] if who_warning else []),
        (pm25 > 25, "n95_mask"),
        (no2 > 40, "closed_visor"),
        (rain_6h > 5, "raincoat"),
        (month.between(6, 8), "lined_jacket"),
    ]
    codes = fired(rules)
    return F.when(F.size(codes) == 0, F.array(F.lit("standard_gear"))).otherwise(codes)


# Weather-and-air gear rules: (code, priority), evaluated in this order.
WEATHER_RULES = (
    ("filtered_helmet", "high"),
    ("n95_mask", "high"),
    ("raincoat", "high"),
    ("heavy_jacket", "medium"),
    ("vented_jacket", "medium"),
    ("extra_water", "medium"),
    ("closed_visor", "medium"),
    ("winter_gloves", "low"),
    ("personal_monitor", "low"),
)
PRIORITY_ORDER = ("high", "medium", "low")


def weather_gear(pm25: Column, temp: Column, rh: Column, wind_kmh: Column, rain: Column) -> Column:
    """Codes of the nine weather-and-air rules that fire, in rule order (may be empty)."""
    conditions = [
        pm25 > 12,
        pm25 > 25,
        rain > 2,
        temp < 18,
        temp > 30,
        (temp > 30) & (rh < 40),
        (wind_kmh > 30) | (pm25 > 25),
        temp < 15,
        pm25.isNull(),
    ]
    return fired([(c, code) for c, (code, _) in zip(conditions, WEATHER_RULES)])


def top_priority(codes: Column) -> Column:
    """Highest priority among the fired weather rules; NULL when none fired."""
    out = None
    for level in PRIORITY_ORDER:
        members = [code for code, p in WEATHER_RULES if p == level]
        cond = F.arrays_overlap(codes, F.array(*[F.lit(m) for m in members]))
        out = F.when(cond, F.lit(level)) if out is None else out.when(cond, F.lit(level))
    return out


def season_level(month: Column | str) -> tuple[Column, Column]:
    """Title-case season and its static riding level; both NULL outside 1-12."""
    s = season(month, title=True)
    level = None
    for name, lvl in SEASON_LEVELS.items():
        cond = s == name
        level = F.when(cond, F.lit(lvl)) if level is None else level.when(cond, F.lit(lvl))
    return s, level
