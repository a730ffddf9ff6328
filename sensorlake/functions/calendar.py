"""Calendar features of a wall-clock timestamp."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.presets import DRY_MONTHS, MONTH_ABBREV, SEASONS_LOWER, SEASONS_TITLE

CALENDAR_COLUMNS = (
    "year", "month", "day", "hour", "weekday", "is_weekend", "season",
    "hour_sin", "hour_cos", "month_sin", "month_cos", "is_dry_season",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_hour(time: Column) -> Column:
    """Start of the clock hour, without passing through the session's time zone."""
    return F.make_timestamp_ntz(F.year(time), F.month(time), F.day(time), F.hour(time), F.lit(0), F.lit(0))


def hour_number(time: Column) -> Column:
    """Clock hours since 1970, without passing through the session's time zone."""
    return F.unix_date(F.to_date(time)).cast("long") * 24 + F.hour(time)


def hour_start(hour: Column) -> Column:
    """The time at which an :func:`hour_number` begins."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(hours=hour.cast("int"))


def clock_micros(time: Column) -> Column:
    """Microseconds of clock time since 1970, without passing through the session's time zone."""
    seconds = F.extract(F.lit("SECOND"), time)  # a decimal with all fractions
    return (hour_number(time) * 60 + F.minute(time)) * 60_000_000 + (seconds * 1_000_000).cast("long")


def season(month: Column | str, title: bool = False) -> Column:
    """Season of a month 1-12: rain Jan-Jun, dry Jul-Oct, transition Nov-Dec; NULL otherwise."""
    m = _col(month)
    names = SEASONS_TITLE if title else SEASONS_LOWER
    return (
        F.when(m.between(1, 6), F.lit(names[0]))
        .when(m.between(7, 10), F.lit(names[1]))
        .when(m.between(11, 12), F.lit(names[2]))
    )


def is_dry(month: Column | str) -> Column:
    """1 for the dry months July to October, else 0 (NULL for a NULL month)."""
    return _col(month).between(*DRY_MONTHS).cast("int")


def cyclic(value: Column | str, period: int) -> tuple[Column, Column]:
    """Sine and cosine of ``2π·value/period``."""
    angle = F.lit(2 * math.pi) * _col(value) / F.lit(period)
    return F.sin(angle), F.cos(angle)


def calendar_columns(ts: Column | str) -> list[Column]:
    """The calendar block for a timestamp, as aliased columns in table order."""
    ts = _col(ts)
    month = F.month(ts)
    hour = F.hour(ts)
    weekday = F.weekday(ts)  # Monday 0 .. Sunday 6
    hour_sin, hour_cos = cyclic(hour, 24)
    month_sin, month_cos = cyclic(month, 12)
    return [
        F.year(ts).alias("year"),
        month.alias("month"),
        F.dayofmonth(ts).alias("day"),
        hour.alias("hour"),
        weekday.alias("weekday"),
        (weekday >= 5).cast("int").alias("is_weekend"),
        season(month).alias("season"),
        hour_sin.alias("hour_sin"),
        hour_cos.alias("hour_cos"),
        month_sin.alias("month_sin"),
        month_cos.alias("month_cos"),
        is_dry(month).alias("is_dry_season"),
    ]


def month_abbrev(month: Column | str) -> Column:
    """Portuguese three-letter month name for a month 1-12."""
    names = F.array(*[F.lit(n) for n in MONTH_ABBREV])
    m = _col(month)
    return F.when(m.between(1, 12), F.element_at(names, m))


def hour_label(hour: Column | str) -> Column:
    """Two-digit hour label such as ``07h``."""
    return F.format_string("%02dh", _col(hour))


def day_label(ts: Column | str) -> Column:
    """Month-day label ``MM-DD`` of a date or timestamp."""
    return F.date_format(_col(ts), "MM-dd")
