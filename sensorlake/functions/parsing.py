"""Text-to-value conversion for raw feed columns.

Every raw column arrives as text. Conversions never throw: text that does not
have the expected shape becomes NULL, so ANSI mode stays on for the rest of
the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.presets import SENSOR_UNITS

# A plain decimal number: optional sign, digits, optional dot and decimals,
# optional exponent. Decimal commas, NaN, infinity and junk do not match.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Reading times: 'yyyy-MM-dd HH:mm:ss' with optional fractional seconds, or
# the same with 'T' and a UTC offset. The offset is ignored: the wall clock
# is kept as it was written.
READING_TIME_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"( ([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)"
    r"|T([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)([+-][0-9]{2}:[0-9]{2}|Z))$"
)


OFFSET_PATTERN = r"([+-][0-9]{2}:[0-9]{2}|Z)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal(c: Column | str) -> Column:
    """Trimmed text to double when it is a plain decimal, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast("double"))


def strip_units(c: Column | str, units=SENSOR_UNITS) -> Column:
    """Remove every occurrence of each unit suffix from the text."""
    out = _col(c)
    for unit in units:
        out = F.replace(out, F.lit(unit), F.lit(""))
    return out


def unit_value(c: Column | str, units=SENSOR_UNITS) -> Column:
    """Text with a unit suffix (``25.3°C``, ``10.5 km/h``) to double, junk to NULL."""
    return plain_decimal(strip_units(c, units))


def reading_time(c: Column | str) -> Column:
    """Parse a reading time to ``timestamp_ntz``; NULL when the text has another shape.

    After the shape check only the offset is removed, which times with a 'T'
    have; the cast reads that separator and fractional seconds itself.
    """
    c = _col(c)
    wall_clock = F.when(F.contains(c, F.lit("T")), F.regexp_replace(c, OFFSET_PATTERN, "")).otherwise(c)
    return F.when(c.rlike(READING_TIME_PATTERN), wall_clock.try_cast("timestamp_ntz"))


def nan_to_null(c: Column | str) -> Column:
    """Map NaN to NULL: missing values are NULL throughout the package."""
    c = _col(c)
    return F.when(~F.isnan(c), c)
