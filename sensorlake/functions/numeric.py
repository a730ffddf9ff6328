"""Rounding and exact-mean helpers.

Reported means are rounded half to even from the exact mean of the values,
not from a floating-point sum whose last bits depend on partition order. The
helpers here sum values as integers of micro-units, in parts that fit a long,
which is exact and order-independent, and round the rational result with
integer arithmetic. They are plain aggregate expressions, so Spark still does
partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Input values are taken to at most this many decimals when summed exactly.
EXACT_SCALE = 6
# From here on a double has no decimals, and its micro-units no longer fit an exact sum.
HUGE = 1e17


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round a double half to even on its decimal representation (1.25 -> 1.2)."""
    return F.bround(_col(c), digits)


def _micro_parts(c: Column | str) -> tuple[Column, Column, Column]:
    """Aggregates ``(high, middle, low)``: the exact sum in 10^-6 units is ``high * 2^52 + middle * 2^26 + low``.

    Each value below :data:`HUGE` is split into three integers below 2^26
    in size, whose long sums hold for 10^11 rows.
    """
    c, part = _col(c), F.lit(2.0 ** 26)
    units = F.when(F.abs(c) < HUGE, F.rint(c.cast("double") * F.lit(float(10 ** EXACT_SCALE))))
    high = (units / (part * part)).cast("long")
    rest = units - high * (part * part)  # exact: below 2^52
    middle = (rest / part).cast("long")
    return F.sum(high), F.sum(middle), F.sum((rest - middle * part).cast("long"))


def micro_sum(c: Column | str) -> Column:
    """Aggregate: exact sum of measurements in 10^-6 units, as ``decimal(38,0)``; values from :data:`HUGE` on are left out.

    A decimal is made once per group, not once per row.
    """
    high, middle, low = (x.cast("decimal(19,0)") for x in _micro_parts(c))
    return (high * F.lit(2 ** 52).cast("decimal(16,0)") + middle * F.lit(2 ** 26).cast("decimal(8,0)") + low).cast("decimal(38,0)")


def _exact_unless_huge(c: Column, exact: Column, digits: int | None = None) -> Column:
    """Aggregate: ``exact``, or the plain mean of doubles if some value is too large for exact sums."""
    plain = F.avg(c.cast("double"))
    return F.when(F.max(F.abs(c)) >= HUGE, plain if digits is None else F.bround(plain, digits)).otherwise(exact)


def rounded_ratio(num: Column, den: Column) -> Column:
    """``num / den`` rounded half to even to an integer; both integer-valued, den > 0.

    NULL when ``den`` is 0 or NULL.
    """
    num = num.cast("decimal(38,0)")
    den = den.cast("decimal(38,0)")
    mag = F.abs(num)
    rem = mag % den
    quo = ((mag - rem) / den).cast("decimal(38,0)")
    twice = rem * F.lit(2)
    bump = (
        F.when(twice > den, F.lit(1))
        .when(twice == den, (quo % F.lit(2)).cast("int"))
        .otherwise(F.lit(0))
    )
    out = (quo + bump) * F.signum(num).cast("decimal(1,0)")
    return F.when(den > 0, out)


def mean_half_even(c: Column | str, digits: int) -> Column:
    """Aggregate: exact mean of non-NULL values, rounded half to even; NULL when none."""
    c = _col(c)
    total = micro_sum(c)
    n = F.count(c)
    den = n.cast("decimal(38,0)") * F.lit(10 ** (EXACT_SCALE - digits)).cast("decimal(38,0)")
    exact = (rounded_ratio(total, den).cast("double") / F.lit(10.0 ** digits)).cast("double")
    return _exact_unless_huge(c, exact, digits)


def mean_of_means(c: Column | str, digits: int) -> Column:
    """Aggregate: mean of values that are means themselves, rounded half to even.

    Such values do not end after a few decimals, so they are summed with 18 of
    them and the mean is first rounded to 12, which removes what the division
    of each value left behind.
    """
    c = _col(c)
    mean = F.avg(F.when(F.abs(c) < HUGE, c.cast("decimal(36,18)")))
    return _exact_unless_huge(c, F.bround(F.bround(mean.cast("decimal(38,16)"), 12), digits).cast("double"), digits)


def percent_half_even(part: Column, whole: Column, digits: int) -> Column:
    """``100·part/whole`` for integer counts, rounded half to even; NULL when whole is 0."""
    num = part.cast("decimal(38,0)") * F.lit(10 ** (2 + digits)).cast("decimal(38,0)")
    return (rounded_ratio(num, whole).cast("double") / F.lit(10.0 ** digits)).cast("double")


def exact_mean(c: Column | str) -> Column:
    """Aggregate: mean of non-NULL values from an exact micro-unit sum, as a double."""
    c = _col(c)
    high, middle, low = _micro_parts(c)
    fits = (high == 0) & (F.abs(middle) < 2 ** 36) & (F.abs(low) < 2 ** 62)  # the whole sum fits a long
    total = F.when(fits, (middle * F.lit(2 ** 26) + low).cast("double")).otherwise(micro_sum(c).cast("double"))
    n = F.count(c)
    return _exact_unless_huge(c, F.when(n > 0, (total / n.cast("double")) / F.lit(float(10 ** EXACT_SCALE))))
