"""Per-series row-window features.

All frames count rows, not time: "3h" means the three rows ending at the
current one. A window partitioned only by the series key puts a whole series
in one task, which does not survive a hot sensor holding a large share of the
rows. Windows therefore run per ``(series, time bucket)``, and every bucket
first receives the rows just before it, its halo. Halo rows are found in a
narrow pass over the columns that features read, so the full rows are shuffled
once and every feature is computed once per row. The result is identical to the
plain per-series window, which stays available (``bucket=None``) as the
reference behaviour and for tests.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

BUCKET, HALO = "__bucket", "__halo"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_row(row: Column) -> Column:
    """The smallest of the rows of one time, as an array."""
    return F.array(F.min(row))


def with_halo(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    bucket: Column,
    lookback: int,
    inputs: Sequence[str],
    same_time: Callable[[Column], Column] = F.collect_list,
) -> DataFrame:
    """``rows`` dealt by ``(series, bucket)``, with the ``lookback`` last times before each bucket.

    Added rows have ``__halo`` set and only the columns ``inputs``; the others
    are NULL. ``same_time`` aggregates the rows of one time into an array; pass
    :func:`first_row` where only the first of them counts, with the columns that
    order them first in ``inputs``. Rows of a time never fall into two buckets.
    """
    rows = rows.withColumn(BUCKET, bucket)
    latest = Window.partitionBy(*keys, BUCKET).orderBy(F.col(time).desc())
    tails = rows.select(*keys, BUCKET, time, *inputs).withColumn("__back", F.dense_rank().over(latest))
    times = tails.where(F.col("__back") <= lookback).groupBy(*keys, BUCKET, time).agg(
        same_time(F.struct(*inputs)).alias("__rows"))
    series = Window.partitionBy(*keys).orderBy(time)
    ends = times.select(
        *keys, BUCKET, F.lead(BUCKET).over(series).alias("__next"),
        F.collect_list(F.struct(time, "__rows")).over(series.rowsBetween(1 - lookback, 0)).alias("__times"))
    halo = (
        ends.where(F.col("__next") != F.col(BUCKET))
        .select(*keys, F.col("__next").alias(BUCKET), F.explode("__times").alias("__t"))
        .select(*keys, BUCKET, F.col("__t")[time].alias(time), F.explode(F.col("__t")["__rows"]).alias("__r"))
        .select(*keys, BUCKET, time, "__r.*", F.lit(True).alias(HALO))
    )
    every = rows.withColumn(HALO, F.lit(False)).unionByName(halo, allowMissingColumns=True)
    return every.repartition(*keys, BUCKET)


def over_buckets(rows: DataFrame, keys: Sequence[str], time: str, features: Callable[[WindowSpec], list[Column]]) -> DataFrame:
    """Add window features to rows from :func:`with_halo` and drop the halo again."""
    w = Window.partitionBy(*keys, BUCKET).orderBy(time)
    return rows.select("*", *features(w)).where(~F.col(HALO)).drop(BUCKET, HALO)


def series_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookback: int,
    features: Callable[[WindowSpec], list[Column]],
    bucket: Column | None = None,
    inputs: Sequence[str] | None = None,
) -> DataFrame:
    """Add window features computed per series in ``order``, a time that is unique within a series.

    ``features(w)`` receives a window spec (partitioned and ordered) and
    returns aliased columns; no feature may read more than ``lookback`` rows
    before the current one. With ``bucket`` (a time bucket of the ordering
    time, e.g. ``F.date_trunc("day", ts)``) the window runs per ``(series,
    bucket)``, so no task holds a whole series; ``inputs`` names the columns
    that features read, all by default. With ``bucket=None`` the plain
    per-series window is used. NULL keys form their own series.
    """
    keys, (time,) = list(keys), order
    if bucket is None:
        return df.select("*", *features(Window.partitionBy(*keys).orderBy(time)))
    read = [c for c in df.columns if c not in (*keys, time)] if inputs is None else list(inputs)
    return over_buckets(with_halo(df, keys, time, bucket, lookback, read), keys, time, features)


def rolling_mean(c: Column | str, n: int, w: WindowSpec) -> Column:
    """Mean of non-NULL values over the ``n`` rows ending here; NULL when none."""
    return F.avg(_col(c)).over(w.rowsBetween(1 - n, 0))


def rolling_mean_half_even(c: Column | str, n: int, w: WindowSpec, digits: int) -> Column:
    """Exact mean of non-NULL values over the ``n`` rows ending here, rounded half to even.

    The frame is summed in integer micro-units (a bounded frame of bounded
    measurements fits a long), so ties are decided on the exact mean, not on
    a floating-point sum.
    """
    from sensorlake.functions.numeric import EXACT_SCALE

    frame = w.rowsBetween(1 - n, 0)
    c = _col(c)
    units = F.rint(c * F.lit(10 ** EXACT_SCALE)).cast("long")
    total = F.sum(units).over(frame)
    den = F.count(c).over(frame) * F.lit(10 ** (EXACT_SCALE - digits))
    mag = F.abs(total)
    rem = mag % den
    quo = ((mag - rem) / den).cast("long")
    twice = rem * 2
    bump = F.when(twice > den, 1).when(twice == den, quo % 2).otherwise(0)
    rounded = (quo + bump) * F.signum(total)
    return F.when(den > 0, rounded / F.lit(10.0 ** digits))


def rolling_sum(c: Column | str, n: int, w: WindowSpec) -> Column:
    """Sum of non-NULL values over the ``n`` rows ending here; NULL when all are NULL."""
    return F.sum(_col(c)).over(w.rowsBetween(1 - n, 0))


def lag(c: Column | str, k: int, w: WindowSpec) -> Column:
    """The value ``k`` rows back; NULL at the start of the series."""
    return F.lag(_col(c), k).over(w)


def frozen_flag(c: Column | str, n: int, w: WindowSpec) -> Column:
    """1 when this and the ``n - 1`` previous values are present and all equal, else 0."""
    frame = w.rowsBetween(1 - n, 0)
    c = _col(c)
    stuck = (F.count(c).over(frame) == n) & (F.min(c).over(frame) == F.max(c).over(frame))
    return F.when(stuck, F.lit(1)).otherwise(F.lit(0))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep one row per ``keys``: the first by ``order`` (file order).

    The partition is the full key, e.g. ``(sensor, time)``, so groups are
    small and evenly spread even when one sensor is hot.
    """
    w = Window.partitionBy(*keys).orderBy(*[_col(o) for o in order])
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")
