"""Row-wise cleaning operators: column checks, status filters, ranges, clamps."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def require_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Raise ``ValueError`` naming the required columns that ``df`` lacks."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def not_status(c: Column | str, values: Sequence[str]) -> Column:
    """Deny-list predicate: true unless the status is one of ``values``; NULL status passes."""
    c = _col(c)
    return c.isNull() | ~c.isin(*values)


def status_is(c: Column | str, value: str) -> Column:
    """Allow-list predicate: the status equals ``value`` exactly; NULL fails."""
    c = _col(c)
    return c.isNotNull() & (c == F.lit(value))


def null_outside(c: Column | str, lo: float | None, hi: float | None) -> Column:
    """The value when it lies in ``[lo, hi]`` (either side optional), else NULL."""
    c = _col(c)
    ok = F.lit(True)
    if lo is not None:
        ok = ok & (c >= F.lit(lo))
    if hi is not None:
        ok = ok & (c <= F.lit(hi))
    return F.when(ok, c)


def clamp(c: Column | str, lo: float | None, hi: float | None) -> Column:
    """Clamp into ``[lo, hi]`` (either side optional); NULL stays NULL.

    ``least``/``greatest`` would turn NULL into a bound, so this is a CASE.
    """
    c = _col(c)
    out = F.when(c.isNull(), F.lit(None).cast("double"))
    if lo is not None:
        out = out.when(c < F.lit(lo), F.lit(float(lo)))
    if hi is not None:
        out = out.when(c > F.lit(hi), F.lit(float(hi)))
    return out.otherwise(c)


def clamp_columns(df: DataFrame, limits: Mapping[str, tuple]) -> DataFrame:
    """Clamp each present column of ``limits``; absent columns are skipped."""
    present = {k: v for k, v in limits.items() if k in df.columns}
    return df.withColumns({k: clamp(k, lo, hi) for k, (lo, hi) in present.items()})


def nullify_columns(df: DataFrame, limits: Mapping[str, tuple]) -> DataFrame:
    """Set values outside their limits to NULL; absent columns are skipped."""
    present = {k: v for k, v in limits.items() if k in df.columns}
    return df.withColumns({k: null_outside(k, lo, hi) for k, (lo, hi) in present.items()})


def select_existing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project the listed columns that exist, in the listed order."""
    return df.select(*[c for c in cols if c in df.columns])


def filter_members(df: DataFrame, col: str, values: Sequence | None, empty_means_all: bool = True) -> DataFrame:
    """Keep rows whose ``col`` is one of ``values``.

    ``values=None`` or empty keeps everything when ``empty_means_all`` (a
    month filter with nothing chosen) and nothing otherwise (a sensor filter
    with nothing chosen).
    """
    if not values:
        return df if empty_means_all else df.limit(0)
    return df.filter(F.col(col).isin(list(values)))
