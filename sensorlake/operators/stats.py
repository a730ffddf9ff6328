"""Aggregation building blocks: densified grids, correlation, regression, histograms, samples."""

from __future__ import annotations

from fractions import Fraction
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def densify(
    agg: DataFrame,
    groups: DataFrame,
    slot: str,
    lo: int,
    hi: int,
    fills: dict[str, object],
) -> DataFrame:
    """Complete ``agg`` so every row of ``groups`` has every ``slot`` in ``lo..hi``.

    ``groups`` holds the group keys (one row per group); the spine is built
    by exploding a sequence per group, so its size is groups x slots, never a
    product of data rows. Absent slots get the ``fills`` values; NULL results
    of present slots are left alone.
    """
    keys = list(groups.columns)
    spine = groups.select(*keys, F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias(slot))
    marked = agg.withColumn("__present", F.lit(True))
    out = spine.join(marked, on=[*keys, slot], how="left")
    absent = F.col("__present").isNull()
    cols = [c for c in agg.columns if c not in keys and c != slot]
    return out.select(
        *keys,
        slot,
        *[
            F.when(absent, F.lit(fills[c])).otherwise(F.col(c)).alias(c) if c in fills else F.col(c)
            for c in cols
        ],
    )


def _varies(values: Column) -> Column:
    """Aggregate: whether the values differ, decided exactly (a variance can miss zero by rounding)."""
    return F.min(values) < F.max(values)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate: Pearson r over rows where both are non-NULL.

    NULL when fewer than two such rows or either side is constant over them
    (where ``corr`` would divide by zero).
    """
    x, y = _col(x), _col(y)
    both = x.isNotNull() & y.isNotNull()
    xm, ym = F.when(both, x), F.when(both, y)
    return F.when(_varies(xm) & _varies(ym),
                  F.try_divide(F.covar_samp(xm, ym), F.stddev_samp(xm) * F.stddev_samp(ym)))


def pair_count(x: Column | str, y: Column | str) -> Column:
    """Aggregate: rows where both are non-NULL."""
    return F.count_if(_col(x).isNotNull() & _col(y).isNotNull())


def least_squares(x: Column | str, y: Column | str) -> list[Column]:
    """Aggregates of the OLS line ``y = intercept + slope·x`` over complete pairs.

    Returns [slope, intercept, r2, n]; slope and intercept are NULL when
    fewer than two pairs or ``x`` is constant, r2 also when ``y`` is constant.
    """
    x, y = _col(x), _col(y)
    both = x.isNotNull() & y.isNotNull()
    xm, ym = F.when(both, x), F.when(both, y)
    slope = F.when(_varies(xm), F.try_divide(F.covar_samp(xm, ym), F.var_samp(xm)))
    intercept = F.avg(ym) - slope * F.avg(xm)
    r = pearson(x, y)
    r2 = F.when(slope.isNotNull(), r * r)
    return [slope, intercept, r2, F.count_if(both)]


def with_quantiles(stats: DataFrame, rows: DataFrame, keys: Sequence[str], value: str, fractions: Sequence[float],
                   name: str = "__q") -> DataFrame:
    """``stats``, one row per ``keys``, with an array of exact, linearly interpolated quantiles of ``value``.

    Equal values are first counted across the cluster; running sums of the
    counts, in order of the values, then show where each rank lies. Unlike an
    exact percentile aggregate no task holds a group's values in memory: they
    are sorted, on disk if need be. Groups without values get NULL. Without
    ``keys`` all rows are one group.
    """
    v, n = F.col(value).cast("double"), F.col("__n")
    counts = rows.where(v.isNotNull()).groupBy(*keys, v.alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    group = Window.partitionBy(*keys)
    ranked = counts.select(*keys, "__v", n, F.sum("__n").over(group.orderBy("__v")).alias("__upto"), F.sum("__n").over(group).alias("__all"))

    def at(rank: Column) -> Column:
        return F.max(F.when((rank >= F.col("__upto") - n) & (rank < F.col("__upto")), F.col("__v")))

    places = [F.lit(q) * (F.col("__all") - 1) for q in fractions]
    cells = [F.struct(at(F.floor(p)).alias("low"), at(F.ceil(p)).alias("high"), F.max(p - F.floor(p)).alias("part")) for p in places]
    found = ranked.groupBy(*keys).agg(F.array(*cells).alias("__cells"))
    between = F.transform("__cells", lambda c: F.when(c["low"] == c["high"], c["low"])
                          .otherwise((1 - c["part"]) * c["low"] + c["part"] * c["high"]))
    found = found.select(*[F.col(k).alias(f"__key_{k}") for k in keys], between.alias(name))
    same = [F.col(k).eqNullSafe(F.col(f"__key_{k}")) for k in keys]
    return stats.join(found, reduce(Column.__and__, same, F.lit(True)), "left").drop(*[f"__key_{k}" for k in keys])


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_buckets: int = 64,
) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``.

    Two stages so a hot group never sits in one task: first the top ``k``
    within ``(group, salt)`` sub-groups, then the top ``k`` of those
    ``salt_buckets·k`` survivors per group.
    """
    group = list(group)
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    salted = df.withColumn("__salt", F.pmod(row_hash, F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "__salt").orderBy(*order)
    stage1 = salted.withColumn("__rn", F.row_number().over(w1)).filter(F.col("__rn") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (
        stage1.withColumn("__rn", F.row_number().over(w2))
        .filter(F.col("__rn") <= k)
        .drop("__rn", "__salt")
    )


def smallest_k_flag(df: DataFrame, key: Column, k_fraction: float, flag: str) -> DataFrame:
    """Flag exactly ``ceil(k_fraction·n)`` rows: those with the smallest ``key``.

    ``key`` is a struct whose first field ``h`` is a 64-bit hash, followed by
    fields that make it unique per row. Exact and distributed: a histogram of
    ``h``'s top 16 bits (at most 65,536 counts) locates the boundary bucket
    on the driver, and only that bucket's rows are sorted.
    """
    keyed = df.withColumn("__k", key).withColumn("__hb", F.shiftright(F.col("__k.h"), 48))
    counts = keyed.groupBy("__hb").count().orderBy("__hb").collect()
    n = sum(r["count"] for r in counts)
    share = Fraction(k_fraction).limit_denominator(10**6)
    k = -((-n * share.numerator) // share.denominator)
    if k <= 0:
        return keyed.withColumn(flag, F.lit(False)).drop("__k", "__hb")
    running, boundary, need = 0, None, 0
    for r in counts:
        if running + r["count"] >= k:
            boundary, need = r["__hb"], k - running
            break
        running += r["count"]
    last = (
        keyed.filter(F.col("__hb") == boundary)
        .select("__k")
        .orderBy("__k")
        .limit(need)
        .agg(F.max("__k").alias("m"))
        .collect()[0]["m"]
    )
    key_type = keyed.schema["__k"].dataType
    cut = F.struct(*[F.lit(v).alias(f) for f, v in last.asDict().items()]).cast(key_type)
    selected = (F.col("__hb") < F.lit(boundary)) | (
        (F.col("__hb") == F.lit(boundary)) & (F.col("__k") <= cut)
    )
    return keyed.withColumn(flag, selected).drop("__k", "__hb")
