"""Windows over clock time, where :mod:`sensorlake.operators.series` counts rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.calendar import clock_micros

HOUR = 3_600_000_000


def rolling_hours(rows: DataFrame, key: str, time: str, values: Sequence[str], hours: Sequence[int]) -> DataFrame:
    """``key``, ``time`` and, per span of hours up to each row, the row count and the means of ``values``.

    A span leaves out rows exactly that old. Every row also enters the next
    bucket as context, a bucket being as long as the longest span, so no task
    holds a whole series. A span's sum is the running sum less the running sum
    of the rows too old for it, so a row's cost doesn't grow with the number of
    rows in its span. Sums are decimals, in which subtraction is exact; values
    count with nine decimals.
    """
    length = max(hours) * HOUR
    rows = rows.select(key, time, clock_micros(F.col(time)).alias("__us"), *[F.col(v).cast("decimal(26,9)").alias(v) for v in values])
    own = F.floor(F.col("__us") / length)
    rows = rows.withColumn("__own", own).withColumn("__bucket", F.explode(F.array(F.col("__own"), F.col("__own") + 1)))
    series, columns = Window.partitionBy(key, "__bucket").orderBy("__us"), []

    def within(total: Column, h: int) -> Column:
        upto, old = (total.over(series.rangeBetween(Window.unboundedPreceding, end)) for end in (0, -h * HOUR))
        return upto - F.coalesce(old, F.lit(0))

    for h in hours:
        columns.append(within(F.count("*"), h).alias(f"n_rows_{h}h"))
        columns += [F.try_divide(within(F.sum(v), h).cast("double"), within(F.count(v), h)).alias(f"{v}_mean_{h}h") for v in values]
    return rows.select(key, time, "__own", "__bucket", *columns).where("__own = __bucket").drop("__own", "__bucket")
