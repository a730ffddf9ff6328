"""PM2.5 six hours ahead, from what is known at forecast time."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.calendar import is_dry
from sensorlake.functions.numeric import exact_mean
from sensorlake.operators.advice import ride_gear, ride_score, score_band
from sensorlake.operators.series import series_window
from sensorlake.plans.model import materialised, record_run
from sensorlake.presets import BANDS_SIX, FORECAST_FOREST, FORECAST_TREES

AHEAD = "INTERVAL 6 HOURS"
# The latest levels that a linear forecast reads.
LEVELS = ("pm25", "pm25_lag1h", "pm25_roll6h", "pm25_roll24h")


def usable_rows(st: DataFrame) -> DataFrame:
    """Station hours whose PM2.5 six hours later is known, as ``actual`` at ``target_time``."""
    later = st.where("pm25 is not null").select("station", F.col("datetime").alias("target_time"), F.col("pm25").alias("actual"))
    return st.withColumn("target_time", F.col("datetime") + F.expr(AHEAD)).join(later, ["station", "target_time"])


def forecast_rows(st: DataFrame) -> DataFrame:
    """:func:`usable_rows` with ``learn`` and ``test`` marks.

    The cut lies where 80% of the hours are past. Rows are learned from when
    their target is not after the cut, and tested when they are after it. The
    rows are materialised, so that their join runs once for all later passes.
    """
    rows = materialised(usable_rows(st))
    hours = rows.groupBy("datetime").agg(F.count("*").alias("n"))  # one row per hour of the calendar
    past = F.sum("n").over(Window.orderBy("datetime"))
    cut = hours.select("datetime", past.alias("past"), F.sum("n").over(Window.partitionBy()).alias("all")).where(
        "5 * past >= 4 * all").agg(F.min("datetime")).first()[0]
    cut = F.lit(cut).cast("timestamp_ntz")
    return rows.withColumns({"learn": F.col("target_time") <= cut, "test": F.col("datetime") > cut, "cut_time": cut})


def _levels(mean: float | None) -> SQLTransformer:
    """Adds the latest known levels, falling back to ``mean``, and the target's hour and month."""
    return SQLTransformer(statement=f"""
        SELECT *, double(coalesce(pm25, pm25_lag1h, pm25_roll6h, pm25_roll24h, {mean or 0.0})) AS latest,
            double(coalesce(pm25_roll24h, pm25, {mean or 0.0})) AS day_level,
            hour(target_time) AS target_hour, month(target_time) AS target_month FROM __THIS__""")


def fit(rows: DataFrame) -> PipelineModel:
    """Linear regression on the latest levels and the target's hour and month.

    Missing levels fall back to older ones and then to the learning rows' mean,
    which the model keeps. Without learning rows the latest level is the forecast.
    """
    learn = rows.where("learn")
    mean = learn.agg(F.avg("actual")).first()[0]
    levels = _levels(mean)
    if mean is None:
        return Pipeline(stages=[levels, SQLTransformer(statement="SELECT *, latest AS prediction FROM __THIS__")]).fit(rows)
    calendar = OneHotEncoder(inputCols=["target_hour", "target_month"], outputCols=["hours", "months"], handleInvalid="keep")
    features = VectorAssembler(inputCols=["latest", "day_level", "hours", "months"], outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="actual", regParam=0.01)
    return Pipeline(stages=[levels, calendar, features, regression]).fit(learn)


def forecasts(spark: SparkSession, st: DataFrame, runs_path: str, models_path: str, keep: Sequence[str] = ()) -> DataFrame:
    """Forecasts for the test rows by a newly fitted model, which is saved and recorded with its error.

    ``keep`` names columns of ``st`` to carry along.
    """
    rows = forecast_rows(st.select(*dict.fromkeys(("station", "datetime", *LEVELS, *keep))))
    model, run_id = fit(rows), uuid.uuid4().hex
    out = model.transform(rows.where("test")).select(
        "station", "datetime", "target_time", "actual", F.col("prediction").alias("predicted"), *keep)
    scores = out.agg(F.count("*").alias("n"), F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("mae")).first()
    learned = rows.where("learn").agg(F.count("*"), F.max("cut_time")).first()
    record_run(spark, model, {"run_id": run_id, "mode": "six_hours", "n_train": learned[0], "n_test": scores["n"],
                              "mae": scores["mae"], "cut_time": learned[1]}, runs_path, f"{models_path}/{run_id}")
    return out


# ------------------------------------------------------------ riding notices


def ride_advice(forecast: DataFrame) -> DataFrame:
    """Score, band and gear, with the warning above the WHO guideline, for the hour that each forecast is for."""
    pm25, month = F.greatest("predicted", F.lit(0.0)), F.month("target_time")
    score = ride_score(pm25, is_dry(month))
    return forecast.select(
        "station", "datetime", "target_time", pm25.alias("pm25_pred"), "no2", "rain_acc6h", score.alias("score"),
        score_band(score, BANDS_SIX).alias("band"),
        ride_gear(pm25, F.col("no2"), F.col("rain_acc6h"), month, who_warning=True).alias("gear"))


def with_notices(advice: DataFrame) -> DataFrame:
    """``advice`` with ``notify`` set where band or gear differ from the station's previous row, and on its first."""
    return series_window(
        advice, ["station"], ["datetime"], 1,
        lambda w: [(~(F.col("band").eqNullSafe(F.lag("band").over(w)) & F.col("gear").eqNullSafe(F.lag("gear").over(w)))).alias("notify")],
        bucket=F.trunc(F.to_date("datetime"), "month"), inputs=["band", "gear"])


# ------------------------------------------------------------ choice of model

# The kinds of forecaster that are compared, with their parameters.
KINDS: dict[str, dict[str, float]] = {"boosted_trees": FORECAST_TREES, "mean": {}, "persistence": {}, "random_forest": FORECAST_FOREST}


def fit_kind(learn: DataFrame, kind: str) -> PipelineModel:
    """A forecaster of one of :data:`KINDS`, fitted on ``learn``, which must hold rows."""
    mean = learn.agg(exact_mean("actual")).first()[0]
    rules = {"mean": f"double('{mean!r}')", "persistence": f"coalesce(double(pm25), double('{mean!r}'))"}
    if kind in rules:
        return Pipeline(stages=[SQLTransformer(statement=f"SELECT *, {rules[kind]} AS prediction FROM __THIS__")]).fit(learn)
    params = KINDS[kind]
    common = {"featuresCol": "features", "labelCol": "actual", "minInstancesPerNode": params["smallest_leaf"]}
    if kind == "boosted_trees":
        trees = GBTRegressor(maxIter=params["n_trees"], maxDepth=params["max_depth"], stepSize=params["learning_rate"],
                             seed=params["seed"], **common)
    else:
        trees = RandomForestRegressor(numTrees=params["n_trees"], maxDepth=params["max_depth"], seed=params["seed"], **common)
    features = VectorAssembler(inputCols=["latest", "day_level", "target_hour", "target_month"], outputCol="features")
    return Pipeline(stages=[_levels(mean), features, trees]).fit(learn)


def compare_forecasters(rows: DataFrame) -> list[tuple]:
    """``(quarter_start, kind, n_learn, n_test, mae)`` per calendar quarter with rows to learn from and to test.

    Each quarter is forecast by models that learned only from targets before it.
    ``rows`` are :func:`usable_rows`, stored, since they are read many times.
    """
    quarter = F.trunc(F.to_date("datetime"), "quarter")
    sizes = rows.groupBy(quarter.alias("start")).agg(F.count("*").alias("n")).orderBy("start").collect()
    results = []
    for start, n_test in sizes:
        learn = rows.where(F.col("target_time") < F.lit(start).cast("timestamp_ntz"))
        n_learn = learn.count()
        if n_learn == 0:
            continue
        test = rows.where(quarter == F.lit(start))
        for kind in KINDS:
            error = fit_kind(learn, kind).transform(test).agg(F.avg(F.abs(F.col("actual") - F.col("prediction")))).first()[0]
            results.append((start, kind, n_learn, n_test, error))
    return results


def choose_forecaster(spark: SparkSession, rows: DataFrame, runs_path: str, models_path: str) -> DataFrame:
    """Compare the kinds of forecaster quarter by quarter and mark the one with the smallest error over all test rows.

    That kind learns anew from all rows and is saved; every kind's run is
    recorded with its parameters and error. Empty if no quarter can be tested.
    """
    results = compare_forecasters(rows)
    tested = sum(n for _, kind, _, n, _ in results if kind == "mean")
    errors = {k: sum(n * mae for _, kind, _, n, mae in results if kind == k) / tested for k in KINDS if tested}
    chosen = min(errors, key=lambda k: (errors[k], k), default=None)
    for kind, error in errors.items():
        run_id = uuid.uuid4().hex
        record_run(spark, fit_kind(rows, kind) if kind == chosen else None,
                   {"run_id": run_id, "mode": f"six_hours_{kind}", "n_test": tested, "mae": error, **KINDS[kind]},
                   runs_path, f"{models_path}/{run_id}")
    return spark.createDataFrame([(*r, r[1] == chosen) for r in results],
                                 "quarter_start date, model string, n_learn bigint, n_test bigint, mae double, chosen boolean")
