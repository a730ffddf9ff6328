"""Composite runs: gold build, export document, medallion run, standalone cleaning run.

Each run writes its tables under an output folder and returns a small
report DataFrame. Silver tables are written once and read back, so every
aggregate of a run reads the same materialised silver data instead of
recomputing the cleaning.
"""

from __future__ import annotations

import datetime
import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.plans import audit, gold, model, quality, silver
from sensorlake.sources import landing, layers, tables
from sensorlake.sources.workspace import output_path

REPORT_SCHEMA = "step string, status string, seconds double, rows bigint, path string, detail string"


def write_table(df: DataFrame, path: str, sort: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the table read back."""
    out = df.sortWithinPartitions(*sort) if sort else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_silver(spark: SparkSession, folder: str, out: str) -> dict[str, DataFrame]:
    """Build and store both silver tables; returns them read back from storage."""
    raw, sheet = tables.readings(spark, folder), tables.station_sheet(spark, folder)
    iq = write_table(silver.iqair_silver(raw), f"{out}/silver/iqair", ["sensor_location", "created_at"])
    st = write_table(silver.inmet_silver(sheet), f"{out}/silver/inmet", ["station", "datetime"])
    return {"iqair": iq, "inmet": st}


def gold_aggregates(iq: DataFrame, st: DataFrame) -> dict[str, DataFrame]:
    """The eleven dashboard aggregates over the two silver tables."""
    daily = gold.daily_station_rollup(st)
    return {
        "feed_summary": gold.feed_summary(iq),
        "station_summary": gold.station_summary(st),
        "sensor_list": gold.sensor_list(iq),
        "sensor_stats": gold.sensor_stats(iq),
        "hourly_by_sensor": gold.hourly_by_sensor(iq),
        "monthly_pm25_stats": gold.monthly_pm25_stats(st),
        "hourly_by_season": gold.hourly_by_season(st),
        "hour_month_heatmap": gold.hour_month_heatmap(st),
        "pollutant_correlation": gold.pollutant_correlation(st),
        "rain_effect": gold.rain_effect(daily),
        "monthly_exceedance": gold.monthly_exceedance(st),
    }


def _report(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def build_gold(spark: SparkSession, iq: DataFrame, st: DataFrame, out: str) -> DataFrame:
    """Write every gold aggregate under ``<out>/gold/<name>``; one report row each."""
    rows = []
    for name, df in gold_aggregates(iq, st).items():
        start = time.perf_counter()
        stored = write_table(df, f"{out}/gold/{name}")
        rows.append((name, "ok", round(time.perf_counter() - start, 3), stored.count(),
                     f"{out}/gold/{name}", ""))
    return _report(spark, rows)


# ------------------------------------------------------------------ export


def _array_of(df: DataFrame, order: list[str]) -> DataFrame:
    """One row holding the whole (small) aggregate as an array ordered by ``order``."""
    cols = df.columns
    key = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in cols if c not in order])
    return df.agg(F.sort_array(F.collect_list(key)).alias("v"))


EXPORT_ORDER = {
    "feed_summary": [], "station_summary": ["station"], "sensor_list": ["position"],
    "sensor_stats": ["sensor_location"], "hourly_by_sensor": ["sensor_location", "hour"],
    "daily_by_sensor": ["sensor_location", "date"], "sensor_box_stats": ["sensor_location"],
    "monthly_pm25_stats": ["station", "month"], "hourly_by_season": ["station", "season", "hour"],
    "hour_month_heatmap": ["station", "hour", "month"], "season_histogram": ["station", "season", "bin"],
    "pollutant_correlation": ["station", "x", "y"], "rain_effect": ["station", "class_order"],
    "describe_measures": ["station", "measure"], "monthly_exceedance": ["station", "month"],
    "compare_hourly_feeds": ["hour"], "hourly_profile": ["station", "hour"],
    "pm25_sample": ["file_name", "row_no"], "feature_importance": ["rank"],
    "actual_vs_predicted": ["position"],
}


def export_document(parts: dict[str, DataFrame]) -> DataFrame:
    """Nest the aggregates into one JSON document of ordered arrays (one row).

    Every part is a small aggregate of the dashboard (bounded by sensors,
    stations, hours, bins or a sample size), so each collects into one
    array; the parts are unioned as (position, key, JSON) rows and joined
    into one object in key order by a single aggregation.
    """
    rows = None
    for i, (name, df) in enumerate(parts.items()):
        one = _array_of(df, EXPORT_ORDER.get(name, [])).select(
            F.lit(i).alias("i"), F.lit(name).alias("key"), F.to_json("v").alias("json")
        )
        rows = one if rows is None else rows.unionByName(one)
    members = F.transform(
        F.array_sort(F.collect_list(F.struct("i", "key", "json"))),
        lambda m: F.concat(F.to_json(F.array(m["key"])).substr(F.lit(2), F.length(F.to_json(F.array(m["key"]))) - 2),
                           F.lit(":"), m["json"]),
    )
    return rows.agg(
        F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}")).alias("document"),
        F.count(F.lit(1)).cast("int").alias("n_keys"),
    )


def web_export(spark: SparkSession, folder: str, out: str, runs_path: str, models_path: str) -> DataFrame:
    """All export parts from stored silver tables, written as one JSON document."""
    tabs = write_silver(spark, folder, out)
    iq, st = tabs["iqair"], tabs["inmet"]
    light_st = silver.light_load_inmet(tables.station_sheet(spark, folder))
    light_iq = silver.light_load_iqair(tables.readings(spark, folder))
    parts = gold_aggregates(iq, st)
    parts.update({
        "daily_by_sensor": gold.daily_by_sensor(iq),
        "sensor_box_stats": gold.sensor_box_stats(iq),
        "hourly_profile": gold.hourly_profile(st),
        "season_histogram": gold.season_histogram(light_st),
        "describe_measures": gold.describe_measures(light_st),
        "compare_hourly_feeds": gold.compare_hourly_feeds(light_st, light_iq),
        "pm25_sample": gold.pm25_sample(light_st),
    })
    found = model.latest_model(spark, runs_path, "parity")
    features = model.model_features(st)
    if found is None:
        found, _ = model.train_parity(spark, features, runs_path, models_path)
    pred = model.predictions(found, model.train_test_split(features))
    parts["feature_importance"] = model.feature_importance(spark, found)
    parts["actual_vs_predicted"] = model.actual_vs_predicted(pred)
    parts["model"] = model.model_section(spark.read.parquet(runs_path), found, parts["actual_vs_predicted"])
    doc = export_document(parts)
    doc.select("document").coalesce(1).write.mode("overwrite").text(f"{out}/export")
    return spark.read.text(f"{out}/export").select(
        F.col("value").alias("document"), F.lit(len(parts)).cast("int").alias("n_keys")
    )


# ----------------------------------------------------------------- medallion


class QualityGateFailed(RuntimeError):
    """Raised when a critical expectation fails; the run stops before aggregation."""


def _done(spark: SparkSession, state_path: str) -> set[str]:
    if not layers.is_table(spark, state_path):
        return set()
    return {r["step"] for r in spark.read.parquet(state_path).filter("status = 'ok'").collect()}


def run_folder(spark: SparkSession, folder: str) -> str:
    """Output folder of the staged run for the present version of the input tables."""
    names = [tables.READINGS, tables.STATION_SHEET, tables.LANDINGS, tables.QUALITY_RULES]
    return output_path(spark, folder, "medallion", layers.input_fingerprint(spark, folder, names))


def _mark(spark: SparkSession, state_path: str, row: tuple) -> None:
    spark.createDataFrame([row], REPORT_SCHEMA).write.mode("append").parquet(state_path)


def medallion_run(spark: SparkSession, folder: str, out: str, runs_path: str, models_path: str,
                  train: bool = True) -> DataFrame:
    """Landing, silver, quality gate, gold and training, in order.

    Completed steps are recorded in ``<out>/_run_state``; a rerun after a
    stop skips them and resumes at the first unfinished step. ``out`` belongs
    to one version of the input (see :func:`run_folder`). A critical quality
    failure records the gate and raises :class:`QualityGateFailed` before any
    aggregate is written.
    """
    state = f"{out}/_run_state"
    done = _done(spark, state)
    raw, sheet = tables.readings(spark, folder), tables.station_sheet(spark, folder)

    def step(name, fn):
        if name in done:
            return
        start = time.perf_counter()
        rows, path, detail = fn()
        _mark(spark, state, (name, "ok", round(time.perf_counter() - start, 3), rows, path, detail))

    def land():
        m = landing.land_files(tables.landings(spark, folder), {"iqair": raw, "inmet": sheet}, f"{out}/bronze")
        return m.count(), f"{out}/bronze", ""

    def build_silver():
        tabs = write_silver(spark, folder, out)
        return tabs["iqair"].count() + tabs["inmet"].count(), f"{out}/silver", ""

    def gate():
        iq, st = spark.read.parquet(f"{out}/silver/iqair"), spark.read.parquet(f"{out}/silver/inmet")
        rules = tables.quality_rules(spark, folder)
        verdicts = write_table(quality.quality_suite(spark, rules, {"iqair": iq, "inmet": st}),
                               f"{out}/quality/verdicts")
        g = write_table(quality.quality_gate(rules, verdicts), f"{out}/quality/gate")
        if not all(r["run_passed"] for r in g.select("run_passed").collect()):
            _mark(spark, state, ("quality_gate", "failed", 0.0, verdicts.count(), f"{out}/quality", ""))
            raise QualityGateFailed("critical expectation failed; see the quality report")
        return verdicts.count(), f"{out}/quality", ""

    def build():
        iq, st = spark.read.parquet(f"{out}/silver/iqair"), spark.read.parquet(f"{out}/silver/inmet")
        rep = build_gold(spark, iq, st, out)
        return rep.count(), f"{out}/gold", ""

    def fit():
        st = spark.read.parquet(f"{out}/silver/inmet")
        _, run = model.train_parity(spark, model.model_features(st), runs_path, models_path)
        r = run.collect()[0]
        return int(r["n_train"] + r["n_test"]), models_path, json.dumps({"mae": r["mae"], "r2": r["r2"]})

    step("land", land)
    step("silver", build_silver)
    step("quality_gate", gate)
    step("gold", build)
    if train:
        step("train", fit)
    return spark.read.parquet(state)


# ---------------------------------------------------------------- standalone


def standalone_clean_run(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Clean both feeds with audits, cross-check them and write one run report."""
    raw, sheet = tables.readings(spark, folder), tables.station_sheet(spark, folder)
    iq_clean = write_table(audit.iqair_clean_for_audit(raw), f"{out}/clean/iqair")
    two = write_table(silver.two_station_with_groups(sheet), f"{out}/clean/inmet")
    iq_audit = audit.iqair_cleaning_audit(spark, raw, iq_clean)
    st_audit = audit.inmet_cleaning_audit(spark, sheet.count(), two)
    nulls = audit.null_profile(two)
    check = gold.cross_validate_feeds(two.filter(F.col("block") == 1), iq_clean.filter(
        F.col("sensor_location").isNotNull()).withColumn("hour", F.hour("created_at")))
    report = {
        "created_at": datetime.datetime.now().isoformat(timespec="seconds"),
        "iqair": [r.asDict() for r in iq_audit.collect()],
        "inmet": [r.asDict() for r in st_audit.collect()],
        "null_profile": [r.asDict() for r in nulls.collect()],
        "cross_validation": [r.asDict() for r in check.collect()],
    }
    text = json.dumps(report, default=str, ensure_ascii=False)
    doc = spark.createDataFrame([(text,)], "report string")
    doc.coalesce(1).write.mode("overwrite").text(f"{out}/report")
    rows = [
        ("iqair_clean", "ok", 0.0, iq_clean.count(), f"{out}/clean/iqair", ""),
        ("inmet_clean", "ok", 0.0, two.count(), f"{out}/clean/inmet", ""),
        ("report", "ok", 0.0, 1, f"{out}/report", ""),
    ]
    return _report(spark, rows)
