"""The two-station table's group counts, and the audit made from them."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorlake.operators.series import frozen_flag
from sensorlake.plans import audit, silver
from sensorlake.presets import BLOCK_MEASURES, BLOCK_STATUS


def _sheet(spark):
    """A made-up workbook: repeated hours, stuck and clamped values, a bad time and a bad status."""
    columns = ["file_name", "row_no", "station_1", "station_2", "data_hora"]
    columns += [f"{b}_{m}" for b in ("s1", "s2") for m in BLOCK_MEASURES[b]]
    columns += [f"{b}_{m}_status" for b in ("s1", "s2") for m in BLOCK_STATUS[b]]
    rows = []
    for i in range(40):
        hour = dt.datetime(2025, 1, 30, 20) + dt.timedelta(hours=i - (i % 9 == 5))  # some hours occur twice
        row = dict.fromkeys(columns) | {
            "file_name": "w.xlsx", "row_no": i + 4, "station_1": "North", "station_2": "South",
            "data_hora": "--" if i == 7 else str(hour), "s1_pm25_status": "Inv" if i == 11 else "Ok", "s2_pm25_status": "Ok",
            "s1_pm25": "700" if i == 3 else "5.5" if i > 15 else str(i), "s2_pm25": "8", "s2_temp": "60" if i % 10 == 0 else "20"}
        rows.append(tuple(None if row[c] is None else row[c] for c in columns))
    types = ", ".join(f"{c} {'int' if c == 'row_no' else 'string'}" for c in columns)
    return spark.createDataFrame(rows, types)


def test_audit_counts_every_row(spark):
    sheet = _sheet(spark)
    table = silver.two_station_with_groups(sheet)
    rows = silver.two_station_rows(sheet)
    series = Window.partitionBy("station").orderBy("datetime", "file_name", "row_no")
    n_stuck = rows.select(frozen_flag("pm25", 6, series).alias("stuck")).agg(F.sum("stuck")).first()[0]
    steps = {(r["step"], r["station"], r["measure"]): r for r in audit.inmet_cleaning_audit(spark, sheet.count(), table).collect()}
    counts = {k: (r["before"], r["after"], r["affected"]) for k, r in steps.items()}
    n_rows, n_kept = rows.count(), rows.select("station", "datetime").distinct().count()
    assert n_rows == 77 and n_kept < n_rows and n_stuck > 40
    assert counts == {
        ("drop_invalid_datetime", None, None): (40, 39, 1), ("status_pm25_ok", None, None): (39, 38, 1),
        ("clip", "North", "pm25"): (38, 38, 1), ("clip", "South", "temp"): (39, 39, 4),
        ("union_stations", None, None): (77, 77, 0), ("flag_frozen", None, None): (77, 77, n_stuck),
        ("drop_duplicates", None, None): (77, n_kept, 77 - n_kept)}
    nulls = {r["measure"]: r["null_pct"] for r in audit.null_profile(table).collect()}
    assert nulls["pm25"] == 0 and nulls["rain"] == 100
    assert audit.inmet_cleaning_audit(spark, 0, table.limit(0)).where("affected > 0").count() == 0
