import hashlib

from sensorlake.functions.calendar import day_label, hour_label
from sensorlake.operators.clean import filter_members


def test_members_and_labels(spark):
    df = spark.createDataFrame([(1,), (7,), (12,)], "m int")
    assert filter_members(df, "m", []).count() == 3
    assert filter_members(df, "m", [], empty_means_all=False).count() == 0
    assert [r[0] for r in filter_members(df, "m", [7, 12]).orderBy("m").collect()] == [7, 12]
    got = df.select(hour_label("m")).collect()
    assert [r[0] for r in got] == ["01h", "07h", "12h"]
    d = spark.sql("SELECT DATE'2025-03-07' AS d").select(day_label("d")).collect()[0][0]
    assert d == "03-07"
