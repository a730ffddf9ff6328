from pyspark.sql import functions as F

from sensorlake.operators.advice import ride_gear, ride_score, score_band, top_priority, weather_gear
from sensorlake.presets import BANDS_SIX


def test_ride_score(spark):
    df = spark.createDataFrame([(10.0, 0), (10.0, 1), (70.0, 0), (0.3125, 0), (0.9375, 0)], "p double, d int")
    got = [r[0] for r in df.select(ride_score("p", "d")).collect()]
    # 99.5 and 98.5 are ties: half to even gives 100 and 98
    assert got == [84, 74, 0, 100, 98]


def test_bands_on_both_sides_of_each_threshold(spark):
    scores = [75, 74, 65, 64, 55, 54, 45, 44, 35, 34]
    df = spark.createDataFrame([(s,) for s in scores], "s int")
    four = [r[0] for r in df.select(score_band("s")).collect()]
    six = [r[0] for r in df.select(score_band("s", BANDS_SIX)).collect()]
    assert four == ["Ótimo para sair", "Favorável", "Favorável", "Favorável", "Favorável",
                    "Use filtro de ar", "Use filtro de ar", "Use filtro de ar", "Use filtro de ar",
                    "Evite ou use EPI completo"]
    assert six == ["Ótimo para sair", "Bom para sair", "Bom para sair", "Favorável", "Favorável",
                   "Use máscara N95", "Use máscara N95", "Use filtro de ar", "Use filtro de ar",
                   "Evite ou use EPI completo"]


def test_ride_gear(spark):
    df = spark.createDataFrame(
        [(12.0, 40.0, 5.0, 5), (12.1, 40.1, 5.1, 6), (25.1, None, None, 8), (None, None, None, 1)],
        "p double, no2 double, rain double, m int",
    )
    got = [r[0] for r in df.select(ride_gear(F.col("p"), F.col("no2"), F.col("rain"), F.col("m"))).collect()]
    assert got == [
        ["standard_gear"],
        ["filtered_helmet", "closed_visor", "raincoat", "lined_jacket"],
        ["filtered_helmet", "n95_mask", "lined_jacket"],
        ["standard_gear"],
    ]


def test_weather_gear(spark):
    df = spark.createDataFrame(
        [(None, 31.0, 39.0, 8.4, 0.0), (26.0, 14.0, 80.0, 0.0, 2.1), (5.0, 20.0, 50.0, 1.0, 0.0)],
        "pm25 double, temp double, rh double, wind double, rain double",
    )
    gear = weather_gear(F.col("pm25"), F.col("temp"), F.col("rh"), F.col("wind") * 3.6, F.col("rain"))
    got = [(r[0], r[1]) for r in df.select(gear.alias("g")).select("g", top_priority(F.col("g"))).collect()]
    assert got[0] == (["vented_jacket", "extra_water", "closed_visor", "personal_monitor"], "medium")
    assert got[1] == (["filtered_helmet", "n95_mask", "raincoat", "heavy_jacket", "closed_visor",
                       "winter_gloves"], "high")
    assert got[2] == ([], None)
