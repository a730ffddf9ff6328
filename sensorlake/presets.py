"""Constants shared by the jobs: physical limits, labels, advice thresholds.

The values below define the cleaning and advice rules of the product; they
are data, kept together so that a deployment can swap a preset without
touching job code.
"""

from __future__ import annotations

# Units stripped from the sensor feed's text values before conversion.
SENSOR_UNITS = ("°C", "%", "km/h")

# Status text in the sensor feed that marks a reading as not found.
STATUS_NOT_FOUND = "não encontrado"

# Sensor feed: values outside these inclusive limits become NULL (row kept).
SENSOR_RANGES = {
    "aqi": (0.0, 500.0),
    "pm25": (0.0, 500.0),
    "temperature": (-10.0, 60.0),
    "humidity": (0.0, 100.0),
    "wind_speed": (0.0, 200.0),
}

# Station silver table: values are clamped into these limits, NULL stays NULL.
STATION_CLAMPS = {
    "pm25": (0.0, 500.0),
    "pm10": (0.0, 600.0),
    "temp": (5.0, 45.0),
    "rh": (0.0, 100.0),
    "rain": (0.0, 150.0),
    "no2": (0.0, 300.0),
    "co": (0.0, 20.0),
    "o3": (0.0, 500.0),
    "so2": (0.0, 1000.0),
    "wind_speed": (0.0, 30.0),
}

# Two-station standalone cleaning clamps: the silver limits plus five more.
TWO_STATION_CLAMPS = {
    **STATION_CLAMPS,
    "pts": (0.0, 1000.0),
    "press": (850.0, 950.0),
    "no": (0.0, 500.0),
    "nox": (0.0, 600.0),
    "rad": (0.0, 1500.0),
}

# Light load for the dashboard: clamps (None means one-sided), then a PM2.5 range.
LIGHT_CLAMPS = {
    "no2": (0.0, 300.0),
    "co": (0.0, 20.0),
    "o3": (0.0, 500.0),
    "so2": (0.0, 500.0),
    "rain": (0.0, None),
}
LIGHT_PM25_RANGE = (0.0, 500.0)  # lower inclusive, upper exclusive

# Status flags that blank the value they qualify.
INVALID_FLAGS = ("InVld", "Inv", "INVÁLIDO")
STATUS_OK = "Ok"

# Measures of one station block of the workbooks, in sheet order.
STATION_MEASURES = (
    "pm25", "pm10", "pts", "wind_dir", "wind_speed", "temp", "rh", "press",
    "rad", "rain", "so2", "no", "no2", "nox", "o3", "co",
)
# Which measures each block carries, and which of them have a status column.
BLOCK_MEASURES = {
    "s1": STATION_MEASURES,
    "s2": ("pm25", "pm10", "wind_dir", "wind_speed", "temp", "rh", "press", "rad", "rain"),
}
BLOCK_STATUS = {
    "s1": ("pm25", "pm10", "so2", "no2", "o3", "co"),
    "s2": ("pm25", "pm10"),
}

# Seasons of the central Brazilian plateau: rain Jan-Jun, dry Jul-Oct, transition Nov-Dec.
SEASONS_LOWER = ("chuva", "seca", "transição")
SEASONS_TITLE = ("Chuva", "Seca", "Transição")
DRY_MONTHS = (7, 10)

# Portuguese month abbreviations, January first.
MONTH_ABBREV = ("Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez")

# Daily rain classes: right-closed intervals (lower, upper] with their labels.
RAIN_CLASSES = (
    (-1.0, 0.0, "0mm (seco)"),
    (0.0, 5.0, "1–5mm (leve)"),
    (5.0, 20.0, "5–20mm (mod.)"),
    (20.0, 10000.0, "≥20mm (forte)"),
)

# WHO daily PM2.5 guideline, µg/m³.
WHO_PM25_DAILY = 15.0

# Measures of the descriptive table and their display labels.
DESCRIBE_LABELS = (
    ("pm25", "PM2.5 µg/m³"),
    ("no2", "NO2 µg/m³"),
    ("co", "CO ppm"),
    ("o3", "O3 µg/m³"),
    ("so2", "SO2 µg/m³"),
    ("rain", "Chuva mm"),
)

# Measures of the pollutant correlation matrix.
CORRELATION_MEASURES = ("pm25", "no2", "co", "o3", "rain")

# Riding score bands (lower bound, label), best first.
BANDS_FOUR = (
    (75, "Ótimo para sair"),
    (55, "Favorável"),
    (35, "Use filtro de ar"),
    (None, "Evite ou use EPI completo"),
)
BANDS_SIX = (
    (75, "Ótimo para sair"),
    (65, "Bom para sair"),
    (55, "Favorável"),
    (45, "Use máscara N95"),
    (35, "Use filtro de ar"),
    (None, "Evite ou use EPI completo"),
)

# Seasonal riding level per season (title-case season names).
SEASON_LEVELS = {"Chuva": "Ótimo", "Seca": "Crítico", "Transição": "Moderado"}

# Mobile card verdict from the sensor feed's means.
FAVOURABLE_AQI_BELOW = 20.0
FAVOURABLE_TEMP_BELOW = 30.0
FAVOURABLE_INDEX = (82, 45)
FAVOURABLE_LABELS = ("FAVORÁVEL", "ATENÇÃO")
LIGHT_JACKET_ABOVE = 22.0

# Model: features in training order, and the boosted-tree parameters.
MODEL_FEATURES = (
    "hour_sin", "hour_cos", "month_sin", "month_cos", "is_dry",
    "pm25_lag1", "pm25_lag3", "pm25_roll3", "rain_acc6", "no2", "co",
)
MODEL_PARAMS = {"n_trees": 200, "max_depth": 6, "learning_rate": 0.05, "seed": 42}
# Trees that forecast PM2.5 six hours ahead; large leaves keep single extreme hours from setting a forecast.
FORECAST_TREES = {"n_trees": 20, "max_depth": 4, "learning_rate": 0.2, "seed": 42, "smallest_leaf": 50}
FORECAST_FOREST = {"n_trees": 20, "max_depth": 6, "seed": 42, "smallest_leaf": 50}
SPLIT_TEST_FRACTION = 0.2
SPLIT_SEED = 42

# Station workbook layout: header text of each measure (block 2 repeats block 1's
# names, which a reader suffixes with ".1"; its radiation column has its own name).
WORKBOOK_TIME_HEADER = "Data/Hora"
WORKBOOK_HEADERS = {
    "pm25": "PM25 (ug/m3)",
    "pm10": "PM10 (ug/m3)",
    "pts": "PTS (ug/m3)",
    "wind_dir": "DirVento (Deg)",
    "wind_speed": "VelVento (m/s)",
    "temp": "TempAr (C°)",
    "rh": "RH (%)",
    "press": "Press_Ar (mb)",
    "rad": "RadSol (watt/m2)",
    "rain": "Rain (mm)",
    "so2": "SO2_ug/m3 (ug/m3)",
    "no": "NO_ug/m3 (ug/m3)",
    "no2": "NO2_ug/m3 (ug/m3)",
    "nox": "NOx_ug/m3 (ug/m3)",
    "o3": "O3_ug/m3 (ug/m3)",
    "co": "CO_ppm (ppm)",
}
WORKBOOK_BLOCK2_RAD = "Radiação (watt/m2)"
WORKBOOK_STATUS_HEADER = "Status"
