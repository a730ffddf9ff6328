"""Compare a Spark job's rows with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ("aq_readings", "station_sheet", "landings", "ride_scenarios", "quality_rules")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v if isinstance(v, (str, datetime.date)) else str(v)


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def compare(spark_df, folder: str, sql: str, digits: int = 10) -> list[str]:
    """Differences between the job's rows and the SQL's rows (empty when equal)."""
    cols = spark_df.columns
    s_rows = [tuple(_norm(r[c], digits) for c in cols) for r in spark_df.collect()]
    d_cols, d_raw = duckdb_rows(folder, sql)
    problems = []
    if [c.lower() for c in d_cols] != [c.lower() for c in cols]:
        problems.append(f"columns differ: spark={cols} sql={d_cols}")
        return problems
    d_rows = [tuple(_norm(v, digits) for v in r) for r in d_raw]
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark={len(s_rows)} sql={len(d_rows)}")
    s_sorted, d_sorted = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
    from collections import Counter

    cs, cd = Counter(s_sorted), Counter(d_sorted)
    only_s = list((cs - cd).elements())
    only_d = list((cd - cs).elements())
    for r in sorted(only_s, key=_key)[:5]:
        problems.append(f"only in spark: {r}")
    for r in sorted(only_d, key=_key)[:5]:
        problems.append(f"only in sql:   {r}")
    if only_s or only_d:
        problems.append(f"{len(only_s)} spark-only rows, {len(only_d)} sql-only rows")
    return problems
