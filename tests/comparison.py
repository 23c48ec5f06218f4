"""Helpers that compare a Spark result with the same query stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

TABLES = ("municipalities", "persons", "payments", "payment_rows", "code_changes", "later_payment_rows", "code_requests")


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if isinstance(value, Decimal):
        return Decimal(value).normalize()
    if isinstance(value, dt.datetime):
        return value.date() if value.time() == dt.time() else value
    if isinstance(value, int):
        return int(value)
    return value


def normalized(rows, columns, places: dict[str, int] | None = None, default_places: int = 6) -> list[tuple]:
    places = places or {}
    out = [tuple(_norm(v, places.get(c, default_places)) for c, v in zip(columns, row)) for row in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def differences(
    df: DataFrame, sf_dir: str, sql: str, places: dict[str, int] | None = None, ordered: tuple[str, ...] = ()
):
    """Empty when both sides give the same columns and the same multiset of rows.

    Doubles are compared after rounding (6 places unless ``places`` says otherwise). With
    ``ordered`` (the sort key columns), the sequence of rounded sort keys must match too, so
    rows tied on the key may come in any order.
    """
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sf_dir, sql)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: spark {s_cols} vs sql {d_cols}")
        return problems
    a, b = normalized(s_rows, s_cols, places), normalized(d_rows, d_cols, places)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs sql {len(b)}")
    ca, cb = Counter(a), Counter(b)
    missing = list((cb - ca).elements())
    extra = list((ca - cb).elements())
    if missing or extra:
        problems.append(f"{len(missing)} sql rows missing, {len(extra)} extra; e.g. {missing[:2]} / {extra[:2]}")
    if ordered and not problems:
        idx = [s_cols.index(c) for c in ordered]

        def keys(rows):
            return [tuple(_norm(r[i], (places or {}).get(s_cols[i], 6)) for i in idx) for r in rows]

        if keys(s_rows) != keys(d_rows):
            problems.append("row order differs")
    return problems
