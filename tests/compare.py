"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).tz_localize(None).isoformat() if pd.Timestamp(v).tzinfo else pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return int(v)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in rec) for rec in pdf.astype(object).itertuples(index=False, name=None)]


def sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, duck_pdf, ordered: bool = False):
    left = spark_df.toPandas()
    assert list(left.columns) == list(duck_pdf.columns), (list(left.columns), list(duck_pdf.columns))
    a, b = rows_of(left), rows_of(duck_pdf)
    if not ordered:
        a, b = sorted(a, key=sort_key), sorted(b, key=sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"row {i} differs:\nspark {x}\nsql   {y}"
