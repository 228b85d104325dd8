"""Where the test tables lie, and multiset comparison of rows from Spark and DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter


def data_dir(sf: str = "sf0.01") -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


def _norm(v):
    import datetime as _dt
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def assert_same(spark_rows: Counter, duck_rows_: Counter, label=""):
    if spark_rows == duck_rows_:
        return
    only_s = list((spark_rows - duck_rows_).elements())[:5]
    only_d = list((duck_rows_ - spark_rows).elements())[:5]
    raise AssertionError(f"{label}: {sum(spark_rows.values())} vs {sum(duck_rows_.values())} rows; "
                         f"only in Spark {only_s}; only in DuckDB {only_d}")
