"""Order-insensitive comparison of Spark results with expected rows."""

from __future__ import annotations

import datetime as _dt
import decimal

import duckdb
import pandas as pd

TABLES = ("feed_specs", "feed_fields", "feed_lines", "landed_files", "run_log", "stage_log", "table_partitions",
          "account_history", "biz_calendar", "holiday_dates", "column_policy", "doc_routes")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(records, columns) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows_of([r.asDict(recursive=True) for r in df.collect()], cols)


def sql_rows(con, sql: str, columns) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = [dict(zip(names, r)) for r in res.fetchall()]
    return rows_of(data, columns)


def assert_same(got: list[tuple], want: list[tuple], label: str = "") -> None:
    if got == want:
        return
    gs, ws = set(got), set(want)
    extra = sorted(gs - ws, key=repr)[:5]
    missing = sorted(ws - gs, key=repr)[:5]
    raise AssertionError(f"{label}: {len(got)} rows vs {len(want)} expected\n"
                         f"unexpected: {extra}\nmissing: {missing}")
