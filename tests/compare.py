"""Helpers comparing a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["run_lines", "log_files", "load_ledger", "clean_ledger", "pack_cards", "card_rarity"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict())
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def spark_rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str):
    rows = con.execute(sql).fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(df, con, sql: str, check_columns: bool = True):
    if check_columns:
        duck_cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
        assert df.columns == duck_cols, (df.columns, duck_cols)
    got, want = spark_rows(df), duck_rows(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
