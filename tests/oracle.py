"""Comparing a Spark result with DuckDB SQL over the same Parquet tables, as bags of rows."""

from __future__ import annotations

import decimal
from pathlib import Path

import duckdb


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in sorted(Path(root).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in r) for r in res.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def bag(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_matches_sql(df, root: str, sql: str) -> None:
    cols, expected = duckdb_rows(root, sql)
    assert df.columns == cols
    got = bag(df.collect())
    want = bag(expected)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want
