"""Compare a Spark result with rows from DuckDB (or Python) as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["match_results", "match_feed", "goal_records", "goal_archive", "match_sheets"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, cols: list[str], expected_rows) -> None:
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = normalized(tuple(r) for r in spark_df.collect())
    exp = normalized(expected_rows)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        if g != e:
            close = all(
                (a == b) or (isinstance(a, float) and isinstance(b, float) and abs(a - b) <= 1e-6 * max(1.0, abs(b)))
                for a, b in zip(g, e)
            )
            assert close, f"first differing row:\n spark {g}\n oracle {e}"
