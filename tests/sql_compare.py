"""Compare a DataFrame with a SQL statement run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def add_tables(con: duckdb.DuckDBPyConnection, tables: dict, scratch: str) -> None:
    """Write DataFrames as Parquet and register them as views under their names."""
    for name, df in tables.items():
        df.write.parquet(f"{scratch}/{name}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{scratch}/{name}/*.parquet')")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return cols, [tuple(_norm(v) for v in r) for r in df.select(*[f"`{c}`" for c in cols]).collect()]


def rows_of_sql(con, sql, drop=()):
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    keep = [i for i, c in enumerate(cols) if c not in drop]
    return [cols[i] for i in keep], [tuple(_norm(r[i]) for i in keep) for r in rel.fetchall()]


def assert_same(df, con, sql, drop=(), rel_tol=1e-6):
    """Same columns (names, order) and same multiset of rows."""
    scols, srows = rows_of_spark(df, drop)
    qcols, qrows = rows_of_sql(con, sql, drop)
    assert scols == qcols, (scols, qcols)
    assert len(srows) == len(qrows), (len(srows), len(qrows))
    a, b = sorted(srows, key=_key), sorted(qrows, key=_key)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel_tol)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


def _close(x, y, rel_tol):
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if not math.isclose(u, v, rel_tol=rel_tol, abs_tol=1e-9):
                return False
        elif u != v:
            return False
    return True
