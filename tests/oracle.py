"""Run reference SQL in DuckDB over a folder of parquet tables and compare
its rows with a Spark DataFrame, as multisets, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{tables_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if v is None:
        return ("n", None)
    return ("v", v)


def _key(row):
    out = []
    for kind, v in row:
        if kind == "f":
            out.append((kind, round(v, 6) if not math.isnan(v) else "nan"))
        elif kind == "l":
            out.append((kind, repr(v)))
        else:
            out.append((kind, repr(v)))
    return tuple(out)


def _close(a, b, tol: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=tol, abs_tol=tol)
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, tol) for x, y in zip(a[1], b[1]))
    return a[1] == b[1]


def compare(spark_df, tables_dir: str, sql: str, tol: float = 1e-6) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal)."""
    cols, duck = duckdb_rows(tables_dir, sql)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: spark {spark_df.columns} sql {cols}")
        return problems
    ours = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    theirs = sorted((tuple(_norm(v) for v in r) for r in duck), key=_key)
    if len(ours) != len(theirs):
        problems.append(f"row counts differ: spark {len(ours)} sql {len(theirs)}")
    for a, b in zip(ours, theirs):
        if not all(_close(x, y, tol) for x, y in zip(a, b)):
            problems.append(f"row differs: spark {a} sql {b}")
            if len(problems) > 3:
                break
    return problems
