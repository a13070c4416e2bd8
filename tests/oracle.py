"""Run a job and its DuckDB statement over the same tables and compare the rows."""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
import math
import os
import pkgutil

import duckdb

import ledgerflow.plans

TABLES = ("invoice_files", "invoice_truth", "extracted_headers", "extracted_items", "extraction_reads")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def pairs():
    """(name, job, sql) for every job in ledgerflow.plans with a matching NAME_SQL constant."""
    out = []
    modules = [f"ledgerflow.plans.{info.name}" for info in pkgutil.iter_modules(ledgerflow.plans.__path__)]
    for name in modules + ["ledgerflow.streaming.jobs"]:
        mod = importlib.import_module(name)
        for attr in dir(mod):
            if attr.endswith("_SQL"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append((attr[:-4].lower(), fn, getattr(mod, attr)))
    return sorted(out, key=lambda x: x[0])


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, float) else (False, "float", round(x, 6)) for x in row)


def same_value(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(spark_rows, duck_rows, columns):
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: [str(x) for x in r])
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=lambda r: [str(x) for x in r])
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            assert same_value(x, y), f"{c}: spark {x!r} duckdb {y!r}\n{ra}\n{rb}"
