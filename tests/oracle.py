"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os
from datetime import datetime
from decimal import Decimal

import duckdb


# DuckDB result types and the Spark types they correspond to.
DUCK_TO_SPARK = {"BIGINT": "bigint", "INTEGER": "int", "SMALLINT": "smallint", "DOUBLE": "double",
                 "VARCHAR": "string", "DATE": "date", "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean",
                 "VARCHAR[]": "array<string>"}


def duck_result(sql: str, tables_dir: str) -> tuple[list[str], list[str], list[tuple]]:
    """Runs SQL with every Parquet table of the folder as a view under its name."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    types = [str(t) for t in rel.types]
    cols = list(rel.columns)
    return cols, types, rel.fetchall()


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    cols, _, rows = duck_result(sql, tables_dir)
    return cols, rows


def spark_type_of(duck_type: str) -> str:
    if duck_type.startswith("DECIMAL"):
        return duck_type.lower().replace(" ", "")
    return DUCK_TO_SPARK.get(duck_type, duck_type.lower())


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    """Sort key in which floats that differ in their last digits are mostly equal."""
    short = [float(f"{round(x, 6):.12g}") if isinstance(x, float) else x for x in row]
    return tuple((x is None, str(type(x)), str(x)) for x in short)


def same_rows(spark_df, sql: str, tables_dir: str, rel_tol: float = 1e-9, check_types: bool = True) -> None:
    """Asserts equal column names, types and row multisets (order ignored)."""
    cols, types, drows = duck_result(sql, tables_dir)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if check_types:
        got = [f.dataType.simpleString() for f in spark_df.schema.fields]
        want = [spark_type_of(t) for t in types]
        assert got == want, list(zip(cols, got, want))
    srows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    assert len(srows) == len(drows), (len(srows), len(drows))
    srows.sort(key=_key)
    drows.sort(key=_key)
    for a, b in zip(srows, drows):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
