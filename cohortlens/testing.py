"""Helpers to compare a Spark result with reference SQL run in DuckDB over the
same Parquet tables (for the test-suite and for ad-hoc checks)."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame

from cohortlens.sources.tables import TABLE_NAMES, table_path


def duckdb_rows(sql: str, root: str, tables=TABLE_NAMES) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table of ``root`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, places) + 0.0
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, places: int = 9) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def compare(df: DataFrame, sql: str, root: str, places: int = 9) -> tuple[bool, str]:
    """True when ``df`` and ``sql`` give the same multiset of rows and the same
    column names. Floats are compared after rounding to ``places`` decimals."""
    cols, expected = duckdb_rows(sql, root)
    got = [tuple(r) for r in df.collect()]
    if list(df.columns) != list(cols):
        return False, f"columns differ: {df.columns} vs {cols}"
    a, b = normalise(got, places), normalise(expected, places)
    if a == b:
        return True, f"{len(got)} rows match"
    only_spark = list((a - b).items())[:5]
    only_sql = list((b - a).items())[:5]
    return False, (f"spark {len(got)} rows, sql {len(expected)} rows; "
                   f"only in spark: {only_spark}; only in sql: {only_sql}")
