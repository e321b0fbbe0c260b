"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["submission_events", "batch_manifests", "load_runs", "load_history", "query_log", "metering",
          "survey_extracts", "indicator_catalog", "answer_scale"]


def tables_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (float, decimal.Decimal)):
        return round(float(value), 6)
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if isinstance(value, list):
        return tuple(value)
    return value


def normalized(rows, columns) -> list[tuple]:
    out = [tuple(_norm(r[i]) for i in range(len(columns))) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def diff(spark_df, sql: str, folder: str, limit: int = 5) -> list[str]:
    """Empty when equal; otherwise a few differing rows from each side."""
    columns, ref = duckdb_rows(sql, folder)
    got = normalized(spark_rows(spark_df, columns), columns)
    want = normalized(ref, columns)
    if got == want:
        return []
    from collections import Counter
    g, w = Counter(got), Counter(want)
    only_spark = list((g - w).elements())[:limit]
    only_ref = list((w - g).elements())[:limit]
    return [f"rows spark={len(got)} reference={len(want)}", f"spark only: {only_spark}",
            f"reference only: {only_ref}"]
