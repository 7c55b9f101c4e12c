"""Row comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math


def norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm_value(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm_value(v.asDict())
    return v


def norm_rows(rows, ordered: bool = False):
    out = [tuple(norm_value(x) for x in r) for r in rows]
    return out if ordered else sorted(out, key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duckdb_rows(tables_dir: str, sql: str):
    import os

    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("gpu_metrics", "metric_exports", "queue_messages", "consume_responses", "poll_writes", "lookup_requests"):
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()
