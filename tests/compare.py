"""Order-insensitive comparison of a Spark result with a DuckDB result of the same SQL-stated query."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("submissions", "raw_posts", "stored_posts", "scored_posts", "feature_store", "feature_updates",
          "post_vectors", "lexicon", "stop_words")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def compare(spark_df, data_dir: str, sql: str):
    """Return a list of problems (empty when the results agree)."""
    cols, expected = duckdb_rows(data_dir, sql)
    got = spark_df.collect()
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns {spark_df.columns} != {cols}")
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} != {len(expected)}")
    a, b = normalise(got), normalise(expected)
    if a != b:
        only_spark = list((a - b).elements())[:3]
        only_sql = list((b - a).elements())[:3]
        problems.append(f"rows differ; spark-only {only_spark}; sql-only {only_sql}")
    return problems
