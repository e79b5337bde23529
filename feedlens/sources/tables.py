"""Loading named tables from a folder of Parquet files, and bounded driver-side lookups."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Word lists and lexicons are small, fixed-size inputs. Anything larger than this is refused
# rather than pulled onto the driver or broadcast to every executor.
MAX_LOOKUP_ROWS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``; zone-less timestamps become session-time-zone (UTC) timestamps.

    Post times are UTC wall times, so the session time zone is pinned to UTC: calendar days and
    hours then mean UTC days and hours whatever the cluster's default zone.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    if ntz:
        df = df.withColumns({c: F.col(c).cast("timestamp") for c in ntz})
    return df


def as_declared(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with the columns of ``schema`` in their declared types, null where missing; unknown columns follow them."""
    known = [(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]
    return df.select(*known, *(F.col(c) for c in df.columns if c not in schema.names))


def stop_list(stop_words: DataFrame, list_name: str) -> list[str]:
    """The words of one stop list (``cleaning``, ``vectorizing`` or ``cloud``), lower case."""
    rows = (stop_words.where(F.col("list_name") == list_name)
            .select(F.lower("word").alias("w")).distinct().limit(MAX_LOOKUP_ROWS + 1).collect())
    if len(rows) > MAX_LOOKUP_ROWS:
        raise ValueError(f"stop list {list_name!r} exceeds {MAX_LOOKUP_ROWS} words")
    return sorted(r.w for r in rows if r.w is not None)


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_LOOKUP_ROWS) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows; otherwise leave the join to a shuffle."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def require_columns(df: DataFrame, columns: list[str], what: str = "input") -> None:
    """Fail with a clear message when ``df`` lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required column(s): {', '.join(missing)}")


def require_rows(df: DataFrame, what: str = "input") -> None:
    """Fail with a clear message when ``df`` is empty."""
    if df.isEmpty():
        raise ValueError(f"{what} is empty; nothing to process")
