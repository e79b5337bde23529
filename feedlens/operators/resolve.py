"""Column resolution and row filters shared by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import clean_basic
from feedlens.functions.time import parse_datetime

TIME_CANDIDATES = ("created_at", "created_utc_parsed", "created_utc", "date")
SENTIMENT_CANDIDATES = ("sentiment", "sent_compound")
POSITIVE_THRESHOLD = 0.2
NEGATIVE_THRESHOLD = -0.2


def resolve_timestamp(df: DataFrame, out: str = "created_at",
                      candidates: tuple[str, ...] = TIME_CANDIDATES) -> DataFrame:
    """Add ``out`` from the first column of ``candidates`` that exists, used whole (no per-row fallback).

    Numbers are epoch seconds and text is parsed; unusable values become null.
    """
    for name in candidates:
        if name in df.columns:
            return df.withColumn(out, parse_datetime(df, name))
    raise ValueError(f"no time column: expected one of {', '.join(candidates)}")


def resolve_sentiment(df: DataFrame, out: str = "sentiment",
                      candidates: tuple[str, ...] = SENTIMENT_CANDIDATES) -> DataFrame:
    """Add ``out`` from the first existing sentiment column (``sentiment``, else ``sent_compound``)."""
    for name in candidates:
        if name in df.columns:
            return df.withColumn(out, F.col(name).cast("double"))
    raise ValueError(f"no sentiment column: expected one of {', '.join(candidates)}")


def valid_time_filter(df: DataFrame, time_col: str) -> DataFrame:
    """Drop rows whose resolved time is null."""
    return df.where(F.col(time_col).isNotNull())


def report_frame(df: DataFrame, with_sentiment: bool = True) -> DataFrame:
    """Resolve time (and sentiment), drop rows without time, and add the UTC ``date`` and ``hour``.

    Resolution happens once and every report table is derived from this frame.
    """
    out = resolve_timestamp(df, "_ts")
    if with_sentiment:
        out = resolve_sentiment(out, "_sentiment")
    out = valid_time_filter(out, "_ts")
    return out.withColumns({"_date": F.to_date("_ts"), "_hour": F.hour("_ts")})


def polarity_split(df: DataFrame, sentiment_col: str = "sentiment") -> DataFrame:
    """Rows labelled 'positive' (> 0.2) or 'negative' (< -0.2); both bounds strict, nulls in neither."""
    s = F.col(sentiment_col)
    label = F.when(s > POSITIVE_THRESHOLD, "positive").when(s < NEGATIVE_THRESHOLD, "negative")
    return df.withColumn("polarity", label).where(F.col("polarity").isNotNull())


def ensure_clean_text(df: DataFrame, text_col: str = "text", out: str = "clean_text") -> DataFrame:
    """Keep an existing ``clean_text`` (null as ''), else derive it from ``text`` with the basic cleaner."""
    if out in df.columns:
        return df.withColumn(out, F.coalesce(F.col(out), F.lit("")))
    if text_col not in df.columns:
        raise ValueError(f"cannot derive {out}: input has no {text_col!r} column")
    return df.withColumn(out, clean_basic(text_col))


def fill_nulls(df: DataFrame) -> DataFrame:
    """Null title and clean_text become ''; null score and num_comments become 0. Nothing else changes."""
    fills = {}
    for c in ("title", "clean_text"):
        if c in df.columns:
            fills[c] = F.coalesce(F.col(c), F.lit(""))
    for c in ("score", "num_comments"):
        if c in df.columns:
            fills[c] = F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType))
    return df.withColumns(fills) if fills else df
