"""Report jobs: the sentiment timeline and the dashboard tables, from one resolved, pruned input."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

from feedlens.operators import reports as R
from feedlens.operators.resolve import polarity_split, report_frame
from feedlens.operators.wordcloud import cloud_terms
from feedlens.sources.files import write_csv

REPORT_COLUMNS = ("post_id", "text", "created_at", "created_utc_parsed", "created_utc", "date",
                  "sentiment", "sent_compound", "dominant_topic")


def _pruned(posts: DataFrame) -> DataFrame:
    """Only the columns any report reads, so Parquet scans skip the rest."""
    return posts.select(*[c for c in posts.columns if c in REPORT_COLUMNS])


def sentiment_timeline(posts: DataFrame, window: int = 7) -> DataFrame:
    """(date, mean_sentiment, count, rolling_mean, relative_volume) per UTC day with posts.

    Fails clearly when no time column or no sentiment column exists.
    """
    daily = R.daily_sentiment(report_frame(_pruned(posts)))
    return R.relative_volume(R.rolling_sentiment(daily, window)).select(
        "date", "mean_sentiment", "count", "rolling_mean", "relative_volume")


@dataclass
class Dashboard:
    summary: DataFrame
    heatmap: DataFrame
    topics: DataFrame
    topic_trend: DataFrame
    daily: DataFrame
    top15: DataFrame
    top20: DataFrame
    polarity_terms: DataFrame


def dashboard_tables(posts: DataFrame, cloud_stop_words=(), out_dir: str | None = None) -> Dashboard:
    """Every dashboard table from one cached, resolved and pruned frame.

    With ``out_dir`` each table is written there as a headed CSV under its own name, the summary as
    ``final_summary``.
    """
    frame = report_frame(_pruned(posts)).cache()
    tags = R.hashtag_counts(frame).cache()
    summary = R.summary_metrics(frame, tags)
    labelled = polarity_split(frame, "_sentiment")
    terms = cloud_terms(labelled, "polarity", cloud_stop_words).withColumnRenamed("label", "polarity")
    board = Dashboard(
        summary=summary,
        heatmap=R.sentiment_heatmap(frame),
        topics=R.topic_distribution(frame),
        topic_trend=R.topic_trend(frame),
        daily=R.daily_sentiment(frame),
        top15=R.top_hashtags(tags, 15),
        top20=R.top_hashtags(tags, 20),
        polarity_terms=terms,
    )
    if out_dir:
        for table in fields(board):
            name = "final_summary" if table.name == "summary" else table.name
            write_csv(getattr(board, table.name), f"{out_dir}/{name}")
    return board
