"""Report aggregates: daily sentiment, heatmap, topic counts, hashtags and the summary table.

Every function takes a frame prepared by :func:`feedlens.operators.resolve.report_frame`
(columns ``_ts``, ``_sentiment``, ``_date``, ``_hour``). All aggregations are hash aggregates
with partial (map-side) aggregation; windows run only over the small per-day results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.text import extract_hashtags

HOURS = list(range(24))


def daily_sentiment(frame: DataFrame) -> DataFrame:
    """(date, mean_sentiment, count): mean over non-null sentiment, count over all rows of the day."""
    return (frame.groupBy(F.col("_date").alias("date"))
            .agg(F.avg("_sentiment").alias("mean_sentiment"), F.count(F.lit(1)).alias("count")))


def rolling_sentiment(daily: DataFrame, window: int = 7) -> DataFrame:
    """Add ``rolling_mean``: mean of the non-null daily means of this and the previous ``window``-1 observed days.

    Calendar gaps are not filled. The window runs over one row per day, so a single ordered
    partition is small whatever the number of posts.
    """
    w = Window.orderBy("date").rowsBetween(-(window - 1), 0)
    return daily.withColumn("rolling_mean", F.avg("mean_sentiment").over(w))


def relative_volume(daily: DataFrame) -> DataFrame:
    """Add ``relative_volume`` = 100 * count / the busiest day's count."""
    w = Window.partitionBy()
    return daily.withColumn("relative_volume", 100.0 * F.col("count") / F.max("count").over(w))


def sentiment_heatmap(frame: DataFrame) -> DataFrame:
    """One row per date with ``h_0`` .. ``h_23``: mean non-null sentiment in that UTC hour (null if none).

    The hour values are listed up front, so the pivot needs no extra pass to discover them and
    the schema always has all 24 columns.
    """
    piv = frame.groupBy(F.col("_date").alias("date")).pivot("_hour", HOURS).agg(F.avg("_sentiment"))
    return piv.select("date", *[F.col(str(h)).cast("double").alias(f"h_{h}") for h in HOURS])


def topic_distribution(frame: DataFrame, topic_col: str = "dominant_topic") -> DataFrame:
    """(dominant_topic, count) over non-null topics; empty without the topic column."""
    if topic_col not in frame.columns:
        return frame.sparkSession.createDataFrame([], "dominant_topic int, count bigint")
    return (frame.where(F.col(topic_col).isNotNull())
            .groupBy(F.col(topic_col).cast("int").alias("dominant_topic"))
            .agg(F.count(F.lit(1)).alias("count")))


def topic_trend(frame: DataFrame, topic_col: str = "dominant_topic") -> DataFrame:
    """(date, dominant_topic, count) for observed pairs with a non-null topic."""
    if topic_col not in frame.columns:
        return frame.sparkSession.createDataFrame([], "date date, dominant_topic int, count bigint")
    return (frame.where(F.col(topic_col).isNotNull())
            .groupBy(F.col("_date").alias("date"), F.col(topic_col).cast("int").alias("dominant_topic"))
            .agg(F.count(F.lit(1)).alias("count")))


def hashtag_counts(frame: DataFrame, text_col: str = "text") -> DataFrame:
    """(hashtag, count): every occurrence of a lower-cased hashtag."""
    return (frame.select(F.explode(extract_hashtags(text_col)).alias("hashtag"))
            .groupBy("hashtag").agg(F.count(F.lit(1)).alias("count")))


def top_hashtags(counts: DataFrame, n: int = 15) -> DataFrame:
    """(rank, hashtag, count): the ``n`` most used hashtags, ties by hashtag ascending."""
    order = [F.col("count").desc(), F.col("hashtag").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "hashtag", "count")


def summary_metrics(frame: DataFrame, hashtag_totals: DataFrame, topic_col: str = "dominant_topic") -> DataFrame:
    """The five-line (Metric, Value) summary: total posts, date range, average sentiment,
    most common topic (smallest on a tie) and top hashtag (smallest on a tie), 'N/A' when absent.

    Each metric is a global aggregate with partial aggregation; the five one-row results are
    combined into rows without any join.
    """
    stats = frame.agg(
        F.count(F.lit(1)).alias("total"),
        F.min("_date").alias("first_day"),
        F.max("_date").alias("last_day"),
        F.avg("_sentiment").alias("avg_sentiment"),
    )
    total = stats.select(F.lit("Total Posts").alias("Metric"), F.col("total").cast("string").alias("Value"))
    date_range = stats.select(F.lit("Date Range").alias("Metric"),
                              F.concat_ws(" → ", F.date_format("first_day", "yyyy-MM-dd"),
                                          F.date_format("last_day", "yyyy-MM-dd")).alias("Value"))
    avg = stats.select(F.lit("Avg Sentiment").alias("Metric"),
                       F.coalesce(_shortest_decimal(F.bround("avg_sentiment", 3)), F.lit("N/A")).alias("Value"))
    if topic_col in frame.columns:
        topic_counts = topic_distribution(frame, topic_col)
        top_topic = topic_counts.agg(
            F.max_by("dominant_topic", F.struct(F.col("count"), -F.col("dominant_topic"))).alias("t"))
        topic = top_topic.select(F.lit("Most Common Topic").alias("Metric"),
                                 F.coalesce(F.col("t").cast("string"), F.lit("N/A")).alias("Value"))
    else:
        topic = frame.sparkSession.createDataFrame([("Most Common Topic", "N/A")], "Metric string, Value string")
    top_tag = hashtag_totals.agg(
        F.min_by("hashtag", F.struct(-F.col("count"), F.col("hashtag"))).alias("h"))
    tag = top_tag.select(F.lit("Top Hashtag").alias("Metric"), F.coalesce(F.col("h"), F.lit("N/A")).alias("Value"))
    return total.unionByName(date_range).unionByName(avg).unionByName(topic).unionByName(tag)


def _shortest_decimal(c):
    """Shortest decimal text of a double rounded to 3 places (0.1, -0.052, 0.0)."""
    return c.cast("string")
