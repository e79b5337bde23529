"""Reports on who posts, where, when, and how posts fare: authors, feeds, posting times, growth between polls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.engagement import engagement_raw
from feedlens.functions.text import extract_mentions
from feedlens.functions.time import epoch_to_timestamp
from feedlens.operators.graph import UNKNOWN_AUTHOR
from feedlens.session import materialize
from feedlens.sources.posts import dedupe_posts


def sentiment_by_feed(stored: DataFrame, submissions: DataFrame, scored: DataFrame) -> DataFrame:
    """(feed, date, mean_sentiment, count): daily sentiment of the ingested posts of each feed.

    A post counts once in every feed that ever listed it, however often it was polled, stored or scored. Posts
    without a score row or a usable time are left out; those with a null score only count.
    """
    listed = submissions.select("feed", F.col("id").alias("post_id")).distinct()
    # Copies of a score row collapse to one; the aggregate leaves the rows where the join needs them.
    scores = (scored.where(F.col("created_utc_parsed").isNotNull()).groupBy("post_id")
              .agg(F.max(F.struct("created_utc_parsed", "sent_compound")).alias("_score")))
    posts = listed.join(stored.select("post_id"), "post_id", "left_semi").join(scores, "post_id")
    return (posts.groupBy("feed", F.to_date("_score.created_utc_parsed").alias("date"))
            .agg(F.avg("_score.sent_compound").alias("mean_sentiment"), F.count(F.lit(1)).alias("count")))


def author_activity(stored: DataFrame) -> DataFrame:
    """(author, posts, mean_engagement, in_degree, out_degree) for every author of a stored post.

    Only the most advanced version of a post counts. Degrees count distinct names, a mention of oneself in both.
    """
    posts = dedupe_posts(stored.select("_id", "post_id", "author", "text", "score", "num_comments"))
    posts = materialize(posts.select(
        F.coalesce("author", F.lit(UNKNOWN_AUTHOR)).alias("author"), engagement_raw().alias("engagement"),
        F.array_distinct(extract_mentions("text")).alias("mentions")), "author-posts")
    mentions = posts.select("author", F.explode("mentions").alias("name")).distinct()
    degree = lambda of, out: mentions.groupBy(F.col(of).alias("author")).agg(F.count(F.lit(1)).alias(out))
    none = F.lit(0).cast("bigint")
    return (posts.groupBy("author").agg(F.count(F.lit(1)).alias("posts"), F.avg("engagement").alias("mean_engagement"))
            .join(degree("name", "in_degree"), "author", "left").join(degree("author", "out_degree"), "author", "left")
            .select("author", "posts", "mean_engagement", F.coalesce("in_degree", none).alias("in_degree"),
                    F.coalesce("out_degree", none).alias("out_degree")))


def post_growth(submissions: DataFrame) -> DataFrame:
    """(feed, post_id, polls, first_seen, last_seen, score_gain, comments_gain) from the first to the latest poll.

    Rows of one post at one time are one poll, with the largest values among them. A gain spans the polls that have
    the value: 0 with one such poll, null with none.
    """
    polls = (submissions.groupBy("feed", F.col("id").alias("post_id"), "fetched_at")
             .agg(F.max("score").alias("score"), F.max("num_comments").alias("num_comments")))

    def gain(value: str):
        at = F.when(F.col(value).isNotNull(), F.col("fetched_at"))
        return F.max_by(value, at) - F.min_by(value, at)

    return polls.groupBy("feed", "post_id").agg(
        F.count(F.lit(1)).alias("polls"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        gain("score").alias("score_gain"), gain("num_comments").alias("comments_gain"))


def posting_times(submissions: DataFrame) -> DataFrame:
    """(feed, weekday, hour, posts, mean_engagement) by the UTC time of posting, weekdays from 1 (Monday) to 7.

    A post has its largest values over all polls and its latest usable time; posts without one are left out.
    """
    posts = submissions.groupBy("feed", "id").agg(
        F.max("score").alias("score"), F.max("num_comments").alias("num_comments"),
        F.max(epoch_to_timestamp("created_utc")).alias("created"))
    return (posts.where(F.col("created").isNotNull())
            .groupBy("feed", (F.weekday("created") + 1).alias("weekday"), F.hour("created").alias("hour"))
            .agg(F.count(F.lit(1)).alias("posts"), F.avg(engagement_raw()).alias("mean_engagement")))
