"""Declared schemas of the landed and stored post tables."""

from pyspark.sql import types as T

SUBMISSIONS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("num_comments", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("listing", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

RAW_POSTS = T.StructType([
    T.StructField("platform", T.StringType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("created_utc", T.StringType()),
    T.StructField("num_comments", T.LongType()),
])

COLLECTED_POSTS = T.StructType([
    T.StructField("platform", T.StringType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("created_utc", T.TimestampType()),
    T.StructField("num_comments", T.LongType()),
    T.StructField("feed", T.StringType()),
])

CLEAN_POSTS = T.StructType(RAW_POSTS.fields + [T.StructField("clean_text", T.StringType())])

STORED_POST_COLUMNS = ["platform", "post_id", "author", "title", "text", "score",
                       "created_utc", "num_comments", "clean_text"]
