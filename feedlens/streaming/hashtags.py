"""Live hashtag use: how many posts of a feed took up a hashtag in each hour, from a stream of polls.

A post counts once for a hashtag, in the hour of the earliest poll that shows it there. Polls can land late and out of
order, so a count may have to move to an earlier hour. The stream therefore writes changes: +1 where a post now counts,
-1 where it did. Their sums are the counts at any time, and the same however the polls were cut into batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedlens.functions.text import extract_hashtags
from feedlens.session import ship_package
from feedlens.streaming.ingest import read_landed

HOUR = 3_600_000_000
CHANGES = "feed string, hour timestamp, hashtag string, change int"


def _changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the polls of one post with one hashtag change; the state is the earliest time so far, in microseconds."""
    earliest = min(int(b["at"].to_numpy().min()) for b in batches)
    known = state.get[0] if state.exists else None
    if known is not None and known <= earliest:
        return
    state.update((earliest,))
    hours = [(earliest // HOUR, 1)] + ([(known // HOUR, -1)] if known is not None else [])
    if len({hour for hour, _ in hours}) < len(hours):
        return
    feed, _, hashtag = key
    yield pd.DataFrame({"feed": feed, "hour": [h for h, _ in hours], "hashtag": hashtag, "change": [c for _, c in hours]})


def hashtag_changes(landed: DataFrame) -> DataFrame:
    """Changes (feed, hour, hashtag, change) from a stream of polls with feed, id, selftext and fetched_at.

    The state holds one number for each post and hashtag.
    """
    ship_package(landed.sparkSession)
    used = landed.select("feed", "id", F.explode(F.array_distinct(extract_hashtags("selftext"))).alias("hashtag"),
                         F.unix_micros(F.col("fetched_at").cast("timestamp")).alias("at")).where("at IS NOT NULL")
    changes = used.groupBy("feed", "id", "hashtag").applyInPandasWithState(
        _changes, "feed string, hour long, hashtag string, change int", "at long", "append", GroupStateTimeout.NoTimeout)
    return changes.withColumn("hour", F.timestamp_seconds(F.col("hour") * 3600))


def count_hashtags(spark: SparkSession, landing_dir: str, changes_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Take in all polls that landed since the last call with this checkpoint, then stop."""
    query = (hashtag_changes(read_landed(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)).writeStream.format("parquet")
             .outputMode("append").option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start(changes_dir))
    query.awaitTermination()


def hashtag_use(changes: DataFrame) -> DataFrame:
    """(feed, hour, hashtag, posts) as the written changes add up so far."""
    return changes.groupBy("feed", "hour", "hashtag").agg(F.sum("change").alias("posts")).where("posts > 0")
