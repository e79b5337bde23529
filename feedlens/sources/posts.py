"""Post-table operators: normalising landed records, store scans, de-duplication and rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.time import epoch_to_timestamp, parse_datetime_text

PLATFORM = "Reddit"


def normalize_posts(submissions: DataFrame, epoch_as_timestamp: bool = True) -> DataFrame:
    """Map landed API records to the post schema and tag the platform.

    ``id`` becomes ``post_id`` and ``selftext`` becomes ``text``; other fields are copied as they are.
    ``created_utc`` (epoch seconds) becomes a UTC timestamp unless ``epoch_as_timestamp`` is False.
    Fields not known to the post schema pass through after the post columns.
    """
    known = {"id", "author", "title", "selftext", "score", "created_utc", "num_comments", "feed"}
    created = epoch_to_timestamp("created_utc") if epoch_as_timestamp else F.col("created_utc")
    cols = [
        F.lit(PLATFORM).alias("platform"),
        F.col("id").alias("post_id"),
        F.col("author"), F.col("title"),
        F.col("selftext").alias("text"),
        F.col("score"),
        created.alias("created_utc"),
        F.col("num_comments"),
    ]
    if "feed" in submissions.columns:
        cols.append(F.col("feed"))
    extra = [F.col(c) for c in submissions.columns if c not in known]
    return submissions.select(*cols, *extra)


def union_feeds(posts: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Posts of the named feeds, all repeats kept (one filtered scan, pushed down to the files)."""
    return posts.where(F.col("feed").isin(list(feeds)))


def collection_scan(stored: DataFrame) -> DataFrame:
    """Every stored document without the store's own document id."""
    return stored.drop("_id")


def latest_version(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple.

    A partial-aggregating ``max_by`` rather than a window: each task reduces its own rows
    before the shuffle, so a key with a huge number of versions never lands whole in one task.
    """
    keys = list(keys)
    payload = F.struct(*[F.col(c) for c in df.columns])
    ranking = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    return (df.groupBy(*keys)
            .agg(F.max_by(payload, ranking).alias("_row"))
            .select("_row.*"))


def dedupe_posts(stored: DataFrame) -> DataFrame:
    """The most advanced version of each post: largest num_comments, then score (null lowest), then _id.

    Posts from elsewhere than the store have no ``_id``; their other columns then break ties.
    """
    ties = ["_id"] if "_id" in stored.columns else [c for c in stored.columns if c != "post_id"]
    order = [x for c in ("num_comments", "score", *ties) if c in stored.columns for x in (F.col(c).isNotNull(), F.col(c))]
    return latest_version(stored, ["post_id"], order)


def merge_collections(stored: DataFrame, collected: DataFrame) -> DataFrame:
    """One row per post of the document store or the collection file, with all values from one source row.

    The row with the most comments wins, then the highest score, then a stored document (of the largest _id) before
    a collected row (of the largest text, created_utc, title, author and platform). Null counts as lowest. Titles and
    texts are never null; ``created_utc`` is a timestamp.
    """
    fields = ["text", "created_text", "title", "author", "platform", "created_epoch"]
    rows = [stored.withColumns({"_stored": F.lit(True), "created_text": F.lit(None).cast("string"), "created_epoch": F.col("created_utc")}),
            collected.withColumns({"_stored": F.lit(False), "_id": F.lit(None).cast("string"), "created_text": F.col("created_utc"),
                                   "created_epoch": F.lit(None).cast("double")})]
    # The order holds every value of the row, so its maximum is the row itself.
    order = F.struct("num_comments", "score", "_stored", "_id", *fields)
    best = (rows[0].select("post_id", order.alias("_row")).unionByName(rows[1].select("post_id", order.alias("_row")))
            .groupBy("post_id").agg(F.max("_row").alias("_row")).select("post_id", "_row.*"))
    created = F.when(F.col("_stored"), epoch_to_timestamp("created_epoch")).otherwise(parse_datetime_text("created_text"))
    return best.select("platform", "post_id", "author", F.coalesce("title", F.lit("")).alias("title"),
                       F.coalesce("text", F.lit("")).alias("text"), "score", created.alias("created_utc"), "num_comments")


def latest_polls(submissions: DataFrame, keys: Sequence[str] = ("feed", "id")) -> DataFrame:
    """Each (feed, id)'s latest poll (largest fetched_at); exact copies count once."""
    tiebreak = [c for c in submissions.columns if c not in ("fetched_at",)]
    order = [F.col("fetched_at")] + [F.col(c).isNotNull() for c in tiebreak] + [F.col(c) for c in tiebreak]
    return latest_version(submissions, keys, order)


def duplicate_keys(stored: DataFrame, key: str = "post_id") -> DataFrame:
    """Keys occurring in two or more rows, with their row count ``n``."""
    return (stored.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def latest_posts(stored: DataFrame, n: int | None = None) -> DataFrame:
    """The store newest first (created_utc descending, nulls last, then post_id, then _id if there is one), without _id.

    With ``n`` the first ``n`` rows get a 1-based ``rank``; the order-and-limit runs as a per-task
    top-n and one small merge, so only ``n`` rows per task move. ``n`` of 0 or None keeps every row,
    globally sorted by a range-partitioned sort, and gives no rank column.
    """
    order = [F.col("created_utc").desc_nulls_last(), F.col("post_id").asc_nulls_last()]
    if "_id" in stored.columns:
        order.append(F.col("_id").asc_nulls_last())
    cols = [c for c in stored.columns if c != "_id"]
    if not n:
        return stored.orderBy(*order).select(*cols)
    top = stored.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *cols)


def top_per_group(df: DataFrame, group: str, order: Sequence, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, with a 1-based rank.

    Catalyst plans this as a partial per-group limit before the shuffle, so a huge group
    sends at most ``n`` rows per task to its reducer.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def feed_top_posts(submissions: DataFrame, n: int = 50, feeds: Sequence[str] | None = None,
                   order: Sequence | None = None) -> DataFrame:
    """The first ``n`` posts of each feed by ``order`` (default newest first), from each post's latest poll."""
    subs = submissions if feeds is None else submissions.where(F.col("feed").isin(list(feeds)))
    subs = subs.select("feed", "id", "score", "num_comments", "created_utc", "fetched_at")
    latest = latest_polls(subs).withColumn("created_ts", epoch_to_timestamp("created_utc"))
    if order is None:
        order = [F.col("created_ts").desc_nulls_last(), F.col("id").asc()]
    ranked = top_per_group(latest, "feed", order, n)
    return ranked.select("feed", F.col("rank").cast("int").alias("rank"), F.col("id").alias("post_id"),
                         F.col("created_ts").alias("created_utc"), "score", "num_comments")
