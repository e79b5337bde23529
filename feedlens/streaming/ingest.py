"""Continuous ingest: landed submission files -> normalised, cleaned posts -> day-partitioned store.

The stream reads landed files with a declared schema and appends to a Parquet file sink whose
checkpoint and commit log make every micro-batch exactly-once: after a stop (or a lost driver)
the query resumes from its checkpoint, re-reading nothing that was committed and losing nothing
that was not. The plain variant is stateless. The de-duplicating variant keeps, per post id, a
one-flag state in the state store and emits only the first landed copy of each post.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from feedlens.functions import text as TX
from feedlens.plans.jobs import POST_COLUMNS
from feedlens.sources.posts import normalize_posts
from feedlens.sources.schemas import SUBMISSIONS
from feedlens.functions.time import epoch_to_timestamp
from feedlens.session import ship_package


def read_landed(spark: SparkSession, landing_dir: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, schema: T.StructType = SUBMISSIONS) -> DataFrame:
    """A streaming frame over landed submission files (Parquet or JSON lines) with a declared schema.

    Each row also carries its landing order: file name and row position inside the file.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(landing_dir)
    return df.withColumn("_landed_file", F.col("_metadata.file_name"))


def _clean(posts: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    rows = posts.select(*POST_COLUMNS, TX.clean_ingest("text", stop_words).alias("clean_text"))
    return rows.withColumn("date", F.to_date(epoch_to_timestamp("created_utc")))


def ingest_frame(landed: DataFrame, stop_words: Sequence[str], feed: str | None = "marketing",
                 listing: str | None = "new") -> DataFrame:
    """Stateless ingest rows: one per landed row of the feed and listing, duplicates kept."""
    rows = landed
    if feed is not None:
        rows = rows.where(F.col("feed") == feed)
    if listing is not None:
        rows = rows.where(F.col("listing") == listing)
    return _clean(normalize_posts(rows.drop("_landed_file"), epoch_as_timestamp=False), stop_words)


_SEEN = T.StructType([T.StructField("seen", T.BooleanType())])


def _first_landed(key, batches, state):
    """Emit the earliest landed row of a post id, once; later copies only find the flag set."""
    frames = [b for b in batches if len(b)]
    if state.exists or not frames:
        return
    pdf = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
    if len(pdf) > 1:
        pdf = pdf.sort_values(["fetched_at", "_landed_file", "_landed_row"], kind="mergesort")
    state.update((True,))
    yield pdf.head(1).drop(columns=["_landed_file", "_landed_row"])


def first_landed_frame(landed: DataFrame, stop_words: Sequence[str], feed: str | None = "marketing",
                       listing: str | None = "new") -> DataFrame:
    """Ingest rows keeping only the first landed copy of each post id, across all micro-batches.

    Rows are grouped by id inside each micro-batch (a shuffle on the id) and the state store holds
    one flag per id that has been written, so later polls and exact copies are dropped however
    late they land. Within a batch the earliest fetched_at wins, then the earlier file and row.
    """
    rows = landed
    if feed is not None:
        rows = rows.where(F.col("feed") == feed)
    if listing is not None:
        rows = rows.where(F.col("listing") == listing)
    ship_package(landed.sparkSession)
    # As text, a time that is not a number stays apart from a missing one in pandas.
    rows = rows.withColumns({"_landed_row": F.col("_metadata.row_index"), "created_utc": F.col("created_utc").cast("string")})
    out_schema = T.StructType([f for f in rows.schema.fields if f.name not in ("_landed_file", "_landed_row")])
    firsts = rows.groupBy("id").applyInPandasWithState(
        _first_landed, out_schema, _SEEN, "append", GroupStateTimeout.NoTimeout)
    firsts = firsts.withColumn("created_utc", F.col("created_utc").cast("double"))
    return _clean(normalize_posts(firsts, epoch_as_timestamp=False), stop_words)


def within_watermark_frame(landed: DataFrame, stop_words: Sequence[str], delay: str = "7 days",
                           feed: str | None = "marketing", listing: str | None = "new") -> DataFrame:
    """Ingest rows de-duplicated by post id with bounded state: copies landing within ``delay`` of
    each other (by landing time) are dropped, and state for an id expires after that.

    This trades exactness for a state store that does not grow with all ids ever seen; use
    :func:`first_landed_frame` when a copy must be dropped however late it lands.
    """
    rows = landed
    if feed is not None:
        rows = rows.where(F.col("feed") == feed)
    if listing is not None:
        rows = rows.where(F.col("listing") == listing)
    rows = (rows.withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
            .withWatermark("fetched_at", delay).dropDuplicatesWithinWatermark(["id"]))
    return _clean(normalize_posts(rows.drop("_landed_file"), epoch_as_timestamp=False), stop_words)


def start_ingest(frame: DataFrame, store_path: str, checkpoint_path: str, run_once: bool = False,
                 interval: str = "1 hour", query_name: str | None = None) -> StreamingQuery:
    """Append the stream to the day-partitioned Parquet store with exactly-once file commits.

    ``run_once`` drains what has landed (``availableNow``) and stops; otherwise the query fires
    every ``interval``.
    """
    writer = (frame.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path).partitionBy("date"))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if run_once else writer.trigger(processingTime=interval)
    return writer.start(store_path)


def run_ingest_once(spark: SparkSession, landing_dir: str, store_path: str, checkpoint_path: str,
                    stop_words: Sequence[str], dedupe: bool = False, fmt: str = "parquet",
                    max_files_per_trigger: int | None = None, feed: str = "marketing",
                    listing: str = "new") -> None:
    """Drain every landed file not yet committed into the store, then stop."""
    landed = read_landed(spark, landing_dir, fmt, max_files_per_trigger)
    frame = (first_landed_frame if dedupe else ingest_frame)(landed, stop_words, feed, listing)
    query = start_ingest(frame, store_path, checkpoint_path, run_once=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
