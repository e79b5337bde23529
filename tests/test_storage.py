"""Stores and files: upsert, CSV round trip, append-only day store, collection and ingest jobs."""

from __future__ import annotations

import glob
import os
import tempfile
from feedlens.sources import posts as PO
from feedlens.sources.posts import latest_posts


def test_dedupe_keeps_most_advanced_version(spark):
    df = spark.createDataFrame([("a", "p", 1, 5), ("b", "p", 2, 1), ("c", "p", 2, None), ("d", "q", 0, None)],
                               "_id string, post_id string, num_comments bigint, score bigint")
    assert sorted(r._id for r in PO.dedupe_posts(df).collect()) == ["b", "d"]


def test_latest_posts_without_document_ids(spark):
    posts = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("c", 3.0), ("d", None)], "post_id string, created_utc double")
    assert [tuple(r) for r in latest_posts(posts, 2).collect()] == [(1, "b", 3.0), (2, "c", 3.0)]
