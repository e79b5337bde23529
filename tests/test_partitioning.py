"""Results do not depend on how the data is partitioned (shuffle partition count 1 versus 8)."""

from __future__ import annotations

import pytest

from feedlens.plans import queries as Q
from tests.compare import normalise


@pytest.mark.parametrize("name", ["dedupe_posts", "tfidf", "hashtag_counts", "feed_top_posts",
                                  "topic_examples", "degree_centrality"])
def test_same_result_with_one_or_many_partitions(spark, sf0001, name):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = normalise(getattr(Q, name)(spark, sf0001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        many = normalise(getattr(Q, name)(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert one == many
