"""Plan checks: scans read only needed columns, filters reach the scan, no Python in column work."""

from __future__ import annotations

import pytest

from feedlens.plans import queries as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_sentiment_prunes_columns(spark, sf001):
    plan = _plan(Q.daily_sentiment(spark, sf001))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "created_utc_parsed" in schema and "sent_compound" in schema
    assert "text" not in schema and "author" not in schema


def test_union_feeds_pushes_feed_filter(spark, sf001):
    plan = _plan(Q.union_feeds(spark, sf001))
    assert "PushedFilters" in plan and "In(feed" in plan


@pytest.mark.parametrize("name", ["clean_ingest", "tokenize_ngrams", "hashtag_counts", "dedupe_posts",
                                  "mention_edges", "text_style_stats"])
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(Q, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dedupe_uses_partial_aggregation(spark, sf001):
    plan = _plan(Q.dedupe_posts(spark, sf001))
    assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") + plan.count("SortAggregate") >= 2


@pytest.mark.parametrize("name", ["topic_examples", "feed_top_posts"])
def test_top_n_per_group_limits_before_shuffle(spark, sf001, name):
    plan = _plan(getattr(Q, name)(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_latest_posts_is_a_top_n(spark, sf001):
    plan = _plan(Q.latest_posts(spark, sf001))
    assert "TakeOrderedAndProject" in plan
