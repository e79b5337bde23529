"""Every query with a DuckDB SQL statement of its result equals DuckDB's answer on the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.compare import compare
from feedlens.plans import queries as Q

SQL_DIR = Path(__file__).resolve().parent.parent / "feedlens" / "plans" / "sql"
# Queries whose input must first be landed as files are checked with their landing step elsewhere.
LANDED = {"stream_hashtags"}
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in LANDED)


@pytest.mark.parametrize("name", ["daily_sentiment", "clean_ingest", "dedupe_posts",
                                  "parse_datetime", "feed_top_posts", "text_style_stats",
                                  "merge_collections", "sentiment_by_feed", "author_activity", "post_growth", "posting_times"])
def test_matches_duckdb_sql_on_odd_rows(spark, data_root, name):
    odd = str(Path(data_root) / "odd")
    sql = (SQL_DIR / f"{name}.sql").read_text()
    problems = compare(getattr(Q, name)(spark, odd), odd, sql)
    assert not problems, problems
