"""Time parsing, engagement scaling and the report aggregates on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from feedlens.functions.time import epoch_to_timestamp, parse_datetime_text
from feedlens.operators import reports as R
from feedlens.operators.resolve import polarity_split, report_frame, resolve_timestamp


def test_parse_datetime_text(spark):
    values = ["1704067200.5", "2024-01-02 03:04:05", "2024-01-02 03:04:05.123", "2024-01-02T03:04:05Z",
              "junk", "NaT", "", "1000000000000000000", "2024-02-30 00:00:00"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.p for r in df.select(parse_datetime_text("v").alias("p")).collect()]
    assert got[0] == dt.datetime(2024, 1, 1, 0, 0, 0, 500000)
    assert got[1] == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert got[2] == dt.datetime(2024, 1, 2, 3, 4, 5, 123000)
    assert got[3] == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert got[4:] == [None] * 5


def test_epoch_to_timestamp_guards(spark):
    df = spark.createDataFrame([(1704067200.0,), (None,), (float("nan"),), (0.0,), (1e18,), (1.7e12,)], "c double")
    got = [r.t for r in df.select(epoch_to_timestamp("c").alias("t")).collect()]
    assert got == [dt.datetime(2024, 1, 1), None, None, dt.datetime(1970, 1, 1), None, None]


def _timeline_rows(spark):
    rows = [("p1", "2024-01-01 10:00:00", 0.5), ("p2", "2024-01-01 11:00:00", -0.1),
            ("p3", "2024-01-02 10:00:00", -0.4), ("p4", "2024-01-02 12:00:00", None),
            ("p5", "2024-01-20 09:00:00", 0.8), ("p6", "junk", 0.9)]
    return spark.createDataFrame(rows, "post_id string, created_at string, sentiment double")


def test_daily_rolling_and_volume(spark):
    frame = report_frame(_timeline_rows(spark))
    daily = R.relative_volume(R.rolling_sentiment(R.daily_sentiment(frame))).orderBy("date").collect()
    assert [r["count"] for r in daily] == [2, 2, 1]
    assert [round(r.mean_sentiment, 6) for r in daily] == [0.2, -0.4, 0.8]
    assert [round(r.rolling_mean, 6) for r in daily] == [0.2, -0.1, 0.2]
    assert [r.relative_volume for r in daily] == [100.0, 100.0, 50.0]


def test_heatmap_has_24_columns(spark):
    heat = R.sentiment_heatmap(report_frame(_timeline_rows(spark)))
    assert heat.columns == ["date"] + [f"h_{h}" for h in range(24)]
    first = heat.orderBy("date").first()
    assert first.h_10 == 0.5 and first.h_11 == -0.1 and first.h_0 is None


def test_resolve_timestamp_takes_first_existing_column_whole(spark):
    df = spark.createDataFrame([(None, 1704067200.0)], "created_utc_parsed timestamp, created_utc double")
    assert resolve_timestamp(df).first().created_at is None
    with pytest.raises(ValueError):
        resolve_timestamp(spark.createDataFrame([(1,)], "x int"))


def test_polarity_thresholds_are_strict(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([0.2, 0.21, -0.2, -0.21, None])], "i int, sentiment double")
    got = {r.i: r.polarity for r in polarity_split(df).collect()}
    assert got == {1: "positive", 3: "negative"}


def test_summary_metrics(spark):
    rows = [(f"p{i}", "2024-01-0%d 10:00:00" % (i + 1), 0.1 * i, t, "no tags") for i, t in enumerate([2, 2, 1, 1, 3])]
    df = spark.createDataFrame(rows, "post_id string, created_at string, sentiment double, dominant_topic int, text string")
    frame = report_frame(df)
    summary = {r.Metric: r.Value for r in R.summary_metrics(frame, R.hashtag_counts(frame)).collect()}
    assert summary == {"Total Posts": "5", "Date Range": "2024-01-01 → 2024-01-05", "Avg Sentiment": "0.2",
                       "Most Common Topic": "1", "Top Hashtag": "N/A"}


def test_text_that_is_no_time_is_null(spark):
    from feedlens.functions.time import parse_datetime_text
    rows = [("1" * 26,), (" 1716918000",), ("2024-05-28 17:58:34\n",), ("1716918000",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_datetime_text("t")).collect()]
    assert got[:3] == [None] * 3 and got[3] is not None
