"""First-copy ingest of landed rows, with times that are missing or not a number."""

import datetime as dt
import math

from feedlens.sources.schemas import SUBMISSIONS
from feedlens.streaming.ingest import run_ingest_once


def test_first_copies_keep_their_time_as_it_is(spark, tmp_path):
    landing, store, state = (str(tmp_path / d) for d in ("landing", "store", "state"))
    times = {"a": float("nan"), "b": None, "c": 1710000000.123456}
    for poll in range(2):  # the second poll brings the same posts again, with higher scores
        at = dt.datetime(2024, 3, 10, poll)
        spark.createDataFrame([(i, "ann", "t", "x", poll, t, 0, "marketing", "new", at) for i, t in times.items()],
                              SUBMISSIONS).write.mode("append").parquet(landing)
        run_ingest_once(spark, landing, store, state, ["the"], dedupe=True)
    rows = {r.post_id: r for r in spark.read.parquet(store).collect()}
    assert spark.read.parquet(store).count() == 3 and {r.score for r in rows.values()} == {0}
    assert math.isnan(rows["a"].created_utc) and rows["b"].created_utc is None and rows["c"].created_utc == times["c"]
