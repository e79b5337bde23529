"""Hashtag counts of a stream of polls against plain Python, for several orders and cuts of the same polls."""

import datetime as dt
import random

from feedlens.sources.schemas import SUBMISSIONS
from feedlens.streaming.hashtags import CHANGES, count_hashtags, hashtag_use

START = dt.datetime(2024, 3, 1)


def polls():
    """Made-up polls: hashtags come and go between polls, times tie, and rows repeat."""
    rng = random.Random(4)
    rows = [(rng.choice(["f1", "f2"]), f"p{rng.randrange(25)}", rng.choice(["#A x", "#a #b", "no", "", "#B #b #c"]),
             START + dt.timedelta(minutes=rng.randrange(600))) for _ in range(300)]
    return rows + rows[:40]


def expected(rows):
    first = {}
    for feed, post, text, at in rows:
        for tag in {w[1:].lower() for w in text.split() if w.startswith("#")}:
            first[feed, post, tag] = min(at, first.get((feed, post, tag), at))
    counts = {}
    for (feed, _, tag), at in first.items():
        cell = (feed, at.replace(minute=0), tag)
        counts[cell] = counts.get(cell, 0) + 1
    return counts


def land(spark, rows, folder, files):
    names = [f.name for f in SUBMISSIONS.fields]
    values = {"feed": 0, "id": 1, "selftext": 2, "fetched_at": 3}
    table = [tuple(r[values[n]] if n in values else None for n in names) for r in rows]
    size = -(-len(table) // files)
    for i in range(0, len(table), size):
        spark.createDataFrame(table[i:i + size], SUBMISSIONS).coalesce(1).write.mode("append").parquet(folder)


def test_counts_do_not_depend_on_order_batches_or_restarts(spark, tmp_path):
    rows = polls()
    shuffled = random.Random(5).sample(rows, len(rows))
    for i, (order, files) in enumerate([(sorted(rows, key=lambda r: r[3], reverse=True), 3), (shuffled, 2)]):
        landing, changes, checkpoint = (str(tmp_path / f"{n}{i}") for n in ("landing", "changes", "checkpoint"))
        for part in (order[:100], order[100:]):
            land(spark, part, landing, files)
            count_hashtags(spark, landing, changes, checkpoint, max_files_per_trigger=2)
        count_hashtags(spark, landing, changes, checkpoint)
        got = {(r.feed, r.hour, r.hashtag): r.posts for r in hashtag_use(spark.read.schema(CHANGES).parquet(changes)).collect()}
        assert got == expected(rows)
