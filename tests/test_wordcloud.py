"""Word-cloud terms on rows built here: folding, stop words, numbers and a planted collocation."""

from __future__ import annotations

from feedlens.operators.wordcloud import cloud_terms


def test_cloud_terms(spark):
    texts = ["New York pizza is great", "I love New York", "new york cats", "Cats and a cat", "the cat's toy 42",
             "New York again", "New York New York", "pizza pizza"] * 5
    posts = spark.createDataFrame([(f"p{i}", "positive", t) for i, t in enumerate(texts)],
                                  "post_id string, label string, text string")
    rows = {r.term: r for r in cloud_terms(posts, "label", ["is", "i", "and", "a", "the"]).collect()}
    assert "New York" in rows
    assert "42" not in rows and "the" not in rows and "is" not in rows
    assert "Cats" not in rows and "cats" not in rows
    assert any(t.lower() == "cat" for t in rows)
    top = max(rows.values(), key=lambda r: r["count"])
    assert top.weight == 1.0 and all(0 < r.weight <= 1 for r in rows.values())
