"""Hand-derived cases for the cleaners, tokenizers, extractors and text statistics."""

from __future__ import annotations

import pytest

from feedlens.functions import text as TX

STOPS = ["a", "is", "not", "now", "this", "don't", "the", "of"]


def _one(spark, col, value):
    df = spark.createDataFrame([(value,)], "t string")
    return df.select(col.alias("o")).first()["o"]


@pytest.mark.parametrize("text,basic,batch_then_stops,ingest", [
    ("See https://a.io/x  NOW!", "See NOW!", "See NOW!", "see"),
    ("read [docs](/wiki) today", "read today", "read today", "read today"),
    ("read [docs](https://a.io) today", "read [docs]( today", "read [docs]( today", "read docs today"),
    ("awww nice cat", "awww nice cat", "cat", "awww nice cat"),
    ("This is not good", "This is not good", "good", "good"),
    ("don't go, café", "don't go, café", "go, café", "dont go caf"),
    (None, "", "", ""),
])
def test_cleaners(spark, text, basic, batch_then_stops, ingest):
    assert _one(spark, TX.clean_basic("t"), text) == basic
    assert _one(spark, TX.remove_stopwords(TX.clean_batch("t"), STOPS), text) == batch_then_stops
    assert _one(spark, TX.clean_ingest("t", STOPS), text) == ingest


def test_whitespace_includes_separators_and_tabs(spark):
    assert _one(spark, TX.clean_basic("t"), "\ta\u001cb  c\n") == "a b c"


def test_remove_stopwords_keeps_case_order_repeats_and_punctuation(spark):
    assert _one(spark, TX.remove_stopwords("t", STOPS), "The cat the, THE dog dog") == "cat the, dog dog"


def test_text_statistics(spark):
    df = spark.createDataFrame([("Hi THERE, a_b!",), ("",), (None,), ("x 😀",)], "t string")
    rows = df.select(TX.text_length("t").alias("n"), TX.word_count("t").alias("w"), TX.avg_word_len("t").alias("a"),
                     TX.has_url("t").alias("u"), TX.uppercase_ratio("t").alias("r"),
                     TX.punctuation_count("t").alias("p")).collect()
    assert (rows[0].n, rows[0].w, rows[0].a, rows[0].u, rows[0].p) == (14, 3, 4.0, 0, 2)
    assert rows[0].r == pytest.approx(6 / 14)
    assert tuple(rows[1]) == (0, 0, 0.0, 0, 0.0, 0) == tuple(rows[2])
    assert (rows[3].n, rows[3].p) == (3, 1)


def test_extractors(spark):
    assert _one(spark, TX.extract_hashtags("t"), "#AI #ai #café x#1") == ["ai", "ai", "café", "1"]
    assert _one(spark, TX.extract_mentions("t"), "@Ann a@b.com u/cy @Ann") == ["Ann", "b", "Ann"]
    assert _one(spark, TX.extract_mentions("t"), None) == []


def test_tokenizers(spark):
    assert _one(spark, TX.tokenize_alpha("t"), "Don't 2fast _x ab a") == ["don", "fast", "ab"]
    assert _one(spark, TX.tokenize_ngrams("t", STOPS), "use of data") == ["use", "data", "use data"]
    assert _one(spark, TX.tokenize_ngrams("t", STOPS), "one") == ["one"]
    assert _one(spark, TX.tokenize_ngrams("t", STOPS), "") == []
