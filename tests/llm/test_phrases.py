"""Phrase mining against the same question in SQL, and texts at the edges."""

import os
from pathlib import Path

import duckdb
import pytest

import feedlens.llm
from feedlens.llm.phrases import Windows, frequent_phrases, together
from feedlens.llm.queries import language_phrases

SQL = (Path(feedlens.llm.__file__).parent / "sql" / "language_phrases.sql").read_text()


def in_sql(documents):
    con = duckdb.connect()
    con.register("documents", documents)
    return sorted(con.execute(SQL).fetchall())


def test_phrases_equal_sql(spark, data_root):
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_root, folder)
        want = in_sql(spark.read.parquet(f"{path}/documents.parquet").select("lang", "text").toArrow())
        assert sorted(map(tuple, language_phrases(spark, path).collect())) == want
        assert want


def test_small_texts_equal_sql(spark, documents):
    texts = ["New York, new york; NEW\tyork", "a b c " * 12, "a b. c", "é b c d " * 30, None, "", " , ;", "x" * 50_000, "in new york"]
    docs = documents(dict(enumerate(texts * 4))).union(documents({100: "new york new york"}, lang=None))
    want = in_sql(docs.select("lang", "text").toArrow())
    assert sorted(map(tuple, frequent_phrases(docs).collect())) == want
    assert {"new york", "a b c"} <= {row[2] for row in want}


def test_no_documents(spark, documents):
    assert frequent_phrases(documents({})).collect() == []
    assert frequent_phrases(documents({1: None, 2: "."})).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    from pyspark.sql import functions as F
    a, r = 999_999_999_999_998, 999_999_999_999_999
    df = spark.createDataFrame([(a, r)], "a long, r long").select(together(F.col("a"), F.col("r"), F.col("r")))
    assert df.first()[0] == 1_000_000 * a * a // (r * r) == 999_999


@pytest.mark.parametrize("width", [5, 3_000_000])
def test_windows_are_summed_whatever_the_vocabulary(width):
    import numpy as np
    rng = np.random.default_rng(4)
    places = rng.integers(0, 4, (500, 3)).astype(np.int32) * (width // 4)
    found = Windows(np.arange(width + 1), places, np.arange(500)).summed()
    want = {}
    for row, n in zip(places.tolist(), range(500)):
        want[tuple(row)] = want.get(tuple(row), 0) + n
    assert dict(zip(map(tuple, found.places.tolist()), found.n.tolist())) == want
    assert found.places.tolist() == sorted(found.places.tolist())
