"""Written outputs of the report jobs, and helpers that guard their inputs."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.functions import text as TX
from feedlens.operators.embed import embed_text
from feedlens.operators.terms import bag_of_words, count_vectorizer_vocabulary
from feedlens.plans import features as PF
from feedlens.plans.reports import dashboard_tables
from feedlens.sources.schemas import SUBMISSIONS
from feedlens.sources.tables import as_declared, require_columns, require_rows


def test_guards_name_what_is_missing(spark):
    posts = spark.createDataFrame([("a", 1)], "post_id string, score int")
    require_columns(posts, ["post_id"])
    require_rows(posts)
    with pytest.raises(ValueError, match="the posts is missing.*text, title"):
        require_columns(posts, ["post_id", "text", "title"], "the posts")
    with pytest.raises(ValueError, match="the posts is empty"):
        require_rows(posts.where("false"), "the posts")


def test_landed_rows_take_declared_types_and_keep_unknown_fields(spark):
    rows = as_declared(spark.createDataFrame([("a", 3, "x")], "id string, score int, flair string"), SUBMISSIONS)
    assert rows.columns == [*SUBMISSIONS.names, "flair"]
    assert [rows.schema[f.name].dataType for f in SUBMISSIONS] == [f.dataType for f in SUBMISSIONS]
    assert (rows.first().id, rows.first().score, rows.first().title, rows.first().flair) == ("a", 3, None, "x")


def test_report_vocabulary_and_counts_by_hand(spark):
    texts = ["a b b", "a b", "a c", "a"]
    corpus = spark.createDataFrame([(str(i), t.split()) for i, t in enumerate(texts)], "post_id string, tokens array<string>")
    vocabulary = count_vectorizer_vocabulary(corpus, min_df=2, max_df=0.75)  # "a" is in every post, "c" in one
    assert [(r.term, r.df) for r in vocabulary.collect()] == [("b", 2)]
    assert sorted(map(tuple, bag_of_words(corpus, vocabulary).collect())) == [("0", "b", 2), ("1", "b", 1)]
    with pytest.raises(ValueError, match="empty vocabulary"):
        count_vectorizer_vocabulary(corpus, min_df=9)


def test_texts_are_embedded_by_the_given_encoder(spark):
    posts = spark.createDataFrame([("a", "xyz"), ("b", None), ("c", "x" * 40)], "post_id string, text string")
    lengths = lambda: lambda texts: np.array([[len(t), 1.0] for t in texts])
    assert {r.post_id: r.embedding for r in embed_text(posts, lengths, batch_size=2).collect()} == {"a": [3, 1], "b": [0, 1], "c": [40, 1]}


def test_term_weights_are_saved_without_latent_features(spark, sf0001, tmp_path):
    posts = spark.read.parquet(f"{sf0001}/scored_posts.parquet").limit(60)
    terms = posts.select("post_id", TX.tokenize_ngrams("text", ["the"]).alias("terms")).cache()
    weights, model = PF.lsa_block(terms, max_features=50, use_lsa=False)
    PF.save_lsa_model(model, spark, str(tmp_path))
    again = PF.apply_lsa_model(PF.load_lsa_model(spark, str(tmp_path)), terms)
    values = lambda df: {(r.post_id, r.term): round(r.weight, 9) for r in df.collect()}
    assert values(again) == values(weights) != {}


def test_dashboard_writes_every_table(spark, sf0001, tmp_path):
    posts = spark.read.parquet(f"{sf0001}/scored_posts.parquet").withColumn("created_utc_parsed", F.col("created_utc_parsed").cast("timestamp"))
    dashboard_tables(posts, ["the", "a"], out_dir=str(tmp_path))
    rows = {d: spark.read.option("header", True).option("multiLine", True).csv(str(tmp_path / d)) for d in os.listdir(tmp_path)}
    assert len(rows) >= 5 and all(t.count() for t in rows.values()), {d: t.count() for d, t in rows.items()}


def test_topic_report_scores_the_coherence_of_its_keywords(spark, tmp_path):
    from feedlens.plans.topic_report import topic_report
    pools = (["alpha", "beta", "gamma"], ["red", "green", "blue"])
    posts = spark.createDataFrame([(f"p{i}", " ".join(pools[i % 2])) for i in range(20)], "post_id string, text string")
    report = topic_report(posts, [], out_dir=str(tmp_path), k=2, n_keywords=3, n_examples=2)
    scores = [r.coherence for r in report.coherence.collect()]
    assert len(scores) == 2 and report.mean_coherence == pytest.approx(np.mean(scores))
    assert [r.topic_id for r in report.summary.orderBy("topic_id").collect()] == [0, 1]
    assert spark.read.option("header", True).csv(f"{tmp_path}/features_with_topics").count() == 20
