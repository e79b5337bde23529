"""The feature job end to end: one row per post, saved models reload to the same output, upserts."""

from __future__ import annotations

import os
import tempfile

import numpy as np

from feedlens.functions import text as TX
from feedlens.plans import queries as Q
from feedlens.plans.features import apply_lsa_model, feature_job, load_lsa_model, lsa_block
from feedlens.sources.tables import read_table, stop_list


def test_saved_lsa_model_reproduces_projection(spark, sf0001):
    corpus = Q._corpus(spark, sf0001).select("post_id", TX.tokenize_ngrams("text", []).alias("terms")).cache()
    block, model = lsa_block(corpus, "terms", max_features=200, components=4)
    path = tempfile.mkdtemp(prefix="feedlens-lsa-") + "/model"
    from feedlens.plans.features import save_lsa_model
    save_lsa_model(model, spark, path)
    again = apply_lsa_model(load_lsa_model(spark, path), corpus, "terms")
    a = {r.post_id: r.lsa for r in block.collect()}
    b = {r.post_id: r.lsa for r in again.collect()}
    assert set(a) == set(b)
    assert all(np.allclose(a[k], b[k], atol=1e-12) for k in a)


def test_latest_posts_unlimited_keeps_all_rows(spark, sf0001):
    from feedlens.sources.posts import latest_posts
    stored = read_table(spark, sf0001, "stored_posts")
    assert latest_posts(stored, None).count() == stored.count()


def test_feature_job_on_text_dates_repeated_posts_and_repeated_upserts(spark, sf0001):
    """Cleaned collection rows have text dates and repeated ids; two upserts in a row keep every feature."""
    from feedlens.session import scratch_path
    from feedlens.sources.tables import read_table, stop_list
    raw = read_table(spark, sf0001, "raw_posts").drop("_id")
    lexicon, root = read_table(spark, sf0001, "lexicon"), scratch_path(spark, "upserts")
    stops, store = stop_list(read_table(spark, sf0001, "stop_words"), "vectorizing"), read_table(spark, sf0001, "feature_store")
    for _ in range(2):
        out = feature_job(raw, lexicon, stops, upsert_store=store, upsert_root=root).features
    assert out.count() == raw.select("post_id").distinct().count()
    assert out.where("created_utc_parsed is not null").count() > 0
    snapshots = spark.read.parquet(root)
    assert snapshots.select("snapshot").distinct().count() == 2
    assert set(out.columns) | {"review_flag"} <= set(snapshots.columns)
