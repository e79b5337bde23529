"""Term weighting, topic models and SVD: hand-derived values, laws and brute-force comparisons."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedlens.functions import text as TX
from feedlens.operators import terms as TM
from feedlens.operators import topics as TP
from feedlens.plans import queries as Q
from feedlens.plans.features import lsa_block, topic_block


def test_tfidf_hand_value(spark):
    corpus = spark.createDataFrame([("p1", "aa bb"), ("p2", "aa cc")], "post_id string, text string") \
        .select("post_id", TX.tokenize_ngrams("text").alias("terms"))
    vocab = TM.tfidf_vocabulary(corpus, "terms", 5000)
    w = {(r.post_id, r.term): r.weight for r in TM.tfidf(corpus, vocab, 2, "terms").collect()}
    assert w[("p1", "aa")] == pytest.approx(0.449436, abs=1e-6)
    assert w[("p1", "aa bb")] == pytest.approx(0.631667, abs=1e-6)
    assert w[("p1", "bb")] == pytest.approx(0.631667, abs=1e-6)


def test_tfidf_rows_have_unit_norm(spark, sf001):
    rows = Q.tfidf(spark, sf001).groupBy("post_id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("n")).collect()
    assert rows and all(abs(r.n - 1.0) < 1e-9 for r in rows)


def test_a_larger_corpus_is_counted_and_weighed_in_more_tasks(spark, monkeypatch):
    corpus = spark.range(400).select(F.col("id").cast("string").alias("post_id"), F.array(F.lit("aa"), F.lit("bb")).alias("terms"))
    vocab = TM.tfidf_vocabulary(corpus, "terms", 5000)
    monkeypatch.setattr(TM, "TERMS_PER_TASK", 10)
    for rows in (TM.tfidf(corpus, vocab, 400, "terms"), TM.bag_of_words(corpus, vocab, "terms")):
        tasks = rows.withColumn("task", F.spark_partition_id()).groupBy("task").count().collect()
        assert len(tasks) > 40 and sum(t["count"] for t in tasks) == 800


def test_empty_topic_vocabulary_gives_zero_mixtures(spark):
    corpus = spark.createDataFrame([(f"p{i}", ["aa", "bb"]) for i in range(4)], "post_id string, tokens array<string>")
    block, model = topic_block(corpus, "tokens")
    assert model is None
    assert all(all(v == 0.0 for v in list(r)[1:]) for r in block.collect())


def test_dominant_topic_first_on_tie(spark):
    df = spark.createDataFrame([([0.4, 0.4, 0.2],)], "mixture array<double>")
    r = TP.dominant_topic(df).first()
    assert (r.dominant_topic, r.topic_confidence) == (0, 0.4)


def test_coherence_hand_values(spark):
    corpus = spark.createDataFrame([("1", "aa bb"), ("2", "aa bb"), ("3", "cc dd"), ("4", "cc dd")],
                                   "post_id string, text string").select("post_id", TX.whitespace_tokens("text").alias("tokens"))
    kw = spark.createDataFrame([(0, "aa"), (0, "bb"), (1, "aa"), (1, "cc")], "topic_id int, term string")
    got = {r.topic_id: r.coherence for r in TP.topic_coherence(kw, corpus).collect()}
    assert got[0] == pytest.approx(1.0, abs=1e-6)
    assert got[1] == pytest.approx(0.025723, abs=1e-6)


def test_coherence_long_posts_match_brute_force(spark):
    rng = np.random.default_rng(3)
    words = ["aa", "bb", "cc", "dd", "ee"]
    texts = [" ".join(rng.choice(words, size=int(n))) for n in (5, 150, 260, 0, 111)]
    corpus = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "post_id string, text string") \
        .select("post_id", TX.whitespace_tokens("text").alias("tokens"))
    kw = spark.createDataFrame([(0, "aa"), (0, "bb"), (0, "cc")], "topic_id int, term string")
    got = TP.topic_coherence(kw, corpus).first().coherence
    windows = []
    for t in texts:
        toks = t.split()
        if len(toks) <= 110:
            windows.append(set(toks))
        else:
            windows.extend(set(toks[s:s + 110]) for s in range(len(toks) - 109))
    n = len(windows)
    p = {w: sum(w in win for win in windows) / n for w in ("aa", "bb", "cc")}
    keys = [w for w in ("aa", "bb", "cc") if p[w] > 0]
    def npmi(a, b):
        pab = sum(a in win and b in win for win in windows) / n + 1e-12
        return math.log(pab / (p[a] * p[b])) / -math.log(pab)
    vecs = np.array([[npmi(a, b) for b in keys] for a in keys])
    s = vecs.sum(axis=0)
    want = np.mean([v @ s / (np.linalg.norm(v) * np.linalg.norm(s)) for v in vecs])
    assert got == pytest.approx(want, abs=1e-9)


def test_report_topics_are_distributions_and_separate_pools(spark):
    pools = [["alpha", "beta", "gamma", "delta"], ["red", "green", "blue", "cyan"]]
    rng = np.random.default_rng(7)
    rows = [(f"p{i}", " ".join(rng.choice(pools[i % 2], size=30))) for i in range(60)]
    posts = spark.createDataFrame(rows, "post_id string, text string")
    from feedlens.plans.topic_report import fit_report_model
    fitted = fit_report_model(posts, [], k=2, min_df=2, max_df=0.95)
    mix = {r.post_id: r.mixture for r in fitted.mixtures.collect()}
    assert all(abs(sum(m) - 1.0) < 1e-6 and all(0 <= x <= 1 for x in m) for m in mix.values())
    dom = {pid: int(np.argmax(m)) for pid, m in mix.items()}
    for pool in (0, 1):
        labels = {dom[f"p{i}"] for i in range(pool, 60, 2)}
        assert len(labels) == 1
    assert dom["p0"] != dom["p1"]


def test_lsa_matches_numpy_svd(spark, sf0001):
    stops = []
    corpus = Q._corpus(spark, sf0001).select("post_id", TX.tokenize_ngrams("text", stops).alias("terms")).cache()
    block, model = lsa_block(corpus, "terms", max_features=300, components=10)
    vocab = TM.tfidf_vocabulary(corpus, "terms", 300)
    w = TM.tfidf(corpus, vocab, corpus.count(), "terms").collect()
    ids = sorted({r.post_id for r in block.collect()})
    ix = {p: i for i, p in enumerate(ids)}
    x = np.zeros((len(ids), len(model.vocabulary)))
    for r in w:
        x[ix[r.post_id], r.term_id] = r.weight
    s = np.linalg.svd(x, compute_uv=False)
    proj = np.array([r.lsa for r in sorted(block.collect(), key=lambda r: ix[r.post_id])])
    norms = np.linalg.norm(proj, axis=0)
    assert np.allclose(norms, s[:10], rtol=0.01)
    recon = np.linalg.norm(x - proj @ model.components.T) ** 2
    assert recon <= (s[10:] ** 2).sum() * 1.01 + 1e-9


@pytest.fixture(scope="module")
def small_corpus(spark):
    rng = np.random.default_rng(8)
    terms = [f"w{i:02}" for i in range(30)]
    counts = rng.poisson(0.4, (50, 30)) * rng.integers(1, 4, (50, 30))
    counts[7] = 0
    rows = [(f"p{i}", terms[j], int(n)) for i, row in enumerate(counts) for j, n in enumerate(row) if n]
    return terms, counts, spark.createDataFrame(rows, "post_id string, term string, count long").repartition(5)


def table(model):
    rows = sorted(model.weights.collect())
    return np.array([r[1:] for r in rows]).T


def test_vocabulary_and_counts_by_hand(spark):
    corpus = spark.createDataFrame([("p1", ["aa", "bb", "aa"]), ("p2", ["aa", "cc"]), ("p3", ["bb", "dd"]), ("p4", [])],
                                   "post_id string, tokens array<string>")
    vocabulary = TM.topic_dictionary(corpus, "tokens", no_below=2, no_above=0.5)
    assert sorted(map(tuple, vocabulary.collect())) == [("aa", 2), ("bb", 2)]
    assert [tuple(r) for r in TM.topic_dictionary(corpus, "tokens", 1, 0.5, keep_n=3).orderBy("term").collect()] == [("aa", 2), ("bb", 2), ("cc", 1)]
    assert sorted(map(tuple, TM.bag_of_words(corpus, vocabulary).collect())) == [("p1", "aa", 2), ("p1", "bb", 1), ("p2", "aa", 1), ("p3", "bb", 1)]
    assert {r.term for r in TM.count_vectorizer_vocabulary(corpus, "tokens", min_df=1, max_df=0.25).collect()} == {"cc", "dd"}


def test_new_posts_are_scored_with_saved_models_alone(spark, tmp_path):
    from feedlens.plans.features import fit_and_save, lsa_block, score_posts
    rng = np.random.default_rng(9)
    pools = [["alpha", "beta", "gamma", "delta", "omega"], ["red", "green", "blue", "cyan", "pink"]]
    texts = [(f"p{i}", " ".join(rng.choice(pools[i % 2], size=12))) for i in range(40)]
    posts = spark.createDataFrame(texts, "post_id string, text string")
    fit_and_save(posts, [], str(tmp_path))
    new = spark.createDataFrame([*texts[:6], ("odd", "unheard of"), ("none", None)], "post_id string, text string")
    got = {r.post_id: r for r in score_posts(new, [], str(tmp_path)).collect()}
    alone = score_posts(new.where("post_id = 'p3'"), [], str(tmp_path)).first()
    assert np.allclose(alone.lsa, got["p3"].lsa) and np.allclose(alone[1:7], got["p3"][1:7])
    for post in ("odd", "none"):
        assert got[post][1:7] == (1 / 6,) * 6 and not any(got[post].lsa)
    assert all(abs(sum(r[1:7]) - 1) < 1e-6 for r in got.values())
    before = {r.post_id: r.lsa for r in lsa_block(posts.select("post_id", TX.tokenize_ngrams("text").alias("terms")))[0].collect()}
    assert all(np.allclose(before[p], got[p].lsa, atol=1e-6) for p, _ in texts[:6])
