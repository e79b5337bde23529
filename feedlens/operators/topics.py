"""Topic mixtures: dominant topic, per-topic examples, the topic summary and coherence."""

from __future__ import annotations

import math

import numpy as np

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.sources.posts import top_per_group


def normalise_mixture(vec: Column) -> Column:
    """Absolute values divided by their sum; uniform when all are zero."""
    a = F.transform(vec, lambda x: F.abs(x.cast("double")))
    total = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)
    n = F.size(a)
    return F.when(total > 0, F.transform(a, lambda x: x / total)) \
        .otherwise(F.transform(a, lambda x: F.lit(1.0) / n))


def dominant_topic(df: DataFrame, mixture_col: str = "mixture") -> DataFrame:
    """Add ``dominant_topic`` (0-based argmax, first on a tie) and ``topic_confidence`` (its share)."""
    m = F.col(mixture_col)
    top = F.array_max(m)
    return df.withColumns({
        "dominant_topic": (F.array_position(m, top) - 1).cast("int"),
        "topic_confidence": top.cast("double"),
    })


def topic_examples(df: DataFrame, n: int = 5, topic_col: str = "dominant_topic",
                   confidence_col: str = "topic_confidence", key: str = "post_id",
                   text_col: str = "text") -> DataFrame:
    """The ``n`` most confident rows of each topic (confidence descending, nulls last, then key)."""
    rows = df.where(F.col(topic_col).isNotNull())
    order = [F.col(confidence_col).desc_nulls_last(), F.col(key).asc()]
    ranked = top_per_group(rows, topic_col, order, n)
    return ranked.select(F.col(topic_col).cast("int").alias("dominant_topic"), F.col("rank").cast("int"),
                         F.col(key).alias("post_id"), F.col(confidence_col).alias("topic_confidence"),
                         F.col(text_col).alias("text"))


def topic_summary(keywords: DataFrame, examples: DataFrame, k: int) -> DataFrame:
    """(topic_id, keywords, example_posts): one row per topic 0..k-1, empty topics included.

    Keywords are joined by ', ' in rank order and example texts by ' || '. Both lists are
    bounded per topic (the keyword and example counts), so gathering them per topic is safe.
    """
    spark = keywords.sparkSession
    kw = keywords.groupBy("topic_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("rank", "term"))), lambda s: s["term"]),
                     ", ").alias("keywords"))
    ex = examples.groupBy(F.col("dominant_topic").alias("topic_id")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("rank", F.coalesce("text", F.lit(""))
                                                                     .alias("text")))), lambda s: s["text"]),
                     " || ").alias("example_posts"))
    topics = spark.range(k).select(F.col("id").cast("int").alias("topic_id"))
    return (topics.join(kw, "topic_id", "left").join(ex, "topic_id", "left")
            .select("topic_id", F.coalesce("keywords", F.lit("")).alias("keywords"),
                    F.coalesce("example_posts", F.lit("")).alias("example_posts")))


# ---------------------------------------------------------------- coherence

WINDOW = 110
EPSILON = 1e-12


def topic_coherence(keywords: DataFrame, corpus: DataFrame, tokens_col: str = "tokens",
                    key: str = "post_id", window: int = WINDOW, eps: float = EPSILON) -> DataFrame:
    """(topic_id, coherence): sliding-window NPMI-cosine coherence of each topic's keywords.

    A post of L > ``window`` tokens gives L - window + 1 windows, a shorter one (even empty) one.
    For every keyword occurrence the windows holding it form an interval of window starts; the
    intervals of one word in one post are merged, so word counts are interval lengths and pair
    counts are interval overlaps. Overlaps are found by joining interval pieces that share a
    block of ``window`` consecutive starts, so each join key holds a bounded number of pieces.
    Only keyword positions are exploded (the keyword list is small and bounded), and the final
    scores are computed from at most topics x keywords^2 counts. ``keywords`` has (topic_id, term);
    terms found in no window are dropped.
    """
    spark = corpus.sparkSession
    kw_rows = keywords.select(F.col("topic_id").cast("int").alias("topic_id"), "term").distinct().collect()
    topics: dict[int, list[str]] = {}
    for r in kw_rows:
        topics.setdefault(r.topic_id, []).append(r.term)
    words = sorted({r.term for r in kw_rows})
    kw = spark.createDataFrame([(r.topic_id, r.term) for r in kw_rows], "topic_id int, word string")
    sized = corpus.select(key, F.col(tokens_col).alias("tok"), F.size(tokens_col).alias("L"))
    hits = F.filter(F.transform("tok", lambda t, i: F.struct(i.alias("pos"), t.alias("word"))),
                    lambda s: s["word"].isin(words) if words else F.lit(False))
    occ = sized.select(key, "L", F.explode(hits).alias("h")).select(key, "L", "h.pos", "h.word")
    long_post = F.col("L") > window
    occ = occ.select(key, "word", "pos",
                     F.when(long_post, F.greatest(F.col("pos") - (window - 1), F.lit(0))).otherwise(0).alias("lo"),
                     F.when(long_post, F.least(F.col("pos"), F.col("L") - window)).otherwise(0).alias("hi"))
    w = Window.partitionBy(key, "word").orderBy("lo", "hi")
    prev_hi = F.max("hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    islands = (occ.withColumn("start", F.when(prev_hi.isNull() | (F.col("lo") > prev_hi + 1), 1).otherwise(0))
               .withColumn("island", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy(key, "word", "island").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))).cache()
    word_windows = {r.word: r.n for r in islands.groupBy("word").agg(
        F.sum(F.col("hi") - F.col("lo") + 1).alias("n")).collect()}
    pieces = (islands.withColumn("block", F.explode(F.sequence(F.floor(F.col("lo") / window),
                                                               F.floor(F.col("hi") / window))))
              .select(key, "word", "block",
                      F.greatest("lo", F.col("block") * window).alias("lo"),
                      F.least("hi", F.col("block") * window + (window - 1)).alias("hi"))
              .join(F.broadcast(kw), "word"))
    a = pieces.select("topic_id", key, "block", F.col("word").alias("a"), F.col("lo").alias("lo_a"),
                      F.col("hi").alias("hi_a"))
    b = pieces.select("topic_id", key, "block", F.col("word").alias("b"), F.col("lo").alias("lo_b"),
                      F.col("hi").alias("hi_b"))
    overlap = F.least("hi_a", "hi_b") - F.greatest("lo_a", "lo_b") + 1
    co_rows = (a.join(b, ["topic_id", key, "block"]).where(F.col("a") < F.col("b"))
               .withColumn("ov", overlap).where(F.col("ov") > 0)
               .groupBy("topic_id", "a", "b").agg(F.sum("ov").alias("n_ab")).collect())
    total_windows = sized.agg(F.sum(F.greatest(F.col("L") - (window - 1), F.lit(1)))).first()[0] or 0
    islands.unpersist()
    co = {(r.topic_id, r.a, r.b): r.n_ab for r in co_rows}
    results = []
    tw = float(total_windows) if total_windows else 1.0
    for topic_id in sorted(topics):
        present = sorted(t for t in set(topics[topic_id]) if word_windows.get(t, 0) > 0)
        if not present:
            results.append((topic_id, None))
            continue
        p = np.array([word_windows[t] / tw for t in present])
        n = len(present)
        m = np.zeros((n, n))
        for x in range(n):
            for y in range(n):
                if x == y:
                    joint = p[x]
                else:
                    lo, hi = (present[x], present[y]) if present[x] < present[y] else (present[y], present[x])
                    joint = co.get((topic_id, lo, hi), 0) / tw
                m[x, y] = math.log((joint + eps) / (p[x] * p[y])) / -math.log(joint + eps)
        total = m.sum(axis=0)
        norms = np.linalg.norm(m, axis=1) * np.linalg.norm(total)
        cos = np.where(norms > 0, (m @ total) / np.where(norms > 0, norms, 1.0), 0.0)
        results.append((topic_id, float(cos.mean())))
    return spark.createDataFrame(results, "topic_id int, coherence double")
