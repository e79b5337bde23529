"""Word-cloud terms: the top words and collocations of a set of posts, with relative weights.

Tokens are word characters with inner or trailing apostrophes; a final "'s" is stripped, numbers
and stop words are dropped, each word is shown in its commonest spelling and a plural folds into
its singular when both occur. Adjacent non-stop words whose Dunning log-likelihood exceeds a
threshold become a two-word term whose count is taken from both words. All counting is grouped
per label (e.g. polarity), pairs are formed only inside a post, and only the top terms remain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOKEN = r"[\p{L}\p{N}_][\p{L}\p{N}_']*"
LL_THRESHOLD = 30.0
MAX_TERMS = 200


def _log_l(k, n, x):
    x = F.greatest(F.least(x, F.lit(1.0 - 1e-10)), F.lit(1e-10))
    return k * F.log(x) + (n - k) * F.log(1.0 - x)


def cloud_terms(posts: DataFrame, label_col: str, stop_words: Sequence[str], text_col: str = "text",
                key: str = "post_id", max_terms: int = MAX_TERMS, threshold: float = LL_THRESHOLD) -> DataFrame:
    """(label, term, count, weight): the ``max_terms`` heaviest terms per label, weight = count / top count."""
    stops = sorted({w.lower() for w in stop_words})
    raw = F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(TOKEN), F.lit(0))
    cleaned = F.transform(raw, lambda t: F.regexp_replace(F.regexp_replace(t, "(?i)'s$", ""), "'+$", ""))
    kept = F.filter(cleaned, lambda t: (F.length(t) > 0) & ~t.rlike(r"^[0-9]+$")
                    & (~F.lower(t).isin(stops) if stops else F.lit(True)))
    words = posts.select(F.col(label_col).alias("label"), key, kept.alias("w")).cache()
    # Commonest spelling of each lower-case form.
    spelled = (words.select("label", F.explode("w").alias("word"))
               .groupBy("label", F.lower("word").alias("form"), "word").agg(F.count(F.lit(1)).alias("n")))
    forms = spelled.groupBy("label", "form").agg(
        F.sum("n").alias("n"), F.min_by("word", F.struct(-F.col("n"), F.col("word"))).alias("shown"))
    # Fold a plural into its singular when both forms occur.
    singular = F.regexp_replace("form", "s$", "")
    has_single = forms.select("label", F.col("form").alias("single"), F.lit(True).alias("_hs"))
    folded = (forms.withColumn("single", F.when(F.col("form").endswith("s") & ~F.col("form").endswith("ss"), singular))
              .join(has_single, ["label", "single"], "left_outer")
              .withColumn("base", F.when(F.coalesce("_hs", F.lit(False)) & (F.col("single") != F.col("form")),
                                         F.col("single")).otherwise(F.col("form"))))
    base_map = folded.select("label", "form", "base")
    unigram = (folded.groupBy("label", "base").agg(F.sum("n").alias("n"))
               .join(forms.select("label", F.col("form").alias("base"), "shown"), ["label", "base"], "left")
               .select("label", "base", "n", F.coalesce("shown", "base").alias("shown")))
    total = unigram.groupBy("label").agg(F.sum("n").alias("N"))
    # Adjacent pairs inside each post, counted before the joins that fold their words.
    lw = F.transform("w", lambda t: F.lower(t))
    pairs = (words.select("label", F.explode(F.arrays_zip(F.slice(lw, 1, F.greatest(F.size("w") - 1, F.lit(0))),
                                                          F.slice(lw, 2, F.greatest(F.size("w") - 1, F.lit(0)))))
                          .alias("p"))
             .groupBy("label", F.col("p.0").alias("fa"), F.col("p.1").alias("fb")).agg(F.count(F.lit(1)).alias("n")))
    bm_a = base_map.select("label", F.col("form").alias("fa"), F.col("base").alias("a"))
    bm_b = base_map.select("label", F.col("form").alias("fb"), F.col("base").alias("b"))
    bigram = (pairs.join(bm_a, ["label", "fa"]).join(bm_b, ["label", "fb"]).where(F.col("a") != F.col("b"))
              .groupBy("label", "a", "b").agg(F.sum("n").alias("n_ab")))
    ua = unigram.select("label", F.col("base").alias("a"), F.col("n").alias("n_a"), F.col("shown").alias("sa"))
    ub = unigram.select("label", F.col("base").alias("b"), F.col("n").alias("n_b"), F.col("shown").alias("sb"))
    scored = bigram.join(ua, ["label", "a"]).join(ub, ["label", "b"]).join(total, "label")
    c12, c1, c2, n = F.col("n_ab"), F.col("n_a"), F.col("n_b"), F.col("N")
    p, p1, p2 = c2 / n, c12 / c1, (c2 - c12) / F.greatest(n - c1, F.lit(1))
    ll = -2.0 * (_log_l(c12, c1, p) + _log_l(c2 - c12, n - c1, p) - _log_l(c12, c1, p1) - _log_l(c2 - c12, n - c1, p2))
    colloc = scored.withColumn("ll", ll).where(F.col("ll") > threshold)
    taken = (colloc.select("label", F.col("a").alias("base"), "n_ab")
             .unionByName(colloc.select("label", F.col("b").alias("base"), "n_ab"))
             .groupBy("label", "base").agg(F.sum("n_ab").alias("taken")))
    uni_terms = (unigram.join(taken, ["label", "base"], "left")
                 .select("label", F.col("shown").alias("term"), (F.col("n") - F.coalesce("taken", F.lit(0))).alias("count")))
    bi_terms = colloc.select("label", F.concat_ws(" ", "sa", "sb").alias("term"), F.col("n_ab").alias("count"))
    terms = uni_terms.unionByName(bi_terms).where(F.col("count") > 0)
    w = Window.partitionBy("label").orderBy(F.col("count").desc(), F.col("term").asc())
    top = terms.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_terms).drop("_r")
    return top.withColumn("weight", F.col("count") / F.max("count").over(Window.partitionBy("label")))
