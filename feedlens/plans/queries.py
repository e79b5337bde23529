"""Named queries: each takes a session and a folder of post tables and returns a DataFrame.

Every query reads whole tables from ``data_dir`` (``{data_dir}/{table}.parquet``) and applies the
library operators; parameters are the defaults of the corresponding job. Queries whose job has a
side effect (a written file or store) perform it under a fresh folder below ``spark.checkpoint.dir``
and return the rows that were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import text as TX
from feedlens.functions.time import parse_datetime_text
from feedlens.operators import activity as AC
from feedlens.operators import reports as R
from feedlens.operators.resolve import (ensure_clean_text as ensure_clean_text_op, fill_nulls as fill_nulls_op,
                                        polarity_split as polarity_split_op, report_frame,
                                        resolve_sentiment as resolve_sentiment_op,
                                        resolve_timestamp as resolve_timestamp_op)
from feedlens.sources import posts as PO
from feedlens.sources.schemas import SUBMISSIONS
from feedlens.sources.tables import as_declared, read_table, stop_list
from feedlens.session import materialize, scratch_path

BATCH_FEEDS = ("marketing", "socialmedia")
INGEST_FEED = "marketing"


def _scored(spark, data_dir):
    return read_table(spark, data_dir, "scored_posts")


def _stored(spark, data_dir):
    return read_table(spark, data_dir, "stored_posts")


def _landed(spark, data_dir):
    return as_declared(read_table(spark, data_dir, "submissions"), SUBMISSIONS)


def _stops(spark, data_dir, list_name):
    return stop_list(read_table(spark, data_dir, "stop_words"), list_name)


# ---------------------------------------------------------------- reports over scored posts

def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sentiment and post count per UTC day."""
    return R.daily_sentiment(report_frame(_scored(spark, data_dir)))


def sentiment_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sentiment per day and UTC hour, 24 hour columns."""
    return R.sentiment_heatmap(report_frame(_scored(spark, data_dir)))


def topic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per dominant topic."""
    return R.topic_distribution(report_frame(_scored(spark, data_dir), with_sentiment=False))


def topic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per day and dominant topic."""
    return R.topic_trend(report_frame(_scored(spark, data_dir), with_sentiment=False))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each lower-cased hashtag."""
    return R.hashtag_counts(report_frame(_scored(spark, data_dir), with_sentiment=False))


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most used hashtags."""
    return R.top_hashtags(hashtag_counts(spark, data_dir), 15)


def rolling_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-observation rolling mean of the daily mean sentiment."""
    return R.rolling_sentiment(daily_sentiment(spark, data_dir)).select("date", "rolling_mean")


def relative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's post count as a percentage of the busiest day's."""
    return R.relative_volume(daily_sentiment(spark, data_dir)).select("date", "relative_volume")


def topic_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most confident posts of each dominant topic."""
    from feedlens.operators.topics import topic_examples as examples
    return examples(_scored(spark, data_dir), n=5)


def resolve_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report time column of every scored post."""
    return resolve_timestamp_op(_scored(spark, data_dir)).select("post_id", "created_at")


def resolve_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report sentiment column of every scored post."""
    return resolve_sentiment_op(_scored(spark, data_dir)).select("post_id", "sentiment")


def valid_time_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored posts with a usable time, all columns unchanged."""
    scored = _scored(spark, data_dir)
    return resolve_timestamp_op(scored, "_ts").where(F.col("_ts").isNotNull()).select(*scored.columns)


def polarity_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative posts by the +/-0.2 thresholds."""
    frame = report_frame(_scored(spark, data_dir))
    return polarity_split_op(frame, "_sentiment").select("post_id", "polarity")


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC day and hour of every scored post (null when its time is unusable)."""
    ts = resolve_timestamp_op(_scored(spark, data_dir), "_ts")
    return ts.select("post_id", F.to_date("_ts").alias("date"), F.hour("_ts").cast("int").alias("hour"))


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags of every scored post."""
    return _scored(spark, data_dir).select("post_id", TX.extract_hashtags("text").alias("hashtags"))


def extract_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions of every scored post."""
    return _scored(spark, data_dir).select("post_id", TX.extract_mentions("text").alias("mentions"))


# ---------------------------------------------------------------- text functions over stored posts

def clean_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-job cleaning of every stored document."""
    return _stored(spark, data_dir).select("_id", TX.clean_basic("text").alias("clean_text"))


def clean_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-file cleaning of every collected row."""
    return read_table(spark, data_dir, "raw_posts").select("post_id", TX.clean_batch("text").alias("clean_text"))


def clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest cleaning of every stored document."""
    stops = _stops(spark, data_dir, "cleaning")
    return _stored(spark, data_dir).select("_id", TX.clean_ingest("text", stops).alias("clean_text"))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop-word removal on every collected row."""
    stops = _stops(spark, data_dir, "cleaning")
    return read_table(spark, data_dir, "raw_posts").select(
        "post_id", TX.remove_stopwords("text", stops).alias("text"))


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents with defaulted title, clean_text, score and num_comments."""
    return fill_nulls_op(_stored(spark, data_dir))


def ensure_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean_text of every stored document (kept as stored)."""
    return ensure_clean_text_op(_stored(spark, data_dir)).select("_id", "clean_text")


def parse_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct collected time text and its parsed timestamp."""
    values = read_table(spark, data_dir, "raw_posts").select(F.col("created_utc").alias("value")) \
        .where(F.col("value").isNotNull()).distinct()
    return values.select("value", parse_datetime_text("value").alias("parsed"))


def text_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, word count and mean word length of every stored text."""
    return _stored(spark, data_dir).select(
        "_id", TX.text_length("text").alias("text_length"), TX.word_count("text").alias("word_count"),
        TX.avg_word_len("text").alias("avg_word_len"))


def text_style_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link presence, upper-case share and punctuation count of every stored text."""
    return _stored(spark, data_dir).select(
        "_id", TX.has_url("text").alias("has_url"), TX.uppercase_ratio("text").alias("uppercase_ratio"),
        TX.punctuation_count("text").alias("punctuation_count"))


def tokenize_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic-feature tokens of every stored text."""
    return _stored(spark, data_dir).select("_id", TX.tokenize_alpha("text").alias("tokens"))


def tokenize_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF terms (words then adjacent pairs) of every stored text."""
    stops = _stops(spark, data_dir, "vectorizing")
    return _stored(spark, data_dir).select("_id", TX.tokenize_ngrams("text", stops).alias("terms"))


def dominant_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dominant topic of stand-in mixtures built from the first 8 vector elements."""
    from feedlens.operators.topics import dominant_topic as dominant, normalise_mixture
    vectors = read_table(spark, data_dir, "post_vectors")
    mixtures = vectors.select("post_id", normalise_mixture(F.slice("embedding", 1, 8)).alias("mixture"))
    return dominant(mixtures, "mixture").select("post_id", "dominant_topic", "topic_confidence")


# ---------------------------------------------------------------- storage and collection

def normalize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed submissions mapped to the post schema."""
    return PO.normalize_posts(_landed(spark, data_dir)).select(
        "platform", "post_id", "author", "title", "text", "score", "created_utc", "num_comments", "feed")


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised posts of the marketing and socialmedia feeds, repeats kept."""
    subs = PO.union_feeds(read_table(spark, data_dir, "submissions"), BATCH_FEEDS)
    return PO.normalize_posts(subs).select(
        "platform", "post_id", "author", "title", "text", "score", "created_utc", "num_comments", "feed")


def collection_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document without its document id."""
    return PO.collection_scan(_stored(spark, data_dir))


def dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most advanced stored version of each post."""
    stored = _stored(spark, data_dir)
    return PO.dedupe_posts(stored).select(*stored.columns)


def merge_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post of the document store or the collection file."""
    return PO.merge_collections(_stored(spark, data_dir), read_table(spark, data_dir, "raw_posts"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids stored more than once."""
    return PO.duplicate_keys(_stored(spark, data_dir))


def latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500 newest stored documents."""
    return PO.latest_posts(_stored(spark, data_dir), 500)


def feed_top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 newest posts of every feed."""
    return PO.feed_top_posts(read_table(spark, data_dir, "submissions"), n=50)


# ---------------------------------------------------------------- activity

def sentiment_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean sentiment and post count of every feed."""
    return AC.sentiment_by_feed(_stored(spark, data_dir), read_table(spark, data_dir, "submissions"), _scored(spark, data_dir))


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, mean engagement and mention degrees of every author."""
    return AC.author_activity(_stored(spark, data_dir))


def post_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gains in score and comments of every landed post between its first and latest poll."""
    return AC.post_growth(read_table(spark, data_dir, "submissions"))


def posting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean engagement by feed, weekday and hour of posting."""
    return AC.posting_times(read_table(spark, data_dir, "submissions"))


# ---------------------------------------------------------------- mention graph

def _graph(spark, data_dir):
    from feedlens.operators import graph as G
    return G.collapse_edges(G.mention_edges(_scored(spark, data_dir)))


def mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One edge per mention, author to mentioned user."""
    from feedlens.operators.graph import mention_edges as edges
    return edges(_scored(spark, data_dir))


def mention_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node, edge and self-loop counts of the collapsed mention graph."""
    from feedlens.operators.graph import graph_counts
    return graph_counts(_graph(spark, data_dir))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every user in the mention graph."""
    from feedlens.operators.graph import pagerank as pr
    return pr(_graph(spark, data_dir))


def degree_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree centrality of every user in the mention graph."""
    from feedlens.operators.graph import degree_centrality as dc
    return dc(_graph(spark, data_dir))


def undirected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The undirected view of the mention graph."""
    from feedlens.operators.graph import undirected_edges as ue
    return ue(_graph(spark, data_dir))


def louvain_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Louvain community of every user, as a dense community index."""
    from feedlens.operators import graph as G
    membership = G.louvain(G.undirected_edges(_graph(spark, data_dir)))
    return G.label_communities(membership)


def community_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities numbered by their smallest member, with sizes."""
    from feedlens.operators import graph as G
    membership = G.louvain(G.undirected_edges(_graph(spark, data_dir)))
    idx = G.community_index(membership)
    return idx.select(F.col("index").cast("int").alias("community"), "size", "first_user")


def network_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mention-graph report: the 20 highest-ranked users (also written as CSV)."""
    from feedlens.plans.network import network_report
    report = network_report(_scored(spark, data_dir), scratch_path(spark, "network"))
    return report.top


def community_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's community, their rank in it, and the activity and mood of its members."""
    from feedlens.plans.network import community_report as report
    return report(_scored(spark, data_dir))


# ---------------------------------------------------------------- term weighting and topics

def _corpus(spark, data_dir):
    """De-duplicated stored posts, one per post_id, null text as ''."""
    posts = PO.dedupe_posts(_stored(spark, data_dir))
    return posts.withColumn("text", F.coalesce(F.col("text"), F.lit("")))


def _alpha_corpus(spark, data_dir):
    return _corpus(spark, data_dir).select("post_id", TX.tokenize_alpha("text").alias("tokens"))


def topic_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary of the feature topic model."""
    from feedlens.operators.terms import topic_dictionary as dictionary
    return dictionary(_alpha_corpus(spark, data_dir), "tokens")


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-post counts of the feature topic model's vocabulary terms."""
    from feedlens.operators.terms import bag_of_words as bow, topic_dictionary as dictionary
    corpus = _alpha_corpus(spark, data_dir).cache()
    return bow(corpus, dictionary(corpus, "tokens"), "tokens")


def topic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-topic mixture of every post (feature topic model)."""
    from feedlens.plans.features import topic_block
    block, _model = topic_block(_alpha_corpus(spark, data_dir), "tokens", n_topics=6)
    return block


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic-report term counts."""
    from feedlens.operators.terms import bag_of_words as bow, count_vectorizer_vocabulary
    stops = _stops(spark, data_dir, "vectorizing")
    corpus = _corpus(spark, data_dir).select("post_id", TX.tokenize_words("text", stops).alias("tokens")).cache()
    return bow(corpus, count_vectorizer_vocabulary(corpus, "tokens"), "tokens")


def topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-topic batch mixture of every post (topic report model)."""
    from feedlens.plans.topic_report import fit_report_model
    stops = _stops(spark, data_dir, "vectorizing")
    fitted = fit_report_model(_corpus(spark, data_dir), stops)
    return fitted.mixtures.select("post_id", "mixture")


def topic_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 heaviest terms of each report topic."""
    from feedlens.plans.topic_report import fit_report_model
    stops = _stops(spark, data_dir, "vectorizing")
    return fit_report_model(_corpus(spark, data_dir), stops).keywords


def topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic report: keywords and example posts of 8 topics (outputs written under a scratch folder)."""
    from feedlens.plans.topic_report import topic_report
    stops = _stops(spark, data_dir, "vectorizing")
    report = topic_report(_corpus(spark, data_dir), stops, out_dir=scratch_path(spark, "topics"))
    return report.summary


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coherence of stand-in keyword lists (each topic's 12 most frequent tokens)."""
    from feedlens.operators.topics import topic_coherence as coherence
    from feedlens.sources.posts import top_per_group
    stops = set(_stops(spark, data_dir, "vectorizing"))
    scored = _scored(spark, data_dir)
    corpus = scored.select("post_id", TX.whitespace_tokens("text").alias("tokens"))
    counts = (scored.where(F.col("dominant_topic").isNotNull())
              .select(F.col("dominant_topic").alias("topic_id"), F.explode(TX.whitespace_tokens("text")).alias("term"))
              .where(~F.col("term").isin(sorted(stops)))
              .groupBy("topic_id", "term").agg(F.count(F.lit(1)).alias("n")))
    keywords = top_per_group(counts, "topic_id", [F.col("n").desc(), F.col("term").asc()], 12).select("topic_id", "term")
    return coherence(keywords, corpus, "tokens")


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and bigram TF-IDF weights of every post."""
    from feedlens.operators.terms import tfidf as weigh, tfidf_vocabulary
    stops = _stops(spark, data_dir, "vectorizing")
    corpus = _corpus(spark, data_dir).select("post_id", TX.tokenize_ngrams("text", stops).alias("terms")).cache()
    vocab = tfidf_vocabulary(corpus, "terms", 5000).cache()
    return weigh(corpus, vocab, corpus.count(), "terms").select("post_id", "term", "weight")


def lsa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latent semantic features: TF-IDF rows projected on their top singular directions."""
    from feedlens.plans.features import lsa_block
    stops = _stops(spark, data_dir, "vectorizing")
    corpus = _corpus(spark, data_dir).select("post_id", TX.tokenize_ngrams("text", stops).alias("terms"))
    block, _model = lsa_block(corpus, "terms")
    return block


def related_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar other posts of every post with a vector."""
    from feedlens.operators.related import related_posts as related
    return related(read_table(spark, data_dir, "post_vectors"))


# ---------------------------------------------------------------- sentiment, features and reports


def feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full per-post feature table (written as CSV)."""
    from feedlens.plans.features import feature_job as job
    result = job(_stored(spark, data_dir), read_table(spark, data_dir, "lexicon"),
                 _stops(spark, data_dir, "vectorizing"), out_path=scratch_path(spark, "features"))
    return result.features


def score_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic shares and latent features of landed posts that aren't stored yet, from models of the stored posts."""
    from feedlens.plans.features import fit_and_save, score_posts
    stops, path = _stops(spark, data_dir, "vectorizing"), scratch_path(spark, "models")
    stored = _corpus(spark, data_dir)
    fit_and_save(stored, stops, path)
    landed = read_table(spark, data_dir, "submissions").select(F.col("id").alias("post_id"), F.col("selftext").alias("text"), "fetched_at")
    latest = PO.latest_version(landed, ["post_id"], ["fetched_at", "text"])
    return score_posts(latest.join(stored.select("post_id"), "post_id", "left_anti"), stops, path)


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dense vector for every post from the built-in hashing encoder (48 dimensions)."""
    from feedlens.operators.embed import HashingEncoder, embed_text as embed
    return embed(_corpus(spark, data_dir), lambda: HashingEncoder(48), "text")


def polarity_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top words and collocations of positive and of negative posts."""
    from feedlens.operators.wordcloud import cloud_terms
    frame = report_frame(_scored(spark, data_dir))
    labelled = polarity_split_op(frame, "_sentiment")
    return cloud_terms(labelled, "polarity", _stops(spark, data_dir, "cloud")).withColumnRenamed("label", "polarity")


def sentiment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sentiment with its rolling mean and relative volume."""
    from feedlens.plans.reports import sentiment_timeline as timeline
    return timeline(_scored(spark, data_dir))


def dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-line dashboard summary (the chart tables are written beside it)."""
    from feedlens.plans.reports import dashboard_tables as board
    return board(_scored(spark, data_dir), _stops(spark, data_dir, "cloud"),
                 out_dir=scratch_path(spark, "dashboard")).summary
