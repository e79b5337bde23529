"""The training-data operators applied to whole corpus tables, one function of (spark, data_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.common import documents_of
from feedlens.llm.language import identify, train
from feedlens.llm.mixing import mix_sources, word_count
from feedlens.llm.neighbours import nearest
from feedlens.llm.packing import pack_documents
from feedlens.llm.passages import drop_repeated_spans
from feedlens.llm.phrases import frequent_phrases
from feedlens.llm.secrets import RULES, secret_spans
from feedlens.llm.sharding import assign_shards
from feedlens.llm.similar import similar_documents
from feedlens.llm.urls import judge_urls

#: One crawl is far larger than every other source; it may fill at most two fifths of the mixture.
SOURCE_WEIGHTS = {("crawl",): 2.0, ("collections",): 3.0,
                  ("crawl", "en"): 2.0, ("collections", "en"): 2.0}

#: Which hosts and paths are always taken or left out; the longest fitting rule decides.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}


def source_levels() -> list:
    """The mixing tree of ``documents``: the large crawl against all other collections, language, source."""
    return [F.when(F.col("source") == "src0", "crawl").otherwise("collections"), F.col("lang"), F.col("source")]


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in the proportions of ``SOURCE_WEIGHTS``: doc_id, epoch, domain, lang, source, tokens."""
    mixed = mix_sources(documents_of(spark, data_dir), source_levels(), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "epoch", source_levels()[0].alias("domain"), "lang", "source",
                        word_count(F.col("text")).alias("tokens"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(documents_of(spark, data_dir), tokenizer)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 24 shards of near equal bytes, equal texts together; ``slot`` is the place in the shard.

    The law is ``bytes``, so no shard is foretold for a larger number of shards (``grown_shard`` is null).
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    records = documents_of(spark, data_dir).select(
        F.col("doc_id").alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.xxhash64(text).alias("group"), F.crc32(text).alias("text_crc32"))
    assigned, _ = assign_shards(records, 24)
    return assigned.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                           F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors, by inner product, of every twentieth vector."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL allowed or blocked: by ``URL_RULES``, else by rules mined from low-quality and toxic pages."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted"))
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), labels, URL_RULES)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents, chosen by id, is never trained on."""
    docs = documents_of(spark, data_dir).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    return identify(docs, train(docs.where(~F.col("held_out"))), keep=["doc_id", "held_out"])


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document or sentence already had."""
    return drop_repeated_spans(documents_of(spark, data_dir)).select("doc_id", "text", "removed")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles, grouped: doc_id, n_shingles, component_id."""
    return similar_documents(documents_of(spark, data_dir), shingle_words=3, percent=90)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many of each known shape, a digest of these, and all spans as kind:start:end."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = documents_of(spark, data_dir).select("doc_id", secret_spans(F.col("text")).alias("spans"))
    known = F.filter("spans", lambda s: s["rank"] < len(RULES))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(r.kind) for r in RULES], F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of two or three words of each language that belong together most."""
    return frequent_phrases(documents_of(spark, data_dir))
