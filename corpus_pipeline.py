"""The corpus pipeline: documents become packed training sequences in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, written as Parquet before the next stage
reads it. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.common import documents_of, stored
from feedlens.llm.language import UNKNOWN, identify, train
from feedlens.llm.mixing import mix_sources
from feedlens.llm.packing import pack_documents
from feedlens.llm.passages import drop_repeated_spans
from feedlens.llm.queries import SOURCE_WEIGHTS, source_levels
from feedlens.llm.similar import similar_documents


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents without a recognisable language: no text, or not a letter in it.

    If no document has a language label to learn from, every text with a letter stays.
    """
    model = train(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify(docs, model).where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates (five-word shingles, 80 %)."""
    others = similar_documents(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document already has; documents with nothing else left go."""
    cleaned = drop_repeated_spans(docs).where((F.col("removed") == 0) | F.col("text").rlike(r"\S"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out sources towards their target weights."""
    return mix_sources(docs, source_levels(), SOURCE_WEIGHTS).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 4096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", drop_repeated_passages),
    ("source mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the pieces placed in sequences."""
    docs = documents_of(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "stage-" + name.replace(" ", "-"))
    return docs
