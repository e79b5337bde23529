"""Batch text embedding with a caller-supplied encoder, run inside the tasks on Arrow batches."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from feedlens.functions import patterns as P
from feedlens.session import ship_package


class HashingEncoder:
    """A deterministic, model-free encoder: signed feature hashing of lower-cased word tokens, L2-normalised.

    It needs no weights, so it serves where no trained sentence encoder is available; it captures
    shared vocabulary, not meaning.
    """

    def __init__(self, dim: int = 48):
        self.dim = dim
        import regex
        self._word = regex.compile(P.WORD + "+")

    def __call__(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        for i, t in enumerate(texts):
            for w in self._word.findall((t or "").lower()):
                h = int.from_bytes(hashlib.blake2b(w.encode(), digest_size=8).digest(), "little")
                out[i, h % self.dim] += 1.0 if (h >> 63) & 1 else -1.0
            norm = np.linalg.norm(out[i])
            if norm > 0:
                out[i] /= norm
        return out


def embed_text(df: DataFrame, encoder_factory: Callable[[], Callable[[list[str]], np.ndarray]],
               text_col: str = "text", key: str = "post_id", out: str = "embedding",
               batch_size: int = 256) -> DataFrame:
    """(key, out): one dense vector per row from the encoder built by ``encoder_factory``.

    The factory runs once per task (so a model is loaded once per worker process, not per row)
    and texts are encoded in batches of ``batch_size``.
    """
    ship_package(df.sparkSession)
    schema = T.StructType([T.StructField(key, df.schema[key].dataType),
                           T.StructField(out, T.ArrayType(T.FloatType()))])

    def run(batches):
        encoder = encoder_factory()
        for pdf in batches:
            texts = pdf[text_col].fillna("").tolist()
            for start in range(0, len(texts), batch_size):
                vecs = encoder(texts[start:start + batch_size])
                yield pd.DataFrame({key: pdf[key].iloc[start:start + batch_size].to_numpy(),
                                    out: [v.astype(np.float32) for v in vecs]})

    return df.select(key, text_col).mapInPandas(run, schema)
