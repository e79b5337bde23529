"""Language identification of code-switched text with a linear-chain conditional random field.

Each word has scores per language from its affixes, letter n-grams and its own entry in a learned lexicon;
learned transitions tie neighbouring words together. The forward-backward pass over each sentence gives
every word a probability per language, and a text's language is the one with the largest share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from feedlens.llm.common import releasing
from feedlens.llm.words import Words, mixed, word_chunks
from feedlens.session import ship_package

UNKNOWN = "und"
FEATURE_BITS = 18
LONGEST_CHAIN = 64
SENTENCE_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?"])


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(words: Words, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of words given by byte ranges: eight each (the word, its affixes), then all byte trigrams.

    Returns the fixed ones as (word, 8), the trigrams in a row and the position where each word's begin.
    """
    ranges = [(start, end)]
    ranges += [(start, np.minimum(start + n, end)) for n in (1, 2, 3)]
    ranges += [(np.maximum(end - n, start), end) for n in (1, 2, 3, 4)]
    salted = [mixed(words.hashes(a, b) ^ np.uint64(i)) for i, (a, b) in enumerate(ranges)]
    counts = np.maximum(end - start - 2, 0)
    begins = np.concatenate([[0], np.cumsum(counts)])
    at = np.repeat(start - begins[:-1], counts) + np.arange(begins[-1])
    shift = np.uint64(64 - FEATURE_BITS)
    return (np.stack(salted, axis=1) >> shift).astype(np.int64), (words.hashes(at, at + 3) >> shift).astype(np.int64), begins


def word_scores(weights: np.ndarray, features: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    fixed, trigrams, begins = features
    sums = np.zeros((len(trigrams) + 1, weights.shape[1]))
    np.cumsum(weights[trigrams], axis=0, out=sums[1:])
    return weights[fixed].sum(axis=1) + sums[begins[1:]] - sums[begins[:-1]]


def chains(words: Words) -> np.ndarray:
    """First word of each chain: texts and sentences start one, and so does every 64th word of a long sentence."""
    n = len(words.start)
    opens = np.zeros(n + 1, dtype=bool)
    opens[words.first] = True
    opens[1:] |= SENTENCE_ENDS[words.data[words.end - 1]]
    opens = opens[:-1]
    opens[:1] = True
    at = np.arange(n)
    return np.flatnonzero(opens | ((at - np.maximum.accumulate(np.where(opens, at, 0))) % LONGEST_CHAIN == 0))


def forward_backward(scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label for each word, and the expected number of each transition, over all chains."""
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(transitions)
    lengths = np.diff(np.append(starts, len(scores)))
    order = np.argsort(-lengths, kind="stable")
    first, lengths = starts[order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = [int(np.searchsorted(-lengths, -t, side="left")) for t in range(longest + 1)]
    before, after = local.copy(), np.ones_like(local)
    before /= before.sum(axis=1, keepdims=True)
    for t in range(1, longest):
        at = first[:active[t]] + t
        new = (before[at - 1] @ step) * local[at]
        before[at] = new / new.sum(axis=1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        at = first[:active[t + 1]] + t
        new = (local[at + 1] * after[at + 1]) @ step.T
        after[at] = new / new.sum(axis=1, keepdims=True)
    both = before * after
    inner = np.ones(len(scores), dtype=bool)
    inner[starts] = False
    at = np.flatnonzero(inner)
    pairs = before[at - 1][:, :, None] * step * (local[at] * after[at])[:, None, :]
    pairs = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0) if len(at) else np.zeros_like(step)
    return both / both.sum(axis=1, keepdims=True), pairs


def switched(starts: np.ndarray, n: int, share: float, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Word order and chain starts after a ``share`` of the chains exchanged their second halves at random."""
    ends = np.append(starts[1:], n)
    middle = (starts + ends) // 2
    partner = np.arange(len(starts))
    chosen = np.flatnonzero(draw.random(len(starts)) < share)
    partner[chosen] = draw.permutation(chosen)
    first, second = middle - starts, (ends - middle)[partner]
    begin = np.concatenate([[0], np.cumsum(first + second)])
    at = np.arange(begin[-1])
    chain = np.repeat(np.arange(len(starts)), first + second)
    within = at - begin[chain]
    left = within < first[chain]
    return np.where(left, starts[chain] + within, middle[partner[chain]] + within - first[chain]), begin[:-1][first + second > 0]


def fit(texts: list[str], labels: list[str], passes: int = 4, switching: float = 0.3, rate: float = 0.3) -> LanguageModel:
    """Maximise the likelihood of the labels by adaptive gradient steps.

    All words of a text carry its label. So that transitions between languages are learned too, a share of
    the sentences is joined from halves of different texts.
    """
    languages = sorted(set(labels))
    codes = np.array([languages.index(x) for x in labels])
    model = LanguageModel(languages, np.zeros((1 << FEATURE_BITS, len(languages))), np.zeros((len(languages),) * 2))
    squares, step_squares = np.full_like(model.weights, 1e-6), np.full_like(model.transitions, 1e-6)
    draw = np.random.default_rng(5)
    order = draw.permutation(len(texts))
    texts = pa.array([texts[i] for i in order], pa.string())
    codes = codes[order]
    for _ in range(passes):
        for first in range(0, len(texts), 50):
            part = slice(first, first + 50)
            for run, words in word_chunks(texts[part]):
                if not len(words.start):
                    continue
                truth = np.repeat(codes[part][run], np.diff(words.first))
                take, starts = switched(chains(words), len(truth), switching, draw)
                _, one, which = np.unique(words.hashes(words.start, words.end), return_index=True, return_inverse=True)
                features = word_features(words, words.start[one], words.end[one])
                found, pairs = forward_backward(word_scores(model.weights, features)[which[take]], starts, model.transitions)
                found[np.arange(len(take)), truth[take]] -= 1
                inner = np.ones(len(take), dtype=bool)
                inner[starts] = False
                at = np.flatnonzero(inner)
                np.subtract.at(pairs, (truth[take][at - 1], truth[take][at]), 1)
                fixed, trigrams, begins = features
                owner = np.repeat(np.arange(len(one)), np.diff(begins))
                for k in range(len(languages)):
                    error = np.bincount(which[take], found[:, k], len(one)) / len(take)
                    slope = np.bincount(np.concatenate([fixed.ravel(), trigrams]),
                                        np.concatenate([np.repeat(error, fixed.shape[1]), error[owner]]), 1 << FEATURE_BITS)
                    squares[:, k] += slope * slope
                    model.weights[:, k] -= rate * slope / np.sqrt(squares[:, k])
                slope = pairs / len(take)
                step_squares += slope * slope
                model.transitions -= rate * slope / np.sqrt(step_squares)
    model.weights = model.weights.astype(np.float32)
    return model


def train(docs: DataFrame, per_language: int = 200) -> LanguageModel | None:
    """Fit on ``per_language`` documents of each value of ``lang``, chosen by a hash of their text.

    The bound keeps the sample small enough for one process. Null texts and labels are left out; without
    any labelled text there is no model.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    rows = (docs.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
            .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_language).drop("_n").collect())
    return fit([r.text for r in rows], [r.lang for r in rows]) if rows else None


def identify(docs: DataFrame, model: LanguageModel | None, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the language's mean probability over all words) to ``docs``.

    Text that is null or holds no letter is ``und`` with score 0. ``keep`` names the columns to return,
    all if not given; columns named like the added ones are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("lang_pred", "score")
    keep = docs.columns if keep is None else keep
    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.full(batch.num_rows, UNKNOWN, dtype=object)
            scores = np.zeros(batch.num_rows)
            for run, words in word_chunks(batch.column(len(keep))):
                if model is None or not len(words.start):
                    continue
                _, one, which = np.unique(words.hashes(words.start, words.end), return_index=True, return_inverse=True)
                of_word = word_scores(model.weights, word_features(words, words.start[one], words.end[one]))
                found, _ = forward_backward(of_word[which], chains(words), model.transitions)
                sums = np.concatenate([np.zeros((1, found.shape[1])), np.cumsum(found, axis=0)])
                counts = np.diff(words.first)
                shares = (sums[words.first[1:]] - sums[words.first[:-1]]) / np.maximum(counts, 1)[:, None]
                known = counts > 0
                names[run][known] = np.array(model.languages, dtype=object)[shares.argmax(axis=1)][known]
                scores[run] = np.where(known, np.clip(shares.max(axis=1), 0, 1), 0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], pa.array(names, pa.string()), pa.array(scores)],
                                             names=schema.names)

    text = F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("_text")
    return docs.select(*keep, text).mapInArrow(releasing(label), schema)
