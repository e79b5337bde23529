"""Substring de-duplication by sliding spans of sentences.

Runs of consecutive sentences, as many as it takes to reach a number of words, are hashed and matched over
the whole corpus. Of each repeated run the first stays, by document id and place; sentences under any later
one are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import releasing, stored
from feedlens.llm.words import SequenceHashes, Words, mixed, word_chunks
from feedlens.session import ship_package

SENTENCE_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?"])
#: Long sentences are cut at one of every ``CUT_WINDOW`` words, but not within ``CUT_MARGIN`` words of their ends.
CUT_WINDOW, CUT_MARGIN = 8, 9


def sentences(words: Words) -> np.ndarray:
    """First word of each sentence; texts, ``.!?`` at a word's end and line ends separate them.

    A sentence of 25 words or more counts as several. It is cut before the word with the smallest hash of
    each window of words, the last such on a tie. So the words around a place alone decide whether it is
    cut, and equal passages are cut alike wherever in a sentence they start.
    """
    n = len(words.start)
    opens = np.zeros(n + 1, dtype=bool)
    opens[words.first] = True
    opens[1:] |= SENTENCE_ENDS[words.data[words.end - 1]]
    lines = np.cumsum(words.data == ord("\n"))
    opens[1:n] |= lines[words.start[1:]] > lines[words.start[:-1]]
    first = np.flatnonzero(opens[:n])
    windows = np.maximum(np.diff(np.append(first, n)) - 2 * CUT_MARGIN - CUT_WINDOW + 2, 0)
    at = np.repeat(first + CUT_MARGIN - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
    hashes, least = words.hashes(words.start, words.end), at
    for step in range(1, CUT_WINDOW):
        least = np.where(hashes[at + step] <= hashes[least], at + step, least)
    opens[least] = True
    return np.flatnonzero(opens[:n])


def runs(opens: np.ndarray, text_of: np.ndarray, span_sentences: int, min_words: int) -> tuple[np.ndarray, ...]:
    """First sentence and end (exclusive) of the runs to compare, and which of them are compared as whole texts.

    From each sentence on, and up to each sentence, the shortest run within its text that has both
    ``span_sentences`` sentences and ``min_words`` words. Together they cover every sentence of any longer
    passage. A text too short for a run is one as a whole.
    """
    at = np.arange(len(text_of))
    begin, end = np.searchsorted(text_of, text_of), np.searchsorted(text_of, text_of, side="right")
    to = np.maximum(at + span_sentences, np.searchsorted(opens, opens[:-1] + min_words))
    since = np.minimum(at + 1 - span_sentences, np.searchsorted(opens, opens[1:] - min_words, side="right") - 1)
    onward, back = to <= end, since >= begin
    back[back] = to[since[back]] != at[back] + 1
    whole = (at == begin) & ~onward
    first = np.concatenate([at[onward], since[back], at[whole]])
    return first, np.concatenate([to[onward], at[back] + 1, end[whole]]), np.arange(len(first)) >= len(first) - whole.sum()


def spans(docs: DataFrame, span_sentences: int, min_words: int) -> DataFrame:
    """Hash of each of the ``runs`` of every text: span, doc_id, version, sentence, until (exclusive)."""
    schema = pa.schema([("span", pa.int64()), ("doc_id", pa.int64()), ("version", pa.int32()), ("sentence", pa.int32()),
                        ("until", pa.int32())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = batch["doc_id"].to_numpy(zero_copy_only=False), batch["version"].to_numpy()
            for run, words in word_chunks(batch["text"]):
                opens = np.append(sentences(words), len(words.start))
                text_of = np.searchsorted(words.first, opens[:-1], side="right") - 1
                first, last, whole = runs(opens, text_of, span_sentences, min_words)
                hashes = SequenceHashes(words.hashes(words.start, words.end)).runs(opens[first], opens[last])
                hashes = np.where(whole, mixed(~hashes), hashes)
                owner = text_of[first]
                begin = np.searchsorted(text_of, owner)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(ids[run][owner], pa.int64()), pa.array(versions[run][owner]),
                     pa.array((first - begin).astype(np.int32)), pa.array((last - begin).astype(np.int32))], schema=schema)

    return docs.select("doc_id", F.hash("text").alias("version"), "text").mapInArrow(
        releasing(find), "span long, doc_id long, version int, sentence int, until int")


def drop_repeated_spans(docs: DataFrame, span_sentences: int = 2, min_words: int = 12) -> DataFrame:
    """``docs`` with repeated passages removed from ``text``; adds ``removed``, the number of sentences taken out.

    Words are compared without regard to the case of A-Z and to blanks. What stays of a text is unchanged,
    down to its blanks; a copy of an earlier text becomes empty, however short it is. Null text stays null, repeated rows (equal
    id and text) are cleaned alike, and a column named ``removed`` is replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("removed")
    every = stored(spans(docs, span_sentences, min_words), "spans")
    place = F.struct("doc_id", "version", "sentence")
    firsts = stored(every.groupBy("span").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                    .where("n > 1").select("span", "first"), "repeated-spans")
    covered = (every.join(firsts, "span").where(place != F.col("first"))
               .groupBy(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"))
               .agg(F.collect_set(F.struct("sentence", "until")).alias("_runs")))
    marked = (docs.withColumn("_hash", F.hash("text"))
              .join(covered, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_hash") == F.col("_version")), "left"))
    at = docs.columns.index("text")
    out = marked.select(*docs.columns, F.lit(0).alias("removed")).schema

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(batch.num_columns - 1)
            texts, removed = batch.column(at).to_pylist(), np.zeros(batch.num_rows, dtype=np.int32)
            for i in np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False)):
                (_, words), = word_chunks(batch.column(at).slice(i, 1))
                opens = sentences(words)
                cut = np.zeros(len(opens), dtype=bool)
                for r in found[i].as_py():
                    cut[r["sentence"]:r["until"]] = True
                data = texts[i].encode()
                edges = np.append(words.start[opens], len(data))
                texts[i] = (data[:edges[0]] + b"".join(data[edges[k]:edges[k + 1]] for k in np.flatnonzero(~cut))).decode()
                removed[i] = cut.sum()
            columns = [*batch.columns[:-1], pa.array(removed)]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=out.names)

    return marked.select(*docs.columns, "_runs").mapInArrow(releasing(clean), out)
