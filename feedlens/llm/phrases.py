"""Phrases whose words occur together rather than by chance, mined for each language.

Every word of a text starts one window of the longest phrase length, made of leading columns and padded where
its piece of text ends. Only these windows are counted: a ROLLUP over their columns sums up the counts of all
shorter phrases, so a phrase of any length needs no pass of its own. Inside the count a word is a 64-bit number,
which keeps the shuffled rows small; the frequent phrases alone are turned back into words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlens.llm.common import stored, whole_groups
from feedlens.llm.words import Words, mixed, word_chunks
from feedlens.session import ship_package

#: Bytes that end a piece of text: . , ; : ! ? line feed, vertical tab, form feed, carriage return.
ENDS = np.isin(np.arange(256), [*b".,;:!?\n\v\f\r"])
BLANKED = bytes(np.where(ENDS, 0x20, np.arange(256)).astype(np.uint8))
UNKNOWN = "und"
#: Places of a window behind the end of its piece, and words left out because no frequent phrase has them there.
PAD, OTHER = 0, 1
#: About as many words are counted at once in a task.
AT_ONCE = 1_000_000
BLOCKS = pa.schema([("part", pa.int64()), ("words", pa.int64()), ("rows", pa.int64()), ("codes", pa.binary()), ("places", pa.binary()), ("counts", pa.binary())])
BLOCK_COLUMNS = "part long, words long, rows long, codes binary, places binary, counts binary"
VOCABULARY = pa.schema([("lang", pa.string()), ("code", pa.int64()), ("word", pa.string()), ("n", pa.int64())])


def coded_words(batch: pa.RecordBatch) -> Iterator[tuple[Words, np.ndarray, np.ndarray, np.ndarray]]:
    """Words of a batch (lang, text) in runs of whole texts, with each word's piece, text and number.

    The number depends on the language and the lower-cased word; ``PAD`` and ``OTHER`` are left free.
    """
    langs = batch.column(0).to_pylist()
    salts = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in set(langs)}
    salts = np.array([salts[x] for x in langs], dtype=np.uint64)
    texts = batch.column(1).cast(pa.large_string())
    if not len(texts) or not texts.buffers()[2]:
        return
    raw = np.frombuffer(texts.buffers()[2], dtype=np.uint8)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:]
    blanked = pa.Array.from_buffers(texts.type, len(texts), [None, texts.buffers()[1], pa.py_buffer(raw.tobytes().translate(BLANKED))],
                                    offset=texts.offset)
    for rows, words in word_chunks(blanked):
        text = np.repeat(np.arange(rows.start, rows.stop), np.diff(words.first))
        codes = mixed(words.hashes(words.start, words.end) + salts[text])
        piece = np.cumsum(ENDS[raw[offsets[rows.start]:offsets[rows.stop]]], dtype=np.int32)[words.start]
        yield words, piece, text, np.maximum(codes, 2).view(np.int64)


@dataclass
class Windows:
    """Counted word windows: row ``i`` stands for the words ``codes[places[i]]`` and occurs ``n[i]`` times.

    ``codes`` are sorted and hold ``PAD`` and ``OTHER``, so that rows with equal places are equal windows.
    """

    codes: np.ndarray
    places: np.ndarray
    n: np.ndarray

    def summed(self) -> Windows:
        """Equal rows as one, in the order of their places."""
        width, span, keys = len(self.codes), 1, np.zeros(len(self.n), dtype=np.int64)
        for column in self.places.T:
            if span * width >= 2**63:
                found, keys = np.unique(keys, return_inverse=True)
                span = len(found)
            keys, span = keys * width + column, span * width
        if span == width ** self.places.shape[1] and (self.n == 1).all():  # the keys alone tell rows and counts
            keys.sort()
            first = starts(keys)
            places = np.empty((len(first), self.places.shape[1]), dtype=np.int32)
            rest = keys[first]
            for i in reversed(range(places.shape[1])):
                rest, places[:, i] = np.divmod(rest, width)
            return Windows(self.codes, places, np.diff(np.r_[first, len(keys)]))
        order = np.argsort(keys)
        first = starts(keys[order])
        return Windows(self.codes, self.places[order[first]], np.add.reduceat(self.n[order], first) if len(first) else self.n)

    def shortened(self, depth: int, min_count: int) -> Windows:
        """Summed rows whose first ``depth`` words occur less than ``min_count`` times lose the last of these."""
        first = starts(*self.places.T[:depth])
        if not len(first):
            return self
        rare = np.repeat(np.add.reduceat(self.n, first) < min_count, np.diff(np.r_[first, len(self.n)]))
        places = self.places.copy()
        places[rare, depth - 1:] = np.searchsorted(self.codes, OTHER)
        return Windows(self.codes, places, self.n).summed()

    def packed(self, depth: int, parts: int) -> pa.RecordBatch:
        """One block for each part; the first ``depth`` words of a window decide its part."""
        part = np.zeros(len(self.n), dtype=np.uint64)
        for column in self.places.T[:depth]:
            part = mixed(part + self.codes.view(np.uint64)[column])
        part = (part % np.uint64(parts)).astype(np.uint16 if parts < 2**16 else np.int64)
        order = np.argsort(part, kind="stable")
        first = starts(part[order])
        words, blocks, new_place = [], [], np.zeros(len(self.codes), dtype="<u4")
        for rows in np.split(order, first[1:]) if len(first) else []:
            places, used = self.places[rows], np.zeros(len(self.codes), dtype=bool)
            used[places] = True
            new_place[used] = np.arange(np.count_nonzero(used))
            blocks.append([pa.compress(column_bytes(x), "zstd", asbytes=True) for x in (self.codes[used], new_place[places], self.n[rows])])
            words.append(np.count_nonzero(used))
        columns = zip(*blocks) if blocks else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(part[order[first]], pa.int64()), pa.array(words, pa.int64()),
                                           pa.array(np.diff(np.r_[first, len(order)]), pa.int64()),
                                           *(pa.array(c, pa.binary()) for c in columns)], schema=BLOCKS)


def starts(*columns: np.ndarray) -> np.ndarray:
    """Where rows of sorted columns differ from the row before, the first included."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def windows_of(words: list[tuple], size: int) -> Windows:
    """A window for each word (piece, text, code): itself and the words after it in its piece, padded to ``size``."""
    piece, text = (np.concatenate([w[i] for w in words]) for i in (0, 1))
    found = [np.unique(w[2], return_inverse=True) for w in words]
    codes = np.unique(np.concatenate([[PAD, OTHER], *(f[0] for f in found)]))
    at = np.concatenate([np.searchsorted(codes, f[0]).astype(np.int32)[f[1]] for f in found])
    places = np.full((len(at), size), np.searchsorted(codes, PAD), dtype=np.int32)
    places[:, 0] = at
    for i in range(1, min(size, len(at))):
        same = (piece[i:] == piece[:-i]) & (text[i:] == text[:-i])
        places[:-i, i] = np.where(same, at[i:], places[-1, -1] if size > 1 else 0)
    return Windows(codes, places, np.ones(len(at), dtype=np.int64))


def column_bytes(numbers: np.ndarray) -> bytes:
    """Numbers column by column, first all their lowest bytes, then all the next, which compresses well."""
    columns = np.ascontiguousarray(numbers.T).reshape(-1)
    return columns.view(np.uint8).reshape(-1, columns.itemsize).T.tobytes()


def unpacked(blocks: pa.Table, size: int) -> Windows:
    """The windows of all blocks of a part."""
    def read(name: str, dtype: str, columns: int = 1) -> Iterator[np.ndarray]:
        dtype = np.dtype(dtype)
        for n, data in zip(blocks["words" if name == "codes" else "rows"].to_pylist(), blocks[name]):
            data = pa.decompress(data.as_buffer(), n * columns * dtype.itemsize, "zstd")
            numbers = np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(dtype.itemsize, -1).T).view(dtype)
            yield numbers.reshape(columns, n).T if columns > 1 else numbers.reshape(n)

    codes = list(read("codes", "i8"))
    every = np.unique(np.concatenate([[PAD, OTHER], *codes]))
    places = [np.searchsorted(every, c).astype(np.int32)[p] for c, p in zip(codes, read("places", "<u4", size))]
    return Windows(every, np.concatenate(places), np.concatenate(list(read("counts", "i8"))))


def counted_windows(docs: DataFrame, size: int, min_count: int) -> DataFrame:
    """Counts of all word windows of ``docs`` (lang, text): w1 .. w``size``, n.

    The last word of a window is replaced by ``OTHER`` where no phrase up to it reaches ``min_count``, starting with
    the longest, so that few different windows are left. All sums over frequent beginnings stay what they were.
    Windows travel as blocks of numbers, already summed up by task: however common a phrase is, a task sends it once
    for each batch.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = [f"w{i + 1}" for i in range(size)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = []
            for _, *found in coded_words(batch):
                words.append(found)
                if sum(len(codes) for *_, codes in words) > AT_ONCE:
                    yield windows_of(words, size).summed().packed(size, parts)
                    words = []
            if words:
                yield windows_of(words, size).summed().packed(size, parts)

    def shortened(depth: int):
        def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for blocks in whole_groups(batches, "part"):
                found = unpacked(blocks, size).summed().shortened(depth, min_count)
                if depth > 2:
                    yield found.packed(depth - 1, parts)
                else:
                    yield pa.RecordBatch.from_arrays([*(pa.array(found.codes[p]) for p in found.places.T), pa.array(found.n)],
                                                     names=[*names, "n"])
        return shorten

    blocks = docs.mapInArrow(count, BLOCK_COLUMNS)
    for depth in range(size, 1, -1):
        schema = ", ".join(f"{c} long" for c in [*names, "n"]) if depth == 2 else BLOCK_COLUMNS
        blocks = blocks.repartition("part").sortWithinPartitions("part").mapInArrow(shortened(depth), schema)
    return blocks


def vocabulary(docs: DataFrame, remembered: int = 4_000_000) -> DataFrame:
    """The words of ``docs`` (lang, text) in each language: lang, code, word, n.

    A task sends a word once and counts its further occurrences under ``PAD``, so ``n`` is right as the sum of a language.
    """
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = np.zeros(0, dtype=np.int64)
        for batch in batches:
            langs = batch.column(0)
            for words, _, text, codes in coded_words(batch):
                found, first, n = np.unique(codes, return_index=True, return_counts=True)
                at = np.searchsorted(sent, found)
                new = np.ones(len(found), dtype=bool)
                new[at < len(sent)] = sent[at[at < len(sent)]] != found[at < len(sent)]
                sent = np.sort(np.r_[sent if len(sent) < remembered else sent[:0], found[new]])
                data, named = words.data.tobytes(), first[new]
                names = [data[s:e].decode() for s, e in zip(words.start[named].tolist(), words.end[named].tolist())]
                names = pa.array(names + [""] * int((~new).sum()), pa.string())
                order = np.r_[np.flatnonzero(new), np.flatnonzero(~new)]
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(text[first[order]])), pa.array(np.where(new, found, PAD)[order]),
                                                  names, pa.array(n[order])], schema=VOCABULARY)

    found = docs.mapInArrow(distinct, "lang string, code long, word string, n long")
    return found.groupBy("lang", "code", "word").agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, size: int, min_count: int) -> DataFrame:
    """Phrases of 1 to ``size`` words that occur ``min_count`` times or more: w1 .. (null beyond the phrase), n."""
    names = [f"w{i + 1}" for i in range(size)]
    counted = docs.sparkSession.sql(
        f"SELECT {', '.join(names)}, sum(n) AS n FROM {{windows}} GROUP BY w1, ROLLUP({', '.join(names[1:])}) "
        f"HAVING sum(n) >= {int(min_count)}", windows=counted_windows(docs, size, min_count))
    return counted.where(" AND ".join(f"coalesce({c} NOT IN ({PAD}, {OTHER}), true)" for c in names))


def frequent_phrases(docs: DataFrame, size: int = 3, min_count: int = 10, inside: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z) and end a phrase at . , ; : ! ? and line breaks. A phrase has 2 to ``size`` words and
    occurs ``min_count`` times or more (``a``). Cut after its first words it gives two parts that occur ``l`` and ``r``
    times, and floor(1000000 * a * a / (l * r)); the cut with the lowest value counts (the first of equals). A phrase
    goes if a longer frequent one around it occurs at least ``inside`` percent as often. ``n`` are all words of the
    language. Equal scores are ordered by falling ``a``, then by phrase.

    Null texts are empty, a null language is "und", repeated rows count each time, other columns are ignored, and
    an empty table gives no rows. Words are counted by 64-bit numbers; should two words of the corpus share one, an
    error is raised instead of a wrong count (a chance of about one in a million for ten million words).
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = stored(phrase_counts(docs, size, min_count), "phrase-counts")
    words = stored(vocabulary(docs), "vocabulary")
    check_codes(words)
    names = [f"w{i + 1}" for i in range(size)]
    of_length = {}
    for k in range(1, size + 1):
        longer = F.col(names[k]).isNull() if k < size else F.lit(True)
        of_length[k] = counts.where(F.col(names[k - 1]).isNotNull() & longer).select(*names[:k], "n")

    scored = None
    for k in range(2, size + 1):
        phrases = of_length[k].withColumnRenamed("n", "a")
        cuts = []
        for at in range(1, k):
            for side, part in (("l", names[:at]), ("r", names[at:k])):
                known = of_length[len(part)].select(*[F.col(f"w{i + 1}").alias(c) for i, c in enumerate(part)],
                                                    F.col("n").alias(f"{side}{at}"))
                phrases = phrases.join(known, part)
            cuts.append(F.struct(together(F.col("a"), F.col(f"l{at}"), F.col(f"r{at}")).alias("score"), F.lit(at).alias("at"),
                                 F.col(f"l{at}").alias("l"), F.col(f"r{at}").alias("r")))
        if k < size:
            ends = [of_length[k + 1].select(*[F.col(c).alias(names[i]) for i, c in enumerate(part)], "n")
                    for part in (names[:k], names[1:k + 1])]
            around = ends[0].union(ends[1]).groupBy(*names[:k]).agg(F.max("n").alias("around"))
            phrases = phrases.join(around, names[:k], "left").where(
                F.col("around").isNull() | (100 * F.col("around") < inside * F.col("a")))
        best = phrases.select(*names[:k], *[F.lit(None).cast("long").alias(c) for c in names[k:]], "a",
                              F.least(*cuts).alias("cut") if len(cuts) > 1 else cuts[0].alias("cut"))
        scored = best if scored is None else scored.union(best)

    for i, name in enumerate(names):
        word = words.select(F.col("code").alias(name), F.col("word").alias(f"word{i + 1}"), *["lang"] * (i == 0))
        scored = scored.join(word, name, "left" if i > 1 else "inner")
    phrase = F.concat_ws(" ", *[f"word{i + 1}" for i in range(size)])
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = (scored.select("lang", phrase.alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def together(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)), exact for counts up to 10**15."""
    a, left, right = (c.cast("decimal(16,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def check_codes(words: DataFrame) -> None:
    """Raise an error if two words of a vocabulary share a number."""
    if not words.where(F.col("code") != PAD).groupBy("code").count().where("count > 1").isEmpty():
        raise ValueError("two different words have the same 64-bit number; their phrases can't be counted apart")
