"""Spelling variants: words one edit apart, each led to its most frequent form.

Which single edits of a word are words themselves is asked of Bloom filters, one section for each word length, that
every executor holds. Only edits that a filter knows travel to the join with the vocabulary, which rules out those
that the filter took for words by mistake.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import stored
from feedlens.llm.words import BASE, INVERSE, VALUES, mixed
from feedlens.session import ship_package

#: Letters as bytes of Latin-1: a-z, and U+00C0 to U+00FF (A-Z are lower-cased before).
RUN = re.compile(rb"[a-z\xc0-\xff]+")
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], dtype=np.uint8)
#: A filter block has eight 64-bit lanes, and a word sets one bit in each; 32 words a block give one mistake in a thousand.
LANES, BLOCK_WORDS = 8, 32
LONGEST_SECTION = 64
AT_ONCE = 1_000_000


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Words of ``docs.text`` with ``min_length`` letters or more that occur ``min_count`` times or more: word, n.

    A word is a longest run of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased. Null texts have none.
    """
    ship_package(docs.sparkSession)
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch.column(0):
                found.update(RUN.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
            words = [w for w in found if len(w) >= min_length]
            yield pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in words], pa.string()),
                                              pa.array([found[w] for w in words], pa.int64())], schema=schema)

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of words of equal length, and their letters as a table with a row for each word."""
    encoded = [w.encode("latin-1") for w in words.to_pylist()]
    lengths = np.array([len(w) for w in encoded], dtype=np.int64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        some = max(1, AT_ONCE // int(length))
        for at in range(0, len(rows), some):
            part = rows[at:at + some]
            yield part, np.frombuffer(b"".join(encoded[i] for i in part), dtype=np.uint8).reshape(len(part), length)


def powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, base, dtype=np.uint64)])


class Sections:
    """Where each word length has its blocks in the filter."""

    def __init__(self, words_of_length: dict[int, int]):
        self.blocks = np.zeros(LONGEST_SECTION + 1, dtype=np.uint64)
        for length, n in words_of_length.items():
            self.blocks[min(length, LONGEST_SECTION)] += np.uint64(n)
        self.blocks = (self.blocks + np.uint64(BLOCK_WORDS - 1)) // np.uint64(BLOCK_WORDS)
        self.first = np.r_[np.uint64(0), np.cumsum(self.blocks)]

    def block(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """The block for words of ``length`` with these hashes; -1 if there are no such words."""
        section = min(length, LONGEST_SECTION)
        if not self.blocks[section]:
            return np.full(hashes.shape, -1)
        return (self.first[section] + (hashes >> np.uint64(32)) * self.blocks[section] // np.uint64(2**32)).astype(np.int64)


def lane_bit(hashes: np.ndarray, lane: int) -> np.ndarray:
    """The bit that a word sets in a lane."""
    return np.uint64(1) << (mixed(hashes + np.uint64(lane + 1)) >> np.uint64(58))


def filter_blocks(words: DataFrame, sections: Sections) -> DataFrame:
    """The filter's blocks that hold words: block, lane0 .. lane7."""
    lanes = [f"lane{i}" for i in range(LANES)]

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in by_length(batch.column(0)):
                hashes = mixed(VALUES[letters] @ powers(BASE, letters.shape[1])[:-1])
                columns = [sections.block(hashes, letters.shape[1]), *(lane_bit(hashes, i).view(np.int64) for i in range(LANES))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["block", *lanes])

    found = words.select("word").mapInArrow(bits, ", ".join(f"{c} long" for c in ["block", *lanes]))
    return found.groupBy("block").agg(*[F.bit_or(c).alias(c) for c in lanes])


def probable_edits(words: DataFrame, sections: Sections, first_block: int, blocks: np.ndarray) -> DataFrame:
    """Edits of ``words`` that a part of the filter, from ``first_block``, takes for words: word, n, edit.

    Edits delete a letter or replace it by a later one of ``LETTERS``: each pair of neighbours is met from one side only.
    """
    held = words.sparkSession.sparkContext.broadcast(blocks)

    def known(hashes: np.ndarray, length: int) -> np.ndarray:
        """Which hashes the filter knows, as flat positions."""
        hashes = hashes.ravel()
        block = sections.block(hashes, length) - first_block
        left = np.flatnonzero((block >= 0) & (block < len(held.value)))
        for lane in range(LANES):
            left = left[(held.value[block[left], lane] & lane_bit(hashes[left], lane)) != 0]
        return left

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, letters in by_length(batch.column(0)):
                length = letters.shape[1]
                up, down = powers(BASE, length), np.uint64(INVERSE)
                terms = VALUES[letters] * up[:-1]
                before = np.cumsum(terms, axis=1)
                total = before[:, -1:]
                edits = []
                # Deleting any of several equal letters in a row gives the same word; only the first counts.
                deleted = mixed(before - terms + (total - before) * down)
                for i in known(deleted, length - 1).tolist():
                    row, at = divmod(i, length)
                    if at == 0 or letters[row, at] != letters[row, at - 1]:
                        edits.append((rows[row], letters[row, :at].tobytes() + letters[row, at + 1:].tobytes()))
                for new in LETTERS:
                    replaced = mixed(total - terms + VALUES[new] * up[:-1])
                    for i in known(np.where(letters < new, replaced, 0), length).tolist():
                        row, at = divmod(i, length)
                        if letters[row, at] < new:
                            edits.append((rows[row], letters[row, :at].tobytes() + bytes([new]) + letters[row, at + 1:].tobytes()))
                at = pa.array([e[0] for e in edits], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at),
                                                  pa.array([e[1].decode("latin-1") for e in edits], pa.string())], names=["word", "n", "edit"])

    return words.select("word", "n").mapInArrow(probe, "word string, n long, edit string")


def neighbours(words: DataFrame, filter_bytes: int = 64_000_000) -> DataFrame:
    """All pairs of ``words`` (word, n; each word once) that one inserted, deleted or replaced letter sets apart, both ways:
    word, other, other_n.

    At most ``filter_bytes`` of the filter are on the driver and in a Python worker at once. A larger vocabulary is
    probed part by part, and a part only by words whose edits can lie in it.
    """
    words = words.withColumn("_length", F.length("word"))
    sections = Sections({r._length: r["count"] for r in words.groupBy(F.least("_length", F.lit(LONGEST_SECTION)).alias("_length")).count().collect()})
    blocks, n_blocks, size = stored(filter_blocks(words, sections), "filter"), int(sections.first[-1]), filter_bytes // (8 * LANES)
    pairs = None
    for first in range(0, n_blocks, size):
        rows = blocks.where(F.col("block").between(first, first + size - 1)).toArrow()
        part = np.zeros((min(size, n_blocks - first), LANES), dtype=np.uint64)
        part[rows["block"].to_numpy() - first] = np.stack([rows[f"lane{i}"].to_numpy() for i in range(LANES)], axis=1).view(np.uint64)
        shortest, longest = (int(np.searchsorted(sections.first, b, side="right")) - 1 for b in (first, first + len(part) - 1))
        near = words.where(F.least("_length", F.lit(LONGEST_SECTION)).between(shortest, longest + 1))
        edits = stored(probable_edits(near, sections, first, part), "edits")
        pairs = edits if pairs is None else pairs.union(edits)
    if pairs is None:
        return words.select("word", F.col("word").alias("other"), F.col("n").alias("other_n")).limit(0)
    real = pairs.join(words.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit")
    return real.select(F.inline(F.array(
        F.struct("word", F.col("edit").alias("other"), F.col("edit_n").alias("other_n")),
        F.struct(F.col("edit").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))))


def roots(forms: DataFrame) -> DataFrame:
    """The last word that forms (word, form) lead to, for each word that has one: word, root.

    Each round doubles the steps taken, so rounds grow with the logarithm of the longest chain. Forms must not lead in a circle.
    """
    found = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        after = found.select(F.col("word").alias("root"), F.col("root").alias("after"))
        longer = stored(found.join(after, "root", "left").select("word", F.coalesce("after", "root").alias("root"), F.col("after").isNotNull().alias("moved")), "roots")
        if longer.where("moved").isEmpty():
            return longer.select("word", "root")
        found = longer.select("word", "root")


def spelling_variants(words: DataFrame, times: float = 2) -> DataFrame:
    """The main form of each word: word, form, root, n, n_near, form_n.

    ``form`` is the most frequent word one edit away (of equals the first in code-point order), if it occurs at least
    ``times`` (more than 1) as often as the word itself; else null. ``root`` is where following the forms ends, the word
    itself if it has none. ``n_near`` counts all words one edit away. ``words`` holds each word once with its count,
    as from :func:`word_counts`; words are made of its letters. Rows without a word or count take no part, other columns
    are ignored, and an empty table gives no rows.
    """
    if times <= 1:
        raise ValueError("times must be above 1, or forms could lead in a circle")
    ship_package(words.sparkSession)
    words = stored(words.select("word", "n").where("word <> '' AND n IS NOT NULL"), "words")
    best = neighbours(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("order"), "other")).alias("best"))
    led = -F.col("best.order") >= times * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", F.when(led, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(led, -F.col("best.order")).alias("form_n")), "forms")
    return found.join(roots(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
