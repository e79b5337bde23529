"""N-gram Jaccard self-join of documents by grouped prefixes.

Two sets of word shingles as similar as asked for must share one of the first few shingles of each set in
any fixed order. A set with too many shingles that no other set has can have no partner and leaves early. Of
the rest, sets with the same size and the same prefix form one group, so groups, not documents, are matched on
shared prefix shingles. Group pairs that size or a short sketch of the sets rules out are filtered; the rest
tie groups into clusters. Long texts share some shingles by chance, so members of a cluster first compare
sketches that are as long as their sets; only texts that these still tie together are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import releasing, stored, whole_groups
from feedlens.llm.components import components
from feedlens.llm.words import SequenceHashes, Words, mixed, word_chunks
from feedlens.session import ship_package

CELL_BITS = 18
SKETCH = ["b0", "b1", "b2", "b3"]
#: Sets and shingles of a cluster block; larger clusters are compared block by block. A sketch is far smaller than its text.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1_000_000
SKETCH_SETS, SKETCH_SHINGLES = 16_384, 200_000_000
EDGES = pa.schema([("a", pa.int64()), ("b", pa.int64())])
PROFILE = ("doc_id long, n_shingles long, k0 long, k1 long, prefix_key long, sampled long, first array<long>, "
           "b0 long, b1 long, b2 long, b3 long, sketch binary")


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words; a shorter text is one run, an empty one none."""
    counts = np.diff(words.first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(words.first[:-1] - begins[:-1], runs) + np.arange(begins[-1])
    last = np.minimum(first + size, np.repeat(words.first[1:], runs))
    hashes = SequenceHashes(words.hashes(words.start, words.end)).runs(first, last)
    return [np.unique(hashes[a:b]) for a, b in zip(begins[:-1], begins[1:])]


def common_cells(docs: DataFrame, size: int) -> np.ndarray:
    """Which of 2**18 hash cells hold far more shingles of the corpus than others.

    All shingles are counted. A shingle that many documents share fills its cell; prefixes take such ones
    last, so they bring few documents together. The table's size is fixed, whatever the input.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, dtype=np.int64)
        for batch in batches:
            for _, words in word_chunks(batch.column(0)):
                found = [s for s in shingle_sets(words, size) if len(s)]
                if found:
                    total += np.bincount((np.concatenate(found) >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(total[cells])], names=["cell", "n"])

    cells = stored(docs.select("text").mapInArrow(releasing(count), "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")), "cells")
    mean = (cells.agg(F.sum("n")).first()[0] or 0) / (1 << CELL_BITS)
    common = np.zeros(1 << CELL_BITS, dtype=bool)
    common[[r.cell for r in cells.where(F.col("n") > 4 * max(mean, 1.0)).collect()]] = True
    return common


def sample_end(percent: int) -> np.uint64:
    """Uncommon shingles with a hash below this are looked at in every set.

    They are more than a prefix holds: a set leaves early if about half of its shingles are its own.
    """
    return np.uint64(min(1.0, 1.5 * (100 - percent) / 100 + 0.05) * (2**64 - 2**12))


def profiles(docs: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """For each document its set's size, key (128 bits), first shingles and sketches (parity of shingles per bit).

    ``first`` begins with the ``sampled`` shingles below ``sample_end`` and holds the whole prefix. ``sketch`` has
    at least one bit for each shingle; ``b0`` to ``b3`` are the same folded to 256 bits.
    """
    kinds = [pa.int64()] * 6 + [pa.list_(pa.int64())] + [pa.int64()] * 4 + [pa.binary()]
    end = sample_end(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch["doc_id"].to_pylist(), []
            for run, words in word_chunks(batch["text"]):
                for doc_id, found in zip(ids[run], shingle_sets(words, size)):
                    n = len(found)
                    spread = mixed(found ^ np.uint64(1))
                    frequent = common[(found >> np.uint64(64 - CELL_BITS)).astype(np.int64)]
                    order = np.concatenate([found[~frequent], found[frequent]])
                    length = n + (-percent * n // 100) + 1 if n else 0
                    sampled = int(np.searchsorted(found[~frequent], end))
                    begin = mixed(order[:length] + np.arange(length, dtype=np.uint64)).sum(dtype=np.uint64)
                    width = max(256, 1 << (n - 1).bit_length()) if n else 256
                    cells = np.bincount((found & np.uint64(width - 1)).astype(np.int64), minlength=width)
                    sketch = np.packbits(cells.astype(np.uint8) & 1)
                    bits = folded(sketch, 32)
                    keys = np.array([spread.sum(dtype=np.uint64), np.bitwise_xor.reduce(spread, initial=np.uint64(0)), begin])
                    rows.append((doc_id, n, *keys.view(np.int64).tolist(), sampled,
                                 order[:max(length, sampled)].view(np.int64), *bits.view(np.int64).tolist(), sketch.tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                                 names=[c.split()[0] for c in PROFILE.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(releasing(describe), PROFILE)


def folded(sketch: np.ndarray, size: int) -> np.ndarray:
    """A sketch shortened to ``size`` bytes, as if made with that length."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, size))


def connected(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``n`` items the first item that it is connected with; ``near(i, rest)`` tells which of ``rest`` link with ``i``.

    Items already connected are not compared with each other, so a group of near copies takes few comparisons.
    """
    root, rest = np.arange(n), np.arange(n)
    while len(rest):
        head, rest = int(rest[0]), rest[1:]
        front = [head]
        while front and len(rest):
            linked = near(front.pop(), rest)
            root[rest[linked]] = head
            front.extend(rest[linked].tolist())
            rest = rest[~linked]
    return root


def could_match(n: np.ndarray, own: np.ndarray, same: np.ndarray, known: np.ndarray, i: np.ndarray, j: np.ndarray,
                percent: int) -> np.ndarray:
    """Whether sizes, ``own`` shingles and sketches of groups ``i`` and ``j`` leave room for the similarity asked for.

    Each bit on which two sketches surely differ stands for a shingle that only one of the sets has. So does
    each shingle that no other set has; what one set has over the other, less their difference in size, the
    other has over the first.
    """
    apart = np.bitwise_count((same[i] ^ same[j]) & known[i] & known[j]).sum(axis=-1, dtype=np.int64)
    both = n[i] + n[j]
    apart = np.maximum(apart, np.maximum(own[i] + own[j], np.maximum(2 * own[i] - n[i] + n[j], 2 * own[j] - n[j] + n[i])))
    return (100 * np.minimum(n[i], n[j]) >= percent * np.maximum(n[i], n[j])) & (apart * (100 + percent) <= both * (100 - percent))


def shared_shingles(listed: DataFrame, percent: int, common: np.ndarray) -> DataFrame:
    """Rows of (shingle, set_id) whose shingle other sets have too; ``sampled`` tells those below ``sample_end``."""
    end = sample_end(percent)

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shingle"):
            keys = table["shingle"].to_numpy()
            next_same = np.append(keys[1:] == keys[:-1], False)
            table = table.filter(pa.array(next_same | np.roll(next_same, 1)))
            keys = table["shingle"].to_numpy().view(np.uint64)
            sampled = (keys < end) & ~common[(keys >> np.uint64(64 - CELL_BITS)).astype(np.int64)]
            yield from table.append_column("sampled", pa.array(sampled)).to_batches()

    return (listed.repartition("shingle").sortWithinPartitions("shingle")
            .mapInArrow(releasing(repeated), "shingle long, set_id long, sampled boolean"))


def candidate_links(described: DataFrame, percent: int) -> DataFrame:
    """Pairs of groups (a, b) that share a shingle and may match, or a chain of such pairs.

    Rows are (shingle, group_id, n_shingles, own) with the bits that all and that any of the group's sketches have.
    """
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shingle"):
            keys, ids, n, own = (table[c].to_numpy() for c in ("shingle", "group_id", "n_shingles", "own"))
            every, some = (np.stack([table[f"{kind}_{b}"].to_numpy() for b in SKETCH], axis=1).view(np.uint64)
                           for kind in ("all", "any"))
            known = ~(every ^ some)
            begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            sizes = np.diff(np.append(begins, len(keys)))
            pairs = []
            small = np.repeat(sizes <= 8, sizes)
            for gap in range(1, 8):
                i = np.flatnonzero(small[:-gap] & (keys[gap:] == keys[:-gap])) if len(keys) > gap else np.zeros(0, int)
                i = i[could_match(n, own, every, known, i, i + gap, percent)]
                pairs.append(np.stack([ids[i], ids[i + gap]]))
            for begin, m in zip(begins[sizes > 8], sizes[sizes > 8]):
                for first in range(begin, begin + m, BLOCK_SETS):
                    for second in range(first, begin + m, BLOCK_SETS):
                        part = np.concatenate([np.arange(s, min(s + BLOCK_SETS, begin + m)) for s in sorted({first, second})])
                        root = part[connected(len(part), lambda i, rest: could_match(
                            n, own, every, known, np.full(len(rest), part[i]), part[rest], percent))]
                        pairs.append(np.stack([ids[root], ids[part]]))
            found = np.unique(np.concatenate(pairs, axis=1), axis=1)
            found = found[:, found[0] != found[1]]
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], schema=EDGES)

    return described.repartition("shingle").sortWithinPartitions("shingle").mapInArrow(releasing(match), "a long, b long")


def in_blocks(members: DataFrame, most_sets: int, most_shingles: int) -> DataFrame:
    """Put rows (cluster, doc_id, n_shingles, ...) in blocks of bounded size in which any two rows of a cluster meet.

    A row of a large cluster comes back once for each of its blocks, under ``block`` instead of ``cluster``.
    """
    sizes = members.groupBy("cluster").agg(F.greatest(
        F.ceil(F.count("*") / most_sets), F.ceil(F.sum("n_shingles") / most_shingles)).cast("int").alias("blocks"))
    own, other = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"), F.col("other")
    return (members.join(sizes, "cluster").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("block", F.xxhash64("cluster", F.least(own, other), F.greatest(own, other)))
            .drop("cluster", "blocks", "other"))


def links_in_blocks(rows: DataFrame, roots: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Links (a, b) that connect what ``roots`` finds connected among the rows (block, doc_id, ...) of each block."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            blocks, ids = table["block"].to_numpy(), table["doc_id"].to_numpy()
            begins = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1]))
            pairs = [np.stack([ids[begin:end][roots(table.slice(begin, end - begin))], ids[begin:end]])
                     for begin, end in zip(begins, np.append(begins[1:], len(blocks)))]
            found = np.concatenate(pairs, axis=1)
            found = found[:, found[0] != found[1]]
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], schema=EDGES)

    # Little data but much work: AQE would put it into few tasks if the number were left to it.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, "block").sortWithinPartitions("block").mapInArrow(releasing(compare), "a long, b long")


def sketch_links(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) among rows (cluster, doc_id, n_shingles, sketch) that connect all sets which may be similar.

    Sizes fall into bands so wide that similar sets are in the same or in neighbouring bands. Each band is
    compared with itself and the next.
    """
    def roots(table: pa.Table) -> np.ndarray:
        n, upper = table["n_shingles"].to_numpy(), table["upper"].to_numpy()
        sketches = [np.frombuffer(s.as_buffer(), dtype=np.uint8) for s in table["sketch"]]
        size = min(map(len, sketches))
        bits = np.stack([folded(s, size) for s in sketches]).view(np.uint64)

        def near(i: int, rest: np.ndarray) -> np.ndarray:
            may = (100 * np.minimum(n[i], n[rest]) >= percent * np.maximum(n[i], n[rest])) & ~(upper[i] & upper[rest])
            left = np.flatnonzero(may)
            apart = np.bitwise_count(bits[rest[left]] ^ bits[i]).sum(axis=1, dtype=np.int64)
            may[left] = apart * (100 + percent) <= (n[i] + n[rest[left]]) * (100 - percent)
            return may

        return connected(len(n), near)

    # Slightly wider than the ratio asked for, so that rounding cannot put similar sizes two bands apart.
    band = F.floor(F.log("n_shingles") / (math.log(100 / percent) + 0.001))
    banded = members.withColumn("upper", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(
        "cluster", F.xxhash64("cluster", band - F.col("upper").cast("int")))
    return links_in_blocks(in_blocks(banded, SKETCH_SETS, SKETCH_SHINGLES), roots)


def exact_links(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar texts of each block, from rows (block, doc_id, text).

    Similar means ``100 * shared >= percent * together``. Of many links among the same texts only as many
    are returned as it takes to connect them.
    """
    def roots(table: pa.Table) -> np.ndarray:
        return similar([s for _, words in word_chunks(table["text"].combine_chunks()) for s in shingle_sets(words, size)], percent)

    return links_in_blocks(texts, roots)


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set that it is connected with by similar sets; empty sets link with nothing."""
    n = np.array([len(s) for s in sets])
    every, column = np.unique(np.concatenate(sets), return_inverse=True)
    columns = np.split(column, np.cumsum(n)[:-1])
    held = np.zeros(len(every), dtype=bool)

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        may = (n[rest] > 0) & (100 * np.minimum(n[i], n[rest]) >= percent * np.maximum(n[i], n[rest]))
        left = rest[may]
        if len(left):
            held[columns[i]] = True
            begins = np.cumsum(n[left]) - n[left]
            shared = np.add.reduceat(held[np.concatenate([columns[j] for j in left])], begins, dtype=np.int64)
            held[columns[i]] = False
            may[may] = (100 + percent) * shared >= percent * (n[i] + n[left])
        return may

    return connected(len(sets), near)


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Each document's shingle count and the smallest doc_id it is linked with: doc_id, n_shingles, component_id.

    Documents link when their sets of ``shingle_words`` consecutive words (A-Z lower-cased, split at blanks)
    have ``percent`` of their union in common. Shorter texts are one shingle; null and blank texts have none
    and link with nothing. Repeated rows come out as often as they came in; other columns are not read.
    """
    ship_package(docs.sparkSession)
    common = common_cells(docs, shingle_words)
    found = stored(profiles(docs, shingle_words, percent, common), "profiles")
    # Equal sets count once from here on, under their smallest document.
    key = ["n_shingles", "k0", "k1"]
    sets = stored(found.where("n_shingles > 0").groupBy(*key, "prefix_key", *SKETCH).agg(
        F.min("doc_id").alias("set_id"), F.max("sampled").alias("sampled")), "sets")
    listed = (found.select(F.col("doc_id").alias("set_id"), "first").join(sets.select("set_id"), "set_id", "left_semi")
              .select(F.explode("first").alias("shingle"), "set_id"))
    shared = stored(shared_shingles(listed, percent, common), "shared-shingles")

    # A partner holds all but (100 - percent) % of a set's shingles; with more than that of its own, a set has none.
    own = F.col("sampled") - F.col("shared")
    live = stored(sets.join(shared.groupBy("set_id").agg(F.count_if("sampled").alias("shared")), "set_id")
                  .where(own * 100 <= F.col("n_shingles") * (100 - percent))
                  .select("set_id", "n_shingles", own.alias("own"), "prefix_key", *SKETCH), "live-sets")
    groups = stored(live.groupBy("n_shingles", "prefix_key").agg(
        F.min("set_id").alias("group_id"), F.count("*").alias("members"), F.min("own").alias("own"),
        *(F.bit_and(b).alias(f"all_{b}") for b in SKETCH), *(F.bit_or(b).alias(f"any_{b}") for b in SKETCH)), "groups")
    described = shared.select("shingle", F.col("set_id").alias("group_id")).join(groups.drop("prefix_key", "members"), "group_id")
    clusters = components(candidate_links(described, percent))
    placed = groups.select("n_shingles", "prefix_key", "group_id", "members").join(
        clusters, F.col("group_id") == F.col("node"), "left").where("members > 1 or component is not null")
    members = live.select("n_shingles", "prefix_key", "set_id").join(placed, ["n_shingles", "prefix_key"]).select(
        F.col("set_id").alias("doc_id"), F.coalesce("component", "group_id").alias("cluster")).distinct()
    sketched = stored(found.select("doc_id", "n_shingles", "sketch").where("n_shingles > 0").join(members, "doc_id"), "members")
    tied = components(sketch_links(sketched, percent)).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    blocks = in_blocks(sketched.select("doc_id", "n_shingles").distinct().join(tied, "doc_id"), BLOCK_SETS, BLOCK_SHINGLES)
    links = exact_links(docs.select("doc_id", "text").join(blocks.select("doc_id", "block").distinct(), "doc_id"),
                        shingle_words, percent)

    linked = sets.select(*key, "set_id").join(components(links), F.col("set_id") == F.col("node"), "left")
    linked = stored(linked.select(*key, F.coalesce("component", "set_id").alias("component_id")), "linked-sets")
    return (found.select("doc_id", *key).join(linked, key, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
