"""Nearest neighbours by inner product through multiprobe p-stable hashing.

A random Gaussian projection cut into slots puts near vectors into the same or neighbouring buckets. A
query visits the buckets of each table in the order in which they are likely to hold its neighbours: by
the summed squared distance from the query's projections to the bucket's slots. The vectors found in any
table are ranked by their exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedlens.llm.common import stored, whole_groups
from feedlens.session import ship_package

BLOCK_VECTORS, BLOCK_QUERIES = 8192, 4096
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def on_sphere(vectors: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors and queries with one more component, so that the largest inner product is the smallest distance."""
    norms = np.linalg.norm(vectors, axis=1)
    top = norms.max()
    rest = np.sqrt(np.maximum(0.0, top * top - norms * norms))
    queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    return np.column_stack([vectors / top, rest / top]), np.column_stack([queries, np.zeros(len(queries))])


def visited(vectors: np.ndarray, queries: np.ndarray, seed: int, n_hashes: int, width: float,
            coverage: float) -> tuple[np.ndarray, np.ndarray]:
    """One hash table: the bucket of each vector, and which buckets each query visits (query x bucket).

    A query goes on to the next likely bucket until those before it hold ``coverage`` of the vectors.
    """
    draw = np.random.default_rng(seed)
    directions, shift = draw.normal(size=(vectors.shape[1], n_hashes)), draw.uniform(0, width, n_hashes)
    slots = np.floor((vectors @ directions + shift) / width)
    buckets, bucket_of, sizes = np.unique(slots, axis=0, return_inverse=True, return_counts=True)
    at = (queries @ directions + shift) / width
    misses = np.zeros((len(queries), len(buckets)))
    for i in range(n_hashes):
        low = buckets[:, i] - at[:, i:i + 1]
        misses += np.maximum(0.0, np.maximum(low, -low - 1.0)) ** 2
    order = np.argsort(misses, axis=1, kind="stable")
    held = np.cumsum(sizes[order], axis=1) - sizes[order]
    visits = np.zeros(misses.shape, dtype=bool)
    np.put_along_axis(visits, order, held < coverage * len(vectors), axis=1)
    return bucket_of.ravel(), visits


def best_in_block(vec_ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                  tables: int, n_hashes: int, width: float, coverage: float) -> list[tuple[int, int, float]]:
    """The ``k`` best of a block's vectors for each query among those found in any table."""
    hashed, asked = on_sphere(vectors, queries)
    seen = [visited(hashed, asked, t, n_hashes, width, coverage) for t in range(tables)]
    out = []
    for first in range(0, len(queries), 256):
        part = slice(first, first + 256)
        scores = queries[part] @ vectors.T
        found = np.zeros(scores.shape, dtype=bool)
        for bucket_of, visits in seen:
            found |= visits[part][:, bucket_of]
        found &= query_ids[part, None] != vec_ids
        scores[~found] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)
        for query_id, query, row, bound in zip(query_ids[part], queries[part], scores, least):
            # A little below the k-th score: equal vectors must tie, so their scores are summed alike.
            near = np.flatnonzero((row >= bound - 1e-9 * (1 + abs(bound)) if np.isfinite(bound) else row > -np.inf))
            exact = (vectors[near] * query).sum(axis=1)
            for i in np.lexsort((vec_ids[near], -exact))[:k]:
                out.append((int(query_id), int(vec_ids[near[i]]), float(exact[i])))
    return out


def usable(vectors: DataFrame) -> DataFrame:
    """Rows of (vec_id, embedding) whose vector is not null or zero and holds finite components only."""
    value = F.col("embedding")
    broken = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select("vec_id", value.cast("array<double>").alias("embedding"))
            .where(value.isNotNull() & ~broken & F.exists(value, lambda x: x != 0)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = 2, n_hashes: int = 4,
            width: float = 0.5, coverage: float = 0.7) -> DataFrame:
    """For each query its ``k`` nearest ``vectors`` found: query_id, rank (from 1), vec_id, score.

    Both tables hold (vec_id, embedding), all of one length; other columns are not read. A query's own
    vec_id is no candidate. Ties go to the smaller vec_id; repeated vectors are candidates of their own.
    Vectors are dealt into random blocks, and every block of queries searches every block of vectors
    with its own tables, so no bucket can grow beyond a block. ``coverage`` trades work for recall.
    """
    ship_package(vectors.sparkSession)
    vectors, queries = stored(usable(vectors), "vectors"), stored(usable(queries), "queries")
    n_blocks, n_query_blocks = -(-vectors.count() // BLOCK_VECTORS), -(-queries.count() // BLOCK_QUERIES)
    if not n_blocks or not n_query_blocks:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    spread = F.xxhash64("vec_id")
    pair = lambda own, others, first: F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("_other") \
        if first else F.pmod(spread, F.lit(own)).cast("int").alias("_own")
    sides = []
    for df, own, others, asks in ((vectors, n_blocks, n_query_blocks, False), (queries, n_query_blocks, n_blocks, True)):
        both = df.select("vec_id", "embedding", pair(own, others, False), pair(own, others, True))
        mine, theirs = ("_other", "_own") if asks else ("_own", "_other")
        sides.append(both.select((F.col(mine).cast("long") * n_query_blocks + F.col(theirs)).alias("_pair"),
                                 F.lit(asks).alias("_asks"), "vec_id", "embedding"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "_pair"):
            pairs, asks, ids = (table[c].to_numpy() for c in ("_pair", "_asks", "vec_id"))
            flat = table["embedding"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
            for one in np.unique(pairs):
                of, by = (np.flatnonzero((pairs == one) & (asks == side)) for side in (False, True))
                if len(of) and len(by):
                    rows = best_in_block(ids[of], flat[of], ids[by], flat[by], k, tables, n_hashes, width, coverage)
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), FOUND.types)], schema=FOUND)

    found = (sides[0].unionByName(sides[1]).repartition(n_blocks * n_query_blocks, "_pair").sortWithinPartitions("_pair")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
