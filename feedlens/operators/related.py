"""Related posts: the posts with the most similar vectors.

Vectors are divided into cells around learned centres, and a post is compared with those in the cells nearest to it.
How many cells that takes is measured: some posts are compared with all others first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import materialize, ship_package
from feedlens.sources.posts import top_per_group

#: There are about sqrt(posts) cells, up to this number; each centre is learned from about so many posts.
MOST_CELLS, POSTS_PER_CENTRE = 16_384, 64
#: Posts compared with all others to find out how many cells to visit.
TRIAL_POSTS = 400
#: Vectors, and posts looking for their neighbours, that one task compares at a time.
BLOCK = 2048
RELATED = "post_id string, rank int, related_id string, similarity double"
FOUND = pa.schema([("post_id", pa.string()), ("related_id", pa.string()), ("similarity", pa.float64())])


def unit_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A matrix of the vectors of an array column, each of length 1."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def most_similar(ids: np.ndarray, units: np.ndarray, other_ids: np.ndarray, others: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, other row and cosine of the ``k`` best others of each row; equal ids are the same post and don't match."""
    cosines = units @ others.T
    cosines[ids[:, None] == other_ids] = -np.inf
    best = np.argpartition(cosines, -k, axis=1)[:, -k:] if k < len(others) else np.tile(np.arange(len(others)), (len(ids), 1))
    found = np.take_along_axis(cosines, best, axis=1)
    row, at = np.nonzero(found > -np.inf)
    return row, best[row, at], found[row, at]


def cells_by_nearness(units: np.ndarray, centres: np.ndarray) -> Iterator[np.ndarray]:
    """For a few rows at a time, all cells from the nearest on."""
    step = max(1, 4_000_000 // len(centres))
    for first in range(0, len(units), step):
        yield np.argsort(-(units[first:first + step] @ centres.T), axis=1, kind="stable")


def learn_centres(vectors: DataFrame, n: int, seed: int) -> np.ndarray:
    """Centres of the cells, by k-means on a sample whose size depends on the number of cells only."""
    n_cells = min(MOST_CELLS, max(1, round(n ** 0.5)))
    if n_cells < 2:
        return unit_rows(pa.array([vectors.first()["embedding"]]))
    sample = vectors.sample(min(1.0, n_cells * POSTS_PER_CENTRE / n), seed)
    model = KMeans(k=n_cells, distanceMeasure="cosine", initMode="random", maxIter=10, seed=seed).fit(
        sample.select(array_to_vector("embedding").alias("features")))
    centres = np.array(model.clusterCenters())
    return centres / np.linalg.norm(centres, axis=1, keepdims=True)


def cells_needed(placed: DataFrame, centres: np.ndarray, k: int, target: float) -> int:
    """How many of its nearest cells a post has to visit to meet a share ``target`` of its ``k`` true neighbours."""
    trial = placed.orderBy(F.xxhash64("id")).limit(TRIAL_POSTS).select("id", "embedding").collect()
    ids, units = np.array([r.id for r in trial]), unit_rows(pa.array([r.embedding for r in trial]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row, other, cosine = most_similar(ids, units, batch["id"].to_numpy(), unit_rows(batch["embedding"]), k)
                yield pa.RecordBatch.from_arrays([pa.array(row, pa.int32()), batch["cell"].take(pa.array(other)), pa.array(cosine)],
                                                 names=["trial", "cell", "cosine"])

    found = placed.select("id", "embedding", "cell").mapInArrow(compare, "trial int, cell int, cosine double")
    best = top_per_group(found, "trial", [F.desc("cosine")], k).select("trial", "cell").collect()
    if not best:
        return 1
    place = np.argsort(np.vstack(list(cells_by_nearness(units, centres))), axis=1)
    places = np.sort(place[[r.trial for r in best], [r.cell for r in best]])
    return int(places[int(np.ceil(target * len(places))) - 1]) + 1


def related_of_one_model(vectors: DataFrame, k: int, target: float, seed: int) -> DataFrame:
    """:func:`related_posts` for vectors (post_id, embedding) of one encoder."""
    spark = vectors.sparkSession
    vectors = vectors.where(F.exists("embedding", lambda x: x != 0))
    # k + 1 copies of a vector are all that anyone needs: further copies have k of them as their neighbours.
    copies = Window.partitionBy("embedding").orderBy("post_id")
    kept = materialize(vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
                       .select("post_id", F.xxhash64("post_id").alias("id"), "embedding", "copy"), "vectors")
    n = kept.count()
    if n < 2:
        return spark.createDataFrame([], RELATED)
    centres = learn_centres(kept, n, seed)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                nearest = np.concatenate([order[:, 0] for order in cells_by_nearness(unit_rows(batch["embedding"]), centres)])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest, pa.int32())], names=[*batch.schema.names, "cell"])

    placed = materialize(kept.select("post_id", "id", "embedding")
                         .mapInArrow(place, "post_id string, id long, embedding array<float>, cell int"), "placed-vectors")
    held = np.zeros(len(centres), dtype=np.int64)
    for row in placed.groupBy("cell").count().collect():
        held[row["cell"]] = row["count"]
    fewest = cells_needed(placed, centres, k, target)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists: list[np.ndarray] = []
            for order in cells_by_nearness(unit_rows(batch["embedding"]), centres) if batch.num_rows else ():
                # Further cells are visited where the nearest don't hold k other posts.
                short = (np.cumsum(held[order], axis=1) <= k).sum(axis=1) + 1
                lists += [cells[:max(fewest, few)] for cells, few in zip(order, short)]
            ends = np.cumsum([0, *map(len, lists)])
            cells = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([[], *lists]), pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, cells], names=[*batch.schema.names, "cells"])

    visits = materialize(placed.select("post_id", "id", "embedding")
                         .mapInArrow(visit, "post_id string, id long, embedding array<float>, cells array<int>"), "visits")
    visitors = visits.select(F.explode("cells").alias("cell")).groupBy("cell").count().collect()
    # Both sides of a cell are dealt into blocks, so that a crowded one is shared among tasks.
    grid = F.broadcast(spark.createDataFrame([(r["cell"], int(-(-held[r["cell"]] // BLOCK)), -(-r["count"] // BLOCK))
                                              for r in visitors if held[r["cell"]]], "cell int, blocks int, groups int"))
    every = lambda n_parts: F.explode(F.sequence(F.lit(0), F.col(n_parts) - 1))
    key = ["cell", "block", "group"]
    others = (placed.join(grid, "cell").withColumn("block", F.pmod("id", "blocks").cast("int")).withColumn("group", every("groups"))
              .select(*key, "post_id", "id", "embedding"))
    asking = (visits.withColumn("cell", F.explode("cells")).join(grid, "cell").withColumn("group", F.pmod("id", "groups").cast("int"))
              .withColumn("block", every("blocks")).select(*key, "post_id", "id", "embedding"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return FOUND.empty_table()
        row, other, cosine = most_similar(left["id"].to_numpy(), unit_rows(left["embedding"]),
                                          right["id"].to_numpy(), unit_rows(right["embedding"]), k)
        return pa.table([left["post_id"].take(pa.array(row)), right["post_id"].take(pa.array(other)), pa.array(cosine)], schema=FOUND)

    found = asking.groupBy(*key).cogroup(others.groupBy(*key)).applyInArrow(compare, "post_id string, related_id string, similarity double")
    related = top_per_group(found, "post_id", [F.desc("similarity"), F.col("related_id")], k).select(
        "post_id", "rank", "related_id", F.least("similarity", F.lit(1.0)).alias("similarity"))

    crowds = kept.groupBy("embedding").agg(F.max("copy").alias("copies"), F.array_sort(F.collect_list("post_id")).alias("first"))
    further = (vectors.join(kept.select("post_id"), "post_id", "left_anti")
               .join(crowds.where(F.col("copies") == k + 1), "embedding")
               .select("post_id", F.posexplode(F.slice("first", 1, k)).alias("rank", "related_id"))
               .select("post_id", (F.col("rank") + 1).alias("rank"), "related_id", F.lit(1.0).alias("similarity")))
    return related.unionByName(further)


def related_posts(vectors: DataFrame, k: int = 5, target: float = 0.99, seed: int = 17) -> DataFrame:
    """(post_id, rank, related_id, similarity): the ``k`` posts with the most similar vectors, by cosine, for every post.

    ``vectors`` holds one row (post_id, embedding, model) per post. Only vectors of one encoder (``model``) are
    compared; all-zero vectors take no part. About a share ``target`` of the true neighbours is found, and every post
    has ``k`` of them unless there are fewer other posts.
    """
    ship_package(vectors.sparkSession)
    models = [r.model for r in vectors.select("model").distinct().collect()]
    parts = [related_of_one_model(vectors.where(F.col("model").eqNullSafe(m)).select("post_id", "embedding"), k, target, seed)
             for m in models]
    return reduce(DataFrame.unionByName, parts) if parts else vectors.sparkSession.createDataFrame([], RELATED)
