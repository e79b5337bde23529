"""Mention-graph report: graph size, PageRank leaders and communities."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators import graph as G
from feedlens.operators.indexing import dense_index
from feedlens.session import materialize
from feedlens.sources.files import write_csv

log = logging.getLogger(__name__)


@dataclass
class NetworkReport:
    counts: DataFrame
    ranks: DataFrame
    top: DataFrame
    communities: DataFrame
    n_communities: int
    modularity: float


def network_report(posts: DataFrame, out_dir: str | None = None, top_n: int = 20, alpha: float = 0.85,
                   seed: int = 42) -> NetworkReport:
    """Build the author-to-mentioned-user graph, rank users, find communities, write the top users.

    The collapsed edge list is cached once and shared by every step.
    """
    graph = G.collapse_edges(G.mention_edges(posts)).cache()
    counts = G.graph_counts(graph)
    row = counts.first()
    log.info("mention graph: %s nodes, %s edges", row["nodes"], row["edges"])
    und = G.undirected_edges(graph).cache()
    # PageRank and Louvain are independent iterative jobs; submitting them from two threads lets
    # the scheduler overlap their many small stages.
    with ThreadPoolExecutor(max_workers=2) as pool:
        ranks_future = pool.submit(G.pagerank, graph, alpha)
        membership = G.louvain(und, seed=seed)
        ranks = ranks_future.result()
    top = G.top_ranked(ranks, top_n)
    communities = G.label_communities(membership)
    n_comm = communities.select("community").distinct().count()
    q = G.modularity(und, membership)
    log.info("communities: %s, modularity %.6f", n_comm, q)
    if out_dir:
        write_csv(top, f"{out_dir}/top_pagerank")
    return NetworkReport(counts, ranks, top.select("user", "pagerank"), communities, n_comm, q)


def community_report(posts: DataFrame, alpha: float = 0.85, seed: int = 42) -> DataFrame:
    """Every user of the mention graph with their community, their rank by PageRank in it, and what its members post.

    Columns: user, community, rank (from 1), pagerank, size (members), posts and mean_sentiment of all members' posts.
    Ranks come from one sort of all users by community and PageRank, so no community has to fit in a task.
    """
    graph = materialize(G.collapse_edges(G.mention_edges(posts)), "mention-graph")
    with ThreadPoolExecutor(max_workers=2) as pool:
        ranks = pool.submit(G.pagerank, graph, alpha)
        members = G.label_communities(G.louvain(materialize(G.undirected_edges(graph), "undirected"), seed=seed))
        members = members.join(ranks.result(), "user").withColumn("_falling", -F.col("pagerank"))
    placed = dense_index(members, ["community", "_falling", "user"], "_place")

    written = (posts.groupBy(F.coalesce("author", F.lit(G.UNKNOWN_AUTHOR)).alias("user"))
               .agg(F.count(F.lit(1)).alias("posts"), F.count("sent_compound").alias("scored"), F.sum("sent_compound").alias("total")))
    none = F.lit(0).cast("bigint")
    totals = placed.join(written, "user", "left").groupBy("community").agg(
        F.min("_place").alias("_first"), F.count(F.lit(1)).alias("size"), F.coalesce(F.sum("posts"), none).alias("posts"),
        F.try_divide(F.sum("total"), F.sum("scored")).alias("mean_sentiment"))
    return placed.join(totals, "community").select(
        "user", "community", (F.col("_place") - F.col("_first") + 1).cast("int").alias("rank"), "pagerank", "size", "posts", "mean_sentiment")
