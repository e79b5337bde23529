"""Mention-graph analytics: edges, counts, PageRank, degree centrality and Louvain communities.

Every algorithm is an iterated DataFrame job. The edge tables are hash-partitioned on their
source once and cached; the per-round state (ranks, community assignments) is checkpointed to the
shared checkpoint folder so lineage stays one round long and a lost executor only recomputes one
round. Hubs (heavily mentioned users) are handled by partial aggregation before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.patterns import MENTION
from feedlens.functions.text import extract_mentions
from feedlens.operators.indexing import dense_index
from feedlens.session import checkpoint_root, materialize

AUTHOR_CANDIDATES = ("author_id", "author")
UNKNOWN_AUTHOR = "unknown"


def mention_edges(posts: DataFrame, text_col: str = "text", pattern: str = MENTION,
                  author_candidates: tuple[str, ...] = AUTHOR_CANDIDATES) -> DataFrame:
    """(src, dst): one edge per mention, from the post's author to the mentioned name.

    The author column is the first of ``author_candidates`` that exists; a null author (or no
    author column) is 'unknown'.
    """
    author = next((c for c in author_candidates if c in posts.columns), None)
    src = F.coalesce(F.col(author).cast("string"), F.lit(UNKNOWN_AUTHOR)) if author else F.lit(UNKNOWN_AUTHOR)
    return posts.select(src.alias("src"), F.explode(extract_mentions(text_col, pattern)).alias("dst"))


def collapse_edges(edges: DataFrame) -> DataFrame:
    """The simple directed graph: each distinct (src, dst) once, self-loops kept."""
    return edges.select("src", "dst").distinct()


def graph_nodes(graph: DataFrame) -> DataFrame:
    """(user): the distinct edge endpoints."""
    return graph.select(F.explode(F.array("src", "dst")).alias("user")).distinct()


def graph_counts(graph: DataFrame) -> DataFrame:
    """One row: nodes, edges (distinct directed pairs) and self_loops of a collapsed graph."""
    ends = graph.select("src", "dst", F.explode(F.array("src", "dst")).alias("user"))
    return ends.agg(
        F.count_distinct("user").alias("nodes"),
        F.count_distinct("src", "dst").alias("edges"),
        F.count_distinct(F.when(F.col("src") == F.col("dst"), F.col("src"))).alias("self_loops"),
    )


def degree_centrality(graph: DataFrame) -> DataFrame:
    """(user, centrality) = (in-degree + out-degree) / (n - 1); a self-loop counts twice; n = 1 scores 1."""
    degrees = (graph.select(F.explode(F.array("src", "dst")).alias("user"))
               .groupBy("user").agg(F.count(F.lit(1)).alias("degree")))
    n = degrees.count()
    if n <= 1:
        return degrees.select("user", F.lit(1.0).alias("centrality"))
    return degrees.select("user", (F.col("degree") / F.lit(float(n - 1))).alias("centrality"))


def undirected_edges(graph: DataFrame) -> DataFrame:
    """(u, v): one row per unordered pair joined in either direction, u <= v in code-point order."""
    return graph.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).distinct()


def pagerank(graph: DataFrame, alpha: float = 0.85, tol: float = 1e-9, max_iter: int = 500, rounds_per_job: int = 5,
             most_links: int = 100_000) -> DataFrame:
    """(user, pagerank) of a collapsed directed graph; ranks are positive and sum to 1.

    Ranks satisfy r(v) = alpha * (sum over u->v of r(u)/out(u)) + c, where c is the same for all users and holds what
    users without out-edges give to everyone. So r is y scaled to a sum of 1, with y(v) = 1 + alpha * (sum over u->v of
    y(u)/out(u)). A round is one join of the edges, which stay partitioned by their source, with the last table and one
    partially summed shuffle to the destinations; several rounds make one job. Ranks are never broadcast, as every round
    would send them through the driver.

    From y = 1 the sums only rise, and a round adds at most alpha times what the round before added. That bounds what
    is still missing; the iteration stops when it is below ``tol`` of the sum, and raises an error if ``max_iter`` rounds
    don't get there. The edges of a user with more than ``most_links`` (or a thousandth of all) are dealt to several
    tasks, so there are never more than a thousand such users.
    """
    spark = graph.sparkSession
    checkpoint_root(spark)
    nodes = materialize(graph_nodes(graph), "nodes")
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "user string, pagerank double")
    out_deg = materialize(graph.groupBy("src").agg(F.count(F.lit(1)).alias("out")), "out-degrees")
    most_links = max(most_links, (out_deg.agg(F.sum("out")).first()[0] or 0) // 1000)
    parts = F.ceil(F.col("out") / most_links).cast("int")
    links = (graph.join(out_deg, "src").select("src", "dst", (F.lit(alpha) / F.col("out")).alias("share"),
                                               F.pmod(F.xxhash64("dst"), parts).cast("int").alias("part"))
             .repartition("src", "part").sortWithinPartitions("src", "part").checkpoint())
    hubs = out_deg.where(F.col("out") > most_links).select(F.col("src").alias("user"), parts.alias("parts"))
    has_hubs = not hubs.isEmpty()

    inflow, total = spark.createDataFrame([], "user string, inflow double"), 0.0
    for _ in range(0, max_iter, rounds_per_job):
        for _ in range(rounds_per_job):
            if has_hubs:
                every = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
                sources = inflow.join(F.broadcast(hubs), "user", "left").select(F.col("user").alias("src"), "inflow", every.alias("part"))
            else:
                sources = inflow.select(F.col("user").alias("src"), "inflow", F.lit(0).alias("part"))
            inflow = (links.join(sources.hint("merge"), ["src", "part"], "left").groupBy(F.col("dst").alias("user"))
                      .agg(F.sum((1 + F.coalesce("inflow", F.lit(0.0))) * F.col("share")).alias("inflow")))
        inflow = materialize(inflow, "inflow")
        before, total = total, inflow.agg(F.sum("inflow")).first()[0] or 0.0
        left = alpha ** rounds_per_job
        if (total - before) * left / (1 - left) < tol * (n + total):
            break
    else:
        raise RuntimeError(f"ranks still change after {max_iter} rounds")
    return nodes.join(inflow.hint("merge"), "user", "left").select(
        "user", ((1 + F.coalesce("inflow", F.lit(0.0))) / (n + total)).alias("pagerank"))


def top_ranked(ranks: DataFrame, n: int = 20, score: str = "pagerank", key: str = "user") -> DataFrame:
    """The ``n`` highest scores, ties by key ascending."""
    return ranks.orderBy(F.col(score).desc(), F.col(key).asc()).limit(n)


# ---------------------------------------------------------------- Louvain

#: A level ends after ``LEAST_ROUNDS`` rounds when less than this share of its nodes can still gain.
FEW_MOVES, LEAST_ROUNDS = 0.02, 5

def _save(df: DataFrame) -> DataFrame:
    return materialize(df, "louvain")


def _level_tables(und: DataFrame):
    """Level-0 tables of an undirected simple graph with unit weights."""
    loops = und.where(F.col("u") == F.col("v")).groupBy(F.col("u").alias("node")).agg(
        F.count(F.lit(1)).cast("double").alias("selfw"))
    links = und.where(F.col("u") != F.col("v")).select(F.col("u").alias("a"), F.col("v").alias("b"),
                                                       F.lit(1.0).alias("w"))
    adj = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "w"))
    nodes = und.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return nodes, loops, adj


def _node_table(nodes: DataFrame, loops: DataFrame, adj: DataFrame) -> DataFrame:
    """(node, selfw, k): internal weight and degree (a self-loop counts twice in the degree)."""
    strength = adj.groupBy(F.col("a").alias("node")).agg(F.sum("w").alias("s"))
    return (nodes.join(loops, "node", "left").join(strength, "node", "left")
            .select("node", F.coalesce("selfw", F.lit(0.0)).alias("selfw"),
                    (F.coalesce("s", F.lit(0.0)) + 2 * F.coalesce("selfw", F.lit(0.0))).alias("k")))


def _best_moves(comm: DataFrame, adj: DataFrame, m: float, eps: float) -> DataFrame:
    """(node, k, source, target, gain): for every node, its best move to a neighbouring community that gains more than ``eps``.

    gain = (links to target - links to source) / m - k * (D_target - D_source + k) / (2 m^2), D being a community's degree.
    """
    placed = comm.join(comm.groupBy("c").agg(F.sum("k").alias("d")).hint("merge"), "c")
    near = (adj.join(placed.select(F.col("node").alias("b"), F.col("c").alias("target"), F.col("d").alias("d_target")).hint("merge"), "b")
            .groupBy(F.col("a").alias("node"), "target", "d_target").agg(F.sum("w").alias("links")))
    worth = F.col("links") / m - F.col("k") * F.col("d_target") / (2.0 * m * m)
    other = F.col("target") != F.col("source")
    best = (near.join(placed.select("node", "k", F.col("c").alias("source"), F.col("d").alias("d_source")).hint("merge"), "node")
            .groupBy("node", "k", "source", "d_source")
            .agg(F.coalesce(F.max(F.when(~other, F.col("links"))), F.lit(0.0)).alias("kept"),
                 F.min(F.when(other, F.struct((-worth).alias("loss"), "target"))).alias("best")))
    gain = -F.col("best.loss") - F.col("kept") / m + F.col("k") * (F.col("d_source") - F.col("k")) / (2.0 * m * m)
    return best.select("node", "k", "source", F.col("best.target").alias("target"), gain.alias("gain")).where(F.col("gain") > eps)


def _joint_moves(moves: DataFrame, m: float, seed: int) -> DataFrame:
    """(node, target): a part of the moves whose combined modularity gain is positive.

    Moves are ordered by gain per degree, in bands that a hash divides further, as many moves can gain the same. The first
    move from or to a community decides whether it is left or joined in this round, never both, so no move takes away
    links that another one counts on. Two moves with the same source or the same target still cost k_i * k_j / (2 m^2)
    together. A move is kept if the moves before it and in its band cost it less than half its gain at its target, and as
    much at its source. The first move of all is always kept. Only sums by community and band are needed, so a community
    that many nodes want to join or leave is never gathered into one task.
    """
    rate = F.col("gain") / F.col("k")
    band = 64 * F.floor(2 * F.log2(rate)) + F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(64))
    kept = moves.select("node", "k", "source", "target", rate.alias("rate"), band.alias("band"), F.struct((-band).alias("band"), "node").alias("key"))
    ends = kept.select("key", F.explode(F.create_map("target", F.lit(True), "source", F.lit(False))).alias("c", "joined"))
    roles = ends.groupBy("c").agg(F.min_by("joined", "key").alias("joined"))
    kept = kept.join(roles.where("joined").select(F.col("c").alias("target")).hint("merge"), "target")
    kept = kept.join(roles.where("NOT joined").select(F.col("c").alias("source")).hint("merge"), "source")
    kept = chosen = _save(kept)
    for side in ("source", "target"):
        before = Window.partitionBy(side).orderBy(F.desc("band"))
        bands = kept.groupBy(side, "band").agg(F.sum("k").alias("load"), F.min("key").alias("first"))
        bands = bands.select(side, "band", F.sum("load").over(before).alias("load"), F.min("first").over(before).alias("first"))
        chosen = chosen.join(bands.hint("merge"), [side, "band"]).where(
            (F.col("key") == F.col("first")) | (F.col("rate") > (F.col("load") - F.col("k")) / (m * m))).drop("load", "first")
    return chosen.select("node", "target")


def louvain(und: DataFrame, eps: float = 1e-7, seed: int = 42, max_levels: int = 50,
            max_rounds: int = 1000) -> DataFrame:
    """(user, community): multi-level modularity optimisation at resolution 1 (Blondel et al., 2008).

    ``und`` holds undirected unit-weight edges (u, v). Each round every node proposes its best
    positive-gain move; a part with provably positive combined gain moves at once (see
    :func:`_joint_moves`). Then the communities are contracted into nodes and the process repeats, until
    no node of a level can gain more than ``eps``. A level with few nodes left to move (``FEW_MOVES``) is
    contracted too: the next ones make up for these moves in fewer rounds. More than ``max_levels``, or
    ``max_rounds`` in a level, raise an error. Labels are community names (a member's id).
    """
    spark = und.sparkSession
    checkpoint_root(spark)
    m = float(und.count())
    nodes, loops, adj = _level_tables(und)
    membership = nodes.select(F.col("node").alias("user"), F.col("node")).transform(_save)
    if m == 0:
        return membership.select("user", F.col("node").alias("community"))
    adj = adj.transform(_save)
    for level in range(max_levels):
        node_tbl = _node_table(nodes, loops, adj).transform(_save)
        few = node_tbl.count() * FEW_MOVES
        comm = node_tbl.select("node", "k", F.col("node").alias("c"))
        for turn in range(max_rounds):
            moves = _best_moves(comm, adj, m, eps).transform(_save)
            wanted = moves.count()
            if not wanted or (turn >= LEAST_ROUNDS and wanted < few):
                break
            chosen = _joint_moves(moves, m, seed + level * max_rounds + turn).hint("merge")
            comm = comm.join(chosen, "node", "left").select("node", "k", F.coalesce("target", "c").alias("c")).transform(_save)
        else:
            raise RuntimeError(f"nodes still change their community after {max_rounds} rounds")
        if not wanted and not turn:
            break
        membership = (membership.join(comm, "node").select("user", F.col("c").alias("node")).transform(_save))
        # Contract: communities become nodes; internal weight turns into a self-loop weight.
        ab = (adj.join(comm.select(F.col("node").alias("a"), F.col("c").alias("ca")), "a")
              .join(comm.select(F.col("node").alias("b"), F.col("c").alias("cb")), "b"))
        inner = (ab.where(F.col("ca") == F.col("cb")).groupBy(F.col("ca").alias("node"))
                 .agg((F.sum("w") / 2).alias("inner")))
        carried = node_tbl.join(comm, "node").groupBy(F.col("c").alias("node")).agg(F.sum("selfw").alias("own"))
        loops = (carried.join(inner, "node", "left")
                 .select("node", (F.col("own") + F.coalesce("inner", F.lit(0.0))).alias("selfw")).transform(_save))
        adj = (ab.where(F.col("ca") != F.col("cb")).groupBy(F.col("ca").alias("a"), F.col("cb").alias("b"))
               .agg(F.sum("w").alias("w")).transform(_save))
        nodes = comm.select(F.col("c").alias("node")).distinct().transform(_save)
    else:
        raise RuntimeError(f"communities still merge after {max_levels} levels")
    return membership.select("user", F.col("node").alias("community"))


def modularity(und: DataFrame, membership: DataFrame) -> float:
    """Modularity of a partition of an undirected unit-weight graph (self-loops count twice in degrees)."""
    m = float(und.count())
    if m == 0:
        return 0.0
    lab = membership.select(F.col("user"), F.col("community"))
    e = (und.join(lab.withColumnRenamed("user", "u").withColumnRenamed("community", "cu"), "u")
         .join(lab.withColumnRenamed("user", "v").withColumnRenamed("community", "cv"), "v"))
    internal = e.where(F.col("cu") == F.col("cv")).groupBy(F.col("cu").alias("community")).agg(
        F.count(F.lit(1)).alias("L"))
    deg = (und.select(F.explode(F.array("u", "v")).alias("user")).groupBy("user").agg(F.count(F.lit(1)).alias("k"))
           .join(lab, "user").groupBy("community").agg(F.sum("k").alias("D")))
    q = (deg.join(internal, "community", "left")
         .agg(F.sum(F.coalesce("L", F.lit(0)) / m - F.pow(F.col("D") / (2 * m), 2))).first()[0])
    return float(q or 0.0)


def community_index(membership: DataFrame) -> DataFrame:
    """(community, size, first_user): communities numbered 0..k-1 by their smallest member name."""
    summary = membership.groupBy("community").agg(F.count(F.lit(1)).alias("size"),
                                                  F.min("user").alias("first_user"))
    return dense_index(summary, ["first_user"], "index")


def label_communities(membership: DataFrame) -> DataFrame:
    """(user, community): every node with its dense community index."""
    idx = community_index(membership).select("community", F.col("index").alias("cidx"))
    return membership.join(idx, "community").select("user", F.col("cidx").alias("community"))
