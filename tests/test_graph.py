"""Mention-graph operators: counts, PageRank against a brute-force solve, Louvain laws."""

from __future__ import annotations


import numpy as np
import pytest

from feedlens.operators import graph as G
from feedlens.plans import queries as Q


def _brute_pagerank(edges, alpha=0.85):
    nodes = sorted({u for e in edges for u in e})
    ix = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _ in edges:
        out[ix[s]] += 1
    x = np.full(n, 1.0 / n)
    for _ in range(3000):
        nx = np.full(n, (1 - alpha) / n) + alpha * x[out == 0].sum() / n
        for s, d in edges:
            nx[ix[d]] += alpha * x[ix[s]] / out[ix[s]]
        if np.abs(nx - x).sum() < 1e-15:
            break
        x = nx
    return {u: x[ix[u]] for u in nodes}


def test_small_graph_counts_rank_and_centrality(spark):
    raw = spark.createDataFrame([("a", "b"), ("a", "b"), ("b", "c"), ("a", "c")], "src string, dst string")
    g = G.collapse_edges(raw)
    c = G.graph_counts(g).first()
    assert (c.nodes, c.edges, c.self_loops) == (3, 3, 0)
    ranks = {r.user: r.pagerank for r in G.pagerank(g).collect()}
    assert ranks == pytest.approx({"a": 0.197580, "b": 0.281551, "c": 0.520869}, abs=1e-6)
    assert {r.user: r.centrality for r in G.degree_centrality(g).collect()} == {"a": 1.0, "b": 1.0, "c": 1.0}


def test_mention_edges_author_fallbacks(spark):
    posts = spark.createDataFrame([(None, "hi @Ann and @ann"), ("None", "@x"), ("bob", None)],
                                  "author string, text string")
    assert sorted(tuple(r) for r in G.mention_edges(posts).collect()) == [
        ("None", "x"), ("unknown", "Ann"), ("unknown", "ann")]
    no_author = spark.createDataFrame([("@z",)], "text string")
    assert [tuple(r) for r in G.mention_edges(no_author).collect()] == [("unknown", "z")]


def test_pagerank_matches_brute_force(spark, sf0001):
    g = Q._graph(spark, sf0001).cache()
    edges = [(r.src, r.dst) for r in g.collect()]
    got = {r.user: r.pagerank for r in G.pagerank(g).collect()}
    want = _brute_pagerank(edges)
    assert set(got) == set(want)
    assert max(abs(got[u] - want[u]) for u in want) < 1e-8
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_split_hubs_give_the_same_ranks(spark):
    edges = [("hub", f"u{i}") for i in range(50)] + [(f"u{i}", "hub") for i in range(0, 50, 3)] + [("u1", "u2"), ("u1", "u1"), ("hub", "hub")]
    got = {r.user: r.pagerank for r in G.pagerank(spark.createDataFrame(edges, "src string, dst string"), most_links=4).collect()}
    assert got == pytest.approx(_brute_pagerank(edges), abs=1e-9)


def test_ranks_are_not_broadcast(spark, capsys):
    G.pagerank(spark.createDataFrame([("a", "b"), ("b", "c")], "src string, dst string")).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_ranks_that_do_not_settle_raise_an_error(spark):
    g = spark.createDataFrame([("a", "b"), ("b", "a")], "src string, dst string")
    with pytest.raises(RuntimeError):
        G.pagerank(g, max_iter=5)


def test_louvain_two_triangles(spark):
    und = spark.createDataFrame([("a", "b"), ("b", "c"), ("a", "c"), ("d", "e"), ("e", "f"), ("d", "f"), ("c", "d")],
                                "u string, v string")
    mem = G.louvain(und)
    labels = {r.user: r.community for r in mem.collect()}
    assert labels["a"] == labels["b"] == labels["c"] != labels["d"] == labels["e"] == labels["f"]
    assert G.modularity(und, mem) == pytest.approx(0.357143, abs=1e-6)


def test_many_nodes_leave_a_hub_in_few_rounds(spark):
    """Pairs that hang on one hub must part from it; one pair a round would take fifty rounds."""
    edges = [("hub", f"n{i:04}") for i in range(400)] + [(f"n{i:04}", f"n{i + 1:04}") for i in range(0, 400, 2)]
    und = spark.createDataFrame(edges, "u string, v string")
    assert G.modularity(und, G.louvain(und, max_rounds=35)) > 0.248


def _modularity(edges, labels):
    m = len(edges)
    deg, inner = {}, {}
    for u, v in edges:
        deg[u] = deg.get(u, 0) + 1
        deg[v] = deg.get(v, 0) + 1
    tot = {}
    for u, k in deg.items():
        tot[labels[u]] = tot.get(labels[u], 0) + k
    for u, v in edges:
        if labels[u] == labels[v]:
            inner[labels[u]] = inner.get(labels[u], 0) + 1
    return sum(inner.get(c, 0) / m - (t / (2 * m)) ** 2 for c, t in tot.items())


def test_louvain_laws_on_mention_graph(spark, sf0001):
    und = G.undirected_edges(Q._graph(spark, sf0001)).cache()
    edges = [(r.u, r.v) for r in und.collect()]
    labels = {r.user: r.community for r in G.louvain(und).collect()}
    nodes = {u for e in edges for u in e}
    assert set(labels) == nodes
    q = _modularity(edges, labels)
    assert q >= _modularity(edges, {u: u for u in nodes}) - 1e-12
    linked = {(labels[u], labels[v]) for u, v in edges if labels[u] != labels[v]}
    for a, b in linked:
        merged = {u: (a if c == b else c) for u, c in labels.items()}
        assert _modularity(edges, merged) - q <= 1e-7
    summary = G.community_index(G.louvain(und)).collect()
    assert sorted(r["index"] for r in summary) == list(range(len(summary)))
    assert sum(r["size"] for r in summary) == len(nodes)


def test_community_report(spark, sf0001):
    from feedlens.plans.network import community_report
    posts = spark.read.parquet(f"{sf0001}/scored_posts.parquet")
    rows = community_report(posts).collect()
    graph = G.collapse_edges(G.mention_edges(posts))
    assert sorted(r.user for r in rows) == sorted(r.user for r in G.graph_nodes(graph).collect())
    assert abs(sum(r.pagerank for r in rows) - 1) < 1e-6
    groups, by_author = {}, {}
    for r in rows:
        groups.setdefault(r.community, []).append(r)
    for p in posts.collect():
        by_author.setdefault(p.author or "unknown", []).append(p.sent_compound)
    for members in groups.values():
        members.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in members] == list(range(1, len(members) + 1))
        assert all(a.pagerank >= b.pagerank for a, b in zip(members, members[1:]))
        written = [s for r in members for s in by_author.get(r.user, [])]
        scores = [s for s in written if s is not None]
        assert {(r["size"], r.posts) for r in members} == {(len(members), len(written))}
        mean = sum(scores) / len(scores) if scores else None
        assert all(r.mean_sentiment is mean is None or abs(r.mean_sentiment - mean) < 1e-9 for r in members)
