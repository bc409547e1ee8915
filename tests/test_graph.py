"""Co-posting graph on hand-made posts, a long chain, a hot thread and random graphs."""

import itertools
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from threadlens.operators import graph as g
from threadlens.plans import graph as plans
from threadlens.sources.storage import checkpoint_root

POSTS = [
    ("t1", "ann", "GPU gpu"), ("t1", "ann", "the, fan"), ("t1", "bob", "gpu!"), ("t1", "cy", "fan"),
    ("t2", "cy", "co-op"), ("t2", "dee", "the a coop"), ("t3", "eve", "mouse"), ("t3", "fay", "Mouse pad"),
    ("t4", "gus", ""), ("t4", None, "dropped"),
]
SCHEMA = "topic string, author string, content string"


@pytest.fixture()
def posts(spark):
    return spark.createDataFrame(POSTS, SCHEMA)


def test_summary(posts):
    row = g.graph_summary(posts).first()
    assert (row.authors, row.pairs, row.edges) == (7, 17, 12)
    assert g.coposting_pairs(posts).count() == 17
    assert g.author_edges(posts).count() == 12


def test_communities_and_triangles(posts):
    graph = g.author_graph(posts)
    comps = {r.author: r.community for r in g.connected_components(graph).collect()}
    assert comps == {"ann": "ann", "bob": "ann", "cy": "ann", "dee": "ann",
                     "eve": "eve", "fay": "eve", "gus": "gus"}
    sizes = {r.community: r["count"] for r in g.community_sizes(g.connected_components(graph)).collect()}
    assert sizes == {"ann": 4, "eve": 2, "gus": 1}
    tri = {r.author: r.triangles for r in g.triangle_counts(graph).collect()}
    assert tri == {"ann": 1, "bob": 1, "cy": 1, "dee": 0, "eve": 0, "fay": 0, "gus": 0}
    prof = g.author_profiles(g.triangle_counts(graph), g.connected_components(graph))
    avg = {r.community: r.avg_triangles for r in g.community_avg_triangles(prof).collect()}
    assert avg == {"ann": 0.75, "eve": 0.0, "gus": 0.0}


def test_author_ids_dense_in_name_order(posts):
    ids = g.author_ids(posts).orderBy("author").collect()
    assert [r.id for r in ids] == list(range(7))
    assert [r.author for r in ids] == sorted(r.author for r in ids)


def test_long_chain_converges(spark):
    # thread i is shared by authors i and i+1: one component, a path of 300 authors
    rows = [(f"t{i}", f"a{i:04d}", "x") for i in range(300)] + [(f"t{i}", f"a{i + 1:04d}", "x") for i in range(300)]
    graph = g.author_graph(spark.createDataFrame(rows, SCHEMA), with_edges=False)
    comps = g.connected_components(graph)
    assert comps.select("community").distinct().collect()[0].community == "a0000"
    assert comps.count() == 301


def test_hot_thread_is_split_and_exact(spark):
    # one thread with 1,500 authors (three salt buckets) plus a small one
    rows = [("hot", f"u{i}", "x") for i in range(1500)] + [("cold", "u1", "y"), ("cold", "z", "y")]
    posts = spark.createDataFrame(rows, SCHEMA)
    row = g.graph_summary(posts).first()
    v = 1501
    e = 1500 * 1499 // 2 + 1  # the clique plus the (u1, z) edge
    assert (row.authors, row.pairs, row.edges) == (v, 2 * e + v, e + v)


def _brute(rows):
    members = {}
    for t, a, c in rows:
        if t is None or a is None or c is None:
            continue
        members.setdefault(t, set()).add(a)
    adj = {a: set() for ms in members.values() for a in ms}
    for ms in members.values():
        for a, b in itertools.permutations(ms, 2):
            adj[a].add(b)
    comp = {}
    for a in sorted(adj):
        if a in comp:
            continue
        stack, seen = [a], {a}
        while stack:
            x = stack.pop()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        for x in seen:
            comp[x] = min(seen)
    tri = {a: sum(1 for b, c in itertools.combinations(sorted(adj[a]), 2) if c in adj[b]) for a in adj}
    return comp, tri


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    authors = [f"p{i}" for i in range(40)] + ["P1", "p1 "]
    rows = [(f"t{rnd.randrange(25)}", rnd.choice(authors), "c") for _ in range(120)]
    rows += [(None, "p3", "c"), ("t1", "p4", None)]
    comp, tri = _brute(rows)
    graph = g.author_graph(spark.createDataFrame(rows, SCHEMA))
    assert {r.author: r.community for r in g.connected_components(graph).collect()} == comp
    assert {r.author: r.triangles for r in g.triangle_counts(graph).collect()} == tri


def test_results_do_not_depend_on_partitioning(spark, posts):
    a = g.author_edges(posts).collect()
    b = g.author_edges(posts.repartition(5, F.rand(7))).collect()
    assert sorted(a) == sorted(b)


def test_split_groups_give_exact_triangles(spark, monkeypatch):
    # a 40-author thread and a few overlapping ones, with groups split into chunks of 8
    monkeypatch.setattr(g, "PAIR_CHUNK", 8)
    rows = [("big", f"m{i:02d}", "c") for i in range(40)]
    rows += [("s1", "m01", "c"), ("s1", "x", "c"), ("s2", "x", "c"), ("s2", "m02", "c"), ("s3", "y", "c")]
    comp, tri = _brute(rows)
    graph = g.author_graph(spark.createDataFrame(rows, SCHEMA))
    assert {r.author: r.triangles for r in g.triangle_counts(graph).collect()} == tri
    assert {r.author: r.community for r in g.connected_components(graph).collect()} == comp
    assert g.graph_summary(spark.createDataFrame(rows, SCHEMA)).first().edges == 40 * 39 // 2 + 2 + 42


def test_influence_matches_the_exact_solution(spark):
    rnd = random.Random(3)
    rows = [(f"t{rnd.randrange(40)}", f"u{rnd.randrange(60)}", "x") for _ in range(90)]
    rows += [("alone1", "solo", "x"), ("alone2", "single", "x"), ("pair", "p", "x"), ("pair", "q", "x"), ("pair", "p", "x")]
    found = g.author_influence(g.author_graph(spark.createDataFrame(rows, SCHEMA), with_stars=False)).toPandas()
    names = sorted({a for _, a, _ in rows})
    near = np.array([[a != b and bool({t for t, x, _ in rows if x == a} & {t for t, x, _ in rows if x == b})
                      for b in names] for a in names], float)
    degree, n = near.sum(1), len(names)
    # Column b holds what author b hands to each neighbour, or to everyone when there is none.
    flow = np.where(degree > 0, near / np.maximum(degree, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))
    found = found.set_index("author").loc[names]
    assert found.neighbours.tolist() == degree.tolist()
    assert np.allclose(found.influence, exact, rtol=1e-3) and abs(found.influence.sum() - 1) < 1e-3
    nobody = g.author_graph(spark.createDataFrame([], SCHEMA), with_stars=False)
    assert g.author_influence(nobody).count() == 0


def test_influence_needs_no_edges(spark):
    rows = [("t1", "a", "x"), ("t1", "b", "x"), ("t2", "alone", "x")]
    graph = g.author_graph(spark.createDataFrame(rows, SCHEMA), with_edges=False, with_stars=False)
    found = {r["author"]: (r["neighbours"], round(r["influence"], 3)) for r in g.author_influence(graph).collect()}
    # Alone: x = 0.05 + 0.85 x / 3; the others share the rest.
    assert found == {"alone": (0, 0.07), "a": (1, 0.465), "b": (1, 0.465)}


def test_community_analysis_writes_its_edges_once(spark, scratch):
    rows = [("t", "a", "x"), ("t", "b", "x"), ("u", "b", "x"), ("u", "c", "x")]
    spark.createDataFrame(rows, "topic string, author string, content string").write.parquet(f"{scratch}/scraped_posts.parquet")

    def stored():
        return set(Path(checkpoint_root(spark).removeprefix("file:")).glob("threadlens/graph-edges-*"))

    before = stored()
    assert plans.community_analysis(spark, scratch, f"{scratch}/out").count() == 3
    assert spark.read.parquet(f"{scratch}/out/edges").count() == 2
    assert stored() == before
