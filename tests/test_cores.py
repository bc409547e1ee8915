"""Core numbers against plain peeling."""

import random

from threadlens.operators import cores, graph


def peeled(near):
    """Core numbers by taking away the author with the fewest remaining neighbours again and again."""
    near, core, k = {a: set(n) for a, n in near.items()}, {}, 0
    while near:
        a = min(near, key=lambda x: len(near[x]))
        k = max(k, len(near[a]))
        core[a] = k
        for b in near.pop(a):
            near[b].discard(a)
    return core


def test_cores_match_peeling(spark):
    rng = random.Random(6)
    topics = [[f"a{int(rng.paretovariate(0.7)) % 70}" for _ in range(rng.randint(1, 5))] for _ in range(120)]
    topics += [[f"chain{i}", f"chain{i + 1}"] for i in range(15)] + [["alone"], [f"all{i}" for i in range(9)]]
    rows = [(f"t{i}", author, "x") for i, members in enumerate(topics) for author in members]
    posts = spark.createDataFrame(rows, "topic string, author string, content string")
    near = {a: set() for _, a, _ in rows}
    for members in topics:
        for a in members:
            near[a] |= set(members) - {a}
    found = {r["author"]: r["core"] for r in cores.author_cores(graph.author_graph(posts, with_stars=False)).collect()}
    assert found == peeled(near)
    assert found["alone"] == 0 and found["all3"] == 8
    assert cores.author_cores(graph.author_graph(posts.limit(0), with_stars=False)).count() == 0


def test_cores_need_no_edges(spark):
    topics = {"t1": "abcd", "t2": "de", "t3": "f"}
    posts = spark.createDataFrame([(t, a, "x") for t, names in topics.items() for a in names], "topic string, author string, content string")
    found = cores.author_cores(graph.author_graph(posts, with_edges=False, with_stars=False)).collect()
    assert {r["author"]: r["core"] for r in found} == {"a": 3, "b": 3, "c": 3, "d": 3, "e": 1, "f": 0}
