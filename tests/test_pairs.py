"""Links and triangles of authors who share threads, against plain sets."""

import itertools
import random

import numpy as np
import pyarrow as pa

from threadlens.operators import graph as g
from threadlens.operators import pairs

SCHEMA = "topic string, author string, content string"


def made_posts(spark):
    """Posts whose authors overlap in many threads, and the neighbours of every author."""
    rng = random.Random(4)
    threads = [{f"a{int(rng.paretovariate(0.6)) % 60}" for _ in range(rng.randint(1, 7))} for _ in range(90)]
    near = {a: set() for t in threads for a in t}
    for t in threads:
        for a in t:
            near[a] |= t - {a}
    return spark.createDataFrame([(f"t{i}", a, "x") for i, t in enumerate(threads) for a in t], SCHEMA), near


def final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def without_shuffle(df):
    """Whether rows stay where Python made them."""
    return "Exchange" not in final_plan(df).split("FlatMapGroupsInArrow")[0]


def test_edges_are_distinct_without_a_shuffle_of_pairs(spark, monkeypatch):
    monkeypatch.setattr(g, "PAIR_CHUNK", 5)
    posts, near = made_posts(spark)
    edges = g.author_edges(posts)
    expected = {(a, b) for a in near for b in near[a] | {a} if a <= b}
    assert sorted(map(tuple, edges.collect())) == sorted(expected)
    assert without_shuffle(edges)


def test_ordered_pairs_come_from_one_pass_over_the_edges(spark):
    posts, near = made_posts(spark)
    found = g.coposting_pairs(posts)
    assert sorted(map(tuple, found.collect())) == sorted((a, b) for a in near for b in near[a] | {a})
    assert without_shuffle(found)
    assert final_plan(found).count("FlatMapGroupsInArrow") == 1


def test_pairs_of_one_order_lie_together(spark):
    posts, _ = made_posts(spark)
    found = [tuple(r) for r in g.coposting_pairs(posts).collect()]
    turned = sum(x == y[::-1] for x, y in zip(found, found[1:]) if x[0] != x[1])
    assert turned <= 1


def test_triangles_need_no_edges(spark, monkeypatch):
    monkeypatch.setattr(g, "TRIANGLE_CHUNK", 6)
    posts, near = made_posts(spark)
    graph = g.author_graph(posts, with_edges=False, with_stars=False)
    expected = {a: sum(c in near[b] for b, c in itertools.combinations(near[a], 2)) for a in near}
    assert {r["author"]: r["triangles"] for r in g.triangle_counts(graph).collect()} == expected


def test_triangles_get_few_packed_rows(spark):
    members = spark.range(3000).selectExpr("id div 3 as key", "id % 500 as author")
    assert pairs._corners(members, 3, 2).count() == 3 * 3 * 2 ** 2


def test_an_authors_threads_stay_together(monkeypatch):
    monkeypatch.setattr(pairs, "PAIRS_AT_ONCE", 3)
    threads = np.array([0, 0, 0, 1, 1, 1, 2, 2])
    authors = np.array([0, 1, 2, 0, 1, 2, 0, 3])
    side = (threads, authors, pa.array(range(4)))
    found = [(int(a), int(b)) for left, right in pairs._links(side, side) for a, b in zip(left, right)]
    trio = {(a, b) for a in range(3) for b in range(3)}
    assert found == sorted(trio | {(0, 3), (3, 0), (3, 3)})


def test_memberships_are_sent_no_more_often_when_authors_grow():
    assert pairs.part_count(300_000, g.PAIR_CHUNK) == pairs.part_count(2_000_000, g.PAIR_CHUNK) == 16
