"""The author co-posting graph and its analytics.

Vertices are the distinct authors of complete posts (exact strings); two
different authors are adjacent when they posted under the same thread title.

Scale notes.  A thread with m authors creates m(m-1)/2 pairs, so:

* memberships (thread, author) are deduplicated before any join;
* pairs are found, each once, where the memberships of two parts of the authors meet,
  so what is shuffled grows with the memberships and not with the pairs;
* components never need those pairs: each author is linked to the smallest
  author of its thread (a star, linear in memberships) and the stars are merged
  with large-star/small-star rounds, each checkpointed to cut lineage;
* triangles are counted where three parts of the authors meet, with neighbours as rows of
  bits, so neither edges nor open triangles are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.operators.clean import drop_null_posts
from threadlens.operators.neighbours import Neighbours, count_neighbours
from threadlens.operators.numbering import number_rows
from threadlens.operators.pairs import linked_pairs, triangles
from threadlens.sources.storage import ensure_checkpoint_dir, materialize, store_table

# So many authors may be in one of the parts that meet to find pairs.
PAIR_CHUNK = 131_072
# So many authors may be in a part for triangles; the bits between two such parts take 200 MB.
TRIANGLE_CHUNK = 40_960
# Large-star/small-star converges in O(log^2 n) rounds; this bound is generous.
MAX_ROUNDS = 64


def memberships(posts: DataFrame, key: str = "topic") -> DataFrame:
    """Distinct (key, author) of complete posts: who posted under which thread title."""
    return drop_null_posts(posts).select(F.col(key).alias("key"), "author").distinct()


def distinct_authors(posts: DataFrame) -> DataFrame:
    """The case-sensitive set of authors of complete posts."""
    return drop_null_posts(posts).select("author").distinct()


def author_ids(posts: DataFrame, dense: bool = True) -> DataFrame:
    """(author, id): ids unique, non-negative and increasing in binary name order.

    The result is checkpointed, so every later use in the job sees the same ids.
    """
    return number_rows(distinct_authors(posts), ["author"], "id", dense=dense).select("author", "id")


def _numbered_keys(members: DataFrame) -> DataFrame:
    """``members`` with a number, fixed by a stored table, in place of each key."""
    keys = store_table(
        members.select("key").distinct().withColumn("number", F.monotonically_increasing_id()), "graph-keys")
    return members.join(keys, "key").select(F.col("number").alias("key"), "author")


def _linked(members: DataFrame, both: bool = False) -> DataFrame:
    """(a, b) for every two authors of a common key, once or in both orders, and each author with itself once."""
    return linked_pairs(members, members.select("author").distinct().count(), PAIR_CHUNK, both)


def _stored_members(posts: DataFrame, key: str) -> DataFrame:
    return store_table(_numbered_keys(memberships(posts, key).transform(materialize)), "graph-members")


def author_edges(posts: DataFrame, key: str = "topic") -> DataFrame:
    """Undirected edges (author_lo <= author_hi), each once, plus one self-loop per author."""
    return _linked(_stored_members(posts, key)).select(
        F.least("a", "b").alias("author_lo"), F.greatest("a", "b").alias("author_hi"))


def coposting_pairs(posts: DataFrame, key: str = "topic") -> DataFrame:
    """Ordered pairs (src_author, dst_author) sharing a thread, self-pairs included: 2E + V rows."""
    return _linked(_stored_members(posts, key), both=True).toDF("src_author", "dst_author")


def graph_summary(posts: DataFrame, key: str = "topic") -> DataFrame:
    """One row: authors V, ordered pairs 2E + V and undirected edges with self-loops E + V."""
    edges = author_edges(posts, key)
    stats = edges.agg(
        F.count_if(F.col("author_lo") == F.col("author_hi")).alias("authors"),
        F.count_if(F.col("author_lo") != F.col("author_hi")).alias("e"),
    )
    return stats.select(
        "authors",
        (F.col("e") * 2 + F.col("authors")).alias("pairs"),
        (F.col("e") + F.col("authors")).alias("edges"),
    )


@dataclass
class AuthorGraph:
    """Vertices (id, author), who posted where (key, id) and simple undirected edges (src < dst)."""

    vertices: DataFrame
    members: DataFrame
    edges: DataFrame
    stars: DataFrame


def member_edges(members: DataFrame) -> DataFrame:
    """(src, dst): the simple undirected edges, ``src < dst``, between the ids of ``members`` (key, id)."""
    return _linked(members.select("key", F.col("id").alias("author"))).where(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))


def author_graph(
    posts: DataFrame, key: str = "topic", with_edges: bool = True, with_stars: bool = True
) -> AuthorGraph:
    """Build and materialise the id-encoded graph once for reuse by several analytics.

    ``stars`` links every author to the smallest author of each of its threads and
    is all that connectivity needs; ``edges`` (all pairs) is built only on request.
    """
    ensure_checkpoint_dir(posts.sparkSession)
    members = memberships(posts, key).transform(materialize)
    # Unique ids fixed by the checkpoint; labels never depend on their order.
    vertices = (
        members.select("author").distinct()
        .select(F.monotonically_increasing_id().alias("id"), "author")
        .transform(materialize)
    )
    encoded = store_table(_numbered_keys(members).join(vertices, "author").select("key", "id"), "graph-members")
    stars = None
    if with_stars:
        smallest = encoded.groupBy("key").agg(F.min("id").alias("root")).transform(materialize)
        stars = (
            encoded.join(smallest, "key")
            .where(F.col("id") != F.col("root"))
            .select(F.col("id").alias("src"), F.col("root").alias("dst"))
            .distinct()
            .transform(materialize)
        )
    edges = None
    if with_edges:
        edges = store_table(member_edges(encoded), "graph-edges")
    return AuthorGraph(vertices=vertices, members=encoded, edges=edges, stars=stars)


def _is_star_forest(links: DataFrame) -> bool:
    """True when every vertex has one parent and no parent has a parent.

    That is the state large-star/small-star converges to: each component is a
    star around its smallest vertex.
    """
    several = links.groupBy("src").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    if not several.isEmpty():
        return False
    parents = links.select(F.col("dst").alias("src")).distinct()
    return links.join(parents, "src", "left_semi").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )
    mins = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return (
        both.where(F.col("v") > F.col("u"))
        .join(mins, "u")
        .select(F.col("v").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # every edge is stored as (larger, smaller)
    mins = edges.groupBy("src").agg(F.min("dst").alias("m"))
    moved = (
        edges.join(mins, "src")
        .where(F.col("dst") != F.col("m"))
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    )
    return moved.unionByName(mins.select("src", F.col("m").alias("dst"))).distinct()


def component_ids(vertices: DataFrame, links: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(id, component): each vertex with the smallest vertex id of its component.

    Large-star/small-star (Kiveris et al., SoCC 2014) on (src, dst) links with
    ``src > dst``; each round is checkpointed, and the loop stops as soon as the
    links form stars around each component's smallest vertex.
    """
    ensure_checkpoint_dir(vertices.sparkSession)
    current = links.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).where(F.col("src") != F.col("dst")).distinct().transform(materialize)
    for _ in range(max_rounds):
        if _is_star_forest(current):
            break
        current = _small_star(_large_star(current)).transform(materialize)
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    parent = current.groupBy("src").agg(F.min("dst").alias("component"))
    return (
        vertices.join(parent, vertices["id"] == parent["src"], "left")
        .select("id", F.coalesce("component", "id").alias("component"))
    )


def connected_components(graph: AuthorGraph) -> DataFrame:
    """(id, author, community): community is the smallest author name of the component.

    Names compare in binary (UTF-8 byte) order, as Spark orders strings.
    """
    named = component_ids(graph.vertices, graph.stars).join(graph.vertices, "id")
    labels = named.groupBy("component").agg(F.min("author").alias("community"))
    return named.join(labels, "component").select("id", "author", "community")


def triangle_counts(graph: AuthorGraph) -> DataFrame:
    """(id, author, triangles): triangles through each author; 0 where there are none."""
    members = graph.members.select("key", F.col("id").alias("author"))
    corners = triangles(members, graph.vertices.count(), TRIANGLE_CHUNK).withColumnRenamed("author", "id")
    return graph.vertices.join(corners, "id", "left").select(
        "id", "author", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )


def community_sizes(components: DataFrame) -> DataFrame:
    """(community, count): members per community, largest first."""
    return components.groupBy("community").agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.col("count").desc(), F.col("community")
    )


def author_profiles(triangles: DataFrame, components: DataFrame) -> DataFrame:
    """(id, author, community, triangles) on one row per author."""
    return triangles.join(components.select("id", "community"), "id").select(
        "id", "author", "community", "triangles"
    )


def community_avg_triangles(profiles: DataFrame) -> DataFrame:
    """(community, avg_triangles): mean over all members, highest first."""
    return profiles.groupBy("community").agg(
        F.avg(F.col("triangles").cast("double")).alias("avg_triangles")
    ).orderBy(F.col("avg_triangles").desc(), F.col("community"))


def author_neighbours(graph: AuthorGraph) -> Neighbours:
    """The links of the graph for rounds over the neighbours of every author; needs no ``edges``."""
    return Neighbours(graph.members.select("key", F.col("id").alias("author")), graph.vertices.count(), PAIR_CHUNK)


def author_influence(graph: AuthorGraph, damping: float = 0.85, error: float = 5e-4) -> DataFrame:
    """(author, neighbours, influence): PageRank over the undirected edges; the values sum to 1.

    Authors without neighbours spread their weight over everyone, which only raises the
    base value that each author starts from, so the rounds need no global sum. When no
    value moves by more than ``error`` times that base, every value is within ``error``
    of the exact one, relatively.
    """
    near = author_neighbours(graph)

    # Rounds reckon in units of the base. Equal values give every component its final total at once; only
    # their spread within it is left.
    def start(zeros: np.ndarray, n: np.ndarray | None) -> tuple[np.ndarray, float]:
        n = zeros if n is None else n
        return np.concatenate([np.where(n > 0, 1 / (1 - damping), 1.0), n]), np.count_nonzero(n)

    def share(own: np.ndarray, far: np.ndarray, mine: np.ndarray, theirs: np.ndarray) -> np.ndarray:
        influence, neighbours = theirs.reshape(2, -1)
        return np.bincount(own, (influence / np.maximum(neighbours, 1))[far], len(mine) // 2)

    def step(old: np.ndarray, received: np.ndarray | None) -> tuple[np.ndarray, float]:
        influence, neighbours = old.reshape(2, -1)
        new = 1 + damping * (0 * influence if received is None else received)
        return np.concatenate([new, neighbours]), np.abs(new - influence).max()

    current = near.next(near.start(), count_neighbours, start)
    size, linked = graph.vertices.count(), current.agg(F.sum("change")).first()[0]
    moved = bool(linked)
    while moved:
        current = near.next(current, share, step)
        moved = current.agg(F.max("change")).first()[0] > error
    near.close()
    base = (1 - damping) / (size - damping * (size - linked)) if size else 0.0
    found = near.by_author(current, "influence", "neighbours").withColumnRenamed("author", "id")
    return graph.vertices.join(found, "id").select(
        "author", F.col("neighbours").cast("bigint").alias("neighbours"), (F.col("influence") * base).alias("influence"))


def topic_author_counts(posts: DataFrame, key: str = "topic") -> DataFrame:
    """Per thread title: posts, distinct authors and the pairs they create.

    Two-level aggregation: (key, author) first, then key, so both levels combine
    partially on the map side and a hot thread never ships its raw rows.
    """
    per_author = drop_null_posts(posts).groupBy(F.col(key).alias("topic"), "author").agg(
        F.count(F.lit(1)).alias("posts")
    )
    return per_author.groupBy("topic").agg(
        F.sum("posts").alias("posts"), F.count(F.lit(1)).alias("authors")
    ).withColumn("pairs", F.expr("authors * (authors - 1) div 2"))


def distinct_estimate(column: str) -> Column:
    """Sketch estimate of distinct non-null values: within about 1%, and exact for small groups."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, 14)).cast("double")


def approx_topic_distinct_authors(posts: DataFrame, key: str = "topic") -> DataFrame:
    """Estimated distinct authors per thread title, one pass, no join."""
    return drop_null_posts(posts).groupBy(F.col(key).alias("topic")).agg(distinct_estimate("author").alias("authors"))
