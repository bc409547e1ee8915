"""Graph jobs over the exported post table: ids, pairs, communities, triangles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators import circles, cores
from threadlens.operators import graph as g
from threadlens.sources.storage import job_dir, materialize
from threadlens.sources.tables import scan_posts, table_path


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_posts(spark, table_path(data_dir, "scraped_posts"))


def distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The case-sensitive set of authors of complete posts."""
    return g.distinct_authors(_posts(spark, data_dir))


def author_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A unique, stable 64-bit id per author (dense, in binary name order)."""
    return g.author_ids(_posts(spark, data_dir))


def coposting_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered pairs of authors sharing a thread title, self-pairs included."""
    return g.coposting_pairs(_posts(spark, data_dir))


def author_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undirected co-posting edges, each once, plus a self-loop per author."""
    return g.author_edges(_posts(spark, data_dir))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors, ordered pairs and undirected edges with self-loops."""
    return g.graph_summary(_posts(spark, data_dir))


def topic_author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, distinct authors and created pairs per thread title."""
    return g.topic_author_counts(_posts(spark, data_dir))


def approx_topic_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per thread title (HyperLogLog++, 1% standard error)."""
    return g.approx_topic_distinct_authors(_posts(spark, data_dir))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every author with its community, labelled by the smallest author name."""
    graph = g.author_graph(_posts(spark, data_dir), with_edges=False)
    return g.connected_components(graph).select("author", "community")


def community_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors per community, largest first."""
    graph = g.author_graph(_posts(spark, data_dir), with_edges=False)
    return g.community_sizes(g.connected_components(graph))


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through every author, zero where there are none."""
    graph = g.author_graph(_posts(spark, data_dir), with_edges=False, with_stars=False)
    return g.triangle_counts(graph).select("author", "triangles")


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each author matters: those who post beside authors who matter rank high."""
    return g.author_influence(g.author_graph(_posts(spark, data_dir), with_edges=False, with_stars=False))


def author_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every author with its close circle, which splits the giant community into groups."""
    return circles.author_circles(g.author_graph(_posts(spark, data_dir), with_stars=False))


def author_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep every author sits in the closely knit part of the graph."""
    return cores.author_cores(g.author_graph(_posts(spark, data_dir), with_edges=False, with_stars=False))


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    graph = g.author_graph(_posts(spark, data_dir), with_edges=False)
    components = g.connected_components(graph).transform(materialize)
    triangles = g.triangle_counts(graph)
    return g.author_profiles(triangles, components)


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, community and triangle count of every author."""
    return _profiles(spark, data_dir)


def community_avg_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean triangles per member of every community, highest first."""
    return g.community_avg_triangles(_profiles(spark, data_dir))


def community_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full community job: build the graph, find communities and triangles, report.

    Writes the author graph (vertices, edges), community sizes (largest first) and
    community mean triangles (highest first) as Parquet tables under ``out_dir``
    (a fresh folder below the checkpoint root by default), and returns one row per
    author with community, its size, triangles and the community mean.
    """
    out = out_dir or job_dir(spark, "community_analysis")
    graph = g.author_graph(_posts(spark, data_dir), with_edges=False)
    graph.vertices.write.mode("errorifexists").parquet(f"{out}/vertices")
    g.member_edges(graph.members).write.mode("errorifexists").parquet(f"{out}/edges")
    profiles = g.author_profiles(
        g.triangle_counts(graph), g.connected_components(graph).transform(materialize)
    ).transform(materialize)
    sizes = g.community_sizes(profiles)
    means = g.community_avg_triangles(profiles)
    sizes.write.mode("errorifexists").parquet(f"{out}/community_sizes")
    means.write.mode("errorifexists").parquet(f"{out}/community_avg_triangles")
    stats = profiles.groupBy("community").agg(
        F.count(F.lit(1)).alias("community_size"),
        F.avg(F.col("triangles").cast("double")).alias("community_avg_triangles"),
    )
    return profiles.join(stats, "community").select(
        "author", "community", "community_size", "triangles", "community_avg_triangles"
    )


# Reference SQL (DuckDB dialect) over the same tables, used to check these jobs.
COMPLETE_POSTS_SQL = """
SELECT topic, author, content FROM scraped_posts
WHERE topic IS NOT NULL AND author IS NOT NULL AND content IS NOT NULL
"""

DISTINCT_AUTHORS_SQL = f"SELECT DISTINCT author FROM ({COMPLETE_POSTS_SQL}) p"

COPOSTING_PAIRS_SQL = f"""
WITH m AS (SELECT DISTINCT topic, author FROM ({COMPLETE_POSTS_SQL}) p)
SELECT DISTINCT a.author AS src_author, b.author AS dst_author FROM m a JOIN m b USING (topic)
"""

AUTHOR_EDGES_SQL = f"""
SELECT DISTINCT src_author AS author_lo, dst_author AS author_hi
FROM ({COPOSTING_PAIRS_SQL}) x WHERE src_author <= dst_author
"""

GRAPH_SUMMARY_SQL = f"""
SELECT count(*) FILTER (WHERE author_lo = author_hi) AS authors,
       2 * count(*) FILTER (WHERE author_lo <> author_hi) + count(*) FILTER (WHERE author_lo = author_hi) AS pairs,
       count(*) AS edges
FROM ({AUTHOR_EDGES_SQL}) e
"""

TOPIC_AUTHOR_COUNTS_SQL = f"""
SELECT topic, count(*) AS posts, count(DISTINCT author) AS authors,
       CAST(count(DISTINCT author) * (count(DISTINCT author) - 1) / 2 AS BIGINT) AS pairs
FROM ({COMPLETE_POSTS_SQL}) p GROUP BY topic
"""

# Reachability by recursion: an author's community is the least name it reaches.
CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (
  SELECT src_author AS s, dst_author AS d FROM ({COPOSTING_PAIRS_SQL}) x WHERE src_author <> dst_author
),
r(author, reach) AS (
  SELECT author, author FROM ({DISTINCT_AUTHORS_SQL}) a
  UNION
  SELECT r.author, e.d FROM r JOIN e ON r.reach = e.s
)
SELECT author, min(reach) AS community FROM r GROUP BY author
"""

COMMUNITY_SIZES_SQL = f"""
SELECT community, count(*) AS count FROM ({CONNECTED_COMPONENTS_SQL}) c GROUP BY community
"""

TRIANGLE_COUNTS_SQL = f"""
WITH e AS (SELECT author_lo AS lo, author_hi AS hi FROM ({AUTHOR_EDGES_SQL}) x WHERE author_lo < author_hi),
t AS (
  SELECT e1.lo AS a, e1.hi AS b, e2.hi AS c
  FROM e e1 JOIN e e2 ON e1.hi = e2.lo JOIN e e3 ON e3.lo = e1.lo AND e3.hi = e2.hi
),
corner AS (SELECT a AS author FROM t UNION ALL SELECT b FROM t UNION ALL SELECT c FROM t)
SELECT d.author, count(corner.author) AS triangles
FROM ({DISTINCT_AUTHORS_SQL}) d LEFT JOIN corner ON corner.author = d.author
GROUP BY d.author
"""

COMMUNITY_AVG_TRIANGLES_SQL = f"""
SELECT c.community, avg(t.triangles) AS avg_triangles
FROM ({CONNECTED_COMPONENTS_SQL}) c JOIN ({TRIANGLE_COUNTS_SQL}) t USING (author)
GROUP BY c.community
"""

COMMUNITY_ANALYSIS_SQL = f"""
WITH c AS ({CONNECTED_COMPONENTS_SQL}), t AS ({TRIANGLE_COUNTS_SQL}),
j AS (SELECT c.author, c.community, t.triangles FROM c JOIN t USING (author))
SELECT author, community,
       count(*) OVER (PARTITION BY community) AS community_size,
       triangles,
       avg(triangles) OVER (PARTITION BY community) AS community_avg_triangles
FROM j
"""
