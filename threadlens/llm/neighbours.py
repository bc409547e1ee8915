"""Approximate nearest neighbours by cosine, over balanced posting lists.

Centroids are fitted on a bounded sample so that their lists get about equal sizes. A
vector goes to its nearest centroid's list and, near a boundary, to those of a few others.
A query walks a neighbour graph of the centroids, held in memory, towards the closest
ones until only farther ones are left, and reads the lists whose distance is within a ratio of the closest, and more until
they hold enough vectors. Lists are compared in blocks of bounded size with exact scores.
A query that still met too few vectors is compared with all lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.frames import store
from threadlens.llm.vectors import (
    bounded_sample, comparable, distinct_vectors, matrix, nearest_rows, segments, valid_vectors)

# Vectors a list should have; beyond MAX_LISTS lists grow and are split into more blocks.
LIST_SIZE = 256
MAX_LISTS = 4096
SAMPLE_PER_LIST = 24
# Numbers of the sample that centroids are fitted on, 128 MB at most.
SAMPLE_NUMBERS = 1 << 24
BLOCK = 4096
# A vector joins up to COPIES lists within COPY_RATIO of its nearest centroid's distance.
COPIES, COPY_RATIO = 4, 1.25
# A query reads lists within READ_RATIO of the nearest, at most READ_SHARE of all, or MIN_READ.
READ_SHARE, READ_RATIO, MIN_READ = 0.2, 1.4, 12
# Farther lists are read too while the nearer ones hold fewer vectors than this for each result.
HELD_PER_RESULT = 40
LINKS = 16


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, safe for very large and very small numbers."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def balanced_centroids(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of ``sample``; a full list looks farther away in the next round."""
    centroids = sample[np.random.default_rng(0).choice(len(sample), lists, replace=False)]
    handicap = np.zeros(lists)
    for _ in range(rounds):
        nearest = np.concatenate([
            (sample[i:i + 1024] @ centroids.T - handicap).argmax(1) for i in range(0, len(sample), 1024)])
        sizes = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centroids)
        handicap += 0.02 * (sizes * lists / len(sample) - 1).clip(-1, 2)
    return centroids


def centroid_graph(centroids: np.ndarray) -> np.ndarray:
    """For each centroid its nearest others, and one at random so that far parts connect."""
    near = np.concatenate([
        np.argsort(-(centroids[i:i + 1024] @ centroids.T), axis=1)[:, 1:LINKS] for i in range(0, len(centroids), 1024)])
    return np.column_stack([near, np.random.default_rng(1).permutation(len(centroids))])


def walk_graph(queries: np.ndarray, centroids: np.ndarray, graph: np.ndarray, steps: int) -> np.ndarray:
    """Cosine of each query with the centroids it met, -2 for others.

    All queries walk together: in each step each expands its closest centroid not yet expanded.
    After ``MIN_READ`` steps a query stops once that one is too far for its list to be read.
    """
    rows = np.arange(len(queries))
    seen = np.full((len(queries), len(centroids)), -2.0)
    ahead = seen.copy()
    nearest = np.full(len(queries), -2.0)
    entry = np.zeros((len(queries), 1), int)
    for step in range(steps + 1):
        closeness = np.einsum("qd,qnd->qn", queries[rows], centroids[entry])
        row = rows[:, None]
        ahead[row, entry] = np.where(seen[row, entry] == -2, closeness, ahead[row, entry])
        seen[row, entry] = closeness
        nearest[rows] = np.maximum(nearest[rows], closeness.max(1))
        best = ahead[rows].argmax(1)
        if step >= MIN_READ:
            # Squared distances of unit vectors are 2 - 2 * cosine.
            going = 1 - ahead[rows, best] <= READ_RATIO ** 2 * (1 - nearest[rows]) + 1e-9
            rows, best = rows[going], best[going]
            if not len(rows):
                break
        ahead[rows, best] = -2
        entry = graph[best]
    return seen


def _near(
    closeness: np.ndarray, most: int, ratio: float, sizes: np.ndarray | None = None, least: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """(row, list) of up to ``most`` lists per row within ``ratio`` of the smallest distance.

    With ``sizes``, farther lists follow until those of a row hold ``least`` vectors.
    """
    order = np.argsort(-closeness, axis=1)[:, :most]
    cosine = np.take_along_axis(closeness, order, 1)
    distance = np.sqrt(np.maximum(2 - 2 * cosine, 0))
    wanted = distance <= ratio * distance[:, :1] + 1e-6
    if sizes is not None:
        wanted |= np.cumsum(sizes[order], axis=1) - sizes[order] < least
    row, place = np.nonzero(wanted & (cosine > -1.5))
    return row, order[row, place]


def _best(k: int):
    """Compare each block's vectors, which come first, with the queries that follow them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, keys, units = None, [], []
        for (cell, part, asks), rows in segments(batches, 3):
            ids, vectors = rows.column(3).to_numpy(), unit(matrix(rows.column(4)))
            if current != (cell, part):
                current, keys, units = (cell, part), [], []
            if not asks:
                keys.append(ids)
                units.append(vectors)
            elif keys:
                keys, units = [np.concatenate(keys)], [np.concatenate(units)]
                for i in range(0, len(ids), 1024):
                    scores = vectors[i:i + 1024] @ units[0].T
                    top = np.argsort(-scores, axis=1, kind="stable")[:, :k + 1]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat(ids[i:i + 1024], top.shape[1])), pa.array(keys[0][top].ravel()),
                        pa.array(np.take_along_axis(scores, top, 1).ravel())], ["query_key", "key", "score"])

    return run


def nearest_neighbours(
    table: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
    exact: bool = False,
) -> DataFrame:
    """(query_id, rank, vec_id, score): about the ``k`` rows of ``table`` nearest to each query row.

    ``queries`` are rows of ``table``; a query's own row is left out, ties go to the smaller id and
    scores are cosines in double precision. A table with fewer other rows returns all of
    them. Vectors that are null, empty, all zero, or hold a null or non-finite number take no
    part, and neither do rows without an id or vectors of another length than most. Rows that
    share an id must share the vector. Other columns are ignored. With ``exact``, queries are
    compared with all lists, so that no neighbour is missed.
    """
    usable = lambda df: valid_vectors(df, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    distinct = comparable(store(distinct_vectors(usable(table), k), "neighbour-vectors"))
    count = distinct.count()
    lists = min(MAX_LISTS, max(1, count // LIST_SIZE))
    picked = bounded_sample(distinct, count, SAMPLE_PER_LIST * lists, SAMPLE_NUMBERS)
    sample = unit(picked) if len(picked) else np.ones((1, picked.shape[1]))
    centroids = balanced_centroids(sample, min(lists, len(sample)))
    shared = distinct.sparkSession.sparkContext.broadcast((centroids, centroid_graph(centroids)))
    reads = min(len(centroids), max(MIN_READ, int(READ_SHARE * len(centroids))))

    def place(asks: bool, held: np.ndarray | None = None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            middle, graph = shared.value
            for batch in batches:
                for rows in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                    units = unit(matrix(rows.column(1)))
                    row, cell = (
                        _near(walk_graph(units, middle, graph, reads), reads, READ_RATIO, held, HELD_PER_RESULT * k) if asks
                        else _near(units @ middle.T, COPIES, COPY_RATIO))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cell), *(rows.column(i).take(pa.array(row)) for i in (0, 1))], ["cell", "key", "vector"])

        return run

    placed = "cell long, key long, vector array<double>"
    asked = usable(queries)
    query_keys = store(distinct.join(asked.select("vector").distinct(), "vector", "left_semi").select("key", "vector"), "neighbour-queries")
    posted = store(distinct.select("key", "vector").mapInArrow(place(False), placed), "neighbour-lists")
    # One row a list, at most MAX_LISTS of them.
    counts = posted.groupBy("cell").count().toPandas()
    held = np.zeros(len(centroids), int)
    held[counts["cell"].to_numpy(int)] = counts["count"]
    sizes = F.broadcast(posted.groupBy("cell").agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("blocks")))
    members = posted.join(sizes, "cell").select(
        "cell", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int").alias("part"), F.lit(0).alias("asks"), "key", "vector")

    def compare(readers: DataFrame, name: str) -> DataFrame:
        asking = readers.select(
            "cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"), F.lit(1).alias("asks"), "key", "vector")
        return store(
            members.unionByName(asking).repartition("cell", "part").sortWithinPartitions("cell", "part", "asks")
            .mapInArrow(_best(k), "query_key long, key long, score double"), name)

    if exact:
        return nearest_rows(compare(query_keys.crossJoin(sizes), "neighbour-found"), distinct, asked, k)
    found = compare(query_keys.mapInArrow(place(True, held), placed).join(sizes, "cell"), "neighbour-found")
    if count > k:
        # A query meets itself too, so k others make k + 1.
        served = found.groupBy("query_key").agg(F.countDistinct("key").alias("met")).where(F.col("met") > k)
        short = store(query_keys.join(served, F.col("key") == F.col("query_key"), "left_anti"), "neighbour-short")
        if not short.isEmpty():
            found = found.unionByName(compare(short.crossJoin(sizes), "neighbour-rest"))
    return nearest_rows(found, distinct, asked, k)
