"""Exact top-k search by inner product of integer vectors, with a KD-tree per shard.

Medians of a sample cut the table into compact shards, each with a tight bounding box. A shard's tree halves its vectors at the median of the widest dimension and keeps tight
bounding boxes. The largest inner product a box allows is the sum of the larger products
with its two sides, so a query visits boxes best first and stops when none can beat its
k-th score. Every query starts in the most promising shard; with its k-th score there it then
visits only shards whose box allows a better one. Queries travel, the table stays in its shards.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.frames import store
from threadlens.llm.vectors import (
    bounded_sample, comparable, distinct_vectors, matrix, nearest_rows, segments, valid_vectors)

# Vectors of a shard and of a leaf. Beyond MAX_SHARDS, shards grow and are searched in parts.
SHARD, LEAF, MAX_SHARDS = 8192, 256, 4096
# Vectors a shard's medians come from, and the most numbers of the whole sample (32 MB).
SAMPLE_PER_SHARD, SAMPLE_NUMBERS = 32, 1 << 22
LOWEST = np.iinfo(np.int64).min


@dataclass
class Cuts:
    """Halves space ``depth`` times; node n asks if dimension ``dims[n]`` is above ``values[n]``."""

    dims: np.ndarray
    values: np.ndarray
    depth: int

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> Cuts:
        parts, dims, values = [sample], [], []
        for node in range((1 << depth) - 1):
            inside = parts[node]
            dims.append((inside.max(0) - inside.min(0)).argmax() if len(inside) else 0)
            column = inside[:, dims[-1]]
            values.append(np.sort(column)[(len(column) - 1) // 2] if len(column) else 0)
            parts += [inside[column <= values[-1]], inside[column > values[-1]]]
        return cls(np.array(dims, int), np.array(values, np.int64), depth)

    def shards(self, vectors: np.ndarray) -> np.ndarray:
        node, rows = np.zeros(len(vectors), int), np.arange(len(vectors))
        for _ in range(self.depth):
            node = 2 * node + 1 + (vectors[rows, self.dims[node]] > self.values[node])
        return node - ((1 << self.depth) - 1)


@dataclass
class Tree:
    """Vectors in leaf order; node n covers rows ``spans[n]`` and its parts are 2n+1 and 2n+2."""

    keys: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    spans: np.ndarray
    first_leaf: int

    @classmethod
    def build(cls, keys: np.ndarray, vectors: np.ndarray) -> Tree:
        depth = max(0, int(np.ceil(np.log2(max(len(keys), 1) / LEAF))))
        order, spans = np.arange(len(keys)), [(0, len(keys))]
        for node in range((1 << depth) - 1):
            a, b = spans[node]
            part, middle = order[a:b], (b - a) // 2
            inside = vectors[part]
            widest = (inside.max(0) - inside.min(0)).argmax()
            order[a:b] = part[np.argpartition(inside[:, widest], middle)]
            spans += [(a, a + middle), (a + middle, b)]
        keys, vectors = keys[order], vectors[order]
        sides = [(vectors[a:b].min(0), vectors[a:b].max(0)) for a, b in spans]
        return cls(keys, vectors, *(np.array(x) for x in zip(*sides)), np.array(spans), (1 << depth) - 1)

    def search(self, query: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """(keys, scores) of the ``k`` best vectors with a score of at least ``floor``, ties to the smaller key."""
        bounds = np.maximum(self.low * query, self.high * query).sum(1)
        keys, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        ahead = [(-int(bounds[0]), 0)]
        while ahead and -ahead[0][0] >= floor:
            node = heapq.heappop(ahead)[1]
            if node < self.first_leaf:
                for part in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(ahead, (-int(bounds[part]), part))
                continue
            a, b = self.spans[node]
            new = self.vectors[a:b] @ query
            good = new >= floor
            keys, scores = np.append(keys, self.keys[a:b][good]), np.append(scores, new[good])
            if len(keys) >= k:
                best = np.lexsort((keys, -scores))[:k]
                keys, scores = keys[best], scores[best]
                floor = max(floor, int(scores[-1]))
        return keys, scores


def _search(k: int):
    """Build the tree of each shard from the vectors that come first, and put the queries to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, keys, vectors, tree = None, [], [], None
        for (shard, part, asks), rows in segments(batches, 3):
            ids, values = rows.column(3).to_numpy(), matrix(rows.column(4))
            if current != (shard, part):
                current, keys, vectors, tree = (shard, part), [], [], None
            if not asks:
                keys.append(ids)
                vectors.append(values)
            elif keys:
                tree = tree or Tree.build(np.concatenate(keys), np.concatenate(vectors))
                floors = rows.column(5).to_numpy()
                found = [tree.search(q, k, int(f)) for q, f in zip(values, floors)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(ids, [len(x[0]) for x in found])),
                    pa.array(np.concatenate([x[0] for x in found])),
                    pa.array(np.concatenate([x[1] for x in found]))], ["query_key", "key", "score"])

    return run


def scaled_integers(table: DataFrame, scale: int = 256, vector_col: str = "embedding") -> DataFrame:
    """``table`` with each vector component x replaced by floor(``scale`` * x); a vector that is
    null or holds a null or non-finite number becomes null."""
    value = F.col(vector_col).cast("array<double>")
    wrong = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(value, lambda x: F.floor(x * F.lit(float(scale))).cast("long"))
    return table.withColumn(vector_col, F.when(~wrong, whole))


def _boxes(points: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(shard, low, high) of all shards, at most ``MAX_SHARDS``."""

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                shards, vectors = batch.column(0).to_numpy(), matrix(batch.column(2))
                order = np.argsort(shards, kind="stable")
                found, starts = np.unique(shards[order], return_index=True)
                low, high = (side.reduceat(vectors[order], starts) for side in (np.minimum, np.maximum))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(list(low)), pa.array(list(high))], ["shard", "low", "high"])

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shard": rows["shard"][:1], "low": [np.stack(rows["low"]).min(0)],
                             "high": [np.stack(rows["high"]).max(0)]})

    kind = "shard long, low array<long>, high array<long>"
    found = points.mapInArrow(sides, kind).groupBy("shard").applyInPandas(join, kind).toPandas()
    return found["shard"].to_numpy(np.int64), np.stack(found["low"]), np.stack(found["high"])


def largest_products(
    table: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``table`` with the largest inner product.

    Vectors hold whole numbers whose products and sums fit 64 bits. ``queries`` are rows of
    ``table``; a query's own row is left out and ties go to the smaller id. A table with
    fewer other rows returns all of them. Rows without an id take no part, and neither do vectors
    that are null or empty, hold a null, or have another length than most. Rows that share
    an id must share the vector. Other columns are ignored.
    """
    distinct = comparable(store(distinct_vectors(valid_vectors(table, id_col, vector_col), k), "product-vectors"))
    asked, count = valid_vectors(queries, id_col, vector_col), distinct.count()
    depth = int(np.ceil(np.log2(min(MAX_SHARDS, max(1, count / SHARD)))))
    sample = bounded_sample(distinct, count, SAMPLE_PER_SHARD << depth, SAMPLE_NUMBERS) if depth else np.zeros((0, 1))
    cuts = Cuts.fit(sample.astype(np.int64), depth)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cuts.shards(matrix(batch.column(1)))), *batch.columns], ["shard", "key", "vector"])

    whole = F.col("vector").cast("array<long>").alias("vector")
    points = store(distinct.select("key", whole).mapInArrow(place, "shard long, key long, vector array<long>"), "product-points")
    query_keys = store(
        distinct.join(asked.select("vector").distinct(), "vector", "left_semi").select(
            "key", whole, F.lit(LOWEST).alias("floor")), "product-queries")
    if query_keys.isEmpty():
        return nearest_rows(query_keys.select(F.col("key").alias("query_key"), "key", F.col("floor").alias("score")), distinct, asked, k)
    boxes = distinct.sparkSession.sparkContext.broadcast(_boxes(points))
    # One row a shard, at most MAX_SHARDS of them.
    sizes = F.broadcast(store(
        points.groupBy("shard").agg(F.ceil(F.count("*") / F.lit(SHARD)).cast("int").alias("parts")), "product-sizes"))
    part = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int").alias("part")
    members = points.join(sizes, "shard").select(
        "shard", part, F.lit(0).alias("asks"), "key", "vector", F.lit(LOWEST).alias("floor"))

    def send(everywhere: bool):
        """Each query with the shard of the highest bound, or with all whose bound reaches its floor."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shards, low, high = boxes.value
            step = max(1, 32768 // len(shards))
            for batch in batches:
                for rows in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
                    vectors = matrix(rows.column(1))
                    bounds = np.maximum(vectors, 0) @ high.T + np.minimum(vectors, 0) @ low.T
                    if everywhere:
                        row, place = np.nonzero(bounds >= rows.column(2).to_numpy()[:, None])
                    else:
                        row, place = np.arange(len(vectors)), bounds.argmax(1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(shards[place]), *(c.take(pa.array(row)) for c in rows.columns)],
                        ["shard", "key", "vector", "floor"])

        return run

    def visit(asking: DataFrame, everywhere: bool) -> DataFrame:
        sent = asking.mapInArrow(send(everywhere), "shard long, key long, vector array<long>, floor long").join(sizes, "shard")
        parts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part") if everywhere else part
        rows = members.unionByName(sent.select("shard", parts, F.lit(1).alias("asks"), "key", "vector", "floor"))
        return store(
            rows.repartition("shard", "part").sortWithinPartitions("shard", "part", "asks")
            .mapInArrow(_search(k + 1), "query_key long, key long, score long"), "product-found")

    if count <= SHARD:
        return nearest_rows(visit(query_keys, True), distinct, asked, k)
    reached = visit(query_keys, False).groupBy("query_key").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    floors = reached.where(F.col("n") > k).select(F.col("query_key").alias("key"), "least")
    asking = query_keys.join(floors, "key", "left").select("key", "vector", F.coalesce("least", "floor").alias("floor"))
    return nearest_rows(visit(asking, True), distinct, asked, k)
