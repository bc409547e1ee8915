"""What both vector searches share: distinct vectors, and results per query row.

Equal vectors are searched once. Of a group of equal vectors only the few smallest ids
can be among the nearest of any query, so a vector that a third of all rows share costs
no more than a single one, and results stay complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def valid_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector array<double>) of rows with an id whose vector has only finite numbers."""
    wrong = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return table.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
    ).where(F.col("id").isNotNull() & (F.size("vector") > 0) & ~wrong)


def distinct_vectors(rows: DataFrame, k: int) -> DataFrame:
    """(key, vector, ids): each vector once with its ``k`` + 1 smallest ids; ``key`` is the smallest."""
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    few = rows.withColumn("rank", rank).where(F.col("rank") <= k + 1)
    return few.groupBy("vector").agg(F.min("id").alias("key"), F.array_sort(F.collect_list("id")).alias("ids")).select(
        "key", "vector", "ids")


def comparable(distinct: DataFrame) -> DataFrame:
    """The vectors of the length that most of them have, the smaller one of two as frequent."""
    lengths = distinct.groupBy(F.size("vector").alias("length")).count().orderBy(F.col("count").desc(), "length")
    usual = lengths.first()
    return distinct if usual is None else distinct.where(F.size("vector") == usual["length"])


def bounded_sample(distinct: DataFrame, count: int, rows: int, numbers: int) -> np.ndarray:
    """About ``rows`` vectors as a matrix of at most ``numbers`` numbers; the same ones in every run."""
    first = distinct.select(F.size("vector").alias("length")).first()
    if first is None:
        return np.zeros((0, 1))
    rows = max(1, min(rows, numbers // first["length"]))
    share = min(1.0, 1.2 * rows / count)
    picked = distinct.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share * 1_000_000).orderBy("key").select(
        "vector").limit(rows).toPandas()["vector"]
    return np.stack(picked) if len(picked) else np.zeros((0, first["length"]))


def nearest_rows(found: DataFrame, distinct: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best rows of every query row, its own left out.

    ``found`` has (query_key, key, score), possibly repeated; ``queries`` has (id, vector).
    """
    best = Window.partitionBy("query_key").orderBy(F.col("score").desc(), F.col("key"))
    top = found.groupBy("query_key", "key").agg(F.max("score").alias("score")).withColumn(
        "place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    each = top.join(distinct.select("key", "ids"), "key").select("query_key", "score", F.explode("ids").alias("vec_id"))
    order = (F.col("score").desc(), F.col("vec_id"))
    few = each.withColumn("place", F.row_number().over(Window.partitionBy("query_key").orderBy(*order))).where(
        F.col("place") <= k + 1)
    asked = queries.join(distinct.select("vector", F.col("key").alias("query_key")), "vector").select(
        F.col("id").alias("query_id"), "query_key")
    others = asked.join(few, "query_key").where(F.col("vec_id") != F.col("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return others.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column of equal lengths as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def segments(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Runs of rows that agree in the first ``keys`` columns, with those values.

    Rows must come sorted by these columns. A run that spans batches comes in pieces.
    """
    for batch in batches:
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)]
        if batch.num_rows:
            cuts = np.flatnonzero(np.any([np.diff(c) != 0 for c in columns], axis=0)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                yield tuple(c[a] for c in columns), batch.slice(a, b - a)
