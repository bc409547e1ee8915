"""The most frequent words of an endless stream, in a summary whose size has a fixed limit.

A summary holds at most 1 / error words with counts that are never too high. When words are
merged in, the count of the first word beyond that limit is taken off all others and what
falls to zero is forgotten (Misra and Gries; mergeable by Agarwal et al., PODS 2012). Each
time at least 1 / error words lose that count, so no word can ever lose more than error
times the number of all words, in whatever order or portions they come.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

SUMMARY = StructType([
    StructField("word", StringType()), StructField("count", LongType()), StructField("total", LongType())])


def merge_words(summary: DataFrame | None, words: DataFrame, error: float = 0.0001) -> DataFrame:
    """The summary after ``words`` (word): (word, count, total), ``total`` being the number of all words so far.

    A summary always has one row without a word, which keeps the total even if no word is left.
    """
    spark, limit = words.sparkSession, math.ceil(1 / error)
    counts = words.where(F.col("word").isNotNull()).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    if summary is not None:
        counts = counts.unionByName(summary.select("word", "count").where(F.col("word").isNotNull())).groupBy("word").agg(
            F.sum("count").alias("count"))
    earlier = 0 if summary is None else summary.agg(F.max("total")).first()[0]
    total = earlier + words.where(F.col("word").isNotNull()).count()
    # Only limit + 1 rows leave the cluster's tasks, however many different words there are.
    top = counts.orderBy(F.col("count").desc(), "word").limit(limit + 1).collect()
    taken = top[limit]["count"] if len(top) > limit else 0
    kept = [(r["word"], r["count"] - taken, total) for r in top if r["count"] > taken]
    return spark.createDataFrame([(None, 0, total), *kept], SUMMARY)


def frequent_words(summary: DataFrame, share: float = 0.001, error: float = 0.0001) -> DataFrame:
    """(word, count) of every word that makes up ``share`` of all, and of none below ``share`` - ``error``.

    A count is at most ``error`` times the number of all words below the true one.
    """
    return summary.where(F.col("word").isNotNull() & (F.col("count") >= (share - error) * F.col("total"))).select("word", "count")
