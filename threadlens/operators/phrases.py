"""Fixed phrases: neighbouring words that occur together more often than chance explains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.sources.storage import store_table

# A log-likelihood ratio this high has a probability of less than 0.1% without any connection.
SIGNIFICANT = 10.83


def _surprise(seen: Column, expected: Column) -> Column:
    return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)


def neighbours(texts: DataFrame, words: str = "words") -> DataFrame:
    """(first_word, second_word) for every word that follows another one in its row."""
    # Words often come from costly cleaning, so nothing but this one expression may ask for them.
    follow = F.transform(F.array(words), lambda w: F.arrays_zip(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))).alias("first_word"),
        F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))).alias("second_word")))
    return texts.select(F.explode(follow).alias("pairs")).select(F.inline("pairs")).toDF("first_word", "second_word")


def phrases(texts: DataFrame, words: str = "words", min_score: float = SIGNIFICANT) -> DataFrame:
    """(first_word, second_word, count, score) of word pairs that attract each other.

    ``texts`` has an array of words per row; pairs overlap and don't reach across rows. The
    score is the log-likelihood ratio of the pair's two-by-two table. Pairs are counted
    before any shuffle, so a frequent word brings as many rows as it has different neighbours.
    Rows with a null array or fewer than two words have no pairs.
    """
    counts = store_table(
        neighbours(texts, words).groupBy("first_word", "second_word")
        .agg(F.count(F.lit(1)).alias("count")), "phrases")
    as_first = counts.groupBy("first_word").agg(F.sum("count").cast("double").alias("a"))
    as_second = counts.groupBy("second_word").agg(F.sum("count").cast("double").alias("b"))
    total = F.lit(float(counts.agg(F.sum("count")).first()[0] or 0))
    o, a, b = F.col("count").cast("double"), F.col("a"), F.col("b")
    score = 2 * (
        _surprise(o, a * b / total) + _surprise(a - o, a * (total - b) / total)
        + _surprise(b - o, (total - a) * b / total) + _surprise(total - a - b + o, (total - a) * (total - b) / total))
    return (
        counts.join(as_first, "first_word").join(as_second, "second_word").where(o > a * b / total)
        .select("first_word", "second_word", "count", score.alias("score")).where(F.col("score") >= min_score))
