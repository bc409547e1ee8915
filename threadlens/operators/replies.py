"""Who answers whom in the threads of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reply_network(messages: DataFrame, limit_minutes: int = 30) -> DataFrame:
    """(author, answered, answers, mean_seconds) of every ordered pair of authors with an answer.

    A message answers the one directly before it in its thread if another author wrote that one
    at most ``limit_minutes`` earlier. ``messages`` has (topic, author, timestamp, partition,
    offset), each message once and without nulls; the last three give the order. A thread is
    cut into slices as long as the limit. A message's predecessor lies in its own slice or is
    the last of the slice before, so a huge thread is spread over many tasks.
    """
    length = limit_minutes * 60_000_000
    at = F.struct(F.unix_micros("timestamp").alias("at"), "partition", "offset", "author")
    rows = messages.select("topic", at.alias("message"), F.lit(True).alias("own")).withColumn(
        "slice", F.floor(F.col("message.at") / length))
    last = rows.groupBy("topic", "slice").agg(F.max("message").alias("message")).select(
        "topic", "message", F.lit(False).alias("own"), (F.col("slice") + 1).alias("slice"))
    before = F.lag("message").over(Window.partitionBy("topic", "slice").orderBy("message"))
    waited = F.col("message.at") - F.col("before.at")
    answers = rows.unionByName(last).withColumn("before", before).where(
        F.col("own") & (waited <= length) & (F.col("message.author") != F.col("before.author")))
    return answers.select(
        F.col("message.author").alias("author"), F.col("before.author").alias("answered"), waited.alias("waited")
    ).groupBy("author", "answered").agg(
        F.count("*").alias("answers"), (F.sum("waited") / F.count("*") / 1e6).alias("mean_seconds"))
