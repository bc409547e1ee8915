"""Sliding and tumbling event-time windows over decoded feed messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SIZE = "2 minutes"
SLIDE = "1 minute"


def with_lateness(posts: DataFrame, delay: str = "2 minutes", time_col: str = "timestamp") -> DataFrame:
    """Declare a watermark on the record time so old windows can be finalised."""
    return posts.withWatermark(time_col, delay)


def _window(time_col: str, size: str, slide: str | None) -> Column:
    if slide is None or slide == size:
        return F.window(time_col, size)
    return F.window(time_col, size, slide)


def windowed_counts(
    posts: DataFrame,
    key: str,
    size: str = SIZE,
    slide: str | None = SLIDE,
    time_col: str = "timestamp",
) -> DataFrame:
    """Rows per (window, key); null keys form their own group.

    Windows are half-open and aligned to the epoch, so with a one-minute slide each
    row counts in two windows.  The aggregation is partial per partition, then
    shuffled on (window, key) -- the same plan Structured Streaming keeps in state.
    """
    return posts.groupBy(_window(time_col, size, slide).alias("window"), key).agg(
        F.count(F.lit(1)).alias("count")
    )


def windowed_author_counts(posts: DataFrame, size: str = SIZE, slide: str | None = SLIDE) -> DataFrame:
    return windowed_counts(posts, "author", size, slide)


def stream_words(posts: DataFrame) -> DataFrame:
    """Words of every message split on single spaces; empty tokens and punctuation stay."""
    return posts.where(F.col("content").isNotNull()).select(
        "timestamp", F.explode(F.split("content", " ", -1)).alias("word")
    )


def windowed_word_counts(posts: DataFrame, size: str = SIZE, slide: str | None = SLIDE) -> DataFrame:
    return windowed_counts(stream_words(posts), "word", size, slide)


def flatten_window(counts: DataFrame) -> DataFrame:
    """Replace the window struct by window_start and window_end columns."""
    rest = [c for c in counts.columns if c != "window"]
    return counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *rest
    )


def top_overall(counts: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The first k rows by window descending, count descending, key ascending (nulls last).

    Works in complete-mode streaming (sort + limit).  For a batch, ``rank`` numbers
    the rows; Spark plans the sort + limit as a per-partition top-k, so only k rows
    per partition reach the final sort.
    """
    order = [F.col("window.start").desc(), F.col("count").desc(), F.col(key).asc_nulls_last()]
    return counts.orderBy(*order).limit(k)


def rank_overall(top: DataFrame, key: str) -> DataFrame:
    """Number the (at most k) rows of ``top_overall`` 1..k in their order."""
    w = Window.orderBy(F.col("window_start").desc(), F.col("count").desc(), F.col(key).asc_nulls_last())
    return flatten_window(top).select(
        F.row_number().over(w).cast("int").alias("rank"), "window_start", "window_end", key, "count"
    )


def top_per_window(counts: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The k highest counts of every window, ranked within the window.

    Batch only: streams reject ``row_number``; a monitor ranks inside
    ``foreachBatch`` instead.  The window spec is partitioned by the window, so no
    task sees more than one window's keys.
    """
    w = Window.partitionBy("window").orderBy(F.col("count").desc(), F.col(key).asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return flatten_window(ranked).select("rank", "window_start", "window_end", key, "count")


def session_parts(posts: DataFrame, key: str = "author", gap_minutes: int = 30, time_col: str = "timestamp") -> DataFrame:
    """(key, session_start, session_end, messages) of messages that belong together without looking at others.

    Messages in one clock span as long as the gap always do, so they are combined before
    any row is shuffled and even the busiest key has few parts. Rows with a null key are left out.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros(time_col)
    return (
        posts.where(F.col(key).isNotNull())
        .groupBy(key, (at - F.pmod(at, F.lit(gap))).alias("span"))
        .agg(F.min(time_col).alias("session_start"), F.max(time_col).alias("session_end"),
             F.count(F.lit(1)).alias("messages"))
        .drop("span")
    )


def join_sessions(parts: DataFrame, key: str = "author", gap_minutes: int = 30) -> DataFrame:
    """Sessions out of parts in any order: parts no further apart than the gap become one."""
    gap = gap_minutes * 60_000_000
    order = Window.partitionBy(key).orderBy("session_start", "session_end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    pause = F.unix_micros("session_start") - F.unix_micros(F.max("session_end").over(before))
    numbered = parts.withColumn("new", F.when(pause > gap, 1).otherwise(0)).withColumn(
        "session", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("messages").alias("messages")).drop("session")


def sessions(posts: DataFrame, key: str = "author", gap_minutes: int = 30, time_col: str = "timestamp") -> DataFrame:
    """(key, session_start, session_end, messages) of every session; rows with a null key are left out.

    A message more than the gap after its predecessor starts a new session.
    """
    return join_sessions(session_parts(posts, key, gap_minutes, time_col), key, gap_minutes)
