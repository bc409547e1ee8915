"""Stored window counts: the newest window, its leaderboard and the chart series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.operators.numbering import rank_rows


def latest_window(snapshots: DataFrame) -> DataFrame:
    """One row: the greatest ``window.end``; null for an empty store."""
    return snapshots.agg(F.max("window.end").alias("window_end"))


def _newest_rows(snapshots: DataFrame) -> DataFrame:
    """Rows of the newest window as of its newest epoch; one row per author (max count).

    The newest end and then its newest epoch are two scalar aggregates; the rows
    are then selected with literal filters, which reach the scan (and prune the
    ``epoch_id`` partitions of a store written by the snapshot sink).
    """
    end_us = snapshots.agg(F.unix_micros(F.max("window.end")).alias("e")).first()["e"]
    if end_us is None:
        rows = snapshots.limit(0).select(F.col("window.end").alias("end"), "author", "count")
    else:
        end = F.timestamp_micros(F.lit(end_us))
        at_end = snapshots.where(F.col("window.end") == end)
        epoch = at_end.agg(F.max("epoch_id").alias("m")).first()["m"]
        rows = at_end.where(F.col("epoch_id") == F.lit(epoch)).select(
            F.col("window.end").alias("end"), "author", "count"
        )
    return rows.groupBy("end", "author").agg(F.max("count").alias("count"))


def latest_leaderboard(snapshots: DataFrame) -> DataFrame:
    """Authors of the newest window, newest epoch, ranked by count (no limit)."""
    board = _newest_rows(snapshots)
    ranked = rank_rows(board, [F.col("count").desc(), F.col("author").asc_nulls_last()])
    return ranked.select("rank", "author", "count")


def chart_series(snapshots: DataFrame) -> DataFrame:
    """The newest leaderboard folded into one row of two aligned arrays.

    A chart shows one leaderboard, so the arrays hold one window's authors; the
    ordering is done with one ``array_sort`` of (−count, author) structs.
    """
    board = _newest_rows(snapshots)
    folded = board.agg(
        F.max("end").alias("window_end"),
        F.array_sort(
            F.collect_list(
                F.struct(
                    (-F.col("count")).alias("neg"),
                    F.col("author").isNull().alias("nul"),
                    F.col("author").alias("author"),
                    F.col("count").alias("count"),
                )
            )
        ).alias("rows"),
    )
    return folded.select(
        "window_end",
        F.transform("rows", lambda r: r["author"]).alias("labels"),
        F.transform("rows", lambda r: r["count"]).alias("data"),
    )


def chart_history(snapshots: DataFrame) -> DataFrame:
    """One chart row per stored window end, each as of that window's newest epoch.

    Every window's leaderboard is gathered in its own group (bounded by the
    authors active in one window); the newest epoch per window comes from one
    aggregation joined back on the window end.
    """
    ends = snapshots.select(F.col("window.end").alias("end"), "epoch_id", "author", "count")
    newest = ends.groupBy("end").agg(F.max("epoch_id").alias("epoch_id"))
    board = ends.join(newest, ["end", "epoch_id"]).groupBy("end", "author").agg(F.max("count").alias("count"))
    folded = board.groupBy("end").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    (-F.col("count")).alias("neg"),
                    F.col("author").isNull().alias("nul"),
                    F.col("author").alias("author"),
                    F.col("count").alias("count"),
                )
            )
        ).alias("rows")
    )
    return folded.select(
        F.col("end").alias("window_end"),
        F.transform("rows", lambda r: r["author"]).alias("labels"),
        F.transform("rows", lambda r: r["count"]).alias("data"),
    )


def leaderboard_ranks(snapshots: DataFrame) -> DataFrame:
    """(author, window_end, rank, count) of every stored window's leaderboard, authors without a name left out.

    An author's count is that of its newest epoch, and the greatest one of several. Equal
    counts share a rank, which is 1 plus the number of authors with a greater count.
    """
    rows = snapshots.where(F.col("author").isNotNull() & F.col("window.end").isNotNull())
    counts = rows.groupBy("author", F.col("window.end").alias("window_end")).agg(
        F.max(F.struct("epoch_id", "count"))["count"].alias("count"))
    # Authors are counted per count first, so no task orders all authors of a window.
    above = Window.partitionBy("window_end").orderBy(F.col("count").desc()).rowsBetween(Window.unboundedPreceding, -1)
    places = counts.groupBy("window_end", "count").agg(F.count(F.lit(1)).alias("n")).select(
        "window_end", "count", (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    return counts.join(places, ["window_end", "count"]).select("author", "window_end", "rank", "count")
