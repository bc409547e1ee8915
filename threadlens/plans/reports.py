"""Dashboard reports over the stored window counts (the monitor's result store)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens.sources.tables import scan_snapshots, table_path
from threadlens.streaming import snapshots


def latest_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The end time of the newest stored window (null for an empty store)."""
    return snapshots.latest_window(scan_snapshots(spark, table_path(data_dir, "window_snapshots")))


def latest_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors of the newest window as of its newest epoch, ranked, no limit."""
    return snapshots.latest_leaderboard(scan_snapshots(spark, table_path(data_dir, "window_snapshots")))


def dashboard_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest leaderboard as one chart row: window_end, labels and data."""
    return snapshots.chart_series(scan_snapshots(spark, table_path(data_dir, "window_snapshots")))


def dashboard_chart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart series of every stored window, to replay the dashboard over a day."""
    return snapshots.chart_history(scan_snapshots(spark, table_path(data_dir, "window_snapshots")))


# Reference SQL (DuckDB dialect) over the same tables, used to check these jobs.
LATEST_WINDOW_SQL = 'SELECT max("window"."end") AS window_end FROM window_snapshots'

_NEWEST_SQL = """
WITH e AS (SELECT max("window"."end") AS e FROM window_snapshots),
m AS (SELECT max(epoch_id) AS m FROM window_snapshots, e WHERE "window"."end" = e.e),
r AS (
  SELECT author, max(count) AS count
  FROM window_snapshots, e, m WHERE "window"."end" = e.e AND epoch_id = m.m GROUP BY author
)
"""

LATEST_LEADERBOARD_SQL = _NEWEST_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, author ASC NULLS LAST) AS INTEGER) AS rank, author, count
FROM r
"""

DASHBOARD_CHART_SQL = _NEWEST_SQL + """
SELECT (SELECT e FROM e) AS window_end,
       coalesce(list(author ORDER BY count DESC, author ASC NULLS LAST), []) AS labels,
       coalesce(list(count ORDER BY count DESC, author ASC NULLS LAST), []) AS data
FROM r
"""

DASHBOARD_CHART_HISTORY_SQL = """
WITH s AS (SELECT "window"."end" AS e, epoch_id, author, count FROM window_snapshots),
m AS (SELECT e, max(epoch_id) AS epoch_id FROM s GROUP BY e),
r AS (SELECT s.e, s.author, max(s.count) AS count FROM s JOIN m USING (e, epoch_id) GROUP BY s.e, s.author)
SELECT e AS window_end,
       list(author ORDER BY count DESC, author ASC NULLS LAST) AS labels,
       list(count ORDER BY count DESC, author ASC NULLS LAST) AS data
FROM r GROUP BY e
"""
