"""Batch jobs over the stored post feed: decoding, windows, leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators import replies
from threadlens.operators.asof import asof_join
from threadlens.operators.numbering import rank_rows
from threadlens.sources.tables import read_table, spread, table_path
from threadlens.streaming import bursts, feed, snapshots, windows


_MINUTE_US = 60_000_000


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = feed.read_messages(spark, table_path(data_dir, "post_messages"), streaming=False)
    return feed.decode_messages(spread(messages))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed message as (partition, offset, timestamp, topic, author, content)."""
    return _decoded(spark, data_dir)


def stream_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """(timestamp, word) for every single-space token of every message's content."""
    return windows.stream_words(_decoded(spark, data_dir))


def windowed_author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per author in two-minute windows sliding by one minute."""
    counts = windows.windowed_author_counts(_decoded(spark, data_dir).select("timestamp", "author"))
    return windows.flatten_window(counts)


def windowed_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word in two-minute windows sliding by one minute."""
    counts = windows.windowed_word_counts(_decoded(spark, data_dir).select("timestamp", "content"))
    return windows.flatten_window(counts)


def tumbling_author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per author in non-overlapping two-minute windows."""
    counts = windows.windowed_counts(
        _decoded(spark, data_dir).select("timestamp", "author"), "author", "2 minutes", None
    )
    return windows.flatten_window(counts)


def author_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest record time of every author, late and re-sent messages included."""
    return _decoded(spark, data_dir).where(F.col("author").isNotNull()).groupBy("author").agg(
        F.min("timestamp").alias("first_seen"))


def author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each author was active: sessions end after 30 minutes without a message."""
    return windows.sessions(_decoded(spark, data_dir).select("timestamp", "author"))


def message_author_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its author's rank on the newest leaderboard at that moment that has the author."""
    boards = snapshots.leaderboard_ranks(read_table(spark, data_dir, "window_snapshots"))
    messages = _decoded(spark, data_dir).select("partition", "offset", "timestamp", "author")
    ranked = asof_join(messages, boards, "author", "timestamp", "window_end")
    return ranked.select("partition", "offset", "timestamp", "author", "newest.window_end", "newest.rank", "newest.count")


def reply_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who answers whom within 30 minutes, and how fast; re-sent messages count once."""
    messages = feed.read_messages(spark, table_path(data_dir, "post_messages"), streaming=False)
    first = spread(messages).where(F.col("value").isNotNull()).groupBy("value").agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("first")).select("value", "first.*")
    return replies.reply_network(feed.decode_messages(first).dropna())


def word_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When which word flooded the feed: runs of two-minute windows with twice its usual share."""
    return bursts.word_bursts(_decoded(spark, data_dir).select("timestamp", "content"))


def newcomers_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors whose first message falls in each two-minute window sliding by one minute."""
    first = author_first_seen(spark, data_dir)
    counts = first.groupBy(F.window("first_seen", windows.SIZE, windows.SLIDE).alias("window")).agg(
        F.count(F.lit(1)).alias("newcomers"))
    return windows.flatten_window(counts)


def top_authors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k highest (window, author) counts overall, newest window first."""
    counts = windows.windowed_author_counts(_decoded(spark, data_dir).select("timestamp", "author"))
    return windows.rank_overall(windows.top_overall(counts, "author", k), "author")


def top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k highest (window, word) counts overall, newest window first."""
    counts = windows.windowed_word_counts(_decoded(spark, data_dir).select("timestamp", "content"))
    return windows.rank_overall(windows.top_overall(counts, "word", k), "word")


def top_authors_per_window(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k busiest authors of every window."""
    counts = windows.windowed_author_counts(_decoded(spark, data_dir).select("timestamp", "author"))
    return windows.top_per_window(counts, "author", k)


def top_words_per_window(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent words of every window."""
    counts = windows.windowed_word_counts(_decoded(spark, data_dir).select("timestamp", "content"))
    return windows.top_per_window(counts, "word", k)


def top_topics_per_window(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k busiest thread titles of every two-minute window (messages per title)."""
    counts = windows.windowed_counts(_decoded(spark, data_dir).select("timestamp", "topic"), "topic")
    return windows.top_per_window(counts, "topic", k)


def latest_window_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who posted most in the latest two-minute window of the feed, as a full ranking.

    The latest window starts at the minute of the newest record and ends two
    minutes later, so one scalar aggregate over the time column finds it.  Only that window's
    messages are then read (a time-range filter pushed down to the scan) and
    counted; the ranking is distributed.
    """
    messages = feed.read_messages(spark, table_path(data_dir, "post_messages"), streaming=False)
    # epoch microseconds keep the bounds independent of any time zone
    newest = messages.agg(F.unix_micros(F.max("timestamp")).alias("t")).first()["t"]
    if newest is None:
        window = messages.limit(0)
        start = end = F.lit(None).cast("timestamp")
    else:
        minute = newest - newest % _MINUTE_US
        start = F.timestamp_micros(F.lit(minute))
        end = F.timestamp_micros(F.lit(minute + 2 * _MINUTE_US))
        window = messages.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    counts = feed.decode_messages(window).groupBy("author").agg(F.count(F.lit(1)).alias("count"))
    ranked = rank_rows(counts, [F.col("count").desc(), F.col("author").asc_nulls_last()])
    return ranked.select(
        "rank", start.alias("window_start"), end.alias("window_end"), "author", "count"
    )


# Reference SQL (DuckDB dialect) over the same tables, used to check these jobs.
DECODED_MESSAGES_SQL = """
SELECT "partition", "offset", "timestamp",
       json_extract_string(j, '$.topic') AS topic,
       json_extract_string(j, '$.author') AS author,
       lower(json_extract_string(j, '$.content')) AS content
FROM (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                   AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value) END AS j
  FROM post_messages
) m
"""

REPLY_NETWORK_SQL = f"""
WITH firsts AS (
  SELECT "partition", "offset" FROM post_messages WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") = 1),
d AS (
  SELECT DISTINCT x.* FROM ({DECODED_MESSAGES_SQL}) x JOIN firsts USING ("partition", "offset")
  WHERE topic IS NOT NULL AND author IS NOT NULL AND content IS NOT NULL),
p AS (
  SELECT author, epoch_us("timestamp") AS t, lag(author) OVER thread AS answered, lag(epoch_us("timestamp")) OVER thread AS before
  FROM d WINDOW thread AS (PARTITION BY topic ORDER BY "timestamp", "partition", "offset"))
SELECT author, answered, count(*) AS answers, sum(t - before) / count(*) / 1e6 AS mean_seconds
FROM p WHERE answered <> author AND t - before <= 1800000000
GROUP BY author, answered
"""

AUTHOR_SESSIONS_SQL = f"""
WITH d AS (SELECT author, "timestamp" AS t FROM ({DECODED_MESSAGES_SQL}) x WHERE author IS NOT NULL),
g AS (SELECT *, t - lag(t) OVER (PARTITION BY author ORDER BY t) > INTERVAL 30 MINUTE AS fresh FROM d),
s AS (SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY author ORDER BY t) AS session FROM g)
SELECT author, min(t) AS session_start, max(t) AS session_end, count(*) AS messages
FROM s GROUP BY author, session
"""

# Each message lies in the windows starting one minute before and at its minute.
_SLIDING_SQL = f"""
WITH d AS ({DECODED_MESSAGES_SQL}),
b AS (SELECT *, to_timestamp(floor(epoch("timestamp") / 60) * 60) AS m0 FROM d),
w AS (
  SELECT m0 - INTERVAL 1 MINUTE AS window_start, m0 + INTERVAL 1 MINUTE AS window_end, * FROM b
  UNION ALL
  SELECT m0 AS window_start, m0 + INTERVAL 2 MINUTE AS window_end, * FROM b
)
"""

WINDOWED_AUTHOR_COUNTS_SQL = _SLIDING_SQL + """
SELECT window_start, window_end, author, count(*) AS count
FROM w GROUP BY window_start, window_end, author
"""

STREAM_WORDS_SQL = f"""
SELECT "timestamp", unnest(string_split(content, ' ')) AS word
FROM ({DECODED_MESSAGES_SQL}) d WHERE content IS NOT NULL
"""

WINDOWED_WORD_COUNTS_SQL = _SLIDING_SQL + """
SELECT window_start, window_end, word, count(*) AS count
FROM (SELECT window_start, window_end, unnest(string_split(content, ' ')) AS word
      FROM w WHERE content IS NOT NULL)
GROUP BY window_start, window_end, word
"""

TUMBLING_AUTHOR_COUNTS_SQL = f"""
SELECT to_timestamp(floor(epoch("timestamp") / 120) * 120) AS window_start,
       to_timestamp(floor(epoch("timestamp") / 120) * 120 + 120) AS window_end,
       author, count(*) AS count
FROM ({DECODED_MESSAGES_SQL}) d
GROUP BY 1, 2, author
"""

AUTHOR_FIRST_SEEN_SQL = f"""
SELECT author, min("timestamp") AS first_seen
FROM ({DECODED_MESSAGES_SQL}) d WHERE author IS NOT NULL GROUP BY author
"""

NEWCOMERS_PER_WINDOW_SQL = f"""
WITH f AS (SELECT to_timestamp(floor(epoch(first_seen) / 60) * 60) AS m FROM ({AUTHOR_FIRST_SEEN_SQL}) a),
w AS (SELECT m - INTERVAL 1 MINUTE AS window_start FROM f UNION ALL SELECT m FROM f)
SELECT window_start, window_start + INTERVAL 2 MINUTE AS window_end, count(*) AS newcomers FROM w GROUP BY ALL
"""

TOP_AUTHORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY window_start DESC, count DESC, author ASC NULLS LAST) AS INTEGER) AS rank,
       window_start, window_end, author, count
FROM ({WINDOWED_AUTHOR_COUNTS_SQL}) c
ORDER BY rank LIMIT 10
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY window_start DESC, count DESC, word ASC) AS INTEGER) AS rank,
       window_start, window_end, word, count
FROM ({WINDOWED_WORD_COUNTS_SQL}) c
ORDER BY rank LIMIT 10
"""

TOP_AUTHORS_PER_WINDOW_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (PARTITION BY window_start
              ORDER BY count DESC, author ASC NULLS LAST) AS INTEGER) AS rank,
         window_start, window_end, author, count
  FROM ({WINDOWED_AUTHOR_COUNTS_SQL}) c) WHERE rank <= 10
"""

TOP_WORDS_PER_WINDOW_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (PARTITION BY window_start
              ORDER BY count DESC, word ASC) AS INTEGER) AS rank,
         window_start, window_end, word, count
  FROM ({WINDOWED_WORD_COUNTS_SQL}) c) WHERE rank <= 10
"""

LATEST_WINDOW_LEADERS_SQL = f"""
WITH c AS ({WINDOWED_AUTHOR_COUNTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY count DESC, author ASC NULLS LAST) AS INTEGER) AS rank,
       window_start, window_end, author, count
FROM c WHERE window_end = (SELECT max(window_end) FROM c)
"""

TOP_TOPICS_PER_WINDOW_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (PARTITION BY window_start
              ORDER BY count DESC, topic ASC NULLS LAST) AS INTEGER) AS rank,
         window_start, window_end, topic, count
  FROM ({_SLIDING_SQL}
        SELECT window_start, window_end, topic, count(*) AS count
        FROM w GROUP BY window_start, window_end, topic) c) WHERE rank <= 10
"""

MESSAGE_AUTHOR_RANKS_SQL = f"""
WITH c AS (
  SELECT author, "window"."end" AS window_end, arg_max(count, (epoch_id, count)) AS count
  FROM window_snapshots WHERE author IS NOT NULL AND "window"."end" IS NOT NULL GROUP BY ALL),
b AS (SELECT *, CAST(rank() OVER (PARTITION BY window_end ORDER BY count DESC) AS INTEGER) AS rank FROM c)
SELECT m."partition", m."offset", m."timestamp", m.author, b.window_end, b.rank, b.count
FROM ({DECODED_MESSAGES_SQL}) m ASOF LEFT JOIN b ON m.author = b.author AND m."timestamp" >= b.window_end
"""
