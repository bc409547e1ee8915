"""Streaming jobs over the stored post feed, each drained to completion.

Each job reads ``post_messages`` as a file stream, runs the same monitor a live
deployment runs (with ``availableNow`` instead of a one-minute trigger, so the
run ends when the input is drained), and returns what the monitor stored.
Checkpoints and stores live in a fresh folder below the shared checkpoint root;
pointing a job at an existing folder resumes it from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens import schemas
from threadlens.functions import fragments
from threadlens.operators import extract, growth
from threadlens.operators.graph import distinct_estimate
from threadlens.plans import feed as batch_feed
from threadlens.sources.buckets import BucketTable
from threadlens.sources.storage import job_dir
from threadlens.sources.tables import scan_posts, table_path
from threadlens.streaming import feed, frequent, monitors, snapshots, windows


def _stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    messages = feed.read_messages(spark, table_path(data_dir, "post_messages"), max_files_per_trigger=max_files)
    return feed.decode_messages(messages)


def ingest_feed_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed into a decoded message store; restart-safe via its checkpoint."""
    out = out_dir or job_dir(spark, "ingest_feed_messages")
    q = monitors.ingest(_stream(spark, data_dir), f"{out}/messages", f"{out}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/messages").select(
        "partition", "offset", "timestamp", "topic", "author", "content"
    )


def _leaderboards(spark: SparkSession, data_dir: str, out_dir: str | None) -> str:
    out = out_dir or job_dir(spark, "leaderboards")
    q1, q2 = monitors.start_monitors(_stream(spark, data_dir), out, monitors.DRAIN_TRIGGER)
    q1.awaitTermination()
    q2.awaitTermination()
    return out


def author_leaderboard_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The streaming top-10 (window, author) leaderboard, as of the end of the feed."""
    out = out_dir or job_dir(spark, "author_leaderboard")
    counts = windows.windowed_author_counts(_stream(spark, data_dir).select("timestamp", "author"))
    monitors.leaderboard(
        counts, "author", f"{out}/author_leaderboard", f"{out}/_checkpoints/authors",
        "author_leaderboard", trigger=monitors.DRAIN_TRIGGER,
    ).awaitTermination()
    return monitors.latest_snapshot(spark, f"{out}/author_leaderboard").select(
        F.col("rank").cast("int"), "window_start", "window_end", "author", "count"
    )


def word_leaderboard_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The streaming top-10 (window, word) leaderboard, run beside the author leaderboard."""
    out = _leaderboards(spark, data_dir, out_dir)
    return monitors.latest_snapshot(spark, f"{out}/word_leaderboard").select(
        F.col("rank").cast("int"), "window_start", "window_end", "word", "count"
    )


def window_snapshot_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream windowed author counts into the epoch-tagged store; read back the newest totals."""
    out = out_dir or job_dir(spark, "window_snapshot_sink")
    counts = windows.windowed_author_counts(_stream(spark, data_dir).select("timestamp", "author"))
    q = monitors.snapshot_sink(counts, f"{out}/snapshots", f"{out}/_checkpoint", monitors.DRAIN_TRIGGER)
    q.awaitTermination()
    stored = spark.read.parquet(f"{out}/snapshots")
    newest = monitors.newest_per_key(stored, ["window", "author"])
    return windows.flatten_window(newest).select("window_start", "window_end", "author", "count")


def author_sessions_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """When each author was active, kept up to date by a stream: late messages may join two sessions."""
    out = out_dir or job_dir(spark, "author_sessions_stream")
    decoded = _stream(spark, data_dir).select("timestamp", "author")
    monitors.session_sink(decoded, f"{out}/sessions", f"{out}/_checkpoint", monitors.DRAIN_TRIGGER).awaitTermination()
    stored = BucketTable(spark, f"{out}/sessions", ["author"]).read()
    if stored is None:  # no message has an author
        return windows.sessions(batch_feed.decode_messages(spark, data_dir).select("timestamp", "author"))
    return stored.select("author", "session_start", "session_end", "messages")


def community_growth(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hour by hour, the communities of the feed that formed, grew or merged.

    A stream keeps the stored communities up to date; the report covers all messages so far.
    """
    out = out_dir or job_dir(spark, "community_growth")
    decoded = _stream(spark, data_dir)
    monitors.community_sink(decoded, out, f"{out}/_checkpoint", monitors.DRAIN_TRIGGER).awaitTermination()
    first = BucketTable(spark, f"{out}/first_posts", ["topic"]).read()
    if first is None:  # no message is complete
        first = spark.createDataFrame([], "topic string, author string, hour long")
    return growth.community_growth(first)


def frequent_words(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, share: float = 0.001, error: float = 0.0001,
) -> DataFrame:
    """The most used words of the whole feed, from a summary whose size doesn't grow with the vocabulary."""
    out = out_dir or job_dir(spark, "frequent_words")
    words = windows.stream_words(_stream(spark, data_dir)).select("word")
    monitors.frequent_words_sink(
        words, f"{out}/summary", f"{out}/_checkpoint", monitors.DRAIN_TRIGGER, error).awaitTermination()
    return frequent.frequent_words(monitors.latest_snapshot(spark, f"{out}/summary"), share, error)


def crawl_to_dashboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A leaderboard chart of every window, from stored pages through the feed and the count store.

    Two streams run one after the other: pages become feed messages, whose record time is
    the page's fetch time, and messages become window counts tagged with their epoch.
    Both resume from their checkpoints below ``<out>``; the file sink's log and the epoch
    partitions keep a repeated micro-batch from counting twice.
    """
    out = out_dir or job_dir(spark, "crawl_to_dashboard")
    pages = feed.read_stream(spark, table_path(data_dir, "thread_pages"), schemas.THREAD_PAGE)
    keep = ["url", "fetched_at"]
    posts = extract.extract_own_text(extract.parse_pages(pages, keep), keep).withColumn(
        "content", fragments.flatten_own_text("fragments"))
    messages = feed.encode_posts(posts, F.col("fetched_at").alias("timestamp"))
    monitors.ingest(messages, f"{out}/feed", f"{out}/_checkpoints/feed", name="page_posts").awaitTermination()
    # The plain folder name makes the reader follow the sink's log of finished files.
    published = spark.readStream.schema(schemas.MESSAGE).parquet(f"{out}/feed")
    counts = windows.windowed_author_counts(feed.decode_messages(published).select("timestamp", "author"))
    monitors.snapshot_sink(
        counts, f"{out}/snapshots", f"{out}/_checkpoints/counts", monitors.DRAIN_TRIGGER, "page_post_counts",
    ).awaitTermination()
    newest = monitors.newest_per_key(spark.read.parquet(f"{out}/snapshots"), ["window", "author"])
    charts = snapshots.chart_history(newest.withColumn("epoch_id", F.lit(0)))
    start = F.col("window_end") - F.expr(f"INTERVAL {windows.SIZE}")
    return charts.select(start.alias("window_start"), "window_end", "labels", "data")


def watermarked_author_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Windowed author counts in append mode with a two-minute watermark.

    Messages more than two minutes behind the latest record time seen are
    dropped and finished windows are evicted from state; a window is emitted once,
    when the watermark passes its end.
    """
    out = out_dir or job_dir(spark, "watermarked_author_counts")
    late_aware = windows.with_lateness(_stream(spark, data_dir).select("timestamp", "author"))
    counts = windows.flatten_window(windows.windowed_author_counts(late_aware))
    writer = (
        counts.writeStream.queryName("watermarked_author_counts").outputMode("append").format("parquet")
        .option("path", f"{out}/counts").option("checkpointLocation", f"{out}/_checkpoint")
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(f"{out}/counts").select("window_start", "window_end", "author", "count")


def approx_window_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-null authors per sliding window, within about 1%."""
    decoded = batch_feed.decode_messages(spark, data_dir).select("timestamp", "author")
    counts = decoded.groupBy(F.window("timestamp", windows.SIZE, windows.SLIDE).alias("window")).agg(
        distinct_estimate("author").alias("authors")
    )
    return windows.flatten_window(counts)


def deduplicated_author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed author counts with re-sent messages (identical payload) counted once.

    The earliest copy of each payload by (timestamp, partition, offset) is kept
    with one aggregation keyed by the payload (``min`` of a struct), which
    combines partially on the map side; null payloads are all kept.
    """
    messages = feed.read_messages(spark, table_path(data_dir, "post_messages"), streaming=False)
    firsts = messages.where(F.col("value").isNotNull()).groupBy("value").agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    ).select("value", "first.*")
    kept = firsts.unionByName(messages.where(F.col("value").isNull()).select(
        "value", "timestamp", "partition", "offset"))
    counts = windows.windowed_author_counts(feed.decode_messages(kept).select("timestamp", "author"))
    return windows.flatten_window(counts)


def deduplicated_author_counts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The re-send deduplicated window counts, computed by the streaming monitor.

    The feed is read as a stream; the earliest copy of each payload is kept in
    streaming state and stored per epoch, and the counts are taken over the kept
    copies once the stream is drained.
    """
    out = out_dir or job_dir(spark, "deduplicated_author_counts_stream")
    decoded = feed.decode_messages(
        feed.read_messages(spark, table_path(data_dir, "post_messages")), keep_value=True
    )
    q1, q2 = monitors.first_copies_sink(decoded, out, monitors.DRAIN_TRIGGER)
    q1.awaitTermination()
    q2.awaitTermination()
    counts = windows.windowed_author_counts(monitors.kept_messages(spark, out))
    return windows.flatten_window(counts).select("window_start", "window_end", "author", "count")


def publish_posts_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode every post of the post table as a JSON message and append it to the feed folder."""
    out = out_dir or job_dir(spark, "publish_posts_feed")
    feed.publish_posts(scan_posts(spark, table_path(data_dir, "scraped_posts")), f"{out}/feed")
    return spark.read.parquet(f"{out}/feed").select("value")


# Reference SQL (DuckDB dialect) over the same tables, used to check these jobs.
_DECODED = batch_feed.DECODED_MESSAGES_SQL
AUTHOR_LEADERBOARD_STREAM_SQL = batch_feed.TOP_AUTHORS_SQL
WORD_LEADERBOARD_STREAM_SQL = batch_feed.TOP_WORDS_SQL
WINDOW_SNAPSHOT_SINK_SQL = batch_feed.WINDOWED_AUTHOR_COUNTS_SQL

INGEST_FEED_MESSAGES_SQL = _DECODED

DEDUPLICATED_AUTHOR_COUNTS_SQL = _DECODED.replace(
    "FROM post_messages",
    """FROM (SELECT * FROM post_messages
        QUALIFY value IS NULL
             OR row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") = 1)""",
)
DEDUPLICATED_AUTHOR_COUNTS_SQL = f"""
WITH d AS ({DEDUPLICATED_AUTHOR_COUNTS_SQL}),
b AS (SELECT *, to_timestamp(floor(epoch("timestamp") / 60) * 60) AS m0 FROM d),
w AS (
  SELECT m0 - INTERVAL 1 MINUTE AS window_start, m0 + INTERVAL 1 MINUTE AS window_end, author FROM b
  UNION ALL
  SELECT m0, m0 + INTERVAL 2 MINUTE, author FROM b
)
SELECT window_start, window_end, author, count(*) AS count FROM w GROUP BY ALL
"""

DEDUPLICATED_AUTHOR_COUNTS_STREAM_SQL = DEDUPLICATED_AUTHOR_COUNTS_SQL

AUTHOR_SESSIONS_STREAM_SQL = batch_feed.AUTHOR_SESSIONS_SQL
