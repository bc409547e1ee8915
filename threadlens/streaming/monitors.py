"""Long-running monitors over the post feed.

Each monitor is a named Structured Streaming query with its own checkpoint, so a
stopped or failed monitor resumes where it left off.  Results go to file stores
through ``foreachBatch`` writers that overwrite exactly one place per epoch, so
replaying an epoch after a failure never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadlens.operators import growth
from threadlens.sources.buckets import BucketTable
from threadlens.sources.storage import materialize, path_exists
from threadlens.streaming import frequent, windows

LIVE_TRIGGER = {"processingTime": "1 minute"}
DRAIN_TRIGGER = {"availableNow": True}


def _trigger(writer, trigger: dict):
    return writer.trigger(**trigger)


def ingest(decoded: DataFrame, path: str, checkpoint: str, trigger: dict = DRAIN_TRIGGER,
           name: str = "feed_ingest") -> StreamingQuery:
    """Append decoded messages to a Parquet folder; the file sink commits each epoch once."""
    writer = (
        decoded.writeStream.queryName(name).format("parquet").outputMode("append")
        .option("path", path).option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


def _snapshot_writer(path: str, key: str, per_window_k: int | None = None):
    """foreachBatch body: rank a complete-mode result and store it as its epoch.

    With ``per_window_k`` the complete counts are ranked within each window (the
    batch DataFrame allows ``row_number``); otherwise the overall top k is ranked.
    Each snapshot goes to its own ``epoch_id`` partition; a retried epoch
    replaces only that partition, and earlier snapshots are kept.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        if per_window_k:
            ranked = windows.top_per_window(batch, key, per_window_k)
        else:
            ranked = windows.rank_overall(batch, key)
        (
            ranked.withColumn("epoch_id", F.lit(epoch_id).cast("bigint"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch_id").parquet(path)
        )

    return write


def leaderboard(
    counts: DataFrame,
    key: str,
    path: str,
    checkpoint: str,
    name: str,
    k: int = 10,
    trigger: dict = LIVE_TRIGGER,
    per_window: bool = False,
) -> StreamingQuery:
    """Keep the k highest (window, key) counts as a snapshot refreshed every trigger.

    Complete mode re-emits the sorted top k of all windows each refresh; the
    snapshot folder always holds the latest, ranked 1..k.  With ``per_window``
    the k highest of every window are kept instead.
    """
    result = counts if per_window else windows.top_overall(counts, key, k)
    writer = (
        result.writeStream.queryName(name).outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_snapshot_writer(path, key, k if per_window else None))
    )
    return _trigger(writer, trigger).start()


def latest_snapshot(spark, path: str) -> DataFrame:
    """The newest leaderboard snapshot a monitor stored (its greatest epoch)."""
    stored = spark.read.parquet(path)
    newest = stored.agg(F.max("epoch_id").alias("m")).first()["m"]
    return stored.where(F.col("epoch_id") == F.lit(newest)).drop("epoch_id")


def start_monitors(
    decoded: DataFrame,
    store: str,
    trigger: dict = LIVE_TRIGGER,
    k: int = 10,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the author and word leaderboards side by side on the same feed."""
    authors = windows.windowed_author_counts(decoded.select("timestamp", "author"))
    words = windows.windowed_word_counts(decoded.select("timestamp", "content"))
    q1 = leaderboard(authors, "author", f"{store}/author_leaderboard", f"{store}/_checkpoints/authors",
                     "author_leaderboard", k, trigger)
    q2 = leaderboard(words, "word", f"{store}/word_leaderboard", f"{store}/_checkpoints/words",
                     "word_leaderboard", k, trigger)
    return q1, q2


def _epoch_writer(path: str):
    """foreachBatch body: write the epoch's changed counts into its own partition.

    Dynamic partition overwrite replaces ``epoch_id=<n>`` only, so a retried
    epoch rewrites its own rows and never adds copies.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.withColumn("epoch_id", F.lit(epoch_id).cast("bigint"))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch_id")
            .parquet(path)
        )

    return write


def snapshot_sink(
    counts: DataFrame, path: str, checkpoint: str, trigger: dict = LIVE_TRIGGER,
    name: str = "window_snapshots",
) -> StreamingQuery:
    """Append each micro-batch's changed (window, author) totals, tagged with its epoch."""
    writer = (
        counts.writeStream.queryName(name).outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_epoch_writer(path))
    )
    return _trigger(writer, trigger).start()


def newest_per_key(snapshots: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the row of its greatest epoch (the running total at that epoch)."""
    return snapshots.groupBy(*keys).agg(F.max_by("count", "epoch_id").alias("count"))


def first_copies_sink(
    decoded: DataFrame, store: str, trigger: dict = LIVE_TRIGGER, name: str = "first_copies"
) -> tuple[StreamingQuery, StreamingQuery]:
    """Track the earliest copy of every message payload, for re-send deduplication.

    ``decoded`` needs ``value`` next to the decoded fields.  A stateful
    aggregation keyed by the payload keeps the earliest (timestamp, partition,
    offset) copy; each micro-batch's changes are stored by epoch, so the newest
    entry per payload is its earliest copy over the whole stream.  Messages with
    a null payload are each kept, in a second store.
    """
    first = F.min(F.struct("timestamp", "partition", "offset", "author")).alias("first")
    firsts = decoded.where(F.col("value").isNotNull()).groupBy("value").agg(first)
    q1 = _trigger(
        firsts.writeStream.queryName(name).outputMode("update")
        .option("checkpointLocation", f"{store}/_checkpoints/firsts")
        .foreachBatch(_epoch_writer(f"{store}/firsts")),
        trigger,
    ).start()
    nulls = decoded.where(F.col("value").isNull()).select("timestamp", "partition", "offset", "author")
    q2 = _trigger(
        nulls.writeStream.queryName(f"{name}_null").format("parquet").outputMode("append")
        .option("path", f"{store}/null_payloads")
        .option("checkpointLocation", f"{store}/_checkpoints/nulls"),
        trigger,
    ).start()
    return q1, q2


def kept_messages(spark, store: str) -> DataFrame:
    """(timestamp, author) of the messages that count after deduplication."""
    firsts = spark.read.parquet(f"{store}/firsts")
    newest = firsts.groupBy("value").agg(F.max_by("first", "epoch_id").alias("first"))
    kept = newest.select("first.timestamp", "first.author")
    return kept.unionByName(spark.read.parquet(f"{store}/null_payloads").select("timestamp", "author"))


def session_sink(
    decoded: DataFrame, path: str, checkpoint: str, trigger: dict = LIVE_TRIGGER, gap_minutes: int = 30,
    buckets: int = 64, name: str = "author_sessions",
) -> StreamingQuery:
    """Keep every author's sessions up to date in a bucketed table.

    A late message extends a stored session, starts one, or joins two. Each micro-batch is
    combined per author first and then rewrites only the buckets of its authors; the epoch
    numbers the update, so a repeated one is not counted twice.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        parts = windows.session_parts(batch, gap_minutes=gap_minutes).transform(materialize)
        BucketTable(batch.sparkSession, path, ["author"], buckets).update(
            parts, lambda stored, new: windows.join_sessions(stored.unionByName(new), gap_minutes=gap_minutes), epoch_id)

    writer = decoded.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, trigger).start()


def community_sink(
    decoded: DataFrame, path: str, checkpoint: str, trigger: dict = LIVE_TRIGGER, buckets: int = 64,
    name: str = "communities",
) -> StreamingQuery:
    """Keep every author's community up to date as messages arrive, in whatever order.

    ``<path>/first_posts`` holds the hour of each author's first message in each thread and
    ``<path>/communities`` the community of each author, both in buckets. A micro-batch is
    merged into the stored communities; one that is repeated after a failure changes nothing more.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        new = growth.first_posts(batch).transform(materialize)
        if new.isEmpty():
            return
        posts = BucketTable(spark, f"{path}/first_posts", ["topic"], buckets)
        members, known = new.select("topic", "author", F.lit(True).alias("new")), posts.read_near(new)
        if known is not None:
            members = members.unionByName(known.select("topic", "author", F.lit(False).alias("new")))
        # A stored author of a thread stands for all others stored there, who share a community.
        anchors = members.groupBy("topic").agg(F.min(F.struct("new", "author")).alias("first"))
        links = new.join(anchors, "topic").select(
            F.col("author").alias("a"), F.col("first.author").alias("b")).distinct().transform(materialize)
        authors = BucketTable(spark, f"{path}/communities", ["author"], buckets)
        stored = authors.read()
        if stored is None:
            stored = spark.createDataFrame([], "author string, community string")
        changed = growth.merge_communities(stored, links).transform(materialize)
        authors.update(changed, lambda old, more: old.join(more, "author", "left_anti").unionByName(more), epoch_id)
        # Last, so that a repeated batch still finds the threads as they were.
        posts.update(new, lambda old, more: old.unionByName(more).groupBy("topic", "author").agg(
            F.min("hour").alias("hour")), epoch_id)

    writer = decoded.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, trigger).start()


def frequent_words_sink(
    words: DataFrame, path: str, checkpoint: str, trigger: dict = LIVE_TRIGGER, error: float = 0.0001,
    name: str = "frequent_words",
) -> StreamingQuery:
    """Keep a summary of the most used words since the stream began, of bounded size.

    Each epoch merges its words into the newest summary before it and stores the result in
    its own partition, which a repeated epoch replaces.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark, earlier = batch.sparkSession, None
        if path_exists(spark, path):
            stored = spark.read.parquet(path).where(F.col("epoch_id") < epoch_id)
            newest = stored.agg(F.max("epoch_id")).first()[0]
            if newest is not None:
                earlier = stored.where(F.col("epoch_id") == newest).drop("epoch_id").transform(materialize)
        summary = frequent.merge_words(earlier, batch, error)
        summary.withColumn("epoch_id", F.lit(epoch_id).cast("bigint")).coalesce(1).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("epoch_id").parquet(path)

    writer = words.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, trigger).start()
