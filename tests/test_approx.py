"""Approximate distinct counts stay within 5% of the exact counts."""

import os

from pyspark.sql import functions as F

from oracle import data_dir
from threadlens.operators import graph as g
from threadlens.plans import streams
from threadlens.sources.tables import scan_posts, table_path
from threadlens.streaming import feed, windows


def _within(est, exact):
    return exact == 0 and est == 0 or abs(est - exact) <= 0.05 * exact


def test_topic_estimates(spark):
    posts = scan_posts(spark, table_path(data_dir("sf0.01"), "scraped_posts"))
    est = g.approx_topic_distinct_authors(posts)
    exact = posts.na.drop().groupBy("topic").agg(F.countDistinct("author").alias("n"))
    rows = est.join(exact, "topic", "full").collect()
    assert rows and all(_within(r.authors, r.n) for r in rows)


def test_window_estimates_batch_and_stream(spark, scratch):
    folder = data_dir("odd")
    est = streams.approx_window_distinct_authors(spark, folder)
    decoded = feed.decode_messages(feed.read_messages(spark, table_path(folder, "post_messages"), streaming=False))
    exact = windows.flatten_window(
        decoded.groupBy(F.window("timestamp", "2 minutes", "1 minute").alias("window"))
        .agg(F.countDistinct("author").alias("n"))
    )
    rows = est.join(exact, ["window_start", "window_end"], "full").collect()
    assert rows and all(_within(r.authors, r.n) for r in rows)

    stream = feed.decode_messages(feed.read_messages(spark, table_path(folder, "post_messages")))
    live = stream.groupBy(F.window("timestamp", "2 minutes", "1 minute").alias("window")).agg(
        F.approx_count_distinct("author", 0.01).cast("double").alias("authors")
    )
    q = (live.writeStream.outputMode("complete").format("memory").queryName("approx_windows")
         .option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = windows.flatten_window(spark.table("approx_windows"))
    assert sorted(streamed.collect()) == sorted(est.collect())
