"""Jobs that keep stores write what they return, and quarantine the rest."""

import datetime as dt
import os

from pyspark.sql import functions as F

from oracle import data_dir, duckdb_rows
from threadlens.operators import recrawl
from threadlens.plans import crawl, graph, relational, streams
from threadlens.plans.feed import DECODED_MESSAGES_SQL


def test_crawl_store_and_quarantine(spark, scratch):
    folder = data_dir("odd")
    valid = crawl.crawl_pages_to_posts(spark, folder, out_dir=scratch)
    store = spark.read.parquet(os.path.join(scratch, "post_store"))
    quarantine = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert store.count() == valid.count()
    assert quarantine.where(F.size("missing") == 0).count() == 0
    extracted = crawl.extract_posts(spark, folder).count()
    assert store.count() + quarantine.count() == extracted
    assert valid.where((F.col("topic") == "") | (F.col("author") == "") | (F.col("content") == "")).count() == 0


def test_clean_items_store(spark, scratch):
    flagged = crawl.clean_crawl_items(spark, data_dir("odd"), out_dir=scratch)
    good = spark.read.parquet(os.path.join(scratch, "post_store")).count()
    bad = spark.read.parquet(os.path.join(scratch, "quarantine")).count()
    assert good + bad == flagged.count()
    assert good == flagged.where(F.size("missing") == 0).count()


def test_uploads_append_and_export(spark, scratch):
    folder = data_dir("odd")
    result = relational.upload_posts(spark, folder, out_dir=scratch)
    accepted = result.where(F.col("status") == "accepted")
    top = spark.read.parquet(os.path.join(folder, "forum_posts.parquet")).agg(F.max("id")).first()[0]
    assert accepted.where(F.col("post_id") <= top).count() == 0
    assert accepted.select("post_id").distinct().count() == accepted.count()
    appended = spark.read.parquet(os.path.join(scratch, "forum_posts"))
    records = spark.read.parquet(os.path.join(scratch, "post_records"))
    before = spark.read.parquet(os.path.join(folder, "forum_posts.parquet")).count()
    assert appended.count() - before == records.count() == accepted.count()
    assert result.where((F.col("status") == "rejected") & F.col("post_id").isNotNull()).count() == 0
    relational.upload_posts(spark, folder, out_dir=scratch)
    twice = spark.read.parquet(os.path.join(scratch, "forum_posts"))
    assert twice.count() == before + 2 * accepted.count() == twice.select("id").distinct().count()


def test_cascade_rewrites_tables(spark, scratch):
    folder = data_dir("odd")
    remaining = relational.remove_users_cascade(spark, folder, out_dir=scratch)
    assert remaining.where((F.col("user_id") == 1) | (F.col("topic_id") == 2)).count() == 0
    users = spark.read.parquet(os.path.join(scratch, "forum_users"))
    assert users.where(F.col("id") == 1).count() == 0
    before = spark.read.parquet(os.path.join(folder, "forum_users.parquet")).count()
    assert users.count() == before - 1


def test_community_outputs(spark, scratch):
    report = graph.community_analysis(spark, data_dir("odd"), out_dir=scratch)
    sizes = spark.read.parquet(os.path.join(scratch, "community_sizes"))
    assert sizes.agg(F.sum("count")).first()[0] == report.count()
    tri = report.agg(F.sum("triangles")).first()[0]
    assert tri % 3 == 0
    edges = spark.read.parquet(os.path.join(scratch, "edges"))
    assert edges.where(F.col("src") >= F.col("dst")).count() == 0


def test_published_feed_decodes_to_the_posts(spark, scratch):
    from threadlens.plans import streams

    folder = data_dir("odd")
    published = streams.publish_posts_feed(spark, folder, out_dir=scratch)
    posts = spark.read.parquet(os.path.join(folder, "scraped_posts.parquet"))
    assert published.count() == posts.count()
    body = F.from_json(F.col("value").cast("string"), "topic string, author string, content string")
    decoded = published.select(body.alias("b")).select("b.*")
    assert decoded.exceptAll(posts).count() == 0 and posts.exceptAll(decoded).count() == 0
    # nulls are written as JSON null, never left out
    raw = published.select(F.col("value").cast("string").alias("v"))
    assert raw.where(~F.col("v").contains('"author"')).count() == 0


def test_own_text_crawl_publishes_every_post(spark, scratch):
    rows = crawl.crawl_own_text_posts(spark, data_dir("odd"), out_dir=scratch)
    feed_rows = spark.read.parquet(os.path.join(scratch, "feed"))
    body = F.from_json(F.col("value").cast("string"), "topic string, author string, content string")
    decoded = feed_rows.select(body.alias("b")).select("b.*")
    posts = rows.select("topic", "author", "content")
    assert decoded.exceptAll(posts).count() == 0 and posts.exceptAll(decoded).count() == 0


def test_recrawled_posts_are_kept_once(spark, scratch):
    folder = data_dir("odd")
    first = sorted(crawl.sync_recrawled_posts(spark, folder, out_dir=scratch).collect(), key=str)
    again = sorted(crawl.sync_recrawled_posts(spark, folder, out_dir=scratch).collect(), key=str)
    assert first == again and len({r.post for r in first}) == len(first) > 0
    fetched = {r.page_id: r.fetched_at for r in spark.read.parquet(os.path.join(folder, "thread_pages.parquet")).collect()}
    assert all(r.first_seen <= r.last_seen == fetched[r.page_id] and r.versions >= 1 for r in first)


def test_newest_version_wins_in_any_order(spark):
    at = [dt.datetime(2024, 3, 4, h) for h in range(4)]
    rows = [("post-1", 1, "u", at[0], 0, "t", "a", "old"), ("post-1", 2, "v", at[2], 0, "t", "a", "new"),
            ("post-1", 3, "u", at[1], 0, "t", "a", "old"), ("post-2", 3, "u", at[1], 1, "t", "b", "x")]
    names = ("post string, page_id long, url string, fetched_at timestamp, position int, "
             "topic string, author string, content string")
    one, two = (recrawl.post_versions(spark.createDataFrame(part, names)) for part in (rows[:2], rows[2:]))
    for merged in (recrawl.merge_versions(one, two), recrawl.merge_versions(two, one)):
        got = sorted(tuple(r) for r in recrawl.newest_posts(merged).collect())
        assert got == [("post-1", 2, "v", "t", "a", "new", at[0], at[2], 2), ("post-2", 3, "u", "t", "b", "x", at[1], at[1], 1)]


def test_feed_merges_into_the_forum_tables(spark, scratch):
    folder = data_dir("odd")
    loaded = relational.merge_feed_into_forum(spark, folder, out_dir=scratch)
    before = {n: spark.read.parquet(os.path.join(folder, f"{n}.parquet")) for n in ("forum_users", "forum_topics", "forum_posts")}
    after = {n: spark.read.parquet(os.path.join(scratch, n)) for n in before}
    assert all(before[n].exceptAll(after[n]).isEmpty() for n in before)
    assert after["forum_posts"].count() == before["forum_posts"].count() + loaded.count() > 0
    top = before["forum_posts"].agg(F.max("id")).first()[0]
    assert loaded.where(F.col("post_id") > top).select("post_id").distinct().count() == loaded.count()
    want = duckdb_rows(folder, f"""
        WITH v AS (SELECT m.*, d.topic, d.author FROM post_messages m JOIN ({DECODED_MESSAGES_SQL}) d
                   USING ("partition", "offset") WHERE d.topic <> '' AND d.author <> '' AND d.content <> ''),
        k AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") = 1),
        n AS (SELECT author, (SELECT coalesce(max(id), 0) FROM forum_users) + row_number() OVER (ORDER BY author) AS id
              FROM (SELECT DISTINCT author FROM k WHERE author NOT IN (SELECT name FROM forum_users WHERE name IS NOT NULL)))
        SELECT DISTINCT "partition", "offset", coalesce((SELECT min(id) FROM forum_users u WHERE u.name = k.author), n.id),
               n.id IS NOT NULL FROM k LEFT JOIN n USING (author)""")[1]
    got = {tuple(r) for r in loaded.select("partition", "offset", "user_id", "new_user").collect()}
    assert got == set(want)
