"""Jobs over the web app's relational tables (users, topics, posts, uploads)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators import relational as rel
from threadlens.operators.clean import split_valid, validate_posts
from threadlens.sources.storage import ensure_checkpoint_dir, job_dir, materialize, path_exists
from threadlens.sources.tables import read_table, scan_entities as _scan_entities, scan_posts, table_path
from threadlens.streaming import feed


def _tables(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "forum_users"),
        read_table(spark, data_dir, "forum_topics"),
        read_table(spark, data_dir, "forum_posts"),
    )


def post_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored post with its topic name, user name and content."""
    users, topics, posts = _tables(spark, data_dir)
    return rel.post_listing(posts, users, topics)


def topic_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which users took part in which topics, each pair once."""
    users, topics, posts = _tables(spark, data_dir)
    return rel.topic_participants(posts, users, topics)


def nested_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user with their posts nested."""
    users, _, posts = _tables(spark, data_dir)
    return rel.nested_users(users, posts)


def nested_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic with its posts nested."""
    _, topics, posts = _tables(spark, data_dir)
    return rel.nested_topics(topics, posts)


def nested_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post with its user and topic nested."""
    users, topics, posts = _tables(spark, data_dir)
    return rel.nested_posts(posts, users, topics)


def export_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored post as a JSON record of model name, primary key and fields."""
    return rel.export_posts(read_table(spark, data_dir, "forum_posts"))


def scan_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """All users, topics and posts as one tagged listing."""
    users, topics, posts = _tables(spark, data_dir)
    return _scan_entities(users, topics, posts)


def remove_users_cascade(
    spark: SparkSession, data_dir: str, user_ids=(1,), topic_ids=(2,), out_dir: str | None = None
) -> DataFrame:
    """Delete users and topics with their posts; rewrite the three tables; return remaining posts."""
    out = out_dir or job_dir(spark, "remove_users_cascade")
    users, topics, posts = rel.cascade_delete(*_tables(spark, data_dir), user_ids, topic_ids)
    users.write.mode("errorifexists").parquet(f"{out}/forum_users")
    topics.write.mode("errorifexists").parquet(f"{out}/forum_topics")
    posts.write.mode("errorifexists").parquet(f"{out}/forum_posts")
    return spark.read.parquet(f"{out}/forum_posts").select("id", "user_id", "topic_id", "content")


def user_post_count_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill and write the post-count table: posts per user name."""
    out = out_dir or job_dir(spark, "user_post_count_table")
    users, _, posts = _tables(spark, data_dir)
    rel.user_post_count_table(posts, users).write.mode("errorifexists").parquet(f"{out}/post_count")
    return spark.read.parquet(f"{out}/post_count")


def load_entity_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load scraped posts into users, topics and posts tables with surrogate keys."""
    ensure_checkpoint_dir(spark)
    out = out_dir or job_dir(spark, "load_entity_model")
    users, topics, posts = rel.load_entity_model(scan_posts(spark, table_path(data_dir, "scraped_posts")))
    users.write.mode("errorifexists").parquet(f"{out}/users")
    topics.write.mode("errorifexists").parquet(f"{out}/topics")
    posts.write.mode("errorifexists").parquet(f"{out}/posts")
    return spark.read.parquet(f"{out}/posts")


def upload_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Review post submissions: append accepted ones as new posts, report errors for the rest.

    ``<out>/forum_posts`` starts as a copy of the existing posts. Accepted posts get ids
    above all in it and are appended, so runs into one folder never repeat an id; they
    are also exported as JSON records to ``<out>/post_records``.
    """
    ensure_checkpoint_dir(spark)
    out = out_dir or job_dir(spark, "upload_posts")
    users, topics, posts = _tables(spark, data_dir)
    if not path_exists(spark, f"{out}/forum_posts"):
        posts.write.parquet(f"{out}/forum_posts")
    posts = spark.read.schema(posts.schema).parquet(f"{out}/forum_posts")
    reviewed = rel.review_uploads(read_table(spark, data_dir, "post_uploads"), users, topics, posts)
    reviewed = reviewed.transform(materialize)
    new_posts = reviewed.where(F.col("status") == "accepted").select(
        F.col("post_id").alias("id"), "user_id", "topic_id", "content"
    )
    new_posts.write.mode("append").parquet(f"{out}/forum_posts")
    rel.export_posts(new_posts).write.mode("append").parquet(f"{out}/post_records")
    return reviewed.select("upload_id", "status", "errors", "post_id")


def merge_feed_into_forum(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the post feed into the web app's tables: names matched, missing ones created, each post once.

    The tables with the new rows appended are written below ``<out>``, a new folder.
    ``<out>/quarantine`` has the invalid messages with their failing fields, and
    ``<out>/long_names`` the new names that the app's 200 characters can't hold.
    """
    out = out_dir or job_dir(spark, "merge_feed_into_forum")
    users, topics, posts = _tables(spark, data_dir)
    messages = feed.read_messages(spark, table_path(data_dir, "post_messages"), streaming=False)
    valid, rejected = split_valid(validate_posts(feed.decode_messages(messages, keep_value=True, keep_case=True)))
    rejected.write.mode("errorifexists").parquet(f"{out}/quarantine")
    loaded, authors, titles = rel.merge_messages(valid, users, topics, posts)
    names = []
    for name, table, found in (("forum_users", users, authors), ("forum_topics", topics, titles)):
        new = found.where("new").select("id", "name")
        table.unionByName(new).write.mode("errorifexists").parquet(f"{out}/{name}")
        names.append(new.where(F.length("name") > rel.NAME_LIMIT).withColumn("table", F.lit(name)))
    names[0].unionByName(names[1]).write.mode("errorifexists").parquet(f"{out}/long_names")
    posts.unionByName(loaded.select(F.col("post_id").alias("id"), "user_id", "topic_id", "content")).write.mode(
        "errorifexists").parquet(f"{out}/forum_posts")
    return loaded


# Reference SQL (DuckDB dialect) over the same tables, used to check these jobs.
POST_LISTING_SQL = """
SELECT p.id, t.name AS topic, u.name AS author, p.content
FROM forum_posts p JOIN forum_users u ON u.id = p.user_id JOIN forum_topics t ON t.id = p.topic_id
"""

TOPIC_PARTICIPANTS_SQL = """
SELECT DISTINCT p.topic_id, t.name AS topic, p.user_id, u.name AS author
FROM forum_posts p JOIN forum_users u ON u.id = p.user_id JOIN forum_topics t ON t.id = p.topic_id
"""

NESTED_USERS_SQL = """
SELECT u.id, u.name,
       coalesce(list(struct_pack(id := p.id, topic_id := p.topic_id, content := p.content) ORDER BY p.id)
                FILTER (WHERE p.id IS NOT NULL), []) AS posts
FROM forum_users u LEFT JOIN forum_posts p ON p.user_id = u.id GROUP BY u.id, u.name
"""

NESTED_TOPICS_SQL = """
SELECT t.id, t.name,
       coalesce(list(struct_pack(id := p.id, user_id := p.user_id, content := p.content) ORDER BY p.id)
                FILTER (WHERE p.id IS NOT NULL), []) AS posts
FROM forum_topics t LEFT JOIN forum_posts p ON p.topic_id = t.id GROUP BY t.id, t.name
"""

NESTED_POSTS_SQL = """
SELECT p.id, p.content, struct_pack(id := u.id, name := u.name) AS "user",
       struct_pack(id := t.id, name := t.name) AS topic
FROM forum_posts p JOIN forum_users u ON u.id = p.user_id JOIN forum_topics t ON t.id = p.topic_id
"""

SCAN_ENTITIES_SQL = """
SELECT 'user' AS entity, id, name, NULL::BIGINT AS user_id, NULL::BIGINT AS topic_id, NULL::VARCHAR AS content FROM forum_users
UNION ALL SELECT 'topic', id, name, NULL, NULL, NULL FROM forum_topics
UNION ALL SELECT 'post', id, NULL, user_id, topic_id, content FROM forum_posts
"""

REMOVE_USERS_CASCADE_SQL = """
SELECT id, user_id, topic_id, content FROM forum_posts WHERE user_id NOT IN (1) AND topic_id NOT IN (2)
"""

USER_POST_COUNT_TABLE_SQL = """
SELECT u.name AS user_name, count(*) AS post_count
FROM forum_posts p JOIN forum_users u ON u.id = p.user_id GROUP BY u.name
"""
