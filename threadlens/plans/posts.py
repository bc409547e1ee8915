"""Jobs over the exported post table: scanning, the SQL view, validation, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators import clean
from threadlens.sources.tables import register_posts, scan_posts as _scan, table_path


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scan(spark, table_path(data_dir, "scraped_posts"))


def scan_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post table with its declared schema; a mismatching file fails the read."""
    return _posts(spark, data_dir)


def posts_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the post table as the session view ``posts`` and query it with SQL."""
    return register_posts(_posts(spark, data_dir), "posts")


def validate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post with ``missing``: the fields that are null or empty."""
    return clean.validate_posts(_posts(spark, data_dir))


def drop_null_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with no null field; empty strings and repeats stay."""
    return clean.drop_null_posts(_posts(spark, data_dir))


def drop_empty_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author and content of complete posts with non-empty content."""
    return clean.drop_empty_content(_posts(spark, data_dir))


def user_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per author name; every row with a non-null author counts."""
    return (
        _posts(spark, data_dir)
        .where(F.col("author").isNotNull())
        .groupBy(F.col("author").alias("user_name"))
        .agg(F.count(F.lit(1)).alias("post_count"))
    )


# Reference SQL (DuckDB dialect) over the same tables, used to check these jobs.
SCAN_POSTS_SQL = "SELECT topic, author, content FROM scraped_posts"
POSTS_SQL_VIEW_SQL = SCAN_POSTS_SQL

VALIDATE_POSTS_SQL = """
SELECT topic, author, content,
       list_filter(['topic', 'author', 'content'], lambda f, i:
         CASE i WHEN 1 THEN coalesce(topic, '') = ''
                WHEN 2 THEN coalesce(author, '') = ''
                ELSE coalesce(content, '') = '' END) AS missing
FROM scraped_posts
"""

DROP_NULL_POSTS_SQL = """
SELECT topic, author, content FROM scraped_posts
WHERE topic IS NOT NULL AND author IS NOT NULL AND content IS NOT NULL
"""

DROP_EMPTY_CONTENT_SQL = f"SELECT author, content FROM ({DROP_NULL_POSTS_SQL}) p WHERE content <> ''"

USER_POST_COUNTS_SQL = """
SELECT author AS user_name, count(*) AS post_count FROM scraped_posts
WHERE author IS NOT NULL GROUP BY author
"""
