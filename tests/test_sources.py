"""Readers and writers: declared schemas, the SQL view, stores and previews."""

import os

import pytest

from oracle import data_dir
from threadlens.sources import scan_posts, table_path


def test_scan_posts_fails_on_schema_mismatch(spark, scratch):
    path = os.path.join(scratch, "wrong")
    spark.createDataFrame([("t", 1)], "topic string, author int").write.parquet(path)
    with pytest.raises(ValueError):
        scan_posts(spark, path)


def test_read_entities(spark):
    from threadlens.sources import read_entities

    users = read_entities(spark, "users", table_path(data_dir("odd"), "forum_users"))
    assert users.columns == ["id", "name"] and users.count() > 0
    posts = read_entities(spark, "posts", table_path(data_dir("odd"), "forum_posts"))
    assert posts.columns == ["id", "user_id", "topic_id", "content"]
