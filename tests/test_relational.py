"""The relational model on a hand-made users/topics/posts set."""

import pytest

from threadlens.operators import relational as rel


@pytest.fixture()
def model(spark):
    users = spark.createDataFrame([(1, "ann"), (2, "bob"), (3, "cy")], "id bigint, name string")
    topics = spark.createDataFrame([(1, "t1"), (2, "t2")], "id bigint, name string")
    posts = spark.createDataFrame([(1, 1, 1, "a"), (2, 1, 1, "b"), (3, 2, 2, "c")],
                                  "id bigint, user_id bigint, topic_id bigint, content string")
    return users, topics, posts


def test_listings(model):
    users, topics, posts = model
    assert rel.post_listing(posts, users, topics).count() == 3
    assert rel.topic_participants(posts, users, topics).count() == 2
    nested = {r.name: [p.id for p in r.posts] for r in rel.nested_users(users, posts).collect()}
    assert nested == {"ann": [1, 2], "bob": [3], "cy": []}
    counts = {r.user_name: r.post_count for r in rel.user_post_count_table(posts, users).collect()}
    assert counts == {"ann": 2, "bob": 1}


def test_cascade_delete(model):
    users, topics, posts = model
    u, t, p = rel.cascade_delete(users, topics, posts, user_ids=[1], topic_ids=[9])
    assert [r.id for r in p.collect()] == [3]
    assert sorted(r.id for r in u.collect()) == [2, 3]
    assert t.count() == 2


def test_uploads(spark, model):
    users, topics, posts = model
    # made-up form submissions for the test
    uploads = spark.createDataFrame(
        [(10, 3, 1, " d ", None), (11, 9, 1, "x", None), (12, 1, 2, " \t", None), (13, None, None, None, None)],
        "upload_id bigint, user_id bigint, topic_id bigint, content string, submitted_at timestamp",
    )
    got = {r.upload_id: (r.status, r.errors, r.post_id, r.content)
           for r in rel.review_uploads(uploads, users, topics, posts).collect()}
    assert got[10] == ("accepted", [], 4, "d")
    assert got[11][:3] == ("rejected", ["user"], None)
    assert got[12][:3] == ("rejected", ["content"], None)
    assert got[13][:3] == ("rejected", ["user", "topic", "content"], None)


def test_export_and_entity_load(spark, model):
    import json

    _, _, posts = model
    rec = json.loads(rel.export_posts(posts).where("id = 3").first().json)
    assert rec == {"model": "dashboard.post", "pk": 3, "fields": {"user": 2, "topic": 2, "content": "c"}}
    scraped = spark.createDataFrame(
        [("t2", "bob", "x"), ("t1", "ann", "y"), ("t1", "ann", "y"), ("t1", "z" * 201, "q"), (None, "ann", "n")],
        "topic string, author string, content string",
    )
    users, topics, rows = rel.load_entity_model(scraped)
    assert [(r.id, r.name[:3], r.long_name) for r in users.orderBy("id").collect()] == [
        (1, "ann", False), (2, "bob", False), (3, "zzz", True)]
    assert [(r.id, r.name) for r in topics.orderBy("id").select("id", "name").collect()] == [(1, "t1"), (2, "t2")]
    assert rows.count() == 4
    assert rows.select("post_id").distinct().count() == 4
    assert rows.where("long_name").count() == 1
