"""The web app's relational model as DataFrames: users, topics and posts.

Foreign keys become equi-joins; listings that nest children gather one parent's
children per group (``collect_list`` of structs, sorted by id), which is the
shape the API returns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.text import is_blank, strip_ws
from threadlens.operators.clean import drop_null_posts
from threadlens.operators.numbering import number_rows
from threadlens.sources.storage import materialize

NAME_LIMIT = 200
POST_MODEL = "dashboard.post"


def post_listing(posts: DataFrame, users: DataFrame, topics: DataFrame) -> DataFrame:
    """(id, topic, author, content) for every post."""
    return (
        posts.join(users.select(F.col("id").alias("user_id"), F.col("name").alias("author")), "user_id")
        .join(topics.select(F.col("id").alias("topic_id"), F.col("name").alias("topic")), "topic_id")
        .select("id", "topic", "author", "content")
    )


def topic_participants(posts: DataFrame, users: DataFrame, topics: DataFrame) -> DataFrame:
    """(topic_id, topic, user_id, author): each user/topic pair with a post, once."""
    pairs = posts.select("topic_id", "user_id").distinct()
    return (
        pairs.join(topics.select(F.col("id").alias("topic_id"), F.col("name").alias("topic")), "topic_id")
        .join(users.select(F.col("id").alias("user_id"), F.col("name").alias("author")), "user_id")
        .select("topic_id", "topic", "user_id", "author")
    )


def _nest(parents: DataFrame, posts: DataFrame, key: str, child_cols: list[str]) -> DataFrame:
    children = posts.groupBy(F.col(key).alias("id")).agg(
        F.array_sort(F.collect_list(F.struct(*child_cols))).alias("posts")
    )
    empty = F.array().cast(children.schema["posts"].dataType)
    return parents.join(children, "id", "left").select(
        "id", "name", F.coalesce("posts", empty).alias("posts")
    )


def nested_users(users: DataFrame, posts: DataFrame) -> DataFrame:
    """(id, name, posts): each user's posts as (id, topic_id, content), sorted by id."""
    return _nest(users, posts, "user_id", ["id", "topic_id", "content"])


def nested_topics(topics: DataFrame, posts: DataFrame) -> DataFrame:
    """(id, name, posts): each topic's posts as (id, user_id, content), sorted by id."""
    return _nest(topics, posts, "topic_id", ["id", "user_id", "content"])


def nested_posts(posts: DataFrame, users: DataFrame, topics: DataFrame) -> DataFrame:
    """(id, content, user{id,name}, topic{id,name}) for every post."""
    u = users.select(F.col("id").alias("user_id"), F.struct("id", "name").alias("user"))
    t = topics.select(F.col("id").alias("topic_id"), F.struct("id", "name").alias("topic"))
    return posts.join(u, "user_id").join(t, "topic_id").select("id", "content", "user", "topic")


def export_posts(posts: DataFrame, model: str = POST_MODEL) -> DataFrame:
    """(id, json): each post as {"model", "pk", "fields": {user, topic, content}}."""
    record = F.struct(
        F.lit(model).alias("model"),
        F.col("id").alias("pk"),
        F.struct(
            F.col("user_id").alias("user"), F.col("topic_id").alias("topic"), F.col("content").alias("content")
        ).alias("fields"),
    )
    return posts.select("id", F.to_json(record, {"ignoreNullFields": "false"}).alias("json"))


def cascade_delete(
    users: DataFrame,
    topics: DataFrame,
    posts: DataFrame,
    user_ids: Iterable[int] = (),
    topic_ids: Iterable[int] = (),
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove users and topics and every post that points to one of them."""
    uid, tid = list(user_ids), list(topic_ids)
    keep_users = users.where(~F.col("id").isin(uid)) if uid else users
    keep_topics = topics.where(~F.col("id").isin(tid)) if tid else topics
    keep_posts = posts
    if uid:
        keep_posts = keep_posts.where(~F.col("user_id").isin(uid))
    if tid:
        keep_posts = keep_posts.where(~F.col("topic_id").isin(tid))
    return keep_users, keep_topics, keep_posts


def user_post_count_table(posts: DataFrame, users: DataFrame) -> DataFrame:
    """(user_name, post_count): posts per user name; users sharing a name share a row."""
    counts = posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.join(users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name")), "user_id")
        .groupBy("user_name")
        .agg(F.sum("n").alias("post_count"))
    )


def load_entity_model(posts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Scraped posts into (users, topics, posts) with surrogate keys.

    Users and topics are numbered 1, 2, ... in binary name order (distributed
    numbering); every complete post, repeats included, becomes one post row.
    ``long_name`` flags names over 200 characters; nothing is truncated.
    """
    complete = drop_null_posts(posts)
    users = number_rows(
        complete.select(F.col("author").alias("name")).distinct(), ["name"], "id", start=1
    ).select("id", "name", (F.length("name") > NAME_LIMIT).alias("long_name"))
    topics = number_rows(
        complete.select(F.col("topic").alias("name")).distinct(), ["name"], "id", start=1
    ).select("id", "name", (F.length("name") > NAME_LIMIT).alias("long_name"))
    rows = (
        complete.join(users.select(F.col("name").alias("author"), F.col("id").alias("user_id"),
                                   F.col("long_name").alias("lu")), "author")
        .join(topics.select(F.col("name").alias("topic"), F.col("id").alias("topic_id"),
                            F.col("long_name").alias("lt")), "topic")
        .select(
            F.monotonically_increasing_id().alias("post_id"),
            "user_id", "topic_id", "content", (F.col("lu") | F.col("lt")).alias("long_name"),
        )
    )
    return users, topics, rows


def review_uploads(uploads: DataFrame, users: DataFrame, topics: DataFrame, posts: DataFrame) -> DataFrame:
    """(upload_id, status, errors, post_id, user_id, topic_id, content) for every upload.

    ``errors`` names, in order, user and topic when the id is null or unknown and
    content when it is null or blank.  Accepted uploads get new post ids above the
    current maximum, numbered in upload order; content is stored trimmed.
    """
    known_u = users.select(F.col("id").alias("user_id")).distinct().withColumn("_u", F.lit(True))
    known_t = topics.select(F.col("id").alias("topic_id")).distinct().withColumn("_t", F.lit(True))
    checked = uploads.join(known_u, "user_id", "left").join(known_t, "topic_id", "left")
    errors = F.array_compact(F.array(
        F.when(F.col("_u").isNull(), F.lit("user")),
        F.when(F.col("_t").isNull(), F.lit("topic")),
        F.when(F.col("content").isNull() | is_blank("content"), F.lit("content")),
    ))
    reviewed = checked.select(
        "upload_id", "user_id", "topic_id", strip_ws("content").alias("stored"), errors.alias("errors")
    ).withColumn("status", F.when(F.size("errors") == 0, "accepted").otherwise("rejected"))
    top = posts.agg(F.coalesce(F.max("id"), F.lit(0)).alias("top")).first()["top"]
    accepted = number_rows(reviewed.where(F.col("status") == "accepted").select("upload_id"),
                           ["upload_id"], "seq", start=top + 1)
    numbered = accepted.select("upload_id", F.col("seq").alias("post_id"))
    return reviewed.join(numbered, "upload_id", "left").select(
        "upload_id", "status", "errors", "post_id", "user_id", "topic_id",
        F.col("stored").alias("content"),
    )


def match_names(names: DataFrame, table: DataFrame) -> DataFrame:
    """(name, id, new) for every different name in ``names``.

    A name in ``table`` (id, name) has its smallest id there; the others are new and are
    numbered on from the table's greatest id in binary name order.
    """
    known = table.groupBy("name").agg(F.min("id").alias("id"))
    matched = names.distinct().join(known, "name", "left").transform(materialize)
    top = table.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    new = number_rows(matched.where("id is null").select("name"), ["name"], "id", start=top + 1)
    return matched.where("id is not null").select("name", "id", F.lit(False).alias("new")).unionByName(
        new.select("name", "id", F.lit(True).alias("new"))).transform(materialize)


def merge_messages(
    decoded: DataFrame, users: DataFrame, topics: DataFrame, posts: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Valid feed messages as new posts, and the users and topics they name: (posts, users, topics).

    Of messages with the same ``value`` only the earliest by timestamp, partition and
    offset counts. New post ids are distinct and above all in ``posts``.
    """
    fields = ["timestamp", "partition", "offset", "topic", "author", "content"]
    kept = decoded.groupBy("value").agg(F.min(F.struct(*fields)).alias("m")).select("m.*").transform(materialize)
    authors = match_names(kept.select(F.col("author").alias("name")), users)
    titles = match_names(kept.select(F.col("topic").alias("name")), topics)
    top = posts.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    loaded = (
        kept.join(authors.select(F.col("name").alias("author"), F.col("id").alias("user_id"), F.col("new").alias("new_user")),
                  "author")
        .join(titles.select(F.col("name").alias("topic"), F.col("id").alias("topic_id"), F.col("new").alias("new_topic")),
              "topic")
        .select("partition", "offset", (F.monotonically_increasing_id() + F.lit(top + 1)).alias("post_id"),
                "user_id", "topic_id", "content", "new_user", "new_topic")
        .transform(materialize)
    )
    return loaded, authors, titles
