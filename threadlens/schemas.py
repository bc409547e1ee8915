"""Declared schemas of the tables and streams the library reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A cleaned post: three nullable strings.  Thread titles identify threads.
POST = StructType(
    [
        StructField("topic", StringType(), True),
        StructField("author", StringType(), True),
        StructField("content", StringType(), True),
    ]
)

# JSON payload of one feed message; same fields as a post.
MESSAGE_PAYLOAD = POST

# Records of the post feed as a message broker hands them over.
MESSAGE = StructType(
    [
        StructField("value", BinaryType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
    ]
)

# Post items as the crawler emits them, before cleaning.
CRAWL_ITEM = StructType(
    [
        StructField("page_url", StringType(), True),
        StructField("position", IntegerType(), True),
        StructField("topic", StringType(), True),
        StructField("author", StringType(), True),
        StructField("fragments", ArrayType(StringType(), True), True),
        StructField("scraped_at", TimestampType(), True),
    ]
)

# Stored HTTP responses of the forum.
THREAD_PAGE = StructType(
    [
        StructField("page_id", LongType(), True),
        StructField("url", StringType(), True),
        StructField("fetched_at", TimestampType(), True),
        StructField("html", StringType(), True),
    ]
)

WINDOW = StructType(
    [
        StructField("start", TimestampType(), True),
        StructField("end", TimestampType(), True),
    ]
)

# Window counts a running monitor appended once per micro-batch.
WINDOW_SNAPSHOT = StructType(
    [
        StructField("window", WINDOW, True),
        StructField("author", StringType(), True),
        StructField("count", LongType(), True),
        StructField("epoch_id", LongType(), True),
    ]
)

USER = StructType([StructField("id", LongType(), True), StructField("name", StringType(), True)])
TOPIC = USER
ENTITY_POST = StructType(
    [
        StructField("id", LongType(), True),
        StructField("user_id", LongType(), True),
        StructField("topic_id", LongType(), True),
        StructField("content", StringType(), True),
    ]
)
POST_UPLOAD = StructType(
    [
        StructField("upload_id", LongType(), True),
        StructField("user_id", LongType(), True),
        StructField("topic_id", LongType(), True),
        StructField("content", StringType(), True),
        StructField("submitted_at", TimestampType(), True),
    ]
)

CONTRACTIONS = StructType(
    [StructField("term", StringType(), True), StructField("expansion", StringType(), True)]
)
STOP_WORDS = StructType([StructField("word", StringType(), True)])
LEXICON = StructType([StructField("word", StringType(), True), StructField("freq", LongType(), True)])

# Table name -> declared schema, for the tables a data folder holds.
TABLES = {
    "scraped_posts": POST,
    "thread_pages": THREAD_PAGE,
    "crawl_items": CRAWL_ITEM,
    "post_messages": MESSAGE,
    "window_snapshots": WINDOW_SNAPSHOT,
    "forum_users": USER,
    "forum_topics": TOPIC,
    "forum_posts": ENTITY_POST,
    "post_uploads": POST_UPLOAD,
    "contraction_map": CONTRACTIONS,
    "stop_list": STOP_WORDS,
    "word_freqs": LEXICON,
}
