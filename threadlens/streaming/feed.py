"""Reading and decoding the post feed (keyless UTF-8 JSON messages)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from threadlens import schemas
from threadlens.functions.text import lowercase

_GLOB_CHARS = set("*?[]{}")


def _as_glob(path: str) -> str:
    """Write ``path`` as a glob that matches exactly itself.

    The file stream source treats a plain path as the partition base folder, which
    fails when the table is a single file; a glob path matches the same file or
    folder without that assumption.
    """
    path = path.rstrip("/")
    if any(c in _GLOB_CHARS for c in path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """A stored Parquet table, one file or a folder, as a stream."""
    return spark.readStream.schema(schema).parquet(_as_glob(path))


def read_messages(
    spark: SparkSession,
    path: str | None = None,
    *,
    format: str = "parquet",
    options: dict[str, str] | None = None,
    streaming: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to the post feed, or read it as a batch.

    With a broker connector (``format="kafka"``), pass ``kafka.bootstrap.servers``
    and ``subscribe``; reading starts at the earliest offset and tolerates expired
    offsets unless the options say otherwise.  The result has the broker's
    ``value``, ``timestamp``, ``partition`` and ``offset`` columns.  With a file format the stored message
    table is read with its declared schema.
    """
    opts = dict(options or {})
    if format == "kafka":
        # Subscribe from the start of the topic and keep going if old offsets expired.
        opts.setdefault("startingOffsets", "earliest")
        opts.setdefault("failOnDataLoss", "false")
        reader = spark.readStream if streaming else spark.read
        df = reader.format("kafka").options(**opts).load()
        return df.select("value", "timestamp", "partition", "offset")
    if streaming:
        reader = spark.readStream.format(format).schema(schemas.MESSAGE).options(**opts)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.load(_as_glob(path))
    from threadlens.sources.tables import read_parquet

    if format == "parquet":
        return read_parquet(spark, path, schemas.MESSAGE)
    return spark.read.format(format).schema(schemas.MESSAGE).options(**opts).load(path)


def decode_messages(
    messages: DataFrame, schema=schemas.MESSAGE_PAYLOAD, keep_value: bool = False, keep_case: bool = False
) -> DataFrame:
    """Decode each message into (partition, offset, timestamp, topic, author, content).

    ``value`` is read as UTF-8 JSON.  Missing members and JSON nulls give null; a
    value that is null, empty or anything but one JSON object gives three nulls and
    the row stays.  ``content`` is lower-cased unless ``keep_case``; topic and author keep their case.
    """
    # Read as a one-element array: text around an object, or a second one, then shows.
    objects = F.from_json(
        F.concat(F.lit("["), F.col("value").cast("string"), F.lit("]")), ArrayType(schema), {"allowSingleQuotes": "false"})
    payload = F.when(F.size(objects) == 1, objects.getItem(0))
    keep = [c for c in ("partition", "offset") if c in messages.columns]
    if keep_value:
        keep.append("value")
    content = payload.getField("content")
    return messages.select(
        *keep,
        "timestamp",
        payload.getField("topic").alias("topic"),
        payload.getField("author").alias("author"),
        (content if keep_case else lowercase(content)).alias("content"),
    )


def encode_posts(posts: DataFrame, *keep: Column) -> DataFrame:
    """Each post as a keyless message: UTF-8 JSON {topic, author, content}, nulls kept.

    ``keep`` adds columns beside ``value``, such as the record's ``timestamp``.
    """
    body = F.to_json(
        F.struct("topic", "author", "content"), {"ignoreNullFields": "false"}
    )
    return posts.select(F.encode(body, "UTF-8").alias("value"), *keep)


def publish_posts(
    posts: DataFrame,
    path: str | None = None,
    *,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Encode posts as messages and append them to the feed (a topic or a folder)."""
    messages = encode_posts(posts)
    writer = messages.write.format(format).options(**(options or {}))
    if format == "kafka":
        writer.save()
    else:
        writer.mode("append").save(path)
    return messages
