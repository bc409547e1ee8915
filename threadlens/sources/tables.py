"""Batch readers for the forum tables and the SQL view of the post table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadlens import schemas

# Stored bytes of a table that one task gets for work on every row.
TASK_BYTES = 8 << 20
UNKNOWN_BYTES = 1 << 50


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a data folder (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _check_schema(found: StructType, declared: StructType, path: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"{path} does not match the declared schema: " + "; ".join(problems))


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read Parquet; with a schema, check the footer first and fail on any mismatch.

    Spark silently fills a missing column with nulls when a schema is imposed, so the
    footer schema (metadata only, no data scan) is compared with the declared one.
    """
    if schema is None:
        return spark.read.parquet(path)
    _check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a known forum table with its declared schema, or any other table as stored."""
    return read_parquet(spark, table_path(data_dir, name), schemas.TABLES.get(name))


def scan_posts(spark: SparkSession, path: str) -> DataFrame:
    """The post table: three nullable strings, every row as stored, repeats included."""
    return read_parquet(spark, path, schemas.POST).select("topic", "author", "content")


def scan_snapshots(
    spark: SparkSession, path: str | None = None, *, format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Stored window counts (window, author, count, epoch_id) from any data source."""
    if format == "parquet" and path is not None:
        return read_parquet(spark, path, schemas.WINDOW_SNAPSHOT)
    reader = spark.read.format(format).schema(schemas.WINDOW_SNAPSHOT).options(**(options or {}))
    return reader.load(path) if path else reader.load()


def register_posts(posts: DataFrame, name: str = "posts") -> DataFrame:
    """Expose a post table to SQL as a session view; returns ``SELECT ... FROM name``."""
    posts.createOrReplaceTempView(name)
    return posts.sparkSession.sql(f"SELECT topic, author, content FROM `{name}`")


_ENTITY_SCHEMAS = {"users": schemas.USER, "topics": schemas.TOPIC, "posts": schemas.ENTITY_POST}


def read_entities(
    spark: SparkSession, name: str, path: str | None = None, *, format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read the users, topics or posts table of the relational model.

    Parquet files are read with their declared schema; any other source (for
    example ``format="jdbc"`` with a ``url``) reads the table of that name unless
    the options name another.
    """
    schema = _ENTITY_SCHEMAS[name]
    if format == "parquet":
        return read_parquet(spark, path, schema)
    opts = dict(options or {})
    if format == "jdbc":
        opts.setdefault("dbtable", name)
    df = spark.read.format(format).options(**opts).load(*([path] if path else []))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def scan_entities(users: DataFrame, topics: DataFrame, posts: DataFrame) -> DataFrame:
    """All users, topics and posts of the relational model as one tagged listing."""
    null_s = F.lit(None).cast("string")
    null_l = F.lit(None).cast("bigint")
    return (
        users.select(F.lit("user").alias("entity"), "id", "name",
                     null_l.alias("user_id"), null_l.alias("topic_id"), null_s.alias("content"))
        .unionByName(
            topics.select(F.lit("topic").alias("entity"), "id", "name",
                          null_l.alias("user_id"), null_l.alias("topic_id"), null_s.alias("content")))
        .unionByName(
            posts.select(F.lit("post").alias("entity"), "id", null_s.alias("name"),
                         "user_id", "topic_id", "content"))
    )


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread a narrowly-split input over the cluster before CPU-heavy row work.

    A small table stored as one row group is scanned by one task, which would
    leave every other core idle during parsing and regex cleaning. The splits of a large
    table hold so many rows that one task needs much time, and much memory where it counts
    what it finds. An input with fewer partitions than the default parallelism, or than
    one for every ``TASK_BYTES`` of it, is therefore repartitioned round-robin; one with enough
    is left as it is, and so is a stream. The rows are the same either way.
    """
    if df.isStreaming:
        return df
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    # Rows that don't come from files have no known size, which the planner takes for an immense one.
    cut = math.ceil(size / TASK_BYTES) if size < UNKNOWN_BYTES else 1
    target = partitions or max(df.sparkSession.sparkContext.defaultParallelism, cut)
    return df if df.rdd.getNumPartitions() >= target else df.repartition(target)
