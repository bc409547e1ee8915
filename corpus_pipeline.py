"""Prepares the documents of a data folder for training, in five stages.

Every stage takes ``(spark, docs, data_dir)``, works on all that the one before it kept,
and is written as Parquet before the next one reads it. All but the last return the
columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import mixing, passages, pieces, quality, simhash
from threadlens.llm.frames import free_name, store
from threadlens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model learned from the folder's quality labels rejects."""
    return quality.keep_good(docs, quality.fit_quality(docs, read_table(spark, data_dir, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Rows that share an id are one document; rows without an id stay.
    """
    groups = simhash.near_duplicates(docs, words=4, distance=4)
    name = free_name(docs, "copy_id")
    copies = store(groups.where("component_id < doc_id").select(F.col("doc_id").alias(name)).distinct(), "copies")
    return docs.join(copies, F.col("doc_id") == F.col(name), "left_anti")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and count the characters anew."""
    name = free_name(docs, "removed")
    cleaned = passages.remove_repeats(docs, removed_col=name).drop(name)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that every source has its target share of words."""
    return mixing.mix_sources(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document in place of its text."""
    return pieces.encode_texts(docs).select("doc_id", "lang", "source", "ids")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", remove_repeated_passages),
    ("mixing", mix_by_source),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table and return the encoded documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
