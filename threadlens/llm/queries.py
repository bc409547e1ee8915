"""The corpus operators applied to the tables of one data folder.

Each function takes ``(spark, data_dir)`` and returns its full result over whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import (
    centroids, inner_product, language, licenses, mixing, neighbours, passages, pieces, quality, simhash)
from threadlens.sources.tables import read_table

# Every n-th vector, by id, is a query.
QUERY_EVERY = 50


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), words=4, distance=4)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has, and the offsets cut."""
    return passages.remove_repeats(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them are held out from learning."""
    return language.identify_languages(read_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives its text back."""
    encoded = pieces.encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    decoded = pieces.decode_texts(encoded)
    return decoded.select(
        "doc_id", F.size("ids").alias("n_ids"), "ids",
        F.col("decoded").eqNullSafe(F.replace("text", F.lit(pieces.SPACE), F.lit(" "))).alias("restored"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings nearest by cosine to every fiftieth one."""
    table = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(table, table.where(F.col("vec_id") % QUERY_EVERY == 0), k=5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of them are held out from learning."""
    return quality.rate_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with weighted sources takes from every document."""
    chosen = mixing.choose_copies(read_table(spark, data_dir, "documents"))
    return chosen.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding, in 1/256 steps per component."""
    table = inner_product.scaled_integers(read_table(spark, data_dir, "embeddings"), scale=256)
    return inner_product.largest_products(table, table.where(F.col("vec_id") % QUERY_EVERY == 0), k=5)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and licences found in every document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding after three rounds, its distance, and how tight the clusters are."""
    found = centroids.cluster_vectors(
        read_table(spark, data_dir, "embeddings"), dims=64, clusters=16, scale=64, rounds=3, seed=1)
    return found.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        centroids.centroid_digest(F.col("centroid")).alias("centroid_sha256"))
