"""Post cleaning and validation over crawl items and post tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions import fragments as frag

POST_FIELDS = ("topic", "author", "content")


def normalize_whitespace(items: DataFrame, column: str = "fragments") -> DataFrame:
    """Newlines and tabs in each fragment become spaces, then the ends are stripped."""
    return items.withColumn(column, frag.normalize_whitespace(column))


def blank_json_fragments(items: DataFrame, column: str = "fragments") -> DataFrame:
    """Blank every fragment that starts with '{' and ends with '}'."""
    return items.withColumn(column, frag.blank_json(column))


def combine_fragments(items: DataFrame, column: str = "fragments", out: str = "content") -> DataFrame:
    """Drop empty fragments, join with one space and strip into one content string."""
    return items.withColumn(out, frag.combine(column)).drop(column)


def clean_posts(items: DataFrame, column: str = "fragments", out: str = "content") -> DataFrame:
    """Run the cleaning stages in fixed order (whitespace, brace fragments, combine).

    No item is rejected here; validation is a separate, opt-in step.
    """
    return items.withColumn(out, frag.clean(column)).drop(column)


def flatten_own_text(items: DataFrame, column: str = "fragments", out: str = "content") -> DataFrame:
    """The second crawler's flattening: join with one space, delete newlines and tabs."""
    return items.withColumn(out, frag.flatten_own_text(column)).drop(column)


def missing_fields(fields: Sequence[str] = POST_FIELDS):
    """Array of the names of ``fields`` that are null or the empty string, in order."""
    flags = [F.when(F.col(f).isNull() | (F.col(f) == ""), F.lit(f)) for f in fields]
    return F.array_compact(F.array(*flags))


def validate_posts(posts: DataFrame, fields: Sequence[str] = POST_FIELDS) -> DataFrame:
    """Add ``missing``: the fields that are null or empty; [] for a valid post."""
    return posts.withColumn("missing", missing_fields(fields))


def split_valid(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated rows into (valid, quarantined) by their ``missing`` array."""
    valid = F.size("missing") == 0
    return flagged.where(valid), flagged.where(~valid)


def drop_null_posts(posts: DataFrame, fields: Sequence[str] = POST_FIELDS) -> DataFrame:
    """Keep rows with no null in the post fields; empty strings stay.

    Written as a conjunction of ``IS NOT NULL`` tests (not ``na.drop``) so that
    every test is pushed down to the Parquet scan.
    """
    keep = F.col(fields[0]).isNotNull()
    for f in fields[1:]:
        keep = keep & F.col(f).isNotNull()
    return posts.where(keep)


def drop_empty_content(posts: DataFrame) -> DataFrame:
    """Author and content of complete posts whose content is not the empty string."""
    return drop_null_posts(posts).where(F.col("content") != "").select("author", "content")
