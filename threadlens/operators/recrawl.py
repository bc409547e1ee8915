"""One row per forum post from repeated crawls.

The state kept between crawls has one row per version of a post, that is, per different
topic, author and content. Merging states gives the same result in any order, and
merging one twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION = ["post", "topic", "author", "content"]


def post_versions(sightings: DataFrame) -> DataFrame:
    """(post, topic, author, content, newest, first_seen, last_seen) of every version.

    ``newest`` is the version's last sighting as (fetched_at, page_id, position, url).
    """
    return sightings.groupBy(*VERSION).agg(
        F.max(F.struct("fetched_at", "page_id", "position", "url")).alias("newest"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))


def merge_versions(stored: DataFrame, found: DataFrame) -> DataFrame:
    """The versions of both states, each once."""
    return stored.unionByName(found).groupBy(*VERSION).agg(
        F.max("newest").alias("newest"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def newest_posts(versions: DataFrame) -> DataFrame:
    """Every post in its newest version, when it was first and last seen, and its number of versions."""
    return versions.groupBy("post").agg(
        F.max(F.struct("newest", "topic", "author", "content")).alias("top"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.count(F.lit(1)).alias("versions"),
    ).select("post", "top.newest.page_id", "top.newest.url", "top.topic", "top.author", "top.content",
             "first_seen", "last_seen", "versions")
