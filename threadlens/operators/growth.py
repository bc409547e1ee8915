"""How communities of authors form, grow and merge over time.

An author belongs to a community from the hour of its first post on. The hours are halved
again and again: the communities at the middle of a span come from the links of its first
half, and the second half then goes on with each of these communities as one vertex. All
spans of a level are solved together, so a year of hours takes 14 runs of connected
components, not 8,760, and a run sees every link at most once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.operators.clean import drop_null_posts
from threadlens.operators.graph import component_ids
from threadlens.sources.storage import materialize


def first_posts(messages: DataFrame) -> DataFrame:
    """(topic, author, hour): the hour since 1970 of each author's first complete message in a thread."""
    hour = F.floor(F.unix_seconds("timestamp") / 3600).alias("hour")
    complete = drop_null_posts(messages.select("timestamp", "topic", "author", "content").where(F.col("timestamp").isNotNull()))
    return complete.select("topic", "author", hour).groupBy("topic", "author").agg(F.min("hour").alias("hour"))


def _links(first: DataFrame) -> DataFrame:
    """(hour, a, b): every author of a thread linked to the first one there, who is also linked to itself."""
    roots = first.groupBy("topic").agg(F.min(F.struct("hour", "author")).alias("root"))
    return first.join(roots, "topic").select("hour", F.col("author").alias("a"), F.col("root.author").alias("b")).distinct()


def _id(end: str) -> Column:
    return F.struct("span", F.col(end).alias("name"))


def _vertices(links: DataFrame) -> DataFrame:
    """(id, size) of all ends; an ``id`` is (span, name) and ``size`` its members when the span begins."""
    ends = F.explode(F.array(*[
        F.struct(_id(end).alias("id"), F.col(f"{end}_size").alias("size")) for end in ("a", "b")]))
    return links.select(ends.alias("end")).select("end.id", "end.size").distinct()


def _solve(links: DataFrame) -> DataFrame:
    """(id, size, component) of the vertices that ``links`` touches."""
    vertices = _vertices(links).transform(materialize)
    pairs = links.select(_id("a").alias("src"), _id("b").alias("dst"))
    return vertices.join(component_ids(vertices.select("id"), pairs), "id")


def _members(size: Column) -> Column:
    # A vertex of size 0 is an author who appears within the span.
    return F.sum(F.greatest(size, F.lit(1)))


def community_growth(first: DataFrame) -> DataFrame:
    """(hour_end, community, members, newcomers, merged) of every community that changed within an hour.

    ``first`` has (topic, author, hour), one row per thread and author. A community is named after
    its smallest member; ``newcomers`` had no post before that hour, and ``merged`` counts
    the communities of an hour earlier that it contains.
    """
    links = _links(first).transform(materialize)
    span = links.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).first()
    start = span["first"] or 0
    bits = ((span["last"] or 0) - start).bit_length()
    links = links.select(
        (F.col("hour") - start).alias("hour"), F.lit(0).cast("long").alias("span"),
        "a", F.lit(0).cast("long").alias("a_size"), "b", F.lit(0).cast("long").alias("b_size"))
    for bit in reversed(range(bits)):
        late = F.shiftright("hour", bit).bitwiseAND(F.lit(1)) == 1
        solved = _solve(links.where(~late)).transform(materialize)
        sizes = solved.groupBy("component").agg(_members(F.col("size")).alias("now"))
        now = solved.join(sizes, "component").select("id", F.col("component.name").alias("name"), "now").transform(materialize)
        moved = links.where(late)
        for end in ("a", "b"):
            known = now.select(F.col("id.span").alias("span"), F.col("id.name").alias(end), "name", "now")
            moved = moved.join(known, ["span", end], "left").withColumn(end, F.coalesce("name", end)).withColumn(
                f"{end}_size", F.coalesce("now", f"{end}_size")).drop("name", "now")
        # A link within one community tells nothing more.
        moved = moved.where((F.col("a") != F.col("b")) | (F.col("a_size") == 0))
        halves = links.where(~late).unionByName(moved)
        links = halves.withColumn("span", F.shiftright("hour", bit).cast("long")).distinct().transform(materialize)
    changed = _solve(links).groupBy("component").agg(
        _members(F.col("size")).cast("long").alias("members"), F.count_if(F.col("size") == 0).alias("newcomers"),
        F.count_if(F.col("size") > 0).alias("merged"))
    end = F.timestamp_seconds((F.col("component.span") + start + 1) * 3600)
    return changed.where("newcomers > 0 or merged > 1").select(
        end.alias("hour_end"), F.col("component.name").alias("community"), "members", "newcomers", "merged")


def merge_communities(stored: DataFrame, links: DataFrame) -> DataFrame:
    """(author, community) of every author whose community is new or has changed.

    ``stored`` has (author, community) and ``links`` (a, b), pairs of authors who now share a
    thread. Stored communities take part as one vertex each, so the work depends on the new
    links and on the members of communities that merge, not on the graph so far.
    """
    ends = links.select(F.explode(F.array("a", "b")).alias("author")).distinct()
    known = ends.join(stored, "author", "left").select(
        "author", "community", F.coalesce("community", "author").alias("vertex")).transform(materialize)
    pairs = links.join(known.select(F.col("author").alias("a"), F.col("vertex").alias("src")), "a").join(
        known.select(F.col("author").alias("b"), F.col("vertex").alias("dst")), "b").select("src", "dst")
    merged = component_ids(known.select(F.col("vertex").alias("id")).distinct(), pairs).transform(materialize)
    new = known.where("community is null").join(merged, F.col("vertex") == F.col("id")).select(
        "author", F.col("component").alias("community"))
    renamed = merged.where("id != component")
    moved = stored.join(renamed, F.col("community") == F.col("id")).select("author", F.col("component").alias("community"))
    return new.unionByName(moved)
