"""Text analytics over posts: cleaning stages, tokens and word counts.

The per-author pipeline cleans each post on its own (lower-case, URLs out,
contractions expanded, stop words dropped, punctuation deleted) and counts
(author, word) with partial aggregation, so no author's posts are ever gathered
in one place.  Because no stage looks across white space after stop-word
removal, counting per post gives the same totals as cleaning a concatenated
author document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from threadlens.functions import text as T
from threadlens.operators.clean import drop_null_posts
from threadlens.operators.lexicon import join_tokens, word_list
from threadlens.operators.numbering import number_rows
from threadlens.sources.storage import materialize


def complete_posts(posts: DataFrame) -> DataFrame:
    """Posts with topic, author and content all non-null and content not ''."""
    return drop_null_posts(posts).where(F.col("content") != "")


def lowercase_content(posts: DataFrame) -> DataFrame:
    """Lower-case ``content`` only; topic and author keep their case."""
    return posts.withColumn("content", T.lowercase("content"))


def remove_urls(posts: DataFrame) -> DataFrame:
    """Delete web addresses from ``content``."""
    return posts.withColumn("content", T.remove_urls("content"))


def remove_punctuation(posts: DataFrame) -> DataFrame:
    """Delete the 32 ASCII punctuation marks from ``content``."""
    return posts.withColumn("content", T.remove_punctuation("content"))


def stop_words(stop_list: DataFrame, contractions: DataFrame) -> DataFrame:
    """(word): listed stop words, the 32 ASCII punctuation marks and contraction terms."""
    spark = stop_list.sparkSession
    marks = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in T.ASCII_PUNCTUATION])).alias("word"))
    return (
        stop_list.select("word")
        .unionByName(marks)
        .unionByName(contractions.select(F.col("term").alias("word")))
        .where(F.col("word").isNotNull())
        .distinct()
    )


def expand_contractions(posts: DataFrame, contractions: DataFrame, column: str = "content") -> DataFrame:
    """Replace whole words found in ``contractions`` (term -> expansion), in one pass.

    Of a repeated term the alphabetically smallest expansion counts.
    """
    known = contractions.where(F.col("expansion").isNotNull()).groupBy(F.col("term").alias("token")).agg(
        F.min("expansion").alias("replacement"))
    words = word_list(known, "token", "replacement")
    if words is None:
        return join_tokens(posts, column, T.word_pieces(column), known, "")
    return posts.withColumn(column, T.replace_words(column, dict(words)))


def remove_stopwords(posts: DataFrame, stop: DataFrame, column: str = "content") -> DataFrame:
    """Split on white space, drop tokens equal to a stop word, rejoin with one space."""
    listed = word_list(stop, "word")
    if listed is None:
        dropped = stop.select(F.col("word").alias("token"), F.lit(None).cast("string").alias("replacement")).distinct()
        return join_tokens(posts, column, T.split_ws(column), dropped, " ")
    words = [w for (w,) in listed]
    kept = F.filter(T.split_ws(column), lambda t: ~t.isin(words)) if words else T.split_ws(column)
    return posts.withColumn(column, F.array_join(kept, " "))


def tokenize(posts: DataFrame) -> DataFrame:
    """(author, word): white-space separated tokens of complete, non-empty posts."""
    return complete_posts(posts).select("author", F.explode(T.split_ws("content")).alias("word"))


def clean_for_counting(posts: DataFrame, contractions: DataFrame, stop: DataFrame) -> DataFrame:
    """Content through lower-case, URL removal, contractions and stop-word removal."""
    lowered = posts.withColumn("content", T.remove_urls(T.lowercase("content")))
    expanded = expand_contractions(lowered, contractions)
    return remove_stopwords(expanded, stop)


def word_array(column: str = "content") -> Column:
    """The cleaned text's words in order: punctuation deleted, tokens emptied by it left out."""
    return F.filter(F.transform(T.split_ws(column), lambda t: T.remove_punctuation(t)), lambda t: t != "")


def words_of(cleaned: DataFrame) -> DataFrame:
    """(author, word) after punctuation deletion; tokens emptied by it disappear."""
    return cleaned.select("author", F.explode(word_array()).alias("word"))


def author_word_counts(posts: DataFrame, contractions: DataFrame, stop_list: DataFrame) -> DataFrame:
    """(author, word, count) of cleaned words over each author's complete posts."""
    stop = stop_words(stop_list, contractions)
    cleaned = clean_for_counting(complete_posts(posts).select("author", "content"), contractions, stop)
    return words_of(cleaned).groupBy("author", "word").agg(F.count(F.lit(1)).alias("count"))


def community_word_counts(words: DataFrame, components: DataFrame, stop: DataFrame) -> DataFrame:
    """(community, word, count): members' counts summed, stop words dropped again.

    The author -> community table has one row per author and is joined on the
    author; the stop list is a small lookup table (left anti join).
    """
    by_member = words.join(components.select("author", "community"), "author")
    kept = by_member.join(stop.select("word").distinct(), "word", "left_anti")
    return kept.groupBy("community", "word").agg(F.sum("count").alias("count"))


def rank_words(counts: DataFrame, group: str = "community", k: int | None = None) -> DataFrame:
    """Rank words within each group by count descending, then word ascending.

    With ``k``, only the first k per group are kept; Spark plans the
    ``rank <= k`` filter as a per-partition group limit before the shuffle.
    Without it, all rows are numbered in one distributed sort and each group's first
    number is subtracted, so one group with most of the words is still split.
    """
    order = [F.col("count").desc(), F.col("word").asc()]
    if k:
        w = Window.partitionBy(group).orderBy(*order)
        return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    numbered = number_rows(counts, [group, *order], "_tl_place")
    first = numbered.groupBy(group).agg(F.min("_tl_place").alias("_tl_first")).transform(materialize)
    return (
        numbered.join(first, group)
        .withColumn("rank", (F.col("_tl_place") - F.col("_tl_first") + 1).cast("int"))
        .drop("_tl_place", "_tl_first")
    )


def author_documents(posts: DataFrame) -> DataFrame:
    """(author, content): an author's non-empty posts sorted and joined with one space.

    The result row holds all of an author's text by definition, so this is the
    one job whose output grows with the busiest author.
    """
    return complete_posts(posts).groupBy("author").agg(
        F.array_join(F.array_sort(F.collect_list("content")), " ").alias("content")
    )
