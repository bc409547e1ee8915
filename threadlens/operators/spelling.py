"""Spelling correction against a word-frequency lexicon, as joins.

Each distinct token is scored once, however often it occurs.  Candidate words
within edit distance 2 are found with symmetric deletion keys: two strings are
within distance 2 exactly when some string obtained by deleting at most two
characters from each is shared, so an equi-join on those keys finds every
candidate.  Tokens more than two characters longer than the longest known word
cannot have candidates and skip key generation.  The exact distance is Spark's
``levenshtein`` (insert, delete, substitute cost 1; a swap of neighbours is 2).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.text import lowercase
from threadlens.operators.lexicon import replace_tokens
from threadlens.sources.storage import materialize

LOW = 0.985
HIGH = 1.0
SHORT_PLACES = 64


def _positions(n: Column) -> Column:
    return F.filter(F.sequence(F.lit(0), n), lambda i: i >= 1)


def _drop_one(s: Column) -> Column:
    n = F.length(s)
    return F.transform(_positions(n), lambda i: F.concat(F.substring(s, 1, i - 1), F.substring(s, i + 1, n)))


def deletion_keys(word: Column) -> Column:
    """The word and every string made by deleting one or two of its characters."""
    once = _drop_one(word)
    twice = F.flatten(F.transform(once, lambda x: _drop_one(x)))
    return F.array_distinct(F.concat(F.array(word), once, twice))


def _spread_keys(keys: Column, places: Column) -> Column:
    """``keys`` with the empty one, which all words of up to two characters share, marked by each of ``places``."""
    marked = F.transform(places, lambda i: F.concat(F.lit("\0"), i.cast("string")))
    return F.concat(F.filter(keys, lambda k: k != ""), F.when(F.array_contains(keys, ""), marked).otherwise(F.array()))


def corrections(tokens: DataFrame, lexicon: DataFrame, low: float = LOW, high: float = HIGH) -> DataFrame:
    """(token, replacement) for distinct unknown tokens whose best candidate dominates.

    Candidates are the known words at the smallest distance (1 or 2); the best is
    the most frequent (ties: smallest word) and applies when its share of the
    candidates' total frequency lies in [low, high).
    """
    known = lexicon.select("word", "freq").where(F.col("word").isNotNull())
    longest = known.agg(F.max(F.length("word")).alias("m")).first()["m"] or 0
    vocab = tokens.select("token").distinct().join(
        known.select(F.col("word").alias("token")), "token", "left_anti"
    ).where(F.length("token") <= longest + 2)
    # Each short token meets the short words in one of several places, so no task has them all.
    place = F.array(F.pmod(F.xxhash64("token"), F.lit(SHORT_PLACES)))
    token_keys = vocab.select("token", F.explode(_spread_keys(deletion_keys(F.col("token")), place)).alias("key"))
    places = F.sequence(F.lit(0), F.lit(SHORT_PLACES - 1))
    word_keys = known.select("word", "freq", F.explode(_spread_keys(deletion_keys(F.col("word")), places)).alias("key"))
    pairs = token_keys.join(word_keys, "key").select("token", "word", "freq").distinct()
    scored = pairs.withColumn("d", F.levenshtein("token", "word", 2)).where(F.col("d").between(1, 2))
    nearest = scored.groupBy("token").agg(F.min("d").alias("d"))
    best = scored.join(nearest, ["token", "d"]).groupBy("token").agg(
        F.sum("freq").alias("total"),
        F.min(F.struct((-F.col("freq")).alias("neg"), F.col("word").alias("word"))).alias("top"),
    )
    share = (-F.col("top.neg")) / F.col("total")
    return best.where((share >= low) & (share < high)).select(
        "token", F.col("top.word").alias("replacement")
    )


def correct_spelling(
    posts: DataFrame, lexicon: DataFrame, column: str = "content", low: float = LOW, high: float = HIGH
) -> DataFrame:
    """Lower-case ``column``, split on single spaces, correct each token, rejoin."""
    lowered = posts.withColumn(column, lowercase(column))
    tokens = F.split(F.col(column), " ", -1)
    fixes = corrections(lowered.select(F.explode(tokens).alias("token")), lexicon, low, high)
    return replace_tokens(lowered, column, tokens, fixes.transform(materialize), " ")
