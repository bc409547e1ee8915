"""Ranked full-text search: the best posts for a whole table of queries, by BM25.

Common words match most posts with most queries, so a row for every match would grow with the
product of both tables. Posts are dealt to blocks instead. A block scores one query after the
other and returns only its best posts for it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.sources.storage import store_table

# How soon repeats of a word stop counting, and how much long posts are marked down.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75
# So many posts and queries meet in one group at most, but for chance.
POSTS_AT_ONCE, QUERIES_AT_ONCE = 131_072, 262_144
# Scores count to six decimals; bounds leave room for that.
ROUNDING = 1e-5


def _leading(places: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best of ``places``, which are in the order of the posts' ids."""
    rounded = np.round(scores[places], 6)
    if len(places) > k:
        enough = rounded >= np.partition(rounded, len(places) - k)[len(places) - k]
        places, rounded = places[enough], rounded[enough]
    return places[np.lexsort((places, -rounded))[:k]]


class _Block:
    """Posts by word, with what every word adds to a post's score."""

    def __init__(self, index: pa.Table) -> None:
        self.ids, places = np.unique(index["id"].to_numpy(), return_inverse=True)
        self.topics = np.empty(len(self.ids), np.int64)
        self.topics[places] = index["post_topic"].to_numpy()
        words = index["word"].combine_chunks().dictionary_encode()
        self.words, codes = words.dictionary, words.indices.to_numpy()
        order = np.lexsort((places, codes))
        ends = np.searchsorted(codes[order], np.arange(1, len(self.words)))
        self.places, self.worth = (np.split(x[order], ends) for x in (places, index["worth"].to_numpy()))
        self.most = np.array([x.max() for x in self.worth])

    def scores(self, words: np.ndarray, k: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Places of matching posts and the scores of all; with ``k``, of all that may be among the ``k`` best."""
        scores, found = np.zeros(len(self.ids)), None
        words = words[np.argsort(-self.most[words], kind="stable")]
        left = self.most[words].sum()
        for word in words:
            places, worth, left = self.places[word], self.worth[word], left - self.most[word]
            if found is None:
                scores[places] += worth
                if k and len(places) >= k and left > 0:
                    touched = np.flatnonzero(scores)
                    least = np.partition(scores[touched], len(touched) - k)[len(touched) - k] - left - ROUNDING
                    # No post without the words so far can still catch up with the k best.
                    found = touched[scores[touched] >= least] if least > 0 else None
            else:
                at = np.minimum(np.searchsorted(places, found), len(places) - 1)
                scores[found] += np.where(places[at] == found, worth[at], 0)
        return np.flatnonzero(scores) if found is None else found, scores


def _best_of_block(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def best(index: pa.Table, queries: pa.Table) -> pa.Table:
        topics, posts, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(index) and len(queries):
            block = _Block(index)
            lists = queries["words"].combine_chunks()
            codes = pc.fill_null(pc.index_in(lists.flatten(), block.words), -1).to_numpy()
            ends = np.cumsum(pc.list_value_length(lists).to_numpy())[:-1]
            known: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
            for topic, words in zip(queries["topic_id"].to_numpy(), np.split(codes, ends)):
                words = np.sort(words[words >= 0])
                if not len(words):
                    continue
                if (key := words.tobytes()) not in known:
                    places, total = block.scores(words, 2 * k)
                    first = _leading(places, total, 2 * k)
                    known[key] = first, total[first]
                first, total = known[key]
                others = block.topics[first] != topic
                if others.sum() < k and len(first) == 2 * k:
                    # The query's own topic fills the list.
                    places, everything = block.scores(words)
                    first = _leading(places[block.topics[places] != topic], everything, k)
                    total, others = everything[first], slice(None)
                posts.append(block.ids[first[others][:k]])
                scores.append(total[others][:k])
                topics.append(np.full(len(posts[-1]), topic))
        return pa.table({"topic_id": np.concatenate(topics), "id": np.concatenate(posts), "score": np.concatenate(scores)})
    return best


def search_posts(posts: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(topic_id, rank, post_id, score): the ``k`` best posts of other topics for every query.

    ``posts`` has (id, topic_id, words) and ``queries`` (topic_id, words), both with arrays of words.
    A post matches if it shares a word; ranks go by score to six decimals, then by post id.
    Only words that some query asks for are indexed. The index is split by post, so
    scores are summed where a post's words lie, and of each part only the ``k`` best per query
    are shuffled. Null arrays and empty ones match nothing, but such posts count as posts.
    """
    stored = store_table(posts.select("id", "topic_id", "words"), "search-posts")
    asked = store_table(
        queries.where(F.col("topic_id").isNotNull() & (F.size("words") > 0))
        .select(F.col("topic_id").cast("long").alias("topic_id"), F.array_distinct("words").alias("words")), "search-queries")
    sizes = stored.agg(F.count(F.lit(1)), F.avg(F.greatest(F.size("words"), F.lit(0)))).first()
    number, mean = float(sizes[0]), float(sizes[1] or 0) or 1.0
    index = store_table(
        stored.select("id", F.col("topic_id").alias("post_topic"), F.size("words").alias("length"), F.explode("words").alias("word"))
        .join(asked.select(F.explode("words").alias("word")).distinct(), "word", "left_semi")
        .groupBy("id", "post_topic", "length", "word").agg(F.count(F.lit(1)).cast("double").alias("f")), "search-index")
    holding = index.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    weight = F.log(1 + (number - F.col("n") + 0.5) / (F.col("n") + 0.5))
    f = F.col("f")
    damped = f * (SATURATION + 1) / (f + SATURATION * (1 - LENGTH_WEIGHT) + SATURATION * LENGTH_WEIGHT * F.col("length") / mean)
    blocks = max(math.ceil(number / POSTS_AT_ONCE), posts.sparkSession.sparkContext.defaultParallelism)
    shares = max(1, math.ceil(asked.count() / QUERIES_AT_ONCE))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    worth = (
        index.join(holding, "word").where(F.col("post_topic").isNotNull())
        .select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), every(shares).alias("share"),
                F.col("id").cast("long").alias("id"), F.col("post_topic").cast("long").alias("post_topic"), "word",
                (weight * damped).alias("worth")))
    sent = asked.select(
        every(blocks).alias("block"), F.pmod(F.xxhash64("topic_id"), F.lit(shares)).cast("int").alias("share"), "topic_id", "words")
    tasks = blocks * shares
    found = worth.repartition(tasks, "block", "share").groupBy("block", "share").cogroup(
        sent.repartition(tasks, "block", "share").groupBy("block", "share")).applyInArrow(
            _best_of_block(k), "topic_id long, id long, score double")
    best = Window.partitionBy("topic_id").orderBy(F.round("score", 6).desc(), "id")
    return (
        found.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
        .select("topic_id", "rank", F.col("id").alias("post_id"), "score"))
