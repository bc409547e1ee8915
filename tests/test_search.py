"""The best posts for every query, against plain sums."""

import math
import random

import pytest

from threadlens.operators.search import search_posts


def made_tables(seed, words, posts, topics):
    """Posts and queries made up of common and rare words."""
    rng = random.Random(seed)
    draw = lambda most: [f"w{min(words - 1, int(rng.paretovariate(0.7)))}" for _ in range(rng.randint(0, most))]
    return [(i, rng.randrange(topics), draw(12)) for i in range(posts)], [(t, draw(4)) for t in range(topics)]


def expected_ranks(posts, queries, k):
    mean = sum(len(w) for _, _, w in posts) / len(posts)
    n = {w: sum(w in p for _, _, p in posts) for _, q in queries for w in q}
    for topic, query in queries:
        found = []
        for post, own, words in posts:
            shared = set(query) & set(words)
            if shared and own != topic:
                found.append((post, sum(
                    math.log(1 + (len(posts) - n[w] + 0.5) / (n[w] + 0.5)) * 2.2 * words.count(w)
                    / (words.count(w) + 0.3 + 0.9 * len(words) / mean) for w in shared)))
        for rank, (post, score) in enumerate(sorted(found, key=lambda x: (-round(x[1], 6), x[0]))[:k], 1):
            yield topic, rank, post, pytest.approx(score)


@pytest.mark.parametrize("topics", [3, 40])
def test_best_posts_of_other_topics(spark, topics):
    posts, queries = made_tables(topics, 30, 900, topics)
    found = search_posts(spark.createDataFrame(posts, "id long, topic_id long, words array<string>"),
                         spark.createDataFrame(queries, "topic_id long, words array<string>"), 4)
    assert sorted(map(tuple, found.collect())) == list(expected_ranks(posts, queries, 4))


def test_common_words_bring_no_row_for_every_match(spark):
    posts = spark.range(3000).selectExpr("id", "id topic_id", "array('all', string(id)) words")
    queries = spark.range(3000).selectExpr("id topic_id", "array('all') words")
    found = search_posts(posts, queries, 2)
    assert found.count() == 6000
    joins = [x for x in found._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Join" in x]
    assert not any("topic_id" in x for x in joins)
