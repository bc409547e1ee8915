"""Text cleaning on hand-made strings, including hostile input for the URL pattern."""

import random
import time

import pytest
from pyspark.sql import functions as F

from threadlens.functions import text as T
from threadlens.operators import text as tx
from threadlens.operators.spelling import correct_spelling


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "c string").select(expr(F.col("c")).alias("r")).first().r


def test_remove_urls(spark):
    assert _one(spark, T.remove_urls, "see https://x.example/a_(b), ok") == "see , ok"
    assert _one(spark, T.remove_urls, "example.com stays") == "example.com stays"
    assert _one(spark, T.remove_urls, "note:this goes") == " goes"
    assert _one(spark, T.remove_urls, "at www.gear.test/deals/1. now") == "at . now"
    assert _one(spark, T.remove_urls, "host.io/path?q=1!") == "!"


def test_remove_urls_on_long_hostile_tokens(spark):
    hostile = "http://" + "a(" * 3000 + "b" * 20000 + "." * 5000
    start = time.time()
    out = _one(spark, T.remove_urls, hostile + " end")
    assert out.endswith(" end")
    assert time.time() - start < 30


def test_punctuation_and_whitespace(spark):
    assert _one(spark, T.remove_punctuation, "co-op «ok» it’s…") == "coop «ok» it’s…"
    assert _one(spark, T.strip_ws, "   a b \t\x1f") == "a b"
    assert _one(spark, lambda c: F.array_join(T.split_ws(c), "|"), " a　b  c ") == "a|b|c"


def test_contractions_whole_words_one_pass(spark):
    contractions = spark.createDataFrame(
        [("u", "you"), ("can't", "cannot"), ("i'm", "i am"), ("you'll", "you will"), ("ya", "u")],
        "term string, expansion string",
    )
    posts = spark.createDataFrame(
        [("t", "a", "but u can't"), ("t", "a", "i'm in, you'll see ya"), ("t", "a", "it’s u2 _u"), ("t", "a", None)],
        "topic string, author string, content string",
    )
    got = [r.content for r in tx.expand_contractions(posts, contractions).collect()]
    assert got == ["but you cannot", "i am in, you will see u", "it’s u2 _u", None]


def test_ranks_over_all_words_match_ranks_of_the_first_k(spark):
    rows = [(g, f"w{i}", i % 7) for g, n in (("a", 300), ("b", 5)) for i in range(n)]
    counts = spark.createDataFrame(rows, "community string, word string, count bigint")
    every = {tuple(r) for r in tx.rank_words(counts).select("community", "word", "rank").collect()}
    assert every == {tuple(r) for r in tx.rank_words(counts, k=1000).select("community", "word", "rank").collect()}


def test_stopwords_do_not_skip_tokens(spark):
    stop = spark.createDataFrame([("the",), ("a",)], "word string")
    posts = spark.createDataFrame([("t", "x", "the a cat"), ("t", "x", "the, cat the")],
                                  "topic string, author string, content string")
    got = [r.content for r in tx.remove_stopwords(posts, stop).collect()]
    assert got == ["cat", "the, cat"]


def test_author_word_counts_order_of_stages(spark):
    contractions = spark.createDataFrame([("can't", "cannot")], "term string, expansion string")
    stop_list = spark.createDataFrame([("the",), ("a",)], "word string")
    posts = spark.createDataFrame(
        [("t1", "ann", "GPU gpu"), ("t1", "ann", "the, fan"), ("t1", "bob", "I can't see http://x.test/y")],
        "topic string, author string, content string",
    )
    got = {(r.author, r.word): r["count"] for r in tx.author_word_counts(posts, contractions, stop_list).collect()}
    assert got == {("ann", "gpu"): 2, ("ann", "the"): 1, ("ann", "fan"): 1,
                   ("bob", "i"): 1, ("bob", "cannot"): 1, ("bob", "see"): 1}


def test_spelling_dominant_candidate_only(spark):
    lexicon = spark.createDataFrame([("game", 990), ("gate", 10), ("mouse", 5)], "word string, freq bigint")
    posts = spark.createDataFrame([("t", "a", "Gaxe mouxe gate  x"), ("t", "a", None)],
                                  "topic string, author string, content string")
    got = [r.content for r in correct_spelling(posts, lexicon).collect()]
    assert got == ["game mouxe gate  x", None]


def test_spelling_fixes_several_words_and_keeps_spaces(spark):
    words = spark.createDataFrame([("game", 990), ("gate", 10), ("mouse", 995), ("moose", 5)],
                                  "word string, freq bigint")
    posts = spark.createDataFrame([("t", "a", "gaxe moise mousr  gate moise"), ("t", "b", ""), ("t", "c", None)],
                                  "topic string, author string, content string")
    got = {r.author: r.content for r in correct_spelling(posts, words).collect()}
    assert got == {"a": "game mouse mousr  gate mouse", "b": "", "c": None}


def test_lone_group_is_no_url_and_sigma_is_lowered_alike(spark):
    df = spark.createDataFrame([("www.(a) x",), ("foo.com/(a)",), ("www.b(a) x",), ("www.(a)b",)], "content string")
    assert [r[0] for r in df.select(T.remove_urls("content")).collect()] == ["www.(a) x", "foo.com/(a)", " x", ""]
    sigma = spark.createDataFrame([("ΟΔΟΣ",)], "content string").select(T.lowercase("content")).first()[0]
    assert sigma == "οδοσ"
