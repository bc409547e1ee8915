"""Bursts: stretches of time in which a word floods the feed.

In every window a word is either calm, with its usual share of the messages, or bursting, with
twice that share. The most likely course of both states is sought, where each new burst
has a price. Being in a burst only pays in windows that hold the word, so only those are
looked at; what lies between two of them is summed up by its number of messages.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.sources.storage import store_table

# Costs closer than this count as equal.
SAME = 1e-9


def find_bursts(places: list[int], gains: list[float], gaps: list[float], price: float) -> list[tuple[int, int]]:
    """(first, last) position of each burst in the best course.

    ``gains[i]`` is what a burst gains at the i-th window with the word, ``gaps[i]`` what it gains
    (at most 0) between the one before and it, and ``places[i]`` the window's number. Of equally good
    courses the one with the fewest bursting windows is taken.
    """
    def better(x, y):
        return x if x[0] > y[0] + SAME or (x[0] > y[0] - SAME and x[1] < y[1]) else y

    # Best value and number of bursting windows so far, and the closed or open bursts as a linked list.
    calm, burst = (0.0, 0, None), (-math.inf, 0, None)
    for i, gain in enumerate(gains):
        ended = better(burst, calm)
        fresh = (ended[0] - price, ended[1], (i, i, ended[2]))
        if i:
            value, size, runs = burst
            going = (value + gaps[i], size + places[i] - places[i - 1] - 1, runs and (runs[0], i, runs[2]))
            fresh = better(going, fresh)
        calm, burst = ended, (fresh[0] + gain, fresh[1] + 1, fresh[2])
    found, runs = [], better(burst, calm)[2]
    while runs:
        found.append(runs[:2])
        runs = runs[2]
    return found[::-1]


def word_bursts(messages: DataFrame, minutes: int = 2) -> DataFrame:
    """(word, burst_start, burst_end, messages) of every burst in decoded feed messages.

    Words are separated by single spaces and count once a message. Messages without
    content or time are left out. A word in half of all messages or more never bursts.

    Words whose favourable windows together can't pay for one burst are dropped before
    any word's windows are gathered. What is gathered has at most one row per window, so it grows
    with the time that the feed covers, not with its messages.
    """
    width = minutes * 60
    place = F.floor(F.unix_micros("timestamp") / (width * 1_000_000)).alias("place")
    kept = messages.where(F.col("content").isNotNull() & F.col("timestamp").isNotNull())
    running = Window.orderBy("place")
    windows = store_table(
        kept.groupBy(place).agg(F.count(F.lit(1)).alias("size")).withColumn("upto", F.sum("size").over(running)), "burst-windows")
    first, last, total = windows.agg(F.min("place"), F.max("place"), F.sum("size")).first()
    price = math.log(last - first + 1) if total else 0.0
    counts = store_table(
        kept.select(place, F.explode(F.array_distinct(F.split("content", " ", -1))).alias("word"))
        .groupBy("word", "place").agg(F.count(F.lit(1)).alias("r")), "burst-words")
    share = F.col("total") / F.lit(float(total or 1))
    loss = F.log((1 - 2 * share) / (1 - share))
    totals = counts.groupBy("word").agg(F.sum("r").alias("total")).where(share < 0.5).select("word", loss.alias("loss"))
    gain = F.col("r") * math.log(2) + (F.col("size") - F.col("r")) * F.col("loss")
    rows = counts.join(totals, "word").join(windows, "place").withColumn("gain", gain)
    able = rows.groupBy("word").agg(F.sum(F.greatest("gain", F.lit(0.0))).alias("best")).where(F.col("best") > price)

    def bursts_of(word: pd.DataFrame) -> pd.DataFrame:
        word = word.sort_values("place")
        between = (word["upto"] - word["size"] - word["upto"].shift(fill_value=0)) * word["loss"]
        places, seen = word["place"].tolist(), word["r"].tolist()
        found = find_bursts(places, word["gain"].tolist(), between.tolist(), price)
        return pd.DataFrame(
            [(word["word"].iloc[0], places[a], places[b] + 1, sum(seen[a:b + 1])) for a, b in found],
            columns=["word", "start", "end", "messages"])

    found = rows.join(able.select("word"), "word", "left_semi").groupBy("word").applyInPandas(
        bursts_of, "word string, start long, end long, messages long")
    return found.select(
        "word", F.timestamp_seconds(F.col("start") * width).alias("burst_start"),
        F.timestamp_seconds(F.col("end") * width).alias("burst_end"), "messages")
