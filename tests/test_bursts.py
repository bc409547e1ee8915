"""Word bursts against a plain search over all windows and words."""

import datetime as dt
import math
import random

from threadlens.streaming.bursts import word_bursts

START = dt.datetime(2024, 3, 4)


def plain_bursts(messages):
    """Bursts by the two-state model, stepping through every window for every word."""
    kept = [(int((at - START).total_seconds() // 120), set(text.split(" "))) for at, text in messages if text is not None]
    low, high = min(p for p, _ in kept), max(p for p, _ in kept)
    price = math.log(high - low + 1)
    found = set()
    for word in set().union(*(words for _, words in kept)):
        p = sum(word in words for _, words in kept) / len(kept)
        if p >= 0.5:
            continue
        costs = []
        for place in range(low, high + 1):
            here = [word in words for at, words in kept if at == place]
            costs.append([-sum(here) * math.log(q) - (len(here) - sum(here)) * math.log(1 - q) for q in (p, 2 * p)])
        # (cost to nine places, bursting windows, states) of the best course ending in each state.
        calm, burst = (0.0, 0, ()), (math.inf, 0, ())
        for c, b in costs:
            def order(x):
                return round(x[0], 9), x[1]
            to_calm, to_burst = min(calm, burst, key=order), min((calm[0] + price, *calm[1:]), burst, key=order)
            calm = (to_calm[0] + c, to_calm[1], (*to_calm[2], 0))
            burst = (to_burst[0] + b, to_burst[1] + 1, (*to_burst[2], 1))
        states = (*min(calm, burst, key=order)[2], 0)
        first = None
        for i, state in enumerate(states):
            if state and first is None:
                first = i
            if not state and first is not None:
                r = sum(word in words for at, words in kept if first <= at - low < i)
                found.add((word, START + dt.timedelta(minutes=2 * (low + first)), START + dt.timedelta(minutes=2 * (low + i)), r))
                first = None
    return found


def test_bursts_match_plain_search(spark):
    rng = random.Random(5)
    messages = []
    for _ in range(900):
        # Quiet hours leave windows without any message.
        minute = rng.choice([rng.randrange(80), rng.randrange(100, 240)])
        words = rng.choices("abcdefgh", weights=[9, 5, 3, 2, 1, 1, 1, 1], k=3)
        if 30 <= minute < 38 or 150 <= minute < 154:
            words.append("flood")
        messages.append((START + dt.timedelta(minutes=minute, seconds=rng.randrange(60)), " ".join(words)))
    messages += [(START, None), (START + dt.timedelta(minutes=300), ""), (START + dt.timedelta(minutes=61), "once")]
    expected = plain_bursts(messages)
    assert {w for w, *_ in expected} >= {"flood"}
    rows = word_bursts(spark.createDataFrame(messages, "timestamp timestamp, content string")).collect()
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == expected


def test_no_messages_have_no_bursts(spark):
    assert word_bursts(spark.createDataFrame([(START, None)], "timestamp timestamp, content string")).isEmpty()
