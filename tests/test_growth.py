"""Communities over time, compared with a plain union-find over all messages so far."""

import datetime as dt
import json
import os
import random

from threadlens.operators import growth
from threadlens.sources.buckets import BucketTable
from threadlens.streaming import feed, monitors

START = dt.datetime(2024, 1, 1)
SCHEMA = "value binary, timestamp timestamp, partition int, offset bigint"


def _communities(messages):
    """The communities, as sets of authors, of (minute, topic, author) rows."""
    groups = {}
    for _, topic, author in messages:
        groups.setdefault(topic, set()).add(author)
    found = []
    for members in groups.values():
        touched = [c for c in found if c & members]
        found = [c for c in found if not c & members] + [members.union(*touched)]
    return {frozenset(c) for c in found}


def _growth(messages, hours):
    out = []
    for hour in range(1, hours + 1):
        old = _communities([m for m in messages if m[0] < 60 * (hour - 1)])
        for c in _communities([m for m in messages if m[0] < 60 * hour]) - old:
            parts = [o for o in old if o <= c]
            out.append((START + dt.timedelta(hours=hour), min(c), len(c), len(c) - sum(map(len, parts)), len(parts)))
    return sorted(out)


def _made_up_messages(seed, count=90, hours=11):
    rng = random.Random(seed)
    return [(rng.choice([0, 59, 60, rng.randrange(60 * hours)]), f"t{rng.randrange(40)}", f"a{rng.randrange(60):02d}")
            for _ in range(count)]


def _rows(messages, offset=0):
    rows = [(bytearray(json.dumps({"topic": t, "author": a, "content": "x"}).encode()), START + dt.timedelta(minutes=m), 0, offset + i)
            for i, (m, t, a) in enumerate(messages)]
    incomplete = bytearray(b'{"topic": "t0", "author": "nobody"}')
    return rows + [(incomplete, START, 1, offset), (None, START, 1, offset + 1)]


def test_growth_equals_plain_search(spark):
    messages = _made_up_messages(1)
    decoded = feed.decode_messages(spark.createDataFrame(_rows(messages), SCHEMA))
    got = growth.community_growth(growth.first_posts(decoded)).collect()
    assert sorted(map(tuple, got)) == _growth(messages, 11)
    assert growth.community_growth(growth.first_posts(decoded.limit(0))).count() == 0


def test_stored_communities_follow_every_batch(spark, scratch):
    # The stream stops after each file; late messages come in any of them.
    messages, source, out = _made_up_messages(3), f"{scratch}/feed", f"{scratch}/out"
    for i in range(3):
        spark.createDataFrame(_rows(messages[30 * i:30 * i + 30], 100 * i), SCHEMA).coalesce(1).write.parquet(
            os.path.join(source, f"batch={i}"))
        decoded = feed.decode_messages(feed.read_messages(spark, f"{source}/*"))
        monitors.community_sink(decoded, out, f"{out}/_checkpoint", monitors.DRAIN_TRIGGER, buckets=4).awaitTermination()
        stored = BucketTable(spark, f"{out}/communities", ["author"]).read().collect()
        want = {a: min(c) for c in _communities(messages[:30 * i + 30]) for a in c}
        assert len(stored) == len(want) and {r.author: r.community for r in stored} == want
    first = BucketTable(spark, f"{out}/first_posts", ["topic"]).read()
    assert sorted(map(tuple, growth.community_growth(first).collect())) == _growth(messages, 11)
