"""The as-of join against a plain search."""

import datetime as dt
import random

from threadlens.operators.asof import asof_join


def test_asof_join_matches_plain_search(spark):
    rng = random.Random(8)
    start = dt.datetime(2024, 3, 4)

    def at():
        return None if rng.random() < 0.03 else start + dt.timedelta(minutes=rng.randrange(600))

    left = [(i, rng.choice(["a", "a", "a", "b", "c", None]), at()) for i in range(400)]
    right = [(rng.choice(["a", "b", None]), at(), rng.choice([None, 1, 2, 3])) for _ in range(120)]
    found = asof_join(
        spark.createDataFrame(left, "id long, name string, seen timestamp"),
        spark.createDataFrame(right, "name string, made timestamp, n int"), "name", "seen", "made", span_minutes=45).collect()
    assert len(found) == len(left)
    got = {r["id"]: r["newest"] and (r["newest"]["made"], r["newest"]["n"]) for r in found}
    for i, name, seen in left:
        fits = [(made, n is not None, n or 0, n) for k, made, n in right if name and seen and made and k == name and made <= seen]
        assert got[i] == ((max(fits)[0], max(fits)[3]) if fits else None)
