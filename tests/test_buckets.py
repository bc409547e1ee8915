"""Tables updated in place, bucket by bucket."""

import os

from pyspark.sql import functions as F

from threadlens.sources.buckets import BucketTable


def _files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(f"{path}/rows") for f in names if f.endswith(".parquet")}


def _counts(spark, rows):
    return spark.createDataFrame(rows, "key string, n long")


def _add(stored, new):
    return stored.unionByName(new).groupBy("key").agg(F.sum("n").alias("n"))


def _rows(spark, path):
    return sorted(tuple(r) for r in BucketTable(spark, path, ["key"]).read().collect())


def test_only_touched_buckets_are_rewritten(spark, scratch):
    path = f"{scratch}/table"
    assert BucketTable(spark, path, ["key"]).read() is None
    BucketTable(spark, path, ["key"], buckets=16).update(_counts(spark, [(f"k{i}", i) for i in range(100)]), _add)
    before, old = _files(path), BucketTable(spark, path, ["key"])
    BucketTable(spark, path, ["key"]).update(_counts(spark, [("k7", 1), ("new", 5)]), _add)
    table = BucketTable(spark, path, ["key"])
    assert _rows(spark, path) == sorted([(f"k{i}", i + (i == 7)) for i in range(100)] + [("new", 5)])
    assert table.buckets == 16  # the number that the table began with
    changed = {b for b in table.folders if table.folders[b] != old.folders[b]}
    assert 1 <= len(changed) <= 2
    after = _files(path)
    assert all(after[f] == t for f, t in before.items())  # no file is replaced
    assert len(after) - len(before) == len(changed)


def test_repeated_and_failed_updates(spark, scratch):
    path = f"{scratch}/table"
    one = _counts(spark, [("a", 1), (None, 2)])
    BucketTable(spark, path, ["key"]).update(one, _add, number=4)
    BucketTable(spark, path, ["key"]).update(one, _add, number=4)
    stored = BucketTable(spark, path, ["key"]).read().collect()
    assert sorted(map(tuple, stored), key=str) == sorted([("a", 1), (None, 2)], key=str)

    def fail(stored, new):
        raise RuntimeError("stopped")

    try:
        BucketTable(spark, path, ["key"]).update(one, fail)
    except RuntimeError:
        pass
    BucketTable(spark, path, ["key"]).update(one.limit(0), _add)
    BucketTable(spark, path, ["key"]).update(one.where("key = 'a'"), _add, number=9)
    assert ("a", 2) in BucketTable(spark, path, ["key"]).read().collect()
