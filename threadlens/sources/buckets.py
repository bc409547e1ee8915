"""A table that is updated in place: rows lie in hash buckets by key, and an update rewrites only
the buckets that its keys fall into.

``<path>/rows`` holds the buckets, each update in a folder of its own. ``<path>/versions`` lists for
every finished update which folder holds the current rows of each bucket, so readers see an
update wholly or not at all, and a failed one leaves the table as it was. Each update has a
number; one that is repeated after a failure changes nothing. Replaced buckets stay on disk.
One writer may update a table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.sources.storage import path_exists


class BucketTable:
    """The table below ``path``, bucketed by the columns ``keys``.

    ``buckets`` counts when the table is new; later it keeps the number that it began with. A
    bucket should fit a task: a table of 1 TB needs some thousands.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], buckets: int = 64):
        self.spark, self.path, self.keys = spark, path, keys
        self._versions = f"{path}/versions"
        self.buckets, self.update_number, self.folders = buckets, -1, {}
        if path_exists(spark, self._versions):
            stored = spark.read.parquet(self._versions)
            newest = stored.agg(F.max("number")).first()[0]
            if newest is not None:
                rows = stored.where(F.col("number") == newest).collect()
                self.buckets, self.update_number = rows[0]["buckets"], newest
                self.folders = {r["bucket"]: r["folder"] for r in rows}

    def read(self, only: set[int] | None = None) -> DataFrame | None:
        """The current rows, of the buckets ``only`` if given; None if there are none."""
        paths = [f"{self.path}/rows/folder={folder}/bucket={bucket}" for bucket, folder in sorted(self.folders.items())
                 if only is None or bucket in only]
        if not paths:
            return None
        return self.spark.read.option("basePath", f"{self.path}/rows").parquet(*paths).drop("folder", "bucket")

    def read_near(self, rows: DataFrame) -> DataFrame | None:
        """The current rows of the buckets that the keys of ``rows`` fall into; None if there are none."""
        return self.read({r[0] for r in rows.select(self._bucket()).distinct().collect()})

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def update(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame],
               number: int | None = None) -> None:
        """Replace the rows of all touched buckets by ``merge(stored rows, changes)``.

        ``changes`` has the table's columns and is read more than once, so it should be stored. A
        ``number`` that isn't above that of the last update means that the update is already in.
        """
        number = self.update_number + 1 if number is None else number
        if number <= self.update_number:
            return
        bucket = self._bucket()
        touched = {r[0] for r in changes.select(bucket).distinct().collect()}
        if touched:
            stored, folder = self.read(touched), uuid.uuid4().hex
            rows = merge(changes.limit(0) if stored is None else stored, changes)
            rows.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(
                f"{self.path}/rows/folder={folder}")
            self.folders |= dict.fromkeys(touched, folder)
        listed = [(number, self.buckets, b, f) for b, f in self.folders.items()]
        if listed:
            # One file, so that it appears at once.
            self.spark.createDataFrame(listed, "number long, buckets int, bucket int, folder string").coalesce(1).write.mode(
                "append").parquet(self._versions)
        self.update_number = number
