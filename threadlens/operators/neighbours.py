"""Sums over the neighbours of every author, again and again, without moving the links.

The links between two parts of the authors are found once and stay where they are. In a round
only one row per part travels, which holds a few numbers per author: to the links of that part, and
from there back as sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.pairs import meetings_of_two, packed_parts, pairs_of_parts, part_count
from threadlens.sources.storage import store_table

# For places of authors and of their neighbours, and the values of both: one number or more per author.
Count = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]
# For the values of a part and the sums over neighbours (None if there are none): new values, and how much they changed.
Step = Callable[[np.ndarray, np.ndarray | None], tuple[np.ndarray, float]]


def count_neighbours(own: np.ndarray, far: np.ndarray, mine: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """The number of neighbours."""
    return np.bincount(own, minlength=len(mine))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches)
    place = [table[c][:1].combine_chunks() for c in ("meeting", "first", "second")]
    same = table["first"][0] == table["second"][0]
    for a, b, _, _ in pairs_of_parts(table):
        if same:
            a, b = a[a != b], b[a != b]
        if len(a):
            owners, sizes = np.unique(a, return_counts=True)
            packed = [pa.array([x.astype(np.int32).tobytes()]) for x in (owners, sizes, b)]
            yield pa.record_batch([*place, *packed], names=["meeting", "first", "second", "owners", "sizes", "others"])


def _summed(count: Count) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def sums(links: pa.Table, values: pa.Table) -> pa.Table:
        at = {p: np.frombuffer(v) for p, v in zip(values["part"].to_pylist(), values["values"].to_pylist())}
        total: dict = {}
        for row in links.to_batches(1):
            first, second = row["first"][0].as_py(), row["second"][0].as_py()
            owners, sizes, others = (np.frombuffer(row[c][0].as_buffer(), np.int32) for c in ("owners", "sizes", "others"))
            owners = np.repeat(owners, sizes)
            for part, near, own, far in ((first, second, owners, others), (second, first, others, owners)):
                total[part] = total.get(part, 0) + count(own, far, at[part], at[near])
        return pa.table({"part": pa.array(total, pa.int32()),
                         "sums": pa.array([x.astype(np.float64).tobytes() for x in total.values()], pa.binary())})
    return sums


class Neighbours:
    """The links of ``members`` (distinct key, author), kept for several rounds; call ``close`` after the last."""

    def __init__(self, members: DataFrame, authors: int, chunk: int) -> None:
        self.parts = part_count(authors, chunk)
        self.packed = packed_parts(members, self.parts)
        number = self.parts ** 2
        self.links = meetings_of_two(self.packed, self.parts).repartition(number, "meeting").groupBy("meeting").applyInArrow(
            _blocks, "meeting bigint, first int, second int, owners binary, sizes binary, others binary",
        ).repartition(number, "meeting").persist()

    def start(self) -> DataFrame:
        """(part, values, change) with a zero for every author."""
        zeros = F.expr("cast(repeat(char(0), 8 * size(names)) as binary)")
        return self.packed.select("part", zeros.alias("values"), F.lit(0.0).alias("change"))

    def next(self, values: DataFrame, count: Count, step: Step) -> DataFrame:
        """``values`` after ``step`` has seen what ``count`` gives for each author, summed over all its neighbours."""
        def stepped(old: pa.Table, sums: pa.Table) -> pa.Table:
            total = None
            for x in sums["sums"]:
                total = np.frombuffer(x.as_buffer()) + (0 if total is None else total)
            new, change = step(np.frombuffer(old["values"][0].as_buffer()), total)
            return pa.table({"part": old["part"], "values": pa.array([new.astype(np.float64).tobytes()]), "change": [float(change)]})

        sent = meetings_of_two(values.select("part", "values"), self.parts).select("meeting", "part", "values")
        sums = self.links.groupBy("meeting").cogroup(sent.groupBy("meeting")).applyInArrow(_summed(count), "part int, sums binary")
        return store_table(values.groupBy("part").cogroup(sums.groupBy("part")).applyInArrow(
            stepped, "part int, values binary, change double"), "graph-values")

    def by_author(self, values: DataFrame, *columns: str) -> DataFrame:
        """(author, ``columns``): ``values`` with one row per author; they hold all numbers of a column before the next."""
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for names, packed in zip(batch["names"], batch["values"]):
                    numbers = np.frombuffer(packed.as_buffer()).reshape(len(columns), -1)
                    yield pa.record_batch([names.values, *map(pa.array, numbers)], names=["author", *columns])

        kind = self.packed.schema["names"].dataType.elementType.simpleString()
        return self.packed.select("part", "names").join(values, "part").select("names", "values").mapInArrow(
            rows, f"author {kind}, " + ", ".join(f"{c} double" for c in columns))

    def close(self) -> None:
        self.links.unpersist()
