"""Links and triangles between authors, worked out from who posted under which thread title.

A thread with m authors links m(m-1)/2 pairs, and most pairs share several threads. Shuffling
such pairs to find each once moves far more than the input. Authors are dealt to parts by a hash
instead, and every two parts meet in one group (for triangles: every three). A group gets the
memberships of its parts and finds their links on its own, each once, some authors at a time.
A part is one packed row, so that sending it to many groups takes few bytes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.numbering import number_rows
from threadlens.sources.storage import store_table

# Pairs that a task looks at together, repeats included.
PAIRS_AT_ONCE = 4_000_000
# Parts for pairs grow with the square root of the authors over the first number up to the second one, and
# beyond it only where a part would hold too many authors.
FEW_AUTHORS, ENOUGH_PARTS = 1024, 16
# Groups for triangles that keep a cluster busy, if there are so many authors.
ENOUGH_GROUPS = 24


def _side(table: pa.Table, part: str) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Threads, author numbers from 0 and the sorted authors themselves of the part that column ``part`` names."""
    rows = table.filter(pa.array(table["part"].to_numpy() == table[part][0].as_py()))
    authors = pa.concat_arrays(rows["author"].chunks or [pa.array([], rows["author"].type)]).dictionary_encode()
    order = pc.array_sort_indices(authors.dictionary)
    number = np.empty(len(order), np.int64)
    number[order.to_numpy()] = np.arange(len(order))
    return rows["key"].to_numpy(), number[authors.indices.to_numpy()], authors.dictionary.take(order)


def _links(left: tuple, right: tuple) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of left and right authors who share a thread, each pair once, in order of the left ones."""
    by_author, by_thread = np.argsort(left[1], kind="stable"), np.argsort(right[0], kind="stable")
    threads, authors = left[0][by_author], left[1][by_author]
    there, others, width = right[0][by_thread], right[1][by_thread], len(right[2])
    start = np.searchsorted(there, threads)
    size = np.searchsorted(there, threads, "right") - start
    ends, at = np.cumsum(size), 0
    while at < len(authors):
        end = np.searchsorted(ends, ends[at] - size[at] + PAIRS_AT_ONCE, "right")
        if end < len(authors):
            # An author's threads stay together, so that repeated pairs meet.
            end = max(np.searchsorted(authors, authors[end]), np.searchsorted(authors, authors[at], "right"))
        n = size[at:end]
        places = np.arange(n.sum()) + np.repeat(start[at:end] - (np.cumsum(n) - n), n)
        found = np.sort(np.repeat(authors[at:end], n) * width + others[places])
        found = found[np.diff(found, prepend=-1) > 0]
        yield found // width, found % width
        at = end


def part_count(authors: int, chunk: int) -> int:
    """How many parts the authors are dealt to for pairs."""
    return max(1, math.ceil(authors / chunk), min(ENOUGH_PARTS, math.ceil(math.sqrt(authors / FEW_AUTHORS))))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches)
    threads, owners, names = _side(table, "part")
    order = np.argsort(threads, kind="stable")
    yield pa.record_batch(
        [table["part"][:1].combine_chunks(), pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names),
         pa.array([threads[order].tobytes()]), pa.array([owners[order].astype(np.int32).tobytes()])],
        names=["part", "names", "threads", "owners"])


def packed_parts(members: DataFrame, parts: int) -> DataFrame:
    """(part, names, threads, owners): the memberships of every part of the authors in one row.

    ``members`` has distinct (key, author) with numbers as keys. ``names`` holds the part's authors in
    order, ``threads`` the keys of its memberships and ``owners`` the places of their authors in ``names``.
    """
    kind = members.schema["author"].dataType.simpleString()
    dealt = members.withColumn("part", F.pmod(F.xxhash64("author"), F.lit(parts)).cast("int"))
    return store_table(dealt.repartition(parts, "part").groupBy("part").applyInArrow(
        _packed, f"part int, names array<{kind}>, threads binary, owners binary"), "graph-parts")


def meetings_of_two(packed: DataFrame, parts: int) -> DataFrame:
    """The row of every ``part`` once for each group of two parts, ``first <= second``, that needs it."""
    n = F.col("id")
    places = packed.sparkSession.range(parts ** 2).select(
        n.alias("meeting"), F.floor(n / parts).cast("int").alias("first"), (n % parts).cast("int").alias("second"),
    ).where("first <= second").withColumn("part", F.explode(F.array_distinct(F.array("first", "second"))))
    return packed.join(F.broadcast(places), "part")


def _sides(table: pa.Table, column: str) -> dict[int, tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Threads, owners and names of each packed part, by the number in ``column``."""
    return {row[column][0].as_py(): (np.frombuffer(row["threads"][0].as_buffer(), np.int64),
                                     np.frombuffer(row["owners"][0].as_buffer(), np.int32).astype(np.int64),
                                     row["names"].flatten()) for row in table.to_batches(1)}


def pairs_of_parts(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]]:
    """Places of linked authors in the names of the first and second part, with these names."""
    sides = _sides(table, "part")
    first, second = (table[c][0].as_py() for c in ("first", "second"))
    if first in sides and second in sides:
        left, right = sides[first], sides[second]
        for a, b in _links(left, right):
            if first == second:
                a, b = a[a <= b], b[a <= b]
            yield a, b, left[2], right[2]


def _linked_pairs(both: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, b, left, right in pairs_of_parts(pa.Table.from_batches(batches)):
            ones, others = left.take(pa.array(a)), right.take(pa.array(b))
            yield pa.record_batch([ones, others], names=["a", "b"])
            if both:
                apart = pc.not_equal(ones, others)
                yield pa.record_batch([others.filter(apart), ones.filter(apart)], names=["a", "b"])
    return found


def linked_pairs(members: DataFrame, authors: int, chunk: int, both: bool = False) -> DataFrame:
    """(a, b): every two authors with a common key, in either order but once, and each author with itself.

    ``members`` has distinct (key, author) with numbers as keys, and no more than ``chunk`` authors go to one part.
    With ``both``, two different authors have a row in each order. Rows of one order lie together, where a
    column repeats its values and so takes little room in files.
    """
    kind = members.schema["author"].dataType.simpleString()
    parts = part_count(authors, chunk)
    return meetings_of_two(packed_parts(members, parts), parts).repartition(parts ** 2, "meeting").groupBy("meeting").applyInArrow(
        _linked_pairs(both), f"a {kind}, b {kind}")


def _words(a: np.ndarray, b: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the words that hold a bit, for rows ``a`` of so many words with bits ``b``."""
    word = a * words + b // 64
    first = np.flatnonzero(np.diff(word, prepend=-1))
    if not len(first):
        return word, np.zeros(0, np.uint64)
    # Bits of one word are all different, so their sum is the word.
    return word[first], np.add.reduceat(np.uint64(1) << (b % 64).astype(np.uint64), first)


def _triangles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sides = _sides(pa.Table.from_batches(batches), "corner")
    if len(sides) < 3:
        return
    first, second, third = (sides[corner] for corner in range(3))
    ones, twos, threes = (side[2].to_numpy() for side in (first, second, third))
    words = -(-len(threes) // 64)
    across = np.zeros(len(twos) * words, np.uint64)
    for a, b in _links(second, third):
        apart = twos[a] != threes[b]
        at, bits = _words(a[apart], b[apart], words)
        across[at] = bits
    across = across.reshape(len(twos), words)
    halves, found = np.zeros(len(ones), np.int64), np.zeros(len(twos), np.int64)
    # Both sides are cut after whole authors, but not after the same ones.
    near = [(a[up], b[up]) for a, b in _links(first, second) for up in [ones[a] < twos[b]]]
    far = [_words(a[up], b[up], words) for a, b in _links(first, third) for up in [ones[a] < threes[b]]]
    if near and far:
        owner, friend = (np.concatenate(x) for x in zip(*near))
        place, value = (np.concatenate(x) for x in zip(*far))
        rows = np.arange(len(ones) + 1)
        starts, places = np.searchsorted(owner, rows), np.searchsorted(place, rows * words)
        for i in np.flatnonzero((np.diff(starts) > 0) & (np.diff(places) > 0)):
            friends, used = friend[starts[i]:starts[i + 1]], slice(places[i], places[i + 1])
            common = across[friends[:, None], place[used] - i * words] & value[used]
            counts = np.bitwise_count(common).sum(axis=1, dtype=np.int64)
            found[friends] += counts
            halves[i] = counts.sum()
    yield pa.record_batch([first[2], pa.array(halves)], names=["author", "halves"])
    yield pa.record_batch([second[2], pa.array(2 * found)], names=["author", "halves"])


def _corners(placed: DataFrame, outer: int, inner: int) -> DataFrame:
    """Packed parts for every group, numbered in ``meeting``, of one of ``outer`` parts with two of ``inner`` parts."""
    n = F.col("id")
    groups = placed.sparkSession.range(outer * inner ** 2).select(n.alias("meeting"), F.array(
        F.floor(n / inner ** 2), F.floor(n / inner) % inner, n % inner).alias("parts"))
    places = groups.select("meeting", F.posexplode("parts").alias("corner", "part"))
    lowest, higher = packed_parts(placed, outer), packed_parts(placed, inner)
    return lowest.join(F.broadcast(places.where("corner = 0")), "part").unionByName(
        higher.join(F.broadcast(places.where("corner > 0")), "part"))


def triangles(members: DataFrame, authors: int, chunk: int) -> DataFrame:
    """(author, triangles) of every author that ``members`` (key, author) names, both as numbers.

    Authors are put in the order of how many others their threads have. Each author looks for triangles
    only among its neighbours of higher places, which are few even for the busiest, and compares
    them as rows of bits, so no list of open or closed triangles is ever built. A group holds the bits
    between two parts of no more than about ``chunk`` authors; every part costs each author another look, so they are few.
    """
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    busy = members.join(sizes, "key").groupBy("author").agg(F.sum("n").alias("busy"))
    places = store_table(number_rows(busy, ["busy", "author"], "place", dense=False).select("author", "place"), "graph-places")
    placed = store_table(members.join(places, "author").select("key", F.col("place").alias("author")), "graph-placed")
    inner = max(1, math.ceil(authors / chunk))
    outer = max(inner, min(math.ceil(ENOUGH_GROUPS / inner ** 2), math.ceil(authors / FEW_AUTHORS)))
    found = _corners(placed, outer, inner).repartition(2 * outer * inner ** 2, "meeting").groupBy("meeting").applyInArrow(
        _triangles, "author bigint, halves bigint")
    # A triangle is seen from both of its higher corners, and by its lowest corner twice.
    summed = found.groupBy(F.col("author").alias("place")).agg((F.sum("halves") / 2).cast("bigint").alias("triangles"))
    return summed.join(places, "place").select("author", "triangles")
