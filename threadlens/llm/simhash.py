"""Near-duplicate documents by SimHash, linked around the words of a covering code.

A fingerprint is cut into three bands of 23, 23 and 18 bits. Each band is covered by
the binary Golay code, whose 4,096 words have covering radius 3: every 23-bit value
has exactly one code word ("anchor") within 3 bits. Fingerprints that differ in at
most 5 bits differ in at most one bit of some band, so in that band one of them lies
within radius + 1 = 4 bits of the other's own anchor. Copies of a fingerprint go to all anchors
within 4 bits (5.3 on average) and are compared there with the anchor's own
fingerprints, which finds every link.

Nothing grows with the square of a group of copies: equal fingerprints are one row,
and an anchor returns links that connect its fingerprints, not all pairs. A crowded
anchor is split into blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.frames import store
from threadlens.operators.graph import component_ids

# Generator polynomial of the binary Golay code: x^11+x^10+x^6+x^5+x^4+x^2+1.
GOLAY = 0b110001110101
BAND_BITS = 23
BANDS = (0, 23, 46)
BAND_MASK = (1 << BAND_BITS) - 1
MAX_DISTANCE = 5
# Own fingerprints per block of an anchor, and visitors compared with them at once.
BLOCK = 4096
CHUNK = 1024


def text_fingerprint(text: bytes, words: int) -> bytes:
    """The 8 bytes of a text's SimHash over shingles of ``words`` words.

    Words are separated by ASCII white space, and A-Z count as a-z. A bit is set when
    over half of the shingle hashes (XXH64, seed 42) have it. A text with fewer words is
    one shingle; a text without words has fingerprint zero.
    """
    parts = text.lower().split()
    if not parts:
        return bytes(8)
    joined = b" ".join(parts)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(joined)][words - 1:] or [len(joined)]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts, ends)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    return np.packbits(2 * bits.sum(0, dtype=np.int64) > len(bits)).tobytes()


def fingerprints(docs: DataFrame, words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint long) of every row; a null text counts as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = b"".join(text_fingerprint(x.as_py() or b"", words) for x in batch.column(1))
            values = np.frombuffer(found, ">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


@cache
def _anchor_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the low 12 and high 11 bits of a value, and, for each remainder, the
    bit patterns of weight 4 or less with that remainder, lightest first, padded with -1."""
    unit = []
    for i in range(BAND_BITS):
        x = 1 << i
        for k in range(i, 10, -1):
            if x >> k & 1:
                x ^= GOLAY << (k - 11)
        unit.append(x)

    def combined(bits: list[int]) -> np.ndarray:
        table = np.zeros(1, np.int64)
        for b in bits:
            table = np.concatenate([table, table ^ b])
        return table

    values = np.arange(1 << BAND_BITS)
    weight = np.bitwise_count(values)
    light = values[weight <= 4][np.argsort(weight[weight <= 4], kind="stable")]
    low, high = combined(unit[:12]), combined(unit[12:])
    patterns = np.full((2048, 6), -1, np.int64)
    used = np.zeros(2048, int)
    for p, r in zip(light.tolist(), (low[light & 4095] ^ high[light >> 12]).tolist()):
        patterns[r, used[r]] = p
        used[r] += 1
    return low, high, patterns


def anchors(prints: np.ndarray) -> np.ndarray:
    """Anchor keys (row, band, 6) within 4 bits of each fingerprint; the first of each band
    is its own anchor and -1 fills unused places."""
    low, high, patterns = _anchor_tables()
    out = np.empty((len(prints), len(BANDS), 6), np.int64)
    for b, shift in enumerate(BANDS):
        band = (prints.view(np.uint64) >> np.uint64(shift)).astype(np.int64) & BAND_MASK
        near = patterns[low[band & 4095] ^ high[band >> 12]]
        out[:, b] = np.where(near < 0, -1, (band[:, None] ^ near) | b << BAND_BITS)
    return out


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        keys = anchors(prints)
        row, _, place = np.nonzero(keys >= 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[keys >= 0]), pa.array(place == 0), pa.array(ids[row]), pa.array(prints[row])],
            ["anchor", "own", "id", "fingerprint"])


class _Block:
    """Own fingerprints of one block of an anchor, merged into groups as visitors arrive."""

    def __init__(self) -> None:
        self.ids = self.prints = np.zeros(0, np.int64)
        self.group = np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, prints: np.ndarray) -> None:
        self.ids, self.prints = np.append(self.ids, ids), np.append(self.prints, prints)
        self.group = np.arange(len(self.ids))

    def links(self, ids: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
        """Links that connect each visitor with every own fingerprint within reach."""
        for at in range(0, len(ids), CHUNK):
            differ = (self.prints ^ prints[at:at + CHUNK, None]).view(np.uint64)  # a signed count drops the sign bit
            near = np.bitwise_count(differ) <= distance
            near &= self.ids != ids[at:at + CHUNK, None]
            for v in np.flatnonzero(near.any(1)):
                own = np.flatnonzero(near[v])
                yield int(ids[at + v]), int(self.ids[own[0]])
                groups = self.group[own]
                for other in np.unique(groups[groups != groups[0]]):
                    yield int(self.ids[own[0]]), int(self.ids[own[groups == other][0]])
                    self.group[self.group == other] = groups[0]


def _compare(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, block = None, _Block()
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor, part, visits, ids, prints = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            cuts = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(part) != 0) | (np.diff(visits) != 0)) + 1
            found: list[tuple[int, int]] = []
            for a, b in zip([0, *cuts], [*cuts, len(ids)]):
                if current != (key := (anchor[a], part[a])):
                    current, block = key, _Block()
                if visits[a]:
                    found += block.links(ids[a:b], prints[a:b], distance)
                else:
                    block.add(ids[a:b], prints[a:b])
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])

    return run


def links(distinct: DataFrame, distance: int) -> DataFrame:
    """(src, dst) links that connect every two rows of (id, fingerprint) at most ``distance``
    bits apart, directly or through other such rows."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must lie between 0 and {MAX_DISTANCE}")
    spread = store(
        distinct.select("id", "fingerprint").mapInArrow(
            _to_anchors, "anchor long, own boolean, id long, fingerprint long"), "simhash-anchors")
    # One row an anchor, at most 3 x 4,096 of them, so this side is always small.
    sizes = spread.where("own").groupBy("anchor").agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("blocks"))
    sized = spread.join(F.broadcast(sizes), "anchor")
    own = sized.where("own").select(
        "anchor", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("part"),
        F.lit(0).alias("visits"), "id", "fingerprint")
    visits = sized.select(
        "anchor", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"),
        F.lit(1).alias("visits"), "id", "fingerprint")
    return (
        own.unionByName(visits).repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part", "visits")
        .mapInArrow(_compare(distance), "src long, dst long").distinct()
    )


def near_duplicates(
    docs: DataFrame, words: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    Two rows are linked when their fingerprints differ in at most ``distance`` bits
    (5 at most); ``component_id`` is the smallest id reachable over links, the row's own
    included. Rows keep their number: a repeated row appears as often as it came. A null
    text counts as an empty one. A row with a null id keeps its fingerprint, links
    nothing and has a null ``component_id``. Other columns are ignored.
    """
    prints = store(fingerprints(docs, words, id_col, text_col), "simhash-prints")
    distinct = store(
        prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id")), "simhash-distinct")
    found = store(links(distinct, distance), "simhash-links")
    linked = found.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    components = component_ids(linked, found)
    labels = store(
        distinct.join(components, "id", "left")
        .select("fingerprint", F.coalesce("component", "id").alias("component_id")), "simhash-labels")
    joined = prints.join(labels, "fingerprint", "left")
    return joined.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))
