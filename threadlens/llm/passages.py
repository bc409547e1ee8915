"""Removal of passages that repeat within and across documents, by hashing lines and parts of text.

Texts are cut into lines and, regardless of these, into parts of some nine words at places
chosen by the words around them, so a passage is cut alike wherever it is pasted. The document
with the smallest id keeps a line or part, and the others lose it. Where repeated parts end,
the words beside them are compared with those in the document that keeps the passage, so it
goes up to its first and last shared word. Offsets of the removed parts refer to the original.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from threadlens.llm.frames import free_name, store

# A part begins where a pair of words has the smallest digest among those up to so many places away.
NEAR = 4
# Two neighbouring parts must repeat. Single ones are mostly common phrases.
LEAST_PARTS = 2
REMOVED = pa.struct([("text", pa.string()),
                     ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
SPACE, DENSE = 1, 2
# Scripts written without spaces: every character is a word, and counts as half of one.
DENSE_SCRIPTS = ((0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3001, 0x30FF), (0x3400, 0x4DBF),
                 (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF01, 0xFF9F), (0x20000, 0x3FFFF))
KINDS = np.zeros(0x110000, np.uint8)
for _first, _last in DENSE_SCRIPTS:
    KINDS[_first:_last + 1] = DENSE
KINDS[[i for i in range(0x3001) if chr(i).isspace()]] = SPACE
BASE = 0x9E3779B97F4A7C15
PART, LINE, RUN, PAIR, AFTER, BEFORE = range(6)


class Words(NamedTuple):
    """Places and digests of a text's words, and the first word of every line and part."""

    starts: np.ndarray
    ends: np.ndarray
    digests: np.ndarray
    weights: np.ndarray
    lines: np.ndarray
    parts: np.ndarray


@lru_cache(maxsize=40)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.cumprod(np.r_[np.uint64(1), np.full((1 << bits) - 1, base, np.uint64)], dtype=np.uint64)
        for base in (BASE, pow(BASE, -1, 1 << 64)))


def span_digests(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, kind: int = 0) -> np.ndarray:
    """A digest of each ``values[start:end]`` that doesn't depend on where it stands."""
    up, down = _powers(len(values).bit_length())
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    x = (sums[ends] - sums[starts]) * down[starts] + np.uint64(kind)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def read_words(text: str) -> Words:
    """The words of ``text``; digests ignore case and white space."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    codes = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = KINDS[codes]
    inside = (kinds & SPACE) == 0
    # Neighbouring characters belong to one word if neither is a space or a word of its own.
    joined = (kinds & (SPACE | DENSE)) == 0
    joined = joined[1:] & joined[:-1]
    first, last = inside.copy(), inside
    first[1:] &= ~joined
    last[:-1] &= ~joined
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    begins = np.zeros(len(starts) + 1, bool)
    begins[np.searchsorted(starts, np.flatnonzero(codes == 10))] = True
    begins[0] = True
    digests = span_digests(codes.astype(np.uint64), starts, ends)
    return Words(
        starts, ends, digests, np.where(kinds[starts] & DENSE, 0.5, 1.0), np.flatnonzero(begins[:-1]), _part_starts(digests))


def _part_starts(digests: np.ndarray) -> np.ndarray:
    """The first word of every part. Equal neighbours, as in one repeated word, all begin one."""
    firsts = np.arange(max(len(digests) - 1, 0))
    pairs = span_digests(digests, firsts, firsts + 2, PAIR)
    least = pairs.copy()
    for i in range(1, NEAR + 1):
        np.minimum(least[i:], pairs[:-i], out=least[i:])
        np.minimum(least[:-i], pairs[i:], out=least[:-i])
    chosen = pairs == least
    return np.flatnonzero(np.append(chosen, False) | (np.arange(len(digests)) == 0))


def _parts(words: Words, firsts: np.ndarray, kind: int) -> np.ndarray:
    return span_digests(words.digests, firsts, np.append(firsts[1:], len(words.starts)), kind).view(np.int64)


def _runs(words: Words, size: int) -> np.ndarray:
    firsts = np.arange(max(len(words.starts) - size + 1, 0))
    return span_digests(words.digests, firsts, firsts + size, RUN).view(np.int64)


def part_digests(words: Words) -> np.ndarray:
    """Digests of all parts, as even numbers."""
    return _parts(words, words.parts, PART) & -2


def _beside(words: Words, part: int, after: bool) -> np.ndarray:
    """Digests of a part with one, two, ... words after or before it.

    The next part limits them: with so many more shared words, it would be shared as a whole.
    """
    bounds = np.append(words.parts, len(words.starts))
    first, last = bounds[part], bounds[part + 1]
    if after:
        near = words.digests[first:bounds[min(part + 2, len(words.parts))] + NEAR + 2]
        ends = np.arange(last - first + 1, len(near) + 1)
        return span_digests(near, np.zeros_like(ends), ends, AFTER).view(np.int64)
    near = words.digests[max(bounds[max(part - 1, 0)] - NEAR - 2, 0):last]
    starts = np.arange(len(near) - (last - first) - 1, -1, -1)
    return span_digests(near, starts, np.full_like(starts, len(near)), BEFORE).view(np.int64)


def _repeated_parts(digests: np.ndarray, elsewhere: np.ndarray) -> np.ndarray:
    """(first, end) of every stretch of at least ``LEAST_PARTS`` parts that are in the sorted ``elsewhere``."""
    found = _stretches(_in(digests, elsewhere))
    return found[found[:, 1] - found[:, 0] >= LEAST_PARTS]


def _in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in ``known``, which must be sorted."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(known.searchsorted(values), len(known) - 1)] == values


def _first_places(digests: np.ndarray) -> np.ndarray:
    """For each digest the place where it first stands."""
    order = digests.argsort(kind="stable")
    ordered, first = digests[order], np.arange(len(digests))
    same = np.flatnonzero(ordered[1:] == ordered[:-1]) + 1
    if len(same):
        at = np.arange(len(digests))
        at[same] = 0
        first[order] = order[np.maximum.accumulate(at)]
    return first


def _stretches(mask: np.ndarray) -> np.ndarray:
    """(first, end) of every stretch of true values."""
    edged = np.zeros(len(mask) + 2, bool)
    edged[1:-1] = mask
    return np.flatnonzero(edged[1:] != edged[:-1]).reshape(-1, 2)


def _length(mask: np.ndarray) -> int:
    """How many values are true before the first false one."""
    return int(np.argmin(np.append(mask, False)))


def remove_repeated(text: str, elsewhere: np.ndarray, min_words: int) -> tuple[str, list[tuple[int, int]]]:
    """The text without its repeated passages, and their (start, end) offsets.

    A line is repeated when its digest is in ``elsewhere``. So are neighbouring parts, and then the
    words beside them whose digests with the nearest part are there, too. Lines and runs of ``min_words`` words also
    repeat when they came before in the same text. Lines go whatever their length, other
    neighbouring repeated words if there are ``min_words`` of them.
    """
    words = read_words(text)
    n = len(words.starts)
    if not n:
        return text, []
    elsewhere, lines = np.sort(elsewhere), _parts(words, words.lines, LINE)
    repeated = _in(lines, elsewhere) | (_first_places(lines) < np.arange(len(lines)))
    gone = np.repeat(repeated, np.append(words.lines[1:], n) - words.lines)

    first = _first_places(_runs(words, min_words))
    places = np.arange(len(first))
    hit = first < places
    # A run that overlaps its own first copy leaves that copy whole.
    again = np.zeros(n, bool)
    if hit.any():
        begin = np.maximum(places, first + min_words)
        steps = np.bincount(begin[hit], minlength=n + 1) - np.bincount(places[hit] + min_words, minlength=n + 1)
        again = np.cumsum(steps)[:n] > 0

    if len(elsewhere):
        bounds = np.append(words.parts, n)
        for a, b in _repeated_parts(part_digests(words), elsewhere).tolist():
            after, before = (_in(_beside(words, i, side), elsewhere) for i, side in ((b - 1, True), (a, False)))
            again[bounds[a] - _length(before):bounds[b] + _length(after)] = True
    counted = np.append(0, np.cumsum(words.weights))
    for a, b in _stretches(again).tolist():
        if counted[b] - counted[a] >= min_words:
            gone[a:b] = True
    begins = np.zeros(n + 1, bool)
    begins[words.lines] = True
    kept, cuts, at = [], [], 0
    for a, b in _stretches(gone).tolist():
        start = int(words.starts[a]) if a else 0
        # What is left of a line keeps its line break.
        end = len(text) if b == n else int(words.ends[b - 1] if begins[b] and not begins[a] else words.starts[b])
        cuts.append((start, end))
        kept.append(text[at:start])
        at = end
    return "".join([*kept, text[at:]]), cuts


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def _hash_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (id, text) to (id, parts, lines): digests of all parts in their order, and of all lines."""
    for part in _slices(batches):
        found = [read_words(t.as_py()) for t in part.column(1)]
        yield pa.RecordBatch.from_arrays(
            [part.column(0), pa.array([part_digests(w) for w in found], pa.list_(pa.int64())),
             pa.array([_parts(w, w.lines, LINE) for w in found], pa.list_(pa.int64()))], ["id", "parts", "lines"])


@F.arrow_udf(ArrayType(LongType()))
def _outermost(parts: pa.Array, digests: pa.Array) -> pa.Array:
    """The first part of every repeated stretch, and the last one plus 1, which tells them apart."""
    out = []
    for own, known in zip(parts, digests):
        values = own.values.to_numpy()
        found = _repeated_parts(values, np.sort(known.values.to_numpy()))
        out.append(np.unique(np.concatenate([values[found[:, 0]], values[found[:, 1] - 1] + 1])))
    return pa.array(out, pa.list_(pa.int64()))


def _hash_beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (id, text, digests) to (id, digests) of the named parts with the words on their named side."""
    for part in _slices(batches):
        out = []
        for text, named in zip(part.column(1), part.column(2)):
            words, wanted = read_words(text.as_py()), np.sort(named.values.to_numpy())
            own = part_digests(words)
            out.append(np.unique(np.concatenate([np.empty(0, np.int64), *(
                _beside(words, i, after) for after in (True, False) for i in np.flatnonzero(_in(own + after, wanted)))])))
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(out, pa.list_(pa.int64()))], ["id", "digests"])


def _earlier(each: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Of (id, digest): (digest, first) of all that several ids have, and (id, digests) that smaller ids have, too."""
    # Counts combine before the shuffle, so a line that a third of the documents share is cheap.
    repeated = store(
        each.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where("first < last").select("digest", "first"), f"{name}-repeats")
    lost = each.join(repeated, "digest").where("id > first").groupBy("id").agg(F.collect_set("digest").alias("digests"))
    return repeated, store(lost, f"{name}-lost")


def remove_repeats(
    docs: DataFrame, min_words: int = 12, id_col: str = "doc_id", text_col: str = "text",
    removed_col: str = "removed",
) -> DataFrame:
    """``docs`` with repeated passages cut from the text, and a column of (start, end) cuts.

    Every row and column stays; a text that repeats as a whole becomes empty, and a null
    text stays null with no cuts. Rows that share an id count as one document. A row with
    a null id loses only what repeats within itself. Existing columns named like
    ``removed_col`` are replaced.
    """
    docs = docs.drop(removed_col)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = rows.where("id is not null and text is not null")
    hashed = store(rows.mapInArrow(_hash_parts, "id long, parts array<long>, lines array<long>"), "passage-digests")
    repeated, lost = _earlier(
        hashed.select("id", F.explode(F.array_distinct(F.concat("parts", "lines"))).alias("digest")), "passages")
    # Where repeated parts end, both documents hash the words beside them.
    ends = store(hashed.join(lost, "id").select("id", F.explode(_outermost("parts", "digests")).alias("side")), "passage-ends")
    asked = ends.select("side", F.col("side").bitwiseAND(-2).alias("digest")).distinct().join(repeated, "digest").select(
        F.col("first").alias("id"), "side")
    named = ends.unionByName(asked).groupBy("id").agg(F.collect_set("side").alias("digests"))
    beside = store(rows.join(named, "id").mapInArrow(_hash_beside, "id long, digests array<long>"), "passage-sides")
    _, more = _earlier(beside.select("id", F.explode("digests").alias("digest")), "sides")
    lost = lost.unionByName(more).groupBy("id").agg(F.flatten(F.collect_list("digests")).alias("digests"))

    @F.arrow_udf("struct<text:string,removed:array<struct<start:int,end:int>>>")
    def cut(texts: pa.Array, digests: pa.Array) -> pa.Array:
        out = []
        for text, elsewhere in zip(texts, digests):
            if (value := text.as_py()) is None:
                out.append({"text": None, "removed": []})
                continue
            known = elsewhere.values.to_numpy() if elsewhere.is_valid else np.empty(0, np.int64)
            kept, cuts = remove_repeated(value, known, min_words)
            out.append({"text": kept, "removed": [{"start": a, "end": b} for a, b in cuts]})
        return pa.array(out, REMOVED)

    key, found, result = (free_name(docs, x) for x in ("lost_id", "lost_digests", "cut_result"))
    joined = docs.join(
        lost.select(F.col("id").alias(key), F.col("digests").alias(found)),
        F.col(id_col).cast("long") == F.col(key), "left")
    cleaned = joined.withColumn(result, cut(F.col(text_col), F.col(found)))
    return cleaned.select(
        *[F.col(f"{result}.text").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns],
        F.col(f"{result}.removed").alias(removed_col))
