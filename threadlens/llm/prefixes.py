"""Trie of the turns that conversations begin with, to see what a prefix cache would save.

Conversations are cut into blocks of a few turns. A block's digest together with those of
the blocks before it groups the conversations that agree up to its end. Where all
conversations that enter a block leave it alike, the block stays one run of nodes; only
where they differ are its turns told apart. The result is a compressed trie: one row per run
of turns without a branch, which is spread to single nodes at the very end.

Digests are 128 bits, so different turns practically never meet. They are combined by XOR
over (position, turn), which can be summed up in any order and in parts. That way no step needs
a conversation in one piece, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.frames import store

BLOCK = 4
# Blocks whose digests are summed up as one before those of a whole conversation are.
SPAN = 1024
# Characters of role and text that decide which task sorts a row; longer keys would burden the driver.
SORT_CHARS = 64
NOTHING = hashlib.sha256(b"").hexdigest()


def turn_digests(conversations: DataFrame) -> DataFrame:
    """(conv_id, position, a, b, bytes) from (conv_id, turn, role, text): digests and size of every turn.

    Positions count from 0 in the order of turn, nulls first, then role and text; a null role
    or text is empty. Rows are sorted over all tasks at once, so a conversation may span many.
    Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    rows = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    dealt = rows.repartitionByRange(
        "conv_id", "turn", F.substring("role", 1, SORT_CHARS), F.substring("text", 1, SORT_CHARS))
    tagged = store(
        dealt.sortWithinPartitions("conv_id", "turn", "role", "text").select(
            "conv_id", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit("b"), "text", "role").alias("b"),
            F.octet_length("text").cast("long").alias("bytes"), F.monotonically_increasing_id().alias("row")),
        "turns").withColumn("task", F.shiftright("row", 33))
    # A conversation has one stretch of rows in each task that it spans.
    earlier = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    stretches = tagged.groupBy("conv_id", "task").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "conv_id", "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return tagged.join(stretches, ["conv_id", "task"]).select(
        "conv_id", (F.col("row") + F.col("shift")).alias("position"), "a", "b", "bytes")


def _xor_before(column: str, window: Window) -> Column:
    return F.coalesce(F.bit_xor(column).over(window), F.lit(0).cast("long"))


def _blocks(turns: DataFrame, size: int) -> DataFrame:
    """(conv_id, depth, a, b, text, turns) per block: turns, their digest and bytes before it, and its own turns."""
    placed = turns.select(
        "conv_id", F.floor(F.col("position") / size).alias("block"),
        F.struct("position", F.xxhash64("position", "a").alias("a"), F.xxhash64("b", "position").alias("b"), "bytes").alias("t"))
    blocks = placed.groupBy("conv_id", "block").agg(
        F.array_sort(F.collect_list("t")).alias("turns"), F.bit_xor("t.a").alias("a"), F.bit_xor("t.b").alias("b"),
        F.sum("t.bytes").alias("bytes")).withColumn("span", F.floor(F.col("block") / SPAN))
    spans = blocks.groupBy("conv_id", "span").agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("bytes").alias("bytes"))
    over_spans = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    before = spans.select(
        "conv_id", "span", _xor_before("a", over_spans).alias("span_a"), _xor_before("b", over_spans).alias("span_b"),
        F.coalesce(F.sum("bytes").over(over_spans), F.lit(0)).alias("span_bytes"))
    inside = Window.partitionBy("conv_id", "span").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select(
        "conv_id", "span", "block", "turns", _xor_before("a", inside).alias("a"), _xor_before("b", inside).alias("b"),
        F.coalesce(F.sum("bytes").over(inside), F.lit(0)).alias("bytes"),
    ).join(before, ["conv_id", "span"]).select(
        "conv_id", (F.col("block") * size).alias("depth"), F.col("a").bitwiseXOR(F.col("span_a")).alias("a"),
        F.col("b").bitwiseXOR(F.col("span_b")).alias("b"), (F.col("bytes") + F.col("span_bytes")).alias("text"), "turns")


def _run(turns: Column, skip: Column, length: Column) -> Column:
    """Struct of the run of ``length`` turns after the first ``skip`` ones of a block."""

    def xor(start: str, count: Column, name: str) -> Column:
        return F.aggregate(F.slice(turns, F.lit(1), count), F.col(start), lambda s, t: s.bitwiseXOR(t[name]))

    return F.struct(
        (F.col("depth") + skip).alias("depth"), (F.col("depth") + skip + length).alias("end"),
        xor("a", skip, "a").alias("a"), xor("b", skip, "b").alias("b"),
        xor("a", skip + length, "a").alias("end_a"), xor("b", skip + length, "b").alias("end_b"),
        F.aggregate(F.slice(turns, F.lit(1), skip), F.col("text"), lambda s, t: s + t["bytes"]).alias("text"),
        F.transform(F.slice(turns, skip + 1, length), lambda t: t["bytes"]).alias("sizes"))


RUN = ["depth", "end", "a", "b", "end_a", "end_b"]


def _memberships(blocks: DataFrame) -> DataFrame:
    """(conv_id, run) of every run of turns that a conversation passes through.

    A run is a whole block if all conversations that enter the block there have the same
    turns in it, and a single turn otherwise.
    """
    size = F.size("turns")
    whole = store(blocks.select("*", _run(F.col("turns"), F.lit(0), size).alias("run")), "blocks")
    entered = whole.groupBy("depth", "a", "b").agg(
        F.min("run.end_a").alias("least_a"), F.max("run.end_a").alias("most_a"),
        F.min("run.end_b").alias("least_b"), F.max("run.end_b").alias("most_b"))
    parted = entered.where("least_a != most_a or least_b != most_b").select("depth", "a", "b", F.lit(True).alias("parted"))
    single = F.transform(F.sequence(F.lit(0), size - 1), lambda i: _run(F.col("turns"), i, F.lit(1)))
    runs = F.when(F.col("parted"), single).otherwise(F.array("run"))
    joined = whole.join(parted, ["depth", "a", "b"], "left").select("conv_id", F.explode(runs).alias("run"))
    return store(joined.select("conv_id", "run.*"), "runs")


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node and batch: its conversation ids with commas between, and the first of them."""
    for batch in batches:
        rows = batch.to_pydict()
        nodes = list(zip(rows["end"], rows["end_a"], rows["end_b"]))
        starts = [i for i, node in enumerate(nodes) if not i or node != nodes[i - 1]]
        out = [(*nodes[i], rows["conv_id"][i], ",".join(map(str, rows["conv_id"][i:j])))
               for i, j in zip(starts, [*starts[1:], len(nodes)])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 4 + [pa.string()])] if out
            else [pa.array([], t) for t in [pa.int64()] * 4 + [pa.string()]],
            names=["end", "end_a", "end_b", "first", "ids"])


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, whose parts come one after the other."""
    names = ["end", "end_a", "end_b", "ends_sha256"]
    types = [pa.int64()] * 3 + [pa.string()]
    node, digest = None, None
    for batch in batches:
        rows, out = batch.to_pydict(), []
        for *key, ids in zip(rows["end"], rows["end_a"], rows["end_b"], rows["ids"]):
            if key != node:
                if node:
                    out.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip((*node, digest.hexdigest()), types)], names=names)


def _end_digests(ends: DataFrame) -> DataFrame:
    """(end, end_a, end_b, ends_sha256) from (end, end_a, end_b, conv_id).

    A digest over many ids can't be made from parts, so the ids are joined in all tasks first
    and one task reads only the joined parts of its nodes, one after the other.
    """
    node = ["end", "end_a", "end_b"]
    parts = ends.repartitionByRange(*node, "conv_id").sortWithinPartitions(*node, "conv_id").mapInArrow(
        _joined_ids, "end long, end_a long, end_b long, first long, ids string")
    return parts.repartition(*node).sortWithinPartitions(*node, "first").mapInArrow(
        _hashed_ids, "end long, end_a long, end_b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per different beginning of a conversation, from the empty one on.

    ``turns`` is what ``turn_digests`` returns, with positions 0, 1, ... in every conversation;
    ``conversations`` has the whole-number ``conv_id`` of each, of those without turns too. Returns
    ``conv_id`` (the smallest conversation that begins so) and ``depth`` (in turns), which
    together name a node, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens`` (bytes of text below and at the node that an earlier conversation already
    has), and ``ends_sha256`` over the ids of the conversations that end there. Without
    conversations there are no rows.

    What a node saves adds up, over its conversations but the first, the text that each
    shares with a smaller one, less the text before the node. So every conversation brings one
    number and no step walks the trie level by level.
    """
    ids = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long")).distinct()
    members = _memberships(_blocks(turns, block))
    firsts = store(members.groupBy(*RUN).agg(F.min("conv_id").alias("conv_id"), F.max("text").alias("text")), "firsts")
    children = firsts.groupBy(F.col("depth").alias("end"), F.col("a").alias("end_a"), F.col("b").alias("end_b")).agg(
        F.count(F.lit(1)).alias("n_children"))
    node = ["end", "end_a", "end_b"]
    # A conversation is the smallest one from some node on, or nowhere if it repeats another.
    own = firsts.join(children, node, "left").groupBy("conv_id").agg(
        F.min("text").alias("shared"), F.count_if(F.col("n_children").isNull()).alias("leaves"))
    whole = members.groupBy("conv_id").agg(F.max("end").alias("n_turns"), F.max(
        F.col("text") + F.aggregate("sizes", F.lit(0).cast("long"), lambda s, x: s + x)).alias("bytes"))
    facts = store(ids.join(whole, "conv_id", "left").join(own, "conv_id", "left").select(
        "conv_id", F.coalesce("n_turns", F.lit(0)).alias("n_turns"), F.coalesce("shared", "bytes", F.lit(0)).alias("shared"),
        F.coalesce("leaves", F.lit(0)).alias("leaves")), "conversations")

    zero = F.lit(0).cast("long")
    root = facts.select(
        "conv_id", "n_turns", "shared", "leaves", *(zero.alias(c) for c in [*RUN, "text"]),
        F.array(zero).alias("sizes"))
    passed = store(members.join(facts, "conv_id").unionByName(root), "members")
    runs = passed.groupBy(*RUN).agg(
        F.min(F.struct("conv_id", "shared")).alias("least"), F.count(F.lit(1)).alias("n_convs"),
        F.sum("shared").alias("shared"), F.sum("leaves").alias("n_leaves"), F.max("text").alias("text"),
        F.max("sizes").alias("sizes"))
    runs = store(runs.select(
        *RUN, "least.conv_id", "n_convs", "n_leaves", "text", "sizes", (F.col("shared") - F.col("least.shared")).alias("shared")),
        "trie")
    parents = runs.select(
        F.col("end").alias("depth"), F.col("end_a").alias("a"), F.col("end_b").alias("b"), F.col("conv_id").alias("above"))
    ends = _end_digests(passed.where("end = n_turns").select(*node, "conv_id"))
    tails = runs.join(children, node, "left").join(ends, node, "left")
    linked = store(tails, "tails").join(parents, ["depth", "a", "b"], "left")

    spread = linked.select("*", F.posexplode("sizes").alias("i", "size"))
    first, last = F.col("i") == 0, F.col("i") == F.size("sizes") - 1
    before = F.aggregate(F.slice("sizes", F.lit(1), F.col("i")), F.col("text"), lambda s, x: s + x)
    at_root = F.col("end") == 0
    return spread.select(
        "conv_id", F.when(at_root, 0).otherwise(F.col("depth") + F.col("i") + 1).cast("long").alias("depth"),
        F.when(at_root, None).when(first, F.col("above")).otherwise(F.col("conv_id")).alias("parent_conv_id"), "n_convs",
        F.when(last, F.coalesce("n_children", zero)).otherwise(1).cast("long").alias("n_children"),
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.col("shared") - (F.col("n_convs") - 1) * before).alias("saved_tokens"),
        F.when(last, F.coalesce("ends_sha256", F.lit(NOTHING))).otherwise(NOTHING).alias("ends_sha256"))
