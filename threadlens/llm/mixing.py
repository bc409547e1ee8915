"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should appear target / size times on average, which is a
whole number of copies plus a fraction. Rounding each fraction by itself would miss the
target by chance, so fractions are rounded in pairs: two documents of a similar size
exchange expected words at random until one of them is in or out for certain, and the
other goes on. Each exchange keeps the sum, so all rounding but the last is exact.

The exchange runs as a reduction tree. Documents of one source and size class (powers of two) are
dealt over small cells; a cell leaves one open document, and cells merge until a class
has few left. The open documents of all classes of a source meet last and are settled
from the largest down, each against all smaller ones, so what is missed in the end is
about the size of a small document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.frames import free_name, store

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
# Documents that meet in a cell, and open documents at which a class is left for the last step.
FAN_IN = 64
FEW = 16
UNIT = "struct<doc_id:bigint,size:bigint,source_size:bigint,target:double,copies:bigint,share:double,chance:double>"


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target): how many words of each source the mix should take.

    ``weights`` go round the sources by code point, null last. Targets share the size of
    all sources by weight; none exceeds ``max_copies`` times its source, and the excess
    is shared by weight among the others. One row a source, so a single task ranks them.
    """
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rated = sums.withColumn("weight", F.element_at(cycle, (place + 1).cast("int"))).withColumn(
        "most", F.col("source_size") * float(max_copies))
    # With sources in the order in which they reach their cap, each row asks for the level
    # (words per unit of weight) if all before it are capped; it holds for the first row
    # that the level does not cap.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levelled = rated.withColumn("level", level)
    holds = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    return levelled.withColumn("level", F.max(holds).over(everything)).select(
        "source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def _settle(unit: Column, taken: Column) -> Column:
    """``unit`` with its share decided: one copy more if ``taken``."""
    return unit.withField("copies", unit["copies"] + taken.cast("long")).withField("share", F.lit(0.0))


def _exchange(state: Column, unit: Column) -> Column:
    """Pair the open document with the next one; one of them settles, the other stays open."""
    a, b = state["open"], unit
    have_a, have_b = a["share"] * a["size"], b["share"] * b["size"]
    room_a, room_b = a["size"] - have_a, b["size"] - have_b
    up, down = F.least(room_a, have_b), F.least(have_a, room_b)
    gains = b["chance"] * (up + down) < down
    a_settles = F.when(gains, room_a <= have_b).otherwise(have_a <= room_b)
    moved = F.when(gains, up).otherwise(-down)
    clip = lambda x: F.greatest(F.lit(0.0), F.least(F.lit(1.0), x))
    still_open = F.when(a_settles, b.withField("share", clip((have_b - moved) / b["size"]))).otherwise(
        a.withField("share", clip((have_a + moved) / a["size"])))
    settled = F.when(a_settles, _settle(a, gains)).otherwise(_settle(b, ~gains))
    paired = F.struct(still_open.alias("open"), F.array_append(state["settled"], settled).alias("settled"))
    return F.when(a.isNull(), F.struct(b.alias("open"), state["settled"].alias("settled"))).otherwise(paired)


def _fold_cells(rows: DataFrame) -> DataFrame:
    """One row a cell: its open document and the settled ones."""
    start = F.struct(F.lit(None).cast(UNIT).alias("open"), F.array().cast(f"array<{UNIT}>").alias("settled"))
    return rows.groupBy("source", "class", "cell", "cells").agg(
        F.array_sort(F.collect_list("unit")).alias("units")
    ).select("source", "class", "cell", "cells", F.aggregate("units", start, _exchange).alias("folded"))


def _settle_last(state: Column, unit: Column) -> Column:
    """Settle the next smaller document against the words still wanted from it and all after it."""
    wanted, left = state["wanted"], state["left"]
    rest, size = left - unit["size"], unit["size"]
    can_take, can_skip = wanted >= size, wanted <= rest
    take = (
        F.when(can_take & can_skip, unit["chance"] * left < wanted)
        .when(can_take | can_skip, can_take)
        .otherwise(size - wanted <= wanted - rest))
    return F.struct(
        (wanted - F.when(take, size).otherwise(0)).alias("wanted"), rest.alias("left"),
        F.array_append(state["settled"], _settle(unit, take)).alias("settled"))


def choose_copies(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 42,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) of every row of ``docs``.

    ``size`` counts words between ASCII white space, 0 for a null text. ``copies`` is a
    whole number up to ``max_copies`` whose mean over seeds is target / source_size; the
    same rows and seed give the same result. A document without words has no copies
    to add and gets the whole part of that ratio.
    """
    sized = store(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    targets = store(source_targets(sized, weights, max_copies), "mix-targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    key = targets.select(F.col("source").alias("target_source"), "source_size", "target", ratio.alias("ratio"))
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(seed)), 11) / float(1 << 53)
    units = sized.join(key, F.col("source").eqNullSafe(F.col("target_source"))).select(
        "source", F.floor(F.log2(F.greatest("size", F.lit(1)))).cast("int").alias("class"),
        F.struct(
            "doc_id", "size", "source_size", "target", F.floor("ratio").cast("long").alias("copies"),
            F.when(F.col("size") > 0, F.col("ratio") - F.floor("ratio")).otherwise(F.lit(0.0)).alias("share"),
            chance.alias("chance")).cast(UNIT).alias("unit"))
    fraction = F.col("unit.share") > 0
    classes = store(units.where(fraction).groupBy("source", "class").agg(F.count("*").alias("n")), "mix-classes")
    sizes = classes.select(F.col("source").alias("s"), F.col("class").alias("c"), "n")
    dealt = units.where(fraction).join(sizes, F.col("source").eqNullSafe(F.col("s")) & (F.col("class") == F.col("c")))
    done = [units.where(~fraction).select("source", "unit")]
    last = [dealt.where(F.col("n") <= FEW).select("source", "unit")]
    many = dealt.where(F.col("n") > FEW).withColumn("cells", F.ceil(F.col("n") / FAN_IN))
    open_rows = many.withColumn("cell", F.pmod(F.xxhash64("unit.doc_id", F.lit(seed)), F.col("cells")))
    most = classes.agg(F.max("n")).first()[0] or 0
    while most > FEW:
        most = -(-most // FAN_IN)
        folded = store(_fold_cells(open_rows), "mix-cells")
        done.append(folded.select("source", F.explode("folded.settled").alias("unit")))
        open_rows = folded.select("source", "class", "cell", "cells", F.col("folded.open").alias("unit"))
        last.append(open_rows.where(F.col("cells") <= FEW).select("source", "unit"))
        open_rows = open_rows.where(F.col("cells") > FEW).select(
            "source", "class", F.floor(F.col("cell") / FAN_IN).alias("cell"),
            F.ceil(F.col("cells") / FAN_IN).alias("cells"), "unit")
    remaining = last[0]
    for more in last[1:]:
        remaining = remaining.unionByName(more)
    # A few open documents a size class: at most FEW times the number of classes for each source.
    gathered = remaining.groupBy("source").agg(
        F.array_sort(F.collect_list("unit"), lambda a, b: F.when(a["size"] != b["size"], F.signum(b["size"] - a["size"]))
                     .when(a["chance"] < b["chance"], -1).when(a["chance"] > b["chance"], 1).otherwise(0).cast("int")).alias("units"),
        F.sum(F.col("unit.share") * F.col("unit.size")).alias("wanted"), F.sum("unit.size").cast("double").alias("left"))
    start = F.struct("wanted", "left", F.array().cast(f"array<{UNIT}>").alias("settled"))
    done.append(gathered.select("source", F.explode(F.aggregate("units", start, _settle_last)["settled"]).alias("unit")))
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.select("unit.doc_id", "source", "unit.size", "unit.source_size", "unit.target", "unit.copies")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with every row repeated as often as ``choose_copies`` says, columns unchanged.

    Rows that share an id, null included, all get the largest number of copies chosen for
    one of them.
    """
    chosen = choose_copies(docs, id_col=id_col, **options)
    key, copies = free_name(docs, "mix_id"), free_name(docs, "mix_copies")
    wanted = store(
        chosen.groupBy("doc_id").agg(F.max("copies").cast("int").alias(copies)).where(F.col(copies) > 0)
        .withColumnRenamed("doc_id", key), "mix-copies")
    joined = docs.join(wanted, F.col(id_col).cast("long").eqNullSafe(F.col(key)))
    repeated = joined.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies))))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])
