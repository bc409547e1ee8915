"""Distributed row numbering: ids and ranks without funnelling rows into one task.

``Window.orderBy(...)`` without a partition moves every row into a single task.
Instead, rows are range-partitioned on the sort key, sorted within partitions and
tagged with ``monotonically_increasing_id`` (partition index in the upper bits,
position in the lower 33 bits), which is already unique and order-preserving.
For dense numbers, per-partition row counts -- one row per partition, a bound
known in advance -- give each partition its starting offset.  The tagged rows
are checkpointed first so both passes see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from threadlens.sources.storage import ensure_checkpoint_dir, materialize

_LOW_BITS = 33
_LOW_MASK = (1 << _LOW_BITS) - 1


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    out: str = "id",
    *,
    start: int = 0,
    dense: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the row's number in ``order`` (which must be a total order).

    ``dense=True`` numbers rows ``start, start+1, ...``; ``dense=False`` only
    guarantees unique, order-preserving, non-negative ids and skips the count pass.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # Without an explicit count, adaptive execution sizes the range partitions to
    # the data, so a small input is not spread over thousands of tiny files.
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    tagged = (
        ranged
        .sortWithinPartitions(*cols)
        .withColumn("_tl_mid", F.monotonically_increasing_id())
        .transform(materialize)
    )
    if not dense:
        return tagged.withColumn(out, F.col("_tl_mid") + F.lit(start)).drop("_tl_mid")
    pid = F.shiftright(F.col("_tl_mid"), _LOW_BITS)
    counts = tagged.groupBy(pid.alias("_tl_pid")).agg(F.count(F.lit(1)).alias("_tl_n"))
    offsets = counts.select(
        "_tl_pid",
        (F.sum("_tl_n").over(Window.orderBy("_tl_pid")) - F.col("_tl_n")).alias("_tl_off"),
    )
    return (
        tagged.withColumn("_tl_pid", pid)
        .join(F.broadcast(offsets), "_tl_pid")
        .withColumn(
            out,
            F.col("_tl_off") + F.col("_tl_mid").bitwiseAND(F.lit(_LOW_MASK)) + F.lit(start),
        )
        .drop("_tl_pid", "_tl_off", "_tl_mid")
    )


def rank_rows(df: DataFrame, order: Sequence[Column | str], out: str = "rank") -> DataFrame:
    """1-based rank (``int``) of every row in a total ``order``, computed distributedly."""
    return number_rows(df, order, out, start=1).withColumn(out, F.col(out).cast("int"))
