"""As-of join: the newest earlier row of another table for every row, per key.

Both tables are cut into spans of time. Within a span rows are ordered together; what a
span inherits from earlier ones is one row per key and span. So a key with most of the
rows is split over many tasks, and no row meets more than one partner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, span_minutes: int = 60,
) -> DataFrame:
    """``left`` with a column ``newest``: a struct of the ``right`` row of the same key that is newest at that time.

    A right row of exactly the left row's time counts as earlier. Of several right rows of one
    key and time the one with the greatest other columns, in their order, is taken. ``newest`` is
    null for left rows without an earlier right row, or with a null key or time; every left row
    stays. Columns of ``right`` must be orderable.
    """
    values = F.struct(F.col(right_time).alias("_asof_at"), *[c for c in right.columns if c not in (key, right_time)])
    given = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_asof_key"), F.col(right_time).alias("_asof_time"), values.alias("_asof_right"))
    asked = left.where(F.col(key).isNotNull() & F.col(left_time).isNotNull()).select(
        F.col(key).alias("_asof_key"), F.col(left_time).alias("_asof_time"), F.struct(*left.columns).alias("_asof_left"))
    rows = given.unionByName(asked, allowMissingColumns=True).withColumn(
        "_asof_span", F.floor(F.unix_micros("_asof_time") / (span_minutes * 60_000_000)))

    # Right rows begin with their time, so the greatest so far is the newest.
    earlier = Window.partitionBy("_asof_key").orderBy("_asof_span").rowsBetween(Window.unboundedPreceding, -1)
    inherited = rows.groupBy("_asof_key", "_asof_span").agg(F.max("_asof_right").alias("last")).select(
        "_asof_key", "_asof_span", F.max("last").over(earlier).alias("_asof_before"))
    # The default frame includes all rows of the same time.
    here = Window.partitionBy("_asof_key", "_asof_span").orderBy("_asof_time")
    found = rows.withColumn("_asof_right", F.max("_asof_right").over(here)).where(F.col("_asof_left").isNotNull())
    matched = found.join(inherited, ["_asof_key", "_asof_span"]).select(
        "_asof_left.*", F.coalesce("_asof_right", "_asof_before").alias("newest"))
    newest = matched.withColumn("newest", F.col("newest").withField(right_time, F.col("newest._asof_at")).dropFields("_asof_at"))
    rest = left.where(F.col(key).isNull() | F.col(left_time).isNull())
    return newest.unionByName(rest, allowMissingColumns=True)
