"""Helpers for DataFrames: stored intermediate results, free column names, hold-out folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.sources.storage import job_dir


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, which cuts its lineage.

    Later stages reread the files, so a lost executor costs no recomputation, and
    adaptive execution sees the true sizes and can split hot join keys.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wish: str) -> str:
    """``wish``, with underscores in front until no column of ``df`` has the name."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish = f"_{wish}"
    return wish


def fold(id_col: str | Column, folds: int) -> Column:
    """Fold of a row by CRC-32 of its id's decimal text: 0 to ``folds`` - 1, -1 for a null id."""
    column = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds, F.lit(-1))
