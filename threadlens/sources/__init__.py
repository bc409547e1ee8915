"""Readers and writers: Parquet tables, the post feed, result stores."""

from threadlens.sources.tables import (
    read_entities,
    read_table,
    register_posts,
    scan_entities,
    scan_posts,
    scan_snapshots,
    spread,
    table_path,
)
from threadlens.sources.storage import job_dir

__all__ = [
    "job_dir", "read_entities", "read_table", "register_posts", "scan_entities", "scan_posts",
    "scan_snapshots", "spread", "table_path",
]
