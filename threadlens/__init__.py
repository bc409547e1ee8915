"""threadlens: forum analytics as composable PySpark DataFrame and Structured Streaming jobs.

The library turns stored forum pages, crawl items, exported post tables and a JSON
post feed into cleaned posts, an author co-posting graph (communities, triangles),
per-author and per-community vocabularies, sliding-window leaderboards and
relational report tables.  Every operator is a plain ``DataFrame -> DataFrame``
function; the ``plans`` package wires them into jobs that read tables from a folder.
"""

__all__ = ["schemas", "sources", "functions", "operators", "streaming", "plans"]
