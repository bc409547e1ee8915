"""Jobs over stored pages and crawl items: extraction, cleaning, crawl, post store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions import fragments as frag
from threadlens.functions import text as T
from threadlens.operators import clean, extract, recrawl
from threadlens.sources.buckets import BucketTable
from threadlens.sources.sinks import write_posts
from threadlens.sources.storage import ensure_checkpoint_dir, job_dir, materialize
from threadlens.sources.tables import read_table, spread
from threadlens.streaming.feed import publish_posts

ITEM_KEYS = ["page_url", "position", "scraped_at"]
POST_COLUMNS = ["page_id", "url", "position", "topic", "author", "content"]


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.parse_pages(read_table(spark, data_dir, "thread_pages"))


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "crawl_items"))


def extract_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thread title of every stored page, or null."""
    return extract.extract_titles(_parsed(spark, data_dir))


def extract_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post of every stored thread page with all its body text fragments."""
    return extract.extract_posts(_parsed(spark, data_dir))


def extract_own_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with only the body's own direct text, as the second crawler reads them."""
    return extract.extract_own_text(_parsed(spark, data_dir))


def extract_thread_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thread links of every stored page, marking those inside the thread list."""
    return extract.extract_thread_links(_parsed(spark, data_dir))


def extract_next_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next-page link of every stored page that has one."""
    return extract.extract_next_links(_parsed(spark, data_dir))


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute, de-duplicated thread-list and next-page targets of every page."""
    return extract.resolve_links(_parsed(spark, data_dir))


def reachable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pages reachable from the sub-forum roots, with their link distance."""
    pages = read_table(spark, data_dir, "thread_pages").select("page_id", "url", "html")
    parsed = extract.parse_pages(pages).transform(materialize)
    return extract.reachable_pages(pages.select("page_id", "url"), extract.resolve_links(parsed))


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the crawler should fetch next: linked pages that are missing or were stored broken."""
    pages = read_table(spark, data_dir, "thread_pages")
    parsed = extract.parse_pages(pages, ["page_id", "url", "fetched_at"]).transform(materialize)
    return extract.crawl_frontier(parsed)


def _store(valid: DataFrame, rejected: DataFrame, out: str) -> None:
    write_posts(valid, f"{out}/post_store")
    write_posts(rejected, f"{out}/quarantine")


def _validated_page_posts(parsed: DataFrame) -> DataFrame:
    posts = extract.extract_posts(parsed).withColumn("content", frag.clean("fragments")).drop("fragments")
    return clean.validate_posts(posts)


def crawl_pages_to_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored thread pages to cleaned, validated posts.

    Valid posts are appended to ``<out>/post_store``; invalid ones go to
    ``<out>/quarantine`` with the names of their failing fields.  Cut-off and
    non-forum pages simply yield fewer posts.  Returns the valid posts.
    """
    ensure_checkpoint_dir(spark)
    out = out_dir or job_dir(spark, "crawl_pages_to_posts")
    flagged = _validated_page_posts(_parsed(spark, data_dir)).transform(materialize)
    valid, rejected = clean.split_valid(flagged)
    _store(valid.select(*POST_COLUMNS), rejected, out)
    return valid.select(*POST_COLUMNS)


def subforum_crawl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Crawl each stored sub-forum from its root and keep the valid posts of reached pages."""
    ensure_checkpoint_dir(spark)
    out = out_dir or job_dir(spark, "subforum_crawl")
    pages = read_table(spark, data_dir, "thread_pages").select("page_id", "url", "html")
    parsed = extract.parse_pages(pages).transform(materialize)
    reached = extract.reachable_pages(pages.select("page_id", "url"), extract.resolve_links(parsed))
    on_reached = parsed.join(reached.select("page_id"), "page_id", "left_semi")
    flagged = _validated_page_posts(on_reached).transform(materialize)
    valid, rejected = clean.split_valid(flagged)
    _store(valid.select(*POST_COLUMNS), rejected, out)
    return valid.select(*POST_COLUMNS)


def crawl_own_text_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Own-text posts of every page, flattened, and published to the post feed folder."""
    ensure_checkpoint_dir(spark)
    out = out_dir or job_dir(spark, "crawl_own_text_posts")
    posts = extract.extract_own_text(_parsed(spark, data_dir))
    flat = posts.withColumn("content", frag.flatten_own_text("fragments")).select(*POST_COLUMNS)
    flat = flat.transform(materialize)
    publish_posts(flat, f"{out}/feed")
    return flat


def sync_recrawled_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every forum post once, in its newest stored version, with when it was first and last seen.

    ``<out>/post_versions`` holds the state in buckets by post; each run rewrites only those
    that its pages touch. Invalid posts go to ``<out>/quarantine`` with the names of their
    failing fields.
    """
    out = out_dir or job_dir(spark, "sync_recrawled_posts")
    pages = read_table(spark, data_dir, "thread_pages")
    sightings = extract.extract_sightings(extract.parse_pages(pages, ["page_id", "url", "fetched_at"]))
    flagged = clean.validate_posts(sightings.withColumn("content", frag.clean("fragments")).drop("fragments"))
    valid, rejected = clean.split_valid(flagged.transform(materialize))
    write_posts(rejected, f"{out}/quarantine")
    versions = recrawl.post_versions(valid).transform(materialize)
    table = BucketTable(spark, f"{out}/post_versions", ["post"])
    table.update(versions, recrawl.merge_versions)
    stored = table.read()
    return recrawl.newest_posts(versions if stored is None else stored)


def latest_page_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest stored fetch of every url: (url, page_id, fetched_at).

    A url fetched again is a new row; jobs that should see each page once read
    only these page ids.  Ties on fetch time keep the larger page id.  One
    aggregation keyed by url, combined partially before the shuffle.
    """
    pages = read_table(spark, data_dir, "thread_pages").select("page_id", "url", "fetched_at")
    newest = pages.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("n"))
    return newest.select("url", F.col("n.page_id").alias("page_id"), F.col("n.fetched_at").alias("fetched_at"))


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl items with each fragment's newlines/tabs turned to spaces and ends stripped."""
    return clean.normalize_whitespace(_items(spark, data_dir)).select(*ITEM_KEYS, "fragments")


def blank_json_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl items with brace-delimited fragments blanked."""
    return clean.blank_json_fragments(_items(spark, data_dir)).select(*ITEM_KEYS, "fragments")


def combine_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl items with their fragments combined into one content string."""
    return _items(spark, data_dir).select(*ITEM_KEYS, frag.combine("fragments").alias("content"))


def flatten_own_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl items flattened the second crawler's way."""
    return _items(spark, data_dir).select(*ITEM_KEYS, frag.flatten_own_text("fragments").alias("content"))


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl items cleaned into posts; nothing is rejected."""
    return _items(spark, data_dir).select(
        *ITEM_KEYS, "topic", "author", frag.clean("fragments").alias("content")
    )


def clean_crawl_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean crawl items, flag missing fields, store the good ones, quarantine the rest."""
    ensure_checkpoint_dir(spark)
    out = out_dir or job_dir(spark, "clean_crawl_items")
    cleaned = _items(spark, data_dir).select(
        *ITEM_KEYS, "topic", "author", frag.clean("fragments").alias("content")
    )
    flagged = clean.validate_posts(cleaned).transform(materialize)
    valid, rejected = clean.split_valid(flagged)
    valid.drop("missing").write.mode("append").parquet(f"{out}/post_store")
    rejected.write.mode("append").parquet(f"{out}/quarantine")
    return flagged


# Reference SQL (DuckDB dialect) over the same tables, used to check these jobs.
_WS = T.WS_CLASS.replace("\\u2028", "\\x{2028}").replace("\\u2029", "\\x{2029}")


def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


def _blanked_sql(x: str) -> str:
    return f"list_transform({x}, lambda g: CASE WHEN starts_with(g, '{{') AND ends_with(g, '}}') THEN '' ELSE g END)"


def _combined_sql(x: str) -> str:
    return "coalesce(" + _strip_sql(f"array_to_string(list_filter({x}, lambda h: h <> ''), ' ')") + ", '')"


_NORMALIZED = "list_transform(fragments, lambda f: " + _strip_sql("replace(replace(f, chr(10), ' '), chr(9), ' ')") + ")"

LATEST_PAGE_FETCHES_SQL = """
SELECT url, page_id, fetched_at FROM thread_pages
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
"""

NORMALIZE_WHITESPACE_SQL = f"SELECT page_url, position, scraped_at, {_NORMALIZED} AS fragments FROM crawl_items"

BLANK_JSON_FRAGMENTS_SQL = (
    f"SELECT page_url, position, scraped_at, {_blanked_sql('fragments')} AS fragments FROM crawl_items"
)

COMBINE_FRAGMENTS_SQL = (
    f"SELECT page_url, position, scraped_at, {_combined_sql('fragments')} AS content FROM crawl_items"
)

FLATTEN_OWN_TEXT_SQL = """
SELECT page_url, position, scraped_at,
       coalesce(replace(replace(array_to_string(fragments, ' '), chr(10), ''), chr(9), ''), '') AS content
FROM crawl_items
"""

CLEAN_POSTS_SQL = f"""
SELECT page_url, position, scraped_at, topic, author,
       {_combined_sql(_blanked_sql(_NORMALIZED))} AS content
FROM crawl_items
"""

CLEAN_CRAWL_ITEMS_SQL = f"""
SELECT *, list_filter(['topic', 'author', 'content'], lambda n, i:
         CASE i WHEN 1 THEN coalesce(topic, '') = ''
                WHEN 2 THEN coalesce(author, '') = ''
                ELSE coalesce(content, '') = '' END) AS missing
FROM ({CLEAN_POSTS_SQL}) c
"""
