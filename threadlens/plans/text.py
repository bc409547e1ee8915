"""Text jobs over the exported post table and the word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions import text as T
from threadlens.operators import graph as g
from threadlens.operators.clean import drop_null_posts
from threadlens.plans import graph as g_sql
from threadlens.operators import text as tx
from threadlens.operators import phrases, search, themes
from threadlens.sources.storage import job_dir
from threadlens.sources.tables import read_table, scan_posts, spread, table_path


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(scan_posts(spark, table_path(data_dir, "scraped_posts")))


def _stop(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.stop_words(read_table(spark, data_dir, "stop_list"), read_table(spark, data_dir, "contraction_map"))


def lowercase_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post with lower-cased content."""
    return tx.lowercase_content(_posts(spark, data_dir))


def remove_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post with web addresses deleted from its content."""
    return tx.remove_urls(_posts(spark, data_dir))


def remove_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post with the 32 ASCII punctuation marks deleted from its content."""
    return tx.remove_punctuation(_posts(spark, data_dir))


def expand_contractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post with lower-cased content and whole-word contractions expanded."""
    posts = tx.lowercase_content(_posts(spark, data_dir))
    return tx.expand_contractions(posts, read_table(spark, data_dir, "contraction_map"))


def stop_word_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop words, ASCII punctuation marks and contraction terms, each once."""
    return _stop(spark, data_dir)


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post with stop-word tokens dropped from its content."""
    return tx.remove_stopwords(_posts(spark, data_dir), _stop(spark, data_dir))


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(author, word) tokens of complete, non-empty posts."""
    return tx.tokenize(_posts(spark, data_dir))


def author_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's non-empty posts, sorted and joined into one document."""
    return tx.author_documents(_posts(spark, data_dir))


def author_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each author uses each cleaned word."""
    return tx.author_word_counts(
        _posts(spark, data_dir),
        read_table(spark, data_dir, "contraction_map"),
        read_table(spark, data_dir, "stop_list"),
    )


def _community_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = _posts(spark, data_dir)
    words = author_word_counts(spark, data_dir)
    components = g.connected_components(g.author_graph(posts, with_edges=False))
    return tx.community_word_counts(words, components, _stop(spark, data_dir))


def community_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each community uses each cleaned word."""
    return _community_counts(spark, data_dir)


def community_top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent cleaned words of every community."""
    ranked = tx.rank_words(_community_counts(spark, data_dir), "community", k)
    return ranked.select("community", "rank", "word", "count")


def community_word_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank every community's words and write the ranked table (Parquet, by community)."""
    out = out_dir or job_dir(spark, "community_word_report")
    ranked = tx.rank_words(_community_counts(spark, data_dir), "community").select(
        "community", "word", "count", "rank"
    )
    ranked.write.mode("errorifexists").parquet(f"{out}/community_words")
    return spark.read.parquet(f"{out}/community_words")


# Reference SQL (DuckDB dialect) over the same tables, used to check these jobs.
_WS = T.WS_CLASS.replace("\\u2028", "\\x{2028}").replace("\\u2029", "\\x{2029}")

LOWERCASE_CONTENT_SQL = "SELECT topic, author, lower(content) AS content FROM scraped_posts"

REMOVE_PUNCTUATION_SQL = r"""
SELECT topic, author, regexp_replace(content, '[!-/:-@\[-`{-~]', '', 'g') AS content FROM scraped_posts
"""

STOP_WORD_LIST_SQL = r"""
SELECT DISTINCT word FROM (
  SELECT word FROM stop_list
  UNION ALL SELECT unnest(string_split('!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~', '')) AS word
  UNION ALL SELECT term FROM contraction_map
) WHERE word IS NOT NULL
"""

REMOVE_STOPWORDS_SQL = f"""
WITH s AS (SELECT list(word) AS sw FROM ({STOP_WORD_LIST_SQL}) x)
SELECT topic, author,
       CASE WHEN content IS NULL THEN NULL ELSE array_to_string(list_filter(
         regexp_split_to_array(content, '[{_WS}]+'), lambda w: w <> '' AND NOT list_contains(s.sw, w)), ' ') END AS content
FROM scraped_posts, s
"""

TOKENIZE_POSTS_SQL = f"""
SELECT author, word FROM (
  SELECT author, unnest(regexp_split_to_array(content, '[{_WS}]+')) AS word
  FROM scraped_posts
  WHERE topic IS NOT NULL AND author IS NOT NULL AND content IS NOT NULL AND content <> ''
) WHERE word <> ''
"""

AUTHOR_DOCUMENTS_SQL = """
SELECT author, array_to_string(list_sort(list(content)), ' ') AS content
FROM scraped_posts
WHERE topic IS NOT NULL AND author IS NOT NULL AND content IS NOT NULL AND content <> ''
GROUP BY author
"""

REMOVE_URLS_SQL = f"""
SELECT topic, author, regexp_replace(content, '{T.url_pattern_re2().replace("'", "''")}', '', 'g') AS content
FROM scraped_posts
"""

_PIECES = r"[\p{L}\p{N}_']+|[^\p{L}\p{N}_']+"

EXPAND_CONTRACTIONS_SQL = f"""
WITH c AS (SELECT list(term) AS t, list(expansion) AS e FROM contraction_map)
SELECT topic, author,
       CASE WHEN content IS NULL THEN NULL ELSE array_to_string(list_transform(
         regexp_extract_all(lower(content), '{_PIECES.replace("'", "''")}'),
         lambda p: CASE WHEN list_contains(c.t, p) THEN c.e[list_position(c.t, p)] ELSE p END), '') END AS content
FROM scraped_posts, c
"""



def _words_sql(rows: str) -> str:
    """Rows (id, words) with the cleaned words, in order, of the (id, content) that ``rows`` selects."""
    return f"""
WITH c AS (SELECT list(term) AS t, list(expansion) AS e FROM contraction_map),
s AS (SELECT list(word) AS sw FROM ({STOP_WORD_LIST_SQL}) x),
p AS (
  SELECT id, regexp_replace(lower(content), '{T.url_pattern_re2().replace("'", "''")}', '', 'g') AS content
  FROM ({rows}) r
),
x AS (
  SELECT id, array_to_string(list_transform(
           regexp_extract_all(content, '{_PIECES.replace("'", "''")}'),
           lambda q: CASE WHEN list_contains(c.t, q) THEN c.e[list_position(c.t, q)] ELSE q END), '') AS content
  FROM p, c
),
k AS (
  SELECT id, list_filter(regexp_split_to_array(content, '[{_WS}]+'),
                         lambda w: w <> '' AND NOT list_contains(s.sw, w)) AS toks
  FROM x, s
)
SELECT id, list_filter(list_transform(toks, lambda w: regexp_replace(w, '[!-/:-@\\[-`{{-~]', '', 'g')),
                       lambda w: w <> '') AS words FROM k
"""


_COMPLETE = """FROM scraped_posts
  WHERE topic IS NOT NULL AND author IS NOT NULL AND content IS NOT NULL AND content <> ''"""

AUTHOR_WORD_COUNTS_SQL = f"""
SELECT author, word, count(*) AS count
FROM (SELECT id AS author, unnest(words) AS word FROM ({_words_sql("SELECT author AS id, content " + _COMPLETE)}) a) w
GROUP BY author, word
"""

FORUM_PHRASES_SQL = f"""
WITH w AS ({_words_sql("SELECT 0 AS id, content " + _COMPLETE)}),
p AS (SELECT unnest(list_zip(words[:-2], words[2:])) AS p FROM w WHERE len(words) > 1),
o AS (SELECT p[1] AS first_word, p[2] AS second_word, count(*) AS count FROM p GROUP BY ALL),
n AS (SELECT *, CAST(count AS DOUBLE) AS o, CAST(sum(count) OVER (PARTITION BY first_word) AS DOUBLE) AS a,
             CAST(sum(count) OVER (PARTITION BY second_word) AS DOUBLE) AS b, CAST(sum(count) OVER () AS DOUBLE) AS m FROM o),
g AS (SELECT *, [[o, a * b / m], [a - o, a * (m - b) / m], [b - o, (m - a) * b / m],
                 [m - a - b + o, (m - a) * (m - b) / m]] AS cells FROM n),
r AS (SELECT *, 2 * list_sum(list_transform(cells, lambda c: CASE WHEN c[1] > 0 THEN c[1] * ln(c[1] / c[2]) ELSE 0 END)) AS score
      FROM g)
SELECT first_word, second_word, count, score FROM r WHERE o > a * b / m AND score >= 10.83
"""

RELATED_POSTS_SQL = f"""
WITH p AS (SELECT w.id, f.topic_id, words FROM ({_words_sql("SELECT id, content FROM forum_posts")}) w JOIN forum_posts f USING (id)),
z AS (SELECT count(*) AS number, avg(len(words)) AS mean FROM p),
q AS (SELECT id AS topic_id, unnest(list_distinct(words)) AS word
      FROM ({_words_sql("SELECT id, name AS content FROM forum_topics")}) t),
i AS (SELECT id, topic_id, len AS length, word, count(*) AS f
      FROM (SELECT id, topic_id, len(words) AS len, unnest(words) AS word FROM p) u GROUP BY ALL),
d AS (SELECT word, count(*) AS n FROM i GROUP BY word),
s AS (SELECT q.topic_id, i.id AS post_id,
             sum(ln(1 + (number - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean)) AS score
      FROM q JOIN i USING (word) JOIN d USING (word), z WHERE q.topic_id <> i.topic_id GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY topic_id ORDER BY round(score, 6) DESC, post_id) AS INTEGER) AS rank FROM s)
SELECT topic_id, rank, post_id, score FROM r WHERE rank <= 10
"""


def correct_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post with lower-cased content and dominant-candidate spelling fixes."""
    from threadlens.operators.spelling import correct_spelling as _correct

    return _correct(_posts(spark, data_dir), read_table(spark, data_dir, "word_freqs"))


CORRECT_SPELLING_SQL = """
WITH v AS (SELECT DISTINCT unnest(string_split(lower(content), ' ')) AS tok FROM scraped_posts),
u AS (SELECT tok FROM v WHERE tok NOT IN (SELECT word FROM word_freqs)),
d AS (SELECT tok, word, freq, levenshtein(tok, word) AS dist FROM u, word_freqs WHERE levenshtein(tok, word) <= 2),
m AS (SELECT tok, min(dist) AS md FROM d GROUP BY tok),
r AS (
  SELECT d.tok, d.word, d.freq,
         sum(d.freq) OVER (PARTITION BY d.tok) AS total,
         row_number() OVER (PARTITION BY d.tok ORDER BY d.freq DESC, d.word) AS rn
  FROM d JOIN m ON d.tok = m.tok AND d.dist = m.md
),
fix AS (SELECT list(tok) AS ts, list(word) AS ws FROM r
        WHERE rn = 1 AND freq / total >= 0.985 AND freq / total < 1)
SELECT topic, author,
       CASE WHEN content IS NULL THEN NULL ELSE array_to_string(list_transform(
         string_split(lower(content), ' '),
         lambda t: CASE WHEN list_contains(fix.ts, t) THEN fix.ws[list_position(fix.ts, t)] ELSE t END), ' ') END AS content
FROM scraped_posts, fix
"""


def thread_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main themes of every thread, learned from the cleaned words of its posts."""
    posts = tx.complete_posts(_posts(spark, data_dir)).select("topic", "content")
    contractions = read_table(spark, data_dir, "contraction_map")
    return themes.thread_themes(tx.clean_for_counting(posts, contractions, _stop(spark, data_dir)))


def _word_arrays(spark: SparkSession, data_dir: str, texts: DataFrame) -> DataFrame:
    """``texts`` with the cleaned words of ``content`` as an array instead of it."""
    cleaned = tx.clean_for_counting(texts, read_table(spark, data_dir, "contraction_map"), _stop(spark, data_dir))
    return cleaned.withColumn("words", tx.word_array()).drop("content")


def forum_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbouring cleaned words of posts that occur together more often than chance explains."""
    return phrases.phrases(_word_arrays(spark, data_dir, tx.complete_posts(_posts(spark, data_dir)).select("content")))


def related_posts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten posts of other threads that match each thread's title best."""
    posts = spread(read_table(spark, data_dir, "forum_posts")).select("id", "topic_id", "content")
    titles = read_table(spark, data_dir, "forum_topics").select(F.col("id").alias("topic_id"), F.col("name").alias("content"))
    return search.search_posts(_word_arrays(spark, data_dir, posts), _word_arrays(spark, data_dir, titles), k)


def author_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per author: posts, topics, community, triangles and cleaned word total."""
    posts = _posts(spark, data_dir)
    complete = drop_null_posts(posts)
    per_topic = complete.groupBy("author", "topic").agg(F.count(F.lit(1)).alias("n"))
    activity = per_topic.groupBy("author").agg(
        F.sum("n").alias("posts"), F.count(F.lit(1)).alias("topics")
    )
    graph = g.author_graph(posts, with_edges=False)
    profiles = g.author_profiles(g.triangle_counts(graph), g.connected_components(graph))
    words = author_word_counts(spark, data_dir).groupBy("author").agg(F.sum("count").alias("words"))
    return (
        activity.join(profiles.select("author", "community", "triangles"), "author")
        .join(words, "author", "left")
        .select("author", "posts", "topics", "community", "triangles",
                F.coalesce("words", F.lit(0)).cast("bigint").alias("words"))
    )


COMMUNITY_WORD_COUNTS_SQL = f"""
WITH c AS ({g_sql.CONNECTED_COMPONENTS_SQL}),
w AS ({AUTHOR_WORD_COUNTS_SQL}),
s AS ({STOP_WORD_LIST_SQL})
SELECT c.community, w.word, sum(w.count) AS count
FROM w JOIN c USING (author)
WHERE w.word NOT IN (SELECT word FROM s)
GROUP BY c.community, w.word
"""

COMMUNITY_WORD_REPORT_SQL = f"""
SELECT community, word, count,
       CAST(row_number() OVER (PARTITION BY community ORDER BY count DESC, word) AS INTEGER) AS rank
FROM ({COMMUNITY_WORD_COUNTS_SQL}) x
"""

COMMUNITY_TOP_WORDS_SQL = f"""
SELECT community, rank, word, count FROM ({COMMUNITY_WORD_REPORT_SQL}) r WHERE rank <= 10
"""

AUTHOR_ACTIVITY_PROFILE_SQL = f"""
WITH p AS (SELECT * FROM scraped_posts
           WHERE topic IS NOT NULL AND author IS NOT NULL AND content IS NOT NULL),
a AS (SELECT author, count(*) AS posts, count(DISTINCT topic) AS topics FROM p GROUP BY author),
c AS ({g_sql.CONNECTED_COMPONENTS_SQL}),
t AS ({g_sql.TRIANGLE_COUNTS_SQL}),
w AS (SELECT author, sum(count) AS words FROM ({AUTHOR_WORD_COUNTS_SQL}) x GROUP BY author)
SELECT a.author, a.posts, a.topics, c.community, t.triangles, CAST(coalesce(w.words, 0) AS BIGINT) AS words
FROM a JOIN c USING (author) JOIN t USING (author) LEFT JOIN w USING (author)
"""
