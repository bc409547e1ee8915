"""Allow and block lists for urls, matched by host and path.

A rule names a host, which covers its subdomains, and the start of a path. Every url looks
up the keys a rule for it could have: the last labels of its host with the first characters
of its path, in the combinations that occur in the list. A blocked Bloom filter of all keys
discards most urls where they are; possible hits meet the list in an exact join, which also
removes the filter's false hits.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.frames import free_name

# The filter has 16 bits a rule, in blocks of eight 64-bit words, and 32 MB at most: lists of
# over 16 million rules let more false hits through to the exact join, nothing else changes.
WORDS = 8
RULES_PER_BLOCK = 32
MAX_BLOCKS = 2**19
NO_RULE = "allow"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and everything else as it was."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty without ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def key_place(key: Column) -> Column:
    """Hash that picks a key's block."""
    return F.xxhash64(key)


def key_bits(key: Column) -> Column:
    """Hash that picks one bit in each word of the block."""
    return F.xxhash64(F.lit("bits"), key)


def bloom_filter(keys: DataFrame) -> np.ndarray:
    """Blocks of a Bloom filter that holds the column ``key``, as a matrix of unsigned 64-bit words."""
    count = keys.count()
    blocks = 1
    while blocks * RULES_PER_BLOCK < count and blocks < MAX_BLOCKS:
        blocks *= 2
    bits = key_bits(F.col("key"))
    one = F.lit(1).cast("long")
    words = [F.bit_or(F.call_function("shiftleft", one, F.shiftright(bits, 6 * i).bitwiseAND(63).cast("int"))).alias(f"w{i}")
             for i in range(WORDS)]
    rows = keys.groupBy(key_place(F.col("key")).bitwiseAND(blocks - 1).alias("block")).agg(*words).toArrow()
    table = np.zeros((blocks, WORDS), np.uint64)
    for i in range(WORDS):
        table[rows["block"].to_numpy(), i] = rows[f"w{i}"].to_numpy().view(np.uint64)
    return table


def may_be_listed(table: np.ndarray, places: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether the filter may hold the keys with these hashes; true for all that it holds."""
    block = table[places & (len(table) - 1)]
    found = np.ones(len(places), bool)
    for i in range(WORDS):
        found &= (block[:, i] >> ((bits >> (6 * i)) & 63).astype(np.uint64)) & np.uint64(1) == 1
    return found


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict of every url.

    ``rules`` has (verdict, host, path). A rule fits its host and all subdomains if the url's
    path starts with the rule's; the longest host and path together win, then the longest
    host, then the alphabetically greatest verdict, so ``block`` before ``allow``. ``rule`` is
    its host and path, or null if none fits, and then the verdict is ``allow``. Rules with a
    null field are left out. Every row of ``pages`` stays, repeated rows and null urls
    included; columns of ``pages`` named like the new ones are replaced.

    The combinations of label count and path length are looked up on the driver. A list of n
    characters has fewer than 128 * sqrt(2 n) of them, and real ones some hundreds.
    """
    spark = pages.sparkSession
    listed = rules.select("verdict", lower_ascii(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path")).dropna()
    keyed = listed.select(
        F.concat("rule_host", "rule_path").alias("key"), "verdict", F.length("rule_host").alias("host_chars"),
        F.struct(_labels(F.col("rule_host")).alias("labels"), F.length("rule_path").alias("chars")).alias("shape"))
    shapes = [list(r["shape"]) for r in keyed.select("shape").distinct().collect()]
    held = spark.sparkContext.broadcast(bloom_filter(keyed.select("key")))

    @F.arrow_udf("array<boolean>")
    def possible(places: pa.Array, bits: pa.Array) -> pa.Array:
        found = may_be_listed(held.value, *(a.flatten().to_numpy(zero_copy_only=False) for a in (places, bits)))
        sizes = np.concatenate([[0], np.cumsum(places.value_lengths().to_numpy(zero_copy_only=False))])
        return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(found, pa.bool_()))

    plain = pages.drop("host", "path", "rule", "verdict")
    keys = free_name(plain, "keys")
    host, path = F.col("host"), F.col("path")
    fitting = F.filter(
        F.lit(shapes or [[0, 0]]), lambda s: (s[0] > 0) & (s[0] <= _labels(host)) & (s[1] <= F.length(path)))
    wanted = F.transform(fitting, lambda s: F.concat(
        F.call_function("substring_index", host, F.lit("."), -s[0]), F.substring(path, F.lit(1), s[1])))
    split = plain.select("*", url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    asked = split.withColumn(keys, wanted)
    mask = possible(F.transform(keys, key_place), F.transform(keys, key_bits))
    marked = asked.withColumn("verdict", mask).withColumn(
        keys, F.filter(keys, lambda k, i: F.get("verdict", i))).drop("verdict")

    hits = marked.where(F.size(keys) > 0)
    fits = hits.select("host", "path", F.explode(keys).alias("key")).distinct().join(keyed, "key")
    order = F.struct(F.length("key").alias("chars"), "host_chars", "verdict", F.col("key").alias("rule"))
    best = fits.groupBy(host.alias("hit_host"), path.alias("hit_path")).agg(F.max(order).alias("best"))
    judged = hits.join(best, (host == F.col("hit_host")) & (path == F.col("hit_path")), "left").select(
        *plain.columns, "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(NO_RULE)).alias("verdict"))
    rest = marked.where(F.size(keys) == 0).select(
        *plain.columns, "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(NO_RULE).alias("verdict"))
    return judged.unionByName(rest)
