"""Prefix tries, centroid clusters and url rules against plain Python, odd rows included."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from threadlens.llm import centroids, prefixes, url_filter

TURN = "conv_id long, turn int, role string, text string, depth string, n_convs string"


def plain_trie(rows):
    """The trie's nodes from (conv_id, turn, role, text), built turn by turn."""
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: [t[2:] for t in sorted(own)] for conv, own in turns.items()}
    members, children = defaultdict(list), defaultdict(int)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return {
        (min(convs), len(node)): (
            min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node)).encode()).hexdigest())
        for node, convs in members.items()}


def trie(spark, rows, **options):
    table = spark.createDataFrame(rows, TURN)
    found = prefixes.prefix_trie(prefixes.turn_digests(table), table.select("conv_id"), **options).collect()
    nodes = {(r[0], r[1]): tuple(r[2:]) for r in found}
    assert len(nodes) == len(found)
    return nodes


def test_trie_of_random_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "SPAN", 2)  # long conversations then take several spans
    rng = random.Random(3)
    rows = []
    for conv in rng.sample(range(-50, 5000), 150):
        length = rng.choice([1, 2, 3, 5, 8, 9, 30])
        # Made up for the test: few different turns, so that many beginnings agree.
        rows += [(conv, i, "user", "héllo" * rng.choice([0, 1, 1, 1, 1, 2]), "x", "y") for i in range(length)]
    rng.shuffle(rows)
    want = plain_trie(rows)
    assert trie(spark, rows) == want
    assert trie(spark, rows, block=3) == want


def test_trie_of_odd_rows(spark):
    long = "w " * 200_000
    rows = [(1, None, None, None, "", ""), (1, None, None, None, "", ""), (1, 0, "user", long, "", ""),
            (2, 0, "", "", "", ""), (2, 1, None, "", "", ""), (2, 2, "user", long, "", ""), (2, 2, "user", "a", "", ""),
            (None, 0, "user", "lost", "", ""), (3, 5, "user", None, "", ""), (4, 5, "user", "", "", "")]
    assert trie(spark, rows) == plain_trie(rows)
    assert trie(spark, []) == {}


def test_conversation_without_turns_is_at_the_root(spark):
    table = spark.createDataFrame([(7, 0, "user", "hi", "", "")], TURN)
    everyone = spark.createDataFrame([(7,), (3,)], "conv_id long")
    found = {r["depth"]: r for r in prefixes.prefix_trie(prefixes.turn_digests(table), everyone).collect()}
    assert (found[0]["conv_id"], found[0]["n_convs"], found[0]["n_leaves"]) == (3, 2, 1)
    assert found[0]["ends_sha256"] == hashlib.sha256(b"3").hexdigest()
    assert (found[1]["conv_id"], found[1]["parent_conv_id"]) == (7, 3)
    alone = prefixes.prefix_trie(prefixes.turn_digests(table.limit(0)), everyone.limit(1)).collect()
    assert [(r["depth"], r["n_leaves"]) for r in alone] == [(0, 1)]


def plain_clusters(rows, dims, k, scale, rounds):
    kept = []
    for i, vector in rows:
        if vector is not None and len(vector) == dims and all(x is not None and math.isfinite(x) for x in vector):
            kept.append((i, [math.floor(x * scale) for x in vector]))
    drawn = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in drawn[:k]]

    def best(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        groups = defaultdict(list)
        for _, v in kept:
            groups[best(v)[1]].append(v)
        centres = [[sum(c) // len(groups[n]) for c in zip(*groups[n])] if groups[n] else centre
                   for n, centre in enumerate(centres)]
    return sorted((i, best(v)[1], best(v)[0], centres[best(v)[1]]) for i, v in kept)


def test_clusters_match_plain_integers(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=4).round(2)]) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 340)]
    rows += [rows[7], (400, None), (401, [1.0]), (402, [1.0, None, 1.0, 1.0]), (403, [float("nan")] * 4),
             (404, [float("inf")] * 4), (405, [])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, cluster string, id int")
    found = centroids.cluster_vectors(table, dims=4, clusters=7, scale=64, rounds=3).collect()
    floats = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    want = plain_clusters(floats, 4, 7, 64, 3)
    assert sorted((r["vec_id"], r["cluster"], r["distance"], list(r["centroid"])) for r in found) == want
    total = sum(w[2] for w in want)
    for r in found:
        assert r["inertia"] == total
        assert r["cluster_inertia"] == sum(w[2] for w in want if w[1] == r["cluster"])


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0, 0.5])], "vec_id long, embedding array<double>")
    found = centroids.cluster_vectors(table, dims=2).collect()
    assert sorted((r["vec_id"] or 0, r["distance"]) for r in found) == [(0, 0), (1, 0), (1, 0)]
    assert centroids.cluster_vectors(table.limit(0), dims=2).count() == 0


def plain_verdict(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h) + len(p), len(h), v, h + p) for v, h, p in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[3], max(fits)[2]) if fits else (host, path, None, "allow")


def test_url_rules_match_plain_search(spark):
    rng = random.Random(1)
    # Made up for the test: hosts and paths of few letters, so that many rules fit a url.
    hosts = [".".join(rng.choices(["a", "b", "cc"], k=rng.randint(1, 4))) for _ in range(60)]
    paths = ["/" + "".join(rng.choices("xy/", k=rng.randint(0, 6))) for _ in range(60)]
    rules = sorted({(rng.choice(["allow", "block"]), rng.choice(hosts), rng.choice(["", *paths])) for _ in range(150)})
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(hosts).upper()}{rng.choice(['', *paths])}{rng.choice(['', '?q=/x', '#/y'])}"
            for _ in range(400)]
    urls += [None, "", "a.b/x", "://", "http://", "http://a.b\n/x", "x://a://b", "http://" + "a." * 20_000 + "b/" + "x" * 100_000]
    urls += urls[:5]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, keys string")
    table = spark.createDataFrame([*rules, (None, "a", "/"), ("block", None, "/")], "verdict string, host string, path string")
    found = url_filter.judge_urls(pages, table).collect()
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found} == {
        i: plain_verdict(u, rules) for i, u in enumerate(urls)}
    assert len(found) == len(urls)
    nothing = url_filter.judge_urls(pages, table.limit(0)).select("rule", "verdict").distinct().collect()
    assert [tuple(r) for r in nothing] == [(None, "allow")]
    assert url_filter.judge_urls(pages.limit(0), table).count() == 0


def test_filter_holds_all_keys_and_few_others(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    table = url_filter.bloom_filter(keys)

    def share(frame):
        hashes = frame.select(url_filter.key_place("key").alias("place"), url_filter.key_bits(F.col("key")).alias("bits")).toPandas()
        return url_filter.may_be_listed(table, hashes.place.to_numpy(), hashes.bits.to_numpy()).mean()

    assert share(keys) == 1
    assert share(keys.select(F.concat("key", F.lit("?")).alias("key"))) < 0.02
