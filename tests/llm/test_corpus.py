"""Corpus operators against brute force, exact round trips and held-out accuracy, odd rows included."""

import hashlib
import os
import random
import time

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from threadlens.llm import (
    chat, inner_product, language, licenses, mixing, neighbours, passages, pieces, quality, simhash)

DOC = "doc_id long, text string, source string, lang string, removed string, ids string"


def docs(spark, texts, sources=None):
    """Documents with columns whose names clash with those that operators add."""
    rows = [(i, t, sources[i] if sources else "s", "en", "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC)


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(words))


def folder(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_near_duplicates_match_all_pairs(spark):
    base = [prose(i, 120) for i in range(12)]
    texts = [*base, *(t + " tail" for t in base), *base[:4], None, "", " \n", "one two", prose(99, 9000)]
    found = simhash.near_duplicates(docs(spark, texts)).toPandas().sort_values("doc_id")
    prints = np.array([int(x, 16) for x in found.fingerprint], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    label = found.doc_id.to_numpy()
    for _ in texts:
        label = np.where(near, label, 10**9).min(1)
    assert found.component_id.tolist() == label.tolist()
    assert set(found.fingerprint[28:31]) == {"0" * 16}


def test_every_pair_within_reach_shares_an_anchor():
    rng = np.random.default_rng(0)
    one = rng.integers(-2**63, 2**63 - 1, 500)
    other = one.copy()
    for i in range(500):
        for bit in rng.choice(64, simhash.MAX_DISTANCE, replace=False):
            other[i] ^= np.uint64(1 << int(bit)).astype(np.int64)
    own, near = simhash.anchors(one)[:, :, 0], simhash.anchors(other)
    assert (own[:, :, None] == near).any((1, 2)).all()


def test_repeated_passages_go_and_offsets_fit(spark):
    passage = ". ".join(prose(k, 9) for k in range(8)) + "."
    texts = [f"{prose(50, 30)} {passage} {prose(51, 30)}", f"{prose(52, 30)} {passage} {prose(53, 30)}",
             prose(54, 60), None, "", passage, passage]
    rows = passages.remove_repeats(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows[:1] + rows[2:5]] == [texts[0], texts[2], None, ""]
    assert prose(52, 30) in rows[1].text and prose(53, 30) in rows[1].text and prose(4, 9) not in rows[1].text
    assert rows[6].text == "" or len(rows[6].text) < 60
    for row, text in zip(rows, texts):
        kept, at = "", 0
        for cut in row.removed:
            kept, at = kept + text[at:cut.start], cut.end
        assert (text is None and row.text is None) or kept + text[at:] == row.text


def test_passages_go_up_to_their_first_and_last_shared_word(spark):
    passage = f"{prose(1, 20)}. {prose(2, 9)}, {prose(3, 20)}"
    texts = [f"{prose(4, 9)} {passage} {prose(5, 9)}", f"{prose(6, 9)} {passage} {prose(7, 9)}"]
    rows = passages.remove_repeats(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], f"{prose(6, 9)} {prose(7, 9)}"]


def test_pasted_passages_match_a_plain_search(spark):
    rng = random.Random(11)
    pool = [prose(1000 + i, 150).split() for i in range(6)]
    texts = []
    for i in range(40):
        words = prose(i, rng.randint(5, 80)).split()
        for _ in range(rng.randrange(3)):
            source, at = rng.choice(pool), rng.randrange(60)
            place = rng.randrange(len(words) + 1)
            words[place:place] = source[at:at + rng.randint(50, 90)]
        texts.append(" ".join(words))
    found = {r.doc_id: r.text.split() for r in passages.remove_repeats(docs(spark, texts)).collect()}

    def runs(words, size):
        return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}

    for i, text in enumerate(texts):
        words, before = text.split(), [t.split() for t in texts[:i]]
        long, short = (set().union(*(runs(w, size) for w in before)) for size in (50, 12))
        must, may = set(), set()
        for size, known, marked in ((50, long, must), (12, short, may)):
            for k in range(len(words) - size + 1):
                run = tuple(words[k:k + size])
                if run in known or run in runs(words[:k], size):
                    marked.update(range(k, k + size))
        # Words are practically unique in their surroundings, so counts tell which ones went.
        kept = [w for k, w in enumerate(words) if k not in may]
        rest = iter(found[i])
        assert all(w in rest for w in kept)
        assert len(found[i]) <= len(words) - len(must)


def test_repeated_lines_go_whatever_their_length(spark):
    texts = [f"{prose(1, 20)}\nRead more, here.\n{prose(2, 20)}", f"{prose(3, 20)}\nRead more, here.\n{prose(4, 20)}",
             "Read more, here.", f"{prose(5, 9)} read more, here. {prose(6, 9)}"]
    rows = passages.remove_repeats(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], f"{prose(3, 20)}\n{prose(4, 20)}", "", texts[3]]


def test_repeats_of_short_parts_and_of_text_without_spaces_go(spark):
    shout = prose(1, 40).replace(" ", "!! ")
    han = "".join(chr(0x4E00 + random.Random(2).randrange(5000) + i) for i in range(60))
    texts = [f"{prose(3, 9)} {shout} {prose(4, 9)}", f"{prose(5, 9)} {shout} {prose(6, 9)}", f"天{han}地", f"玄{han}黄"]
    rows = passages.remove_repeats(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], f"{prose(5, 9)} {prose(6, 9)}", texts[2], "玄黄"]


def test_language_and_quality_on_held_out_documents(spark):
    table = spark.read.parquet(os.path.join(folder("sf0.01"), "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder("sf0.01"), "labels.parquet"))
    found = language.identify_languages(table).join(table.select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.98
    rated = quality.rate_documents(table, labels).join(labels, "doc_id").where("held_out")
    assert rated.select(F.avg((F.col("quality") == F.col("predicted")).cast("double"))).first()[0] > 0.95


def test_quality_threshold_comes_from_all_labelled_documents(spark):
    rng = random.Random(8)
    texts = [prose(i, 30) + " #$%" * rng.randrange(12) for i in range(600)]
    table = docs(spark, texts)
    labels = spark.createDataFrame([(i, int(t.count("#") < 4 + i % 3)) for i, t in enumerate(texts)], "doc_id long, quality int")
    model = quality.fit_quality(table, labels, max_rows=150, pair_groups=3)
    worths = [float(model.weights @ quality.text_statistics(t.encode())) for t in texts]
    share = labels.where("quality = 0").count() / 600
    assert model.threshold == pytest.approx(np.quantile(worths, share))
    rows = spark.createDataFrame([(w,) for w in worths * 5], "worth double")
    assert quality.exact_quantile(rows, "worth", share) == pytest.approx(np.quantile(worths * 5, share))


def test_rare_poor_documents_are_learned_from(spark):
    junk = ["$$ %% ^^ @@ ##" * 9, "~~ || && ** !!" * 9]
    frame = docs(spark, [prose(i, 40) for i in range(1500)] + junk)
    labels = frame.select("doc_id", (F.col("doc_id") < 1500).cast("int").alias("quality"))
    model = quality.fit_quality(frame, labels, max_rows=100)
    assert model.score(junk[0].encode()) < model.score(prose(9999, 40).encode())


def test_quantile_is_interpolated_over_all_rows(spark):
    values = [random.Random(i).choice([0.0, 1.5, i / 7]) for i in range(501)]
    rows = spark.createDataFrame([(v,) for v in values], "worth double")
    for share in (0.0, 0.123, 0.5, 0.9991, 1.0):
        assert quality.exact_quantile(rows, "worth", share) == pytest.approx(np.quantile(values, share))


def test_languages_with_few_texts_are_learned_and_numbers_are_no_language(spark):
    # Made-up text: one language has two different texts, one of them copied 300 times.
    rows = [(i, f"the cat and number {i} of the house", "en") for i in range(400)]
    rows += [(1000 + i, "кот и дом на улице", "ru") for i in range(300)] + [(2000, "дом и кот", "ru")]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), rows_per_language=20)
    asked = docs(spark, ["кот на улице", "the cat and number 7 of the house", "½ 10", "² Ⅷ", None, "", "12 _ !"])
    found = language.predict_languages(asked, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["ru", "en"] + ["und"] * 5


def test_learners_accept_tables_without_rows_or_labels(spark):
    few = docs(spark, [None, "", "123 !!", "abc"])
    assert [r.lang_pred for r in language.identify_languages(few.limit(0)).collect()] == []
    unlabelled = language.identify_languages(few.withColumn("lang", F.lit(None).cast("string")))
    assert {(r.lang_pred, r.score) for r in unlabelled.collect()} == {("und", 0.0)}
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert all(0.3 <= r.score <= 1 for r in quality.rate_documents(few, labels).collect())


def test_pieces_equal_the_library_and_decode_exactly(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["", " ", None, "  a  b\n\n c ", "héllo wörld 你好 😀\x00 <s> </s> <0x0A>", "a" * 300, "ab" * 50,
             "    def f(x):\n\t\treturn x+1 //////====", prose(1, 5000), "Ὀδυσσεύς ist 3.14159 weg, don't!"]
    rows = pieces.decode_texts(pieces.encode_texts(docs(spark, texts), model), model).orderBy("doc_id").collect()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    assert [r.ids for r in rows] == [None if t is None else library.encode(t) for t in texts]
    assert [r.decoded for r in rows] == texts


def test_long_words_equal_the_library_in_reasonable_time():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(4)
    # Made-up Chinese, Japanese and Latin text without spaces, and runs of one character.
    texts = ["".join(rng.choices("的一是不了人我在有他这中大来上国", k=n)) for n in (241, 359, 361, 700, 5000)]
    texts += ["".join(rng.choices("abcdefghst", k=n)) for n in (*range(40, 70), 360, 361, 20_000)]
    texts += ["a" * 3001, "=" * 1999, "ab" * 1000, "hello" * 700 + "のは" * 300]
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoder = pieces.Encoder(pieces.PieceModel.load(path))
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == library.encode(text), text[:50]
    start = time.monotonic()
    million = "".join(rng.choices("的一是不了人我在有他这中大来上国", k=350_000))
    assert next(encoder.encode([million])).tolist() == library.encode(million)
    assert time.monotonic() - start < 60


def vectors(spark, table):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(table)], "vec_id long, embedding array<float>, rank string")


def test_vector_searches_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    table = rng.normal(size=(900, 16)).astype(np.float32)
    table[200:500] = table[7]
    odd = [None, [], [float("nan")] * 16, [None] * 16, [0.0] * 16]
    frame = vectors(spark, [*table.tolist(), *odd])
    queries = frame.where("vec_id % 50 = 0")
    unit = table.astype(float) / np.linalg.norm(table.astype(float), axis=1, keepdims=True)
    whole = np.floor(256 * table.astype(float)).astype(int)
    ints = inner_product.scaled_integers(frame)
    exact = inner_product.largest_products(ints, ints.where("vec_id % 50 = 0")).where("query_id < 900").toPandas()
    near = neighbours.nearest_neighbours(frame, queries).toPandas()
    hits = 0
    for q in range(0, 900, 50):
        others = [i for i in range(900) if i != q]
        best = sorted(others, key=lambda i: (-(whole[i] @ whole[q]), i))[:5]
        got = exact[exact.query_id == q].sort_values("rank")
        assert list(zip(got.vec_id, got.score)) == [(i, whole[i] @ whole[q]) for i in best]
        top = sorted(others, key=lambda i: (-round(float(unit[i] @ unit[q]), 12), i))[:5]
        hits += len(set(top) & set(near[near.query_id == q].vec_id))
    assert hits >= 0.9 * 5 * 18
    assert neighbours.nearest_neighbours(frame.limit(0), queries.limit(0)).count() == 0
    assert inner_product.largest_products(ints.limit(0), ints.limit(0)).count() == 0


def test_many_lists_keep_most_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 12)
    rng = np.random.default_rng(8)
    middles = np.repeat(rng.normal(size=(60, 16)), 40, axis=0)
    table = middles + 0.4 * rng.normal(size=middles.shape)  # 200 lists, of which a query reads a fifth at most
    frame = vectors(spark, table.tolist())
    queries = frame.where("vec_id % 20 = 0")
    unit = table.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    pairs = lambda found: {(r.query_id, r.vec_id) for r in found.collect()}
    scores = unit @ unit.T
    np.fill_diagonal(scores, -2)
    best = {(q, int(i)) for q in range(0, 2400, 20) for i in np.argsort(-scores[q])[:5]}
    assert pairs(neighbours.nearest_neighbours(frame, queries, exact=True)) == best
    assert len(best & pairs(neighbours.nearest_neighbours(frame, queries))) >= 0.9 * len(best)


def test_products_over_many_shards_and_odd_lengths(spark, monkeypatch):
    monkeypatch.setattr(inner_product, "SHARD", 64)
    monkeypatch.setattr(inner_product, "MAX_SHARDS", 8)  # so that shards have several parts
    rng = np.random.default_rng(9)
    table = rng.integers(-9, 9, size=(1500, 6)) + np.repeat(rng.integers(-40, 40, size=(10, 6)), 150, axis=0)
    frame = vectors(spark, [*table.astype(float).tolist(), [1.0], [2.0] * 9])
    found = inner_product.largest_products(frame, frame.where("vec_id % 50 = 0 or vec_id >= 1500"), k=3).collect()
    scores, ids = table @ table.T, np.arange(1500)
    want = {(q, n + 1, int(i), int(scores[q, i])) for q in range(0, 1500, 50)
            for n, i in enumerate([i for i in np.lexsort((ids, -scores[q])) if i != q][:3])}
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    near = neighbours.nearest_neighbours(frame, frame.where("vec_id in (0, 1500)"))
    assert [r.query_id for r in near.collect()] == [0] * 5


def test_isolated_vectors_have_neighbours_too(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 8)
    rng = np.random.default_rng(5)
    middles = np.repeat(rng.normal(size=(8, 16)), 150, axis=0)
    alone = rng.normal(size=(40, 16))
    table = np.concatenate([alone, middles + 0.01 * rng.normal(size=middles.shape)])
    frame = vectors(spark, table.tolist())
    found = neighbours.nearest_neighbours(frame, frame.where("vec_id < 40")).groupBy("query_id").count().collect()
    assert sorted((r.query_id, r["count"]) for r in found) == [(i, 5) for i in range(40)]


def test_chat_examples_read_back_exactly(spark):
    # Made up for the test: texts full of the template's own marks.
    turns = [(1, 0, "user", "\\### Assistant: </turn> ok"), (1, 1, "assistant", "\\\\h ### : </turn>\n\\"), (1, 2, "user", ""),
             (1, 3, "assistant", "b"), (2, 0, "user", None), (3, None, None, "x"), (3, 1, "assistant", "last"), (3, 2, "user", "?")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    examples = chat.training_examples(table)
    assert {r.conv_id: r["count"] for r in examples.groupBy("conv_id").count().collect()} == {1: 2, 2: 1, 3: 2}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in chat.conversation_digests(examples).collect():
        own = [t for t in turns if t[0] == row.conv_id]
        loss = "".join(t[3] or "" for t in own if t[2] == "assistant")
        whole = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        assert (row.n_turns, row.turns_sha256, row.loss_chars, row.loss_sha256) == (len(own), sha(whole), len(loss), sha(loss))


def test_mixing_meets_targets(spark):
    rng = random.Random(5)
    sizes = [rng.randint(1, 400) for _ in range(3000)]
    names = [rng.choice(["a", "a", "a", "b", "c", "d", None]) for _ in sizes]
    table = docs(spark, [" ".join("x" * n) for n in sizes] + [None, ""], [*names, "a", "e"])
    found = mixing.choose_copies(table)
    per = found.groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("all")).collect()
    assert all(abs(r.taken - r.target) <= 20 and r.target <= 3 * r["all"] for r in per)
    assert sum(r.target for r in per) == pytest.approx(sum(sizes))
    assert found.agg(F.max("copies")).first()[0] <= 3 and found.count() == 3002
    again = mixing.choose_copies(table)
    assert found.exceptAll(again).isEmpty() and again.exceptAll(found).isEmpty()
    assert mixing.mix_sources(table).columns == table.columns
    assert mixing.choose_copies(table.limit(0)).count() == 0


def test_license_phrases_and_rules(spark):
    texts = ["Licensed under CC BY-NC 4.0, cc by cc by", None, "", "GNU General Public License, version 3. All rights reserved.",
             "Released under the MIT License", "no notice at all", "SPDX-License-Identifier: Apache-2.0",
             "GNU Lesser General Public License v2.1"]
    rows = licenses.scan_licenses(docs(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows[:4]] == [
        (11, 3, 2, 9, "cc-by"), (0, 0, None, None, ""), (0, 0, None, None, ""), (9, 2, 1, 6, "gpl,reserved")]
    assert [r.labels for r in rows] == [
        "cc-by,cc-by-nc-4.0", "", "", "gpl,gpl-3.0,reserved", "mit", "", "apache-2.0", "gpl,lgpl-2.1"]
    assert all(0 <= r.score <= 1 for r in rows)


def test_common_license_identifiers_titles_and_joined_versions(spark):
    expected = {
        "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
        "SPDX-License-Identifier: ISC": "isc", "BSD 3-Clause License": "bsd-3-clause", "under GPLv3": "gpl-3.0",
        "LGPLv2.1 or later": "lgpl-2.1"}
    rows = licenses.scan_licenses(docs(spark, list(expected))).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == list(expected.values())
