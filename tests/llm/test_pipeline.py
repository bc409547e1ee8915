"""Every stage of the corpus pipeline on odd documents, and on none."""

import os
import random

import corpus_pipeline as pipeline
import pytest
from pyspark.sql import functions as F

DOC = "doc_id bigint, text string, lang string, source string, n_chars int, removed string, mix_id int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and documents made up for the test: prose, junk, copies, nulls and a very long text."""
    rng = random.Random(4)
    words = "the old river runs past a small town where people meet and talk about their work every day".split()
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n)).capitalize() + "."
    good = [" ".join(prose(12) for _ in range(8)) for _ in range(60)]
    junk = [" ".join("#$%&@!"[rng.randrange(6)] * rng.randrange(1, 9) for _ in range(80)) for _ in range(40)]
    texts = [*good, *junk, good[0], good[0] + " end", None, "", " ".join(prose(12) for _ in range(20_000))]
    rows = [(i, t, "en", rng.choice(["a", "b", None]), None if t is None else len(t), "x", 7) for i, t in enumerate(texts)]
    rows += [rows[3], (None, good[5], None, None, None, None, None), (None,) * 7]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOC).write.parquet(os.path.join(path, "documents.parquet"))
    labels = [(i, 1 if i < 60 else 0) for i in range(100)] + [(None, 1), (5, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(os.path.join(path, "labels.parquet"))
    return path


def test_stages_do_their_part_and_keep_columns(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    seen = {}
    for name, stage in pipeline.STAGES:
        after = stage(spark, docs, folder).transform(lambda df: pipeline.store(df, name))
        if name != "encoding":
            assert after.columns == docs.columns
        docs = seen[name] = after
    ids = {name: {r.doc_id for r in df.select("doc_id").collect()} for name, df in seen.items()}
    assert set(range(60)) <= ids["quality"] and not ids["quality"] & set(range(60, 100))
    assert set(range(60)) <= ids["near_duplicates"] and 100 not in ids["near_duplicates"]
    assert ids["repeated_passages"] == ids["near_duplicates"]
    assert seen["repeated_passages"].where(F.col("n_chars") != F.length("text")).isEmpty()
    assert ids["encoding"] == ids["mixing"] <= ids["repeated_passages"]
    assert seen["encoding"].count() == seen["mixing"].count()


def test_stages_accept_no_documents(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).isEmpty()
