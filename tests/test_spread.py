"""How work on every row is cut into tasks."""

from pyspark.sql import functions as F

from threadlens.operators import phrases
from threadlens.sources import tables


def test_tasks_grow_in_number_with_the_table(spark, scratch, monkeypatch):
    path = f"{scratch}/posts"
    spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("content")).coalesce(1).write.parquet(path)
    posts = spark.read.parquet(path)
    assert tables.spread(posts).rdd.getNumPartitions() == 4
    monkeypatch.setattr(tables, "TASK_BYTES", 100_000)
    cut = tables.spread(posts)
    assert cut.rdd.getNumPartitions() > 10
    assert cut.distinct().count() == 20_000


def test_rows_of_unknown_size_get_a_task_per_core(spark):
    made = spark.createDataFrame([(i,) for i in range(9)], "id long").coalesce(1)
    assert tables.spread(made).rdd.getNumPartitions() == 4


def test_neighbouring_words_are_cleaned_once(spark):
    texts = spark.createDataFrame([("A b c",), ("x",), ("",), (None,)], "content string")
    found = phrases.neighbours(texts.select(F.split(F.lower("content"), " ").alias("words")))
    assert sorted(map(tuple, found.collect())) == [("a", "b"), ("b", "c")]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("lower(") == 1
