"""Feed decoding, windows and the monitors, run as real streams over several files."""

import datetime as dt
import json
import os
import random
import time
from collections import Counter

from pyspark.sql import functions as F

from threadlens import schemas
from threadlens.sources.buckets import BucketTable
from threadlens.streaming import feed, frequent, monitors, snapshots, windows

SCHEMA = "value binary, timestamp timestamp, partition int, offset bigint"


def _msg(author, ts, content="a b", offset=0):
    body = json.dumps({"topic": "t", "author": author, "content": content}).encode()
    return (bytearray(body), dt.datetime(2024, 1, 1, 0, *ts), 0, offset)


def test_decode_bad_payloads(spark):
    rows = [
        (bytearray(b'{"topic": "T", "author": "Ann", "content": "HeLLo \\u00c9"}'), dt.datetime(2024, 1, 1), 0, 0),
        (bytearray(b'{"author": null, "extra": 1}'), dt.datetime(2024, 1, 1), 0, 1),
        (bytearray(b"not json"), dt.datetime(2024, 1, 1), 0, 2),
        (bytearray(b""), dt.datetime(2024, 1, 1), 0, 3),
        (None, dt.datetime(2024, 1, 1), 0, 4),
        (bytearray(b'["a"]'), dt.datetime(2024, 1, 1), 0, 5),
    ]
    got = feed.decode_messages(spark.createDataFrame(rows, SCHEMA)).orderBy("offset").collect()
    assert (got[0].topic, got[0].author, got[0].content) == ("T", "Ann", "hello é")
    assert [(r.topic, r.author, r.content) for r in got[1:]] == [(None, None, None)] * 5


def test_sliding_windows_count_twice(spark):
    rows = [_msg("ann", (0, 10)), _msg("ann", (0, 50)), _msg("bob", (1, 0)), _msg(None, (1, 59))]
    counts = windows.windowed_author_counts(feed.decode_messages(spark.createDataFrame(rows, SCHEMA)))
    flat = {(r.window_start.minute, r.author): r["count"] for r in windows.flatten_window(counts).collect()}
    assert flat == {(-1 % 60, "ann"): 2, (0, "ann"): 2, (0, "bob"): 1, (1, "bob"): 1, (0, None): 1, (1, None): 1}
    assert sum(flat.values()) == 8


def test_stream_words_keep_empty_tokens(spark):
    rows = [_msg("ann", (0, 1), "a  b ")]
    words = [r.word for r in windows.stream_words(feed.decode_messages(spark.createDataFrame(rows, SCHEMA))).collect()]
    assert words == ["a", "", "b", ""]


def _write_batches(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"batch={i}"))


def test_snapshot_sink_equals_batch_over_restarts(spark, scratch):
    src = os.path.join(scratch, "feed")
    batches = [
        [_msg("ann", (0, 10), offset=0), _msg("ann", (0, 50), offset=1), _msg("bob", (1, 0), offset=2)],
        [_msg("cy", (10, 0), offset=3)],
        [_msg("ann", (0, 30), offset=4)],
        [_msg("ann", (0, 40), offset=5)],
    ]
    _write_batches(spark, src, batches[:3])
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")

    def run():
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(src + "/*")
        counts = windows.windowed_author_counts(feed.decode_messages(stream))
        monitors.snapshot_sink(counts, store, ckpt, monitors.DRAIN_TRIGGER).awaitTermination()

    run()
    _write_batches(spark, os.path.join(scratch, "more"), [])
    spark.createDataFrame(batches[3], SCHEMA).coalesce(1).write.parquet(os.path.join(src, "batch=3"))
    run()  # restart from the checkpoint
    stored = spark.read.parquet(store)
    assert stored.select("epoch_id").distinct().count() == 4
    newest = windows.flatten_window(monitors.newest_per_key(stored, ["window", "author"]))
    every = [r for b in batches for r in b]
    expected = windows.flatten_window(
        windows.windowed_author_counts(feed.decode_messages(spark.createDataFrame(every, SCHEMA)))
    )
    assert sorted(newest.collect()) == sorted(expected.select(*newest.columns).collect())
    ann = newest.where((F.col("author") == "ann") & (F.minute("window_start") == 0)).first()
    assert ann["count"] == 4


def test_leaderboard_stream_equals_batch(spark, scratch):
    src = os.path.join(scratch, "feed")
    rows = [_msg(f"u{i % 13}", (i % 5, i % 60), "x y", i) for i in range(200)]
    _write_batches(spark, src, [rows[:100], rows[100:]])
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(src + "/*")
    q1, q2 = monitors.start_monitors(feed.decode_messages(stream), os.path.join(scratch, "lb"), monitors.DRAIN_TRIGGER)
    q1.awaitTermination()
    q2.awaitTermination()
    live = monitors.latest_snapshot(spark, os.path.join(scratch, "lb", "author_leaderboard"))
    batch_counts = windows.windowed_author_counts(feed.decode_messages(spark.createDataFrame(rows, SCHEMA)))
    expected = windows.rank_overall(windows.top_overall(batch_counts, "author"), "author")
    assert sorted(live.collect()) == sorted(expected.collect())
    assert live.count() == 10


def test_latest_leaderboard_and_chart(spark):
    def w(end):
        return (dt.datetime(2024, 1, 1, 0, end - 2), dt.datetime(2024, 1, 1, 0, end))

    rows = [(w(2), "ann", 9, 0), (w(3), "ann", 1, 0), (w(3), "cy", 1, 0), (w(3), "ann", 2, 1), (w(3), "bob", 5, 1)]
    snaps = spark.createDataFrame(
        rows, "window struct<start:timestamp,end:timestamp>, author string, count bigint, epoch_id bigint"
    )
    board = [(r["rank"], r.author, r["count"]) for r in snapshots.latest_leaderboard(snaps).orderBy("rank").collect()]
    assert board == [(1, "bob", 5), (2, "ann", 2)]
    chart = snapshots.chart_series(snaps).first()
    assert (chart.labels, chart.data) == (["bob", "ann"], [5, 2])
    empty = snapshots.chart_series(snaps.limit(0)).first()
    assert (empty.window_end, empty.labels, empty.data) == (None, [], [])


def test_ingest_restart_neither_loses_nor_repeats(spark, scratch):
    src = os.path.join(scratch, "feed")
    rows = [_msg(f"u{i}", (0, i), "x", i) for i in range(30)]
    _write_batches(spark, src, [rows[:10], rows[10:20]])
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")

    def run():
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(src + "/*")
        monitors.ingest(feed.decode_messages(stream), store, ckpt).awaitTermination()

    run()
    spark.createDataFrame(rows[20:], SCHEMA).coalesce(1).write.parquet(os.path.join(src, "batch=2"))
    run()
    run()  # nothing new: no repeats
    got = spark.read.parquet(store)
    assert got.count() == 30
    assert got.select("offset").distinct().count() == 30


def test_per_window_leaderboard_stream(spark, scratch):
    src = os.path.join(scratch, "feed")
    rows = [_msg(f"u{i % 17}", (i % 4, i % 60), "x", i) for i in range(150)]
    _write_batches(spark, src, [rows[:70], rows[70:]])
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(src + "/*")
    counts = windows.windowed_author_counts(feed.decode_messages(stream))
    out = os.path.join(scratch, "pw")
    monitors.leaderboard(counts, "author", out, os.path.join(scratch, "ck"), "per_window_authors", 3,
                         monitors.DRAIN_TRIGGER, per_window=True).awaitTermination()
    live = monitors.latest_snapshot(spark, out)
    batch = windows.windowed_author_counts(feed.decode_messages(spark.createDataFrame(rows, SCHEMA)))
    assert sorted(live.collect()) == sorted(windows.top_per_window(batch, "author", 3).collect())


def test_stream_deduplication_equals_batch(spark, scratch):
    src = os.path.join(scratch, "feed")
    a = _msg("ann", (0, 10), "hi", 0)
    resend = (a[0], dt.datetime(2024, 1, 1, 0, 5, 0), 1, 7)  # the same payload sent again later
    late_original = _msg("bob", (0, 50), "yo", 3)
    early_copy = (late_original[0], dt.datetime(2024, 1, 1, 0, 0, 5), 2, 9)  # arrives later, earlier time
    batches = [[a, late_original], [resend, (None, dt.datetime(2024, 1, 1, 0, 1), 0, 4)],
               [early_copy, (None, dt.datetime(2024, 1, 1, 0, 1), 0, 5)]]
    _write_batches(spark, src, batches)
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(src + "/*")
    store = os.path.join(scratch, "dedup")
    q1, q2 = monitors.first_copies_sink(feed.decode_messages(stream, keep_value=True), store, monitors.DRAIN_TRIGGER)
    q1.awaitTermination()
    q2.awaitTermination()
    live = windows.flatten_window(windows.windowed_author_counts(monitors.kept_messages(spark, store)))
    every = spark.createDataFrame([r for b in batches for r in b], SCHEMA)
    firsts = every.where("value IS NOT NULL").groupBy("value").agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("f")).select("value", "f.*")
    kept = firsts.unionByName(every.where("value IS NULL"))
    batch = windows.flatten_window(windows.windowed_author_counts(feed.decode_messages(kept)))
    other = batch.select(*live.columns)
    assert live.exceptAll(other).count() == 0 and other.exceptAll(live).count() == 0
    assert live.agg(F.sum("count")).first()[0] == 2 * 4


def test_leaderboard_resumes_after_stop(spark, scratch):
    src = os.path.join(scratch, "feed")
    rows = [_msg(f"u{i % 11}", (i % 6, i % 60), "x", i) for i in range(180)]
    _write_batches(spark, src, [rows[:60], rows[60:120]])
    out, ckpt = os.path.join(scratch, "lb"), os.path.join(scratch, "ck")

    def run():
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(src + "/*")
        counts = windows.windowed_author_counts(feed.decode_messages(stream))
        monitors.leaderboard(counts, "author", out, ckpt, "resumable_authors", 10,
                             monitors.DRAIN_TRIGGER).awaitTermination()

    run()
    spark.createDataFrame(rows[120:], SCHEMA).coalesce(1).write.parquet(os.path.join(src, "batch=2"))
    run()
    live = monitors.latest_snapshot(spark, out)
    batch = windows.windowed_author_counts(feed.decode_messages(spark.createDataFrame(rows, SCHEMA)))
    assert sorted(live.collect()) == sorted(windows.rank_overall(windows.top_overall(batch, "author"), "author").collect())


def test_watermark_drops_late_messages_and_emits_each_window_once(spark, scratch):
    src = os.path.join(scratch, "feed")
    batches = [
        [_msg("ann", (0, 10), offset=0), _msg("ann", (0, 50), offset=1), _msg("bob", (1, 0), offset=2)],
        [_msg("cy", (10, 0), offset=3)],
        [_msg("ann", (0, 30), offset=4)],
        [_msg("ann", (0, 40), offset=5), _msg("dee", (20, 0), offset=6)],
    ]
    _write_batches(spark, src, batches)
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(src + "/*")
    late_aware = windows.with_lateness(feed.decode_messages(stream).select("timestamp", "author"))
    counts = windows.flatten_window(windows.windowed_author_counts(late_aware))
    out = os.path.join(scratch, "out")
    (counts.writeStream.outputMode("append").format("parquet").option("path", out)
     .option("checkpointLocation", os.path.join(scratch, "ck")).trigger(availableNow=True).start()
     .awaitTermination())
    emitted = [(r.window_start.minute, r.author, r["count"]) for r in spark.read.parquet(out).collect()]
    # A watermark counts from the second batch after it on, so ann's first late message still
    # counts and the second is dropped. dee's windows are still open when the input ends.
    assert sorted(emitted) == [
        (0, "ann", 3), (0, "bob", 1), (1, "bob", 1), (9, "cy", 1), (10, "cy", 1), (59, "ann", 3)]


def test_monitors_run_every_minute_under_their_names(spark, scratch):
    src = os.path.join(scratch, "feed")
    _write_batches(spark, src, [[_msg("ann", (0, 10))]])
    stream = spark.readStream.schema(SCHEMA).parquet(src + "/*")
    queries = monitors.start_monitors(feed.decode_messages(stream), os.path.join(scratch, "live"))
    try:
        assert [q.name for q in queries] == ["author_leaderboard", "word_leaderboard"]
        until = time.time() + 50
        while time.time() < until and any(q.status["message"] != "Waiting for next trigger" for q in queries):
            time.sleep(0.2)
        # The first refresh is done, and the next one waits for its minute.
        assert [(q.isActive, q.lastProgress["batchId"], q.status["isTriggerActive"]) for q in queries] == [(True, 0, False)] * 2
        assert monitors.LIVE_TRIGGER == {"processingTime": "1 minute"}
    finally:
        for q in queries:
            q.stop()


def test_only_one_plain_object_decodes(spark):
    good = '{"topic":"a","author":"b","content":"C"}'
    # Made up for the test: text after the object, two objects, single quotes.
    bad = [good + " junk", good + "," + good, good + good, good.replace('"', "'"), "[" + good + "]"]
    rows = spark.createDataFrame([(x,) for x in [good, *bad]], "value string").select(
        F.col("value").cast("binary").alias("value"), F.lit("2024-03-04").cast("timestamp").alias("timestamp"))
    found = [(r.topic, r.author, r.content) for r in feed.decode_messages(rows).collect()]
    assert found == [("a", "b", "c")] + [(None, None, None)] * len(bad)


def test_streamed_sessions_equal_batch_over_restarts(spark, scratch):
    # a's first two messages lie 50 minutes apart; a later batch brings the one between them.
    rows = [[("a", 0), ("b", 5), ("a", 50), (None, 1)], [("b", 35), ("c", 3)], [("a", 25), ("a", 200), ("b", 66)]]
    for part in rows:
        batch = [(_msg(a, (0, 0))[0], dt.datetime(2024, 3, 4, 23) + dt.timedelta(minutes=m), 0, m) for a, m in part]
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        decoded = feed.decode_messages(feed.read_messages(spark, f"{scratch}/in"))
        monitors.session_sink(decoded, f"{scratch}/out", f"{scratch}/ck", monitors.DRAIN_TRIGGER, buckets=4).awaitTermination()
    stored = BucketTable(spark, f"{scratch}/out", ["author"]).read()
    everything = spark.read.schema(schemas.MESSAGE).parquet(f"{scratch}/in")
    want = windows.sessions(feed.decode_messages(everything))
    columns = ["author", "session_start", "session_end", "messages"]
    assert sorted(stored.select(columns).collect()) == sorted(want.select(columns).collect())
    assert stored.where("author = 'a'").count() == 2


def test_frequent_words_stay_within_their_bounds(spark, scratch):
    rng = random.Random(2)
    error, share, words = 0.02, 0.1, []
    for i in range(4):  # every batch brings new rare words, and a common one that fades
        batch = ["the"] * 60 + ["late"] * (40 * i) + ["early"] * (90 - 30 * i) + [f"w{rng.randrange(10**6)}" for _ in range(300)]
        rng.shuffle(batch)
        words += batch
        messages = [_msg("a", (i, k), " ".join(batch[k::5]), k) for k in range(5)]
        spark.createDataFrame(messages, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        decoded = feed.decode_messages(feed.read_messages(spark, f"{scratch}/in"))
        monitors.frequent_words_sink(
            windows.stream_words(decoded).select("word"), f"{scratch}/out", f"{scratch}/ck", monitors.DRAIN_TRIGGER, error,
        ).awaitTermination()
    summary = monitors.latest_snapshot(spark, f"{scratch}/out")
    true, total = Counter(words), len(words)
    assert summary.agg(F.max("total")).first()[0] == total
    assert summary.count() <= 1 / error + 1
    for row in summary.where("word is not null").collect():
        assert 0 <= true[row["word"]] - row["count"] <= error * total
    found = {r["word"] for r in frequent.frequent_words(summary, share, error).collect()}
    assert {w for w, n in true.items() if n >= share * total} <= found
    assert all(true[w] >= (share - error) * total for w in found)
