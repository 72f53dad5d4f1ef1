"""Streaming jobs: many small files, a stop and a restart, late copies."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from lexicount.plans import corpus_counts, count_merge
from lexicount.sources.corpus import load_table
from lexicount.sources.count_files import accepted_pairs, parse_count_lines
from lexicount.streaming import hourly, shard_totals, word_count
from lexicount.streaming.changes import ChangeTable


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files in stored order (one file per slice)."""
    indexed = df.withColumn("__i", F.monotonically_increasing_id())
    bounds = indexed.select("__i").orderBy("__i").collect()
    ids = [r["__i"] for r in bounds]
    step = max(1, len(ids) // parts)
    for k in range(parts):
        lo = ids[k * step]
        hi = ids[(k + 1) * step] if k < parts - 1 and (k + 1) * step < len(ids) else None
        part = indexed.where(F.col("__i") >= lo)
        if hi is not None:
            part = part.where(F.col("__i") < hi)
        part.drop("__i").coalesce(1).write.parquet(os.path.join(folder, f"slice={k:03d}"))
    return folder


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_word_count_stream_survives_restart(spark, sf001, scratch):
    lines = load_table(spark, sf001, "text_lines")
    # Copies of early lines delivered again in the last file.
    late_copies = lines.limit(200)
    src = _split(lines.unionByName(late_copies), os.path.join(scratch, "src"), 4)
    source = os.path.join(src, "*")
    table, ck = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    first = word_count.start_word_count_stream(spark, source, table, ck, "raw", max_files_per_trigger=1)
    first.awaitTermination()
    # A restart with nothing new changes nothing; the counts equal the batch job.
    again = word_count.start_word_count_stream(spark, source, table, ck, "raw", max_files_per_trigger=1)
    again.awaitTermination()
    expected = corpus_counts.word_count(spark, sf001).select("word", "cnt")
    assert _same(word_count.current_totals(spark, table), expected)


def test_word_count_resumes_in_another_session_with_lines_unread(spark, scratch):
    for i, text in enumerate(["a b", "b c", "c c"]):
        row = spark.createDataFrame([(i, "/corpus/t.txt", i + 2, text)], "line_id bigint, path string, line_no bigint, text string")
        row.coalesce(1).write.parquet(f"{scratch}/src/slice={i}")
    table, ck = f"{scratch}/table", f"{scratch}/ck"
    # The first batch reads one file; the next would start ten seconds later.
    first = word_count.start_word_count_stream(
        spark, f"{scratch}/src/*", table, ck, available_now=False, max_files_per_trigger=1
    )
    while not first.recentProgress:
        time.sleep(0.1)
    first.stop()
    assert word_count.current_totals(spark, table).agg(F.sum("cnt")).first()[0] == 2
    later = spark.newSession()
    word_count.start_word_count_stream(later, f"{scratch}/src/*", table, ck).awaitTermination()
    got = {r["word"]: r["cnt"] for r in word_count.current_totals(later, table).collect()}
    assert got == {"a": 1, "b": 2, "c": 3}


def test_a_rewritten_table_is_counted_anew(spark, scratch):
    for text, expected in (("a a", {"a": 2}), ("b", {"b": 1})):
        row = spark.createDataFrame([(1, "/corpus/t.txt", 1, text)], "line_id bigint, path string, line_no bigint, text string")
        row.coalesce(1).write.mode("overwrite").parquet(f"{scratch}/text_lines.parquet")
        for _ in range(2):
            assert {r["word"]: r["cnt"] for r in word_count.streaming_word_count(spark, scratch).collect()} == expected


def test_shard_totals_upsert_across_batches_and_restart(spark, sf001, scratch):
    rows = load_table(spark, sf001, "count_lines")
    src = os.path.join(scratch, "counts")
    _split(rows, src, 3)
    source = os.path.join(src, "*")
    state, ck = os.path.join(scratch, "state"), os.path.join(scratch, "ck")
    q = shard_totals.start_shard_totals_stream(spark, source, state, ck, max_files_per_trigger=2)
    q.awaitTermination()
    # A file re-delivered later in a new slice must not be applied twice.
    some_file = rows.select("path").where(~F.col("path").contains("/_")).first()["path"]
    rows.where(F.col("path") == some_file).coalesce(1).write.parquet(os.path.join(src, "slice=999"))
    q = shard_totals.start_shard_totals_stream(spark, source, state, ck, max_files_per_trigger=2)
    q.awaitTermination()
    pairs = accepted_pairs(parse_count_lines(load_table(spark, sf001, "count_lines")))
    expected = (
        pairs.groupBy("path", "word")
        .agg(F.sum("cnt").alias("cnt"), F.max("written_at").alias("w"))
        .groupBy("word")
        .agg(F.sum("cnt").cast("bigint").alias("cnt"), F.count("*").alias("n_files"), F.max("w").alias("last_written_at"))
    )
    assert _same(shard_totals.current_totals(spark, state), expected)


def test_a_half_written_first_batch_is_replayed(spark, sf001, scratch):
    rows = load_table(spark, sf001, "count_lines")
    # What a crash during the first write leaves behind: a folder without finished files.
    os.makedirs(f"{scratch}/state/lines/epoch=0/_temporary")
    for _ in range(2):
        shard_totals.apply_batch(rows, 0, f"{scratch}/state")
    expected = count_merge.merge_shard_counts(spark, sf001)
    assert _same(shard_totals.current_totals(spark, f"{scratch}/state").select("word", "cnt", "n_files"), expected)


def test_changes_are_merged_in_few_runs_and_added_once(spark, scratch):
    table = ChangeTable(f"{scratch}/t", "k string, n bigint", ["k"], {"n": F.sum})
    for batch in range(12):
        rows = spark.createDataFrame([("all", 1), (f"k{batch}", batch - 5), ("gone", (-1) ** batch)], "k string, n bigint")
        table.add(rows, batch)
        table.add(rows, batch)
        found = {r.k: r.n for r in table.read(spark).collect()}
        expected = {f"k{b}": b - 5 for b in range(batch + 1) if b != 5} | {"all": batch + 1} | ({} if batch % 2 else {"gone": 1})
        assert found == expected
    # Batches 0 to 7 and 8 to 11; what the last batch merged is left for readers.
    folders = sorted(os.listdir(f"{scratch}/t"))
    assert {"batches-000000000000-000000000007", "batches-000000000008-000000000011"} <= set(folders) and len(folders) <= 6


def test_a_file_found_malformed_later_is_taken_back(spark, scratch):
    def batch(*rows):
        schema = "entry_id bigint, path string, line_no bigint, text string, written_at timestamp"
        return spark.createDataFrame([(i, f"/c/{path}", i, text, dt.datetime(2026, 3, day)) for i, path, text, day in rows], schema)

    def totals():
        return {r.word: (r.cnt, r.n_files, r.last_written_at.day) for r in shard_totals.current_totals(spark, scratch).collect()}

    shard_totals.apply_batch(batch((1, "a", "x\t2", 1), (2, "b", "x\t3 y\t0", 5)), 0, scratch)
    assert totals() == {"x": (5, 2, 5), "y": (0, 1, 5)}
    shard_totals.apply_batch(batch((1, "a", "x\t2", 1), (3, "a", "z\t1 x\t1", 1)), 1, scratch)
    assert totals() == {"x": (6, 2, 5), "y": (0, 1, 5), "z": (1, 1, 1)}
    # Made-up broken line.
    shard_totals.apply_batch(batch((4, "b", "broken", 5)), 2, scratch)
    shard_totals.apply_batch(batch(), 3, scratch)
    assert totals() == {"x": (3, 1, 1), "z": (1, 1, 1)}


def test_hours_are_published_when_they_close_and_corrected(spark, scratch):
    def deliver(name, *lines):
        rows = [(i, "/corpus/t.txt", i, text, dt.datetime(2026, 3, 1, hour, minute)) for i, text, hour, minute in lines]
        schema = "line_id bigint, path string, line_no bigint, text string, arrived_at timestamp"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/src/slice={name}")
        counts = hourly.HourlyCounts(f"{scratch}/state")  # as after a restart
        hourly.start_hourly_stream(spark, f"{scratch}/src/*", counts, f"{scratch}/ck").awaitTermination()
        return counts, {(r.hour.hour, r.word): r.cnt for r in counts.published(spark).collect()}

    assert deliver(1, (2, "a a b", 8, 10), (3, "a", 9, 50))[1] == {}
    assert deliver(2, (4, "c", 10, 0))[1] == {(8, "a"): 2, (8, "b"): 1}
    counts, found = deliver(3, (5, "a", 8, 59), (6, "c", 9, 5), (2, "a a b", 8, 10))
    assert found == {(8, "a"): 3, (8, "b"): 1}
    assert [r.line_id for r in counts.late.read(spark).collect()] == [5]
    assert counts.counts.read(spark).agg(F.sum("cnt")).first()[0] == 7


def test_hourly_counts_add_up_to_all_counts(spark, sf001):
    found = hourly.hourly_word_count(spark, sf001)
    assert found.groupBy("hour", "word").count().where("count > 1").isEmpty()
    assert _same(found.groupBy("word").agg(F.sum("cnt").alias("cnt")), corpus_counts.word_count(spark, sf001).select("word", "cnt"))
