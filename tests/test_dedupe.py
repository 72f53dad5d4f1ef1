"""One row per key, by both the map-side and the shuffle route."""

from __future__ import annotations

import os

from lexicount.operators.dedupe import distinct_by_key


def _rows(spark):
    rows = [(i % 50, f"t{i % 50}") for i in range(120)] + [(999, None)]
    return spark.createDataFrame(rows, "k bigint, v string")


def test_in_memory_frame(spark):
    got = distinct_by_key(_rows(spark), "k").collect()
    assert sorted((r["k"], r["v"]) for r in got) == sorted({(i % 50, f"t{i % 50}") for i in range(120)} | {(999, None)})


def test_file_scan_and_fallback(spark, scratch):
    path = os.path.join(scratch, "rows")
    _rows(spark).repartition(3).write.parquet(path)
    df = spark.read.parquet(path)
    for bound in (2_000_000, 0):
        got = distinct_by_key(df, "k", max_broadcast_rows=bound).collect()
        assert len(got) == 51 and len({r["k"] for r in got}) == 51


def test_no_copies_is_a_no_op(spark):
    df = spark.range(10).withColumnRenamed("id", "k")
    assert distinct_by_key(df, "k").count() == 10
