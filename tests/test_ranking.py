"""Positions, buckets and frequency groups against brute-force versions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lexicount.operators.aggregate import corpus_totals, merge_counts
from lexicount.operators.ranking import (
    flatten_groups,
    group_by_frequency,
    group_in_parts,
    order_by_count,
    rank_words,
    secondary_sort,
    top_k_per_group,
    with_positions,
)
from lexicount.plans.corpus_counts import top_words_per_file

F6 = [("a", 4), ("b", 3), ("c", 3), ("d", 2), ("e", 1)]


def _counts(spark, rows):
    return spark.createDataFrame(rows, "word string, cnt bigint")


@pytest.mark.parametrize("parts", [1, 3, 8, 17])
def test_positions_match_a_sort(spark, parts):
    rnd = random.Random(parts)
    # A hot count: most words share count 1, as in a real vocabulary.
    rows = [(f"w{i:05d}{rnd.choice('xyzé')}", 1 if rnd.random() < 0.6 else rnd.randint(1, 40)) for i in range(3000)]
    got = rank_words(_counts(spark, rows).repartition(5), "utf8", num_partitions=parts).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0].encode("utf-8")))
    assert sorted((r["pos"], r["word"], r["cnt"]) for r in got) == [(i + 1, w, c) for i, (w, c) in enumerate(expected)]


def test_grouped_positions_with_payload(spark):
    rnd = random.Random(7)
    rows = [(g, i, f"p{rnd.randint(0, 9)}") for g in range(4) for i in rnd.sample(range(10_000), 500)]
    df = spark.createDataFrame(rows, "g int, k int, payload string")
    got = with_positions(df, [F.col("k").desc()], group_cols=["g"], num_partitions=6).collect()
    for g in range(4):
        ks = sorted((r[1] for r in rows if r[0] == g), reverse=True)
        mine = sorted((r["pos"], r["k"]) for r in got if r["g"] == g)
        assert mine == [(i + 1, k) for i, k in enumerate(ks)]


def test_frequency_groups_and_flatten(spark):
    groups = group_by_frequency(_counts(spark, F6), "utf16").collect()
    assert [(r["cnt"], r["n_words"], list(r["words"])) for r in groups] == [
        (4, 1, ["a"]), (3, 2, ["b", "c"]), (2, 1, ["d"]), (1, 1, ["e"])
    ]
    for size in (1, 2, 100):
        parts = group_in_parts(rank_words(_counts(spark, F6), "utf16"), size)
        assert parts.where(F.size("words") > size).isEmpty()
        flat = flatten_groups(parts).orderBy("pos").collect()
        assert [(r["word"], r["cnt"], r["pos"]) for r in flat] == [(w, c, i + 1) for i, (w, c) in enumerate(F6)]


def test_secondary_sort_buckets(spark):
    got = secondary_sort(_counts(spark, F6), 2).collect()
    assert sorted((r["bucket"], r["pos"], r["word"]) for r in got) == [
        (0, 1, "a"), (0, 2, "d"), (1, 1, "b"), (1, 2, "c"), (1, 3, "e")
    ]


def test_order_by_count_keeps_counts_non_increasing(spark):
    got = sorted(order_by_count(_counts(spark, F6)).collect(), key=lambda r: r["pos"])
    assert [r["cnt"] for r in got] == [4, 3, 3, 2, 1]
    assert sorted(r["pos"] for r in got) == [1, 2, 3, 4, 5]


def test_totals_and_merge(spark):
    totals = corpus_totals(_counts(spark, F6 + [("z", 0)])).first()
    assert (totals["n_words"], totals["n_tokens"]) == (6, 13)
    empty = corpus_totals(_counts(spark, [])).first()
    assert (empty["n_words"], empty["n_tokens"]) == (0, 0)
    merged = merge_counts(_counts(spark, [("a", 1), ("b", 2)]), _counts(spark, [("a", 3)])).collect()
    assert {r["word"]: r["cnt"] for r in merged} == {"a": 4, "b": 2}


def test_top_k_per_group_with_a_hot_group(spark):
    rnd = random.Random(3)
    rows = [("hot", f"w{i}", rnd.randint(1, 50)) for i in range(5000)] + [
        ("small", f"s{i}", rnd.randint(1, 5)) for i in range(7)
    ]
    df = spark.createDataFrame(rows, "g string, word string, cnt bigint")
    got = top_k_per_group(df, "g", 4, "utf8", salts=8).collect()
    for g in ("hot", "small"):
        expected = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:4]
        mine = sorted((r for r in got if r["g"] == g), key=lambda r: r["rank"])
        assert [(r["rank"], r["word"], r["cnt"]) for r in mine] == [(i + 1, w, c) for i, (_, w, c) in enumerate(expected)]


def test_top_words_do_not_repeat_the_path_for_each_word(spark, scratch):
    rows = [(i, f"hdfs://nn/corpus/{'long' * 20}/{i % 3}.txt", i, "b a c a") for i in range(9)]
    spark.createDataFrame(rows, "line_id bigint, path string, line_no bigint, text string").write.parquet(f"{scratch}/text_lines.parquet")
    top = top_words_per_file(spark, scratch, k=2)
    assert "hashpartitioning(path" not in top._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, top.collect())) == sorted((rows[i][1], r, w, n) for i in range(3) for r, w, n in ((1, "a", 6), (2, "b", 3)))
