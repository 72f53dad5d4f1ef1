"""Frequent words from stored sketches, against exact counts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lexicount.operators.sketches import file_sketches, frequent_words


def test_estimates_keep_their_bounds_when_words_outnumber_the_sketch(spark, scratch):
    rng = random.Random(1)
    rows, exact = [], Counter()
    for file in range(12):
        for _ in range(40):
            tokens = [f"w{int(rng.paretovariate(0.6)) % 30_000}" if rng.random() < 0.5 else f"once{rng.random()}" for _ in range(200)]
            rows.append((f"f{file}", " ".join(tokens)))
            exact.update(tokens)
    lines = spark.createDataFrame([*rows, ("empty", None)], "path string, text string")
    # Two stored tables, as of two runs over different files.
    for run, own in enumerate(("path < 'f3'", "path >= 'f3'")):
        file_sketches(lines.where(own), tracked=1500).write.parquet(f"{scratch}/run={run}")
    total, share, error = sum(exact.values()), 0.005, 3.5 / 2048
    found = {r.word: r.est_cnt for r in frequent_words(spark.read.parquet(scratch), share, tracked=1500).collect()}
    assert len(exact) > 30_000 and {w for w, n in exact.items() if n >= share * total} <= found.keys()
    assert all(0 <= n - exact[w] <= error * total for w, n in found.items())


def test_only_sketches_are_shuffled(spark, sf001):
    lines = spark.createDataFrame([("f", "a b a")], "path string, text string")
    found = frequent_words(file_sketches(lines), 0.5)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert [(r.word, r.est_cnt) for r in found.collect()] == [("a", 2)]
    assert "hashpartitioning(word" not in plan
    assert frequent_words(file_sketches(lines.limit(0)), 0.5).count() == 0
    with pytest.raises(ValueError, match="share"):
        frequent_words(file_sketches(lines), 1e-9)
