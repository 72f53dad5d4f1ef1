"""Table queries against their DuckDB SQL on the smallest and the odd tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck_over_tables
from lexicount.plans import corpus_counts as cc


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck_over_tables(path)


def test_vocabulary_size_estimate_within_bound(spark, data_root):
    path = os.path.join(data_root, "odd")
    exact = {r["mode"]: r["n_words"] for r in cc.corpus_totals_by_mode(spark, path).collect()}
    for r in cc.approx_vocabulary_size(spark, path).collect():
        assert abs(r["n_words_est"] - exact[r["mode"]]) <= 0.05 * exact[r["mode"]]


def test_count_sorted_words_keep_their_counts(spark, folder):
    path, con = folder
    ordered = cc.count_sorted_by_frequency(spark, path)
    assert_same(ordered.select("word", "cnt"), con, cc.WORD_TOTALS_SQL)
