"""Phrases, keywords, late lines and frequency changes on small rows and on the tables."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from compare import assert_same, duck_over_tables
from lexicount.plans import corpus_reports as cr
from lexicount.plans.known_counts import COUNTS_KNOWN_AT_ARRIVAL_SQL, counts_known_at_arrival
from lexicount.plans.misspellings import MISSPELLING_CANDIDATES_SQL, misspelling_candidates
from lexicount.sources.corpus import read_corpus_lines


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (cr.word_pair_count, cr.WORD_PAIR_COUNT_SQL),
        (cr.late_line_report, cr.LATE_LINE_REPORT_SQL),
        (cr.normalized_frequency_delta, cr.NORMALIZED_FREQUENCY_DELTA_SQL),
        (cr.corpus_keywords, cr.CORPUS_KEYWORDS_SQL),
        (cr.vocabulary_growth, cr.VOCABULARY_GROWTH_SQL),
        (counts_known_at_arrival, COUNTS_KNOWN_AT_ARRIVAL_SQL),
        (misspelling_candidates, MISSPELLING_CANDIDATES_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", ""),
)
def test_matches_duckdb_sql(spark, data_root, folder, query, sql):
    tables = os.path.join(data_root, folder)
    assert assert_same(query(spark, tables), duck_over_tables(tables), sql) > 0


def test_pairs_overlap_and_stay_on_their_line(spark):
    lines = spark.createDataFrame([("a -- A, a",), ("b",), ("",), (None,), ("a b",)], "text string")
    got = [(r["first_word"], r["second_word"], r["cnt"], r["pos"]) for r in cr.ranked_pairs(lines).orderBy("pos").collect()]
    assert got == [("a", "a", 2, 1), ("a", "b", 1, 2)]


def test_keywords_of_one_or_no_corpus(spark):
    lines = spark.createDataFrame([("x", "a a b"), ("x", None)], "corpus string, text string")
    assert cr.keywords(lines).count() == 0
    assert cr.keywords(lines.limit(0)).count() == 0


@pytest.mark.parametrize("lines_per_block", [1, 2, 1000])
def test_late_lines_across_blocks(spark, lines_per_block):
    start = dt.datetime(2026, 1, 1)
    # Minutes after the start, by line number; lines 3 and 3 share a number.
    rows = [(1, 1, 200), (2, 2, 60), (3, 3, 300), (4, 3, 0), (5, 9, 0), (6, 12, 500)]
    lines = spark.createDataFrame(
        [(i, "f", n, start + dt.timedelta(minutes=m)) for i, n, m in rows], "line_id bigint, path string, line_no bigint, arrived_at timestamp"
    )
    got = {r["line_id"]: r["late_us"] // 60_000_000 for r in cr.late_lines(lines, lines_per_block=lines_per_block).collect()}
    assert got == {1: 200, 3: 300}


def test_line_lengths_of_every_folder(spark, data_root):
    tables = os.path.join(data_root, "odd")
    lengths = {}
    for r in read_corpus_lines(spark, tables).collect():
        scheme, _, rest = r["path"].partition("://")
        host, *folders = rest.split("/")[:-1]
        for depth in range(1, len(folders) + 1):
            lengths.setdefault(f"{scheme}://{'/'.join([host, *folders[:depth]])}", []).append(len(re.findall(r"[^ \t\n\r\f]+", r["text"] or "")))
    got = {r["folder"]: r for r in cr.line_length_quantiles(spark, tables).collect()}
    assert {f: r["n_lines"] for f, r in got.items()} == {f: len(v) for f, v in lengths.items()}
    for folder, r in got.items():
        own = lengths[folder]
        for q in (50, 90, 99):
            value = r[f"p{q}"]
            assert value in own
            assert sum(v < value for v in own) <= (q / 100 + 0.005) * len(own)
            assert sum(v <= value for v in own) >= (q / 100 - 0.005) * len(own)


def test_line_lengths_of_plain_paths(spark):
    lines = spark.createDataFrame([("/f", "a"), ("/x//y/f", "a b"), ("x/f", None), ("s3://h/f", "a")], "path string, text string")
    got = sorted(map(tuple, cr.length_quantiles(lines).collect()))
    assert got == [("/x", 1, 2, 2, 2), ("/x//y", 1, 2, 2, 2), ("x", 1, 0, 0, 0)]
    assert cr.length_quantiles(lines.limit(0)).count() == 0


def test_days_without_new_words_are_listed(spark):
    day = dt.datetime(2026, 1, 1, 23, 59, 59)
    rows = [(day, "a b"), (day + dt.timedelta(seconds=1), "B!"), (day + dt.timedelta(days=3), "c a"), (day + dt.timedelta(days=9), None)]
    got = cr.daily_growth(spark.createDataFrame(rows, "arrived_at timestamp, text string"))
    assert sorted((r["day"].day, r["n_tokens"], r["new_words"], r["total_words"]) for r in got.collect()) == [(1, 2, 2, 2), (2, 1, 0, 2), (4, 2, 1, 3)]
