"""Count-file parsing, quarantine and merging."""

from __future__ import annotations

import datetime as dt

from lexicount.sources.count_files import accepted_pairs, merge_pairs, parse_count_lines, rejected_files

WHEN = dt.datetime(2026, 3, 1)


def _lines(spark, files):
    rows = []
    eid = 0
    for path, texts in files.items():
        for n, t in enumerate(texts, 1):
            eid += 1
            rows.append((eid, path, n, t, WHEN))
    return spark.createDataFrame(rows, "entry_id bigint, path string, line_no bigint, text string, written_at timestamp")


def test_pairs_of_good_files(spark):
    df = _lines(spark, {"/c/good": ["a\t3", "b 2 c 5", "", "a +1", "z 007", "y -2", "big 2147483648"]})
    pairs = accepted_pairs(parse_count_lines(df)).collect()
    assert sorted((r["line_no"], r["pair_no"], r["word"], r["cnt"]) for r in pairs) == [
        (1, 1, "a", 3), (2, 1, "b", 2), (2, 2, "c", 5), (4, 1, "a", 1), (5, 1, "z", 7), (6, 1, "y", -2),
        (7, 1, "big", 2147483648),
    ]
    merged = {r["word"]: (r["cnt"], r["n_files"]) for r in merge_pairs(accepted_pairs(parse_count_lines(df))).collect()}
    assert merged["a"] == (4, 1)


def test_malformed_lines_reject_the_whole_file(spark):
    files = {
        "/c/odd": ["a 1", "a 1 b"],
        "/c/text": ["a x"],
        "/c/frac": ["a 1.5", "b 1e3", "c 2"],
        "/c/huge": ["a 99999999999999999999"],
        "/c/digit": ["a ٣"],
        "/c/ok": ["a 1"],
        "/c/_hidden/part": ["a x"],
    }
    parsed = parse_count_lines(_lines(spark, files))
    rejected = {r["path"]: (r["bad_lines"], r["first_bad_line"]) for r in rejected_files(parsed).collect()}
    assert rejected == {"/c/odd": (1, 2), "/c/text": (1, 1), "/c/frac": (2, 1), "/c/huge": (1, 1), "/c/digit": (1, 1)}
    pairs = accepted_pairs(parsed).collect()
    assert {r["path"] for r in pairs} == {"/c/ok"}


def test_redelivered_file_counts_once(spark):
    df = _lines(spark, {"/c/a": ["w 2", "v 1"], "/c/b": ["w 5"]})
    twice = df.unionByName(df.where("path = '/c/a'"))
    merged = {r["word"]: (r["cnt"], r["n_files"]) for r in merge_pairs(accepted_pairs(parse_count_lines(twice))).collect()}
    assert merged == {"w": (7, 2), "v": (1, 1)}
