"""Corpus synthesis: small hand-made runs plus the seeded runs of the tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_over_tables
from lexicount.operators import synth
from lexicount.plans import synthesis

RUN_SCHEMA = (
    "run_id bigint, list_name string, arity int, max_freq int, min_total bigint, line_width int, seed bigint, "
    "requested_at timestamp"
)
STEM_SCHEMA = "stem_id bigint, list_name string, stem_pos int, stem string, active boolean"
NOW = dt.datetime(2026, 3, 1)


def _runs(spark, rows):
    return spark.createDataFrame([(*r, NOW) for r in rows], RUN_SCHEMA)


def _stems(spark, rows):
    return spark.createDataFrame([(i, lst, i, s, a) for i, (lst, s, a) in enumerate(rows)], STEM_SCHEMA)


def test_vocabulary_removes_collisions_and_skips_inactive(spark):
    runs = _runs(spark, [(1, "p", 2, 5, 0, 10, 1), (2, "none", 2, 5, 0, 10, 1)])
    stems = _stems(spark, [("p", "a", True), ("p", "aa", True), ("p", "a", True), ("p", "zz", False), ("p", None, True)])
    vocab = sorted((r["run_id"], r["word"]) for r in synth.build_vocabulary(runs, stems).collect())
    assert vocab == [(1, "aa"), (1, "aaa"), (1, "aaaa")]
    ways = sorted((r["word"], r["n_ways"]) for r in synth.vocabulary_collisions(runs, stems).collect())
    assert ways == [("aaa", 2)]


def _scaled_from_counts(spark, counts, min_total, width=10):
    counted = spark.createDataFrame([(1, f"w{i}", c) for i, c in enumerate(counts)], "run_id bigint, word string, cnt0 bigint")
    runs = spark.createDataFrame([(1, min_total, width)], "run_id bigint, min_total bigint, line_width int")
    return synth.run_outcomes(synth.initial_histogram(counted), runs).first()


def test_scaling_rounds(spark):
    out = _scaled_from_counts(spark, [4, 5, 10], 25)
    assert (out["status"], out["rounds"], out["n_tokens"]) == ("ok", 2, 25)
    assert [r["c"] for r in spark.range(1).select(
        synth.scale_count(F.lit(10), F.lit(2)).alias("c")).collect()] == [14]


def test_scaling_rounds_have_no_limit(spark):
    target, count, rounds = 10**18, 5, 0
    while count + 4 < target:
        count, rounds = count * 6 // 5, rounds + 1
    out = _scaled_from_counts(spark, [4, 5], target)
    assert (out["status"], out["rounds"], out["n_tokens"], out["n_words"]) == ("ok", rounds, count + 4, 2)


def test_scaling_of_nothing(spark):
    assert _scaled_from_counts(spark, [0], 0)["n_tokens"] == 0
    assert _scaled_from_counts(spark, [0, 0], 1)["status"] == "no_progress"


def test_scaling_without_progress_fails(spark):
    assert _scaled_from_counts(spark, [4, 3], 10)["status"] == "no_progress"
    assert _scaled_from_counts(spark, [4, 3], 10, width=1)["status"] == "bad_width"


def test_expand_shuffle_and_pack(spark):
    words = spark.createDataFrame(
        [(1, "a", 2, 7), (1, "b", 0, 7), (1, "c", 3, 7)], "run_id bigint, word string, cnt bigint, seed_eff bigint"
    )
    occ = sorted((r["word"], r["occ"]) for r in synth.expand_tokens(words).collect())
    assert occ == [("a", 1), ("a", 2), ("c", 1), ("c", 2), ("c", 3)]
    shuffled = synth.shuffle_tokens(words)
    got = shuffled.collect()
    assert sorted(r["i"] for r in got) == [0, 1, 2, 3, 4]
    assert sorted(r["word"] for r in got) == ["a", "a", "c", "c", "c"]
    assert [(r["i"], r["word"]) for r in shuffled.orderBy("i").collect()] == [
        (r["i"], r["word"]) for r in synth.shuffle_tokens(words).orderBy("i").collect()
    ]


def test_pack_lines_breaks_before_i_mod_width_1(spark):
    toks = spark.createDataFrame([(1, i, w) for i, w in enumerate("abcdef")], "run_id bigint, i bigint, word string")
    widths = spark.createDataFrame([(1, 2)], "run_id bigint, line_width int")
    got = sorted((r["line_no"], r["text"], r["n_tokens"]) for r in synth.pack_lines(toks, widths).collect())
    assert got == [(1, "a ", 1), (2, "b c ", 2), (3, "d e ", 2), (4, "f ", 1)]


def test_unseeded_runs_differ_between_jobs(spark):
    runs = _runs(spark, [(1, "s", 2, 20, 0, 10, None)])
    stems = _stems(spark, [("s", x, True) for x in ["ab", "cd", "ef", "gh", "ij"]])
    a = {r["word"]: r["cnt0"] for r in synth.assign_frequencies(runs, stems).collect()}
    b = {r["word"]: r["cnt0"] for r in synth.assign_frequencies(runs, stems).collect()}
    assert set(a) == set(b) and a != b


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def test_seeded_counts_match_md5_rule(spark, tables):
    con = duck_over_tables(tables)
    got = synthesis.assign_frequencies(spark, tables).join(
        spark.read.parquet(f"{tables}/gen_runs.parquet").where("seed IS NOT NULL AND run_id <> 101").select("run_id"),
        "run_id",
    )
    sql = synthesis.STEM_SEQUENCES_SQL + (
        ", vocab AS (SELECT DISTINCT run_id, word FROM seqs WHERE k = arity)\n"
        "SELECT v.run_id, v.word, (('0x' || substr(md5(r.seed::VARCHAR || ':' || v.word), 1, 8))::BIGINT "
        "% (r.max_freq + 1))::BIGINT AS cnt0 FROM vocab v JOIN gen_runs r USING (run_id) "
        "WHERE r.seed IS NOT NULL AND r.run_id <> 101"
    )
    assert_same(got.select("run_id", "word", "cnt0"), con, sql) > 1000


def test_report_and_closed_loop(spark, tables):
    report = {r["run_id"]: r for r in synthesis.generate_corpus(spark, tables).collect()}
    assert report[101]["status"] == "ok" and report[101]["n_lines"] == 1 + (report[101]["n_tokens"] - 1 + 99_999) // 100_000
    assert report[108]["status"] == "bad_width" and report[108]["n_tokens"] is None
    check = synthesis.generated_corpus_check(spark, tables).where("run_id IN (102, 103, 104, 111, 112)").collect()
    assert len(check) == 15 and all(r["matches"] for r in check)
    assert {r["n_tokens"] for r in check if r["run_id"] == 111} == {0}


def test_closed_loop_reports_what_does_not_match(spark, tables):
    # Stems with blanks and capitals, and stems that spell letters and marks.
    check = synthesis.generated_corpus_check(spark, tables).where("run_id IN (105, 106)").collect()
    assert {(r["run_id"], r["mode"]) for r in check if not r["matches"]} == {(run, mode) for run in (105, 106) for mode in synth.MODES}


def test_check_compares_counts_and_order(spark):
    def check(text, *answer):
        lines = spark.createDataFrame([(1, text)], "run_id bigint, text string")
        rows = spark.createDataFrame([(1, w, n) for w, n in answer], "run_id bigint, word string, cnt bigint")
        return {r["mode"]: r["matches"] for r in synth.check_corpus(lines, rows).collect()}

    assert check("a b a", ("a", 2), ("b", 1), ("c", 0)) == dict.fromkeys(synth.MODES, True)
    assert check("a b a", ("a", 2), ("b", 2)) == check("a b a", ("a", 2)) == check("a", ("a", 1), ("b", 1)) == dict.fromkeys(synth.MODES, False)
    assert check("A a", ("A", 1), ("a", 1)) == {"raw": True, "space": True, "normalized": False}
    # U+FF21 comes before U+20000 by code point, but after it by UTF-16 code unit.
    assert check("\uff41 \U00020000", ("\uff41", 1), ("\U00020000", 1)) == {"raw": False, "space": False, "normalized": True}
    assert check("\uff41 \uff41 \U00020000", ("\uff41", 2), ("\U00020000", 1)) == dict.fromkeys(synth.MODES, True)


def test_scaled_counts_equal_replayed_rounds(spark, tables):
    scaled = synthesis.scale_to_total(spark, tables).where("run_id IN (102, 104, 113)")
    replayed = scaled.where(synth.scale_count(F.col("cnt0"), F.col("rounds")) != F.col("cnt"))
    assert scaled.count() > 0 and replayed.count() == 0
    assert scaled.where("run_id = 102").select(F.max("rounds")).first()[0] == 8
