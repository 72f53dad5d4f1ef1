"""Writing jobs: ranked files, per-bucket folders, per-request outputs, synthetic corpora."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from lexicount.plans import count_jobs, file_jobs, synthesis
from lexicount.plans import corpus_counts as cc
from lexicount.sources.corpus import load_table
from lexicount.sources.text_files import read_text_files


def _text(folder):
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    return "".join(open(p, encoding="utf-8").read() for p in parts)


def test_table_job_writes_word_count_in_rank_order(spark, sf001, scratch):
    out = os.path.join(scratch, "wc")
    file_jobs.count_line_table(spark, sf001, out, "raw")
    expected = "".join(f"{r['word']}\t{r['cnt']}\n" for r in cc.word_count(spark, sf001).orderBy("pos").collect())
    assert _text(out) == expected
    out_space = os.path.join(scratch, "space")
    file_jobs.count_line_table(spark, sf001, out_space, "space")
    assert len(glob.glob(os.path.join(out_space, "part-*"))) == 1


def test_bucket_and_count_sorted_outputs(spark, sf001, scratch):
    out = os.path.join(scratch, "buckets")
    file_jobs.write_secondary_sort(spark, sf001, out, 16)
    rows = cc.secondary_sort_buckets(spark, sf001).collect()
    for b in {r["bucket"] for r in rows}:
        mine = sorted((r for r in rows if r["bucket"] == b), key=lambda r: r["pos"])
        assert _text(os.path.join(out, f"bucket={b}")) == "".join(f"{r['word']}\t{r['cnt']}\n" for r in mine)
    out2 = os.path.join(scratch, "bycount")
    file_jobs.write_count_sorted(spark, sf001, out2)
    counts = [int(line.split("\t", 1)[0]) for line in _text(out2).split("\n")[:-1]]
    assert counts == sorted(counts, reverse=True)


def test_merged_counts_file(spark, sf001, scratch):
    out = os.path.join(scratch, "merged")
    file_jobs.write_merged_counts(spark, sf001, out)
    lines = [r["line"] for r in __import__("lexicount.plans.count_merge", fromlist=["x"]).ranked_counts_tsv(spark, sf001).orderBy("pos").collect()]
    assert _text(out) == "".join(line + "\n" for line in lines)


def test_requests_write_only_accepted_outputs(spark, sf001, scratch):
    lines = load_table(spark, sf001, "text_lines")
    root = lines.select("path").first()["path"].rsplit("/", 1)[0]
    when = dt.datetime(2026, 3, 1)
    reqs = spark.createDataFrame(
        [
            (1, "raw", root + "/", os.path.join(scratch, "r1"), when),
            (2, "Raw", root, os.path.join(scratch, "r2"), when),
            (3, "space", root, root, when),
            (4, "normalized", root + "/nothing-here", os.path.join(scratch, "r4"), when),
        ],
        "request_id bigint, mode string, input_path string, output_path string, submitted_at timestamp",
    )
    verdicts = {r["request_id"]: (r["status"], r["reason"]) for r in count_jobs.run_job_requests(reqs, lines).collect()}
    assert verdicts == {
        1: ("accepted", None), 2: ("rejected", "bad_mode"),
        3: ("rejected", "output_contains_input"), 4: ("rejected", "missing_input"),
    }
    assert os.path.exists(os.path.join(scratch, "r1", "_SUCCESS"))
    assert not os.path.exists(os.path.join(scratch, "r2")) and not os.path.exists(os.path.join(scratch, "r4"))


def test_requests_that_would_overwrite_an_input_run_nothing(spark, sf001, scratch):
    tables = os.path.join(scratch, "tables")
    line = (1, "hdfs://nn/a/x.txt", 1, "b a")
    spark.createDataFrame([line, (2, f"{scratch}/in/y.txt", 1, "c")], "line_id bigint, path string, line_no bigint, text string").write.parquet(tables)
    lines, when = spark.read.parquet(tables), dt.datetime(2026, 3, 1)
    for first, second in ((f"{scratch}/out", tables), (f"{scratch}/out", scratch), ("hdfs://nn:9000/a", f"{scratch}/out")):
        requests = spark.createDataFrame(
            [(1, "raw", f"{scratch}/in", first, when), (2, "raw", "hdfs://nn/a/x.txt", second, when)],
            "request_id bigint, mode string, input_path string, output_path string, submitted_at timestamp",
        )
        with pytest.raises(ValueError, match="equals or contains"):
            count_jobs.run_job_requests(requests, lines)
        assert not os.path.exists(f"{scratch}/out") and spark.read.parquet(tables).count() == 2


def test_generating_above_the_tables_keeps_them(spark, data_root, scratch):
    for name in ("gen_runs", "gen_stems"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/corpus/{name}.parquet")
    with pytest.raises(ValueError, match="equals or contains"):
        synthesis.generate_corpus_job(spark, f"{scratch}/corpus", scratch)
    assert spark.read.parquet(f"{scratch}/corpus/gen_runs.parquet").count() == 13


def test_generated_corpus_files_count_to_their_answer(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "gen")
    report = {r["run_id"]: r for r in synthesis.generate_corpus_job(spark, tables, out).collect()}
    run = 104
    corpus = read_text_files(spark, os.path.join(out, "corpus", f"run_id={run}"))
    assert corpus.count() == report[run]["n_lines"]
    ranked = cc.ranked_word_counts(corpus, "raw")
    written = _text(os.path.join(out, "answer", f"run_id={run}"))
    assert written == "".join(f"{r['word']}\t{r['cnt']}\n" for r in ranked.orderBy("pos").collect())
    assert not os.path.exists(os.path.join(out, "answer", "run_id=108"))
