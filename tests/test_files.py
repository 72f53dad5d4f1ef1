"""Text files in, word-tab-count files out, and the output-path guard."""

from __future__ import annotations

import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F

from lexicount.operators.sinks import check_output_path, write_counts
from lexicount.plans.file_jobs import count_text_files, merge_count_files, update_count_files
from lexicount.sources.text_files import read_text_files


def _write(folder, name, data: bytes):
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(data)


def _read_parts(folder):
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    return parts, "".join(open(p, encoding="utf-8").read() for p in parts)


def test_read_text_files(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _write(src, "a.txt", b"\xef\xbb\xbfa b\r\nc\rd\ne")
    _write(src, "_x", b"hidden\n")
    _write(src, ".y", b"hidden\n")
    _write(src, "empty.txt", b"")
    _write(src, "bad.txt", b"a\xff a\xfe\n")
    with gzip.open(os.path.join(src, "z.gz"), "wb") as fh:
        fh.write(b"gz one\ngz two\n")
    rows = read_text_files(spark, src).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r["path"]), []).append((r["line_no"], r["text"]))
    assert sorted(by_file) == ["a.txt", "bad.txt", "z.gz"]
    assert sorted(by_file["a.txt"]) == [(1, "a b"), (2, "c"), (3, "d"), (4, "e")]
    assert sorted(by_file["z.gz"]) == [(1, "gz one"), (2, "gz two")]
    assert by_file["bad.txt"] == [(1, "a\ufffd a\ufffd")]


def test_line_numbers_span_splits(spark, scratch):
    src = os.path.join(scratch, "big")
    os.makedirs(src)
    text = "".join(f"line {i}\n" for i in range(1, 20001))
    _write(src, "big.txt", text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        rows = read_text_files(spark, src)
        assert rows.rdd.getNumPartitions() > 1
        got = rows.where(F.concat(F.lit("line "), F.col("line_no").cast("string")) != F.col("text")).count()
        assert got == 0 and rows.count() == 20000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_word_count_job_writes_ranked_tsv(spark, scratch):
    src = os.path.join(scratch, "corpus")
    os.makedirs(src)
    # Made-up text, with a quoted word that must stay unescaped.
    _write(src, "c.txt", b'"q" b a\nb a a\n')
    out = os.path.join(scratch, "out")
    count_text_files(spark, src, out, mode="raw")
    _, text = _read_parts(out)
    assert text == 'a\t3\nb\t2\n"q"\t1\n'
    count_text_files(spark, src, out, mode="space")
    parts, text = _read_parts(out)
    assert len(parts) == 1 and text == 'a\t3\nb\t2\n"q"\t1\n'


def test_part_files_read_in_name_order(spark, scratch):
    rows = [(f"w{i:05d}", 1000 - i // 10, i + 1) for i in range(5000)]
    ranked = spark.createDataFrame(rows, "word string, cnt bigint, pos bigint")
    out = os.path.join(scratch, "ranked")
    write_counts(ranked, out)
    parts, text = _read_parts(out)
    assert len(parts) > 1
    assert text == "".join(f"{w}\t{c}\n" for w, c, _ in rows)


@pytest.mark.parametrize(
    "src,dst",
    [("/data/in", "/data/in"), ("/data/in/", "/data/in"), ("/data/in/a.txt", "/data"), ("hdfs://h/x/y", "hdfs://h/x/")],
)
def test_output_must_not_contain_input(src, dst):
    with pytest.raises(ValueError):
        check_output_path(src, dst)


def test_output_inside_input_is_allowed():
    check_output_path("/data/in", "/data/in/out")
    check_output_path("/data/in", "/data/input")


def test_job_refuses_before_deleting(spark, scratch):
    src = os.path.join(scratch, "keep")
    os.makedirs(src)
    _write(src, "k.txt", b"still here\n")
    with pytest.raises(ValueError):
        count_text_files(spark, src, scratch)
    assert os.path.exists(os.path.join(src, "k.txt"))


@pytest.mark.parametrize(
    ("source", "target"),
    [
        ("/data/*/a", "/data/x"),
        ("/data/{x,y/z}/a", "/data/y"),
        ("hdfs://nn/x", "hdfs://nn:8020/x/"),
        ("hdfs://nn:8020/a/b", "hdfs://nn/a"),
        ("file:///data/in/part", "/data/in"),
    ],
)
def test_output_that_may_hold_the_input_is_refused(spark, source, target):
    with pytest.raises(ValueError, match="equals or contains"):
        check_output_path(source, target)


def test_no_job_deletes_the_files_it_reads(spark, scratch):
    for run in ("run1", "_run2"):
        os.makedirs(f"{scratch}/{run}/text")
        _write(f"{scratch}/{run}/text", "a b.txt", b"still here\n")
    os.symlink(f"{scratch}/run1", f"{scratch}/link")
    os.makedirs(f"{scratch}/linked")
    os.symlink(f"{scratch}/run1/text/a b.txt", f"{scratch}/linked/x.txt")
    for source, target in (
        (f"{scratch}/[^_]*/text", f"{scratch}/run1"),
        (f"{scratch}/{{run1,none}}/*", f"{scratch}/run1/text"),
        (f"{scratch}/link/text", f"{scratch}/run1"),
        (f"{scratch}/run1/text", f"{scratch}/link"),
        (f"{scratch}/linked", f"{scratch}/run1/text"),
        (f"{scratch}/run1/../run1/text", f"{scratch}/_run2/../run1/"),
    ):
        with pytest.raises(ValueError, match="equals or contains"):
            count_text_files(spark, source, target)
        assert open(f"{scratch}/run1/text/a b.txt", "rb").read() == b"still here\n"
    count_text_files(spark, f"{scratch}/[^_]*/text", f"{scratch}/_run2")
    assert _read_parts(f"{scratch}/_run2")[1] == "here\t2\nstill\t2\n"  # once more by the link


def test_merge_onto_its_own_tables_keeps_them(spark, scratch):
    from lexicount.plans.file_jobs import write_merged_counts

    spark.range(3).write.parquet(f"{scratch}/count_lines.parquet")
    with pytest.raises(ValueError, match="equals or contains"):
        write_merged_counts(spark, scratch, scratch)
    assert spark.read.parquet(f"{scratch}/count_lines.parquet").count() == 3


def test_counting_files_moves_no_text(spark, scratch):
    _write(scratch, "a.txt", b"a b\n")
    plan = read_text_files(spark, scratch, numbered=False)._jdf.queryExecution().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_written_counts_update_and_merge(spark, scratch):
    for folder, text in (("old", b"b a\na \"q\"\n"), ("new", b"c a\n\nb b b\n")):
        os.makedirs(os.path.join(scratch, folder))
        _write(os.path.join(scratch, folder), "t.txt", text)
    old, new, first, second, both = (os.path.join(scratch, n) for n in ("old", "new", "first", "second", "both"))
    count_text_files(spark, old, first)
    update_count_files(spark, first, new, second)
    assert _read_parts(second)[1] == 'b\t4\na\t3\n"q"\t1\nc\t1\n'
    merge_count_files(spark, f"{scratch}/{{first,second}}", both)
    assert _read_parts(both)[1] == 'a\t5\nb\t5\n"q"\t2\nc\t1\n'
    # A file with one broken line gives nothing at all.
    _write(first, "part-broken", b"x\t1\ny\tmany\n")
    merge_count_files(spark, first, both)
    assert _read_parts(both)[1] == 'a\t2\n"q"\t1\nb\t1\n'
    for source in (first, new):
        with pytest.raises(ValueError, match="equals or contains"):
            update_count_files(spark, first, new, source)
