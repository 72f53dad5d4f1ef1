"""Path-to-path jobs: read corpus text, count, rank and write the result.

These are the command-line shaped jobs: an input path and an output path.
Every job checks that no file it reads lies at or below the output before
anything is deleted, replaces an existing output folder, and raises (never
exits normally) when a step fails.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import order_by_count, secondary_sort
from ..operators.sinks import check_output, ranked_lines, write_counts, write_lines
from ..sources.corpus import load_table, read_corpus_lines
from ..sources.count_files import accepted_pairs, merge_pairs, read_count_folder
from ..sources.text_files import read_text_files
from ..operators.aggregate import corpus_word_counts
from .corpus_counts import ranked_word_counts
from .corpus_reports import ranked_pairs
from .count_merge import merge_shard_counts, updated_counts
from .count_merge import ranked_lines as ranked_total_lines


def count_text_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    mode: str = "raw",
    single_file: bool | None = None,
    recursive: bool = False,
) -> None:
    """Count the words of the text files at ``input_path`` and write ranked
    ``word<TAB>count`` lines to ``output_path``.  Space-mode output is one
    part file unless ``single_file`` says otherwise."""
    lines = read_text_files(spark, input_path, recursive=recursive, numbered=False)
    check_output(output_path, lines, input_paths=[input_path])
    one_file = (mode == "space") if single_file is None else single_file
    write_counts(ranked_word_counts(lines, mode), output_path, single_file=one_file)


def count_line_table(spark: SparkSession, tables_dir: str, output_path: str, mode: str = "raw") -> None:
    """Count the ``text_lines`` table of ``tables_dir`` and write ranked lines."""
    check_output(output_path, load_table(spark, tables_dir, "text_lines"))
    ranked = ranked_word_counts(read_corpus_lines(spark, tables_dir), mode)
    write_counts(ranked, output_path, single_file=(mode == "space"))


def write_count_sorted(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write ``count<TAB>word`` lines of raw-token counts, counts descending."""
    check_output(output_path, load_table(spark, tables_dir, "text_lines"))
    ordered = order_by_count(corpus_word_counts(read_corpus_lines(spark, tables_dir), "raw"))
    write_lines(ranked_lines(ordered, first="cnt", second="word"), output_path)


def write_secondary_sort(spark: SparkSession, tables_dir: str, output_path: str, n_buckets: int = 16) -> None:
    """Write normalised counts as one folder per bucket (``bucket=<b>``),
    rows ``word<TAB>count`` in the bucket's order."""
    check_output(output_path, load_table(spark, tables_dir, "text_lines"))
    counts = corpus_word_counts(read_corpus_lines(spark, tables_dir), "normalized")
    buckets = secondary_sort(counts, n_buckets, "utf8")
    lines = buckets.select("bucket", "pos", F.concat_ws("\t", "word", F.col("cnt").cast("string")).alias("line"))
    write_lines(lines, output_path, group_col="bucket")


def write_merged_counts(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Merge the accepted count files and write ranked ``word<TAB>total`` lines."""
    check_output(output_path, load_table(spark, tables_dir, "count_lines"))
    totals = merge_shard_counts(spark, tables_dir).select("word", "cnt")
    write_lines(ranked_total_lines(totals), output_path)


def merge_count_files(spark: SparkSession, counts_path: str, output_path: str, recursive: bool = False) -> None:
    """Merge the count files at ``counts_path``, such as the output folders of
    earlier jobs, and write ranked ``word<TAB>total`` lines."""
    counts = read_count_folder(spark, counts_path, recursive)
    check_output(output_path, counts, input_paths=[counts_path])
    totals = merge_pairs(accepted_pairs(counts))
    write_lines(ranked_total_lines(totals), output_path)


def update_count_files(spark: SparkSession, counts_path: str, text_path: str, output_path: str) -> None:
    """Add the words of the text files at ``text_path`` to the counts that an
    earlier job left at ``counts_path``. The ranked lines at ``output_path`` can
    serve as the earlier counts of a next run."""
    counts, lines = read_count_folder(spark, counts_path), read_text_files(spark, text_path, numbered=False)
    check_output(output_path, counts, lines, input_paths=[counts_path, text_path])
    write_counts(updated_counts(accepted_pairs(counts), lines), output_path)


def write_pair_counts(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write ranked ``first second<TAB>count`` lines of the corpus's two-word phrases."""
    check_output(output_path, load_table(spark, tables_dir, "text_lines"))
    pairs = ranked_pairs(read_corpus_lines(spark, tables_dir))
    write_counts(pairs.withColumn("word", F.concat_ws(" ", "first_word", "second_word")), output_path)
