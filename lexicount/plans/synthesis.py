"""Synthetic corpora with known answers, one per requested run.

Reads the ``gen_runs`` (requested runs) and ``gen_stems`` (stem lists)
tables.  Each function returns one stage of the synthesiser so that every
stage can be inspected or checked on its own; ``generate_corpus_job`` runs
the whole job and writes each ok run's answer and corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import synth
from ..operators.sinks import check_output, write_lines
from ..sources.corpus import load_table

# Stem sequences of every run (a sequence repeats stems freely).
STEM_SEQUENCES_SQL = r"""
WITH RECURSIVE stems AS (
  SELECT DISTINCT list_name, stem FROM gen_stems WHERE active AND stem IS NOT NULL
), seqs(run_id, arity, k, word) AS (
  SELECT run_id, arity, 0, '' FROM gen_runs
  UNION ALL
  SELECT s.run_id, s.arity, s.k + 1, s.word || st.stem
  FROM seqs s JOIN gen_runs r ON r.run_id = s.run_id JOIN stems st ON st.list_name = r.list_name
  WHERE s.k < s.arity
)
"""

BUILD_VOCABULARY_SQL = STEM_SEQUENCES_SQL + "SELECT DISTINCT run_id, word FROM seqs WHERE k = arity"

VOCABULARY_COLLISIONS_SQL = STEM_SEQUENCES_SQL + (
    "SELECT run_id, word, count(*)::BIGINT AS n_ways FROM seqs WHERE k = arity "
    "GROUP BY run_id, word HAVING count(*) >= 2"
)


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, tables_dir, "gen_runs"), load_table(spark, tables_dir, "gen_stems")


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``run_id, word``: every distinct concatenation of ``arity`` stems."""
    runs, stems = _inputs(spark, tables_dir)
    return synth.build_vocabulary(runs, stems)


def vocabulary_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``run_id, word, n_ways``: words spelled by more than one stem sequence."""
    runs, stems = _inputs(spark, tables_dir)
    return synth.vocabulary_collisions(runs, stems)


def assign_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``run_id, word, cnt0``: random initial counts, repeatable for a seed."""
    runs, stems = _inputs(spark, tables_dir)
    return synth.assign_frequencies(runs, stems).select("run_id", "word", "cnt0")


def _scaled(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    runs, stems = _inputs(spark, tables_dir)
    return synth.scaled_counts(runs, stems)


def scale_to_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``run_id, word, cnt0, rounds, cnt`` for every run that does not fail."""
    words, _ = _scaled(spark, tables_dir)
    return words.select("run_id", "word", "cnt0", "rounds", "cnt")


def answer_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``run_id, word, cnt, pos``: the exact word-count answer of each corpus."""
    words, _ = _scaled(spark, tables_dir)
    return synth.answer_key(words)


def expand_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``run_id, word, occ``: one row per word occurrence."""
    words, _ = _scaled(spark, tables_dir)
    return synth.expand_tokens(words)


def shuffle_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``run_id, i, word``: the occurrences in random order, numbered from 0."""
    words, _ = _scaled(spark, tables_dir)
    return synth.shuffle_tokens(words)


def generated_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``run_id, line_no, text, n_tokens``: the synthetic corpus as text lines."""
    runs, stems = _inputs(spark, tables_dir)
    words, _ = synth.scaled_counts(runs, stems)
    return synth.pack_lines(synth.shuffle_tokens(words), runs)


def run_report(outcomes: DataFrame) -> DataFrame:
    """``run_id, status, rounds, n_words, n_tokens, n_lines`` from run outcomes."""
    ok = F.col("status") == "ok"
    lines = synth.n_lines(F.col("n_tokens"), F.col("line_width").cast("bigint"))
    return outcomes.select(
        "run_id", "status", "rounds", "n_words", "n_tokens", F.when(ok, lines).cast("bigint").alias("n_lines")
    )


def generate_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested run: ``run_id, status, rounds, n_words, n_tokens, n_lines``.

    The outcome needs only the histogram of initial counts, so the report
    never expands or shuffles a corpus."""
    runs, stems = _inputs(spark, tables_dir)
    counted = synth.assign_frequencies(runs, stems)
    return run_report(synth.run_outcomes(synth.initial_histogram(counted), runs.select(*synth.RUN_COLUMNS)))


def generated_corpus_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``run_id, mode, n_words, n_tokens, matches``: each corpus counted with
    the three tokenisers and compared with its answer key.  A run that succeeds
    without any token has zeros and matches."""
    runs, stems = _inputs(spark, tables_dir)
    words, outcomes = synth.scaled_counts(runs, stems)
    lines = synth.pack_lines(synth.shuffle_tokens(words), runs)
    found = synth.check_corpus(lines, words)
    modes = F.explode(F.array(*map(F.lit, synth.MODES))).alias("mode")
    wanted = outcomes.where("status = 'ok'").select("run_id", modes)
    return wanted.join(found, ["run_id", "mode"], "left").select(
        "run_id",
        "mode",
        F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce("matches", F.lit(True)).alias("matches"),
    )


def generate_corpus_job(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Run the synthesiser and write, for every ok run, its answer key to
    ``<output_dir>/answer/run_id=<id>/`` (word TAB count lines in rank order) and
    its corpus to ``<output_dir>/corpus/run_id=<id>/`` (text lines in order).
    Failed runs write nothing.  Returns the per-run report."""
    runs, stems = _inputs(spark, tables_dir)
    base = output_dir.rstrip("/")
    for folder in ("answer", "corpus"):
        check_output(f"{base}/{folder}", runs, stems)
    words, outcomes = synth.scaled_counts(runs, stems)
    answer = synth.answer_key(words)
    lines = synth.pack_lines(synth.shuffle_tokens(words), runs)
    write_lines(
        answer.select("run_id", "pos", F.concat_ws("\t", "word", F.col("cnt").cast("string")).alias("line")),
        f"{base}/answer",
        order_col="pos",
        group_col="run_id",
    )
    write_lines(
        lines.select("run_id", F.col("line_no").alias("pos"), F.col("text").alias("line")),
        f"{base}/corpus",
        order_col="pos",
        group_col="run_id",
    )
    return run_report(outcomes)
