"""Word-count files: lines of alternating word and integer tokens.

Count files are the output of earlier count jobs (``word<TAB>count`` lines,
possibly several pairs per line).  A file is accepted only when every one of
its lines parses, so a half-broken shard never enters a merge.  Parsing and
validation are built-in array expressions; the only shuffles are the copy
check on ``entry_id`` and the small per-file verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import raw_tokens
from ..operators.dedupe import distinct_by_key
from ..operators.joins import filter_by_keys
from .corpus import load_table, spread, visible_rows
from .text_files import read_text_files

# A count token: optional sign, then ASCII digits (range checked separately).
_INTEGER_TOKEN = r"^[+-]?[0-9]+$"


def _word_tokens(tokens: Column) -> Column:
    return F.filter(tokens, lambda _, i: i % 2 == 0)


def _count_tokens(tokens: Column) -> Column:
    return F.filter(tokens, lambda _, i: i % 2 == 1)


def _bad_count(token: Column) -> Column:
    return ~token.rlike(_INTEGER_TOKEN) | token.try_cast("bigint").isNull()


def classify_lines(rows: DataFrame) -> DataFrame:
    """Tokenise count lines and classify each one:
    ``path, line_no, [written_at,] tokens, malformed``.

    A line is malformed when it has an odd number of tokens or a count that
    is not an optional sign and ASCII digits within signed 64 bits.
    """
    toks = raw_tokens("text")
    malformed = (F.size(toks) % 2 == 1) | F.exists(_count_tokens(toks), _bad_count)
    extra = ["written_at"] if "written_at" in rows.columns else []
    return rows.select("path", "line_no", *extra, toks.alias("tokens"), malformed.alias("malformed"))


def parse_count_lines(count_lines: DataFrame, key: str = "entry_id") -> DataFrame:
    """Visible count lines, once per ``key``, tokenised and classified."""
    cols = ["entry_id", "path", "line_no", "text"]
    if "written_at" in count_lines.columns:
        cols.append("written_at")
    once = distinct_by_key(visible_rows(count_lines.select(*cols)), key)
    return classify_lines(spread(once, scan=count_lines))


def read_count_folder(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Classified lines of the count files at ``path``, such as a count job's output folder."""
    return classify_lines(read_text_files(spark, path, recursive=recursive))


def rejected_files(parsed: DataFrame) -> DataFrame:
    """``path, bad_lines, first_bad_line`` for every file with a malformed line."""
    bad = parsed.where("malformed").select("path", "line_no").distinct()
    return bad.groupBy("path").agg(
        F.count(F.lit(1)).alias("bad_lines"), F.min("line_no").alias("first_bad_line")
    )


def accepted_pairs(parsed: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """``path, line_no, pair_no, word, cnt`` for every pair of an accepted file.

    Rejected paths are removed with a size-checked broadcast anti join, so
    the pairs of good files are never shuffled for it.
    """
    rejected = rejected if rejected is not None else rejected_files(parsed)
    good = filter_by_keys(parsed, rejected.select("path"), ["path"], keep=False)
    extra = ["written_at"] if "written_at" in parsed.columns else []
    pairs = good.select(
        "path",
        "line_no",
        *extra,
        F.posexplode(F.arrays_zip(_word_tokens(F.col("tokens")), _count_tokens(F.col("tokens")))).alias(
            "k", "pair"
        ),
    )
    return pairs.select(
        "path",
        "line_no",
        (F.col("k") + 1).cast("bigint").alias("pair_no"),
        F.col("pair").getItem("0").alias("word"),
        F.col("pair").getItem("1").cast("bigint").alias("cnt"),
        *extra,
    )


def merge_pairs(pairs: DataFrame) -> DataFrame:
    """``word, cnt, n_files``: totals per word over accepted pairs.

    Pairs are first summed per (path, word), so the per-word step sees at
    most one row per file and n_files is a plain count -- no distinct
    aggregate, and a word present in every file is combined map-side.
    """
    per_file = pairs.groupBy("path", "word").agg(F.sum("cnt").alias("cnt"))
    return per_file.groupBy("word").agg(
        F.sum("cnt").cast("bigint").alias("cnt"), F.count(F.lit(1)).alias("n_files")
    )


def read_count_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of every accepted file of the ``count_lines`` table."""
    parsed = parse_count_lines(load_table(spark, tables_dir, "count_lines"))
    return accepted_pairs(parsed).drop("written_at")


def rejected_count_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine list of count files holding malformed lines."""
    return rejected_files(parse_count_lines(load_table(spark, tables_dir, "count_lines")))
