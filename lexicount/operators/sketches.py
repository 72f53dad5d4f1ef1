"""Frequent words from sketches: small summaries of files that can be stored and merged.

A sketch counts the words of one file in bounded memory. Merged sketches say
which words are frequent in all of their files together, so a growing corpus is
read once, file by file, and no vocabulary is ever shuffled. The estimate of a
word is never below its true count, and above it by a share of ``3.5 / m`` of all
tokens at most, where ``m`` is the least power of two with ``0.75 m >= TRACKED_WORDS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokenize import words

TRACKED_WORDS = 90_000  # estimates are right to 0.003 % of all tokens

# Sketches are merged in this many groups first, so that no task gets those of all files.
MERGED_FIRST = 256


def file_sketches(lines: DataFrame, mode: str = "raw", tracked: int = TRACKED_WORDS) -> DataFrame:
    """``path, n_tokens, sketch``: one row per file with tokens.

    Rows may be written to a table and read back at any time; those of different
    files can be taken together. A file that has grown needs a new sketch.
    """
    tokens = words(lines, mode, keep=["path"])
    return tokens.groupBy("path").agg(F.count("*").alias("n_tokens"), F.expr(f"approx_top_k_accumulate(word, {int(tracked)})").alias("sketch"))


def frequent_words(sketches: DataFrame, share: float, tracked: int = TRACKED_WORDS) -> DataFrame:
    """``word, est_cnt``: every word that makes up at least ``share`` of all tokens in the sketched files.

    A word with a little less may be there too, within the error of the
    estimates. ``sketches`` must have been made with ``tracked``.
    """
    if not 2 / tracked <= share <= 1:
        raise ValueError(f"share must lie between {2 / tracked} and 1")
    merge = F.expr(f"approx_top_k_combine(sketch, {int(tracked)})").alias("sketch")
    parts = sketches.groupBy(F.pmod(F.xxhash64("path"), F.lit(MERGED_FIRST))).agg(F.sum("n_tokens").alias("n_tokens"), merge)
    merged = parts.groupBy(F.lit("all")).agg(F.sum("n_tokens").alias("n_tokens"), merge)  # a group, as nothing can't be merged
    # At most 1 / share words can be as frequent as that; twice as many leave room for errors.
    found = merged.select("n_tokens", F.expr(f"inline(approx_top_k_estimate(sketch, {int(2 / share)}))").alias("word", "est_cnt"))
    return found.where(F.col("est_cnt") >= F.lit(share) * F.col("n_tokens")).select("word", "est_cnt")
