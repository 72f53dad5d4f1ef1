"""Counting operators: word counts, merges, totals and frequency tables.

Every count is a ``groupBy`` with built-in aggregates, so Spark combines
partial counts map-side before shuffling (the combiner of a MapReduce job)
and only one (word, partial count) row per word and task crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import MODES, normalize_token, tokens_for_mode
from .tokenize import words, words_all_modes


def count_words(tokens: DataFrame, group_cols: Sequence[str] = (), word_col: str = "word") -> DataFrame:
    """Exact occurrences per distinct word: ``*group_cols, word, cnt``."""
    return tokens.groupBy(*group_cols, F.col(word_col).alias("word")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def normalize_counts(raw_counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Fold raw-token counts into normalised-token counts.

    A normalised token depends only on its raw token, so cleaning each
    distinct raw word once and summing is the same as cleaning every
    occurrence -- and runs the regex over the vocabulary, not the corpus.
    """
    folded = raw_counts.select(*group_cols, normalize_token("word").alias("word"), "cnt").where(
        F.col("word") != ""
    )
    return folded.groupBy(*group_cols, "word").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def corpus_word_counts(lines: DataFrame, mode: str = "raw", keep: Sequence[str] = ()) -> DataFrame:
    """Word counts of a corpus under one tokeniser: ``*keep, word, cnt``.

    Normalised counts are raw counts folded by ``normalize_counts``.
    """
    if mode == "normalized":
        return normalize_counts(count_words(words(lines, "raw", keep=keep), keep), keep)
    return count_words(words(lines, mode, keep=keep), keep)


def counts_all_modes(lines: DataFrame, modes: Sequence[str] = MODES, keep: Sequence[str] = ()) -> DataFrame:
    """``*keep, mode, word, cnt`` for several tokenisers from a single scan.

    The text is split once per delimiter set. Each distinct token then gives
    its raw, space and normalised rows, so the cleanup regex runs over the
    vocabulary only, and a second, small aggregation folds them."""
    source = {m: "raw" if m == "normalized" else m for m in modes}
    split_modes = sorted(set(source.values()))
    if len(split_modes) > 1:
        # Most lines have no character that only one delimiter set splits at, and are split once for both.
        one, other = (F.struct(F.lit(m).alias("mode"), tokens_for_mode("text", m).alias("tokens")) for m in split_modes)
        both = F.struct(F.lit("both").alias("mode"), tokens_for_mode("text", "raw").alias("tokens"))
        split = F.when(F.col("text").rlike(r"[\t\f]"), F.array(one, other)).otherwise(F.array(both))
        tokens = lines.select(*keep, F.inline(split)).select(*keep, "mode", F.explode("tokens").alias("word"))
    else:
        tokens = words_all_modes(lines, split_modes, keep=keep)
    per_token = tokens.groupBy(*keep, "word").agg(*[F.count_if(F.col("mode").isin(m, "both")).alias(m) for m in split_modes])
    rows = [
        F.struct(
            F.lit(mode).alias("mode"),
            (normalize_token("word") if mode == "normalized" else F.col("word")).alias("word"),
            F.col(counted).alias("cnt"),
        )
        for mode, counted in source.items()
    ]
    found = per_token.select(*keep, F.inline(F.array(*rows))).where((F.col("cnt") > 0) & (F.col("word") != ""))
    return found.groupBy(*keep, "mode", "word").agg(F.sum("cnt").alias("cnt"))


def merge_counts(*counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum partial counts per word, e.g. from corpus shards: ``word, cnt``."""
    if not counts:
        raise ValueError("merge_counts needs at least one input")
    stacked = counts[0].select(*group_cols, "word", "cnt")
    for c in counts[1:]:
        stacked = stacked.unionByName(c.select(*group_cols, "word", "cnt"))
    return stacked.groupBy(*group_cols, "word").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def corpus_totals(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Vocabulary size and token total: ``*group_cols, n_words, n_tokens``.

    Words with a zero count still count towards the vocabulary.  Without
    groups an empty input gives one row of zeros, not NULLs.
    """
    return counts.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_words"),
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("n_tokens"),
    )


def frequency_of_frequencies(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """How many distinct words occur exactly ``cnt`` times: ``*group_cols, cnt, n_words``."""
    return counts.groupBy(*group_cols, "cnt").agg(F.count(F.lit(1)).alias("n_words"))
