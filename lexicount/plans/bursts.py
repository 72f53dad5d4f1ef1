"""Bursts: runs of hours in which a word was unusually frequent in newly arrived text.

Each hour is either calm, with the word at its usual share of all tokens, or bursting, with twice
that share. The likeliest sequence of such hours is found per word, where
each start of a burst costs ``ln(hours)``, so chance peaks don't count.

Between two hours that have the word, only the number of other tokens matters. A word is
therefore solved from the hours in which it occurs, and most words not at
all: one with up to ``log2(hours)`` occurrences can't pay for a start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.aggregate import corpus_word_counts
from ..operators.joins import bounded_broadcast
from ..session import checkpoint_root
from ..sources.corpus import read_corpus_lines
from ..streaming.hourly import hour_of


def find_bursts(cnts: Sequence[int], tokens: Sequence[int], before: Sequence[int], share: float, start_cost: float) -> list[tuple[int, int, float]]:
    """``first, last, score`` of each burst of one word, as places in the given lists.

    The lists hold, for each hour with the word in order of time: its occurrences,
    all tokens of the hour, and all tokens before it. ``share`` is below 0.5.
    """
    other = math.log1p(-share / (1 - share))  # what a token that isn't the word adds to a burst's score
    # How much better it is to be in a burst than not at the end of each hour, and whether that burst began earlier.
    lead, went_on = [], []
    for i, cnt in enumerate(cnts):
        kept = min(lead[-1], 0.0) + other * (before[i] - before[i - 1] - tokens[i - 1]) if i else -math.inf
        went_on.append(kept > -start_cost)
        lead.append(max(kept, -start_cost) + cnt * math.log(2) + other * (tokens[i] - cnt))

    bursts = []
    last = len(cnts) - 1
    while last >= 0:
        first = last
        if lead[last] > 0:
            while went_on[first]:
                first -= 1
            cnt = sum(cnts[first : last + 1])
            bursts.append((first, last, cnt * math.log(2) + other * (before[last] + tokens[last] - before[first] - cnt)))
        last = first - 1
    return bursts[::-1]


def _burst_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for r in batch.itertuples():
            for first, last, score in find_bursts(r.cnts.tolist(), r.tokens.tolist(), r.before.tolist(), r.share, r.start_cost):
                rows.append((r.word, r.hours[first], r.hours[last], r.cnts[first : last + 1].sum(), score))
        yield pd.DataFrame(rows, columns=["word", "first_us", "last_us", "cnt", "score"])


def bursts(counts: DataFrame) -> DataFrame:
    """``word, first_hour, last_hour, cnt, score`` from the counts ``hour, word, cnt``.

    ``score`` is the logarithm of how much likelier the burst's hours are as a burst
    than as calm ones. Hours without any tokens don't interrupt a burst.
    """
    checkpoint_root(counts.sparkSession)
    counts = counts.checkpoint()
    # One row for each hour, however large the corpus.
    hours = counts.groupBy("hour").agg(F.sum("cnt").alias("tokens"))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))).checkpoint()
    n_hours, total = hours.agg(F.count("*"), F.sum("tokens")).first()
    start_cost = math.log(max(n_hours, 1))
    side, _ = bounded_broadcast(hours)

    found = F.sort_array(F.collect_list(F.struct(F.unix_micros("hour").alias("us"), "cnt", "tokens", "before"))).alias("h")
    words = counts.join(side, "hour").groupBy("word").agg(F.sum("cnt").alias("all"), found)
    words = words.where((F.col("all") * math.log(2) > start_cost) & (F.col("all") * 2 < F.lit(total or 0)))
    share = F.col("all") / F.lit(total or 1)
    lists = words.select(
        "word", share.alias("share"), F.lit(start_cost).alias("start_cost"), F.col("h.us").alias("hours"),
        F.col("h.cnt").alias("cnts"), F.col("h.tokens").alias("tokens"), F.col("h.before").alias("before"),
    )
    solved = lists.mapInPandas(_burst_batches, "word string, first_us bigint, last_us bigint, cnt bigint, score double")
    return solved.select("word", F.timestamp_micros("first_us").alias("first_hour"), F.timestamp_micros("last_us").alias("last_hour"), "cnt", "score")


def word_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of the corpus's normalised words, by the hour in which their lines arrived."""
    lines = read_corpus_lines(spark, tables_dir, keep=["arrived_at"])
    return bursts(corpus_word_counts(lines.withColumn("hour", hour_of(F.col("arrived_at"))), "normalized", keep=["hour"]))
