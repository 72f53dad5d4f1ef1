"""Key words by their links: PageRank over the network of neighbouring words.

Two different words are linked once, however often they stand next to each other. A word
ranks high if many words that are linked to little else are linked to it.

A corpus has far more links than words. So links name words by 64-bit ids, are dealt out and stored
once, by word, and stay where they are: in each step only the scores move.

Words without links share one score, which follows from their number, so
only linked words are iterated. The steps end when no score changes by more than ``tolerance`` times the
least possible score: then each score is right to within that share of itself.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregate import corpus_word_counts
from ..operators.ids import distinct_seed, text_id
from ..operators.joins import broadcast_within
from ..session import checkpoint_root
from ..sources.corpus import read_corpus_lines
from .corpus_reports import neighbouring_words

DAMPING = 0.85

# Scores are broadcast as rows of two numbers, some 80 bytes each in memory.
MAX_BROADCAST_SCORES = 8_000_000


def neighbour_links(lines: DataFrame, seed: int = 0) -> DataFrame:
    """``id, linked``: the ids of each pair of different neighbouring words, once in either direction."""
    pairs = neighbouring_words(lines).select(text_id("first_word", seed).alias("a"), text_id("second_word", seed).alias("b"))
    pairs = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    either = [F.struct(F.col(a).alias("id"), F.col(b).alias("linked")) for a, b in ("ab", "ba")]
    return pairs.select(F.inline(F.array(*either)))


def _stored_by_word(links: DataFrame) -> DataFrame:
    """``links`` written to the checkpoint folder in the order of their words, so that each
    task reads all links of its words. Those of a very common word may fill many tasks."""
    folder = f"{checkpoint_root(links.sparkSession)}/word-links-{uuid4().hex}"
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links.repartitionByRange(parts, "id", "linked").sortWithinPartitions("id").write.parquet(folder)
    return links.sparkSession.read.schema(links.schema).parquet(folder)


def link_rank(words: DataFrame, links: DataFrame, tolerance: float = 0.0005, seed: int = 0) -> DataFrame:
    """``word, n_links, score`` for each ``word`` of ``words``, from ``links`` (``id, linked``, in both directions;
    ids by ``text_id`` with ``seed``).

    Each step is written to the checkpoint folder, so a lost executor repeats one step at most.
    """
    links = _stored_by_word(links)
    degrees = links.groupBy("id").agg(F.count("*").alias("n_links"))
    known = words.select("word", text_id("word", seed).alias("id")).join(degrees, "id", "left")
    known = known.withColumn("n_links", F.coalesce("n_links", F.lit(0).cast("bigint"))).checkpoint()
    n_words, n_alone, n_links = known.agg(F.count("*"), F.count_if(F.col("n_links") == 0), F.coalesce(F.sum("n_links"), F.lit(0))).first()
    # A word without links spreads its score over all words, so the sum of those scores is a geometric series.
    least = (1 - DAMPING) / (n_words - DAMPING * n_alone) if n_words else 0.0

    # Without damping, scores would be in proportion to the number of links: a good start.
    start = F.lit(least) + DAMPING * F.col("n_links") / F.lit(max(n_links, 1))
    scores = known.where("n_links > 0").select("id", "n_links", start.alias("score"), start.alias("next"), start.alias("previous"))
    change, weight = float("inf") if n_links else 0.0, 1.0
    while change > tolerance * least:
        shares = scores.select(F.col("id").alias("from"), (F.col("next") / F.col("n_links")).alias("share"))
        shares = broadcast_within(shares, n_words - n_alone, MAX_BROADCAST_SCORES)
        given = links.join(shares, F.col("linked") == F.col("from")).groupBy("id").agg(F.sum("share").alias("share"))
        ahead_of = scores.select("id", "n_links", F.col("next").alias("old"), F.col("previous").alias("older"))
        sums = given.join(ahead_of, "id").select("id", "n_links", "old", "older", (F.lit(least) + DAMPING * F.col("share")).alias("score"))
        # Chebyshev's weights apply to such links: some 30 steps do, whatever the network.
        ahead = F.col("older") + weight * (F.col("score") - F.col("older"))
        scores = sums.select("id", "n_links", "score", ahead.alias("next"), F.col("old").alias("previous")).checkpoint()
        change = scores.agg(F.max(F.abs(F.col("score") - F.col("previous")))).first()[0]
        weight = 1 / (1 - DAMPING**2 * (weight / 4 if weight > 1 else 1 / 2))
    ranked = known.join(scores.select("id", "score"), "id", "left")
    return ranked.select("word", "n_links", F.coalesce("score", F.lit(least)).alias("score"))


def word_link_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every normalised word of the corpus, ranked by its links to neighbouring words."""
    lines = read_corpus_lines(spark, tables_dir)
    words = corpus_word_counts(lines, "normalized").select("word").checkpoint()
    seed = distinct_seed(words, "word")
    return link_rank(words, neighbour_links(lines, seed), seed=seed)
