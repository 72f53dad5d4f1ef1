"""Probable misspellings: words one edit away from a more frequent word.

Words are not compared with each other. Each word gives one hash for each of its letters: that of
the word without the letter. Two words that differ in one letter have an
equal hash at the same place; a word with a letter too many has a hash that equals that of the other word.
The hashes of a word all follow from one running sum, so long words, such as
sentences in scripts without spaces, cost as much as the same text in short words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregate import corpus_word_counts
from ..session import checkpoint_root
from ..sources.corpus import read_corpus_lines
from .corpus_counts import CORPUS_LINES_SQL, _counts_sql

# A word's hash is the sum of its letters' values times BASE ** place, modulo 2 ** 64.
BASE = 0x5851F42D4C957F2D
LETTERS_AT_ONCE = 1 << 20

_GAPS = "word_id bigint, cnt bigint, place int, hash bigint, shortens boolean"


def gap_hashes(words: list[str]) -> tuple[np.ndarray, ...]:
    """``row, place, hash, shortens`` of every letter of ``words``, none of which is empty.

    ``hash`` is that of the word without the letter. Of equal letters in a row
    only the first ``shortens`` the word, as leaving out any of them gives the same.
    Place -1 stands for the hash of the whole word.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = np.array([len(w) for w in words])
    ends = lengths.cumsum()
    starts = ends - lengths
    row = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(letters)) - starts[row]

    values = (letters + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(29)
    powers = np.full(lengths.max(), BASE, np.uint64)
    powers[0] = 1
    values *= np.cumprod(powers)[place]
    sums = np.cumsum(values)
    before = sums[starts] - values[starts]
    whole = sums[ends - 1] - before
    left = sums - values - before[row]
    right = (whole[row] - left - values) * np.uint64(pow(BASE, -1, 1 << 64))  # moved up by one place

    first = np.ones(len(letters), bool)
    first[1:] = (letters[1:] != letters[:-1]) | (place[1:] == 0)
    n = len(words)
    return (
        np.concatenate([row, np.arange(n)]),
        np.concatenate([place, np.full(n, -1)]).astype(np.int32),
        np.concatenate([left + right, whole]).view(np.int64),
        np.concatenate([first, np.zeros(n, bool)]),
    )


def _hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch["word"].to_pylist()
        blocks = np.cumsum([len(w) for w in words]) // LETTERS_AT_ONCE
        for rows in np.split(np.arange(len(words)), np.flatnonzero(np.diff(blocks)) + 1):
            if len(rows):
                row, *hashes = gap_hashes([words[i] for i in rows])
                ids = [batch[name].take(pa.array(rows[row])) for name in ("word_id", "cnt")]
                yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, hashes)], ["word_id", "cnt", "place", "hash", "shortens"])


def one_edit_suggestions(counts: DataFrame) -> DataFrame:
    """``word, suggestion, cnt, suggestion_cnt``: each word of ``counts`` (``word, cnt``, words
    unique and not empty) with every strictly more frequent word that one inserted, deleted or replaced character makes of it.

    Words that agree in all but the letter at one place are at most as many as there
    are letters, so no key of the joins grows with the corpus.
    """
    checkpoint_root(counts.sparkSession)
    words = counts.select(F.monotonically_increasing_id().alias("word_id"), "word", "cnt").checkpoint()
    gaps = words.mapInArrow(_hash_batches, _GAPS).checkpoint()

    def named(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("hash", "place", F.struct("cnt", "word_id").alias(name))

    letters = gaps.where("place >= 0")
    replaced = named(letters, "a").join(named(letters, "b"), ["place", "hash"]).where("a.cnt < b.cnt")
    wholes = named(gaps.where("place = -1"), "b").drop("place")
    shortened = named(gaps.where("shortens"), "a").drop("place").join(wholes, "hash").where("a.cnt <> b.cnt")
    pairs = replaced.select("a", "b").unionByName(shortened.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))

    found = pairs.select(F.col("a.word_id").alias("word_id"), F.col("b.word_id").alias("suggestion_id")).join(words, "word_id")
    others = words.select(F.col("word_id").alias("suggestion_id"), F.col("word").alias("suggestion"), F.col("cnt").alias("suggestion_cnt"))
    found = found.join(others, "suggestion_id").where(F.levenshtein("word", "suggestion", 1) == 1)  # equal hashes may be chance
    return found.select("word", "suggestion", "cnt", "suggestion_cnt")


def misspelling_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggestions for the corpus's normalised words of two or more characters, none of them a digit."""
    counts = corpus_word_counts(read_corpus_lines(spark, tables_dir), "normalized")
    return one_edit_suggestions(counts.where((F.char_length("word") > 1) & ~F.col("word").rlike(r"\p{Nd}")))


MISSPELLING_CANDIDATES_SQL = CORPUS_LINES_SQL + (
    f", words AS (SELECT word, cnt FROM ({_counts_sql('normalized')}) WHERE length(word) > 1 AND NOT regexp_matches(word, '\\p{{Nd}}')),\n"
    "gaps AS (SELECT word, cnt, i, substring(word, 1, i - 1) || substring(word, i + 1) AS rest\n"
    "  FROM (SELECT *, unnest(range(1, length(word) + 1)) AS i FROM words)),\n"
    "pairs AS (SELECT a.word AS v, a.cnt AS m, b.word AS w, b.cnt AS n FROM gaps a JOIN gaps b USING (i, rest)\n"
    "  UNION SELECT a.word, a.cnt, b.word, b.cnt FROM gaps a JOIN words b ON a.rest = b.word\n"
    "  UNION SELECT b.word, b.cnt, a.word, a.cnt FROM gaps a JOIN words b ON a.rest = b.word)\n"
    "SELECT v AS word, w AS suggestion, m AS cnt, n AS suggestion_cnt FROM pairs WHERE m < n"
)
