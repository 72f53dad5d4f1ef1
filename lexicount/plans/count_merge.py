"""Merging the outputs of earlier count jobs into one ranked word list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import with_positions
from ..operators.tokenize import words
from ..sources.corpus import load_table, read_corpus_lines
from ..sources.count_files import accepted_pairs, merge_pairs, parse_count_lines
from .corpus_counts import WORD_TOTALS_SQL

# Visible count lines once per entry_id, tokenised, each line classified.
COUNT_LINES_SQL = r"""
WITH lines AS (
  SELECT path, line_no, written_at, regexp_extract_all(text, '[^ \t\n\r\f]+') AS toks
  FROM (SELECT DISTINCT entry_id, path, line_no, text, written_at FROM count_lines)
  WHERE NOT regexp_matches(regexp_replace(path, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*', ''), '(^|/)[_.]')
), classified AS (
  SELECT path, line_no, written_at, toks,
         len(toks) % 2 = 1
         OR len(list_filter(range(1, len(toks) + 1), lambda i: i % 2 = 0
               AND (NOT regexp_full_match(toks[i], '[+-]?[0-9]+') OR TRY_CAST(toks[i] AS BIGINT) IS NULL))) > 0
           AS malformed
  FROM lines
), rejected AS (
  SELECT path, count(DISTINCT line_no)::BIGINT AS bad_lines, min(line_no) AS first_bad_line
  FROM classified WHERE malformed GROUP BY path
), pairs AS (
  SELECT path, line_no, written_at, k::BIGINT AS pair_no, toks[2 * k - 1] AS word, CAST(toks[2 * k] AS BIGINT) AS cnt
  FROM (SELECT path, line_no, written_at, toks, unnest(range(1, len(toks) // 2 + 1)) AS k
        FROM classified WHERE path NOT IN (SELECT path FROM rejected))
)
"""

READ_COUNT_FILES_SQL = COUNT_LINES_SQL + "SELECT path, line_no, pair_no, word, cnt FROM pairs"

REJECTED_COUNT_FILES_SQL = COUNT_LINES_SQL + "SELECT path, bad_lines, first_bad_line FROM rejected"

MERGE_SHARD_COUNTS_SQL = COUNT_LINES_SQL + (
    "SELECT word, sum(cnt)::BIGINT AS cnt, count(DISTINCT path)::BIGINT AS n_files FROM pairs GROUP BY word"
)

# Final state of the running totals: each accepted file once.
SHARD_TOTALS_SQL = COUNT_LINES_SQL + (
    ", per_file AS (SELECT path, word, sum(cnt) AS cnt, max(written_at) AS written_at FROM pairs GROUP BY path, word)\n"
    "SELECT word, sum(cnt)::BIGINT AS cnt, count(*)::BIGINT AS n_files, max(written_at) AS last_written_at "
    "FROM per_file GROUP BY word"
)

RANKED_COUNTS_TSV_SQL = COUNT_LINES_SQL + (
    ", totals AS (SELECT word, sum(cnt)::BIGINT AS total FROM pairs GROUP BY word)\n"
    "SELECT row_number() OVER (ORDER BY total DESC, word) AS pos, word || chr(9) || total::VARCHAR AS line "
    "FROM totals"
)


def merged_counts(count_lines: DataFrame) -> DataFrame:
    """``word, cnt, n_files`` over the accepted files of a count-line table."""
    return merge_pairs(accepted_pairs(parse_count_lines(count_lines)))


def merge_shard_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of all accepted partial counts per word, with the number of files."""
    return merged_counts(load_table(spark, tables_dir, "count_lines"))


def ranked_lines(totals: DataFrame) -> DataFrame:
    """``pos, line`` with line = word TAB total, ranked by total descending then
    word by code point; the frame stays range-partitioned in pos order, so
    writing it yields part files that read back in rank order."""
    ranked = with_positions(totals, [F.col("cnt").desc(), F.col("word").asc()])
    return ranked.select("pos", F.concat_ws("\t", "word", F.col("cnt").cast("string")).alias("line"))


def ranked_counts_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged count-file totals as ranked word-tab-count lines."""
    return ranked_lines(merge_shard_counts(spark, tables_dir).select("word", "cnt"))


def updated_counts(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """``word, old_cnt, cnt, pos``: earlier counts plus the raw tokens of new text,
    ranked by count descending then word by code point.

    Earlier pairs and new tokens go through one aggregation, so each word is
    combined before the shuffle and no join is needed."""
    earlier = pairs.select("word", F.col("cnt").alias("old"), F.lit(0).cast("bigint").alias("new"))
    added = words(lines, "raw").select("word", F.lit(0).cast("bigint").alias("old"), F.lit(1).cast("bigint").alias("new"))
    sums = earlier.unionByName(added).groupBy("word").agg(F.sum("old").alias("old_cnt"), F.sum("new").alias("new"))
    totals = sums.select("word", "old_cnt", (F.col("old_cnt") + F.col("new")).alias("cnt"))
    return with_positions(totals, [F.col("cnt").desc(), F.col("word").asc()]).select("word", "old_cnt", "cnt", "pos")


def update_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accepted count files of a table folder, updated with its corpus text."""
    pairs = accepted_pairs(parse_count_lines(load_table(spark, tables_dir, "count_lines")))
    return updated_counts(pairs, read_corpus_lines(spark, tables_dir))


UPDATE_WORD_COUNTS_SQL = (
    f"WITH old AS ({COUNT_LINES_SQL} SELECT word, cnt AS old_cnt, 0 AS new_cnt FROM pairs),\n"
    f"new AS (SELECT word, 0, cnt FROM ({WORD_TOTALS_SQL})),\n"
    "totals AS (SELECT word, sum(old_cnt)::BIGINT AS old_cnt, sum(old_cnt + new_cnt)::BIGINT AS cnt\n"
    "FROM (FROM old UNION ALL FROM new) GROUP BY word)\n"
    "SELECT word, old_cnt, cnt, row_number() OVER (ORDER BY cnt DESC, word) AS pos FROM totals"
)


# The run folder of a count file: ``.../count_jobs/run-NN/shard-.../part-r-...``.
_RUN_FOLDER = r"/(run-[^/]+)/"


def run_totals(pairs: DataFrame) -> DataFrame:
    """``run, word, cnt, n_files``: accepted pairs summed per count-job run
    folder (files outside a ``run-*`` folder share the run ``''``).  Pairs
    are summed per (file, word) first, so each run-word sum sees at most
    one row per file."""
    per_file = pairs.groupBy("path", "word").agg(F.sum("cnt").alias("cnt"))
    with_run = per_file.withColumn("run", F.regexp_extract("path", _RUN_FOLDER, 1))
    return with_run.groupBy("run", "word").agg(
        F.sum("cnt").cast("bigint").alias("cnt"), F.count(F.lit(1)).alias("n_files")
    )


def shard_word_counts_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged totals of the accepted count files of each count-job run."""
    return run_totals(accepted_pairs(parse_count_lines(load_table(spark, tables_dir, "count_lines"))))


SHARD_WORD_COUNTS_BY_RUN_SQL = COUNT_LINES_SQL + (
    ", per_file AS (SELECT path, word, sum(cnt) AS cnt FROM pairs GROUP BY path, word)\n"
    "SELECT coalesce(regexp_extract(path, '/(run-[^/]+)/', 1), '') AS run, word, sum(cnt)::BIGINT AS cnt, "
    "count(*)::BIGINT AS n_files FROM per_file GROUP BY ALL"
)
