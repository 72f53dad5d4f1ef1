"""Reports that compare parts of a corpus: phrases, keywords, late lines, line
lengths, new words, and what normalising does to word frequencies.

Each query takes a SparkSession and a folder of Parquet tables. The ``*_SQL``
constants state the same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.paths import path_ancestors, path_part
from ..functions.text import normalized_tokens, raw_tokens
from ..operators.aggregate import corpus_word_counts, counts_all_modes
from ..operators.dedupe import distinct_by_key
from ..operators.joins import bounded_broadcast
from ..operators.ranking import with_positions
from ..session import checkpoint_root
from ..sources.corpus import load_table, read_corpus_lines, visible_rows
from .corpus_counts import CORPUS_LINES_SQL, TOKENIZE_NORMALIZED_SQL, _counts_sql, _tokens_sql

# --- two-word phrases ------------------------------------------------------


def neighbouring_words(lines: DataFrame) -> DataFrame:
    """``first_word, second_word``: each two neighbouring normalised tokens of a line."""
    # A filter on the number of tokens would move below the projection and clean every line twice.
    tokens = lines.select(normalized_tokens("text").alias("t"))
    n_pairs = F.greatest(F.size("t") - 1, F.lit(0))
    follows = F.arrays_zip(F.slice("t", F.lit(1), n_pairs).alias("first_word"), F.slice("t", F.lit(2), n_pairs).alias("second_word"))
    return tokens.select(F.inline(follows))


def pair_counts(lines: DataFrame) -> DataFrame:
    """``first_word, second_word, cnt`` over neighbouring normalised tokens of a line."""
    return neighbouring_words(lines).groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("cnt"))


def ranked_pairs(lines: DataFrame) -> DataFrame:
    """``pair_counts`` with ``pos``: by count descending, then both words by code point."""
    return with_positions(pair_counts(lines), [F.col("cnt").desc(), F.col("first_word").asc(), F.col("second_word").asc()])


def word_pair_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked counts of two-word phrases in the corpus."""
    return ranked_pairs(read_corpus_lines(spark, tables_dir)).select("first_word", "second_word", "cnt", "pos")


WORD_PAIR_COUNT_SQL = (
    f"WITH tokens AS ({TOKENIZE_NORMALIZED_SQL}), pairs AS (\n"
    "SELECT a.token AS first_word, b.token AS second_word, count(*)::BIGINT AS cnt\n"
    "FROM tokens a JOIN tokens b ON a.line_id = b.line_id AND b.token_no = a.token_no + 1 GROUP BY ALL)\n"
    "SELECT *, row_number() OVER (ORDER BY cnt DESC, first_word, second_word) AS pos FROM pairs"
)

# --- keywords of each corpus -----------------------------------------------

# Log-likelihood above which a difference is significant (chi-squared, one degree of freedom, p < 0.05).
SIGNIFICANT = 3.84


def keywords(lines: DataFrame, significant: float = SIGNIFICANT) -> DataFrame:
    """``corpus, word, cnt, other_cnt, score``: words significantly more frequent
    in one corpus than in all others together.

    ``lines`` has ``corpus`` and ``text``. The text is tokenised once; the counts
    per corpus and word are checkpointed, as both the corpora's sizes and the
    scores come from them.
    """
    checkpoint_root(lines.sparkSession)
    counts = corpus_word_counts(lines, "normalized", keep=["corpus"]).checkpoint()
    sizes = counts.groupBy("corpus").agg(F.sum("cnt").cast("double").alias("c"))
    total = float(sizes.agg(F.sum("c")).first()[0] or 0)
    sizes_side, _ = bounded_broadcast(sizes)
    everywhere = F.sum("cnt").over(Window.partitionBy("word"))  # a word has one row for each corpus
    scored = counts.withColumn("other_cnt", (everywhere - F.col("cnt")).cast("bigint")).join(sizes_side, "corpus")

    a, b, c = F.col("cnt").cast("double"), F.col("other_cnt").cast("double"), F.col("c")
    d = F.lit(total) - c
    share = (a + b) / F.lit(total)
    other_part = F.when(b > 0, b * F.ln(b / (d * share))).otherwise(0.0)
    score = 2 * (a * F.ln(a / (c * share)) + other_part)
    return (
        scored.where(a * d > b * c)
        .select("corpus", "word", "cnt", "other_cnt", score.alias("score"))
        .where(F.col("score") >= significant)
    )


def corpus_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords of each corpus folder: the third folder of a line's path."""
    lines = read_corpus_lines(spark, tables_dir)
    corpus = F.regexp_extract(path_part("path"), r"^/*[^/]+/+[^/]+/+([^/]+)", 1)
    return keywords(lines.select(corpus.alias("corpus"), "text").where(F.col("corpus") != ""))


CORPUS_KEYWORDS_SQL = CORPUS_LINES_SQL + (
    f", counts AS (SELECT split_part(regexp_replace(path, '^[a-z]+://[^/]*', ''), '/', 4) AS corpus, word, count(*) AS a\n"
    f"FROM ({_tokens_sql('normalized')}) GROUP BY ALL), known AS (SELECT * FROM counts WHERE corpus <> ''),\n"
    "sums AS (SELECT corpus, word, a, sum(a) OVER (PARTITION BY word) - a AS b,\n"
    "  sum(a) OVER (PARTITION BY corpus) AS c, sum(a) OVER () - sum(a) OVER (PARTITION BY corpus) AS d FROM known),\n"
    "scores AS (SELECT *, 2 * (a * ln(a / (c * (a + b) / (c + d)))\n"
    "  + CASE WHEN b > 0 THEN b * ln(b / (d * (a + b) / (c + d))) ELSE 0 END) AS score FROM sums WHERE a * d > b * c)\n"
    "SELECT corpus, word, a::BIGINT AS cnt, b::BIGINT AS other_cnt, score FROM scores WHERE score >= 3.84"
)

# --- late lines ------------------------------------------------------------

# Lines of a file are compared within blocks of this many line numbers, and blocks by their earliest arrival.
LINES_PER_BLOCK = 1 << 16
MICROS_PER_HOUR = 3_600_000_000


def late_lines(lines: DataFrame, allowed_us: int = MICROS_PER_HOUR, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """``line_id, path, line_no, arrived_at, late_us``: lines that arrived more than
    ``allowed_us`` after some line further down their file.

    One file may hold much of the corpus, so no task sorts a whole file: the
    earliest later arrival comes from the line's own block of line numbers or
    from the minima of the blocks after it.
    """
    arrived = F.unix_micros("arrived_at")
    block = F.col("line_no") - F.pmod(F.col("line_no"), F.lit(lines_per_block))
    rows = lines.select("line_id", "path", "line_no", "arrived_at", block.alias("block"), arrived.alias("us"))
    # Ordered from the last line up; lines with an equal number are not further down than each other.
    below = Window.partitionBy("path", "block").orderBy(F.col("line_no").desc()).rangeBetween(Window.unboundedPreceding, -1)
    later_blocks = Window.partitionBy("path").orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("path", "block").agg(F.min("us").alias("first_us"))
    after = blocks.select("path", "block", F.min("first_us").over(later_blocks).alias("after_us"))
    seen = rows.withColumn("below_us", F.min("us").over(below)).join(after, ["path", "block"])
    late = F.col("us") - F.least("below_us", "after_us")
    return seen.select("line_id", "path", "line_no", "arrived_at", late.alias("late_us")).where(F.col("late_us") > allowed_us)


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus lines that arrived over an hour after lines further down their file."""
    lines = visible_rows(load_table(spark, tables_dir, "text_lines").select("line_id", "path", "line_no", "arrived_at"))
    return late_lines(distinct_by_key(lines, "line_id"))


LATE_LINE_REPORT_SQL = r"""
WITH lines AS (
  SELECT DISTINCT line_id, path, line_no, arrived_at FROM text_lines
  WHERE NOT regexp_matches(regexp_replace(path, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*', ''), '(^|/)[_.]')
), below AS (
  SELECT *, min(arrived_at) OVER (
    PARTITION BY path ORDER BY line_no RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_at
  FROM lines
)
SELECT line_id, path, line_no, arrived_at, epoch_us(arrived_at) - epoch_us(next_at) AS late_us
FROM below WHERE epoch_us(arrived_at) - epoch_us(next_at) > 3600000000
"""

# --- effect of normalising -------------------------------------------------


def normalized_frequency_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``cnt, raw_words, normalized_words, delta``: how many distinct raw and
    normalised tokens occur exactly ``cnt`` times, and the difference."""
    counts = counts_all_modes(read_corpus_lines(spark, tables_dir), ("raw", "normalized"))
    per_count = counts.groupBy("cnt").agg(
        F.count_if(F.col("mode") == "raw").alias("raw_words"),
        F.count_if(F.col("mode") == "normalized").alias("normalized_words"),
    )
    return per_count.withColumn("delta", F.col("normalized_words") - F.col("raw_words"))


NORMALIZED_FREQUENCY_DELTA_SQL = CORPUS_LINES_SQL + (
    f", both_counts AS (SELECT cnt, 1 AS raw, 0 AS normalized FROM ({_counts_sql('raw')})\n"
    f"UNION ALL SELECT cnt, 0, 1 FROM ({_counts_sql('normalized')}))\n"
    "SELECT cnt, sum(raw)::BIGINT AS raw_words, sum(normalized)::BIGINT AS normalized_words,\n"
    "(sum(normalized) - sum(raw))::BIGINT AS delta FROM both_counts GROUP BY cnt"
)

# --- new words by day ------------------------------------------------------

MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def daily_growth(lines: DataFrame) -> DataFrame:
    """``day, n_tokens, new_words, total_words``: normalised tokens of each day (UTC) of
    ``arrived_at``, and how many distinct ones no earlier day had."""
    checkpoint_root(lines.sparkSession)
    day = F.date_from_unix_date(F.floor(F.unix_micros("arrived_at") / F.lit(MICROS_PER_DAY)).cast("int"))
    counts = corpus_word_counts(lines.withColumn("day", day), "normalized", keep=["day"]).checkpoint()
    # Days without new words still have their tokens.
    first_days = counts.groupBy("word").agg(F.min("day").alias("day")).groupBy("day").agg(F.count("*").alias("new_words"))
    days = counts.groupBy("day").agg(F.sum("cnt").alias("n_tokens")).join(first_days, "day", "left")
    days = days.withColumn("new_words", F.coalesce("new_words", F.lit(0).cast("bigint")))
    return days.withColumn("total_words", F.sum("new_words").over(Window.orderBy("day")))  # one row for each day


def vocabulary_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each day of arrival added to the corpus's vocabulary."""
    return daily_growth(read_corpus_lines(spark, tables_dir, keep=["arrived_at"]))


VOCABULARY_GROWTH_SQL = CORPUS_LINES_SQL + (
    f", tokens AS (SELECT word, arrived_at::DATE AS day FROM ({_tokens_sql('normalized')})\n"
    "  JOIN (SELECT DISTINCT line_id, arrived_at FROM text_lines) USING (line_id)),\n"
    "firsts AS (SELECT day, count(*) AS n FROM (SELECT word, min(day) AS day FROM tokens GROUP BY word) GROUP BY day)\n"
    "SELECT day, n_tokens, coalesce(n, 0)::BIGINT AS new_words, sum(coalesce(n, 0)) OVER (ORDER BY day)::BIGINT AS total_words\n"
    "FROM (SELECT day, count(*)::BIGINT AS n_tokens FROM tokens GROUP BY day) LEFT JOIN firsts USING (day)"
)

# --- line lengths by folder ------------------------------------------------

# Size of the sketches of lengths; quantiles are then off by about 0.1 % of a folder's lines.
LENGTH_SKETCH_SIZE = 4096


def length_quantiles(lines: DataFrame, size: int = LENGTH_SKETCH_SIZE) -> DataFrame:
    """``folder, n_lines, p50, p90, p99``: raw tokens per line, for every folder above the files of ``lines``.

    Lines are sketched once, for the folder that holds their file, and the folders
    above it merge those sketches. NULL texts have length 0.
    """
    length = F.coalesce(F.size(raw_tokens("text")), F.lit(0)).cast("bigint")
    rows = lines.select(F.regexp_replace("path", "/+[^/]*$", "").alias("held_by"), F.when(F.col("text").isNull(), 0).otherwise(length).alias("length"))
    files = rows.groupBy("held_by").agg(F.count("*").alias("n_lines"), F.kll_sketch_agg_bigint("length", size).alias("sketch"))

    below_host = path_part("held_by")
    host = F.left("held_by", F.char_length("held_by") - F.char_length(below_host))
    folders = F.filter(path_ancestors(below_host), lambda f: (f != "") & ~f.endswith("/"))
    above = files.select(host.alias("host"), F.explode(folders).alias("folder"), "n_lines", "sketch")
    merged = above.groupBy(F.concat("host", "folder").alias("folder")).agg(F.sum("n_lines").alias("n_lines"), F.kll_merge_agg_bigint("sketch", size).alias("sketch"))
    quantiles = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q / 100)).alias(f"p{q}") for q in (50, 90, 99)]
    return merged.select("folder", "n_lines", *quantiles)


def line_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line lengths in every folder of the corpus, at every level."""
    return length_quantiles(read_corpus_lines(spark, tables_dir))
