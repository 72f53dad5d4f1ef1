"""Word-frequency reports over a corpus stored as a line table.

Each function takes a SparkSession and a folder of Parquet tables and returns
a DataFrame; nothing is collected.  The ``*_SQL`` constants state the same
results in DuckDB SQL over views named after the tables; the tests compare
the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import MODES, normalize_token, tie_break_for_mode
from ..operators.aggregate import (
    corpus_totals,
    corpus_word_counts,
    count_words,
    counts_all_modes,
    frequency_of_frequencies,
)
from ..operators.ids import distinct_seed, text_id
from ..operators.joins import bounded_broadcast
from ..operators.ranking import (
    flatten_groups,
    group_in_parts,
    group_by_frequency,
    order_by_count,
    rank_words,
    secondary_sort,
    top_k_per_group,
)
from ..operators.sketches import file_sketches, frequent_words
from ..operators.tokenize import tokenize, words, words_all_modes
from ..sources.corpus import corpus_lines, document_lines, load_table, read_corpus_lines


# --- shared SQL fragments -------------------------------------------------

# Visible corpus lines: one row per line_id, hidden files skipped, a leading
# byte-order mark removed from line 1.
CORPUS_LINES_SQL = r"""
WITH corpus AS (
  SELECT line_id, path, line_no,
         CASE WHEN line_no = 1 THEN regexp_replace(text, '^\x{FEFF}', '') ELSE text END AS text
  FROM (SELECT DISTINCT line_id, path, line_no, text FROM text_lines)
  WHERE NOT regexp_matches(regexp_replace(path, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*', ''), '(^|/)[_.]')
)
"""

# Token patterns: raw tokens split on space, tab, LF, CR, form feed; space
# tokens on space, LF, CR.
RAW_TOKEN_SQL = r"'[^ \t\n\r\f]+'"
SPACE_TOKEN_SQL = r"'[^ \n\r]+'"


def normalize_sql(expr: str) -> str:
    """DuckDB expression for a normalised token: keep letters and decimal
    digits, map İ to i + U+0307 and a word-final Σ to ς, then lowercase."""
    kept = f"regexp_replace({expr}, '[^\\p{{L}}\\p{{Nd}}]+', '', 'g')"
    dotted = f"replace({kept}, 'İ', 'i' || chr(775))"
    final_sigma = (
        f"regexp_replace({dotted}, '([\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}])Σ([^\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}]|$)', "
        "'\\1ς\\2', 'g')"
    )
    return f"lower({final_sigma})"


def utf16_key_sql(expr: str) -> str:
    """DuckDB string whose byte order is ``expr``'s UTF-16 code-unit order."""
    return f"regexp_replace({expr}, '([\\x{{E000}}-\\x{{FFFF}}])', chr(1114111) || '\\1', 'g')"


def _tokens_sql(mode: str) -> str:
    if mode == "raw":
        return f"SELECT line_id, path, unnest(regexp_extract_all(text, {RAW_TOKEN_SQL})) AS word FROM corpus"
    if mode == "space":
        return f"SELECT line_id, path, unnest(regexp_extract_all(text, {SPACE_TOKEN_SQL})) AS word FROM corpus"
    raw = f"SELECT line_id, path, unnest(regexp_extract_all(text, {RAW_TOKEN_SQL})) AS tok FROM corpus"
    return f"SELECT line_id, path, {normalize_sql('tok')} AS word FROM ({raw}) WHERE {normalize_sql('tok')} <> ''"


def _ranked_sql(mode: str) -> str:
    key = "word" if mode == "normalized" else utf16_key_sql("word")
    return (
        CORPUS_LINES_SQL
        + f", counts AS (SELECT word, count(*)::BIGINT AS cnt FROM ({_tokens_sql(mode)}) GROUP BY word)\n"
        + f"SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, {key}) AS pos FROM counts"
    )


WORD_COUNT_SQL = _ranked_sql("raw")
NORMALIZED_WORD_COUNT_SQL = _ranked_sql("normalized")
SPACE_WORD_COUNT_SQL = _ranked_sql("space")

READ_CORPUS_LINES_SQL = CORPUS_LINES_SQL + "SELECT line_id, path, line_no, text FROM corpus"

# Documents as corpus input: one row per doc_id, NULL text has no tokens.
DOCUMENT_LINES_SQL = """
WITH corpus AS (SELECT doc_id AS line_id, NULL::VARCHAR AS path, text FROM documents)
"""


def _counts_sql(mode: str) -> str:
    return f"SELECT word, count(*)::BIGINT AS cnt FROM ({_tokens_sql(mode)}) GROUP BY word"


def _ranked_from(prefix: str, mode: str) -> str:
    key = "word" if mode == "normalized" else utf16_key_sql("word")
    return (
        prefix
        + f", counts AS ({_counts_sql(mode)})\n"
        + f"SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, {key}) AS pos FROM counts"
    )


DOCUMENTS_WORD_COUNT_SQL = _ranked_from(DOCUMENT_LINES_SQL, "raw")
DOCUMENTS_NORMALIZED_WORD_COUNT_SQL = _ranked_from(DOCUMENT_LINES_SQL, "normalized")
DOCUMENTS_SPACE_WORD_COUNT_SQL = _ranked_from(DOCUMENT_LINES_SQL, "space")

# Unranked totals, as the running (streaming) counts publish them.
WORD_TOTALS_SQL = CORPUS_LINES_SQL + _counts_sql("raw")
NORMALIZED_WORD_TOTALS_SQL = CORPUS_LINES_SQL + _counts_sql("normalized")


def _token_list_sql(mode: str) -> str:
    if mode == "raw":
        return f"regexp_extract_all(text, {RAW_TOKEN_SQL})"
    if mode == "space":
        return f"regexp_extract_all(text, {SPACE_TOKEN_SQL})"
    cleaned = f"list_transform(regexp_extract_all(text, {RAW_TOKEN_SQL}), lambda t: {normalize_sql('t')})"
    return f"list_filter({cleaned}, lambda t: t <> '')"


def _tokenize_sql(mode: str) -> str:
    return CORPUS_LINES_SQL + (
        "SELECT line_id, generate_subscripts(toks, 1)::BIGINT AS token_no, unnest(toks) AS token "
        f"FROM (SELECT line_id, {_token_list_sql(mode)} AS toks FROM corpus)"
    )


TOKENIZE_RAW_SQL = _tokenize_sql("raw")
TOKENIZE_SPACE_SQL = _tokenize_sql("space")
TOKENIZE_NORMALIZED_SQL = _tokenize_sql("normalized")

_ALL_MODE_COUNTS_SQL = (
    CORPUS_LINES_SQL
    + ", mode_counts AS ("
    + " UNION ALL ".join(f"SELECT '{m}' AS mode, word, cnt FROM ({_counts_sql(m)})" for m in MODES)
    + ")\n"
)

CORPUS_TOTALS_SQL = _ALL_MODE_COUNTS_SQL + (
    "SELECT m.mode, coalesce(count(c.word), 0)::BIGINT AS n_words, coalesce(sum(c.cnt), 0)::BIGINT AS n_tokens "
    "FROM (VALUES ('raw'), ('space'), ('normalized')) m(mode) LEFT JOIN mode_counts c USING (mode) GROUP BY m.mode"
)

FREQUENCY_OF_FREQUENCIES_SQL = _ALL_MODE_COUNTS_SQL + (
    "SELECT mode, cnt, count(*)::BIGINT AS n_words FROM mode_counts GROUP BY mode, cnt"
)

TOKENIZER_DISAGREEMENTS_SQL = CORPUS_LINES_SQL + (
    f", r AS ({_counts_sql('raw')}), s AS ({_counts_sql('space')})\n"
    "SELECT coalesce(r.word, s.word) AS word, coalesce(r.cnt, 0)::BIGINT AS raw_cnt, "
    "coalesce(s.cnt, 0)::BIGINT AS space_cnt FROM r FULL OUTER JOIN s ON r.word = s.word "
    "WHERE coalesce(r.cnt, 0) <> coalesce(s.cnt, 0)"
)

NORMALIZATION_MAP_SQL = CORPUS_LINES_SQL + (
    f", r AS ({_counts_sql('raw')})\n"
    f"SELECT {normalize_sql('word')} AS word, word AS token, cnt FROM r WHERE {normalize_sql('word')} <> ''"
)

FILE_WORD_COUNTS_SQL = CORPUS_LINES_SQL + (
    f"SELECT path, word, count(*)::BIGINT AS cnt FROM ({_tokens_sql('raw')}) GROUP BY path, word"
)

FILE_TOTALS_SQL = CORPUS_LINES_SQL + (
    f", fw AS (SELECT path, word, count(*) AS cnt FROM ({_tokens_sql('raw')}) GROUP BY path, word),\n"
    "ft AS (SELECT path, sum(cnt)::BIGINT AS n_tokens, count(*)::BIGINT AS n_words FROM fw GROUP BY path),\n"
    "fl AS (SELECT path, count(DISTINCT line_id)::BIGINT AS n_lines FROM corpus GROUP BY path)\n"
    "SELECT fl.path, n_lines, coalesce(n_tokens, 0)::BIGINT AS n_tokens, coalesce(n_words, 0)::BIGINT AS n_words "
    "FROM fl LEFT JOIN ft USING (path)"
)

SECONDARY_SORT_BUCKETS_SQL = CORPUS_LINES_SQL + (
    f", counts AS ({_counts_sql('normalized')})\n"
    "SELECT (cnt % 16)::INTEGER AS bucket, word, cnt, "
    "row_number() OVER (PARTITION BY cnt % 16 ORDER BY cnt DESC, word) AS pos FROM counts"
)

FREQUENCY_GROUPS_SQL = CORPUS_LINES_SQL + (
    f", counts AS ({_counts_sql('raw')})\n"
    f"SELECT cnt, count(*)::BIGINT AS n_words, list(word ORDER BY {utf16_key_sql('word')}) AS words "
    "FROM counts GROUP BY cnt"
)

NORMALIZED_FREQUENCY_GROUPS_SQL = CORPUS_LINES_SQL + (
    f", counts AS ({_counts_sql('normalized')})\n"
    "SELECT cnt, count(*)::BIGINT AS n_words, list(word ORDER BY word) AS words FROM counts GROUP BY cnt"
)

FREQUENT_WORDS_SQL = CORPUS_LINES_SQL + (
    f", counts AS ({_counts_sql('raw')})\n"
    "SELECT word, cnt AS est_cnt FROM counts WHERE cnt >= 0.001 * (SELECT sum(cnt) FROM counts)"
)


# --- corpus reports --------------------------------------------------------


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_corpus_lines(spark, tables_dir)


def ranked_word_counts(lines: DataFrame, mode: str) -> DataFrame:
    """Ranked ``word, cnt, pos`` of a corpus under one tokeniser."""
    return rank_words(corpus_word_counts(lines, mode), tie_break_for_mode(mode))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-token frequencies, ranked by count descending then word in UTF-16
    code-unit order."""
    return ranked_word_counts(_lines(spark, tables_dir), "raw")


def normalized_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequencies of cleaned, lowercased tokens, ranked by count descending
    then word by code point."""
    return ranked_word_counts(_lines(spark, tables_dir), "normalized")


def space_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequencies of space-delimited tokens, ranked by count descending then
    word in UTF-16 code-unit order."""
    return ranked_word_counts(_lines(spark, tables_dir), "space")


def count_sorted_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-token counts as ``cnt, word, pos`` by count descending; the order
    among equal counts is left open."""
    return order_by_count(corpus_word_counts(_lines(spark, tables_dir), "raw"))


def _tokenized(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    return tokenize(_lines(spark, tables_dir), mode, keep=("line_id",))


def tokenize_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, token_no, token`` for every raw token occurrence."""
    return _tokenized(spark, tables_dir, "raw")


def tokenize_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, token_no, token`` for every space-delimited token occurrence."""
    return _tokenized(spark, tables_dir, "space")


def tokenize_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, token_no, token`` for every normalised token occurrence."""
    return _tokenized(spark, tables_dir, "normalized")


def frequency_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct raw-token count, its words in UTF-16 order."""
    return group_by_frequency(corpus_word_counts(_lines(spark, tables_dir), "raw"), "utf16")


def normalized_frequency_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct normalised-token count, its words in code-point order."""
    return group_by_frequency(corpus_word_counts(_lines(spark, tables_dir), "normalized"), "utf8")


def flatten_frequency_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency groups turned back into ranked ``word, cnt, pos`` rows."""
    return flatten_groups(group_in_parts(word_count(spark, tables_dir)))


def corpus_totals_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``mode, n_words, n_tokens`` for the three tokenisers; zeros, not NULLs,
    for an empty corpus."""
    totals = corpus_totals(counts_all_modes(_lines(spark, tables_dir)), ["mode"])
    modes = totals.sparkSession.createDataFrame([(m,) for m in MODES], "mode string")
    return modes.join(totals, "mode", "left").select(
        "mode",
        F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
    )


def frequency_of_frequencies_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``mode, cnt, n_words``: how many distinct tokens occur exactly cnt times."""
    return frequency_of_frequencies(counts_all_modes(_lines(spark, tables_dir)), ["mode"])


def tokenizer_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens whose raw count differs from their space-delimited count.

    Both token streams go through one aggregation keyed by word, so there is
    a single shuffle and no join."""
    toks = words_all_modes(_lines(spark, tables_dir), ("raw", "space"))
    per_word = toks.groupBy("word").agg(
        F.count(F.when(F.col("mode") == "raw", 1)).alias("raw_cnt"),
        F.count(F.when(F.col("mode") == "space", 1)).alias("space_cnt"),
    )
    return per_word.where(F.col("raw_cnt") != F.col("space_cnt"))


def normalization_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, token, cnt``: which raw tokens fold into each normalised word.

    Raw tokens are counted first; the cleanup runs once per distinct token."""
    raw = corpus_word_counts(_lines(spark, tables_dir), "raw")
    return raw.select(normalize_token("word").alias("norm"), F.col("word").alias("token"), "cnt").where(
        F.col("norm") != ""
    ).withColumnRenamed("norm", "word")


def file_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, word, cnt``: raw-token counts per visible corpus file."""
    return count_words(words(_lines(spark, tables_dir), "raw", keep=("path",)), ["path"])


def file_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, n_lines, n_tokens, n_words`` per visible file.

    Word counts per (path, word) are pre-aggregated first, so the per-file
    totals sum small partial rows; a file holding a tenth of the corpus is
    still spread over many tasks until its final one-row total.
    """
    lines = _lines(spark, tables_dir)
    per_word = count_words(words(lines, "raw", keep=("path",)), ["path"])
    token_totals = per_word.groupBy("path").agg(
        F.sum("cnt").cast("bigint").alias("n_tokens"), F.count(F.lit(1)).alias("n_words")
    )
    line_totals = lines.groupBy("path").agg(F.count(F.lit(1)).alias("n_lines"))
    return line_totals.join(token_totals, "path", "left").select(
        "path",
        "n_lines",
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
    )


def secondary_sort_buckets(spark: SparkSession, tables_dir: str, n_buckets: int = 16) -> DataFrame:
    """Normalised counts in ``n_buckets`` buckets by count, each ranked by
    count descending then word by code point."""
    counts = corpus_word_counts(_lines(spark, tables_dir), "normalized")
    return secondary_sort(counts, n_buckets, "utf8")


# Relative standard error of the distinct-count sketch; the estimate is
# within a few standard errors of the exact count almost surely.
VOCABULARY_SKETCH_RSD = 0.01


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``mode, n_words_est``: HyperLogLog++ estimates of the vocabulary size.

    The sketch merges map-side, so only a few kilobytes per task and mode are
    shuffled, however large the vocabulary grows."""
    toks = words_all_modes(_lines(spark, tables_dir))
    est = toks.groupBy("mode").agg(
        F.approx_count_distinct("word", VOCABULARY_SKETCH_RSD).cast("bigint").alias("n_words_est")
    )
    modes = spark.createDataFrame([(m,) for m in MODES], "mode string")
    return modes.join(est, "mode", "left").select(
        "mode", F.coalesce("n_words_est", F.lit(0)).cast("bigint").alias("n_words_est")
    )


def documents_ranked(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    """Ranked word counts over the ``text`` column of the documents table."""
    docs = document_lines(load_table(spark, tables_dir, "documents"))
    return ranked_word_counts(docs, mode)


def documents_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked raw-token frequencies of the documents table."""
    return documents_ranked(spark, tables_dir, "raw")


def documents_normalized_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked normalised-token frequencies of the documents table."""
    return documents_ranked(spark, tables_dir, "normalized")


def documents_space_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked space-token frequencies of the documents table."""
    return documents_ranked(spark, tables_dir, "space")


def read_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible corpus lines (``line_id, path, line_no, text``)."""
    return corpus_lines(load_table(spark, tables_dir, "text_lines"))


# Heavy hitters: report words at or above this share of all token occurrences.
HEAVY_HITTER_SHARE = 0.001


def approx_frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, est_cnt``: raw tokens with at least 0.1% of all occurrences, from one sketch per file."""
    return frequent_words(file_sketches(_lines(spark, tables_dir)), HEAVY_HITTER_SHARE)


# Length of the per-file top list.
TOP_WORDS_PER_FILE = 10


def top_words_per_file(spark: SparkSession, tables_dir: str, k: int = TOP_WORDS_PER_FILE) -> DataFrame:
    """``path, rank, word, cnt``: the ``k`` most frequent raw words of every
    visible file, ties broken by UTF-16 code-unit order.  A top-k report, so
    the limit is the feature; the hot file is cut to it in every partition first."""
    lines = _lines(spark, tables_dir)
    # Paths are long, and each would be held in memory once for every word of its file.
    files = lines.select("path").distinct().checkpoint()
    seed = distinct_seed(files, "path")
    per_file = count_words(words(lines.withColumn("file", text_id("path", seed)), "raw", keep=("file",)), ["file"])
    side, _ = bounded_broadcast(files.withColumn("file", text_id("path", seed)))
    return top_k_per_group(per_file, "file", k, "utf16").join(side, "file").select("path", "rank", "word", "cnt")


TOP_WORDS_PER_FILE_SQL = CORPUS_LINES_SQL + (
    f", fw AS (SELECT path, word, count(*)::BIGINT AS cnt FROM ({_tokens_sql('raw')}) GROUP BY path, word)\n"
    "SELECT path, rank, word, cnt FROM (SELECT path, word, cnt, row_number() OVER "
    f"(PARTITION BY path ORDER BY cnt DESC, {utf16_key_sql('word')}) AS rank FROM fw) WHERE rank <= 10"
)
