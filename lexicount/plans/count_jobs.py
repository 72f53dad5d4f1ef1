"""Submitted count jobs: validate every request, then run the accepted ones.

A request names a tokeniser mode, an input (a file or a folder of the
corpus) and an output folder.  Requests are checked before anything is
deleted or written; the accepted ones are counted together in one plan.

Folder coverage is an equi-join: every stored path is expanded into its
ancestors (``a/b/c`` gives ``a/b/c``, ``a/b``, ``a``) and joined on
``ancestor = input``, so no request is matched by scanning prefixes.  Words
are counted per file first; only those per-file counts meet the requests.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.paths import drop_trailing_slash, path_ancestors
from ..functions.text import MODES, normalize_token, tokens_for_mode, word_order_key
from ..operators.joins import bounded_broadcast
from ..operators.ranking import with_positions
from ..operators.sinks import check_output, check_outputs_apart, write_counts
from ..session import checkpoint_root
from ..sources.corpus import corpus_lines, load_table
from .corpus_counts import CORPUS_LINES_SQL, RAW_TOKEN_SQL, SPACE_TOKEN_SQL, normalize_sql, utf16_key_sql

# One row per request with its verdict: the first failing rule, in order.
JOB_REQUEST_STATUS_SQL = r"""
WITH req AS (
  SELECT request_id, mode,
         regexp_replace(input_path, '/$', '') AS input, regexp_replace(output_path, '/$', '') AS output
  FROM job_requests
), covered AS (
  SELECT DISTINCT r.request_id FROM req r JOIN (SELECT DISTINCT path FROM text_lines) t
    ON t.path = r.input OR starts_with(t.path, r.input || '/')
)
SELECT request_id,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason
FROM (
  SELECT r.request_id,
         CASE WHEN r.mode NOT IN ('raw', 'normalized', 'space') THEN 'bad_mode'
              WHEN r.output = r.input OR starts_with(r.input, r.output || '/') THEN 'output_contains_input'
              WHEN c.request_id IS NULL THEN 'missing_input'
         END AS reason
  FROM req r LEFT JOIN covered c USING (request_id)
)
"""


# Ranked counts per accepted request over the lines at or below its input.
JOB_REQUEST_RESULTS_SQL = (
    CORPUS_LINES_SQL
    + f""", verdict AS ({JOB_REQUEST_STATUS_SQL}),
acc AS (
  SELECT j.request_id, j.mode, regexp_replace(j.input_path, '/$', '') AS input
  FROM job_requests j JOIN verdict v USING (request_id) WHERE v.status = 'accepted'
), covered AS (
  SELECT a.request_id, a.mode, c.text FROM acc a JOIN corpus c
    ON c.path = a.input OR starts_with(c.path, a.input || '/')
), toks AS (
  SELECT request_id, mode, unnest(regexp_extract_all(text, {RAW_TOKEN_SQL})) AS tok FROM covered WHERE mode = 'raw'
  UNION ALL
  SELECT request_id, mode, unnest(regexp_extract_all(text, {SPACE_TOKEN_SQL})) FROM covered WHERE mode = 'space'
  UNION ALL
  SELECT request_id, mode, unnest(regexp_extract_all(text, {RAW_TOKEN_SQL})) FROM covered WHERE mode = 'normalized'
), words AS (
  SELECT request_id, mode, CASE WHEN mode = 'normalized' THEN {normalize_sql('tok')} ELSE tok END AS word FROM toks
), counts AS (
  SELECT request_id, mode, word, count(*)::BIGINT AS cnt FROM words WHERE word <> '' GROUP BY ALL
)
SELECT request_id, word, cnt,
       row_number() OVER (PARTITION BY request_id
                          ORDER BY cnt DESC, CASE WHEN mode = 'normalized' THEN word ELSE {utf16_key_sql('word')} END) AS pos
FROM counts
"""
)


def _requests(job_requests: DataFrame) -> DataFrame:
    return job_requests.select(
        "request_id",
        "mode",
        drop_trailing_slash("input_path").alias("input"),
        drop_trailing_slash("output_path").alias("output"),
    )


def _ancestors(paths: DataFrame) -> DataFrame:
    return paths.select("path", F.explode(path_ancestors("path")).alias("ancestor"))


def request_matches(job_requests: DataFrame, text_lines: DataFrame) -> DataFrame:
    """``path, request_id``: every stored file (hidden ones included) at or
    below each request's input.  Small: files times the requests covering
    them."""
    req_side, _ = bounded_broadcast(_requests(job_requests).select("request_id", "input"))
    matches = (
        _ancestors(text_lines.select("path").distinct())
        .join(req_side, F.col("ancestor") == F.col("input"))
        .select("path", "request_id")
    )
    return matches


def request_status(
    job_requests: DataFrame, text_lines: DataFrame, matches: DataFrame | None = None
) -> DataFrame:
    """``request_id, status, reason``: 'accepted' with NULL reason, or
    'rejected' with the first failing rule: 'bad_mode' (mode not exactly
    raw, normalized or space), 'output_contains_input' (output equals the
    input or is a folder above it), 'missing_input' (no stored line, hidden
    files included, lies at or below the input)."""
    req = _requests(job_requests)
    matches = matches if matches is not None else request_matches(job_requests, text_lines)
    covered = matches.select("request_id").distinct().withColumn("covered", F.lit(True))
    reason = (
        F.when(~F.col("mode").isin(*MODES), "bad_mode")
        .when(
            (F.col("output") == F.col("input")) | F.col("input").startswith(F.concat(F.col("output"), F.lit("/"))),
            "output_contains_input",
        )
        .when(F.col("covered").isNull(), "missing_input")
    )
    classified = req.join(covered, "request_id", "left").withColumn("reason", reason)
    return classified.select(
        "request_id",
        F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status"),
        "reason",
    )


def request_results(job_requests: DataFrame, text_lines: DataFrame) -> DataFrame:
    """``request_id, word, cnt, pos`` for every accepted request: its input's
    visible corpus lines counted with its mode and ranked by count
    descending, then word by UTF-16 code unit (raw, space) or code point
    (normalized).

    The plan keeps the corpus side narrow: requests are matched to files on
    the small list of stored paths; each covered line is split once per mode
    that some request needs (normalised counts fold from raw ones); words
    are counted per file and mode; and only those per-file counts fan out to
    the requests that cover the file.
    """
    checkpoint_root(text_lines.sparkSession)
    matches = request_matches(job_requests, text_lines).checkpoint()
    status = request_status(job_requests, text_lines, matches)
    accepted = _requests(job_requests).join(status.where(F.col("status") == "accepted"), "request_id")
    # (path, request) pairs: one row per stored file and accepted request covering it.
    accepted_side, _ = bounded_broadcast(accepted.select("request_id", "mode"))
    coverage = matches.join(accepted_side, "request_id").select("path", "request_id", "mode").checkpoint()
    coverage_side, _ = bounded_broadcast(coverage)
    # The tokeniser a mode splits with: normalised counts start from raw tokens.
    split_mode = F.when(F.col("mode") == "space", "space").otherwise("raw")
    needed, _ = bounded_broadcast(coverage.select("path", split_mode.alias("split")).distinct())
    lines = corpus_lines(text_lines).join(needed, "path")
    toks = F.when(F.col("split") == "space", tokens_for_mode(F.col("text"), "space")).otherwise(
        tokens_for_mode(F.col("text"), "raw")
    )
    per_file = lines.select("path", "split", F.explode(toks).alias("word")).groupBy("split", "path", "word").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    fanned = per_file.join(coverage_side.withColumn("split", split_mode), ["path", "split"])
    word = F.when(F.col("mode") == "normalized", normalize_token("word")).otherwise(F.col("word"))
    counts = (
        fanned.select("request_id", "mode", word.alias("word"), "cnt")
        .where(F.col("word") != "")
        .groupBy("request_id", "mode", "word")
        .agg(F.sum("cnt").cast("bigint").alias("cnt"))
    )
    keyed = counts.withColumn(
        "__key", F.when(F.col("mode") == "normalized", F.encode("word", "UTF-8")).otherwise(word_order_key("word", "utf16"))
    )
    ranked = with_positions(keyed, [F.col("cnt").desc(), F.col("__key").asc()], group_cols=["request_id"])
    return ranked.select("request_id", "word", "cnt", "pos")


def job_request_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict for every row of the ``job_requests`` table."""
    return request_status(load_table(spark, tables_dir, "job_requests"), load_table(spark, tables_dir, "text_lines"))


def job_request_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked word counts of every accepted request."""
    return request_results(load_table(spark, tables_dir, "job_requests"), load_table(spark, tables_dir, "text_lines"))


def run_job_requests(job_requests: DataFrame, text_lines: DataFrame) -> DataFrame:
    """Validate all requests, then write each accepted request's ranked
    ``word<TAB>count`` lines to its output folder, replacing it.  Rejected
    requests write nothing.  Returns the verdicts.

    Every request is checked before any output is touched. If an accepted output
    holds a file of the two tables, or the input of any request, nothing is
    run. The results are stored by request first, so each write reads its own
    rows only."""
    status = request_status(job_requests, text_lines).cache()
    requests = _requests(job_requests)
    outputs = requests.join(status.where(F.col("status") == "accepted"), "request_id").select("request_id", "output").collect()
    check_outputs_apart([row["output"] for row in outputs], [row["input"] for row in requests.select("input").distinct().collect()])
    for row in outputs:
        check_output(row["output"], job_requests, text_lines)
    stored = f"{checkpoint_root(text_lines.sparkSession)}/request-results-{uuid4().hex}"
    request_results(job_requests, text_lines).write.partitionBy("request_id").parquet(stored)
    results = text_lines.sparkSession.read.schema("request_id bigint, word string, cnt bigint, pos bigint").parquet(stored)
    for row in outputs:
        write_counts(results.where(F.col("request_id") == row["request_id"]), row["output"])
    return status
