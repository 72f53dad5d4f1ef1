"""Tokenisers and word orders on small hand-built lines, odd rows included."""

from __future__ import annotations

import os
import subprocess
import sys
from collections import Counter

from pyspark.sql import functions as F

from lexicount.operators.aggregate import corpus_word_counts
from lexicount.operators.ranking import rank_words
from lexicount.operators.tokenize import tokenize

DELIMITER_ROWS = ["a\tb  a", "c\fa\rb", "x\x0by x\u00a0y x\u3000y", "", "   ", None]


def _lines(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id bigint, text string")


def _counts(spark, texts, mode):
    return {r["word"]: r["cnt"] for r in corpus_word_counts(_lines(spark, texts), mode).collect()}


def test_raw_tokens_split_on_space_tab_lf_cr_formfeed(spark):
    got = _counts(spark, DELIMITER_ROWS, "raw")
    assert got == {"a": 3, "b": 2, "c": 1, "x\x0by": 1, "x\u00a0y": 1, "x\u3000y": 1}


def test_space_tokens_keep_tabs_and_formfeeds(spark):
    got = _counts(spark, DELIMITER_ROWS, "space")
    assert got == {"a": 1, "a\tb": 1, "b": 1, "c\fa": 1, "x\x0by": 1, "x\u00a0y": 1, "x\u3000y": 1}


def test_normalized_tokens(spark):
    rows = ["The the THE, don't", "e-mail a_b 3.14 --- café cafe\u0301", "你好，世界 x² \u0663", "İ ΟΔΟΣ"]
    got = _counts(spark, rows, "normalized")
    assert got == {
        "the": 3, "dont": 1, "email": 1, "ab": 1, "314": 1, "café": 1, "cafe": 1,
        "你好世界": 1, "x": 1, "\u0663": 1, "i\u0307": 1, "οδος": 1,
    }


def test_line_cleanup_equals_token_cleanup(spark):
    # Made-up lines mixing scripts, marks and separators.
    rows = ["ΑΣ\x0bΒ x.y\tz ΣΑΣ-ΑΣ", "a\u00a0Σ b!", "\ufeffword ."]
    per_line = Counter(r["token"] for r in tokenize(_lines(spark, rows), "normalized").collect())
    raw = tokenize(_lines(spark, rows), "raw").select(
        F.lower(F.regexp_replace("token", r"[^\p{L}\p{Nd}]+", "")).alias("t")
    )
    per_token = Counter(r["t"] for r in raw.collect() if r["t"])
    assert per_line == per_token


def test_token_positions_count_kept_tokens(spark):
    rows = tokenize(_lines(spark, ["  a b\t\tc ", "-- x", None]), "normalized").collect()
    assert sorted((r["line_id"], r["token_no"], r["token"]) for r in rows) == [(0, 1, "a"), (0, 2, "b"), (0, 3, "c"), (1, 1, "x")]


def test_tie_breaks_differ_only_above_bmp(spark):
    row = ["b a B 10 9 é \uff5e \U0001f600 z z"]
    counts = corpus_word_counts(_lines(spark, row), "raw")
    utf8 = [r["word"] for r in rank_words(counts, "utf8").orderBy("pos").collect()]
    utf16 = [r["word"] for r in rank_words(counts, "utf16").orderBy("pos").collect()]
    start = ["z", "10", "9", "B", "a", "b", "é"]
    assert utf8 == start + ["\uff5e", "\U0001f600"]
    assert utf16 == start + ["\U0001f600", "\uff5e"]


def test_lowercasing_ignores_the_locale():
    # The locale is fixed when a JVM starts, so this needs a process of its own.
    script = (
        "from pyspark.sql import SparkSession\n"
        "from lexicount.functions.text import normalize_token\n"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "row = spark.createDataFrame([('TITLE',)], 'w string').select(normalize_token('w')).first()\n"
        "print('lowercased', row[0])\n"
    )
    env = os.environ | {"JAVA_TOOL_OPTIONS": "-Duser.language=tr -Duser.country=TR", "PYTHONPATH": os.pathsep.join(sys.path)}
    env = {name: value for name, value in env.items() if not name.startswith("PYSPARK_GATEWAY")}
    done = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True, timeout=120)
    assert "lowercased title" in done.stdout, done.stderr[-2000:]
