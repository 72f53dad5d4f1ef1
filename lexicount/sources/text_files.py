"""Corpus text files read straight from a file system.

Spark's text source (Hadoop's line reader) already decodes UTF-8, ends lines
at LF, CR or CRLF, drops a byte-order mark at the start of a file,
decompresses by extension (``.gz``, ``.bz2``, ...) and skips files whose
names start with ``_`` or ``.``; bytes that are not valid UTF-8 become
U+FFFD.  ``read_text_files`` adds the file path and a 1-based line number.

Line numbers are computed without gathering a file in one task: each split
of a file is numbered locally, and a small table of per-split line counts
(one row per split) gives every split its offset in the file.  Jobs that only
count words leave the numbers out, and then nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_within

# Offsets of this many splits, each with its file's path, stay within tens of megabytes.
MAX_BROADCAST_SPLITS = 200_000


def read_text_files(spark: SparkSession, path: str, recursive: bool = False, numbered: bool = True) -> DataFrame:
    """``path, line_no, text``: one row per line of every file at ``path``
    (a file, a folder or a glob; any Hadoop URI).  With ``recursive`` nested
    folders are read too (Spark skips them silently otherwise).  Without
    ``numbered`` the rows have no ``line_no``."""
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("text"),
    )
    if not numbered:
        return raw.select("path", "text")
    # A partition holds at most one full-sized split; every other split ends a file.
    most_splits = len(raw.inputFiles()) + raw.rdd.getNumPartitions()
    tagged = raw.withColumn("__row", F.monotonically_increasing_id())
    sizes = tagged.groupBy("path", "split").agg(F.count(F.lit(1)).alias("__n"), F.min("__row").alias("__first"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("path", "split", "__first", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    numbered = tagged.join(broadcast_within(offsets, most_splits, MAX_BROADCAST_SPLITS), ["path", "split"])
    line_no = (F.col("__row") - F.col("__first") + F.col("__before") + 1).cast("bigint")
    return numbered.select("path", line_no.alias("line_no"), "text")
