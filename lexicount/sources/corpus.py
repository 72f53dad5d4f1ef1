"""Corpus lines as a file reader sees them, from a table of stored lines.

A line table (``line_id, path, line_no, text, ...``) may hold re-delivered
copies (same ``line_id``, identical row) and lines of files that a file
reader skips.  ``corpus_lines`` applies the reader's rules so that every
counting job starts from the same visible lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.paths import is_hidden_path
from ..functions.text import strip_leading_bom
from ..operators.dedupe import distinct_by_key

LINE_COLUMNS = ("line_id", "path", "line_no", "text")


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its input arrives in
    fewer partitions than that (a large file with one row group is read by
    one task).  Well-partitioned inputs -- the normal case at scale -- pass
    through unchanged, so no shuffle is added there.

    The partition count is read from ``scan`` (the plain table scan that
    ``df`` is derived from, default ``df`` itself): asking a frame that
    already holds exchanges would make adaptive execution run them."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (scan if scan is not None else df).rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def visible_rows(lines: DataFrame) -> DataFrame:
    """Rows whose path has no folder or file name starting with '_' or '.'."""
    return lines.where(~is_hidden_path("path"))


def corpus_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per distinct ``line_id`` of a visible file, with a leading
    U+FEFF removed from line 1.  NULL text stays NULL (it has no tokens).
    ``keep`` names further columns to keep.

    The hidden-file filter runs first so that it reaches the Parquet scan;
    the copy check then only looks at the ids of visible rows.
    """
    visible = visible_rows(lines.select(*LINE_COLUMNS, *keep))
    once = spread(distinct_by_key(visible, "line_id"), scan=lines)
    return once.withColumn("text", strip_leading_bom("text", F.col("line_no") == 1))


def read_corpus_lines(spark: SparkSession, tables_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """Visible corpus lines of the ``text_lines`` table in ``tables_dir``."""
    return corpus_lines(load_table(spark, tables_dir, "text_lines"), keep)


def document_lines(documents: DataFrame) -> DataFrame:
    """A documents table (``doc_id, text``) as corpus input: one row per
    ``doc_id``; a text may span many lines, which the tokenisers split on.
    The ids are unique, so no copy check is needed."""
    return spread(documents.select(F.col("doc_id").alias("line_id"), "text"))
