"""Running word counts over corpus lines that arrive as a stream.

Lines are read from a folder (or glob) of Parquet files as they appear.
Hidden files are skipped, and each ``line_id`` counts once however late a copy
arrives (Spark keeps the seen ids in its state store, so copies are dropped
across batches and restarts). Each micro-batch counts its own words and adds
them to a table of changes. The checkpoint makes a restarted job resume exactly
where it stopped, without losing or double-counting a line.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.paths import is_hidden_path
from ..functions.text import strip_leading_bom
from ..operators.aggregate import corpus_word_counts
from ..session import state_root
from .changes import ChangeTable

# A long backlog is read in batches of this many files, so a failure repeats one batch only.
FILES_PER_BATCH = 1000


def new_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``line_id, text, *keep`` of visible lines in a stream, each line once."""
    once = lines.where(~is_hidden_path("path")).select("line_id", "line_no", "text", *keep).dropDuplicates(["line_id"])
    return once.select("line_id", strip_leading_bom("text", F.col("line_no") == 1).alias("text"), *keep)


def start_batches(
    spark: SparkSession,
    source: str,
    transform: Callable[[DataFrame], DataFrame],
    apply: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool,
    max_files_per_trigger: int,
) -> StreamingQuery:
    """Start reading the Parquet files at ``source`` as a stream and giving its batches to ``apply``."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    writer = transform(reader.parquet(source)).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def totals_table(table: str) -> ChangeTable:
    return ChangeTable(table, "word string, cnt bigint", ["word"], {"cnt": F.sum})


def start_word_count_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    mode: str = "raw",
    available_now: bool = True,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start counting ``mode`` tokens of the line files at ``source``,
    adding each batch's counts to ``table`` and checkpointing to ``checkpoint``."""
    totals = totals_table(table)

    def publish(batch: DataFrame, epoch: int) -> None:
        totals.add(corpus_word_counts(batch, mode), epoch)

    return start_batches(spark, source, new_lines, publish, checkpoint, available_now, max_files_per_trigger)


def current_totals(spark: SparkSession, table: str) -> DataFrame:
    """The latest published totals."""
    return totals_table(table).read(spark)


def _digest(text: str) -> str:
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def table_source(tables_dir: str, name: str) -> str:
    """Stream source for table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    A file stream needs a folder or a glob; the one-character class makes
    this path a glob that matches exactly that table file."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Shared folder for a job's checkpoint and published table, one per source.

    Later sessions resume from it while files are only added. A source whose
    oldest file has changed was written anew, and is counted from the start."""
    files = spark.read.format("binaryFile").load(source).select("modificationTime", "length", "path")
    oldest = files.agg(F.min(F.struct(*files.columns))).first()[0]
    return f"{state_root(spark)}/lexicount/{job}/{_digest(f'{source} {oldest}')}"


def run_to_completion(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    """Process every line available now (resuming from the checkpoint) and
    return the published totals."""
    source = table_source(tables_dir, "text_lines")
    base = job_folder(spark, f"word_count_{mode}", source)
    query = start_word_count_stream(spark, source, f"{base}/table", f"{base}/checkpoint", mode)
    query.awaitTermination()
    return current_totals(spark, f"{base}/table")


def streaming_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running raw-token counts of the ``text_lines`` stream."""
    return run_to_completion(spark, tables_dir, "raw")


def streaming_normalized_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running normalised-token counts of the ``text_lines`` stream."""
    return run_to_completion(spark, tables_dir, "normalized")
