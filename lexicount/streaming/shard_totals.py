"""Keep per-word totals up to date as count files arrive.

Count lines arrive as a stream, and one file's lines may arrive in several batches.
Each batch goes through three steps:

1. ``lines/epoch=N`` stores the batch's visible lines whose ``entry_id`` was
   never stored before (a re-delivered file adds nothing). Lines are stored by
   buckets of their paths, so a batch reads earlier lines of its own files only.
2. Every file with new lines is checked again from all of its stored lines. An
   accepted file gives its per-word sums, one with a malformed line gives nothing.
3. What the files give now, less what they gave before, is added to ``changes``.

The changes are kept per word and ``written_at``, where all that is needed are sums: a word's
last ``written_at`` is the latest one that still has an accepted file. So a file
that turns out to be malformed later is taken back without looking at the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.corpus import visible_rows
from ..sources.count_files import accepted_pairs, classify_lines
from .changes import ChangeTable
from .word_count import FILES_PER_BATCH, job_folder, start_batches, table_source

LINE_COLUMNS = ("entry_id", "path", "line_no", "text", "written_at")
LINES_SCHEMA = "entry_id bigint, path string, line_no bigint, text string, written_at timestamp, epoch bigint, bucket int"
PATH_BUCKETS = 256


def changes_table(state: str) -> ChangeTable:
    return ChangeTable(
        f"{state.rstrip('/')}/changes",
        "word string, written_at timestamp, cnt bigint, n_files bigint",
        ["word", "written_at"],
        {"cnt": F.sum, "n_files": F.sum},
    )


def _given(lines: DataFrame, sign: int) -> DataFrame:
    """What each accepted file gives: ``word, written_at, cnt, n_files``, times ``sign``."""
    pairs = accepted_pairs(classify_lines(lines)).groupBy("path", "word").agg(F.sum("cnt").alias("cnt"), F.max("written_at").alias("written_at"))
    return pairs.select("word", "written_at", (F.col("cnt") * sign).alias("cnt"), F.lit(sign).cast("bigint").alias("n_files"))


def apply_batch(batch: DataFrame, epoch: int, state: str, changes: ChangeTable | None = None) -> None:
    """Apply one micro-batch of count lines to the state under ``state``."""
    spark = batch.sparkSession
    changes = changes or changes_table(state)
    if changes.has(spark, epoch):
        return
    store = f"{state.rstrip('/')}/lines"
    bucket = F.pmod(F.xxhash64("path"), F.lit(PATH_BUCKETS)).cast("int")
    rows = visible_rows(batch.select(*LINE_COLUMNS)).withColumn("bucket", bucket).dropDuplicates(["entry_id"]).persist()

    def stored(before: int, buckets: DataFrame) -> DataFrame:
        """Lines of earlier batches in the given path buckets; folders of other buckets are not read."""
        wanted = [r["bucket"] for r in buckets.select("bucket").distinct().collect()]
        if not before:
            return spark.createDataFrame([], LINES_SCHEMA)
        lines = spark.read.schema(LINES_SCHEMA).parquet(store)
        return lines.where((F.col("epoch") < before) & F.col("bucket").isin(wanted))

    # An empty first batch leaves the folder in place for those after it.
    new = rows.join(stored(epoch, rows).select("entry_id"), "entry_id", "left_anti")
    new.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{store}/epoch={epoch}")
    rows.unpersist()

    lines = spark.read.schema(LINES_SCHEMA).parquet(store).where(F.col("epoch") == epoch)
    touched = lines.select("bucket", "path").distinct()
    before = stored(epoch, touched).join(touched, ["bucket", "path"], "left_semi")
    given = _given(before.unionByName(lines), 1)
    changes.add(given.unionByName(_given(before, -1)) if epoch else given, epoch)


def start_shard_totals_stream(
    spark: SparkSession,
    source: str,
    state: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start upserting count files from ``source`` into the totals under ``state``."""
    changes = changes_table(state)
    return start_batches(
        spark,
        source,
        lambda lines: lines.select(*LINE_COLUMNS),
        lambda batch, epoch: apply_batch(batch, epoch, state, changes),
        checkpoint,
        available_now,
        max_files_per_trigger,
    )


def current_totals(spark: SparkSession, state: str) -> DataFrame:
    """The totals after the last finished batch: ``word, cnt, n_files, last_written_at``."""
    held = F.when(F.col("n_files") > 0, F.col("written_at"))
    totals = changes_table(state).read(spark).groupBy("word")
    return totals.agg(F.sum("cnt").alias("cnt"), F.sum("n_files").alias("n_files"), F.max(held).alias("last_written_at")).where("n_files > 0")


def upsert_shard_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every count-file line available now to the running totals
    (resuming from the checkpoint) and return the totals."""
    source = table_source(tables_dir, "count_lines")
    base = job_folder(spark, "shard_totals", source)
    query = start_shard_totals_stream(spark, source, f"{base}/state", f"{base}/checkpoint")
    query.awaitTermination()
    return current_totals(spark, f"{base}/state")
