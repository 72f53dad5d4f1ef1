"""Word counts per hour over corpus lines that arrive as a stream.

A line belongs to the hour of its ``arrived_at``, however late the stream delivers
it. An hour closes, and its counts are published, once lines arrive that are
``allowed_delay`` younger than its end. Lines of an hour that is closed already are listed in
a table of their own, and correct the published counts. A windowed aggregation
with a watermark would drop them instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.aggregate import corpus_word_counts
from .changes import ChangeTable
from .word_count import FILES_PER_BATCH, job_folder, new_lines, start_batches, table_source

MICROS_PER_HOUR = 3_600_000_000


def hour_of(time: Column) -> Column:
    """The start of a time's hour, on the full hour in UTC whatever the session's time zone."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


@dataclass
class HourlyCounts:
    """The tables of one stream, under the folder ``state``."""

    state: str
    allowed_delay_us: int = MICROS_PER_HOUR

    def __post_init__(self):
        root = self.state.rstrip("/")
        self.counts = ChangeTable(f"{root}/counts", "hour timestamp, word string, cnt bigint", ["hour", "word"], {"cnt": F.sum})
        self.late = ChangeTable(f"{root}/late", "line_id bigint, arrived_at timestamp, batch bigint", ["line_id", "arrived_at", "batch"])
        self.newest = ChangeTable(f"{root}/newest", "source int, arrived_at timestamp", ["source"], {"arrived_at": F.max})

    def closed_until(self, spark: SparkSession):
        """The time before which all hours are closed; None before the first line."""
        micros = F.unix_micros(F.max("arrived_at")) - F.lit(self.allowed_delay_us)
        return self.newest.read(spark).agg(hour_of(F.timestamp_micros(micros))).first()[0]

    def apply_batch(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        if self.newest.has(spark, epoch):  # written last, so this batch is done
            return
        closed = self.closed_until(spark)
        lines = batch.withColumn("hour", hour_of(F.col("arrived_at"))).persist()
        self.counts.add(corpus_word_counts(lines, "raw", keep=["hour"]), epoch)
        late = lines.where(F.lit(False) if closed is None else F.col("hour") < F.lit(closed))
        self.late.add(late.withColumn("batch", F.lit(epoch).cast("bigint")), epoch)
        self.newest.add(lines.groupBy(F.lit(0).cast("int").alias("source")).agg(F.max("arrived_at").alias("arrived_at")), epoch)
        lines.unpersist()

    def published(self, spark: SparkSession) -> DataFrame:
        """``hour, word, cnt`` of all closed hours, with what late lines added."""
        closed = self.closed_until(spark)
        return self.counts.read(spark).where(F.lit(False) if closed is None else F.col("hour") < F.lit(closed))


def start_hourly_stream(
    spark: SparkSession,
    source: str,
    counts: HourlyCounts,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start counting the line files at ``source`` by hour."""
    return start_batches(
        spark, source, lambda lines: new_lines(lines, ("arrived_at",)), counts.apply_batch, checkpoint, available_now, max_files_per_trigger
    )


def hourly_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``hour, word, cnt`` of the ``text_lines`` stream, read to its end, at which all hours are closed."""
    source = table_source(tables_dir, "text_lines")
    base = job_folder(spark, "hourly_word_count", source)
    counts = HourlyCounts(f"{base}/state")
    start_hourly_stream(spark, source, counts, f"{base}/checkpoint").awaitTermination()
    return counts.counts.read(spark)


HOURLY_WORD_COUNT_SQL = r"""
SELECT date_trunc('hour', arrived_at) AS hour, word, count(*)::BIGINT AS cnt
FROM (
    SELECT arrived_at, unnest(regexp_extract_all(
        CASE WHEN line_no = 1 THEN regexp_replace(text, '^\x{FEFF}', '') ELSE text END, '[^ \t\n\r\f]+')) AS word
    FROM (SELECT DISTINCT line_id, path, line_no, text, arrived_at FROM text_lines)
    WHERE NOT regexp_matches(regexp_replace(path, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*', ''), '(^|/)[_.]')
)
GROUP BY ALL
"""
