"""What earlier count jobs had published about a line's words when the line arrived.

Joining each line to the counts of its time must not look ahead, or a model
trained on the result would know the future. Published counts and lines are
put into one order, by word and time, and cut into ranges of equal size. Each range adds up its own
counts; what a word had before its range began is carried in from the
ranges before. A word found on a third of all lines so fills many ranges, not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import raw_tokens
from ..operators.joins import bounded_broadcast
from ..session import checkpoint_root
from ..sources.corpus import load_table, read_corpus_lines
from ..sources.count_files import accepted_pairs, parse_count_lines
from .corpus_counts import CORPUS_LINES_SQL, RAW_TOKEN_SQL
from .count_merge import COUNT_LINES_SQL


def totals_at(asked: DataFrame, published: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """``line_id, word, known_cnt, last_written_at`` for each ``line_id, word, arrived_at`` of ``asked``.

    ``published`` has ``word, cnt, written_at``. Counts written at the very time of arrival are known.
    """
    spark = asked.sparkSession
    checkpoint_root(spark)
    counts = published.groupBy("word", F.col("written_at").alias("at")).agg(F.sum("cnt").alias("cnt"))
    counts = counts.select("word", "at", F.lit(None).cast("bigint").alias("line_id"), "cnt", F.col("at").alias("written_at"))
    lines = asked.select("word", F.col("arrived_at").alias("at"), "line_id", F.lit(None).cast("bigint").alias("cnt"), F.lit(None).cast("timestamp").alias("written_at"))
    # At equal times the counts, which have no line, come first.
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = counts.unionByName(lines).repartitionByRange(parts, "word", "at", "line_id").withColumn("part", F.spark_partition_id()).checkpoint()

    # Only the first and the last word of a range can also be in another one.
    edges = ranges.groupBy("part").agg(F.array_distinct(F.array(F.min("word"), F.max("word"))).alias("edge")).select("part", F.explode("edge").alias("word"))
    edges, _ = bounded_broadcast(edges)
    sums = ranges.join(edges, ["part", "word"]).groupBy("part", "word").agg(F.sum("cnt").alias("cnt"), F.max("written_at").alias("written_at"))
    earlier = Window.partitionBy("word").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select("part", "word", F.sum("cnt").over(earlier).alias("cnt_before"), F.max("written_at").over(earlier).alias("written_before"))
    carried, _ = bounded_broadcast(carried.where("cnt_before IS NOT NULL"))

    so_far = Window.partitionBy("part", "word").orderBy("at")  # with all rows of the same time
    known = ranges.withColumn("cnt", F.sum("cnt").over(so_far)).withColumn("written_at", F.max("written_at").over(so_far))
    return known.where("line_id IS NOT NULL").join(carried, ["part", "word"], "left").select(
        "line_id",
        "word",
        (F.coalesce("cnt", F.lit(0)) + F.coalesce("cnt_before", F.lit(0))).alias("known_cnt"),
        F.coalesce("written_at", "written_before").alias("last_written_at"),
    )


def counts_known_at_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw token of each corpus line, with its total in the count files written until the line arrived."""
    lines = read_corpus_lines(spark, tables_dir, keep=["arrived_at"])
    asked = lines.select("line_id", "arrived_at", F.explode(F.array_distinct(raw_tokens("text"))).alias("word"))
    return totals_at(asked, accepted_pairs(parse_count_lines(load_table(spark, tables_dir, "count_lines"))))


COUNTS_KNOWN_AT_ARRIVAL_SQL = (
    f"WITH published AS ({COUNT_LINES_SQL} SELECT word, written_at, sum(cnt) AS cnt FROM pairs GROUP BY ALL),\n"
    "totals AS (SELECT word, written_at, sum(cnt) OVER (PARTITION BY word ORDER BY written_at) AS cnt FROM published),\n"
    f"tokens AS ({CORPUS_LINES_SQL} SELECT line_id, unnest(list_distinct(regexp_extract_all(text, {RAW_TOKEN_SQL}))) AS word FROM corpus),\n"
    "asked AS (SELECT * FROM tokens JOIN (SELECT DISTINCT line_id, arrived_at FROM text_lines) USING (line_id))\n"
    "SELECT a.line_id, a.word, coalesce(t.cnt, 0)::BIGINT AS known_cnt, t.written_at AS last_written_at\n"
    "FROM asked a ASOF LEFT JOIN totals t ON a.word = t.word AND a.arrived_at >= t.written_at"
)
