"""Ordering operators: ranked word lists, positions, buckets and groups.

Positions (1, 2, 3, ... in a total order) are the hard part at scale: an
unpartitioned ``row_number()`` window sends every row to one task.  Here the
rows are range-partitioned on the full sort key (Spark samples the key, so a
count shared by half the vocabulary is still spread over many tasks), sorted
within each partition, and numbered locally.  A small table of per-partition
sizes -- at most one row per partition and group -- gives each partition its
starting offset, and is broadcast back.  The numbered rows are checkpointed
before the sizes are taken, so the numbering and the sizes come from the
same stored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import word_order_key
from ..session import checkpoint_root
from .joins import bounded_broadcast

_PID = "__part"
_RID = "__row"
_FIRST = "__first_row"
_BEFORE = "__rows_before"
_N = "__rows"


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_positions(
    df: DataFrame,
    order: Sequence[Column],
    group_cols: Sequence[str] = (),
    pos_col: str = "pos",
    num_partitions: int | None = None,
    uniform: str | None = None,
) -> DataFrame:
    """Add ``pos_col``: the 1-based place of each row in ``order`` within its
    group (or overall when ``group_cols`` is empty), without gaps.

    ``group_cols`` followed by ``order`` must be unique per row; the result is
    then deterministic however the input is partitioned.

    If the order begins with ascending values of a column of evenly spread 64-bit hashes,
    name it as ``uniform``: its ranges are known then, and need no sampling,
    which would compute the rows twice.

    The rows are range-partitioned on the key, sorted and numbered within
    each partition, and checkpointed (written once to the shared checkpoint
    folder).  Partition sizes and the local numbers are then read from the
    same stored rows, so they agree whatever the optimizer does with the
    plan, and a lost executor cannot renumber anything: the lineage ends at
    the checkpoint.
    """
    checkpoint_root(df.sparkSession)
    n = num_partitions or _shuffle_partitions(df)
    keys = [F.col(g) for g in group_cols] + list(order)
    if uniform:
        # The upper 31 bits, from 0, scaled to the number of partitions.
        part = F.shiftright((F.shiftright(uniform, 33) + (1 << 30)) * n, 31).cast("int")
        dealt = df.repartitionById(n, part)
    else:
        dealt = df.repartitionByRange(n, *keys)
    tagged = (
        dealt.sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_RID, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("bigint"), 33))
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy(_PID, *group_cols).agg(F.count(F.lit(1)).alias(_N), F.min(_RID).alias(_FIRST))
    earlier = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PID,
        *group_cols,
        _FIRST,
        F.coalesce(F.sum(_N).over(earlier), F.lit(0)).alias(_BEFORE),
    )
    # ``offsets`` has at most (partitions + groups) rows; it is broadcast
    # after a size check (cheap: it is read from the checkpoint).
    offsets_side, _ = bounded_broadcast(offsets)
    out = tagged.join(offsets_side, [_PID, *group_cols], "inner")
    pos = (F.col(_RID) - F.col(_FIRST) + F.col(_BEFORE) + F.lit(1)).cast("bigint")
    return out.withColumn(pos_col, pos).drop(_PID, _RID, _FIRST, _BEFORE)


def rank_order(tie_break: str, count_col: str = "cnt", word_col: str = "word") -> list[Column]:
    """Count descending, then word ascending in the ``tie_break`` order."""
    return [F.col(count_col).desc(), word_order_key(word_col, tie_break).asc()]


def rank_words(
    counts: DataFrame,
    tie_break: str = "utf8",
    group_cols: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Ranked counts: ``word, cnt, pos`` with pos following count descending,
    then word ascending by code point (``utf8``) or UTF-16 code unit (``utf16``).
    No limit: every word gets a row.
    """
    if tie_break == "utf8":
        keyed, order = counts, [F.col("cnt").desc(), F.col("word").asc()]
    else:
        # Encode once into a column instead of in every sort and exchange.
        keyed = counts.withColumn("__key", word_order_key("word", tie_break))
        order = [F.col("cnt").desc(), F.col("__key").asc()]
    ranked = with_positions(keyed, order, group_cols=group_cols, num_partitions=num_partitions)
    return ranked.select(*group_cols, "word", "cnt", "pos")


def order_by_count(counts: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Swap to ``cnt, word`` and number rows by count descending; the order among
    equal counts is left open (here it falls out of the hash of the word)."""
    ordered = with_positions(
        counts,
        [F.col("cnt").desc(), F.xxhash64("word").asc(), F.col("word").asc()],
        num_partitions=num_partitions,
    )
    return ordered.select("cnt", "word", "pos")


def secondary_sort(
    counts: DataFrame,
    n_buckets: int,
    tie_break: str = "utf8",
    num_partitions: int | None = None,
) -> DataFrame:
    """Send each word to bucket ``cnt mod n`` (equal counts share a bucket) and
    rank it within the bucket by count descending, then word.

    Returns ``bucket, word, cnt, pos``.  Bucket 1 usually holds most of the
    vocabulary (every word seen once); the range partitioning on the full key
    splits it across tasks.
    """
    if n_buckets < 1:
        raise ValueError("n_buckets must be at least 1")
    bucketed = counts.withColumn("bucket", F.pmod(F.col("cnt"), F.lit(n_buckets)).cast("int"))
    ranked = with_positions(
        bucketed, rank_order(tie_break), group_cols=["bucket"], num_partitions=num_partitions
    )
    return ranked.select("bucket", "word", "cnt", "pos")


def group_by_frequency(counts: DataFrame, tie_break: str = "utf16") -> DataFrame:
    """One row per distinct count: ``cnt, n_words, words`` with the words in
    ascending ``tie_break`` order, rows by count descending.

    A group is one output row, so the group of words seen once -- most of the
    vocabulary -- is one array by definition.  Words are collected with their
    sort key and sorted inside the aggregate; partial aggregation combines
    them map-side before the shuffle on ``cnt``.
    """
    keyed = counts.select("cnt", F.struct(word_order_key("word", tie_break).alias("k"), F.col("word").alias("w")).alias("e"))
    grouped = keyed.groupBy("cnt").agg(
        F.count(F.lit(1)).alias("n_words"),
        F.sort_array(F.collect_list("e")).alias("entries"),
    )
    return grouped.select(
        "cnt", "n_words", F.transform("entries", lambda e: e["w"]).alias("words")
    ).orderBy(F.col("cnt").desc())


def group_in_parts(ranked: DataFrame, part_words: int = 10_000) -> DataFrame:
    """Frequency groups cut into parts of bounded size: ``cnt, first, words``.

    ``ranked`` is a result of ``rank_words``; ``first`` is the position of a
    part's first word. The group of words seen once holds most of a vocabulary,
    and in parts it never has to fit into one row or task.
    """
    part = F.floor(F.col("pos") / part_words).alias("part")
    members = F.sort_array(F.collect_list(F.struct("pos", "word")))
    parts = ranked.groupBy("cnt", part).agg(F.min("pos").alias("first"), members.alias("members"))
    return parts.select("cnt", "first", F.col("members.word").alias("words"))


def flatten_groups(parts: DataFrame) -> DataFrame:
    """Undo ``group_in_parts``: one ``word, cnt, pos`` row per group member,
    groups by count descending and members in group order."""
    members = parts.select("cnt", "first", F.posexplode("words").alias("member", "word"))
    return members.select("word", "cnt", (F.col("first") + F.col("member")).alias("pos"))


def top_k_per_group(
    counts: DataFrame,
    group_col: str,
    k: int,
    tie_break: str = "utf16",
    salts: int = 1,
) -> DataFrame:
    """The ``k`` highest-count words of every group: ``group, rank, word, cnt``,
    ranked by count descending, then word in ``tie_break`` order.

    A group may hold a large share of all rows (one hot file).  Spark applies
    such a limit within each partition before it brings a group together, so
    at most ``k`` rows of each partition meet in one task.  With very many
    partitions, ``salts`` above 1 ranks slices of each group first, cut by a
    hash of the word; the group's true top k is always among theirs.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    order = [F.col("cnt").desc(), word_order_key("word", tie_break).asc()]
    if salts > 1:
        in_slice = Window.partitionBy(group_col, F.pmod(F.xxhash64("word"), F.lit(salts))).orderBy(*order)
        counts = counts.withColumn("__r", F.row_number().over(in_slice)).where(F.col("__r") <= k)
    in_group = Window.partitionBy(group_col).orderBy(*order)
    ranked = counts.withColumn("rank", F.row_number().over(in_group)).where(F.col("rank") <= k)
    return ranked.select(group_col, F.col("rank").cast("bigint").alias("rank"), "word", "cnt")
