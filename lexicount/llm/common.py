"""Pieces shared by the operators of this subpackage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lexicount.operators.joins import filter_by_keys
from lexicount.session import checkpoint_root

# A group with more than this part of all rows counts as large; by arithmetic
# there are at most this many such groups, which bounds what is broadcast.
LARGE_GROUPS = 2000

# Rows held as Python objects at once, so that long texts do not add up.
ROWS_AT_ONCE = 256


def table(spark, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text`` alone; a null text counts as empty."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from the files."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or where ``df`` has such a column, that name with underscores added."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def slices(batches: Iterable[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Give each row the columns of its group; a group may hold any share of the rows.

    ``groups`` has one row per key with the number of rows in ``size``. Groups
    above 1/2000 of all rows number at most 2000 and are broadcast; the others
    are joined by a shuffle in which no key is large. Both inputs are read more
    than once, so pass stored frames.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) * LARGE_GROUPS > total
    large = F.broadcast(groups.where(is_large))
    return rows.join(large, key).unionByName(
        rows.join(F.broadcast(groups.where(is_large).select(key)), key, "left_anti").join(groups.where(~is_large), key)
    )


def keep_rows(docs: DataFrame, found: DataFrame, mark: Callable[[bytes], bytes | int]) -> DataFrame:
    """The rows of ``docs`` that ``found`` keeps.

    ``found`` has ``doc_id, mark, kept`` for each row, where ``mark`` is what the
    function of that name makes of its text. Ids that occur once decide alone.
    Rows that share an id are told apart by their marks, and those that share
    both stay as one row.
    """
    found = stored(found.select("doc_id", "mark", "kept"))
    gone = found.where("NOT kept").select("doc_id")
    repeated = stored(found.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return filter_by_keys(docs, stored(gone), ["doc_id"], keep=False)
    own_mark = free_name(docs, "_mark")
    place, names = docs.columns.index("text"), [*docs.columns, own_mark]

    def run(batches):
        for part in slices(batches):
            marks = [mark(t or b"") for t in part.column(place).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(marks)], names)

    schema = StructType([*docs.schema.fields, StructField(own_mark, found.schema["mark"].dataType)])
    marked = filter_by_keys(docs, repeated, ["doc_id"], keep=True).mapInArrow(run, schema)
    kept = filter_by_keys(found.where("kept"), repeated, ["doc_id"], keep=True).withColumnRenamed("mark", own_mark)
    several = filter_by_keys(marked, stored(kept), ["doc_id", own_mark], keep=True).dropDuplicates(["doc_id", own_mark]).drop(own_mark)
    return filter_by_keys(docs, stored(gone.unionByName(repeated)), ["doc_id"], keep=False).unionByName(several)
