"""Tables kept up to date by small changes, written from ``foreachBatch``.

Each batch of a stream adds one run of rows; rows with equal keys are merged,
by sums for counts, when the table is read. As in a binary counter, every second batch is
written together with the run before it, every fourth with the last three, and
so on: a table of ``n`` batches is read from ``log n`` runs, and a change is
rewritten ``log n`` times at most. No batch rewrites the whole table for a few changes.

A run counts once its ``_SUCCESS`` marker is there. A batch that is replayed after
a failure finds its run and adds nothing, or replaces a half-written one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class ChangeTable:
    """``keys`` are the columns that tell rows apart; ``merge`` has a function for each other column.

    Rows whose merged values are all zero or null are left out.
    """

    folder: str
    schema: str
    keys: Sequence[str]
    merge: dict[str, Callable[[str], Column]] = field(default_factory=dict)
    _made: set[str] = field(default_factory=set, repr=False)
    _merged: list[str] = field(default_factory=list, repr=False)

    def _runs(self, spark: SparkSession) -> list[tuple[int, int, str]]:
        """(first batch, last batch, path) of finished runs that make up the table, newest first."""
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.folder)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            path = status.getPath()
            if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
                first, last = path.getName().removeprefix("batches-").split("-")
                found.append((int(first), int(last), path.toString()))
        runs = []
        for first, last, path in sorted(found, key=lambda r: (-r[1], r[0])):
            if not runs or last < runs[-1][0]:
                runs.append((first, last, path))
        return runs

    def has(self, spark: SparkSession, batch: int) -> bool:
        return any(last >= batch for _, last, _ in self._runs(spark))

    def _merge_rows(self, rows: DataFrame) -> DataFrame:
        if not self.merge:
            return rows.distinct()
        merged = rows.groupBy(*self.keys).agg(*(how(c).alias(c) for c, how in self.merge.items()))
        unchanged = F.lit(True)
        for column in self.merge:
            unchanged &= F.coalesce(F.col(column).cast("string") == "0", F.lit(True))
        return merged.where(~unchanged)

    def add(self, changes: DataFrame, batch: int) -> None:
        """Add the rows of a batch, unless it was added before. Batches come in order."""
        spark = changes.sparkSession
        runs = self._runs(spark)
        if runs and runs[0][1] >= batch:
            return
        first = batch + 1 - ((batch + 1) & -(batch + 1))
        earlier = [path for _, last, path in runs if last >= first]
        rows = changes.select(*spark.createDataFrame([], self.schema).columns)
        if earlier:
            rows = rows.unionByName(spark.read.schema(self.schema).parquet(*earlier))
        path = f"{self.folder.rstrip('/')}/batches-{first:012d}-{batch:012d}"
        self._merge_rows(rows).write.mode("overwrite").parquet(path)
        # Readers may still use the runs merged just now, so those merged by the batch before go.
        for old in self._merged:
            there = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old)
            there.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(there, True)
        self._merged = [old for old in earlier if old.rsplit("/", 1)[-1] in self._made]
        self._made.add(path.rsplit("/", 1)[-1])

    def read(self, spark: SparkSession) -> DataFrame:
        """The table after the last finished batch."""
        runs = [path for _, _, path in self._runs(spark)]
        if not runs:
            return spark.createDataFrame([], self.schema)
        return self._merge_rows(spark.read.schema(self.schema).parquet(*runs))
