"""Exact duplicates through an updatable index of the digests of live texts.

Texts are equal when they are identical after each run of ASCII white space
(space, tab, LF, VT, FF, CR) is replaced by one space. The index is a table of
entries ``bucket, digest, keep_id, group_size`` spread by digest. Each bucket is
opened as a cuckoo filter whose slots also name the stored digest behind them:
a tag that matches is checked against the stored SHA-256 before it counts.

Null and empty texts are equal to each other. Rows that repeat both text and
id count as members of the group and share its result.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm.common import attach_groups, id_and_text, keep_rows, shuffle_partitions, slices, stored, table

ENTRY = "bucket int, digest binary, keep_id long, group_size long"
BUCKETS = 4096  # at least
TEXTS_PER_BUCKET = 100_000  # about 30 MB of entries in a task
STORED, DELETE, INSERT = 0, 1, 2  # the order in which a bucket's rows are applied

_NOT_ONE_SPACE = re.compile(rb"[\x20\x09-\x0D]{2,}|[\x09-\x0D]")


class CuckooIndex:
    """Digests with a value each: insert, find and delete take constant time.

    A digest's 16-bit tag sits in one of two buckets of four slots, each
    reached from the other through the tag. ``keys`` holds the full digests.
    """

    SLOTS = 4
    MOVES = 200

    def __init__(self, buckets: int = 64):
        self.keys: list[bytes | None] = []
        self.values: list[list[int]] = []
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.tags = [0] * (buckets * self.SLOTS)
        self.refs = [-1] * (buckets * self.SLOTS)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        tag = int.from_bytes(digest[-2:], "little") or 1
        first = int.from_bytes(digest[-10:-2], "little") & self.mask
        return tag, first, self._other(first, tag)

    def _other(self, bucket: int, tag: int) -> int:
        return bucket ^ (tag * 0x9E3779B1 >> 7 & self.mask)

    def _slot(self, digest: bytes) -> int:
        tag, *buckets = self._places(digest)
        for bucket in buckets:
            for slot in range(bucket * self.SLOTS, (bucket + 1) * self.SLOTS):
                if self.tags[slot] == tag and self.keys[self.refs[slot]] == digest:
                    return slot
        return -1

    def find(self, digest: bytes) -> list[int] | None:
        """The digest's value, which the caller may change in place."""
        slot = self._slot(digest)
        return None if slot < 0 else self.values[self.refs[slot]]

    def insert(self, digest: bytes, value: list[int]) -> None:
        """Add a digest that the index does not hold."""
        self.keys.append(digest)
        self.values.append(value)
        if not self._place(len(self.keys) - 1):
            self._resize()

    def _place(self, ref: int) -> bool:
        tag, bucket, other = self._places(self.keys[ref])
        for move in range(self.MOVES):
            for b in (bucket, other):
                for slot in range(b * self.SLOTS, (b + 1) * self.SLOTS):
                    if not self.tags[slot]:
                        self.tags[slot], self.refs[slot] = tag, ref
                        return True
            slot = other * self.SLOTS + move % self.SLOTS
            self.tags[slot], tag = tag, self.tags[slot]
            self.refs[slot], ref = ref, self.refs[slot]
            bucket = other
            other = self._other(bucket, tag)
        return False

    def _resize(self) -> None:
        """Double the filter and fill it again from the stored digests."""
        live = [(k, v) for k, v in zip(self.keys, self.values) if k is not None]
        self.keys, self.values = [k for k, _ in live], [v for _, v in live]
        buckets = self.mask + 1
        while True:
            buckets *= 2
            self._clear(buckets)
            if all(map(self._place, range(len(self.keys)))):
                return

    def delete(self, digest: bytes) -> bool:
        slot = self._slot(digest)
        if slot < 0:
            return False
        self.keys[self.refs[slot]] = None
        self.tags[slot], self.refs[slot] = 0, -1
        return True

    def items(self):
        return ((k, v) for k, v in zip(self.keys, self.values) if k is not None)


def text_digest(text: bytes) -> bytes:
    return hashlib.sha256(_NOT_ONE_SPACE.sub(b" ", text)).digest()


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, digest``: SHA-256 of each whole text with its white space made even."""

    def run(batches):
        for part in slices(batches):
            texts = part.column(1).cast(pa.binary()).to_pylist()
            found = [text_digest(t) for t in texts]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.binary())], ["doc_id", "digest"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, digest binary")


def _entries(items, bucket: int) -> pa.RecordBatch:
    items = list(items)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(items), bucket, np.int32)),
            pa.array([k for k, _ in items], pa.binary()),
            pa.array([v[0] for _, v in items], pa.int64()),
            pa.array([v[1] for _, v in items], pa.int64()),
        ],
        ["bucket", "digest", "keep_id", "group_size"],
    )


def _collapse(batches):
    """One row per digest of each batch, so that a text with very many copies
    reaches its bucket as a few rows."""
    for batch in batches:
        groups = pa.Table.from_batches([batch]).group_by("digest").aggregate([("doc_id", "min"), ("doc_id", "count")])
        for part in groups.to_batches():
            yield pa.RecordBatch.from_arrays(
                [part.column("digest"), part.column("doc_id_min"), part.column("doc_id_count")],
                ["digest", "keep_id", "group_size"],
            )


def _apply_changes(batches):
    bucket, index = None, CuckooIndex()
    for batch in batches:
        for at, digest, keep_id, size, action in zip(*(c.to_pylist() for c in batch.columns)):
            if at != bucket:
                if index.keys:
                    yield _entries(index.items(), bucket)
                bucket, index = at, CuckooIndex()
            known = index.find(digest)
            if action == DELETE:
                if known is not None:
                    index.delete(digest)
            elif known is None:
                index.insert(digest, [keep_id, size])
            else:
                known[0], known[1] = min(known[0], keep_id), known[1] + size
    if index.keys:
        yield _entries(index.items(), bucket)


def update_index(
    entries: DataFrame | None, inserted: DataFrame | None = None, deleted: DataFrame | None = None, buckets: int = BUCKETS
) -> DataFrame:
    """The index after a change: first ``deleted`` digests go, then documents enter.

    ``entries`` is an earlier result (None: an empty index) made with as many
    ``buckets``; ``inserted`` has ``doc_id, digest``; ``deleted`` has ``digest``.
    A digest that is deleted goes with all its copies; unknown ones are ignored.
    Each bucket is one task's work and holds its share of the distinct texts.
    """
    parts = []
    if entries is not None:
        parts.append(entries.select("digest", "keep_id", "group_size", F.lit(STORED).alias("action")))
    if deleted is not None:
        nothing = F.lit(0).cast("long")
        parts.append(deleted.select("digest", nothing.alias("keep_id"), nothing.alias("group_size"), F.lit(DELETE).alias("action")))
    if inserted is not None:
        collapsed = inserted.select("doc_id", "digest").mapInArrow(_collapse, "digest binary, keep_id long, group_size long")
        parts.append(collapsed.withColumn("action", F.lit(INSERT)))
    changes = parts[0]
    for part in parts[1:]:
        changes = changes.unionByName(part)
    bucket = F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")
    return (
        changes.select(bucket.alias("bucket"), "digest", "keep_id", "group_size", "action")
        .repartition(min(buckets, max(shuffle_partitions(changes), buckets // BUCKETS)), "bucket")
        .sortWithinPartitions("bucket", "action")
        .mapInArrow(_apply_changes, ENTRY)
    )


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, digest`` for every row of ``docs``;
    of equal texts the smallest id is the one that stays."""
    digests = stored(text_digests(docs, id_col, text_col))
    buckets = max(BUCKETS, digests.count() // TEXTS_PER_BUCKET)
    groups = stored(update_index(None, digests, buckets=buckets)).drop("bucket")
    return attach_groups(digests, groups, "digest", "group_size").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "digest"
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text, that with the smallest ``doc_id``."""
    return keep_rows(docs, duplicate_groups(docs).withColumnRenamed("digest", "mark"), text_digest)


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the document that stays for its text."""
    found = duplicate_groups(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


DOCUMENT_DUPLICATES_SQL = r"""
WITH normal AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       sha256(text) AS text_sha256
FROM normal
WINDOW same AS (PARTITION BY text)
"""
