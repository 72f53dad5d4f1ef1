"""One row per key when re-delivered copies share a key.

Input tables promise that rows equal in their id column are exact copies.
A plain ``dropDuplicates`` would shuffle every row, text included, by the id.
Copies are rare, so instead only the id column is shuffled to find the ids
that occur more than once; when that set is small enough to broadcast (it is
counted first), every row is filtered map-side against it and no row text
moves at all.  Beyond the bound the rows are joined to the repeated ids with
a shuffle-hash join (no sort of the text); frames without a row identity
fall back to ``dropDuplicates``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..session import checkpoint_root
from .joins import DEFAULT_MAX_BROADCAST_ROWS, bounded_broadcast

_ROW_ID = "__row_identity"
_KEEP = "__keep_identity"
_COPIES = "__copies"


def _with_row_identity(df: DataFrame) -> DataFrame | None:
    """``df`` plus a stable per-row identity when it is a direct file scan
    that exposes the ``_metadata`` column, else None.

    The identity is a 64-bit hash of (file, row index): one long keeps the
    aggregate below a hash aggregate.  Two copies of one id would both
    survive only if their identities collided, a 2**-64 event.
    """
    try:
        return df.withColumn(
            _ROW_ID,
            F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index")),
        )
    except AnalysisException:
        return None


def distinct_by_key(
    df: DataFrame,
    key: str,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Keep exactly one row per value of ``key``; rows sharing a key must be
    identical, so which copy survives does not matter.
    """
    checkpoint_root(df.sparkSession)
    tagged = _with_row_identity(df)
    if tagged is not None:
        # Ids seen more than once, each with the identity of the copy to keep.
        repeated = (
            tagged.groupBy(key)
            .agg(F.count(F.lit(1)).alias(_COPIES), F.min(_ROW_ID).alias(_KEEP))
            .where(F.col(_COPIES) > 1)
            .select(key, _KEEP)
            .checkpoint()  # counted and joined below, but searched for once
        )
        side, n = bounded_broadcast(repeated, max_broadcast_rows)
        if n == 0:
            return df
        if side is repeated:
            # Too many repeated ids to broadcast: both sides are shuffled by
            # the id, and the repeated ids (a small share of each partition)
            # become the hash table, so the lines are streamed, never sorted.
            side = repeated.hint("shuffle_hash")
        return (
            tagged.join(side, key, "left")
            .where(F.col(_KEEP).isNull() | (F.col(_KEEP) == F.col(_ROW_ID)))
            .select(*df.columns)
        )

    repeated = df.groupBy(key).count().where(F.col("count") > 1).select(key).checkpoint()
    side, n = bounded_broadcast(repeated, max_broadcast_rows)
    if n == 0:
        return df
    if side is not repeated:
        unique_rows = df.join(side, key, "left_anti")
        copied_rows = df.join(side, key, "left_semi").dropDuplicates([key])
        return unique_rows.unionByName(copied_rows)
    return df.dropDuplicates([key])
