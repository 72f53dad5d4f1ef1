"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Default bound on the rows of a side that may be broadcast.  Key-only sides
# (one or two narrow columns) of this many rows stay in the tens of megabytes.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_MAX_BROADCAST_BYTES = 64 << 20


def bounded_broadcast(
    small: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS, max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES
) -> tuple[DataFrame, int]:
    """Return ``(side, n)``: ``small`` wrapped in a broadcast hint when it has
    at most ``max_rows`` rows and ``max_bytes`` of text (long paths add up),
    else unchanged so that Spark shuffles both sides.

    The sizes are one extra job over ``small`` only; callers pass narrow
    key-only frames, so the check is cheap next to the join it protects.
    """
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in small.schema if isinstance(f.dataType, (StringType, BinaryType))]
    n, size = small.agg(F.count(F.lit(1)), F.sum(sum(texts, F.lit(0)))).first()
    if n <= max_rows and (size or 0) <= max_bytes:
        return F.broadcast(small), n
    return small, n


def broadcast_within(small: DataFrame, row_bound: int, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``small`` when ``row_bound`` -- an upper bound on its rows,
    proven from a smaller input it derives from -- is within ``max_rows``.
    Use it where counting ``small`` itself would recompute a large plan."""
    return F.broadcast(small) if row_bound <= max_rows else small


def filter_by_keys(
    df: DataFrame,
    keys: DataFrame,
    on: list[str],
    keep: bool,
    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Keep (``keep=True``, semi join) or drop (anti join) rows of ``df`` whose
    ``on`` columns occur in ``keys``.  ``keys`` is broadcast behind a size check;
    beyond the bound the join falls back to a shuffle on ``on``.
    """
    side, _ = bounded_broadcast(keys.select(*on).distinct(), max_rows)
    return df.join(side, on, "left_semi" if keep else "left_anti")
