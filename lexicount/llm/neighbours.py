"""Nearest neighbours by cosine, found along several Hilbert curves.

Vectors are projected to a few dimensions, in a new direction and with a new
shift for each curve, and ordered along it. Each curve is cut into segments of
equal numbers of vectors, as near as equal vectors allow. A query looks through its own segment and those next
to it; the candidates of all curves are merged and ranked by exact cosine. Larger
tables have more segments, and small ones have one, in which every pair is compared.

Vectors that are null, zero, of another length than most, or that hold null or
non-finite parts take no part. Ties go to the smaller id. Queries with no other
vector have no rows; with fewer than ``k`` candidates all are given.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.llm.common import shuffle_partitions, slices, table
from lexicount.llm.curves import hilbert_keys

CURVES = 24
DIMS, CELL_BITS = 6, 8
COMPARED_WHOLE = 1000  # vectors of which each query looks at all
SAMPLED = 20_000  # most vectors from which segment limits are taken
QUERIES_AT_ONCE = 512
SEGMENT_BLOCK = 50_000  # vectors that a task holds at once


@dataclass
class Curves:
    directions: np.ndarray  # curve, vector part, dimension
    shifts: np.ndarray
    scale: float
    starts: list[np.ndarray]
    shares: list[np.ndarray]  # part of the vectors in each segment

    def keys(self, unit: np.ndarray, curve: int) -> np.ndarray:
        places = (unit @ self.directions[curve] * self.scale + self.shifts[curve]) / 8 + 0.5
        return hilbert_keys(np.clip(places * (1 << CELL_BITS), 0, (1 << CELL_BITS) - 1), CELL_BITS)

    def segments(self, unit: np.ndarray, curve: int) -> np.ndarray:
        return np.searchsorted(self.starts[curve], self.keys(unit, curve), side="right")


def segments_for(vectors: int) -> int:
    """Segments that each curve is cut into: 79 for 2000 vectors, 109 for 50,000, and 294 for a billion."""
    return 1 if vectors <= COMPARED_WHOLE else int(37 * vectors**0.1)


def make_curves(unit: np.ndarray, curves: int, segments: int) -> Curves:
    """Random directions and shifts; limits at which the given vectors fall into equal parts."""
    rng, size = np.random.default_rng(7), unit.shape[1]
    directions = np.stack([np.linalg.qr(rng.normal(size=(size, min(DIMS, size))))[0] for _ in range(curves)])
    made = Curves(directions, rng.uniform(-0.5, 0.5, (curves, min(DIMS, size))), size**0.5, [], [])
    for c in range(curves):
        keys = np.sort(made.keys(unit, c))
        made.starts.append(keys[np.arange(1, segments) * len(keys) // segments] if len(keys) else keys)
        sizes = np.bincount(np.searchsorted(made.starts[c], keys, side="right"), minlength=segments)
        made.shares.append(sizes / max(len(keys), 1))
    return made


def _matrix(column: pa.Array, dtype=np.float64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    # Scaled by the largest part first, so that squares neither overflow nor vanish.
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    curves: int = CURVES,
    segments: int | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id, rank, vec_id, score``: up to ``k`` nearest of ``vectors`` to each of ``queries``.

    Without ``segments`` their number follows that of the vectors.
    """
    # Single precision takes half the room on the way; all sums are in double precision.
    single = vectors.schema[vector_col].dataType.simpleString() == "array<float>" == queries.schema[vector_col].dataType.simpleString()
    parts = "array<float>" if single else "array<double>"

    def valid(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(parts).alias("x")).dropna()
        fine = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        return rows.where(fine & F.exists("x", lambda v: v != 0))

    rows = valid(vectors)
    size = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    total, size = size["count"], size["size"]
    segments = segments or segments_for(total)
    curves = curves if segments > 1 else 1
    rows, asked = (df.where(F.size("x") == size) for df in (rows, valid(queries)))
    sample = rows.select("x").sample(min(1.0, SAMPLED / total), seed=3).toArrow().column("x").combine_chunks()
    made = make_curves(_unit(_matrix(sample)) if len(sample) else np.zeros((0, size)), curves, segments)

    # A segment with many equal vectors is larger than the others, and is compared in more blocks.
    blocks = [np.maximum(np.ceil(share * total / SEGMENT_BLOCK), 1).astype(np.int64) for share in made.shares]

    def spread(batches, asks):
        """Vectors for their own segment of each curve; queries for all blocks of that and those on both sides."""
        for part in slices(batches, 4096):
            unit, ids = _unit(_matrix(part.column(1))), part.column(0).to_numpy()
            for c in range(curves):
                own = made.segments(unit, c)
                for segment in (own - 1, own, own + 1) if asks else (own,):
                    row = np.flatnonzero((segment >= 0) & (segment < segments))
                    parts = blocks[c][segment[row]]
                    if asks:
                        row = np.repeat(row, parts)
                        block = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
                    else:
                        block = (ids[row].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) % parts
                    place = [pa.array(a.astype(np.int32)) for a in (segment[row] + c * segments, block)]
                    yield pa.RecordBatch.from_arrays([*place, *part.take(pa.array(row)).columns], ["segment", "block", "id", "x"])

    layout = f"segment int, block int, id long, x {parts}"
    targets = rows.mapInArrow(lambda b: spread(b, False), layout)
    asked = asked.mapInArrow(lambda b: spread(b, True), layout)
    both = targets.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)))
    found = (
        both.repartition(shuffle_partitions(both), "segment", "block")
        .sortWithinPartitions("segment", "block", "asks", "id")
        .select("segment", "block", "asks", "id", "x")
        .mapInArrow(lambda b: _rank_blocks(b, k), "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _rank_blocks(batches, k: int):
    """Compare the queries of each block with its vectors, which come first."""
    place, held, ids, x = None, [], None, None
    for part in slices(batches, QUERIES_AT_ONCE):
        marks = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in part.columns[:3]], 1)
        edges = np.flatnonzero((np.diff(marks, axis=0) != 0).any(1)) + 1
        for at, to in zip([0, *edges], [*edges, len(marks)]):
            now, asks = tuple(marks[at, :2]), marks[at, 2]
            own_ids, own = part.column(3).to_numpy()[at:to], _matrix(part.column(4).slice(at, to - at))
            if now != place:
                place, held, ids = now, [], None
            if not asks:
                held.append((own_ids, own))
            elif held:
                if ids is None:
                    ids, x = np.concatenate([h[0] for h in held]), _unit(np.concatenate([h[1] for h in held]))
                yield _best(own_ids, _unit(own), ids, x, k)


def _best(query_ids, queries, ids, x, k: int) -> pa.RecordBatch:
    # Rounded, since a matrix product may give equal vectors scores that differ in the last place.
    scores = np.where(query_ids[:, None] == ids, -2.0, np.round(queries @ x.T, 12))
    least = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
    row, column = np.nonzero((scores >= least[:, None]) & (scores > -2))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.searchsorted(row, row)
    row, column = (r[np.arange(len(row)) - first < k] for r in (row, column))
    exact = np.clip((queries[row] * x[column]).sum(1), -1, 1)
    return pa.RecordBatch.from_arrays([pa.array(query_ids[row]), pa.array(ids[column]), pa.array(exact)], ["query_id", "vec_id", "score"])


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings to each one whose id is divisible by 50."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)
