"""Near duplicates by SimHash, with candidates thinned by pivot distances.

A text's fingerprint has the bits that are set in over half of its shingles'
hashes. Texts are linked when few bits differ, and a group is everything that
links reach.

Fingerprints within ``max_bits`` of each other differ in at most that many of
any blocks their bits are cut into, so they agree on all the others: each
fingerprint goes to one bucket per choice of blocks to agree on, and no pair is
lost. In a bucket, a table of Hamming distances to reference fingerprints
(pivots) rules out pairs: by the triangle inequality no distance may differ by
more than ``max_bits``. What is left is compared bit by bit. A bucket gives one
link per member at most, whatever its size.

Null, empty and blank texts have fingerprint zero, linked like any other.
Shorter texts than one shingle are hashed whole.
"""

from __future__ import annotations

from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lexicount.llm.common import attach_groups, id_and_text, keep_rows, shuffle_partitions, slices, stored, table
from lexicount.llm.components import components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
PIVOTS = 16
# Members that a bucket may have by chance before the blocks are made narrower.
CHANCE_MEMBERS = 2
SHINGLES_AT_ONCE = 1 << 20


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text, A to Z taken as lower case."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[: max(0, len(words) - shingle_words)]]
    ends = [e - 1 for e in ends[min(shingle_words, len(words)) - 1 :]]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        hashes = [
            xxh64_intdigest(joined[a:b], HASH_SEED)
            for a, b in zip(starts[at : at + SHINGLES_AT_ONCE], ends[at : at + SHINGLES_AT_ONCE])
        ]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        votes += bits.sum(0, dtype=np.int32)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<u8")[0])


def signed_fingerprint(text: bytes) -> int:
    """The fingerprint's 64 bits as a signed long."""
    return int.from_bytes(fingerprint(text).to_bytes(8), signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) of each whole text."""

    def run(batches):
        for part in slices(batches):
            found = [fingerprint(t, shingle_words) for t in part.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), np.array(found, np.uint64).view(np.int64)], ["doc_id", "fingerprint"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, fingerprint long")


def agreeing_masks(n: int, max_bits: int) -> list[int]:
    """Masks of bits of which two fingerprints within ``max_bits`` share at least one choice whole.

    With more blocks a mask covers more bits and there are more masks; the
    fewest blocks are taken at which ``n`` spread-out fingerprints give buckets
    of a few members.
    """
    for blocks in range(max_bits + 1, 65):
        if n <= CHANCE_MEMBERS << (64 * (blocks - max_bits) // blocks) or comb(blocks + 1, max_bits) > 500:
            break
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(parts, blocks - max_bits)]


def pivot_distances(prints: np.ndarray) -> np.ndarray:
    """Hamming distances of each fingerprint to each of the pivots."""
    pivots = np.random.default_rng(HASH_SEED).integers(0, 1 << 64, PIVOTS, np.uint64)
    return np.stack([np.bitwise_count(prints ^ p) for p in pivots], 1).astype(np.int8)


def _near(prints: np.ndarray, table: np.ndarray, one, others: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of the ``others`` are within ``max_bits`` of ``one``; both are row numbers."""
    left = np.abs(table[others] - table[one]).max(1) <= max_bits
    left[left] = np.bitwise_count(prints[others[left]] ^ (prints[one] if np.isscalar(one) else prints[one[left]])) <= max_bits
    return left


def bucket_links(prints: np.ndarray, starts: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is near within each bucket; buckets begin at ``starts``."""
    table = pivot_distances(prints)
    sizes = np.diff(np.append(starts, len(prints)))
    a, b = [], []
    pairs = starts[sizes == 2]
    if len(pairs):
        near = _near(prints, table, pairs, pairs + 1, max_bits)
        a.append(pairs[near])
        b.append(pairs[near] + 1)
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        # Walk through each connected part; only what no part holds yet is compared.
        unseen = np.arange(start, start + size)
        while len(unseen) > 1:
            root, unseen = int(unseen[0]), unseen[1:]
            open_ends = [root]
            while open_ends and len(unseen):
                near = _near(prints, table, open_ends.pop(), unseen, max_bits)
                found, unseen = unseen[near], unseen[~near]
                open_ends.extend(found.tolist())
                a.append(np.full(len(found), root))
                b.append(found)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def near_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: links that join all ``nodes`` (``fingerprint, node``, each
    fingerprint once) that chains of at most ``max_bits`` differing bits join."""
    masks = np.array(agreeing_masks(nodes.count(), max_bits), np.uint64)

    def spread(batches):
        for batch in batches:
            prints = batch.column(0).to_numpy().view(np.uint64)
            for k, mask in enumerate(masks):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(prints), k, np.int16)), (prints & mask).view(np.int64), *batch.columns],
                    ["choice", "bits", "fingerprint", "node"],
                )

    def link(batches):
        rest = []
        for batch in batches:
            rows = [c.to_numpy() for c in batch.columns]
            choice, bits = rows[:2]
            new = np.flatnonzero((np.diff(choice) != 0) | (np.diff(bits) != 0)) + 1
            if rest and (rest[-1][0][-1], rest[-1][1][-1]) != (choice[0], bits[0]):
                new = np.insert(new, 0, 0)
            if not len(new):
                rest.append(rows)
                continue
            yield from emit([*rest, [r[: new[-1]] for r in rows]])
            rest = [[r[new[-1] :] for r in rows]]
        yield from emit(rest)

    def emit(parts):
        choice, bits, prints, node = (np.concatenate(c) for c in zip(*parts)) if parts else [np.zeros(0, np.int64)] * 4
        if len(node):
            starts = np.append(0, np.flatnonzero((np.diff(choice) != 0) | (np.diff(bits) != 0)) + 1)
            a, b = bucket_links(prints.view(np.uint64), starts, max_bits)
            yield pa.RecordBatch.from_arrays([node[a], node[b]], ["a", "b"])

    spread_out = nodes.select("fingerprint", "node").mapInArrow(spread, "choice short, bits long, fingerprint long, node long")
    return (
        spread_out.repartition(shuffle_partitions(nodes), "choice", "bits")
        .sortWithinPartitions("choice", "bits")
        .mapInArrow(link, "a long, b long")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, fingerprint, component_id, kept`` for every row of ``docs``; the
    group goes by the smallest id in it, whose row is the one that stays."""
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col))
    same = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))
    # Fingerprints are the nodes, as different texts may share an id.
    found = components(near_links(same.withColumn("node", F.col("fingerprint")), max_bits)).withColumnRenamed("node", "fingerprint")
    linked = stored(same.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")))
    first = F.min(F.struct("first_id", "fingerprint")).alias("first")
    parts = stored(linked.groupBy("component").agg(first, F.count("*").alias("members")))
    groups = attach_groups(linked, parts, "component", "members").select("fingerprint", "copies", "first")
    kept = (F.col("doc_id") == F.col("first.first_id")) & (F.col("fingerprint") == F.col("first.fingerprint"))
    return attach_groups(prints, stored(groups), "fingerprint", "copies").select(
        "doc_id", "fingerprint", F.col("first.first_id").alias("component_id"), kept.alias("kept")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, that with the smallest ``doc_id``."""
    return keep_rows(docs, near_duplicate_groups(docs).withColumnRenamed("fingerprint", "mark"), signed_fingerprint)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, its fingerprint in hexadecimal and its group."""
    found = near_duplicate_groups(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.format_string("%016x", "fingerprint").alias("fingerprint"), "component_id")
