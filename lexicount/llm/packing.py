"""Packing of tokenised documents into training sequences along a Hilbert curve.

Each document's hashed character grams are projected to four numbers, which
give its place on a Hilbert curve. Documents are sorted by that place in range
partitions, so that neighbours in a sequence resemble each other, and laid end
to end. Sequences are cut at ``length`` tokens; what is left at the end of a
partition is cut into sequences whose lengths are powers of two. So nothing
is padded, and every token lies in exactly one piece.

A null or empty text is the end token alone. Equal texts lie side by side; if
there are very many, several partitions share them. Repeated rows are packed
once each.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lexicount.llm.byte_bpe import RankedByteBpe, read_vocabulary, tokeniser
from lexicount.llm.common import id_and_text, shuffle_partitions, slices, table
from lexicount.llm.curves import hilbert_keys
from lexicount.llm.ngrams import ngram_counts

SEQUENCE_TOKENS = 1024
END_TOKEN = 0
GRAM_BITS, DIMS, CELL_BITS, SPREAD_BITS = 10, 4, 8, 20
SAMPLED_PER_PARTITION = 60
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def project(texts: list[str]) -> np.ndarray:
    """Four numbers per text; texts made of the same grams have close ones."""
    damped = np.sqrt(np.array([ngram_counts(t, GRAM_BITS) for t in texts], np.float64).reshape(-1, 1 << GRAM_BITS))
    damped /= np.maximum(np.linalg.norm(damped, axis=1, keepdims=True), 1e-12)
    return damped @ np.random.default_rng(1).normal(size=(1 << GRAM_BITS, DIMS))


@dataclass
class Curve:
    """The scale of the projected texts, and where the partitions begin."""

    centre: np.ndarray
    spread: np.ndarray
    starts: np.ndarray

    def keys(self, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Place on the curve, then bits of the id, which tell equal texts apart."""
        cells = np.clip(((places - self.centre) / self.spread / 6 + 0.5) * (1 << CELL_BITS), 0, (1 << CELL_BITS) - 1)
        mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SPREAD_BITS)
        return (hilbert_keys(cells, CELL_BITS) << SPREAD_BITS) + mixed.astype(np.int64)


def fit_curve(texts: DataFrame, partitions: int) -> Curve:
    """Scale and partition limits from a sample of about 60 texts per partition.

    They decide only where partitions begin, not what is packed. Partitions get
    equal amounts of text, as texts that lie together are often alike in length.
    """

    def run(batches):
        for part in slices(batches):
            texts = part.column(1).to_pylist()
            columns = [part.column(0), pa.array([len(t) + 1 for t in texts], pa.int64()), pa.array(project(texts).tolist())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "at"])

    share = min(1.0, SAMPLED_PER_PARTITION * partitions / max(texts.count(), 1))
    rows = texts.sample(share, seed=1).mapInArrow(run, "doc_id long, size long, at array<double>").collect()
    places = np.array([r.at for r in rows]).reshape(-1, DIMS)
    if not len(rows):
        return Curve(np.zeros(DIMS), np.ones(DIMS), np.zeros(0, np.int64))
    curve = Curve(places.mean(0), np.maximum(places.std(0), 1e-9), np.zeros(0, np.int64))
    keys = curve.keys(np.array([r.doc_id for r in rows]), places)
    order = np.argsort(keys)
    before = np.cumsum(np.array([r.size for r in rows])[order])
    curve.starts = keys[order][np.searchsorted(before, before[-1] * np.arange(1, partitions) / partitions)]
    return curve


def fill_sequences(documents: Iterable[tuple[int, np.ndarray]], length: int) -> Iterator[list[tuple[int, int, np.ndarray, int]]]:
    """Sequences as lists of pieces (document, start, ids, document's tokens)."""
    pieces, room = [], length
    for doc_id, ids in documents:
        start = 0
        while start < len(ids):
            pieces.append((doc_id, start, ids[start : start + room], len(ids)))
            start += len(pieces[-1][2])
            room -= len(pieces[-1][2])
            if not room:
                yield pieces
                pieces, room = [], length
    rest = length - room
    while rest:  # the largest power of two that the rest fills, again and again
        room = 1 << rest.bit_length() - 1
        rest -= room
        sequence = []
        while room:
            doc_id, start, ids, tokens = pieces.pop(0)
            sequence.append((doc_id, start, ids[:room], tokens))
            if len(ids) > room:
                pieces.insert(0, (doc_id, start + room, ids[room:], tokens))
            room -= len(sequence[-1][2])
        yield sequence


def pack(
    docs: DataFrame, vocabulary: bytes, length: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``, and its ``ids``."""
    texts = id_and_text(docs, id_col, text_col)
    partitions = shuffle_partitions(texts)
    curve = fit_curve(texts, partitions)

    def encode(batches):
        bpe = tokeniser(vocabulary, RankedByteBpe)
        # Two bytes hold an id of a vocabulary of this size; half as much to shuffle.
        width = "<u2" if max(len(bpe.token_lengths), end_token) < 1 << 16 else "<u4"
        for part in slices(batches):
            texts = part.column(1).to_pylist()
            keys = curve.keys(part.column(0).to_numpy(), project(texts))
            ids = [np.append(bpe.encode(t), end_token).astype(width).tobytes() for t in texts]
            place = np.searchsorted(curve.starts, keys, side="right").astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(place), pa.array(keys), part.column(0), pa.array(ids, pa.binary()), pa.array([int(width[-1])] * len(ids), pa.int32())],
                ["part", "key", "doc_id", "ids", "width"],
            )

    def fill(batches):
        part = [0]

        def documents():
            for batch in slices(batches):
                part[0] = batch.column(0)[0].as_py()
                for doc_id, ids, width in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4))):
                    yield doc_id, np.frombuffer(ids, f"<u{width}").astype("<u4")

        rows = []
        for n, sequence in enumerate(fill_sequences(documents(), length)):
            offset = 0
            for doc_id, start, ids, tokens in sequence:
                rows.append((doc_id, start, len(ids), crc32(ids), tokens, (part[0] << 40) + n, offset, ids))
                offset += len(ids)
            if len(rows) >= 4096:
                yield written(rows)
                rows = []
        if rows:
            yield written(rows)

    def written(rows):
        *numbers, ids = zip(*rows)
        at = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
        lists = pa.ListArray.from_arrays(at, np.concatenate(ids).astype(np.int32))
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in numbers), lists], names)

    names = [c.split()[0] for c in PIECE.split(", ")] + ["ids"]
    encoded = texts.mapInArrow(encode, "part int, key long, doc_id long, ids binary, width int")
    return (
        encoded.repartitionById(partitions, "part")
        .sortWithinPartitions("part", "key", "doc_id")
        .mapInArrow(fill, f"{PIECE}, ids array<int>")
    )


def pack_documents(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Where each part of every document lies in the packed sequences.

    The vocabulary defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    """
    return packed_pieces(table(spark, tables_dir, "documents"), vocabulary_path)


def packed_pieces(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(docs, read_vocabulary(path)).drop("ids")
