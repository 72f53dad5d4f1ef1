"""Removal of passages that an earlier document has word for word.

A window is a run of consecutive words of one document. Words that lie in a
window whose words also start somewhere in a document with a smaller id are
removed. All windows are compared as the documents came in.

Equal windows have the same least ten-word gram (by hash). So the places of
each gram are gathered first; where documents share one, the words around it go
to the task of that gram. There the passages form the shards of an FM-index, and
a backward search of each passage finds the first document with each of its
windows. Words are compared by 31-bit codes.

Null texts have no words. Documents shorter than a window keep all. Repeated
rows, and other texts under the same id, never remove each other's words.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.llm.common import id_and_text, shuffle_partitions, slices, table
from lexicount.llm.fm_index import FmIndex

WINDOW_WORDS = 50
GRAM_WORDS = 10
TEXTS_AT_ONCE = 64
BYTES_AT_ONCE = 4 << 20  # hashing takes about 27 times as much memory
PASSAGES_AT_ONCE = 20_000  # about 1.4 million words in one index

_SPACE_BYTE = re.compile(rb"[\x09-\x0D\x20]")
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_CODES = np.where(_SPACE, 0, np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)).astype(np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word of a text, which is read in pieces that end between words."""
    found, at = [], 0
    while not found or at < len(text):
        space = _SPACE_BYTE.search(text, at + BYTES_AT_ONCE)
        end = space.start() if space else len(text)
        hashes, starts = _piece_hashes(text[at:end])
        found.append((hashes, starts + at))
        at = end
    hashes, starts = zip(*found)
    return np.concatenate(hashes), np.concatenate(starts)


def _piece_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(text, np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(~space & np.append(True, space[:-1])) if len(data) else np.zeros(0, np.int64)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    reach = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, reach)
    powers = np.cumprod(np.full(reach.max(), _ODD))
    return _mixed(np.add.reduceat(_CODES[data[starts[0] :]] * powers[place], starts - starts[0])), starts


def _spans(values: np.ndarray, length: int, join) -> np.ndarray:
    """Combine each ``length`` neighbours, from spans of one, two, four ... of them."""
    done, total, size = 0, None, 1
    n = len(values) - length + 1
    while True:
        if length & size:
            part = values[done : done + n]
            total = part if total is None else join(total, part)
            done += size
        size *= 2
        if size > length:
            return total
        values = join(values[: -(size // 2)], values[size // 2 :])


def hash_spans(words: np.ndarray, length: int) -> np.ndarray:
    return _spans(words, length, lambda a, b: _mixed(a * _ODD + b))


def _few_texts(batches):
    """Slices of a limited number of texts and, unless one alone is longer, about ``BYTES_AT_ONCE``."""
    for part in slices(batches, TEXTS_AT_ONCE):
        blocks = np.cumsum(pc.binary_length(part.column(2)).to_numpy(), dtype=np.int64) // BYTES_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), part.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield part.slice(start, end - start)


def gram_runs(texts: DataFrame, window: int) -> DataFrame:
    """``gram, row, doc_id, first, windows``: from which word on how many windows have that least gram."""
    gram = min(GRAM_WORDS, window)

    def run(batches):
        for part in _few_texts(batches):
            batch = part.column(2).cast(pa.binary()).to_pylist()
            words, starts = word_hashes(b" ".join(batch))
            if len(words) < window:
                continue
            doc = np.searchsorted(np.cumsum([len(t) + 1 for t in batch]), starts, side="right")
            least = _spans(hash_spans(words, gram), window - gram + 1, np.minimum)
            at = np.flatnonzero(doc[: len(least)] == doc[window - 1 :])
            if not len(at):
                continue
            least, owner = least[at], doc[at]
            first = np.append(0, np.flatnonzero((np.diff(least) != 0) | (np.diff(owner) != 0)) + 1)
            place = at[first] - np.searchsorted(doc, owner[first])
            rows = part.select(["row", "doc_id"]).take(pa.array(owner[first]))
            sizes = np.diff(np.append(first, len(at)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(least[first].view(np.int64)), *rows.columns, pa.array(place.astype(np.int32)), pa.array(sizes.astype(np.int32))],
                ["gram", "row", "doc_id", "first", "windows"],
            )

    return texts.select("row", "doc_id", "text").mapInArrow(run, "gram long, row long, doc_id long, first int, windows int")


def shared_passages(texts: DataFrame, window: int) -> DataFrame:
    """``gram, row, doc_id, first, words``: codes of the words around each gram that several documents have."""
    same = Window.partitionBy("gram")
    runs = gram_runs(texts, window).withColumn("shared", F.min("doc_id").over(same) < F.max("doc_id").over(same)).where("shared")
    places = runs.groupBy("row", "doc_id").agg(F.collect_set(F.struct("gram", "first", "windows")).alias("places"))

    def cut(batches):
        for part in slices(batches):
            columns = [[], [], [], [], []]
            for row, doc_id, text, places in zip(*(c.to_pylist() for c in (*part.columns[:2], part.column(2).cast(pa.binary()), part.column(3)))):
                codes = np.maximum(word_hashes(text)[0] >> np.uint64(33), np.uint64(1)).astype(np.int32)
                for p in places:
                    passage = codes[p["first"] : p["first"] + p["windows"] + window - 1]
                    for column, value in zip(columns, (p["gram"], row, doc_id, p["first"], passage)):
                        column.append(value)
            *numbers, words = columns
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, words)]), pa.int32()), pa.array(np.concatenate(words)))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, numbers, types), lists], ["gram", "row", "doc_id", "first", "words"]
            )

    found = texts.join(places, ["row", "doc_id"]).select("row", "doc_id", "text", "places")
    return found.mapInArrow(cut, "gram long, row long, doc_id long, first int, words array<int>")


def _repeated(parts: list[pa.RecordBatch], window: int) -> pa.RecordBatch:
    """Word ranges of windows that a smaller document has; ``parts`` hold all passages of their grams."""
    passages = pa.Table.from_batches(parts)
    docs = passages.column("doc_id").to_numpy()
    lists = passages.column("words").combine_chunks()
    words, edges = lists.values.to_numpy(), lists.offsets.to_numpy()
    # Passages with the same words are indexed once, for the smallest document.
    known: dict[bytes, int] = {}
    own = np.array([known.setdefault(words[a:b].tobytes(), len(known)) for a, b in zip(edges, edges[1:])])
    smallest = np.full(len(known), np.iinfo(np.int64).max)
    np.minimum.at(smallest, own, docs)
    texts = [np.frombuffer(w, np.int32).astype(np.int64) for w in known]
    first_docs = FmIndex(texts, smallest, window).matches(texts)

    rows, ids, starts, ends = [], [], [], []
    for row, doc, first, text in zip(passages.column("row").to_pylist(), docs, passages.column("first").to_pylist(), own):
        hit = np.flatnonzero(first_docs[text] < doc)
        if len(hit):
            gaps = np.flatnonzero(np.diff(hit) > 1)
            starts += (first + hit[np.append(0, gaps + 1)]).tolist()
            ends += (first + hit[np.append(gaps, len(hit) - 1)] + window).tolist()
            rows += [row] * (len(gaps) + 1)
            ids += [doc] * (len(gaps) + 1)
    columns = [pa.array(rows, pa.int64()), pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())]
    return pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "start", "end"])


def repeated_ranges(texts: DataFrame, window: int) -> DataFrame:
    """``row, doc_id, start, end``: ranges of words to remove; they may overlap."""

    def compare(batches):
        held, rows = [], 0
        for batch in slices(batches, PASSAGES_AT_ONCE):
            grams = batch.column(0).to_numpy()
            # Passages of the last gram may go on in the next batch.
            cut = int(np.searchsorted(grams, grams[-1]))
            if rows + cut >= PASSAGES_AT_ONCE and (cut or held[-1].column(0)[-1].as_py() != grams[0]):
                yield _repeated([*held, batch.slice(0, cut)], window)
                held, rows, batch = [], 0, batch.slice(cut)
            held.append(batch)
            rows += batch.num_rows
        if rows:
            yield _repeated(held, window)

    passages = shared_passages(texts, window)
    dealt = passages.repartition(shuffle_partitions(passages), "gram").sortWithinPartitions("gram")
    return dealt.mapInArrow(compare, "row long, doc_id long, start int, end int")


def remove_repeated(docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: each text's remaining words, joined by one space."""
    texts = id_and_text(docs, id_col, text_col).withColumn("row", F.xxhash64("doc_id", "text"))
    # An id's repeated rows give repeated ranges, at most one set for each row.
    ranges = repeated_ranges(texts, window).distinct().groupBy("row", "doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def remove(batches):
        for part in slices(batches):
            total, removed, kept = [], [], []
            for text, spans in zip(part.column(1).cast(pa.binary()).to_pylist(), part.column(2).to_pylist()):
                words, at, left = text.split(), 0, []
                for span in sorted(spans or (), key=lambda s: s["start"]):
                    left += words[at : max(at, span["start"])]
                    at = max(at, span["end"])
                left += words[at:]
                total.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            columns = [part.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    joined = texts.join(ranges, ["row", "doc_id"], "left").select("doc_id", "text", "ranges")
    return joined.mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    found = remove_repeated(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
