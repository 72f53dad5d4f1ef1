"""Text quality by a generalised additive model with pairwise interactions.

Each whole text becomes a few numbers. For each number, and for the pairs that
help most, the model holds a lookup table over value ranges; a score is the sum
of the looked-up parts, turned into a probability. Training goes round the
features again and again and adds a small tree to one table at a time.

A null or empty text has the features of a text without words and is scored
like any other. Without labelled rows every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexicount.llm.common import free_name, slices, stored, table

LABELLED_ROWS = 20_000  # most labelled documents that a model learns from
KEPT_FROM = 0.3  # least score of a text that counts as good

FEATURES = (
    "words", "word_length", "distinct_words", "repeated_next", "upper_case", "digits", "spaces", "line_ends",
    "stops", "calls", "signs", "bars", "other_marks", "beyond_ascii", "entropy",
)
_GROUPS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:", b"!?", b"#$%&*@^~", b"|<>{}[]\\", b"\"'()+-/=_`",
    bytes(range(128, 256)),
)
_IN_GROUP = np.array([[b in group for b in range(256)] for group in _GROUPS], np.float64)


def text_features(text: bytes) -> list[float]:
    """The features of one UTF-8 text, in the order of ``FEATURES``."""
    words = text.split()
    n, size = max(len(words), 1), max(len(text), 1)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = counts[counts > 0] / size
    return [
        np.log1p(len(words)),
        sum(map(len, words)) / n,
        len(set(words)) / n**0.9,  # texts repeat more words the longer they are
        sum(map(eq, words, words[1:])) / n,
        *(_IN_GROUP @ counts / size),
        -float(shares @ np.log(shares)) if len(shares) else 0.0,
    ]


def _cut(g: np.ndarray, h: np.ndarray, penalty: float) -> tuple[float, int]:
    """Best place to cut a row of bins in two, and what the cut gains."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    right_g, right_h = g.sum() - left_g, h.sum() - left_h
    gain = left_g**2 / (left_h + penalty) + right_g**2 / (right_h + penalty)
    at = int(np.argmax(gain)) if len(gain) else 0
    return (float(gain[at] - g.sum() ** 2 / (h.sum() + penalty)), at + 1) if len(gain) else (0.0, 0)


@dataclass
class AdditiveModel:
    """Lookup tables over binned features, and over coarser bins of feature pairs."""

    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    start: float = 0.0

    BINS, COARSE, ROUNDS, DEPTH, PAIRS, RATE, PENALTY = 64, 8, 60, 2, 5, 0.2, 2.0

    def _bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)], 1)

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        if not len(y):
            return self
        share = (y.sum() + 0.5) / (len(y) + 1)
        self.start = float(np.log(share / (1 - share)))
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, self.BINS + 1)[1:-1])) for c in x.T]
        self.tables = [np.zeros(self.BINS) for _ in self.edges]
        bins, total = self._bins(x), np.full(len(y), self.start)
        for _ in range(self.ROUNDS):
            for j, own in enumerate(self.tables):
                g, h = self._slopes(total, y, bins[:, j], self.BINS)
                step = self._tree(g, h, self.DEPTH)
                own += step
                total += step[bins[:, j]]
        coarse = bins * self.COARSE // self.BINS
        joint = {(i, j): coarse[:, i] * self.COARSE + coarse[:, j] for i, j in combinations(range(x.shape[1]), 2)}
        gains = {p: self._quadrants(*self._slopes(total, y, b, self.COARSE**2))[0] for p, b in joint.items()}
        self.pairs = {p: np.zeros(self.COARSE**2) for p in sorted(gains, key=gains.__getitem__)[-self.PAIRS :]}
        for _ in range(self.ROUNDS):
            for pair, own in self.pairs.items():
                step = self._quadrants(*self._slopes(total, y, joint[pair], self.COARSE**2))[1]
                own += step
                total += step[joint[pair]]
        return self

    @staticmethod
    def _slopes(total, y, bins, n) -> tuple[np.ndarray, np.ndarray]:
        """First and second derivative of the log-likelihood, summed per bin."""
        p = 1 / (1 + np.exp(-total))
        return np.bincount(bins, y - p, n), np.bincount(bins, p * (1 - p), n)

    def _tree(self, g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
        gain, at = _cut(g, h, self.PENALTY) if depth else (0.0, 0)
        if gain <= 1e-9:
            return np.full(len(g), self.RATE * g.sum() / (h.sum() + self.PENALTY))
        return np.concatenate([self._tree(g[:at], h[:at], depth - 1), self._tree(g[at:], h[at:], depth - 1)])

    def _quadrants(self, g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
        """A tree that cuts a grid across both ways: its gain and its values."""
        g, h = g.reshape(self.COARSE, -1), h.reshape(self.COARSE, -1)
        best, step = -1.0, np.zeros_like(g)
        for i in range(1, self.COARSE):
            rows = slice(0, i), slice(i, None)
            cuts = [_cut(g[r].sum(0), h[r].sum(0), self.PENALTY) for r in rows]
            gain = sum(c[0] for c in cuts)
            if gain > best:
                best, step = gain, np.zeros_like(g)
                for r, (_, at) in zip(rows, cuts):
                    for c in (slice(0, at), slice(at, None)):
                        step[r, c] = self.RATE * g[r, c].sum() / (h[r, c].sum() + self.PENALTY)
        return best, step.ravel()

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.start)
        if self.tables:
            bins = self._bins(x)
            coarse = bins * self.COARSE // self.BINS
            for j, own in enumerate(self.tables):
                total += own[bins[:, j]]
            for (i, j), own in self.pairs.items():
                total += own[coarse[:, i] * self.COARSE + coarse[:, j]]
        return 1 / (1 + np.exp(-total))


def _features(texts: pa.Array) -> np.ndarray:
    return np.array([text_features(t or b"") for t in texts.cast(pa.binary()).to_pylist()], np.float64).reshape(-1, len(FEATURES))


def train(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", rows: int = LABELLED_ROWS, id_col: str = "doc_id", text_col: str = "text"
) -> AdditiveModel:
    """Learn from at most ``rows`` labelled documents, drawn by a hash of their id.

    ``labels`` has ``id_col`` and ``label_col`` (0, 1 or null for unknown);
    pass only rows that may be learned from.
    """
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
    drawn = F.broadcast(stored(known.orderBy(F.xxhash64("id"), "id", "label").limit(rows)))

    def run(batches):
        for part in slices(batches):
            x = _features(part.column(1))
            flat = pa.FixedSizeListArray.from_arrays(x.ravel(), len(FEATURES)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part.column(0), flat], ["label", "x"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(drawn, "id")
    found = texts.select("label", "text").mapInArrow(run, "label double, x array<double>").toArrow()
    x = np.array(found.column("x").to_pylist(), np.float64).reshape(-1, len(FEATURES))
    order = np.lexsort(x.T)  # the order in which executors answer must not matter
    return AdditiveModel().fit(x[order], found.column("label").to_numpy()[order])


def with_scores(docs: DataFrame, model: AdditiveModel, score_col: str = "score", text_col: str = "text") -> DataFrame:
    """``docs`` with one more column: the probability that a text is good. A column of that name is replaced."""
    docs = docs.drop(score_col)
    place = docs.columns.index(text_col)

    def run(batches):
        for part in slices(batches):
            scores = pa.array(model.score(_features(part.column(place))))
            yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, score_col])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(score_col, T.DoubleType())]))


def share_of_ids(id_col: str, parts: int) -> Column:
    """Part (0 to ``parts - 1``) that an id belongs to, by the CRC-32 of its digits."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def label_model(docs: DataFrame, tables_dir: str) -> AdditiveModel:
    """A model of ``labels.quality``, learned without the fifth of the ids that is held out."""
    labels = table(docs.sparkSession, tables_dir, "labels").where(share_of_ids("doc_id", 5) != 0)
    return train(docs, labels)


def drop_poor(docs: DataFrame, model: AdditiveModel, least: float = KEPT_FROM) -> DataFrame:
    """``docs`` without the texts that score below ``least``."""
    score = free_name(docs, "_score")
    return with_scores(docs, model, score).where(F.col(score) >= least).drop(score)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; a fifth of the ids is held out from training."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = with_scores(docs, label_model(docs, tables_dir))
    return scored.select(
        "doc_id", (share_of_ids("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= KEPT_FROM).cast("int").alias("predicted")
    )
