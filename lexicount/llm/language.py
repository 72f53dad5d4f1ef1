"""Language identification by the nearest of several centroids per language.

A text is its hashed one- to three-character grams, damped by the square root,
weighted by how few training texts hold a gram, and scaled to length one. Each
language has a few centroids, found by clustering. The nearest centroid by
cosine names the language; a text farther from it than nearly all texts it was
made from is marked as rejected.

Null texts and texts without a letter are ``und``, score 0, rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.llm.common import slices, stored, table
from lexicount.llm.ngrams import ngram_counts
from lexicount.llm.quality import share_of_ids

TEXTS_PER_LANGUAGE = 1000  # most texts of a language that a model learns from
CENTROIDS = 4
BITS = 12
REJECTED_SHARE = 0.001  # of the training texts lie beyond a language's limit
UNKNOWN = "und"


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter of some script; signs for numbers such as ½ are none."""
    return text is not None and any(map(str.isalpha, text))



@dataclass
class Centroids:
    languages: list[str]
    vectors: np.ndarray
    limits: np.ndarray
    weights: np.ndarray


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


def _vectors(texts: list[str], weights: np.ndarray | None = None) -> np.ndarray:
    damped = np.sqrt(np.array([ngram_counts(t, BITS) for t in texts], np.float32).reshape(-1, 1 << BITS))
    return damped if weights is None else _unit(damped * weights)


def _clustered(x: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Centroids of unit vectors by cosine; starts from the vectors farthest apart."""
    chosen = [x.mean(0)]
    while len(chosen) < min(k, len(x)):
        chosen.append(x[np.argmin((x @ np.array(chosen).T).max(1))])
    centres = _unit(np.array(chosen))
    for _ in range(rounds):
        nearest = (x @ centres.T).argmax(1)
        centres = _unit(np.array([x[nearest == i].mean(0) if (nearest == i).any() else c for i, c in enumerate(centres)]))
    return centres


def train(
    docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> Centroids:
    """Learn from at most ``texts_per_language`` texts of each language, drawn by a hash of their ids.

    Rows without a language or a letter are left out. The clustering of a
    language is one task's work, over that many vectors at most.
    """
    hashed = F.xxhash64(F.col(id_col))
    usable = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), hashed.alias("draw"))
    usable = usable.where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'")
    # A language may have any share of the rows, so only about twice as many as needed go to its task.
    # There is one count per language, as there are centroids, which every task holds as well.
    counts = F.broadcast(stored(usable.groupBy("lang").count()))
    few = F.pmod("draw", F.lit(1 << 30)) / float(1 << 30) * F.col("count") <= 2 * texts_per_language
    drawn = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    sample = usable.join(counts, "lang").where(few).withColumn("n", drawn)
    sample = stored(sample.where(F.col("n") <= texts_per_language).select("lang", "text"))

    def held(batches):
        total, texts = np.zeros(1 << BITS, np.int64), 0
        for part in slices(batches):
            x = _vectors(part.column(0).to_pylist())
            total, texts = total + (x > 0).sum(0), texts + len(x)
        yield pa.RecordBatch.from_arrays([pa.array([texts]), pa.array([total.tolist()])], ["texts", "held"])

    counts = sample.select("text").mapInArrow(held, "texts long, held array<long>").collect()
    texts = sum(r.texts for r in counts)
    weights = np.log((1 + texts) / (1 + np.sum([r.held for r in counts] or [[0] * (1 << BITS)], 0))).astype(np.float32) + 1

    def cluster(group: pa.Table) -> pa.Table:
        x = _vectors(group.column("text").to_pylist(), weights)
        centres = _clustered(x, CENTROIDS)
        limit = float(np.quantile((x @ centres.T).max(1), REJECTED_SHARE))
        n = len(centres)
        return pa.table({"lang": [group.column("lang")[0].as_py()] * n, "centre": centres.tolist(), "least": [limit] * n})

    found = sample.groupBy("lang").applyInArrow(cluster, "lang string, centre array<double>, least double").collect()
    found.sort(key=lambda r: (r.lang, r.centre))
    return Centroids(
        [r.lang for r in found],
        np.array([r.centre for r in found], np.float32).reshape(-1, 1 << BITS),
        np.array([r.least for r in found]),
        weights,
    )


def identify(docs: DataFrame, model: Centroids, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, language, score, rejected`` of each whole text; the score is the cosine."""

    def run(batches):
        for part in slices(batches):
            texts = part.column(1).to_pylist()
            known = np.array([bool(model.languages) and has_letter(t) for t in texts], bool)
            names, scores, far = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.ones(len(texts), bool)
            if known.any():
                near = _vectors([t for t, k in zip(texts, known) if k], model.weights) @ model.vectors.T
                best = near.argmax(1)
                names[known] = np.array(model.languages, object)[best]
                scores[known] = np.clip(near.max(1), 0, 1)
                far[known] = near.max(1) < model.limits[best]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(names, pa.string()), pa.array(scores), pa.array(far)], ["doc_id", "language", "score", "rejected"]
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, language string, score double, rejected boolean")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of the ids is held out from training."""
    docs = table(spark, tables_dir, "documents")
    held_out = share_of_ids("doc_id", 4) == 2
    found = identify(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "rejected")
