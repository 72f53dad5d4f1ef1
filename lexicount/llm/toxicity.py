"""Toxicity by averaged subword embeddings and a linear softmax.

A passage is a few neighbouring words. Its vector is the mean of the vectors of
its words' character n-grams, and a softmax over that mean says how likely the
passage is toxic. Embeddings and softmax are learned together. Words that share
n-grams share vectors, so a misspelt insult scores like the one that was seen.

One insult can make a long text toxic, so a text scores like its worst passage.
Training therefore goes back and forth: pick the worst passage of each text, then
learn from these passages and their texts' labels.

Null texts, empty ones and those without a letter or digit score 0. So does every text where
the labels show toxic texts only or none.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexicount.llm.common import slices, stored, table
from lexicount.llm.quality import share_of_ids

TEXTS_PER_CLASS = 4000  # most toxic texts, and most others, that a model learns from
LONGEST_LEARNED = 20_000  # characters; longer texts are scored but not learned from
TOXIC_FROM = 0.5

PASSAGE_WORDS = 4
SIZES = (3, 4, 5)  # characters in an n-gram
BITS = 16
WORDS_REMEMBERED = 500_000

_MARKS = string.punctuation + "“”„‘’«»‹›…–—¿¡·•"
_SPREAD = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash bins of lower-case words and of their n-grams, both ends of a word marked, and the word of each bin."""
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(w) + 2 for w in words], np.int64)
    starts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(starts + lengths, lengths) - np.arange(len(codes))  # characters up to the word's end
    gram, hashes, owners = codes * _SPREAD[0], [], []
    for size in range(2, max(SIZES) + 1):
        gram = gram[:-1] * np.uint32(31) + codes[size - 1 :] * _SPREAD[size - 1]
        if size in SIZES:
            whole = left[: len(gram)] >= size
            hashes.append(gram[whole])
            owners.append(owner[: len(gram)][whole])
    place = np.arange(len(codes)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(lengths.max(initial=1), 0x01000193, np.uint32), dtype=np.uint32)
    hashes.append(np.add.reduceat((codes + np.uint32(77)) * powers[place], starts, dtype=np.uint32) if len(words) else codes)
    owners.append(np.arange(len(words)))
    mixed = np.concatenate(hashes)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * _SPREAD[1]
    return (mixed >> np.uint32(32 - BITS)).astype(np.int64), np.concatenate(owners)


def passage_starts(words: int) -> np.ndarray:
    """First words of a text's passages, which are as even in length as can be."""
    passages = -(-words // PASSAGE_WORDS)
    return np.arange(passages) * words // max(passages, 1)


class SubwordModel:
    """``weights`` has, for each hash bin, what its embedding adds to the toxic side of the softmax."""

    DIMS, ROUNDS, STEPS, BATCH, RATE = 10, 4, 250, 128, 0.2

    def __init__(self):
        self.weights: np.ndarray | None = None
        self.bias = 0.0
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.sums, self.sizes = np.zeros(0), np.zeros(0)

    def _learn_words(self, tokens: set[str]) -> None:
        """Look up the subwords of tokens once; later texts use the sums."""
        new = [t for t in tokens if t not in self.known]
        if len(self.known) + len(new) > WORDS_REMEMBERED:
            self._forget()
            new = list(tokens)
        words = [t.strip(_MARKS).lower() for t in new]
        bins, owners = subwords(words)
        real = np.array([bool(w) for w in words], np.float64)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.sums = np.append(self.sums, np.bincount(owners, self.weights[bins], len(new)) * real)
        self.sizes = np.append(self.sizes, np.bincount(owners, minlength=len(new)) * real)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each whole text is toxic."""
        scores = np.zeros(len(texts))
        if self.weights is None:
            return scores
        for i, text in enumerate(texts):
            tokens = (text or "").split()
            if not self.known.keys() >= (distinct := set(tokens)):
                self._learn_words(distinct)
            places = np.fromiter(map(self.known.__getitem__, tokens), np.int64, len(tokens))
            sums, sizes = self.sums[places], self.sizes[places]
            sums, sizes = sums[sizes > 0], sizes[sizes > 0]
            if len(sums):
                starts = passage_starts(len(sums))
                worst = (np.add.reduceat(sums, starts) / np.add.reduceat(sizes, starts)).max()
                scores[i] = 1 / (1 + np.exp(-np.clip(worst + self.bias, -50, 50)))
        return scores

    def fit(self, texts: list[str], toxic: np.ndarray) -> SubwordModel:
        """Learn from whole texts and their labels (0 or 1)."""
        bags = _Bags(texts)
        toxic = np.asarray(toxic, np.int64)[bags.owners]
        if len(np.unique(toxic)) < 2:
            return self
        rng = np.random.default_rng(5)
        embeddings = rng.uniform(-1, 1, (1 << BITS, self.DIMS)) / self.DIMS
        softmax, bias = rng.normal(size=(self.DIMS, 2)) * 0.1, np.zeros(2)
        steps = [np.full_like(a, 1e-6) for a in (embeddings, softmax, bias)]
        # At first, the worst passage is that with the bins most typical of toxic texts.
        side = bags.typical(toxic)
        for _ in range(self.ROUNDS):
            worst = bags.worst(side)
            for _ in range(self.STEPS):
                chosen = rng.integers(len(worst), size=self.BATCH)
                bins, starts, sizes = bags.bins_of(worst[chosen])
                mean = np.add.reduceat(embeddings[bins], starts) / sizes[:, None]
                odds = mean @ softmax + bias
                p = np.exp(odds - odds.max(1, keepdims=True))
                p /= p.sum(1, keepdims=True)
                p[np.arange(len(p)), toxic[chosen]] -= 1
                used, place = np.unique(bins, return_inverse=True)
                pulls = np.repeat((p @ softmax.T) / sizes[:, None], sizes, 0)
                slope = np.stack([np.bincount(place, pulls[:, d], len(used)) for d in range(self.DIMS)], 1)
                # Adagrad: rare bins take longer steps.
                for value, step, g, rows in (
                    (embeddings, steps[0], slope, used),
                    (softmax, steps[1], mean.T @ p / len(p), slice(None)),
                    (bias, steps[2], p.mean(0), slice(None)),
                ):
                    step[rows] += g**2
                    value[rows] -= self.RATE * g / np.sqrt(step[rows])
            side = embeddings @ (softmax[:, 1] - softmax[:, 0])
        self.weights, self.bias = side, float(bias[1] - bias[0])
        return self


class _Bags:
    """Training texts as passages of subword bins; words are stored once."""

    def __init__(self, texts: list[str]):
        known: dict[str, int] = {}
        words, edges, owners, self.texts = [], [], [], []
        for number, text in enumerate(texts):
            own = [known.setdefault(w, len(known)) for t in text.split() if (w := t.strip(_MARKS).lower())]
            if own:
                self.texts.append(len(edges))
                edges += (passage_starts(len(own)) + len(words)).tolist()
                owners.append(number)
                words += own
        self.owners = np.array(owners, np.int64)
        self.words = np.array(words, np.int64)
        self.edges = np.array([*edges, len(words)], np.int64)
        bins, word = subwords(list(known))
        self.bins = bins[np.argsort(word, kind="stable")]
        self.places = np.append(0, np.cumsum(np.bincount(word, minlength=len(known))))

    def _per_word(self, side: np.ndarray) -> np.ndarray:
        return np.add.reduceat(side[self.bins], self.places[:-1])

    def typical(self, toxic: np.ndarray) -> np.ndarray:
        """For each bin, how surely it is more frequent in toxic texts than in others (signed log-likelihood)."""
        reach = np.diff(np.append(self.edges[self.texts], len(self.words)))
        owner = np.repeat(np.arange(len(self.texts)), reach)
        pairs = np.unique(owner * len(self.places) + self.words)
        label, word = toxic[pairs // len(self.places)], pairs % len(self.places)
        counts = [np.bincount(word[label == k], minlength=len(self.places) - 1) for k in (0, 1)]
        word_of_bin = np.repeat(np.arange(len(self.places) - 1), np.diff(self.places))
        found = np.stack([np.bincount(self.bins, c[word_of_bin], 1 << BITS) for c in counts])
        expected = found.sum(0) * found.sum(1, keepdims=True) / found.sum()
        surprise = (found * np.log(np.maximum(found, 1e-9) / np.maximum(expected, 1e-9))).sum(0)
        return np.where(found[1] > expected[1], surprise, -surprise)

    def worst(self, side: np.ndarray) -> np.ndarray:
        """The passage of each text whose bins have the highest mean."""
        total = np.add.reduceat(self._per_word(side)[self.words], self.edges[:-1])
        mean = total / np.add.reduceat(np.diff(self.places)[self.words], self.edges[:-1])
        order = np.lexsort((mean, np.searchsorted(self.texts, np.arange(len(mean)), side="right")))
        return order[np.append(self.texts[1:], len(mean)) - 1]

    def bins_of(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bins of some passages in a row, where each one starts, and how many it has."""
        words = np.concatenate([self.words[self.edges[p] : self.edges[p + 1]] for p in passages])
        sizes = np.diff(self.places)[words]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        lengths = self.edges[passages + 1] - self.edges[passages]
        firsts = np.cumsum(lengths) - lengths
        totals = np.add.reduceat(sizes, firsts)
        return self.bins[np.repeat(self.places[words], sizes) + within], np.cumsum(totals) - totals, totals


def train(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic", texts_per_class: int = TEXTS_PER_CLASS, id_col: str = "doc_id", text_col: str = "text"
) -> SubwordModel:
    """Learn from at most ``texts_per_class`` toxic texts and as many others, drawn by a hash of their ids.

    ``labels`` has ``id_col`` and ``label_col`` (0, 1 or null for unknown); pass
    only rows that may be learned from.
    """
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("toxic")).dropna()
    place = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("id"), "id"))
    drawn = stored(known.distinct().withColumn("place", place).where(F.col("place") <= texts_per_class).drop("place"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(F.length("text") <= LONGEST_LEARNED)
    found = texts.join(F.broadcast(drawn), "id").select("toxic", "text").toArrow()
    # The order in which executors answer must not matter.
    rows = sorted(zip(found.column("text").to_pylist(), found.column("toxic").to_pylist()))
    return SubwordModel().fit([r[0] for r in rows], np.array([r[1] for r in rows]))


def with_scores(docs: DataFrame, model: SubwordModel, score_col: str = "toxicity", text_col: str = "text") -> DataFrame:
    """``docs`` with one more column: the probability that a text is toxic.

    A column of that name is replaced.
    """
    docs = docs.drop(score_col)
    place = docs.columns.index(text_col)

    def run(batches):
        for part in slices(batches):
            scores = pa.array(model.score(part.column(place).to_pylist()))
            yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, score_col])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(score_col, T.DoubleType())]))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the ids is held out from training."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").where(share_of_ids("doc_id", 5) != 0)
    scored = with_scores(docs, train(docs, labels), "score")
    return scored.select(
        "doc_id", (share_of_ids("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )
