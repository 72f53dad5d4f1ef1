"""Link ranks against the exact solution of their equations."""

from __future__ import annotations

import numpy as np
import pytest

from lexicount.operators.aggregate import corpus_word_counts
from lexicount.operators.ids import distinct_seed, text_id
from lexicount.plans.word_links import link_rank, neighbour_links


def exact(words: list[str], links: set[tuple[str, str]]) -> dict[str, tuple[int, float]]:
    place = {w: i for i, w in enumerate(words)}
    matrix = np.zeros((len(words), len(words)))
    for a, b in links:
        matrix[place[b], place[a]] = 1
    degrees = matrix.sum(axis=0)
    matrix[:, degrees == 0] = 1
    scores = np.linalg.solve(np.eye(len(words)) - 0.85 * matrix / matrix.sum(axis=0), np.full(len(words), 0.15 / len(words)))
    return {w: (int(degrees[i]), scores[i]) for w, i in place.items()}


@pytest.mark.parametrize(
    "texts",
    [
        ["a b c, A", "b a", "a a", "d", "e", None, "", "f - g", *(f"a x{i}" for i in range(40)), "x1 x2 x3 x4"],
        ["p q r s t u v w", "m m", "w2 w3"],
        ["alone", "other"],
        [None],
    ],
)
def test_scores_within_a_thousandth(spark, texts):
    lines = spark.createDataFrame([(t,) for t in texts], "text string")
    tokens = [["".join(c for c in w if c.isalnum()).lower() for w in (t or "").split()] for t in texts]
    tokens = [[w for w in t if w] for t in tokens]
    links = {p for t in tokens for a, b in zip(t, t[1:]) if a != b for p in ((a, b), (b, a))}
    words = sorted({w for t in tokens for w in t})
    expected = exact(words, links) if words else {}
    got = {r["word"]: (r["n_links"], r["score"]) for r in link_rank(corpus_word_counts(lines, "normalized").select("word"), neighbour_links(lines)).collect()}
    assert {w: n for w, (n, _) in got.items()} == {w: n for w, (n, _) in expected.items()}
    for word, (_, score) in got.items():
        assert score == pytest.approx(expected[word][1], rel=0.001)
    assert not words or sum(s for _, s in got.values()) == pytest.approx(1, rel=0.001)


def test_links_are_pairs_of_numbers(spark):
    """Links outnumber words by far, so they must not repeat the words' text."""
    lines = spark.createDataFrame([("b a, a B",), ("a c",)], "text string")
    words = spark.createDataFrame([("a",), ("b",), ("c",)], "word string")
    seed = distinct_seed(words, "word")
    links = neighbour_links(lines, seed)
    assert [t for _, t in links.dtypes] == ["bigint", "bigint"]
    ids = {r["id"]: r["word"] for r in words.select("word", text_id("word", seed).alias("id")).collect()}
    assert sorted((ids[a], ids[b]) for a, b in links.collect()) == [("a", "b"), ("a", "c"), ("b", "a"), ("c", "a")]
