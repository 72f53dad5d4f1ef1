"""Toxicity, source divergence and ranked search, against SQL, brute force and held-out labels."""

import random

import numpy as np
import pytest

from compare import assert_same, duck_over_tables
from lexicount.llm import divergence, ranked_search, toxicity


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_source_divergence_matches_sql(spark, tables):
    assert_same(divergence.document_source_divergence(spark, tables), duck_over_tables(tables), divergence.SOURCE_DIVERGENCE_SQL)


def test_source_divergence_in_small_blocks_and_without_terms(spark, monkeypatch):
    rng = random.Random(4)
    words = ["été", "Ab", "ab", "c1d", "'x", "y z", "日本"]
    rows = [(rng.choice([None, "a", "b"]), rng.choice([None, "s", "t", "u"]), " ".join(rng.choices(words, k=9)), "clash") for _ in range(300)]
    docs = spark.createDataFrame([*rows, ("c", "s", None, ""), ("c", "t", "rare", ""), ("c", "t", "rare", "")], "lang string, source string, text string, term string")
    whole = sorted(map(tuple, divergence.source_divergence(docs).collect()))
    monkeypatch.setattr(divergence, "CELLS_AT_ONCE", 4)
    monkeypatch.setattr(divergence, "TERMS_HELD", 3)
    assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == whole
    assert [r for r in whole if r[0] == "c"] == [("c", "s", "pair", "t", 0, 1), ("c", "t", "pair", "s", 0, 1)]
    assert {(r[0], r[1]) for r in whole if r[0] != "c"} == {(x, y) for x in ("", "a", "b") for y in ("", "s", "t", "u")}
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_ranked_search_matches_sql(spark, tables):
    assert_same(ranked_search.benchmark_matches(spark, tables), duck_over_tables(tables), ranked_search.BENCHMARK_MATCHES_SQL)


def test_ranked_search_skips_nothing_that_counts(monkeypatch):
    rng = np.random.default_rng(8)
    monkeypatch.setattr(ranked_search, "DOCUMENTS_AT_ONCE", 50)
    for _ in range(60):
        ids = np.sort(rng.choice(5000, 1000, replace=False))
        lists, total = [], np.zeros(1000, np.int64)
        for share in rng.choice([0.003, 0.01, 0.2, 0.9], rng.integers(1, 9)):
            places = np.flatnonzero(rng.random(1000) < share)
            if len(places):
                gains = rng.integers(0, rng.choice([3, 100]), len(places))
                lists.append((places, gains))
                total[places] += gains
        best = ranked_search.Best(7)
        if lists:
            ranked_search.search_lists(lists, ids, best)
        expected = [i for i in np.lexsort((ids, -total)) if total[i] > 0][:7]
        assert best.ids.tolist() == ids[expected].tolist() and best.scores.tolist() == total[expected].tolist()


def test_ranked_search_in_small_parts(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"Word{i % 7} common, a-b" * (i % 5), 1) for i in range(300)] + [(900, None, 1)], "doc_id long, text string, score int")
    queries = spark.createDataFrame([(i, f"word{i % 9} common common") for i in range(12)] + [(3, "word3 common common"), (None, "b"), (20, "?"), (21, None)], "item_id long, text string")
    whole = sorted(map(tuple, ranked_search.search(docs, queries).collect()))
    assert len(whole) == 12 * 20
    monkeypatch.setattr(ranked_search, "INDEXED_AT_ONCE", 40)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 100)
    assert sorted(map(tuple, ranked_search.search(docs, queries).collect())) == whole
    assert ranked_search.search(docs.limit(0), queries).count() == ranked_search.search(docs, queries.limit(0)).count() == 0


def test_toxicity_of_held_out_and_misspelt_words(spark):
    # Made up for this test: harmless syllables, and three invented insults.
    rng = random.Random(6)
    syllables = "ba be bi bo du da de ka ki ko lu la mo ma ne no ra re ri su sa ti to".split()

    def text(*insults):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(20, 200))]
        for insult in insults:
            words.insert(rng.randrange(len(words)), insult)
        return " ".join(words)

    insults = ["grumpfhead", "Smellyvox", "wretchling"]
    rows = [(i, text(rng.choice(insults)) if i % 3 == 0 else text(), int(i % 3 == 0)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity int")
    labels = docs.select("doc_id", docs.toxicity.alias("toxic")).where("doc_id < 600")
    model = toxicity.train(docs, labels)
    found = toxicity.with_scores(docs.where("doc_id >= 600"), model).collect()
    assert np.mean([(r.toxicity >= 0.5) == (r.doc_id % 3 == 0) for r in found]) > 0.97
    assert model.score(["ba grumpfhaed be", "ki smellyvoxx ko", text(), None, "", "?! ..."]).round().tolist() == [1, 1, 0, 0, 0, 0]
    assert toxicity.with_scores(docs.limit(0), model).count() == 0
    assert toxicity.train(docs, labels.where("toxic = 0")).score(["ba grumpfhead"]).tolist() == [0]


def test_toxicity_of_documents(spark, sf001):
    found = toxicity.document_toxicity(spark, sf001)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"] and found.where("score BETWEEN 0 AND 1").count() == 1000
