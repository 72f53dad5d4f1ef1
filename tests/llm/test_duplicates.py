"""Exact and near duplicates against brute force over all pairs."""

import hashlib
import random
import re

import numpy as np
import xxhash

from compare import assert_same, duck_over_tables
from lexicount.llm import components, exact_dedup, simhash

DOCS = "doc_id long, text string, digest string, component_id int"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in texts], DOCS)


def test_exact_duplicates_match_sql(spark, sf001):
    assert_same(exact_dedup.document_duplicates(spark, sf001), duck_over_tables(sf001), exact_dedup.DOCUMENT_DUPLICATES_SQL)


def test_exact_duplicates_of_odd_rows(spark):
    texts = [(5, "a b"), (3, "a \t\n b"), (9, "a\xa0b"), (1, None), (2, ""), (4, " "), (4, " "), (7, "x" * 200_000), (6, "x" * 200_000)]
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_groups(frame(spark, texts)).collect()}
    assert found == {
        (5, 3, 2, False), (3, 3, 2, True), (9, 9, 1, True), (1, 1, 2, True), (2, 1, 2, False), (4, 4, 2, True), (7, 6, 2, False), (6, 6, 2, True),
    }
    assert exact_dedup.duplicate_groups(frame(spark, texts).limit(0)).count() == 0
    kept = exact_dedup.drop_duplicates(frame(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 6, 9] and kept.columns == DOCS.replace(",", "").split()[::2]


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(60)) for w in "abc")
    texts = [(1, one), (5, one), (5, two), (5, two), (6, three), (6, two), (7, None), (7, "")]
    for drop in (exact_dedup.drop_duplicates, simhash.drop_near_duplicates):
        kept = drop(frame(spark, texts)).collect()
        assert sorted((r.doc_id, r.text or "") for r in kept) == [(1, one), (5, two), (6, three), (7, "")]


def test_cuckoo_index_against_a_dict():
    rng, index, known = random.Random(5), exact_dedup.CuckooIndex(2), {}
    digests = [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(3000)]
    # Digests that share tag and bucket must still be told apart.
    digests += [bytes([i]) + digests[0][1:] for i in range(6)]
    for step in range(20_000):
        digest = rng.choice(digests)
        if rng.random() < 0.3:
            assert index.delete(digest) == (known.pop(digest, None) is not None)
        elif index.find(digest) is None:
            assert digest not in known
            known[digest] = [step, 1]
            index.insert(digest, [step, 1])
        else:
            assert index.find(digest) == known[digest]
    assert dict(index.items()) == known


def test_index_takes_insertions_and_deletions(spark):
    first = exact_dedup.text_digests(frame(spark, [(1, "a"), (2, "b"), (3, "a")]))
    more = exact_dedup.text_digests(frame(spark, [(0, "a"), (4, "c"), (5, "b")]))
    gone = exact_dedup.text_digests(frame(spark, [(9, "b"), (9, "never seen")]))
    index = exact_dedup.update_index(exact_dedup.update_index(None, first), more, gone)
    assert {(r.keep_id, r.group_size) for r in index.collect()} == {(0, 3), (4, 1), (5, 1)}


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_groups(prints):
    """Smallest member of each connected part, by repeated passes over all pairs."""
    prints = np.array(prints, np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    part = np.arange(len(prints))
    while True:
        new = np.array([part[n].min() for n in near])
        if (new == part).all():
            return part.tolist()
        part = new


def test_near_duplicates_match_all_pairs(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect()
    prints = [brute_fingerprint(r.text) for r in docs]
    expected = [(r.doc_id, f"{p:016x}", docs[g].doc_id) for r, p, g in zip(docs, prints, brute_groups(prints))]
    found = simhash.document_near_duplicates(spark, sf001).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == expected


def test_near_duplicates_of_odd_rows(spark):
    texts = [(4, None), (2, " \n"), (8, "One TWO three"), (9, "one two\tthree"), (1, "Ärger É"), (7, "y z " * 50_000), (7, "y z " * 50_000)]
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(frame(spark, texts)).collect()}
    for i, text in texts:
        assert found[i].fingerprint & (1 << 64) - 1 == brute_fingerprint(text)
    assert {i: r.component_id for i, r in found.items()} == {4: 2, 2: 2, 8: 8, 9: 8, 1: 1, 7: 7}
    assert simhash.near_duplicate_groups(frame(spark, texts).limit(0)).count() == 0


def test_links_of_dense_and_chained_fingerprints(spark):
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 1 << 63, 6, np.uint64)
    prints = {int(c) for c in centre}
    for c in centre:  # clouds around each centre, and a chain leading away from it
        prints |= {int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 6), False)) for _ in range(250)}
        for step in range(12):
            prints.add(int(c) ^ (1 << 4 * step + 4) - 1)
    prints = sorted(prints)
    rows = [(int(np.uint64(p).view(np.int64)), i) for i, p in enumerate(prints)]
    nodes = spark.createDataFrame(rows, "fingerprint long, node long")
    found = {r.node: r.component for r in components.components(simhash.near_links(nodes)).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == brute_groups(prints)
    for blocks in (10**6, 10**9):  # other cuts of the bits lose nothing either
        masks = simhash.agreeing_masks(blocks, 4)
        assert all(any(m & (a ^ prints[0]) == 0 for m in masks) for a in prints if (a ^ prints[0]).bit_count() <= 4)
