"""Known counts, misspellings and bursts against plain versions on small rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

from lexicount.plans.bursts import bursts, find_bursts
from lexicount.plans.known_counts import totals_at
from lexicount.plans.misspellings import one_edit_suggestions

START = dt.datetime(2026, 1, 1)


@pytest.mark.parametrize("parts", [1, 3, 40])
def test_counts_are_carried_over_ranges(spark, parts):
    rng = random.Random(parts)

    def minute():
        return START + dt.timedelta(minutes=rng.randrange(30))

    published = [(rng.choice("aab"), rng.randrange(-2, 9), minute()) for _ in range(40)] + [("z", 1, START)]
    asked = [(i, rng.choice("aaaaabc"), minute()) for i in range(300)]
    expected = []
    for line, word, at in asked:
        known = [(t, c) for w, c, t in published if w == word and t <= at]
        expected.append((line, word, sum(c for _, c in known), max(known)[0] if known else None))
    asked = spark.createDataFrame(asked, "line_id bigint, word string, arrived_at timestamp")
    published = spark.createDataFrame(published, "word string, cnt bigint, written_at timestamp")
    assert sorted(map(tuple, totals_at(asked, published, parts).collect())) == expected
    assert {tuple(r)[2:] for r in totals_at(asked, published.limit(0), parts).collect()} == {(0, None)}
    assert totals_at(asked.limit(0), published, parts).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_suggestions_against_all_pairs(spark):
    rng = random.Random(4)
    long = "".join(rng.choice("acgt") for _ in range(50_000))
    words = {"".join(rng.choice("abé😀") for _ in range(rng.randrange(1, 6))) for _ in range(300)}
    words |= {long, long[:30_000] + long[30_001:], long[:7] + "x" + long[8:], long + "ab", "ab" * 600, "ba" * 600}
    counts = [(w, rng.randrange(1, 5)) for w in sorted(words)]
    expected = sorted((v, w, m, n) for v, m in counts for w, n in counts if m < n and abs(len(v) - len(w)) < 2 and one_edit(v, w))
    counts = spark.createDataFrame(counts, "word string, cnt bigint")
    assert sorted(map(tuple, one_edit_suggestions(counts).collect())) == expected
    assert one_edit_suggestions(counts.limit(0)).count() == 0


def cheapest_runs(cnts: list[int], tokens: list[int], share: float) -> list[tuple[int, int, float]]:
    """Bursts of the cheapest of all sequences of states; of equal ones, the calmest."""

    def cost(p, r, d):
        return -r * math.log(p) - (d - r) * math.log(1 - p)

    gains = [cost(share, r, d) - cost(2 * share, r, d) for r, d in zip(cnts, tokens)]

    def total(states):
        starts = sum(s and not before for before, s in zip((0, *states), states))
        return round(starts * math.log(len(cnts)) - sum(g for s, g in zip(states, gains) if s), 9), sum(states)

    best = min(itertools.product((0, 1), repeat=len(cnts)), key=total)
    runs = [[i for i, _ in g] for s, g in itertools.groupby(enumerate(best), key=lambda x: x[1]) if s]
    return [(r[0], r[-1], sum(gains[r[0] : r[-1] + 1])) for r in runs]


def test_bursts_against_all_sequences(spark):
    rng = random.Random(8)
    found = 0
    rows, expected = [], []
    for _ in range(150):
        n = rng.randrange(1, 11)
        cnts = [rng.choice([0, 0, 0, 1, 2, 9, 15]) for _ in range(n)]
        tokens = [c + rng.randrange(1, 60) for c in cnts]
        share = sum(cnts) / sum(tokens)
        if not 0 < share < 0.5:
            continue
        at = [i for i, c in enumerate(cnts) if c]
        lists = [[cnts[i] for i in at], [tokens[i] for i in at], [sum(tokens[:i]) for i in at]]
        got = [(at[a], at[b], s) for a, b, s in find_bursts(*lists, share, math.log(n))]
        plain = cheapest_runs(cnts, tokens, share)
        assert [g[:2] for g in got] == [p[:2] for p in plain]
        assert [g[2] for g in got] == pytest.approx([p[2] for p in plain])
        found += len(got)
        if len(plain) > 1:  # the same through Spark, with every other token one word
            rows = [(START + dt.timedelta(hours=3 * i), w, c) for i in range(n) for w, c in (("x", cnts[i]), ("other", tokens[i] - cnts[i])) if c]
            expected = [("x", START + dt.timedelta(hours=3 * a), START + dt.timedelta(hours=3 * b), sum(cnts[a : b + 1])) for a, b, _ in plain]
    assert found > 50 and expected
    counts = spark.createDataFrame(rows, "hour timestamp, word string, cnt bigint")
    assert sorted(tuple(r)[:4] for r in bursts(counts).collect()) == expected
    assert bursts(counts.limit(0)).count() == 0
