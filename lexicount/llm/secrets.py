"""Secrets in text: known forms, and strings that look drawn at random.

Known forms are assignments to secret-like names, access key ids and long hex
strings. Other runs of at least 20 encoding characters are candidates. Their
encoding is inferred from the characters used, and a battery of tests follows:

* a runs test and a lag-1 serial correlation test drop strings whose order is
  not random;
* a chi-squared statistic of how evenly the alphabet is used gives the
  probability that ordinary text of that length repeats its characters so
  rarely;
* a likelihood ratio compares even draws from the encoding with ordinary names,
  paths and identifiers, which use common letters and seldom change between
  lower case, upper case, digits and signs. Ordinary text reaches a ratio of r
  with a probability of 1/r at most, so one key stands out among very many slugs.

The smaller of the two probabilities counts, doubled as there are two. Longer
strings give more evidence.

The Benjamini-Hochberg procedure over all candidates of a length class then
keeps the share of false finds among the reported ones below ``FALSE_SHARE``.

A null text counts as empty and has no spans. Positions are code points, ends
exclusive. Repeated rows are reported once each.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable
from itertools import pairwise
from math import erfc, log10, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm.common import id_and_text, slices, stored, table

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
LEAST_VALUE = 8

# Alphabet of each encoding, and for ordinary text written with these
# characters alone: the sums of the squares and cubes of its letters' shares.
ENCODINGS = (
    ("0123456789abcdef", 0.261, 0.085),
    ("0123456789ABCDEF", 0.261, 0.085),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.0655, 0.0055),
    ("abcdefghijklmnopqrstuvwxyz0123456789", 0.0655, 0.0055),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 0.0655, 0.0055),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_", 0.0655, 0.0055),
)
# Ordinary text as a chain: the kind of the next character (lower case, upper
# case, digit, sign) by that of the last one, and the character within its kind.
NEXT_KIND = {
    "a": {"a": 0.84, "A": 0.02, "0": 0.04, "-": 0.10},
    "A": {"a": 0.45, "A": 0.40, "0": 0.05, "-": 0.10},
    "0": {"a": 0.06, "A": 0.04, "0": 0.70, "-": 0.20},
    "-": {"a": 0.60, "A": 0.15, "0": 0.22, "-": 0.03},
}
# No letter has less than about one in a hundred: those rare in one language are common in another.
LETTER_SHARES = dict(zip("etaoinshrdlcumwfgypbvkjxqz", (12, 9, 8, 8, 7, 7, 6, 6, 6, 4, 4, 3, 3, 3, 2, 2, 2, 2, 2, 2, 1, 1, 1, 1, 1, 1)))
_KIND_STEPS = {(a, b): log10(p) for a, row in NEXT_KIND.items() for b, p in row.items()}
_KIND = {c: "a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "-" for c in ENCODINGS[-1][0]}
_WITHIN_KIND = {c: log10(LETTER_SHARES[c.lower()] / sum(LETTER_SHARES.values()) if c.isalpha() else 0.1 if c.isdigit() else 0.25) for c in _KIND}
ORDER_LIMIT = 3.3  # standard deviations; a random string exceeds it once in 1000
FALSE_SHARE = 0.05
LENGTH_CLASSES = (24, 32, 48, 64, 128)
STEPS = 10  # p-values are kept as whole tenths of -log10(p)

ROW = (
    "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, "
    "base array<struct<start:int,kind:int,end:int>>, candidates array<struct<start:int,end:int,class:int,score:int>>"
)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the known forms, in order."""
    return sorted(
        [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= LEAST_VALUE]
        + [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
        + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    )


def likelihood_ratio(run: str, letters: int) -> float:
    """log10 of how much likelier ``run`` is as even draws from ``letters`` characters than as ordinary text."""
    if run.isupper():
        run = run.lower()  # capitals alone are as ordinary as small letters alone
    ordinary = log10(1 / 4) + sum(map(_WITHIN_KIND.get, run)) + sum(map(_KIND_STEPS.get, pairwise(map(_KIND.get, run))))
    # Each encoding, and each of the two ways to write ordinary text, is one of several.
    return -len(run) * log10(letters) - ordinary - log10(2 * len(ENCODINGS))


def randomness_score(run: str) -> int | None:
    """-log10, in tenths, of the chance that ordinary text looks as random; None if the order isn't random."""
    used = set(run)
    for alphabet, squares, cubes in ENCODINGS:
        if used <= set(alphabet):
            break
    n, places = len(run), [alphabet.index(c) for c in run]
    half = sorted(places)[n // 2]
    above = [p >= half for p in places]
    k = sum(above)
    if k == n or k == 0:
        return None
    mean = 1 + 2 * k * (n - k) / n
    spread = sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    runs = 1 + sum(a != b for a, b in zip(above, above[1:]))
    centre = sum(places) / n
    square = sum((p - centre) ** 2 for p in places)
    serial = sum((a - centre) * (b - centre) for a, b in zip(places, places[1:])) / square
    if abs(runs - mean) > ORDER_LIMIT * spread or abs(serial) * sqrt(n) > ORDER_LIMIT:
        return None
    # Pairs of equal characters: the chi-squared statistic of an even alphabet, rescaled.
    pairs = n * (n - 1) / 2
    equal = sum(c * (c - 1) / 2 for c in Counter(run).values())
    variance = pairs * squares * (1 - squares) + n * (n - 1) * (n - 2) * (cubes - squares**2)
    chance = erfc((pairs * squares - equal) / sqrt(2 * variance)) / 2
    evidence = max(-log10(max(chance, 1e-30)), likelihood_ratio(run, len(alphabet))) - log10(2)
    return int(min(max(evidence, 0), 30) * STEPS)


def length_class(n: int) -> int:
    return sum(n >= edge for edge in LENGTH_CLASSES)


def random_candidates(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    """Runs with a letter that pass the tests of order and lie outside the known spans, which are in order."""
    found, at, reach = [], 0, 0
    for m in _CANDIDATE.finditer(text):
        run = m[0]
        while at < len(known) and known[at][0] < m.end():
            reach = max(reach, known[at][2])
            at += 1
        if reach > m.start() or not any(map(str.isalpha, run)):
            continue
        score = randomness_score(run)
        if score is not None:
            found.append({"start": m.start(), "end": m.end(), "class": length_class(len(run)), "score": score})
    return found


def written(spans) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Known spans and tested candidates of each whole text; no texts are passed on."""

    def run(batches):
        for part in slices(batches):
            rows = []
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                known = known_spans(text)
                counts = Counter(kind for _, kind, _ in known)
                rows.append(
                    {"doc_id": doc_id, "n_assign": counts[0], "n_access": counts[1], "n_hex": counts[2]}
                    | {"base_sha256": hashlib.sha256(written(known).encode()).hexdigest()}
                    | {"base": [{"start": s, "kind": k, "end": e} for s, k, e in known]}
                    | {"candidates": random_candidates(text, known)}
                )
            yield pa.RecordBatch.from_pylist(rows, schema)

    span = [("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]
    candidate = [("start", pa.int32()), ("end", pa.int32()), ("class", pa.int32()), ("score", pa.int32())]
    schema = pa.schema(
        [(c, pa.int64()) for c in ("doc_id", "n_assign", "n_access", "n_hex")]
        + [("base_sha256", pa.string()), ("base", pa.list_(pa.struct(span))), ("candidates", pa.list_(pa.struct(candidate)))]
    )
    return id_and_text(docs, id_col, text_col).mapInArrow(run, ROW)


def least_scores(scanned: DataFrame, false_share: float = FALSE_SHARE) -> list[int]:
    """For each length class, the score from which candidates are reported.

    The counts per class and score (at most 300 scores each) are all that the
    procedure needs; they cover every candidate of the corpus.
    """
    counts = scanned.select(F.explode("candidates").alias("c")).groupBy("c.class", "c.score").count().collect()
    least = []
    for kind in range(len(LENGTH_CLASSES) + 1):
        scores = {r["score"]: r["count"] for r in counts if r["class"] == kind}
        total, above, best = sum(scores.values()), 0, 1000
        for score in sorted(scores, reverse=True):
            above += scores[score]
            if 10 ** (-score / STEPS) * total <= false_share * above:
                best = score
        least.append(best)
    return least


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_random``;
    ``spans`` is an array of (start, kind, end), ``kind`` a place in ``KINDS``."""
    scanned = stored(scan(docs, id_col, text_col))
    least = F.array(*map(F.lit, least_scores(scanned)))
    drawn = F.transform(
        F.filter("candidates", lambda c: c["score"] >= F.get(least, c["class"])),
        lambda c: F.struct(c["start"].alias("start"), F.lit(3).alias("kind"), c["end"].alias("end")),
    )
    return scanned.select(
        *("doc_id", "n_assign", "n_access", "n_hex", "base_sha256"),
        F.array_sort(F.concat("base", drawn)).alias("spans"),
        F.size(drawn).cast("long").alias("n_random"),
    )


def redact(docs: DataFrame, mark: str = "[secret]", text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``docs`` with each secret's characters replaced by ``mark``; no row goes.

    Null texts stay null; ``length_col``, where there is one, follows the new
    text. Thresholds come from all of ``docs`` before any text is changed.
    """
    least = least_scores(stored(scan(docs.select(F.lit(0).alias("doc_id"), text_col), text_col=text_col).select("candidates")))

    def clean(text: str | None) -> str | None:
        if not text:
            return text
        known = known_spans(text)
        drawn = [(c["start"], 3, c["end"]) for c in random_candidates(text, known) if c["score"] >= least[c["class"]]]
        parts, at = [], 0
        for start, _, end in sorted(known + drawn):
            if end > at:  # overlapping spans become one mark
                parts += [text[at:start], mark] if start >= at else []
                at = end
        return "".join([*parts, text[at:]])

    return with_new_text(docs, clean, text_col, length_col)


def with_new_text(docs: DataFrame, change: Callable[[str | None], str | None], text_col: str, length_col: str) -> DataFrame:
    place = docs.columns.index(text_col)

    def run(batches):
        for part in slices(batches):
            new = pa.array([change(t) for t in part.column(place).to_pylist()], part.column(place).type)
            yield pa.RecordBatch.from_arrays([new if i == place else c for i, c in enumerate(part.columns)], part.schema.names)

    changed = docs.mapInArrow(run, docs.schema)
    if length_col in docs.columns:
        changed = changed.withColumn(length_col, F.length(text_col).cast(docs.schema[length_col].dataType))
    return changed


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, with the spans written as kind:start:end."""
    found = find_secrets(table(spark, tables_dir, "documents"))
    kinds = F.array(*map(F.lit, KINDS))
    spans = F.transform("spans", lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"]))
    return found.withColumn("spans", F.array_join(spans, ","))
