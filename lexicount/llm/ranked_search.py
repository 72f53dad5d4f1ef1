"""The documents that match each of a set of queries best, by term frequency and rarity.

Terms are runs of letters, digits and characters beyond ASCII, A to Z taken as
lower case. With ``N`` documents that hold a term at all and ``L`` terms in them, a
term in ``df`` documents weighs ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``. A
document of ``n`` terms has ``m = 75 + 25nN div L``, and scores the sum over the query's
terms, repeats included, of ``w * (10**9 tf div (1000 tf + 12 m))``.

One pass over the texts writes, for each document, how often it has each term
that any query asks for. Each task then indexes its documents, some at a time.
For a query, the short posting lists are added up at once, and their sums act as
one more list with a bound of its own. Documents are then taken in order of place:
only lists that could still lift a document into the best ones propose
candidates, and the others are looked up where a candidate may yet succeed.

Documents with equal scores rank by id. Null and empty texts have no terms and are
never found, and neither is what scores 0. Queries without a term, or without an id, have no rows;
query rows that repeat each other count once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.llm.common import slices, stored, table

BEST = 20
QUERY_BYTES = 16 << 20  # queries of about this much text are searched for at once
INDEXED_AT_ONCE = 2_000_000  # postings that a task holds
SHORT_LIST = 64  # lists shorter than one in so many documents are added up at once
DOCUMENTS_AT_ONCE = 4096

TERM_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))

Posting = tuple[np.ndarray, np.ndarray]  # places of documents in order, and what each one gains


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_LETTERS).split()


def postings(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n, terms, counts``: each document's number of terms, and its counts of the terms in ``vocabulary``."""

    def run(batches):
        for part in slices(batches):
            ids, sizes, ends, found, counts = [], [], [0], [], []
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).cast(pa.binary()).to_pylist()):
                own = Counter(words := terms(text))
                if words:
                    ids.append(doc_id)
                    sizes.append(len(words))
                    shared = own.keys() & vocabulary.keys()
                    found += [vocabulary[t] for t in shared]
                    counts += [own[t] for t in shared]
                    ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, t)) for v, t in ((found, pa.int32()), (counts, pa.int64()))]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col)).where(F.length(text_col) > 0)
    return rows.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<long>")


class Best:
    """The best documents so far of one query."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids), np.append(self.scores, scores)
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.k:
            self.least = int(self.scores[-1])


def added_up(lists: list[Posting]) -> Posting:
    """Short lists as one, each document with the sum of its gains."""
    places, slot = np.unique(np.concatenate([p for p, _ in lists]), return_inverse=True)
    gains = np.zeros(len(places), np.int64)
    np.add.at(gains, slot, np.concatenate([g for _, g in lists]))
    return places, gains


def _gains(posting: Posting, wanted: np.ndarray) -> np.ndarray:
    """What the documents at ``wanted`` gain from a list; places between them are skipped."""
    places, gains = posting
    at = np.minimum(np.searchsorted(places, wanted), len(places) - 1)
    return np.where(places[at] == wanted, gains[at], 0)


def search_lists(lists: list[Posting], ids: np.ndarray, best: Best) -> None:
    """Bring ``best`` up to date with documents whose ids are ``ids`` and whose gains are in ``lists``."""
    short = [p for p in lists if len(p[0]) * SHORT_LIST <= len(ids)]
    lists = [p for p in lists if len(p[0]) * SHORT_LIST > len(ids)] + ([added_up(short)] if short else [])
    lists.sort(key=lambda p: p[1].max())
    # reach[i]: the most that a document can gain from the first i lists together.
    reach = np.append(0, np.cumsum([p[1].max() for p in lists]))
    for start in range(0, len(ids), DOCUMENTS_AT_ONCE):
        first = int(np.searchsorted(reach, best.least)) - 1  # lists before this one can't lift a document by themselves
        if first >= len(lists):
            return
        proposed = []
        for places, gains in lists[first:]:
            a, b = np.searchsorted(places, (start, start + DOCUMENTS_AT_ONCE))
            if a < b:
                proposed.append((places[a:b], gains[a:b]))
        if not proposed:
            continue
        scores = np.zeros(min(DOCUMENTS_AT_ONCE, len(ids) - start), np.int64)
        for places, gains in proposed:
            scores[places - start] += gains
        places = np.flatnonzero(scores)
        scores = scores[places]
        for i in range(first - 1, -1, -1):
            hopeful = scores + reach[i + 1] >= best.least
            places, scores = places[hopeful], scores[hopeful]
            if not len(places):
                break
            scores = scores + _gains(lists[i], places + start)
        good = scores >= best.least
        if good.any():
            best.add(ids[places[good] + start], scores[good])


def _indexed(parts: list[pa.RecordBatch], weights: np.ndarray, documents: int, length: int) -> tuple[np.ndarray, dict[int, Posting]]:
    """Ids of some documents in order, and the posting list of each term among them."""
    rows = pa.Table.from_batches(parts).sort_by("doc_id").combine_chunks()
    ids, n = rows.column("doc_id").to_numpy(), rows.column("n").to_numpy()
    lists, counts = (rows.column(c).combine_chunks() for c in ("terms", "counts"))
    term, tf = lists.flatten().to_numpy(), counts.flatten().to_numpy()
    place = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
    m = 75 + 25 * n * documents // length
    gains = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m[place]))
    order = np.argsort(term, kind="stable")
    term, place, gains = term[order], place[order], gains[order]
    edges = np.append(0, np.flatnonzero(np.diff(term)) + 1) if len(term) else []
    return ids, {int(term[a]): (place[a:b], gains[a:b]) for a, b in zip(edges, [*edges[1:], len(term)])}


def search(
    docs: DataFrame, queries: DataFrame, k: int = BEST, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", query_col: str = "text"
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each row of ``queries``.

    Queries are taken in blocks of bounded size, each of which goes to all tasks;
    the texts are read once for each block.
    """
    asked = queries.select(F.col(item_col).cast("long").alias("item_id"), F.col(query_col).alias("text")).dropna().distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // QUERY_BYTES + 1
    found = None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        part = _search_block(docs, [(q.item_id, Counter(terms(q.text.encode()))) for q in own], k, id_col, text_col)
        found = part if found is None else found.unionByName(part)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search_block(docs: DataFrame, queries: list[tuple[int, Counter]], k: int, id_col: str, text_col: str) -> DataFrame:
    """``item_id, doc_id, score``: the ``k`` best documents of each task for each query."""
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, own in queries for t in own}))}
    rows = stored(postings(docs, vocabulary, id_col, text_col))
    documents, length = rows.agg(F.count("*"), F.sum("n")).first()
    holding = rows.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    df = np.zeros(len(vocabulary), np.int64)
    df[holding.column("term").to_numpy()] = holding.column("count").to_numpy()
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype(np.int64)
    wanted = [(item, {vocabulary[t]: times for t, times in own.items()}) for item, own in queries]

    def run(batches: Iterator[pa.RecordBatch]):
        best = [Best(k) for _ in wanted]
        held, size = [], 0

        def look():
            ids, index = _indexed(held, weights, documents, length)
            for (_, own), top in zip(wanted, best):
                lists = [(index[t][0], index[t][1] * times) for t, times in own.items() if t in index]
                if lists:
                    search_lists(lists, ids, top)

        for batch in batches:
            held.append(batch)
            size += len(batch.column(2).flatten()) + batch.num_rows
            if size >= INDEXED_AT_ONCE:
                look()
                held, size = [], 0
        if held:
            look()
        items = np.repeat(np.array([item for item, _ in wanted], np.int64), [len(b.ids) for b in best])
        ids, scores = (np.concatenate([np.zeros(0, np.int64), *(getattr(b, c) for b in best)]) for c in ("ids", "scores"))
        yield pa.RecordBatch.from_arrays([items, ids, scores], ["item_id", "doc_id", "score"])

    return rows.mapInArrow(run, "item_id long, doc_id long, score long")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


BENCHMARK_MATCHES_SQL = r"""
WITH found AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), counts AS (
    SELECT doc_id, term, count(*) AS tf FROM found GROUP BY ALL
), docs AS (
    SELECT doc_id, sum(tf)::BIGINT AS n FROM counts GROUP BY doc_id
), totals AS (
    SELECT count(*) AS documents, sum(n)::BIGINT AS length FROM docs
), weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(documents) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM counts, totals GROUP BY term
), lengths AS (
    SELECT doc_id, 75 + (25 * n * documents) // length AS m FROM docs, totals
), asked AS (
    SELECT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT DISTINCT item_id, text FROM benchmark)
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN counts USING (term) JOIN lengths USING (doc_id) GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank FROM scores WHERE score > 0
)
SELECT item_id, rank::INTEGER AS rank, doc_id, score FROM ranked WHERE rank <= 20
"""
