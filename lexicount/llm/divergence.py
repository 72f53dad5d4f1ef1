"""How the wording of each source differs from the other sources of its language.

Terms are runs of letters and of characters beyond ASCII, A to Z taken as lower
case. A translation table lowers the letters and blanks everything else in one
pass over a text's bytes; splitting and counting them give each document's term
frequencies. Each language keeps the terms that enough of its documents hold.

A term's share ``p`` in a source is ``1 + floor(10**9 * (count + 2) / (N + 2V))``,
with ``N`` the source's occurrences of kept terms and ``V`` the language's number of
them. Two shares ``p`` and ``q`` diverge by ``floor((p - q)**2 / (p + q))``. All of it
is exact.

Null texts, languages and sources count as empty ones. Sources without terms
take part with counts of zero. Repeated rows count as documents of their own.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.llm.common import slices, stored, table
from lexicount.operators.joins import bounded_broadcast

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
TERMS_HELD = 500_000  # counts that a task gathers before it passes them on
CELLS_AT_ONCE = 1 << 16  # shares of one block of terms, all sources of a language together

LOWER_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))

_SHARE = "1 + ((1000000000 * (CAST({count} AS DECIMAL(28, 0)) + 2)) DIV ({total} + 2 * terms))"


def term_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang, source, term, count, docs``; each source also has a row with an empty term and no count."""
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang_col, source_col, text_col)))

    def gathered(groups) -> pa.RecordBatch:
        found = [(*group, term, n, docs[term]) for group, (counts, docs) in groups.items() for term, n in counts.items()]
        types = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
        columns = [pa.array(c, t) for c, t in zip(zip(*found), types)]
        columns[2] = columns[2].cast(pa.string())
        return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "docs"])

    def run(batches):
        groups, held = defaultdict(lambda: (Counter(), Counter())), 0
        for part in slices(batches):
            texts = part.column(2).cast(pa.binary()).to_pylist()
            for lang, source, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), texts):
                counts, docs = groups[lang, source]
                own = Counter(text.translate(LOWER_LETTERS).split())
                counts[b""] += 0
                held -= len(counts)
                for term, n in own.items():
                    counts[term] += n
                docs.update(own.keys())
                held += len(counts)
            if held > TERMS_HELD:
                yield gathered(groups)
                groups.clear()
                held = 0
        if groups:
            yield gathered(groups)

    found = rows.mapInArrow(run, "lang string, source string, term string, count long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def source_divergence(
    docs: DataFrame,
    least_documents: int = LEAST_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """``lang, source, part, item, value, rank`` in two parts.

    ``pair``: the other sources of the language, by their divergence over all kept
    terms. ``term``: the ``top_terms`` terms that set the source most above its language.
    """
    counts = stored(term_counts(docs, text_col, lang_col, source_col))
    everywhere = Window.partitionBy("lang", "term")
    kept = counts.where("term <> ''").select(
        *("lang", "source", "term", "count"),
        F.sum("count").over(everywhere).alias("lang_count"),
        F.sum("docs").over(everywhere).alias("lang_docs"),
        (F.min("source").over(everywhere) == F.col("source")).alias("first"),
    )
    kept = stored(kept.where(F.col("lang_docs") >= least_documents).drop("lang_docs"))
    # One row per source, with what its language has in all.
    own = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count_if("first").alias("first_terms"))
    in_lang = Window.partitionBy("lang")
    sources = counts.where("term = ''").select("lang", "source").join(own, ["lang", "source"], "left")
    sources = stored(
        sources.select(
            *("lang", "source"),
            F.coalesce("total", F.lit(0)).alias("total"),
            F.coalesce(F.sum("total").over(in_lang), F.lit(0)).alias("lang_total"),
            F.coalesce(F.sum("first_terms").over(in_lang), F.lit(0)).alias("terms"),
            F.count("*").over(in_lang).alias("sources"),
        )
    )
    side, _ = bounded_broadcast(sources)
    shares = kept.join(side, ["lang", "source"]).select(
        *("lang", "source", "term", "terms", "sources"),
        F.expr(_SHARE.format(count="count", total="total")).alias("p"),
        F.expr(_SHARE.format(count="lang_count", total="lang_total")).alias("q"),
    )
    above = shares.where("p > q").select(
        *("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item")), F.expr("((p - q) * (p - q)) DIV (p + q)").alias("value")
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    top = above.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    pairs = _pair_divergence(shares, sources).withColumn("rank", F.row_number().over(order))
    return pairs.unionByName(top)


def _pair_divergence(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang, source, part, item, value`` for each two sources of a language.

    A language's terms are dealt into blocks. A task holds one block's shares in
    all sources, so there is one row per pair and block, not one per pair and term.
    """
    blocks = F.ceil(F.col("terms") * F.col("sources") / F.lit(CELLS_AT_ONCE)).cast("int")
    dealt = shares.select("lang", F.pmod(F.xxhash64("term"), F.greatest(blocks, F.lit(1))).cast("int").alias("block"), "source", "term", "p")
    # The empty term stands for each term that a source doesn't have.
    absent = sources.where("terms > 0").select(
        *("lang", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "source", F.lit("").alias("term")),
        F.expr(_SHARE.format(count="0", total="total")).alias("p"),
    )

    def compare(own: pa.Table) -> pa.Table:
        sources, terms = (own.column(c).combine_chunks().dictionary_encode() for c in ("source", "term"))
        names, row, column, share = sources.dictionary.to_pylist(), sources.indices.to_numpy(), terms.indices.to_numpy(), own.column("p").to_numpy()
        missing = column == terms.dictionary.to_pylist().index("")
        p = np.zeros((len(names), len(terms.dictionary)), np.int64)
        p[row[missing]] = share[missing, None]
        p[row, column] = share
        p = np.delete(p, column[missing][0], axis=1)
        sums = [((one - p) ** 2 // (one + p)).sum(1) for one in p]
        n, lang = len(names), own.column("lang")[0].as_py()
        return pa.table(
            [pa.array([lang] * n * n, pa.string()), np.repeat(np.array(names, object), n), names * n, np.concatenate(sums)],
            ["lang", "source", "item", "value"],
        )

    summed = dealt.unionByName(absent).groupBy("lang", "block").applyInArrow(compare, "lang string, source string, item string, value long")
    # Languages without kept terms have no blocks, but their sources are pairs too.
    bare = sources.where("terms = 0").select("lang", "source")
    nothing = bare.join(bare.withColumnRenamed("source", "item"), "lang").withColumn("value", F.lit(0).cast("long"))
    pairs = summed.unionByName(nothing).where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of ``documents`` differ within each language."""
    return source_divergence(table(spark, tables_dir, "documents"))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), found AS (
    SELECT lang, source, doc_id, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*)::HUGEINT AS lang_count FROM found GROUP BY ALL HAVING count(DISTINCT doc_id) >= 10
), groups AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT g.lang, g.source, k.term, k.lang_count, coalesce(c.n, 0)::HUGEINT AS n
    FROM groups g JOIN kept k USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM found GROUP BY ALL) c USING (lang, source, term)
), totals AS (
    SELECT *, sum(n) OVER own AS total, count(*) OVER own AS v, sum(n) OVER (PARTITION BY lang) AS lang_total
    FROM counts WINDOW own AS (PARTITION BY lang, source)
), shares AS (
    SELECT lang, source, term, n, 1 + (1000000000 * (n + 2)) // (total::HUGEINT + 2 * v) AS p,
           1 + (1000000000 * (lang_count + 2)) // (lang_total::HUGEINT + 2 * v) AS q
    FROM totals
), parts AS (
    SELECT lang, source, 'term' AS part, term AS item, ((p - q) * (p - q)) // (p + q) AS value FROM shares WHERE n > 0 AND p > q
    UNION ALL
    SELECT a.lang, a.source, 'pair', b.source, coalesce(sum(((x.p - y.p) * (x.p - y.p)) // (x.p + y.p)), 0)
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM parts
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 10
"""
