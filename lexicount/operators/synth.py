"""Corpus synthesis with a known answer.

A run joins ``arity`` stems into words, gives every word a random count,
scales the counts up until the corpus is large enough, and then lays the
occurrences out in random order as text lines.  Because the counts are
chosen first, the exact word-count answer of the corpus is known and every
counting job can be checked against it at any size.

Every step is a distributed DataFrame job:

* sequences of stems are numbered ``0 .. n**arity - 1`` and decoded with
  integer arithmetic, in chunks spread over tasks (no join at all);
* counts come from a hash of (seed, word), so they do not depend on
  partitioning and one run can be rebuilt exactly;
* the number of scaling rounds is found from sums over the histogram of
  counts, and each word looks its final count up;
* occurrences are expanded in bounded chunks, shuffled by hash and
  numbered with the range-partitioned ``with_positions``.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import MODES, tie_break_for_mode, word_order_key
from ..session import checkpoint_root
from .aggregate import counts_all_modes
from .joins import bounded_broadcast
from .ranking import with_positions

# Sequences (and occurrences) are generated in chunks of this many rows, so
# that no single row explodes into an unbounded number of rows in one task.
CHUNK_ROWS = 1 << 16

# The smallest count that a scaling round changes: 4 * 1.2 truncates to 4 again.
SMALLEST_GROWING = 5

RUN_COLUMNS = ("run_id", "list_name", "arity", "max_freq", "min_total", "line_width", "seed")


def _power(base: Column, exponent: Column) -> Column:
    """Exact ``base ** exponent`` in 64-bit integers (exponent >= 0)."""
    return F.aggregate(F.array_repeat(base, exponent.cast("int")), F.lit(1).cast("bigint"), lambda a, x: a * x)


def _idiv(a: Column, b: Column | int) -> Column:
    """Exact 64-bit integer division, truncating (SQL ``a div b``)."""
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b))


def with_effective_seed(runs: DataFrame) -> DataFrame:
    """Add ``seed_eff``: the run's seed, or for an unseeded run a random seed
    drawn once when the plan is built, so every branch of one job sees the
    same counts while separate jobs differ."""
    drawn = secrets.randbits(62)
    return runs.withColumn(
        "seed_eff",
        F.coalesce(F.col("seed"), F.xxhash64(F.lit(drawn), F.col("run_id"))).cast("bigint"),
    )


def run_stems(runs: DataFrame, stems: DataFrame) -> DataFrame:
    """Runs with their stems: ``*run columns, stems, n_stems``.

    A run uses the distinct non-NULL stem values of active rows of its list,
    exactly as written; an unknown list gives no stems.  A stem list is one
    array per list (stem lists are configuration, not data).
    """
    active = stems.where(F.col("active") & F.col("stem").isNotNull()).select("list_name", "stem").distinct()
    per_list = active.groupBy("list_name").agg(F.sort_array(F.collect_list("stem")).alias("stems"))
    out = runs.join(per_list, "list_name", "left")
    stems_col = F.coalesce(F.col("stems"), F.array().cast("array<string>"))
    return out.withColumn("stems", stems_col).withColumn("n_stems", F.size("stems").cast("bigint"))


def _chunked_range(df: DataFrame, total: str, out: str, keep: list[str]) -> DataFrame:
    """One row per value ``0 .. total-1`` of each input row, generated in
    chunks of ``CHUNK_ROWS`` that are spread over tasks before expanding."""
    n_chunks = F.when(F.col(total) > 0, _idiv(F.col(total) - 1, CHUNK_ROWS) + 1).otherwise(0)
    chunks = df.select(*keep, total, F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks - 1)).alias("__chunk"))
    chunks = chunks.where(F.col(total) > 0)
    spread = chunks.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    start = F.col("__chunk") * CHUNK_ROWS
    end = F.least(F.col(total), start + CHUNK_ROWS) - 1
    return spread.select(*keep, F.explode(F.sequence(start, end)).alias(out))


def stem_sequences(runs_with_stems: DataFrame) -> DataFrame:
    """Every sequence of ``arity`` stems of each run: ``run_id, seq, word``.

    Sequence ``s`` picks stem ``(s div n**(arity-1-j)) mod n`` at place j.
    The place values are computed once per run; the per-sequence decoding
    is unrolled up to the largest arity, so every generated row is decoded
    by plain code-generated arithmetic and ``element_at``.
    """
    max_arity = runs_with_stems.agg(F.max("arity")).first()[0] or 0
    base = runs_with_stems.withColumn("__n_seq", _power(F.col("n_stems"), F.col("arity")))
    base = base.where(F.col("n_stems") > 0).withColumn(
        "__weights",
        F.transform(F.sequence(F.lit(1), F.greatest(F.col("arity"), F.lit(1))), lambda j: _power(F.col("n_stems"), F.col("arity") - j)),
    )
    seqs = _chunked_range(base, "__n_seq", "seq", ["run_id", "arity", "stems", "n_stems", "__weights"])
    pieces = [
        F.when(
            F.col("arity") > j,
            F.element_at(
                F.col("stems"),
                (F.pmod(_idiv(F.col("seq"), F.element_at(F.col("__weights"), j + 1)), F.col("n_stems")) + 1).cast("int"),
            ),
        ).otherwise(F.lit(""))
        for j in range(max_arity)
    ]
    word = F.concat(*pieces) if pieces else F.lit("")
    return seqs.select("run_id", "seq", word.alias("word"))


def build_vocabulary(runs: DataFrame, stems: DataFrame) -> DataFrame:
    """``run_id, word``: distinct concatenations of ``arity`` stems per run."""
    return stem_sequences(run_stems(runs, stems)).select("run_id", "word").distinct()


def vocabulary_collisions(runs: DataFrame, stems: DataFrame) -> DataFrame:
    """``run_id, word, n_ways`` for words that several stem sequences spell."""
    seqs = stem_sequences(run_stems(runs, stems))
    return seqs.groupBy("run_id", "word").agg(F.count(F.lit(1)).alias("n_ways")).where(F.col("n_ways") >= 2)


def initial_count(seed: Column, word: Column, max_freq: Column) -> Column:
    """Uniform integer in ``0 .. max_freq`` from the first 32 bits of
    ``md5(seed:word)``: repeatable for a seed and independent across words."""
    h = F.conv(F.substring(F.md5(F.concat_ws(":", seed.cast("string"), word)), 1, 8), 16, 10).cast("bigint")
    return F.pmod(h, max_freq.cast("bigint") + 1)


def assign_frequencies(runs: DataFrame, stems: DataFrame) -> DataFrame:
    """``run_id, word, cnt0`` plus the run's settings, for every vocabulary word."""
    seeded = with_effective_seed(runs.select(*RUN_COLUMNS))
    vocab = build_vocabulary(seeded.select("run_id", "list_name", "arity"), stems)
    settings = seeded.select("run_id", "max_freq", "min_total", "line_width", "seed_eff")
    settings_side, _ = bounded_broadcast(settings)  # one row per run
    joined = vocab.join(settings_side, "run_id")
    return joined.withColumn("cnt0", initial_count(F.col("seed_eff"), F.col("word"), F.col("max_freq")))


def scale_count(cnt0: Column, rounds: Column) -> Column:
    """``cnt0`` after ``rounds`` rounds of multiply-by-1.2-and-truncate."""
    return F.aggregate(F.array_repeat(F.lit(0), rounds.cast("int")), cnt0.cast("bigint"), lambda a, _: _idiv(a * 6, 5))


def _rounds_to_pass(largest: int) -> int:
    """Rounds after which every growing count has reached ``largest``."""
    count, rounds = SMALLEST_GROWING, 0
    while count < largest:
        count, rounds = count * 6 // 5, rounds + 1
    return rounds


def initial_histogram(counted: DataFrame) -> DataFrame:
    """``run_id, cnt0, n``: how many words of each run start with each count.

    Stored, as several sums are taken from it and the vocabulary is built once."""
    checkpoint_root(counted.sparkSession)
    return counted.groupBy("run_id", "cnt0").agg(F.count(F.lit(1)).alias("n")).checkpoint()


def run_outcomes(hist: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: ``run_id, line_width, status, rounds, n_words, n_tokens`` from the
    histogram of initial counts.

    Rounds repeat while the total is below min_total. A run fails with
    ``bad_width`` when line_width < 2 (checked first) and with ``no_progress``
    when its total is short and no count grows.

    Each initial count lists its values round by round until it reaches
    min_total alone; the totals of all rounds are then ordinary sums per run
    and round, and the first one that is large enough ends the run.
    """
    settings = runs.select("run_id", "min_total", "line_width")
    rounds = _rounds_to_pass(settings.agg(F.max("min_total")).first()[0] or 0)

    def grow(values: Column, _: Column) -> Column:
        last = F.element_at(values, -1)
        return F.when(last >= F.col("min_total"), values).otherwise(F.array_append(values, _idiv(last * 6, 5)))

    grown = F.aggregate(F.array_repeat(F.lit(0), rounds), F.array(F.col("cnt0").cast("bigint")), grow)
    grows = F.col("cnt0") >= SMALLEST_GROWING
    sides, _ = bounded_broadcast(settings)  # one row per run
    values = hist.join(sides, "run_id").where(grows).select("run_id", "n", F.posexplode(grown).alias("k", "c"))
    tokens = F.col("n").cast("decimal(19,0)") * F.col("c").cast("decimal(19,0)")
    growing = values.groupBy("run_id", "k").agg(F.sum(tokens).alias("growing"))
    steady = hist.groupBy("run_id").agg(
        F.sum(F.when(grows, 0).otherwise(F.col("n") * F.col("cnt0"))).alias("steady"),
        F.sum(F.when(F.col("cnt0") > 0, F.col("n")).otherwise(0)).alias("n_words"),
    )
    # A run whose counts all stay has its first total only.
    per_round = settings.join(steady, "run_id", "left").join(growing, "run_id", "left").select(
        "run_id",
        F.coalesce("k", F.lit(0)).alias("rounds"),
        (F.coalesce("growing", F.lit(0)) + F.coalesce("steady", F.lit(0))).alias("total"),
        F.coalesce("n_words", F.lit(0)).alias("n_words"),
        "min_total",
    )
    reached = per_round.where(F.col("total") >= F.col("min_total")).groupBy("run_id").agg(
        F.min(F.struct("rounds", "n_words", "total")).alias("f")
    )
    status = (
        F.when(F.col("line_width") < 2, "bad_width").when(F.col("f").isNull(), "no_progress").otherwise("ok")
    )
    found = settings.join(reached, "run_id", "left").withColumn("status", status)
    ok = F.col("status") == "ok"
    return found.select(
        "run_id",
        "line_width",
        "status",
        F.when(ok, F.col("f.rounds")).cast("int").alias("rounds"),
        F.when(ok, F.col("f.n_words")).cast("bigint").alias("n_words"),
        F.when(ok, F.col("f.total")).cast("bigint").alias("n_tokens"),
    )


def scaled_counts(runs: DataFrame, stems: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(words, outcomes)``: final counts ``run_id, word, cnt0, rounds, cnt,
    seed_eff, line_width`` of every run that does not fail, and the per-run
    outcome table."""
    # Stored, since the histogram, the corpus and the answer all come from it.
    checkpoint_root(runs.sparkSession)
    counted = assign_frequencies(runs, stems).checkpoint()
    hist = initial_histogram(counted)
    outcomes = run_outcomes(hist, runs.select(*RUN_COLUMNS)).checkpoint()
    # (run, initial count) -> final count for every run that does not fail, so
    # each word finds its final count by an equi-join instead of replaying the rounds.
    rounds, _ = bounded_broadcast(outcomes.where(F.col("status") == "ok").select("run_id", "rounds"))
    final = hist.join(rounds, "run_id").select(
        "run_id", "cnt0", "rounds", scale_count(F.col("cnt0"), F.col("rounds")).alias("cnt")
    )
    final_side, _ = bounded_broadcast(final)
    words = counted.join(final_side, ["run_id", "cnt0"])
    return words.select("run_id", "word", "cnt0", "rounds", "cnt", "seed_eff", "line_width"), outcomes


def answer_key(words: DataFrame) -> DataFrame:
    """``run_id, word, cnt, pos``: non-zero words ranked per run by count
    descending, then word by code point."""
    nonzero = words.where(F.col("cnt") > 0).select("run_id", "word", "cnt")
    ranked = with_positions(nonzero, [F.col("cnt").desc(), F.col("word").asc()], group_cols=["run_id"])
    return ranked.select("run_id", "word", "cnt", "pos")


def expand_tokens(words: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``run_id, word, occ`` with occ = 1 .. cnt; a zero count gives no rows.

    Counts are expanded in chunks, so a very frequent word becomes many
    bounded rows spread over tasks rather than one giant array."""
    cols = ["run_id", "word", *keep]
    occ = _chunked_range(words.where(F.col("cnt") > 0), "cnt", "__occ0", cols)
    return occ.select(*cols, (F.col("__occ0") + 1).cast("bigint").alias("occ"))


def shuffle_tokens(words: DataFrame) -> DataFrame:
    """``run_id, i, word``: all occurrences of each run in a random order
    numbered from 0, repeatable for a seed.

    The order is a hash of (seed, word, occ); positions come from the
    range-partitioned numbering, so no run is ever gathered in one task."""
    occ = expand_tokens(words, keep=("seed_eff",))
    keyed = occ.select("run_id", "word", "occ", F.xxhash64("seed_eff", "word", "occ").alias("__h"))
    ranked = with_positions(
        keyed, [F.col("__h").asc(), F.col("word").asc(), F.col("occ").asc()], group_cols=["run_id"], pos_col="__p", uniform="__h"
    )
    return ranked.select("run_id", (F.col("__p") - 1).alias("i"), "word")


def line_of_token(i: Column, width: Column) -> Column:
    """Line number of token ``i``: token 0 is line 1, and a new line starts
    before every token with ``i mod width == 1``."""
    return (F.lit(1) + _idiv(i + width - 1, width)).cast("bigint")


def pack_lines(shuffled: DataFrame, runs: DataFrame) -> DataFrame:
    """``run_id, line_no, text, n_tokens``: tokens packed into lines, each token
    followed by one space.  A line holds at most ``line_width`` tokens, so the
    per-line aggregate is bounded by the run's setting; the words are joined
    in token order by ``listagg ... WITHIN GROUP (ORDER BY i)``."""
    widths_side, _ = bounded_broadcast(runs.select("run_id", "line_width"))  # one row per run
    with_w = shuffled.join(widths_side, "run_id")
    lined = with_w.withColumn("line_no", line_of_token(F.col("i"), F.col("line_width").cast("bigint")))
    grouped = lined.groupBy("run_id", "line_no").agg(
        F.expr("listagg(word, ' ') WITHIN GROUP (ORDER BY i)").alias("joined"),
        F.count(F.lit(1)).alias("n_tokens"),
    )
    return grouped.select("run_id", "line_no", F.concat("joined", F.lit(" ")).alias("text"), "n_tokens")


def n_lines(n_tokens: Column, width: Column) -> Column:
    """Corpus lines for N tokens: 1 + ceil((N - 1) / width) when N >= 1, else 0."""
    return F.when(n_tokens >= 1, F.lit(1) + _idiv(n_tokens - 1 + width - 1, width)).otherwise(0).cast("bigint")


def orders_differ(words: DataFrame) -> DataFrame:
    """``run_id`` of runs whose words rank differently by UTF-16 code unit and by code point.

    The two orders can only differ where a character above U+FFFF meets one from
    U+E000 to U+FFFF, so only runs with both kinds are ranked.
    """
    kinds = words.groupBy("run_id").agg(
        F.max(F.col("word").rlike(r"[\x{10000}-\x{10FFFF}]")).alias("above"), F.max(F.col("word").rlike(r"[\x{E000}-\x{FFFF}]")).alias("upper")
    )
    side, n = bounded_broadcast(kinds.where("above AND upper").select("run_id"))  # one row per run
    if not n:
        return side
    ranked = words.join(side, "run_id", "left_semi").withColumn("__key", word_order_key("word", "utf16"))
    for pos, key in (("__utf8", "word"), ("__utf16", "__key")):
        ranked = with_positions(ranked, [F.col("cnt").desc(), F.col(key).asc()], group_cols=["run_id"], pos_col=pos)
    return ranked.where("__utf8 <> __utf16").select("run_id").distinct()


def check_corpus(lines: DataFrame, answer: DataFrame, modes: tuple[str, ...] = MODES) -> DataFrame:
    """Count each run's corpus lines with every tokeniser and compare with the
    answer: ``run_id, mode, n_words, n_tokens, matches``.

    ``answer`` has ``run_id, word, cnt``, ranked by count and code point. The ranked
    counts are equal to it if all counts are, and if the tokeniser's order of
    words ranks them alike.
    """
    counted = counts_all_modes(lines, modes, keep=["run_id"]).select("run_id", "mode", "word", "cnt", F.lit(0).cast("bigint").alias("wanted"))
    answer = answer.where(F.col("cnt") > 0).select("run_id", "word", "cnt")
    every_mode = F.explode(F.array(*map(F.lit, modes))).alias("mode")
    wanted = answer.select("run_id", every_mode, "word", F.lit(0).cast("bigint").alias("cnt"), F.col("cnt").alias("wanted"))
    per_word = counted.unionByName(wanted).groupBy("run_id", "mode", "word").agg(F.sum("cnt").alias("cnt"), F.sum("wanted").alias("wanted"))
    per_mode = per_word.groupBy("run_id", "mode").agg(
        F.count_if(F.col("cnt") > 0).alias("n_words"), F.sum("cnt").alias("n_tokens"), F.every(F.col("cnt") == F.col("wanted")).alias("same")
    )
    by_utf16 = [m for m in modes if tie_break_for_mode(m) == "utf16"]
    other_order = orders_differ(answer).withColumn("other_order", F.lit(True))
    reordered = F.col("mode").isin(by_utf16) & F.coalesce("other_order", F.lit(False))
    found = per_mode.join(other_order, "run_id", "left")
    return found.select("run_id", "mode", "n_words", "n_tokens", (F.col("same") & ~reordered).alias("matches"))
