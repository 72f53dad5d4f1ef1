"""Tokenisers: lines in, one row per token occurrence out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import MODES, tokens_for_mode


def tokenize(
    lines: DataFrame,
    mode: str = "raw",
    text_col: str = "text",
    keep: Sequence[str] = ("line_id",),
    with_position: bool = True,
) -> DataFrame:
    """Split ``text_col`` into tokens of ``mode`` (``raw``, ``space`` or
    ``normalized``).

    With ``with_position`` the result is ``*keep, token_no, token`` where
    token_no is the 1-based place among the tokens kept on the line;
    otherwise ``*keep, word``.  Empty, blank-only and NULL lines give no rows.
    The split is a built-in expression followed by ``explode``, so tokens
    are generated inside the scan stage with no Python involved.
    """
    tokens = tokens_for_mode(F.col(text_col), mode)
    if with_position:
        return lines.select(*keep, F.posexplode(tokens).alias("token_no", "token")).withColumn(
            "token_no", (F.col("token_no") + 1).cast("bigint")
        )
    return lines.select(*keep, F.explode(tokens).alias("word"))


def words(lines: DataFrame, mode: str = "raw", text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Token occurrences as ``*keep, word`` (no positions)."""
    return tokenize(lines, mode, text_col, keep=keep, with_position=False)


def words_all_modes(
    lines: DataFrame,
    modes: Sequence[str] = MODES,
    text_col: str = "text",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Token occurrences of several tokenisers at once: ``mode, *keep, word``.

    Each line is read once and split once per mode inside the same
    projection, so one aggregation over the result serves every mode with a
    single scan and a single shuffle.
    """
    per_mode = F.array(
        *[F.struct(F.lit(m).alias("mode"), tokens_for_mode(F.col(text_col), m).alias("tokens")) for m in modes]
    )
    return lines.select(*keep, F.explode(per_mode).alias("m")).select(
        F.col("m.mode").alias("mode"), *keep, F.explode("m.tokens").alias("word")
    )
