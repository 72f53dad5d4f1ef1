"""Column expressions for splitting, cleaning and ordering words.

Everything here builds a Spark ``Column`` from built-in expressions, so the
work stays inside whole-stage code generation; nothing is evaluated in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw tokenisation: runs of these characters separate tokens (space, tab, LF,
# CR, form feed).  Vertical tab, no-break space and ideographic space are NOT
# separators and stay inside tokens.
RAW_DELIMITERS = r"[ \t\n\r\f]+"

# Space tokenisation: only space and the two line-end characters separate
# tokens; tabs and form feeds stay inside tokens.
SPACE_DELIMITERS = r"[ \n\r]+"

# The tokens themselves: maximal runs of non-separator characters.
RAW_TOKEN = r"[^ \t\n\r\f]+"
SPACE_TOKEN = r"[^ \n\r]+"

# Characters a normalised token keeps: Unicode letters and decimal digits.
# The raw delimiters are kept as well when cleaning a whole line, so that the
# cleaned line still splits into the same token boundaries.
_NOT_WORD_CHAR = r"[^\p{L}\p{Nd}]+"
_NOT_WORD_CHAR_OR_RAW_DELIMITER = r"[^\p{L}\p{Nd} \t\n\r\f]+"

BYTE_ORDER_MARK = "\ufeff"

MODES = ("raw", "space", "normalized")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_tokens(text: Column | str, token_pattern: str) -> Column:
    """Array of the maximal matches of ``token_pattern`` in ``text``, left to right.

    Matching the tokens (rather than splitting on separators and dropping
    empty pieces) never yields an empty token and stays a single
    code-generated expression.  NULL text gives NULL, which ``explode`` turns
    into no rows.
    """
    return F.regexp_extract_all(_col(text), F.lit(token_pattern), 0)


def raw_tokens(text: Column | str) -> Column:
    """Tokens split on space, tab, LF, CR and form feed; case and punctuation kept."""
    return match_tokens(text, RAW_TOKEN)


def space_tokens(text: Column | str) -> Column:
    """Tokens split on space, LF and CR only."""
    return match_tokens(text, SPACE_TOKEN)


def lowercase(text: Column) -> Column:
    """Lower case by the full Unicode mapping, whatever the JVM's locale.

    Plain ``lower`` follows that locale, and a Turkish one turns ``I`` into ``ı``.
    """
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def normalize_token(token: Column | str) -> Column:
    """Delete everything but letters and decimal digits, then lowercase.

    Lowercasing is the full Unicode mapping, so ``İ`` becomes ``i``
    plus U+0307 and a word-final ``Σ`` becomes ``ς``.  The result may be
    empty; callers drop empty results.
    """
    return lowercase(F.regexp_replace(_col(token), _NOT_WORD_CHAR, ""))


def normalize_line(text: Column | str) -> Column:
    """Clean a whole line so that raw splitting yields normalised tokens.

    Deleting non-word characters but keeping the raw delimiters leaves every
    token boundary in place, so ``raw_tokens(normalize_line(t))`` equals
    normalising each raw token and dropping the empty ones.  Doing it once
    per line instead of once per token keeps a single regex pass per row.
    """
    return lowercase(F.regexp_replace(_col(text), _NOT_WORD_CHAR_OR_RAW_DELIMITER, ""))


def normalized_tokens(text: Column | str) -> Column:
    """Cleaned, lowercased tokens of a line; empty results are dropped."""
    return raw_tokens(normalize_line(text))


def tokens_for_mode(text: Column | str, mode: str) -> Column:
    """Token array of ``text`` for one of ``raw``, ``space`` or ``normalized``."""
    if mode == "raw":
        return raw_tokens(text)
    if mode == "space":
        return space_tokens(text)
    if mode == "normalized":
        return normalized_tokens(text)
    raise ValueError(f"unknown tokeniser mode {mode!r}; expected one of {MODES}")


def utf16_order_key(word: Column | str) -> Column:
    """Binary key whose byte order is the word's UTF-16 code-unit order.

    Spark compares strings by UTF-8 bytes, which is code-point order.  The two
    orders differ only when a character above U+FFFF meets one between U+E000
    and U+FFFF; big-endian UTF-16 bytes compare exactly like code units.
    """
    return F.encode(_col(word), "UTF-16BE")


def word_order_key(word: Column | str, tie_break: str) -> Column:
    """Sort key for ``word`` under the ``utf8`` or ``utf16`` tie-break."""
    if tie_break == "utf8":
        return _col(word)
    if tie_break == "utf16":
        return utf16_order_key(word)
    raise ValueError(f"unknown tie_break {tie_break!r}; expected 'utf8' or 'utf16'")


def tie_break_for_mode(mode: str) -> str:
    """Word order used when ranking a tokeniser's counts.

    Raw and space counts break ties by UTF-16 code units, normalised counts by
    code point (UTF-8 bytes).
    """
    return "utf8" if mode == "normalized" else "utf16"


def strip_leading_bom(text: Column | str, first_line: Column | None = None) -> Column:
    """Remove one leading U+FEFF, only where ``first_line`` holds (if given)."""
    stripped = F.regexp_replace(_col(text), "^" + BYTE_ORDER_MARK, "")
    if first_line is None:
        return stripped
    return F.when(first_line, stripped).otherwise(_col(text))
