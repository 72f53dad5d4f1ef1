"""Texts as counts of hashed character n-grams."""

from __future__ import annotations

import numpy as np

# Odd multipliers that spread the characters of a gram over 32 bits.
_SPREAD = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
# ASCII characters other than letters count as spaces.
_LETTERS = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint32)
CHARACTERS_AT_ONCE = 1 << 22


def ngram_counts(text: str, bits: int) -> np.ndarray:
    """Counts of the text's one- to three-character grams in ``2**bits`` hash bins."""
    total = np.zeros(1 << bits, np.int64)
    for at in range(0, len(text), CHARACTERS_AT_ONCE):
        # Two characters more, so that no gram is lost between two parts.
        codes = np.frombuffer(text[at : at + CHARACTERS_AT_ONCE + 2].lower().encode("utf-32-le"), np.uint32)
        codes = np.where(codes < 128, _LETTERS[np.minimum(codes, 127)], codes)
        gram = codes * _SPREAD[0]
        total += np.bincount(gram[:CHARACTERS_AT_ONCE] >> (32 - bits), minlength=len(total))
        for i in (1, 2):
            gram = gram[:-1] * np.uint32(31) + codes[i:] * _SPREAD[i]
            total += np.bincount((gram * _SPREAD[0])[:CHARACTERS_AT_ONCE] >> (32 - bits), minlength=len(total))
    return total
