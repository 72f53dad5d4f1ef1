"""64-bit ids for texts, where many rows would repeat the texts themselves."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_id(text: Column | str, seed: int = 0) -> Column:
    """A 64-bit id of ``text``; ``distinct_seed`` finds a seed that gives each text its own."""
    return F.xxhash64(F.lit(seed), text)


def distinct_seed(texts: DataFrame, column: str) -> int:
    """The first seed for which no two of the distinct texts in ``column`` share an id."""
    shared = lambda seed: texts.groupBy(text_id(column, seed)).count().where("count > 1")
    return next(seed for seed in count() if shared(seed).isEmpty())
