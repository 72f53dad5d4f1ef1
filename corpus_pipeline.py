"""From raw documents to packed training sequences, stage by stage.

Each stage gets what the one before has kept, and all but the last return the
columns of ``documents``. ``run`` writes every stage to a Parquet table and reads
it again, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lexicount.llm import exact_dedup, packing, quality, secrets, simhash
from lexicount.llm.common import table
from lexicount.session import checkpoint_root


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects; it learns from ``labels``."""
    return quality.drop_poor(docs, quality.label_model(docs, tables_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of equal texts, keep the one with the smallest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the one with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secrets.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences."""
    return packing.packed_pieces(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_copies),
    ("simhash near-dedup", drop_near_copies),
    ("secret scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid4().hex}"
    docs = table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
