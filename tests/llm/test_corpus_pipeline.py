"""The stages of the corpus pipeline together, on a few made-up documents."""

import os
import random
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lexicount.llm import exact_dedup, packing, quality


def test_pipeline_drops_copies_and_secrets_and_keeps_the_rest(spark, scratch):
    rng = random.Random(12)
    vocabulary = ["".join(rng.choices("aeioumnrst", k=rng.randint(2, 9))) for _ in range(500)]

    def text():
        return " ".join(rng.choices(vocabulary, k=150)) + "."

    good = {i: text() for i in range(60)}
    words = good[1].split()
    rows = good | {
        100: good[0].replace(" ", "\n", 3),  # an exact copy but for white space
        101: " ".join([*words[:-1], "other"]),  # a near copy
        102: text() + " password = hunter2hunter2",  # a secret made up for this test
    }
    rows |= {i: "$$$ ### " * 40 + str(i) for i in range(200, 260)}
    docs = [(i, t, "en", "s", len(t), 0.5) for i, t in rows.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, _score double"
    spark.createDataFrame(docs, schema).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 200)) for i in rows]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")

    pieces = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == {*good, 102}
    kept = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == schema.replace(",", "").split()[::2], name
    assert kept.where(F.col("text").contains("hunter2")).isEmpty()
    assert {r.doc_id: r.text for r in kept.where("doc_id < 60").collect()} == good


def test_packed_ids_are_those_of_the_tokenizers_library(spark, data_root):
    tables = f"{data_root}/sf0.001"
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    ids = {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 0], "<u4") for i, t in texts.items()}
    pieces = packing.pack_documents(spark, tables).collect()
    assert all(p.ids_crc32 == crc32(ids[p.doc_id][p.start : p.start + p.length]) and p.doc_tokens == len(ids[p.doc_id]) for p in pieces)
    assert sum(p.length for p in pieces) == sum(map(len, ids.values()))


def test_columns_with_clashing_names_stay(spark):
    rows = [(1, "a b", 7, 8, 9), (1, "a b", 7, 8, 9), (2, "a b", 7, 8, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _mark int, _score int, score int")
    assert [tuple(r) for r in exact_dedup.drop_duplicates(docs).collect()] == rows[:1]
    assert quality.drop_poor(docs, quality.AdditiveModel()).count() == 3
    assert quality.with_scores(docs, quality.AdditiveModel()).columns == docs.columns
