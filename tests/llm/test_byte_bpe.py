"""Encoding against the two reference libraries, and exact round trips."""

import base64
import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lexicount.llm import byte_bpe

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
WORDS = ["a", "aa", " ", "  ", "\n", "-", "--", "=", "1", "é", "'s", "the", "\t", "。", "\xa0", "0", "\x1c", "👍", "<|endoftext|>"]
ODD_TEXTS = ["", " ", "\n\n \n", "a" * 5000, "👍🏽" * 300, "x " * 3000, "é́\x00�", "don't  stop\r\n\tnow"]


@pytest.fixture(scope="module")
def ranked():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return byte_bpe.ByteBpe(byte_bpe.read_vocabulary(RANKS)), library


@pytest.fixture(scope="module")
def merged():
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    return byte_bpe.ByteBpe(byte_bpe.read_vocabulary(path)), library


texts = st.one_of(st.text(max_size=80), st.lists(st.sampled_from(WORDS), max_size=40).map("".join))


@settings(max_examples=400, deadline=None)
@given(text=texts)
def test_ids_offsets_and_round_trip(ranked, merged, text):
    own, library = ranked
    ids = own.encode(text)
    assert ids.tolist() == library.encode_ordinary(text)
    assert own.decode(ids.tolist()).decode() == text
    assert own.offsets(text, ids).tolist() == library.decode_with_offsets(ids.tolist())[1]
    own, library = merged
    assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_encode_and_decode_tables(spark, ranked):
    rows = [(i, t, "clash") for i, t in enumerate([*ODD_TEXTS, None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = byte_bpe.encode_texts(docs, byte_bpe.read_vocabulary(RANKS))
    decoded = {r.doc_id: r for r in byte_bpe.decode_ids(encoded, byte_bpe.read_vocabulary(RANKS)).collect()}
    assert len(decoded) == len(rows)
    for i, text, _ in rows:
        assert decoded[i].ids == ranked[1].encode_ordinary(text or "")
        assert bytes(decoded[i].content).decode() == (text or "")
    assert encoded.limit(0).count() == byte_bpe.decode_ids(encoded.limit(0), byte_bpe.read_vocabulary(RANKS)).count() == 0
