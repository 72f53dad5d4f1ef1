"""Byte-level BPE: texts to token ids with character offsets, and back.

The ``tokenizers`` library merges; this module maps bytes to the characters
its vocabulary is written in, and back. A text is cut after each run of
non-space characters. No token crosses such a cut, so a worker encodes each
distinct chunk once and looks it up afterwards.

Empty or null text has no tokens. A token that starts inside a character has
that character's offset.
"""

from __future__ import annotations

import base64
import gc
import hashlib
import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from tokenizers import models

from lexicount.llm.common import id_and_text, slices, table

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space by the Unicode property; Python's own \s has four more characters.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

CACHED_CHUNKS = 800_000
CACHED_LENGTH = 64


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable Latin-1 characters
    stand for themselves, the other bytes take code points from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def merges_from_ranks(ranks: dict[bytes, int]) -> list[tuple[bytes, bytes]]:
    """Every pair of tokens that joins to a token, in the order of the joined token's rank."""
    return [
        pair
        for token in sorted(ranks, key=ranks.__getitem__)
        for pair in sorted(
            ((token[:i], token[i:]) for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks),
            key=lambda pair: (ranks[pair[0]], ranks[pair[1]]),
        )
    ]


class ByteBpe(dict):
    """A tokeniser; as a dict it holds the ids of the chunks seen so far."""

    def __init__(self, vocabulary: bytes):
        """``vocabulary``: content of a ``.json`` tokeniser file or a ``.tiktoken`` rank file."""
        super().__init__()
        characters = byte_characters()
        if vocabulary.lstrip()[:1] == b"{":
            model = json.loads(vocabulary)["model"]
            names, whole = model["vocab"], bool(model.get("ignore_merges"))
            merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        else:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
            written = {t: "".join(map(characters.__getitem__, t)) for t in ranks}
            names, whole = {written[t]: i for t, i in ranks.items()}, True
            merges = [(written[a], written[b]) for a, b in merges_from_ranks(ranks)]
        self.merge = models.BPE(vocab=names, merges=merges, ignore_merges=whole).tokenize
        self.characters = "".join(characters)
        byte_of = {c: b for b, c in enumerate(characters)}
        self.token_bytes = {i: bytes(map(byte_of.__getitem__, t)) for t, i in names.items() if set(t) <= byte_of.keys()}
        self.token_lengths = np.zeros(max(names.values()) + 1, np.int64)
        self.token_lengths[list(self.token_bytes)] = list(map(len, self.token_bytes.values()))
        self.chunks = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+").findall
        self.pieces = regex.compile(SPLIT_PATTERN).findall

    def merged(self, chunk: str) -> list[int]:
        merge, characters = self.merge, self.characters
        pieces = [piece.encode().decode("latin-1").translate(characters) for piece in self.pieces(chunk)]
        return [token.id for piece in pieces for token in merge(piece)]

    def __missing__(self, chunk: str) -> bytes:
        ids = array("I", self.merged(chunk)).tobytes()
        if len(chunk) <= CACHED_LENGTH:
            if len(self) >= CACHED_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids as unsigned 32-bit numbers."""
        return np.frombuffer(b"".join(map(self.__getitem__, self.chunks(text))), np.uint32)

    def offsets(self, text: str, ids: np.ndarray) -> np.ndarray:
        """The place in ``text`` of the character in which each of its tokens starts."""
        lengths = self.token_lengths[ids]
        starts = np.cumsum(lengths) - lengths
        if text.isascii():
            return starts
        # A byte belongs to the character whose first byte came last.
        return (np.cumsum(np.frombuffer(text.encode(), np.int8) >= -64) - 1)[starts]

    def decode(self, ids) -> bytes:
        """The text's bytes; a part of an encoded text may start or end inside a character."""
        return b"".join(map(self.token_bytes.__getitem__, ids))


class RankedByteBpe(ByteBpe):
    """The same ids from ``tiktoken``, which merges new chunks about twice as fast.

    It merges by rank, so the vocabulary must number its tokens in merge order.
    """

    def __init__(self, vocabulary: bytes):
        super().__init__(vocabulary)
        ranks = {token: i for i, token in self.token_bytes.items()}
        self.merged = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


@lru_cache(maxsize=2)
def tokeniser(vocabulary: bytes, kind: type[ByteBpe] = ByteBpe) -> ByteBpe:
    """One tokeniser for each worker process, with the chunks it has seen."""
    made = kind(vocabulary)
    gc.freeze()  # it lives as long as the worker: no need to look through it again and again
    return made


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file where the job starts; executors get its content
    (one or two MB) with their tasks and need no copy of the file."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids, offsets`` of each whole text, one row per input row."""

    def run(batches):
        bpe = tokeniser(vocabulary)
        for part in slices(batches):
            texts = part.column(1).to_pylist()
            ids = list(map(bpe.encode, texts))
            offsets = map(bpe.offsets, texts, ids)
            at = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            lists = [pa.ListArray.from_arrays(at, np.concatenate([*x]).astype(np.int32)) for x in (ids, offsets)]
            yield pa.RecordBatch.from_arrays([part.column(0), *lists], ["doc_id", "ids", "offsets"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, ids array<int>, offsets array<int>")


def _decoded(vocabulary: bytes, batches):
    bpe = tokeniser(vocabulary)
    for part in slices(batches):
        content = [bpe.decode(ids or ()) for ids in part.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([*part.columns, pa.array(content, pa.binary())], ["doc_id", "ids", "content"])


def decode_ids(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id, ids, content``: the bytes that each list of ids stands for.

    Null ids stand for no bytes; an id outside the vocabulary is an error.
    """
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: _decoded(vocabulary, batches), "doc_id long, ids array<int>, content binary"
    )


def token_digests(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both.

    ``doc_id, n_tokens, ids_sha256`` (of the ids as little-endian unsigned
    32-bit numbers), ``decoded_sha256`` (of the decoded bytes). The vocabulary
    defaults to ``byte_bpe_multi_50k.tiktoken`` in the folder TOKENIZER_DIR.
    """
    vocabulary = read_vocabulary(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))

    def run(batches):
        for part in _decoded(vocabulary, batches):
            ids = part.column(1)
            at, flat = ids.offsets.to_pylist(), ids.values.to_numpy().astype("<u4", copy=False)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array(np.diff(at), pa.int64()),
                    pa.array([hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip(at, at[1:])]),
                    pa.array([hashlib.sha256(c.as_buffer()).hexdigest() for c in part.column(2)]),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    encoded = encode_texts(table(spark, tables_dir, "documents"), vocabulary)
    return encoded.select("doc_id", "ids").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
