"""Byte-level BPE encoding and decoding in linear time.

A sequence of tokens is the byte-pair encoding of its bytes exactly when every
two neighbours are what merging their joined bytes gives.  So the encoder needs
no merge loop over a word: an Aho-Corasick automaton over the vocabulary (bytes
mapped to Latin-1 characters) finds every token that occurs in it, and a walk
takes the longest token that is compatible with the one before, stepping back
from dead ends.  Compatibility of two tokens is worked out once and remembered.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.llm.common import map_batches, read_table, texts_of, tokenizer_file, worker_copy
from ledgerlens.llm.tokens import SpacedChunks

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
REMEMBERED_PAIRS = 500_000


class BytePairCodec(SpacedChunks):
    """Encodes and decodes by a rank file (one base64 token and rank a line)."""

    def __init__(self, content: bytes):
        import ahocorasick
        import regex

        super().__init__()
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in (line.split() for line in content.splitlines() if line)}
        self.token_bytes = {rank: token for token, rank in self.ranks.items()}
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}

    def merge(self, piece: bytes) -> list[int]:
        """The encoding by definition: merge the lowest-ranked pair until none is left."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _fit(self, left: int, right: int) -> bool:
        pair = (left, right)
        known = self.compatible.get(pair)
        if known is None:
            if len(self.compatible) > REMEMBERED_PAIRS:
                self.compatible.clear()
            known = self.merge(self.token_bytes[left] + self.token_bytes[right]) == [left, right]
            self.compatible[pair] = known
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece of the split pattern; a whole-piece token wins."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        size = len(piece)
        starting: list[list[tuple[int, int]]] = [[] for _ in range(size)]
        for last, (length, rank) in self.automaton.iter(piece.decode("latin-1")):
            starting[last + 1 - length].append((last + 1, rank))  # shortest first
        path, ends, dead = [], [0], bytearray(size + 1)
        while ends[-1] < size:
            options = starting[ends[-1]]
            while options:
                end, rank = options.pop()
                if not dead[end] and (not path or self._fit(path[-1], rank)):
                    path.append(rank)
                    ends.append(end)
                    break
            else:
                dead[ends.pop()] = 1
                path.pop()
        return path

    def encode_whole(self, text: str) -> bytes:
        ids = [i for p in self.pieces(text) for i in self.encode_piece(p.encode("utf-8"))]
        return np.asarray(ids, dtype="<u4").tobytes()

    def encode_words(self, words: list[str]) -> list[bytes]:
        return [np.asarray(self.encode_piece(w.encode("utf-8")), dtype="<u4").tobytes() for w in words]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_texts(docs: DataFrame, ranks: bytes, id_column: str = "doc_id") -> DataFrame:
    """Token ids of every text, as (id, ids): little-endian unsigned 32-bit binary.

    Null and empty texts give no ids.  Other columns are left out; repeated
    rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batch):
        codec = worker_copy(BytePairCodec, shared.value)
        return {id_column: batch.column(id_column), "ids": codec.encode(texts_of(batch))}

    kind = docs.schema[id_column].dataType.simpleString()
    return map_batches(docs.select(id_column, "text"), encode, f"{id_column} {kind}, ids binary")


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Adds ``decoded``, the bytes that the ids stand for (null ids: no bytes)."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    kept = encoded.columns

    def decode(batch):
        codec = worker_copy(BytePairCodec, shared.value)
        return {**{c: batch.column(c) for c in kept},
                "decoded": [codec.decode(ids or b"") for ids in batch.column("ids").to_pylist()]}

    return map_batches(encoded, decode, T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())]))


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    shared = spark.sparkContext.broadcast(tokenizer_file("byte_bpe_multi_50k.tiktoken"))

    def digest(batch):
        codec = worker_copy(BytePairCodec, shared.value)
        encoded = codec.encode(texts_of(batch))
        return {"doc_id": batch.column("doc_id"),
                "n_tokens": [len(ids) // 4 for ids in encoded],
                "ids_sha256": [hashlib.sha256(ids).hexdigest() for ids in encoded],
                "decoded_sha256": [hashlib.sha256(codec.decode(ids)).hexdigest() for ids in encoded]}

    return map_batches(read_table(spark, data_dir, "documents").select("doc_id", "text"), digest,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
