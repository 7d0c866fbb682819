"""Byte-level BPE: texts to ids by merge ranks, and ids back to bytes.

A text is cut by the vocabulary's split pattern, and each piece is merged alone:
again and again the leftmost pair of neighbours with the smallest rank becomes
one token. A segment tree over the piece's byte positions names that pair, and
each merge changes three of its leaves, so a piece of n bytes takes n log n steps.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Published with the rank files of this family of vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_MEMO_LIMIT = 1 << 19
_NO_PAIR = 1 << 62
_POSITION = (1 << 32) - 1
_SYMBOL = "\ue000"


@lru_cache(maxsize=1)
def newer_characters() -> str:
    """Letters and digits of Unicode versions that tiktoken's regex engine does not know yet; to it they are symbols."""
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    single_bytes = {bytes([b]): b for b in range(256)}
    newer = set()
    for kind in (r"\p{L}", r"\p{N}"):
        probe = tiktoken.Encoding("probe", pat_str=kind, mergeable_ranks=single_bytes, special_tokens={})
        newer |= set(regex.findall(kind, every)) - set(bytes(probe.encode_ordinary(every)).decode())
    return "".join(sorted(newer))


def _ranks(rank_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


class PairEncoder(dict):
    """Maps a piece of text to its ids, little-endian 32-bit integers, and remembers them.

    The memo is emptied when full, which costs time only.
    """

    def __init__(self, rank_file: bytes, pattern: str, newer: str):
        super().__init__()
        self.ranks = _ranks(rank_file)
        self.pattern = regex.compile(pattern)
        self.newer = dict.fromkeys(map(ord, newer), _SYMBOL)
        self.first_newer = min(newer, default="\U0010ffff")

    def pieces(self, text: str) -> list[str]:
        if text.isascii() or max(text) < self.first_newer:
            return self.pattern.findall(text)
        return [text[m.start():m.end()] for m in self.pattern.finditer(text.translate(self.newer))]

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _MEMO_LIMIT:
            self.clear()
        found = self[piece] = array("I", self.merged(piece.encode())).tobytes()
        return found

    def merged(self, piece: bytes) -> list[int]:
        """Ids of one piece. A piece that is a token itself is that token, whatever the merges would give."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        n = len(piece)
        size = 1 << (n - 1).bit_length()
        after, before = list(range(1, n + 2)), list(range(-1, n))  # start of the next and the previous token
        # A leaf holds the rank of the pair that starts there, then its position, so the root is the leftmost smallest.
        tree = [_NO_PAIR] * (2 * size)
        for i in range(n - 1):
            rank = ranks.get(piece[i:i + 2])
            if rank is not None:
                tree[size + i] = rank << 32 | i
        for node in range(size - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right

        while tree[1] != _NO_PAIR:
            i = tree[1] & _POSITION
            gone = after[i]
            end = after[i] = after[gone]
            changed = [(gone, None)]
            if end < n:
                before[end] = i
                changed.append((i, ranks.get(piece[i:after[end]])))
            else:
                changed.append((i, None))
            if i:
                changed.append((before[i], ranks.get(piece[before[i]:end])))
            for at, rank in changed:
                node = size + at
                tree[node] = _NO_PAIR if rank is None else rank << 32 | at
                while node > 1:
                    node >>= 1
                    left, right = tree[2 * node], tree[2 * node + 1]
                    low = left if left < right else right
                    if tree[node] == low:
                        break
                    tree[node] = low

        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i:after[i]]])
            i = after[i]
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; null is the empty text."""
        return b"".join(map(self.__getitem__, self.pieces(text))) if text else b""


@lru_cache(maxsize=1)
def pair_encoder(rank_file: bytes, pattern: str, newer: str) -> PairEncoder:
    """The encoder of a vocabulary, kept between the tasks of a worker."""
    return PairEncoder(rank_file, pattern, newer)


def _vocabulary(rank_file: str | None) -> bytes:
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as source:
        return source.read()


def encode_byte_pairs(docs: DataFrame, rank_file: str | None = None, pattern: str = SPLIT_PATTERN,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts: the id column, and ``ids`` as little-endian unsigned 32-bit integers.

    Gives the ids that tiktoken gives for the same rank file and pattern, without
    special tokens. Every row stands alone, so repeated ids do not matter and a null
    id is kept. A null or empty text has no ids.
    """
    vocabulary, newer = _vocabulary(rank_file), newer_characters()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_encoder(vocabulary, pattern, newer)
        for batch in batches:
            ids = [encoder.encode(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, "id long, ids binary").withColumnRenamed("id", id_col)


def decode_byte_pairs(encoded: DataFrame, rank_file: str | None = None, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``encode_byte_pairs`` with ``decoded``, the bytes that their ids stand for; null ids give null."""
    vocabulary = _vocabulary(rank_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: token for token, rank in _ranks(vocabulary).items()}.__getitem__
        for batch in batches:
            found = [None if ids is None else b"".join(map(token, array("I", ids))) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], names=["id", "ids", "decoded"])

    rows = encoded.select(F.col(id_col).cast("long").alias("id"), "ids")
    return rows.mapInArrow(decode, "id long, ids binary, decoded binary").withColumnRenamed("id", id_col)
