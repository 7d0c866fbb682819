"""Stupid-backoff language-model scores: count tables partitioned by hash, joined to the n-grams of the texts.

A table with one row per n-gram occurrence is many times larger than the texts.
So texts are taken in blocks, and each block sends each n-gram once, with its
number of occurrences, to the partition of the count table that its hash belongs
to. The partition adds the blocks' numbers up and answers each block with the
totals of its n-grams. Rows hold many n-grams, packed as sorted hashes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.llm.common import stored
from cardsentry.llm.shingles import WordHashes


def _pack(values: np.ndarray) -> bytes:
    """64-bit integers as compressed byte planes; small values take little room."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes))


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _block_hashes(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, the hashes of all words in a row, and those of each word with the one before.

    The first word of a text has no pair; its place holds the word's own hash.
    """
    memo, sizes, parts = WordHashes(), [], []
    for text in texts:
        words = (text.as_py() or "").lower().encode("utf-8", "replace").split()
        sizes.append(len(words))
        parts.append(np.fromiter(map(memo.__getitem__, words), np.uint64, len(words)))
    sizes, words = np.array(sizes, np.int64), np.concatenate([np.empty(0, np.uint64), *parts])
    pairs = words.copy()
    pairs[1:] += (words[:-1] ^ (words[:-1] >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    pairs = (pairs ^ (pairs >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    first = _first_words(sizes)
    pairs[first] = words[first]
    return sizes, words, pairs


def _first_words(sizes: np.ndarray) -> np.ndarray:
    """Where the texts with words begin."""
    return (np.cumsum(sizes) - sizes)[sizes > 0]


def _asked(blocks: DataFrame, parts: int) -> DataFrame:
    """Distinct n-grams of each block with their numbers, one row per block and part of the count table.

    The first row of a block also has its number of words.
    """
    edges = np.array([(i << 64) // parts for i in range(parts)], np.uint64)

    def ask(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        sizes, words, pairs = _block_hashes(block["text"])
        single = np.ones(len(pairs), bool)
        single[_first_words(sizes)] = False
        grams, counts = np.unique(np.concatenate([words, pairs[single]]), return_counts=True)
        cuts = np.append(np.searchsorted(grams, edges), len(grams))
        rows = [{"part": i, "block": key[0].as_py(), "grams": _pack(np.diff(grams[a:b], prepend=np.uint64(0))),
                 "counts": _pack(counts[a:b]), "words": 0} for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        if rows:
            rows[0]["words"] = len(words)
        return pa.Table.from_pylist(rows, pa.schema([("part", pa.int64()), ("block", pa.int64()), ("grams", pa.binary()),
                                                     ("counts", pa.binary()), ("words", pa.int64())]))

    return blocks.groupBy("block").applyInArrow(ask, "part long, block long, grams binary, counts binary, words long")


def _answered(asked: DataFrame) -> DataFrame:
    """Totals over all blocks, in the order in which each block named its n-grams."""

    def answer(part: pa.Table) -> pa.Table:
        grams = [np.cumsum(_unpack(x.as_py()), dtype=np.uint64) for x in part["grams"]]
        counts = np.concatenate([_unpack(x.as_py()) for x in part["counts"]])
        _, at = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(at, weights=counts)[at]
        ends = np.cumsum([len(g) for g in grams])
        return pa.table({"block": part["block"], "part": part["part"], "words": part["words"],
                         "totals": pa.array([_pack(x) for x in np.split(totals, ends[:-1])], pa.binary())})

    return asked.groupBy("part").applyInArrow(answer, "block long, part long, words long, totals binary")


def backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", backoff: float = 0.4,
                   min_count: int = 2, block_bytes: int = 12 << 20) -> DataFrame:
    """Mean log score per word under a bigram model of all documents.

    A word after its predecessor scores count(pair) / count(predecessor). Pairs
    seen fewer than ``min_count`` times are only the text's own evidence; there
    the word scores ``backoff`` * count(word) / number of words, as does the first
    word. Words are lower-cased and end at white space. Returns, for every row, the
    id, ``n_words``, ``log_score`` (the sum) and ``mean_log_score``; texts without
    words have 0, 0 and null.

    ``block_bytes`` is the usual size of a block of texts and of a part of the count
    table, which bounds what a task holds, apart from a single longer text.
    """
    parts = -(-(docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 1) // block_bytes)
    blocks = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                         F.pmod(F.xxhash64(id_col, text_col), F.lit(parts)).alias("block"))
    totals = stored(_answered(_asked(blocks, parts)), "gram-totals")
    words = totals.agg(F.sum("words")).first()[0] or 1

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        sizes, own, pairs = _block_hashes(block["text"])
        _, at = np.unique(np.concatenate([own, pairs]), return_inverse=True)
        answers = answers.sort_by("part")["totals"]
        counts = np.concatenate([np.empty(0, np.uint64), *(_unpack(x.as_py()) for x in answers)]).astype(np.float64)[at]
        word, pair = counts[:len(own)], counts[len(own):]
        known = pair >= min_count
        known[_first_words(sizes)] = False
        before = np.append(1.0, word[:-1])[:len(word)]
        logs = np.where(known, np.log(pair / before), np.log(word) + math.log(backoff / words))
        ends = np.cumsum(sizes)
        sums = [float(logs[end - size:end].sum()) for size, end in zip(sizes, ends)]
        return pa.table({id_col: block["id"], "n_words": sizes, "log_score": pa.array(sums, pa.float64()),
                         "mean_log_score": pa.array([s / n if n else None for s, n in zip(sums, sizes.tolist())], pa.float64())})

    kinds = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("n_words", T.LongType()),
                          T.StructField("log_score", T.DoubleType()), T.StructField("mean_log_score", T.DoubleType())])
    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score, kinds)
