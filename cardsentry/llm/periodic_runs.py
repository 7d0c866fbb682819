"""Stretches of a text that repeat themselves at once, as stuck writers and copied menus produce.

A run is a stretch of consecutive words with smallest period q (words q apart are
equal) that holds at least two periods and cannot be extended on either side.
Runs are found by seeds on diagonals: the words of a run with period q match
those q places on, over at least q words. So runs with periods from k to 2k - 1
hold two equal k-grams q apart, and each such pair is a seed to extend, unless an
earlier extension on its diagonal has covered it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _names(words: list[bytes]) -> list[np.ndarray]:
    """Per power of two 2^i, a number for each run of 2^i words; equal runs have equal numbers.

    Ends with the first length at which no run of words occurs twice.
    """
    numbers: dict[bytes, int] = {}
    levels = [np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)]
    distinct, width = len(numbers), 1
    while distinct < len(levels[-1]) and len(levels[-1]) > width:
        pairs = levels[-1][:-width] * distinct + levels[-1][width:]
        found, named = np.unique(pairs, return_inverse=True)
        levels.append(named)
        distinct, width = len(found), 2 * width
    return levels


def _seeds(names: np.ndarray, width: int, shortest: int) -> np.ndarray:
    """Pairs of equal ``width``-grams that lie ``shortest`` to ``2 * width - 1`` words apart, ordered by place.

    Occurrences that follow the last one within half a gram form a chain, whose
    gram repeats itself. Two chained occurrences have the same word before them,
    so they never begin a match, and only pairs with the head of a chain are given. Heads of a
    gram lie over half a gram apart; hence each place has at most eight pairs.
    """
    reach = 2 * width - 1
    n = len(names)
    order = np.argsort(names, kind="stable")
    line = names[order] * (n + 2 * reach) + order  # equal grams lie near each other on it, others further apart
    head = np.ones(n, bool)
    head[1:] = np.diff(line) > width // 2
    at = line[head]
    low, high = np.searchsorted(line, at - reach), np.searchsorted(line, at + reach, "right")
    sizes = high - low
    near = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - low, sizes)
    one, other = np.repeat(order[head], sizes), order[near]
    pairs = np.stack([np.minimum(one, other), np.maximum(one, other)], axis=1)
    pairs = pairs[pairs[:, 1] - pairs[:, 0] >= shortest]
    return pairs[np.argsort(pairs[:, 0], kind="stable")]


def _common(levels: list[np.ndarray], i: int, j: int) -> int:
    """How many words from ``i`` on equal those from ``j`` on, ``i < j``."""
    start = j
    for level in range(len(levels) - 1, -1, -1):
        names = levels[level]
        if j < len(names) and names[i] == names[j]:
            i, j = i + (1 << level), j + (1 << level)
    return j - start


def find_runs(words: list[bytes], min_length: int) -> list[tuple[int, int, int]]:
    """All runs of at least ``min_length`` (2 or more) words as (start, length, smallest period), by start, then period."""
    if len(words) < min_length:
        return []
    levels = _names(words)
    base = (min_length // 2).bit_length() - 1  # every run matches itself over half the least length
    periods: dict[tuple[int, int], int] = {}
    reached: dict[int, int] = {}  # per lag, where the furthest match found so far ends
    for level in range(base, len(levels)):
        if levels[level].max() + 1 == len(levels[level]):
            break  # no run of words of this length occurs twice
        width = 1 << level
        for i, j in _seeds(levels[level], width, 1 if level == base else width).tolist():
            lag = j - i
            if i < reached.get(lag, 0):
                continue
            matched = _common(levels, i, j)
            reached[lag] = i + matched
            if matched + lag >= max(min_length, 2 * lag):
                # The same stretch also matches at multiples of its period.
                stretch = (i, matched + lag)
                periods[stretch] = min(lag, periods.get(stretch, lag))
    return sorted(((start, length, period) for (start, length), period in periods.items()), key=lambda r: (r[0], r[2]))


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that repeat an earlier period of a run."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def periodic_runs(docs: DataFrame, min_length: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find all runs of at least ``min_length`` words in whole texts, and the texts without their repeats.

    Words end at ASCII white space. Returns per row the id, ``n_words``, ``runs``
    (``start``, ``length`` and ``period`` in words, by start, then period) and
    ``collapsed``: the words kept, one blank between them, where a word goes
    if some run holds it after its first period. Every row stands alone, so
    repeated ids do not matter and a null id is kept. A null or empty text
    has no runs and collapses to the empty text.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found, texts = [], [], []
            for text in batch.column(1):
                words = (text.as_py() or "").encode().split()
                runs = find_runs(words, min_length)
                counts.append(len(words))
                found.append([{"start": s, "length": n, "period": q} for s, n, q in runs])
                texts.append(_collapsed(words, runs) if runs else b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.list_(run)),
                 pa.array(texts, pa.binary()).cast(pa.string())], names=["id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(search, "id long, n_words long, runs array<struct<start:long,length:long,period:long>>, "
                                   "collapsed string").withColumnRenamed("id", id_col)
